"""fleetlake: contract-driven curation and reporting for logistics data on Spark.

Raw landing tables (products, customers, orders, deliveries, vehicle readings)
are judged against declarative rule contracts, rejected rows go to a
quarantine with the rules they break, valid rows are loaded or merged into
curated (silver) tables, and curated tables are joined into wide (gold)
tables that answer zone, driver and demand questions.  Everything runs as
DataFrame / Spark SQL / Structured Streaming plans.
"""

__all__ = ["contracts", "session"]
