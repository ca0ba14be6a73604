"""Every job with a reference SQL statement returns exactly what the SQL returns."""

import pytest

from fleetlake.plans import curation, curation_sql, gold, gold_sql, reports, reports_sql
from fleetlake.streaming import jobs as stream_jobs
from fleetlake.streaming import jobs_sql
from tests.conftest import assert_same_rows, duck, landing

ORDERED = {"zone_kpis", "top_drivers", "quarantine_preview", "registered_zone_kpis"}

CASES = {
    "operations_summary": (reports.operations_summary, reports_sql.OPERATIONS_SUMMARY_SQL),
    "demand_features": (reports.demand_features, reports_sql.DEMAND_FEATURES_SQL),
    "zone_kpis": (reports.zone_kpis, reports_sql.ZONE_KPIS_SQL),
    "monthly_zone_kpis": (reports.monthly_zone_kpis, reports_sql.MONTHLY_ZONE_KPIS_SQL),
    "driver_totals": (reports.driver_totals, reports_sql.DRIVER_TOTALS_SQL),
    "top_drivers": (reports.top_drivers, reports_sql.TOP_DRIVERS_SQL),
    "driver_on_time": (reports.driver_on_time, reports_sql.DRIVER_ON_TIME_SQL),
    "driver_delay": (reports.driver_delay, reports_sql.DRIVER_DELAY_SQL),
    "segment_zone_demand": (reports.segment_zone_demand, reports_sql.SEGMENT_ZONE_DEMAND_SQL),
    "weekend_demand_by_category": (reports.weekend_demand_by_category,
                                   reports_sql.WEEKEND_DEMAND_BY_CATEGORY_SQL),
    "daily_demand_by_zone_category": (reports.daily_demand_by_zone_category,
                                      reports_sql.DAILY_DEMAND_BY_ZONE_CATEGORY_SQL),
    "zone_disagreements": (reports.zone_disagreements, reports_sql.ZONE_DISAGREEMENTS_SQL),
    "orders_lost_in_gold": (reports.orders_lost_in_gold, reports_sql.ORDERS_LOST_IN_GOLD_SQL),
    "vehicle_critical_readings": (reports.vehicle_critical_readings,
                                  reports_sql.VEHICLE_CRITICAL_READINGS_SQL),
    "products_rejections": (reports.products_rejections, reports_sql.PRODUCTS_REJECTIONS_SQL),
    "customers_rejections": (reports.customers_rejections, reports_sql.CUSTOMERS_REJECTIONS_SQL),
    "orders_rejections": (reports.orders_rejections, reports_sql.ORDERS_REJECTIONS_SQL),
    "deliveries_rejections": (reports.deliveries_rejections, reports_sql.DELIVERIES_REJECTIONS_SQL),
    "sensors_rejections": (reports.sensors_rejections, reports_sql.SENSORS_REJECTIONS_SQL),
    "products_validation_report": (reports.products_validation_report,
                                   reports_sql.PRODUCTS_VALIDATION_REPORT_SQL),
    "customers_validation_report": (reports.customers_validation_report,
                                    reports_sql.CUSTOMERS_VALIDATION_REPORT_SQL),
    "orders_validation_report": (reports.orders_validation_report,
                                 reports_sql.ORDERS_VALIDATION_REPORT_SQL),
    "deliveries_validation_report": (reports.deliveries_validation_report,
                                     reports_sql.DELIVERIES_VALIDATION_REPORT_SQL),
    "sensors_validation_report": (reports.sensors_validation_report,
                                  reports_sql.SENSORS_VALIDATION_REPORT_SQL),
    "suite_validation": (reports.suite_validation, reports_sql.SUITE_VALIDATION_SQL),
    "split_counts": (reports.split_counts, reports_sql.SPLIT_COUNTS_SQL),
    "conflicting_keys": (reports.conflicting_keys, reports_sql.CONFLICTING_KEYS_SQL),
    "orphan_keys": (reports.orphan_keys, reports_sql.ORPHAN_KEYS_SQL),
    "unparseable_prices": (reports.unparseable_prices, reports_sql.UNPARSEABLE_PRICES_SQL),
    "catalog_fixed_split": (reports.catalog_fixed_split, reports_sql.CATALOG_FIXED_SPLIT_SQL),
    "quarantine_preview": (reports.quarantine_preview, reports_sql.QUARANTINE_PREVIEW_SQL),
    "typed_orders": (reports.typed_orders, reports_sql.TYPED_ORDERS_SQL),
    "typed_deliveries": (reports.typed_deliveries, reports_sql.TYPED_DELIVERIES_SQL),
    "typed_catalog": (curation.typed_catalog, curation_sql.TYPED_CATALOG_SQL),
    "quarantine_profile": (curation.quarantine_profile, curation_sql.QUARANTINE_PROFILE_SQL),
    "full_refresh": (gold.full_refresh, gold_sql.FULL_REFRESH_SQL),
    "registered_zone_kpis": (gold.registered_zone_kpis, gold_sql.REGISTERED_ZONE_KPIS_SQL),
    "reading_anomalies": (reports.reading_anomalies, reports_sql.READING_ANOMALIES_SQL),
    "customer_activity": (reports.customer_activity, reports_sql.CUSTOMER_ACTIVITY_SQL),
    "delivery_punctuality_by_zone": (reports.delivery_punctuality_by_zone,
                                     reports_sql.DELIVERY_PUNCTUALITY_BY_ZONE_SQL),
    "hourly_critical_readings": (stream_jobs.hourly_critical_readings,
                                 jobs_sql.HOURLY_CRITICAL_READINGS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    landing_dir = landing(data_root, folder)
    got = job(spark, landing_dir)
    expected = duck(landing_dir).execute(sql)
    expected_columns = [d[0] for d in expected.description]
    assert got.columns == expected_columns
    assert_same_rows(got.collect(), expected.fetchall(), ordered=name in ORDERED)
