"""Command line: run one job by name and write or show its result.

    spark-submit -m fleetlake run zone_kpis --landing s3://bucket/landing \\
        --output s3://bucket/reports/zone_kpis --format parquet
    python -m fleetlake run full_refresh --landing /data/landing --storage /lake/run-1
    python -m fleetlake list

Without ``--output`` the first rows are printed.  ``--storage`` names the tables
that jobs write and reports read; without it jobs write below the session's
``spark.checkpoint.dir`` and reports derive their rows from the landing files.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans import curation, feed, gold, loads, reload, reports
from fleetlake.session import build_session, scale_conf
from fleetlake.sources.inventory import landing_files
from fleetlake.streaming import jobs as streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    **{name: getattr(curation, name) for name in (
        "curate_products", "curate_customers", "curate_orders", "curate_deliveries",
        "curate_sensors", "curate_entity", "curate_orders_rerun", "upsert_order_updates",
        "typed_catalog", "quarantine_profile", "quarantine_reasons")},
    **{name: getattr(gold, name) for name in (
        "full_refresh", "incremental_refresh", "registered_zone_kpis", "operations_summary", "demand_features")},
    "quarantine_reload": reload.quarantine_reload,
    "order_amount_drift": loads.order_amount_drift,
    **{name: getattr(feed, name) for name in (
        "medicine_feed", "medicine_feed_replay", "medicine_topic_ingest", "landing_inventory")},
    **{name: getattr(streams, name) for name in (
        "orders_stream_curation", "sensors_stream_curation", "hourly_critical_readings",
        "orders_awaiting_delivery")},
    **{name: getattr(reports, name) for name in (
        "zone_kpis", "monthly_zone_kpis",
        "top_drivers", "driver_totals", "driver_on_time", "driver_delay",
        "segment_zone_demand", "weekend_demand_by_category", "daily_demand_by_zone_category",
        "zone_disagreements", "orders_lost_in_gold", "vehicle_critical_readings",
        "products_rejections", "customers_rejections", "orders_rejections",
        "deliveries_rejections", "sensors_rejections", "products_validation_report",
        "customers_validation_report", "orders_validation_report",
        "deliveries_validation_report", "sensors_validation_report", "suite_validation",
        "split_counts", "conflicting_keys", "orphan_keys", "unparseable_prices",
        "drop_null_products", "catalog_fixed_split", "quarantine_preview", "typed_orders",
        "typed_deliveries", "demand_forecast", "sensor_gaps", "critical_temperature_runs",
        "reading_anomalies", "stale_deliveries", "position_jumps",
        "delivery_punctuality_by_zone", "customer_activity", "zone_demand_backtest",
        "product_category_mix_by_zone", "delivery_days_by_service",
        "vehicle_temperature_excursion_minutes", "cold_chain_handovers", "vehicle_trips",
        "candidate_references")},
}


def run_job(spark: SparkSession, name: str, landing: str, storage: str | None = None,
            **params) -> DataFrame:
    """Run job ``name`` on a landing folder; ``storage`` holds the tables that jobs write and reports read."""
    try:
        job = JOBS[name]
    except KeyError:
        raise ValueError(f"unknown job {name!r}; see 'python -m fleetlake list'") from None
    accepted = inspect.signature(job).parameters
    if storage is not None and "storage_root" in accepted:
        params["storage_root"] = storage
    return job(spark, landing, **params)


def size_partitions(spark: SparkSession, landing: str) -> None:
    """Fit partitions to the size of the landing area; settings given at submission stay."""
    total = landing_files(spark, landing).agg(F.sum("bytes")).first()[0] or 0
    given = spark.sparkContext.getConf()
    for key, value in scale_conf(total, spark.sparkContext.defaultParallelism).items():
        if not given.contains(key):
            spark.conf.set(key, value)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--landing", required=True, help="folder holding the landing tables")
    run.add_argument("--storage", help="storage root for jobs that write tables")
    run.add_argument("--output", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", help="output format (default parquet)")
    run.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    run.add_argument("--log-level", default="INFO", help="level of the job's run summaries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    logging.basicConfig(level=args.log_level.upper(),
                        format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"fleetlake-{args.job}")
    size_partitions(spark, args.landing)
    result = run_job(spark, args.job, args.landing, args.storage)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
