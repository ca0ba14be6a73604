"""Reports that follow one entity over its loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.contracts import DELIVERIES, ORDERS
from fleetlake.operators.delays import forecast_delays
from fleetlake.operators.drift import compare_loads, summarize
from fleetlake.operators.history import extend_history
from fleetlake.operators.quality import valid_rows
from fleetlake.plans.curation import run_store
from fleetlake.plans.inputs import curated, raw
from fleetlake.sources.storage import write_once

ORDER_LOADS = ("pedidos", "pedidos_novedades")


def order_amount_drift(spark: SparkSession, landing_dir: str, storage_root: str | None = None,
                       loads: tuple[str, ...] = ORDER_LOADS) -> DataFrame:
    """Compare the order amounts of each load with all earlier ones, rejected and valid rows apart.

    A load is summarized once, in a few kilobytes below ``storage_root``.
    Later loads are compared with these summaries, not with the rows.
    """
    store = run_store(spark, storage_root, "order-amounts")
    stored = [spark.read.parquet(write_once(summarize(raw(spark, landing_dir, name), ORDERS, "monto"),
                                            f"{store.root}/summaries/pedidos/{name}")).withColumn("corrida", F.lit(i))
              for i, name in enumerate(loads, 1)]
    return compare_loads(reduce(DataFrame.unionByName, stored))


def order_history(spark: SparkSession, landing_dir: str, storage_root: str | None = None,
                  loads: tuple[str, ...] = ORDER_LOADS) -> DataFrame:
    """Every version of each valid order over the loads, with the loads that started and ended it.

    Each load writes the history that it extends, below ``storage_root``; a
    load that is there already is not run again.
    """
    store = run_store(spark, storage_root, "order-history")
    history = None
    for number, name in enumerate(loads, 1):
        extended = extend_history(history, valid_rows(raw(spark, landing_dir, name), ORDERS), list(ORDERS.key), number)
        history = spark.read.parquet(write_once(extended, f"{store.root}/history/pedidos/{number:06d}-{name}"))
    return history


def delivery_delay_forecast(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    """How late the deliveries still on their way will be, beside the delays that the later drop reports."""
    later = valid_rows(raw(spark, landing_dir, "entregas_novedades"), DELIVERIES)
    return forecast_delays(curated(spark, landing_dir, "entregas", storage_root), later)
