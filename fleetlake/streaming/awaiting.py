"""Orders that wait for their delivery, watched over two streams.

What is known of an order only ever grows: its earliest time, whether a
delivery carries it, whether it reached a final state.  So each batch of
orders and deliveries stores these facts per order, and the report merges
them.  The streams may run ahead of each other by any time, rows may repeat,
and a late delivery or final state withdraws the order from the next report,
without a join state that would have to wait for partners.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.contracts import DELIVERIES, DELIVERED, ORDERS
from fleetlake.functions.text import timestamp_from_text
from fleetlake.streaming.batches import committed_batches, write_batch_once

#: States after which no delivery is due.
FINAL_STATES = (DELIVERED, "CANCELADO")
_FACTS = "id_pedido string, fecha timestamp_ntz, cerrado boolean"


def order_facts(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per valid order or delivery row: its time, and whether it settles the order."""
    placed = orders.where(~ORDERS.broken_any()).select(
        "id_pedido", timestamp_from_text("fecha").alias("fecha"), F.coalesce(F.col("estado").isin(*FINAL_STATES), F.lit(False)).alias("cerrado"))
    carried = deliveries.where(~DELIVERIES.broken_any()).select(
        "id_pedido", F.lit(None).cast("timestamp_ntz").alias("fecha"), F.lit(True).alias("cerrado"))
    return placed.union(carried)


def _merged(facts: DataFrame) -> DataFrame:
    return facts.groupBy("id_pedido").agg(F.min("fecha").alias("fecha"), F.bool_or("cerrado").alias("cerrado"))


def start_watch(orders: DataFrame, deliveries: DataFrame, root: str, trigger: dict | None = None):
    """Store the facts of both streams batch by batch below ``root``; returns the running query."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(_merged(batch), f"{root}/facts", batch_id)

    return (order_facts(orders, deliveries).writeStream.foreachBatch(store)
            .option("checkpointLocation", f"{root}/_checkpoints/awaiting")
            .trigger(**(trigger or {"availableNow": True})).start())


def awaiting_delivery(spark: SparkSession, root: str, cutoff: datetime, wait: timedelta) -> DataFrame:
    """Orders placed ``wait`` or longer before ``cutoff`` that nothing stored so far has settled."""
    paths = [path for _, path in committed_batches(spark, f"{root}/facts")]
    facts = spark.read.schema(_FACTS).parquet(*paths) if paths else spark.createDataFrame([], _FACTS)
    latest = F.lit((cutoff - wait).isoformat(" ")).cast("timestamp_ntz")
    return _merged(facts).where((F.col("fecha") <= latest) & ~F.col("cerrado")).select("id_pedido", "fecha")
