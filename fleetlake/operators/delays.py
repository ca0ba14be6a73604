"""Deliveries that contradict their orders, and how late open deliveries will be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import whole_units_between
from fleetlake.functions.text import timestamp_from_text

#: A zone's or driver's own delay counts half once this many deliveries support it.
SUPPORT = 50


def state_conflicts(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders marked as delivered without a hand-over (sin_entrega), or handed over in an earlier or cancelled state (ya_entregado)."""
    handed = (deliveries.select("id_pedido", timestamp_from_text("hora_real").alias("hora_real"))
              .where("hora_real IS NOT NULL").groupBy("id_pedido").agg(F.max("hora_real").alias("hora_real")))
    done = F.col("estado") == "ENTREGADO"
    conflict = (F.when(done & F.col("hora_real").isNull(), "sin_entrega")
                .when(F.col("estado").isin("CREADO", "EN_DESPACHO", "CANCELADO") & F.col("hora_real").isNotNull(), "ya_entregado"))
    return (orders.select("id_pedido", "estado").distinct().join(handed, "id_pedido", "left")
            .select("id_pedido", "estado", conflict.alias("conflicto"), "hora_real").where("conflicto IS NOT NULL"))


def with_delay(deliveries: DataFrame) -> DataFrame:
    """Deliveries with readable times, planned and real, and the delay in whole minutes (negative if early)."""
    timed = deliveries.select("id_pedido", "zona", "conductor", timestamp_from_text("hora_programada").alias("planned"),
                              timestamp_from_text("hora_real").alias("real"))
    return timed.withColumn("delay", whole_units_between(F.col("planned"), F.col("real"), 60))


def forecast_delays(deliveries: DataFrame, later: DataFrame) -> DataFrame:
    """Forecast the delay of orders still on their way, beside the largest delay that ``later`` deliveries report.

    The forecast is the median delay of all past deliveries, moved towards the
    medians of the delivery's zone and driver as far as enough deliveries
    support them.  Medians keep single times that are years away from mattering.
    No row comes out if there is no past delivery to learn from.
    """
    timed = with_delay(deliveries)
    past = timed.where("delay IS NOT NULL")
    usual = past.agg(F.median("delay").alias("usual")).where("usual IS NOT NULL")
    open_orders = (timed.groupBy("id_pedido").agg(F.count("real").alias("arrived"), F.count("planned").alias("planned"))
                   .where("arrived = 0 AND planned > 0").select("id_pedido"))
    # A single row, so joining it to all others is no product of tables.
    rows = timed.where("planned IS NOT NULL").join(open_orders, "id_pedido", "left_semi").join(F.broadcast(usual))
    forecast = F.col("usual")
    for column in ("zona", "conductor"):
        own = past.groupBy(column).agg(F.median("delay").alias(f"{column}_median"), F.count("*").alias(f"{column}_rows"))
        rows = rows.join(own, column, "left")
        trust = F.col(f"{column}_rows") / (F.col(f"{column}_rows") + SUPPORT)
        forecast += F.coalesce((F.col(f"{column}_median") - F.col("usual")) * trust, F.lit(0.0)) / 2
    reported = with_delay(later).groupBy("id_pedido").agg(F.max("delay").alias("retraso_real"))
    return (rows.groupBy("id_pedido").agg(F.avg(forecast).alias("retraso_previsto"))
            .join(reported, "id_pedido", "left").select("id_pedido", "retraso_previsto", "retraso_real"))
