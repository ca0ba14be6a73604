"""Zone, driver and demand indicators over the gold tables.

Every indicator is a single grouped aggregation (partial aggregation runs
map-side, so a hot zone, driver or category costs one row per task before the
shuffle).  Top-k keeps ``orderBy`` next to ``limit`` so the planner uses a
bounded top-k instead of a full sort.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.contracts import CRITICAL, DELIVERED
from fleetlake.functions.clock import whole_units_between
from fleetlake.functions.text import date_from_text, timestamp_from_text, weekend_flag


def _delivered() -> Column:
    return F.col("estado") == F.lit(DELIVERED)


def _share(part: Column, whole: Column) -> Column:
    return part.cast("double") * 100 / whole


def _zone_metrics() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_pedidos"),
        F.sum("monto").alias("ingresos_totales"),
        F.avg("monto").alias("ticket_promedio"),
        _share(F.count_if(_delivered()), F.count(F.lit(1))).alias("porcentaje_exito"),
    ]


def zone_kpis(summary: DataFrame) -> DataFrame:
    """Orders, revenue (all statuses), mean ticket and delivered share per zone, by revenue."""
    return (summary.groupBy("zona").agg(*_zone_metrics())
            .orderBy(F.desc_nulls_last("ingresos_totales"), F.asc_nulls_last("zona")))


def monthly_zone_kpis(summary: DataFrame) -> DataFrame:
    """Zone indicators per calendar month of the order date; orders without a date are left out."""
    return (summary.withColumn("_dia", date_from_text("fecha"))
            .filter(F.col("_dia").isNotNull())
            .groupBy(F.trunc("_dia", "month").alias("mes"), "zona")
            .agg(*_zone_metrics()))


def driver_totals(summary: DataFrame) -> DataFrame:
    """Delivered order count and value per driver (NULL driver is a group)."""
    return (summary.filter(_delivered())
            .groupBy("conductor")
            .agg(F.count(F.lit(1)).alias("total_entregas"),
                 F.sum("monto").alias("sum_valor_entrega")))


def top_drivers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with most delivered orders; ties by driver code, NULL last."""
    return (driver_totals(summary)
            .orderBy(F.desc("total_entregas"), F.asc_nulls_last("conductor"))
            .limit(k))


def _on_time() -> Column:
    return F.col("real").isNotNull() & F.col("programada").isNotNull() & \
        (F.col("real") <= F.col("programada"))


def delivery_punctuality_by_zone(delivered: DataFrame) -> DataFrame:
    """On-time share and mean signed delay per delivery zone and planned ISO weekday.

    dia_semana is 1 (Monday) to 7 (Sunday) of the planned time, NULL when it
    is missing; pct_a_tiempo counts missing times as late and is rounded to 2
    decimals; promedio_retraso_min averages whole minutes over rows with both
    times.
    """
    iso_weekday = (F.dayofweek(F.to_date("programada")) + 5) % 7 + 1
    minutes = whole_units_between(F.col("programada"), F.col("real"), 60)
    return (delivered.groupBy("zona_entrega", iso_weekday.alias("dia_semana"))
            .agg(F.count(F.lit(1)).alias("entregas"),
                 F.count_if(_on_time()).alias("_a_tiempo"),
                 F.avg(minutes.cast("double")).alias("promedio_retraso_min"))
            .select("zona_entrega", "dia_semana", "entregas",
                    F.round(_share(F.col("_a_tiempo"), F.col("entregas")), 2).alias("pct_a_tiempo"),
                    "promedio_retraso_min"))


def driver_on_time(delivered: DataFrame) -> DataFrame:
    """Percent of each driver's delivered orders handed over no later than planned.

    A missing or unreadable time counts as not on time.  Rounded half away
    from zero to 2 decimals.
    """
    return (delivered.groupBy("conductor")
            .agg(F.count(F.lit(1)).alias("total_entregas"),
                 F.count_if(_on_time()).alias("_a_tiempo"))
            .select("conductor", "total_entregas",
                    F.round(_share(F.col("_a_tiempo"), F.col("total_entregas")), 2)
                    .alias("pct_on_time")))


def driver_delay(delivered: DataFrame) -> DataFrame:
    """Mean signed delay in whole minutes (truncated toward zero) per driver."""
    minutes = whole_units_between(F.col("programada"), F.col("real"), 60)
    return (delivered.groupBy("conductor")
            .agg(F.avg(minutes.cast("double")).alias("promedio_retraso_min")))


def zone_disagreements(pairs: DataFrame) -> DataFrame:
    """Orders whose delivery zone differs from the customer's zone, per zone pair."""
    return (pairs.filter(~F.col("zona_cliente").eqNullSafe(F.col("zona_entrega")))
            .groupBy("zona_cliente", "zona_entrega")
            .agg(F.count(F.lit(1)).alias("pedidos")))


def segment_zone_demand(features: DataFrame) -> DataFrame:
    """Order count, value and mean ticket per customer zone and segment."""
    return (features.groupBy("zona", "tipo_cliente")
            .agg(F.count(F.lit(1)).alias("pedidos"),
                 F.sum("monto").alias("monto_total"),
                 F.avg("monto").alias("ticket_promedio")))


def daily_demand_by_zone_category(features: DataFrame) -> DataFrame:
    """Daily order count and value per zone and category; orders without a date are left out."""
    return (features.withColumn("dia", date_from_text("fecha"))
            .filter(F.col("dia").isNotNull())
            .groupBy("dia", "zona", "categoria")
            .agg(F.count(F.lit(1)).alias("pedidos"), F.sum("monto").alias("monto_total"))
            .withColumn("es_fin_de_semana", weekend_flag("dia"))
            .select("dia", "zona", "categoria", "pedidos", "monto_total", "es_fin_de_semana"))


def weekend_demand_by_category(features: DataFrame) -> DataFrame:
    """Weekend versus weekday orders and value per category, with each side's share.

    The share is computed over the already aggregated rows (at most two per
    category), so the window holds a bounded number of rows per partition.
    """
    per_side = (features.filter(F.col("es_fin_de_semana").isNotNull())
                .groupBy("categoria", "es_fin_de_semana")
                .agg(F.count(F.lit(1)).alias("pedidos"), F.sum("monto").alias("monto_total")))
    total = F.sum("pedidos").over(Window.partitionBy("categoria"))
    return per_side.withColumn("share_pct", _share(F.col("pedidos"), total))


def vehicle_critical_readings(readings: DataFrame) -> DataFrame:
    """Per vehicle: readings, critical readings, their percent and the highest temperature."""
    critical = F.col("evento") == F.lit(CRITICAL)
    return (readings.groupBy("vehiculo")
            .agg(F.count(F.lit(1)).alias("lecturas"),
                 F.count_if(critical).alias("criticas"),
                 F.max("temperatura").alias("temp_max"))
            .select("vehiculo", "lecturas", "criticas",
                    _share(F.col("criticas"), F.col("lecturas")).alias("pct_criticas"),
                    "temp_max"))


def hour_of(ts: Column) -> Column:
    """The whole hour at or before a ``timestamp_ntz``, computed without any time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Readings, critical readings and top temperature per vehicle and hour."""
    critical = F.col("evento") == F.lit(CRITICAL)
    return (readings.filter(F.col("timestamp").isNotNull())
            .groupBy("vehiculo", hour_of(F.col("timestamp")).alias("hora"))
            .agg(F.count(F.lit(1)).alias("lecturas"),
                 F.count_if(critical).alias("criticas"),
                 F.max("temperatura").alias("temp_max")))


def stale_deliveries(deliveries: DataFrame, as_of: datetime, min_hours: int = 24) -> DataFrame:
    """Deliveries still without an actual hand-over time ``min_hours`` or more after their plan.

    A delivery is pending when its actual time is missing or unreadable and
    its planned time reads as a timestamp at least ``min_hours`` hours
    before ``as_of``.  One row per (zona, conductor): pending deliveries, the
    oldest planned time and how many whole hours it lies before ``as_of``.
    """
    # as text cast to timestamp_ntz: a datetime literal would pick up a time zone
    ref = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    planned = timestamp_from_text("hora_programada")
    pending = (deliveries
               .withColumn("_plan", planned)
               .filter(timestamp_from_text("hora_real").isNull() & F.col("_plan").isNotNull())
               .filter(F.col("_plan") <= ref - F.make_dt_interval(hours=F.lit(min_hours))))
    return (pending.groupBy("zona", "conductor")
            .agg(F.count(F.lit(1)).alias("pendientes"),
                 F.min("_plan").alias("programada_mas_antigua"))
            .withColumn("horas_retraso_max",
                        whole_units_between(F.col("programada_mas_antigua"), ref, 3600)))


def customer_activity(orders: DataFrame) -> DataFrame:
    """Orders and value per customer and calendar month, with months since the previous
    month in which the customer ordered (NULL for the first).

    Orders are first reduced to one row per customer and month (map-side
    partial aggregation, so a customer with a large share of the orders
    costs one row per task and month); the window then runs over those
    monthly rows only.
    """
    monthly = (orders.withColumn("_dia", date_from_text("fecha"))
               .filter(F.col("_dia").isNotNull() & F.col("id_cliente").isNotNull())
               .groupBy("id_cliente", F.trunc("_dia", "month").alias("mes"))
               .agg(F.count(F.lit(1)).alias("pedidos"), F.sum("monto").alias("monto_total")))
    index = F.year("mes") * 12 + F.month("mes")
    previous = F.lag(index).over(Window.partitionBy("id_cliente").orderBy("mes"))
    return monthly.withColumn("meses_desde_anterior", (index - previous).cast("int"))


def category_mix(features: DataFrame) -> DataFrame:
    """Distinct orders per month, customer zone and product category, and their share of the zone's month.

    Orders without a date are left out; a missing zone or category is a group
    of its own.  An order counts once per category, however many deliveries it has.
    """
    orders = (features.withColumn("_dia", date_from_text("fecha")).filter(F.col("_dia").isNotNull())
              .select(F.trunc("_dia", "month").alias("mes"), "zona", "categoria", "id_pedido").distinct()
              .groupBy("mes", "zona", "categoria").agg(F.count("id_pedido").alias("pedidos")))
    return orders.withColumn("share_pct", _share(F.col("pedidos"), F.sum("pedidos").over(Window.partitionBy("mes", "zona"))))


def delivery_days(orders: DataFrame, products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Calendar days from order to hand-over per delivery service.

    pedidos counts the distinct delivered orders per service and number of
    days; pct_acumulado is the share handed over within that many days.
    """
    days = F.datediff(date_from_text("hora_real"), date_from_text("fecha"))
    counted = (orders.filter(_delivered()).select("id_pedido", "id_producto", "fecha")
               .join(products.select("id_producto", "tipo_entrega"), "id_producto")
               .join(deliveries.select("id_pedido", "hora_real"), "id_pedido")
               .select("tipo_entrega", days.alias("dias"), "id_pedido").filter(F.col("dias").isNotNull()).distinct()
               .groupBy("tipo_entrega", "dias").agg(F.count(F.lit(1)).alias("pedidos")))
    service = Window.partitionBy("tipo_entrega")
    return counted.withColumn("pct_acumulado", _share(
        F.sum("pedidos").over(service.orderBy("dias")), F.sum("pedidos").over(service)))
