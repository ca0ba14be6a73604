"""Order demand forecast per zone from the demand feature table.

The forecast for a day is the mean number of orders (and order value) of its
zone on the same weekday, over the whole history, with weights that halve
every few weeks of age.  Days without orders count as zero.

Orders are first reduced to one row per (zone, day); everything after that
works on this small series.  A few orders with dates years ahead would move
the end of the history, so it ends with the last day whose surroundings are
about as busy as usual.  Orders dated later are counted in the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import date_from_text

HALF_LIFE_WEEKS = 6.0
FORECAST_SCHEMA = ("zona string, dia date, pedidos_previstos double, monto_previsto double, "
                   "pedidos_posteriores bigint")


def daily_orders(features: DataFrame) -> DataFrame:
    """Orders and value per (zona, dia), over orders whose fecha has a date.

    An order counts once, however many deliveries or customer rows repeat it.
    """
    return (features.withColumn("dia", date_from_text("fecha"))
            .filter(F.col("dia").isNotNull())
            .groupBy("zona", "dia", "id_pedido").agg(F.max("monto").alias("monto"))
            .groupBy("zona", "dia")
            .agg(F.count(F.lit(1)).alias("pedidos"),
                 F.coalesce(F.sum("monto"), F.lit(0.0)).alias("monto")))


def _null_safe_left(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL (a NULL zone is a zone of its own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def calendar(zones: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from ``start`` to ``end`` for each zone."""
    return zones.select("zona", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("dia"))


def history_span(daily: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last day with at least half as many busy days within two weeks as the median day has."""
    number = F.datediff("dia", F.lit(dt.date(1970, 1, 1)))
    # One row per calendar day: few enough for a single ordered window.
    busy = (daily.select("dia").distinct()
            .select("dia", F.count("dia").over(Window.orderBy(number).rangeBetween(-14, 14)).alias("near")))
    usual = busy.agg(F.median("near")).first()[0]
    if usual is None:
        return None, None
    return tuple(busy.filter(F.col("near") >= usual / 2).agg(F.min("dia"), F.max("dia")).first())


def forecast_demand(features: DataFrame, horizon: int = 7, cutoff: dt.date | None = None) -> DataFrame:
    """Forecast orders and value per zone for the ``horizon`` days after ``cutoff``."""
    return forecast_from_daily(daily_orders(features), horizon, cutoff)


def forecast_from_daily(daily: DataFrame, horizon: int = 7, cutoff: dt.date | None = None,
                        half_life_weeks: float = HALF_LIFE_WEEKS) -> DataFrame:
    """Forecast from a (zona, dia, pedidos, monto) daily series.

    Only days up to ``cutoff`` (by default the end of the history) have an
    influence.  pedidos_posteriores counts the zone's orders dated later.
    """
    start, end = history_span(daily if cutoff is None else daily.filter(F.col("dia") <= F.lit(cutoff)))
    if end is None:
        return daily.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    cutoff = cutoff or end
    fade = 0.5 ** (1 / half_life_weeks)
    weeks = max(1, -(-((cutoff - start).days + 1) // 7))
    # Each weekday occurs once a week, so the weights of its days add up to a geometric sum.
    total = (1 - fade ** weeks) / (1 - fade)
    weight = F.pow(F.lit(fade), F.floor(F.datediff(F.lit(cutoff), "dia") / 7)) / total
    known = F.col("dia") <= F.lit(cutoff)
    profile = (daily.filter(known).groupBy("zona", F.dayofweek("dia").alias("dow"))
               .agg(F.sum(F.col("pedidos") * weight).alias("pedidos_previstos"),
                    F.sum(F.col("monto") * weight).alias("monto_previsto")))
    zones = daily.groupBy("zona").agg(F.count_if(known).alias("dias"),
                                      F.sum(F.when(~known, F.col("pedidos")).otherwise(0)).alias("pedidos_posteriores"))
    future = calendar(zones.filter("dias > 0"), cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=horizon))
    forecast = _null_safe_left(future.withColumn("dow", F.dayofweek("dia")), profile, ["zona", "dow"])
    return (_null_safe_left(forecast, zones.select("zona", "pedidos_posteriores"), ["zona"])
            .select("zona", "dia",
                    F.coalesce("pedidos_previstos", F.lit(0.0)).alias("pedidos_previstos"),
                    F.coalesce("monto_previsto", F.lit(0.0)).alias("monto_previsto"), "pedidos_posteriores"))


def backtest(daily: DataFrame, zones: DataFrame, first_day: dt.date, days: int = 28) -> DataFrame:
    """Actual and predicted orders per day and zone, learned from the days before ``first_day`` only."""
    span = calendar(zones, first_day, first_day + dt.timedelta(days=days - 1))
    predicted = forecast_from_daily(daily, days, first_day - dt.timedelta(days=1))
    return (span.join(daily.select("zona", "dia", "pedidos"), ["zona", "dia"], "left")
            .join(predicted.select("zona", "dia", "pedidos_previstos"), ["zona", "dia"], "left")
            .select("dia", "zona", F.coalesce("pedidos", F.lit(0)).alias("pedidos"),
                    F.coalesce("pedidos_previstos", F.lit(0.0)).alias("prediccion")))
