"""Vehicle telemetry over hours: silent periods and runs of critical temperature.

Readings are first reduced to one row per (vehicle, hour) with a grouped
aggregation (map-side partial aggregation, so a vehicle that sends a large
share of all readings costs one row per task and hour).  The per-vehicle
windows then run over hourly rows only: a vehicle holds at most 24 rows per
day of data, however many readings it sent, so no window partition grows
with the reading volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.contracts import CRITICAL
from fleetlake.functions.clock import elapsed_seconds
from fleetlake.operators.kpis import hour_of

EPOCH = "1970-01-01"


def _hour_index(hora):
    """Whole hours since 1970-01-01 00:00 of a zone-free hour timestamp (no time zone involved)."""
    days = F.datediff(F.to_date(hora), F.lit(EPOCH).cast("date")).cast("long")
    return days * 24 + F.hour(hora)


def hourly_activity(readings: DataFrame) -> DataFrame:
    """One row per vehicle and hour with readings: counts, critical counts and top temperature."""
    return (readings.filter(F.col("vehiculo").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("vehiculo", hour_of(F.col("timestamp")).alias("hora"))
            .agg(F.count(F.lit(1)).alias("lecturas"),
                 F.count_if(F.col("evento") == F.lit(CRITICAL)).alias("criticas"),
                 F.max("temperatura").alias("temp_max"))
            .withColumn("_h", _hour_index(F.col("hora"))))


def sensor_gaps(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Silent periods of each vehicle: runs of at least ``min_hours`` whole hours without a
    reading, between two hours that have readings.

    desde and hasta are the first and last silent hour; horas is their number.
    """
    hours = hourly_activity(readings).select("vehiculo", "hora", "_h")
    w = Window.partitionBy("vehiculo").orderBy("_h")
    nxt = hours.withColumn("_next_h", F.lead("_h").over(w))
    silent = F.col("_next_h") - F.col("_h") - 1
    return (nxt.filter(silent >= min_hours)
            .select("vehiculo",
                    (F.col("hora") + F.make_dt_interval(hours=F.lit(1))).alias("desde"),
                    (F.col("hora") + F.make_dt_interval(hours=silent.cast("int"))).alias("hasta"),
                    silent.alias("horas")))


def critical_temperature_runs(readings: DataFrame) -> DataFrame:
    """Runs of consecutive hours in which a vehicle reported a critical temperature.

    Hours are consecutive when they follow each other with no hour between;
    each run gives its first and last hour, its length in hours, the
    critical readings in it and the highest temperature seen.
    """
    critical = hourly_activity(readings).filter(F.col("criticas") > 0)
    w = Window.partitionBy("vehiculo").orderBy("_h")
    islands = critical.withColumn("_run", F.col("_h") - F.row_number().over(w))
    return (islands.groupBy("vehiculo", "_run")
            .agg(F.min("hora").alias("desde"), F.max("hora").alias("hasta"),
                 F.count(F.lit(1)).alias("horas"),
                 F.sum("criticas").alias("lecturas_criticas"),
                 F.max("temp_max").alias("temp_max"))
            .drop("_run"))


# Sentinel the sensors send instead of a temperature reading.
TEMPERATURE_SENTINEL = -99.9
# Position the sensors send when they have no fix.
NO_FIX_LATITUDE, NO_FIX_LONGITUDE = 0.0, 0.0


def reading_anomalies(readings: DataFrame) -> DataFrame:
    """Per vehicle and day: readings and how many carry each kind of suspect value.

    sin_posicion: latitude or longitude missing; posicion_cero: exactly (0, 0);
    fuera_de_rango: latitude outside [-90, 90] or longitude outside
    [-180, 180] (999 included); temperatura_faltante: NULL temperature;
    temperatura_centinela: the -99.9 sentinel.  Readings without vehicle or
    time are left out.
    """
    lat, lon, temp = F.col("latitud"), F.col("longitud"), F.col("temperatura")
    return (readings.filter(F.col("vehiculo").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("vehiculo", F.to_date("timestamp").alias("dia"))
            .agg(F.count(F.lit(1)).alias("lecturas"),
                 F.count_if(lat.isNull() | lon.isNull()).alias("sin_posicion"),
                 F.count_if((lat == NO_FIX_LATITUDE) & (lon == NO_FIX_LONGITUDE)).alias("posicion_cero"),
                 F.count_if((F.abs(lat) > 90) | (F.abs(lon) > 180)).alias("fuera_de_rango"),
                 F.count_if(temp.isNull()).alias("temperatura_faltante"),
                 F.count_if(temp == TEMPERATURE_SENTINEL).alias("temperatura_centinela")))


EARTH_RADIUS_KM = 6371.0


def _distance_km(lat1, lon1, lat2, lon2):
    """Great-circle (haversine) distance between two positions in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + \
        F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _slot(ts: Column) -> Column:
    """Number of the ten minutes that hold a zone-free timestamp."""
    return _hour_index(ts) * 6 + F.floor(F.minute(ts) / 10)


def _consecutive(readings: DataFrame) -> DataFrame:
    """Pair each reading ``_to`` (a struct that opens with timestamp) with the vehicle's one before, ``_from``.

    Readings are paired within slots of ten minutes.  A slot's first reading
    gets its predecessor from the vehicle's slot before, through a window over
    one row per slot.  So no task sorts all raw readings of a vehicle.  Both
    steps read one shuffle of the readings, dealt by vehicle and slot.
    """
    slotted = (readings.select("vehiculo", "_to", _slot(F.col("_to.timestamp")).alias("_slot"))
               .repartition("vehiculo", "_slot"))
    within = Window.partitionBy("vehiculo", "_slot").orderBy("_to")
    inside = slotted.select("vehiculo", F.lag("_to").over(within).alias("_from"), "_to")
    slots = slotted.groupBy("vehiculo", "_slot").agg(F.min("_to").alias("_to"), F.max("_to").alias("_last"))
    between = slots.select(
        "vehiculo", F.lag("_last").over(Window.partitionBy("vehiculo").orderBy("_to")).alias("_from"), "_to")
    return inside.unionByName(between).filter(F.col("_from").isNotNull())


def position_jumps(readings: DataFrame, max_kmh: float = 150.0) -> DataFrame:
    """Per vehicle and day: consecutive readings whose implied speed exceeds ``max_kmh``.

    Only readings with a plausible position (both coordinates present, not
    (0, 0), within [-90, 90] x [-180, 180]) take part.  Consecutive means
    next in time for the same vehicle, however long it was silent; a leg
    counts for the day on which it ends.  Pairs with the same time are skipped.
    """
    lat, lon = F.col("latitud"), F.col("longitud")
    plausible = (readings
                 .filter(F.col("vehiculo").isNotNull() & F.col("timestamp").isNotNull())
                 .filter(lat.isNotNull() & lon.isNotNull())
                 .filter(~((lat == NO_FIX_LATITUDE) & (lon == NO_FIX_LONGITUDE)))
                 .filter((F.abs(lat) <= 90) & (F.abs(lon) <= 180))
                 .select("vehiculo", F.struct("timestamp", "latitud", "longitud").alias("_to")))
    seconds = elapsed_seconds(F.col("_from.timestamp"), F.col("_to.timestamp"))
    km = _distance_km(F.col("_from.latitud"), F.col("_from.longitud"), F.col("_to.latitud"), F.col("_to.longitud"))
    return (_consecutive(plausible)
            .filter(seconds > 0)
            .withColumn("_kmh", km / (seconds.cast("double") / 3600))
            .groupBy("vehiculo", F.to_date("_to.timestamp").alias("dia"))
            .agg(F.count(F.lit(1)).alias("tramos"),
                 F.count_if(F.col("_kmh") > max_kmh).alias("saltos"),
                 F.max("_kmh").alias("velocidad_max_kmh")))


def temperature_excursions(readings: DataFrame, limit: float = 8.0) -> DataFrame:
    """Minutes per vehicle and day during which the cargo was warmer than ``limit`` degrees.

    A temperature holds until the vehicle's next measurement, however long
    that takes, and the last one for no time.  Of several at one time the
    highest counts.  Periods are split at midnight; days without time above
    the limit are absent.
    """
    temp = F.col("temperatura")
    measured = (readings.filter(F.col("vehiculo").isNotNull() & F.col("timestamp").isNotNull())
                .filter(temp.isNotNull() & ~F.isnan(temp) & (temp != TEMPERATURE_SENTINEL))
                .groupBy("vehiculo", "timestamp").agg(F.max(temp).alias("temperatura"))
                .select("vehiculo", F.struct("timestamp", "temperatura").alias("_to")))
    start, end = F.col("_from.timestamp"), F.col("_to.timestamp")
    warm = (_consecutive(measured).filter(F.col("_from.temperatura") > limit)
            .select("vehiculo", F.col("_from.temperatura").alias("temperatura"), start.alias("_start"), end.alias("_end"),
                    F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("dia")))
    seconds = elapsed_seconds(F.greatest("_start", F.col("dia").cast("timestamp_ntz")),
                              F.least("_end", F.date_add("dia", 1).cast("timestamp_ntz")))
    return (warm.withColumn("_seconds", seconds).filter(F.col("_seconds") > 0)
            .groupBy("vehiculo", "dia")
            .agg((F.sum("_seconds").cast("double") / 60).alias("minutos_sobre_limite"),
                 F.max("temperatura").alias("temp_max")))


def last_readings(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Add to each event what its vehicle's sensor last reported at or before ``hora_entrega``.

    ``events`` has vehiculo and hora_entrega.  Adds hora_lectura, temperatura
    (the highest at that time, NULL without a measurement) and critica
    (whether any reading at that time was critical); all are NULL without a
    reading.  As in :func:`_consecutive`, the search runs within slots of ten
    minutes and then over one row per slot.  Both read one shuffle of the rows,
    dealt by vehicle and slot.
    """
    temp = F.col("temperatura")
    seen = (readings.filter(F.col("vehiculo").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("vehiculo", F.col("timestamp").alias("_at"))
            .agg(F.max(F.when(~F.isnan(temp), temp)).alias("temperatura"),
                 F.coalesce(F.max(F.col("evento") == F.lit(CRITICAL)), F.lit(False)).alias("critica")))
    asked = events.select("vehiculo", F.col("hora_entrega").alias("_at"), F.struct(*events.columns).alias("_event"))
    rows = (seen.unionByName(asked, allowMissingColumns=True).withColumn("_slot", _slot(F.col("_at")))
            .filter(F.col("vehiculo").isNotNull() & F.col("_slot").isNotNull()).repartition("vehiculo", "_slot"))
    reading = F.when(F.col("_event").isNull(), F.struct(F.col("_at").alias("hora_lectura"), "temperatura", "critica"))
    so_far = (Window.partitionBy("vehiculo", "_slot").orderBy("_at", F.col("_event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = (rows.withColumn("_seen", F.last(reading, ignorenulls=True).over(so_far))
              .filter(F.col("_event").isNotNull()))
    earlier = Window.partitionBy("vehiculo").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (rows.groupBy("vehiculo", "_slot").agg(F.max(reading).alias("_last"), F.count("_event").alias("_asked"))
             .withColumn("_before", F.last("_last", ignorenulls=True).over(earlier))
             .filter(F.col("_asked") > 0).select("vehiculo", "_slot", "_before"))
    return (inside.join(slots, ["vehiculo", "_slot"])
            .withColumn("_seen", F.coalesce("_seen", "_before")).select("_event.*", "_seen.*"))


def _joined(sessions: DataFrame, pause: Column, *keys: str) -> DataFrame:
    """Join the sessions of equal ``keys`` that have less than ``pause`` between one and the next."""
    in_order = Window.partitionBy(*keys).orderBy("inicio")
    starts = F.coalesce((F.lag("fin").over(in_order) + pause <= F.col("inicio")).cast("int"), F.lit(1))
    return (sessions.withColumn("_starts", starts).withColumn("_trip", F.sum("_starts").over(in_order))
            .groupBy(*keys, "_trip")
            .agg(F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), F.sum("lecturas").alias("lecturas"), F.max("temp_max").alias("temp_max"))
            .drop("_trip"))


def vehicle_trips(readings: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Trips of each vehicle: readings with less than ``pause_seconds`` between one and the next.

    Sessions are first formed within each vehicle and day, so that a vehicle
    with very many readings is spread over its days.  Only those less than a
    pause away from midnight can go on in another day; they are joined
    afterwards, when few rows are left.
    """
    temperature = F.col("temperatura")
    measured = F.when(~F.isnan(temperature) & (temperature != TEMPERATURE_SENTINEL), temperature)
    single = (readings.select("vehiculo", F.to_date("timestamp").alias("dia"), F.col("timestamp").alias("inicio"), measured.alias("temp_max"))
              .where("vehiculo IS NOT NULL AND dia IS NOT NULL")
              .repartition("vehiculo", "dia").withColumns({"fin": F.col("inicio"), "lecturas": F.lit(1)}))
    pause = F.make_dt_interval(secs=F.lit(pause_seconds))
    sessions = _joined(single, pause, "vehiculo", "dia")
    near_midnight = ((F.col("inicio") < F.col("dia").cast("timestamp_ntz") + pause)
                     | (F.col("fin") + pause > F.date_add("dia", 1).cast("timestamp_ntz")))
    trips = (sessions.where(~near_midnight).drop("dia")
             .unionByName(_joined(sessions.where(near_midnight).drop("dia"), pause, "vehiculo")))
    return trips.select("vehiculo", "inicio", "fin", (elapsed_seconds(F.col("inicio"), F.col("fin")).cast("double") / 60).alias("minutos"),
                        "lecturas", "temp_max")
