"""Temperature excursions, cold-chain hand-overs, category mix and delivery days."""

import math
from collections import defaultdict
from datetime import date, datetime, time, timedelta

import pytest

from fleetlake import contracts as C
from fleetlake.operators import kpis, telemetry
from fleetlake.plans import reports
from fleetlake.plans.curated_sql import with_curated
from tests.conftest import duck, landing, shuffles


def _excursions(rows, limit):
    held = defaultdict(dict)
    for veh, ts, _, _, temp, _ in rows:
        if veh is not None and ts is not None and temp is not None and not math.isnan(temp) and temp != -99.9:
            held[veh][ts] = max(temp, held[veh].get(ts, temp))
    out = defaultdict(lambda: [0.0, -math.inf])
    for veh, temps in held.items():
        times = sorted(temps)
        for start, end in zip(times, times[1:]):
            at = start
            while temps[start] > limit and at < end:
                until = min(end, datetime.combine(at.date() + timedelta(days=1), time()))
                cell = out[veh, at.date()]
                cell[0] += (until - at).total_seconds() / 60
                cell[1] = max(cell[1], temps[start])
                at = until
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_excursions_against_brute_force(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    want = _excursions(duck(landing_dir).execute(with_curated("SELECT * FROM valid_sensores")).fetchall(), 8.0)
    got = {(r.vehiculo, r.dia): (r.minutos_sobre_limite, r.temp_max)
           for r in reports.vehicle_temperature_excursion_minutes(spark, landing_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k][0] - want[k][0]) < 1e-6 and got[k][1] == want[k][1] for k in want)


def test_excursions_shuffle_readings_by_slot_once(spark):
    readings = spark.createDataFrame([("V1", datetime(2024, 3, 1, 12, m), 1.0, 1.0, 9.0, "OK") for m in (0, 1, 30)],
                                     C.READINGS_SCHEMA)
    # By time of reading, by slot, by vehicle, and by vehicle and day.
    assert shuffles(telemetry.temperature_excursions(readings)) == 4


def test_excursions_with_missing_values_and_repeats(spark):
    t = datetime(2024, 3, 1, 23, 50)
    at = [(0, 9.0), (0, 9.0), (0, 3.0), (4, None), (4, math.nan), (5, -99.9), (6, 10.0), (12, 2.0), (90, 12.0), (95, 8.0), (None, 50.0)]
    readings = [("V1", None if m is None else t + timedelta(minutes=m), None, None, temp, None) for m, temp in at]
    readings += [(None, t, None, None, 20.0, "OK"), ("V2", t, None, None, 20.0, "OK")]
    found = telemetry.temperature_excursions(spark.createDataFrame(readings, C.READINGS_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("V1", date(2024, 3, 1), 10.0, 10.0), ("V1", date(2024, 3, 2), 7.0, 12.0)]
    assert telemetry.temperature_excursions(spark.createDataFrame([], C.READINGS_SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_readings_against_brute_force(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    seen = defaultdict(list)
    for veh, ts, _, _, temp, event in duck(landing_dir).execute(with_curated("SELECT * FROM valid_sensores")).fetchall():
        if veh is not None and ts is not None:
            seen[veh].append((ts, temp, event))
    got = reports.cold_chain_handovers(spark, landing_dir).collect()
    assert got and len({r[:3] for r in got}) == len(got)
    for r in got:
        before = [x for x in seen[r.vehiculo] if x[0] <= r.hora_entrega]
        last = max((x[0] for x in before), default=None)
        temps = [x[1] for x in before if x[0] == last and x[1] is not None and not math.isnan(x[1])]
        critical = any(x[2] == "TEMP_CRITICA" for x in before if x[0] == last) if before else None
        assert (r.hora_lectura, r.temperatura, r.critica) == (last, max(temps, default=None), critical)


def test_reading_at_the_moment_of_hand_over_counts(spark):
    t = datetime(2024, 3, 1, 12, 0)
    readings = spark.createDataFrame([("V1", t, 1.0, 1.0, 5.0, "OK"), ("V1", t, 1.0, 1.0, 9.0, "TEMP_CRITICA"),
                                      ("V1", t + timedelta(minutes=1), 1.0, 1.0, 3.0, "OK")], C.READINGS_SCHEMA)
    events = spark.createDataFrame([("A", "V1", t), ("B", "V1", t - timedelta(seconds=1)), ("C", "V1", t + timedelta(days=3))],
                                   "id_pedido string, vehiculo string, hora_entrega timestamp_ntz")
    got = {r.id_pedido: r[3:] for r in telemetry.last_readings(events, readings).collect()}
    assert got == {"A": (t, 9.0, True), "B": (None, None, None), "C": (t + timedelta(minutes=1), 3.0, False)}


def test_last_readings_shuffle_rows_by_slot_once(spark):
    t = datetime(2024, 3, 1, 12, 0)
    readings = spark.createDataFrame([("V1", t, 1.0, 1.0, 5.0, "OK")], C.READINGS_SCHEMA)
    events = spark.createDataFrame([("A", "V1", t)], "id_pedido string, vehiculo string, hora_entrega timestamp_ntz")
    # By time of reading, by slot and by vehicle.
    assert shuffles(telemetry.last_readings(events, readings)) == 3


def test_last_readings_with_missing_values_and_repeats(spark):
    t = datetime(2024, 3, 1, 12, 0)
    readings = [("V1", t, 1.0, 1.0, 5.0, None), ("V1", t, 1.0, 1.0, 5.0, None), ("V1", None, 1.0, 1.0, 7.0, "OK"),
                (None, t, 1.0, 1.0, 8.0, "OK"), ("V2", t, None, None, None, "TEMP_CRITICA"), ("V2", t, None, None, math.nan, "OK")]
    later = t + timedelta(minutes=9)
    events = [("A", "V1", later), ("A", "V1", later), ("B", "V1", None), ("C", None, t), (None, "V2", later + timedelta(hours=1)),
              ("D", "V3", t)]
    schema = "id_pedido string, vehiculo string, hora_entrega timestamp_ntz"
    found = telemetry.last_readings(spark.createDataFrame(events, schema), spark.createDataFrame(readings, C.READINGS_SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("A", "V1", later, t, 5.0, False)] * 2 + [(None, "V2", later + timedelta(hours=1), t, None, True),
                                                   ("D", "V3", t, None, None, None)], key=str)
    none = telemetry.last_readings(spark.createDataFrame(events, schema), spark.createDataFrame([], C.READINGS_SCHEMA))
    assert sorted(r.id_pedido for r in none.collect() if r.hora_lectura is None and r.id_pedido) == ["A", "A", "D"]


def test_category_mix_counts_orders_once(spark):
    features = spark.createDataFrame(
        [("1", "2024-03-01", "Sur", "Ropa"), ("1", "2024-03-01", "Sur", "Ropa"), ("2", "2024-03-09", "Sur", None),
         ("3", "2024-03-31 10:00:00", "Sur", "Ropa"), ("4", "31/03/2024", "Sur", "Ropa"), ("5", "2024-04-01", None, "Ropa")],
        "id_pedido string, fecha string, zona string, categoria string")
    got = {tuple(r[:4]): r.share_pct for r in kpis.category_mix(features).collect()}
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    assert got == {(march, "Sur", "Ropa", 2): pytest.approx(200 / 3), (march, "Sur", None, 1): pytest.approx(100 / 3),
                   (april, None, "Ropa", 1): 100.0}


def test_delivery_days_accumulate(spark):
    orders = spark.createDataFrame([("1", "P", "2024-03-01", "ENTREGADO"), ("2", "P", "2024-03-01", "ENTREGADO"),
                                    ("3", "P", "2024-03-01", "CREADO")], "id_pedido string, id_producto string, fecha string, estado string")
    products = spark.createDataFrame([("P", "Same Day")], "id_producto string, tipo_entrega string")
    deliveries = spark.createDataFrame([("1", "2024-03-01 20:00:00"), ("1", "2024-03-01T21:00:00"), ("2", "2024-03-04"),
                                        ("2", None), ("3", "2024-03-02")], "id_pedido string, hora_real string")
    got = sorted(tuple(r) for r in kpis.delivery_days(orders, products, deliveries).collect())
    assert got == [("Same Day", 0, 1, 50.0), ("Same Day", 3, 1, 100.0)]
