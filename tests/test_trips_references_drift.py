"""Trips, candidate references and amount drift against plain Python over the raw tables."""

import bisect
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from fleetlake import contracts as C
from fleetlake.operators import telemetry
from fleetlake.plans import loads, reports
from tests.conftest import assert_same_rows, landing, shuffles


def _trips(readings, pause):
    """Trips by walking over each vehicle's readings in time order."""
    by_vehicle = defaultdict(list)
    for r in readings:
        if r[0] is not None and r[1] is not None:
            by_vehicle[r[0]].append((r[1], r[4]))
    trips = []
    for vehicle, rows in by_vehicle.items():
        open_trip = []
        for row in sorted(rows, key=lambda x: x[0]) + [None]:
            if open_trip and (row is None or row[0] - open_trip[-1][0] >= pause):
                temps = [t for _, t in open_trip if t is not None and not math.isnan(t) and t != -99.9]
                first, last = open_trip[0][0], open_trip[-1][0]
                trips.append((vehicle, first, last, (last - first).total_seconds() / 60, len(open_trip), max(temps, default=None)))
                open_trip = []
            open_trip.append(row)
    return trips


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trips_match_a_walk_over_the_readings(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    readings = [tuple(r) for r in reports.curated(spark, landing_dir, "sensores").collect()]
    assert_same_rows(reports.vehicle_trips(spark, landing_dir).collect(), _trips(readings, timedelta(minutes=30)))


def test_trips_go_on_over_midnight_and_end_after_the_pause(spark):
    # Made-up readings: minutes after 23:00.
    start = datetime(2024, 2, 28, 23)
    minutes = [0, 29.99, 59.98, 60, 89.9, 119.9, 200, 229, 1500, 1500]
    rows = [("V", start + timedelta(minutes=m), None, None, float(i), "OK") for i, m in enumerate(minutes)]
    found = telemetry.vehicle_trips(spark.createDataFrame(rows, C.READINGS_SCHEMA))
    assert_same_rows(found.collect(), _trips(rows, timedelta(minutes=30)))
    assert [r.lecturas for r in found.orderBy("inicio").collect()] == [5, 1, 2, 2]


@pytest.mark.parametrize("hours", [0.5, 5, 50])
def test_trips_with_missing_values_repeats_and_long_pauses(spark, hours):
    # Made-up readings: hours after midnight, some of them exactly a pause away from it or from each other.
    start = datetime(2024, 2, 28)
    at = [0, 0, 0.5, 5, 9, 12, 23.5, 23.5, 23.75, 24, 24.25, 43, 48, 71, 71.6, 72, 121, 122, 171.9, 222]
    temps = [None, math.nan, -99.9, 7.5]
    rows = [("V" if i % 7 else "W", start + timedelta(hours=h), None, None, temps[i % 4], None) for i, h in enumerate(at)]
    rows += [(None, start, None, None, 1.0, "OK"), ("V", None, None, None, 1.0, "OK")]
    found = telemetry.vehicle_trips(spark.createDataFrame(rows, C.READINGS_SCHEMA), int(hours * 3600))
    assert_same_rows(found.collect(), _trips(rows, timedelta(hours=hours)))


def test_only_trips_near_midnight_are_shuffled_by_vehicle(spark):
    rows = [("V", datetime(2024, 2, 28, hour), None, None, 1.0, "OK") for hour in (0, 12, 23)]
    trips = telemetry.vehicle_trips(spark.createDataFrame(rows, C.READINGS_SCHEMA))
    assert shuffles(trips) == 2
    plan = trips._jdf.queryExecution().sparkPlan().toString()
    by_vehicle = re.split(r"Window .*specifiedwindowframe.*\], \[vehiculo#\d+\]", plan)[-1]
    assert "Filter" in by_vehicle.split("Aggregate")[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("minimum", [95, 20])
def test_references_match_a_comparison_of_all_columns(spark, data_root, folder, minimum):
    landing_dir, columns = landing(data_root, folder), {}
    for name in reports.REFERENCE_TABLES:
        rows = spark.read.parquet(f"{landing_dir}/{name}.parquet")
        for column, kind in rows.dtypes:
            if kind == "string":
                columns[f"{name}.{column}"] = Counter(r[0] for r in rows.select(column).collect() if r[0])
    expected = set()
    for a, own in columns.items():
        for b, other in columns.items():
            found, total = sum(n for v, n in own.items() if v in other), sum(own.values())
            if a != b and total and 100 * found >= minimum * total:
                expected.add((a, b, total, found, sum(v not in other for v in own)))
    assert set(map(tuple, reports.candidate_references(spark, landing_dir, minimum).collect())) == expected
    if minimum == 95 and folder == "sf0.01":
        pairs = {(a, b) for a, b, *_ in expected}
        assert ("pedidos.id_producto", "catalogo.id_producto") in pairs and ("sensores.vehiculo", "entregas.vehiculo") in pairs


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_drift_is_near_the_exact_distance(spark, data_root, tmp_path, folder):
    landing_dir = landing(data_root, folder)
    amounts = defaultdict(list)
    for run, name in enumerate(loads.ORDER_LOADS, 1):
        rows = reports.raw(spark, landing_dir, name).select("monto", C.ORDERS.broken_any().alias("bad")).collect()
        for r in rows:
            if r.monto is not None and not math.isnan(r.monto):
                amounts[run, "failed" if r.bad else "valid"].append(r.monto)
    found = {(r.corrida, r.lado): r for r in loads.order_amount_drift(spark, landing_dir, str(tmp_path)).collect()}
    assert found.keys() == amounts.keys()
    for (run, side), own in amounts.items():
        r, own = found[run, side], sorted(own)
        below, reached = bisect.bisect_left(own, r.mediana), bisect.bisect_right(own, r.mediana)
        assert r.montos == len(own) and r.mediana in own and below <= 0.53 * len(own) and reached >= 0.47 * len(own)
        before = sorted(amounts[1, side]) if run == 2 else []
        if not before:
            assert r.distancia is None
            continue
        exact = max(abs(bisect.bisect_right(own, x) / len(own) - bisect.bisect_right(before, x) / len(before)) for x in own + before)
        assert abs(r.distancia - exact) <= 0.05
    # A repeated run finds the summaries in place.
    again = loads.order_amount_drift(spark, landing_dir, str(tmp_path))
    assert {(r.corrida, r.lado): r.distancia for r in again.collect()} == {k: r.distancia for k, r in found.items()}
