"""Silent periods and critical-temperature runs, checked against a brute-force count."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from fleetlake import contracts as C
from fleetlake.operators import telemetry
from fleetlake.plans import reports
from fleetlake.plans.curated_sql import with_curated
from tests.conftest import duck, landing


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def _brute(rows, min_hours):
    hours = defaultdict(lambda: defaultdict(lambda: [0, 0, None]))
    for veh, ts, _, _, temp, evento in rows:
        if veh is None or ts is None:
            continue
        cell = hours[veh][_hour(ts)]
        cell[0] += 1
        cell[1] += evento == "TEMP_CRITICA"
        if temp is not None:
            cell[2] = temp if cell[2] is None else max(cell[2], temp)
    gaps, runs = set(), set()
    for veh, cells in hours.items():
        ordered = sorted(cells)
        for a, b in zip(ordered, ordered[1:]):
            silent = int((b - a).total_seconds() // 3600) - 1
            if silent >= min_hours:
                gaps.add((veh, a + timedelta(hours=1), b - timedelta(hours=1), silent))
        run = []
        for h in ordered + [None]:
            if h is not None and cells[h][1] > 0 and (not run or h - run[-1] == timedelta(hours=1)):
                run.append(h)
                continue
            if run:
                temps = [cells[x][2] for x in run if cells[x][2] is not None]
                runs.add((veh, run[0], run[-1], len(run), sum(cells[x][1] for x in run),
                          max(temps) if temps else None))
            run = [h] if h is not None and cells[h][1] > 0 else []
    return gaps, runs


def test_small_made_up_vehicle(spark):
    t = datetime(2024, 3, 1, 0, 0)
    rows = [("V1", t, 1.0, 1.0, 5.0, "OK"),
            ("V1", t + timedelta(hours=1, minutes=5), 1.0, 1.0, 9.0, "TEMP_CRITICA"),
            ("V1", t + timedelta(hours=2, minutes=59), 1.0, 1.0, 11.0, "TEMP_CRITICA"),
            ("V1", t + timedelta(hours=30), 1.0, 1.0, 4.0, "OK"),
            ("V2", None, 1.0, 1.0, 4.0, "OK")]
    df = spark.createDataFrame(rows, C.READINGS_SCHEMA)
    gaps = [tuple(r) for r in telemetry.sensor_gaps(df, min_hours=24).collect()]
    assert gaps == [("V1", t + timedelta(hours=3), t + timedelta(hours=29), 27)]
    runs = [tuple(r) for r in telemetry.critical_temperature_runs(df).collect()]
    assert runs == [("V1", t + timedelta(hours=1), t + timedelta(hours=2), 2, 2, 11.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_brute_force(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    valid = duck(landing_dir).execute(with_curated("SELECT * FROM valid_sensores")).fetchall()
    gaps, runs = _brute(valid, 24)
    got_gaps = {tuple(r) for r in reports.sensor_gaps(spark, landing_dir).collect()}
    got_runs = {tuple(r) for r in reports.critical_temperature_runs(spark, landing_dir).collect()}
    assert got_gaps == gaps
    assert got_runs == runs


def _haversine(lat1, lon1, lat2, lon2):
    import math
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def _brute_jumps(rows, max_kmh):
    by_vehicle = defaultdict(list)
    for veh, ts, lat, lon, _, _ in rows:
        if veh is None or ts is None or lat is None or lon is None:
            continue
        if (lat == 0.0 and lon == 0.0) or abs(lat) > 90 or abs(lon) > 180:
            continue
        by_vehicle[veh].append((ts, lat, lon))
    out = {}
    for veh, points in by_vehicle.items():
        points.sort()
        for prev, point in zip(points, points[1:]):
            secs = (point[0] - prev[0]).total_seconds()
            if secs > 0:
                kmh = _haversine(prev[1], prev[2], point[1], point[2]) / (secs / 3600)
                legs, jumps, top = out.get((veh, point[0].date()), (0, 0, 0.0))
                out[(veh, point[0].date())] = (legs + 1, jumps + (kmh > max_kmh), max(top, kmh))
    return out


def test_leg_across_idle_days_counts(spark):
    t = datetime(2024, 3, 1, 12, 0)
    rows = [("V1", t, 4.0, -74.0, 5.0, "OK"),
            ("V1", t + timedelta(minutes=1), 4.0, -74.0, 5.0, "OK"),
            ("V1", t + timedelta(days=9), 5.0, -74.0, 5.0, "OK")]
    got = telemetry.position_jumps(spark.createDataFrame(rows, C.READINGS_SCHEMA)).collect()
    assert {r.dia.day: (r.tramos, r.saltos) for r in got} == {1: (1, 0), 10: (1, 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_position_jumps_against_brute_force(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    valid = duck(landing_dir).execute(with_curated("SELECT * FROM valid_sensores")).fetchall()
    want = _brute_jumps(valid, 150.0)
    got = {(r.vehiculo, r.dia): (r.tramos, r.saltos, r.velocidad_max_kmh)
           for r in reports.position_jumps(spark, landing_dir).collect()}
    assert set(got) == set(want)
    for key, (legs, jumps, top) in want.items():
        assert got[key][:2] == (legs, jumps), key
        assert abs(got[key][2] - top) <= 1e-6 * max(1.0, top), key
