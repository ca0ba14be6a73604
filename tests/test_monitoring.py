"""Reading anomalies and stale deliveries, checked against brute-force counts."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from fleetlake import contracts as C
from fleetlake.operators import kpis, telemetry
from fleetlake.plans import reports
from fleetlake.plans.curated_sql import with_curated
from tests.conftest import duck, landing


def _parse(text):
    if text is None:
        return None
    t = text.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            if len(t) in (10, 19):
                return datetime.strptime(t, fmt)
        except ValueError:
            continue
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reading_anomalies(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    rows = duck(landing_dir).execute(with_curated("SELECT * FROM valid_sensores")).fetchall()
    want = defaultdict(lambda: [0] * 6)
    for veh, ts, lat, lon, temp, _ in rows:
        if veh is None or ts is None:
            continue
        c = want[(veh, ts.date())]
        c[0] += 1
        c[1] += lat is None or lon is None
        c[2] += lat == 0.0 and lon == 0.0
        c[3] += (lat is not None and abs(lat) > 90) or (lon is not None and abs(lon) > 180)
        c[4] += temp is None
        c[5] += temp == -99.9
    got = {(r[0], r[1]): list(r[2:]) for r in reports.reading_anomalies(spark, landing_dir).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stale_deliveries(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    rows = duck(landing_dir).execute(with_curated("SELECT * FROM valid_entregas")).fetchall()
    plans = [_parse(r[1]) for r in rows]
    as_of = max(p for p in plans if p is not None)
    want = defaultdict(list)
    for (_, _, real, zona, conductor, _), plan in zip(rows, plans):
        if plan is not None and _parse(real) is None and plan <= as_of - timedelta(hours=24):
            want[(zona, conductor)].append(plan)
    got = {(r.zona, r.conductor): (r.pendientes, r.programada_mas_antigua, r.horas_retraso_max)
           for r in reports.stale_deliveries(spark, landing_dir).collect()}
    assert got == {k: (len(v), min(v), int((as_of - min(v)).total_seconds() // 3600))
                   for k, v in want.items()}


def test_small_made_up_cases(spark):
    deliveries = spark.createDataFrame([
        ("O1", "2024-01-01 08:00:00", None, "Norte", "D1", "V1"),
        ("O2", "2024-01-01 07:00:00", "sin entregar", "Norte", "D1", "V1"),
        ("O3", "2024-01-02 07:00:00", None, "Norte", "D1", "V1"),
        ("O4", "2024-01-01 08:00:00", "2024-01-01 09:00:00", "Sur", "D2", "V2"),
        ("O5", "31/12/2023", None, "Sur", "D2", "V2"),
    ], C.DELIVERIES_SCHEMA)
    got = [tuple(r) for r in kpis.stale_deliveries(deliveries, datetime(2024, 1, 2, 8), 24).collect()]
    assert got == [("Norte", "D1", 2, datetime(2024, 1, 1, 7), 25)]
    readings = spark.createDataFrame([
        ("V1", datetime(2024, 1, 1, 1), 0.0, 0.0, -99.9, "OK"),
        ("V1", datetime(2024, 1, 1, 2), 999.0, 999.0, None, "OK"),
        ("V1", datetime(2024, 1, 1, 3), None, -74.0, 4.0, "OK"),
    ], C.READINGS_SCHEMA)
    row = telemetry.reading_anomalies(readings).first()
    assert tuple(row)[2:] == (3, 1, 1, 1, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_punctuality_by_zone(spark, data_root, folder):
    import math
    landing_dir = landing(data_root, folder)
    rows = duck(landing_dir).execute(with_curated("""
        SELECT e.zona, e.hora_programada, e.hora_real
        FROM valid_pedidos p JOIN valid_clientes c ON p.id_cliente = c.id_cliente
        LEFT JOIN valid_entregas e ON p.id_pedido = e.id_pedido
        WHERE p.estado = 'ENTREGADO'""")).fetchall()
    groups = defaultdict(lambda: [0, 0, []])
    for zona, plan_text, real_text in rows:
        plan, real = _parse(plan_text), _parse(real_text)
        g = groups[(zona, plan.isoweekday() if plan else None)]
        g[0] += 1
        if plan and real:
            g[1] += real <= plan
            secs = (real - plan).total_seconds()
            g[2].append(int(secs / 60))
    got = {(r.zona_entrega, r.dia_semana): r for r in
           reports.delivery_punctuality_by_zone(spark, landing_dir).collect()}
    assert set(got) == set(groups)
    for key, (n, on_time, delays) in groups.items():
        r = got[key]
        assert r.entregas == n
        assert math.isclose(r.pct_a_tiempo, round(on_time * 100 / n + 1e-12, 2), abs_tol=1e-9)
        if delays:
            assert math.isclose(r.promedio_retraso_min, sum(delays) / len(delays), rel_tol=1e-12)
        else:
            assert r.promedio_retraso_min is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_activity(spark, data_root, folder):
    import math
    landing_dir = landing(data_root, folder)
    rows = duck(landing_dir).execute(with_curated(
        "SELECT id_cliente, fecha, monto FROM valid_pedidos")).fetchall()
    months = defaultdict(lambda: [0, None])
    for cliente, fecha, monto in rows:
        text = (fecha or "").strip()
        try:
            day = datetime.strptime(text[:10], "%Y-%m-%d").date()
        except ValueError:
            continue
        if len(text) > 10 and text[10] not in " T":
            continue
        cell = months[(cliente, day.replace(day=1))]
        cell[0] += 1
        if monto is not None:
            cell[1] = monto if cell[1] is None else cell[1] + monto
    got = {(r.id_cliente, r.mes): r for r in reports.customer_activity(spark, landing_dir).collect()}
    assert set(got) == set(months)
    by_customer = defaultdict(list)
    for cliente, mes in months:
        by_customer[cliente].append(mes)
    for cliente, ms in by_customer.items():
        ms.sort()
        for i, mes in enumerate(ms):
            r = got[(cliente, mes)]
            assert r.pedidos == months[(cliente, mes)][0]
            want_total = months[(cliente, mes)][1]
            assert (r.monto_total is None) == (want_total is None)
            if want_total is not None:
                assert math.isclose(r.monto_total, want_total, rel_tol=1e-9)
            gap = None if i == 0 else (mes.year * 12 + mes.month) - (ms[i-1].year * 12 + ms[i-1].month)
            assert r.meses_desde_anterior == gap
