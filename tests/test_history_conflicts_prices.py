"""Order history, state conflicts, medicine prices and delay forecasts against plain Python over the raw tables."""

import math
import re
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from statistics import median

import pytest

from fleetlake import contracts as C
from fleetlake.operators import delays, history, medicines
from fleetlake.operators.quality import valid_rows
from fleetlake.plans import loads, reports
from tests.conftest import assert_same_rows, landing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_keeps_every_version(spark, data_root, tmp_path, folder):
    landing_dir = landing(data_root, folder)
    first, second = ({tuple(r) for r in valid_rows(reports.raw(spark, landing_dir, name), C.ORDERS).collect()}
                     for name in loads.ORDER_LOADS)
    renewed = {r[0] for r in second}
    expected = [(*r, 1, 2 if r not in second and r[0] in renewed else None) for r in first] + [(*r, 2, None) for r in second - first]
    assert_same_rows(loads.order_history(spark, landing_dir, str(tmp_path)).collect(), expected)
    written = sorted(tmp_path.rglob("*.parquet"))
    assert_same_rows(loads.order_history(spark, landing_dir, str(tmp_path)).collect(), expected)
    assert sorted(tmp_path.rglob("*.parquet")) == written


def test_a_version_can_return(spark):
    def load(*rows):
        return spark.createDataFrame(list(rows), "k string, v string")

    after = None
    for number, batch in enumerate([load(("a", "x"), ("b", None)), load(("a", "y"), ("b", None)), load(("a", "x"))], 1):
        after = history.extend_history(after, batch, ["k"], number)
    assert_same_rows(after.collect(), [("a", "x", 1, 2), ("a", "y", 2, 3), ("a", "x", 3, None), ("b", None, 1, None)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conflicts_match_a_walk_over_the_orders(spark, data_root, folder):
    landing_dir, handed = landing(data_root, folder), {}
    for r in delays.with_delay(reports.curated(spark, landing_dir, "entregas")).collect():
        if r.real is not None:
            handed[r.id_pedido] = max(r.real, handed.get(r.id_pedido, r.real))
    expected = set()
    for r in reports.curated(spark, landing_dir, "pedidos").collect():
        if r.estado == "ENTREGADO" and r.id_pedido not in handed:
            expected.add((r.id_pedido, r.estado, "sin_entrega", None))
        if r.estado not in ("ENTREGADO", None) and r.id_pedido in handed:
            expected.add((r.id_pedido, r.estado, "ya_entregado", handed[r.id_pedido]))
    assert_same_rows(reports.order_state_conflicts(spark, landing_dir).collect(), expected)


def _compared(rows):
    groups = defaultdict(list)
    for r in rows:
        read = re.fullmatch(r"\s*([0-9]{1,9}(?:[.,][0-9]{1,3})?)\s*(mg|g|mcg|ml|ui)\s*", r.concentracion or "", re.I | re.A)
        price = r.precio_por_tableta
        if read and None not in (r.principio_activo, r.unidad_de_dispensacion, price) and 0 < price < math.inf:
            unit = read[2].lower()
            dose = Decimal(read[1].replace(",", ".")) * {"g": 1000, "mcg": Decimal("0.001")}.get(unit, 1)
            groups[r.principio_activo, r.unidad_de_dispensacion, dose, {"ui": "UI", "ml": "ml"}.get(unit, "mg")].append(r)
    for key, same in groups.items():
        low, high = (f(r.precio_por_tableta for r in same) for f in (min, max))
        names = [r.nombre_comercial for r in same if r.precio_por_tableta == low and r.nombre_comercial is not None]
        yield (*key, len({r.fabricante for r in same} - {None}), low, high, min(names, default=None))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prices_match_a_walk_over_the_medicines(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    expected = list(_compared(reports.raw(spark, landing_dir, "medicamentos").collect()))
    assert expected
    assert_same_rows(reports.medicine_price_comparison(spark, landing_dir).collect(), expected)


def test_equal_strengths_in_other_units(spark):
    # Made-up medicines; the last four strengths don't read, or have no price.
    rows = [("1 g", "B", "m1", 2.0), (" 1000,0MG ", "A", "m2", 2.0), ("1000000 mcg", None, None, 1.0), ("5 UI", "U", "m1", 3.0),
            ("1.2345 mg", "X", "m", 1.0), ("mg", "X", "m", 1.0), ("1 mg/ml", "X", "m", 1.0), ("5 UI", "X", "m", math.nan)]
    found = medicines.compare_prices(spark.createDataFrame(
        [("p", "t", c, "", n, f, price, "", 1) for c, n, f, price in rows], C.MEDICINES_SCHEMA))
    assert_same_rows(found.collect(), [("p", "t", Decimal(1000), "mg", 2, 1.0, 2.0, None), ("p", "t", Decimal(5), "UI", 1, 3.0, 3.0, "U")])


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_delay_forecasts_cover_open_orders_and_are_no_worse_than_the_median(spark, data_root, folder):
    landing_dir = landing(data_root, folder)

    def timed(name):
        rows = delays.with_delay(valid_rows(reports.raw(spark, landing_dir, name), C.DELIVERIES)).collect()
        minutes = [None if None in (r.planned, r.real) else int((r.real - r.planned) / timedelta(minutes=1)) for r in rows]
        return list(zip(rows, minutes))

    past, reported = timed("entregas"), defaultdict(list)
    for r, late in timed("entregas_novedades"):
        if late is not None:
            reported[r.id_pedido].append(late)
    arrived = {r.id_pedido for r, _ in past if r.real is not None}
    waiting = {r.id_pedido for r, _ in past if r.planned is not None} - arrived
    found = {r.id_pedido: r for r in loads.delivery_delay_forecast(spark, landing_dir).collect()}
    assert found.keys() == waiting
    assert all(r.retraso_real == max(reported[k], default=None) and math.isfinite(r.retraso_previsto) for k, r in found.items())
    usual = median(late for _, late in past if late is not None)
    known = [r for r in found.values() if r.retraso_real is not None]
    if len(known) >= 500:
        assert sum(abs(r.retraso_real - r.retraso_previsto) for r in known) <= 1.05 * sum(abs(r.retraso_real - usual) for r in known)
