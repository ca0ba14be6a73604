"""Orders without delivery, watched over two streams. Rows written by the tests are made up."""

from datetime import datetime, timedelta

import pytest

from fleetlake import contracts as C
from fleetlake.operators.quality import valid_rows
from fleetlake.functions.text import timestamp_from_text
from fleetlake.sources.landing import Landing
from fleetlake.streaming.jobs import orders_awaiting_delivery
from tests.conftest import landing

CUTOFF = datetime(2025, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_the_raw_tables(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    orders = valid_rows(Landing(landing_dir).read(spark, "pedidos"), C.ORDERS).withColumn("hora", timestamp_from_text("fecha")).collect()
    settled = {r.id_pedido for r in valid_rows(Landing(landing_dir).read(spark, "entregas"), C.DELIVERIES).collect()}
    settled |= {r.id_pedido for r in orders if r.estado in ("ENTREGADO", "CANCELADO")}
    first = {}
    for r in orders:
        if r.hora is not None:
            first[r.id_pedido] = min(r.hora, first.get(r.id_pedido, r.hora))
    expected = {(k, at) for k, at in first.items() if k not in settled and at <= CUTOFF - timedelta(hours=72)}
    found = orders_awaiting_delivery(spark, landing_dir)
    assert found.dtypes == [("id_pedido", "string"), ("fecha", "timestamp_ntz")]
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == expected and expected


def test_late_deliveries_and_states_withdraw_orders_after_restarts(spark, tmp_path):
    landing_dir, root = tmp_path / "landing", str(tmp_path / "store")

    def land(entity, rows):
        spark.createDataFrame(rows, C.LANDING_SCHEMAS[entity]).coalesce(1).write.mode("append").parquet(f"{landing_dir}/{entity}.parquet")

    def waiting():
        return {r.id_pedido for r in orders_awaiting_delivery(spark, str(landing_dir), root, max_files_per_trigger=1).collect()}

    def order(key, state="CREADO", day="2024-05-01"):
        return (key, "C", "P", day, 1.0, state)

    def delivery(key, driver="D"):
        return (key, None, None, "Norte", driver, "V")

    land("pedidos", [order("A"), order("B"), order("C"), order("D", day="never"), order("E", day="2024-12-30")])
    land("entregas", [delivery("F"), delivery("A", None)])
    assert waiting() == {"A", "B", "C"}
    land("pedidos", [order("F"), order("C", "CANCELADO"), order("A"), order("D", day="2024-06-01")])
    assert waiting() == {"A", "B", "D"}
    land("entregas", [delivery("A"), delivery("A")])
    assert waiting() == {"B", "D"} == waiting()
