"""Versioned tables, keyed merges and curation runs."""

import json
import os

import pytest

from fleetlake import contracts as C
from fleetlake.operators.upsert import keyed_upsert, one_row_per_key
from fleetlake.plans import curation
from fleetlake.plans.curation import curate
from fleetlake.sources.landing import Landing
from fleetlake.sources.storage import SchemaMismatch, TableStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is not None, v) for v in t])


def test_merge_replaces_whole_rows_and_inserts(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    got = keyed_upsert(target, batch, ["k"])
    assert _rows(got) == [("a", 1), ("b", None), ("c", 3)]


def test_merge_keeps_one_row_per_key_deterministically(spark):
    target = spark.createDataFrame([("a", 1), ("a", 5)], "k string, v int")
    batch = spark.createDataFrame([("a", 2), ("a", 3), ("a", 3)], "k string, v int")
    once = keyed_upsert(target, batch, ["k"])
    assert _rows(once) == [("a", 3)]
    assert _rows(keyed_upsert(once, batch, ["k"])) == _rows(once)


def test_null_key_rows_never_match(spark):
    target = spark.createDataFrame([(None, "t1"), ("x", "t2")], "k string, v string")
    batch = spark.createDataFrame([(None, "b1"), (None, "b2")], "k string, v string")
    got = _rows(keyed_upsert(target, batch, ["k"]))
    assert len(got) == 4


def test_composite_key(spark):
    batch = spark.createDataFrame([("v1", 1, "a"), ("v1", 1, "b"), ("v1", None, "c")],
                                  "veh string, t int, e string")
    got = _rows(one_row_per_key(batch, ["veh", "t"]))
    assert len(got) == 2


def test_versions_and_schema_guard(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.latest("gold", "t") is None
    store.overwrite_checked(spark.createDataFrame([(1, "a")], "x int, y string"), "gold", "t")
    store.overwrite_checked(spark.createDataFrame([(2, "b")], "x int, y string"), "gold", "t")
    assert _rows(store.read("gold", "t")) == [(2, "b")]
    with pytest.raises(SchemaMismatch):
        store.overwrite_checked(spark.createDataFrame([(3,)], "x long"), "gold", "t")
    # an uncommitted (half-written) version is skipped by readers
    os.makedirs(tmp_path / "gold" / "t" / "v00000009")
    assert _rows(store.read("gold", "t")) == [(2, "b")]
    path, _ = store.write_version(spark.createDataFrame([(4, "d")], "x int, y string"), "gold", "t")
    assert path.endswith("v00000010")


def _landing(spark, root, entity, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{entity}.parquet")
    return Landing(str(root))


ORDER = ("O1", "CL1", "P1", "2024-01-05 10:00:00", 10.0, "CREADO")


def test_invalid_update_keeps_old_row_and_goes_to_quarantine(spark, tmp_path):
    land = tmp_path / "landing"
    _landing(spark, land, "pedidos", [ORDER], C.ORDERS_SCHEMA)
    bad_update = ("O1", "CL1", "P1", "2024-01-06", -5.0, "ENTREGADO")
    _landing(spark, land, "pedidos_novedades", [bad_update, bad_update], C.ORDERS_SCHEMA)
    store = TableStore(spark, str(tmp_path / "lake"))
    first = curate(spark, Landing(str(land)), store, C.ORDERS)
    assert first.report_path is None and first.quarantine_rows == 0
    second = curate(spark, Landing(str(land)), store, C.ORDERS, source_entity="pedidos_novedades")
    assert second.silver_path is None and second.quarantine_rows == 2
    silver = store.read("silver", "pedidos").select(*C.ORDERS.columns)
    assert _rows(silver) == [ORDER]
    report = [json.loads(line) for f in os.listdir(second.report_path) if f.endswith(".json")
              for line in open(os.path.join(second.report_path, f))]
    assert {r["regla"] for r in report} == {"not_null", "in_set", "between"}
    assert store.read("silver", "pedidos").select("processed_at").distinct().count() == 1


def test_rerun_appends_quarantine_and_keeps_one_row_per_key(spark, tmp_path):
    land = tmp_path / "landing"
    rows = [ORDER, ORDER[:5] + ("ENTREGADO",), (None,) + ORDER[1:], ("O2",) + ORDER[1:]]
    _landing(spark, land, "pedidos", rows, C.ORDERS_SCHEMA)
    root = str(tmp_path / "lake")
    first = curation.curate_orders(spark, str(land), root).select(*C.ORDERS.columns)
    assert first.count() == 3
    again = curation.curate_orders_rerun(spark, str(land), str(tmp_path / "lake2"))
    assert sorted(r.id_pedido for r in again.collect()) == ["O1", "O2"]
    quarantine = spark.read.parquet(TableStore(spark, str(tmp_path / "lake2")).quarantine_dir("pedidos"))
    assert quarantine.count() == 2


def test_unknown_entity_fails_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="catalogo, clientes, pedidos, entregas, sensores"):
        curation.curate_entity(spark, str(tmp_path / "missing"), "Pedidos", str(tmp_path / "lake"))
    assert not os.path.exists(tmp_path / "lake")


def test_repeating_the_later_load_changes_nothing(spark, tmp_path):
    land = tmp_path / "landing"
    _landing(spark, land, "pedidos", [ORDER, ("O2",) + ORDER[1:]], C.ORDERS_SCHEMA)
    update = [("O1", "CL1", "P1", "2024-01-06", 11.0, "ENTREGADO"),
              ("O1", "CL1", "P1", "2024-01-06", 12.0, "ENTREGADO"),
              ("O3", "CL3", "P1", "2024-01-06", 1.0, "CREADO")]
    _landing(spark, land, "pedidos_novedades", update, C.ORDERS_SCHEMA)
    store = TableStore(spark, str(tmp_path / "lake"))
    curate(spark, Landing(str(land)), store, C.ORDERS)
    curate(spark, Landing(str(land)), store, C.ORDERS, source_entity="pedidos_novedades")
    once = _rows(store.read("silver", "pedidos").select(*C.ORDERS.columns))
    curate(spark, Landing(str(land)), store, C.ORDERS, source_entity="pedidos_novedades")
    twice = _rows(store.read("silver", "pedidos").select(*C.ORDERS.columns))
    assert once == twice
    assert [r[0] for r in once] == ["O1", "O2", "O3"]


def test_missing_landing_file_fails_and_writes_nothing(spark, tmp_path):
    with pytest.raises(Exception):
        curation.curate_orders(spark, str(tmp_path / "empty"), str(tmp_path / "lake"))
    assert not os.path.exists(tmp_path / "lake" / "silver")


def test_rows_without_a_full_key_are_not_inserted_twice(spark, tmp_path):
    from datetime import datetime
    land = tmp_path / "landing"
    rows = [(None, datetime(2024, 1, 1, 10), 4.0, -74.0, 5.0, "OK"),
            ("V1", None, 4.0, -74.0, 6.0, "OK"),
            ("V1", datetime(2024, 1, 1, 11), 4.0, -74.0, 7.0, "OK")]
    _landing(spark, land, "sensores", rows, C.READINGS_SCHEMA)
    store = TableStore(spark, str(tmp_path / "lake"))
    for _ in range(3):
        curate(spark, Landing(str(land)), store, C.READINGS)
    silver = store.read("silver", "sensores").select(*C.READINGS.columns)
    assert _rows(silver) == _rows(spark.createDataFrame(rows, C.READINGS_SCHEMA))


def test_csv_landing_is_parsed_once_and_curated_the_same(spark, tmp_path):
    folder = tmp_path / "landing" / "pedidos"
    folder.mkdir(parents=True)
    # made-up order file as it would land in text form
    (folder / "pedidos.csv").write_text(
        "id_pedido,id_cliente,id_producto,fecha,monto,estado\n"
        "O1,CL1,P1,2024-01-05,10.0,CREADO\n"
        "O1,CL1,P1,2024-01-05,10.0,CREADO\n"
        "O2,,P1,2024-01-05,5.0,CREADO\n"
        "O3,CL2,P2,2024-01-06,abc,ENTREGADO\n", encoding="utf-8")
    landing = Landing(str(tmp_path / "landing"), format="csv", layout="{root}/{entity}/{entity}.csv")
    store = TableStore(spark, str(tmp_path / "lake"))
    result = curate(spark, landing, store, C.ORDERS)
    # The amount that is no number makes its record a damaged one, not a row without amount.
    assert (result.rows_read, result.rows_rejected, result.silver_rows, result.damaged_records) == (3, 1, 1, 1)
    assert os.path.isdir(tmp_path / "lake" / "staging" / "pedidos")
    silver = {r.id_pedido: r.monto for r in store.read("silver", "pedidos").collect()}
    assert silver == {"O1": 10.0}


def test_typed_catalog_reports_dropped_rows(spark, data_root, tmp_path, caplog):
    import logging
    from fleetlake.plans.curation import write_typed_catalog
    landing = Landing(f"{data_root}/odd")
    raw = landing.read(spark, "catalogo")
    with caplog.at_level(logging.INFO, logger="fleetlake.plans.curation"):
        _, kept, dropped = write_typed_catalog(spark, landing, TableStore(spark, str(tmp_path)))
    assert kept + dropped == raw.count()
    assert f"{dropped} dropped" in caplog.text
