"""Daily refresh: later drops merged into bucketed silver, gold rebuilt after both merges. All rows are made up."""

import os
from collections import defaultdict

import pytest

from fleetlake import contracts as C
from fleetlake.operators.quality import valid_rows
from fleetlake.operators.upsert import bucketed_upsert
from fleetlake.plans import gold
from fleetlake.sources.landing import Landing
from fleetlake.sources.storage import TableStore
from tests.conftest import landing

ENTITIES = {"pedidos": C.ORDERS, "entregas": C.DELIVERIES}


def _silver(store, entity):
    rows = defaultdict(list)
    for r in store.read("silver", entity).select(*C.contract_for(entity).columns).collect():
        rows[r.id_pedido].append(tuple(r))
    return rows


def _valid(spark, landing_dir, name, contract):
    rows = defaultdict(set)
    for r in valid_rows(Landing(landing_dir).read(spark, name), contract).collect():
        rows[r.id_pedido].add(tuple(r))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_and_silver(spark, data_root, tmp_path, folder):
    landing_dir = landing(data_root, folder)
    report = {r.entidad: r for r in gold.incremental_refresh(spark, landing_dir, str(tmp_path)).collect()}
    store = TableStore(spark, str(tmp_path))
    for entity, contract in ENTITIES.items():
        drop = Landing(landing_dir).read(spark, f"{entity}_novedades")
        before, later = _valid(spark, landing_dir, entity, contract), _valid(spark, landing_dir, f"{entity}_novedades", contract)
        after = _silver(store, entity)
        assert set(after) == set(before) | set(later)
        for key, rows in after.items():
            if key in later:
                assert len(rows) == 1 and rows[0] in later[key]
            else:
                assert sorted(rows, key=repr) == sorted(before[key], key=repr)
        assert tuple(report[entity]) == (entity, drop.count(), drop.where(contract.broken_any()).count(),
                                         len(set(later) - set(before)), len(set(later) & set(before)), sum(map(len, after.values())))
    summary = store.read("gold", gold.SUMMARY_TABLE)
    states = {(r.id_pedido, r.estado) for r in store.read("silver", "pedidos").select("id_pedido", "estado").collect()}
    assert {(r.id_pedido, r.estado) for r in summary.select("id_pedido", "estado").collect()} <= states

    # A repeated run finds every key of the drops in place.
    again = {r.entidad: r for r in gold.incremental_refresh(spark, landing_dir, str(tmp_path)).collect()}
    for entity in ENTITIES:
        assert again[entity].claves_nuevas == 0 and again[entity].filas_silver == report[entity].filas_silver
        assert _silver(store, entity).keys() == set(_valid(spark, landing_dir, entity, ENTITIES[entity])) | set(
            _valid(spark, landing_dir, f"{entity}_novedades", ENTITIES[entity]))


def test_failed_merge_leaves_gold_alone_and_can_be_repeated(spark, data_root, tmp_path):
    source, landing_dir, root = landing(data_root, "odd"), tmp_path / "landing", tmp_path / "store"
    landing_dir.mkdir()
    for name in ("catalogo", "clientes", "pedidos", "entregas", "pedidos_novedades"):
        os.symlink(f"{source}/{name}.parquet", landing_dir / f"{name}.parquet")
    store = TableStore(spark, str(root))
    gold.full_refresh(spark, str(landing_dir), str(root))
    before = store.latest("gold", gold.SUMMARY_TABLE), store.latest("gold", gold.DEMAND_TABLE)
    with pytest.raises(Exception, match="entregas_novedades"):
        gold.incremental_refresh(spark, str(landing_dir), str(root))
    assert (store.latest("gold", gold.SUMMARY_TABLE), store.latest("gold", gold.DEMAND_TABLE)) == before

    os.symlink(f"{source}/entregas_novedades.parquet", landing_dir / "entregas_novedades.parquet")
    gold.incremental_refresh(spark, str(landing_dir), str(root))
    whole = TableStore(spark, str(tmp_path / "whole"))
    gold.incremental_refresh(spark, source, whole.root)
    for entity in ENTITIES:
        assert {k: len(v) for k, v in _silver(store, entity).items()} == {k: len(v) for k, v in _silver(whole, entity).items()}
    assert store.latest("gold", gold.SUMMARY_TABLE) != before[0]


def test_merge_into_buckets_shuffles_only_the_batch(spark, tmp_path):
    store, schema = TableStore(spark, str(tmp_path)), "id string, n long"
    first = spark.range(1000).selectExpr("concat('K', id) AS id", "id AS n")
    store.write_version(first.repartition(4, "id"), "silver", "t", bucket_by=["id"], buckets=4)
    target, buckets = store.read_bucketed("silver", "t", ["id"])
    batch = spark.createDataFrame([("K5", -1), ("new", -2), ("K7", -3), ("K7", -4)], schema)
    joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = bucketed_upsert(target, batch, ["id"], buckets)
        plan = merged._jdf.queryExecution().sparkPlan().toString()
        executed = merged._jdf.queryExecution().executedPlan().toString()
        path, rows = store.write_version(merged, "silver", "t", bucket_by=["id"], buckets=buckets)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)
    assert "Bucketed: true" in plan
    scan = executed.split("\n").index(next(line for line in executed.split("\n") if "FileScan" in line))
    above = executed.split("\n")[:scan]
    assert not any("Exchange" in line for line in above)
    assert buckets == 4 and rows == 1001 and len([f for f in os.listdir(path) if f.endswith(".parquet")]) <= 8
    found = dict(map(tuple, store.read("silver", "t").where("n < 0").collect()))
    assert found == {"K5": -1, "new": -2, "K7": -3}


def test_tables_that_allow_missing_keys_are_not_bucketed(spark, data_root, tmp_path):
    from fleetlake.plans.curation import curate
    with pytest.raises(ValueError, match="sensores"):
        curate(spark, Landing(landing(data_root, "odd")), TableStore(spark, str(tmp_path)), C.READINGS, buckets=4)
