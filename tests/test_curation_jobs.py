"""Curation jobs over the landing tables: silver equals the distinct valid rows."""

from collections import defaultdict

import pytest

from fleetlake import contracts as C
from fleetlake.plans import curation, reports
from fleetlake.streaming import jobs as stream_jobs
from fleetlake.plans.curated_sql import with_curated
from tests.conftest import assert_same_rows, duck, landing

SILVER_JOBS = {
    "catalogo": [curation.curate_products],
    "clientes": [curation.curate_customers],
    "pedidos": [curation.curate_orders, curation.curate_entity, stream_jobs.orders_stream_curation],
    "entregas": [curation.curate_deliveries],
    "sensores": [curation.curate_sensors, stream_jobs.sensors_stream_curation],
}
CASES = [(e, job) for e, jobs in SILVER_JOBS.items() for job in jobs]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("entity,job", CASES, ids=[f"{e}-{j.__name__}" for e, j in CASES])
def test_silver_is_distinct_valid_rows(spark, data_root, folder, entity, job):
    landing_dir = landing(data_root, folder)
    silver = job(spark, landing_dir)
    columns = C.contract_for(entity).columns
    assert silver.columns == columns + ["processed_at", "fecha_carga"]
    expected = duck(landing_dir).execute(with_curated(f"SELECT * FROM valid_{entity}")).fetchall()
    assert_same_rows(silver.select(*columns).collect(), expected)
    stamps = silver.select("processed_at", "fecha_carga").distinct().collect()
    assert all(s.processed_at is not None and s.fecha_carga is not None for s in stamps)
    if job.__module__.endswith("curation"):
        assert len(stamps) == 1


def _valid_by_key(spark, landing_dir, entity):
    by_key = defaultdict(set)
    for r in reports.curated(spark, landing_dir, entity).collect():
        by_key[r.id_pedido].add(tuple(r))
    return by_key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_of_later_drop(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    silver = curation.upsert_order_updates(spark, landing_dir)
    first = _valid_by_key(spark, landing_dir, "pedidos")
    updates = defaultdict(set)
    from fleetlake.operators.quality import valid_rows
    later = spark.read.parquet(f"{landing_dir}/pedidos_novedades.parquet")
    for r in valid_rows(later, C.ORDERS).collect():
        updates[r.id_pedido].add(tuple(r))
    got = defaultdict(list)
    for r in silver.select(*C.ORDERS.columns).collect():
        got[r.id_pedido].append(tuple(r))
    assert set(got) == set(first) | set(updates)
    for key, rows in got.items():
        if key in updates:
            assert len(rows) == 1 and rows[0] in updates[key], key
        else:
            assert sorted(rows, key=repr) == sorted(first[key], key=repr), key
    runs = silver.select("processed_at").distinct().count()
    assert runs == (2 if updates and set(first) - set(updates) else 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rerun_keeps_one_valid_row_per_key(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    silver = curation.curate_orders_rerun(spark, landing_dir)
    first = _valid_by_key(spark, landing_dir, "pedidos")
    got = defaultdict(list)
    for r in silver.select(*C.ORDERS.columns).collect():
        got[r.id_pedido].append(tuple(r))
    assert set(got) == set(first)
    assert all(len(rows) == 1 and rows[0] in first[k] for k, rows in got.items())
    assert silver.select("processed_at").distinct().count() == 1


def test_drop_null_products(spark, data_root):
    landing_dir = landing(data_root, "odd")
    got = reports.drop_null_products(spark, landing_dir)
    raw = spark.read.parquet(f"{landing_dir}/catalogo.parquet")
    assert got.count() == raw.filter("id_producto IS NOT NULL").count()
    assert got.select("processed_at").distinct().count() == 1


@pytest.mark.parametrize("entity,job", [(e, jobs[0]) for e, jobs in SILVER_JOBS.items()])
def test_curate_entity_by_stored_suite_equals_entity_job(spark, data_root, entity, job):
    landing_dir = landing(data_root, "odd")
    columns = C.contract_for(entity).columns
    by_suite = curation.curate_entity(spark, landing_dir, entity).select(*columns)
    direct = job(spark, landing_dir).select(*columns)
    assert by_suite.exceptAll(direct).count() == 0 and direct.exceptAll(by_suite).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_reasons_match_rejections(spark, data_root, folder):
    from collections import Counter
    landing_dir = landing(data_root, folder)
    got = curation.quarantine_reasons(spark, landing_dir)
    assert got.select("corrida").distinct().count() == 1
    counts = {(r.entidad, r.regla): r.filas for r in got.collect()}
    con = duck(landing_dir)
    want = Counter()
    for entity in ("catalogo", "clientes", "pedidos", "entregas"):
        for (rules,) in con.execute(with_curated(f"SELECT failed_rules FROM rejected_{entity}")).fetchall():
            for rule in rules:
                want[(entity, rule)] += 1
    assert counts == dict(want)


def test_delivery_types_of_the_typed_catalog_stay_text(spark, tmp_path):
    rows = [("P1", "Ropa", "1.5", t) for t in ("007", "", "8", None, "Express")]
    spark.createDataFrame(rows, "id_producto string, categoria string, precio string, tipo_entrega string") \
        .write.parquet(f"{tmp_path}/catalogo.parquet")
    got = curation.typed_catalog(spark, str(tmp_path), f"{tmp_path}/store")
    assert {r.tipo_entrega for r in got.collect()} == {"007", "", "8", None, "Express"}
    assert list(tmp_path.glob("store/typed/catalogo/*/tipo_entrega=007"))
