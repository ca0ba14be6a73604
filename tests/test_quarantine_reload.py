"""Misspelt values repaired in the quarantine. Rows written by the tests are made up."""

import unicodedata
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetlake import contracts as C
from fleetlake.functions.text import listed_spelling
from fleetlake.plans import gold, reload
from fleetlake.sources.storage import TableStore
from tests.conftest import landing

SPELLINGS = {
    "hogar": "Hogar", " ENTREGADO\t": "ENTREGADO", "EN DESPACHO": "EN_DESPACHO", "en-despacho ": "EN_DESPACHO", "Hogar": "Hogar",
    "ELECTRÓNICOS": "Electrónicos", unicodedata.normalize("NFD", "electrónicos"): "Electrónicos",
    unicodedata.normalize("NFD", "ELECTRÓNICOS "): "Electrónicos",
    "Electronicos": None, "DEVUELTO": None, "EN  DESPACHO": None, "ENDESPACHO": None, "Ho gar": None, "": None, None: None,
}


def test_listed_spelling(spark):
    rows = spark.createDataFrame([(v,) for v in SPELLINGS], "v string")
    found = rows.select("v", listed_spelling("v", C.PRODUCT_CATEGORIES + C.ORDER_STATES).alias("listed")).collect()
    assert {r.v: r.listed for r in found} == SPELLINGS


def _plain(value):
    return unicodedata.normalize("NFC", value).strip().lower().replace("-", " ").replace("_", " ")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_rows_match_the_raw_tables(spark, data_root, tmp_path, folder):
    landing_dir, store = landing(data_root, folder), TableStore(spark, str(tmp_path))
    gold.full_refresh(spark, landing_dir, store.root)
    expected, before = Counter(), {}
    for entity, column in reload.REPAIRED.items():
        contract = C.contract_for(entity)
        key, place = contract.key[0], contract.columns.index(column)
        allowed = {_plain(v): v for r in contract.rules if r.column == column for v in r.values}
        raw = [tuple(r) for r in spark.read.parquet(f"{landing_dir}/{entity}.parquet").select(*contract.columns).collect()]
        fixed = {r[:place] + (allowed[_plain(r[place])],) + r[place + 1:] for r in raw
                 if r[place] is not None and r[place] not in allowed.values() and _plain(r[place]) in allowed}
        passing = spark.createDataFrame(sorted(fixed, key=repr), contract.schema).where(~contract.broken_any()) if fixed else None
        before[entity] = store.read("silver", entity)
        held = {r[0] for r in before[entity].select(key).collect()}
        for r in passing.collect() if passing else []:
            if r[key] not in held:
                expected[entity, r[key], r[column]] += 1
    found = reload.quarantine_reload(spark, landing_dir, store.root)
    assert found.columns == ["entidad", "clave", "valor", "filas"]
    assert {tuple(r)[:3]: r.filas for r in found.collect()} == dict(expected) and expected
    for entity in reload.REPAIRED:
        after, added = store.read("silver", entity), sum(n for (e, _, _), n in expected.items() if e == entity)
        assert after.columns == before[entity].columns and after.count() == before[entity].count() + added
        assert after.where("processed_at IS NULL OR fecha_carga IS NULL").count() == 0
        assert before[entity].exceptAll(after).count() == 0
    assert reload.quarantine_reload(spark, landing_dir, store.root).count() == 0


def test_curated_rows_win_and_different_repaired_rows_all_load(spark, tmp_path):
    store, columns = TableStore(spark, str(tmp_path)), C.PRODUCTS.columns
    rejected = [("P1", "hogar", "5", "Express"), ("P2", "ropa", "5", "Express"), ("P2", "ROPA", "5", "Express"), ("P2", "ropa ", "6", "Express"),
                ("P3", "ropa", "-1", "Express"), (None, "ropa", "5", "Express"), ("P4", "Juguetes", "5", "Express"), ("P5", "Ropa", "-1", "Express")]
    spark.createDataFrame(rejected, C.PRODUCTS_SCHEMA).write.parquet(store.quarantine_dir("catalogo"))
    now = F.current_timestamp()
    held = spark.createDataFrame([("P1", "Hogar", "9", "Express")], C.PRODUCTS_SCHEMA).withColumn("processed_at", now).withColumn("fecha_carga", now)
    # Silver that the daily refresh has dealt into buckets stays so.
    store.write_version(held.repartition(2, "id_producto"), "silver", "catalogo", bucket_by=["id_producto"], buckets=2)
    loaded = reload.reload_entity(spark, store, C.PRODUCTS, "categoria", datetime(2024, 5, 1))
    assert sorted(tuple(r)[:3] for r in loaded.collect()) == [("P2", "Ropa", "5"), ("P2", "Ropa", "6")]
    silver, buckets = store.read_bucketed("silver", "catalogo", ["id_producto"])
    assert buckets == 2 and silver.select(*columns).count() == 3
    assert spark.read.parquet(store.quarantine_dir("catalogo")).count() == len(rejected)
    assert reload.reload_entity(spark, store, C.PRODUCTS, "categoria", datetime(2024, 5, 2)) is None
