"""Landing tables that are folders of part files, and jobs that write what they report."""

import json
import os

import pytest

from fleetlake import contracts as C
from fleetlake.operators import quality
from fleetlake.plans import feed, gold, reports
from fleetlake.sources.storage import TableStore, list_children
from fleetlake.streaming import jobs
from tests.conftest import landing


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The landing tables, each written as a folder of three part files."""
    root = str(tmp_path_factory.mktemp("landing"))
    for entity in ("catalogo", "clientes", "pedidos", "entregas", "sensores"):
        source = spark.read.parquet(os.path.join(landing(data_root, "sf0.001"), f"{entity}.parquet"))
        source.repartition(3).write.parquet(f"{root}/{entity}.parquet")
    return root


def test_inventory_names_the_entity_of_part_files(spark, folders):
    rows = feed.landing_inventory(spark, folders).collect()
    assert sorted({r.entidad for r in rows}) == ["catalogo", "clientes", "entregas", "pedidos", "sensores"]
    assert {r.entidad for r in feed.landing_inventory(spark, folders, "pedi").collect()} == {"pedidos"}


@pytest.mark.parametrize("job", ["orders_stream_curation", "sensors_stream_curation", "hourly_critical_readings"])
def test_streams_read_part_files(spark, folders, data_root, job, tmp_path):
    single = getattr(jobs, job)(spark, landing(data_root, "sf0.001"), str(tmp_path / "single")).count()
    parts = getattr(jobs, job)(spark, folders, str(tmp_path / "parts")).count()
    assert parts == single > 0


def test_gold_jobs_write_their_tables(spark, data_root, tmp_path):
    source = landing(data_root, "sf0.001")
    shown = gold.operations_summary(spark, source, str(tmp_path)).count()
    assert shown == TableStore(spark, str(tmp_path)).read("gold", gold.SUMMARY_TABLE).count()
    assert shown == reports.operations_summary(spark, source).count()
    assert gold.demand_features(spark, source, str(tmp_path)).count() == reports.demand_features(spark, source).count()


def test_rejections_reach_the_quarantine(spark, data_root, tmp_path):
    source, store = landing(data_root, "sf0.001"), TableStore(spark, str(tmp_path))
    for runs in (1, 2):
        shown = reports.orders_rejections(spark, source, str(tmp_path)).count()
        stored = spark.read.parquet(store.quarantine_dir("pedidos"))
        assert stored.count() == runs * shown > 0
    assert "error_timestamp" in stored.columns and "failed_rules" not in stored.columns


def test_validation_report_is_saved(spark, data_root, tmp_path):
    shown = reports.orders_validation_report(spark, landing(data_root, "sf0.001"), str(tmp_path)).count()
    (stamp,) = list_children(spark, f"{tmp_path}/reports/pedidos")
    folder = tmp_path / "reports" / "pedidos" / stamp
    lines = [json.loads(x) for part in folder.glob("part-*") for x in part.read_text().splitlines()]
    assert len(lines) == shown


def test_one_sided_ranges_lose_no_rows(spark):
    rows = spark.createDataFrame([("P1", "Ropa", "5", "x"), ("P2", "Ropa", "50", "x"), ("P3", "Ropa", "NaN", "x"),
                                  ("P4", "Ropa", None, "x")], C.PRODUCTS.schema)
    for bounds, kept in (((None, 10.0), {"P1", "P4"}), ((10.0, None), {"P2", "P4"})):
        contract = C.PRODUCTS.with_rules((C.Rule("between", "precio", (), *bounds, 1),))
        valid = {r[0] for r in quality.valid_rows(rows, contract).collect()}
        assert valid == kept
        assert quality.failed_rows(rows, contract).count() + len(valid) == 4


def test_a_null_in_a_value_list_decides_nothing(spark):
    rows = spark.createDataFrame([("P1", "Ropa", "5", "x"), ("P2", "Otra", "5", "x")], C.PRODUCTS.schema)
    contract = C.PRODUCTS.with_rules((C.Rule("in_set", "categoria", ("Ropa", None), None, None, 1),))
    assert [r[0] for r in quality.valid_rows(rows, contract).collect()] == ["P1"]
    assert [r[0] for r in quality.failed_rows(rows, contract).collect()] == ["P2"]


def test_a_suite_without_rules_is_an_error(spark, data_root):
    rules = spark.read.parquet(os.path.join(landing(data_root, "sf0.001"), "reglas.parquet"))
    with pytest.raises(ValueError, match="no rules"):
        C.contract_from_suite(rules.where("suite <> 'pedidos'"), "pedidos")
