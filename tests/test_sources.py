"""Landing readers and rule suites."""

import json

from fleetlake import contracts as C
from fleetlake.operators import quality
from fleetlake.plans.curation import curate
from fleetlake.sources.inventory import landing_files
from fleetlake.sources.landing import Landing
from fleetlake.sources.storage import TableStore


def test_csv_binds_by_position_with_fixed_schema(spark, tmp_path):
    folder = tmp_path / "catalogo"
    folder.mkdir()
    # made-up catalog file: header names differ, one short row, one long row, one bad amount
    (folder / "catalogo.csv").write_text(
        "codigo,familia,valor,servicio\n"
        "P1,Hogar,12.5,Express\n"
        "P2,Ropa\n"
        "P3,Bebidas,3,Next Day,extra\n", encoding="utf-8")
    landing = Landing(str(tmp_path), format="csv", layout="{root}/{entity}/{entity}.csv")
    rows = {r.id_producto: r for r in landing.read(spark, "catalogo").collect()}
    assert rows["P1"].precio == "12.5" and rows["P1"].tipo_entrega == "Express"
    assert rows["P2"].precio is None and rows["P2"].tipo_entrega is None
    assert rows["P3"].tipo_entrega == "Next Day"


def test_csv_amount_that_is_no_number_becomes_null(spark, tmp_path):
    folder = tmp_path / "pedidos"
    folder.mkdir()
    (folder / "pedidos.csv").write_text(
        "id_pedido,id_cliente,id_producto,fecha,monto,estado\n"
        "O1,C1,P1,2024-01-05,abc,CREADO\n", encoding="utf-8")
    landing = Landing(str(tmp_path), format="csv", layout="{root}/{entity}/{entity}.csv")
    row = landing.read(spark, "pedidos").first()
    assert row.monto is None and row.estado == "CREADO"


def test_json_suite_rules(spark):
    suite = json.loads(json.dumps({
        "expectation_suite_name": "catalog_checks",
        "expectations": [
            {"expectation_type": "expect_column_values_to_not_be_null",
             "kwargs": {"column": "id_producto"}},
            {"expectation_type": "expect_column_values_to_be_in_set",
             "kwargs": {"column": "categoria", "value_set": ["Hogar", "Ropa"]}},
        ]}))
    contract = C.PRODUCTS.with_rules(C.rules_from_expectation_suite(suite))
    df = spark.createDataFrame([("A", "Hogar", "1", "x"), (None, "Bebidas", "1", "x")],
                               C.PRODUCTS_SCHEMA)
    report = {r.regla: r.unexpected_count for r in quality.validation_report(df, contract).collect()}
    assert report == {"not_null": 1, "in_set": 1}


def test_stored_suite_rules(spark, data_root):
    rules = C.rules_from_suite(spark.read.parquet(f"{data_root}/sf0.001/reglas.parquet"), "pedidos")
    assert [r.label for r in rules] == [r.label for r in C.ORDERS.rules]


def test_inventory_lists_files_without_reading_them(spark, data_root):
    files = landing_files(spark, f"{data_root}/sf0.001", "pedidos")
    names = sorted(r.archivo for r in files.collect())
    assert names == ["pedidos.parquet", "pedidos_novedades.parquet"]
    assert all(r.bytes > 0 for r in files.collect())


def test_damaged_csv_records_are_quarantined_with_their_text(spark, tmp_path):
    # Made-up records; the second and last are too short and too long, the third has an amount that is no number.
    folder = tmp_path / "landing" / "pedidos.csv"
    folder.mkdir(parents=True)
    damaged = ["O2,C", 'O3,C,P," x",12x,CREADO', 'O3,C,P," x",12x,CREADO', "O8,C,P,2024-01-01,1,CREADO,more"]
    (folder / "a.csv").write_text("\n".join([
        "id_pedido,id_cliente,id_producto,fecha,monto,estado", 'O1,"C, ""1""\nb"," P ",2024-01-01,5,CREADO', *damaged[:3],
        'O4,C,P,,,""', 'O5,"",P,2024-01-01,5,CREADO', 'O1,"C, ""1""\nb"," P ",2024-01-01,5.0,CREADO', damaged[3]]) + "\n")
    store = TableStore(spark, str(tmp_path / "store"))
    landing = Landing(str(tmp_path / "landing"), format="csv", options={"multiLine": "true", "escape": '"'})
    result = curate(spark, landing, store, C.ORDERS)
    silver = {tuple(r) for r in store.read("silver", "pedidos").select(*C.ORDERS.columns).collect()}
    assert silver == {("O1", 'C, "1"\nb', " P ", "2024-01-01", 5.0, "CREADO"), ("O4", "C", "P", None, None, None)}
    kept = spark.read.parquet(store.quarantine_dir("pedidos", "damaged"))
    assert sorted(r.registro_original for r in kept.collect()) == sorted(damaged) and result.damaged_records == 4
    assert [r.id_pedido for r in spark.read.parquet(store.quarantine_dir("pedidos")).collect()] == ["O5"]
