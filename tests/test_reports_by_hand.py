"""Reports over a few rows made up for these tests, with the expected rows worked out by hand."""

from datetime import date, datetime

import pytest

from fleetlake import contracts as C
from fleetlake.plans import curation, gold, reports

PLACED = "2024-01-05"
TABLES = {
    "clientes": (C.CUSTOMERS_SCHEMA, [("CL1", "Tienda", "Norte", "Retail"), ("CL2", "Bodega", "Sur", "Mayorista")]),
    "catalogo": (C.PRODUCTS_SCHEMA, [("P1", "Hogar", "5", "Express"), ("P2", "Ropa", "8", "Express"),
                                     ("P9", "Hogar", "1", "Express"), ("P9", "Hogar", "2", "Express")]),
    "pedidos": (C.ORDERS_SCHEMA, [
        ("O1", "CL1", "P1", PLACED, 10.0, "ENTREGADO"), ("O2", "CL1", "P2", "2024-01-06", 20.0, "CREADO"),
        ("O3", "CL2", "P1", "2024-02-01", 30.0, "ENTREGADO"), ("O3", "CL2", "P1", "2024-02-01", 30.0, "ENTREGADO"),
        ("O4", "CL1", "PX", "2024-01-07", 5.0, "ENTREGADO"), ("O5", "CL9", "P1", "2024-01-08", 7.0, "CREADO"),
        ("O6", None, "P1", PLACED, 1.0, "CREADO"), ("O7", "CL1", "P1", PLACED, -1.0, "CREADO")]),
    "entregas": (C.DELIVERIES_SCHEMA, [
        ("O1", "2024-01-05 10:00:00", "2024-01-05 10:05:00", "Norte", "D1", "V1"),
        ("O2", "2024-01-06 10:00:00", None, "Norte", "D1", "V1"),
        ("O3", "2024-02-01 10:00:00", "2024-02-01 09:00:00", "Norte", "D2", "V2"),
        ("O8", "2024-02-01 12:00:00", None, "Sur", "D2", "V2")]),
    "sensores": (C.READINGS_SCHEMA, [
        ("V1", datetime(2024, 1, 5, 9), 4.5, -74.0, 4.0, "TEMP_CRITICA"), ("V1", datetime(2024, 1, 5, 10), 4.5, -74.0, 5.0, None),
        ("V9", datetime(2024, 1, 5, 9), 4.5, -74.0, 3.0, None)]),
}
EXPECTED = {
    "monthly_zone_kpis": {(date(2024, 1, 1), "Norte", 3, 35.0, 35 / 3, 200 / 3), (date(2024, 2, 1), "Sur", 1, 30.0, 30.0, 100.0)},
    "driver_totals": {("D1", 1, 10.0), ("D2", 1, 30.0), (None, 1, 5.0)},
    "driver_on_time": {("D1", 1, 0.0), ("D2", 1, 100.0), (None, 1, 0.0)},
    "segment_zone_demand": {("Norte", "Retail", 2, 30.0, 15.0), ("Sur", "Mayorista", 1, 30.0, 30.0)},
    "weekend_demand_by_category": {("Hogar", False, 2, 40.0, 100.0), ("Ropa", True, 1, 20.0, 100.0)},
    "daily_demand_by_zone_category": {(date(2024, 1, 5), "Norte", "Hogar", 1, 10.0, False),
                                      (date(2024, 1, 6), "Norte", "Ropa", 1, 20.0, True),
                                      (date(2024, 2, 1), "Sur", "Hogar", 1, 30.0, False)},
    "zone_disagreements": {("Sur", "Norte", 1)},
    "vehicle_critical_readings": {("V1", 2, 1, 50.0, 5.0), ("V9", 1, 0, 0.0, 3.0)},
    "orphan_keys": {("pedidos.id_cliente -> clientes.id_cliente", "CL9", 1), ("pedidos.id_producto -> catalogo.id_producto", "PX", 1),
                    ("entregas.id_pedido -> pedidos.id_pedido", "O8", 1), ("sensores.vehiculo -> entregas.vehiculo", "V9", 1)},
    "conflicting_keys": {("catalogo", "P9", 2)},
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def lake(spark, landed, tmp_path_factory):
    """Storage after a full refresh and a load of the sensor readings."""
    root = str(tmp_path_factory.mktemp("lake"))
    gold.full_refresh(spark, landed, root)
    curation.curate_sensors(spark, landed, root)
    return root


@pytest.mark.parametrize("name", EXPECTED)
def test_from_landing_and_from_stored_tables(spark, landed, lake, name):
    report = getattr(reports, name)
    for rows in (report(spark, landed).collect(), report(spark, landed, storage_root=lake).collect()):
        assert len(rows) == len(EXPECTED[name]) and {tuple(r) for r in rows} == EXPECTED[name]


def test_rejected_orders_are_previewed(spark, landed):
    assert [r.id_pedido for r in reports.quarantine_preview(spark, landed).collect()] == ["O6", "O7"]


def test_stored_report_reads_only_gold(spark, landed, lake):
    files = reports.zone_kpis(spark, landed, storage_root=lake).inputFiles()
    assert files and all(f"{lake}/gold/{gold.SUMMARY_TABLE}/" in f for f in files)


def test_report_over_missing_storage_fails(spark, landed, tmp_path):
    with pytest.raises(ValueError, match="holds no gold table"):
        reports.zone_kpis(spark, landed, storage_root=str(tmp_path))
