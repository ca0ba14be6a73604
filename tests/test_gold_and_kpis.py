"""Gold joins and indicators on hand-built rows."""

import math
from datetime import datetime

from fleetlake import contracts as C
from fleetlake.operators import kpis, marts


def _frames(spark, orders, customers, products, deliveries):
    return (spark.createDataFrame(orders, C.ORDERS_SCHEMA),
            spark.createDataFrame(customers, C.CUSTOMERS_SCHEMA),
            spark.createDataFrame(products, C.PRODUCTS_SCHEMA),
            spark.createDataFrame(deliveries, C.DELIVERIES_SCHEMA))


def test_joins_drop_and_keep_the_right_orders(spark):
    o, c, p, d = _frames(
        spark,
        [("O1", "CL1", "P1", "2024-01-05", 10.0, "ENTREGADO"),
         ("O2", "CLX", "P1", "2024-01-06", 20.0, "CREADO"),
         ("O3", "CL1", "PX", "2024-01-07", 30.0, "ENTREGADO")],
        [("CL1", "Tienda", "Norte", "Retail")],
        [("P1", "Hogar", "5", "Express")],
        [("O1", "2024-01-05 10:00:00", None, "Sur", "D1", "V1")])
    summary = {r.id_pedido: r for r in marts.operations_summary(o, c, d).collect()}
    assert set(summary) == {"O1", "O3"}
    assert summary["O1"].zona == "Norte" and summary["O1"].conductor == "D1"
    assert summary["O3"].conductor is None
    features = {r.id_pedido: r for r in marts.demand_features(o, c, p, d).collect()}
    assert set(features) == {"O1"} and features["O1"].es_fin_de_semana is False
    lost = {(r.id_pedido, r.tabla_gold, r.motivo) for r in marts.orders_lost_in_gold(o, c, p).collect()}
    assert lost == {("O2", "resumen_operativo", "cliente"),
                    ("O2", "master_demanda_prediccion", "cliente"),
                    ("O3", "master_demanda_prediccion", "producto")}
    top = kpis.top_drivers(marts.operations_summary(o, c, d)).collect()
    assert [(r.conductor, r.total_entregas) for r in top] == [("D1", 1), (None, 1)]


def test_zone_kpis_count_all_statuses(spark):
    summary = spark.createDataFrame(
        [("O1", "n", "Z", 10.0, "ENTREGADO", "D", "2024-01-01"),
         ("O2", "n", "Z", 30.0, "CANCELADO", "D", "2024-01-01"),
         ("O3", "n", "Z", None, "CREADO", "D", "2024-01-01")],
        "id_pedido string, nombre string, zona string, monto double, estado string, "
        "conductor string, fecha string")
    row = kpis.zone_kpis(summary).first()
    assert (row.total_pedidos, row.ingresos_totales, row.ticket_promedio) == (3, 40.0, 20.0)
    assert math.isclose(row.porcentaje_exito, 100 / 3)


def test_punctuality(spark):
    rows = [("D1", datetime(2024, 1, 1, 10, 0, 0), datetime(2024, 1, 1, 9, 58, 40)),
            ("D1", datetime(2024, 1, 1, 10, 0, 0), datetime(2024, 1, 1, 10, 0, 0)),
            ("D1", datetime(2024, 1, 1, 10, 0, 0), datetime(2024, 1, 1, 10, 3, 20)),
            ("D1", datetime(2024, 1, 1, 10, 0, 0), None)]
    delivered = spark.createDataFrame(rows, "conductor string, programada timestamp_ntz, "
                                            "real timestamp_ntz")
    on_time = kpis.driver_on_time(delivered).first()
    assert (on_time.total_entregas, on_time.pct_on_time) == (4, 50.0)
    delay = kpis.driver_delay(delivered).first()
    assert math.isclose(delay.promedio_retraso_min, (-1 + 0 + 3) / 3)


def test_zone_disagreements_treat_null_as_a_zone(spark):
    pairs = spark.createDataFrame([("Norte", "Sur"), ("Norte", "Norte"), (None, None), (None, "Sur")],
                                  "zona_cliente string, zona_entrega string")
    got = {(r.zona_cliente, r.zona_entrega): r.pedidos for r in kpis.zone_disagreements(pairs).collect()}
    assert got == {("Norte", "Sur"): 1, (None, "Sur"): 1}


def test_delay_is_wall_clock_in_any_session_zone(spark):
    # a span across the 2024-03-10 clock change in New York: 120 wall-clock minutes
    rows = [("D1", datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30)),
            ("D1", datetime(2024, 3, 10, 3, 30), datetime(2024, 3, 10, 3, 29, 0, 500000))]
    delivered = spark.createDataFrame(rows, "conductor string, programada timestamp_ntz, "
                                            "real timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = kpis.driver_delay(delivered).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.promedio_retraso_min == (120 + 0) / 2
