"""Gold tables: curated orders joined with customers, products and deliveries.

Joins are plain equi-joins and the optimizer picks the strategy.  With
adaptive execution on, a customer or product key that holds a large share of
the orders is split across several tasks at runtime (skew join), and a side
that turns out small after filtering is broadcast from measured sizes rather
than from a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.contracts import DELIVERED
from fleetlake.functions.text import date_from_text, timestamp_from_text, weekend_flag

SUMMARY_COLUMNS = ["id_pedido", "nombre", "zona", "monto", "estado", "conductor", "fecha"]
DEMAND_COLUMNS = ["id_pedido", "fecha", "zona", "tipo_cliente", "categoria", "monto",
                  "conductor", "es_fin_de_semana"]


def operations_summary(orders: DataFrame, customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each order with its customer's name and home zone and its driver.

    Orders without a customer are dropped; orders without a delivery keep a
    NULL driver.  Repeated keys multiply rows, as an equi-join does.
    """
    o = orders.select("id_pedido", "id_cliente", "monto", "estado", "fecha")
    c = customers.select("id_cliente", "nombre", "zona")
    d = deliveries.select("id_pedido", "conductor")
    return (o.join(c, "id_cliente", "inner")
            .join(d, "id_pedido", "left")
            .select(*SUMMARY_COLUMNS))


def demand_features(orders: DataFrame, customers: DataFrame, products: DataFrame,
                    deliveries: DataFrame) -> DataFrame:
    """Order-level features for demand models: zone, segment, category, driver, weekend flag."""
    o = orders.select("id_pedido", "id_cliente", "id_producto", "fecha", "monto")
    c = customers.select("id_cliente", "zona", "tipo_cliente")
    p = products.select("id_producto", "categoria")
    d = deliveries.select("id_pedido", "conductor")
    return (o.join(c, "id_cliente", "inner")
            .join(p, "id_producto", "inner")
            .join(d, "id_pedido", "left")
            .withColumn("es_fin_de_semana", weekend_flag(date_from_text("fecha")))
            .select(*DEMAND_COLUMNS))


def delivered_with_times(orders: DataFrame, customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered orders of the summary with their delivery's driver, zone and parsed times."""
    o = orders.filter(F.col("estado") == F.lit(DELIVERED)).select("id_pedido", "id_cliente")
    c = customers.select("id_cliente")
    d = deliveries.select("id_pedido", "conductor", "zona", "hora_programada", "hora_real")
    return (o.join(c, "id_cliente", "inner")
            .join(d, "id_pedido", "left")
            .select("conductor", F.col("zona").alias("zona_entrega"),
                    timestamp_from_text("hora_programada").alias("programada"),
                    timestamp_from_text("hora_real").alias("real")))


def zone_pairs(orders: DataFrame, customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders joined to both their customer and their delivery, with both zones."""
    o = orders.select("id_pedido", "id_cliente")
    c = customers.select("id_cliente", F.col("zona").alias("zona_cliente"))
    d = deliveries.select("id_pedido", F.col("zona").alias("zona_entrega"))
    return o.join(c, "id_cliente", "inner").join(d, "id_pedido", "inner")


def orders_lost_in_gold(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders the gold inner joins drop, per gold table, with the missing parent as reason."""
    o = orders.select("id_pedido", "id_cliente", "id_producto")
    cust = customers.select("id_cliente").filter(F.col("id_cliente").isNotNull()).distinct()
    prod = products.select("id_producto").filter(F.col("id_producto").isNotNull()).distinct()
    no_customer = o.join(cust, "id_cliente", "left_anti").select("id_pedido")
    with_customer = o.join(cust, "id_cliente", "left_semi")
    no_product = with_customer.join(prod, "id_producto", "left_anti").select("id_pedido")
    lost = (no_customer.select("id_pedido", F.lit("resumen_operativo").alias("tabla_gold"),
                               F.lit("cliente").alias("motivo"))
            .unionByName(no_customer.select("id_pedido",
                                            F.lit("master_demanda_prediccion").alias("tabla_gold"),
                                            F.lit("cliente").alias("motivo")))
            .unionByName(no_product.select("id_pedido",
                                           F.lit("master_demanda_prediccion").alias("tabla_gold"),
                                           F.lit("producto").alias("motivo"))))
    # 'cliente' sorts before 'producto': a missing customer is the reason when both apply.
    return lost.groupBy("id_pedido", "tabla_gold").agg(F.min("motivo").alias("motivo"))


COLD_CATEGORIES = ("Perecederos", "Medicamentos")


def cold_handovers(orders: DataFrame, products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct hand-overs (id_pedido, vehiculo, hora_entrega) of orders for perishables and medicines."""
    cold = products.filter(F.col("categoria").isin(*COLD_CATEGORIES)).select("id_producto")
    ordered = orders.join(cold, "id_producto", "left_semi").select("id_pedido")
    return (deliveries.select("id_pedido", "vehiculo", timestamp_from_text("hora_real").alias("hora_entrega"))
            .filter(F.col("vehiculo").isNotNull() & F.col("hora_entrega").isNotNull())
            .join(ordered, "id_pedido", "left_semi").distinct())
