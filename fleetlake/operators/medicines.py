"""Prices of medicines that can replace each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A number of up to nine digits and three decimals, and a unit, within optional white space.
STRENGTH_PATTERN = r"(?U)^\s*([0-9]{1,9}(?:[.,][0-9]{1,3})?)\s*([mM][gG]|[gG]|[mM][cC][gG]|[mM][lL]|[uU][iI])\s*\z"


def compare_prices(medicines: DataFrame) -> DataFrame:
    """Makers and price range per ingredient, dispensing unit and strength, with the cheapest brand.

    Strengths in g and mcg count in mg.  Rows whose strength doesn't read, and
    those without ingredient, unit or a positive, finite price, are left out.
    mas_barato is NULL if no row at the lowest price has a brand name.
    """
    amount, unit = (F.regexp_extract("concentracion", STRENGTH_PATTERN, i) for i in (1, 2))
    unit = F.lower(unit)
    # Exact decimals, so that 0.5 g and 500 mg are one strength.
    factor = F.when(unit == "g", "1000").when(unit == "mcg", "0.001").otherwise("1").cast("decimal(7,3)")
    dose = (F.replace(amount, F.lit(","), F.lit(".")).try_cast("decimal(12,3)") * factor).cast("decimal(18,6)")
    price = F.col("precio_por_tableta")
    priced = medicines.where(
        F.col("concentracion").rlike(STRENGTH_PATTERN) & F.col("principio_activo").isNotNull()
        & F.col("unidad_de_dispensacion").isNotNull() & (price > 0) & (price < float("inf")))
    same = ["principio_activo", "unidad_de_dispensacion", "dosis", "unidad"]
    named = F.when(F.col("nombre_comercial").isNotNull(), F.struct(price.alias("precio"), "nombre_comercial"))
    # One row per maker first: makers are then counted without sending every row to its group.
    makers = (priced.withColumn("dosis", dose).withColumn("unidad", F.when(unit == "ui", "UI").when(unit == "ml", "ml").otherwise("mg"))
              .groupBy(*same, "fabricante").agg(F.min(price).alias("low"), F.max(price).alias("high"), F.min(named).alias("named")))
    return (makers.groupBy(*same)
            .agg(F.count("fabricante").alias("fabricantes"), F.min("low").alias("precio_min"),
                 F.max("high").alias("precio_max"), F.min("named").alias("named"))
            .select(*same, "fabricantes", "precio_min", "precio_max",
                    F.when(F.col("named.precio") == F.col("precio_min"), F.col("named.nombre_comercial")).alias("mas_barato")))
