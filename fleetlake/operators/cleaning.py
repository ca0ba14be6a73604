"""Catalog cleaning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetlake.functions.text import number_from_text


def typed_prices(products: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Price as a double, rows whose price reads as no number dropped, price column last.

    When an ``Observation`` is given it receives ``read`` and ``dropped``
    counts from the same pass that produces the rows.
    """
    others = [c for c in products.columns if c != "precio"]
    typed = products.select(*others, number_from_text("precio").alias("precio"))
    if observation is not None:
        typed = typed.observe(observation,
                              F.count(F.lit(1)).alias("read"),
                              F.count_if(F.col("precio").isNull()).alias("dropped"))
    return typed.filter(F.col("precio").isNotNull())
