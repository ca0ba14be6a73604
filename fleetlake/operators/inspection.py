"""Inspection of written tables: column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame) -> DataFrame:
    """One row per column: type name, table row count and non-NULL count, from one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(name).alias("columna"), F.lit(dtype).alias("tipo"),
                        F.col("_rows").alias("filas"), F.col(f"_nn{i}").alias("no_nulos"))
               for i, (name, dtype) in enumerate(df.dtypes)]
    return counts.select(F.inline(F.array(*entries)))


def rejection_reasons(quarantine: DataFrame, contract) -> DataFrame:
    """Rejected rows per run and broken rule, read back from a quarantine.

    The quarantine keeps each rejected row's input columns, so its broken
    rules are evaluated again from them (rules are deterministic).  A row
    breaking several rules counts once under each.  The run is identified by
    the row's ``error_timestamp``.
    """
    return (quarantine
            .select(F.col("error_timestamp").alias("corrida"),
                    F.explode(contract.failed_rules()).alias("regla"))
            .groupBy("corrida", "regla")
            .agg(F.count(F.lit(1)).alias("filas"))
            .select(F.lit(contract.entity).alias("entidad"), "corrida", "regla", "filas"))
