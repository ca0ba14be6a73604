"""Which columns refer to which others, found from the values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per text column and value, over all tables; NULL and empty text are no values."""
    def of_table(name: str, df: DataFrame) -> DataFrame:
        columns = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
        cells = F.array(*(F.struct(F.lit(f"{name}.{c}").alias("columna"), F.col(c).alias("valor")) for c in columns))
        return df.select(F.inline(cells))

    cells = reduce(DataFrame.union, [of_table(name, df) for name, df in tables.items()])
    return cells.where("valor <> ''").groupBy("columna", "valor").agg(F.count("*").alias("filas"))


def candidate_references(tables: dict[str, DataFrame], minimum: float = 95) -> DataFrame:
    """Pairs of columns where at least ``minimum`` per cent of one's rows hold a value of the other.

    Each value is gathered once with the columns that hold it, at most one
    entry per column.  Comparing these short lists replaces comparing the
    columns pair by pair: all pairs come out of one aggregation.
    """
    values = column_values(tables)
    held = values.groupBy("valor").agg(F.collect_list(F.struct("columna", "filas")).alias("columnas"))
    each = held.select("columnas", F.inline("columnas"))
    met = (each.select("columna", "filas", F.explode("columnas.columna").alias("referida"))
           .groupBy("columna", "referida").agg(F.sum("filas").alias("encontradas"), F.count("*").alias("valores")))
    # A column meets itself in every value, which gives its totals.
    totals = met.where("columna = referida").select("columna", F.col("encontradas").alias("filas"), F.col("valores").alias("todos"))
    return (met.where("columna <> referida").join(totals, "columna")
            .where(F.col("encontradas") * 100 >= F.col("filas") * F.lit(float(minimum)))
            .select("columna", "referida", "filas", "encontradas", (F.col("todos") - F.col("valores")).alias("valores_sueltos")))
