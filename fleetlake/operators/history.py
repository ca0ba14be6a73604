"""Keep every version of a row over the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extend_history(history: DataFrame | None, batch: DataFrame, key: list[str], load: int) -> DataFrame:
    """The history after a load that brought ``batch``, distinct rows whose ``key`` is filled.

    desde is the load that started a version, hasta the one that ended it,
    NULL while it is current.  The rows that a load brings for a key become
    its current versions, and its other versions end.  Keys that the load
    lacks keep theirs.  Ended versions are copied without a shuffle.
    """
    columns = batch.columns
    brought = batch.select(*columns, F.lit(load).alias("desde"), F.lit(True).alias("brought"))
    if history is None:
        return brought.select(*columns, "desde", F.lit(None).cast("int").alias("hasta"))
    current = history.where("hasta IS NULL").select(*columns, "desde", F.lit(False).alias("brought"))
    # Grouping by the whole row counts two NULLs as equal.
    versions = current.union(brought).groupBy(*columns).agg(F.min("desde").alias("desde"), F.max("brought").alias("brought"))
    touched = batch.select(*key).distinct().withColumn("touched", F.lit(True))
    extended = versions.join(touched, key, "left").select(
        *columns, "desde", F.when(F.col("touched") & ~F.col("brought"), F.lit(load)).alias("hasta"))
    return history.where("hasta IS NOT NULL").select(*extended.columns).union(extended)
