"""Compare the numbers of a load with those of earlier loads by mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.contracts import Contract

#: Size of a summary; ranks read from it are off by under one per cent.
SKETCH_SIZE = 800
#: Quantiles of each side by which two of them are compared.
POINTS = 500


def summarize(rows: DataFrame, contract: Contract, column: str) -> DataFrame:
    """One row per side, ``failed`` or ``valid``, with the count and a quantile sketch of its numbers."""
    side = F.when(contract.broken_any(), "failed").otherwise("valid")
    amounts = rows.select(side.alias("lado"), F.col(column).alias("amount")).where("amount IS NOT NULL AND NOT isnan(amount)")
    return amounts.groupBy("lado").agg(F.count("*").alias("montos"),
                                       F.kll_sketch_agg_double("amount", F.lit(SKETCH_SIZE)).alias("resumen"))


def compare_loads(summaries: DataFrame) -> DataFrame:
    """Per load and side: count, median, and the distance to all earlier loads of that side.

    ``summaries`` holds what :func:`summarize` returns for each ``corrida``.
    The distance is the largest difference between the two shares of numbers
    at or below any point, from 0 (alike) to 1; NULL without earlier numbers.
    """
    earlier = summaries.select(F.col("corrida").alias("antes"), "lado", F.col("resumen").alias("anterior"))
    merged = (summaries.select("corrida", "lado").join(earlier, "lado").where("antes < corrida")
              .groupBy("corrida", "lado").agg(F.kll_merge_agg_double("anterior").alias("anteriores")))
    # Evenly spread quantiles stand for the numbers of either side.  Going through all of them in order, the
    # distance is the largest lead that one side's share gains over the other's.
    levels = F.array(*(F.lit((i + 0.5) / POINTS) for i in range(POINTS)))
    both = summaries.join(merged, ["corrida", "lado"])
    points = [both.select("corrida", "lado", F.explode(F.kll_sketch_get_quantile_double(sketch, levels)).alias("punto"), F.lit(sign).alias("signo"))
              for sketch, sign in (("resumen", 1), ("anteriores", -1))]
    in_order = Window.partitionBy("corrida", "lado").orderBy("punto")
    apart = (points[0].union(points[1]).groupBy("corrida", "lado", "punto").agg(F.sum("signo").alias("signo"))
             .withColumn("lead", F.abs(F.sum("signo").over(in_order)))
             .groupBy("corrida", "lado").agg((F.max("lead") / POINTS).alias("distancia")))
    return (summaries.join(apart, ["corrida", "lado"], "left")
            .select("corrida", "lado", "montos", F.kll_sketch_get_quantile_double("resumen", F.lit(0.5)).alias("mediana"), "distancia"))
