"""Mix document sources to target weights by Pareto order sampling.

Every source gets a target in words.  Whole copies that the target certainly
holds are given to each of its documents; what is left is a sample without
repeats.  Documents are ranked by random odds divided by their inclusion odds,
and the ranking is cut where the words taken come nearest to the target.

The cut needs no sort of a whole source: word counts per slice of the ranking
find the slice that holds the cut, and only that slice is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.groups import attach
from fleetlake.llm.tables import saved

#: Slices of each source's ranking.  The one that holds the cut is ordered in one task.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _named(source: str) -> Column:
    """The source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("named_source")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: source, source_size, target.

    ``share`` times all words are split by weight; sources in code point order
    (null last) take the ``weights`` in turn.  No target exceeds ``most``
    times its source's size; the excess goes to the other sources by weight.
    """
    every, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, map(float, weights)))[((F.row_number().over(by_name) - 1) % len(weights)).cast("int")]
    sized = (rows.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("weight", weight).withColumn("most", most * F.col("source_size")))
    # Sources reach their limit in this order.  The level rises while limited
    # sources leave and falls afterwards, so the right one is the highest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    left = F.lit(share) * F.sum("source_size").over(every) - F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most")
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sized.withColumn("level", left / open_weight)
            .select("source", "source_size",
                    F.least("most", F.col("weight") * F.max("level").over(every)).alias("target")))


def allocate_copies(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                    preference: str | None = None, seed: int = 17, mark: str | None = None) -> DataFrame:
    """Add source_size, target and copies (how often the mix takes the document).

    ``rows`` needs doc_id, source and size (words, not null).  It is read
    several times, so it should be a stored table.  ``preference`` may name a
    column of positive numbers that multiply a document's odds to be in the
    sample; null counts as 1.  The random numbers depend on doc_id and
    ``seed`` alone, so reruns agree; where ids are missing or repeated,
    ``mark`` may name a column that tells such rows apart.  Rows that still
    have the same number are taken in their stored order.  A document without
    words may be taken but adds none.
    """
    targets = source_targets(rows, weights, share, most)
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (targets.withColumn("whole", F.floor(factor + 1e-9))
               .withColumn("part", F.greatest(factor - F.col("whole"), F.lit(0.0)))
               .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")))

    numbers = F.xxhash64("doc_id", F.lit(seed), *([mark] if mark else []))
    chance = (F.shiftrightunsigned(numbers, 11) + 0.5) / F.lit(float(1 << 53))
    liking = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    # Within a source the common factor part / (1 - part) of the inclusion odds doesn't change the order.
    ranked = (rows.withColumn("turn", F.struct((chance / (1 - chance) / liking).alias("odds"), F.monotonically_increasing_id().alias("row")))
              .withColumn("slice", F.floor(SLICES * (1 - 1 / (1 + F.col("turn.odds"))))))

    slices = (ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")))
    cut = (slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
           .where("before < wanted AND wanted <= before + words")
           .select(F.col("s.source").alias("cut_source"), F.col("slice").alias("cut_slice"), "before", "wanted"))
    within = Window.partitionBy("source").orderBy("turn")
    last = (ranked.join(cut, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("slice") == F.col("cut_slice")))
            .withColumn("reached", F.col("before") + F.sum("size").over(within))
            .groupBy("source").agg(
                F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("wanted"), F.col("turn"))).alias("last"),
                F.min("cut_slice").alias("cut_slice")))
    facts = (targets.alias("t").join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
             .select(F.col("t.source").alias("of"), "source_size", "target", "whole", "last", "cut_slice"))
    sampled = (F.col("slice") < F.col("cut_slice")) | ((F.col("slice") == F.col("cut_slice")) & (F.col("turn") <= F.col("last")))
    names = [c for c in rows.columns if c not in ("source_size", "target", "copies")]
    # A source may hold most rows, so those of large sources stay where they are and get its facts by broadcast.
    facts = saved(facts.select(_named("of"), "source_size", "target", "whole", "last", "cut_slice"), "source-targets")
    return (attach(ranked.select(_named("source"), *names, "turn", "slice"), facts, "named_source")
            .select(*names, "source_size", "target",
                    (F.col("whole") + F.coalesce(sampled.cast("long"), F.lit(0))).alias("copies")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns only."""
    own = docs.columns
    packed = docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("mark"), F.struct(*own).alias("document"))
    return (allocate_copies(packed, mark="mark", **settings)
            .select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("document.*"))
