"""Give rows facts about their group when some groups hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in this many rows gets its facts by broadcast.
SPREAD = 1000


def attach(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Join ``facts``, one row per ``key``, to ``rows``; rows without facts are left out.

    The keys that hold over a thousandth of the rows, fewer than a thousand
    of them, are broadcast, so their rows stay where they are.  The others
    meet their facts in a shuffle, where no key can weigh down a task.
    ``rows`` is read three times, so it should be a stored table.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("rows_of_key"))
    total = rows.count()
    heavy = F.broadcast(counts.where(F.col("rows_of_key") * SPREAD > total).select(key))
    return (rows.join(F.broadcast(facts.join(heavy, key)), key)
            .unionByName(rows.join(heavy, key, "left_anti").join(facts, key)))
