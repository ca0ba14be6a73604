"""Keyed merge of a batch into a table: replace whole rows of matching keys, insert new keys.

Nothing is deleted.  When the batch holds several different rows for one key,
exactly one of them is kept, chosen deterministically (the greatest row value)
so that repeating the same merge gives the same table.  Rows whose key has a
NULL part cannot be matched by key: such target rows stay, and such batch rows
are inserted unless an identical row (compared NULL-safely on
``match_columns``, the input columns without audit stamps) is already there,
so merging the same batch twice still equals merging it once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_present(key: list[str]):
    return reduce(and_, [F.col(k).isNotNull() for k in key])


def one_row_per_key(batch: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per non-NULL key (the greatest by value); rows with a NULL key part stay.

    This is a grouped ``max`` with map-side partial aggregation, so a key
    that holds a large share of the batch is reduced inside each task before
    the shuffle.
    """
    keyed = _greatest_per_key(batch.filter(_key_present(key)), key)
    return keyed.unionByName(batch.filter(~_key_present(key)))


def _greatest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in key]
    return (rows.groupBy(*key)
            .agg(F.max(F.struct(*values)).alias("_row"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])
            .select(*rows.columns))


def bucketed_upsert(target: DataFrame, batch: DataFrame, key: list[str], buckets: int) -> DataFrame:
    """The target after merging ``batch`` by ``key``, partitioned by key into ``buckets`` parts.

    A target that is stored in as many buckets by ``key`` stays where it is:
    only the batch is shuffled.  No row of the batch may miss a part of its key.
    """
    keyed = _greatest_per_key(batch, key).repartition(buckets, *key)
    kept = target.join(keyed.select(*key), on=key, how="left_anti")
    return kept.select(*batch.columns).unionByName(keyed)


def keyed_upsert(target: DataFrame, batch: DataFrame, key: list[str],
                 match_columns: list[str] | None = None) -> DataFrame:
    """The target after merging ``batch`` by ``key`` (whole-row replace, insert, no delete)."""
    match_columns = match_columns or batch.columns
    keyed = _greatest_per_key(batch.filter(_key_present(key)), key)
    kept = target.join(keyed.select(*key), on=key, how="left_anti")
    unkeyed = batch.filter(~_key_present(key))
    seen = target.filter(~_key_present(key)).select(
        *[F.col(c).alias(f"_t_{c}") for c in match_columns]).distinct()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in match_columns])
    new_unkeyed = unkeyed.join(seen, same, "left_anti")
    return kept.select(*batch.columns).unionByName(keyed).unionByName(new_unkeyed)
