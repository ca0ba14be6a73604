"""Rows that a stream has already taken, remembered as stored hashes.

A stream that drops repeats of any age would have to keep every row in its
state.  Here each batch stores a 128-bit hash per row instead, 16 bytes, and
the next batches are anti-joined to these tables.  From time to time the
hashes of many batches are merged into one table, dealt into buckets by hash,
so that checking a batch against it shuffles only the batch.

Everything is written once per batch, and a batch is only compared with
earlier ones.  So a batch that runs again after a failure finds the same rows
unseen as the first time.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from fleetlake.sources.storage import TableStore, list_children
from fleetlake.streaming.batches import committed_batches, write_batch_once

HASHES = ["hash", "other_hash"]
_MERGED = re.compile(r"^through-(\d{12})$")


class SeenRows:
    """The hashes stored below ``root`` of all rows taken so far, by the columns of ``schema``.

    After ``merge_every`` batches their hashes are merged with the older ones
    into ``buckets`` (default: the session's number of shuffle partitions).
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, merge_every: int = 32, buckets: int | None = None):
        self.spark, self.root, self.schema = spark, root, schema
        self.merge_every, self.buckets = merge_every, buckets
        self._store = TableStore(spark, f"{root}/merged")

    def _hashed(self, rows: DataFrame) -> DataFrame:
        # Hashes skip NULLs, so the places of NULLs are hashed too; adding 0 turns -0.0 into 0.0.
        values = [F.col(f.name) + 0.0 if isinstance(f.dataType, DoubleType) else F.col(f.name) for f in self.schema]
        values += [F.col(f.name).isNull() for f in self.schema]
        return rows.withColumns({"hash": F.xxhash64(*values), "other_hash": F.xxhash64(F.lit(1), *values)})

    def _merged_before(self, batch_id: int) -> tuple[int, DataFrame | None, int | None]:
        """The newest merged hashes of batches before ``batch_id``: the last batch in them, the table, its buckets."""
        names = filter(None, map(_MERGED.match, list_children(self.spark, self._store.root)))
        for last in sorted((int(m.group(1)) for m in names), reverse=True):
            if last < batch_id:
                table, buckets = self._store.read_bucketed(f"through-{last:012d}", "hashes", HASHES)
                if table is not None:
                    return last, table, buckets
        return -1, None, None

    def _since(self, last: int, batch_id: int) -> DataFrame | None:
        paths = [path for batch, path in committed_batches(self.spark, f"{self.root}/batches") if last < batch < batch_id]
        return self.spark.read.schema("hash long, other_hash long").parquet(*paths) if paths else None

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The distinct rows that no batch before ``batch_id`` had."""
        new = self._hashed(rows.distinct())
        last, merged, _ = self._merged_before(batch_id)
        for known in (merged, self._since(last, batch_id)):
            if known is not None:
                new = new.join(known, HASHES, "left_anti")
        return new.select(*rows.columns)

    def remember(self, rows: DataFrame, batch_id: int) -> None:
        """Store the hashes of the rows taken from a batch, and merge older ones when it is time."""
        write_batch_once(self._hashed(rows).select(*HASHES), f"{self.root}/batches", batch_id)
        last, merged, buckets = self._merged_before(batch_id + 1)
        if batch_id - last < self.merge_every:
            return
        buckets = buckets or self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        recent = self._since(last, batch_id + 1).repartition(buckets, *HASHES)
        hashes = reduce(DataFrame.unionByName, [t for t in (merged, recent) if t is not None])
        self._store.write_version(hashes, f"through-{batch_id:012d}", "hashes", bucket_by=HASHES, buckets=buckets)
