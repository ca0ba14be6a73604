"""Exact duplicates by deterministic naming of text blocks.

Every text is cut into blocks of a fixed size.  All blocks are sorted, and
equal ones get the same integer as their name.  Then adjacent names are paired
and the pairs are named in the same way, until one name is left per text.
Texts have the same name exactly when they are equal: names stand for whole
contents, not for hashes that could collide.

The sort spreads equal blocks over as many tasks as they need, since their row
numbers take part in the order.  So a block that very many texts share, like a
text that is very long, never gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.groups import attach
from fleetlake.llm.tables import saved
from fleetlake.llm.words import raw_bytes, slices

BLOCK_BYTES = 8192
#: Blocks handed on at once, about 8 MB.
BLOCKS_AT_ONCE = 1024

_OWN = ["row", "doc_id", "place", "blocks", "text_sha256"]

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20


def _cut(block_bytes: int):
    """Turn texts into rows of one block each; the first block of a text carries its digest."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = raw_bytes(part.column("text"))
                data = _FOLD[data]
                counts = np.maximum(1, -(-np.diff(offsets) // block_bytes))
                owner = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = offsets[owner] + place * block_bytes
                ends = np.minimum(starts + block_bytes, offsets[owner + 1])
                digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
                for k in range(0, len(owner), BLOCKS_AT_ONCE):
                    some = slice(k, k + BLOCKS_AT_ONCE)
                    yield pa.RecordBatch.from_arrays([
                        *(part.column(c).take(pa.array(owner[some])) for c in ("row", "doc_id")),
                        pa.array(place[some], pa.int64()), pa.array(counts[owner[some]], pa.int64()),
                        pa.array([digests[o] if p == 0 else None for o, p in zip(owner[some], place[some])], pa.binary()),
                        pa.array([data[a:b].tobytes() for a, b in zip(starts[some], ends[some])], pa.binary()),
                    ], [*_OWN, "content"])
    return blocks


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal contents in one sorted partition, from 0.

    The last row is no block.  It holds the first and the last content, by
    which neighbouring partitions are joined up, and the number of runs.
    """
    first = last = part = None
    runs = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        content = batch.column("content")
        changed = np.ones(batch.num_rows, bool)
        changed[1:] = pc.not_equal(content.slice(1), content.slice(0, len(content) - 1)).to_numpy(zero_copy_only=False)
        opening = content[0].as_py()
        if part is None:
            first, part = opening, batch.column("part")[0].as_py()
        else:
            changed[0] = opening != last
        numbers = runs + np.cumsum(changed) - 1
        runs, last = int(numbers[-1]) + 1, content[-1].as_py()
        none = pa.nulls(batch.num_rows, pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, [*_OWN, "part"]), pa.array(numbers, pa.int64()), none, none],
            [*_OWN, "part", "run", "first", "last"])
    if part is not None:
        yield pa.RecordBatch.from_pylist([{"part": part, "run": runs, "first": first, "last": last}], pa.schema(
            [(c, batch.column(c).type) for c in (*_OWN, "part")]
            + [("run", pa.int64()), ("first", pa.binary()), ("last", pa.binary())]))


def _columns(id_type: str) -> str:
    return f"row long, doc_id {id_type}, place long, blocks long, text_sha256 binary"


def _named(blocks: DataFrame) -> DataFrame:
    """Replace ``content`` by ``name``, an integer that only equal contents share."""
    # Ranges are sampled on the driver, so they go by two short hashes; within them, contents themselves decide.
    hashes = [F.xxhash64("content").alias("hash"), F.xxhash64(F.lit(1), "content").alias("other_hash")]
    ranged = (blocks.select("*", *hashes).repartitionByRange("hash", "other_hash", "row", "place")
              .sortWithinPartitions("hash", "other_hash", "content", "row", "place")
              .select(*_OWN, "content", F.spark_partition_id().alias("part")))
    id_type = blocks.schema["doc_id"].dataType.simpleString()
    numbered = saved(ranged.mapInArrow(_number_runs, f"{_columns(id_type)}, part int, run long, first binary, last binary"),
                     "numbered-blocks")
    # One row per partition: few enough for a single ordered window.
    in_order = Window.orderBy("part")
    goes_on = F.coalesce((F.lag("last").over(in_order) == F.col("first")).cast("long"), F.lit(0))
    starts = (numbered.where("row IS NULL").withColumn("goes_on", goes_on)
              .select("part", (F.sum(F.col("run") - F.col("goes_on")).over(in_order) - F.col("run")).alias("start")))
    return (numbered.where("row IS NOT NULL").join(F.broadcast(starts), "part")
            .select(*_OWN, (F.col("start") + F.col("run")).alias("name")))


def _pairs(names: DataFrame) -> DataFrame:
    """Join the names of adjacent blocks, the second of which may be missing at the end of a text."""
    def name_at(side: int):
        return F.max(F.when(F.col("place") % 2 == side, F.lpad(F.hex("name"), 16, "0")))

    return (names.groupBy("row", F.shiftright("place", 1).alias("half"))
            .agg(F.max("doc_id").alias("doc_id"), F.ceil(F.max("blocks") / 2).alias("blocks"),
                 F.max("text_sha256").alias("text_sha256"), name_at(0).alias("left"), name_at(1).alias("right"))
            .select("row", "doc_id", F.col("half").alias("place"), "blocks", "text_sha256",
                    F.unhex(F.concat_ws("", "left", "right")).alias("content")))


def equal_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find texts that are identical after lower-casing the letters A to Z.

    Returns one row per row of ``docs`` with doc_id, keep_id (the largest
    doc_id among the equal texts), group_size, kept and text_sha256 (of the
    lower-cased text).  A null text counts as empty.  Exactly one row of each
    group is kept: that with the largest doc_id, a missing doc_id being
    the smallest; rows that also share the doc_id are told apart by their place
    in ``docs``, which should be a stored table.  Other columns play no part.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = _named(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
                   .mapInArrow(_cut(block_bytes), f"{_columns(id_type)}, content binary"))
    finished, level = names.where("blocks = 1").withColumn("level", F.lit(0)), 0
    left = names.agg(F.max("blocks")).first()[0] or 0
    while left > 1:
        names, left, level = _named(_pairs(names.where("blocks > 1"))), -(-left // 2), level + 1
        finished = finished.unionByName(names.where("blocks = 1").withColumn("level", F.lit(level)))

    # Names are unique within a level, and equal texts are finished at the same one.
    identity = F.struct("level", "name").alias("identity")
    texts = saved(finished.select("row", "doc_id", "text_sha256", identity), "named-texts")
    groups = texts.groupBy("identity").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    return attach(texts, groups, "identity").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"))
