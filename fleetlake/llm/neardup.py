"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning, exact verification.

Two texts are linked when their sets of word shingles have at least the given
Jaccard similarity.  The result is the connected components of these links.

1. Texts with equal shingle sets become one node (aggregated before any
   shuffle, so thousands of copies cost no more than two).
2. Each node gets MinHash values.  Bands of them put similar nodes into common
   buckets; the number of bands follows from the threshold and the accepted
   miss probability.
3. Candidates compare their signatures batch by batch.  After each batch the
   posterior probability that the pair reaches the threshold is bounded, and
   the pair is dropped once it falls below the miss probability.
4. Survivors are verified on their full shingle sets.

Buckets are never expanded into all pairs.  First each node meets two members
of each of its buckets, a random one and the most connected one, which joins
almost every group.  Then only
buckets that still hold different components are compared across those
components, within the join condition, so that no link is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.tables import saved
from fleetlake.llm.words import mixed, shingle_sets, slices

BATCH = 64
BATCHES = 12
ROWS_PER_BAND = 6
#: Accepted probability that a pair at the threshold shares no bucket, or is dropped by its signatures.
MISS = 1e-6
PRUNED = 1e-5
#: Node keys up to this number are sent to all executors (about 100 MB); more are shuffled.
BROADCAST_NODES = 2_000_000


def band_count(similarity: float, rows: int = ROWS_PER_BAND, miss: float = MISS) -> int:
    """Bands after which a pair of this similarity shares no bucket with at most probability ``miss``."""
    return min(BATCH * BATCHES // rows, math.ceil(math.log(miss) / math.log(1 - similarity ** rows)))


def allowed_differences(similarity: float, miss: float = PRUNED) -> list[int]:
    """Per signature batch, the differing bits so far beyond which a pair is dropped.

    One bit of each MinHash value agrees with probability (1 + s) / 2 at
    similarity s.  With a uniform prior on s, a pair is dropped when its
    posterior probability of reaching ``similarity`` is below ``miss``.
    """
    s = (np.arange(2000) + 0.5) / 2000
    limits = []
    for seen in range(BATCH, BATCH * BATCHES + 1, BATCH):
        differing = np.arange(seen + 1)[:, None]
        log_likelihood = (seen - differing) * np.log((1 + s) / 2) + differing * np.log((1 - s) / 2)
        weight = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        posterior = weight[:, s >= similarity].sum(axis=1) / weight.sum(axis=1)
        limits.append(int(np.flatnonzero(posterior >= miss).max()))
    return limits


def _node(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketcher(size: int, bands: int):
    rng = np.random.default_rng(20_011)
    factor = rng.integers(0, 1 << 32, (BATCH * BATCHES, 1), dtype=np.uint32) | np.uint32(1)
    shift = rng.integers(0, 1 << 32, (BATCH * BATCHES, 1), dtype=np.uint32)
    band_seed = mixed(np.arange(1, bands + 1, dtype=np.uint64))

    def signature(shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        return reduce(np.minimum, ((factor * short[k:k + 1024] + shift).min(axis=1)
                                   for k in range(0, len(short), 1024)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                full = [i for i, s in enumerate(sets) if len(s)]
                values = np.stack([signature(sets[i]) for i in full]) if full else np.empty((0, BATCH * BATCHES), np.uint32)
                # The multiplier keeps parity, so a mixed bit is taken rather than the lowest one.
                bits = np.packbits((mixed(values.astype(np.uint64)) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
                keys = np.tile(band_seed, (len(full), 1))
                for k in range(ROWS_PER_BAND):
                    keys = mixed(keys + values[:, k:bands * ROWS_PER_BAND:ROWS_PER_BAND])
                bit_rows, key_rows, nodes = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                for row, i in enumerate(full):
                    bit_rows[i], key_rows[i], nodes[i] = bits[row], keys[row].view(np.int64), _node(sets[i])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.binary()),
                     pa.array(bit_rows, pa.list_(pa.int64())), pa.array(key_rows, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "node", "bits", "keys"])

    return sketch


def _full_sets(size: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_node, sets), pa.binary()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])

    return compute


def _may_reach(a: str, b: str, limits: list[int]) -> Column:
    """Sequential test of two signatures; later batches are only compared while the pair is alive."""
    differing, tests = F.lit(0), []
    for k, limit in enumerate(limits):
        differing = differing + F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k]))
        tests.append(differing <= limit)
    return reduce(lambda x, y: x & y, tests)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose full sets reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, partners: int = 3) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent similar.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one
    row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether doc_id is that one).  Null, empty
    and blank texts have no shingles and form a component each; repeated rows
    are linked like any copies.  A row without doc_id is never kept.
    ``partners`` is how many of a node's most promising candidates are
    verified before the remaining components are compared; it affects speed,
    not the result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    limits = allowed_differences(percent / 100)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = saved(docs.mapInArrow(
        _sketcher(size, band_count(percent / 100)),
        f"doc_id {id_type}, n_shingles long, node binary, bits array<long>, keys array<long>"), "sketches")

    nodes = saved(sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("bits").alias("bits"), F.first("keys").alias("keys")), "nodes")
    rows = nodes.select("node", F.posexplode("keys").alias("band", "key"))
    meeting = (rows.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("node", "key"), "node")).alias("m"))
               .where("n > 1").select("key", "n", F.col("m.node").alias("other")))
    members = saved(rows.join(meeting, "key"), "buckets")

    # A text with few changes of its own shares most buckets with its relatives; it is the hub of its buckets.
    central = members.groupBy("node").agg(F.sum("n").alias("company"))
    hubs = (members.join(central, "node").groupBy("key").agg(F.max(F.struct("company", "node")).alias("hub"))
            .select("key", F.col("hub.node").alias("other")))

    used = saved(members.select("node").distinct().join(nodes, "node"), "candidates")
    wanted = used.select(F.col("first_id").alias("wanted")).distinct()
    if used.count() <= BROADCAST_NODES:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = saved(texts.mapInArrow(_full_sets(size), "node binary, shingles array<long>")
                 .groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")

    bits = used.select("node", "bits")
    met = (members.select("node", "other").union(members.select("key", "node").join(hubs, "key").select("node", "other"))
           .where("node <> other").groupBy("node", "other").agg(F.count("*").alias("shared"))
           .join(bits.withColumnRenamed("bits", "x"), "node")
           .join(bits.toDF("other", "y"), "other").where(_may_reach("x", "y", limits)))
    best = (met.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct("shared", "other")), asc=False),
                                            1, partners).alias("best"))
            .select(F.col("node").alias("a"), F.explode("best.other").alias("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    roots = connected_components(_verified(best, sets, percent))

    placed = (members.select("key", "band", "node").join(roots, "node", "left")
              .select("key", "band", "node", F.coalesce("root", "node").alias("root")))
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    open_rows = saved(placed.join(split.select("key"), "key").join(used.select("node", "bits", "keys"), "node"), "open-buckets")
    first_common = F.array_position(F.zip_with("keys_a", "keys_b", lambda a, b: a == b), True) == F.col("band") + 1
    across = saved(open_rows.select("key", "band", *(F.col(c).alias(n) for c, n in (
        ("node", "a"), ("root", "root_a"), ("bits", "x"), ("keys", "keys_a")))).join(
            open_rows.select("key", *(F.col(c).alias(n) for c, n in (
                ("node", "b"), ("root", "root_b"), ("bits", "y"), ("keys", "keys_b")))), "key")
        .where((F.col("root_a") < F.col("root_b")) & _may_reach("x", "y", limits) & first_common)
        .select("a", "b", "root_a", "root_b"), "open-pairs")
    more = (_verified(across.select("a", "b"), sets, percent).join(across, ["a", "b"])
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    merged = connected_components(more).toDF("root", "final")

    placed = (nodes.select("node", "first_id").join(roots, "node", "left")
              .select("node", "first_id", F.coalesce("root", "node").alias("root"))
              .join(merged, "root", "left").select("node", "first_id", F.coalesce("final", "root").alias("root")))
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = saved(placed.join(least, "root").select("node", "component_id"), "components")
    return (sketches.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
