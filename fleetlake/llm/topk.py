"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are dealt into groups of bounded size, and queries into blocks; Spark
pairs each block with each group.  Within a group the vectors are sorted by
length and cut into buckets.  A query that already has k results knows the
score it must beat, and from it the cosine that a bucket's vectors must reach.
Above 1 the bucket is skipped.  A high cosine bounds the range of the query's
largest coordinate, which leaves few candidates; a low one only bounds their
length.  Candidates are verified by their exact integer products: in floating
point where vectors are short enough for that, else with whole numbers of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import saved

#: Vectors of a group and queries of a block; both travel as one row.
GROUP_ROWS = 16_384
BLOCK_ROWS = 512
BUCKET_ROWS = 1_024
#: Lengths within a bucket differ by at most this factor.
BUCKET_RATIO = 0.9
#: From this cosine on, one coordinate narrows candidates down better than the length.
HIGH_COSINE = 0.7
_SLACK = 1e-9
#: Whole numbers up to this size are exact in floating point.
_EXACT = float(1 << 53)
_LONG = (1 << 63) - 1


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Add ``parts``: each component times ``scale``, rounded down, as whole doubles.

    Rows whose vector is null, or holds a null or a component that isn't
    finite, are left out.
    """
    scaled = F.transform("embedding", lambda x: scale * x.cast("double"))
    # A double of this size is whole already, and may not fit a long.
    parts = F.transform(scaled, lambda x: F.when(F.abs(x) < _EXACT, F.floor(x).cast("double")).otherwise(x))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", parts.alias("parts"))


def _packed(rows: DataFrame, per_row: int, count: int, name: str) -> DataFrame:
    """Gather about ``per_row`` vectors into each row, at random."""
    groups = max(1, math.ceil(count / per_row))
    dealt = rows.withColumn(name, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy(name).agg(F.collect_list(F.struct("vec_id", "parts")).alias(f"{name}_rows"))


def _unpacked(rows: pa.ListScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of a matrix, and their ids; missing components count as 0."""
    ids, lists = rows.values.flatten()
    lengths = lists.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    matrix = np.zeros((len(lengths), width))
    matrix[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
    return matrix, ids.to_numpy()


def _candidates(query: np.ndarray, size: float, least: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of a bucket that may reach the score ``least``, by coordinate or by length."""
    cosine = least / (size * lengths[0]) - _SLACK if size * lengths[0] > 0 else (1.0 if least <= 0 else 2.0)
    if least <= 0:
        return np.arange(len(vectors))
    if cosine > 1:
        return np.empty(0, np.int64)
    if cosine < HIGH_COSINE:
        return np.arange(np.searchsorted(-lengths, -least / size * (1 - _SLACK), side="right"))
    # With the query at angle a to an axis, a vector within the angle t of it lies between a - t and a + t.
    focus = np.abs(query).argmax()
    angle, reach = math.acos(max(-1.0, min(1.0, query[focus] / size))), math.acos(max(cosine, -1.0))
    share = vectors[:, focus] / np.maximum(lengths, 1e-300)
    return np.flatnonzero((share >= math.cos(min(math.pi, angle + reach)) - _SLACK)
                          & (share <= math.cos(max(0.0, angle - reach)) + _SLACK))


def _products(vectors: np.ndarray, query: np.ndarray, most: float) -> np.ndarray:
    """Exact inner products, given the highest product of lengths, which no partial sum exceeds."""
    if most < _EXACT / 2:
        return vectors @ query
    whole = [int(x) for x in query]
    products = np.empty(len(vectors), object)
    products[:] = [sum(int(x) * y for x, y in zip(vector, whole)) for vector in vectors]
    return products


def _highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    if scores.dtype != object:
        return np.lexsort((ids, -scores))[:k]
    return np.array(sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:k], np.int64)


def _beyond(score: int) -> bytes:
    """Orders the scores that a long can't tell apart; empty for all others."""
    return (score + (1 << 1100)).to_bytes(138, "big") if abs(score) >= _LONG else b""


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    buckets, start = [], 0
    while start < len(ids):
        stop = min(start + BUCKET_ROWS, int(np.searchsorted(-lengths, -lengths[start] * BUCKET_RATIO, side="right")))
        buckets.append((start, stop))
        start = stop
    for query, own in zip(queries, query_ids):
        size, scores, found = math.sqrt(query @ query), np.empty(0), np.empty(0, np.int64)
        for start, stop in buckets:
            least = scores[-1] if len(scores) == k else -math.inf
            rows = start + _candidates(query, size, least, vectors[start:stop], lengths[start:stop])
            rows = rows[ids[rows] != own]
            scores, found = np.concatenate([scores, _products(vectors[rows], query, size * lengths[start])]), np.concatenate([found, ids[rows]])
            best = _highest(scores, found, k)
            scores, found = scores[best], found[best]
        yield own, found, scores


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """Return each query's ``k`` highest integer inner products with the other rows.

    Both tables have vec_id and embedding; see :func:`integer_vectors` for the
    rows that take part.  A query meets every row but those with its own
    vec_id.  Equal scores rank by smaller vec_id; repeated rows each count.
    If a query's vec_id occurs more than once, its greatest vector counts.
    Shorter vectors are filled up with 0.  Components may have any size that a
    float holds.  Returns query_id, rank, vec_id and score; a query with fewer
    than ``k`` other rows has as many results.  Ranks follow the exact products
    even where these exceed a long; score is then the nearest long.
    """
    vectors = saved(integer_vectors(rows, scale), "vectors")
    asked = saved(integer_vectors(queries, scale).groupBy("vec_id").agg(F.max("parts").alias("parts")), "query-vectors")
    width, count, largest = vectors.agg(
        F.max(F.size("parts")), F.count("*"), F.max(F.array_max(F.transform("parts", F.abs)))).first()
    if (largest or 0) >= 2.0 ** 500:
        raise ValueError("vector components exceed the range of floats")
    width = max(width or 1, asked.agg(F.max(F.size("parts"))).first()[0] or 1)
    groups = max(1, math.ceil(count / GROUP_ROWS))
    blocks = _packed(asked, BLOCK_ROWS, asked.count(), "block").withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>")))
    pairs = _packed(vectors, GROUP_ROWS, count, "group").join(blocks, "group")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, block in zip(*batch.columns):
                found = list(_best(*_unpacked(block, width), *_unpacked(group, width), k))
                exact = [int(score) for _, _, scores in found for score in scores]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([own for own, _, _ in found], [len(ids) for _, ids, _ in found]).astype(np.int64)),
                     pa.array(np.concatenate([ids for _, ids, _ in found])),
                     pa.array([min(max(score, -_LONG - 1), _LONG) for score in exact], pa.int64()),
                     pa.array([_beyond(score) for score in exact], pa.binary())],
                    ["query_id", "vec_id", "score", "beyond"])

    found = pairs.select("group_rows", "block_rows").mapInArrow(
        search, "query_id long, vec_id long, score long, beyond binary")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.desc("beyond"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
