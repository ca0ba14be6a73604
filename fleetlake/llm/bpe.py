"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

Spark deals out the documents; each task keeps one in-process DuckDB
connection with the merge table and the vocabulary.  A recursive query holds
one row per word and token position.  Each round joins neighbouring tokens
with the merge table and contracts every word's leftmost pair of least rank,
until no pair is left to merge.  Decoding joins ids with the vocabulary and
concatenates the token bytes of a document in order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.chunks import SLICE_BYTES, ChunkEncoder
from fleetlake.llm.words import slices

#: Splits a text into the words that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word takes up to one round per byte; longer unbroken runs are merged with a heap instead.
LONGEST_IN_QUERY = 1_000
#: Ids that one query decodes.
IDS_AT_ONCE = 1_000_000

_ENCODE = """
WITH RECURSIVE step AS (
    SELECT word, pos, token, false AS done FROM opening
    UNION ALL
    SELECT here.word, here.pos, CASE WHEN here.pos = best.pos THEN best.merged ELSE here.token END, best.word IS NULL
    FROM (SELECT * FROM step WHERE NOT done) here
    LEFT JOIN (
        SELECT word, min(turn) >> 32 AS merged, min(turn) & 4294967295 AS pos, min_by(following, turn) AS gone
        FROM (
            SELECT pairs.word, pairs.following, (merges.merged << 32) + pairs.pos AS turn
            FROM (
                SELECT word, pos, (token << 32) + lead(token) OVER ordered AS pair, lead(pos) OVER ordered AS following
                FROM step WHERE NOT done
                WINDOW ordered AS (PARTITION BY word ORDER BY pos)
            ) pairs
            JOIN merges USING (pair)
        )
        GROUP BY word
    ) best ON here.word = best.word
    WHERE best.word IS NULL OR here.pos <> best.gone
)
SELECT word, token FROM step WHERE done ORDER BY word, pos
"""

_DECODE = """
SELECT ids.doc, string_agg(vocabulary.letters, '' ORDER BY ids.pos) AS letters
FROM ids JOIN vocabulary USING (token) GROUP BY ids.doc ORDER BY ids.doc
"""


class BytePairCodec:
    """Encoder and decoder for one rank file (a line per token: base64 bytes, blank, id)."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self._split = regex.compile(SPLIT_PATTERN)
        self._chunks = ChunkEncoder(self._encode_chunks)
        pairs, merged = [], []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32) + right)
                    merged.append(rank)
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        self._create("merges", {"pair": np.array(pairs, np.int64), "merged": np.array(merged, np.int64)})
        # Each byte is written as one letter from U+0100 on, so that text functions can join them.
        self._create("vocabulary", {"token": np.array(list(self.ranks.values()), np.int64),
                                    "letters": ["".join(chr(0x100 + b) for b in token) for token in self.ranks]})

    def _create(self, name: str, columns: dict) -> None:
        self._db.register("rows", pa.table(columns))
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
        self._db.unregister("rows")

    def _rows(self, query: str, name: str, columns: dict) -> pa.Table:
        self._db.register(name, pa.table(columns))
        rows = self._db.sql(query).to_arrow_table()
        self._db.unregister(name)
        return rows

    def merge_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word."""
        short = [i for i, word in enumerate(words) if len(word) <= LONGEST_IN_QUERY]
        lengths = np.fromiter((len(words[i]) for i in short), np.int64, len(short))
        data = np.frombuffer(b"".join(words[i] for i in short), np.uint8)
        starts = np.cumsum(lengths) - lengths
        done = self._rows(_ENCODE, "opening", {
            "word": np.repeat(np.arange(len(short)), lengths), "pos": np.arange(len(data)) - np.repeat(starts, lengths),
            "token": self._byte_ids[data]})
        tokens = done.column("token").to_numpy().astype(np.uint32)
        bounds = np.searchsorted(done.column("word").to_numpy(), np.arange(len(short) + 1))
        result = {i: tokens[bounds[k]:bounds[k + 1]] for k, i in enumerate(short)}
        return [result[i] if i in result else self._merge_long(word) for i, word in enumerate(words)]

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same contraction order for one very long word, in n log n steps."""
        ends = list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        turns: list[tuple[int, int, int]] = []

        def propose(start: int) -> None:
            if start >= 0 and ends[start] < len(word):
                stop = ends[ends[start]]
                rank = self.ranks.get(word[start:stop]) if stop - start <= 256 else None
                if rank is not None:
                    heapq.heappush(turns, (rank, start, stop))

        for start in range(len(word) - 1):
            propose(start)
        while turns:
            _, start, stop = heapq.heappop(turns)
            middle = ends[start]
            if not middle or middle >= len(word) or ends[middle] != stop:
                continue
            ends[start], ends[middle] = stop, 0
            if stop < len(word):
                before[stop] = start
            propose(start)
            propose(before[start])
        ids, start = [], 0
        while start < len(word):
            ids.append(self.ranks[word[start:ends[start]]])
            start = ends[start]
        return np.array(ids, np.uint32)

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._split.findall(chunk) for chunk in chunks.to_pylist()]
        ids = {word: self.ranks.get(word.encode()) for words in parts for word in words}
        open_words = [word for word, rank in ids.items() if rank is None]
        ids = {word: np.uint32(rank).tobytes() for word, rank in ids.items() if rank is not None}
        if open_words:
            merged = self.merge_words([word.encode() for word in open_words])
            ids.update(zip(open_words, map(np.ndarray.tobytes, merged)))
        found = [b"".join([ids[word] for word in words]) for words in parts]
        return np.frombuffer(b"".join(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)) // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and the bounds between texts; null counts as empty."""
        return self._chunks.encode(texts)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Bytes of each run of ids.  A long run is decoded in parts, so that a query's memory doesn't grow with it."""
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        texts: list[list[bytes]] = [[] for _ in bounds[1:]]
        for k in range(0, len(ids), IDS_AT_ONCE):
            some = slice(k, k + IDS_AT_ONCE)
            found = self._rows(_DECODE, "ids", {"doc": owner[some], "pos": np.arange(len(ids[some])), "token": ids[some].astype(np.int64)})
            for doc, letters in zip(found.column("doc").to_pylist(), found.column("letters").to_pylist()):
                texts[doc].append(letters.encode("utf-16-le")[::2])
        return [b"".join(parts) for parts in texts]


@lru_cache(maxsize=1)
def _codec(rank_file: bytes) -> BytePairCodec:
    """One codec per Python worker, kept for the tasks that follow."""
    return BytePairCodec(rank_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """Add the column ``token_ids`` (array of int) with the ids of ``text``.

    Null and empty texts get an empty array.  All other columns are kept; a
    column that is already called token_ids is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(rank_path))
    kept = docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, bounds = codec.encode(part.column("text"))
                column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "token_ids"])

    return kept.mapInArrow(run, kept.withColumn("token_ids", F.lit(None).cast("array<int>")).schema)


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Replace ``token_ids`` by ``decoded``, the bytes they stand for; null ids count as none."""
    ranks = encoded.sparkSession.sparkContext.broadcast(_read(rank_path))
    kept = encoded.drop("decoded")
    rest = [c for c in kept.columns if c != "token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                lists = part.column("token_ids")
                lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = codec.decode(lists.flatten().to_numpy(zero_copy_only=False),
                                     np.concatenate([[0], np.cumsum(lengths)]))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(texts, pa.binary())],
                                                 [*rest, "decoded"])

    return kept.mapInArrow(run, kept.select(*rest).withColumn("decoded", F.lit(None).cast("binary")).schema)


def round_trip_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    One row per document: doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (of the decoded
    bytes).  Null counts as empty text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(rank_path))
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, bounds = codec.encode(part.column("text"))
                texts = codec.decode(ids, bounds)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)),
                     pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string()),
                     pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
