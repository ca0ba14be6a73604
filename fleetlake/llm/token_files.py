"""Files of token ids from which single documents can be read.

A file is a sequence of independent zstandard frames, one per document, with
the ids as little-endian unsigned 32-bit integers.  Its last frame is a
skippable one that holds the seek table: per document its id, token count,
checksum, and the place and size of its frame.  An empty skippable frame
follows every frame; any zstandard tool can therefore still decompress the
whole file.

Spark's text writer and binary reader move the bytes, so files can be in any
store that Spark reaches.
"""

from __future__ import annotations

import io
import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.chunks import BOUNDARY, SLICE_BYTES, ChunkEncoder
from fleetlake.llm.tables import saved
from fleetlake.llm.words import slices

#: Chunks that are encoded as one text.
JOINED = 500
_SKIPPABLE = 0x184D2A50
_GAP = struct.pack("<II", _SKIPPABLE, 0)
_FOOTER = "<QI"
_MARK = 0x54494446
_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("tokens", "<u8"), ("crc32", "<u4"), ("at", "<u8"), ("size", "<u8")])


class TokenFile:
    """Random access to the documents of one open file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        size = file.seek(0, io.SEEK_END)
        self.table = np.empty(0, _ENTRY)
        if size:
            tail = len(_GAP) + struct.calcsize(_FOOTER)
            file.seek(size - tail)
            count, mark = struct.unpack(_FOOTER, file.read(struct.calcsize(_FOOTER)))
            if mark != _MARK:
                raise ValueError("not a token file, or its end is missing")
            file.seek(size - tail - count * _ENTRY.itemsize)
            self.table = np.frombuffer(file.read(count * _ENTRY.itemsize), _ENTRY)

    def raw_ids(self, row: int) -> bytes:
        """Decompress one document's ids and check them."""
        entry = self.table[row]
        self._file.seek(int(entry["at"]))
        ids = zstandard.ZstdDecompressor().decompress(self._file.read(int(entry["size"])))
        if zlib.crc32(ids) != entry["crc32"]:
            raise ValueError(f"the ids of document {entry['doc_id']} are damaged")
        return ids


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder per Python worker, kept for the tasks that follow."""
    # A task has one core; threads of the library's own would only cost time.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    sizes = np.zeros(tokenizer.get_vocab_size() + 1, np.int64)
    for token, number in tokenizer.get_vocab().items():
        # Byte-level vocabularies write each byte as one character.
        sizes[min(number, len(sizes) - 1)] = len(token)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [array("I", e.ids) for e in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.frombuffer(b"".join(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def encode_new(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks that open with a boundary many at a time, and tell their ids apart by the bytes they stand for."""
        if BOUNDARY.match(chunks[0].as_py()) is None:
            return encode(chunks)
        runs = pa.array([*range(0, len(chunks), JOINED), len(chunks)], pa.int32())
        ids, _ = encode(pc.binary_join(pa.ListArray.from_arrays(runs, chunks), ""))
        reached = np.cumsum(sizes[np.minimum(ids, len(sizes) - 1)])
        wanted = np.cumsum(pc.binary_length(chunks).to_numpy(), dtype=np.int64)
        ends = np.searchsorted(reached, wanted)
        if ends[-1] != len(reached) - 1 or (reached[ends] != wanted).any():
            # Tokens that don't stand for their own bytes, as after a normalizer.
            return encode(chunks)
        return ids, np.diff(ends, prepend=-1)

    return ChunkEncoder(encode_new)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``text`` and write it below ``path``, in ascending doc_id order over all files.

    ``end_id`` follows each document.  Null and empty texts hold just that id.
    Documents without doc_id come first.  ``tokenizer_path`` names the JSON
    file of a byte-level tokenizer; special tokens within a text are ordinary
    text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = _encoder(tokenizer.value), zstandard.ZstdCompressor(level=1)
        table, at = [], 0
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                found = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds, bounds[1:]):
                    raw = ids[a:b].tobytes() + end
                    found.append(frame := compressor.compress(raw))
                    table.append((doc_id or 0, doc_id is not None, b - a + 1, zlib.crc32(raw), at, len(frame)))
                    at += len(frame) + len(_GAP)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])
        if table:
            seek_table = np.array(table, _ENTRY).tobytes() + struct.pack(_FOOTER, len(table), _MARK)
            last = struct.pack("<II", _SKIPPABLE, len(seek_table)) + seek_table
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary())], ["value"])

    (docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id").mapInArrow(frames, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", _GAP.decode("ascii")).text(path))


def _part_number(path: str) -> Column:
    return F.regexp_extract(path, r"part-([0-9]+)[^/]*$", 1).cast("long")


def _contents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """Return doc_id and token_ids of the asked documents; no other frame is decompressed."""
    wanted = np.array(sorted(doc_ids), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch.column("content")):
            file = TokenFile(pa.BufferReader(content.as_buffer()))
            rows = np.flatnonzero(np.isin(file.table["doc_id"], wanted) & (file.table["has_id"] == 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(file.table["doc_id"][rows]),
                 pa.array([np.frombuffer(file.raw_ids(r), np.int32) for r in rows], pa.list_(pa.int32()))],
                ["doc_id", "token_ids"])

    return _contents(spark, path).mapInArrow(run, "doc_id long, token_ids array<int>")


def document_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read all files and tell where each document lies in the overall sequence of ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, computed from the decompressed ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                file = TokenFile(pa.BufferReader(content.as_buffer()))
                ids = [(len(raw) // 4, zlib.crc32(raw)) for raw in map(file.raw_ids, range(len(file.table)))]
                counts = np.array([n for n, _ in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(ids), pa.string()),
                     pa.array(file.table["doc_id"], pa.int64(), mask=file.table["has_id"] == 0),
                     pa.array(np.cumsum(counts) - counts), pa.array(counts), pa.array([c for _, c in ids], pa.int64())],
                    ["path", "doc_id", "within", "n_tokens", "ids_crc32"])

    found = saved(_contents(spark, path).mapInArrow(
        run, "path string, doc_id long, within long, n_tokens long, ids_crc32 long"), "token-positions")
    # One row per file: few enough for a single ordered window.  Part numbers outgrow their five digits,
    # so files go by the number itself.
    before = (found.groupBy("path").agg(F.sum("n_tokens").alias("n"))
              .select("path", (F.sum("n").over(Window.orderBy(_part_number("path"))) - F.col("n")).alias("before")))
    return found.join(before, "path").select("doc_id", (F.col("before") + F.col("within")).alias("start"),
                                             "n_tokens", "ids_crc32")
