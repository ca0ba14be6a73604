"""Words and word shingles of a batch of texts, as flat numpy and Arrow arrays.

A word is a maximal run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return, with the letters A to Z in lower case.
Everything here works on one bounded batch inside a Spark task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; numpy needs about ten times as much memory.
SLICE_BYTES = 4 << 20

_BLANK = 0x20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_FOLD[0x09:0x0E] = _BLANK


@dataclass
class Words:
    """Words of several texts: text ``i`` has the codes ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    codes: np.ndarray
    distinct: pa.LargeBinaryArray


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``limit`` bytes; a longer text stays whole.

    What Arrow no longer needs after a run goes back to the system.  Otherwise
    a Python worker would hold its peak for as long as it waits for tasks.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
        start = stop


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, and the n + 1 offsets between them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    data, offsets = raw_bytes(texts)
    data = _FOLD[data]
    inside = data != _BLANK
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(starts)
    lengths = np.flatnonzero(ends) + 1 - first
    bounds = np.searchsorted(first, offsets)
    packed = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first),
        [None, pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)), pa.py_buffer(data[inside])])
    coded = packed.dictionary_encode()
    return Words(bounds, coded.indices.to_numpy(), coded.dictionary)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each distinct word, the same in every process."""
    return pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct 64-bit hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    words = split_words(texts)
    tokens = mixed(word_hashes(words))[words.codes]
    step = np.uint64(0x9E3779B97F4A7C15)

    def chained(length: int, source: np.ndarray) -> np.ndarray:
        count = len(source) - length + 1
        total = np.full(count, length, np.uint64)
        for k in range(length):
            total = total * step + source[k:k + count]
        return mixed(total)

    whole = chained(size, tokens) if len(tokens) >= size else np.empty(0, np.uint64)
    sets = []
    for start, stop in zip(words.bounds[:-1], words.bounds[1:]):
        count = stop - start
        if count >= size:
            sets.append(np.unique(whole[start:stop - size + 1]))
        else:
            sets.append(chained(count, tokens[start:stop]) if count else np.empty(0, np.uint64))
    return sets
