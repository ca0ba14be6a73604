"""A minimal perfect hash of many strings, built in shards.

The strings of a shard are placed by the bits of several levels.  In each
level, a string gets the bit that its hash points at, provided no other string
points there; the rest go on to the next level.  The number of bits set before
its own is the string's slot.  The slots of a shard follow each other without
gaps, and every slot stores its string, so that unknown strings are told apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlake.llm.words import mixed

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Strings that are still unplaced after so many levels share their 64-bit hash with another.
_LEVELS = 48


def _points(hashes: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    return (mixed(hashes + np.full(1, level + 1, np.uint64) * _STEP) % np.asarray(sizes, np.uint64)).astype(np.int64)


def build_shard(hashes: np.ndarray, keys: pa.Array) -> dict:
    """The levels of one shard: their sizes in bits, all bits as 64-bit words, and the keys in slot order.

    Keys that no level can place follow in ``spare``.
    """
    left, sizes, words, order = np.arange(len(hashes)), [], [], []
    while len(left) and len(sizes) < _LEVELS:
        size = 64 * -(-3 * len(left) // 128)
        points = _points(hashes[left], len(sizes), size)
        alone = np.bincount(points, minlength=size)[points] == 1
        bits = np.zeros(size, bool)
        bits[points[alone]] = True
        sizes.append(size)
        words.append(np.packbits(bits, bitorder="little").view(np.uint64))
        order.append(left[alone][np.argsort(points[alone])])
        left = left[~alone]
    order = np.concatenate([*order, np.empty(0, np.int64)])
    return {"sizes": sizes, "words": b"".join(w.tobytes() for w in words),
            "keys": keys.take(pa.array(order)).to_pylist(), "spare": keys.take(pa.array(left)).to_pylist()}


@dataclass
class PerfectHash:
    """Several shards, from number ``first``; shard s owns the slots ``bounds[s - first]:bounds[s - first + 1]``."""

    first: int
    bounds: np.ndarray
    keys: pa.LargeStringArray
    sizes: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    ranks: np.ndarray
    spare: dict[tuple[int, str], int]

    @classmethod
    def join(cls, shards: pa.Table) -> PerfectHash:
        """Put consecutive shards, rows of ``shard`` and what :func:`build_shard` returns, together."""
        shards = shards.sort_by("shard").combine_chunks()
        sizes = shards["sizes"].to_pylist()
        table = np.zeros((max(map(len, sizes), default=0), len(sizes)), np.int64)
        for s, own in enumerate(sizes):
            table[:len(own), s] = own
        ends = np.cumsum(table.T.reshape(-1)).reshape(table.T.shape).T
        words = np.frombuffer(b"".join(shards["words"].to_pylist()), np.uint64)
        placed = pc.list_value_length(shards["keys"]).to_numpy()
        spares = pc.list_value_length(shards["spare"]).to_numpy()
        bounds = np.concatenate([[0], np.cumsum(placed + spares)]).astype(np.int64)
        # Slots count the bits set before, plus the spare slots of earlier shards.
        counts = np.bitwise_count(words).astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), table.sum(axis=0) // 64)
        ranks = np.cumsum(counts) - counts + (np.cumsum(spares) - spares)[owner]
        keys, spare = [], {}
        first = shards["shard"][0].as_py() if len(shards) else 0
        for s, (own, rest) in enumerate(zip(shards["keys"], shards["spare"])):
            keys += [own.values, rest.values]
            spare |= {(first + s, key): int(bounds[s] + placed[s]) + k for k, key in enumerate(rest.as_py())}
        keys = pa.chunked_array(keys, pa.string()).cast(pa.large_string()).combine_chunks()
        return cls(first, bounds, keys, table, ends - table, words, ranks, spare)

    def slots(self, shards: np.ndarray, hashes: np.ndarray, keys: pa.Array) -> np.ndarray:
        """The slot of each key, given the shard it belongs to and its hash; -1 if it isn't stored."""
        found = np.full(len(shards), -1, np.int64)
        left = np.flatnonzero((shards >= self.first) & (shards < self.first + len(self.bounds) - 1))
        for level in range(len(self.sizes)):
            own = shards[left] - self.first
            left, own = left[self.sizes[level, own] > 0], own[self.sizes[level, own] > 0]
            bit = self.starts[level, own] + _points(hashes[left], level, self.sizes[level, own])
            word, mask = self.words[bit >> 6], np.uint64(1) << (bit & 63).astype(np.uint64)
            hit = (word & mask) != 0
            found[left[hit]] = (self.ranks[bit >> 6] + np.bitwise_count(word & (mask - np.uint64(1))))[hit]
            left = left[~hit]
        placed = np.flatnonzero(found >= 0)
        stored = self.keys.take(pa.array(found[placed]))
        same = pc.equal(stored, keys.take(pa.array(placed)).cast(pa.large_string())).to_numpy(zero_copy_only=False)
        found[placed[~same]] = -1
        if self.spare:
            for i in np.flatnonzero(found < 0):
                found[i] = self.spare.get((int(shards[i]), keys[int(i)].as_py()), -1)
        return found
