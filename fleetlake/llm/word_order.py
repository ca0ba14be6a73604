"""Word probabilities from a binary code, each decision mixed from the words before it.

Frequent words have a Huffman code by their training frequency; one more leaf
stands for all other words.  Three predictors estimate every decision on the
way to a word's leaf: how often training texts took each side at all, after
the last word, and after the last two words.  A logistic mixer combines them,
with weights that depend on how often the contexts occurred and on how common
the node is.  It learns online from the training texts, predicting each word
from counts that leave this occurrence out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fleetlake.llm.words import mixed

#: Words with a code of their own; the commonest ones.
MOST_WORDS = 1 << 17
#: Each context's table has two to this number of slots, 8 bytes each.
SLOT_BITS = 20
CONTEXTS = 2
#: Sets of weights: by how common the node is and how often the contexts occurred.
GATES = 13 * 6 * 6
TOKENS_AT_ONCE = 50_000
RATE, CAUTION = 0.1, 50.0
#: Nodes that contexts are counted for, from the root down; the rarest words differ by frequency only.
MIXED_NODES = 1 << 12
_PRIOR = np.float32(0.2)


@dataclass
class WordCode:
    """The code tree.  Leaves and nodes are numbered together, by rising frequency; the root is last."""

    hashes: np.ndarray
    leaves: np.ndarray
    other: int
    #: Per leaf or node: twice the node above it, counted from the root, and the side it is on.
    up: np.ndarray
    #: Log odds of side 1 per node, counted from the root.
    odds: np.ndarray
    #: First set of weights per node, by how common it is.
    gate: np.ndarray
    #: Per leaf: where contexts begin to count, and the logarithm of its probability from there.
    entry: np.ndarray
    below: np.ndarray
    #: Per leaf: decisions from there to the root.
    steps: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The leaf of each word, by its hash."""
        if not len(self.hashes):
            return np.full(len(hashes), self.other, np.int32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.leaves[at], self.other).astype(np.int32)


def word_code(hashes: np.ndarray, times: np.ndarray, other_times: int) -> WordCode:
    """Build the tree of words that occur ``times``; all others together occur ``other_times``."""
    order = np.lexsort((np.append(hashes, np.uint64(0)), np.append(times, other_times + 1)))
    n = len(order)
    total = np.append(times, other_times + 1)[order].tolist() + [0] * (n - 1)
    up, sides, leaf, made = [0] * (2 * n - 1), np.zeros((n - 1, 2)), 0, n
    for new in range(n, 2 * n - 1):
        for side in (0, 1):
            if leaf < n and (made == new or total[leaf] <= total[made]):
                child, leaf = leaf, leaf + 1
            else:
                child, made = made, made + 1
            node = 2 * n - 2 - new
            up[child] = 2 * node + side
            sides[node, side] = total[child]
            total[new] += total[child]
    up, odds = np.array(up, np.int32), np.log((sides[:, 1] + _PRIOR) / (sides[:, 0] + _PRIOR)).astype(np.float32)
    entry, below = np.arange(n, dtype=np.int32), np.zeros(n)
    while len(deep := np.flatnonzero(up[entry] >= 2 * MIXED_NODES)):
        node, side = up[entry[deep]] >> 1, up[entry[deep]] & 1
        below[deep] -= np.logaddexp(0, np.where(side == 1, -odds[node], odds[node]))
        entry[deep] = 2 * n - 2 - node
    steps, at = np.zeros(n, np.uint8), entry.copy()
    while len(going := np.flatnonzero(at != 2 * n - 2)):
        steps[going] += 1
        at[going] = 2 * n - 2 - (up[at[going]] >> 1)
    places = np.empty(n, np.int32)
    places[order] = np.arange(n)
    by_hash = np.argsort(hashes)
    return WordCode(hashes[by_hash], places[:-1][by_hash], int(places[-1]), up, odds,
                    36 * np.log2(np.arange(1, n)[:MIXED_NODES]).astype(np.int32), entry, below, steps)


def _decisions(code: WordCode, leaves: np.ndarray, contexts: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """From the leaves up to the root: the tokens concerned, the node, the side taken and each context's slot."""
    # Tokens with the most decisions come first, so that those still on their way are always the first ones.
    steps = code.steps[leaves]
    token = np.argsort(255 - steps, kind="stable")
    going = len(leaves) - np.cumsum(np.bincount(steps))
    root, at, contexts = len(code.up) - 1, code.entry[leaves[token]], [c[token] for c in contexts]
    for n in going[:-1]:
        step = code.up[at[:n]]
        node = step >> 1
        spread = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        yield token[:n], node, step & 1, [((c[:n] ^ spread) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
                                          for c in contexts]
        at = root - node


def _parts(leaves: np.ndarray, starts: np.ndarray, end: int) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Tokens a few at a time, with hashes of the last word and of the last two; each text follows two end marks."""
    last, second = np.roll(leaves, 1), np.roll(leaves, 2)
    second[(starts + 1) % len(leaves)] = end
    last[starts] = second[starts] = end
    for a in range(0, len(leaves), TOKENS_AT_ONCE):
        part = slice(a, a + TOKENS_AT_ONCE)
        one = mixed(last[part].astype(np.uint64) + np.uint64(1))
        yield part, [one, mixed(one + second[part].astype(np.uint64))]


def count_contexts(code: WordCode, table: np.ndarray, leaves: np.ndarray, starts: np.ndarray, end: int) -> None:
    """Add to ``table`` how often each context went on with side 0 and with side 1."""
    for part, contexts in _parts(leaves, starts, end):
        for _, _, side, slots in _decisions(code, leaves[part], contexts):
            for counts, slot in zip(table, slots):
                np.add.at(counts, 2 * slot + side, np.float32(1))


def _mix(code: WordCode, table: np.ndarray, weights: np.ndarray, node: np.ndarray, slots: list[np.ndarray],
         own: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Mixed log odds of side 1, those of each predictor, and the set of weights; ``own`` sides are left out of the counts."""
    inputs, gate = [code.odds[node]], code.gate[node]
    for counts, slot, scale in zip(table, slots, (6, 1)):
        # Both counts of a slot are fetched at once, as a complex number.
        pair = counts.view(np.complex64)[slot]
        zeros, ones = pair.real, pair.imag
        if own is not None:
            zeros, ones = np.maximum(zeros - (1 - own), 0), np.maximum(ones - own, 0)
        inputs.append(np.log((ones + _PRIOR) / (zeros + _PRIOR)))
        # A float's exponent is the whole part of its binary logarithm.
        gate = gate + scale * np.minimum(((zeros + ones + np.float32(1)).view(np.int32) >> 23) - 127 >> (scale > 1), 5)
    mix = sum(w[gate] * x for w, x in zip(weights, inputs))
    return np.clip(mix, -16, 16), inputs, gate


def first_weights() -> np.ndarray:
    return np.repeat(np.array([[0.6], [0.3], [0.1]], np.float32), GATES, axis=1)


def learn(code: WordCode, table: np.ndarray, weights: np.ndarray, leaves: np.ndarray, starts: np.ndarray, end: int) -> None:
    """Adjust ``weights`` to training texts."""
    for part, contexts in _parts(leaves, starts, end):
        for _, node, side, slots in _decisions(code, leaves[part], contexts):
            side = side.astype(np.float32)
            mix, inputs, gate = _mix(code, table, weights, node, slots, side)
            error = side - 1 / (1 + np.exp(-mix))
            mass = np.bincount(gate, minlength=GATES) + CAUTION
            for w, x in zip(weights, inputs):
                w += RATE * np.bincount(gate, error * x, GATES) / mass


def chances(code: WordCode, table: np.ndarray, weights: np.ndarray, leaves: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """Logarithm of each token's probability to reach its leaf, after the words before it."""
    total = code.below[leaves]
    for part, contexts in _parts(leaves, starts, end):
        for token, node, side, slots in _decisions(code, leaves[part], contexts):
            mix, _, _ = _mix(code, table, weights, node, slots)
            total[part][token] -= np.log(1 + np.exp(np.where(side == 1, -mix, mix)))
    return total
