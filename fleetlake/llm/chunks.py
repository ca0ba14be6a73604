"""Encode texts by encoding every distinct chunk of a batch only once.

Byte-level tokenizers split a text before they merge bytes, and no part ever
spans a blank that is followed by something other than white space.  A text
can therefore be cut before each such blank, and the ids of the chunks, end
to end, are the ids of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text per slice: the more, the fewer chunks are looked up again, but a task takes up to 25 times as much memory.
SLICE_BYTES = 4 << 20
#: Bytes that chunks and their ids may take when they are remembered between slices: about a million chunks.
REMEMBERED_BYTES = 48 << 20
#: Chunks that are encoded in one call.
AT_ONCE = 50_000

_UNEVEN = r" ([\s\x{0b}\x{1c}-\x{1f}\x{85}\x{180e}\pZ]|$)"
BOUNDARY = re.compile(r" (?=[^\s᠎])")


def _chunk_lists(texts: pa.Array) -> pa.ListArray:
    """Cut each text at its boundaries; the blank that opens a chunk is left out."""
    uneven = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
    if not uneven.any():
        return pc.split_pattern(texts, " ")
    even, odd = np.flatnonzero(~uneven), np.flatnonzero(uneven)
    cut = pa.array([BOUNDARY.split(t) for t in texts.take(pa.array(odd)).to_pylist()], pa.list_(pa.string()))
    both = pa.concat_arrays([pc.split_pattern(texts.take(pa.array(even)), " "), cut])
    return both.take(pa.array(np.argsort(np.concatenate([even, odd]), kind="stable")))


@dataclass
class _Known:
    """Different chunks with their ids, and the turn in which each was last looked up."""

    chunks: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    ids: pa.Array = field(default_factory=lambda: pa.array([], pa.large_list(pa.uint32())))
    used: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def is_full(self) -> bool:
        return self.chunks.nbytes + self.ids.nbytes > REMEMBERED_BYTES

    def recent(self) -> _Known:
        """Leave out the chunks that weren't looked up for longest, up to half of all."""
        kept = self.used >= np.median(self.used)
        return _Known(self.chunks.filter(pa.array(kept)), self.ids.filter(pa.array(kept)), self.used[kept])


class ChunkEncoder:
    """Encodes texts with ``encode_new``, which turns strings into all their ids end to end and the count of each.

    Of the strings in one call, either all open with a boundary or none does.
    """

    def __init__(self, encode_new: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode_new = encode_new
        #: By what stands before a chunk in its text: a blank, or nothing.
        self._known = {" ": _Known(), "": _Known()}
        self._turn = 0

    def _look_up(self, chunks: pa.Array, before: str) -> tuple[np.ndarray, pa.LargeListArray]:
        """For chunks with ``before`` in front, the place of each one's ids in a list of ids."""
        known = self._known[before]
        if known.is_full():
            known = known.recent()
        if known.is_full():
            known = _Known()
        # Known chunks come first, so they keep their places and new ones follow.
        coded = pa.concat_arrays([known.chunks, chunks]).dictionary_encode()
        new = coded.dictionary.slice(len(known.chunks))
        found = [known.ids]
        for k in range(0, len(new), AT_ONCE):
            ids, counts = self._encode_new(pc.binary_join_element_wise(before, new.slice(k, AT_ONCE), ""))
            found.append(pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)])), pa.array(ids)))
        places = coded.indices.to_numpy()[len(known.chunks):]
        used = np.concatenate([known.used, np.empty(len(new), np.int64)])
        used[places] = self._turn
        self._known[before] = _Known(coded.dictionary, pa.concat_arrays(found), used)
        return places, self._known[before].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts end to end and the n + 1 bounds between texts; null counts as empty."""
        if not len(texts):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        self._turn += 1
        lists = _chunk_lists(pc.fill_null(texts.cast(pa.string()), ""))
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        flat, opens = lists.flatten(), np.zeros(bounds[-1], bool)
        opens[bounds[:-1]] = True
        places = np.empty(len(flat), np.int64)
        places[opens], opening = self._look_up(flat.filter(pa.array(opens)), "")
        places[~opens], following = self._look_up(flat.filter(pa.array(~opens)), " ")
        places[~opens] += len(opening)
        ids = pa.concat_arrays([opening, following])
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy()[places])])
        return ids.take(pa.array(places)).flatten().to_numpy(), ends[bounds]
