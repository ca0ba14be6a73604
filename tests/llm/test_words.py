"""Words and slices of batches."""

import os

import pyarrow as pa

from fleetlake.llm.words import slices


def _resident_bytes() -> int:
    with open("/proc/self/statm", encoding="ascii") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_memory_of_a_slice_goes_back_to_the_system():
    parts = slices(pa.RecordBatch.from_pydict({"text": ["a", "b"]}), "text", 1)
    next(parts)
    scratch = [pa.array(range(50_000)) for _ in range(400)]
    size = sum(x.nbytes for x in scratch)
    del scratch
    before = _resident_bytes()
    next(parts)
    assert before - _resident_bytes() > size / 2
