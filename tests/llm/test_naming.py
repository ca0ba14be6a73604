"""Exact duplicates against a comparison of whole texts. All texts are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from fleetlake.llm.naming import equal_texts

SCHEMA = "doc_id long, text string, row string, name string, keep_id string"
LOWER = {c: c + 32 for c in range(65, 91)}


def _rows():
    rng = random.Random(5)
    long = "".join(rng.choices("abcdé \n", k=700))
    texts = [None, "", " ", "Aa", "aA", "É", "é", "a", long, long.upper().replace("É", "é"), long + "a", long[:-1], "a" * 32, "a" * 33,
             "a" * 64, long[:300] + "x" + long[301:], "x" + long[1:], long[:-1] + "x", *["again"] * 30, *[long * 3] * 3]
    return list(enumerate(texts))


@pytest.mark.parametrize("block_bytes", [8, 37, 8192])
def test_groups_match_whole_texts(spark, block_bytes):
    rows = _rows()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    found = equal_texts(table, block_bytes)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected


def test_one_row_stays_without_or_with_repeated_ids(spark):
    rows = [(None, "one"), (None, "one"), (4, "two"), (4, "TWO"), (None, "two"), (4, "three")]
    found = equal_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.keep_id or 0, r.group_size) for r in found if r.kept)
    assert len(found) == 6 and kept == [(0, 2), (4, 1), (4, 3)]


def test_empty_table(spark):
    assert equal_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
