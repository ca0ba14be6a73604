"""Source differences against exact integer arithmetic over all terms. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm.divergence import shares, source_divergence
from fleetlake.llm.perfect_hash import PerfectHash, build_shard
from fleetlake.llm.words import mixed

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, term string, shard string"


def _expected(rows, ranks):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= 3]
        own = {source: [c[term] for term in kept] for (of, source), c in counts.items() if of == lang}

        def share(values):
            return [1 + 10 ** 9 * (n + 1) // (sum(values) + len(kept)) for n in values]

        def ranked(part, source, items, limit=None):
            order = sorted((-value, item.encode()) for value, item in items)[:limit]
            found.update((lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(order, 1))

        p, q = {source: share(values) for source, values in own.items()}, share([sum(x) for x in zip(*own.values())])
        for source in own:
            ranked("pair", source, [(sum((a - b) ** 2 // b for a, b in zip(p[source], p[other])), other) for other in own if other != source])
            ranked("term", source, [((a - b) ** 2 // b, term) for n, a, b, term in zip(own[source], p[source], q, kept) if n and a > b], ranks)
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [a + b + c for a in "tkésß中" for b in "aÄo" for c in ("n", "L-r", "x1y", "")]
    rows = [(i, " ".join(rng.choices(words[i % 5:], k=rng.randrange(60))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "Ü", None]))
            for i in range(150)]
    return rows + [(200, None, "xx", "only"), (201, "one two", "yy", "a"), (202, "", "yy", "b"), (203, "123 _", None, "c")]


@pytest.mark.parametrize("broadcast_bytes,ranks", [(1 << 20, 200), (1, 3)])
def test_differences_match_exact_arithmetic(spark, rows, broadcast_bytes, ranks):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    found = source_divergence(table, ranks=ranks, broadcast_bytes=broadcast_bytes)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = list(map(tuple, found.collect()))
    assert len(found) == len(set(found)) and set(found) == _expected(rows, ranks)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, total = np.array([1, 9_300_000_001, 10 ** 14]), 2 * 10 ** 14
    assert shares(counts, total).tolist() == [1 + 10 ** 9 * int(n) // total for n in counts]


def test_perfect_hash_has_no_gaps_and_knows_its_keys():
    keys = pa.array([f"word{i}" for i in range(1000)] + ["twin", "other twin"])
    hashes = mixed(np.arange(1, 1003, dtype=np.uint64))
    hashes[-1] = hashes[-2]
    shard = np.arange(1002) % 3 + 5
    shard[-2:] = 6
    rows = [{"shard": s, **build_shard(hashes[shard == s], keys.filter(pa.array(shard == s)))} for s in (5, 6, 7)]
    table = PerfectHash.join(pa.Table.from_pylist(rows))
    slots = table.slots(shard, hashes, keys)
    assert sorted(slots) == list(range(1002))
    assert table.keys.take(pa.array(slots)).to_pylist() == keys.to_pylist()
    assert (table.slots(shard, hashes, pa.array(["unknown"] * 1002)) == -1).all()
    assert (table.slots(shard + 3, hashes, keys)[shard > 5] == -1).all()
