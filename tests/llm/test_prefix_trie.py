"""The conversation trie against one built from all beginnings at once. All turns are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from fleetlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, words string"


def _rows():
    rng = random.Random(11)
    rows = []
    for conv in [*range(0, 130), 10 ** 12, 10 ** 12 + 7]:
        if conv in (40, 41):
            continue
        for turn in range(rng.choice([1, 2, 3, 5, 8])):
            rows.append((conv, turn or None, rng.choice(["user", None, ""]), rng.choice(["yes", "no  more", None, " ", "Ah\tso it is"])))
    rows += [(conv, turn, "user", "the same") for conv in range(200, 260) for turn in range(1, 5)]
    return rows + [(3, 9, "b", "tie"), (3, 9, "a", "tie"), (3, 9, "a", "Tie")]


def _expected(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(turns)] for conv, turns in own.items()}
    whole = {}
    for conv, turns in own.items():
        taken = zlib.crc32(str(conv).encode()) % 4
        whole[conv] = own.get(conv - conv % 20, [])[:taken] + turns[taken:]
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own_saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own_saved + sum(below[c][1] for c in children[node]))
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *below[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(whole[c]) == len(node)).encode()).hexdigest())
                  for node, m in members.items())


@pytest.mark.parametrize("shard", [1, 7, 2048])
def test_nodes_match_brute_force(spark, shard):
    rows = _rows()
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    sequences = prefix_trie.with_shared_openings(prefix_trie.turn_sequences(table))
    # Small shards make most nodes shared between shards.
    found = prefix_trie.prefix_trie(sequences, shard_conversations=shard).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == _expected(rows)


def test_rows_without_conversation_and_empty_tables(spark):
    none = spark.createDataFrame([(None, 1, "user", "lost", "x", "y")], SCHEMA)
    assert prefix_trie.prefix_trie(prefix_trie.turn_sequences(none)).count() == 0


def test_conversation_without_turns_left_is_a_member_of_the_root(spark):
    # No conversation 0 lends its turns, so short conversations lose theirs.
    rows = [(conv, 0, "user", "hello") for conv in range(1, 20)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = prefix_trie.prefix_trie(prefix_trie.with_shared_openings(prefix_trie.turn_sequences(table))).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == _expected(rows)
    assert {r.depth: r.n_convs for r in found}[0] == 19
