"""The trie of conversation beginnings, grown from bitmaps of conversations.

A node of the trie is a sequence of first turns; its members are the
conversations that begin with it.  Conversations are sorted by their turns and
cut into shards of neighbours.  A shard holds, for each position and turn, a
bitmap of the conversations that have this turn there.  Starting from all of
its conversations, the members of a node's children are the intersections of
the node's bitmap with those of the next position.

Only the nodes on the way to the first and the last conversation of a shard
can have members elsewhere.  These shared nodes are put together from all
shards afterwards; all others are complete at once.  So no node, not even one
with most conversations below it, gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.groups import attach
from fleetlake.llm.mixing import word_count
from fleetlake.llm.tables import saved

#: A shard ends after so many conversations, or after so many turns.
SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 100_000
#: Ids of ended conversations that a shared node hands on in one row.
IDS_AT_ONCE = 256

_ROOT = b""
_NODE = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("words", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("above", pa.list_(pa.binary())),
    ("ends", pa.list_(pa.struct([("first", pa.int64()), ("ids", pa.string())])))])
_NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string, words long, key binary, parent_key binary, above array<binary>, "
                "ends array<struct<first: long, ids: string>>")


def _members(bits: int) -> Iterator[int]:
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def _shard_nodes(convs: list[int], turns: list[list[bytes]], words: list[list[int]]) -> Iterator[dict]:
    """All nodes of one shard, whose conversations are sorted by turns and conv_id."""
    longest = max(map(len, turns))
    postings: list[dict[bytes, int]] = [{} for _ in range(longest)]
    ending = [0] * (longest + 1)
    for i, own in enumerate(turns):
        ending[len(own)] |= 1 << i
        for place, turn in enumerate(own):
            postings[place][turn] = postings[place].get(turn, 0) | 1 << i

    border = 1 | 1 << len(convs) - 1
    nodes, waiting = [], [(-1, 0, (1 << len(convs)) - 1)]
    while waiting:
        parent, depth, bits = waiting.pop()
        nodes.append({"parent": parent, "depth": depth, "bits": bits, "children": 0, "leaves": 0, "saved": 0,
                      "shared": bool(bits & border), "least": None})
        below = bits & ~ending[depth]
        while below:
            turn = turns[(below & -below).bit_length() - 1][depth]
            child = bits & postings[depth][turn]
            below ^= child
            waiting.append((len(nodes) - 1, depth + 1, child))

    for node in nodes:
        if node["shared"]:
            if node["parent"] < 0:
                node["key"], node["above"] = _ROOT, []
            else:
                over = nodes[node["parent"]]
                turn = turns[(node["bits"] & -node["bits"]).bit_length() - 1][node["depth"] - 1]
                node["key"], node["above"] = hashlib.sha256(over["key"] + turn).digest()[:16], [*over["above"], over["key"]]

    # Children come after their parents, so going backwards finishes them first.
    for node in reversed(nodes):
        depth, bits = node["depth"], node["bits"]
        node["ended"] = [convs[i] for i in _members(bits & ending[depth])]
        node["least"] = min([x for x in (node["least"], *node["ended"][:1]) if x is not None])
        node["words"] = words[(bits & -bits).bit_length() - 1][depth - 1] if depth else 0
        if not node["shared"]:
            node["leaves"] += not node["children"]
            node["saved"] += (bits.bit_count() - 1) * node["words"]
        if node["parent"] >= 0:
            over = nodes[node["parent"]]
            over["least"] = node["least"] if over["least"] is None else min(over["least"], node["least"])
            if not node["shared"]:
                over["children"] += 1
                over["leaves"] += node["leaves"]
                over["saved"] += node["saved"]

    for node in nodes:
        over = nodes[node["parent"]] if node["parent"] >= 0 else None
        row = {"conv_id": node["least"], "depth": node["depth"], "n_convs": node["bits"].bit_count(),
               "n_children": node["children"], "n_leaves": node["leaves"], "saved_tokens": node["saved"]}
        if node["shared"]:
            yield row | {"words": node["words"], "key": node["key"], "parent_key": over and over["key"], "above": node["above"],
                         "ends": [{"first": ids[0], "ids": ",".join(map(str, ids))} for ids in batched(node["ended"], IDS_AT_ONCE)]}
        else:
            yield row | {"parent_conv_id": None if over["shared"] else over["least"],
                         "parent_key": over["key"] if over["shared"] else None,
                         "ends_sha256": hashlib.sha256(",".join(map(str, node["ended"])).encode()).hexdigest()}


def _grow(shard_conversations: int):
    """Cut the sorted conversations of a task into shards and return the nodes of each."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convs, turns, words, size = [], [], [], 0
        for batch in batches:
            for conv, own, counts in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turns", "words"))):
                convs.append(conv)
                turns.append(own)
                words.append(counts)
                size += len(own)
                if len(convs) == shard_conversations or size >= SHARD_TURNS:
                    yield from _node_rows(convs, turns, words)
                    convs, turns, words, size = [], [], [], 0
        if convs:
            yield from _node_rows(convs, turns, words)
    return grow


def _node_rows(convs: list[int], turns: list[list[bytes]], words: list[list[int]]) -> Iterator[pa.RecordBatch]:
    for some in batched(_shard_nodes(convs, turns, words), 10_000):
        yield pa.RecordBatch.from_pylist(list(some), _NODE)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the id lists of each key, which arrive in order, without holding any of them."""
    key = digest = None
    for batch in batches:
        done = []
        for of, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if of != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = of, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield _digests(done)
    if digest:
        yield _digests([(key, digest.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["key", "ends_sha256"])


def _complete(shared: DataFrame) -> DataFrame:
    """Put the shared nodes together from the parts that the shards hold of them."""
    nodes = saved(shared.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.first("words").alias("words"), F.max("parent_key").alias("parent_key"), F.first("above").alias("above")), "shared-nodes")
    children = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more_children"))
    nodes = saved(nodes.join(children, "key", "left")
                  .withColumn("n_children", F.col("n_children") + F.coalesce("more_children", F.lit(0))), "shared-nodes")
    # What a shared node adds, by itself and by its unshared children, counts for it and for all nodes above it.
    below = (nodes.select(F.explode(F.array_append("above", F.col("key"))).alias("key"),
                          (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
                          (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved"))
             .groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    ends = (shared.select("key", F.explode("ends").alias("end")).select("key", "end.*")
            .repartition("key").sortWithinPartitions("key", "first").select("key", "ids")
            .mapInArrow(_digest_ends, "key binary, ends_sha256 string"))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return saved(nodes.drop("n_leaves", "saved_tokens").join(below, "key").join(ends, "key", "left").join(parents, "parent_key", "left").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "shared-nodes")


def prefix_trie(sequences: DataFrame, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """Return the nodes of the trie of ``sequences``: conv_id, turns (array of binary), words (of each turn).

    Every conv_id must occur once; the turns of one conversation are held in
    memory.  The columns returned are

    * conv_id: the smallest member; depth; parent_conv_id: that of the node above, null at the root;
    * n_convs: members; n_children; n_leaves: childless nodes at or below the node;
    * saved_tokens: words that sharing the nodes at or below it saves;
    * ends_sha256: digest of the ids of the members that end here, in order, joined by commas.

    A table without conversations has no nodes, not even a root.
    """
    order = ["turns", "conv_id"]
    parts = saved(sequences.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("conv_id", "turns", "words").mapInArrow(_grow(shard_conversations), _NODE_SCHEMA), "trie-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = parts.where("key IS NULL")
    shared = _complete(parts.where("key IS NOT NULL"))
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    topmost = attach(whole.where("parent_key IS NOT NULL").select("parent_key", *columns), parents, "parent_key")
    return (shared.select(*columns).unionByName(whole.where("parent_key IS NULL").select(*columns))
            .unionByName(topmost.withColumn("parent_conv_id", F.col("parent")).select(*columns)))


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Gather the turns of each conversation in order, as digests with their numbers of words.

    Turns are ordered by ``turn``, a missing one first; turns with the same
    number by role and then by text (its first 64 characters, then its
    digest).  A null role or text counts as empty.  Rows without conv_id
    belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    return (conversations.where("conv_id IS NOT NULL")
            .select("conv_id", F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("start"), digest.alias("digest"),
                                        word_count("text").alias("words")).alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.col("turns.digest").alias("turns"), F.col("turns.words").alias("words")))


def with_shared_openings(sequences: DataFrame, group: int = 20, longest: int = 3) -> DataFrame:
    """Let each conversation begin like the first one of its group.

    The first h turns become those of conversation ``conv_id - conv_id % group``,
    as far as it has them, where h is the checksum of the id modulo ``longest + 1``.
    """
    sequences = saved(sequences, "conversations")
    heads = (sequences.where(F.col("conv_id") % group == 0)
             .select(F.col("conv_id").alias("head"), *(F.slice(c, 1, longest).alias(f"head_{c}") for c in ("turns", "words"))))
    taken = (F.crc32(F.col("conv_id").cast("string")) % (longest + 1)).cast("int")

    def rebuilt(column: str) -> Column:
        opening = F.coalesce(F.slice(f"head_{column}", F.lit(1), taken), F.slice(column, 1, 0))
        return F.concat(opening, F.slice(column, taken + 1, F.greatest(F.size(column), F.lit(1)))).alias(column)

    return (sequences.join(heads, F.col("conv_id") - F.col("conv_id") % group == F.col("head"), "left")
            .select("conv_id", rebuilt("turns"), rebuilt("words")))
