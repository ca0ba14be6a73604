"""How the sources of a language differ in their use of words.

A first pass over the texts counts in how many documents of its language each
term occurs, exactly, and keeps the terms of at least three.  They get a
minimal perfect hash in shards, which is broadcast.  The second pass looks up
every term of every text and turns it into a slot number, so that only small
integers are shuffled.  Each shard then counts its slots for all sources in a
dense table and compares the sources.

If the hash is larger than may be broadcast, the second pass runs once for
each run of shards that fits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.perfect_hash import PerfectHash, build_shard
from fleetlake.llm.tables import saved
from fleetlake.llm.words import mixed, raw_bytes, slices, split_words, word_hashes

#: Terms of a shard, about.
SHARD_TERMS = 4096
#: Bytes of perfect hash that are broadcast at once.
BROADCAST_BYTES = 128 << 20
#: Counts that a task gathers before it adds them up and hands them on.
COUNTS_AT_ONCE = 2_000_000

# Terms consist of ASCII letters and of everything beyond ASCII.
_SEPARATED = np.arange(256, dtype=np.uint8)
_SEPARATED[:0x41] = _SEPARATED[0x5B:0x61] = _SEPARATED[0x7B:0x80] = 0x20


@dataclass(frozen=True)
class Language:
    """The sources of a language in order, and where the shards of its terms lie."""

    number: int
    sources: tuple[str, ...]
    terms: int
    first_shard: int
    shards: int


@dataclass
class _Terms:
    text: np.ndarray
    code: np.ndarray
    hashes: np.ndarray
    distinct: pa.Array


def _terms(texts: pa.Array) -> _Terms:
    """The terms of several texts, A to Z in lower case: the text and the code of each, and the distinct ones."""
    data, offsets = raw_bytes(texts)
    cleaned = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_SEPARATED[data])])
    words = split_words(cleaned)
    return _Terms(np.repeat(np.arange(len(texts)), np.diff(words.bounds)), words.codes.astype(np.int64),
                  mixed(word_hashes(words)) if len(words.distinct) else np.empty(0, np.uint64),
                  words.distinct.cast(pa.large_string()))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a run each term occurs, by language."""
    for batch in batches:
        for part in slices(batch, "text"):
            terms, langs = _terms(part.column("text")), part.column("lang").dictionary_encode()
            width = max(1, len(terms.distinct))
            once = np.unique(terms.text * width + terms.code)
            lang = langs.indices.to_numpy().astype(np.int64)[once // width]
            keys, counts = np.unique(lang * width + once % width, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(keys // width)), terms.distinct.take(pa.array(keys % width)).cast(pa.string()),
                pa.array(counts, pa.int64())], ["lang", "term", "documents"])


def _shard_of(hashes: np.ndarray, first: np.ndarray | int, shards: np.ndarray | int) -> np.ndarray:
    return first + (hashes % np.asarray(shards, np.uint64)).astype(np.int64)


def _hashes(terms: pa.Array) -> np.ndarray:
    return _terms(terms.cast(pa.string())).hashes if len(terms) else np.empty(0, np.uint64)


def _deal(languages: dict[str, Language]) -> Callable:
    """Add to every kept term its hash and its shard."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column("term").dictionary_encode()
            hashes = _hashes(coded.dictionary)[coded.indices.to_numpy()] if batch.num_rows else np.empty(0, np.uint64)
            own = [languages[name] for name in batch.column("lang").to_pylist()]
            shard = _shard_of(hashes, np.array([x.first_shard for x in own], np.int64), np.array([x.shards for x in own], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(hashes.view(np.int64)), batch.column("term")],
                                             ["shard", "hash", "term"])
    return deal


def _languages_of(shards: np.ndarray, languages: dict[str, Language]) -> np.ndarray:
    """The number of the language that owns each shard; languages are in the order of their shards."""
    return np.searchsorted([x.first_shard for x in languages.values()], shards, side="right") - 1


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.combine_chunks()
    built = build_shard(rows["hash"].to_numpy().view(np.uint64), rows["term"].combine_chunks())
    return pa.Table.from_pylist([{"shard": rows["shard"][0].as_py(), **built}], pa.schema([
        ("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()),
        ("keys", pa.list_(pa.string())), ("spare", pa.list_(pa.string()))]))


def _slot_counts(languages: dict[str, Language], shared) -> Callable:
    """Count the slots of every source in a run of texts."""
    places = {lang: {source: i for i, source in enumerate(own.sources)} for lang, own in languages.items()}
    most = max((len(own.sources) for own in languages.values()), default=1)

    def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)
        slot = distinct // most
        shard = np.searchsorted(index.bounds, slot, side="right") - 1
        columns = [_languages_of(shard + index.first, languages), shard + index.first, distinct % most,
                   slot - index.bounds[shard], totals]
        for k in range(0, len(distinct), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[k:k + 100_000]) for c in columns], ["language", "shard", "source", "slot", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, keys, counts = shared.value, [], []
        for batch in batches:
            for part in slices(batch, "text"):
                terms = _terms(part.column("text"))
                width = max(1, len(terms.distinct))
                names = list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist()))
                groups = {name: i for i, name in enumerate(dict.fromkeys(names))}
                group = np.array([groups[name] for name in names], np.int64)
                cells, n = np.unique(group[terms.text] * width + terms.code, return_counts=True)
                own = [languages[lang] for lang, _ in groups]
                group, code = cells // width, cells % width
                hashes = terms.hashes[code]
                shard = _shard_of(hashes, np.array([x.first_shard for x in own], np.int64)[group],
                                  np.maximum(1, np.array([x.shards for x in own], np.int64))[group])
                slot = index.slots(shard, hashes, terms.distinct.take(pa.array(code)))
                # The terms of a language without shards would look into those of the next one.
                known = (slot >= 0) & (np.array([x.shards for x in own], np.int64)[group] > 0)
                source = np.array([places[lang][name] for lang, name in groups], np.int64)[group]
                keys.append((slot * most + source)[known])
                counts.append(n[known])
                if sum(map(len, keys)) > COUNTS_AT_ONCE:
                    yield from summed(keys, counts)
                    keys, counts = [], []
        if keys:
            yield from summed(keys, counts)
    return count


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * counts / totals), exact for totals up to 2 * 10^14."""
    whole, rest = np.divmod(counts * 31250, totals)
    return 1 + whole * 32000 + rest * 32000 // totals


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


_COUNTS = "language long, shard long, source long, slot long, n long"
_RESULT = pa.schema([("language", pa.int64()), ("source", pa.int64()), ("other", pa.int64()),
                     ("term", pa.string()), ("value", pa.int64())])


def _compare(languages: dict[str, Language], words: dict[tuple[int, int], int], shared, ranks: int) -> Callable:
    """Compare the sources of each shard's language; rows come sorted by shard."""
    numbered = list(languages.values())

    def of_shard(shard: int, own: Language, counts: np.ndarray, pairs: dict[int, np.ndarray]) -> pa.RecordBatch:
        index = shared.value
        totals = np.array([words.get((own.number, s), 0) for s in range(len(own.sources))], np.int64)
        p = shares(counts + 1, (totals + own.terms)[:, None])
        q = shares(counts.sum(axis=0) + 1, int(totals.sum()) + own.terms)
        sums = pairs.setdefault(own.number, np.zeros((len(own.sources),) * 2, np.int64))
        for other in range(len(own.sources)):
            sums[:, other] += _excess(p, p[other]).sum(axis=1)

        start = index.bounds[shard - index.first]
        keys = index.keys.slice(start, counts.shape[1])
        by_name = np.empty(len(keys), np.int64)
        by_name[pc.sort_indices(keys).to_numpy()] = np.arange(len(keys))
        rows = []
        for source in range(len(own.sources)):
            more = np.flatnonzero((counts[source] > 0) & (p[source] > q))
            value = _excess(p[source][more], q[more])
            best = np.lexsort((by_name[more], -value))[:ranks]
            rows.append((np.full(len(best), source), more[best], value[best]))
        source, slot, value = map(np.concatenate, zip(*rows))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(source), own.number), pa.int64()), pa.array(source, pa.int64()), pa.nulls(len(source), pa.int64()),
            keys.take(pa.array(slot)).cast(pa.string()), pa.array(value, pa.int64())], schema=_RESULT)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, first = shared.value.bounds, shared.value.first
        current, own, counts, pairs = None, None, None, {}
        for batch in batches:
            language, shard, source, slot, n = (batch.column(c).to_numpy() for c in ("language", "shard", "source", "slot", "n"))
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if shard[a] != current:
                    if current is not None:
                        yield of_shard(current, own, counts, pairs)
                    current, own = int(shard[a]), numbered[language[a]]
                    counts = np.zeros((len(own.sources), int(bounds[current - first + 1] - bounds[current - first])), np.int64)
                np.add.at(counts, (source[a:b], slot[a:b]), n[a:b])
        if current is not None:
            yield of_shard(current, own, counts, pairs)
        for number, sums in pairs.items():
            source, other = np.indices(sums.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(source), number), pa.int64()), pa.array(source, pa.int64()), pa.array(other, pa.int64()),
                pa.nulls(len(source), pa.string()), pa.array(sums.reshape(-1), pa.int64())], schema=_RESULT)
    return compare


def source_divergence(docs: DataFrame, least_documents: int = 3, ranks: int = 200,
                      broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Compare the term shares of each source with those of the language's other sources and of the language.

    A null text, lang or source counts as empty.  A language keeps the terms
    (runs of ASCII letters and of characters beyond ASCII, with A to Z in
    lower case) that occur in ``least_documents`` of its documents.  With c
    occurrences of a term among all n of the V kept ones, its share is
    1 + floor(10^9 (c + 1) / (n + V)); a share p exceeds a share q by
    floor((p - q)^2 / q).

    Returns lang, source, part, item, value and rank.  Part ``pair`` has one
    row for every other source of the language: the sum of what the source's
    shares exceed the other's by.  Part ``term`` has the ``ranks`` terms that
    the source has and uses most beyond their share in the language.  Ranks
    go by value, ties by item.

    The number of sources must allow for all their pairs, which are returned;
    so the list of sources is held by the driver.
    """
    spark = docs.sparkSession
    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = saved(filled.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, documents long")
                 .groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
                 .where(F.col("documents") >= least_documents).select("lang", "term"), "kept-terms")

    terms = dict(kept.groupBy("lang").count().collect())
    sources: dict[str, list[str]] = {}
    for lang, source in sorted(map(tuple, filled.select("lang", "source").distinct().collect())):
        sources.setdefault(lang, []).append(source)
    languages, shard = {}, 0
    for lang, own in sources.items():
        count = -(-terms.get(lang, 0) // SHARD_TERMS)
        languages[lang] = Language(len(languages), tuple(own), terms.get(lang, 0), shard, count)
        shard += count

    shards = saved(kept.mapInArrow(_deal(languages), "shard long, hash long, term string").groupBy("shard").applyInArrow(
        _build, "shard long, sizes array<long>, words binary, keys array<string>, spare array<string>"), "term-shards")
    size = shards.agg(F.sum(F.octet_length("words") + F.expr("aggregate(keys, 0L, (n, k) -> n + octet_length(k) + 8)"))).first()[0]
    runs = max(1, -(-(size or 0) // broadcast_bytes))
    step = max(1, -(-shard // runs))

    found = []
    for first in range(0, shard, step):
        run = shards.where(F.col("shard").between(first, first + step - 1))
        shared = spark.sparkContext.broadcast(PerfectHash.join(run.toArrow()))
        found.append((shared, saved(filled.mapInArrow(_slot_counts(languages, shared), _COUNTS),
                                    "slot-counts")))
    return _ranked(spark, languages, found, ranks)


def _ranked(spark: SparkSession, languages: dict[str, Language], found: list, ranks: int) -> DataFrame:
    """Compare the sources by their slot counts, one entry of ``found`` per broadcast, and rank the results."""
    names = spark.createDataFrame([(own.number, lang, i, source) for lang, own in languages.items()
                                   for i, source in enumerate(own.sources)], "language long, lang string, source long, name string")
    pairs = (names.alias("a").join(names.alias("b"), "language").where("a.source <> b.source")
             .select("language", "a.source", F.col("b.source").alias("other"), F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("value")))
    words: dict[tuple[int, int], int] = {}
    for _, counts in found:
        for number, source, n in counts.groupBy("language", "source").agg(F.sum("n")).collect():
            words[number, source] = words.get((number, source), 0) + n
    rows = pairs
    for shared, counts in found:
        rows = rows.unionByName(counts.repartition("shard").sortWithinPartitions("shard").mapInArrow(
            _compare(languages, words, shared, ranks), "language long, source long, other long, term string, value long"))
    rows = saved(rows, "source-differences")

    others = names.select("language", F.col("source").alias("other"), F.col("name").alias("item"))
    named = names.withColumnRenamed("name", "source_name")
    place = F.row_number().over(Window.partitionBy("language", "source").orderBy(F.desc("value"), "item")).alias("rank")
    other = (rows.where("term IS NULL AND source <> other").groupBy("language", "source", "other").agg(F.sum("value").alias("value"))
             .join(F.broadcast(others), ["language", "other"])
             .select("language", "source", F.lit("pair").alias("part"), "item", "value", place))
    special = (rows.where("term IS NOT NULL").withColumnRenamed("term", "item")
               .select("language", "source", F.lit("term").alias("part"), "item", "value", place).where(F.col("rank") <= ranks))
    return (other.unionByName(special).join(F.broadcast(named), ["language", "source"])
            .select("lang", F.col("source_name").alias("source"), "part", "item", "value", "rank"))
