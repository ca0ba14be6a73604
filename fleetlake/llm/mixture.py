"""Score texts with a bitwise context-mixing language model.

A text is a sequence of words and an end mark.  Every token is a run of binary
decisions, and a logistic mixer gives each decision's probability from several
predictors' counts.  Frequent words have a binary code, whose decisions are
predicted from all training texts by the word frequencies, the last word and
the last two words (:mod:`fleetlake.llm.word_order`).  All other words share
one code; behind it comes which of them it is, by its training frequency or,
as texts hold words that training texts lack, by its spelling.

A word is spelled as its bytes and a closing blank, each byte as eight
decisions.  Predictors count what shares a hashed context: the last one to
four bytes, the word so far, and the place in the word.  The mixer's weights
depend on how often the longer contexts occurred, and a table corrects the
result where it proves to be off.  New words resemble distinct words more than
running text, so spelling is learnt from each training word once, and computed
once per distinct word of the corpus.

Within a document the result is refined adaptively: by the words used so far,
and by what followed when the last word occurred before, each trusted as far
as it has been right in this document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import word_order
from fleetlake.llm.tables import saved
from fleetlake.llm.words import mixed, raw_bytes, slices, split_words

CONTEXTS = 6
FOUR_BYTES, WORD_SO_FAR = 3, 4
#: Sets of weights: by the bit's place in its byte and how often two of the contexts occurred.
GATES = 8 * 48
#: Each predictor's table has two to this number of counters, 8 bytes each.
SLOT_BITS = 20
#: Bytes of text per slice.  A slice is one row, which tasks and Spark hold several times over.
SLICE_BYTES = 8 << 20
#: Entries in a part of the vocabulary; a word has one entry for each slice that holds it.
PART_ENTRIES = 200_000
#: Tasks that count the parts; each takes its parts one after another.
MOST_TASKS = 20_000
#: Words that are coded at once.
WORDS_AT_ONCE = 20_000
#: Tokens that are refined at once, in whole documents.
TOKENS_AT_ONCE = 250_000
#: Decisions after which the mixer adjusts its weights.
STEP = 8_192
RATE, CAUTION = 0.3, 50.0
_LEVELS = 32
_PRIOR = np.float32(0.2)


def _coded(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all words (bytes and a closing blank), the word of each symbol, and context hashes per predictor."""
    data, cuts = raw_bytes(words)
    lengths = np.diff(cuts) + 1
    ends = np.cumsum(lengths)
    symbols = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint64)
    word = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(symbols)) - np.repeat(ends - lengths, lengths)
    inside = np.ones(len(symbols), bool)
    inside[ends - 1] = False
    symbols[inside] = data
    recent, hashes = np.zeros(len(symbols), np.uint64), []
    for back in range(1, 5):
        earlier = np.zeros(len(symbols), np.uint64)
        earlier[back:] = symbols[:-back]
        recent = recent * np.uint64(257) + np.where(place >= back, earlier + np.uint64(1), np.uint64(0))
        hashes.append(mixed(recent + np.uint64(back << 48)))
    # Polynomial hash of the word so far, from running sums: equal beginnings get equal hashes.
    step, power = np.uint64(0x9E3779B97F4A7C15), np.ones(max(1, int(lengths.max(initial=1))), np.uint64)
    power[1:] = step
    np.multiply.accumulate(power, out=power)
    sums = np.cumsum(mixed(symbols + np.uint64(1)) * power[place])
    before = sums - mixed(symbols + np.uint64(1)) * power[place]
    hashes.append(mixed(before - np.repeat(before[ends - lengths], lengths) + np.uint64(5 << 48)))
    hashes.append(mixed(np.minimum(place, 12).astype(np.uint64) + np.uint64(6 << 48)))
    return symbols, word, np.stack(hashes)


def _decisions(symbols: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per bit of the symbols: the bits before it (from 1), the bit, and each predictor's slot."""
    for shift in range(7, -1, -1):
        known = (symbols | np.uint64(256)) >> np.uint64(shift + 1)
        slots = mixed(hashes + known * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS)
        yield known.astype(np.int64), ((symbols >> np.uint64(shift)) & np.uint64(1)).astype(np.int64), slots.astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, WORDS_AT_ONCE):
            yield batch.slice(start, WORDS_AT_ONCE)


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up, per predictor and slot, how many training words went on with 0 and with 1."""
    size = 1 << SLOT_BITS
    table = np.zeros((CONTEXTS, 2 * size), np.float32)
    for part in _parts(batches):
        symbols, _, hashes = _coded(part.column("word"))
        for _, bit, slots in _decisions(symbols, hashes):
            for k in range(CONTEXTS):
                np.add.at(table[k], 2 * slots[k] + bit, np.float32(1))
    yield from _pieces(table)


def _pieces(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts travel in pieces, so that tasks add up different ones."""
    for piece, values in enumerate(np.split(table.ravel(), 16 * len(table))):
        yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([values.tobytes()], pa.binary())], ["piece", "counts"])


def _add_up(table: pa.Table) -> pa.Table:
    total = 0
    for counts in table.column("counts"):
        total = total + np.frombuffer(counts.as_buffer(), np.float32)
    return pa.table({"piece": table.column("piece")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _total(pieces: DataFrame, contexts: int, slot_bits: int) -> np.ndarray:
    """The sum of all tasks' tables."""
    found = pieces.groupBy("piece").applyInArrow(_add_up, "piece long, counts binary").toPandas().sort_values("piece")
    if not len(found):
        return np.zeros((contexts, 2 << slot_bits), np.float32)
    return np.frombuffer(b"".join(found["counts"]), np.float32).reshape(contexts, -1)


def _fetched(table: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of 0 and of 1 per predictor; a slot's two are fetched at once, as a complex number."""
    pairs = np.stack([counts.view(np.complex64)[slot] for counts, slot in zip(table, slots)])
    return pairs.real, pairs.imag


def _inputs(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a 1 per predictor, and how well two of them know their context: the word so far, and four bytes."""
    known = [np.log2(zeros[k] + ones[k] + np.float32(1)).astype(np.int64) for k in (WORD_SO_FAR, FOUR_BYTES)]
    return np.log((ones + _PRIOR) / (zeros + _PRIOR)), np.minimum(known[0], 11) * 4 + np.minimum(known[1] // 2, 3)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -16, 16)))


def _level(x: np.ndarray) -> np.ndarray:
    return np.clip((x + 8) * (_LEVELS / 16), 0, _LEVELS - 1).astype(np.int64)


def _learn_mixer(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Online pass over the words: weights per gate, and the correction table's sums."""
    weights = np.full((CONTEXTS, GATES), 0.2, np.float32)
    sums, seen = np.zeros((256 * _LEVELS, 2)), 0.0
    for part in _parts(batches):
        symbols, _, hashes = _coded(part.column("word"))
        for place, (known, bit, slots) in enumerate(_decisions(symbols, hashes)):
            zeros, ones = _fetched(table, slots)
            # Each word is predicted from all others.
            own = bit.astype(np.float32)
            inputs, sure = _inputs(np.maximum(zeros - (1 - own), 0), np.maximum(ones - own, 0))
            gate = place * 48 + sure
            mixes = np.empty(len(bit), np.float32)
            for a in range(0, len(bit), STEP):
                b = slice(a, a + STEP)
                mixes[b] = mix = sum(w[gate[b]] * x[b] for w, x in zip(weights, inputs))
                error = own[b] - _squash(mix)
                mass = np.bincount(gate[b], minlength=GATES) + CAUTION
                for w, x in zip(weights, inputs):
                    w += RATE * np.bincount(gate[b], error * x[b], GATES) / mass
            cell = known * _LEVELS + _level(mixes)
            sums[:, 0] += np.bincount(cell, minlength=len(sums))
            sums[:, 1] += np.bincount(cell, bit, len(sums))
        seen += part.num_rows
    return np.concatenate([[seen], weights.ravel() * seen, sums.ravel()])


def _word_scores(words: pa.Array, table: np.ndarray, weights: np.ndarray, corrected: np.ndarray) -> np.ndarray:
    """log10 probability of each word, its closing blank included."""
    symbols, word, hashes = _coded(words)
    total = np.zeros(len(symbols))
    for place, (known, bit, slots) in enumerate(_decisions(symbols, hashes)):
        inputs, sure = _inputs(*_fetched(table, slots))
        gate = place * 48 + sure
        mix = sum(w[gate] * x for w, x in zip(weights, inputs))
        p = (_squash(mix) + corrected[known * _LEVELS + _level(mix)]) / 2
        total += np.log10(np.where(bit == 1, p, 1 - p))
    return np.bincount(word, total, len(words))


def _share_so_far(right: np.ndarray, tried: np.ndarray, first: np.ndarray, prior: tuple[float, float]) -> np.ndarray:
    """Per token how often a guess was right before it in its document."""
    hits, tries = (np.cumsum(x) - x for x in (right & tried, tried))
    return (hits - hits[first] + prior[0]) / (tries - tries[first] + prior[1])


def _adapted(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Refine each token's probability, given and returned as its logarithm, by what its document holds before it."""
    first = np.repeat(starts, lengths)
    place = np.arange(len(codes)) - first
    key = first * (int(codes.max(initial=0)) + 1) + codes
    order = np.argsort(key, kind="stable")
    again = np.append(False, key[order][1:] == key[order][:-1])[:len(order)]
    before, earlier = np.full(len(codes), -1), np.zeros(len(codes))
    before[order[again]] = order[np.flatnonzero(again) - 1]
    opened = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
    earlier[order] = np.arange(len(order)) - opened

    trust = 0.2 * place / (place + 200)
    # What followed the last word where it occurred before.
    source = np.where(place > 0, np.roll(before, 1), -1)
    tried = source >= 0
    right = tried & (codes[source + 1] == codes)
    in_run = (place > 0) & np.roll(right, 1)
    sure = np.where(in_run, _share_so_far(right, tried & in_run, first, (0.5, 2.0)),
                    _share_so_far(right, tried & ~in_run, first, (0.02, 2.0)))
    sure = np.where(tried, np.clip(sure, 0, 0.999), 0)
    # Logarithms are added, since the spelling of a long word can be less likely than any floating-point number.
    return np.logaddexp(chance + np.log((1 - sure) * (1 - trust)),
                        _log((1 - sure) * trust * earlier / np.maximum(place, 1) + sure * right))


def _log(x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(x)


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def _places(words: pa.Array) -> np.ndarray:
    """Where each word belongs in the vocabulary, from 0 to below 1, by its hash."""
    return (_hashes(words) >> np.uint64(11)).astype(float) / (1 << 53)


def _lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def _word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per slice of documents: its distinct words by place, with training counts, and every document's codes."""
    number = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            found = split_words(part.column("text"))
            lengths = np.diff(found.bounds) + 1
            distinct = pa.concat_arrays([found.distinct, pa.array([b""], pa.large_binary())]).cast(pa.binary())
            order = np.argsort(_places(distinct), kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order), dtype=np.int32)
            codes = rank[np.insert(found.codes, found.bounds[1:], len(order) - 1)]
            distinct = distinct.take(pa.array(order))
            size = pc.binary_length(distinct).to_numpy() + 1
            trained = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(number)]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([part.column("held_out").to_pylist()], pa.list_(pa.bool_())),
                 pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([np.add.reduceat(size[codes], np.cumsum(lengths) - lengths)], pa.list_(pa.int64())),
                 pa.array([codes], pa.list_(pa.int32())), pa.array([len(order)]), _lists([0, len(order)], distinct),
                 pa.array([np.bincount(codes[trained], minlength=len(order))], pa.list_(pa.int64()))],
                ["slice", "doc_ids", "held_out", "n_tokens", "n_bytes", "codes", "n_words", "words", "times"])


def _count_part(entries: pa.Table) -> pa.Table:
    """One row for a part of the vocabulary: its words, how often training texts have them, and each slice's choice."""
    words, times = (entries.column(c).combine_chunks() for c in ("words", "times"))
    coded = words.flatten().dictionary_encode()
    size = len(coded.dictionary)
    codes = coded.indices.to_numpy()
    total = np.bincount(codes, times.flatten().to_numpy(), size).astype(np.int64)
    return pa.table({
        "part": entries.column("part")[:1], "words": _lists([0, size], coded.dictionary), "times": _lists([0, size], total),
        "slices": _lists([0, len(words)], entries.column("slice").to_numpy()),
        "lengths": _lists([0, len(words)], words.value_lengths().to_numpy().astype(np.int64)),
        "codes": _lists([0, len(codes)], codes.astype(np.int32))})


def _frequent(trained: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and training counts of the commonest words that occur more than once."""
    levels = trained.where("times > 1").groupBy("times").count().toPandas().sort_values("times", ascending=False)
    levels = levels[levels["count"].cumsum() <= word_order.MOST_WORDS]
    if not len(levels):
        return np.empty(0, np.uint64), np.empty(0, np.int64)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(batch.column("word")).view(np.int64)), batch.column("times")],
                                             ["hash", "times"])

    found = trained.where(F.col("times") >= int(levels["times"].min())).mapInArrow(hashed, "hash long, times long").toPandas()
    return found["hash"].to_numpy(np.int64).view(np.uint64), found["times"].to_numpy(np.int64)


def _training_leaves(code: word_order.WordCode, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice the leaves of all tokens of its training texts, and where each text starts."""
    for batch in batches:
        for row in range(batch.num_rows):
            words, codes, lengths, held_out = (batch.column(c)[row].values for c in ("words", "codes", "n_tokens", "held_out"))
            lengths, trained = lengths.to_numpy(), ~held_out.to_numpy(zero_copy_only=False)
            if trained.any():
                own = lengths[trained]
                yield code.find(_hashes(words))[codes.to_numpy()[np.repeat(trained, lengths)]], np.cumsum(own) - own
        pa.default_memory_pool().release_unused()


def _word_order_model(cut: DataFrame, code: word_order.WordCode, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Context counts over all training texts, and the mixer's weights."""
    texts = cut.select("words", "codes", "n_tokens", "held_out")
    tree = cut.sparkSession.sparkContext.broadcast(code)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((word_order.CONTEXTS, 2 << word_order.SLOT_BITS), np.float32)
        for leaves, starts in _training_leaves(tree.value, batches):
            word_order.count_contexts(tree.value, table, leaves, starts, end)
        if table.any():
            yield from _pieces(table)

    table = _total(texts.mapInArrow(counted, "piece long, counts binary"), word_order.CONTEXTS, word_order.SLOT_BITS)
    shared = cut.sparkSession.sparkContext.broadcast(table)

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = word_order.first_weights(), 0
        for leaves, starts in _training_leaves(tree.value, batches):
            word_order.learn(tree.value, shared.value, weights, leaves, starts, end)
            seen += len(leaves)
        state = np.append(weights.ravel().astype(float), 1) * seen
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(state))), pa.array(state)], ["cell", "value"])

    # Tasks' weights are averaged by the tokens they saw.
    state = (texts.mapInArrow(learnt, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
             .toPandas().sort_values("cell")["value"].to_numpy())
    # Executors would keep both until the driver collects its garbage.
    tree.destroy()
    shared.destroy()
    if not len(state) or not state[-1]:
        return table, word_order.first_weights()
    return table, (state[:-1] / state[-1]).astype(np.float32).reshape(-1, word_order.GATES)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with a model of those where ``held_out`` isn't true.

    ``docs`` needs doc_id (a whole number) and text.  Returns doc_id,
    held_out, n_tokens, n_known (tokens that training texts have),
    train_tokens, base_score (log10 probability under smoothed token
    frequencies), score (log10 probability under the mixing model) and
    bits_per_byte (of the words and one byte after each).  Null and empty texts
    consist of the end mark.  Without training texts all counts are 0, and the
    model holds every bit for equally likely.
    """
    spark = docs.sparkSession
    marked = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    cut = saved(marked.mapInArrow(_word_slices, """slice long, doc_ids array<long>, held_out array<boolean>,
        n_tokens array<long>, n_bytes array<long>, codes array<int>, n_words long, words array<binary>,
        times array<long>"""), "word-slices")
    parts = -(-(cut.agg(F.sum("n_words")).first()[0] or 1) // PART_ENTRIES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, times = (batch.column(c)[row].values for c in ("words", "times"))
                part = (_places(words) * parts).astype(np.int64)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                ends = np.append(starts, len(part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[starts]), pa.array(np.full(len(starts), batch.column("slice")[row].as_py())),
                     _lists(ends, words), _lists(ends, times)], ["part", "slice", "words", "times"])

    # Words travel in lists, one per slice and part, since a row for each would take several times the room.
    dealt = (cut.select("slice", "words", "times").mapInArrow(deal, "part long, slice long, words array<binary>, times array<long>")
             .repartition(min(parts, MOST_TASKS), "part"))
    vocabulary = saved(dealt.groupBy("part").applyInArrow(_count_part, """part long, words array<binary>, times array<long>,
        slices array<long>, lengths array<long>, codes array<int>"""), "vocabulary")
    trained = (vocabulary.select(F.inline(F.arrays_zip("words", "times"))).where("times > 0")
               .withColumnRenamed("words", "word"))
    all_tokens, distinct, once = trained.agg(
        F.coalesce(F.sum("times"), F.lit(0)), F.count("*"), F.count_if(F.col("times") == 1)).first()
    hashes, often = _frequent(trained)
    other_tokens = all_tokens - int(often.sum())
    code = word_order.word_code(hashes, often, other_tokens)
    end = int(code.find(_hashes(pa.array([b""])))[0])
    ordered = spark.sparkContext.broadcast((code, *_word_order_model(cut, code, end)))
    # Among the words without a code of their own.
    unseen = (once + 1) / (other_tokens + 2)

    shared = spark.sparkContext.broadcast(
        _total(trained.mapInArrow(_count_contexts, "piece long, counts binary"), CONTEXTS, SLOT_BITS))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _learn_mixer(shared.value, batches)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(state))), pa.array(state)], ["cell", "value"])

    # Tasks' weights are averaged by the words they saw; the correction table's sums are added up.
    state = (trained.mapInArrow(learn, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
             .toPandas().sort_values("cell")["value"].to_numpy())
    gates = GATES * CONTEXTS
    if not len(state) or not state[0]:
        state = np.zeros(1 + gates + 2 * 256 * _LEVELS)
    weights = (state[1:1 + gates] / max(state[0], 1e-9)).astype(np.float32).reshape(CONTEXTS, -1)
    sums = state[1 + gates:].reshape(-1, 2)
    expected = np.tile(_squash((np.arange(_LEVELS) + 0.5) * (16 / _LEVELS) - 8), 256)
    corrected = ((sums[:, 1] + 20 * expected) / (sums[:, 0] + 20)).astype(np.float32)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, times, slice_ids, lengths, codes = (
                    batch.column(c)[row].values for c in ("words", "times", "slices", "lengths", "codes"))
                score = np.concatenate([_word_scores(words.slice(a, WORDS_AT_ONCE), shared.value, weights, corrected)
                                        for a in range(0, len(words), WORDS_AT_ONCE)])
                ends, codes = np.insert(np.cumsum(lengths.to_numpy()), 0, 0), codes.to_numpy()
                leaf = ordered.value[0].find(_hashes(words))
                yield pa.RecordBatch.from_arrays(
                    [slice_ids, pa.array(np.full(len(slice_ids), batch.column("part")[row].as_py())),
                     _lists(ends, times.to_numpy()[codes]), _lists(ends, leaf[codes]), _lists(ends, score[codes])],
                    ["of", "part", "times", "leaf", "score"])
                pa.default_memory_pool().release_unused()

    def summed(key: tuple, texts: pa.Table, words: pa.Table) -> pa.Table:
        # In order of their parts, the lists line up with the slice's codes.
        words = words.take(pc.sort_indices(words.column("part")))
        times, leaf, score = (words.column(c).combine_chunks().flatten().to_numpy() for c in ("times", "leaf", "score"))
        base = np.log10((times + 0.5) / (all_tokens + 0.5 * (distinct + 1)))
        row = {c: texts.column(c).combine_chunks().flatten() for c in ("doc_ids", "held_out", "n_tokens", "n_bytes", "codes")}
        codes, lengths = row["codes"].to_numpy(), row["n_tokens"].to_numpy()
        starts = np.cumsum(lengths) - lengths
        code, counts, mixer = ordered.value
        # Which of the words that share a code it is.
        which = np.where(leaf == code.other, np.logaddexp(
            _log((1 - unseen) * times / max(other_tokens, 1)), np.log(unseen) + score * np.log(10)), 0)
        # Documents don't depend on each other, so a few at a time keep the memory small.
        sums = []
        first = np.flatnonzero(np.diff(starts // TOKENS_AT_ONCE, prepend=-1))
        for a, b in zip(first, np.append(first[1:], len(starts))):
            own, at = codes[starts[a]:starts[b - 1] + lengths[b - 1]], starts[a:b] - starts[a]
            chance = word_order.chances(code, counts, mixer, leaf[own], at, end) + which[own]
            sums.append([np.add.reduceat(x, at) for x in (
                (times[own] > 0).astype(np.int64), base[own], _adapted(own, at, lengths[a:b], chance) / np.log(10))])
        n_known, base_score, score = (np.concatenate(x) for x in zip(*sums))
        return pa.table({
            "doc_id": row["doc_ids"], "held_out": row["held_out"], "n_tokens": lengths, "n_known": n_known,
            "train_tokens": np.full(len(lengths), all_tokens), "base_score": base_score, "score": score,
            "bits_per_byte": -score / np.log10(2) / row["n_bytes"].to_numpy()})

    known = vocabulary.mapInArrow(scored, "of long, part long, times array<long>, leaf array<int>, score array<double>")
    texts = cut.select("slice", "doc_ids", "held_out", "n_tokens", "n_bytes", "codes")
    return texts.groupBy("slice").cogroup(known.groupBy("of")).applyInArrow(
        summed, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                "score double, bits_per_byte double")
