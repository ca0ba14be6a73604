"""Quality classifier trained without hand-made labels.

Several overlapping heuristics vote on every document: clean, junk or no
opinion.  Expectation maximisation over the counts of all vote patterns
estimates how reliable each heuristic is for either class, which turns a
document's votes into a probability.  These probabilities train a linear
scorer on hashed features of the text, and the scorer decides.  It also judges
documents on which the heuristics are silent or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import saved
from fleetlake.llm.words import Words, raw_bytes, slices, split_words

CLEAN, JUNK, SILENT = 1, 0, 2
#: Documents the scorer is trained on: those with the smallest hashes of doc_id and text.
TRAINING_DOCS = 8_000
#: A document is junk below this probability: losing a clean one costs more than keeping a doubtful one.
KEPT_FROM = 0.2
FEATURES = 1_536


#: What each byte is: other bytes are symbols.  Bytes of accented letters count as letters.
_LETTER, _CAPITAL, _DIGIT, _BLANK, _STOP = (np.zeros(256, bool) for _ in range(5))
_CAPITAL[0x41:0x5B] = True
_LETTER[0x61:0x7B] = _LETTER[0x41:0x5B] = _LETTER[0x80:] = True
_DIGIT[0x30:0x3A] = True
_BLANK[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
_STOP[list(b".,;:'\"()-?!")] = True
_SYMBOL = ~(_LETTER | _DIGIT | _BLANK | _STOP)

HEURISTICS = ("symbols", "capitals", "repeated_words", "one_word", "bare_symbols", "odd_endings", "word_length", "digits",
              "empty", "plain_prose")


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each pair of bounds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def votes(texts: pa.Array, words: Words) -> np.ndarray:
    """A row per text with the vote of each of ``HEURISTICS``.

    All but the last two judge texts of ten or more words.  Each looks for one
    kind of junk and is silent otherwise; only ``plain_prose`` can vote clean.
    """
    data, offsets = raw_bytes(texts)
    length, letters = np.maximum(np.diff(offsets), 1), np.maximum(_sums(_LETTER[data], offsets), 1)
    symbols, capitals = _sums(_SYMBOL[data], offsets) / length, _sums(_CAPITAL[data], offsets) / letters
    n = np.diff(words.bounds)
    count = np.maximum(n, 1)

    packed, cuts = raw_bytes(words.distinct)
    named = (_sums((_LETTER | _DIGIT)[packed], cuts) > 0) if len(words.distinct) else np.zeros(0, bool)
    odd = ~(_LETTER | _DIGIT)[packed]
    ends_oddly = odd[cuts[1:] - 1] & odd[np.maximum(cuts[1:] - 2, 0)] & (np.diff(cuts) > 2)
    repeats = np.append(False, words.codes[1:] == words.codes[:-1])[:len(words.codes)]
    repeated = _sums(repeats, words.bounds) / count
    commonest = np.array([np.unique(words.codes[a:b], return_counts=True)[1].max() if b > a else 0
                          for a, b in zip(words.bounds, words.bounds[1:])]) / count
    enough = n >= 10
    junk = np.stack([
        enough & (symbols >= 0.08), enough & (capitals >= 0.5), enough & (repeated >= 0.2), enough & (commonest >= 0.3),
        enough & (_sums(~named[words.codes], words.bounds) / count >= 0.2),
        enough & (_sums(ends_oddly[words.codes], words.bounds) / count >= 0.2),
        enough & (np.abs(length / count - 8) >= 7), enough & (_sums(_DIGIT[data], offsets) / length >= 0.4),
        n == 0, np.zeros(len(n), bool)], axis=1)
    plain = enough & (symbols <= 0.02) & (capitals <= 0.2) & (repeated <= 0.02) & (commonest <= 0.15)
    ballots = np.where(junk, JUNK, SILENT)
    ballots[plain, -1] = CLEAN
    return ballots


def vote_evidence(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Estimate labeller accuracies from the number of documents per vote pattern.

    Returns the log odds that a document is clean before any vote, and per
    labeller the log odds each of its votes (junk, clean, silent) adds.
    """
    one_hot = patterns[:, :, None] == np.arange(3)
    clean = np.clip(((patterns == CLEAN).sum(axis=1) + 0.5) / ((patterns != SILENT).sum(axis=1) + 1), 0.05, 0.95)
    for _ in range(rounds):
        share, tables = [], []
        for weight in (counts * clean, counts * (1 - clean)):
            seen = (one_hot * weight[:, None, None]).sum(axis=0) + 0.1
            tables.append(seen / seen.sum(axis=1, keepdims=True))
            share.append(weight.sum() + 1.0)
        evidence = np.log(tables[0] / tables[1])
        evidence[:, SILENT] = 0
        prior = float(np.log(share[0] / share[1]))
        clean = 1 / (1 + np.exp(-(prior + (one_hot * evidence).sum(axis=(1, 2)))))
    return prior, evidence


def features(texts: pa.Array, words: Words) -> np.ndarray:
    """Hashed byte trigrams, and words by length and frequency, of each text; rows have length 1."""
    data, offsets = raw_bytes(texts)
    data = data.astype(np.uint32)
    trigrams = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(22)) if len(data) > 2 else data[:0]
    lengths = np.diff(np.frombuffer(words.distinct.buffers()[1], np.int64)[:len(words.distinct) + 1])
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for i in range(len(texts)):
        rows[i, :1024] = np.bincount(trigrams[offsets[i]:max(offsets[i], offsets[i + 1] - 2)], minlength=1024)
        codes = words.codes[words.bounds[i]:words.bounds[i + 1]]
        if len(codes):
            found, times = np.unique(codes, return_counts=True)
            common = np.minimum(15, (times * 32 // len(codes)))
            rows[i, 1024:] = np.bincount(common * 32 + np.minimum(31, lengths[found]), times, 512)
    # Both halves count alike, however long the text is.
    for part in (rows[:, :1024], rows[:, 1024:]):
        part /= np.maximum(np.sqrt((part * part).sum(axis=1, keepdims=True)), 1e-9)
    return rows


def fit_scorer(rows: np.ndarray, clean: np.ndarray, rounds: int = 250, rate: float = 0.1) -> np.ndarray:
    """Logistic regression on probabilities by Adam steps; the last weight is the constant."""
    clean = clean.astype(np.float32)
    weights, mean, square = np.zeros((3, rows.shape[1] + 1), np.float32)
    for step in range(1, rounds + 1):
        error = clean - 1 / (1 + np.exp(-(rows @ weights[:-1] + weights[-1])))
        slope = np.append(error @ rows, error.sum()) / np.float32(len(rows)) - np.float32(1e-6) * weights
        mean += np.float32(0.1) * (slope - mean)
        square += np.float32(0.01) * (slope * slope - square)
        weights += np.float32(rate) * (mean / np.float32(1 - 0.9 ** step)) / (
            np.sqrt(square / np.float32(1 - 0.99 ** step)) + np.float32(1e-7))
    return weights


def score_quality(docs: DataFrame) -> DataFrame:
    """Return doc_id, label_probability, clean_probability and keep for every document.

    ``label_probability`` is what the weighted heuristics say, and
    ``clean_probability`` what the trained scorer says; ``keep`` is whether
    the latter is at least ``KEPT_FROM``.  Null, empty and blank texts are junk.
    Equal texts get equal results; a table without rows gives none.
    """
    return classified(docs.select("doc_id", "text")).drop("text")


def classified(docs: DataFrame) -> DataFrame:
    """Add label_probability, clean_probability and keep to ``docs``, replacing columns of these names."""
    docs = docs.drop("label_probability", "clean_probability", "keep")

    def ballots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = votes(part.column("text"), split_words(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("rank"), pa.array(list(rows), pa.list_(pa.int64()))], ["rank", "votes"])

    rank = F.xxhash64("doc_id", "text")
    judged = saved(docs.select(rank.alias("rank"), "text").mapInArrow(ballots, "rank long, votes array<long>"), "votes")
    # At most two to the number of heuristics.
    patterns = judged.groupBy("votes").count().toPandas()
    if patterns.empty:
        prior, evidence = 0.0, np.zeros((len(HEURISTICS), 3))
    else:
        prior, evidence = vote_evidence(np.stack(patterns["votes"]), patterns["count"].to_numpy(float))

    def label(rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(prior + evidence[np.arange(len(HEURISTICS)), rows].sum(axis=1))))

    chosen = judged.select("rank").distinct().orderBy("rank").limit(TRAINING_DOCS)
    sample = docs.select(rank.alias("rank"), "text").join(F.broadcast(chosen), "rank").dropDuplicates(["rank"]).select("text")

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, words = part.column("text"), split_words(part.column("text"))
                rows = [row.astype(np.float16).tobytes() for row in features(texts, words)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(label(votes(texts, words)))], ["row", "p"])

    rows = sample.mapInArrow(sampled, "row binary, p double").toPandas()
    weights = np.zeros(FEATURES + 1)
    if len(rows):
        matrix = np.frombuffer(b"".join(rows["row"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
        weights = fit_scorer(matrix, rows["p"].to_numpy())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, words = part.column("text"), split_words(part.column("text"))
                odds = features(texts, words) @ weights[:-1] + weights[-1]
                clean = np.where(np.diff(words.bounds) == 0, 0.0, 1 / (1 + np.exp(-odds.astype(float))))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(label(votes(texts, words))), pa.array(clean), pa.array(clean >= KEPT_FROM)],
                    [*part.schema.names, "label_probability", "clean_probability", "keep"])

    schema = docs.withColumns({"label_probability": F.lit(0.0), "clean_probability": F.lit(0.0), "keep": F.lit(True)}).schema
    return docs.mapInArrow(scored, schema)
