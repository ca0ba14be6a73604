"""Corpus operators against brute force, exact round trips and rows with nulls, repeats and clashing columns.

All texts, turns and vectors here are made up for the tests.
"""

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlake.llm import bpe, chunks, fingerprint, mixing, mixture, neardup, quality, sharding, token_files, topk, word_order
from fleetlake.llm.components import connected_components
from fleetlake.llm.preference import format_preferences

SCHEMA = "doc_id long, text string, source string, node string, size string"
WORDS = [a + b for a in ("ta", "no", "li", "ke", "su", "mo") for b in ("ran", "fel", "dis", "bor", "win")]


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def texts():
    """Plain texts, near and exact copies, and odd ones."""
    rng = random.Random(3)
    plain = [" ".join(rng.choices(WORDS, k=rng.randrange(20, 120))) for _ in range(40)]
    near = [t.replace(" ", "  ", 3) + " end" for t in plain[:10]] + plain[10:14]
    odd = [None, "", " \n\t", "two words", "Two  WORDS", "é\x00 x's  \n\n don't", "a" * 1500, "\n".join(plain[:3])]
    return plain + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Other columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, (None, "b", "a")[i % 3], "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_byte_pairs_match_the_library_and_round_trip(docs, texts):
    path = _tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, path)
    ids = {r.doc_id: r.token_ids for r in encoded.collect()}
    assert ids == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.decoded) for r in bpe.decode(encoded, path).collect()} == {
        i: (t or "").encode() for i, t in enumerate(texts)}
    digests = {r.doc_id: r.decoded_sha256 for r in bpe.round_trip_digests(docs, path).collect()}
    assert digests == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_brute_force(docs, texts, percent):
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and 100 * common >= percent * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, percent).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_near_duplicate_removal_with_repeated_and_missing_ids(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(rng.choices(WORDS, k=60)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, d), (None, d), (4, ""), (5, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, d), (4, ""), (5, None)], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 201)}


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = random.Random(5)
    prose = [" ".join(rng.choices(WORDS, k=60)) + "." for _ in range(150)]
    junk = [" ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=60)) for _ in range(20)] + ["spam " * 60] * 10 + [None, ""]
    rows = [(i, t) for i, t in enumerate(prose + junk)]
    result = {r.doc_id: r.keep for r in quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(result[i] for i in range(150)) == 150
    assert sum(result[i] for i in range(150, len(rows))) <= 1


def test_preferences_share_their_prompt(spark):
    turns = [(1, s, 0, "user", "Hi") for s in ("chosen", "rejected")] + [
        (1, "chosen", 1, "assistant", "Good"), (1, "rejected", 1, "assistant", None), (1, "rejected", 2, "user", "Why?"),
        (2, "chosen", 0, "user", "Same"), (2, "rejected", 0, "user", "Same"), (3, "chosen", None, None, "x")]
    rows = {r.pair_id: r for r in format_preferences(
        spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string"), "[%s]", ";").collect()}
    one = rows[1]
    assert (one.prompt, one.chosen, one.rejected) == ("[user]Hi;", "[assistant]Good;", "[assistant];[user]Why?;")
    assert [one.chosen[m.start:m.end] for m in one.chosen_mask] == ["Good;"]
    assert [one.rejected[m.start:m.end] for m in one.rejected_mask] == [";"]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == ("[user]Same;", "", "")
    assert (rows[3].prompt, rows[3].chosen, rows[3].rejected) == ("", "[]x;", "")


@pytest.mark.parametrize("lengths", [(1.0, 1.0), (0.01, 4.0)])
def test_top_products_match_brute_force(spark, lengths):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 8)) + 2 * rng.normal(size=(5, 8))[rng.integers(0, 5, 400)]
    vectors *= (rng.uniform(*lengths, 400) / np.linalg.norm(vectors, axis=1))[:, None]
    vectors[7] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [1.0, None]), (502, [float("nan")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * vectors).astype(np.int64)
    expected = set()
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        expected |= {(q, k, int(i), int(scores[i])) for k, i in enumerate(order, 1)}
    assert {tuple(r) for r in topk.top_inner_products(table, table.where("vec_id % 20 = 0")).collect()} == expected


def test_top_products_of_large_vectors_are_exact(spark):
    rows = [(0, [1.0, 1.0]), (1, [2.0 ** 60, 1.0]), (2, [2.0 ** 60, 2.0]), (3, [0.5, 0.25]), (4, [3e38, 0.0]), (5, [2e38, 0.0]),
            (6, [-3e38, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_inner_products(table, table.where("vec_id IN (0, 3)"), k=6, scale=1).collect()
    ranked = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (0, 3)}
    assert ranked == {0: [4, 5, 2, 1, 3, 6], 3: [0, 1, 2, 4, 5, 6]}
    assert {r.vec_id: r.score for r in found if r.query_id == 0} == {
        4: 2 ** 63 - 1, 5: 2 ** 63 - 1, 2: 2 ** 60 + 2, 1: 2 ** 60 + 1, 3: 0, 6: -2 ** 63}


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, (None, "a", "b", "c")[i % 4], rng.randrange(0, 50)) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first = mixing.allocate_copies(table).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, mixing.allocate_copies(table).collect()), key=str)
    total = sum(r[2] for r in rows)
    assert len(first) == len(rows) and abs(sum({r.source: r.target for r in first}.values()) - 1.5 * total) < 1e-6 * total
    for source in (None, "a", "b", "c"):
        own = [r for r in first if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 50
        assert own[0].target <= 2 * own[0].source_size and max(r.copies for r in own) <= 2


@pytest.mark.parametrize("doc_id", [None, 7])
def test_mix_meets_its_targets_without_ids(spark, tmp_path, doc_id):
    rows = [(doc_id, f"{'word ' * 9}{i % 500}", "a") for i in range(2000)] + [(i, "one two three", "b") for i in range(4000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    taken = dict(mixing.mixed_documents(docs).groupBy("source").agg(F.sum(mixing.word_count("text"))).collect())
    targets = {r.source: r.target for r in mixing.source_targets(
        docs.select("source", mixing.word_count("text").alias("size")), (5, 2, 1), 1.5, 2.0).collect()}
    assert all(abs(taken[s] - targets[s]) <= 10 for s in ("a", "b"))


def test_very_long_texts_round_trip(spark):
    path = _tokenizer("byte_bpe_50k.tiktoken")
    text = " ".join(f"{a}{i}" for i in range(300_000) for a in ("wort", "é"))
    row = bpe.round_trip_digests(spark.createDataFrame([(1, text * 3)], "doc_id long, text string"), path).first()
    assert row.decoded_sha256 == hashlib.sha256((text * 3).encode()).hexdigest()


def test_mixed_documents_keep_their_columns(docs):
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_shards_are_contiguous_and_balanced(docs, texts):
    rows = sorted(sharding.balanced_shards(docs, shards=4).collect())
    assert [(r.size, r.text_crc32) for r in rows] == [(len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    largest = max(r.size for r in rows)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 4) <= largest


def test_text_scores_put_little_text_in_a_row(monkeypatch):
    monkeypatch.setattr(mixture.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(12), "text": ["one two " * (1 << 17)] * 12, "held_out": [False] * 12})
    rows = pa.Table.from_batches(mixture._word_slices(iter([batch])))
    assert sorted(rows["doc_ids"].combine_chunks().flatten().to_pylist()) == list(range(12))
    assert max(map(sum, rows["n_bytes"].to_pylist())) <= (8 << 20) + 12


def test_text_scores(docs, texts):
    rows = {r.doc_id: r for r in mixture.score_texts(docs, F.col("doc_id") % 5 == 1).collect()}
    words = [(t or "").lower().split() + [""] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 5 != 1 for w in own)
    known, total = set(counts), sum(counts.values())
    for i, own in enumerate(words):
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(w in known for w in own))
        assert rows[i].score < 0 and rows[i].held_out == (i % 5 == 1) and rows[i].train_tokens == total
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in own))


def test_longer_unseen_words_are_less_likely(spark):
    rng = random.Random(1)
    long = ["".join(rng.choices("abcdefghij", k=n)) for n in (500, 1000, 10_000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*long, *WORDS * 20])], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in mixture.score_texts(docs, F.col("doc_id") < 3).collect()}
    assert scores[1] < 1.5 * scores[0] and scores[2] < 5 * scores[1]


def test_word_order_counts(spark):
    rng = random.Random(2)
    # Made-up sentences: after each first word comes its own second one, and all words are equally frequent.
    pairs = [(f"first{i}", f"second{i}") for i in range(50)]
    training = [" ".join(" ".join(rng.choice(pairs)) for _ in range(100)) for _ in range(100)]
    usual = " ".join(" ".join(p) for p in pairs)
    unusual = " ".join(f"{a} {b}" for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1]))
    docs = spark.createDataFrame(list(enumerate([usual, unusual, *training])), "doc_id long, text string")
    rows = {r.doc_id: r for r in mixture.score_texts(docs, F.col("doc_id") < 2).collect()}
    assert math.isclose(rows[0].base_score, rows[1].base_score)
    assert rows[0].score > 0.7 * rows[0].base_score and rows[0].score > rows[1].score + 50


def test_word_probabilities_add_up_to_one():
    rng = np.random.default_rng(3)
    hashes, times = rng.integers(1, 1 << 60, 300).astype(np.uint64), rng.integers(2, 500, 300)
    code = word_order.word_code(hashes, times, 40)
    texts, starts = rng.integers(0, 301, 5000).astype(np.int32), np.arange(0, 5000, 100)
    table, weights = np.zeros((2, 2 << word_order.SLOT_BITS), np.float32), word_order.first_weights()
    word_order.count_contexts(code, table, texts, starts, 0)
    word_order.learn(code, table, weights, texts, starts, 0)
    after = np.stack([np.full(301, texts[0]), np.full(301, texts[1]), np.arange(301)], axis=1).astype(np.int32).ravel()
    chances = word_order.chances(code, table, weights, after, np.arange(0, 903, 3), 0)[2::3]
    assert math.isclose(np.exp(chances).sum(), 1, rel_tol=1e-4)


def test_token_file_encoder_joins_chunks(texts, monkeypatch):
    with open(_tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    calls = []

    class Counting:
        def __init__(self, tokenizer):
            self.__dict__["own"] = tokenizer

        def __getattr__(self, name):
            return getattr(self.own, name)

        def __setattr__(self, name, value):
            setattr(self.own, name, value)

        def encode_batch_fast(self, given, **options):
            calls.append(len(given))
            return self.own.encode_batch_fast(given, **options)

    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    monkeypatch.setattr(token_files.Tokenizer, "from_str", lambda text: Counting(plain), raising=False)
    odd = ["  two  blanks  ", "a\n b\t c \n", "é ñ 漢字 \u00a0x \u180ey", "<|endoftext|> it's 12 345", " x", "", None]
    given = [*texts, *odd, " ".join(f"w{i}" for i in range(2000))]
    ids, bounds = token_files._encoder.__wrapped__(definition).encode(pa.array(given, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        plain.encode(t or "", add_special_tokens=False).ids for t in given]
    assert sum(calls) < 1000


def test_token_file_encoder_keeps_common_chunks_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 20_000)
    with open(_tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain, given = Tokenizer.from_str(definition), []

    class Recording:
        def __getattr__(self, name):
            return getattr(plain, name)

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    monkeypatch.setattr(token_files.Tokenizer, "from_str", lambda text: Recording(), raising=False)
    encoder = token_files._encoder.__wrapped__(definition)
    for turn in range(40):
        text = " ".join(["start", *(f"common{i}x" for i in range(50)), *(f"rare{turn}y{i}" for i in range(50))])
        ids, _ = encoder.encode(pa.array([text, "", None]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert "".join(given).count("common7x") == 1
    assert "".join(given).count("rare3y7 ") == 1
    again, _ = encoder.encode(pa.array(["start rare0y7"]))
    assert again.tolist() == plain.encode("start rare0y7", add_special_tokens=False).ids
    assert "".join(given).count("rare0y7") == 2


def test_fingerprints_are_sums_of_paragraphs(spark, docs, texts):
    table = spark.createDataFrame([("a\nb\nb", "b\na\nb", "a\nb")], "x string, y string, less string")
    x, y, less = (fingerprint.fingerprint(F.col(c)) for c in ("x", "y", "less"))
    row = table.select((x == y).alias("any_order"), (fingerprint.with_paragraph(less, F.lit("b")) == x).alias("added"),
                       (fingerprint.without_paragraph(x, F.lit("b")) == less).alias("taken"), (x == less).alias("same")).first()
    assert tuple(row) == (True, True, True, False)
    rows = {r.doc_id: r for r in fingerprint.edited_fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        text, following, cut = text or "", texts[i - 1] or "", len(text or "") // 3
        assert rows[i].edited_sha256 == hashlib.sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()


@pytest.mark.parametrize("length", [3, 30, 300, 1500])
def test_likeness_is_the_share_of_common_paragraphs(spark, length):
    own = [f"line {i}" for i in range(length - length // 3)] + ["again"] * (length // 3)
    edited = own[:length - length // 3] + [f"new {i}" for i in range(length // 3)]
    table = spark.createDataFrame([tuple("\n".join(x) for x in (own, edited, [f"other {i}" for i in range(length)]))],
                                  "own string, edited string, other string")
    own, edited, other = (fingerprint.fingerprint(F.col(c)) for c in table.columns)
    row = table.select(own.alias("own"), edited.alias("edited"), other.alias("other")).select(
        *(fingerprint.likeness(F.col("own"), F.col(c)).alias(c) for c in ("own", "edited", "other"))).first()
    assert row.own == 1 and abs(row.edited - 2 / 3) < 0.15 and row.other < 0.35


def test_token_files_give_back_single_documents(spark, docs, texts, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    rows = sorted(token_files.document_positions(spark, str(tmp_path / "files")).collect())
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(texts))]
    ids = {r.doc_id: r.token_ids for r in token_files.read_documents(spark, str(tmp_path / "files"), [3, 5]).collect()}
    whole = {r.doc_id: r.token_ids for r in bpe.encode(docs, _tokenizer("byte_bpe_50k.tiktoken")).collect()}
    assert ids == {i: whole[i] + [2] for i in (3, 5)}
    library = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    for row, text in zip(rows, texts):
        own = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.n_tokens, row.ids_crc32) == (len(own), zlib.crc32(np.array(own, "<u4").tobytes()))


def test_token_files_go_by_number_beyond_five_digits(spark, tmp_path):
    for doc_id, number in ((1, "99999"), (2, "100000"), (3, "1000000")):
        one = spark.createDataFrame([(doc_id, "one two")], "doc_id long, text string")
        token_files.write_token_files(one, str(tmp_path / str(doc_id)), _tokenizer("byte_bpe_50k.json"), end_id=2)
        part = next(p for p in (tmp_path / str(doc_id)).glob("part-*") if p.stat().st_size)
        (tmp_path / "files").mkdir(exist_ok=True)
        (tmp_path / "files" / f"part-{number}-x.txt").write_bytes(part.read_bytes())
    rows = sorted(token_files.document_positions(spark, str(tmp_path / "files")).collect())
    assert [(r.doc_id, r.start) for r in rows] == [(i + 1, i * rows[0].n_tokens) for i in range(3)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    results = [neardup.near_duplicates(none), quality.score_quality(none), mixing.mixed_documents(none),
               sharding.balanced_shards(none), mixture.score_texts(none, F.lit(False)), fingerprint.edited_fingerprints(none),
               format_preferences(spark.createDataFrame([], "pair_id long, side string, turn long, role string, text string"))]
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert [r.count() for r in [*results, topk.top_inner_products(vectors, vectors)]] == [0] * 8
