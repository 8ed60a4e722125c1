"""Each document operator against a plain version, on rows with nulls, repeats, empty and very long texts."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import struct
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillbook.llm import (
    exact_dedup, fingerprints, language, located, mixing, near_dedup, ngram_model, packing, quality, range_coder, text,
    token_files, tokens, url_trust,
)

SCHEMA = "doc_id long, text string, lang string, source string, score string"
WORDS = "the a of river stone bridge house green lamp winter apple seven north paper glass".split()


def prose(seed: int, count: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(seed % 7) * int(i % 3 == 0) for i in rng.integers(0, len(WORDS), count))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, odd marks, nulls, a repeated row and one very long text."""
    base = prose(1, 300)
    texts = [base, base.upper(), base.replace("river", "canal", 1), prose(2, 40), prose(3, 9000), "", None, None,
             "one two", "%% !!", "Ünï é, x.y's 12", "<|endoftext|> tail", "\n\t ", prose(4, 4095)]
    made = [(i, t, "en" if i % 2 else "de", ["b", "a", None][i % 3], "kept") for i, t in enumerate(texts)]
    return [*made, made[3], (None, prose(5, 60), None, "a", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_ids(value: str | None, end: int) -> list[int]:
    encoder = tokens.encoder(tokens.tokenizer_path()).tokenizer
    return [*encoder.encode(value or "", add_special_tokens=False).ids, end]


def crc(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_word_hashes_follow_words():
    texts = ["a b  a", "", "b\nc", "Ab"]
    hashes, offsets = text.hash_words(text.text_column(pa.array(texts)))
    assert offsets.tolist() == [0, 3, 3, 5, 6]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 4


@pytest.mark.parametrize("size, blocks, length", [(1, 1, 1), (3, 4, 50), (500, 3, 3000), (49408, 2, 100)])
def test_range_coder_round_trip(size, blocks, length):
    symbols = np.random.default_rng(size).zipf(1.3, (blocks, length)) % size
    start = range_coder.starting_counts(symbols.reshape(-1), size)
    coded = range_coder.encode_blocks(symbols, start)
    assert (range_coder.decode_blocks(coded, length, start) == symbols).all()
    assert (range_coder.decode_blocks(coded[-1:], length, start) == symbols[-1:]).all()  # a block stands alone


def test_token_files_round_trip(spark, docs, rows, empty, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/ids", segment_ids=5000)
    got = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    place, want = 0, []
    for doc_id, value in sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = plain_ids(value, 2)
        want.append((doc_id, place, len(ids), crc(ids)))
        place += len(ids)
    assert [tuple(r) for r in got] == want
    token_files.write_token_files(empty, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_damaged_block_is_reported():
    row = token_files.pack_segment(np.arange(100, dtype=np.uint32)) | {"part": 0, "number": 0}
    row["checksums"] = [row["checksums"][0] ^ 1]
    with pytest.raises(ValueError, match="damaged"):
        token_files.unpack_segment(row)


def test_packing_places_every_piece_once(docs, rows, empty):
    got = packing.pack_documents(docs.coalesce(1)).collect()
    want = collections.Counter()
    for doc_id, value, *_ in rows:
        ids = plain_ids(value, 1)
        want.update((doc_id, n, 4096 * n, len(ids[a:a + 4096]), crc(ids[a:a + 4096]))
                    for n, a in enumerate(range(0, len(ids), 4096)))
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 4096 and [a for a, _ in sorted(places)] == [0, *ends[:-1]]
    assert packing.pack_documents(empty).count() == 0


def test_packing_of_documents_stored_by_length(spark):
    texts = [" ".join(["the"] * (60 if i < 100 else 35)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(2, "doc_id")
    got = packing.pack_documents(docs, capacity=100)
    assert got.count() == 200 and got.select("sequence_id").distinct().count() == 100


def test_two_pieces_replace_the_smallest():
    bins, _ = packing.best_two_fit(np.array([60, 25, 20, 19]), 100)  # greedy alone: 60 + 25, then 20 + 19
    assert bins[0] == bins[2] == bins[3] != bins[1]


@pytest.mark.parametrize("digits", [64, 1])
def test_exact_copies(docs, rows, digits):
    """A one-digit key makes different texts meet, so they must be told apart by their bytes."""
    groups = collections.defaultdict(list)
    low = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    for doc_id, value, *_ in rows:
        groups[low(value)].append(doc_id)
    got = exact_dedup.group_copies(docs, digits).collect()
    sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    for r in got:
        ids = sha[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)


def test_stages_keep_the_columns(docs, empty, rows):
    for stage in (exact_dedup.drop_copies, near_dedup.drop_near_copies, mixing.mix_documents):
        assert stage(docs).columns == docs.columns
        assert stage(empty).count() == 0


def test_repeated_rows_and_clashing_names(spark):
    """Thirty made-up texts, each doubled by a list, with columns named like those the stages add."""
    texts = spark.createDataFrame([(i, prose(i, 60)) for i in range(30)], "doc_id long, text string")
    stored = located.materialize(texts.withColumns({
        "source": F.lit("a"), "_locator": F.lit(1), "docs": F.lit(2), "_copies": F.lit(3), "copies": F.lit(4), "size": F.lit(5),
        "target": F.lit(6), "key": F.lit(7), "locator": F.lit(8), "n": F.lit(9)}))
    doubled = stored.withColumn("twice", F.explode(F.array(F.lit(1), F.lit(2))))
    for stage in (exact_dedup.drop_copies, near_dedup.drop_near_copies):
        got = stage(doubled)
        assert got.columns == doubled.columns
        assert sorted(r.doc_id for r in got.select("doc_id").collect()) == list(range(30))
    mixed = mixing.mix_documents(doubled)
    assert mixed.columns == doubled.columns and mixed.count() == 60


def test_near_copies_share_a_class(docs, rows):
    got = near_dedup.near_classes(docs).collect()
    classes = {r.doc_id: r.class_id for r in got}
    assert len(got) == len(rows) and classes[0] == classes[2] == 0 and classes[1] == 1 and classes[4] == 4
    assert classes[5] == classes[6] == classes[7] == classes[12] == 5  # texts without words
    assert sum(r.kept for r in got) == len(set(classes.values()))


def test_near_copies_in_a_large_similar_group(spark, monkeypatch):
    """Made-up forms: any two are 0.76 alike, and each has one partner to which it is 0.83 alike."""
    form = [f"form{i}" for i in range(400)]
    texts = [" ".join([*form, *(f"pair{i // 2}x{j}" for j in range(20)), *(f"own{i}x{j}" for j in range(43))])
             for i in range(300)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rows in (near_dedup.BLOCK_ROWS, 40):
        monkeypatch.setattr(near_dedup, "BLOCK_ROWS", rows)
        got = {r.doc_id: r.class_id for r in near_dedup.near_classes(made).collect()}
        assert got == {i: i - i % 2 for i in range(300)}


def test_dart_signatures_estimate_similarity():
    common, a, b = (text.mix(np.arange(n, n + 3000, dtype=np.uint64)) for n in (0, 10_000, 20_000))
    hashes = np.concatenate((common, a[:600], common, b[:600]))
    signed = near_dedup.dart_signatures(hashes, np.array([0, 3600, 7200]), 1000)
    assert abs((signed[0] == signed[1]).mean() - 3000 / 4200) < 0.06


def test_mixture_meets_its_targets(docs, rows, spark):
    many = spark.createDataFrame([(i, prose(i, 5 + i * 7 % 90), None, "ab"[i % 2], None) for i in range(400)], SCHEMA)
    plan = mixing.plan_mixture(many, block_rows=50).collect()
    for source in "ab":
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
        assert all(0 <= r.taken <= 3 * r["size"] for r in own)
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(sum(r["size"] for r in plan))
    assert sorted(map(tuple, mixing.plan_mixture(many, block_rows=50).collect())) == sorted(map(tuple, plan))
    assert mixing.plan_mixture(docs).count() == len(rows)


def test_fingerprints_and_edits(docs, rows, empty):
    got = {(r.doc_id, r.n_chars): r for r in fingerprints.compare_with_edits(docs, bucket_rows=3).collect()}
    ordered = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for (doc_id, own), (_, after) in zip(ordered, [*ordered[1:], ordered[0]]):
        half = len(own) // 2
        edited = own[:len(own) - half] + after[:half]
        if doc_id != 3:  # the repeated row is followed by itself and by the next document
            assert got[doc_id, len(own)].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_fingerprint_estimates():
    a, b = (fingerprints.sketches(text.text_column(pa.array([t])))[0]
            for t in (" ".join(map(str, range(3000))), " ".join(map(str, range(1000, 3000)))))
    assert abs(fingerprints.resemblance(a, b) - 2 / 3) < 0.1
    assert abs(fingerprints.distinct_shingles(a) / 3000 - 1) < 0.2
    assert fingerprints.containment(b, a) > 0.85
    assert (fingerprints.decode(fingerprints.encode(a)) == a).all()


def test_languages_and_mixed_text(spark, docs, rows, empty):
    known = [(i, ("the and of that with " if i % 2 else "der und nicht mit sich ") * 20, ["de", "en"][i % 2])
             for i in range(20)]
    model = language.learn(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "that and the with"), (2, "12 %"), (3, None),
                                   (4, "the and of that with the der und nicht mit sich der und nicht")],
                                  "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(asked, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "und", "und", "de"]
    assert [tuple(s) for s in got[4].spans] == [(0, 6, "en"), (6, 8, "de")]
    assert language.identify(docs, model).count() == len(rows)
    assert language.identify(docs, language.learn(empty)).where("lang_pred = 'und'").count() == len(rows)


@pytest.mark.parametrize("doc_id", [1, 2, 3])
def test_language_sample_counts_repeated_rows_once(spark, doc_id):
    rows = [(doc_id, "the and of", "en")] * 5000 + [(100 + i, "der und nicht", "de") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs, 10)
    once = language.learn(docs.distinct(), 10)
    assert model.languages == ["de", "en"] and (model.scores == once.scores).all()


def test_quality_learns_from_labels(spark, docs, rows, empty):
    texts = [(i, prose(i, 50) if i % 2 else " ".join(w + "%%%" for w in prose(i, 50).split()), i % 2) for i in range(200)]
    known = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    weights = quality.train(known.where("doc_id < 100"), known)
    scored = quality.score(known.where("doc_id >= 100"), weights).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored)
    assert quality.score(docs, weights).count() == len(rows)
    assert quality.keep_good(docs, known.limit(0)).columns == docs.columns
    assert quality.keep_good(empty, known).count() == 0


def test_model_counts_and_word_frequencies(spark, docs, rows):
    known = spark.createDataFrame([(1, "a b a c"), (2, "a b b"), (3, "c a b")], "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_model.score_documents(known, F.col("doc_id") < 3).collect()}
    assert [got[i].n_tokens for i in (1, 2, 3)] == [5, 4, 4] and got[3].n_known == 4 and got[1].train_tokens == 9
    one_word = spark.createDataFrame([(i, w) for i, w in enumerate(["a", "b", "c", "", "z"])], "doc_id long, text string")
    both = known.unionByName(one_word.withColumn("doc_id", F.col("doc_id") + 10))
    first = {r.doc_id: r.base_score for r in ngram_model.score_documents(both, F.col("doc_id") < 3).collect()}
    counts, total = {"a": 3, "b": 3, "c": 1, "z": 0}, 9 + 0.1 * 5
    end = np.log10(2.1 / total)
    for place, word in ((10, "a"), (12, "c"), (14, "z")):
        assert first[place] == pytest.approx(np.log10((counts[word] + 0.1) / total) + end)
    assert ngram_model.score_documents(docs, F.lit(True)).count() == len(rows)


def plain_trigram_scores(known: list[str], asked: list[str]) -> list[float]:
    """Interpolated modified Kneser-Ney of order 3 with dictionaries."""
    split = lambda t: ["<s>", *t.split(), "</s>"]
    count = collections.Counter
    triples = count(g for t in known for g in zip(split(t), split(t)[1:], split(t)[2:]))
    pairs = count((v, w) for _, v, w in triples) + count(tuple(split(t)[:2]) for t in known)
    words = count(w for _, w in {g for t in known for g in zip(split(t), split(t)[1:])})

    def level(counts, context, word, lower):
        sizes = count(counts.values())
        cut = ngram_model.discounts(np.array([sizes[n] for n in (1, 2, 3, 4)]))
        after = [n for g, n in counts.items() if g[:-1] == context] if context else list(counts.values())
        if not after:
            return lower
        own = counts[(*context, word) if context else word]
        return (max(own - cut[min(own, 3)], 0) + sum(cut[min(n, 3)] for n in after) * lower) / sum(after)

    def score(t):
        total = 0
        for i, w in enumerate(split(t)[1:], 1):
            p = level(pairs, (split(t)[i - 1],), w, level(words, (), w, 1 / (len(words) + 1)))
            total += np.log10(level(triples, tuple(split(t)[i - 2:i]), w, p) if i > 1 else p)
        return total
    return [score(t) for t in asked]


@pytest.mark.parametrize("share", [0.001, 1])
def test_scores_use_two_words_of_context(spark, monkeypatch, share):
    monkeypatch.setattr(ngram_model, "COMMON_SHARE", share)
    known = [prose(i, 30) for i in range(40)] + ["red fox runs", "old fox sleeps"] * 3
    asked = ["red fox runs", "red fox sleeps", "", "unseen fox runs", prose(90, 30)]
    docs = spark.createDataFrame(list(enumerate(known + asked)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in ngram_model.score_documents(docs, F.col("doc_id") < len(known)).collect()}
    assert [got[len(known) + i] for i in range(len(asked))] == pytest.approx(plain_trigram_scores(known, asked))
    assert got[len(known)] > got[len(known) + 1]


SCORE_MADE_UP_TEXTS = """
import sys
from pyspark.sql import functions as F
from tillbook.llm import ngram_model
from tillbook.session import local_session

spark = local_session(cores=4, shuffle_partitions=4, app="shuffled", extra={
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": "file://" + sys.argv[1], "spark.eventLog.compress": "false",
    "spark.checkpoint.dir": sys.argv[2], "spark.sql.warehouse.dir": sys.argv[2]})
word = "concat('w', cast(pow(30000, pmod(xxhash64(id, i), 100000) / 100000) AS int))"
docs = spark.range(4000).selectExpr("id AS doc_id", f"array_join(transform(sequence(1, 99), i -> {word}), ' ') AS text")
assert ngram_model.score_documents(docs, F.lit(True)).agg(F.sum("n_tokens")).first()[0] == 400_000
spark.stop()
"""


def test_scoring_shuffles_few_bytes_a_token(tmp_path):
    log, scratch = tmp_path / "log", tmp_path / "scratch"
    log.mkdir()
    subprocess.run([sys.executable, "-c", SCORE_MADE_UP_TEXTS, log, scratch], check=True,
                   env=os.environ | {"PYTHONPATH": os.pathsep.join(filter(None, sys.path))})
    written = re.findall(r'"Shuffle Bytes Written":(\d+)', "".join(f.read_text() for f in log.rglob("*") if f.is_file()))
    assert 0 < sum(map(int, written)) < 15 * 400_000


def test_scoring_no_texts(empty):
    assert ngram_model.score_documents(empty, F.lit(True)).count() == 0


def test_distinct_hashes_with_equal_upper_bits():
    one, number = ngram_model.distinct(np.array([7, 2, 7, 3, 2], np.uint64))
    assert one.tolist() == [1, 3, 0] and number.tolist() == [2, 0, 2, 1, 0]


def test_url_rules_and_trust(spark):
    pages = spark.createDataFrame([
        (1, "https://A.Example.org/es/x?q=/", None), (2, "http://b.org/", None), (3, "http://b.org", None),
        (4, "http://x.net/", '<a href="http://bad.com/de/1">'), (5, "http://bad.com/de/1", ""),
        (6, "http://bad.com/other", ""), (7, None, None), (8, "no scheme", ""), (9, "http://example.org/en/12", ""),
        (10, "http://y.net/#a", ""), (2, "http://b.org/", '<a href="//y.net/">')], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge(pages).collect()}
    assert got[1] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert got[2] == ("b.org", "/", "org/", "allow") and got[3][2:] == (None, "allow")
    assert got[4] == ("x.net", "/", None, "block")  # links a blocked host
    assert got[6] == ("bad.com", "/other", None, "block") and got[9][2:] == ("example.org/en/1", "block")
    assert got[7] == got[8] == ("", "", None, "allow") and got[10][3] == "allow"


def test_a_shard_asks_for_shared_contexts_without_counting_its_own():
    """What a shard sends to others is the same whether or not it also counts the contexts that only it has."""
    rng = np.random.default_rng(3)
    words = np.append([ngram_model.FIRST, ngram_model.NONE], np.arange(1, 30, dtype=np.uint64) << np.uint64(16))
    before, previous, word = words[rng.integers(0, len(words), (3, 4000))]
    tokens = ngram_model.Tokens(before, previous, word, previous < words[9], rng.random(4000) < 0.9, np.zeros(4000, np.int32))
    whole, asked = ngram_model.count_shard(tokens), ngram_model.count_shard(tokens, own_contexts=False)
    assert len(asked.keys[ngram_model.CONTEXTS]) < len(whole.keys[ngram_model.CONTEXTS])
    for kind in ngram_model.KINDS:
        for name in ("keys", "sums"):
            full, part = (getattr(c, name)[kind][c.shared[kind]] for c in (whole, asked))
            assert len(full) and np.array_equal(full, part)
