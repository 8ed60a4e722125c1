"""Document operators against versions that try every possibility, on small made-up inputs."""

from __future__ import annotations

import collections
import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_documents import prose
from tillbook.llm import fingerprints, language, mixing, near_dedup, packing, quality, text, url_trust


@pytest.mark.parametrize("seed", range(4))
def test_best_language_path_of_all_paths(seed):
    rng = np.random.default_rng(seed)
    counts = np.array([5, 0, 7, 1])
    offsets = np.concatenate(([0], np.cumsum(counts)))
    scores = rng.normal(0, 2, (counts.sum(), 3)).astype(np.float32)
    path = language.best_languages(scores, offsets, penalty=1.5)
    worth = lambda own, p: sum(own[i, k] for i, k in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
    for a, b in zip(offsets[:-1], offsets[1:]):
        best = max(worth(scores[a:b], p) for p in itertools.product(range(3), repeat=b - a))
        assert worth(scores[a:b], path[a:b]) == pytest.approx(best, abs=1e-4)


def shingle_counts(value: str) -> collections.Counter:
    words = value.split()
    return collections.Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def test_near_classes_of_all_pairs(spark):
    """Texts with ever more words changed, so that pairs lie on both sides of the bound."""
    rng, texts = np.random.default_rng(3), []
    for family in range(12):
        base = [f"w{family}x{i}" for i in rng.integers(0, 150, 200)]
        for changes in (0, 1, 2, 4, 6, 9, 14, 30):
            own = list(base)
            for place in rng.integers(0, len(own), changes):
                own[place] = f"new{rng.integers(1 << 30)}"
            texts.append(" ".join(own))
    counted = [shingle_counts(t) for t in texts]
    group = list(range(len(texts)))
    near = 0
    for i, j in itertools.combinations(range(len(texts)), 2):
        common = (counted[i] & counted[j]).total()
        if common >= 0.8 * (counted[i].total() + counted[j].total() - common):
            near += 1
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in near_dedup.near_classes(docs).collect()}
    assert near > 50 and [got[i] for i in range(len(texts))] == group


def plain_trust(links: dict, seeds: dict, rounds: int, damping: float) -> dict:
    mass = dict(seeds)
    for _ in range(rounds):
        moved = collections.Counter({h: (1 - damping) * m for h, m in seeds.items()})
        for (a, b), n in links.items():
            moved[b] += damping * mass.get(a, 0) * n / sum(m for (x, _), m in links.items() if x == a)
        mass = moved
    return mass


def test_trust_and_distrust_of_a_small_web(spark):
    links = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 1, ("d", "c"): 3, ("c", "e"): 1, ("e", "bad"): 1, ("b", "bad"): 1}
    trust, distrust = {"a": 3.0, "d": 1.0}, {"bad": 2.0}
    seeds = [(h, trust.get(h, 0.0), distrust.get(h, 0.0)) for h in ("a", "d", "bad")]
    got = url_trust.spread(spark.createDataFrame([(*k, n) for k, n in links.items()], "source string, target string, links long"),
                           spark.createDataFrame(seeds, "host string, trust double, distrust double"), 5, 0.8).collect()
    with_links = plain_trust(links, trust, 5, 0.8)
    against = plain_trust({(b, a): n for (a, b), n in links.items()}, distrust, 5, 0.8)
    assert {r.host for r in got} == {h for h in {*with_links, *against} if with_links.get(h) or against.get(h)}
    for r in got:
        assert (r.trust, r.distrust) == pytest.approx((with_links.get(r.host, 0), against.get(r.host, 0)))


def test_flights_keep_words_and_documents():
    rng = np.random.default_rng(8)
    sizes, chances = rng.integers(1, 500, 300).astype(float), rng.random(300)
    flown = mixing.fly(sizes, chances, np.random.default_rng(1))
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert flown.sum() == pytest.approx(chances.sum()) and flown @ sizes == pytest.approx(chances @ sizes)
    taken = np.mean([mixing.fly(sizes[:6], chances[:6], np.random.default_rng(i)) for i in range(4000)], axis=0)
    assert taken == pytest.approx(chances[:6], abs=0.04)  # every document keeps its probability


def plain_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    left, bins = sorted(lengths), []
    while left:
        own, room = [], capacity
        while fits := [n for n in left if n <= room]:
            left.remove(fits[-1])
            own.append(fits[-1])
            room -= fits[-1]
        pairs = [(a + b, max(a, b)) for a, b in itertools.combinations(left, 2) if own[-1] < a + b <= room + own[-1]]
        if room and pairs:
            total, larger = max(pairs)
            left.append(own.pop())
            for n in (larger, total - larger):
                left.remove(n)
                own.append(n)
            left.sort()
        bins.append(sorted(own))
    return sorted(bins)


@pytest.mark.parametrize("seed", range(6))
def test_best_two_fit_step_by_step(seed):
    lengths = np.random.default_rng(seed).integers(1, 60, 70)
    bins, _ = packing.best_two_fit(lengths, 60)
    packed = collections.defaultdict(list)
    for number, length in zip(bins.tolist(), lengths.tolist()):
        packed[number].append(length)
    assert sorted(map(sorted, packed.values())) == plain_best_two_fit(lengths.tolist(), 60)


def test_fingerprints_of_all_shingles():
    texts = [prose(1, 900), prose(1, 900) + " " + prose(2, 400), "one two", ""]
    column = text.text_column(pa.array(texts))
    every = []
    for row in range(len(texts)):
        hashes, _ = text.shingles(*text.hash_words(column.slice(row, 1)))
        every.append({int(h) >> 32 for h in hashes.tolist()})
    got = fingerprints.sketches(column)
    assert [g.tolist() for g in got] == [sorted(e)[:fingerprints.SIZE] for e in every]
    for i, j in itertools.product(range(4), repeat=2):
        least = sorted(every[i] | every[j])[:fingerprints.SIZE]
        want = sum(h in every[i] and h in every[j] for h in least) / len(least) if least else 1.0
        assert fingerprints.resemblance(got[i], got[j]) == pytest.approx(want)


def test_leader_updates_one_weight_at_a_time():
    rng = np.random.default_rng(2)
    rows = [(np.sort(rng.choice(20, 4, replace=False)).astype(np.int32), rng.random(4).astype(np.float32)) for _ in range(30)]
    labels = rng.integers(0, 2, 30).astype(float)
    z, n = collections.Counter(), collections.Counter()
    last = 1 << quality.BUCKET_BITS
    weight = lambda i: 0.0 if abs(z[i]) <= 1e-4 else (np.sign(z[i]) * 1e-4 - z[i]) / ((1 + np.sqrt(n[i])) / 0.5 + 1e-3)
    for _ in range(3):
        for (buckets, values), label in zip(rows, labels):
            x = {**dict(zip(buckets.tolist(), values.tolist())), last: 1.0}
            w = {i: weight(i) for i in x}
            error = 1 / (1 + np.exp(-sum(w[i] * x[i] for i in x))) - label
            for i in x:
                g = error * x[i]
                z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / 0.5 * w[i]
                n[i] += g * g
    got = quality.train_ftrl(rows, labels)
    assert got[[*range(20), last]] == pytest.approx([weight(i) for i in [*range(20), last]], abs=1e-4)


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    """Good prose with copies and near copies, and junk that the labels reject."""
    good = [prose(i, 150) + f" tail{i}" for i in range(120)]
    junk = [" ".join(w + "%%" for w in prose(i, 90).split()) for i in range(60)]
    texts = good + [good[0].upper(), good[1], good[2].replace("tail2", "other")] + junk
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    marks = [(i, int(i < len(good) + 3)) for i in range(0, len(texts), 2)]
    spark.createDataFrame(marks, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage{number}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept[0] == set(range(123)) and kept[1] == kept[0] - {0, 1} and len(kept[2]) == 120
    packed = corpus_pipeline.run(spark, str(tmp_path)).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert packed and all(r.n <= 4096 for r in packed)
