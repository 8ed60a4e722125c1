"""Filter audits, first-fit packing and hard negatives against plain versions, on made-up rows with odd values."""

from __future__ import annotations

import collections
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_documents import SCHEMA, crc, plain_ids, prose
from tillbook.llm import filter_audit, first_fit


@pytest.fixture(scope="module")
def documents():
    """Made-up texts that fail different filters, with copies, a repeated row, nulls and a null doc_id."""
    texts = [prose(1, 80), " ".join(f"w{i}" for i in range(70)), " ".join(f"w{i}" for i in range(70)),
             " ".join(f"W{i}X" for i in range(60)), "% " + " ".join(f"v{i}" for i in range(60)), "", None, "Some #words",
             "\n\t", " ".join(f"w{i}" for i in range(70)), "é" * 30 + " A"]
    rows = [(i, t, None, ["a", None, "", "b"][i % 4], None) for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, texts[1], None, "a", None)]


def plain_audit(rows, labels):
    """Count every part, order and step one document at a time."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failing = collections.defaultdict(list)
    for doc_id, text, _, part, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        failing[part or ""].append(({k for k, v in fails.items() if v}, labels.get(doc_id, (0, 0))))
    out = {}
    for part, own in failing.items():
        total = collections.Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                before = set(order[:step - 1])
                here = [marks for fails, marks in own if letter in fails and not fails & before]
                total[letter] += len(here)
                out[part, order, step] = [
                    sum(not fails & {*before, letter} for fails, _ in own), len(here),
                    sum(letter in fails and bool(fails & before) for fails, _ in own),
                    sum(fails == {letter} for fails, _ in own), sum(m[0] for m in here), sum(m[1] for m in here)]
        for order, step in itertools.product(map("".join, itertools.permutations("ABCDE")), range(1, 6)):
            out[part, order, step].append(total[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_audit(spark, documents):
    labels = {0: (1, 0), 2: (1, 1), 3: (0, 1), 7: (1, 0), 9: (1, 1)}
    docs = spark.createDataFrame(documents, SCHEMA).withColumn("part", F.lit(1)).repartition(3)
    marks = [(k, *v) for k, v in labels.items()] + [(0, 1, None), (5, None, None), (None, 1, 1)]
    known = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = filter_audit.order_effects(filter_audit.failure_masks(docs, known), "ABCDE").collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == plain_audit(documents, labels)
    assert len(got) == 3 * 600
    assert filter_audit.order_effects(filter_audit.failure_masks(docs.limit(0), known), "ABCDE").count() == 0


def plain_first_fit(lengths, capacity):
    rooms, bins = [], [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = next((b for b, room in enumerate(rooms) if room >= lengths[item]), len(rooms))
        rooms[at:at + 1] = [(rooms[at] if at < len(rooms) else capacity) - lengths[item]]
        bins[item] = at
    return bins


@pytest.mark.parametrize("count, capacity", [(1, 10), (2, 64), (500, 100), (999, 4096)])
def test_first_fit_decreasing(count, capacity):
    lengths = np.random.default_rng(count).integers(1, capacity + 1, count)
    assert first_fit.first_fit_decreasing(lengths, capacity).tolist() == plain_first_fit(lengths.tolist(), capacity)


@pytest.mark.parametrize("counts", [[], [1], [4096], [5, 4097, 8192, 3], [10_000], [4000] * 50, [3000, 1096]])
def test_no_place_is_left_empty(counts):
    counts = np.array(counts, np.int64)
    owner, start, length, sequence, offset = first_fit.pack_lengths(counts, 4096)
    sizes = np.bincount(sequence, weights=length).astype(int).tolist()
    assert all(n == 4096 or n & (n - 1) == 0 for n in sizes) and sum(sizes) == counts.sum() and 0 not in sizes
    for key, place in ((owner, start), (sequence, offset)):  # pieces follow each other without gaps
        order = np.lexsort((place, key))
        ends = (place + length)[order]
        heads = np.append(True, key[order][1:] != key[order][:-1])[:len(order)]
        assert (place[order] == np.where(heads, 0, np.append(0, ends[:-1])[:len(order)])).all()


def test_first_fit_packs_every_id_once(spark, documents):
    docs = spark.createDataFrame([*documents, (50, prose(3, 9000), None, "a", None)], SCHEMA).repartition(2)
    got = first_fit.pack_documents(docs, keep_ids=True).collect()
    parts = collections.defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and crc(ids) == r.ids_crc32
        parts[r.doc_id].append((r.start, ids, r.doc_tokens))
    for doc_id, text in ((r.doc_id, r.text) for r in docs.collect()):
        ids = plain_ids(text, 2)
        copies = 2 if doc_id == 2 else 1
        assert sum(len(p[1]) for p in parts[doc_id]) == copies * len(ids)
        assert all(ids[a:a + len(p)] == p and n == len(ids) for a, p, n in parts[doc_id])
    assert first_fit.pack_documents(docs.limit(0)).count() == 0


def plain_negatives(rows):
    vectors = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows
               if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)}
    width = max(len(v) for _, v in vectors.values())
    vectors = {i: (label, np.pad(v, (0, width - len(v)))) for i, (label, v) in vectors.items()}
    out = []
    for a in (i for i in vectors if i % 5 == 0):
        scored = sorted((-int(vectors[a][1] @ v), i, label) for i, (label, v) in vectors.items() if i != a)
        for ps, p in [(-s, i) for s, i, label in scored if label == vectors[a][0]][:5]:
            fits = [(-s, i) for s, i, label in scored if label != vectors[a][0] and 50 * ps <= -100 * s <= 95 * ps]
            out += [(a, p, rank, n, ps, ns) for rank, (ns, n) in enumerate(fits[:3], 1)]
    return sorted(out)
