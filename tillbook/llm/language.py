"""Language identification of whole texts, word by word.

Each word is scored for every language by its byte trigrams.  The script of
its letters first narrows the candidates to the languages that were seen in
that script.  The Viterbi algorithm then finds the best sequence of languages
over the words, where each switch costs a penalty, so mixed texts fall into
spans.  A text's language is the one that holds most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.quality import held_out
from tillbook.llm.text import LOWER, SPACE, buffers, slices, text_column, word_spans

TRAINING_DOCS = 2000
SWITCH_PENALTY = 10.0
UNKNOWN = "und"
_SLOTS = 1 << 16

#: Script of a UTF-8 character by its first byte; 0: no letter of its own.
SCRIPTS = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCB)], range(0xCD, 0xD0),
                                  range(0xD0, 0xD5), [0xD5], [0xD6, 0xD7], range(0xD8, 0xDC), range(0xDC, 0xE0),
                                  [0xE0, 0xE1], range(0xE3, 0xEA), range(0xEA, 0xEE), range(0xF0, 0xF5)), 1):
    SCRIPTS[[*_bytes]] = _number

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_PLAIN = np.where(SPACE, 32, LOWER).astype(np.uint32)


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # (slot, language): log probability of a trigram; the last slot is neutral
    allowed: np.ndarray  # (script, language)


def trigrams(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The slot of the byte trigram that ends at each byte, within its word; no letter: the neutral slot."""
    now = _PLAIN[data]
    starts = ends[:-1][ends[:-1] < len(data)]
    before = np.empty_like(now)
    before[:1], before[1:] = 32, now[:-1]
    before[starts] = 32
    earlier = np.empty_like(now)
    earlier[:1], earlier[1:] = 32, before[:-1]
    earlier[before == 32] = 32
    slots = ((now + before * np.uint32(257) + earlier * np.uint32(66049)) * np.uint32(2654435761)) >> np.uint32(16)
    return np.where(_LETTER[data], slots, _SLOTS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts per language, as bytes."""
    grams: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for batch in batches:
        texts = text_column(batch.column("text"))
        for text, lang in zip(range(len(texts)), batch.column("lang").to_pylist()):
            data, ends = buffers(texts.slice(text, 1))
            grams[lang] = grams.get(lang, 0) + np.bincount(trigrams(data, ends), minlength=_SLOTS + 1)
            scripts[lang] = scripts.get(lang, 0) + np.bincount(SCRIPTS[data], minlength=256)
    if grams:
        yield pa.record_batch({"lang": list(grams), "grams": [g.astype(np.int64).tobytes() for g in grams.values()],
                               "scripts": [s.astype(np.int64).tobytes() for s in scripts.values()]})


def learn(docs: DataFrame, most_docs: int = TRAINING_DOCS) -> Model:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or lang are ignored.

    Per language at most ``most_docs`` documents, the first by a hash of their
    doc_id, are used, which bounds training at any size of the table.  Of rows
    that share a doc_id and language one is used.
    """
    usable = docs.where("text is not null and lang is not null and doc_id is not null")
    # only rows whose hash is low enough for their language can be among the first, so a common language isn't
    # sorted whole; twice as many rows as wanted are let through.  The sizes are one row per language of the model.
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("n"))
    place = (F.xxhash64("doc_id") / float(1 << 64) + 0.5) * F.col("n")
    usable = usable.join(F.broadcast(sizes), "lang").where(place <= 2 * most_docs + 1000).drop("n")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang").distinct().withColumn("turn", turn).where(F.col("turn") <= most_docs).drop("turn")
    sample = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    rows = sample.select("text", "lang").repartition(1).mapInArrow(
        _count, "lang string, grams binary, scripts binary").orderBy("lang").collect()
    if not rows:
        return Model([], np.zeros((_SLOTS + 1, 0), np.float32), np.zeros((256, 0), bool))
    grams = np.array([np.frombuffer(r["grams"], np.int64) for r in rows], float).T
    scripts = np.array([np.frombuffer(r["scripts"], np.int64) for r in rows], float).T
    grams[_SLOTS] = 0
    scores = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * _SLOTS))
    scores[_SLOTS] = 0
    scripts[0] = 0
    return Model([r["lang"] for r in rows], scores.astype(np.float32),
                 scripts >= np.maximum(0.005 * scripts.sum(axis=0), 1))


def word_scores(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(scores per word and language, letters per word, word offsets per text)."""
    data, ends = buffers(texts)
    starts, stops, offsets = word_spans(data, ends)
    if not len(starts):
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(0, np.int64), offsets
    scores = np.add.reduceat(model.scores[trigrams(data, ends)], starts, axis=0)
    letters = np.add.reduceat(_LETTER[data].astype(np.int64), starts)
    allowed = model.allowed[np.maximum.reduceat(SCRIPTS[data], starts)]
    barred = ~allowed & allowed.any(axis=1, keepdims=True)
    scores[barred] -= 1000.0
    return scores, letters, offsets


def best_languages(scores: np.ndarray, offsets: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language number of every word on each text's best path; all texts advance one word at a time together."""
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    firsts, counts = offsets[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), side="left")
    stays, best = np.empty(scores.shape, bool), np.empty(len(scores), np.int16)
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t in range(longest):
        n = active[t]
        at, old = firsts[:n] + t, value[:n]
        top = old.argmax(axis=1)
        moved = old[np.arange(n), top][:, None] - penalty
        stay = old >= moved
        stays[at], best[at] = stay, top
        value[:n] = np.where(stay, old, moved) + scores[at]
    path = np.empty(len(scores), np.int16)
    state = value.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at, now = firsts[:n] + t, state[:n]
        path[at] = now
        state[:n] = np.where(stays[at, now], now, best[at])
    return path


def _identify(texts: pa.Array, model: Model) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    for first, last in slices(texts, (64 << 20) // max(4, len(model.languages))):
        part = texts.slice(first, last - first)
        scored = [word_scores(part.slice(a, b - a), model) for a, b in slices(part)]
        scores, letters = (np.concatenate([s[i] for s in scored]) for i in (0, 1))
        offsets = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(s[2]) for s in scored]))))
        count, kinds = last - first, len(model.languages)
        owner = np.repeat(np.arange(count), np.diff(offsets))
        path = best_languages(scores, offsets) if kinds else np.zeros(len(letters), np.int16)
        held = np.bincount(owner * max(kinds, 1) + path, weights=letters, minlength=count * max(kinds, 1))
        held = held.reshape(count, -1)
        total, chosen = held.sum(axis=1), held.argmax(axis=1)
        for row in np.flatnonzero(~pc.match_substring_regex(part, "[A-Za-z]").to_numpy(zero_copy_only=False)):
            if not any(map(str.isalpha, part[row].as_py())):
                chosen[row], total[row] = kinds, 0
        share = np.where(total > 0, held.max(axis=1) / np.maximum(total, 1), 0.0)
        new = np.ones(len(path), bool)
        new[1:] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(path))[:len(heads)]
        spans = pa.StructArray.from_arrays(
            [pa.array((heads - offsets[owner[heads]]).astype(np.int32)), pa.array((tails - heads).astype(np.int32)),
             pa.array(names[path[heads]], pa.string())], ["word", "words", "lang"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[chosen], pa.string()), pa.array(share),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(heads, offsets).astype(np.int32)), spans)],
            ["lang_pred", "score", "spans"])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and spans of every row of ``docs`` (doc_id, text).

    ``score`` is the share of the text's letters in spans of that language.
    ``spans`` lists (first word, number of words, language).  A null text, or
    one without a letter, is ``und`` with score 0.  Texts are read whole.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = Model(*sent.value)
        for batch in batches:
            done = 0
            for found in _identify(text_column(batch.column("text")), learned):
                ids = batch.column("doc_id").slice(done, found.num_rows)
                done += found.num_rows
                yield pa.RecordBatch.from_arrays([ids, *found.columns], ["doc_id", *found.schema.names])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<word: int, words: int, lang: string>>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all stored documents with a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learn(docs.where(~held_out(F.col("doc_id"), 4, 2)))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred",
                                        "score", "spans")
