"""Quality classification: logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates on a bounded
sample of labelled documents and scores a text as one sparse dot product.
Words are runs of letters and digits or runs of other marks, so that symbols
glued to words count as words of their own; a word equal to the one before it
is also counted as a repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillbook.llm.text import WORDS_AND_MARKS, hash_words, mix, slices, text_column

BUCKET_BITS = 18
TRAINING_ROWS = 16_384
_REPEAT = np.uint64(0x632BE59BD9B4E019)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, values) of each text: the weight of its word and word-pair hashes, of unit length."""
    for first, last in slices(texts):
        words, offsets = hash_words(texts.slice(first, last - first), WORDS_AND_MARKS)
        same = np.zeros(len(words), bool)
        same[1:] = words[1:] == words[:-1]
        pairs = np.zeros(len(words), np.uint64)
        pairs[1:] = np.where(same[1:], _REPEAT, mix(words[:-1] * np.uint64(3) + words[1:]))
        shift = np.uint64(64 - BUCKET_BITS)
        singles, pairs = (words >> shift).astype(np.int64), (mix(pairs) >> shift).astype(np.int64)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            both = np.concatenate((singles[a:b], pairs[a + 1:b]))
            buckets, counts = np.unique(both, return_counts=True)
            values = np.sqrt(counts)
            yield buckets.astype(np.int32), (values / max(float(np.sqrt(values @ values)), 1e-12)).astype(np.float32)


def probability(margin: float | np.ndarray) -> float | np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -35, 35)))


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 3, alpha: float = 0.5,
               beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3) -> np.ndarray:
    """Weights by follow-the-regularised-leader over ``rows``; the last weight is the intercept."""
    size = (1 << BUCKET_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for (buckets, values), label in zip(rows, labels):
            at, x = np.append(buckets, size - 1), np.append(values, 1.0)
            w = weights(at)
            gradient = (probability(float(w @ x)) - label) * x
            step = (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient * gradient
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``most_rows`` labelled documents, chosen by a hash of their
    doc_id, are used, which bounds the training task at any size of the
    tables.  Rows without a doc_id or label are ignored; where a doc_id has
    several labels their rounded mean counts.  Without any labelled document
    every score is one half.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.round(F.avg("quality")).cast("int").alias("quality"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in batches:
            rows += list(features(text_column(batch.column("text"))))
            marks += batch.column("quality").to_pylist()
        if rows:
            yield pa.record_batch({"weights": [train_ftrl(rows, np.array(marks, float)).tobytes()]})

    fitted = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id")).select("text", "quality").mapInArrow(
        fit, "weights binary").collect()
    return np.frombuffer(fitted[0][0], np.float32) if fitted else np.zeros((1 << BUCKET_BITS) + 1, np.float32)


def rate(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text; a null or empty text gets the intercept's."""
    margins = np.fromiter((weights[b] @ v for b, v in features(text_column(texts))), float, len(texts))
    return probability(margins + weights[-1])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``score`` from :func:`rate`, which replaces any column of that name."""
    kept = docs.drop("score")
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(rate(batch.column("text"), sent.value), pa.float64()))

    return kept.mapInArrow(add, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True where the CRC-32 of the doc_id's digits leaves ``part`` when divided by ``parts``; null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose score reaches ``threshold``, with the columns of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(rate(batch.column("text"), sent.value) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored documents with a model that never saw the held-out third of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    weights = train(docs, labels.where(~held_out(F.col("doc_id"), 3, 1)))
    return score(docs, weights).select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
                                       F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
