"""Bottom-k fingerprints of documents.

A fingerprint is the k least hashes of a text's five-word shingles.  Two
fingerprints can be merged into that of both texts together, and they estimate
how much two texts resemble or contain each other and how many distinct
shingles a text has, without the texts.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.text import hash_words, shingles, slices, text_column

SIZE = 256
BUCKET_ROWS = 2048
_SPACE = 2.0 ** 32


def sketches(texts: pa.Array, size: int = SIZE) -> list[np.ndarray]:
    """The ``size`` least distinct 32-bit shingle hashes of each text, ascending; none for a text without words."""
    out = []
    for first, last in slices(texts):
        hashes, offsets = shingles(*hash_words(texts.slice(first, last - first)))
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own = short[a:b]
            if len(own) > 8 * size:  # the least hashes lie well below this bound unless many shingles repeat
                low = own[own < np.uint32(4 * size / len(own) * (_SPACE - 1))]
                low = np.unique(low)
                own = low if len(low) >= size else own
            out.append(np.unique(own)[:size])
    return out


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of two texts together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles in all shingles of both texts; two empty texts are alike."""
    both = merge(a, b, size)
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True)).mean()) if len(both) else 1.0


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * _SPACE / (float(a[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return min(1.0, common / distinct_shingles(a, size))


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def fingerprint(text: Column) -> Column:
    """The encoded fingerprint of a text column; null counts as empty."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(s) for s in sketches(text_column(pa.array(texts, pa.string(), from_pandas=True)))])

    return of(text)


def _in_order(docs: DataFrame, bucket_rows: int) -> DataFrame:
    """doc_id, text and the bucket of doc_ids that a row falls in.

    The first rows of a bucket are also dealt to the bucket before it, as
    ``guest`` rows, so that every document meets its successor there.
    """
    place = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    rows = docs.count()
    cuts = max(1, rows // bucket_rows)
    shares = F.array(*[F.lit(i / cuts) for i in range(1, cuts)]) if cuts > 1 else F.array(F.lit(0.5))
    found = docs.agg(F.min(place).alias("least"), F.percentile_approx(place, shares, F.lit(20 * cuts + 1000)).alias("cuts")).first()
    bounds = np.unique([found["least"] or 0, *(found["cuts"] or [] if cuts > 1 else [])]).astype(np.int64)

    @F.pandas_udf("array<int>")
    def buckets(doc_id: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, doc_id.to_numpy(), side="right") - 1
        first = bounds[own] == doc_id.to_numpy()
        return pd.Series([[b, (b - 1) % len(bounds)] if f else [b] for b, f in zip(own.tolist(), first.tolist())])

    return docs.select("doc_id", "text", F.posexplode(buckets(place)).alias("guest", "bucket"))


def _compare(rows: pa.Table) -> pa.Table:
    """Fingerprints of one bucket's documents, of their edited texts, and their likeness."""
    rows = rows.set_column(1, "text", text_column(rows.column("text")))
    rows = rows.sort_by([("guest", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
    nulls = rows.column("doc_id").is_null().to_numpy()
    guest = rows.column("guest").to_numpy() > 0
    order = np.lexsort((np.arange(len(nulls)), ~nulls, guest))  # a null doc_id comes first
    own = int((~guest).sum())
    rows = rows.take(pa.array(order[:own + 1]))
    texts = rows.column("text").to_pylist()
    edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts[:own], texts[1:])]
    plain = sketches(text_column(rows.column("text")))
    changed = sketches(pa.array(edited, pa.large_string()))
    return pa.table({
        "doc_id": rows.column("doc_id").slice(0, own),
        "n_chars": pa.array([len(t) for t in texts[:own]], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array([encode(s) for s in plain[:own]], pa.string()),
        "edited_fingerprint": pa.array([encode(s) for s in changed], pa.string()),
        "near_edited": pa.array([resemblance(a, b) for a, b in zip(plain, changed)], pa.float64()),
        "near_next": pa.array([resemblance(a, b) for a, b in zip(plain[:own], plain[1:])], pa.float64()),
    })


def compare_with_edits(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Fingerprint every document and the same document with its second half replaced.

    The last half of the text's code points, rounded down, gives way to the
    first as many of the next document in ascending (doc_id, text) order, null
    doc_ids first; after the last document comes the first.  ``near_edited``
    and ``near_next`` are the resemblances of the fingerprint to those of the
    edited text and of the next document.  A null text counts as empty; other
    columns are ignored; an empty table gives no rows.
    """
    dealt = _in_order(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), bucket_rows)
    return dealt.groupBy("bucket").applyInArrow(
        lambda rows: _compare(rows.select(["doc_id", "text", "guest"])),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all stored documents and of their edited texts."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
