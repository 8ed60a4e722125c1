"""Near-duplicate classes by DartMinHash signatures, banding and exact checks.

A text is the multiset of its five-word shingles.  Every copy of a shingle
owns a region of unit weight into which darts fall at hashed, ever higher
ranks; a document throws only the lowest-ranked part of them, about the same
number for any length.  Each dart names one coordinate of the signature, and
the earliest dart per coordinate stays.  Two documents agree in a coordinate
with the probability of their weighted Jaccard similarity.

Documents that agree in all rows of a band meet in a bucket.  First each
member is compared with two centres of its bucket, the member that meets the
most others and a random one, on their whole texts.  That joins most copies.
Members of a bucket that are still in different classes are then compared
with each other, so every two documents that share a bucket are either
compared or already in one class.  Large buckets are cut into blocks, and each
task compares two blocks without making a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.llm.located import LOCATOR, TYPE, stored, with_locator, without_rows
from tillbook.llm.text import hash_words, mix, shingles, slices, text_column
from tillbook.operators.ranking import materialize

WIDTH = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6
BLOCK_ROWS, BLOCK_SHINGLES = 256, 1 << 19
_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def occurrences(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Shingle hashes with repeated ones of a document made distinct by their occurrence number."""
    keys = mix(hashes + owner.astype(np.uint64) * _STEP)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    at = np.arange(len(keys))
    number = at - np.maximum.accumulate(np.where(new, at, 0))
    again = number > 0
    out = hashes.copy()
    out[order[again]] = mix(hashes[order[again]] ^ mix(number[again].astype(np.uint64)))
    return out


def dart_signatures(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """A signature of ``size`` coordinates for each document of the shingles ``hashes``; no shingles: zeros."""
    counts = np.diff(offsets)
    signatures = np.zeros((len(counts), size), np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    cells = occurrences(hashes, owner)
    darts = size * (np.log(size) + 4)
    open_docs = np.flatnonzero(counts)
    while len(open_docs):
        limit = np.zeros(len(counts))
        limit[open_docs] = darts / counts[open_docs]
        chosen = np.flatnonzero(limit[owner] > 0)
        doc, seed = owner[chosen], cells[chosen]
        rank = np.zeros(len(chosen))
        found = []
        while len(doc):
            seed = mix(seed + _STEP)
            rank = rank - np.log(((seed >> _U(11)).astype(float) + 0.5) * 2.0 ** -53)
            near = rank <= limit[doc]
            doc, seed, rank = doc[near], seed[near], rank[near]
            found.append((doc, mix(seed ^ _STEP), rank))
        doc, value, rank = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(-rank)
        place = doc * size + (value % _U(size)).astype(np.int64)
        signatures.reshape(-1)[place[order]] = value[order] | _U(1)
        open_docs = open_docs[(signatures[open_docs] == 0).any(axis=1)]
        darts *= 2
    return signatures


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal rows in that band."""
    keys = np.zeros((len(signatures), BANDS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + signatures[:, row::ROWS] + _STEP)
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_column(batch.column("text"))
        keys, sizes = [np.zeros((0, BANDS), np.uint64)], [np.zeros(0, np.int64)]
        for first, last in slices(texts):
            hashes, offsets = shingles(*hash_words(texts.slice(first, last - first)), WIDTH)
            keys.append(band_keys(dart_signatures(hashes, offsets, BANDS * ROWS)))
            sizes.append(np.diff(offsets))
        flat = pa.array(np.concatenate(keys).view(np.int64).reshape(-1))
        bands = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), flat)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("locator"), pa.array(np.concatenate(sizes)), bands],
            ["doc_id", "locator", "size", "bands"])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two arrays of distinct occurrence hashes; two empty ones are alike."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def _shingle_sets(column: pa.Array) -> list[np.ndarray]:
    texts, out = text_column(column), []
    for first, last in slices(texts):
        hashes, offsets = shingles(*hash_words(texts.slice(first, last - first)), WIDTH)
        cells = occurrences(hashes, np.repeat(np.arange(last - first), np.diff(offsets)))
        out += np.split(cells, offsets[1:-1])
    return out


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = [similarity(a, b) >= SIMILARITY for a, b in
                 zip(_shingle_sets(batch.column("text_a")), _shingle_sets(batch.column("text_b")))]
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _compare_blocks(rows: pa.Table) -> pa.Table:
    """Links (a, b) between the classes of two blocks of a bucket, or of one block with itself."""
    sets = _shingle_sets(rows.column("text"))
    block, group = rows.column("block").to_numpy(), rows.column("component").to_numpy().copy()
    within = rows.column("low")[0] == rows.column("high")[0]
    sizes = np.array([len(s) for s in sets])
    _, at = np.unique(np.concatenate(sets), return_inverse=True)
    cells = np.split(at, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(at), bool)
    links = []
    for i, own in enumerate(cells):
        least = SIMILARITY * np.maximum(sizes[i], sizes[:i])
        near = (group[:i] != group[i]) & (np.minimum(sizes[i], sizes[:i]) >= least) & (within | (block[:i] != block[i]))
        marked[own] = True
        for j in np.flatnonzero(near):
            if group[i] != group[j]:
                common = np.count_nonzero(marked[cells[j]])
                if common >= SIMILARITY * (sizes[i] + sizes[j] - common):
                    links.append((group[i], group[j]))
                    group[group == group[j]] = group[i]
        marked[own] = False
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (row, key) that meet others, with the two centres of their bucket."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(members.join(sizes, "key"))
    meetings = shared.groupBy("row").agg(F.sum("n").alias("meetings"))
    ranked = shared.join(meetings, "row")
    centres = ranked.groupBy("key").agg(F.max(F.struct("meetings", "row"))["row"].alias("most"),
                                        F.min(F.struct(F.xxhash64("row", "key"), "row"))["row"].alias("any"))
    return shared.join(materialize(centres), "key")


def centre_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of each row with the centres of its buckets."""
    pairs = shared.select("row", F.explode(F.array("most", "any")).alias("centre"))
    return pairs.where("row <> centre").select(F.least("row", "centre").alias("a"),
                                               F.greatest("row", "centre").alias("b")).distinct()


def class_links(shared: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between classes whose documents share a bucket but were not compared with each other.

    ``classes`` has row, size and component, ``texts`` has row and text.  Of
    buckets with the same members one is enough.
    """
    placed = shared.join(classes, "row").withColumn("open", F.expr("row <> most and row <> any"))
    component = F.when(F.col("open"), F.col("component"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("size") / BLOCK_SHINGLES))
    mixed = placed.groupBy("key").agg(
        F.min(component).alias("least"), F.max(component).alias("greatest"), blocks.cast("int").alias("blocks"),
        F.struct(F.bit_xor(F.xxhash64("row")), F.bit_xor(F.xxhash64("row", F.lit(1)))).alias("members"))
    mixed = mixed.where("least < greatest").groupBy("members").agg(F.min(F.struct("key", "blocks")).alias("one"))
    spread = placed.where("open").join(mixed.select("one.*"), "key").withColumn(
        "block", F.expr("cast(pmod(xxhash64(row, key), blocks) as int)")).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)")))
    spread = spread.select("row", "component", "key", "block", F.least("block", "other").alias("low"),
                           F.greatest("block", "other").alias("high"))
    return spread.join(texts, "row").groupBy("key", "low", "high").applyInArrow(_compare_blocks, "a long, b long")


def near_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, class_size, kept, locator.

    Documents whose five-word shingles have a weighted Jaccard similarity of
    at least 0.8 are linked, and linked documents share a class.  ``class_id``
    is the least doc_id of the class; one row of each class is ``kept``.  A
    null text counts as empty, and all texts without words form one class.
    Repeated rows are copies of each other; a null doc_id is never preferred.
    """
    source = with_locator(stored(docs).select("doc_id", "text")).select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                       F.col(LOCATOR).alias("locator"))
    signed = source.mapInArrow(_sign, f"doc_id long, locator {TYPE}, size long, bands array<long>")
    signed = materialize(signed.withColumn("row", F.monotonically_increasing_id()))

    # Equal signatures: one row stands for all of them.
    same = F.xxhash64("bands", F.lit(1)), F.xxhash64("bands", F.lit(2))
    signed = signed.withColumn("same", F.struct(*same))
    leaders = signed.groupBy("same").agg(F.min("row").alias("leader"))
    led = materialize(signed.select("row", "doc_id", "locator", "size", "same").join(leaders, "same").drop("same"))
    members = signed.join(leaders.select(F.col("leader").alias("row")), "row", "left_semi").select(
        "row", F.explode("bands").alias("key"))

    shared = shared_buckets(members)
    pairs = materialize(centre_pairs(shared))
    wanted = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
    texts = led.select("row", "locator").join(wanted, "row").join(source.select("locator", "text"), "locator")
    texts = materialize(texts.select("row", "text"))
    both = (pairs.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b"))
    links = both.mapInArrow(_check, "a long, b long")

    classes = connected_components(links).select(F.col("node").alias("leader"), "component")
    named = materialize(led.join(classes, "leader", "left").withColumn("component", F.coalesce("component", "leader")))
    merged = connected_components(class_links(shared, named.select("row", "size", "component"), texts))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    named = named.join(merged, "component", "left").withColumn("component", F.coalesce("whole", "component"))
    named = materialize(named)
    first = named.groupBy("component").agg(
        F.count(F.lit(1)).alias("class_size"),
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first"))
    return named.join(first, "component").select("doc_id", F.col("first.doc_id").alias("class_id"), "class_size",
                                                 (F.col("row") == F.col("first.row")).alias("kept"), "locator")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class of ``docs``, with the same columns."""
    docs = stored(docs)
    return without_rows(docs, near_classes(docs).where("not kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every stored document."""
    return near_classes(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("locator")
