"""Best-two-fit packing of tokenised documents into fixed-length sequences.

A sequence is filled greedily with the longest piece that still fits.  When a
gap remains, the sequence's smallest piece is taken out again if two unpacked
pieces together fill the widened gap more tightly.  Pieces are spread over the packing
tasks by a hash, so each task gets the same mix of lengths however the
documents are stored, and long pieces find short ones to go with.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.tokens import encoder, tokenizer_path, with_end

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = "sequence_id long, offset long"
TASK_BYTES = 32 << 20


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin of every piece, offset in that bin); lengths lie in 1..capacity.

    Present lengths are bits of one integer, so the longest fitting piece and
    the best pair for a gap are each found with a few operations on it.
    """
    order = np.argsort(lengths, kind="stable")
    ends = np.cumsum(np.bincount(lengths, minlength=capacity + 1)).tolist()
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    present = sum(1 << n for n in range(1, capacity + 1) if left[n])
    mirrored = sum(1 << (capacity - n) for n in range(1, capacity + 1) if left[n])
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(n: int) -> None:
        nonlocal present, mirrored
        left[n] -= 1
        if not left[n]:
            present ^= 1 << n
            mirrored ^= 1 << (capacity - n)

    def pair(room: int, least: int) -> tuple[int, int] | None:
        for total in range(room, least, -1):
            both = present & (mirrored >> (capacity - total))
            while both:
                n = both.bit_length() - 1
                if 2 * n != total or left[n] > 1:
                    return n, total - n
                both ^= 1 << n
        return None

    number = 0
    while present:
        chosen, gap = [], capacity
        while gap and (fits := present & ((2 << gap) - 1)):
            n = fits.bit_length() - 1
            take(n)
            chosen.append(n)
            gap -= n
        if gap and (better := pair(gap + chosen[-1], chosen[-1])):
            smallest = chosen.pop()
            for n in better:
                take(n)
                chosen.append(n)
            if not left[smallest]:
                present |= 1 << smallest
                mirrored |= 1 << (capacity - smallest)
            left[smallest] += 1
        at = 0
        for n in chosen:
            ends[n] -= 1
            piece = order[ends[n]]
            bins[piece], offsets[piece] = number, at
            at += n
        number += 1
    return bins, offsets


def cut(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, piece number, length) of the pieces of documents with ``counts`` ids each."""
    pieces = (counts + capacity - 1) // capacity
    owner = np.repeat(np.arange(len(counts)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return owner, number, np.minimum(counts[owner] - number * capacity, capacity)


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None,
                   keep_ids: bool = False) -> DataFrame:
    """One row per piece of every document, with its place in a sequence.

    ``docs`` needs doc_id and text; other columns are ignored.  A document is
    its text's ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Only documents longer than ``capacity`` are cut.  ``start`` counts the
    document's ids before the piece, ``offset`` is the piece's first place in
    its sequence.  With ``keep_ids`` the column ``ids`` holds the piece's ids
    as little-endian 32-bit integers.  Repeated rows are packed as often as
    they occur; an empty table gives no rows.
    """
    path = tokenizer_path(tokenizer)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = with_end(*encoder(path).encode(batch.column("text")), end_id)
            owner, number, length = cut(counts, capacity)
            stops = np.cumsum(length)
            data = memoryview(ids.astype("<u4", copy=False).tobytes())
            parts = [data[4 * (b - n):4 * b] for b, n in zip(stops.tolist(), length.tolist())]
            crc = np.fromiter(map(zlib.crc32, parts), np.int64, len(parts))
            out = {"doc_id": batch.column("doc_id").take(pa.array(owner)), "piece": number.astype(np.int32),
                   "start": number * capacity, "length": length, "ids_crc32": crc}
            if keep_ids:
                out["ids"] = pa.array([bytes(p) for p in parts], pa.binary())
            yield pa.record_batch(out)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = list(batches)
        if not pieces:
            return
        table = pa.Table.from_batches(pieces)
        bins, offset = best_two_fit(table.column("length").to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 33
        table = table.add_column(5, "sequence_id", pa.array(bins + first)).add_column(6, "offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=10_000)

    ids = ", ids binary" if keep_ids else ""
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))).first()[0] or 0
    pieces = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(tokenise, PIECES + ids)
    spread = pieces.repartition(size // TASK_BYTES + 1, F.xxhash64("doc_id", "piece", "ids_crc32"))
    return spread.mapInArrow(pack, f"{PIECES}, {PLACES}{ids}")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all stored documents into sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer=tokenizer)
