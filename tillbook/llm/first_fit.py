"""First-fit decreasing packing of tokenised documents, with no padding.

Documents are dealt to packing groups by a hash.  In each group a tournament
tree over the sequences' free places finds the first sequence that still takes
a document, longest documents first.  Places left over are then filled with
the documents of the emptiest sequences, cut to size, and what remains of a
group goes into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.text import slices, text_column
from tillbook.llm.tokens import encoder, tokenizer_path, with_end

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
GROUP_BYTES = 32 << 20


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item, longest items first and each in the first bin with room; lengths lie in 1..capacity."""
    size = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * size)  # node i holds the most room of its children 2i and 2i + 1; bins are the leaves
    bins = np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < size:
            node *= 2
            node += room[node] < length
        bins[item] = node - size
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins


def fill_up(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """(item, start in the item, length, bin, offset) of pieces that leave no padding.

    The fullest bins stay and take their missing places from the items of the
    others, one item after the other.  The rest, less than one bin, is cut into
    bins whose lengths are powers of two.
    """
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    full, rest = divmod(int(lengths.sum()), capacity)
    rank = np.empty(len(fill), np.int64)
    rank[np.argsort(-fill, kind="stable")] = np.arange(len(fill))
    fill = np.sort(fill)[::-1]
    powers = [1 << b for b in range(capacity.bit_length() - 1, -1, -1) if rest >> b & 1]
    target = np.array([capacity] * full + powers, np.int64)
    used = np.where(np.arange(len(target)) < full, fill[:len(target)] if len(fill) >= len(target)
                    else np.pad(fill, (0, len(target) - len(fill))), 0)

    order = np.argsort(rank[bins], kind="stable")
    stays = rank[bins[order]] < full
    own, moved = order[stays], order[~stays]
    heads = np.cumsum(lengths[own]) - lengths[own]
    offsets = heads - (np.cumsum(used) - used)[rank[bins[own]]]

    gaps = np.flatnonzero(target > used)
    gap_ends, item_ends = np.cumsum((target - used)[gaps]), np.cumsum(lengths[moved])
    cuts = np.union1d(gap_ends, item_ends)  # the moved items end to end, cut where an item or a gap ends
    firsts = np.append(0, cuts)[:-1].astype(np.int64)
    item, gap = np.searchsorted(item_ends, firsts, side="right"), np.searchsorted(gap_ends, firsts, side="right")
    at = firsts - (item_ends - lengths[moved])[item]
    into = gaps[gap]
    place = firsts - (gap_ends - (target - used)[gaps])[gap] + used[into]
    return tuple(np.concatenate(pair) for pair in (
        (own, moved[item]), (np.zeros(len(own), np.int64), at), (lengths[own], cuts - firsts),
        (rank[bins[own]], into), (offsets, place)))


def pack_lengths(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """(document, start, length, sequence, offset) of all pieces of documents with ``counts`` ids each."""
    whole = counts // capacity
    owner = np.concatenate((np.repeat(np.arange(len(counts)), whole), np.flatnonzero(counts % capacity)))
    start = np.concatenate((np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole),
                            whole[counts % capacity > 0])) * capacity
    full = int(whole.sum())
    lengths = (counts % capacity)[owner[full:]]
    item, at, length, sequence, offset = fill_up(lengths, first_fit_decreasing(lengths, capacity), capacity)
    item += full
    return (np.concatenate((owner[:full], owner[item])), np.concatenate((start[:full], start[item] + at)),
            np.concatenate((np.full(full, capacity), length)), np.concatenate((np.arange(full), sequence + full)),
            np.concatenate((np.zeros(full, np.int64), offset)))


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 2, tokenizer: str | None = None,
                   keep_ids: bool = False) -> DataFrame:
    """One row per piece of every document, with its place in a sequence.

    ``docs`` needs doc_id and text; other columns are ignored.  A document is
    its text's ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Every sequence holds ``capacity`` ids or a smaller power of two, so none
    needs padding.  Most documents shorter than ``capacity`` stay whole.  With
    ``keep_ids`` the column ``ids`` holds the piece's ids as little-endian
    32-bit integers.  Repeated rows are packed as often as they occur; an empty
    table gives no rows.
    """
    path = tokenizer_path(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, names = [], [], []
        for batch in batches:
            texts = text_column(batch.column("text"))
            for first, last in slices(texts, 8 << 20):
                own, counts = with_end(*encoder(path).encode(texts.slice(first, last - first)), end_id)
                ids.append(own.astype("<u4", copy=False))
                sizes.append(counts)
            names.append(batch.column("doc_id"))
        if not names:
            return
        counts, doc_id = np.concatenate(sizes), pa.chunked_array(names)
        data = memoryview(np.concatenate(ids)).cast("B")
        ids.clear()
        owner, start, length, sequence, offset = pack_lengths(counts, capacity)
        begins = (np.cumsum(counts) - counts)[owner] + start
        first = TaskContext.get().partitionId() << 33
        for a in range(0, len(owner), 10_000):
            part = slice(a, a + 10_000)
            parts = [data[4 * b:4 * (b + n)] for b, n in zip(begins[part].tolist(), length[part].tolist())]
            out = {"doc_id": doc_id.take(pa.array(owner[part])).combine_chunks(), "start": start[part],
                   "length": length[part], "ids_crc32": np.fromiter(map(zlib.crc32, parts), np.int64, len(parts)),
                   "doc_tokens": counts[owner[part]], "sequence_id": sequence[part] + first, "offset": offset[part]}
            if keep_ids:
                out["ids"] = pa.array([bytes(p) for p in parts], pa.binary())
            yield pa.record_batch(out)

    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))).first()[0] or 0
    group = F.xxhash64("doc_id", F.octet_length("text"), F.substring("text", 1, 100))
    dealt = docs.selectExpr("cast(doc_id as long) doc_id", "text").repartition(size // GROUP_BYTES + 1, group)
    return dealt.mapInArrow(pack, PIECES + (", ids binary" if keep_ids else ""))


def packed_without_padding(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all stored documents into sequences of 4096 tokens or a smaller power of two."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer=tokenizer)
