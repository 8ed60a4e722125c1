"""Files of token ids, compressed in blocks that are checked and decoded on their own.

A file is a Parquet table of segments.  A segment holds whole documents in
ascending doc_id order: their ids and sizes, the distinct token ids and their
starting frequencies, and blocks of range-coded ids with a CRC-32 each.
Files in name order and their segments in number order follow the documents'
order, so a reader can stream the corpus from front to back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.range_coder import decode_blocks, encode_blocks, starting_counts
from tillbook.llm.tokens import encoder, tokenizer_path, with_end
from tillbook.session import run_dir

BLOCK_IDS = 2048
SEGMENT_IDS = 1 << 23
#: Words that a worker remembers: about 200 MB, which spares most of the work on new tasks.
KNOWN_WORDS = 1_000_000
_SEGMENTS = pa.schema([
    ("part", pa.int32()), ("number", pa.int32()), ("start", pa.int64()), ("ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("alphabet", pa.binary()),
    ("frequencies", pa.binary()), ("checksums", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))])
_SEGMENT_COLUMNS = ("part int, number int, start long, ids long, doc_ids array<long>, sizes array<long>, "
                    "alphabet binary, frequencies binary, checksums array<long>, blocks array<binary>")


def pack_segment(ids: np.ndarray) -> dict:
    """The coded columns of a segment; the last block is filled up with the first distinct id.

    Ids are numbered by a table as long as the greatest id, which the tokenizer's vocabulary bounds.
    """
    found = np.bincount(ids) > 0
    alphabet, symbols = np.flatnonzero(found), (np.cumsum(found) - 1)[ids]
    rows = -(-len(ids) // BLOCK_IDS)
    length = BLOCK_IDS if rows > 1 else len(ids)
    padded = np.zeros((rows, length), np.int64)
    padded.reshape(-1)[:len(ids)] = symbols
    start = starting_counts(symbols, len(alphabet))
    return {"ids": len(ids), "alphabet": alphabet.astype("<u4").tobytes(), "frequencies": start.tobytes(),
            "blocks": encode_blocks(padded, start),
            "checksums": [zlib.crc32(ids[a:a + length].astype("<u4").tobytes()) for a in range(0, len(ids), length)]}


def unpack_segment(row: dict) -> np.ndarray:
    """The ids of a segment; raises ValueError where a block doesn't match its checksum."""
    count, rows = row["ids"], len(row["blocks"])
    length = BLOCK_IDS if rows > 1 else count
    symbols = decode_blocks(row["blocks"], length, np.frombuffer(row["frequencies"], np.uint8))
    ids = np.frombuffer(row["alphabet"], "<u4")[symbols.reshape(-1)[:count]]
    for number, checksum in enumerate(row["checksums"]):
        if zlib.crc32(ids[number * length:(number + 1) * length].tobytes()) != checksum:
            raise ValueError(f"block {number} of segment {row['part']}/{row['number']} is damaged")
    return ids


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), each followed by ``end_id``, as files below ``path``.

    Documents are ordered by (doc_id, text), null doc_ids first.  A null or
    empty text is ``end_id`` alone.  Other columns are ignored.
    """
    file = tokenizer_path(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, sizes, ids = [], [], []

        def segment() -> pa.RecordBatch:
            row = {"part": part, "number": number, "start": start, "doc_ids": sum(doc_ids, []),
                   "sizes": np.concatenate(sizes).tolist(), **pack_segment(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENTS)

        for batch in batches:
            own, counts = with_end(*encoder(file, KNOWN_WORDS).encode(batch.column("text")), end_id)
            doc_ids.append(batch.column("doc_id").to_pylist())
            sizes.append(counts)
            ids.append(own)
            if sum(map(len, ids)) >= segment_ids:
                yield segment()
                start += sum(map(len, ids))
                number += 1
                doc_ids, sizes, ids = [], [], []
        if ids:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, _SEGMENT_COLUMNS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files below ``path``.

    ``start`` counts the ids of all documents before it and ``ids_crc32`` is
    the checksum of its ids as little-endian unsigned 32-bit integers, which
    the column ``ids`` holds with ``keep_ids``.
    """
    segments = spark.read.schema(_SEGMENT_COLUMNS).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("ids")).orderBy("part").collect()  # one row per file
    before = dict(zip([p for p, _ in parts], np.cumsum([0, *[n for _, n in parts]]).tolist()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                data = memoryview(unpack_segment(row).tobytes())
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                texts = [data[4 * a:4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                out = {"doc_id": pa.array(row["doc_ids"], pa.int64()),
                       "start": ends - sizes + row["start"] + before[row["part"]], "n_tokens": sizes,
                       "ids_crc32": pa.array([zlib.crc32(t) for t in texts], pa.int64())}
                if keep_ids:
                    out["ids"] = pa.array([bytes(t) for t in texts], pa.binary())
                yield from pa.table(out).to_batches(max_chunksize=10_000)

    return segments.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"
                               + (", ids binary" if keep_ids else ""))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all stored documents as token files and read them back."""
    path = run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer=tokenizer)
    return read_token_files(spark, path)
