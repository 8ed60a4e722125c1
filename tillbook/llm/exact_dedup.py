"""Exact deduplication of documents with a stateful stream.

Arriving documents are reduced to (key, doc_id, locator), where the key is the
SHA-256 of the normalised text and the locator names the file and row that
hold it.  A streaming aggregation keeps, per key and without expiry, the
largest doc_id, its locator and the number of copies in the disk-backed state
store.  Where the state reports a hit, the whole texts are compared, so texts
that only share a key are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.located import LOCATOR, TYPE, stored, with_locator, without_rows
from tillbook.operators.ranking import materialize
from tillbook.session import scratch_path

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # many small stores reserve no disk ahead
}


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def remember(arrivals: DataFrame, state_dir: str, updates_dir: str) -> None:
    """Run the stream ``arrivals`` (key, doc_id, locator) through the keyed state until it is drained.

    The state lives in ``state_dir`` and outlasts the call: later arrivals
    meet every key seen before.  Changed keys are written to ``updates_dir``.
    """
    spark = arrivals.sparkSession
    state = arrivals.groupBy("key").agg(F.count(F.lit(1)).alias("group_size"),
                                        F.max(F.struct("doc_id", "locator")).alias("last"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch={number}")

    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = (state.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", state_dir).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def group_copies(docs: DataFrame, key_digits: int = 64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, locator.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty.  Of equal texts the row with the largest doc_id stays (a null
    doc_id loses to any other; among repeated rows the last stored one stays).
    ``key_digits`` shortens the state's key, which changes only how often whole
    texts must be told apart.  Other columns are ignored.
    """
    spark = docs.sparkSession
    located = with_locator(stored(docs).select("doc_id", "text"))
    text = normalized(F.col("text"))
    keyed = located.select(F.sha2(text, 256).alias("text_sha256"), F.col("doc_id").cast("long").alias("doc_id"),
                           F.col(LOCATOR).alias("locator"))
    keyed = keyed.withColumn("key", F.left("text_sha256", F.lit(key_digits)))
    arrivals_dir, updates_dir = scratch_path(spark, "arrivals"), scratch_path(spark, "copies")
    keyed.write.parquet(arrivals_dir)
    arrived = spark.read.schema(keyed.schema).parquet(arrivals_dir)
    remember(spark.readStream.schema(keyed.schema).parquet(arrivals_dir), scratch_path(spark, "dedup-state"),
             updates_dir)
    updates = spark.read.schema(
        f"key string, group_size long, last struct<doc_id: long, locator: {TYPE}>"
    ).option("recursiveFileLookup", "true").parquet(updates_dir) if arrived.take(1) else None
    if updates is None:
        return arrived.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                              F.lit(True).alias("kept"), "text_sha256", "locator")
    latest = updates.groupBy("key").agg(F.max(F.struct("group_size", "last")).alias("s")).select("key", "s.*")

    # Whole texts of the hits: a key stands for one text if its least and greatest texts are the same.
    hits = latest.where("group_size > 1").select("key")
    texts = located.select(text.alias("text"), F.col(LOCATOR).alias("locator"))
    texts = texts.withColumn("key", F.left(F.sha2("text", 256), F.lit(key_digits)))
    mixed = (texts.join(hits, "key", "left_semi").groupBy("key").agg(F.min("text").alias("a"), F.max("text").alias("b"))
             .where("a <> b").select("key"))
    mixed = materialize(mixed)
    columns = ["doc_id", "text_sha256", "locator", "group_size", "last"]
    grouped = arrived.join(latest, "key").select("key", *columns)
    if mixed.take(1):
        apart = texts.join(mixed, "key", "left_semi").join(arrived.select("locator", "doc_id", "text_sha256"), "locator")
        exact = apart.groupBy("key", "text").agg(F.count(F.lit(1)).alias("group_size"),
                                                 F.max(F.struct("doc_id", "locator")).alias("last"))
        grouped = (grouped.join(mixed, "key", "left_anti").select(columns)
                   .unionByName(apart.join(exact, ["key", "text"]).select(columns)))
    return grouped.select("doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
                          (F.col("locator") == F.col("last.locator")).alias("kept"), "text_sha256", "locator")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`group_copies` doesn't keep, with the same columns."""
    docs = stored(docs)
    return without_rows(docs, group_copies(docs).where("not kept"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the equal texts of all stored documents; the largest doc_id of a group stays."""
    return group_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("locator")
