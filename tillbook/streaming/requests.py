"""Incremental ingest of the request log with Structured Streaming.

New log files are picked up as they land; each request is kept once, however
many times and in however many batches it is delivered; its payload is typed
by kind; unusable rows go to a quarantine partition.

* Deduplication is streaming ``dropDuplicates`` on request_id, whose state
  lives in the checkpoint (RocksDB when the session configures it), so a
  repeat arriving days later is still dropped.  Repeats are identical rows,
  so keeping the first copy is exact.
* Output goes through Spark's file sink, which commits each micro-batch in
  its ``_spark_metadata`` log: a restart after a failure reprocesses an
  uncommitted batch without exposing its partial files, and readers of the
  output folder see every committed request exactly once.
* Progress (which files were read) and the dedup state are in the query
  checkpoint below the output folder, so rerunning the same job resumes
  where it stopped.

The output is one table partitioned by ``target``: one partition per known
kind holding that kind's typed payload struct, plus ``QUARANTINE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import run_dir
from tillbook.sources.files import path_exists
from tillbook.sources.requests import KINDS, PAYLOAD_SCHEMAS, REQUEST_SCHEMA, readable

QUARANTINE = "QUARANTINE"


def _field(kind: str) -> str:
    return f"{kind.lower()}_fields"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch.

    The source watches folders; a single stored file is watched through a
    glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def typed_stream(raw: DataFrame) -> DataFrame:
    """Classify and type each request of a (streaming or batch) request log."""
    ok_kind = F.col("kind").isin(*KINDS)
    ok_payload = readable(F.col("payload"))
    problem = F.when(~ok_kind | F.col("kind").isNull(), "UNKNOWN_KIND").when(~ok_payload, "BAD_PAYLOAD")
    typed = raw.select("request_id", "kind", "submitted_at", "payload",
                       (ok_kind & ok_payload).alias("valid"), problem.alias("problem"))
    for kind, schema in PAYLOAD_SCHEMAS.items():
        typed = typed.withColumn(_field(kind), F.when(F.col("valid") & (F.col("kind") == kind),
                                                      F.from_json("payload", schema)))
    return typed.withColumn("target", F.when(F.col("valid"), F.col("kind")).otherwise(F.lit(QUARANTINE)))


def start_request_ingest(spark: SparkSession, source: str, out_dir: str, files_per_batch: int = 64,
                         available_now: bool = True):
    """Start (or resume) the ingest query; returns the StreamingQuery."""
    raw = (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
           .parquet(stream_path(spark, source)))
    deduped = raw.dropDuplicates(["request_id"])
    writer = (typed_stream(deduped).writeStream.format("parquet").partitionBy("target")
              .option("path", f"{out_dir}/requests").option("checkpointLocation", f"{out_dir}/_checkpoint")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every committed request: request_id, kind, submitted_at, valid, problem."""
    path = f"{out_dir}/requests"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "request_id long, kind string, submitted_at timestamp_ntz, "
                                         "valid boolean, problem string")
    return spark.read.parquet(path).select("request_id", "kind", "submitted_at", "valid", "problem")


def typed_requests_of_kind(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The committed requests of one kind with their payload fields as columns."""
    return (spark.read.parquet(f"{out_dir}/requests").where(F.col("target") == kind)
            .select("request_id", "submitted_at", f"{_field(kind)}.*"))


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{out_dir}/requests").where(F.col("target") == QUARANTINE)
            .select("request_id", "kind", "submitted_at", "payload", "problem"))


def request_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the stored request log as a stream until it is drained; return what was committed."""
    out = out_dir or run_dir(spark, "request_stream_ingest")
    q = start_request_ingest(spark, f"{data_dir.rstrip('/')}/requests.parquet", out)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return ingested(spark, out)
