"""The streaming ingest equals the batch parse, across batches and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillbook.sources.requests import parse_requests_of
from tillbook.sources.tables import read_table
from tillbook.streaming.requests import ingested, quarantine, start_request_ingest, typed_requests_of_kind


def _rows(df):
    return sorted(tuple(r) for r in df.select("request_id", "kind", "submitted_at", "valid", "problem").collect())


def test_restart_keeps_each_request_once(spark, odd_dir, tmp_path):
    log = read_table(spark, odd_dir, "requests")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # the log lands in two drops; the second repeats part of the first
    first = log.where(F.col("request_id") % 2 == 0)
    second = log.where((F.col("request_id") % 2 == 1) | (F.col("request_id") % 10 == 0))
    first.repartition(3).write.parquet(f"{landing}/drop1")
    q = start_request_ingest(spark, f"{landing}/drop*", out, files_per_batch=1)
    q.awaitTermination()
    mid = ingested(spark, out).count()
    assert mid == first.select("request_id").distinct().count()
    second.repartition(2).write.parquet(f"{landing}/drop2")
    q = start_request_ingest(spark, f"{landing}/drop*", out, files_per_batch=1)
    q.awaitTermination()
    assert _rows(ingested(spark, out)) == _rows(parse_requests_of(log))
    pays = typed_requests_of_kind(spark, out, "PAY")
    assert "approved" in pays.columns and pays.count() > 0
    assert quarantine(spark, out).where("problem IS NULL").count() == 0
