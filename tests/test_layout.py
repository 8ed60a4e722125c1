"""Layouts keep every row and let readers skip what cannot match."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillbook.plans import clinic, layout, sales
from tillbook.sources.tables import distinct_sales


def test_range_read_prunes_years(spark, sf001):
    df = layout.sales_in_range(spark, sf001, "2023-11-15", "2024-02-15")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "sale_year" in plan and "PartitionFilters" in plan
    files = {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
    assert files and all("sale_year=2023" in f or "sale_year=2024" in f for f in files)


def test_clustered_files_do_not_overlap(spark, sf001, tmp_path):
    out = layout.cluster_sales(spark, sf001, rows_per_file=5000, out_dir=str(tmp_path))
    raw = spark.read.parquet(f"{sf001}/store_sales.parquet")
    assert out.count() == raw.count()
    key = F.struct("customer_id", "sale_date", "sale_id")
    ranges = (out.groupBy(F.input_file_name().alias("f")).agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
              .orderBy("lo").collect())
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert tuple(a["hi"]) <= tuple(b["lo"])


def test_buckets_follow_customer(spark, sf001, tmp_path):
    df = layout.sales_customer_buckets(spark, sf001, 2024, 4, out_dir=str(tmp_path))
    assert df.groupBy("customer_id").agg(F.countDistinct("bucket").alias("n")).where("n > 1").count() == 0
    assert {r[0] for r in df.select("bucket").distinct().collect()} <= {0, 1, 2, 3}
    one = layout.customer_sales(spark.read.parquet(f"{tmp_path}/store_sales_2024"), 1, 4)
    files = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
    assert len({f.split("bucket=")[1].split("/")[0] for f in files}) == 1


def test_month_loads_once(spark, sf001, tmp_path):
    table = str(tmp_path / "monthly")
    first = layout.load_month_partition(spark, sf001, 2024, 1, table_dir=table).first()
    assert first["partition_name"] == "store_sales_2024_01" and first["row_count"] > 0
    with pytest.raises(FileExistsError):
        layout.load_month_partition(spark, sf001, 2024, 1, table_dir=table)


def test_month_load_that_stopped_can_be_repeated(spark, sf001, tmp_path):
    whole = layout.load_month_partition(spark, sf001, 2024, 2, table_dir=str(tmp_path / "whole")).first()["row_count"]
    part = tmp_path / "monthly" / "sale_month=2024-02"
    some = spark.read.parquet(f"{tmp_path}/whole/sale_month=2024-02").limit(whole // 2)
    some.write.parquet(str(part))
    (part / "_SUCCESS").unlink()  # as if the driver was lost while the files were moved in place
    assert layout.load_month_partition(spark, sf001, 2024, 2, table_dir=str(tmp_path / "monthly")).first()["row_count"] == whole


@pytest.fixture(scope="module")
def history(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("history"))
    layout.ingest_sales_history(spark, sf001, path)
    return path


def test_history_is_loaded_once(spark, sf001, history):
    raw = spark.read.parquet(f"{sf001}/store_sales.parquet").dropDuplicates(["sale_id"]).count()
    assert layout.sales_history(spark, history).count() == raw
    assert layout.ingest_sales_history(spark, sf001, history).count() == raw


@pytest.mark.parametrize("report", [sales.top_sellers, sales.sales_period_summary, sales.customer_recent_sales,
                                    sales.branch_sales_on_day, layout.sales_in_range])
def test_reports_agree_on_history_and_stored_sales(spark, sf001, history, report):
    want = sorted(map(tuple, report(spark, sf001).collect()), key=str)
    assert want and sorted(map(tuple, report(spark, sf001, history_dir=history).collect()), key=str) == want


def test_customer_report_reads_one_bucket_of_one_year(spark, sf001, history):
    found = sales.customer_recent_sales(spark, sf001, history_dir=history, customer_id=1, since="2024-01-01")
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line).split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "sale_year" in filters and "bucket" in filters
    everything = spark.read.parquet(f"{history}/sales").where("sale_year >= 2024 and customer_id = 1")
    folders = {r[0].rsplit("/", 1)[0] for r in everything.select(F.input_file_name()).distinct().collect()}
    assert len({f.rsplit("bucket=", 1)[1] for f in folders}) == 1


def test_expired_years_are_never_read(spark, sf001, tmp_path):
    path = str(tmp_path)
    years = {r[0] for r in layout.ingest_sales_history(spark, sf001, path).select("sale_year").distinct().collect()}
    dropped = layout.expire_partitions(spark, sf001, "2025-10-03", 24, history_dir=path)
    assert sorted(r["partition_year"] for r in dropped.collect()) == [2020, 2021, 2022]
    left = {r[0] for r in layout.sales_history(spark, path).select("sale_year").distinct().collect()}
    assert left == {y for y in years if y >= 2023} and {2023, 2024} <= left
    assert layout.sales_in_range(spark, sf001, "2021-01-01", "2022-12-31", history_dir=path).count() == 0
    again = layout.expire_partitions(spark, sf001, "2026-10-03", history_dir=path)
    assert [r["partition_year"] for r in again.collect()] == [2023]
    assert {r[0] for r in layout.sales_history(spark, path).select("sale_year").distinct().collect()} == left - {2023}
    assert layout.expire_partitions(spark, sf001, "2020-01-01", history_dir=path).count() == 0


@pytest.mark.parametrize("lo, hi", [("2024-01-01", "2024-12-31"), ("2020-12-01", "2021-02-01")])
def test_visits_are_read_by_year(spark, sf001, tmp_path, lo, hi):
    layout.partition_visits_by_year(spark, sf001, str(tmp_path))
    want = clinic.visits_in_range(spark, sf001, lo, hi).collect()
    got = clinic.visits_in_range(spark, sf001, lo, hi, visits_dir=str(tmp_path))
    assert want and got.collect() == want


def test_partition_report_counts(spark, sf001, tmp_path):
    good = layout.ingest_store_sales(spark, sf001, str(tmp_path))
    rep = layout.partition_report(spark, sf001, sales_dir=str(tmp_path)).collect()
    counts = {r["sale_year"]: r["count"] for r in good.groupBy("sale_year").count().collect()}
    assert {r["partition_year"]: r["row_count"] for r in rep} == counts and len(rep) == 5
    assert all(r["present"] and r["size_bytes"] > 0 for r in rep)
    assert [r["size_bytes"] for r in rep] == sorted((r["size_bytes"] for r in rep), reverse=True)
    quarantined = spark.read.parquet(f"{tmp_path}/store_sales_quarantine")
    raw = spark.read.parquet(f"{sf001}/store_sales.parquet").dropDuplicates(["sale_id"]).count()
    assert quarantined.count() + good.count() == raw and quarantined.where("rule IS NULL").count() == 0


def test_copies_are_sought_only_among_a_tables_own_sales(spark, sf001, tmp_path, monkeypatch):
    """Quarantining a few broken sales doesn't shuffle the good ones, and a repeated sale lands once in its table."""
    stored = spark.read.parquet(f"{sf001}/store_sales.parquet").limit(20).dropDuplicates(["sale_id"])
    good = stored.withColumns({"sale_date": F.lit("2023-05-01").cast("date"), "quantity": F.lit(1), "unit_price": F.lit(2).cast("decimal(10,2)"),
                               "total": F.lit(2).cast("decimal(12,2)"), "branch_id": F.lit(1), "seller_id": F.lit(1).cast("long")})
    broken = good.limit(3).withColumns({"sale_id": -F.col("sale_id"), "branch_id": F.lit(None).cast("int"), "quantity": F.lit(0)})
    sought = []
    monkeypatch.setattr(layout, "distinct_sales", lambda rows: sought.append(rows.count()) or distinct_sales(rows))
    n = good.count()
    out = layout.ingest_store_sales_of(good.union(good).union(broken).union(broken), str(tmp_path))
    assert sought == [2 * n, 6]
    assert out.count() == out.select("sale_id").distinct().count() == n
    bad = spark.read.parquet(f"{tmp_path}/store_sales_quarantine")
    assert [(r.rule, r.broken_rules) for r in bad.collect()] == [("quantity_positive", "quantity_positive,branch_present")] * 3
