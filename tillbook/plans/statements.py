"""A history of exported database sessions, and what each kind of statement cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import run_dir
from tillbook.sources.tables import append_new

SESSION_KEY = ["snapshot_id", "pid"]


def statement_kind(query: Column) -> Column:
    """The statement in lower case with ``?`` for text and number literals and single spaces.

    In a text literal two quotes stand for one; a literal that is cut off runs
    to the end.  Digits that belong to a name stay.
    """
    text = F.regexp_replace(F.lower(query), r"'[^']*+(?:''[^']*+)*+(?:'|\z)", "?")
    numbers = F.regexp_replace(text, r"(?<![\p{L}_0-9])[0-9]+(?![\p{L}_0-9])", "?")
    return F.regexp_replace(F.regexp_replace(numbers, r"(?U)\s+", " "), "^ | $", "")


def statement_stats_of(sessions: DataFrame) -> DataFrame:
    """Per kind of statement: runs, users, total and longest microseconds, and runs that waited for a lock.

    A run is one query of one session with its start; it may be seen in several
    snapshots and lasts as long as its longest row says.
    """
    until = F.when(F.col("state") == "active", F.col("taken_at")).otherwise(F.col("state_change"))
    lasted = F.greatest(F.coalesce(F.timestamp_diff("MICROSECOND", F.col("query_start"), until), F.lit(0)), F.lit(0))
    seen = (sessions.where("query is not null and query_start is not null")
            .select("pid", "query_start", "query", "user_name", lasted.alias("us"),
                    F.coalesce(F.col("wait_event_type") == "Lock", F.lit(False)).alias("locked")))
    runs = seen.groupBy("pid", "query_start", "query").agg(
        F.max("us").alias("us"), F.max("locked").alias("locked"), F.collect_set("user_name").alias("names"))
    kinds = runs.withColumn("statement", statement_kind(F.col("query")))
    users = (kinds.select("statement", F.explode("names").alias("name")).distinct()
             .groupBy("statement").agg(F.count(F.lit(1)).alias("users")))
    totals = kinds.groupBy("statement").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("us").alias("total_us"), F.max("us").alias("longest_us"),
        F.count_if("locked").alias("lock_waits"))
    return totals.join(users, "statement", "left").select(
        "statement", "runs", F.coalesce("users", F.lit(0)).alias("users"), "total_us", "longest_us", "lock_waits")


def statement_stats(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Add the exported sessions to the history and total it per kind of statement.

    Sessions that ``history_dir`` already holds aren't added again, so a load
    can be repeated after a stop.  Without it, the history begins anew.
    """
    exported = spark.read.parquet(f"{data_dir}/session_activity.parquet")
    history = append_new(exported, history_dir or f"{run_dir(spark, 'statement_stats')}/sessions", SESSION_KEY)
    return statement_stats_of(history)
