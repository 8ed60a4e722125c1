"""Reports over exported database activity and lock snapshots.

A monitoring job exports, at intervals, the server's session list
(``session_activity``) and lock table (``lock_snapshots``), each row tagged
with the ``snapshot_id`` it was taken in.  Every join includes the snapshot,
so sessions are only compared within one snapshot.

A lock's resource is its lock type plus nine keys, most of them null for any
given type; resources are compared null-safely.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESOURCE_KEYS = ["locktype", "database", "relation", "page", "tuple", "virtualxid", "transactionid", "classid",
                 "objid", "objsubid"]
EXPORTER = "activity_export"


def active_sessions_of(sessions: DataFrame) -> DataFrame:
    """Non-idle sessions other than the exporter's own, oldest query first, query cut to 100 characters."""
    busy = (F.col("state") != "idle") & ~F.col("application_name").eqNullSafe(EXPORTER)
    return (sessions.where(busy)
            .select("snapshot_id", "pid", "user_name", "application_name", "client_addr", "state",
                    F.left("query", F.lit(100)).alias("query"), "query_start",
                    F.timestamp_diff("MICROSECOND", "query_start", "taken_at").alias("running_us"))
            .orderBy(F.col("query_start").asc_nulls_last(), "snapshot_id", "pid"))


def waiting_locks_of(locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Ungranted locks with the waiting session's query and how long it had run, oldest first."""
    s = sessions.select("snapshot_id", "pid", "user_name", "query", "query_start", "taken_at")
    return (locks.where("not granted").join(s, ["snapshot_id", "pid"], "left")
            .select("snapshot_id", "pid", "user_name", "locktype", "relation", "mode",
                    F.left("query", F.lit(100)).alias("query"), "query_start",
                    F.timestamp_diff("MICROSECOND", "query_start", "taken_at").alias("waiting_us"))
            .orderBy(F.col("query_start").asc_nulls_last(), "snapshot_id", "pid"))


def blocking_pairs_of(locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each waiting lock with every other session's lock on the same resource, granted or not.

    Sessions missing from the snapshot's session list drop out.  Two sessions
    that wait for one resource appear in both directions.
    """
    s = sessions.select("snapshot_id", "pid", "user_name", "query",
                        F.timestamp_diff("MICROSECOND", "query_start", "taken_at").alias("us"))
    known = locks.join(s, ["snapshot_id", "pid"])
    keys = ["snapshot_id", *RESOURCE_KEYS]
    waiting, other = known.where("not granted").alias("w"), known.alias("o")
    same = [F.col(f"w.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
    return waiting.join(other, [*same, F.col("w.pid") != F.col("o.pid")]).select(
        "w.snapshot_id", F.col("w.pid").alias("blocked_pid"), F.col("w.user_name").alias("blocked_user"),
        F.col("o.pid").alias("blocking_pid"), F.col("o.user_name").alias("blocking_user"),
        F.col("w.query").alias("blocked_statement"), F.col("o.query").alias("blocking_statement"),
        F.col("w.us").alias("blocked_us"))


def _chains(waits: pd.DataFrame) -> pd.DataFrame:
    """The sessions of one snapshot's waits, with the sets of those behind them as bits of whole numbers."""
    pids = sorted({*waits["waiter"], *waits["blocker"]})
    number = {pid: i for i, pid in enumerate(pids)}
    edges = [(number[w], number[b]) for w, b in zip(waits["waiter"], waits["blocker"])]
    ahead, direct = [0] * len(pids), [0] * len(pids)
    for waiter, blocker in edges:
        ahead[waiter] |= 1 << blocker
        direct[blocker] |= 1 << waiter
    behind, grows = list(direct), True
    while grows:
        grows = False
        for waiter, blocker in edges:
            more = behind[blocker] | behind[waiter]
            grows |= more != behind[blocker]
            behind[blocker] = more
    return pd.DataFrame({
        "snapshot_id": waits["snapshot_id"].iloc[0], "pid": pids, "waits_for": [a.bit_count() for a in ahead],
        "blocks": [d.bit_count() for d in direct], "blocks_in_all": [(b & ~(1 << i)).bit_count() for i, b in enumerate(behind)],
        "deadlocked": [bool(b >> i & 1) for i, b in enumerate(behind)]})


def blocking_chains_of(locks: DataFrame) -> DataFrame:
    """Per snapshot and session in a wait: whom it waits for, whom it blocks directly or through others, and deadlocks.

    A session waits for every other one with a granted lock on a resource that
    it has asked for.  The chains of a snapshot are followed in one task, which
    the server's greatest number of sessions bounds.
    """
    keys = ["snapshot_id", *RESOURCE_KEYS]
    locks = locks.where("pid is not null").select(*keys, "pid", "granted").distinct()
    asked, held = locks.where("not granted").alias("a"), locks.where("granted").alias("h")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"h.{k}")) for k in keys]
    waits = asked.join(held, [*same, F.col("a.pid") != F.col("h.pid")]).select(
        "a.snapshot_id", F.col("a.pid").cast("long").alias("waiter"), F.col("h.pid").cast("long").alias("blocker")).distinct()
    return waits.groupBy("snapshot_id").applyInPandas(
        _chains, "snapshot_id long, pid long, waits_for long, blocks long, blocks_in_all long, deadlocked boolean")


def _export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_sessions_of(_export(spark, data_dir, "session_activity"))


def waiting_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    return waiting_locks_of(_export(spark, data_dir, "lock_snapshots"), _export(spark, data_dir, "session_activity"))


def blocking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocking_pairs_of(_export(spark, data_dir, "lock_snapshots"), _export(spark, data_dir, "session_activity"))


def blocking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocking_chains_of(_export(spark, data_dir, "lock_snapshots"))


_SAME_RESOURCE = " AND ".join(f'a."{key}" IS NOT DISTINCT FROM h."{key}"' for key in RESOURCE_KEYS)

BLOCKING_CHAINS_SQL = f"""
WITH RECURSIVE w AS (
  SELECT DISTINCT a.snapshot_id, a.pid AS waiter, h.pid AS blocker FROM lock_snapshots a JOIN lock_snapshots h
  ON a.snapshot_id = h.snapshot_id AND {_SAME_RESOURCE} AND NOT a.granted AND h.granted AND a.pid <> h.pid),
p AS (SELECT * FROM w UNION
      SELECT p.snapshot_id, p.waiter, w.blocker FROM p JOIN w ON w.snapshot_id = p.snapshot_id AND w.waiter = p.blocker),
s AS (SELECT snapshot_id, waiter AS pid FROM w UNION SELECT snapshot_id, blocker FROM w)
SELECT snapshot_id, pid,
       (SELECT COUNT(*) FROM w WHERE w.snapshot_id = s.snapshot_id AND w.waiter = s.pid) AS waits_for,
       (SELECT COUNT(*) FROM w WHERE w.snapshot_id = s.snapshot_id AND w.blocker = s.pid) AS blocks,
       (SELECT COUNT(*) FROM p WHERE p.snapshot_id = s.snapshot_id AND p.blocker = s.pid AND p.waiter <> s.pid)
         AS blocks_in_all,
       EXISTS (SELECT 1 FROM p WHERE p.snapshot_id = s.snapshot_id AND p.blocker = s.pid AND p.waiter = s.pid)
         AS deadlocked
FROM s
"""
