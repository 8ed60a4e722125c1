"""Activity-log reports on a small export built here (made-up sessions and locks)."""

from __future__ import annotations

import datetime as dt

from tillbook.plans import activity

T0 = dt.datetime(2025, 7, 1, 12, 0, 0)
SESSIONS = "snapshot_id long, taken_at timestamp_ntz, pid int, user_name string, application_name string, " \
           "client_addr string, state string, query string, query_start timestamp_ntz"
LOCKS = "snapshot_id long, pid int, locktype string, database int, relation int, page int, tuple int, " \
        "virtualxid string, transactionid long, classid int, objid int, objsubid int, mode string, granted boolean"


def _sessions(spark):
    q = "UPDATE accounts SET balance = balance - 10 WHERE account_number = 'AC1' " + "x" * 120
    return spark.createDataFrame([
        (1, T0, 10, "app", "till", "10.0.0.1", "active", q, T0 - dt.timedelta(seconds=30)),
        (1, T0, 11, "app", "till", "10.0.0.2", "active", q, T0 - dt.timedelta(seconds=5)),
        (1, T0, 12, "app", "till", "10.0.0.3", "idle in transaction", "SELECT 1", T0 - dt.timedelta(seconds=50)),
        (1, T0, 13, "admin", "psql", "10.0.0.9", "idle", "SELECT 2", T0 - dt.timedelta(seconds=90)),
        (1, T0, 14, "app", "till", "10.0.0.4", "active", q, T0 - dt.timedelta(seconds=2)),
        (2, T0, 10, "app", "till", "10.0.0.1", "active", q, T0),
    ], SESSIONS)


def _locks(spark):
    rel = ("relation", 5, 100, None, None, None, None, None, None, None)
    row = ("tuple", 5, 100, 7, 3, None, None, None, None, None)
    return spark.createDataFrame([
        (1, 10) + row + ("ExclusiveLock", True),
        (1, 11) + row + ("ExclusiveLock", False),
        (1, 14) + row + ("ExclusiveLock", False),
        (1, 10) + rel + ("RowExclusiveLock", True),
        (1, 12) + rel + ("RowExclusiveLock", True),
        (2, 11) + row + ("ExclusiveLock", False),
    ], LOCKS)


def test_active_sessions(spark):
    rows = activity.active_sessions_of(_sessions(spark)).collect()
    assert [(r["snapshot_id"], r["pid"]) for r in rows] == [(1, 12), (1, 10), (1, 11), (1, 14), (2, 10)]
    assert all(len(r["query"]) <= 100 for r in rows)


def test_waiting_locks(spark):
    rows = activity.waiting_locks_of(_locks(spark), _sessions(spark)).collect()
    assert [(r["snapshot_id"], r["pid"]) for r in rows] == [(1, 11), (1, 14), (2, 11)]
    assert rows[0]["waiting_us"] == 5_000_000


def test_blocking_pairs_match_null_safe_keys(spark):
    rows = activity.blocking_pairs_of(_locks(spark), _sessions(spark)).collect()
    pairs = {(r["snapshot_id"], r["blocked_pid"], r["blocking_pid"], r["blocked_us"]) for r in rows}
    # both waiters on the tuple meet its holder and each other; in snapshot 2 nobody else locks it
    assert pairs == {(1, 11, 10, 5_000_000), (1, 11, 14, 5_000_000), (1, 14, 10, 2_000_000), (1, 14, 11, 2_000_000)}
