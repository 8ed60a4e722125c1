"""The daily batch decides every request like the per-domain models and publishes one snapshot."""

from __future__ import annotations

import glob

import pytest

from tests import request_model as model
from tillbook.plans import daily_batch
from tillbook.plans.daily_batch import daily_request_batch, snapshot_table
from tillbook.sources.requests import KINDS, typed_requests
from tillbook.sources.tables import Tables


def test_daily_batch(spark, odd_dir, tmp_path):
    root, tables = str(tmp_path / "snap"), Tables(spark, odd_dir)
    out = {r["request_id"]: (r["kind"], r["accepted"], r["reason"])
           for r in daily_request_batch(spark, odd_dir, out_root=root).collect()}
    log = spark.read.parquet(f"{odd_dir}/requests.parquet").dropDuplicates(["request_id"])
    assert len(out) == log.count()
    shop = {k: (v[0], v[1], v[2]) for k, v in model.shop(odd_dir).items()}
    bank = model.bank(odd_dir)
    books = {k: ("BOOK",) + v for k, v in model.bookings(odd_dir).items()}
    treats = {k: ("TREAT",) + v[:2] for k, v in model.treatments(odd_dir).items()}
    for want in (shop, bank, books, treats):
        assert {k: out[k] for k in want} == want
    assert {v for v in out.values() if v[0] == "REFUND"} == {("REFUND", False, "UNKNOWN_KIND")}
    accepted_orders = sum(1 for v in shop.values() if v[0] == "ORDER" and v[1])
    orders = snapshot_table(tables, root, "shop_orders")
    assert orders.count() == spark.read.parquet(f"{odd_dir}/shop_orders.parquet").count() + accepted_orders
    assert snapshot_table(tables, root, "customers").count() == spark.read.parquet(f"{odd_dir}/customers.parquet").count()


def test_snapshot_adds_rows_without_copying(spark, odd_dir, tmp_path):
    root, tables = str(tmp_path / "snap"), Tables(spark, odd_dir)
    out = daily_request_batch(spark, odd_dir, out_root=root)
    pays = out.where("kind = 'PAY' AND accepted").count()
    base = spark.read.parquet(f"{odd_dir}/payments.parquet").count()
    assert snapshot_table(tables, root, "payments").count() == base + pays
    stored, = glob.glob(f"{root}/batch=*")
    assert spark.read.parquet(f"{stored}/shop/payments_added").count() == pays


def test_snapshot_orders_carry_new_statuses(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    root, tables = str(tmp_path / "snap"), Tables(spark, odd_dir)
    out = daily_request_batch(spark, odd_dir, out_root=root)
    cancelled = [r["request_id"] for r in out.where("kind = 'CANCEL' AND accepted").collect()]
    assert cancelled
    log = spark.read.parquet(f"{odd_dir}/requests.parquet").where(F.col("request_id").isin(cancelled))
    ids = {int(r[0]) for r in log.select(F.get_json_object("payload", "$.order_id")).distinct().collect()}
    orders = snapshot_table(tables, root, "shop_orders")
    assert orders.select("order_id").distinct().count() == orders.count()
    assert {r["status"] for r in orders.where(F.col("order_id").isin(list(ids))).collect()} == {"CANCELLED"}


def test_snapshot_accounts_keep_every_account_once(spark, sf001, tmp_path):
    root, tables = str(tmp_path / "snap"), Tables(spark, sf001)
    daily_request_batch(spark, sf001, out_root=root)
    accounts = snapshot_table(tables, root, "accounts")
    base = spark.read.parquet(f"{sf001}/accounts.parquet")
    assert accounts.count() == base.count()
    assert accounts.select("account_id").distinct().count() == base.select("account_id").distinct().count()


def test_days_follow_one_another(spark, sf0001, tmp_path):
    """Each day starts from the day before: nothing is lost, no id repeats, and a repeated day changes nothing."""
    root, tables = str(tmp_path / "snap"), Tables(spark, sf0001)
    log = spark.read.parquet(f"{sf0001}/requests.parquet").selectExpr("request_id", "date(submitted_at) d").distinct()
    days = [str(r["d"]) for r in log.groupBy("d").count().orderBy("count", ascending=False).limit(2).collect()]
    first = daily_request_batch(spark, sf0001, day=days[0], out_root=root).collect()
    second = daily_request_batch(spark, sf0001, day=days[1], out_root=root).collect()
    again = daily_request_batch(spark, sf0001, day=days[0], out_root=root).collect()
    assert first and second and sorted(first) == sorted(again)
    accepted = {k: sum(r["accepted"] for r in first + second if r["kind"] == k) for k in ("ORDER", "PAY", "BOOK", "TREAT")}
    for table, key, kind in (("shop_orders", "order_id", "ORDER"), ("payments", "payment_id", "PAY"),
                             ("appointments", "appointment_id", "BOOK"), ("treatments", "treatment_id", "TREAT")):
        rows = snapshot_table(tables, root, table)
        before = 0 if table == "treatments" else spark.read.parquet(f"{sf0001}/{table}.parquet").count()
        assert rows.count() == rows.select(key).distinct().count() == before + accepted[kind]
    balances = snapshot_table(tables, root, "accounts")
    stored = spark.read.parquet(f"{sf0001}/accounts.parquet")
    assert balances.count() == stored.count()
    moved = snapshot_table(tables, root, "account_movements").where("kind = 'ADJUST'").agg({"amount": "sum"}).first()[0]
    assert balances.agg({"balance": "sum"}).first()[0] == stored.agg({"balance": "sum"}).first()[0] + (moved or 0)


def test_a_stopped_batch_is_applied_again(spark, sf0001, tmp_path, monkeypatch):
    """A batch that stops before its outcomes leaves no trace in the snapshot."""
    root, tables = str(tmp_path / "snap"), Tables(spark, sf0001)
    def stop(*_):
        raise RuntimeError("made up: lost driver")
    with monkeypatch.context() as patch:
        patch.setattr(daily_batch, "register_treatments_of", stop)
        with pytest.raises(RuntimeError):
            daily_request_batch(spark, sf0001, out_root=root)
    got = daily_request_batch(spark, sf0001, out_root=root)
    assert got.count() == tables.requests.select("request_id").distinct().count()
    orders = snapshot_table(tables, root, "shop_orders")
    assert orders.count() == tables.shop_orders.count() + got.where("kind = 'ORDER' and accepted").count()


def test_the_log_is_parsed_once(spark, sf0001, tmp_path, monkeypatch):
    """The jobs of a batch read the typed tables that it has published, never the log itself."""
    read = {}
    def stop(state, _):
        read.update({kind: typed_requests(state["requests"], kind).inputFiles() for kind in KINDS})
        raise RuntimeError("made up: lost driver")
    monkeypatch.setattr(daily_batch, "apply_shop_requests_of", stop)
    with pytest.raises(RuntimeError):
        daily_request_batch(spark, sf0001, out_root=str(tmp_path / "snap"))
    for kind in KINDS:
        assert read[kind] and all(f"{tmp_path}/snap/batch=" in path for path in read[kind])
