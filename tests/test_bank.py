"""Bank jobs equal the one-at-a-time model, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests import request_model as model
from tillbook.plans import bank


@pytest.fixture(params=["sf001", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_transfers(spark, data):
    got = {r["request_id"]: (r["accepted"], r["reason"], r["from_balance"], r["to_balance"])
           for r in bank.apply_transfers(spark, data).collect()}
    want = model.transfers(data)
    assert got == want
    assert any(v[0] for v in want.values()) and any(v[1] == "INSUFFICIENT_BALANCE" for v in want.values())


def test_transfers_keep_total_money(spark, sf001, tmp_path):
    out = str(tmp_path / "t")
    bank.apply_transfers(spark, sf001, out).count()
    before = spark.read.parquet(f"{sf001}/accounts.parquet").agg({"balance": "sum"}).first()[0]
    accounts = spark.read.parquet(f"{sf001}/accounts.parquet")
    after = bank.accounts_after(accounts, out).agg({"balance": "sum"}).first()[0]
    assert before == after
    moved = spark.read.parquet(f"{out}/movements")
    assert moved.count() == spark.read.parquet(f"{out}/outcomes").where("accepted").count()


def test_adjustments(spark, data):
    got = {r["request_id"]: (r["accepted"], r["reason"], r["balance"])
           for r in bank.apply_adjustments(spark, data).collect()}
    assert got == model.adjustments(data)


def test_atomic_adjustments(spark, data):
    ok, want = model.atomic_adjustments(data)
    res = bank.atomic_adjustments(spark, data).collect()
    assert {r["applied"] for r in res} == {ok}
    assert {r["account_id"]: r["balance"] for r in res} == want


def test_transfers_and_adjustments_share_balances(spark, data, tmp_path):
    from tillbook.plans.bank import apply_bank_requests_of
    from tillbook.sources.tables import Tables

    got = {r["request_id"]: (r["kind"], r["accepted"], r["reason"])
           for r in apply_bank_requests_of(Tables(spark, data), str(tmp_path / "b")).collect()}
    assert got == model.bank(data)


def test_statement_chains_to_new_balances(spark, data, tmp_path):
    from pyspark.sql import functions as F

    out = str(tmp_path / "s")
    st = bank.account_statement(spark, data, out)
    want = model.bank(data)
    accepted = {k for k, v in want.items() if v[1]}
    assert {r["request_id"] for r in st.select("request_id").distinct().collect()} == accepted
    assert st.where(F.col("balance_after") != F.col("balance_before") + F.col("change")).count() == 0
    last = (st.groupBy("account_number").agg(F.max_by("balance_after", "request_id").alias("b")))
    new = bank.accounts_after(spark.read.parquet(f"{data}/accounts.parquet"), out).select("account_number", "balance")
    assert last.join(new, "account_number").where(F.col("b") != F.col("balance")).count() == 0


def test_rounds_alone_match_on_real_requests(spark, sf001, tmp_path, monkeypatch):
    """With the single-task tail switched off, the distributed rounds decide every request."""
    import functools

    from tillbook.operators.admission import admit_in_order
    from tillbook.plans.bank import apply_bank_requests_of
    from tillbook.sources.tables import Tables

    monkeypatch.setattr(bank, "admit_in_order", functools.partial(admit_in_order, block_legs=200))
    got = {r["request_id"]: (r["kind"], r["accepted"], r["reason"])
           for r in apply_bank_requests_of(Tables(spark, sf001), str(tmp_path / "r")).collect()}
    assert got == model.bank(sf001)
