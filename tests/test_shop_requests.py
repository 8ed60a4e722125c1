"""Shop request jobs equal the one-at-a-time model, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests import request_model as model
from tillbook.plans import shop_requests as sr


@pytest.fixture(params=["sf001", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def _outcomes(df):
    return {r["request_id"]: (r["kind"], r["accepted"], r["reason"], r["order_id"], r["total"],
                              r["payment_status"], r["returned_units"]) for r in df.collect()}


def test_all_shop_requests_together(spark, data, tmp_path):
    out = str(tmp_path / "shop")
    got = _outcomes(sr.process_shop_requests(spark, data, out))
    want = model.shop(data)
    # an unreadable request names no order; compare the rest field by field
    assert set(got) == set(want)
    bad = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not bad, list(bad.items())[:5]


def test_each_kind_alone(spark, sf001):
    orders = {r["request_id"]: (r["accepted"], r["reason"], r["order_id"], r["total"])
              for r in sr.place_orders(spark, sf001).collect()}
    want = {k: (v[1], v[2], v[3], v[4]) for k, v in model.shop(sf001, ("ORDER",)).items()}
    assert orders == want
    pays = {r["request_id"]: (r["accepted"], r["reason"], r["payment_status"])
            for r in sr.settle_payments(spark, sf001).collect()}
    assert pays == {k: (v[1], v[2], v[5]) for k, v in model.shop(sf001, ("PAY",)).items()}
    cancels = {r["request_id"]: (r["accepted"], r["reason"], r["returned_units"])
               for r in sr.cancel_orders(spark, sf001).collect()}
    assert cancels == {k: (v[1], v[2], v[6]) for k, v in model.shop(sf001, ("CANCEL",)).items()}


def test_written_stock_matches_movements(spark, sf001, tmp_path):
    """Every product's new stock is its old stock plus its movements, and movements chain."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    out = str(tmp_path / "shop")
    sr.process_shop_requests(spark, sf001, out).count()
    moves = spark.read.parquet(f"{out}/stock_movements")
    assert moves.where(F.col("stock_after") - F.col("stock_before")
                       != F.when(F.col("kind") == "OUTBOUND", -F.col("quantity")).otherwise(F.col("quantity"))
                       ).count() == 0
    assert moves.where((F.col("kind") == "OUTBOUND") & (F.col("stock_after") < 0)).count() == 0
    w = Window.partitionBy("product_code").orderBy("request_id", "line_id")
    chained = moves.withColumn("_prev", F.lag("stock_after").over(w))
    assert chained.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("stock_before"))).count() == 0
    old = spark.read.parquet(f"{sf001}/products.parquet").select("product_code", F.col("stock").alias("old"))
    new = spark.read.parquet(f"{out}/products").select("product_code", F.col("stock").alias("new"))
    delta = moves.groupBy("product_code").agg(
        F.sum(F.col("stock_after") - F.col("stock_before")).alias("d"))
    bad = (old.join(new, "product_code").join(delta, "product_code", "left")
           .where(F.col("old") + F.coalesce("d", F.lit(0)) != F.col("new")))
    assert bad.count() == 0


def test_rounds_alone_match_on_real_requests(spark, sf001, tmp_path, monkeypatch):
    """With the single-task tail switched off, the distributed rounds decide every request."""
    import functools

    from tillbook.operators.admission import admit_in_order

    monkeypatch.setattr(sr, "admit_in_order", functools.partial(admit_in_order, block_legs=200))
    got = _outcomes(sr.process_shop_requests(spark, sf001, str(tmp_path / "r")))
    assert got == model.shop(sf001)


def test_requests_reach_orders_of_the_same_log(spark, sf0001, tmp_path):
    """Made-up requests: a new order is declined, so its stock serves the next one; early and refused orders are unknown."""
    import json
    from datetime import datetime

    from tillbook.sources.tables import SCHEMAS, Tables

    stored = Tables(spark, sf0001)
    top = stored.shop_orders.agg({"order_id": "max"}).first()[0]
    code, stock = stored.products.where("status = 'ACTIVE' AND stock > 0 AND unit_price > 0").select(
        "product_code", "stock").first()
    customer = stored.customers.first()["customer_id"]
    basket = {"customer_id": customer, "items": [{"code": code, "quantity": stock}]}
    asks = [("PAY", {"order_id": top + 1, "method": "CARD", "approved": True}), ("ORDER", basket), ("ORDER", basket),
            ("PAY", {"order_id": top + 2, "method": "CARD", "approved": True}),
            ("PAY", {"order_id": top + 1, "method": "CARD", "approved": False}), ("ORDER", basket),
            ("PAY", {"order_id": top + 3, "method": "CARD", "approved": True}), ("CANCEL", {"order_id": top + 1}),
            ("CANCEL", {"order_id": top + 3})]
    log = spark.createDataFrame([(i, k, datetime(2025, 1, 1), json.dumps(p)) for i, (k, p) in enumerate(asks, 1)],
                                SCHEMAS["requests"])
    tables = {n: log if n == "requests" else stored[n] for n in SCHEMAS}
    out = str(tmp_path / "log")
    got = {r["request_id"]: (r["accepted"], r["reason"]) for r in sr.apply_shop_requests_of(tables, out).collect()}
    assert got == {1: (False, "UNKNOWN_ORDER"), 2: (True, None), 3: (False, "NO_STOCK"), 4: (False, "UNKNOWN_ORDER"),
                   5: (True, None), 6: (True, None), 7: (True, None), 8: (False, "NOT_CANCELLABLE"), 9: (True, None)}
    added = spark.read.parquet(f"{out}/shop_orders_added")
    assert {r["order_id"]: r["status"] for r in added.collect()} == {top + 1: "CANCELLED", top + 3: "CANCELLED"}
    left = spark.read.parquet(f"{out}/products").where(f"product_code = '{code}'").first()["stock"]
    assert left == stock
