"""Shop reports, repairs and statement statistics on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillbook.plans import repairs, shop, statements
from tillbook.sources.tables import SCHEMAS, Tables


def table(spark, name: str, *rows: dict):
    """Rows of a company table; columns that aren't named are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS[name].names) for row in rows], SCHEMAS[name])


@pytest.fixture(scope="module")
def tables(spark):
    day = lambda month, day: dt.datetime(2025, month, day, 12)
    return {
        "customers": table(spark, "customers", {"customer_id": 1, "full_name": "Ana", "city": "Puerto Alto"},
                           {"customer_id": 2, "full_name": "Ben"}, {"customer_id": 3, "full_name": "Eva", "city": "Puerto Alto"}),
        "products": table(spark, "products", {"product_id": 1, "product_code": "P1", "name": "lamp"},
                          {"product_id": 2, "product_code": "P2", "name": "lamp"}, {"product_id": 3, "product_code": "P3", "name": "desk"}),
        "shop_orders": table(
            spark, "shop_orders",
            {"order_id": 10, "customer_id": 1, "ordered_at": day(1, 5), "status": "CONFIRMED", "total_amount": D(300)},
            {"order_id": 11, "customer_id": 3, "ordered_at": day(1, 9), "status": "CONFIRMED", "total_amount": D(50)},
            {"order_id": 12, "customer_id": 2, "ordered_at": day(2, 1), "status": "CONFIRMED", "total_amount": D(100)},
            {"order_id": 13, "customer_id": 1, "ordered_at": day(2, 2), "status": "PENDING", "total_amount": D(20)},
            {"order_id": 14, "customer_id": 9, "ordered_at": day(3, 3), "status": "CONFIRMED", "total_amount": D(999)}),
        "order_lines": table(spark, "order_lines", *[
            dict(zip(("line_id", "order_id", "product_code", "quantity", "unit_price", "subtotal"), row)) for row in (
                (1, 10, "P1", 2, D(50), D(100)), (2, 10, "P3", 1, D(150), D(200)), (3, 11, "P2", 1, D(50), D(50)),
                (4, 12, "P1", 1, D(100), D(100)), (5, 12, "P3", None, D(150), D(0)), (6, 13, "P1", 2, D(10), D(20)),
                (7, 14, "P1", 9, D(111), D(999)), (8, 77, "P1", 1, D(1), D(1)), (9, 10, "none", 1, D(5), D(5)))]),
    }


def test_large_confirmed_orders(tables):
    assert [tuple(r) for r in shop.large_confirmed_orders_of(tables).collect()] == [(10, "Ana", 3, D(305))]  # 100 isn't above 100


def test_products_by_name(spark):
    named = [{"product_id": i, "product_code": str(i), "name": n, "unit_price": D(200), "stock": i, "status": "ACTIVE"}
             for i, n in enumerate(["desk lamp", "lamp", "lamb", "DESK"], 1)]
    products = {"products": table(spark, "products", *named)}
    found = lambda pattern: [r.name for r in shop.product_search_of(products, name=pattern).collect()]
    assert found("%lamp") == ["desk lamp", "lamp"] and found("lam_") == ["lamp", "lamb"] and len(found("%")) == 4


def test_latest_orders_for_product(tables):
    got = shop.latest_orders_for_product_of(tables, "P1", 2).collect()
    assert [(r.line_id, r.order_id, r.full_name, r.quantity, r.status) for r in got] == [
        (6, 13, "Ana", 2, "PENDING"), (4, 12, "Ben", 1, "CONFIRMED")]


def test_repairs_undo_only_the_stage_that_breaks_a_rule(spark, tables, tmp_path):
    orders = tables["shop_orders"].unionByName(table(spark, "shop_orders", {
        "order_id": 20, "customer_id": 1, "status": " confirmed ", "total_amount": D(0)}))
    customers = table(spark, "customers", {"customer_id": 1, "email": " Ana@x.org"}, {"customer_id": 2, "email": "ana@x.org"},
                      {"customer_id": 3, "email": None}, {"customer_id": 4, "email": "BEN@x.org"})
    before = tables | {"shop_orders": orders, "customers": customers}
    got = repairs.staged_repairs_of(before, str(tmp_path / "a")).collect()
    assert [tuple(r) for r in got] == [("SUBTOTALS", 1, 0, True), ("TOTALS", 1, 0, True), ("STATUSES", 1, 0, True),
                                       ("EMAILS", 2, 1, False)]
    after = {name: spark.read.parquet(f"{tmp_path}/a/{name}") for name in repairs.REPAIRED}
    assert after["order_lines"].where("line_id = 2").first().subtotal == D(150)
    assert after["shop_orders"].where("order_id = 10").first().total_amount == D(255)
    assert after["shop_orders"].where("order_id = 20").first().status == "CONFIRMED"
    assert sorted(after["customers"].collect(), key=str) == sorted(customers.collect(), key=str)
    undone, = spark.read.parquet(f"{tmp_path}/a/undone_emails").collect()
    assert (undone.customer_id, undone.email, undone.rule) == (1, "ana@x.org", "email_unique")
    again = repairs.staged_repairs_of(after, str(tmp_path / "b")).collect()
    assert [r.changed_rows for r in again if r.stage != "EMAILS"] == [0, 0, 0]


def test_a_total_that_does_not_fit_is_undone(spark, tables, tmp_path):
    huge = table(spark, "order_lines", *[{"line_id": i, "order_id": 10, "quantity": 1, "unit_price": D("99999999.99"),
                                          "subtotal": D("9999999999.99"), "product_code": "P1"} for i in (1, 2)])
    big = huge.selectExpr("line_id", "order_id", "product_code", "0 as quantity", "unit_price", "subtotal")
    got = {r.stage: tuple(r)[1:] for r in repairs.staged_repairs_of(tables | {"order_lines": big}, str(tmp_path / "a")).collect()}
    assert got["SUBTOTALS"] == (0, 0, True) and got["TOTALS"][1:] == (1, False)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_repairs_of_stored_tables(spark, request, folder, tmp_path):
    """Kept stages change nothing when the repaired tables are repaired again."""
    data = request.getfixturevalue(folder)
    first = {r.stage: r for r in repairs.staged_repairs(spark, data, str(tmp_path / "a")).collect()}
    after = {name: spark.read.parquet(f"{tmp_path}/a/{name}") for name in repairs.REPAIRED}
    assert all(after[name].count() == Tables(spark, data)[name].count() for name in repairs.REPAIRED)
    again = {r.stage: r for r in repairs.staged_repairs_of(after, str(tmp_path / "b")).collect()}
    assert first["SUBTOTALS"].changed_rows > 0
    assert all(again[stage].changed_rows == 0 for stage, r in first.items() if r.kept)


@pytest.mark.parametrize("query, kind", [
    ("SET note_7 = 'a1' WHERE id = 42", "set note_7 = ? where id = ?"),
    ("SELECT 'it''s',\n\t10.5  FROM t2 ", "select ?, ?.? from t2"),
    ("x='cut ''off 7", "x=?"), ("É1 1é 12", "é1 1é ?"), ("  ", "")])
def test_statement_kinds(spark, query, kind):
    row = spark.createDataFrame([(query,)], "query string")
    assert row.select(statements.statement_kind(row["query"])).first()[0] == kind


def test_statement_history_and_totals(spark, tmp_path):
    at = lambda second: dt.datetime(2025, 7, 1, 10, 0, second)
    columns = ("snapshot_id long, pid int, taken_at timestamp_ntz, user_name string, state string, query string, "
               "query_start timestamp_ntz, state_change timestamp_ntz, wait_event_type string")
    rows = [(1, 5, at(10), "ann", "active", "select 1", at(4), at(4), "Lock"), (2, 5, at(20), "ann", "idle", "select 1", at(4), at(18), None),
            (2, 6, at(20), "bob", "idle", "SELECT 22", at(19), at(1), None), (2, 7, at(20), None, "active", "select 3", at(19), None, "lock"),
            (2, 8, at(20), "bob", "active", None, at(1), None, None), (3, 9, at(30), None, "idle", "commit", at(2), None, None)]
    (tmp_path / "data").mkdir()
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/data/session_activity.parquet")
    for _ in range(2):  # the second load adds nothing
        got = statements.statement_stats(spark, f"{tmp_path}/data", f"{tmp_path}/history").collect()
        assert {tuple(r) for r in got} == {("select ?", 3, 2, 15_000_000, 14_000_000, 1), ("commit", 1, 0, 0, 0, 0)}
