"""Counter orders, published tables, merged customers and patient records against plain versions and their laws."""

from __future__ import annotations

import collections
import decimal

import pytest

from tillbook.plans import clinic, counter, customers, integrity, publishing
from tillbook.sources.tables import Tables


@pytest.fixture(params=["sf0001", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def book_one_by_one(orders, stock: dict) -> dict:
    """counter_order_id -> (accepted, reason, total), one order after the other."""
    found = {}
    for order in sorted(orders, key=lambda o: o.counter_order_id):
        left, reason, total = dict(stock), None, decimal.Decimal(0)
        for item in order["items"] or []:
            if item is None or item.product_id not in left:
                reason = "UNKNOWN_PRODUCT"
            elif item.quantity is None or item.quantity <= 0:
                reason = "BAD_QUANTITY"
            elif item.unit_price is None:
                reason = "NO_PRICE"
            elif item.quantity > left[item.product_id]:
                reason = "NO_STOCK"
            if reason:
                break
            left[item.product_id] -= item.quantity
            total += item.quantity * item.unit_price
        found[order.counter_order_id] = (reason is None, reason, None if reason else total)
        if reason is None:
            stock = left
    return found


def test_counter_orders_one_by_one(spark, data, tmp_path):
    orders = spark.read.parquet(f"{data}/counter_orders.parquet")
    products = Tables(spark, data).products
    got = {r[0]: tuple(r)[1:] for r in counter.book_counter_orders(spark, data, str(tmp_path)).collect()}
    assert got == book_one_by_one(orders.distinct().collect(), {p.product_id: p.stock or 0 for p in products.collect()})


def test_scarce_counter_orders(spark, tmp_path):
    """Made-up orders of 4, 3 and 1 of a product with 5 left, and one that runs out before its faulty item."""
    item = lambda *values: dict(zip(("product_id", "quantity", "unit_price"), values))
    price = decimal.Decimal("2.50")
    orders = spark.createDataFrame(
        [(1, [item(7, 4, price)]), (2, [item(7, 3, price)]), (3, [item(7, 1, price)]), (4, [item(7, 1, price), None]),
         (5, [None]), (6, []), (7, None), (8, [item(8, 1, price), item(8, 1, price), item(8, 1, None)]),
         (9, [item(8, 1, price), item(8, 1, None)])],
        "counter_order_id long, items array<struct<product_id: long, quantity: int, unit_price: decimal(10,2)>>")
    products = spark.createDataFrame([(7, 5), (8, 1)], "product_id long, stock int")
    got = {r[0]: r.reason for r in counter.book_counter_orders_of(orders, products, str(tmp_path)).collect()}
    assert got == {1: None, 2: "NO_STOCK", 3: None, 4: "NO_STOCK", 5: "UNKNOWN_PRODUCT", 6: None, 7: None, 8: "NO_STOCK",
                   9: "NO_PRICE"}
    assert {r.product_id: r.stock for r in spark.read.parquet(f"{tmp_path}/products").collect()} == {7: 0, 8: 1}


def test_published_tables_are_valid(spark, sf0001, tmp_path):
    counts = publishing.publish_valid_tables(spark, sf0001, f"{tmp_path}/a").collect()
    assert [r.table for r in counts] == publishing.PUBLISHED
    assert all(r.published + r.broken + r.orphaned + r.duplicates == r.input_rows for r in counts)
    assert sum(r.broken for r in counts) and sum(r.orphaned for r in counts) and sum(r.duplicates for r in counts)
    valid = publishing.valid_tables(spark, f"{tmp_path}/a")
    assert integrity.all_violations_of(valid).count() == 0
    again = publishing.publish_valid_tables_of(valid, f"{tmp_path}/b").collect()
    assert [r.published for r in counts] == [r.input_rows for r in again] == [r.published for r in again]


def test_merged_customers_stay_merged(spark, sf0001, tmp_path):
    merged = customers.merge_duplicate_customers(spark, sf0001, str(tmp_path)).collect()
    assert merged and not {r.kept_id for r in merged} & {r.customer_id for r in merged}
    stored, written = Tables(spark, sf0001), {n: spark.read.parquet(f"{tmp_path}/{n}")
                                              for n in ("customers", "shop_orders", "store_sales")}
    assert customers.duplicate_customers(written["customers"]).count() == 0
    for name in ("shop_orders", "store_sales"):
        assert written[name].columns == stored[name].columns and written[name].count() == stored[name].count()


def test_patient_records_hold_everything_once(spark, data):
    tables = Tables(spark, data)
    records = clinic.patient_records(spark, data).collect()
    patients = {r.patient_id for r in tables.patients.collect()}
    assert len(records) == len(patients)
    names = {r.staff_id: r.full_name for r in tables.staff.collect()}
    for table, when, key in (("visits", "visit_date", "visit_id"), ("appointments", "starts_at", "appointment_id")):
        want = collections.Counter((r.patient_id, r[key], names.get(r.doctor_id)) for r in tables[table].collect()
                                   if r.patient_id in patients and r.patient_id is not None)
        assert collections.Counter((r.patient_id, e[key], e.doctor_name) for r in records for e in r[table]) == want
        for r in records:
            order = [(e[when] is not None, e[when], e[key] or 0) for e in r[table]]
            assert all(a <= b for a, b in zip(order, order[1:]) if a[0] and b[0])
