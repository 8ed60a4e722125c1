"""Made-up requests with odd payloads and amounts: each gets its outcome, and none stops the others."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillbook.plans import bank, shop_requests
from tillbook.sources.requests import KINDS, PublishedRequests, publish_parsed_requests, readable, typed_requests
from tillbook.sources.tables import SCHEMAS, Tables

WELL_FORMED = ['{"a":1,"a":1}', "{}", ' {"a":1} ', '{"a":{"b":[1,{"c":null}]}}', '{"a":1,"b":{"c":1,"c":2}}', '{"a":"é\\u00e9"}',
               '{"a":"it\'s \\"x\\" \\\\"}', '{"a":123456789012345678901234567890.5}']
MALFORMED = ['{"a":1', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},', '{"a":[1,2}', '{"a":{"b":1}', '{"a":01}', '{"a":NaN}', "{'a':1}",
             "{a:1}", '{"a":1,}', "[1]", "1", "", "null", None, '{"a":"x', '{"a":"\n"}', '{"a":1}]', '{"a":1}}', '{"a":1}],[1',
             '{"a":"\\x"}']


def test_well_formed_payloads(spark):
    rows = spark.createDataFrame([(p,) for p in WELL_FORMED + MALFORMED], "payload string")
    got = {r[0]: r[1] for r in rows.select("payload", readable(rows["payload"])).collect()}
    assert got == {p: p in WELL_FORMED for p in WELL_FORMED + MALFORMED}


@pytest.fixture
def tables(spark, sf0001):
    """The stored tables with a made-up request log."""
    def with_log(kind, payloads):
        at = dt.datetime(2025, 7, 1)
        log = spark.createDataFrame([(i, kind, at, p) for i, p in enumerate(payloads, 1)], SCHEMAS["requests"])
        stored = Tables(spark, sf0001)
        return {name: log if name == "requests" else stored[name] for name in SCHEMAS}
    return with_log


def test_huge_quantities_refuse_one_basket_only(spark, tables, tmp_path):
    code = tables("ORDER", [])["products"].where(
        "status = 'ACTIVE' and stock > 3 and unit_price > 0").first().product_code
    item = lambda code, n: f'{{"code":"{code}","quantity":{n}}}'
    basket = lambda *items: f'{{"customer_id":2,"items":[{",".join(items)}]}}'
    log = tables("ORDER", [basket(item(code, (1 << 63) - 1), item(code, 1), item("none", 1)), basket(item(code, 1)),
                           basket(item(code, 10 ** 30)), '{"customer_id":2,"customer_id":2,"items":null}'])
    got = shop_requests.apply_shop_requests_of(log, str(tmp_path / "out"), ("ORDER",)).collect()
    assert {r.request_id: (r.accepted, r.reason) for r in got} == {
        1: (False, "NO_STOCK"), 2: (True, None), 3: (False, "NO_STOCK"), 4: (True, None)}


def test_an_order_total_must_fit_its_column(spark, tables, tmp_path):
    log = tables("ORDER", ['{"customer_id":2,"items":[{"code":"GOLD","quantity":200}]}',
                           '{"customer_id":2,"items":[{"code":"GOLD","quantity":100}]}'])
    gold = log["products"].limit(1).selectExpr(*[{
        "product_code": "'GOLD' as product_code", "unit_price": "cast(99999999.99 as decimal(10,2)) as unit_price",
        "stock": "1000 as stock", "status": "'ACTIVE' as status", "product_id": "cast(999999999 as bigint) as product_id"}.get(c, c)
        for c in log["products"].columns])
    log["products"] = log["products"].unionByName(gold)
    got = shop_requests.apply_shop_requests_of(log, str(tmp_path / "out"), ("ORDER",)).collect()
    assert {r.request_id: (r.reason, r.total) for r in got} == {1: ("TOTAL_LIMIT", None), 2: (None, Decimal("9999999999.00"))}


def test_balances_must_fit_their_column(spark, tables, tmp_path):
    known = bank.known_accounts(tables("ADJUST", [])["accounts"]).where("balance between 1 and 1000000").orderBy("account_id").first()
    ask = lambda delta: f'{{"account":"{known.account_number}","delta":"{delta}"}}'
    log = tables("ADJUST", [ask("99999999999.00"), ask("9999999999.00"), ask("-99999999999.00"), ask("1.00"), ask("9" * 35),
                            ask("9" * 35)])
    got = bank.apply_bank_requests_of(log, str(tmp_path / "out"), ("ADJUST",)).collect()
    assert {r.request_id: (r.reason, r.balance) for r in got} == {
        1: ("BALANCE_LIMIT", None), 2: ("BALANCE_LIMIT", None), 3: ("INSUFFICIENT_BALANCE", None), 4: (None, known.balance + 1),
        5: ("BALANCE_LIMIT", None), 6: ("BALANCE_LIMIT", None)}
    assert {r.applied for r in bank.atomic_adjustments_of(log, str(tmp_path / "set")).collect()} == {False}
    offset = tables("ADJUST", [ask("99999999999.00"), ask("-99999999998.00")])
    assert bank.atomic_adjustments_of(offset, str(tmp_path / "offset")).where(f"account_id = {known.account_id}") \
        .first().balance == known.balance + 1


def test_a_published_log_has_the_same_typed_requests(spark, tmp_path):
    """Repeated, unreadable and empty payloads come back as when the log is parsed."""
    at = dt.datetime(2024, 5, 1)
    payloads = ['{"order_id": 7, "method": "CARD", "approved": true}', '{"order_id": "8"}', "{}", "", None, "[1]", "{oops"]  # made up
    rows = [(i, kind, at, p) for i, (kind, p) in enumerate(((k, p) for k in (*KINDS, "REFUND", None) for p in payloads), 1)]
    log = spark.createDataFrame(rows + rows[:9], SCHEMAS["requests"])
    publish_parsed_requests(log, str(tmp_path / "log"))
    for kind in KINDS:
        parsed, stored = typed_requests(log, kind), typed_requests(PublishedRequests(spark, str(tmp_path / "log")), kind)
        assert stored.columns == parsed.columns and stored.dtypes == parsed.dtypes
        assert sorted(stored.collect(), key=lambda r: r[0]) == sorted(parsed.collect(), key=lambda r: r[0])
        assert parsed.count() == len(payloads)
