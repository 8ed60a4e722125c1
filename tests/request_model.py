"""A one-request-at-a-time model of the request jobs, in plain Python.

It reads the stored tables with DuckDB and applies the written rules
literally, one request after another in request_id order.  The Spark jobs
decide the same requests in distributed rounds; the tests compare both.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import duckdb

DEC2 = re.compile(r"^[+-]?[0-9]+(\.[0-9]{1,2})?$")


def rows(data_dir: str, sql_from: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    res = con.execute(sql_from.replace("{t}", f"read_parquet('{data_dir}/{table}.parquet')"))
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


def requests_of(data_dir: str, kind: str) -> list[tuple[int, dict | None]]:
    """Distinct requests of a kind in id order with the parsed payload (None if unreadable)."""
    out = []
    seen = set()
    for r in rows(data_dir, f"SELECT request_id, payload FROM {{t}} WHERE kind = '{kind}' ORDER BY request_id",
                  "requests"):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        try:
            p = json.loads(r["payload"], parse_float=str, parse_int=str) if r["payload"] is not None else None
        except ValueError:
            p = None
        out.append((r["request_id"], p if isinstance(p, dict) else None))
    return out


def dec2(v) -> Decimal | None:
    if v is None or not isinstance(v, str) or not DEC2.match(v):
        return None
    return Decimal(v)


def known_accounts(data_dir: str) -> dict[str, Decimal]:
    accts = rows(data_dir, "SELECT account_number, balance FROM {t}", "accounts")
    count: dict[str, int] = {}
    for a in accts:
        count[a["account_number"]] = count.get(a["account_number"], 0) + 1
    return {a["account_number"]: a["balance"] for a in accts
            if a["account_number"] is not None and count[a["account_number"]] == 1}


def transfers(data_dir: str) -> dict[int, tuple]:
    bal = known_accounts(data_dir)
    out = {}
    for rid, p in requests_of(data_dir, "TRANSFER"):
        if p is None:
            out[rid] = (False, "BAD_PAYLOAD", None, None)
            continue
        amt = dec2(p.get("amount"))
        if amt is None or amt <= 0:
            out[rid] = (False, "BAD_AMOUNT", None, None)
            continue
        f, t = p.get("from_account"), p.get("to_account")
        if f not in bal or t not in bal:
            out[rid] = (False, "UNKNOWN_ACCOUNT", None, None)
            continue
        if bal[f] < amt:
            out[rid] = (False, "INSUFFICIENT_BALANCE", None, None)
            continue
        bal[f] -= amt
        bal[t] += amt
        out[rid] = (True, None, bal[f], bal[t])
    return out


def adjustments(data_dir: str) -> dict[int, tuple]:
    bal = known_accounts(data_dir)
    out = {}
    for rid, p in requests_of(data_dir, "ADJUST"):
        if p is None:
            out[rid] = (False, "BAD_PAYLOAD", None)
        elif p.get("account") not in bal:
            out[rid] = (False, "UNKNOWN_ACCOUNT", None)
        elif dec2(p.get("delta")) is None:
            out[rid] = (False, "BAD_AMOUNT", None)
        elif bal[p["account"]] + dec2(p["delta"]) < 0:
            out[rid] = (False, "INSUFFICIENT_BALANCE", None)
        else:
            bal[p["account"]] += dec2(p["delta"])
            out[rid] = (True, None, bal[p["account"]])
    return out


def atomic_adjustments(data_dir: str) -> tuple[bool, dict[int, Decimal]]:
    bal = known_accounts(data_dir)
    new = dict(bal)
    ok = True
    for _, p in requests_of(data_dir, "ADJUST"):
        if p is None or p.get("account") not in bal or dec2(p.get("delta")) is None:
            ok = False
            continue
        new[p["account"]] += dec2(p["delta"])
    ok = ok and all(v >= 0 for v in new.values())
    accts = rows(data_dir, "SELECT account_id, account_number, balance FROM {t}", "accounts")
    return ok, {a["account_id"]: (new[a["account_number"]] if ok and a["account_number"] in new else a["balance"])
                for a in accts}


def _int(v):
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def _whole_positive(q) -> int | None:
    try:
        d = Decimal(str(q))
    except (ArithmeticError, ValueError):
        return None
    if q is None or not d.is_finite() or d <= 0 or d != d.to_integral_value():
        return None
    return int(d)


def shop(data_dir: str, kinds=("ORDER", "PAY", "CANCEL")) -> dict[int, tuple]:
    """(kind, accepted, reason, order_id, total, payment_status, returned_units) per request."""
    prods: dict[str, dict] = {}
    for p in rows(data_dir, "SELECT * FROM {t} ORDER BY product_id", "products"):
        if p["product_code"] is not None and p["product_code"] not in prods:
            prods[p["product_code"]] = p
    stock = {c: p["stock"] for c, p in prods.items()}
    customers = {r["customer_id"] for r in rows(data_dir, "SELECT customer_id FROM {t}", "customers")}
    orders = {r["order_id"]: dict(r) for r in rows(data_dir, "SELECT order_id, status, total_amount FROM {t}",
                                                    "shop_orders")}
    units: dict[int, dict[str, int]] = {}
    for ln in rows(data_dir, "SELECT order_id, product_code, quantity FROM {t}", "order_lines"):
        if ln["quantity"] is not None and ln["quantity"] > 0 and ln["product_code"] in prods:
            u = units.setdefault(ln["order_id"], {})
            u[ln["product_code"]] = u.get(ln["product_code"], 0) + ln["quantity"]
    used = {r["reference"] for r in rows(data_dir, "SELECT reference FROM {t} WHERE reference IS NOT NULL",
                                         "payments")}
    next_order = max(orders) + 1
    reqs = sorted((rid, k, p) for k in kinds for rid, p in requests_of(data_dir, k))
    out = {}
    for rid, kind, p in reqs:
        if kind == "ORDER":
            oid, next_order = next_order, next_order + 1
            items = None if p is None else p.get("items")
            if p is None or p.get("customer_id") is None or not (items is None or isinstance(items, list)):
                out[rid] = (kind, False, "BAD_PAYLOAD", None, None, None, None)
                continue
            if _int(p["customer_id"]) not in customers:
                out[rid] = (kind, False, "UNKNOWN_CUSTOMER", None, None, None, None)
                continue
            taken: dict[str, int] = {}
            reason = None
            total = Decimal("0.00")
            for it in items or []:
                it = it if isinstance(it, dict) else {}
                q, code = _whole_positive(it.get("quantity")), it.get("code")
                if q is None:
                    reason = "BAD_QUANTITY"
                elif code not in prods:
                    reason = "UNKNOWN_PRODUCT"
                elif prods[code]["status"] != "ACTIVE":
                    reason = "INACTIVE_PRODUCT"
                elif q > stock[code] - taken.get(code, 0):
                    reason = "NO_STOCK"
                if reason:
                    break
                taken[code] = taken.get(code, 0) + q
                total += q * prods[code]["unit_price"]
            if reason:
                out[rid] = (kind, False, reason, None, None, None, None)
                continue
            for c, q in taken.items():
                stock[c] -= q
            out[rid] = (kind, True, None, oid, total, None, None)
            orders[oid] = {"order_id": oid, "status": "PENDING", "total_amount": total}
            units[oid] = taken
            continue
        oid = None if p is None else _int(p.get("order_id"))
        if p is None:
            reason = "BAD_PAYLOAD"
        elif oid not in orders:
            reason = "UNKNOWN_ORDER"
        else:
            reason = None
        o = orders.get(oid)
        if kind == "PAY":
            if reason is None:
                method, ref = p.get("method"), p.get("reference")
                if o["status"] != "PENDING":
                    reason = "NOT_PENDING"
                elif o["total_amount"] <= 0:
                    reason = "ZERO_TOTAL"
                elif method is None or str(method).strip(" ") == "":
                    reason = "NO_METHOD"
                elif ref is not None and ref in used:
                    reason = "DUPLICATE_REFERENCE"
            if reason:
                out[rid] = (kind, False, reason, oid, None, None, None)
                continue
            if ref is not None:
                used.add(ref)
            if p.get("approved") is True:
                o["status"] = "CONFIRMED"
                out[rid] = (kind, True, None, oid, None, "APPROVED", None)
            else:
                o["status"] = "CANCELLED"
                for c, q in units.get(oid, {}).items():
                    stock[c] += q
                out[rid] = (kind, True, None, oid, None, "REJECTED", None)
        else:
            if reason is None and o["status"] not in ("PENDING", "CONFIRMED"):
                reason = "NOT_CANCELLABLE"
            if reason:
                out[rid] = (kind, False, reason, oid, None, None, 0)
                continue
            o["status"] = "CANCELLED"
            for c, q in units.get(oid, {}).items():
                stock[c] += q
            out[rid] = (kind, True, None, oid, None, None, sum(units.get(oid, {}).values()))
    return out


def _timestamp(v):
    import datetime as dt
    try:
        return dt.datetime.fromisoformat(v) if isinstance(v, str) else None
    except ValueError:
        return None


def _date(v):
    import datetime as dt
    try:
        return dt.date.fromisoformat(v) if isinstance(v, str) else None
    except ValueError:
        return None


def bookings(data_dir: str) -> dict[int, tuple]:
    patients = {r["patient_id"] for r in rows(data_dir, "SELECT patient_id FROM {t}", "patients")}
    doctors = {r["staff_id"] for r in rows(data_dir, "SELECT staff_id FROM {t} WHERE department = 'CLINICAL'",
                                           "staff")}
    held = {(r["doctor_id"], r["starts_at"]) for r in rows(
        data_dir, "SELECT doctor_id, starts_at FROM {t} WHERE status IN ('SCHEDULED', 'CONFIRMED')", "appointments")}
    out = {}
    for rid, p in requests_of(data_dir, "BOOK"):
        if p is None:
            out[rid] = (False, "BAD_PAYLOAD")
            continue
        pid, did, ts = _int(p.get("patient_id")), _int(p.get("doctor_id")), _timestamp(p.get("starts_at"))
        reason = p.get("reason")
        if pid not in patients:
            out[rid] = (False, "UNKNOWN_PATIENT")
        elif did not in doctors:
            out[rid] = (False, "UNKNOWN_DOCTOR")
        elif ts is None:
            out[rid] = (False, "NO_TIME")
        elif reason is None or str(reason).strip(" ") == "":
            out[rid] = (False, "NO_REASON")
        elif (did, ts) in held:
            out[rid] = (False, "SLOT_TAKEN")
        else:
            held.add((did, ts))
            out[rid] = (True, None)
    return out


def treatments(data_dir: str) -> dict[int, tuple]:
    from decimal import ROUND_HALF_UP
    visits = {r["visit_id"] for r in rows(data_dir, "SELECT visit_id FROM {t}", "visits")}
    out = {}
    for rid, p in requests_of(data_dir, "TREAT"):
        if p is None:
            out[rid] = (False, "BAD_PAYLOAD", None, None, None)
            continue
        cost = p.get("cost")
        c = None
        if cost is not None and re.match(r"^[+-]?[0-9]+(\.[0-9]+)?$", str(cost)):
            c = Decimal(str(cost)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            c = c if abs(c) < Decimal("1e8") else None
        desc = p.get("description")
        if _int(p.get("visit_id")) not in visits:
            out[rid] = (False, "UNKNOWN_VISIT", None, None, None)
        elif desc is None or str(desc).strip(" ") == "":
            out[rid] = (False, "NO_DESCRIPTION", None, None, None)
        elif _date(p.get("start_date")) is None:
            out[rid] = (False, "NO_START", None, None, None)
        elif cost is not None and c is None:
            out[rid] = (False, "BAD_AMOUNT", None, None, None)
        else:
            out[rid] = (True, None, _date(p.get("start_date")), _date(p.get("end_date")), c)
    return out


def bank(data_dir: str) -> dict[int, tuple]:
    """TRANSFER and ADJUST together: (kind, accepted, reason) per request."""
    bal = known_accounts(data_dir)
    reqs = sorted([(rid, "TRANSFER", p) for rid, p in requests_of(data_dir, "TRANSFER")]
                  + [(rid, "ADJUST", p) for rid, p in requests_of(data_dir, "ADJUST")])
    out = {}
    for rid, kind, p in reqs:
        if p is None:
            out[rid] = (kind, False, "BAD_PAYLOAD")
        elif kind == "TRANSFER":
            amt, f, t = dec2(p.get("amount")), p.get("from_account"), p.get("to_account")
            if amt is None or amt <= 0:
                out[rid] = (kind, False, "BAD_AMOUNT")
            elif f not in bal or t not in bal:
                out[rid] = (kind, False, "UNKNOWN_ACCOUNT")
            elif bal[f] < amt:
                out[rid] = (kind, False, "INSUFFICIENT_BALANCE")
            else:
                bal[f] -= amt
                bal[t] += amt
                out[rid] = (kind, True, None)
        else:
            a, d = p.get("account"), dec2(p.get("delta"))
            if a not in bal:
                out[rid] = (kind, False, "UNKNOWN_ACCOUNT")
            elif d is None:
                out[rid] = (kind, False, "BAD_AMOUNT")
            elif bal[a] + d < 0:
                out[rid] = (kind, False, "INSUFFICIENT_BALANCE")
            else:
                bal[a] += d
                out[rid] = (kind, True, None)
    return out
