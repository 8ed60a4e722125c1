"""Ordered admission equals applying the requests one at a time."""

from __future__ import annotations

import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tillbook.operators import admission
from tillbook.operators.admission import admit_in_order, levels_after, levels_before_requests

LEG = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("res", T.StringType()),
                    T.StructField("net", T.DecimalType(38, 2)), T.StructField("check", T.DecimalType(38, 2))])
LEVEL = T.StructType([T.StructField("res", T.StringType()), T.StructField("level", T.DecimalType(38, 2))])


def sequential(legs, levels):
    """The specification: requests in id order, each all or nothing."""
    level = {r: Decimal(v) for r, v in levels}
    by_req = {}
    for rid, res, net, check in legs:
        n, c = by_req.setdefault(rid, {}).get(res, (Decimal(0), None))
        c2 = c if check is None else (check if c is None else c + check)
        by_req[rid][res] = (n + net, c2)
    out, after = {}, {}
    for rid in sorted(by_req):
        ok = all(c is None or level.get(r, Decimal(0)) + c >= 0 for r, (_, c) in by_req[rid].items())
        out[rid] = ok
        if ok:
            for r, (n, _) in by_req[rid].items():
                level[r] = level.get(r, Decimal(0)) + n
                after[(rid, r)] = level[r]
    return out, after


def run(spark, legs, levels, block_legs=50_000):
    ldf = spark.createDataFrame(legs, LEG)
    vdf = spark.createDataFrame(levels, LEVEL)
    decided = admit_in_order(ldf, vdf, block_legs=block_legs)
    got = {r["request_id"]: r["accepted"] for r in decided.collect()}
    after = {(r["request_id"], r["res"]): r["level_after"]
             for r in levels_after(ldf, decided, vdf).collect()}
    return got, after, (ldf, vdf, decided)


def test_refusal_frees_stock(spark):
    d = Decimal
    legs = [(1, "p", d(-4), d(-4)), (2, "p", d(-3), d(-3)), (3, "p", d(-1), d(-1))]
    got, after, _ = run(spark, legs, [("p", d(5))])
    assert got == {1: True, 2: False, 3: True}
    assert after == {(1, "p"): d(1), (3, "p"): d(0)}


def test_basket_is_all_or_nothing(spark):
    d = Decimal
    # request 2 needs both products; the second has too little, so neither is taken
    legs = [(1, "a", d(-1), d(-1)), (2, "a", d(-2), d(-2)), (2, "b", d(-5), d(-5)), (3, "a", d(-2), d(-2))]
    got, _, _ = run(spark, legs, [("a", d(3)), ("b", d(4))])
    assert got == {1: True, 2: False, 3: True}


def test_own_debit_before_own_credit(spark):
    d = Decimal
    # a transfer to the same account needs the balance but leaves it unchanged
    legs = [(1, "x", d(-7), d(-7)), (1, "x", d(7), None), (2, "x", d(-5), d(-5)), (2, "x", d(5), None)]
    got, after, _ = run(spark, legs, [("x", d(6))])
    assert got == {1: False, 2: True}
    assert after == {(2, "x"): d(6)}


def test_level_before_probe(spark):
    d = Decimal
    legs = [(1, "p", d(-4), d(-4)), (2, "p", d(-3), d(-3)), (3, "p", d(-1), d(-1))]
    _, _, (ldf, vdf, decided) = run(spark, legs, [("p", d(5))])
    probes = spark.createDataFrame([(1, "p"), (2, "p"), (3, "p")], "request_id long, res string")
    lv = {r["request_id"]: r["level_before"]
          for r in levels_before_requests(probes, decided, ldf, vdf).collect()}
    assert lv == {1: d(5), 2: d(1), 3: d(1)}


leg = st.tuples(st.integers(1, 12), st.sampled_from(["a", "b", "c"]), st.integers(-6, 6), st.booleans())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(leg, min_size=1, max_size=14), st.lists(st.integers(-2, 8), min_size=3, max_size=3),
       st.sampled_from([1, 3, 1000]))
def test_matches_one_at_a_time(spark, raw, start, block_legs):
    """Blocks of one, a few and all requests agree with the specification."""
    legs = [(rid, res, Decimal(n), Decimal(n) if checked else None) for rid, res, n, checked in raw]
    levels = list(zip(["a", "b", "c"], [Decimal(v) for v in start]))
    want, want_after = sequential(legs, levels)
    got, after, _ = run(spark, legs, levels, block_legs)
    assert got == want
    assert after == want_after


def count_rounds(monkeypatch) -> list:
    rounds = []
    decide = admission._decide_round
    monkeypatch.setattr(admission, "_decide_round", lambda *args: rounds.append(1) or decide(*args))
    return rounds


def contested(traffic: int, spacing: int = 1):
    """Made-up transfers among three accounts that are nearly empty all the time."""
    rng, legs = random.Random(7), []
    for request in range(0, traffic * spacing, spacing):
        a, b = rng.sample("xyz", 2) if rng.random() < 0.5 else (rng.choice("xyz"), f"q{request}")
        amount = Decimal(rng.randint(1, 6000)) / 100
        legs += [(request, a, -amount, -amount), (request, b, amount, None)]
    return legs, [(r, Decimal(200)) for r in "xyz"]


def test_rounds_grow_far_more_slowly_than_the_log(spark, monkeypatch):
    rounds, needed = count_rounds(monkeypatch), []
    for traffic in (500, 5000):
        legs, levels = contested(traffic)
        rounds.clear()
        got, _, _ = run(spark, legs, levels, 400)
        assert got == sequential(legs, levels)[0]
        needed.append(len(rounds))
    assert needed[1] <= needed[0] + 4  # 25 blocks instead of 3


def test_rounds_do_not_depend_on_the_spacing_of_ids(spark, monkeypatch):
    rounds, needed = count_rounds(monkeypatch), set()
    for spacing in (1, 60_000):
        legs, levels = contested(300, spacing)
        rounds.clear()
        got, _, _ = run(spark, legs, levels, 100)
        assert got == sequential(legs, levels)[0]
        needed.add(len(rounds))
    assert len(needed) == 1


def test_no_level_rises_above_the_most(spark):
    d = Decimal
    legs = spark.createDataFrame([(1, "p", d(6), d(6)), (2, "p", d(3), d(3)), (3, "p", d(-20), d(-20)), (4, "p", d(4), d(4))], LEG)
    decided = admit_in_order(legs, spark.createDataFrame([("p", d(5))], LEVEL), most=d(10)).collect()
    assert {r.request_id: (r.accepted, r.over) for r in decided} == {
        1: (False, True), 2: (True, False), 3: (False, False), 4: (False, True)}
