"""Visits without a follow-up, against a version that compares every visit with every appointment."""

from __future__ import annotations

import datetime
import random

import pytest

from tillbook.plans import clinic


@pytest.mark.parametrize("days", [1, 7, 30])
def test_followups_like_every_pair_compared(spark, days):
    rng = random.Random(days)
    day = lambda: datetime.date(2025, 5, 1) + datetime.timedelta(rng.randrange(150))
    visits = [(i, rng.randrange(6), rng.choice([0, 1, None]), day(), "x") for i in range(300)]
    booked = [(rng.randrange(6), rng.choice([0, 1, None]), datetime.datetime.combine(day(), datetime.time(23, 30)),
               rng.choice(["CANCELLED", "ATTENDED", None])) for _ in range(60)]
    tables = {"visits": spark.createDataFrame(visits, "visit_id long, patient_id long, doctor_id long, visit_date date, diagnosis string"),
              "appointments": spark.createDataFrame(booked, "patient_id long, doctor_id long, starts_at timestamp_ntz, status string")}
    want = [v for v in visits if datetime.date(2025, 6, 1) <= v[3] <= datetime.date(2025, 7, 31) and not any(
        a[0] == v[1] and a[1] == v[2] is not None and a[3] != "CANCELLED" and 0 < (a[2].date() - v[3]).days <= days for a in booked)]
    left = clinic.patient_followups_of(tables, days=days)
    assert sorted(map(tuple, left.collect())) == want and 0 < len(want) < 130
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()
