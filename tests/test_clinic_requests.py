"""Clinic request jobs equal the one-at-a-time model, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests import request_model as model
from tillbook.plans import clinic_requests as cr


@pytest.fixture(params=["sf001", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_bookings(spark, data, tmp_path):
    res = cr.book_appointments(spark, data, str(tmp_path)).collect()
    assert {r["request_id"]: (r["accepted"], r["reason"]) for r in res} == model.bookings(data)
    ids = [r["appointment_id"] for r in res if r["accepted"]]
    assert len(ids) == len(set(ids)) and all(i is not None for i in ids)
    audit = spark.read.parquet(f"{tmp_path}/audit")
    assert audit.count() == len(ids)
    added = spark.read.parquet(f"{tmp_path}/appointments_added")
    assert sorted(r["appointment_id"] for r in added.collect()) == sorted(ids)
    assert added.where("status <> 'SCHEDULED' OR duration_min <> 30").count() == 0


def test_treatments(spark, data, tmp_path):
    res = cr.register_treatments(spark, data, str(tmp_path)).collect()
    got = {r["request_id"]: (r["accepted"], r["reason"], r["start_date"], r["end_date"], r["cost"]) for r in res}
    assert got == model.treatments(data)
    audit = spark.read.parquet(f"{tmp_path}/audit")
    accepted = [r for r in res if r["accepted"]]
    assert audit.count() == len(accepted)
    assert audit.where("detail IS NULL").count() == sum(1 for r in accepted if r["cost"] is None)
