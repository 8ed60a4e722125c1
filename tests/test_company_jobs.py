"""Sales of all channels, branch forecasts, substitutes and research visits against plain versions and their laws."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from tillbook.plans import channels, forecast, research, substitutes
from tillbook.sources.tables import Tables


@pytest.fixture(params=["sf001", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def ask(data: str, sql: str) -> list[tuple]:
    names = ("shop_orders", "order_lines", "products", "store_sales", "visits", "patients", "appointments", "staff")
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data}/{name}.parquet')")
    return con.execute(sql).fetchall()


def test_unified_sales_add_up_per_channel(spark, data, tmp_path):
    rows = channels.unified_sales(spark, data, str(tmp_path)).collect()
    assert len({(r.channel, r.source_id, r.position) for r in rows}) == len(rows)
    got = collections.defaultdict(Decimal)
    for r in rows:
        got[r.channel] += r.revenue
    web, = ask(data, "SELECT sum(subtotal) FROM order_lines JOIN shop_orders USING (order_id) "
                     "WHERE status IN ('CONFIRMED', 'SHIPPED') AND quantity > 0")[0]
    till, = ask(data, "SELECT sum(total) FROM (SELECT DISTINCT sale_id, total FROM store_sales WHERE quantity > 0)")[0]
    counter = spark.read.parquet(f"{tmp_path}/counter/orders").agg({"total": "sum"}).first()[0]
    assert dict(got) == {"WEB": web, "TILL": till, "COUNTER": counter}
    assert min(r.position for r in rows if r.channel == "COUNTER") == 1
    assert all(r.customer_id is None for r in rows if r.channel == "COUNTER")


def test_forecast_beats_the_year_before(spark, sf001):
    got = forecast.forecast_branch_sales(spark, sf001).collect()
    real = {(b, m): float(r) for b, m, r in ask(sf001, """
        SELECT branch_id, CAST(date_trunc('month', sale_date) AS DATE), sum(total) FROM (SELECT DISTINCT * FROM store_sales)
        GROUP BY ALL""")}
    branches = {b for b, m in real if b is not None and m < dt.date(2024, 1, 1)}
    months = [dt.date(2024, m, 1) for m in range(1, 13)]
    assert {(r.branch_id, r.month) for r in got} == {(b, m) for b in branches for m in months} and len(got) == 12 * len(branches)
    assert all(r.revenue >= 0 for r in got)
    error = sum(abs(r.revenue - real.get((r.branch_id, r.month), 0)) for r in got)
    before = sum(abs(real.get((b, m.replace(year=2023)), 0) - real.get((b, m), 0)) for b in branches for m in months)
    assert error <= 0.9 * before


def test_forecast_of_made_up_sales(spark):
    """Two branches that sell 10 and 30 a month, doubled each December, from fourteen months of history."""
    ends = [(2022 + (10 + i) // 12, (10 + i) % 12 + 1) for i in range(14)]
    rows = [(b * 100 + i, dt.date(y, m, 28), b, Decimal(b * 10 * (1 + (m == 12)))) for b in (1, 3) for i, (y, m) in enumerate(ends)]
    later = [(999, dt.date(2024, 1, 1), 1, Decimal(10 ** 6)), (998, dt.date(2023, 5, 5), None, Decimal(10 ** 6))]
    schema = "sale_id long, sale_date date, branch_id int, total decimal(12,2)"
    got = {(r.branch_id, r.month.month): r.revenue
           for r in forecast.forecast_branch_sales_of(spark.createDataFrame(rows + rows[:5] + later, schema)).collect()}
    for branch in (1, 3):
        level = 160 * branch / 14
        assert got[branch, 12] == pytest.approx(level * 24 / 13) and got[branch, 1] == pytest.approx(level * 12 / 13)
    assert forecast.forecast_branch_sales_of(spark.createDataFrame([], schema)).count() == 0


def plain_substitutes(appointments, staff) -> dict:
    doctors = {s.staff_id: s for s in staff if s.department == "CLINICAL"}
    held = sorted((a for a in appointments if a.status in ("SCHEDULED", "CONFIRMED")), key=lambda a: a.appointment_id)
    busy = {(a.doctor_id, a.starts_at) for a in held}
    kept, out = set(), {}
    for a in held:
        doctor = doctors.get(a.doctor_id)
        if doctor and doctor.active and (a.doctor_id, a.starts_at) not in kept:
            kept.add((a.doctor_id, a.starts_at))
            continue
        free = [i for i, s in sorted(doctors.items()) if doctor and s.active and s.specialty == doctor.specialty is not None
                and (i, a.starts_at) not in busy]
        out[a.appointment_id] = (a.doctor_id, free[0] if free else None)
        if free:
            busy.add((free[0], a.starts_at))
    return out


def test_substitutes(spark, data, tmp_path):
    tables = Tables(spark, data)
    got = {r[0]: tuple(r)[1:] for r in substitutes.reassign_appointments(spark, data, str(tmp_path)).collect()}
    assert got and got == plain_substitutes(tables.appointments.collect(), tables.staff.collect())
    after = spark.read.parquet(f"{tmp_path}/appointments")
    assert after.count() == tables.appointments.count()
    unsolved = [i for i, (_, new) in got.items() if new is None]
    held = [r for r in after.collect() if r.status in substitutes.HELD and r.appointment_id not in unsolved]
    assert len({(r.doctor_id, r.starts_at) for r in held}) == len(held)
    assert spark.read.parquet(f"{tmp_path}/audit").count() == len(got) - len(unsolved)


@pytest.mark.parametrize("k", [10, 40])
def test_research_visits_hide_patients(spark, data, k):
    visits = ask(data, """SELECT patient_id, year(visit_date), CAST(year(birth_date) // 10 * 10 AS INTEGER), gender, diagnosis, treatment,
                                 medications FROM visits JOIN patients USING (patient_id)""")
    want, left = collections.Counter(), visits
    for shown in (3, 2, 1):
        key = lambda v, shown=shown: (*v[1:1 + shown], *[None] * (3 - shown))
        patients = collections.defaultdict(set)
        for v in left:
            patients[key(v)].add(v[0])
        want.update((*key(v), *v[4:]) for v in left if len(patients[key(v)]) >= k)
        left = [v for v in left if len(patients[key(v)]) < k]
    assert collections.Counter(map(tuple, research.anonymous_visits(spark, data, k).collect())) == want and want
