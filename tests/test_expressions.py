"""Column expressions on values that are easy to misread."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillbook.functions import expressions as ex
from tillbook.plans.sales import employee_search_of
from tillbook.sources.requests import readable


def _values(spark, texts, expression):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("t"))).collect()]


def test_payload_is_one_json_object(spark):
    texts = ['{"a":1}', "{}", '{"a":1} x', '{"a":1}}', '{"a":1}{"b":2}', "{'a':1}", "[1]", '{"a":', "", None]
    assert _values(spark, texts, readable) == [True, True] + [False] * 8


def test_whole_quantities(spark):
    texts = ["2", "2.0", "3000000000", "2.0000001", "0", "-1", "x", None, "9" * 30]
    assert _values(spark, texts, ex.whole_positive_int) == [2, 2, 3_000_000_000, None, None, None, None, None,
                                                            (1 << 63) - 1]


def test_blank_text(spark):
    assert _values(spark, ["", " ", "\t\n", "a", None], ex.blank) == [True, True, True, False, True]


def test_partial_dates_are_no_dates(spark):
    assert [str(v) for v in _values(spark, ["2025-06-01", "2025", "2025-06"], ex.iso_date)] == ["2025-06-01", "None", "None"]
    assert [v is not None for v in _values(spark, ["2025-06-01T10:00:00", "2025-06-01"], ex.iso_timestamp)] == [True, False]


def test_percentages_round_half_up_once(spark):
    rows = spark.createDataFrame([(50_000, 1_000_000_001), (1, 8), (2, 3), (1, 0)], "p long, w long")
    got = [r[0] for r in rows.select(ex.half_up_percent("p", "w")).collect()]
    assert got == [Decimal("0.00"), Decimal("12.50"), Decimal("66.67"), None]


def test_ages_are_truncated_toward_zero(spark):
    births = ["2000-07-01", "2000-07-02", "2004-02-29", "2025-12-31", "2026-07-01", "2027-08-01"]
    ages = _values(spark, births, lambda birth: ex.completed_years(birth.cast("date"), F.lit("2025-07-01").cast("date")))
    assert ages == [25, 24, 21, 0, -1, -2]  # a birth less than a year ahead gives 0


def test_every_staff_criterion_alone(spark):
    staff = spark.createDataFrame([(1, "A", "IT", 10), (2, "B", "SALES", 20), (3, "C", "ADMIN", None)],
                                  "staff_id long, full_name string, department string, salary int")
    found = lambda **given: sorted(r.staff_id for r in employee_search_of({"staff": staff}, **given).collect())
    assert found(staff_id=1) == [1]
    assert found(department="SALES") == [2]
    assert found(department_after="ADMIN") == [1, 2]
    assert found(salary_lo="15") == [2]
    assert found(salary_hi="15") == [1]
    assert found() == [1, 2, 3]
