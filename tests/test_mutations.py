"""Updates, defaults and change sets on small tables built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillbook.operators import mutations as m

ACCOUNTS = "account_number string, balance decimal(12,2)"


def _accounts(spark):
    return spark.createDataFrame([("A", Decimal("8900.00")), ("B", Decimal("100.00")), ("C", None)], ACCOUNTS)


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, None)], "id int, status string")
    out = m.apply_defaults(df, {"status": F.lit("PENDING"), "total": F.lit(0).cast("decimal(12,2)")})
    assert out.collect()[0].asDict() == {"id": 1, "status": None, "total": Decimal("0.00")}


def test_update_sees_old_values(spark):
    df = spark.createDataFrame([(1, 5, 10), (2, 7, 20), (3, 9, 9), (None, 1, 2)], "id int, a int, b int")
    changed = m.update_where(df, F.col("id") != 2, {"a": F.col("b"), "b": F.col("a")})
    assert [tuple(r) for r in changed.collect()] == [(1, 10, 5)]  # the third row's values stay the same
    assert sorted(map(tuple, m.replace_rows(df, changed, "id").collect()), key=str) == [(1, 10, 5), (2, 7, 20), (3, 9, 9), (None, 1, 2)]


def test_update_from_sums_repeated_keys(spark):
    stock = spark.createDataFrame([("P1", 5), ("P2", 1)], "code string, stock int")
    lines = spark.createDataFrame([("P1", 2), ("P1", 3)], "code string, qty int")
    out = m.update_from(stock, lines, ["code"], {"stock": lambda s: F.col("stock") + s["qty"]},
                        {"qty": F.sum("qty")})
    assert dict(tuple(r) for r in out.collect()) == {"P1": 10, "P2": 1}


def test_failed_stage_is_undone_and_others_stay(spark):
    def take(name, account, amount):
        return m.Stage(name, "accounts", "account_number", lambda tables: m.update_where(
            tables["accounts"], F.col("account_number") == account, {"balance": F.col("balance") - amount}),
            lambda changed, _: changed.where("balance < 0").withColumn("rule", F.lit("balance_nonnegative")))

    tables, results = m.staged_apply({"accounts": _accounts(spark)}, [
        take("first", "A", 200), take("second", "B", 500), take("third", "A", 500), take("none", "C", 1)])
    assert [(r.changed_rows, r.breaking_rows) for r in results] == [(1, 0), (1, 1), (1, 0), (0, 0)]
    assert results[1].breaking.first().asDict() == {"account_number": "B", "balance": Decimal("-400.00"), "rule": "balance_nonnegative"}
    assert {r[0]: r[1] for r in tables["accounts"].collect()} == {"A": Decimal("8200.00"), "B": Decimal("100.00"), "C": None}
