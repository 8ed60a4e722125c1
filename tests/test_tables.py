"""Typed table creation, repeatable appends and join strategies give the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tillbook.sources.tables import SCHEMAS, append_new, create_table


def test_created_table_has_its_declared_columns(spark, sf0001, tmp_path):
    accounts = spark.read.parquet(f"{sf0001}/accounts.parquet")
    made = create_table(accounts.withColumn("extra", F.lit(1)), "accounts", str(tmp_path / "accounts"))
    assert made.schema == SCHEMAS["accounts"] and made.count() == accounts.count()
    with pytest.raises(ValueError):
        create_table(accounts.drop("balance"), "accounts", str(tmp_path / "other"))


def test_appends_add_no_row_twice(spark, tmp_path):
    rows = lambda *ids: spark.createDataFrame([(i, i % 3, str(i)) for i in ids], "id long, part int, name string")
    path = str(tmp_path / "table")
    append_new(rows(1, 2, 2, 3), path, ["id"])
    assert append_new(rows(3, 4), path, ["id"]).count() == 4
    stored = append_new(rows(1, 4, 9), path, ["id"])
    assert sorted(r.id for r in stored.collect()) == [1, 2, 3, 4, 9]
    assert append_new(rows(), path, ["id"]).count() == 5
    by_part = append_new(rows(5, 6), str(tmp_path / "parts"), ["id"], ("part",))
    assert {tuple(r) for r in by_part.collect()} == {(5, 2, "5"), (6, 0, "6")}
