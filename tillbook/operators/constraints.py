"""Integrity rules evaluated as distributed queries.

Parquet tables do not enforce keys, checks or lengths, so rules are checked
after the fact.  Every checker returns violation rows ``(table, rule, key)``
(plus extra columns where noted) and touches only the columns it needs; the
only shuffles are the ones a rule inherently needs (duplicate detection and
parent lookups), and they carry keys, not whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table", "rule", "key"]


def _key(df: DataFrame) -> Column:
    """A row's key: its first column, as text."""
    return F.col(df.columns[0]).cast("string").alias("key")


def not_null_violations(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per (row, required column that is null); copies count once."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns])
    return (df.select(_key(df), F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule"))
            .select(F.lit(table).alias("table"), "rule", "key")
            .dropDuplicates(VIOLATION_COLUMNS))


def rule_violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Rows whose rule predicate is false; a null (unknown) result passes."""
    flags = F.array(*[F.when(~F.coalesce(pred, F.lit(True)), F.lit(name)) for name, pred in rules.items()])
    return (df.select(_key(df), F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule"))
            .select(F.lit(table).alias("table"), "rule", "key"))


def unique_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` held by two or more rows; nulls never collide.

    Counting is an aggregate with map-side combining, so a value repeated
    by a large share of the rows is summed per task before the shuffle.
    """
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table"), F.lit(column).alias("column"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def foreign_key_violations(child: DataFrame, table: str, column: str, parent: DataFrame,
                           parent_column: str) -> DataFrame:
    """Child rows whose non-null reference has no parent (an anti-join)."""
    keys = parent.select(F.col(parent_column).alias(column))
    return (child.where(F.col(column).isNotNull()).select(_key(child), column)
            .join(keys, column, "left_anti")
            .select(F.lit(table).alias("table"), F.lit(f"fk:{column}").alias("rule"), "key"))


def length_violations(df: DataFrame, table: str, limits: list[tuple[str, int, bool]]) -> DataFrame:
    """Text longer than its limit, for all of a table's ``limits`` (column, characters, exact) in one scan.

    With ``exact`` a shorter text breaks the rule too.
    """
    found = []
    for column, most, exact in limits:
        n = F.length(column)
        found.append(F.when((n != most) if exact else (n > most),
                            F.struct(F.lit(f"length:{column}").alias("rule"), n.cast("int").alias("length"))))
    return (df.select(_key(df), F.explode(F.filter(F.array(*found), lambda x: x.isNotNull())).alias("_f"))
            .select(F.lit(table).alias("table"), "_f.rule", "key", "_f.length"))


def row_violations(df: DataFrame, table: str, broken: list[tuple[str, Column]]) -> DataFrame:
    """All row-level rules of one table in a single scan: (table, rule, key).

    ``broken`` pairs a rule name with a predicate that is true when a row
    breaks it (null counts as not broken).
    """
    flags = F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in broken])
    return (df.select(_key(df), F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule"))
            .select(F.lit(table).alias("table"), "rule", "key"))
