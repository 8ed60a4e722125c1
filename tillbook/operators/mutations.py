"""Row changes on immutable tables, expressed as new DataFrames.

Parquet tables are never updated in place.  A change is computed as the rows
whose values become different, checked against the table's rules, and only then
put in place of the old rows in a new table.  Every right-hand side sees the
old row, as in SQL ``UPDATE``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ranking import materialize


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add the columns ``df`` does not have, with their default values.

    A column that is present keeps its values, nulls included: a default
    fills an omitted column, never an explicit null.
    """
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def update_where(df: DataFrame, predicate: Column, sets: dict[str, Column]) -> DataFrame:
    """The rows that ``UPDATE df SET c = expr ... WHERE predicate`` gives other values, with these values.

    A null predicate leaves the row unchanged.  New values keep the type of
    their expression, so a rule can still test one that doesn't fit its
    column; :func:`replace_rows` puts the rows in place.
    """
    differs = reduce(or_, [~F.col(c).eqNullSafe(value) for c, value in sets.items()])
    return df.where(predicate & differs).select(*[sets[c].alias(c) if c in sets else F.col(c) for c in df.columns])


def replace_rows(df: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``df`` with the rows of ``changed`` in place of those that have the same key."""
    fitted = changed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.join(changed.select(key), key, "left_anti").select(*df.columns).unionByName(fitted)


def update_from(df: DataFrame, source: DataFrame, keys: list[str], sets: dict[str, Callable[[Column], Column]],
                aggregates: dict[str, Column]) -> DataFrame:
    """``UPDATE df SET ... FROM source`` with the source aggregated per key first.

    ``aggregates`` names per-key aggregates of ``source`` (for example the
    summed quantity of each product over all lines of an order); ``sets``
    maps a target column to a function of the aggregate row giving its new
    value.  Aggregating first means a key that occurs on several source
    rows is applied once with all of them, not once with an arbitrary one.
    Rows without a source match keep their values.
    """
    agg = source.groupBy(*keys).agg(*[e.alias(f"_src_{n}") for n, e in aggregates.items()]) \
        .withColumn("_src_hit", F.lit(True))
    joined = df.join(agg, keys, "left")
    src = {n: F.col(f"_src_{n}") for n in aggregates}
    out = []
    for c in df.columns:
        if c in sets:
            out.append(F.when(F.col("_src_hit"), sets[c](src)).otherwise(F.col(c))
                       .cast(df.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


class Stage(NamedTuple):
    """One change of a table that may be undone.

    ``change`` gives the changed rows from the tables as they are then, and
    ``broken`` those of them that break a rule, named in the column ``rule``,
    from the changed rows and the table before the change.
    """
    name: str
    table: str
    key: str
    change: Callable[[Mapping[str, DataFrame]], DataFrame]
    broken: Callable[[DataFrame, DataFrame], DataFrame]


class StageResult(NamedTuple):
    name: str
    changed_rows: int
    breaking_rows: int
    breaking: DataFrame


def staged_apply(tables: Mapping[str, DataFrame], stages: list[Stage]) -> tuple[dict[str, DataFrame], list[StageResult]]:
    """Apply ``stages`` in order; one with a row that breaks a rule is undone whole, the others stay.

    Only changed rows are written between stages, never whole tables.  Returns
    the tables with the changes of all stages that were kept, and what each
    stage did.
    """
    state, results = dict(tables), []
    for stage in stages:
        changed = materialize(stage.change(state))
        breaking = materialize(stage.broken(changed, state[stage.table]))
        results.append(StageResult(stage.name, changed.count(), breaking.count(), breaking))
        if not results[-1].breaking_rows:
            state[stage.table] = replace_rows(state[stage.table], changed, stage.key)
    return state, results
