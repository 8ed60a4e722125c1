"""Clinic visits for research, in groups that hide each patient among others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.ranking import materialize
from tillbook.sources.tables import Tables

#: What tells published visits apart, less in every round.
ROUNDS = (["visit_year", "birth_decade", "gender"], ["visit_year", "birth_decade"], ["visit_year"])


def anonymous_visits_of(tables, k: int = 10) -> DataFrame:
    """Visits without anything that could be traced to fewer than ``k`` patients.

    A group of visits with the same year, decade of birth and gender is
    published if it belongs to at least ``k`` patients.  The visits left are
    grouped without the gender, and then by year alone; what is hidden is null.
    Visits that still have too few patients are withheld.
    """
    patients = tables["patients"].select(
        "patient_id", (F.floor(F.year("birth_date") / 10) * 10).cast("int").alias("birth_decade"), "gender")
    left = materialize(tables["visits"].join(patients, "patient_id").select(
        "patient_id", F.year("visit_date").alias("visit_year"), "birth_decade", "gender", "diagnosis", "treatment", "medications"))
    published = []
    for keys in ROUNDS:
        sizes = left.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(F.count_distinct("patient_id").alias("patients"))
        same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
        found = left.join(sizes.where(F.col("patients") >= k), same, "left_semi")
        published.append(found.select(*[F.col(c) if c in keys else F.lit(None).cast(left.schema[c].dataType).alias(c)
                                        for c in ROUNDS[0]], "diagnosis", "treatment", "medications"))
        left = left.join(sizes.where(F.col("patients") < k), same, "left_semi")
    return published[0].unionByName(published[1]).unionByName(published[2])


def anonymous_visits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return anonymous_visits_of(Tables(spark, data_dir), k)
