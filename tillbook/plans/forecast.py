"""Monthly revenue forecasts for the tills' branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.ranking import materialize
from tillbook.sources.tables import Tables, distinct_sales

LEVEL_MONTHS = 24


def forecast_branch_sales_of(sales: DataFrame, start: str = "2024-01-01") -> DataFrame:
    """branch_id, month and forecast revenue of every branch for the twelve months from ``start``.

    A branch's level is its mean monthly revenue over the last two years of
    history, or since the first sale if that is later.  It is multiplied by how much
    each calendar month of all branches together lies above or below an average
    month: single branches are too noisy to show a season of their own.  Only
    sales before ``start`` count, re-sent copies once, and sales without a branch not at all.
    """
    first = F.lit(start).cast("date")
    monthly = materialize(
        distinct_sales(sales.where((F.col("sale_date") < first) & F.col("branch_id").isNotNull()))
        .groupBy("branch_id", F.months_between(first, F.trunc("sale_date", "month")).cast("int").alias("age"))
        .agg(F.sum("total").cast("double").alias("revenue")))
    months = monthly.agg(F.max("age")).first()[0] or 1
    whole = max(months // 12, 1) * 12  # the season comes from whole years, so that every calendar month counts equally often
    season = {(-age) % 12: revenue for age, revenue in  # at most twelve rows
              monthly.where(F.col("age") <= whole).groupBy(((F.col("age") - 1) % 12 + 1).alias("age"))
              .agg(F.sum("revenue")).collect()}
    total = sum(season.values())
    shares = F.array(*[F.lit(max(12 * season.get(ahead, 0.0) / total, 0.0) if total > 0 else 0.0) for ahead in range(12)])
    recent = F.sum(F.when(F.col("age") <= LEVEL_MONTHS, F.col("revenue")).otherwise(0.0)) / min(months, LEVEL_MONTHS)
    return (monthly.groupBy("branch_id").agg(F.greatest(recent, F.lit(0.0)).alias("level"))
            .select("branch_id", "level", F.posexplode(shares).alias("ahead", "share"))
            .select("branch_id", F.add_months(first, F.col("ahead")).alias("month"), (F.col("level") * F.col("share")).alias("revenue")))


def forecast_branch_sales(spark: SparkSession, data_dir: str, start: str = "2024-01-01") -> DataFrame:
    return forecast_branch_sales_of(Tables(spark, data_dir).store_sales, start)
