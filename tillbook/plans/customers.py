"""Customers that were registered more than once, and when customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.mutations import update_from
from tillbook.operators.ranking import materialize
from tillbook.session import run_dir
from tillbook.sources.tables import Tables

WALK_IN = 1  # the tills' customer for sales to nobody in particular


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_id) of customers whose email a smaller customer_id has too.

    Emails are compared without white space at the ends and without letter
    case; a null or blank one matches nobody.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    named = customers.select("customer_id", email.alias("email")).where("email <> ''")
    kept = named.groupBy("email").agg(F.min("customer_id").alias("kept_id"), F.max("customer_id").alias("last"))
    doubles = named.join(kept.where("last > kept_id"), "email").where("customer_id > kept_id")
    return doubles.groupBy("customer_id").agg(F.min("kept_id").alias("kept_id"))


def merge_duplicate_customers_of(tables, out_dir: str) -> DataFrame:
    """Merge customers who share an email into the one with the smallest id.

    Writes the customers kept, and the shop orders and till sales with the
    kept customer's id, below ``out_dir``; returns one row per customer merged
    away with the orders and distinct sales that moved.
    """
    merged = materialize(duplicate_customers(tables["customers"]))
    (tables["customers"].join(merged, "customer_id", "left_anti")
     .write.mode("errorifexists").parquet(f"{out_dir}/customers"))
    moved = merged
    for name, key, count in (("shop_orders", "order_id", F.count(F.lit(1))),
                             ("store_sales", "sale_id", F.count_distinct("sale_id"))):
        table = tables[name]
        update_from(table, merged, ["customer_id"], {"customer_id": lambda to: to["kept"]}, {"kept": F.min("kept_id")}) \
            .select(*table.columns).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        counts = (table.select("customer_id", key).join(merged.select("customer_id"), "customer_id", "left_semi")
                  .groupBy("customer_id").agg(count.alias(name)))
        moved = moved.join(counts, "customer_id", "left")
    return moved.select("customer_id", "kept_id", F.coalesce("shop_orders", F.lit(0)).alias("moved_orders"),
                        F.coalesce("store_sales", F.lit(0)).alias("moved_sales"))


def merge_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return merge_duplicate_customers_of(Tables(spark, data_dir), out_dir or run_dir(spark, "merge_duplicate_customers"))


MERGE_DUPLICATE_CUSTOMERS_SQL = r"""
WITH e AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM customers),
k AS (SELECT email, MIN(customer_id) AS kept_id FROM e WHERE email <> '' GROUP BY email),
m AS (SELECT customer_id, MIN(kept_id) AS kept_id FROM e JOIN k USING (email) WHERE customer_id > kept_id GROUP BY 1)
SELECT customer_id, kept_id,
       (SELECT COUNT(*) FROM shop_orders o WHERE o.customer_id = m.customer_id) AS moved_orders,
       (SELECT COUNT(DISTINCT sale_id) FROM store_sales s WHERE s.customer_id = m.customer_id) AS moved_sales
FROM m
"""


def customer_retention_of(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and month after it: how many of those customers bought again.

    A customer is reduced to the set of months with a purchase in one shuffle,
    so re-sent sales don't count and all later steps work on months.
    """
    months = (sales.where((F.col("customer_id") != WALK_IN) & F.col("sale_date").isNotNull()).groupBy("customer_id")
              .agg(F.collect_set(F.trunc("sale_date", "month")).alias("months")))
    bought = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = bought.groupBy("cohort_month", after.alias("months_after")).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.max("buyers").over(Window.partitionBy("cohort_month"))  # all of them bought in the first month
    return (counts.withColumn("cohort_size", size)
            .select("cohort_month", "months_after", "cohort_size", "buyers",
                    (F.col("buyers") / F.col("cohort_size")).alias("retention")))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention_of(Tables(spark, data_dir).store_sales)


CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM store_sales
           WHERE customer_id <> 1 AND sale_date IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, cohort_size,
       COUNT(*) AS buyers, COUNT(*) / cohort_size AS retention
FROM m JOIN f USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""
