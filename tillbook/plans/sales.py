"""Staff and store-sales reports.

Store sales may hold re-sent till batches as identical copies, and every report
counts a sale once.  The reports on past sales read the sales history that
``layout.ingest_sales_history`` keeps: name its folder as ``history_dir``, and
only the years and customer buckets that can match are read.  Without it they
read the stored sales and drop copies after their filters.  They never write.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import SUM_MONEY
from tillbook.plans.layout import customer_sales, sales_history
from tillbook.sources.tables import Tables, distinct_sales


def employee_search_of(tables, staff_id: int | None = None, department: str | None = None,
                       department_after: str | None = None, salary_lo: str | None = None,
                       salary_hi: str | None = None) -> DataFrame:
    """Staff matching every given criterion (each optional, combined with AND)."""
    s = tables["staff"]
    cond = F.lit(True)
    if staff_id is not None:
        cond = cond & (F.col("staff_id") == staff_id)
    if department is not None:
        cond = cond & (F.col("department") == department)
    if department_after is not None:
        cond = cond & (F.col("department") > department_after)
    if salary_lo is not None:
        cond = cond & (F.col("salary") >= F.lit(salary_lo).cast("decimal(10,2)"))
    if salary_hi is not None:
        cond = cond & (F.col("salary") <= F.lit(salary_hi).cast("decimal(10,2)"))
    return s.where(cond).select("staff_id", "full_name", "department", "salary")


def employee_search(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return employee_search_of(Tables(spark, data_dir), **params)


EMPLOYEE_SEARCH_SQL = """
SELECT staff_id, full_name, department, salary FROM staff
"""


def top_sellers_of(tables, since: str = "2024-01-01", k: int = 10) -> DataFrame:
    """The ``k`` sellers with most sales rows since a date, ties by staff_id."""
    sales = _sales_between(tables["store_sales"], since, None).select("sale_id", "seller_id")
    counts = sales.groupBy("seller_id").agg(F.count(F.lit(1)).alias("sales"))
    s = tables["staff"].select(F.col("staff_id"), "full_name")
    scored = counts.join(s, counts.seller_id == s.staff_id).select("staff_id", "full_name", "sales")
    order = [F.col("sales").desc(), F.col("staff_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("seller_rank", F.row_number().over(Window.orderBy(*order)))


def top_sellers(spark: SparkSession, data_dir: str, history_dir: str | None = None, **params) -> DataFrame:
    return top_sellers_of(_history(spark, data_dir, history_dir), **params)


TOP_SELLERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM store_sales WHERE sale_date >= DATE '2024-01-01'),
c AS (SELECT s.staff_id, s.full_name, COUNT(*) AS sales FROM d JOIN staff s ON s.staff_id = d.seller_id
      GROUP BY s.staff_id, s.full_name)
SELECT * FROM (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY sales DESC, staff_id) AS INTEGER) AS seller_rank FROM c)
WHERE seller_rank <= 10
"""


def _sales_between(sales: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Distinct sales with lo <= sale_date <= hi (either end open when None).

    In the sales history, which has ``sale_year`` and no copies, the range is
    also put on the year, so only the directories that can match are read.
    """
    for day, within in ((lo, operator.ge), (hi, operator.le)):
        if day is not None:
            sales = sales.where(within(F.col("sale_date"), F.lit(day).cast("date")))
            if "sale_year" in sales.columns:
                sales = sales.where(within(F.col("sale_year"), F.year(F.lit(day).cast("date"))))
    return sales.drop("sale_year", "bucket") if "sale_year" in sales.columns else distinct_sales(sales)


def _history(spark: SparkSession, data_dir: str, history_dir: str | None) -> dict[str, DataFrame]:
    """The tables of the sales reports, with the sales history as store_sales where there is one."""
    tables = Tables(spark, data_dir)
    return {"staff": tables.staff,
            "store_sales": sales_history(spark, history_dir) if history_dir else tables.store_sales}


def sales_period_summary_of(tables, lo: str = "2024-06-01", hi: str = "2024-08-31") -> DataFrame:
    """Count, mean total, first and last date of sales in [lo, hi]; one row."""
    sales = _sales_between(tables["store_sales"], lo, hi).select("sale_id", "sale_date", "total")
    return sales.agg(F.count(F.lit(1)).alias("sales"),
                     F.avg("total").cast("decimal(16,6)").alias("avg_total"),
                     F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"))


def sales_period_summary(spark: SparkSession, data_dir: str, history_dir: str | None = None, **params) -> DataFrame:
    return sales_period_summary_of(_history(spark, data_dir, history_dir), **params)


SALES_PERIOD_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM store_sales WHERE sale_date BETWEEN DATE '2024-06-01' AND DATE '2024-08-31')
SELECT COUNT(*) AS sales, CAST(SUM(total) AS DOUBLE) / COUNT(total) AS avg_total,
       MIN(sale_date) AS first_date, MAX(sale_date) AS last_date FROM d
"""


def customer_recent_sales_of(tables, customer_id: int = 1, since: str = "2024-01-01", k: int = 100) -> DataFrame:
    """A customer's ``k`` latest distinct sales since a date, all columns."""
    sales = tables["store_sales"]
    own = customer_sales(sales, customer_id) if "bucket" in sales.columns else sales.where(F.col("customer_id") == customer_id)
    sales = _sales_between(own, since, None)
    return sales.orderBy(F.col("sale_date").desc(), F.col("sale_id").desc()).limit(k)


def customer_recent_sales(spark: SparkSession, data_dir: str, history_dir: str | None = None, **params) -> DataFrame:
    return customer_recent_sales_of(_history(spark, data_dir, history_dir), **params)


CUSTOMER_RECENT_SALES_SQL = """
SELECT DISTINCT * FROM store_sales WHERE customer_id = 1 AND sale_date >= DATE '2024-01-01'
ORDER BY sale_date DESC, sale_id DESC LIMIT 100
"""


def branch_sales_on_day_of(tables, day: str = "2024-12-24") -> DataFrame:
    """Sales total and count per branch on one day, largest first."""
    sales = _sales_between(tables["store_sales"], day, day).select("sale_id", "branch_id", "total")
    return (sales.groupBy("branch_id")
            .agg(F.sum("total").cast(SUM_MONEY).alias("total_sales"), F.count(F.lit(1)).alias("sales"))
            .orderBy(F.col("total_sales").desc(), F.col("branch_id").asc_nulls_last()))


def branch_sales_on_day(spark: SparkSession, data_dir: str, history_dir: str | None = None, **params) -> DataFrame:
    return branch_sales_on_day_of(_history(spark, data_dir, history_dir), **params)


BRANCH_SALES_ON_DAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM store_sales WHERE sale_date = DATE '2024-12-24')
SELECT branch_id, CAST(SUM(total) AS DECIMAL(38,2)) AS total_sales, COUNT(*) AS sales FROM d GROUP BY branch_id
"""


def customer_rfm_of(tables, as_of: str = "2025-01-01") -> DataFrame:
    """Per till customer: days since the last purchase, distinct purchases and spend.

    One aggregate per customer with map-side combining, so the walk-in
    customer (a tenth of all sales) is summed per task before the shuffle.
    Copies of re-sent sales count once.
    """
    s = distinct_sales(tables["store_sales"].select("sale_id", "customer_id", "sale_date", "total"))
    return (s.groupBy("customer_id")
            .agg(F.max("sale_date").alias("last_sale"), F.count(F.lit(1)).alias("purchases"),
                 F.sum("total").cast(SUM_MONEY).alias("spend"))
            .select("customer_id", "last_sale",
                    F.datediff(F.lit(as_of).cast("date"), F.col("last_sale")).alias("recency_days"),
                    "purchases", "spend"))


def customer_rfm(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return customer_rfm_of(Tables(spark, data_dir), **params)


CUSTOMER_RFM_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, sale_date, total FROM store_sales)
SELECT customer_id, MAX(sale_date) AS last_sale,
       CAST(date_diff('day', MAX(sale_date), DATE '2025-01-01') AS INTEGER) AS recency_days,
       COUNT(*) AS purchases, CAST(SUM(total) AS DECIMAL(38,2)) AS spend
FROM s GROUP BY customer_id
"""


def seller_month_top_of(tables, n: int = 3) -> DataFrame:
    """Per month the ``n`` sellers with most distinct sales, ties by staff id.

    Sales are counted per (month, seller) first; the per-month limit then
    runs as a window group limit over those counts, not over sales.
    """
    s = distinct_sales(tables["store_sales"].where(F.col("seller_id").isNotNull())
                       .select("sale_id", "sale_date", "seller_id"))
    counts = (s.groupBy(F.trunc("sale_date", "month").alias("month"), "seller_id")
              .agg(F.count(F.lit(1)).alias("sales")))
    w = Window.partitionBy("month").orderBy(F.col("sales").desc(), F.col("seller_id"))
    return (counts.withColumn("month_rank", F.row_number().over(w)).where(F.col("month_rank") <= n)
            .select("month", "seller_id", "sales", "month_rank"))


def seller_month_top(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return seller_month_top_of(Tables(spark, data_dir), **params)


SELLER_MONTH_TOP_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, seller_id FROM store_sales WHERE seller_id IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, seller_id, COUNT(*) AS sales FROM s GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY sales DESC, seller_id) AS INTEGER)
               AS month_rank FROM c) WHERE month_rank <= 3
"""
