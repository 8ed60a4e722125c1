"""Cross-table consistency reports: payments against orders, clinic slots, till loads.

These look for states the shop, clinic and tills should never reach: a
confirmed order nobody paid for, a cancelled order with an approved payment,
a doctor holding two live appointments at one time, a till batch loaded
months after the sale.  Each is an aggregate per entity with map-side
combining, so the walk-in customer or a busy doctor costs one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import SUM_MONEY, half_up_percent, month_start
from tillbook.sources.tables import Tables, distinct_sales

PAID_STATUSES = ("CONFIRMED", "SHIPPED")


def payment_reconciliation_of(tables) -> DataFrame:
    """Orders whose payments disagree with their status or total.

    Issues, first that applies: PAID_BUT_CANCELLED (cancelled with an
    approved payment), UNPAID (confirmed or shipped without one),
    PAID_TWICE (more than one approved payment), AMOUNT_MISMATCH (the
    approved amount differs from the order total).
    """
    pays = (tables["payments"].where(F.col("status") == "APPROVED").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("approved_payments"),
                 F.sum("amount").cast(SUM_MONEY).alias("approved_amount")))
    o = tables["shop_orders"].select("order_id", "customer_id", "status", "total_amount")
    j = o.join(pays, "order_id", "left").withColumn("approved_payments",
                                                    F.coalesce("approved_payments", F.lit(0)).cast("bigint"))
    issue = (F.when((F.col("status") == "CANCELLED") & (F.col("approved_payments") > 0), "PAID_BUT_CANCELLED")
             .when(F.col("status").isin(*PAID_STATUSES) & (F.col("approved_payments") == 0), "UNPAID")
             .when(F.col("approved_payments") > 1, "PAID_TWICE")
             .when((F.col("approved_payments") == 1) & (F.col("approved_amount") != F.col("total_amount")),
                   "AMOUNT_MISMATCH"))
    return (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("order_id", "customer_id", "status", "total_amount", "approved_payments", "approved_amount",
                    "issue"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_reconciliation_of(Tables(spark, data_dir))


PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT order_id, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(38,2)) AS amt
           FROM payments WHERE status = 'APPROVED' GROUP BY order_id),
j AS (SELECT o.order_id, o.customer_id, o.status, o.total_amount, COALESCE(p.n, 0) AS approved_payments,
             p.amt AS approved_amount FROM shop_orders o LEFT JOIN p ON p.order_id = o.order_id),
k AS (SELECT *, CASE WHEN status = 'CANCELLED' AND approved_payments > 0 THEN 'PAID_BUT_CANCELLED'
                     WHEN status IN ('CONFIRMED', 'SHIPPED') AND approved_payments = 0 THEN 'UNPAID'
                     WHEN approved_payments > 1 THEN 'PAID_TWICE'
                     WHEN approved_payments = 1 AND approved_amount <> total_amount THEN 'AMOUNT_MISMATCH' END AS issue
      FROM j)
SELECT * FROM k WHERE issue IS NOT NULL
"""


def branch_month_sales_of(tables) -> DataFrame:
    """Per branch and month: distinct sales, units, revenue and share of the month's revenue.

    The share's denominator is a window per month over the already
    aggregated rows (at most one row per branch), never over sales.
    """
    s = distinct_sales(tables["store_sales"].select("sale_id", "sale_date", "branch_id", "quantity", "total"))
    g = (s.groupBy("branch_id", month_start("sale_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("bigint").alias("units"),
              F.sum("total").cast(SUM_MONEY).alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    cents = (F.col("revenue") * 100).cast("decimal(38,0)")
    return (g.withColumn("_month_cents", (month_total * 100).cast("decimal(38,0)"))
            .select("branch_id", "month", "sales", "units", "revenue",
                    half_up_percent(cents, "_month_cents").alias("revenue_share_pct")))


def branch_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return branch_month_sales_of(Tables(spark, data_dir))


BRANCH_MONTH_SALES_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, branch_id, quantity, total FROM store_sales),
g AS (SELECT branch_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, COUNT(*) AS sales,
             CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
      FROM s GROUP BY 1, 2),
t AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS c, CAST(SUM(revenue) OVER (PARTITION BY month) * 100 AS HUGEINT) AS d
      FROM g)
SELECT branch_id, month, sales, units, revenue,
       CASE WHEN d = 0 THEN NULL ELSE CAST(((20000 * c + d) // (2 * d)) / 100.0 AS DECIMAL(5,2)) END AS revenue_share_pct
FROM t
"""


def doctor_double_bookings_of(tables) -> DataFrame:
    """Doctor time slots held by more than one scheduled or confirmed appointment."""
    a = tables["appointments"].where(F.col("status").isin("SCHEDULED", "CONFIRMED"))
    return (a.groupBy("doctor_id", "starts_at")
            .agg(F.count(F.lit(1)).alias("appointments"), F.min("appointment_id").alias("first_appointment_id"),
                 F.max("appointment_id").alias("last_appointment_id"))
            .where(F.col("appointments") > 1))


def doctor_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return doctor_double_bookings_of(Tables(spark, data_dir))


DOCTOR_DOUBLE_BOOKINGS_SQL = """
SELECT doctor_id, starts_at, COUNT(*) AS appointments, MIN(appointment_id) AS first_appointment_id,
       MAX(appointment_id) AS last_appointment_id
FROM appointments WHERE status IN ('SCHEDULED', 'CONFIRMED')
GROUP BY doctor_id, starts_at HAVING COUNT(*) > 1
"""


def late_till_loads_of(tables, days: int = 30) -> DataFrame:
    """Per branch and load month: distinct sales loaded more than ``days`` after their sale date."""
    s = distinct_sales(tables["store_sales"].select("sale_id", "sale_date", "branch_id", "created_at"))
    lag = F.datediff(F.to_date("created_at"), F.col("sale_date"))
    late = s.where(lag > days)
    return (late.groupBy("branch_id", month_start("created_at").alias("load_month"))
            .agg(F.count(F.lit(1)).alias("late_sales"), F.max(lag).alias("max_days_late"),
                 F.min("sale_date").alias("oldest_sale_date")))


def late_till_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_till_loads_of(Tables(spark, data_dir))


LATE_TILL_LOADS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, branch_id, created_at FROM store_sales),
l AS (SELECT *, date_diff('day', sale_date, CAST(created_at AS DATE)) AS lag FROM s)
SELECT branch_id, CAST(date_trunc('month', created_at) AS DATE) AS load_month, COUNT(*) AS late_sales,
       MAX(lag) AS max_days_late, MIN(sale_date) AS oldest_sale_date
FROM l WHERE lag > 30 GROUP BY 1, 2
"""
