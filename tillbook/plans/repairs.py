"""Repairs of shop data in stages, each of which lands whole or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.expressions import SUM_MONEY
from tillbook.operators.mutations import Stage, staged_apply, update_where
from tillbook.session import run_dir
from tillbook.sources.tables import Tables, create_table

REPAIRED = ("order_lines", "shop_orders", "customers")


def _breaks(rule: str, holds: str):
    """The changed rows for which the SQL condition ``holds`` isn't true."""
    return lambda changed, _: changed.where(f"not coalesce({holds}, false)").withColumn("rule", F.lit(rule))


def _subtotals(tables) -> DataFrame:
    return update_where(tables["order_lines"], F.col("quantity") > 0,
                        {"subtotal": (F.col("quantity") * F.col("unit_price")).cast(SUM_MONEY)})


def _totals(tables) -> DataFrame:
    lines = tables["order_lines"].groupBy("order_id").agg(F.sum("subtotal").cast(SUM_MONEY).alias("_sum"))
    orders = tables["shop_orders"]
    return update_where(orders.join(lines, "order_id", "left"), F.lit(True),
                        {"total_amount": F.coalesce("_sum", F.lit(0).cast(SUM_MONEY))}).select(*orders.columns)


def _shared_emails(changed: DataFrame, customers: DataFrame) -> DataFrame:
    """Changed customers whose new email another customer has, unchanged or changed alike."""
    unchanged = customers.join(changed.select("customer_id"), "customer_id", "left_anti").select("email")
    holders = (unchanged.join(changed.select("email").distinct(), "email", "left_semi").unionByName(changed.select("email"))
               .groupBy("email").agg(F.count(F.lit(1)).alias("_holders")).where("_holders > 1"))
    return changed.join(holders, "email", "left_semi").select(*changed.columns).withColumn("rule", F.lit("email_unique"))


STAGES = [
    Stage("SUBTOTALS", "order_lines", "line_id", _subtotals, _breaks("subtotal_fits", "subtotal between 0 and 9999999999.99")),
    Stage("TOTALS", "shop_orders", "order_id", _totals, _breaks("total_fits", "total_amount between 0 and 9999999999.99")),
    Stage("STATUSES", "shop_orders", "order_id",
          lambda tables: update_where(tables["shop_orders"], F.lit(True), {"status": F.upper(F.trim("status"))}),
          _breaks("status_valid", "status in ('PENDING', 'CONFIRMED', 'SHIPPED', 'CANCELLED')")),
    Stage("EMAILS", "customers", "customer_id",
          lambda tables: update_where(tables["customers"], F.lit(True), {"email": F.lower(F.trim("email"))}), _shared_emails),
]


def staged_repairs_of(tables, out_dir: str) -> DataFrame:
    """Repair line subtotals, order totals, order statuses and customer emails, in this order.

    Each stage sees what the kept stages before it changed.  A stage that
    leaves a changed row breaking a rule is undone whole.  Writes the repaired
    tables and, per undone stage, its breaking rows with their rule
    (``undone_<stage>``) below ``out_dir``; returns one row per stage.
    """
    spark = tables["customers"].sparkSession
    repaired, results = staged_apply({name: tables[name] for name in REPAIRED}, STAGES)
    for name, rows in repaired.items():
        create_table(rows, name, f"{out_dir}/{name}")
    for result in results:
        if result.breaking_rows:
            result.breaking.write.mode("errorifexists").parquet(f"{out_dir}/undone_{result.name.lower()}")
    return spark.createDataFrame([(r.name, r.changed_rows, r.breaking_rows, not r.breaking_rows) for r in results],
                                 "stage string, changed_rows bigint, breaking_rows bigint, kept boolean")


def staged_repairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return staged_repairs_of(Tables(spark, data_dir), out_dir or run_dir(spark, "staged_repairs"))
