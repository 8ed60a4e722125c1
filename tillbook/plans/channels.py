"""The sold lines of web shop, tills and counters as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.expressions import SUM_MONEY
from tillbook.plans.counter import book_counter_orders_of
from tillbook.session import run_dir
from tillbook.sources.tables import Tables, distinct_sales

SOLD = ("CONFIRMED", "SHIPPED")
COLUMNS = ["channel", "source_id", "position", "sold_on", "customer_id", "product_id", "quantity", "revenue"]


def _lines(rows: DataFrame, channel: str, **columns) -> DataFrame:
    """The sold lines of one channel in the common columns."""
    types = {"source_id": "bigint", "position": "int", "sold_on": "date", "customer_id": "bigint", "product_id": "bigint",
             "quantity": "int", "revenue": SUM_MONEY}
    values = {"channel": F.lit(channel), "position": F.lit(1), "quantity": F.col("quantity")} | columns
    return rows.where("quantity > 0").select(*[values[c].cast(types.get(c, "string")).alias(c) for c in COLUMNS])


def unified_sales_of(tables, counter_orders: DataFrame, out_dir: str) -> DataFrame:
    """One row per sold line of every channel, written below ``out_dir`` by year of sale.

    Web lines belong to confirmed or shipped orders, till sales count once
    however often they were sent, and counter items come from the orders that
    could be booked.  A line stays when its customer or product is unknown.
    """
    orders = tables["shop_orders"].where(F.col("status").isin(*SOLD)).select("order_id", "customer_id", "ordered_at")
    products = tables["products"].groupBy("product_code").agg(F.min("product_id").alias("product_id"))
    web = tables["order_lines"].join(orders, "order_id").join(products, "product_code", "left")
    book_counter_orders_of(counter_orders, tables["products"], f"{out_dir}/counter")
    spark = counter_orders.sparkSession
    booked = spark.read.parquet(f"{out_dir}/counter/order_lines").join(
        spark.read.parquet(f"{out_dir}/counter/orders").select("counter_order_id", "placed_at"), "counter_order_id")
    col = F.col
    lines = [
        _lines(web, "WEB", source_id=col("line_id"), sold_on=col("ordered_at"), customer_id=col("customer_id"),
               product_id=col("product_id"), revenue=col("subtotal")),
        _lines(distinct_sales(tables["store_sales"]), "TILL", source_id=col("sale_id"), sold_on=col("sale_date"),
               customer_id=col("customer_id"), product_id=col("product_id"), revenue=col("total")),
        _lines(booked, "COUNTER", source_id=col("counter_order_id"), position=col("position") + 1, sold_on=col("placed_at"),
               customer_id=F.lit(None), product_id=col("product_id"), revenue=col("subtotal")),
    ]
    sales = lines[0].unionByName(lines[1]).unionByName(lines[2]).withColumn("year", F.year("sold_on"))
    sales.hint("rebalance", "year").write.mode("errorifexists").partitionBy("year").parquet(f"{out_dir}/sales")
    return spark.read.schema(sales.schema).parquet(f"{out_dir}/sales").select(*COLUMNS)


def unified_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return unified_sales_of(Tables(spark, data_dir), spark.read.parquet(f"{data_dir}/counter_orders.parquet"),
                            out_dir or run_dir(spark, "unified_sales"))
