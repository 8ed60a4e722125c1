"""Counter orders: booked at the prices agreed in them, each whole or not at all.

Orders apply in counter_order_id order and take stock from the products.  The
order dependence (a refused order leaves its units to later ones) is decided
by :func:`tillbook.operators.admission.admit_in_order`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.expressions import SUM_MONEY
from tillbook.operators.admission import admit_in_order, levels_before_requests
from tillbook.operators.mutations import apply_defaults, update_from
from tillbook.operators.ranking import materialize
from tillbook.session import run_dir
from tillbook.sources.tables import Tables


def _checked_items(orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per item with its fault, the position of the order's first fault, and the product as ``res``."""
    known = products.select("product_id", F.lit(True).alias("known")).distinct()
    items = (orders.select(F.col("counter_order_id").alias("request_id"), F.posexplode("items").alias("pos", "item"))
             .select("request_id", "pos", "item.*").join(known, "product_id", "left"))
    fault = (F.when(F.col("known").isNull(), "UNKNOWN_PRODUCT")
             .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "BAD_QUANTITY")
             .when(F.col("unit_price").isNull(), "NO_PRICE"))
    items = items.withColumn("fault", fault).drop("known")
    first = (items.where("fault is not null").groupBy("request_id")
             .agg(F.min(F.struct("pos", "fault")).alias("first")).select("request_id", F.col("first.pos").alias("bad_pos"),
                                                                         F.col("first.fault").alias("bad_reason")))
    return items.join(first, "request_id", "left").withColumn("res", F.col("product_id").cast("string"))


def book_counter_orders_of(orders: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Book ``orders`` against the stock of ``products``; returns counter_order_id, accepted, reason, total.

    An order is refused for its first faulty item in list order; one without
    items is accepted with total 0.  Accepted orders, their lines and the
    products with the stock left are written below ``out_dir``.
    """
    spark = orders.sparkSession
    orders = orders.dropDuplicates(["counter_order_id"])
    items = materialize(_checked_items(orders, products))
    stock = products.groupBy(F.col("product_id").cast("string").alias("res")).agg(
        F.coalesce(F.max("stock"), F.lit(0)).alias("level"))
    sound = items.where("bad_pos is null")
    taken = -F.col("quantity").cast("bigint")
    legs = sound.select("request_id", "res", taken.alias("net"), taken.alias("check"))
    decided = materialize(admit_in_order(legs, stock))

    # An order with a faulty item may have run out of stock at an item before that one.
    before = items.where("pos < bad_pos").groupBy("request_id", "res").agg(F.sum("quantity").alias("asked"))
    short = (before.join(levels_before_requests(before, decided, legs, stock), ["request_id", "res"])
             .where("asked > level_before").select("request_id").distinct().withColumn("short", F.lit(True)))
    bad = items.where("pos = bad_pos").select("request_id", "bad_reason").join(short, "request_id", "left").select(
        "request_id", F.when(F.col("short"), "NO_STOCK").otherwise(F.col("bad_reason")).alias("bad_reason"))
    totals = sound.groupBy("request_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("sum"))
    accepted = F.col("bad_reason").isNull() & F.coalesce("accepted", F.lit(True))
    outcomes = (orders.withColumnRenamed("counter_order_id", "request_id").join(decided, "request_id", "left")
                .join(bad, "request_id", "left").join(totals, "request_id", "left")
                .withColumn("accepted", accepted)
                .withColumn("reason", F.when(~F.col("accepted"), F.coalesce("bad_reason", F.lit("NO_STOCK"))))
                .withColumn("total", F.when(F.col("accepted"), F.coalesce("sum", F.lit(0))).cast(SUM_MONEY))
                .withColumnRenamed("request_id", "counter_order_id"))
    outcomes = materialize(outcomes.select(*orders.columns, "accepted", "reason", "total"))

    booked = outcomes.where("accepted")
    lines = sound.join(booked.select(F.col("counter_order_id").alias("request_id")), "request_id", "left_semi")
    apply_defaults(booked.drop("items", "accepted", "reason"), {"status": F.lit("CONFIRMED")}) \
        .write.mode("errorifexists").parquet(f"{out_dir}/orders")
    (lines.select(F.col("request_id").alias("counter_order_id"), F.col("pos").alias("position"), "product_id", "quantity",
                  "unit_price", (F.col("quantity") * F.col("unit_price")).cast("decimal(20,2)").alias("subtotal"))
     .write.mode("errorifexists").parquet(f"{out_dir}/order_lines"))
    update_from(products, lines, ["product_id"], {"stock": lambda sold: F.col("stock") - sold["units"]},
                {"units": F.sum("quantity")}).write.mode("errorifexists").parquet(f"{out_dir}/products")
    return outcomes.select("counter_order_id", "accepted", "reason", "total")


def book_counter_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return book_counter_orders_of(spark.read.parquet(f"{data_dir.rstrip('/')}/counter_orders.parquet"),
                                  Tables(spark, data_dir).products, out_dir or run_dir(spark, "book_counter_orders"))
