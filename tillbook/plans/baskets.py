"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.ranking import materialize
from tillbook.sources.tables import Tables


def products_bought_together_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every pair of products that a confirmed or shipped order holds, with its orders and lift.

    Lift tells how much more often the two meet than if orders held them
    independently.  An order becomes the sorted set of its products in one
    shuffle; only products of the same order are ever paired.
    """
    sold = orders.where(F.col("status").isin("CONFIRMED", "SHIPPED")).select("order_id")
    baskets = materialize(lines.select("order_id", "product_code").join(sold, "order_id", "left_semi")
                          .groupBy("order_id").agg(F.array_sort(F.collect_set("product_code")).alias("products")))
    total = baskets.count()
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (baskets.select("products", F.posexplode("products").alias("pos", "product_a"))
             .select("product_a", F.explode(F.expr("slice(products, pos + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in "ab":
        pairs = pairs.join(held.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders_together") * float(total) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return products_bought_together_of(tables.shop_orders, tables.order_lines)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_code FROM order_lines WHERE order_id IN
           (SELECT order_id FROM shop_orders WHERE status IN ('CONFIRMED', 'SHIPPED'))),
n AS (SELECT product_code, COUNT(*) AS n FROM l WHERE product_code IS NOT NULL GROUP BY 1),
p AS (SELECT a.product_code AS product_a, b.product_code AS product_b, COUNT(*) AS orders_together
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_code < b.product_code GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       orders_together * CAST((SELECT COUNT(DISTINCT order_id) FROM l) AS DOUBLE) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN n x ON x.product_code = product_a JOIN n y ON y.product_code = product_b
"""
