"""Stock ledgers: stock before and after each movement of a product.

A ledger is anchored at the end: the last movement of a product leaves its
current stock, so stock_after of a movement is the current stock minus every
later delta.  The per-product running sums use the skew-robust
:func:`tillbook.operators.ranking.running_sum`, so a flash-sale product that
appears in a large share of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ranking import materialize, running_sum

OUTBOUND, RETURN = "OUTBOUND", "RETURN"


def order_movements(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Stock movements implied by orders and their lines.

    One OUTBOUND per line (quantity > 0, order and exact product_code found)
    at the order time, and one RETURN per such line of a CANCELLED order at
    its update time (order time when unknown).
    """
    o = orders.select("order_id", "ordered_at", "status", "updated_at")
    p = products.select("product_id", "product_code")
    base = (lines.where(F.col("quantity") > 0)
            .select("line_id", "order_id", "product_code", "quantity")
            .join(o, "order_id").join(p, "product_code"))
    units = F.col("quantity").cast("bigint")
    out = F.struct(F.lit(OUTBOUND).alias("kind"), F.col("ordered_at").alias("moved_at"), (-units).alias("delta"))
    back = F.struct(F.lit(RETURN).alias("kind"), F.coalesce("updated_at", "ordered_at").alias("moved_at"),
                    units.alias("delta"))
    moves = F.when(F.col("status") == "CANCELLED", F.array(out, back)).otherwise(F.array(out))
    return (base.withColumn("_move", F.explode(moves))
            .select("product_id", "product_code", "line_id", "order_id", "_move.kind", "_move.moved_at", "quantity",
                    "_move.delta"))


def anchored_ledger(movements: DataFrame, current: DataFrame) -> DataFrame:
    """Add stock_before/stock_after to movements, ending at current stock.

    ``movements``: product_id, moved_at, kind, line_id, delta, ... ;
    ``current``: product_id, stock.  Movements are ordered by time, then
    OUTBOUND before RETURN, then line_id.
    """
    movements = materialize(movements)  # ordered, summed and numbered from one copy
    kind_rank = F.when(F.col("kind") == OUTBOUND, 0).otherwise(1)
    ordered = running_sum(movements.withColumn("_kind_rank", kind_rank),
                          [F.col("moved_at").asc_nulls_first(), F.col("_kind_rank"), F.col("line_id")],
                          "delta", "_cum", segment=["product_id"])
    totals = movements.groupBy("product_id").agg(F.sum("delta").alias("_total"))
    anchored = ordered.join(totals, "product_id").join(current.select("product_id", "stock"), "product_id")
    after = (F.col("stock").cast("bigint") - (F.col("_total") - F.col("_cum"))).cast("bigint")
    return (anchored.withColumn("stock_after", after)
            .withColumn("stock_before", (F.col("stock_after") - F.col("delta")).cast("bigint"))
            .drop("_total", "_cum", "_kind_rank", "stock"))


def stock_ledger_of_orders(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """The full ledger of every product with movements."""
    moves = order_movements(orders, lines, products)
    return anchored_ledger(moves, products.select("product_id", "stock"))
