"""Web shop reports: orders, stock, sales per product and the stock ledger.

Cores are ``<name>_of(tables, ...)``; ``<name>(spark, data_dir, ...)`` reads
the stored tables.  ``*_SQL`` constants state results in plain SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import SUM_MONEY
from tillbook.operators.ledger import anchored_ledger, order_movements
from tillbook.sources.tables import Tables

SOLD_STATUSES = ("CONFIRMED", "SHIPPED")


def _top_k_numbered(df: DataFrame, order: list, k: int, out: str) -> DataFrame:
    """Keep the first ``k`` rows of ``order`` and number them 1..k.

    The limit runs as a distributed top-k (each task keeps k rows); only k
    rows reach the numbering window.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)))


# --- order report ------------------------------------------------------------

def order_report_of(tables) -> DataFrame:
    """Orders with customer, every line and product, and any payment."""
    o = tables["shop_orders"].select("order_id", "ordered_at", "status", "total_amount", "customer_id")
    c = tables["customers"].select("customer_id", "full_name", "email")
    ln = tables["order_lines"].select("line_id", "order_id", "product_code", "quantity", "unit_price", "subtotal")
    p = tables["products"].select("product_code", F.col("name").alias("product_name"))
    pay = tables["payments"].select("payment_id", "order_id", "method", F.col("status").alias("payment_status"))
    rows = (ln.join(o, "order_id").join(c, "customer_id").join(p, "product_code")
            .join(pay, "order_id", "left"))
    return (rows.select("order_id", "ordered_at", "status", "total_amount", "customer_id", "full_name", "email",
                        "line_id", "product_code", "product_name", "quantity", "unit_price", "subtotal",
                        "payment_id", "method", "payment_status")
            .orderBy(F.col("ordered_at").desc(), F.col("order_id").desc(), "line_id", "payment_id"))


def order_report(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return order_report_of(Tables(spark, data_dir), **params)


# --- low stock alerts --------------------------------------------------------

def low_stock_alerts_of(tables) -> DataFrame:
    """Active products under their minimum, with shortfall and alert level."""
    p = tables["products"].where((F.col("status") == "ACTIVE") & (F.col("stock") < F.col("min_stock")))
    level = (F.when(F.col("stock") <= 0, "OUT")
             .when(F.col("stock") < F.expr("min_stock div 2"), "CRITICAL")
             .otherwise("LOW"))
    return (p.select("product_code", "name", "stock", "min_stock",
                     (F.col("min_stock") - F.col("stock")).cast("int").alias("shortfall"), level.alias("level"))
            .orderBy("stock", "product_code"))


def low_stock_alerts(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return low_stock_alerts_of(Tables(spark, data_dir), **params)


LOW_STOCK_ALERTS_SQL = """
SELECT product_code, name, stock, min_stock, CAST(min_stock - stock AS INTEGER) AS shortfall,
       CASE WHEN stock <= 0 THEN 'OUT'
            WHEN stock < CAST(trunc(min_stock / 2.0) AS INTEGER) THEN 'CRITICAL'
            ELSE 'LOW' END AS level
FROM products WHERE status = 'ACTIVE' AND stock < min_stock
"""


# --- product sales -----------------------------------------------------------

def product_sales_of(tables, statuses=SOLD_STATUSES) -> DataFrame:
    """Per product: orders, units, revenue and sale-price statistics.

    Lines are aggregated per product code first (partial aggregates per
    task), so the product side joins one row per code.
    """
    o = tables["shop_orders"].where(F.col("status").isin(list(statuses))).select("order_id")
    sold = (tables["order_lines"].join(o, "order_id", "left_semi")
            .groupBy("product_code")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("subtotal").cast(SUM_MONEY).alias("revenue"),
                 (F.sum("unit_price").cast("double") / F.count("unit_price")).alias("avg_price"),
                 F.min("unit_price").alias("min_price"),
                 F.max("unit_price").alias("max_price")))
    p = tables["products"].select("product_code", "name", "unit_price")
    return (p.join(sold, "product_code", "left")
            .select("product_code", "name", "unit_price",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    "units", "revenue", "avg_price", "min_price", "max_price")
            .orderBy(F.col("revenue").desc_nulls_last(), "product_code"))


def product_sales(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return product_sales_of(Tables(spark, data_dir), **params)


PRODUCT_SALES_SQL = """
WITH s AS (
  SELECT l.product_code, COUNT(DISTINCT l.order_id) AS orders, CAST(SUM(l.quantity) AS BIGINT) AS units,
         CAST(SUM(l.subtotal) AS DECIMAL(38,2)) AS revenue,
         CAST(SUM(l.unit_price) AS DOUBLE) / COUNT(l.unit_price) AS avg_price,
         MIN(l.unit_price) AS min_price, MAX(l.unit_price) AS max_price
  FROM order_lines l
  WHERE l.order_id IN (SELECT order_id FROM shop_orders WHERE status IN ('CONFIRMED', 'SHIPPED'))
  GROUP BY l.product_code)
SELECT p.product_code, p.name, p.unit_price, COALESCE(s.orders, 0) AS orders, s.units, s.revenue,
       s.avg_price, s.min_price, s.max_price
FROM products p LEFT JOIN s ON s.product_code = p.product_code
"""


# --- cancelled orders --------------------------------------------------------

def cancelled_orders_of(tables) -> DataFrame:
    """Cancelled orders per payment with likely cause and held items."""
    o = (tables["shop_orders"].where(F.col("status") == "CANCELLED")
         .select("order_id", "customer_id", "total_amount", F.col("updated_at").alias("cancelled_at")))
    c = tables["customers"].select("customer_id", "full_name")
    pay = tables["payments"].select("payment_id", "order_id", F.col("status").alias("pay_status"))
    p = tables["products"].select("product_code", "name")
    item = F.concat(F.col("name"), F.lit(" (x"), F.col("quantity").cast("string"), F.lit(")"))
    items = (tables["order_lines"].join(o.select("order_id"), "order_id", "left_semi")
             .join(p, "product_code")
             .withColumn("_item", item)
             .groupBy("order_id")
             .agg(F.expr("listagg(_item, ', ') WITHIN GROUP (ORDER BY line_id)").alias("items")))
    cause = (F.when(F.col("pay_status") == "REJECTED", "PAYMENT_REJECTED")
             .when(F.col("payment_id").isNull(), "NO_PAYMENT")
             .otherwise("MANUAL"))
    return (o.join(c, "customer_id", "left").join(pay, "order_id", "left").join(items, "order_id", "left")
            .select("order_id", "payment_id", "full_name", "total_amount", cause.alias("cause"),
                    "cancelled_at", "items")
            .orderBy(F.col("cancelled_at").desc_nulls_last(), "order_id", "payment_id"))


def cancelled_orders(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return cancelled_orders_of(Tables(spark, data_dir), **params)


# --- shop dashboard ----------------------------------------------------------

def shop_dashboard_of(tables) -> DataFrame:
    """One row of shop totals; one scan and aggregate per table."""
    o = tables["shop_orders"].agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "PENDING").alias("pending"),
        F.count_if(F.col("status") == "CONFIRMED").alias("confirmed"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        F.coalesce(F.sum(F.when(F.col("status").isin(*SOLD_STATUSES), F.col("total_amount"))),
                   F.lit(0)).cast(SUM_MONEY).alias("revenue"),
        F.countDistinct("customer_id").alias("buyers"))
    p = tables["products"].agg(
        F.count_if(F.col("status") == "ACTIVE").alias("active_products"),
        F.count_if(F.col("stock") < F.col("min_stock")).alias("low_stock"),
        F.count_if(F.col("stock") <= 0).alias("out_of_stock"))
    c = tables["customers"].agg(F.count(F.lit(1)).alias("customers"))
    # three one-row results side by side: stack them and take each column's only value
    cols = o.columns + p.columns + c.columns
    stacked = reduce(DataFrame.unionByName, [d.select(*[(F.col(x) if x in d.columns else F.lit(None)).alias(x)
                                                          for x in cols]) for d in (o, p, c)])
    return (stacked.agg(*[F.max(x).alias(x) for x in cols])
            .select(*[F.col(x).cast("bigint").alias(x) for x in
                      ("orders", "pending", "confirmed", "cancelled", "active_products", "low_stock",
                       "out_of_stock")],
                    "revenue", F.col("buyers").cast("bigint").alias("buyers"),
                    F.col("customers").cast("bigint").alias("customers")))


def shop_dashboard(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return shop_dashboard_of(Tables(spark, data_dir), **params)


# --- large confirmed orders --------------------------------------------------

def large_confirmed_orders_of(tables, min_total: str = "100.00") -> DataFrame:
    """Confirmed orders whose line total exceeds ``min_total``."""
    o = tables["shop_orders"].where(F.col("status") == "CONFIRMED").select("order_id", "customer_id")
    c = tables["customers"].select("customer_id", "full_name")
    lines = (tables["order_lines"].join(o.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("subtotal").cast(SUM_MONEY).alias("lines_total")))
    return (o.join(c, "customer_id").join(lines, "order_id")
            .where(F.col("lines_total") > F.lit(min_total).cast("decimal(12,2)"))
            .select("order_id", "full_name", F.col("lines").cast("bigint").alias("lines"), "lines_total")
            .orderBy(F.col("lines_total").desc(), "order_id"))


def large_confirmed_orders(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return large_confirmed_orders_of(Tables(spark, data_dir), **params)


# --- product search ----------------------------------------------------------

def product_search_of(tables, lo: str = "100.00", hi: str = "500.00", name: str = "%") -> DataFrame:
    """Active, in-stock products priced in [lo, hi], lowest stock first.

    ``name`` is a LIKE pattern for the product's name: ``%`` stands for any text, ``_`` for one character.
    """
    return (tables["products"].where(F.col("name").like(name))
            .where((F.col("status") == "ACTIVE") & (F.col("stock") > 0)
                   & F.col("unit_price").between(F.lit(lo).cast("decimal(10,2)"), F.lit(hi).cast("decimal(10,2)")))
            .select("product_code", "name", "unit_price", "stock")
            .orderBy("stock", "product_code"))


def product_search(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return product_search_of(Tables(spark, data_dir), **params)


PRODUCT_SEARCH_SQL = """
SELECT product_code, name, unit_price, stock FROM products
WHERE status = 'ACTIVE' AND stock > 0 AND unit_price BETWEEN 100.00 AND 500.00
"""


# --- most sold products ------------------------------------------------------

def most_sold_products_of(tables, statuses=SOLD_STATUSES, k: int = 10) -> DataFrame:
    """The ``k`` active products sold on most lines, unsold ones counting 0."""
    o = tables["shop_orders"].where(F.col("status").isin(list(statuses))).select("order_id")
    counts = (tables["order_lines"].join(o, "order_id", "left_semi")
              .groupBy("product_code").agg(F.count(F.lit(1)).alias("times_sold")))
    p = tables["products"].where(F.col("status") == "ACTIVE").select("product_code", "name")
    scored = p.join(counts, "product_code", "left").select(
        "product_code", "name", F.coalesce("times_sold", F.lit(0)).cast("bigint").alias("times_sold"))
    return _top_k_numbered(scored, [F.col("times_sold").desc(), F.col("product_code").asc()], k, "sold_rank")


def most_sold_products(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return most_sold_products_of(Tables(spark, data_dir), **params)


# --- latest orders for a product --------------------------------------------

def latest_orders_for_product_of(tables, product_code: str = "PRD-000001", k: int = 2) -> DataFrame:
    """The ``k`` newest lines of one product with customer and order status."""
    ln = (tables["order_lines"].where(F.col("product_code") == product_code)
          .select("line_id", "order_id", "quantity"))
    o = tables["shop_orders"].select("order_id", "customer_id", "ordered_at", "status")
    c = tables["customers"].select("customer_id", "full_name")
    rows = ln.join(o, "order_id").join(c, "customer_id")
    return (rows.orderBy(F.col("ordered_at").desc(), F.col("line_id").desc()).limit(k)
            .select("line_id", "order_id", "ordered_at", "full_name", "quantity", "status"))


def latest_orders_for_product(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return latest_orders_for_product_of(Tables(spark, data_dir), **params)


# --- stock ledger and what reads it ------------------------------------------

LEDGER_COLUMNS = ["product_code", "line_id", "order_id", "kind", "moved_at", "quantity",
                  "stock_before", "stock_after"]


def stock_ledger_of(tables, product_codes: DataFrame | None = None) -> DataFrame:
    """Each product's movements from orders, anchored at current stock.

    With ``product_codes`` (a one-column DataFrame) only those products'
    ledgers are built; their movements are still complete.
    """
    products = tables["products"]
    if product_codes is not None:
        products = products.join(product_codes.select("product_code").distinct(), "product_code", "left_semi")
    moves = order_movements(tables["shop_orders"], tables["order_lines"], products)
    return anchored_ledger(moves, products.select("product_id", "stock")).select(*LEDGER_COLUMNS)


def stock_ledger(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return stock_ledger_of(Tables(spark, data_dir), **params)


def product_stock_history_of(tables, product_code: str = "PRD-000001") -> DataFrame:
    """One product's ledger, newest movement first."""
    codes = tables["products"].where(F.col("product_code") == product_code).select("product_code")
    led = stock_ledger_of(tables, codes)
    return (led.select("moved_at", "kind", "quantity", "stock_before", "stock_after", "order_id", "line_id")
            .orderBy(F.col("moved_at").desc(), F.when(F.col("kind") == "RETURN", 0).otherwise(1),
                     F.col("line_id").desc()))


def product_stock_history(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return product_stock_history_of(Tables(spark, data_dir), **params)


def latest_order_trail_of(tables) -> DataFrame:
    """Status, total and stock movements of the order with the highest id."""
    orders = tables["shop_orders"]
    top = orders.agg(F.max("order_id").alias("order_id"))
    head = orders.join(top, "order_id", "left_semi").select("order_id", "status", "total_amount")
    codes = tables["order_lines"].join(top, "order_id", "left_semi").select("product_code")
    moves = stock_ledger_of(tables, codes).join(top, "order_id", "left_semi")
    return (head.join(moves.select("order_id", "line_id", "product_code", "kind", "quantity",
                                   "stock_before", "stock_after"), "order_id", "left")
            .select("order_id", "status", "total_amount", "line_id", "product_code", "kind", "quantity",
                    "stock_before", "stock_after"))


def latest_order_trail(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return latest_order_trail_of(Tables(spark, data_dir), **params)


# The ledger in plain SQL: movements, then stock anchored at the current stock.
STOCK_LEDGER_SQL = """
WITH base AS (
  SELECT p.product_id, p.product_code, p.stock, l.line_id, l.order_id, l.quantity, o.ordered_at, o.status,
         o.updated_at
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  JOIN products p ON p.product_code = l.product_code
  WHERE l.quantity > 0),
mv AS (
  SELECT product_id, product_code, stock, line_id, order_id, 'OUTBOUND' AS kind, ordered_at AS moved_at,
         quantity, -CAST(quantity AS BIGINT) AS delta, 0 AS kr FROM base
  UNION ALL
  SELECT product_id, product_code, stock, line_id, order_id, 'RETURN', COALESCE(updated_at, ordered_at),
         quantity, CAST(quantity AS BIGINT), 1 FROM base WHERE status = 'CANCELLED'),
cum AS (
  SELECT *, SUM(delta) OVER (PARTITION BY product_id ORDER BY moved_at, kr, line_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
            SUM(delta) OVER (PARTITION BY product_id) AS t
  FROM mv)
SELECT product_code, line_id, order_id, kind, moved_at, quantity,
       CAST(stock - (t - c) - delta AS BIGINT) AS stock_before, CAST(stock - (t - c) AS BIGINT) AS stock_after
FROM cum
"""

PRODUCT_STOCK_HISTORY_SQL = f"""
SELECT moved_at, kind, quantity, stock_before, stock_after, order_id, line_id
FROM ({STOCK_LEDGER_SQL}) WHERE product_code = 'PRD-000001'
"""

LATEST_ORDER_TRAIL_SQL = f"""
WITH top AS (SELECT * FROM shop_orders WHERE order_id = (SELECT MAX(order_id) FROM shop_orders)),
led AS ({STOCK_LEDGER_SQL})
SELECT top.order_id, top.status, top.total_amount, led.line_id, led.product_code, led.kind, led.quantity,
       led.stock_before, led.stock_after
FROM top LEFT JOIN led ON led.order_id = top.order_id
"""


# --- order and stock snapshot ------------------------------------------------

def order_stock_snapshot_of(tables, order_id: int = 1) -> DataFrame:
    """An order header stacked on the stock of its products, tagged by kind."""
    o = tables["shop_orders"].where(F.col("order_id") == order_id)
    header = o.select(F.lit("ORDER").alias("kind"), F.col("order_id").cast("string").alias("name"),
                      F.col("total_amount").cast("string").alias("value"))
    codes = (tables["order_lines"].where(F.col("order_id") == order_id)
             .join(o.select("order_id"), "order_id", "left_semi").select("product_code").distinct())
    stock = (tables["products"].join(codes, "product_code", "left_semi")
             .select(F.lit("PRODUCT").alias("kind"), F.col("name"), F.col("stock").cast("string").alias("value")))
    return header.unionByName(stock)


def order_stock_snapshot(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return order_stock_snapshot_of(Tables(spark, data_dir), **params)


ORDER_STOCK_SNAPSHOT_SQL = """
SELECT 'ORDER' AS kind, CAST(order_id AS VARCHAR) AS name, CAST(total_amount AS VARCHAR) AS value
FROM shop_orders WHERE order_id = 1
UNION ALL
SELECT 'PRODUCT', p.name, CAST(p.stock AS VARCHAR) FROM products p
WHERE p.product_code IN (SELECT l.product_code FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
                         WHERE o.order_id = 1)
"""


# --- reorder plan --------------------------------------------------------------

def stock_reorder_plan_of(tables, as_of: str = "2025-07-01 00:00:00", days: int = 30) -> DataFrame:
    """Per active product: outbound units of the last ``days`` and the units to order.

    reorder_units = max(0, min_stock + recent outbound - stock), so an order
    restores the minimum and covers the same demand again.  Outbound units
    are the positive quantities of lines of orders placed in the window that
    were not cancelled, summed per product code before joining products.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(days))
    o = (tables["shop_orders"].where((F.col("ordered_at") >= start) & (F.col("ordered_at") < end)
                                     & (F.col("status") != "CANCELLED"))
         .select("order_id"))
    out = (tables["order_lines"].where(F.col("quantity") > 0).join(o, "order_id", "left_semi")
           .groupBy("product_code").agg(F.sum("quantity").cast("bigint").alias("outbound_units")))
    p = tables["products"].where(F.col("status") == "ACTIVE").select("product_code", "name", "stock", "min_stock")
    units = F.coalesce("outbound_units", F.lit(0)).cast("bigint")
    need = F.coalesce(F.col("min_stock"), F.lit(0)).cast("bigint") + units - F.col("stock").cast("bigint")
    return (p.join(out, "product_code", "left")
            .select("product_code", "name", "stock", "min_stock", units.alias("outbound_units"),
                    F.greatest(need, F.lit(0)).cast("bigint").alias("reorder_units")))


def stock_reorder_plan(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return stock_reorder_plan_of(Tables(spark, data_dir), **params)


STOCK_REORDER_PLAN_SQL = """
WITH o AS (SELECT order_id FROM shop_orders
           WHERE ordered_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY
             AND ordered_at < TIMESTAMP '2025-07-01 00:00:00' AND status <> 'CANCELLED'),
u AS (SELECT product_code, CAST(SUM(quantity) AS BIGINT) AS outbound_units FROM order_lines
      WHERE quantity > 0 AND order_id IN (SELECT order_id FROM o) GROUP BY product_code)
SELECT p.product_code, p.name, p.stock, p.min_stock, CAST(COALESCE(u.outbound_units, 0) AS BIGINT) AS outbound_units,
       CAST(GREATEST(COALESCE(p.min_stock, 0) + COALESCE(u.outbound_units, 0) - p.stock, 0) AS BIGINT) AS reorder_units
FROM products p LEFT JOIN u ON u.product_code = p.product_code
WHERE p.status = 'ACTIVE'
"""
