"""The company tables and the stock ledger as SQL views, plus a SQL table function.

``register(spark, data_dir)`` lets analysts who work in SQL query the same
typed tables the jobs read, the stock ledger (built by the distributed
ledger job, not by a window per product), and
``product_stock_history(code)``, a temporary table function returning one
product's movements.  Views are lazy: nothing is computed until queried.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillbook.plans.shop import stock_ledger_of
from tillbook.sources.tables import TABLES, Tables

HISTORY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION product_stock_history(code STRING)
RETURNS TABLE (moved_at TIMESTAMP_NTZ, kind STRING, quantity INT, stock_before BIGINT, stock_after BIGINT,
               order_id BIGINT, line_id BIGINT)
RETURN SELECT moved_at, kind, quantity, stock_before, stock_after, order_id, line_id
       FROM stock_ledger WHERE product_code = code
"""


def register(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every table, ``stock_ledger`` and ``product_stock_history``; returns the view names."""
    t = Tables(spark, data_dir)
    for name in TABLES:
        t[name].createOrReplaceTempView(name)
    stock_ledger_of(t).createOrReplaceTempView("stock_ledger")
    spark.sql(HISTORY_FUNCTION)
    return list(TABLES) + ["stock_ledger"]
