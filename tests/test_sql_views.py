"""The SQL table function returns the same movements as the DataFrame job."""

from __future__ import annotations

from tillbook.plans import shop, sql_views
from tillbook.sources.tables import Tables


def test_history_function(spark, sf0001):
    names = sql_views.register(spark, sf0001)
    assert "customers" in names and spark.sql("SELECT COUNT(*) FROM customers").first()[0] > 0
    got = spark.sql("SELECT * FROM product_stock_history('PRD-000001')").collect()
    want = shop.product_stock_history_of(Tables(spark, sf0001), "PRD-000001").collect()
    assert got and sorted(map(tuple, got)) == sorted(map(tuple, want))
