"""Typed sources: company tables and the request log."""

from tillbook.sources.tables import SCHEMAS, TABLES, Tables, distinct_sales, read_table

__all__ = ["SCHEMAS", "TABLES", "Tables", "distinct_sales", "read_table"]
