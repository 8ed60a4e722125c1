"""Key lookups and dense sequence numbers.

A lookup takes its keys as a table, so a list of millions of values is a
semi-join rather than a huge ``IN`` literal; Spark broadcasts the key side
only when its measured size is under the broadcast threshold and otherwise
shuffles both sides.  Dense numbering never runs an unpartitioned window:
see :func:`tillbook.operators.ranking.dense_sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.ranking import dense_sequence
from tillbook.sources.requests import typed_requests
from tillbook.sources.tables import Tables, distinct_sales


def lookup_by_keys_of(table: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``column`` equals one of ``values``' single column exactly.

    Null values match nothing; repeated values add nothing; the table's own
    repeats stay.
    """
    keys = values.select(F.col(values.columns[0]).alias(column)).where(F.col(column).isNotNull()).distinct()
    return table.join(keys, column, "left_semi").select(*table.columns)


def lookup_by_keys(spark: SparkSession, data_dir: str, table: str = "accounts", column: str = "account_number",
                   values: DataFrame | None = None) -> DataFrame:
    """By default: the accounts that transfer requests debit."""
    t = Tables(spark, data_dir)
    if values is None:
        values = (typed_requests(t.requests, "TRANSFER").where("readable")
                  .select(F.col("from_account").alias("value")))
    return lookup_by_keys_of(t[table], column, values)


LOOKUP_BY_KEYS_SQL = """
SELECT * FROM accounts WHERE account_number IN (
  SELECT TRY_CAST(payload AS JSON)->>'from_account' FROM requests WHERE kind = 'TRANSFER')
"""


def assign_ids_of(sales: DataFrame) -> DataFrame:
    """sale_id and a gap-free seq over distinct sales by (created_at, sale_id)."""
    s = distinct_sales(sales.select("sale_id", "created_at"))
    return dense_sequence(s, [F.col("created_at").asc_nulls_first(), F.col("sale_id")], "seq") \
        .select("sale_id", F.col("seq").cast("bigint"))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_ids_of(Tables(spark, data_dir).store_sales)


ASSIGN_IDS_SQL = """
SELECT sale_id, ROW_NUMBER() OVER (ORDER BY created_at NULLS FIRST, sale_id) AS seq
FROM (SELECT DISTINCT sale_id, created_at FROM store_sales)
"""
