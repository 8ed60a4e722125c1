"""Publishing a copy of all tables that keeps every integrity rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.operators.ranking import materialize
from tillbook.plans.integrity import REFERENCES, UNIQUE, row_rules
from tillbook.session import run_dir
from tillbook.sources.files import written
from tillbook.sources.tables import SCHEMAS, Tables

#: Parents stand before the tables that refer to them.
PUBLISHED = ["customers", "products", "staff", "patients", "accounts", "store_sales", "shop_orders", "order_lines",
             "payments", "visits", "appointments"]
OUTCOMES = {"published": "published", "broken": "broken", "orphaned": "orphaned", "duplicates": "duplicate"}


def valid_table(spark: SparkSession, out_dir: str, name: str, outcome: str = "published") -> DataFrame:
    """A table's rows published in ``out_dir``; other outcomes give the rows set aside."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/{name}").where(F.col("outcome") == outcome).drop("outcome")


def _judged(rows: DataFrame, name: str, out_dir: str) -> DataFrame:
    """``rows`` with the column ``outcome``: published, broken, orphaned or duplicate."""
    spark, key = rows.sparkSession, rows.columns[0]
    broken = reduce(lambda a, b: a | b, [F.coalesce(rule, F.lit(False)) for _, rule in row_rules(name)])
    orphaned = F.lit(False)
    rows = rows.withColumn("_broken", broken)
    for number, (_, column, parent, parent_column) in enumerate(r for r in REFERENCES if r[0] == name):
        found = f"_parent{number}"
        parents = valid_table(spark, out_dir, parent).select(F.col(parent_column).alias(column)).distinct()
        rows = rows.join(parents.withColumn(found, F.lit(True)), column, "left")
        orphaned = orphaned | (F.col(column).isNotNull() & F.col(found).isNull())
    outcome = F.when(F.col("_broken"), "broken").when(orphaned, "orphaned")
    rows = rows.select(*SCHEMAS[name].names, outcome.alias("outcome"))
    duplicate = F.lit(False)
    unique = [column for table, column in UNIQUE if table == name]
    if unique:
        rows = materialize(rows)
    left = rows.where("outcome is null")
    for column in unique:
        first = left.where(F.col(column).isNotNull()).groupBy(column).agg(
            F.min(key).alias(f"_first_{column}"), F.max(key).alias("_last")).where(f"_last > _first_{column}").drop("_last")
        rows = rows.join(first, column, "left")
        duplicate = duplicate | F.coalesce(F.col(key) > F.col(f"_first_{column}"), F.lit(False))
    outcome = F.coalesce("outcome", F.when(duplicate, "duplicate"), F.lit("published"))
    return rows.select(*SCHEMAS[name].names, outcome.alias("outcome"))


def publish_valid_tables_of(tables, out_dir: str) -> DataFrame:
    """Publish the rows of every table that keep all integrity rules; returns each table's counts.

    A row is set aside as broken (a required value, value rule or text
    length), else as orphaned (a reference without a published parent), else
    as a duplicate (a smaller key has the same unique value).  Repeated rows
    count once.  ``out_dir`` must be new.  Its tables become visible together:
    :func:`valid_tables` reads them only when the last one is written.
    """
    spark = tables["customers"].sparkSession
    for table in PUBLISHED:
        _judged(tables[table].distinct(), table, out_dir).write.partitionBy("outcome").parquet(f"{out_dir}/{table}")
    counts = []
    for table in PUBLISHED:
        schema = T.StructType([*SCHEMAS[table].fields, T.StructField("outcome", T.StringType())])
        stored = spark.read.schema(schema).parquet(f"{out_dir}/{table}")
        counts.append(stored.agg(F.count(F.lit(1)).alias("input_rows"),
                                 *[F.count_if(F.col("outcome") == value).alias(column) for column, value in OUTCOMES.items()])
                      .select(F.lit(table).alias("table"), "input_rows", *OUTCOMES))
    return reduce(DataFrame.unionByName, counts)


def publish_valid_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return publish_valid_tables_of(Tables(spark, data_dir), out_dir or run_dir(spark, "publish_valid_tables"))


def valid_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The valid rows of every table published in ``out_dir``."""
    if not written(spark, f"{out_dir}/{PUBLISHED[-1]}"):
        raise FileNotFoundError(f"no complete set of tables at {out_dir}")
    return {name: valid_table(spark, out_dir, name) for name in PUBLISHED}
