"""Declared schemas of the company tables and a typed reader.

Tables are read with their declared schema rather than an inferred one, so a
file written with a drifting type fails loudly instead of changing results.
Money is decimal, never double; times are zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.sources.files import path_exists

LONG, INT, STR, BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampNTZType()
D10, D12 = T.DecimalType(10, 2), T.DecimalType(12, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", LONG), ("full_name", STR), ("email", STR), ("phone", STR),
        ("shipping_address", STR), ("city", STR), ("registered_at", TS), ("active", BOOL)),
    "products": _schema(
        ("product_id", LONG), ("product_code", STR), ("name", STR), ("category", STR),
        ("description", STR), ("unit_price", D10), ("stock", INT), ("min_stock", INT),
        ("status", STR), ("updated_at", TS)),
    "shop_orders": _schema(
        ("order_id", LONG), ("customer_id", LONG), ("ordered_at", TS), ("status", STR),
        ("total_amount", D12), ("updated_at", TS)),
    "order_lines": _schema(
        ("line_id", LONG), ("order_id", LONG), ("product_code", STR), ("quantity", INT),
        ("unit_price", D10), ("subtotal", D12)),
    "payments": _schema(
        ("payment_id", LONG), ("order_id", LONG), ("method", STR), ("amount", D12),
        ("paid_at", TS), ("status", STR), ("reference", STR)),
    "requests": _schema(
        ("request_id", LONG), ("kind", STR), ("submitted_at", TS), ("payload", STR)),
    "accounts": _schema(
        ("account_id", LONG), ("account_number", STR), ("holder", STR), ("balance", D12),
        ("opened_on", DATE), ("active", BOOL)),
    "patients": _schema(
        ("patient_id", LONG), ("national_id", STR), ("first_names", STR),
        ("last_names", STR), ("birth_date", DATE), ("gender", STR), ("address", STR),
        ("phone", STR), ("email", STR), ("blood_type", STR), ("registered_at", TS)),
    "staff": _schema(
        ("staff_id", LONG), ("full_name", STR), ("email", STR), ("department", STR),
        ("specialty", STR), ("license_no", STR), ("salary", D10), ("hired_on", DATE),
        ("active", BOOL)),
    "visits": _schema(
        ("visit_id", LONG), ("patient_id", LONG), ("doctor_id", LONG), ("visit_date", DATE),
        ("diagnosis", STR), ("symptoms", STR), ("treatment", STR), ("medications", STR),
        ("notes", STR), ("status", STR), ("recorded_at", TS)),
    "appointments": _schema(
        ("appointment_id", LONG), ("patient_id", LONG), ("doctor_id", LONG),
        ("starts_at", TS), ("reason", STR), ("status", STR), ("duration_min", INT),
        ("room", STR), ("notes", STR), ("recorded_at", TS)),
    "store_sales": _schema(
        ("sale_id", LONG), ("sale_date", DATE), ("customer_id", LONG), ("product_id", LONG),
        ("quantity", INT), ("unit_price", D10), ("total", D12), ("branch_id", INT),
        ("seller_id", LONG), ("created_at", TS)),
}

TABLES = tuple(SCHEMAS)

# Tables whose rows may arrive more than once as identical copies; the first
# column identifies a row.
REPEATED_ROWS = {"store_sales": "sale_id", "requests": "request_id"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one company table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to every table of one data folder: ``Tables(spark, d).customers``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def distinct_sales(sales: DataFrame) -> DataFrame:
    """Store sales with re-sent till batches counted once.

    Copies are identical rows sharing a sale_id, so deduplicating on the key
    alone is exact; call it after filters so only matching rows shuffle.
    """
    return sales.dropDuplicates(["sale_id"])


def conform(df: DataFrame, schema) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, in order, cast to their declared types.

    A column the schema declares but ``df`` lacks is an error, never a
    silent null; extra columns are dropped.  Casts run under ANSI rules, so
    a value that does not fit its type fails the job instead of changing.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def create_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` as a new table with ``name``'s declared schema; refuses an existing path."""
    conform(df, SCHEMAS[name]).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(SCHEMAS[name]).parquet(path)


def append_new(df: DataFrame, path: str, key: list[str], partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Append the rows of ``df`` whose key the table at ``path`` doesn't hold yet; returns the table.

    Rows are told apart by their key, not by load, so a load that is repeated,
    or stopped half way and started again, adds no row twice.  Only stored rows
    within the new rows' range of the key's first column are compared.
    """
    spark = df.sparkSession
    rows = df.dropDuplicates(key)
    if path_exists(spark, path):
        low, high = df.agg(F.min(key[0]), F.max(key[0])).first()
        stored = spark.read.schema(df.schema).parquet(path).where(F.col(key[0]).between(low, high)).select(*key)
        rows = rows.join(stored, key, "left_anti").select(*df.columns)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
