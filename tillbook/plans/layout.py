"""Table layouts for the store-sales history, clinic visits, accounts and customers.

Spark prunes directories only on partition columns, so every layout here
stores a derived partition column (sale year, visit year, customer bucket)
and every reader adds the matching predicate on that column as well as on
the date itself.  Clustered copies are range-partitioned on their key and
sorted within files, so Parquet min/max statistics let a lookup skip files;
an equality layout adds a Bloom filter per file.  Partitioned writes
rebalance on the partition column rather than repartitioning by it:
adaptive execution then splits a large year or bucket over several tasks
(and files) and merges small ones, so no single task writes a whole year.

The sales history is the one table that grows: :func:`ingest_sales_history`
adds what it doesn't hold yet, and reports only read it.  All other layouts are
written whole to a new folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.expressions import size_text
from tillbook.session import run_dir
from tillbook.sources.files import path_exists, written
from tillbook.sources.tables import SCHEMAS, Tables, append_new, distinct_sales

SALES_COLUMNS = [f.name for f in SCHEMAS["store_sales"].fields]
# The sales history: every sales column plus its partition columns.
HISTORY_SCHEMA = T.StructType(SCHEMAS["store_sales"].fields + [
    T.StructField("sale_year", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
CUSTOMER_BUCKETS = 4
SALES_YEARS = (2020, 2024)
VISIT_YEARS = (2021, 2025)
YEARLY_VISITS_SCHEMA = T.StructType(SCHEMAS["visits"].fields + [T.StructField("partition_year", T.IntegerType())])


def _year_bounds(lo: int, hi: int) -> list[tuple[int, dt.date, dt.date]]:
    return [(y, dt.date(y, 1, 1), dt.date(y + 1, 1, 1)) for y in range(lo, hi + 1)]


def covering_year(date_col: str, years: tuple[int, int]) -> F.Column:
    """The year Y whose half-open range [Jan 1 Y, Jan 1 Y+1) holds the date, or null."""
    y = F.year(date_col)
    return F.when(y.between(years[0], years[1]), y).cast("int")


def year_predicate(date_col: str, year_col: str, lo: str, hi: str) -> F.Column:
    """Inclusive date range plus the implied range on the derived year column.

    The second half is what lets Spark skip whole year directories.
    """
    return (F.col(date_col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
            & F.col(year_col).between(F.year(F.lit(lo).cast("date")), F.year(F.lit(hi).cast("date"))))


# --- store sales ingest ------------------------------------------------------------

def sale_rules() -> list[tuple[str, F.Column]]:
    """The rules a till sale must meet to enter the yearly table."""
    return [
        ("sale_date_in_partitions", F.col("sale_date").between(F.lit("2020-01-01").cast("date"),
                                                               F.lit("2024-12-31").cast("date"))),
        ("quantity_positive", F.col("quantity") > 0),
        ("unit_price_positive", F.col("unit_price") > 0),
        ("total_nonnegative", F.col("total") >= 0),
        ("branch_present", F.col("branch_id").isNotNull()),
        ("seller_present", F.col("seller_id").isNotNull()),
    ]


def ingest_store_sales_of(sales: DataFrame, out_dir: str) -> DataFrame:
    """Deduplicate till sales, quarantine rule breakers, write good rows by year.

    A null rule result counts as broken here: every rule guards a column the
    partitioned table relies on.  Returns the good rows as written.
    """
    broken = F.filter(F.array(*[F.when(~F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in sale_rules()]),
                      lambda x: x.isNotNull())
    # copies of a sale break the same rules, so each table looks for copies only among its own rows
    fine = F.size(broken) == 0
    good = distinct_sales(sales.where(fine)).withColumn("sale_year", F.year("sale_date").cast("int"))
    bad = distinct_sales(sales.where(~fine)).withColumn("_broken", broken) \
        .withColumn("rule", F.element_at("_broken", 1)) \
        .withColumn("broken_rules", F.array_join("_broken", ",")).drop("_broken")
    good.hint("rebalance", "sale_year").write.partitionBy("sale_year").parquet(f"{out_dir}/store_sales")
    bad.write.parquet(f"{out_dir}/store_sales_quarantine")
    return sales.sparkSession.read.parquet(f"{out_dir}/store_sales").select(*SALES_COLUMNS, "sale_year")


def ingest_store_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest_store_sales_of(Tables(spark, data_dir).store_sales, out_dir or run_dir(spark, "ingest_store_sales"))


# --- sales history -----------------------------------------------------------------

def ingest_sales_history(spark: SparkSession, data_dir: str, history_dir: str) -> DataFrame:
    """Add the stored till sales to the history at ``history_dir``; returns the history.

    The history holds every distinct sale, partitioned by sale year (any year)
    and customer bucket.  Sales that it has already aren't added again, so the
    load can run after every delivery and be repeated after a stop.
    """
    sales = Tables(spark, data_dir).store_sales.withColumns({
        "sale_year": F.year("sale_date").cast("int"), "bucket": customer_bucket("customer_id", CUSTOMER_BUCKETS)})
    append_new(sales, f"{history_dir}/sales", ["sale_id"], ("sale_year", "bucket"))
    return sales_history(spark, history_dir)


def sales_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The ingested sales with their partition columns, without the years that have expired."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(f"{history_dir}/sales")
    first = _first_year(spark, history_dir)
    return history if first is None else history.where(F.col("sale_year") >= first)


def sales_in_range_of(history: DataFrame, lo: str, hi: str) -> DataFrame:
    """Sales of the history with lo <= sale_date <= hi; reads only the years that can hold them."""
    return history.where(year_predicate("sale_date", "sale_year", lo, hi)).select(*SALES_COLUMNS)


def sales_in_range(spark: SparkSession, data_dir: str, lo: str = "2023-11-15", hi: str = "2024-02-15",
                   history_dir: str | None = None) -> DataFrame:
    """Distinct sales in [lo, hi] from the sales history at ``history_dir``.

    Without one, the stored sales are ingested into a new history first.
    """
    history = sales_history(spark, history_dir) if history_dir else \
        ingest_sales_history(spark, data_dir, run_dir(spark, "sales_in_range"))
    return sales_in_range_of(history, lo, hi)


SALES_IN_RANGE_SQL = """
SELECT DISTINCT * FROM store_sales
WHERE sale_date BETWEEN DATE '2023-11-15' AND DATE '2024-02-15'
"""


# --- yearly visits -----------------------------------------------------------------

def partition_visits_by_year_of(visits: DataFrame, out_dir: str, years=VISIT_YEARS) -> DataFrame:
    """Write covered visits by year and uncovered ones to a rejects table.

    Returns one row per visit with its partition year (null when no range
    covers it), read back from what was written, so a dropped row would show.
    """
    tagged = visits.withColumn("partition_year", covering_year("visit_date", years))
    (tagged.where(F.col("partition_year").isNotNull()).hint("rebalance", "partition_year")
     .write.partitionBy("partition_year").parquet(f"{out_dir}/visits"))
    tagged.where(F.col("partition_year").isNull()).write.parquet(f"{out_dir}/visits_rejects")
    parts = [visits.sparkSession.read.schema(YEARLY_VISITS_SCHEMA).parquet(f"{out_dir}/{name}")
             .select("visit_id", "visit_date", "partition_year") for name in ("visits", "visits_rejects")]
    return parts[0].unionByName(parts[1])


def yearly_visits(spark: SparkSession, visits_dir: str, lo: str, hi: str) -> DataFrame:
    """Visits in [lo, hi] as :func:`partition_visits_by_year` wrote them; reads only the years that can hold them.

    Visits that no year covers are in the rejects, which are read only when the
    range reaches beyond the covered years.
    """
    tables = ["visits"]
    if int(lo[:4]) < VISIT_YEARS[0] or int(hi[:4]) > VISIT_YEARS[1]:
        tables.append("visits_rejects")
    parts = [spark.read.schema(YEARLY_VISITS_SCHEMA).parquet(f"{visits_dir}/{name}") for name in tables]
    in_years = year_predicate("visit_date", "partition_year", lo, hi)
    found = parts[0].where(in_years)
    for part in parts[1:]:
        found = found.unionByName(part.where(F.col("visit_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))))
    return found.drop("partition_year")


def partition_visits_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return partition_visits_by_year_of(Tables(spark, data_dir).visits,
                                       out_dir or run_dir(spark, "partition_visits_by_year"))


PARTITION_VISITS_BY_YEAR_SQL = """
SELECT visit_id, visit_date,
       CAST(CASE WHEN year(visit_date) BETWEEN 2021 AND 2025 THEN year(visit_date) END AS INTEGER) AS partition_year
FROM visits
"""


# --- one year of sales in customer buckets -------------------------------------------

def customer_bucket(customer: str | F.Column, n: int) -> F.Column:
    """Bucket 0..n-1 from the 64-bit hash of the customer's id alone."""
    customer = F.col(customer) if isinstance(customer, str) else customer
    return F.pmod(F.xxhash64(customer.cast("bigint")), F.lit(n)).cast("int")


def sales_customer_buckets_of(sales: DataFrame, out_dir: str, year: int = 2024, n: int = 4) -> DataFrame:
    """Write one year of distinct sales partitioned by customer bucket.

    A lookup of one customer adds ``bucket = customer_bucket(id)`` and reads
    one of the n directories.
    """
    lo, hi = f"{year}-01-01", f"{year}-12-31"
    year_rows = sales.where(F.col("sale_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    laid = distinct_sales(year_rows).withColumn("bucket", customer_bucket("customer_id", n))
    laid.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{out_dir}/store_sales_{year}")
    return sales.sparkSession.read.parquet(f"{out_dir}/store_sales_{year}").select("sale_id", "customer_id", "bucket")


def sales_customer_buckets(spark: SparkSession, data_dir: str, year: int = 2024, n: int = 4,
                           out_dir: str | None = None) -> DataFrame:
    return sales_customer_buckets_of(Tables(spark, data_dir).store_sales,
                                     out_dir or run_dir(spark, "sales_customer_buckets"), year, n)


def customer_sales(sales: DataFrame, customer_id: int, n: int = CUSTOMER_BUCKETS) -> DataFrame:
    """One customer's sales from a table with ``n`` customer buckets; reads only the customer's bucket."""
    return sales.where((F.col("customer_id") == customer_id) & (F.col("bucket") == customer_bucket(F.lit(customer_id), n)))


# --- month partitions ------------------------------------------------------------------

def load_month_partition_of(sales: DataFrame, table_dir: str, year: int, month: int) -> DataFrame:
    """Load one month of distinct sales as its own partition of ``table_dir``.

    Bounds are [first day, first day of the next month).  A month already
    loaded is refused, so a second load can never double it; a load that
    stopped half way can be repeated and adds what is missing.
    """
    spark = sales.sparkSession
    lower = dt.date(year, month, 1)
    upper = dt.date(year + (month == 12), month % 12 + 1, 1)
    part = f"{table_dir}/sale_month={year:04d}-{month:02d}"
    if written(spark, part):
        raise FileExistsError(f"the month is already loaded at {part}")
    month_rows = sales.where((F.col("sale_date") >= F.lit(lower)) & (F.col("sale_date") < F.lit(upper)))
    n = append_new(month_rows, part, ["sale_id"]).count()
    return spark.createDataFrame([(lower, upper, n)], "lower date, upper date, row_count bigint").select(
        F.format_string("store_sales_%04d_%02d", F.year("lower"), F.month("lower")).alias("partition_name"), "*")


def load_month_partition(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12,
                         table_dir: str | None = None) -> DataFrame:
    return load_month_partition_of(Tables(spark, data_dir).store_sales,
                                   table_dir or f"{run_dir(spark, 'load_month_partition')}/store_sales_monthly",
                                   year, month)


LOAD_MONTH_PARTITION_SQL = """
SELECT 'store_sales_2024_12' AS partition_name, DATE '2024-12-01' AS lower, DATE '2025-01-01' AS upper,
       COUNT(DISTINCT sale_id) AS row_count
FROM store_sales WHERE sale_date >= DATE '2024-12-01' AND sale_date < DATE '2025-01-01'
"""


# --- retention -------------------------------------------------------------------------

def _first_year(spark: SparkSession, history_dir: str) -> int | None:
    """The first year that retention keeps, or None when nothing has expired."""
    path = f"{history_dir}/retention"
    if not path_exists(spark, path):
        return None
    return spark.read.schema("first_year int").parquet(path).agg(F.max("first_year")).first()[0]


def expire_partitions_of(spark: SparkSession, history_dir: str, as_of: str, months: int = 24,
                         years=SALES_YEARS) -> DataFrame:
    """Drop yearly partitions whose upper bound is on or before Jan 1 of the cutoff year.

    Cutoff year = year of (as_of - months).  The first year kept is stored
    beside the history, and :func:`sales_history` filters its partitions by it,
    so expired years are never read again.  Their files are left to the
    storage's lifecycle rules.  Returns the dropped years that held rows.
    """
    cutoff = spark.range(1).select(F.year(F.add_months(F.lit(as_of).cast("date"), -months))).first()[0]
    dropped = [y for y, _, upper in _year_bounds(*years) if upper <= dt.date(cutoff, 1, 1)]
    current = sales_history(spark, history_dir)
    if dropped:
        spark.createDataFrame([(max(dropped) + 1,)], "first_year int").coalesce(1).write.mode("append") \
            .parquet(f"{history_dir}/retention")
    return (current.where(F.col("sale_year").isin(dropped))
            .groupBy(F.col("sale_year").alias("partition_year")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.col("partition_year").cast("int"), F.col("row_count").cast("bigint")))


def expire_partitions(spark: SparkSession, data_dir: str, as_of: str = "2025-10-03", months: int = 24,
                      history_dir: str | None = None) -> DataFrame:
    """Expire the years past retention in the sales history; without one, in a new history of the stored sales."""
    if history_dir is None:
        history_dir = run_dir(spark, "expire_partitions")
        ingest_sales_history(spark, data_dir, history_dir)
    return expire_partitions_of(spark, history_dir, as_of, months)


EXPIRE_PARTITIONS_SQL = """
SELECT CAST(year(sale_date) AS INTEGER) AS partition_year, COUNT(DISTINCT sale_id) AS row_count
FROM store_sales WHERE year(sale_date) BETWEEN 2020 AND 2022 GROUP BY 1
"""


# --- partition report ------------------------------------------------------------------

def partition_report_of(spark: SparkSession, table_path: str, years=SALES_YEARS) -> DataFrame:
    """Rows, stored bytes and presence per declared year, largest first.

    Sizes come from the files' metadata (one row per file), so the report
    reads no data pages beyond the row counts.
    """
    t = spark.read.parquet(table_path)
    per_file = (t.select("sale_year", F.col("_metadata.file_path").alias("f"),
                         F.col("_metadata.file_size").alias("s"))
                .groupBy("sale_year", "f").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s")))
    per_year = per_file.groupBy("sale_year").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    declared = spark.createDataFrame([(y,) for y in range(years[0], years[1] + 1)], "partition_year int")
    return (declared.join(per_year, declared["partition_year"] == per_year["sale_year"], "left")
            .select("partition_year", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("s", F.lit(0)).cast("bigint").alias("size_bytes"),
                    size_text(F.coalesce("s", F.lit(0))).alias("size_text"),
                    F.col("n").isNotNull().alias("present"))
            .orderBy(F.col("size_bytes").desc(), "partition_year"))


def partition_report(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    """Report on the yearly partitions that :func:`ingest_store_sales` wrote below ``sales_dir``.

    Without ``sales_dir`` the stored sales are ingested first.
    """
    if sales_dir is None:
        sales_dir = run_dir(spark, "partition_report")
        ingest_store_sales(spark, data_dir, sales_dir)
    return partition_report_of(spark, f"{sales_dir}/store_sales")


# --- clustered copies ------------------------------------------------------------------

def cluster_write(df: DataFrame, keys: list[str], path: str, rows_per_file: int = 1_000_000,
                  writer_options: dict | None = None) -> str:
    """Rewrite ``df`` range-partitioned and sorted on ``keys``; returns the path.

    Each output file holds one contiguous key range, so files never overlap
    and min/max statistics skip all but the matching files.  Ranging on the
    full key splits a hot leading value (the walk-in customer) over several
    files instead of one oversized task.
    """
    n = max(1, -(-df.count() // rows_per_file))
    w = (df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
         .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys]).write)
    w.options(**(writer_options or {})).parquet(path)
    return path


def cluster_sales_of(sales: DataFrame, out_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Sales (repeats kept) clustered by customer, date and sale id."""
    path = cluster_write(sales, ["customer_id", "sale_date", "sale_id"], f"{out_dir}/store_sales_clustered",
                         rows_per_file)
    return sales.sparkSession.read.parquet(path).select(*SALES_COLUMNS)


def cluster_sales(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000,
                  out_dir: str | None = None) -> DataFrame:
    return cluster_sales_of(Tables(spark, data_dir).store_sales, out_dir or run_dir(spark, "cluster_sales"),
                            rows_per_file)


CLUSTER_SALES_SQL = "SELECT * FROM store_sales"


def lookup_layout_of(accounts: DataFrame, out_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Accounts sorted by account number with a Bloom filter per file on it."""
    path = cluster_write(accounts, ["account_number"], f"{out_dir}/accounts_by_number", rows_per_file,
                         {"parquet.bloom.filter.enabled#account_number": "true",
                          "parquet.bloom.filter.expected.ndv#account_number": str(rows_per_file)})
    return accounts.sparkSession.read.parquet(path).select(*accounts.columns)


def lookup_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return lookup_layout_of(Tables(spark, data_dir).accounts, out_dir or run_dir(spark, "lookup_layout"))


LOOKUP_LAYOUT_SQL = "SELECT * FROM accounts"


def filtered_extract_of(customers: DataFrame, out_dir: str, city: str = "Puerto Alto") -> DataFrame:
    """The active customers of one city as their own clustered table."""
    subset = customers.where((F.col("city") == city) & F.col("active"))
    path = cluster_write(subset, ["registered_at", "customer_id"], f"{out_dir}/customers_active_city")
    return customers.sparkSession.read.parquet(path).select(*customers.columns)


def filtered_extract(spark: SparkSession, data_dir: str, city: str = "Puerto Alto",
                     out_dir: str | None = None) -> DataFrame:
    return filtered_extract_of(Tables(spark, data_dir).customers, out_dir or run_dir(spark, "filtered_extract"), city)


FILTERED_EXTRACT_SQL = "SELECT * FROM customers WHERE city = 'Puerto Alto' AND active"


INGEST_STORE_SALES_SQL = """
SELECT DISTINCT *, CAST(year(sale_date) AS INTEGER) AS sale_year FROM store_sales
WHERE sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
  AND quantity > 0 AND unit_price > 0 AND total >= 0 AND branch_id IS NOT NULL AND seller_id IS NOT NULL
"""
