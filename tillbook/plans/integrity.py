"""The company's declared integrity rules and the jobs that check them.

The rule tables below are the specification: required columns, value rules,
unique columns, references and text lengths per table.  Each check job runs
them over the stored tables; ``integrity_report`` runs them all in one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.expressions import SUM_MONEY
from tillbook.operators.constraints import (
    foreign_key_violations, length_violations, not_null_violations, row_violations, rule_violations,
    unique_violations,
)
from tillbook.session import run_dir
from tillbook.sources.tables import SCHEMAS, Tables

# Required (not null) columns per table; store_sales requires every column.
REQUIRED = {
    "customers": ["full_name", "email"],
    "products": ["name", "unit_price", "stock", "min_stock", "status"],
    "shop_orders": ["customer_id", "status", "total_amount"],
    "order_lines": ["order_id", "product_code", "quantity", "unit_price", "subtotal"],
    "payments": ["order_id", "method", "amount", "status"],
    "accounts": ["account_number", "holder", "balance"],
    "patients": ["national_id", "first_names", "last_names", "birth_date"],
    "staff": ["full_name"],
    "visits": ["patient_id", "doctor_id", "visit_date", "diagnosis"],
    "appointments": ["patient_id", "doctor_id", "starts_at", "reason"],
    "store_sales": [f.name for f in SCHEMAS["store_sales"].fields],
}

# Value rules per table as (name, SQL predicate); a null result passes.
RULES = {
    "products": [("price_positive", "unit_price > 0"), ("stock_nonnegative", "stock >= 0"),
                 ("min_stock_nonnegative", "min_stock >= 0"),
                 ("status_valid", "status IN ('ACTIVE', 'INACTIVE')")],
    "shop_orders": [("status_valid", "status IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'CANCELLED')"),
                    ("total_nonnegative", "total_amount >= 0")],
    "order_lines": [("quantity_positive", "quantity > 0"), ("price_positive", "unit_price > 0"),
                    ("subtotal_nonnegative", "subtotal >= 0")],
    "payments": [("amount_positive", "amount > 0"),
                 ("status_valid", "status IN ('PROCESSING', 'APPROVED', 'REJECTED')")],
    "accounts": [("balance_nonnegative", "balance >= 0")],
    "patients": [("gender_valid", "gender IN ('M', 'F')")],
    "appointments": [("status_valid", "status IN ('SCHEDULED', 'CONFIRMED', 'ATTENDED', 'CANCELLED')")],
}

# Columns whose non-null values must be unique.
UNIQUE = [("customers", "email"), ("products", "product_code"), ("payments", "reference"),
          ("accounts", "account_number"), ("patients", "national_id"), ("staff", "email")]

# References: (child table, column, parent table, parent column).
REFERENCES = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_code", "products", "product_code"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("visits", "patient_id", "patients", "patient_id"),
    ("appointments", "patient_id", "patients", "patient_id"),
    ("visits", "doctor_id", "staff", "staff_id"),
    ("appointments", "doctor_id", "staff", "staff_id"),
]

# Text lengths in characters: (table, column, max, exact).
LENGTHS = [
    ("customers", "full_name", 200, False), ("customers", "email", 200, False),
    ("customers", "phone", 20, False),
    ("products", "product_code", 20, False), ("products", "name", 200, False),
    ("patients", "national_id", 8, True), ("patients", "first_names", 50, False),
    ("patients", "last_names", 50, False), ("patients", "phone", 15, False),
    ("patients", "email", 100, False),
    ("accounts", "account_number", 20, False), ("accounts", "holder", 100, False),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null_of(tables) -> DataFrame:
    """Rows whose required columns are null, one per (table, rule, row)."""
    return _union([not_null_violations(tables[t], t, cols) for t, cols in REQUIRED.items()])


def check_rules_of(tables) -> DataFrame:
    """Rows breaking a value rule; unknown (null) results pass."""
    return _union([rule_violations(tables[t], t, {n: F.expr(p) for n, p in rules})
                   for t, rules in RULES.items()])


def check_unique_of(tables) -> DataFrame:
    """Values occurring more than once in a unique column."""
    return _union([unique_violations(tables[t], t, c) for t, c in UNIQUE])


def check_foreign_keys_of(tables) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    return _union([foreign_key_violations(tables[t], t, c, tables[p], pc) for t, c, p, pc in REFERENCES])


def check_type_bounds_of(tables) -> DataFrame:
    """Text values beyond their declared length.

    Decimal columns are read with their declared precision, so a stored value
    that did not fit would already fail the typed read.
    """
    limited = dict.fromkeys(t for t, *_ in LENGTHS)
    return _union([length_violations(tables[t], t, [rule for name, *rule in LENGTHS if name == t]) for t in limited])


def row_rules(table: str) -> list[tuple[str, F.Column]]:
    """Every row-level rule of a table as (name, predicate true when broken)."""
    out = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED.get(table, [])]
    out += [(n, ~F.expr(p)) for n, p in RULES.get(table, [])]
    for t, c, n, exact in LENGTHS:
        if t == table:
            out.append((f"length:{c}", (F.length(c) != n) if exact else (F.length(c) > n)))
    return out


def all_violations_of(tables) -> DataFrame:
    """Every violation of every rule as (table, rule, key).

    Row-level rules (required columns, value rules, text lengths) run in one
    scan per table; duplicate values and missing parents each need their
    own aggregate or anti-join.  Repeated copies of a row may repeat a
    violation; summaries count distinct keys.
    """
    rows = [row_violations(tables[t], t, row_rules(t)) for t in SCHEMAS if row_rules(t)]
    uniq = check_unique_of(tables).select("table", F.concat(F.lit("unique:"), "column").alias("rule"),
                                          F.col("value").alias("key"))
    return _union(rows + [check_foreign_keys_of(tables), uniq])


def summarize_violations(violations: DataFrame) -> DataFrame:
    return (violations.groupBy("table", "rule")
            .agg(F.countDistinct("key").alias("violations"), F.min("key").alias("sample_key")))


def integrity_report_of(tables, out_dir: str) -> DataFrame:
    """Run every check in one job, store the full list, summarise per rule.

    The full violation list is written once to ``out_dir``/violations and
    the summary is computed from the stored copy.
    """
    spark = tables["customers"].sparkSession
    path = f"{out_dir}/violations"
    # the union of many shuffled checks would write a file per task of every branch;
    # rebalancing lets adaptive execution size the output files instead
    all_violations_of(tables).hint("rebalance").write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    return summarize_violations(stored).orderBy("table", "rule")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_not_null_of(Tables(spark, data_dir))


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_rules_of(Tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_unique_of(Tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_foreign_keys_of(Tables(spark, data_dir))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_type_bounds_of(Tables(spark, data_dir))


def integrity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return integrity_report_of(Tables(spark, data_dir), out_dir or run_dir(spark, "integrity_report"))


# --- order totals --------------------------------------------------------------

def recompute_order_totals_of(tables, out_dir: str | None = None) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines.

    With ``out_dir`` the corrected orders table is written there.  Lines of
    missing orders are ignored; an order without lines totals 0.
    """
    orders = tables["shop_orders"]
    sums = tables["order_lines"].groupBy("order_id").agg(F.sum("subtotal").alias("_lines"))
    fixed = (orders.join(sums, "order_id", "left")
             .withColumn("new_total", F.coalesce("_lines", F.lit(0)).cast(SUM_MONEY))
             .drop("_lines"))
    if out_dir is not None:
        (fixed.withColumn("total_amount", F.col("new_total").cast("decimal(12,2)")).drop("new_total")
         .select(*orders.columns).write.mode("errorifexists").parquet(f"{out_dir}/shop_orders"))
    return (fixed.where(F.col("total_amount") != F.col("new_total"))
            .select("order_id", F.col("total_amount").alias("old_total"), "new_total"))


def recompute_order_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return recompute_order_totals_of(Tables(spark, data_dir), out_dir or run_dir(spark, "recompute_order_totals"))


# --- the same rules in plain SQL -------------------------------------------------

def _first(table: str) -> str:
    return SCHEMAS[table].fields[0].name


CHECK_NOT_NULL_SQL = " UNION ".join(
    f"SELECT '{t}' AS \"table\", 'not_null:{c}' AS rule, CAST({_first(t)} AS VARCHAR) AS key FROM {t} "
    f"WHERE {c} IS NULL" for t, cols in REQUIRED.items() for c in cols)

CHECK_RULES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{n}' AS rule, CAST({_first(t)} AS VARCHAR) AS key FROM {t} "
    f"WHERE NOT COALESCE({p}, TRUE)" for t, rules in RULES.items() for n, p in rules)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, COUNT(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1" for t, c in UNIQUE)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", 'fk:{c}' AS rule, CAST({_first(t)} AS VARCHAR) AS key FROM {t} ch "
    f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} pa WHERE pa.{pc} = ch.{c})"
    for t, c, p, pc in REFERENCES)

CHECK_TYPE_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", 'length:{c}' AS rule, CAST({_first(t)} AS VARCHAR) AS key, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} "
    f"WHERE {c} IS NOT NULL AND length({c}) {'<>' if exact else '>'} {n}" for t, c, n, exact in LENGTHS)

INTEGRITY_REPORT_SQL = f"""
WITH v AS (
  {CHECK_NOT_NULL_SQL}
  UNION ALL {CHECK_RULES_SQL}
  UNION ALL {CHECK_FOREIGN_KEYS_SQL}
  UNION ALL SELECT "table", rule, key FROM ({CHECK_TYPE_BOUNDS_SQL})
  UNION ALL SELECT "table", 'unique:' || "column", value FROM ({CHECK_UNIQUE_SQL}))
SELECT "table", rule, COUNT(DISTINCT key) AS violations, MIN(key) AS sample_key FROM v GROUP BY 1, 2
"""

RECOMPUTE_ORDER_TOTALS_SQL = """
WITH s AS (SELECT order_id, SUM(subtotal) AS t FROM order_lines GROUP BY order_id)
SELECT o.order_id, o.total_amount AS old_total, CAST(COALESCE(s.t, 0) AS DECIMAL(38,2)) AS new_total
FROM shop_orders o LEFT JOIN s ON s.order_id = o.order_id
WHERE o.total_amount <> COALESCE(s.t, 0)
"""
