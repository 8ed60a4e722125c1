"""The daily request batch: one day's log in, one consistent snapshot out.

A batch starts from the newest published snapshot, or from the stored tables
when there is none, so it sees the orders, payments, stock, balances, bookings
and treatments that earlier batches left.  Requests that an earlier batch
applied are not applied again and keep their outcome.

The batch parses the log (typed tables per kind and a quarantine), applies
every kind in request_id order - orders, payments and cancellations
together because they share stock and order states; transfers and
adjustments together because they share balances; bookings and treatments
on their own because nothing else touches them - and writes what changed into
a folder of its own, ``batch=<number>``.  The folders of all batches together are
ordinary tables partitioned by batch: rows that batches added, and rows that
replace earlier ones with the same key (orders whose status changed, accounts
whose balance changed), of which the newest batch's counts.  Only the product
stock, a small reference table, is rewritten.

A batch counts once its number is in the table ``batches``, which is written
last, so readers see either the snapshot before or the new one whole.  A batch
stopped half way is never listed; running it again applies it under a new number.
"""

from __future__ import annotations

import hashlib
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.bank import apply_bank_requests_of
from tillbook.plans.clinic_requests import book_appointments_of, register_treatments_of
from tillbook.plans.shop_requests import apply_shop_requests_of
from tillbook.session import checkpoint_dir
from tillbook.sources.files import path_exists
from tillbook.sources.requests import KINDS, PublishedRequests, publish_parsed_requests
from tillbook.sources.tables import SCHEMAS, TABLES, Tables

OUTCOME_COLUMNS = ["request_id", "kind", "accepted", "reason"]
# What identifies a row that a later batch replaces.
REPLACED_BY = {"shop_orders": "order_id", "accounts": "account_number"}
# Where a batch writes the rows that it adds to a table, and those that replace earlier ones.
ADDED = {
    "shop_orders": "shop/shop_orders_added", "order_lines": "shop/order_lines_added",
    "payments": "shop/payments_added", "stock_movements": "shop/stock_movements",
    "account_movements": "bank/movements", "appointments": "bookings/appointments_added",
    "treatments": "treatments/treatments", "audit_bookings": "bookings/audit", "audit_treatments": "treatments/audit",
    "requests_classified": "requests/classified", "requests_quarantine": "requests/quarantine", "outcomes": "outcomes",
}
REPLACED = {"shop_orders": "shop/shop_orders_changed", "accounts": "bank/accounts_changed"}


def daily_request_batch_of(tables, out_root: str, day: str | None = None) -> DataFrame:
    """Apply one day's requests (all stored requests when ``day`` is None) to the newest snapshot.

    Returns request_id, kind, accepted, reason for every distinct request of
    the batch, read back from the published snapshot.
    """
    spark = tables["requests"].sparkSession
    log = tables["requests"]
    if day is not None:
        log = log.where(F.to_date("submitted_at") == F.lit(day).cast("date"))
    asked = log.select("request_id").distinct()
    state, last_treatment = {n: tables[n] for n in TABLES}, 0
    if path_exists(spark, f"{out_root}/batches"):
        state = {n: snapshot_table(tables, out_root, n) for n in TABLES if n != "requests"}
        last_treatment = snapshot_table(tables, out_root, "treatments").agg(F.max("treatment_id")).first()[0] or 0
        log = log.join(snapshot_table(tables, out_root, "outcomes").select("request_id"), "request_id", "left_anti")
        log = log.select(*SCHEMAS["requests"].names)
        if not log.take(1):
            return snapshot_table(tables, out_root, "outcomes").join(asked, "request_id", "left_semi")
    number = time.time_ns()
    out = f"{out_root}/batch={number}"

    classified = publish_parsed_requests(log, f"{out}/requests")
    state["requests"] = PublishedRequests(spark, f"{out}/requests")
    shop = apply_shop_requests_of(state, f"{out}/shop")
    bank = apply_bank_requests_of(state, f"{out}/bank")
    booked = book_appointments_of(state, f"{out}/bookings")
    treated = register_treatments_of(state, f"{out}/treatments", last_treatment)
    unknown = (classified.where(~F.col("kind").isin(*KINDS) | F.col("kind").isNull())
               .select("request_id", "kind", F.lit(False).alias("accepted"), F.lit("UNKNOWN_KIND").alias("reason")))
    outcomes = reduce(DataFrame.unionByName, [
        shop.select(*OUTCOME_COLUMNS), bank.select(*OUTCOME_COLUMNS),
        booked.select("request_id", F.lit("BOOK").alias("kind"), "accepted", "reason"),
        treated.select("request_id", F.lit("TREAT").alias("kind"), "accepted", "reason"),
        unknown])
    outcomes.write.mode("errorifexists").parquet(f"{out}/outcomes")
    spark.createDataFrame([(number,)], "batch long").coalesce(1).write.mode("append").parquet(f"{out_root}/batches")
    return snapshot_table(tables, out_root, "outcomes").join(asked, "request_id", "left_semi")


def _of_batches(spark: SparkSession, out_root: str, folder: str) -> DataFrame:
    """What all complete batches wrote to ``folder``, with the column ``batch``."""
    rows = spark.read.option("basePath", out_root).parquet(f"{out_root}/batch=*/{folder}")
    return rows.join(spark.read.schema("batch long").parquet(f"{out_root}/batches"), "batch", "left_semi")


def snapshot_table(tables, out_root: str, name: str) -> DataFrame:
    """One table of the newest snapshot: the stored ``tables`` with what all batches below ``out_root`` did to them."""
    spark = tables["requests"].sparkSession
    if name == "products":
        last = spark.read.schema("batch long").parquet(f"{out_root}/batches").agg(F.max("batch")).first()[0]
        return spark.read.schema(SCHEMAS[name]).parquet(f"{out_root}/batch={last}/shop/products")
    parts = [tables[name]] if name in SCHEMAS else []
    if name in ADDED:
        parts.append(_of_batches(spark, out_root, ADDED[name]).drop("batch"))
    rows = reduce(DataFrame.unionByName, parts)
    if name not in REPLACED:
        return rows
    key = REPLACED_BY[name]
    changed = _of_batches(spark, out_root, REPLACED[name])
    newest = changed.groupBy(key).agg(F.max_by(F.struct(*rows.columns), "batch").alias("_row")).select("_row.*")
    return rows.join(newest.select(key), key, "left_anti").select(*rows.columns).unionByName(newest)


def daily_request_batch(spark: SparkSession, data_dir: str, day: str | None = None,
                        out_root: str | None = None) -> DataFrame:
    """Apply the stored requests, or those of one day, to the newest snapshot below ``out_root``.

    Without ``out_root`` the snapshots of a data folder live in the shared
    folder, so the batches of successive days follow one another.
    """
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return daily_request_batch_of(Tables(spark, data_dir),
                                  out_root or f"{checkpoint_dir(spark)}/tillbook-snapshots/{folder}", day)
