"""Bank requests: transfers, relative adjustments and all-or-nothing change sets.

Accounts are found by exact account number; a number held by no row or by
several rows is unknown, so it can never be debited by mistake.  Requests
apply in request_id order and a refused request changes nothing; the order
dependence (a refusal frees the money it would have taken) is decided by
:func:`tillbook.operators.admission.admit_in_order`, which never folds one
account's requests in a single task, however hot the account.

A balance must also fit its column.  A credit that would raise one above
``MOST_MONEY`` is refused with BALANCE_LIMIT, like any other request that can't
apply, so no single request stops a log.

Every job writes its new tables below ``out_dir`` (never over its inputs)
and returns the per-request outcomes read back from what it wrote.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.expressions import MONEY, decimal_2
from tillbook.operators.admission import admit_in_order, levels_after
from tillbook.operators.ranking import materialize
from tillbook.session import run_dir
from tillbook.sources.requests import typed_requests
from tillbook.sources.tables import Tables

AMOUNT = "decimal(38,2)"
# The largest balance or movement that a stored decimal(12,2) can hold.
MOST_MONEY = Decimal("9999999999.99")


def known_accounts(accounts: DataFrame) -> DataFrame:
    """account_number -> (account_id, balance) for numbers held by exactly one row."""
    return (accounts.where(F.col("account_number").isNotNull())
            .groupBy("account_number")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("account_id").alias("account_id"),
                 F.first("balance").alias("balance"))
            .where(F.col("_n") == 1).drop("_n"))


def _levels(known: DataFrame) -> DataFrame:
    return known.select(F.col("account_number").alias("res"), F.col("balance").cast(AMOUNT).alias("level"))


def _write_accounts(accounts: DataFrame, known: DataFrame, nets: DataFrame, path: str) -> None:
    """The accounts whose balance changed, with the new balance; ``nets``: res, net.

    Only changed rows are written; they replace the stored rows with the same
    account number (see :func:`accounts_after`), so a batch never copies every
    account.
    """
    add = (nets.groupBy("res").agg(F.sum("net").alias("_add")).where(F.col("_add") != 0)
           .join(known.select(F.col("account_number").alias("res")), "res", "left_semi"))
    (accounts.join(add, accounts["account_number"] == add["res"])
     .withColumn("balance", (F.col("balance") + F.col("_add")).cast(MONEY))
     .select(*accounts.columns).write.mode("errorifexists").parquet(path))


def accounts_after(accounts: DataFrame, out_dir: str) -> DataFrame:
    """The stored accounts with a bank batch's changed rows swapped in by account number, which only they hold."""
    changed = accounts.sparkSession.read.schema(accounts.schema).parquet(f"{out_dir}/accounts_changed")
    return accounts.join(changed.select("account_number"), "account_number", "left_anti").unionByName(changed)


# --- transfers and adjustments ---------------------------------------------------------

BANK_KINDS = ("TRANSFER", "ADJUST")
OUTCOME_COLUMNS = ["request_id", "kind", "accepted", "reason", "from_balance", "to_balance", "balance"]


def _screen_transfers(tables, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(screened requests, legs): a debit checked against the balance, then a credit."""
    known_nums = known.select(F.col("account_number"))
    t = typed_requests(tables["requests"], "TRANSFER")
    frm = known_nums.withColumnRenamed("account_number", "from_account").withColumn("_fk", F.lit(True))
    to = known_nums.withColumnRenamed("account_number", "to_account").withColumn("_tk", F.lit(True))
    reason = (F.when(~F.col("readable"), "BAD_PAYLOAD")
              .when(F.col("_amount").isNull() | (F.col("_amount") <= 0), "BAD_AMOUNT")
              .when(F.col("_fk").isNull() | F.col("_tk").isNull(), "UNKNOWN_ACCOUNT")
              .when(F.col("_amount") > MOST_MONEY, "INSUFFICIENT_BALANCE"))
    screened = materialize(t.withColumn("_amount", decimal_2("amount", AMOUNT))
                           .join(frm, "from_account", "left").join(to, "to_account", "left")
                           .withColumn("static_reason", reason))
    valid = screened.where(F.col("static_reason").isNull())
    legs = (valid.select("request_id", F.col("from_account").alias("res"), (-F.col("_amount")).alias("net"),
                         (-F.col("_amount")).alias("check"))
            .unionByName(valid.select("request_id", F.col("to_account").alias("res"), F.col("_amount").alias("net"),
                                      F.lit(None).cast(AMOUNT).alias("check"))))
    return screened, legs


def _screen_adjustments(tables, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    t = typed_requests(tables["requests"], "ADJUST")
    k = known.select(F.col("account_number").alias("account"), F.lit(True).alias("_known"))
    reason = (F.when(~F.col("readable"), "BAD_PAYLOAD")
              .when(F.col("_known").isNull(), "UNKNOWN_ACCOUNT")
              .when(F.col("_delta").isNull(), "BAD_AMOUNT")
              .when(F.col("_delta") > MOST_MONEY, "BALANCE_LIMIT")
              .when(F.col("_delta") < -MOST_MONEY, "INSUFFICIENT_BALANCE"))
    screened = materialize(t.withColumn("_delta", decimal_2("delta", AMOUNT)).join(k, "account", "left")
                           .withColumn("static_reason", reason))
    legs = (screened.where(F.col("static_reason").isNull())
            .select("request_id", F.col("account").alias("res"), F.col("_delta").alias("net"),
                    F.col("_delta").alias("check")))
    return screened, legs


def _named_accounts(requests: DataFrame, kinds) -> DataFrame:
    """The account numbers that requests of ``kinds`` name, so that no other account is shuffled."""
    fields = {"TRANSFER": ("from_account", "to_account"), "ADJUST": ("account",)}
    named = [typed_requests(requests, kind).select(F.explode(F.array(*fields[kind])).alias("account_number")) for kind in kinds]
    return materialize(reduce(DataFrame.unionByName, named).distinct())


def apply_bank_requests_of(tables, out_dir: str, kinds=BANK_KINDS) -> DataFrame:
    """Apply TRANSFER and ADJUST requests together in one request_id order.

    Both kinds move the same balances, so they are decided by one admission
    run.  Writes outcomes, movements, a per-account statement and the
    changed accounts (``accounts_changed``) below ``out_dir`` and returns the
    outcomes read back.
    """
    spark = tables["accounts"].sparkSession
    accounts = tables["accounts"]
    known = materialize(known_accounts(accounts.join(_named_accounts(tables["requests"], kinds), "account_number", "left_semi")))
    levels = _levels(known)
    parts, legs = {}, []
    if "TRANSFER" in kinds:
        parts["TRANSFER"], lt = _screen_transfers(tables, known)
        legs.append(lt)
    if "ADJUST" in kinds:
        parts["ADJUST"], la = _screen_adjustments(tables, known)
        legs.append(la)
    legs_df = materialize(reduce(DataFrame.unionByName, legs))
    decided = materialize(admit_in_order(legs_df, levels, MOST_MONEY))
    after_full = materialize(levels_after(legs_df, decided, levels)
                             .select("request_id", "res", "net", "level_before", "level_after"))
    after = after_full.select("request_id", "res", "level_after")
    ok_ids = decided.where("accepted").select("request_id")
    reason = F.coalesce("static_reason", F.when(F.col("over"), "BALANCE_LIMIT").when(~F.col("accepted"), "INSUFFICIENT_BALANCE"))
    outcomes, moves = [], []
    if "TRANSFER" in kinds:
        s = parts["TRANSFER"]
        fb = after.withColumnRenamed("res", "from_account").withColumnRenamed("level_after", "from_balance")
        tb = after.withColumnRenamed("res", "to_account").withColumnRenamed("level_after", "to_balance")
        outcomes.append(s.join(decided, "request_id", "left")
                        .join(fb, ["request_id", "from_account"], "left").join(tb, ["request_id", "to_account"], "left")
                        .select("request_id", F.lit("TRANSFER").alias("kind"),
                                F.coalesce("accepted", F.lit(False)).alias("accepted"), reason.alias("reason"),
                                F.col("from_balance").cast(MONEY).alias("from_balance"),
                                F.col("to_balance").cast(MONEY).alias("to_balance"),
                                F.lit(None).cast(MONEY).alias("balance")))
        moves.append(s.join(ok_ids, "request_id", "left_semi").select(
            F.col("request_id").alias("movement_id"), F.lit("TRANSFER").alias("kind"), "from_account", "to_account",
            F.col("_amount").cast(MONEY).alias("amount"), "description", F.col("submitted_at").alias("moved_at"),
            F.lit("COMPLETED").alias("status")))
    if "ADJUST" in kinds:
        s = parts["ADJUST"]
        outcomes.append(s.join(decided, "request_id", "left")
                        .join(after.withColumnRenamed("res", "account"), ["request_id", "account"], "left")
                        .select("request_id", F.lit("ADJUST").alias("kind"),
                                F.coalesce("accepted", F.lit(False)).alias("accepted"), reason.alias("reason"),
                                F.lit(None).cast(MONEY).alias("from_balance"), F.lit(None).cast(MONEY).alias("to_balance"),
                                F.col("level_after").cast(MONEY).alias("balance")))
        moves.append(s.join(ok_ids, "request_id", "left_semi").select(
            F.col("request_id").alias("movement_id"), F.lit("ADJUST").alias("kind"),
            F.lit(None).cast("string").alias("from_account"), F.col("account").alias("to_account"),
            F.col("_delta").cast(MONEY).alias("amount"), F.lit(None).cast("string").alias("description"),
            F.col("submitted_at").alias("moved_at"), F.lit("COMPLETED").alias("status")))
    reduce(DataFrame.unionByName, outcomes).select(*OUTCOME_COLUMNS) \
        .write.mode("errorifexists").parquet(f"{out_dir}/outcomes")
    kinds_of = reduce(DataFrame.unionByName, [parts[k].select("request_id", F.lit(k).alias("kind")) for k in parts])
    (after_full.join(kinds_of, "request_id")
     .select(F.col("res").alias("account_number"), "request_id", "kind", F.col("net").cast(MONEY).alias("change"),
             F.col("level_before").cast(MONEY).alias("balance_before"),
             F.col("level_after").cast(MONEY).alias("balance_after"))
     .write.mode("errorifexists").parquet(f"{out_dir}/statement"))
    reduce(DataFrame.unionByName, moves).write.mode("errorifexists").parquet(f"{out_dir}/movements")
    accepted_legs = legs_df.join(ok_ids, "request_id", "left_semi")
    _write_accounts(accounts, known, accepted_legs, f"{out_dir}/accounts_changed")
    return spark.read.parquet(f"{out_dir}/outcomes")


def account_statement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per account, every accepted transfer leg and adjustment in request order with the balance.

    Runs the bank batch and reads its statement table: account_number,
    request_id, kind, change, balance_before, balance_after.  A transfer to
    the same account appears once with change 0.
    """
    out = out_dir or run_dir(spark, "account_statement")
    apply_bank_requests_of(Tables(spark, data_dir), out)
    return spark.read.parquet(f"{out}/statement")


def apply_transfers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply TRANSFER requests in order; refuse overdrafts, bad amounts, unknown accounts."""
    return (apply_bank_requests_of(Tables(spark, data_dir), out_dir or run_dir(spark, "apply_transfers"),
                                   ("TRANSFER",))
            .select("request_id", "accepted", "reason", "from_balance", "to_balance"))


def apply_adjustments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply ADJUST requests in order as relative changes; never below zero."""
    return (apply_bank_requests_of(Tables(spark, data_dir), out_dir or run_dir(spark, "apply_adjustments"),
                                   ("ADJUST",))
            .select("request_id", "accepted", "reason", "balance"))


def atomic_adjustments_of(tables, out_dir: str) -> DataFrame:
    """Apply every ADJUST request as one change set, whole or not at all.

    The set fails when any request is unusable or any account would end
    below zero or above what its column holds.  New balances are computed once, the verdict is a single
    aggregate, and exactly one accounts table is written: the new balances
    when the set holds, else the old ones.
    """
    spark = tables["accounts"].sparkSession
    accounts = tables["accounts"]
    known = known_accounts(tables["accounts"])
    screened, _ = _screen_adjustments(tables, known)
    unusable = F.col("static_reason").isin("BAD_PAYLOAD", "UNKNOWN_ACCOUNT", "BAD_AMOUNT")
    bad_requests = screened.where(unusable).select(F.lit(1).alias("_bad"))
    sums = screened.where(~F.coalesce(unusable, F.lit(False))).groupBy("account").agg(F.try_sum("_delta").alias("_sum"))
    after = (known.join(sums, known["account_number"] == sums["account"])
             .select("account_number", F.try_add("balance", "_sum").alias("_new"), F.lit(True).alias("_set")))
    changed = (accounts.join(after, "account_number", "left")
               .withColumn("balance", F.when(F.col("_set"), F.col("_new")).otherwise(F.col("balance"))))
    negative = changed.where("balance is null or balance < 0 or balance > " + str(MOST_MONEY)).select(F.lit(1).alias("_bad"))
    failed = bad_requests.unionByName(negative).limit(1).count() > 0
    changed = changed.withColumn("balance", F.col("balance").cast(MONEY))
    result = accounts.withColumn("applied", F.lit(False)) if failed else \
        changed.select(*accounts.columns).withColumn("applied", F.lit(True))
    result.write.mode("errorifexists").parquet(f"{out_dir}/accounts")
    return spark.read.parquet(f"{out_dir}/accounts").select("account_id", "balance", "applied")


def atomic_adjustments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return atomic_adjustments_of(Tables(spark, data_dir), out_dir or run_dir(spark, "atomic_adjustments"))
