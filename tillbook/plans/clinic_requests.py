"""Clinic requests: appointment bookings and treatment registrations.

A booking takes a doctor's exact start time.  Requests are checked in
request_id order, but the only thing one booking can take from another is
its slot, so the ordered result needs no rounds: among the bookings that
pass their own checks, the first request of each free (doctor, time) slot
wins, found by one ``min`` per slot.  A slot is a doctor and a time, so even
the busiest doctor's requests spread over many groups.

Treatments do not interact at all.  Both jobs write only their new rows
(new appointments, treatments) and one audit row per accepted change to
fresh tables below their output folder; the stored tables plus those rows
are the new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.expressions import blank, iso_date, iso_timestamp
from tillbook.operators.ranking import dense_sequence, materialize
from tillbook.session import run_dir
from tillbook.sources.requests import typed_requests
from tillbook.sources.tables import Tables

HOLDING = ("SCHEDULED", "CONFIRMED")
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
AUDIT_COLUMNS = ["table_name", "operation", "row_id", "user_name", "changed_at", "detail"]


def _audit(rows: DataFrame, table: str, id_col: str, detail) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.lit("INSERT").alias("operation"),
                       F.col(id_col).alias("row_id"), F.expr("current_user()").alias("user_name"),
                       F.col("submitted_at").alias("changed_at"), detail.alias("detail"))


def _named(stored: DataFrame, requests: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct rows of a stored table whose keys the (already written) requests name.

    The requests are the small side, so the stored table is filtered where it
    is read and isn't shuffled whole.
    """
    return stored.join(requests.select(*keys).distinct(), keys, "left_semi").distinct()


def book_appointments_of(tables, out_dir: str) -> DataFrame:
    """Book BOOK requests in order; returns request_id, accepted, reason, appointment_id."""
    spark = tables["appointments"].sparkSession
    b = materialize(typed_requests(tables["requests"], "BOOK")
                    .withColumn("_pid", F.col("patient_id").try_cast("bigint"))
                    .withColumn("_did", F.col("doctor_id").try_cast("bigint"))
                    .withColumn("_ts", iso_timestamp("starts_at")))
    patients = _named(tables["patients"].select(F.col("patient_id").alias("_pid")), b, ["_pid"]).withColumn("_p", F.lit(True))
    doctors = (tables["staff"].where(F.col("department") == "CLINICAL")
               .select(F.col("staff_id").alias("_did"), F.lit(True).alias("_d")).distinct())
    b = b.join(patients, "_pid", "left").join(doctors, "_did", "left")
    static = (F.when(~F.col("readable"), "BAD_PAYLOAD").when(F.col("_p").isNull(), "UNKNOWN_PATIENT")
              .when(F.col("_d").isNull(), "UNKNOWN_DOCTOR").when(F.col("_ts").isNull(), "NO_TIME")
              .when(blank("reason"), "NO_REASON"))
    b = materialize(b.withColumn("static_reason", static))
    slots = tables["appointments"].where(F.col("status").isin(*HOLDING)).select(
        F.col("doctor_id").alias("_did"), F.col("starts_at").alias("_ts"))
    held = _named(slots, b, ["_did", "_ts"]).withColumn("_held", F.lit(True))
    first = (b.where(F.col("static_reason").isNull()).groupBy("_did", "_ts")
             .agg(F.min("request_id").alias("_first")))
    decided = (b.join(first, ["_did", "_ts"], "left").join(held, ["_did", "_ts"], "left")
               .withColumn("accepted", F.col("static_reason").isNull() & F.col("_held").isNull()
                           & (F.col("request_id") == F.col("_first")))
               .withColumn("reason", F.when(F.col("accepted"), F.lit(None))
                           .otherwise(F.coalesce("static_reason", F.lit("SLOT_TAKEN")))))
    decided = materialize(decided)
    max_id = tables["appointments"].agg(F.max("appointment_id")).first()[0] or 0
    new = dense_sequence(decided.where("accepted"), [F.col("request_id")], "_seq") \
        .withColumn("appointment_id", (F.lit(max_id) + F.col("_seq")).cast("bigint"))
    new = materialize(new)
    appts = tables["appointments"]
    added = new.select("appointment_id", F.col("_pid").alias("patient_id"), F.col("_did").alias("doctor_id"),
                       F.col("_ts").alias("starts_at"), "reason", F.lit("SCHEDULED").alias("status"),
                       F.lit(30).alias("duration_min"), F.lit(None).cast("string").alias("room"),
                       F.lit(None).cast("string").alias("notes"), F.col("submitted_at").alias("recorded_at"))
    added.select(*appts.columns).write.mode("errorifexists").parquet(f"{out_dir}/appointments_added")
    _audit(new, "appointments", "appointment_id",
           F.concat(F.lit("doctor "), F.col("_did").cast("string"), F.lit(" at "), F.col("_ts").cast("string"))) \
        .write.mode("errorifexists").parquet(f"{out_dir}/audit")
    out = (decided.join(new.select("request_id", "appointment_id"), "request_id", "left")
           .select("request_id", "accepted", "reason", "appointment_id"))
    out.write.mode("errorifexists").parquet(f"{out_dir}/outcomes")
    return spark.read.parquet(f"{out_dir}/outcomes")


def book_appointments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return book_appointments_of(Tables(spark, data_dir), out_dir or run_dir(spark, "book_appointments"))


def register_treatments_of(tables, out_dir: str, last_id: int = 0) -> DataFrame:
    """Register TREAT requests for existing visits, as in progress, with an audit row each.

    New treatment ids continue after ``last_id``.
    """
    spark = tables["visits"].sparkSession
    t = materialize(typed_requests(tables["requests"], "TREAT").withColumn("_vid", F.col("visit_id").try_cast("bigint")))
    visits = _named(tables["visits"].select(F.col("visit_id").alias("_vid")), t, ["_vid"]).withColumn("_v", F.lit(True))
    cost_ok = F.col("cost").isNull() | (F.col("cost").rlike(DECIMAL_TEXT) & F.col("_cost").isNotNull())
    t = (t.join(visits, "_vid", "left")
         .withColumn("_start", iso_date("start_date"))
         .withColumn("_end", iso_date("end_date"))
         .withColumn("_cost", F.when(F.col("cost").rlike(DECIMAL_TEXT), F.col("cost").try_cast("decimal(10,2)"))))
    reason = (F.when(~F.col("readable"), "BAD_PAYLOAD").when(F.col("_v").isNull(), "UNKNOWN_VISIT")
              .when(blank("description"), "NO_DESCRIPTION").when(F.col("_start").isNull(), "NO_START")
              .when(~cost_ok, "BAD_AMOUNT"))
    t = materialize(t.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    new = dense_sequence(t.where("accepted"), [F.col("request_id")], "treatment_id")
    new = materialize(new.withColumn("treatment_id", F.col("treatment_id") + F.lit(last_id)))
    (new.select("treatment_id", F.col("_vid").alias("visit_id"), "description",
                F.col("_start").alias("start_date"), F.col("_end").alias("end_date"),
                F.col("_cost").alias("cost"), F.lit("IN_PROGRESS").alias("status"),
                F.col("submitted_at").alias("created_at"))
     .write.mode("errorifexists").parquet(f"{out_dir}/treatments"))
    _audit(new, "treatments", "treatment_id", F.concat(F.lit("cost "), F.col("_cost").cast("string"))) \
        .write.mode("errorifexists").parquet(f"{out_dir}/audit")
    acc = F.col("accepted")
    out = (t.join(new.select("request_id", "treatment_id"), "request_id", "left")
           .select("request_id", "accepted", "reason", "treatment_id",
                   F.when(acc, F.col("_start")).alias("start_date"), F.when(acc, F.col("_end")).alias("end_date"),
                   F.when(acc, F.col("_cost")).alias("cost"),
                   F.when(acc, F.lit("IN_PROGRESS")).alias("status")))
    out.write.mode("errorifexists").parquet(f"{out_dir}/outcomes")
    return spark.read.parquet(f"{out_dir}/outcomes")


def register_treatments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return register_treatments_of(Tables(spark, data_dir), out_dir or run_dir(spark, "register_treatments"))
