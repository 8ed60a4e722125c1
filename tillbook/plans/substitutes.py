"""Substitutes for appointments that their doctor can't keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.mutations import replace_rows
from tillbook.operators.ranking import materialize
from tillbook.session import run_dir
from tillbook.sources.tables import Tables, create_table

HELD = ("SCHEDULED", "CONFIRMED")


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    slot = Window.partitionBy("specialty", "starts_at").orderBy(order)
    return rows.withColumn("place", F.row_number().over(slot))


def substitutes_of(tables) -> DataFrame:
    """appointment_id, old_doctor_id and new_doctor_id of every appointment that needs a substitute.

    Of the appointments that a doctor holds at one time, an active doctor keeps
    the one with the smallest id.  All others go to active doctors of the same
    specialty who are free then, in order of appointment and staff ids, one
    each; ``new_doctor_id`` is null when none is left.
    """
    doctors = tables["staff"].where("department = 'CLINICAL'").select(F.col("staff_id").alias("doctor_id"), "specialty", "active")
    held = tables["appointments"].where(F.col("status").isin(*HELD)).select("appointment_id", "doctor_id", "starts_at")
    first = held.groupBy("doctor_id", "starts_at").agg(F.min("appointment_id").alias("first"))
    kept = F.coalesce(F.col("active") & (F.col("appointment_id") == F.col("first")), F.lit(False))
    needing = materialize(held.join(first, ["doctor_id", "starts_at"]).join(doctors, "doctor_id", "left").where(~kept)
                          .select("appointment_id", "doctor_id", "specialty", "starts_at"))

    # Only doctors of the specialties and times in need are looked at.
    slots = needing.where("specialty is not null").select("specialty", "starts_at").distinct()
    free = (slots.join(doctors.where("active").select("specialty", "doctor_id"), "specialty")
            .join(first.select("doctor_id", "starts_at"), ["doctor_id", "starts_at"], "left_anti"))
    taken = _numbered(free, "doctor_id").withColumnRenamed("doctor_id", "new_doctor_id")
    return (_numbered(needing, "appointment_id").join(taken, ["specialty", "starts_at", "place"], "left")
            .select("appointment_id", F.col("doctor_id").alias("old_doctor_id"), "new_doctor_id"))


def reassign_appointments_of(tables, out_dir: str) -> DataFrame:
    """Reassign appointments; writes them with their new doctors, and an audit row per change, below ``out_dir``."""
    found = materialize(substitutes_of(tables))
    appointments = tables["appointments"]
    moved = found.where("new_doctor_id is not null")
    changed = appointments.join(moved, "appointment_id").withColumn("doctor_id", F.col("new_doctor_id")).select(*appointments.columns)
    create_table(replace_rows(appointments, changed, "appointment_id"), "appointments", f"{out_dir}/appointments")
    moved.withColumn("action", F.lit("REASSIGNED")).write.mode("errorifexists").parquet(f"{out_dir}/audit")
    return found


def reassign_appointments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return reassign_appointments_of(Tables(spark, data_dir), out_dir or run_dir(spark, "reassign_appointments"))
