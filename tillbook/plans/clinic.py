"""Clinic reports: patients, visits, specialties, diagnoses and workloads.

Cores are ``<name>_of(tables, ...)``; ``<name>(spark, data_dir, ...)`` reads
the stored tables.  ``*_SQL`` constants state results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import completed_years, half_up_percent
from tillbook.plans.layout import yearly_visits
from tillbook.sources.tables import Tables


def patient_lookup_of(tables, national_id: str = "10000000") -> DataFrame:
    """Every patient row with a national id, plus its number of visits.

    Visits are counted only for the matching patients: the id set is
    semi-joined into the visit scan before the aggregate.
    """
    p = tables["patients"].where(F.col("national_id") == national_id)
    v = (tables["visits"].select("patient_id").join(p.select("patient_id"), "patient_id", "left_semi")
         .groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits")))
    return (p.join(v, "patient_id", "left")
            .withColumn("visits", F.coalesce("visits", F.lit(0)).cast("bigint")))


def patient_lookup(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return patient_lookup_of(Tables(spark, data_dir), **params)


PATIENT_LOOKUP_SQL = """
SELECT p.*, (SELECT COUNT(*) FROM visits v WHERE v.patient_id = p.patient_id) AS visits
FROM patients p WHERE p.national_id = '10000000'
"""


def visits_in_range_of(tables, lo: str = "2024-01-01", hi: str = "2024-12-31", k: int = 100) -> DataFrame:
    """The ``k`` latest visits in [lo, hi] with patient and doctor names."""
    v = (tables["visits"]
         .where(F.col("visit_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
         .select("visit_id", "visit_date", "patient_id", "doctor_id", "diagnosis"))
    p = tables["patients"].select("patient_id", F.concat("first_names", F.lit(" "), "last_names").alias("patient_name"))
    s = tables["staff"].select(F.col("staff_id").alias("doctor_id"), F.col("full_name").alias("doctor_name"))
    return (v.join(p, "patient_id").join(s, "doctor_id")
            .orderBy(F.col("visit_date").desc(), F.col("visit_id").desc()).limit(k)
            .select("visit_id", "visit_date", "patient_name", "doctor_name", "diagnosis"))


def visits_in_range(spark: SparkSession, data_dir: str, lo: str = "2024-01-01", hi: str = "2024-12-31", k: int = 100,
                    visits_dir: str | None = None) -> DataFrame:
    """With ``visits_dir``, the folder that ``layout.partition_visits_by_year`` wrote, only matching years are read."""
    tables = Tables(spark, data_dir)
    visits = yearly_visits(spark, visits_dir, lo, hi) if visits_dir else tables.visits
    return visits_in_range_of({"visits": visits, "patients": tables.patients, "staff": tables.staff}, lo, hi, k)


VISITS_IN_RANGE_SQL = """
SELECT v.visit_id, v.visit_date, p.first_names || ' ' || p.last_names AS patient_name,
       s.full_name AS doctor_name, v.diagnosis
FROM visits v JOIN patients p ON p.patient_id = v.patient_id JOIN staff s ON s.staff_id = v.doctor_id
WHERE v.visit_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY v.visit_date DESC, v.visit_id DESC LIMIT 100
"""


def specialty_stats_of(tables, since: str = "2024-01-01", as_of: str = "2025-07-01") -> DataFrame:
    """Per specialty: distinct patients, visits and visit-weighted mean age."""
    v = (tables["visits"].where(F.col("visit_date") >= F.lit(since).cast("date"))
         .select("patient_id", "doctor_id"))
    p = tables["patients"].select("patient_id", "birth_date")
    s = (tables["staff"].where(F.col("specialty").isNotNull())
         .select(F.col("staff_id").alias("doctor_id"), "specialty"))
    rows = v.join(s, "doctor_id").join(p, "patient_id")
    return (rows.groupBy("specialty")
            .agg(F.countDistinct("patient_id").alias("patients"),
                 F.count(F.lit(1)).alias("visits"),
                 F.avg(completed_years("birth_date", F.lit(as_of).cast("date")).cast("double")).alias("mean_age"))
            .orderBy(F.col("visits").desc(), "specialty"))


def specialty_stats(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return specialty_stats_of(Tables(spark, data_dir), **params)


# Completed years between birth b and date a, truncated toward zero, in SQL.
_AGE_SQL = """CAST(trunc((
  ((year(a) * 12 + month(a)) - (year(b) * 12 + month(b)))
  - CASE WHEN ((year(a) * 12 + month(a)) - (year(b) * 12 + month(b))) > 0 AND day(a) < day(b) THEN 1 ELSE 0 END
  + CASE WHEN ((year(a) * 12 + month(a)) - (year(b) * 12 + month(b))) < 0 AND day(a) > day(b) THEN 1 ELSE 0 END
  ) / 12.0) AS INTEGER)"""

SPECIALTY_STATS_SQL = f"""
WITH r AS (
  SELECT s.specialty, v.patient_id, p.birth_date AS b, DATE '2025-07-01' AS a
  FROM visits v JOIN staff s ON s.staff_id = v.doctor_id JOIN patients p ON p.patient_id = v.patient_id
  WHERE s.specialty IS NOT NULL AND v.visit_date >= DATE '2024-01-01')
SELECT specialty, COUNT(DISTINCT patient_id) AS patients, COUNT(*) AS visits,
       AVG(CAST({_AGE_SQL} AS DOUBLE)) AS mean_age
FROM r GROUP BY specialty
"""


def diagnosis_share_by_year_of(tables, since: str = "2021-01-01", min_count: int = 10) -> DataFrame:
    """Per (year, diagnosis) above ``min_count``: count and share of the year.

    The share's denominator covers only the kept groups of that year.  The
    year window runs over aggregated groups (years x diagnoses), never rows.
    """
    g = (tables["visits"].where(F.col("visit_date") >= F.lit(since).cast("date"))
         .groupBy(F.year("visit_date").alias("year"), "diagnosis")
         .agg(F.count(F.lit(1)).alias("visits"))
         .where(F.col("visits") > min_count))
    year_total = F.sum("visits").over(Window.partitionBy("year"))
    return (g.withColumn("percent", half_up_percent("visits", year_total))
            .select(F.col("year").cast("int").alias("year"), "diagnosis", "visits", "percent")
            .orderBy(F.col("year").desc(), F.col("visits").desc(), "diagnosis"))


def diagnosis_share_by_year(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return diagnosis_share_by_year_of(Tables(spark, data_dir), **params)


DIAGNOSIS_SHARE_BY_YEAR_SQL = """
WITH g AS (
  SELECT CAST(year(visit_date) AS INTEGER) AS year, diagnosis, COUNT(*) AS visits FROM visits
  WHERE visit_date >= DATE '2021-01-01' GROUP BY 1, 2 HAVING COUNT(*) > 10),
t AS (SELECT *, SUM(visits) OVER (PARTITION BY year) AS d FROM g)
SELECT year, diagnosis, visits, CAST(((20000 * visits + d) // (2 * d)) / 100.0 AS DECIMAL(5,2)) AS percent FROM t
"""


def doctor_workload_of(tables, as_of: str = "2025-07-15 00:00:00", days: int = 30) -> DataFrame:
    """Per doctor since ``as_of - days`` (no upper bound): days, visits, attendance."""
    since = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    a = (tables["appointments"].where(F.col("starts_at") >= since)
         .select("doctor_id", "starts_at", "status"))
    s = tables["staff"].select(F.col("staff_id").alias("doctor_id"), "full_name", "specialty")
    g = (a.groupBy("doctor_id")
         .agg(F.countDistinct(F.to_date("starts_at")).alias("active_days"),
              F.count(F.lit(1)).alias("appointments"),
              F.count_if(F.col("status") == "ATTENDED").alias("attended")))
    return (g.join(s, "doctor_id")
            .select("doctor_id", "full_name", "specialty", "active_days", "appointments",
                    F.col("attended").cast("bigint").alias("attended"),
                    half_up_percent("attended", "appointments").alias("attendance_pct"))
            .orderBy(F.col("appointments").desc(), "doctor_id"))


def doctor_workload(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return doctor_workload_of(Tables(spark, data_dir), **params)


DOCTOR_WORKLOAD_SQL = """
WITH g AS (
  SELECT a.doctor_id, COUNT(DISTINCT CAST(a.starts_at AS DATE)) AS active_days, COUNT(*) AS appointments,
         COUNT(*) FILTER (WHERE a.status = 'ATTENDED') AS attended
  FROM appointments a WHERE a.starts_at >= TIMESTAMP '2025-07-15 00:00:00' - INTERVAL 30 DAY
  GROUP BY a.doctor_id)
SELECT g.doctor_id, s.full_name, s.specialty, g.active_days, g.appointments, g.attended,
       CAST(((20000 * g.attended + g.appointments) // (2 * g.appointments)) / 100.0 AS DECIMAL(5,2)) AS attendance_pct
FROM g JOIN staff s ON s.staff_id = g.doctor_id
"""


def patient_followups_of(tables, since: str = "2025-06-01", until: str = "2025-07-31", days: int = 30) -> DataFrame:
    """Visits in [since, until] not followed by an appointment with the same doctor within ``days``.

    A follow-up is a non-cancelled appointment of the same patient with the
    same doctor on a day after the visit and at most ``days`` later.  Time is
    cut into periods of ``days`` days, so a follow-up lies in the visit's
    period, after the visit, or in the next one.  The last appointment of the
    one and the first of the other therefore decide, and each patient, doctor
    and period needs a single row, however many appointments they hold.  Both
    sides are shuffled: compressed files say too little about the size of
    these rows to copy them to every executor.
    """
    first, last = F.lit(since).cast("date"), F.lit(until).cast("date")
    period = lambda day: F.floor(F.unix_date(day) / days)
    v = (tables["visits"].where(F.col("visit_date").between(first, last))
         .select("visit_id", "patient_id", "doctor_id", "visit_date", "diagnosis", period(F.col("visit_date")).alias("period")))
    booked = (tables["appointments"].where(F.coalesce(F.col("status") != "CANCELLED", F.lit(True)))
              .select("patient_id", "doctor_id", F.to_date("starts_at").alias("day"))
              .where(F.col("day").between(F.date_add(first, 1), F.date_add(last, days)))
              .groupBy("patient_id", "doctor_id", period(F.col("day")).alias("period"))
              .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    near = (booked.select("patient_id", "doctor_id", F.explode(F.array(
                F.struct("period", "last_day", F.lit(None).cast("date").alias("next_day")),
                F.struct((F.col("period") - 1).alias("period"), F.lit(None).cast("date").alias("last_day"),
                         F.col("first_day").alias("next_day")))).alias("near"))
            .select("patient_id", "doctor_id", "near.*"))
    followed = ((F.col("v.patient_id") == F.col("a.patient_id")) & (F.col("v.doctor_id") == F.col("a.doctor_id"))
                & (F.col("v.period") == F.col("a.period"))
                & ((F.col("last_day") > F.col("visit_date")) | (F.col("next_day") <= F.date_add("visit_date", days))))
    return (v.alias("v").join(near.hint("merge").alias("a"), followed, "left_anti")
            .select("visit_id", "patient_id", "doctor_id", "visit_date", "diagnosis"))


def patient_followups(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return patient_followups_of(Tables(spark, data_dir), **params)


PATIENT_FOLLOWUPS_SQL = """
SELECT v.visit_id, v.patient_id, v.doctor_id, v.visit_date, v.diagnosis
FROM visits v
WHERE v.visit_date BETWEEN DATE '2025-06-01' AND DATE '2025-07-31'
  AND NOT EXISTS (
    SELECT 1 FROM appointments a
    WHERE a.patient_id = v.patient_id AND a.doctor_id = v.doctor_id
      AND (a.status IS NULL OR a.status <> 'CANCELLED')
      AND CAST(a.starts_at AS DATE) > v.visit_date
      AND CAST(a.starts_at AS DATE) <= v.visit_date + INTERVAL 30 DAY)
"""


def patient_records_of(tables) -> DataFrame:
    """One row per patient with all visits and all appointments in time order, each with the doctor's name.

    Each list is gathered in the shuffle by patient that the join needs anyway.
    Rows of unknown patients are in no record; a patient without any has
    empty lists.
    """
    doctors = tables["staff"].groupBy(F.col("staff_id").alias("doctor_id")).agg(F.min("full_name").alias("doctor_name"))

    def listed(table: str, when: str, key: str, fields: list[str]) -> DataFrame:
        rows = tables[table].where("patient_id is not null").join(doctors, "doctor_id", "left")
        entry = F.struct(F.col(when).alias("at"), F.col(key).alias("id"), F.struct(*fields).alias("entry"))
        return rows.groupBy("patient_id").agg(
            F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["entry"]).alias(table))

    visits = listed("visits", "visit_date", "visit_id",
                    ["visit_id", "visit_date", "doctor_name", "diagnosis", "treatment", "medications", "notes"])
    appointments = listed("appointments", "starts_at", "appointment_id",
                          ["appointment_id", "starts_at", "doctor_name", "reason", "status"])
    return (tables["patients"].select("patient_id").distinct().join(visits, "patient_id", "left")
            .join(appointments, "patient_id", "left")
            .select("patient_id", F.coalesce("visits", F.array()).alias("visits"),
                    F.coalesce("appointments", F.array()).alias("appointments")))


def patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_records_of(Tables(spark, data_dir))
