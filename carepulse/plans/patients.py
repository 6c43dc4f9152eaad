"""Patient demographics: gender as stored and age bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.measures import count_where
from carepulse.operators.aggregates import top_k
from carepulse.plans.common import COMPLETED, NO_SHOW, status_is, visits_once
from carepulse.sources.tables import Tables

# Age band labels, youngest first.
CHILD = "Child (0-17)"
YOUNG_ADULT = "Young Adult (18-39)"
MIDDLE_AGE = "Middle Age (40-59)"
SENIOR = "Senior (60+)"


def age_band(age: Column | str) -> Column:
    """First band that holds: <18, <40, <60, else senior. A null age falls in the last band."""
    a = F.col(age) if isinstance(age, str) else age
    return (
        F.when(a < 18, CHILD)
        .when(a < 40, YOUNG_ADULT)
        .when(a < 60, MIDDLE_AGE)
        .otherwise(SENIOR)
    )


def gender_distribution_of(patients: DataFrame) -> DataFrame:
    """Patients per gender value exactly as stored (null is its own group)."""
    return patients.groupBy("gender").agg(F.count(F.lit(1)).alias("patients"))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_distribution_of(Tables(spark, data_dir).patients)


GENDER_DISTRIBUTION_SQL = "SELECT gender, count(*) AS patients FROM patients GROUP BY gender"


def age_group_distribution_of(patients: DataFrame) -> DataFrame:
    """Patients per age band, as stored, without cleaning impossible ages."""
    return patients.groupBy(age_band("age").alias("age_group")).agg(
        F.count(F.lit(1)).alias("patients")
    )


def age_group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_group_distribution_of(Tables(spark, data_dir).patients)


AGE_GROUP_DISTRIBUTION_SQL = """
SELECT CASE WHEN age < 18 THEN 'Child (0-17)' WHEN age < 40 THEN 'Young Adult (18-39)'
            WHEN age < 60 THEN 'Middle Age (40-59)' ELSE 'Senior (60+)' END AS age_group,
       count(*) AS patients
FROM patients GROUP BY 1
"""


# ---------------------------------------------------------------- most frequent patients

FREQUENT_PATIENTS = 20


def frequent_patients_of(appointments: DataFrame, billing: DataFrame, k: int = FREQUENT_PATIENTS) -> DataFrame:
    """The ``k`` patients with the most appointments (ties by patient id), copies removed.

    For each: appointments, completed visits, no-shows, bills and the billed
    total. The top ``k`` come from per-patient counts (a per-task top-k, then
    one merge) and are fetched once: at most ``k`` rows, so the de-duplicating
    shuffle of the appointments runs a single time. Their ids then filter the
    bills inside the Parquet scan, so billing is never aggregated for everyone.
    """
    a = visits_once(appointments.select("appointment_id", "patient_id", "status"))
    top = top_k(
        a, "patient_id", k, "appointments",
        extra=[
            count_where(status_is("status", COMPLETED)).alias("completed_visits"),
            count_where(status_is("status", NO_SHOW)).alias("no_shows"),
        ],
    )
    top_rows = top.collect()
    ids = [r["patient_id"] for r in top_rows if r["patient_id"] is not None]
    top_frame = appointments.sparkSession.createDataFrame(top_rows, top.schema)
    bills = billing.select("patient_id", "total_amount").where(F.col("patient_id").isin(ids))
    billed = bills.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("total_amount").alias("_billed")
    )
    out = top_frame.join(F.broadcast(billed), "patient_id", "left")
    return out.select(
        F.col("rank").cast("int"), "patient_id", "appointments", "completed_visits", "no_shows",
        F.coalesce(F.col("bills"), F.lit(0)).cast("long").alias("bills"),
        F.col("_billed").cast("double").alias("billed_total"),
    )


def frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return frequent_patients_of(t.appointments, t.billing)


FREQUENT_PATIENTS_SQL = f"""
WITH a AS (SELECT DISTINCT appointment_id, patient_id, status FROM appointments),
g AS (SELECT patient_id, count(*) AS appointments,
             count(*) FILTER (WHERE status = 'Completed') AS completed_visits,
             count(*) FILTER (WHERE status = 'No-Show') AS no_shows
      FROM a GROUP BY patient_id),
t AS (SELECT *, row_number() OVER (ORDER BY appointments DESC, patient_id ASC NULLS LAST) AS rank FROM g),
b AS (SELECT patient_id, count(*) AS bills, sum(total_amount) AS billed FROM billing GROUP BY patient_id)
SELECT t.rank::INTEGER AS rank, t.patient_id, t.appointments, t.completed_visits, t.no_shows,
       coalesce(b.bills, 0) AS bills, b.billed::DOUBLE AS billed_total
FROM t LEFT JOIN b ON t.patient_id = b.patient_id
WHERE t.rank <= {FREQUENT_PATIENTS}
"""
