"""Named analytic views: wide visit and claim descriptions, doctor daily
workload, department monthly flow, and the null profile of the fact tables.

The wide views are star and snowflake joins. Dimension sides go through a
size-checked broadcast; fact-to-fact joins (claims to bills to visits) run as
shuffle joins on their keys, with AQE splitting any hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.functions.clock import year_month
from carepulse.functions.measures import count_where, pct
from carepulse.operators.aggregates import null_profile as null_profile_of_table
from carepulse.operators.joins import join_dimension
from carepulse.plans.common import COMPLETED, NO_SHOW, status_is, visits_once
from carepulse.sources.tables import Tables


def appointment_details_of(
    appointments: DataFrame, patients: DataFrame, doctors: DataFrame, departments: DataFrame
) -> DataFrame:
    """One wide row per visit with its patient, doctor and department (unknown ones left out)."""
    a = visits_once(appointments.select(
        "appointment_id", "patient_id", "doctor_id", "department_id", "appointment_date", "slot_time",
        "wait_time_mins", "consultation_mins", "status", "diagnosis_code", "diagnosis_desc",
    ))
    a = join_dimension(a, patients.select("patient_id", "patient_name", "age", "gender", "city"), "patient_id")
    a = join_dimension(a, doctors.select("doctor_id", "doctor_name", "specialization"), "doctor_id")
    a = join_dimension(a, departments.select("department_id", "dept_name"), "department_id")
    return a.select(
        "appointment_id", "appointment_date", "slot_time", "wait_time_mins", "consultation_mins", "status",
        "diagnosis_code", "diagnosis_desc", "patient_name", "age", "gender", "city", "doctor_name",
        "specialization", "dept_name",
    )


def appointment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return appointment_details_of(t.appointments, t.patients, t.doctors, t.departments)


APPOINTMENT_DETAILS_SQL = """
SELECT a.appointment_id, a.appointment_date, a.slot_time, a.wait_time_mins, a.consultation_mins, a.status,
       a.diagnosis_code, a.diagnosis_desc, p.patient_name, p.age, p.gender, p.city,
       o.doctor_name, o.specialization, d.dept_name
FROM (SELECT DISTINCT * FROM appointments) a
JOIN patients p ON a.patient_id = p.patient_id
JOIN doctors o ON a.doctor_id = o.doctor_id
JOIN departments d ON a.department_id = d.department_id
"""


def claim_summary_of(
    claims: DataFrame,
    patients: DataFrame,
    insurers: DataFrame,
    billing: DataFrame,
    appointments: DataFrame,
    doctors: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """One wide row per claim with patient, insurer, bill, visit, doctor and department."""
    c = claims.select(
        "claim_id", "bill_id", "patient_id", "insurer_id", "claim_status", "claim_amount", "approved_amount",
        "processing_days", "rejection_reason", "rejection_code", "submission_date", "approval_date",
    )
    bills = billing.select("bill_id", "appointment_id", "total_amount", "payment_mode")
    visits = visits_once(appointments.select(
        "appointment_id", "doctor_id", "department_id", "diagnosis_code", "diagnosis_desc"
    ))
    # Fact-to-fact: bills to visits first (both keyed on appointment_id), then claims to that.
    billed_visits = bills.join(visits, "appointment_id", "inner")
    c = c.join(billed_visits, "bill_id", "inner")
    c = join_dimension(c, patients.select("patient_id", "patient_name", "age", "gender"), "patient_id")
    c = join_dimension(c, insurers.select("insurer_id", "insurer_name", "insurer_type"), "insurer_id")
    c = join_dimension(c, doctors.select("doctor_id", "specialization"), "doctor_id")
    c = join_dimension(c, departments.select("department_id", "dept_name"), "department_id")
    return c.select(
        "claim_id", "claim_status", "claim_amount", "approved_amount", "processing_days", "rejection_reason",
        "rejection_code", "submission_date", "approval_date", "patient_name", "age", "gender", "insurer_name",
        "insurer_type", "total_amount", "payment_mode", "dept_name", "specialization", "diagnosis_code",
        "diagnosis_desc",
    )


def claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return claim_summary_of(
        t.insurance_claims, t.patients, t.insurers, t.billing, t.appointments, t.doctors, t.departments
    )


CLAIM_SUMMARY_SQL = """
SELECT c.claim_id, c.claim_status, c.claim_amount, c.approved_amount, c.processing_days, c.rejection_reason,
       c.rejection_code, c.submission_date, c.approval_date, p.patient_name, p.age, p.gender,
       i.insurer_name, i.insurer_type, b.total_amount, b.payment_mode, d.dept_name, o.specialization,
       a.diagnosis_code, a.diagnosis_desc
FROM insurance_claims c
JOIN patients p ON c.patient_id = p.patient_id
JOIN insurers i ON c.insurer_id = i.insurer_id
JOIN billing b ON c.bill_id = b.bill_id
JOIN (SELECT DISTINCT * FROM appointments) a ON b.appointment_id = a.appointment_id
JOIN doctors o ON a.doctor_id = o.doctor_id
JOIN departments d ON a.department_id = d.department_id
"""


def doctor_daily_workload_of(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Per known doctor and day: appointments, completed, no-shows, mean wait and consultation."""
    a = visits_once(appointments.select(
        "appointment_id", "doctor_id", "appointment_date", "status", "wait_time_mins", "consultation_mins"
    ))
    a = join_dimension(a, doctors.select("doctor_id", "doctor_name", "specialization"), "doctor_id")
    return a.groupBy("doctor_id", "appointment_date", "doctor_name", "specialization").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        count_where(status_is("status", COMPLETED)).alias("completed"),
        count_where(status_is("status", NO_SHOW)).alias("no_shows"),
        F.round(F.avg("wait_time_mins"), 1).alias("avg_wait_mins"),
        F.round(F.avg("consultation_mins"), 1).alias("avg_consult_mins"),
    )


def doctor_daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return doctor_daily_workload_of(t.appointments, t.doctors)


DOCTOR_DAILY_WORKLOAD_SQL = """
SELECT a.doctor_id, a.appointment_date, o.doctor_name, o.specialization, count(*) AS total_appointments,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'No-Show') AS no_shows,
       round(avg(wait_time_mins)::DECIMAL(38,10), 1)::DOUBLE AS avg_wait_mins,
       round(avg(consultation_mins)::DECIMAL(38,10), 1)::DOUBLE AS avg_consult_mins
FROM (SELECT DISTINCT * FROM appointments) a JOIN doctors o ON a.doctor_id = o.doctor_id
GROUP BY a.doctor_id, a.appointment_date, o.doctor_name, o.specialization
"""


def dept_monthly_flow_of(appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """Per known department and ``yyyy-MM``: visits, mean wait, no-shows and their percent."""
    a = visits_once(appointments.select(
        "appointment_id", "department_id", "appointment_date", "status", "wait_time_mins"
    ))
    a = join_dimension(a, departments.select("department_id", "dept_name"), "department_id")
    g = a.groupBy("department_id", year_month("appointment_date").alias("month"), "dept_name").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.round(F.avg("wait_time_mins"), 1).alias("avg_wait_mins"),
        count_where(status_is("status", NO_SHOW)).alias("no_shows"),
    )
    return g.withColumn("no_show_pct", F.round(pct("no_shows", "total_visits"), 1))


def dept_monthly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return dept_monthly_flow_of(t.appointments, t.departments)


DEPT_MONTHLY_FLOW_SQL = """
SELECT a.department_id, strftime(a.appointment_date, '%Y-%m') AS month, d.dept_name,
       count(*) AS total_visits,
       round(avg(wait_time_mins)::DECIMAL(38,10), 1)::DOUBLE AS avg_wait_mins,
       count(*) FILTER (WHERE status = 'No-Show') AS no_shows,
       round((100.0 * count(*) FILTER (WHERE status = 'No-Show') / count(*))::DECIMAL(38,10), 1)::DOUBLE AS no_show_pct
FROM (SELECT DISTINCT * FROM appointments) a JOIN departments d ON a.department_id = d.department_id
GROUP BY a.department_id, 2, d.dept_name
"""

# The four growing fact tables profiled for missing values.
PROFILED_TABLES = ["patients", "appointments", "billing", "insurance_claims"]


def null_profile_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and percent per column of each fact table, columns with missing values only."""
    frames = [null_profile_of_table(tables[n], n) for n in PROFILED_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return null_profile_of({n: getattr(t, n) for n in PROFILED_TABLES})


def _null_profile_sql() -> str:
    from carepulse import schemas

    parts = []
    for t in PROFILED_TABLES:
        for f in schemas.TABLES[t].fields:
            c = f.name
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
                f"round_even((100.0 * count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0))::DECIMAL(38,10), 1)::DOUBLE AS null_pct "
                f"FROM {t}"
            )
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE null_pct > 0"


NULL_PROFILE_SQL = _null_profile_sql()


# ---------------------------------------------------------------- SQL access

NAMED_VIEWS = {
    "appointment_details": appointment_details,
    "claim_summary": claim_summary,
    "doctor_daily_workload": doctor_daily_workload,
    "dept_monthly_flow": dept_monthly_flow,
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the typed tables and the named views as temporary views for ``spark.sql``.

    Views are plans, not copies: each query over them is planned afresh, so
    filters written in SQL still reach the Parquet scans. Returns the names.
    """
    t = Tables(spark, data_dir)
    for name in schemas.TABLES:
        getattr(t, name).createOrReplaceTempView(name)
    for name, build in NAMED_VIEWS.items():
        build(spark, data_dir).createOrReplaceTempView(name)
    return list(schemas.TABLES) + list(NAMED_VIEWS)
