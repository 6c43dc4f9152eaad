"""Feature tables for the three prediction tasks: claim rejection, waiting time and no-show.

Each table is a star join of one fact table to its dimensions. Fact-to-fact
links (claim to bill to visit) are shuffle joins on their keys; dimensions go
through a size-checked broadcast. Text features become integer codes fitted on
the rows of the table itself (``operators.encoding``); numeric gaps become 0.
Clock and calendar features use the same strict functions as the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.clock import clock_hour, weekday_no
from carepulse.operators.encoding import apply_codes, encode, fit_codes
from carepulse.operators.joins import join_dimension
from carepulse.plans.common import APPROVED, COMPLETED, NO_SHOW, REJECTED, status_is, visits_once
from carepulse.sources.tables import Tables

CLAIM_FEATURES = [
    "claim_amount", "total_amount", "consultation_fee", "medicine_charges", "lab_charges", "procedure_charges",
    "avg_approval_days", "rejection_rate_pct", "age", "hour", "day_of_week", "month",
    "insurer_type_enc", "dept_enc", "gender_enc",
]
WAIT_FEATURES = [
    "hour", "day_of_week", "month", "dept_enc", "experience_yrs", "age", "gender_enc", "consultation_mins",
]
NOSHOW_FEATURES = ["hour", "day_of_week", "month", "dept_enc", "experience_yrs", "age", "gender_enc"]

CLAIM_CODES = {"insurer_type": "insurer_type_enc", "dept_name": "dept_enc", "gender": "gender_enc"}
VISIT_CODES = {"dept_name": "dept_enc", "gender": "gender_enc"}


def _zero(c: str, kind: str = "int") -> Column:
    return F.coalesce(F.col(c).cast(kind), F.lit(0).cast(kind)).alias(c)


def _calendar(date_col: str, slot_col: str) -> list[Column]:
    return [
        F.coalesce(clock_hour(slot_col), F.lit(0)).alias("hour"),
        F.coalesce(weekday_no(date_col), F.lit(0)).alias("day_of_week"),
        F.coalesce(F.month(date_col), F.lit(0)).alias("month"),
    ]


# ---------------------------------------------------------------- claims

def claim_rows(
    claims: DataFrame, billing: DataFrame, appointments: DataFrame, insurers: DataFrame,
    patients: DataFrame, departments: DataFrame,
) -> DataFrame:
    """Claims joined to their bill, visit, department, insurer and patient (unmatched ones kept, as nulls)."""
    c = claims.select("claim_id", "bill_id", "insurer_id", "patient_id", "claim_amount", "claim_status")
    bills = billing.select(
        "bill_id", "appointment_id", "total_amount", "consultation_fee", "medicine_charges", "lab_charges",
        "procedure_charges",
    )
    visits = visits_once(appointments.select("appointment_id", "department_id", "appointment_date", "slot_time"))
    c = c.join(bills, "bill_id", "left").join(visits, "appointment_id", "left")
    c = join_dimension(c, departments.select("department_id", "dept_name"), "department_id", "left")
    c = join_dimension(
        c, insurers.select("insurer_id", "insurer_type", "avg_approval_days", "rejection_rate_pct"), "insurer_id", "left"
    )
    return join_dimension(c, patients.select("patient_id", "age", "gender"), "patient_id", "left")


def claim_feature_columns(rows: DataFrame) -> DataFrame:
    """The fifteen claim features and the label, from coded claim rows."""
    money = ["claim_amount", "total_amount", "consultation_fee", "medicine_charges", "lab_charges", "procedure_charges"]
    return rows.select(
        "claim_id",
        *[_zero(m, "double") for m in money],
        _zero("avg_approval_days"), _zero("rejection_rate_pct", "double"), _zero("age"),
        *_calendar("appointment_date", "slot_time"),
        "insurer_type_enc", "dept_enc", "gender_enc",
        F.when(status_is("claim_status", REJECTED), 1).otherwise(0).alias("is_rejected"),
    )


def decided(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("claim_status").isin(APPROVED, REJECTED))


def claim_features_of(
    claims: DataFrame, billing: DataFrame, appointments: DataFrame, insurers: DataFrame,
    patients: DataFrame, departments: DataFrame,
) -> DataFrame:
    rows = decided(claim_rows(decided(claims), billing, appointments, insurers, patients, departments))
    return claim_feature_columns(encode(rows, CLAIM_CODES))


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per approved or rejected claim: fifteen features and ``is_rejected``."""
    t = Tables(spark, data_dir)
    return claim_features_of(t.insurance_claims, t.billing, t.appointments, t.insurers, t.patients, t.departments)


# ---------------------------------------------------------------- visits

def visit_rows(appointments: DataFrame, departments: DataFrame, doctors: DataFrame, patients: DataFrame) -> DataFrame:
    """Appointments (copies removed) with department name, doctor experience, patient age and gender."""
    a = visits_once(appointments.select(
        "appointment_id", "patient_id", "doctor_id", "department_id", "appointment_date", "slot_time", "status",
        "wait_time_mins", "consultation_mins",
    ))
    a = join_dimension(a, departments.select("department_id", "dept_name"), "department_id", "left")
    a = join_dimension(a, doctors.select("doctor_id", "experience_yrs"), "doctor_id", "left")
    return join_dimension(a, patients.select("patient_id", "age", "gender"), "patient_id", "left")


def _visit_columns() -> list[Column]:
    return [
        "appointment_id", *_calendar("appointment_date", "slot_time"), "dept_enc",
        _zero("experience_yrs"), _zero("age"), "gender_enc",
    ]


def wait_features_of(
    appointments: DataFrame, departments: DataFrame, doctors: DataFrame, patients: DataFrame
) -> DataFrame:
    completed = appointments.where(status_is("status", COMPLETED))
    rows = encode(visit_rows(completed, departments, doctors, patients), VISIT_CODES)
    return rows.select(*_visit_columns(), _zero("consultation_mins"), F.col("wait_time_mins").cast("int"))


def wait_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per completed visit: eight features and ``wait_time_mins`` (null kept)."""
    t = Tables(spark, data_dir)
    return wait_features_of(t.appointments, t.departments, t.doctors, t.patients)


def noshow_feature_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        *_visit_columns(), F.when(status_is("status", NO_SHOW), 1).otherwise(0).alias("is_noshow")
    )


def noshow_features_of(
    appointments: DataFrame, departments: DataFrame, doctors: DataFrame, patients: DataFrame
) -> DataFrame:
    rows = encode(visit_rows(appointments, departments, doctors, patients), VISIT_CODES)
    return noshow_feature_columns(rows)


def noshow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per appointment, every status: seven features and ``is_noshow``."""
    t = Tables(spark, data_dir)
    return noshow_features_of(t.appointments, t.departments, t.doctors, t.patients)


def code_with(rows: DataFrame, codes: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Code ``rows`` with fitted ``codes``; values unseen while fitting get one extra code."""
    for column, out in columns.items():
        rows = apply_codes(rows, column, codes, out, unseen=True)
    return rows


def encode_with(rows: DataFrame, fitted_on: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Code ``rows`` with codes fitted on ``fitted_on``; values unseen there get one extra code."""
    return code_with(rows, fit_codes(fitted_on, *columns), columns)


_CODES_SQL = """
{name} AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS code
           FROM (SELECT DISTINCT coalesce({col}, 'Unknown') AS v FROM {rows}))"""

_CLOCK_HOUR_SQL = ("CASE WHEN regexp_full_match(slot_time, '([01][0-9]|2[0-3]):[0-5][0-9]') "
                   "THEN CAST(substr(slot_time, 1, 2) AS INTEGER) END")

_CALENDAR_SQL = f"""coalesce({_CLOCK_HOUR_SQL}, 0) AS hour,
  coalesce((isodow(appointment_date) - 1)::INTEGER, 0) AS day_of_week,
  coalesce(month(appointment_date)::INTEGER, 0) AS month"""

CLAIM_FEATURES_SQL = f"""
WITH v AS (SELECT DISTINCT appointment_id, department_id, appointment_date, slot_time FROM appointments),
r AS (
  SELECT c.claim_id, c.claim_status, c.claim_amount, b.total_amount, b.consultation_fee, b.medicine_charges,
         b.lab_charges, b.procedure_charges, v.appointment_date, v.slot_time, d.dept_name, i.insurer_type,
         i.avg_approval_days, i.rejection_rate_pct, p.age, p.gender
  FROM insurance_claims c
  LEFT JOIN billing b ON b.bill_id = c.bill_id
  LEFT JOIN v ON v.appointment_id = b.appointment_id
  LEFT JOIN departments d ON d.department_id = v.department_id
  LEFT JOIN insurers i ON i.insurer_id = c.insurer_id
  LEFT JOIN patients p ON p.patient_id = c.patient_id
  WHERE c.claim_status IN ('Approved', 'Rejected')),
{_CODES_SQL.format(name="ci", col="insurer_type", rows="r")},
{_CODES_SQL.format(name="cd", col="dept_name", rows="r")},
{_CODES_SQL.format(name="cg", col="gender", rows="r")}
SELECT r.claim_id,
  coalesce(CAST(claim_amount AS DOUBLE), 0) AS claim_amount,
  coalesce(CAST(total_amount AS DOUBLE), 0) AS total_amount,
  coalesce(CAST(consultation_fee AS DOUBLE), 0) AS consultation_fee,
  coalesce(CAST(medicine_charges AS DOUBLE), 0) AS medicine_charges,
  coalesce(CAST(lab_charges AS DOUBLE), 0) AS lab_charges,
  coalesce(CAST(procedure_charges AS DOUBLE), 0) AS procedure_charges,
  coalesce(avg_approval_days, 0)::INTEGER AS avg_approval_days,
  coalesce(CAST(rejection_rate_pct AS DOUBLE), 0) AS rejection_rate_pct,
  coalesce(age, 0)::INTEGER AS age,
  {_CALENDAR_SQL},
  ci.code AS insurer_type_enc, cd.code AS dept_enc, cg.code AS gender_enc,
  CASE WHEN claim_status = 'Rejected' THEN 1 ELSE 0 END AS is_rejected
FROM r
JOIN ci ON ci.v = coalesce(r.insurer_type, 'Unknown')
JOIN cd ON cd.v = coalesce(r.dept_name, 'Unknown')
JOIN cg ON cg.v = coalesce(r.gender, 'Unknown')
"""

_VISIT_ROWS_SQL = """
r AS (
  SELECT a.appointment_id, a.appointment_date, a.slot_time, a.status, a.wait_time_mins, a.consultation_mins,
         d.dept_name, doc.experience_yrs, p.age, p.gender
  FROM (SELECT DISTINCT * FROM appointments) a
  LEFT JOIN departments d ON d.department_id = a.department_id
  LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id
  LEFT JOIN patients p ON p.patient_id = a.patient_id
  {where}),"""

_VISIT_SELECT_SQL = f"""r.appointment_id, {_CALENDAR_SQL},
  cd.code AS dept_enc, coalesce(experience_yrs, 0)::INTEGER AS experience_yrs, coalesce(age, 0)::INTEGER AS age,
  cg.code AS gender_enc"""

_VISIT_CODE_JOINS_SQL = """
FROM r
JOIN cd ON cd.v = coalesce(r.dept_name, 'Unknown')
JOIN cg ON cg.v = coalesce(r.gender, 'Unknown')"""

WAIT_FEATURES_SQL = f"""
WITH {_VISIT_ROWS_SQL.format(where="WHERE a.status = 'Completed'")}
{_CODES_SQL.format(name="cd", col="dept_name", rows="r")},
{_CODES_SQL.format(name="cg", col="gender", rows="r")}
SELECT {_VISIT_SELECT_SQL},
  coalesce(consultation_mins, 0)::INTEGER AS consultation_mins, wait_time_mins::INTEGER AS wait_time_mins
{_VISIT_CODE_JOINS_SQL}
"""

NOSHOW_FEATURES_SQL = f"""
WITH {_VISIT_ROWS_SQL.format(where="")}
{_CODES_SQL.format(name="cd", col="dept_name", rows="r")},
{_CODES_SQL.format(name="cg", col="gender", rows="r")}
SELECT {_VISIT_SELECT_SQL},
  CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END AS is_noshow
{_VISIT_CODE_JOINS_SQL}
"""
