"""Declared column types of the outpatient, billing and claim tables.

Every table is read with one of these schemas, never with inference, so a
nullable integer stays an integer and money stays an exact decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _schema(
    ("department_id", T.LongType()),
    ("dept_name", T.StringType()),
    ("dept_code", T.StringType()),
    ("floor_no", T.IntegerType()),
    ("total_beds", T.IntegerType()),
)

DOCTORS = _schema(
    ("doctor_id", T.LongType()),
    ("doctor_name", T.StringType()),
    ("specialization", T.StringType()),
    ("department_id", T.LongType()),
    ("qualification", T.StringType()),
    ("experience_yrs", T.IntegerType()),
    ("availability", T.StringType()),
)

INSURERS = _schema(
    ("insurer_id", T.LongType()),
    ("insurer_name", T.StringType()),
    ("insurer_type", T.StringType()),
    ("avg_approval_days", T.IntegerType()),
    ("rejection_rate_pct", T.DoubleType()),
)

PATIENTS = _schema(
    ("patient_id", T.LongType()),
    ("patient_name", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("city", T.StringType()),
    ("phone", T.StringType()),
    ("blood_group", T.StringType()),
    ("insurer_id", T.LongType()),
    ("policy_number", T.StringType()),
    ("registration_date", T.DateType()),
)

APPOINTMENTS = _schema(
    ("appointment_id", T.LongType()),
    ("patient_id", T.LongType()),
    ("doctor_id", T.LongType()),
    ("department_id", T.LongType()),
    ("appointment_date", T.DateType()),
    ("slot_time", T.StringType()),
    ("check_in_time", T.StringType()),
    ("consultation_start", T.StringType()),
    ("consultation_end", T.StringType()),
    ("wait_time_mins", T.IntegerType()),
    ("consultation_mins", T.IntegerType()),
    ("diagnosis_code", T.StringType()),
    ("diagnosis_desc", T.StringType()),
    ("status", T.StringType()),
)

BILLING = _schema(
    ("bill_id", T.LongType()),
    ("appointment_id", T.LongType()),
    ("patient_id", T.LongType()),
    ("bill_date", T.DateType()),
    ("consultation_fee", MONEY),
    ("medicine_charges", MONEY),
    ("lab_charges", MONEY),
    ("procedure_charges", MONEY),
    ("total_amount", MONEY),
    ("insured_amount", MONEY),
    ("patient_payable", MONEY),
    ("payment_mode", T.StringType()),
    ("payment_status", T.StringType()),
)

INSURANCE_CLAIMS = _schema(
    ("claim_id", T.LongType()),
    ("bill_id", T.LongType()),
    ("patient_id", T.LongType()),
    ("insurer_id", T.LongType()),
    ("claim_amount", MONEY),
    ("submission_date", T.DateType()),
    ("approval_date", T.DateType()),
    ("settlement_date", T.DateType()),
    ("processing_days", T.IntegerType()),
    ("claim_status", T.StringType()),
    ("rejection_reason", T.StringType()),
    ("approved_amount", MONEY),
    ("rejection_code", T.StringType()),
)

CLAIM_UPDATES = _schema(
    ("update_id", T.LongType()),
    ("claim_id", T.LongType()),
    ("claim_status", T.StringType()),
    ("processing_days", T.IntegerType()),
    ("approved_amount", MONEY),
    ("rejection_code", T.StringType()),
    ("updated_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
)

# The insurers' own log of the steps that a claim went through.
CLAIM_CASE_LOG = _schema(
    ("step_id", T.LongType()),
    ("claim_id", T.LongType()),
    ("claim_status", T.StringType()),
    ("changed_at", T.TimestampType()),
)

# Table name -> declared schema, in dependency order (dimensions first).
# These are the clinic's own tables, which the ingest and export jobs move.
TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "doctors": DOCTORS,
    "insurers": INSURERS,
    "patients": PATIENTS,
    "appointments": APPOINTMENTS,
    "billing": BILLING,
    "insurance_claims": INSURANCE_CLAIMS,
    "claim_updates": CLAIM_UPDATES,
}

# Every table that can be read: the clinic's own and those of partners.
READABLE: dict[str, T.StructType] = {**TABLES, "claim_case_log": CLAIM_CASE_LOG}

# The column that identifies a row of each table.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in TABLES.items()}

# The date that places a row of a growing table in time (None for dimensions).
MAIN_DATES: dict[str, str | None] = {
    "departments": None,
    "doctors": None,
    "insurers": None,
    "patients": "registration_date",
    "appointments": "appointment_date",
    "billing": "bill_date",
    "insurance_claims": "submission_date",
    "claim_updates": "updated_at",
}

# Allowed values of the enumerated columns, exact spelling.
INSURER_TYPES = ["Government", "Private", "Corporate"]
GENDERS = ["Male", "Female", "Other"]
APPOINTMENT_STATUSES = ["Completed", "No-Show", "Cancelled", "Rescheduled"]
PAYMENT_MODES = ["Cash", "Card", "UPI", "Insurance", "Mixed"]
PAYMENT_STATUSES = ["Paid", "Pending", "Partial", "Waived"]
CLAIM_STATUSES = ["Approved", "Rejected", "Pending", "Under Review"]

ALLOWED_VALUES: list[tuple[str, str, list[str]]] = [
    ("insurers", "insurer_type", INSURER_TYPES),
    ("patients", "gender", GENDERS),
    ("appointments", "status", APPOINTMENT_STATUSES),
    ("billing", "payment_mode", PAYMENT_MODES),
    ("billing", "payment_status", PAYMENT_STATUSES),
    ("insurance_claims", "claim_status", CLAIM_STATUSES),
]

# Last day of the reporting period; visits after it are future bookings.
PERIOD_END = "2024-12-31"
