"""Data-quality checks over the outpatient tables.

The thirteen-check validation report, the declared-constraint checks
(allowed values, key uniqueness, required columns, foreign keys), business
arithmetic and timeline checks, and the status-dependent null pattern. Each
check runs all of its rules for a table in one scan and returns either one
row per rule (always present, with PASS/FAIL) or one row per offending
record; offending rows are never collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.functions.clock import clock_minutes, format_clock
from carepulse.operators.joins import broadcast_if_small, orphans
from carepulse.operators.quality import (
    Rule,
    broken_rules,
    count_rules,
    pass_fail,
    stack_counts,
    with_parent_flag,
)
from carepulse.plans.common import APPROVED, COMPLETED, PENDING, REJECTED, UNDER_REVIEW, status_is, visits_once
from carepulse.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- validation report

# Check labels in report order.
VALIDATION_CHECKS = [
    "Patients with null name",
    "Appointments with null date",
    "Billing with null total",
    "Claims with null claim_amount",
    "Appointments → invalid patient_id",
    "Billing → invalid appointment_id",
    "Claims → invalid bill_id",
    "Claims → invalid insurer_id",
    "Billing where patient_payable > total_amount",
    "Approved claims with zero approved_amount",
    "Negative processing days",
    "Completed appointments with null wait_time",
    "Future appointment dates",
]


def validation_report_of(
    patients: DataFrame,
    appointments: DataFrame,
    billing: DataFrame,
    claims: DataFrame,
    insurers: DataFrame,
    period_end: str = schemas.PERIOD_END,
) -> DataFrame:
    """Run the thirteen checks: one scan per table, foreign keys fused in as flags.

    Issues count offending rows as stored, repeats included.
    """
    p = count_rules(
        patients,
        [Rule("c1", F.col("patient_name").isNull() | (F.col("patient_name") == ""))],
    )
    a = with_parent_flag(
        appointments.select("patient_id", "appointment_date", "status", "wait_time_mins"),
        "patient_id", patients, "patient_id", "orphan",
    )
    a = count_rules(a, [
        Rule("c2", F.col("appointment_date").isNull()),
        Rule("c5", F.col("orphan")),
        Rule("c12", status_is("status", COMPLETED) & F.col("wait_time_mins").isNull()),
        Rule("c13", F.col("appointment_date") > F.to_date(F.lit(period_end))),
    ])
    b = with_parent_flag(
        billing.select("appointment_id", "total_amount", "patient_payable"),
        "appointment_id", appointments, "appointment_id", "orphan",
    )
    b = count_rules(b, [
        Rule("c3", F.col("total_amount").isNull() | (F.col("total_amount") <= 0)),
        Rule("c6", F.col("orphan")),
        Rule("c9", F.col("patient_payable") > F.col("total_amount")),
    ])
    c = claims.select("bill_id", "insurer_id", "claim_amount", "claim_status",
                      "approved_amount", "processing_days")
    c = with_parent_flag(c, "bill_id", billing, "bill_id", "orphan_bill")
    c = with_parent_flag(c, "insurer_id", insurers, "insurer_id", "orphan_insurer")
    c = count_rules(c, [
        Rule("c4", F.col("claim_amount").isNull() | (F.col("claim_amount") <= 0)),
        Rule("c7", F.col("orphan_bill")),
        Rule("c8", F.col("orphan_insurer")),
        Rule("c10", status_is("claim_status", APPROVED)
             & (F.col("approved_amount").isNull() | (F.col("approved_amount") == 0))),
        Rule("c11", F.col("processing_days") < 0),
    ])
    frames = []
    for wide, nums in ((p, [1]), (a, [2, 5, 12, 13]), (b, [3, 6, 9]), (c, [4, 7, 8, 10, 11])):
        frames.append(
            stack_counts(
                wide,
                [(n, VALIDATION_CHECKS[n - 1]) for n in nums],
                [f"c{n}" for n in nums],
                ["check_order", "check"],
                "issues",
            )
        )
    out = _union(frames)
    return out.select(
        F.col("check_order").cast("int"),
        "check",
        pass_fail("issues").alias("status"),
        F.col("issues").cast("long"),
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation_report_of(t.patients, t.appointments, t.billing, t.insurance_claims, t.insurers)


_VALIDATION_COUNTS = [
    "SELECT count(*) FROM patients WHERE patient_name IS NULL OR patient_name = ''",
    "SELECT count(*) FROM appointments WHERE appointment_date IS NULL",
    "SELECT count(*) FROM billing WHERE total_amount IS NULL OR total_amount <= 0",
    "SELECT count(*) FROM insurance_claims WHERE claim_amount IS NULL OR claim_amount <= 0",
    "SELECT count(*) FROM appointments WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)",
    "SELECT count(*) FROM billing WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointments WHERE appointment_id IS NOT NULL)",
    "SELECT count(*) FROM insurance_claims WHERE bill_id IS NOT NULL AND bill_id NOT IN (SELECT bill_id FROM billing WHERE bill_id IS NOT NULL)",
    "SELECT count(*) FROM insurance_claims WHERE insurer_id IS NOT NULL AND insurer_id NOT IN (SELECT insurer_id FROM insurers WHERE insurer_id IS NOT NULL)",
    "SELECT count(*) FROM billing WHERE patient_payable > total_amount",
    "SELECT count(*) FROM insurance_claims WHERE claim_status = 'Approved' AND (approved_amount IS NULL OR approved_amount = 0)",
    "SELECT count(*) FROM insurance_claims WHERE processing_days < 0",
    "SELECT count(*) FROM appointments WHERE status = 'Completed' AND wait_time_mins IS NULL",
    "SELECT count(*) FROM appointments WHERE appointment_date > DATE '2024-12-31'",
]

VALIDATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS check_order, '{label}' AS check, "
    f"CASE WHEN ({q}) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, ({q}) AS issues"
    for i, (label, q) in enumerate(zip(VALIDATION_CHECKS, _VALIDATION_COUNTS))
)


# ---------------------------------------------------------------- declared constraints

def allowed_values_check_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside each enumerated column's allowed list, with row counts (null passes)."""
    by_table: dict[str, list[tuple[str, list[str]]]] = {}
    for table, column, allowed in schemas.ALLOWED_VALUES:
        by_table.setdefault(table, []).append((column, allowed))
    frames = []
    for table, checks in by_table.items():
        df = tables[table]
        bad = F.array(*[
            F.when(
                F.col(col).isNotNull() & ~F.col(col).isin(*allowed),
                F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value")),
            )
            for col, allowed in checks
        ])
        exploded = df.select(F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("b"))
        frames.append(
            exploded.groupBy(
                F.lit(table).alias("table_name"),
                F.col("b.column_name").alias("column_name"),
                F.col("b.value").alias("value"),
            ).agg(F.count(F.lit(1)).alias("rows"))
        )
    return _union(frames)


def allowed_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    names = sorted({table for table, _, _ in schemas.ALLOWED_VALUES})
    return allowed_values_check_of({n: getattr(t, n) for n in names})


ALLOWED_VALUES_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, count(*) AS rows "
    f"FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ({', '.join(repr(v) for v in allowed)}) "
    f"GROUP BY {col}"
    for table, col, allowed in schemas.ALLOWED_VALUES
)

# Columns that must hold no value twice: (table, column).
UNIQUE_COLUMNS = [
    ("departments", "department_id"),
    ("departments", "dept_code"),
    ("doctors", "doctor_id"),
    ("insurers", "insurer_id"),
    ("patients", "patient_id"),
    ("appointments", "appointment_id"),
    ("billing", "bill_id"),
    ("billing", "appointment_id"),
    ("insurance_claims", "claim_id"),
]


def key_uniqueness_check_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Per checked column: values held by more than one row, and the rows holding them."""
    frames = []
    for table, column in UNIQUE_COLUMNS:
        counts = (
            tables[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        )
        frames.append(
            counts.agg(
                F.count_if(F.col("n") > 1).alias("duplicate_values"),
                F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_rows"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("duplicate_values").cast("long"),
                F.col("duplicate_rows").cast("long"),
                pass_fail("duplicate_values").alias("status"),
            )
        )
    return _union(frames)


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return key_uniqueness_check_of({n: getattr(t, n) for n in {tb for tb, _ in UNIQUE_COLUMNS}})


KEY_UNIQUENESS_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE n > 1) AS duplicate_values, "
    f"coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS duplicate_rows, "
    f"CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'PASS' ELSE 'FAIL' END AS status "
    f"FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})"
    for t, c in UNIQUE_COLUMNS
)

# Required (NOT NULL) columns per table, the key first.
REQUIRED_COLUMNS = {
    "departments": ["department_id", "dept_name", "dept_code"],
    "doctors": ["doctor_id", "doctor_name", "specialization", "department_id"],
    "insurers": ["insurer_id", "insurer_name"],
    "patients": ["patient_id", "patient_name"],
    "appointments": ["appointment_id", "patient_id", "doctor_id", "department_id",
                     "appointment_date", "slot_time"],
    "billing": ["bill_id", "appointment_id", "patient_id", "bill_date"],
    "insurance_claims": ["claim_id", "bill_id", "patient_id", "insurer_id", "claim_amount",
                         "submission_date"],
}


def not_null_check_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Null rows per required column, one aggregate per table; empty text is not null."""
    frames = []
    for table, cols in REQUIRED_COLUMNS.items():
        wide = count_rules(tables[table], [Rule(c, F.col(c).isNull()) for c in cols])
        frames.append(
            stack_counts(wide, [(table, c) for c in cols], cols, ["table_name", "column_name"], "null_rows")
        )
    out = _union(frames)
    return out.select(
        "table_name", "column_name", F.col("null_rows").cast("long"), pass_fail("null_rows").alias("status")
    )


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return not_null_check_of({n: getattr(t, n) for n in REQUIRED_COLUMNS})


NOT_NULL_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols
)

# Every reference between the tables: (child, column, parent, parent key).
FOREIGN_KEYS = [
    ("doctors", "department_id", "departments", "department_id"),
    ("appointments", "department_id", "departments", "department_id"),
    ("patients", "insurer_id", "insurers", "insurer_id"),
    ("insurance_claims", "insurer_id", "insurers", "insurer_id"),
    ("appointments", "patient_id", "patients", "patient_id"),
    ("billing", "patient_id", "patients", "patient_id"),
    ("insurance_claims", "patient_id", "patients", "patient_id"),
    ("appointments", "doctor_id", "doctors", "doctor_id"),
    ("billing", "appointment_id", "appointments", "appointment_id"),
    ("insurance_claims", "bill_id", "billing", "bill_id"),
    ("claim_updates", "claim_id", "insurance_claims", "claim_id"),
]


def foreign_key_check_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows and distinct orphan keys per reference; null keys are never orphans."""
    frames = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        # Counted per key first, so a key that many rows share joins as one row.
        counts = tables[child].where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
        per_key = orphans(counts, fk, tables[parent], pk)
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count(F.lit(1)).cast("long").alias("orphan_keys"),
            ).select(
                F.lit(child).alias("table_name"),
                F.lit(fk).alias("column_name"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "orphan_keys",
                pass_fail("orphan_rows").alias("status"),
            )
        )
    return _union(frames)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return foreign_key_check_of({n: getattr(t, n) for n in schemas.TABLES})


FOREIGN_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{fk}' AS column_name, '{p}' AS parent_table, "
    f"count(*) AS orphan_rows, count(DISTINCT {fk}) AS orphan_keys, "
    f"CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status "
    f"FROM {c} WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, fk, p, pk in FOREIGN_KEYS
)


# ---------------------------------------------------------------- business arithmetic and timelines

def _explode_findings(df: DataFrame, key: str, findings: list[tuple[str, object, object, object]],
                      value_cols: list[str]) -> DataFrame:
    """One row per (record, broken rule) from a list of (rule, broken, value...) in one scan."""
    structs = [
        F.when(
            F.coalesce(broken, F.lit(False)),
            F.struct(F.lit(rule).alias("rule"), *[v.alias(n) for v, n in zip(values, value_cols)]),
        )
        for rule, broken, *values in findings
    ]
    exploded = df.select(key, F.explode(F.filter(F.array(*structs), lambda x: x.isNotNull())).alias("f"))
    return exploded.select(key, "f.*")


def bill_arithmetic_check_of(billing: DataFrame) -> DataFrame:
    """Bills whose total is not the sum of its charges, or whose payable is not total - insured."""
    charges = (
        F.col("consultation_fee") + F.col("medicine_charges") + F.col("lab_charges") + F.col("procedure_charges")
    ).cast("decimal(21,2)")
    payable = (F.col("total_amount") - F.col("insured_amount")).cast("decimal(21,2)")
    b = billing.where(F.col("total_amount").isNotNull())
    return _explode_findings(
        b,
        "bill_id",
        [
            ("total_mismatch", charges != F.col("total_amount"), charges, F.col("total_amount")),
            ("payable_mismatch", payable != F.col("patient_payable"), payable, F.col("patient_payable")),
        ],
        ["expected", "actual"],
    )


def bill_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_arithmetic_check_of(Tables(spark, data_dir).billing)


BILL_ARITHMETIC_CHECK_SQL = """
SELECT bill_id, 'total_mismatch' AS rule,
       (consultation_fee + medicine_charges + lab_charges + procedure_charges)::DECIMAL(21,2) AS expected,
       total_amount AS actual
FROM billing
WHERE total_amount IS NOT NULL
  AND total_amount <> consultation_fee + medicine_charges + lab_charges + procedure_charges
UNION ALL
SELECT bill_id, 'payable_mismatch', (total_amount - insured_amount)::DECIMAL(21,2), patient_payable
FROM billing
WHERE total_amount IS NOT NULL AND patient_payable <> total_amount - insured_amount
"""


def claim_date_consistency_check_of(claims: DataFrame, billing: DataFrame) -> DataFrame:
    """Claims breaking the timeline: submission 1-7 days after the bill, approval =
    submission + processing days, settlement 2-7 days after approval."""
    bills = billing.select("bill_id", "bill_date")
    c = claims.select(
        "claim_id", "bill_id", "submission_date", "approval_date", "settlement_date", "processing_days"
    ).join(broadcast_if_small(bills), "bill_id", "left")
    sub_gap = F.datediff("submission_date", "bill_date")
    appr_gap = F.datediff("approval_date", "submission_date")
    settle_gap = F.datediff("settlement_date", "approval_date")
    return _explode_findings(
        c,
        "claim_id",
        [
            ("submission_window", ~sub_gap.between(1, 7), sub_gap),
            ("approval_date", appr_gap != F.col("processing_days"), appr_gap),
            ("settlement_window", ~settle_gap.between(2, 7), settle_gap),
        ],
        ["gap_days"],
    ).select("claim_id", "rule", F.col("gap_days").cast("int"))


def claim_date_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return claim_date_consistency_check_of(t.insurance_claims, t.billing)


CLAIM_DATE_CONSISTENCY_CHECK_SQL = """
WITH c AS (SELECT c.*, b.bill_date FROM insurance_claims c
           LEFT JOIN (SELECT DISTINCT bill_id, bill_date FROM billing) b ON c.bill_id = b.bill_id)
SELECT claim_id, 'submission_window' AS rule, datediff('day', bill_date, submission_date)::INTEGER AS gap_days
FROM c WHERE datediff('day', bill_date, submission_date) NOT BETWEEN 1 AND 7
UNION ALL
SELECT claim_id, 'approval_date', datediff('day', submission_date, approval_date)::INTEGER
FROM c WHERE datediff('day', submission_date, approval_date) <> processing_days
UNION ALL
SELECT claim_id, 'settlement_window', datediff('day', approval_date, settlement_date)::INTEGER
FROM c WHERE datediff('day', approval_date, settlement_date) NOT BETWEEN 2 AND 7
"""


def visit_clock_consistency_check_of(appointments: DataFrame) -> DataFrame:
    """Visits whose clock times disagree with their waiting and consultation minutes."""
    a = visits_once(appointments.select(
        "appointment_id", "check_in_time", "consultation_start", "consultation_end",
        "wait_time_mins", "consultation_mins",
    ))
    check_in = clock_minutes("check_in_time")
    start = clock_minutes("consultation_start")
    end = clock_minutes("consultation_end")
    want_start = F.pmod(check_in + F.col("wait_time_mins"), F.lit(1440))
    want_end = F.pmod(start + F.col("consultation_mins"), F.lit(1440))
    return _explode_findings(
        a,
        "appointment_id",
        [
            ("start_mismatch", start != want_start, format_clock(want_start), F.col("consultation_start")),
            ("end_mismatch", end != want_end, format_clock(want_end), F.col("consultation_end")),
        ],
        ["expected", "actual"],
    )


def visit_clock_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_clock_consistency_check_of(Tables(spark, data_dir).appointments)


_CLOCK_SQL = "CASE WHEN regexp_full_match({c}, '([01][0-9]|2[0-3]):[0-5][0-9]') " \
             "THEN substr({c},1,2)::INTEGER * 60 + substr({c},4,2)::INTEGER END"

VISIT_CLOCK_CONSISTENCY_CHECK_SQL = f"""
WITH a AS (SELECT DISTINCT appointment_id, consultation_start, consultation_end, wait_time_mins, consultation_mins,
             {_CLOCK_SQL.format(c='check_in_time')} AS ci,
             {_CLOCK_SQL.format(c='consultation_start')} AS st,
             {_CLOCK_SQL.format(c='consultation_end')} AS en FROM appointments),
e AS (SELECT *, ((ci + wait_time_mins) % 1440 + 1440) % 1440 AS ws,
             ((st + consultation_mins) % 1440 + 1440) % 1440 AS we FROM a)
SELECT appointment_id, 'start_mismatch' AS rule,
       lpad((ws // 60)::VARCHAR, 2, '0') || ':' || lpad((ws % 60)::VARCHAR, 2, '0') AS expected,
       consultation_start AS actual
FROM e WHERE st <> ws
UNION ALL
SELECT appointment_id, 'end_mismatch',
       lpad((we // 60)::VARCHAR, 2, '0') || ':' || lpad((we % 60)::VARCHAR, 2, '0'),
       consultation_end
FROM e WHERE en <> we
"""


def double_booking_check_of(appointments: DataFrame) -> DataFrame:
    """Doctor, day and slot text booked by more than one distinct appointment."""
    a = visits_once(
        appointments.where(F.col("appointment_date").isNotNull()).select(
            "appointment_id", "doctor_id", "appointment_date", "slot_time"
        )
    )
    g = a.groupBy("doctor_id", "appointment_date", "slot_time").agg(
        F.count(F.lit(1)).alias("appointments")
    )
    return g.where(F.col("appointments") > 1)


def double_booking_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_booking_check_of(Tables(spark, data_dir).appointments)


DOUBLE_BOOKING_CHECK_SQL = """
SELECT doctor_id, appointment_date, slot_time, count(DISTINCT appointment_id) AS appointments
FROM appointments WHERE appointment_date IS NOT NULL
GROUP BY doctor_id, appointment_date, slot_time
HAVING count(DISTINCT appointment_id) > 1
"""


# ---------------------------------------------------------------- status-dependent null pattern

VISIT_COLUMNS = ["check_in_time", "consultation_start", "consultation_end", "wait_time_mins",
                 "consultation_mins", "diagnosis_code", "diagnosis_desc"]
CLAIM_COLUMNS = ["processing_days", "approval_date", "settlement_date", "approved_amount",
                 "rejection_code", "rejection_reason"]


def _visit_pattern() -> list[tuple[str, str, object]]:
    rules = [(COMPLETED, c, F.col(c).isNull()) for c in VISIT_COLUMNS]
    for status in ("No-Show", "Cancelled", "Rescheduled"):
        rules += [(status, c, F.col(c).isNotNull()) for c in VISIT_COLUMNS]
    return rules


def _claim_pattern() -> list[tuple[str, str, object]]:
    def need_set(status, cols):
        return [(status, c, F.col(c).isNull()) for c in cols]

    def need_null(status, cols):
        return [(status, c, F.col(c).isNotNull()) for c in cols]

    return (
        need_set(APPROVED, ["processing_days", "approval_date", "settlement_date", "approved_amount"])
        + need_null(APPROVED, ["rejection_code", "rejection_reason"])
        + need_set(REJECTED, ["processing_days", "rejection_code", "rejection_reason"])
        + [(REJECTED, "approved_amount", F.col("approved_amount").isNull() | (F.col("approved_amount") != 0))]
        + need_null(REJECTED, ["approval_date", "settlement_date"])
        + need_set(UNDER_REVIEW, ["processing_days"])
        + need_null(UNDER_REVIEW, ["approval_date", "settlement_date", "approved_amount",
                                   "rejection_code", "rejection_reason"])
        + need_null(PENDING, CLAIM_COLUMNS)
    )


def _pattern_violations(df: DataFrame, table: str, status_col: str, rules) -> DataFrame:
    named = [
        Rule(f"r{i}", status_is(status_col, status) & cond) for i, (status, _, cond) in enumerate(rules)
    ]
    wide = count_rules(df, named)
    long = stack_counts(
        wide,
        [(table, status, column) for status, column, _ in rules],
        [r.name for r in named],
        ["table_name", "status", "column_name"],
        "violations",
    )
    return long.where(F.col("violations") > 0).select(
        "table_name", "status", "column_name", F.col("violations").cast("long")
    )


def status_null_pattern_check_of(appointments: DataFrame, claims: DataFrame) -> DataFrame:
    """Per table, status and column: rows whose fill state contradicts the status."""
    return _pattern_violations(appointments, "appointments", "status", _visit_pattern()).unionByName(
        _pattern_violations(claims, "insurance_claims", "claim_status", _claim_pattern())
    )


def status_null_pattern_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return status_null_pattern_check_of(t.appointments, t.insurance_claims)


def _pattern_sql() -> str:
    parts = []
    for status, col in [(COMPLETED, c) for c in VISIT_COLUMNS]:
        parts.append(("appointments", "status", status, col, f"{col} IS NULL"))
    for status in ("No-Show", "Cancelled", "Rescheduled"):
        for col in VISIT_COLUMNS:
            parts.append(("appointments", "status", status, col, f"{col} IS NOT NULL"))
    claim = [
        *[(APPROVED, c, f"{c} IS NULL") for c in ["processing_days", "approval_date", "settlement_date", "approved_amount"]],
        *[(APPROVED, c, f"{c} IS NOT NULL") for c in ["rejection_code", "rejection_reason"]],
        *[(REJECTED, c, f"{c} IS NULL") for c in ["processing_days", "rejection_code", "rejection_reason"]],
        (REJECTED, "approved_amount", "(approved_amount IS NULL OR approved_amount <> 0)"),
        *[(REJECTED, c, f"{c} IS NOT NULL") for c in ["approval_date", "settlement_date"]],
        (UNDER_REVIEW, "processing_days", "processing_days IS NULL"),
        *[(UNDER_REVIEW, c, f"{c} IS NOT NULL") for c in ["approval_date", "settlement_date", "approved_amount", "rejection_code", "rejection_reason"]],
        *[(PENDING, c, f"{c} IS NOT NULL") for c in CLAIM_COLUMNS],
    ]
    for status, col, cond in claim:
        parts.append(("insurance_claims", "claim_status", status, col, cond))
    selects = [
        f"SELECT '{t}' AS table_name, '{s}' AS status, '{c}' AS column_name, count(*) AS violations "
        f"FROM {t} WHERE {sc} = '{s}' AND {cond}"
        for t, sc, s, c, cond in parts
    ]
    return "SELECT * FROM (" + " UNION ALL ".join(selects) + ") WHERE violations > 0"


STATUS_NULL_PATTERN_CHECK_SQL = _pattern_sql()
