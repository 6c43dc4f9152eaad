"""Quarantine: split appointments, bills and claims into clean and quarantined rows.

Each table is scanned once. Foreign-key rules become flags from a join with
the parent's distinct keys, every row gets the array of rules it breaks, and
one write partitioned by ``quarantined`` puts clean and quarantined rows in
two folders of the same output. Nothing is dropped: the two folders together
hold exactly the input rows, repeats included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from carepulse import schemas
from carepulse.operators.quality import Rule, broken_rules, with_parent_flag
from carepulse.plans.common import APPROVED, COMPLETED, status_is
from carepulse.plans.tables import union_all
from carepulse.session import work_dir
from carepulse.sources.tables import Tables

RULES_COLUMN = "broken_rules"
FLAG_COLUMN = "quarantined"


def appointment_rules(period_end: str = schemas.PERIOD_END) -> list[Rule]:
    return [
        Rule("null_date", F.col("appointment_date").isNull()),
        Rule("future_date", F.col("appointment_date") > F.to_date(F.lit(period_end))),
        Rule("orphan_patient", F.col("orphan_patient")),
        Rule("missing_wait", status_is("status", COMPLETED) & F.col("wait_time_mins").isNull()),
    ]


def billing_rules() -> list[Rule]:
    return [
        Rule("bad_total", F.col("total_amount").isNull() | (F.col("total_amount") <= 0)),
        Rule("orphan_appointment", F.col("orphan_appointment")),
        Rule("payable_over_total", F.col("patient_payable") > F.col("total_amount")),
    ]


def claim_rules() -> list[Rule]:
    return [
        Rule("bad_claim_amount", F.col("claim_amount").isNull() | (F.col("claim_amount") <= 0)),
        Rule("orphan_bill", F.col("orphan_bill")),
        Rule("orphan_insurer", F.col("orphan_insurer")),
        Rule("approved_zero_amount", status_is("claim_status", APPROVED)
             & (F.col("approved_amount").isNull() | (F.col("approved_amount") == 0))),
        Rule("negative_days", F.col("processing_days") < 0),
    ]


def tag_rows(
    patients: DataFrame, appointments: DataFrame, billing: DataFrame, claims: DataFrame, insurers: DataFrame
) -> dict[str, DataFrame]:
    """Each checked table with its broken rules as an array column (its own columns unchanged)."""
    a = with_parent_flag(appointments, "patient_id", patients, "patient_id", "orphan_patient")
    b = with_parent_flag(billing, "appointment_id", appointments, "appointment_id", "orphan_appointment")
    c = with_parent_flag(claims, "bill_id", billing, "bill_id", "orphan_bill")
    c = with_parent_flag(c, "insurer_id", insurers, "insurer_id", "orphan_insurer")
    tagged = {
        "appointments": (a, appointment_rules(), appointments.columns),
        "billing": (b, billing_rules(), billing.columns),
        "insurance_claims": (c, claim_rules(), claims.columns),
    }
    return {
        name: broken_rules(df, rules, RULES_COLUMN).select(*cols, RULES_COLUMN)
        for name, (df, rules, cols) in tagged.items()
    }


@dataclass
class QuarantineRun:
    """The split tables: one folder per table, partitioned by ``quarantined``."""

    folder: str
    tables: dict[str, str]


def write_split(tagged: dict[str, DataFrame], folder: str) -> QuarantineRun:
    """One write per table, partitioned into clean (no broken rule) and quarantined rows."""
    paths = {}
    for name, df in tagged.items():
        paths[name] = f"{folder}/{name}"
        (df.withColumn(FLAG_COLUMN, F.size(RULES_COLUMN) > 0)
         .write.mode("overwrite").partitionBy(FLAG_COLUMN).parquet(paths[name]))
    return QuarantineRun(folder, paths)


def read_split(spark: SparkSession, run: QuarantineRun, name: str, like: DataFrame, quarantined: bool) -> DataFrame:
    """The clean or the quarantined rows of one table (a partition-pruned read)."""
    schema = StructType(like.schema.fields + [
        StructField(RULES_COLUMN, ArrayType(StringType())), StructField(FLAG_COLUMN, BooleanType()),
    ])
    return spark.read.schema(schema).parquet(run.tables[name]).where(F.col(FLAG_COLUMN) == quarantined)


def quarantine(spark: SparkSession, data_dir: str) -> QuarantineRun:
    t = Tables(spark, data_dir)
    tagged = tag_rows(t.patients, t.appointments, t.billing, t.insurance_claims, t.insurers)
    return write_split(tagged, work_dir(spark, "quarantine"))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the three fact tables; one row per quarantined record and broken rule."""
    run = quarantine(spark, data_dir)
    t = Tables(spark, data_dir)
    frames = []
    for name, like in (("appointments", t.appointments), ("billing", t.billing),
                       ("insurance_claims", t.insurance_claims)):
        key = schemas.KEYS[name]
        held = read_split(spark, run, name, like, True)
        frames.append(held.select(
            F.lit(name).alias("table_name"), F.col(key).cast("long").alias("record_id"),
            F.explode(RULES_COLUMN).alias("rule"),
        ))
    return union_all(frames).distinct()


QUARANTINE_INVALID_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'appointments' AS table_name, appointment_id AS record_id, 'null_date' AS rule FROM appointments WHERE appointment_date IS NULL
  UNION ALL SELECT 'appointments', appointment_id, 'future_date' FROM appointments WHERE appointment_date > DATE '2024-12-31'
  UNION ALL SELECT 'appointments', appointment_id, 'orphan_patient' FROM appointments
    WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
  UNION ALL SELECT 'appointments', appointment_id, 'missing_wait' FROM appointments WHERE status = 'Completed' AND wait_time_mins IS NULL
  UNION ALL SELECT 'billing', bill_id, 'bad_total' FROM billing WHERE total_amount IS NULL OR total_amount <= 0
  UNION ALL SELECT 'billing', bill_id, 'orphan_appointment' FROM billing
    WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointments WHERE appointment_id IS NOT NULL)
  UNION ALL SELECT 'billing', bill_id, 'payable_over_total' FROM billing WHERE patient_payable > total_amount
  UNION ALL SELECT 'insurance_claims', claim_id, 'bad_claim_amount' FROM insurance_claims WHERE claim_amount IS NULL OR claim_amount <= 0
  UNION ALL SELECT 'insurance_claims', claim_id, 'orphan_bill' FROM insurance_claims
    WHERE bill_id IS NOT NULL AND bill_id NOT IN (SELECT bill_id FROM billing WHERE bill_id IS NOT NULL)
  UNION ALL SELECT 'insurance_claims', claim_id, 'orphan_insurer' FROM insurance_claims
    WHERE insurer_id IS NOT NULL AND insurer_id NOT IN (SELECT insurer_id FROM insurers WHERE insurer_id IS NOT NULL)
  UNION ALL SELECT 'insurance_claims', claim_id, 'approved_zero_amount' FROM insurance_claims
    WHERE claim_status = 'Approved' AND (approved_amount IS NULL OR approved_amount = 0)
  UNION ALL SELECT 'insurance_claims', claim_id, 'negative_days' FROM insurance_claims WHERE processing_days < 0
)
"""
