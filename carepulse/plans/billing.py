"""Billing reports: headline figures, monthly revenue, bill by department,
mean of each bill component.

Money stays DECIMAL(18,2) through every sum so totals are exact and do not
depend on the order rows are added in; values are cast to double only at the
output. Re-issued bills and negative totals are kept as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.clock import year_month
from carepulse.functions.measures import count_where, pct, round_money
from carepulse.schemas import PAYMENT_MODES
from carepulse.operators.joins import join_dimension
from carepulse.plans.common import status_is, visits_once
from carepulse.sources.tables import Tables


def billing_kpis_of(billing: DataFrame) -> DataFrame:
    """Bill count, revenue, mean and largest bill, insured total and share, pending payments."""
    k = billing.agg(
        F.count(F.lit(1)).alias("total_bills"),
        F.sum("total_amount").alias("_rev"),
        F.count("total_amount").alias("_n"),
        F.max("total_amount").alias("_max"),
        F.sum("insured_amount").alias("_ins"),
        count_where(status_is("payment_status", "Pending")).alias("pending_payments"),
    )
    share = F.try_divide(F.col("_ins") * 100, F.col("_rev"))
    # At 18 decimals the quotient never lands on a half cent that the exact mean misses, so it is in effect rounded once.
    mean = F.try_divide(F.col("_rev").cast("decimal(38,18)"), F.col("_n"))
    return k.select(
        "total_bills",
        round_money("_rev").alias("total_revenue"),
        round_money(mean).alias("avg_bill"),
        round_money("_max").alias("max_bill"),
        round_money("_ins").alias("total_insured"),
        F.round(share, 1).cast("double").alias("insured_pct"),
        "pending_payments",
    )


def billing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_kpis_of(Tables(spark, data_dir).billing)


BILLING_KPIS_SQL = """
WITH k AS (
  SELECT count(*) AS total_bills, sum(total_amount) AS rev,
         sum(total_amount)::DECIMAL(38,2) / nullif(count(total_amount), 0) AS av,
         max(total_amount) AS mx, sum(insured_amount) AS ins,
         count(*) FILTER (WHERE payment_status = 'Pending') AS pending_payments
  FROM billing)
SELECT total_bills, round(rev, 2)::DOUBLE AS total_revenue,
       round(av::DECIMAL(38,10), 2)::DOUBLE AS avg_bill, mx::DOUBLE AS max_bill,
       round(ins, 2)::DOUBLE AS total_insured,
       round((ins * 100 / nullif(rev, 0))::DECIMAL(38,10), 1)::DOUBLE AS insured_pct,
       pending_payments
FROM k
"""


def monthly_revenue_of(billing: DataFrame) -> DataFrame:
    """Bills and revenue (in lakhs) per calendar month number of bill_date, years merged."""
    b = billing.where(F.col("bill_date").isNotNull())
    g = b.groupBy(F.month("bill_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bills"), F.sum("total_amount").alias("_rev")
    )
    return g.select(
        F.col("month").cast("int").alias("month"),
        "bills",
        (F.col("_rev").cast("double") / 100000.0).alias("revenue_lakhs"),
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_of(Tables(spark, data_dir).billing)


MONTHLY_REVENUE_SQL = """
SELECT month(bill_date)::INTEGER AS month, count(*) AS bills,
       sum(total_amount)::DOUBLE / 100000 AS revenue_lakhs
FROM billing WHERE bill_date IS NOT NULL GROUP BY 1
"""


def revenue_by_year_month_of(billing: DataFrame) -> DataFrame:
    """Bills and revenue (in lakhs) per ``yyyy-MM`` of bill_date, so years stay apart."""
    b = billing.where(F.col("bill_date").isNotNull())
    g = b.groupBy(year_month("bill_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("bills"), F.sum("total_amount").alias("_rev")
    )
    return g.select("year_month", "bills", (F.col("_rev").cast("double") / 100000.0).alias("revenue_lakhs"))


def revenue_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_year_month_of(Tables(spark, data_dir).billing)


REVENUE_BY_YEAR_MONTH_SQL = """
SELECT strftime(bill_date, '%Y-%m') AS year_month, count(*) AS bills,
       sum(total_amount)::DOUBLE / 100000 AS revenue_lakhs
FROM billing WHERE bill_date IS NOT NULL GROUP BY 1
"""


def avg_bill_by_department_of(
    billing: DataFrame, appointments: DataFrame, departments: DataFrame
) -> DataFrame:
    """Bill count and mean bill per department of the billed visit.

    Both facts are keyed on appointment_id: removing appointment copies
    already hash-partitions the visits on that key, so the join shuffles the
    bills only.
    """
    visits = visits_once(appointments.select("appointment_id", "department_id"))
    bills = billing.select("bill_id", "appointment_id", "total_amount").join(
        visits, "appointment_id", "inner"
    )
    bills = join_dimension(bills, departments.select("department_id", "dept_name"), "department_id")
    return bills.groupBy("department_id", "dept_name").agg(
        F.count(F.lit(1)).alias("bills"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_bill"),
    )


def avg_bill_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return avg_bill_by_department_of(t.billing, t.appointments, t.departments)


AVG_BILL_BY_DEPARTMENT_SQL = """
WITH a AS (SELECT DISTINCT appointment_id, department_id FROM appointments)
SELECT d.department_id, d.dept_name, count(*) AS bills, avg(b.total_amount::DOUBLE) AS avg_bill
FROM billing b JOIN a ON b.appointment_id = a.appointment_id
JOIN departments d ON a.department_id = d.department_id
GROUP BY d.department_id, d.dept_name
"""

# Bill components in report order: (label, column).
BILL_COMPONENTS = [
    ("Consultation", "consultation_fee"),
    ("Medicine", "medicine_charges"),
    ("Lab", "lab_charges"),
    ("Procedure", "procedure_charges"),
]


def bill_component_means_of(billing: DataFrame) -> DataFrame:
    """Mean and non-null count of each bill component, one scan, one row per component."""
    aggs = []
    for i, (_, c) in enumerate(BILL_COMPONENTS):
        aggs += [F.count(c).alias(f"_n{i}"), F.avg(F.col(c).cast("double")).alias(f"_m{i}")]
    wide = billing.agg(*aggs)
    pairs = ", ".join(f"'{label}', _n{i}, _m{i}" for i, (label, _) in enumerate(BILL_COMPONENTS))
    return wide.selectExpr(
        f"stack({len(BILL_COMPONENTS)}, {pairs}) as (component, bills, mean_amount)"
    ).select("component", F.col("bills").cast("long"), F.col("mean_amount").cast("double"))


def bill_component_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_component_means_of(Tables(spark, data_dir).billing)


BILL_COMPONENT_MEANS_SQL = """
SELECT 'Consultation' AS component, count(consultation_fee) AS bills, avg(consultation_fee::DOUBLE) AS mean_amount FROM billing
UNION ALL SELECT 'Medicine', count(medicine_charges), avg(medicine_charges::DOUBLE) FROM billing
UNION ALL SELECT 'Lab', count(lab_charges), avg(lab_charges::DOUBLE) FROM billing
UNION ALL SELECT 'Procedure', count(procedure_charges), avg(procedure_charges::DOUBLE) FROM billing
"""


# ---------------------------------------------------------------- revenue by payment mode

def payment_mode_label(column: str = "payment_mode"):
    """The payment mode as one of the allowed names, matched without case and outer spaces.

    Null or blank text reads as 'Unknown'; any other text that matches no
    allowed name reads as 'Other'.
    """
    norm = F.upper(F.trim(F.col(column)))
    label = F.when(norm.isNull() | (norm == ""), F.lit("Unknown"))
    for mode in PAYMENT_MODES:
        label = label.when(norm == mode.upper(), F.lit(mode))
    return label.otherwise(F.lit("Other"))


def revenue_by_payment_mode_of(billing: DataFrame) -> DataFrame:
    """Bills, revenue, revenue share and pending bills per payment mode, bills as stored.

    One grouped scan gives at most seven rows; the share divides by their
    total, so the whole report needs a single pass over the bills.
    """
    per_mode = billing.groupBy(payment_mode_label().alias("payment_mode")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("total_amount").alias("_rev"),
        count_where(status_is("payment_status", "Pending")).alias("pending_bills"),
    )
    everything = Window.partitionBy()
    return per_mode.select(
        "payment_mode",
        "bills",
        F.col("_rev").cast("double").alias("revenue"),
        pct("_rev", F.sum("_rev").over(everything)).alias("revenue_share_pct"),
        "pending_bills",
    )


def revenue_by_payment_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_payment_mode_of(Tables(spark, data_dir).billing)


REVENUE_BY_PAYMENT_MODE_SQL = """
WITH b AS (
  SELECT CASE WHEN payment_mode IS NULL OR trim(payment_mode) = '' THEN 'Unknown'
              WHEN upper(trim(payment_mode)) = 'CASH' THEN 'Cash'
              WHEN upper(trim(payment_mode)) = 'CARD' THEN 'Card'
              WHEN upper(trim(payment_mode)) = 'UPI' THEN 'UPI'
              WHEN upper(trim(payment_mode)) = 'INSURANCE' THEN 'Insurance'
              WHEN upper(trim(payment_mode)) = 'MIXED' THEN 'Mixed'
              ELSE 'Other' END AS payment_mode,
         total_amount, payment_status
  FROM billing),
g AS (SELECT payment_mode, count(*) AS bills, sum(total_amount) AS rev,
             count(*) FILTER (WHERE payment_status = 'Pending') AS pending_bills
      FROM b GROUP BY payment_mode)
SELECT payment_mode, bills, rev::DOUBLE AS revenue,
       (rev * 100 / sum(rev) OVER ())::DOUBLE AS revenue_share_pct, pending_bills
FROM g
"""
