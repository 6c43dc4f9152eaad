"""The dashboard's table: visits, waiting, bills and claims per department and month, as measures that add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.clock import year_month
from carepulse.operators.joins import join_dimension
from carepulse.plans.common import COMPLETED, NO_SHOW, PENDING, REJECTED, status_is, visits_once
from carepulse.session import work_dir
from carepulse.sources.sinks import write_parquet
from carepulse.sources.tables import Tables

CLAIM_MEASURES = {"claims": "long", "rejected_claims": "long", "claimed": "decimal(28,2)", "approved": "decimal(28,2)"}
BILL_MEASURES = {"bills": "long", "billed": "decimal(28,2)", "pending_bills": "long", **CLAIM_MEASURES}
VISIT_MEASURES = {"appointments": "long", "completed": "long", "no_shows": "long", "waits": "long", "wait_mins": "long"}


def _sums(measures: dict[str, str]) -> list[Column]:
    return [F.coalesce(F.sum(m), F.lit(0)).cast(kind).alias(m) for m, kind in measures.items()]


def department_months(
    appointments: DataFrame, departments: DataFrame, billing: DataFrame, claims: DataFrame
) -> DataFrame:
    """Counts and sums per department and month of the visit; averages and rates follow by division.

    Claims are summed per bill and bills per visit before each join, so no row
    is repeated by a join and a re-issued bill or second claim counts once.
    """
    per_bill = claims.groupBy("bill_id").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(status_is("claim_status", REJECTED)).alias("rejected_claims"),
        F.sum("claim_amount").alias("claimed"), F.sum("approved_amount").alias("approved"),
    )
    bills = billing.select(
        "bill_id", "appointment_id", F.lit(1).alias("bills"), F.col("total_amount").alias("billed"),
        status_is("payment_status", PENDING).cast("int").alias("pending_bills"),
    )
    per_visit = bills.join(per_bill, "bill_id", "left").groupBy("appointment_id").agg(*_sums(BILL_MEASURES))
    done = status_is("status", COMPLETED)
    visits = visits_once(appointments.select(
        "appointment_id", "department_id", "appointment_date", "status", "wait_time_mins"
    )).select(
        "appointment_id", "department_id", year_month("appointment_date").alias("month"),
        F.lit(1).alias("appointments"), done.cast("int").alias("completed"),
        status_is("status", NO_SHOW).cast("int").alias("no_shows"),
        (done & F.col("wait_time_mins").isNotNull()).cast("int").alias("waits"),
        F.when(done, F.col("wait_time_mins")).alias("wait_mins"),
    )
    measures = {**VISIT_MEASURES, **BILL_MEASURES}
    sums = visits.join(per_visit, "appointment_id", "left").groupBy("department_id", "month").agg(*_sums(measures))
    return join_dimension(sums, departments.select("department_id", "dept_name"), "department_id").select(
        "department_id", "month", "dept_name", *measures
    )


def dashboard_department_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's table to a fresh folder and read it back."""
    t = Tables(spark, data_dir)
    table = department_months(t.appointments, t.departments, t.billing, t.insurance_claims)
    return spark.read.parquet(write_parquet(table, work_dir(spark, "dashboard")))


DASHBOARD_DEPARTMENT_MONTH_SQL = """
WITH v AS (SELECT DISTINCT a.*, strftime(appointment_date, '%Y-%m') AS month FROM appointments a),
s AS (
  SELECT department_id, month, count(*) AS appointments,
         count(*) FILTER (WHERE status = 'Completed') AS completed, count(*) FILTER (WHERE status = 'No-Show') AS no_shows,
         count(wait_time_mins) FILTER (WHERE status = 'Completed') AS waits,
         coalesce(sum(wait_time_mins) FILTER (WHERE status = 'Completed'), 0)::BIGINT AS wait_mins
  FROM v GROUP BY ALL),
b AS (
  SELECT department_id, month, count(*) AS bills, coalesce(sum(total_amount), 0) AS billed,
         count(*) FILTER (WHERE payment_status = 'Pending') AS pending_bills
  FROM billing JOIN v USING (appointment_id) GROUP BY ALL),
c AS (
  SELECT department_id, month, count(*) AS claims, count(*) FILTER (WHERE claim_status = 'Rejected') AS rejected_claims,
         coalesce(sum(claim_amount), 0) AS claimed, coalesce(sum(approved_amount), 0) AS approved
  FROM insurance_claims i JOIN billing USING (bill_id) JOIN v USING (appointment_id) GROUP BY ALL)
SELECT s.department_id, s.month, dept_name, appointments, completed, no_shows, waits, wait_mins,
       coalesce(bills, 0) AS bills, coalesce(billed, 0) AS billed, coalesce(pending_bills, 0) AS pending_bills,
       coalesce(claims, 0) AS claims, coalesce(rejected_claims, 0) AS rejected_claims,
       coalesce(claimed, 0) AS claimed, coalesce(approved, 0) AS approved
FROM s JOIN departments d ON d.department_id = s.department_id
LEFT JOIN b ON b.department_id = s.department_id AND b.month IS NOT DISTINCT FROM s.month
LEFT JOIN c ON c.department_id = s.department_id AND c.month IS NOT DISTINCT FROM s.month
"""
