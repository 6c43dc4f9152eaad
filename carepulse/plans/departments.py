"""Departments side by side: a ranked scorecard, and patients who come back after a missed visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.operators.joins import join_dimension
from carepulse.plans.common import CANCELLED, COMPLETED, NO_SHOW, status_is, visits_once
from carepulse.sources.tables import Tables

RESCHEDULED = "Rescheduled"


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wait, no-show percent and mean bill of each department, each ranked from the lowest."""
    t = Tables(spark, data_dir)
    visits = visits_once(t.appointments.select("appointment_id", "department_id", "doctor_id", "status", "wait_time_mins"))
    known = join_dimension(visits, t.doctors.select("doctor_id"), "doctor_id")
    done, missed = status_is("status", COMPLETED), status_is("status", NO_SHOW)
    figures = known.groupBy("department_id").agg(
        F.avg(F.when(done, F.col("wait_time_mins"))).alias("avg_wait"),
        (100.0 * F.count_if(missed) / F.count(F.lit(1))).alias("noshow_pct"))
    bills = t.billing.select("appointment_id", "total_amount").join(visits.select("appointment_id", "department_id"), "appointment_id")
    means = bills.groupBy("department_id").agg(
        (F.sum("total_amount").cast("double") / F.count("total_amount")).alias("avg_bill"))
    # One row per department from here on.
    rows = t.departments.select("department_id", "dept_name").join(figures, "department_id").join(means, "department_id", "left")
    rank = lambda c: F.row_number().over(Window.orderBy(F.asc_nulls_last(c), "department_id"))
    return rows.select(
        "department_id", "dept_name", "avg_wait", "noshow_pct", "avg_bill", rank("avg_wait").alias("wait_rank"),
        rank("noshow_pct").alias("noshow_rank"), rank("avg_bill").alias("bill_rank"))


DEPARTMENT_SCORECARD_SQL = """
WITH v AS (SELECT DISTINCT appointment_id, department_id, doctor_id, status, wait_time_mins FROM appointments),
f AS (SELECT department_id, avg(wait_time_mins) FILTER (WHERE status = 'Completed') AS avg_wait,
             100.0 * count(*) FILTER (WHERE status = 'No-Show') / count(*) AS noshow_pct
      FROM v WHERE doctor_id IN (SELECT doctor_id FROM doctors) GROUP BY 1),
b AS (SELECT v.department_id, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_bill
      FROM billing JOIN v ON v.appointment_id = billing.appointment_id GROUP BY 1),
r AS (SELECT d.department_id, d.dept_name, f.avg_wait, CAST(f.noshow_pct AS DOUBLE) AS noshow_pct, b.avg_bill
      FROM departments d JOIN f ON f.department_id = d.department_id LEFT JOIN b ON b.department_id = d.department_id)
SELECT *, row_number() OVER (ORDER BY avg_wait ASC NULLS LAST, department_id)::INTEGER AS wait_rank,
  row_number() OVER (ORDER BY noshow_pct ASC NULLS LAST, department_id)::INTEGER AS noshow_rank,
  row_number() OVER (ORDER BY avg_bill ASC NULLS LAST, department_id)::INTEGER AS bill_rank
FROM r
"""


def missed_visit_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed visits per department and status, how many patients came back, and after how many days on average.

    Visits are first reduced to a patient's days, so a frequent patient is one short list.
    """
    visits = visits_once(Tables(spark, data_dir).appointments.where(F.col("appointment_date").isNotNull()).select(
        "appointment_id", "patient_id", "department_id", "appointment_date", "status"))
    done = status_is("status", COMPLETED)
    days = visits.where(done | F.col("status").isin(NO_SHOW, CANCELLED, RESCHEDULED)).groupBy("patient_id", "appointment_date").agg(
        F.max(F.when(done, F.col("appointment_date"))).alias("seen"))
    later = Window.partitionBy("patient_id").orderBy("appointment_date").rowsBetween(1, Window.unboundedFollowing)
    returns = days.select("patient_id", "appointment_date", F.min("seen").over(later).alias("back"))
    missed = visits.where(F.col("status").isin(NO_SHOW, CANCELLED, RESCHEDULED)).join(returns, ["patient_id", "appointment_date"])
    seen_at = visits.where(done).select(
        "patient_id", "department_id", F.col("appointment_date").alias("back"), F.lit(1).alias("here")).distinct()
    return missed.join(seen_at, ["patient_id", "department_id", "back"], "left").groupBy("department_id", "status").agg(
        F.count(F.lit(1)).alias("missed"), F.count("back").alias("returned"), F.count("here").alias("same_department"),
        F.avg(F.datediff("back", "appointment_date")).alias("avg_days"))


MISSED_VISIT_RETURN_SQL = """
WITH v AS (SELECT DISTINCT appointment_id, patient_id, department_id, CAST(appointment_date AS DATE) AS d, status
           FROM appointments WHERE appointment_date IS NOT NULL),
m AS (SELECT v.*, (SELECT min(c.d) FROM v c WHERE c.patient_id = v.patient_id AND c.status = 'Completed' AND c.d > v.d) AS back
      FROM v WHERE status IN ('No-Show', 'Cancelled', 'Rescheduled'))
SELECT department_id, status, count(*) AS missed, count(back) AS returned,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM v c WHERE c.patient_id = m.patient_id AND c.status = 'Completed' AND c.d = m.back
                                   AND c.department_id = m.department_id)) AS same_department,
  avg(back - d) AS avg_days
FROM m GROUP BY ALL
"""
