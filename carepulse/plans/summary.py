"""Run summaries: the one-row insight summary and the nested JSON run report.

Both are assembled from the existing report plans. Every block is an
aggregate over distributed rows (months, insurers, departments, doctors and
the fixed list of checks are all small), and the blocks are joined into one
row as scalar subqueries of a one-row frame. No table passes through the
driver; the report is written by Spark's JSON writer.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.plans import billing, checks, claims, patients, visits
from carepulse.plans.common import PENDING, REJECTED, status_is
from carepulse.session import work_dir
from carepulse.sources.tables import Tables


def _pick(df: DataFrame, key: str, value: str, highest: bool = True) -> tuple[Column, Column]:
    """Scalar columns (key, value) of the row with the highest (or lowest) value; ties to the smallest key."""
    order = F.col(value) if highest else -F.col(value)
    ranked = df.where(F.col(value).isNotNull()).select(
        F.struct(order.alias("_o"), F.col(key).alias("_k"), F.col(value).alias("_v")).alias("_s")
    )
    # Keys may be text, so the smallest key among equal values is a second small aggregate.
    top = ranked.agg(F.max("_s._o").alias("_o"))
    winner = ranked.join(F.broadcast(top), F.col("_s._o") == F.col("_o")).agg(
        F.min(F.struct(F.col("_s._k").alias("k"), F.col("_s._v").alias("v"))).alias("w")
    )
    return winner.select("w.k").scalar(), winner.select("w.v").scalar()


def insight_summary_of(
    appointments: DataFrame, billing_rows: DataFrame, claim_rows: DataFrame, insurers: DataFrame,
    departments: DataFrame, doctors: DataFrame,
) -> DataFrame:
    """One row of headline findings over the whole tables."""
    revenue = billing.monthly_revenue_of(billing_rows)
    rejection = claims.rejection_rate_by_insurer_of(claim_rows, insurers)
    noshow = visits.noshow_rate_by_department_of(appointments, departments, doctors)
    wait = visits.wait_by_department_band_of(appointments, departments, doctors)
    load = visits.doctor_load_band_of(appointments, departments, doctors)
    reason = claims.top_rejection_reason_texts_of(claim_rows, 1)

    peak_month, peak_rev = _pick(revenue, "month", "revenue_lakhs", True)
    low_month, low_rev = _pick(revenue, "month", "revenue_lakhs", False)
    worst_insurer, worst_rate = _pick(rejection, "insurer_name", "rej_pct", True)
    noshow_dept, noshow_pct = _pick(noshow, "dept_name", "noshow_pct", True)
    wait_dept, wait_mins = _pick(wait, "dept_name", "avg_wait", True)
    busy_doctor, busy_visits = _pick(load, "doctor_name", "visits", True)
    totals = claim_rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(status_is("claim_status", REJECTED)).alias("rejected"),
        F.count_if(status_is("claim_status", PENDING)).alias("pending"),
    )
    return appointments.sparkSession.range(1).select(
        peak_month.cast("int").alias("peak_revenue_month"),
        peak_rev.alias("peak_revenue_lakhs"),
        low_month.cast("int").alias("lowest_revenue_month"),
        low_rev.alias("lowest_revenue_lakhs"),
        billing_rows.select(F.sum("total_amount").cast("double")).scalar().alias("total_revenue"),
        worst_insurer.alias("worst_insurer"),
        worst_rate.alias("worst_insurer_rejection_pct"),
        reason.select(F.min("rejection_reason")).scalar().alias("top_rejection_reason"),
        F.try_divide(totals.select(F.col("rejected") * 100.0).scalar(), totals.select("n").scalar())
        .alias("rejection_rate_pct"),
        totals.select("pending").scalar().alias("pending_claims"),
        noshow_dept.alias("highest_noshow_department"),
        noshow_pct.alias("highest_noshow_pct"),
        wait_dept.alias("highest_wait_department"),
        wait_mins.alias("highest_avg_wait_mins"),
        busy_doctor.alias("most_loaded_doctor"),
        busy_visits.cast("long").alias("most_loaded_visits"),
        load.select((F.max("visits") - F.min("visits")).cast("long")).scalar().alias("load_gap"),
    )


def insight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and lowest revenue month, worst insurer, top reason, worst departments, busiest doctor, load gap."""
    t = Tables(spark, data_dir)
    return insight_summary_of(t.appointments, t.billing, t.insurance_claims, t.insurers, t.departments, t.doctors)


def _rows_as_array(df: DataFrame, order: str | None = None) -> Column:
    """A small report as one array-of-structs scalar, in ``order`` when given."""
    s = F.struct(*[F.col(c) for c in df.columns])
    arr = F.collect_list(s)
    if order is not None:
        arr = F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), s.alias("_r"))))
        return df.agg(F.transform(arr, lambda x: x["_r"])).scalar()
    return df.agg(arr).scalar()


def _counts_as_map(df: DataFrame, key: str, value: str) -> Column:
    """A small grouped count as one map scalar (a null key reads ``'null'``)."""
    return df.agg(F.map_from_entries(F.collect_list(F.struct(
        F.coalesce(F.col(key).cast("string"), F.lit("null")), F.col(value)
    )))).scalar()


def _row_as_struct(df: DataFrame) -> Column:
    return df.select(F.struct(*[F.col(c) for c in df.columns])).scalar()


def etl_report_of(
    spark: SparkSession, patients_rows: DataFrame, appointments: DataFrame, billing_rows: DataFrame,
    claim_rows: DataFrame, insurers: DataFrame, source: str, run_date: datetime.date | None = None,
) -> DataFrame:
    """The run report as one nested row: checks, KPI blocks, top reasons and an (always empty) anomalies list."""
    validations = checks.validation_report_of(patients_rows, appointments, billing_rows, claim_rows, insurers)
    top = claims.top_rejection_reasons_of(claim_rows)
    kpis = F.struct(
        _counts_as_map(patients.gender_distribution_of(patients_rows), "gender", "patients")
        .alias("gender_distribution"),
        _counts_as_map(patients.age_group_distribution_of(patients_rows), "age_group", "patients")
        .alias("age_groups"),
        _row_as_struct(visits.opd_kpis_of(appointments)).alias("opd"),
        _row_as_struct(billing.billing_kpis_of(billing_rows)).alias("billing"),
        _row_as_struct(claims.claim_kpis_of(claim_rows)).alias("claims"),
        _rows_as_array(top.select("rank", "rejection_code", "rejection_reason", "cnt"), "rank")
        .alias("top_rejection_reasons"),
    )
    return spark.range(1).select(
        F.lit((run_date or datetime.date.today()).isoformat()).alias("run_date"),
        F.lit(source).alias("database"),
        _rows_as_array(validations, "check_order").alias("validations"),
        kpis.alias("kpis"),
        F.array().cast(T.ArrayType(T.StringType())).alias("anomalies"),
    )


def write_report(report: DataFrame, path: str) -> str:
    """Write the one-row report as a single JSON file in ``path``."""
    report.coalesce(1).write.mode("overwrite").json(path)
    return path


def etl_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested JSON run report and return it as read back from the written file."""
    t = Tables(spark, data_dir)
    report = etl_report_of(
        spark, t.patients, t.appointments, t.billing, t.insurance_claims, t.insurers, data_dir
    )
    path = write_report(report, work_dir(spark, "etl_report"))
    return spark.read.schema(report.schema).json(path)


def _pick_sql(name: str, source: str, key: str, value: str, highest: bool = True) -> str:
    direction = "DESC" if highest else "ASC"
    return (f"{name} AS (SELECT {key} AS k, {value} AS v FROM ({source}) WHERE {value} IS NOT NULL "
            f"ORDER BY {value} {direction}, {key} LIMIT 1)")


INSIGHT_SUMMARY_SQL = f"""
WITH {_pick_sql("peak", billing.MONTHLY_REVENUE_SQL, "month", "revenue_lakhs")},
{_pick_sql("low", billing.MONTHLY_REVENUE_SQL, "month", "revenue_lakhs", False)},
{_pick_sql("worst", claims.REJECTION_RATE_BY_INSURER_SQL, "insurer_name", "rej_pct")},
{_pick_sql("noshow", visits.NOSHOW_RATE_BY_DEPARTMENT_SQL, "dept_name", "noshow_pct")},
{_pick_sql("wait", visits.WAIT_BY_DEPARTMENT_BAND_SQL, "dept_name", "avg_wait")},
{_pick_sql("busy", visits.DOCTOR_LOAD_BAND_SQL, "doctor_name", "visits")},
load AS (SELECT max(visits) - min(visits) AS gap FROM ({visits.DOCTOR_LOAD_BAND_SQL})),
reason AS (SELECT min(rejection_reason) AS r FROM ({claims.TOP_REJECTION_REASON_TEXTS_SQL}) WHERE rank = 1),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE claim_status = 'Rejected') AS rejected,
                  count(*) FILTER (WHERE claim_status = 'Pending') AS pending FROM insurance_claims)
SELECT (SELECT k FROM peak)::INTEGER AS peak_revenue_month, (SELECT v FROM peak) AS peak_revenue_lakhs,
  (SELECT k FROM low)::INTEGER AS lowest_revenue_month, (SELECT v FROM low) AS lowest_revenue_lakhs,
  (SELECT CAST(sum(total_amount) AS DOUBLE) FROM billing) AS total_revenue,
  (SELECT k FROM worst) AS worst_insurer, (SELECT v FROM worst) AS worst_insurer_rejection_pct,
  (SELECT r FROM reason) AS top_rejection_reason,
  (SELECT CASE WHEN n > 0 THEN rejected * 100.0 / n END FROM totals) AS rejection_rate_pct,
  (SELECT pending FROM totals) AS pending_claims,
  (SELECT k FROM noshow) AS highest_noshow_department, (SELECT v FROM noshow) AS highest_noshow_pct,
  (SELECT k FROM wait) AS highest_wait_department, (SELECT v FROM wait) AS highest_avg_wait_mins,
  (SELECT k FROM busy) AS most_loaded_doctor, (SELECT v FROM busy)::BIGINT AS most_loaded_visits,
  (SELECT gap FROM load)::BIGINT AS load_gap
"""
