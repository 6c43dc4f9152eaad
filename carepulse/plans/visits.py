"""Outpatient visit reports: headline KPIs, status shares, waiting-time
distributions, department and doctor load, the weekday x hour heat map.

Every report removes re-sent appointment copies first (after any row filter,
since copies are identical) so a copy is never counted twice. Dimension joins
go through a size-checked broadcast; groupings aggregate partially per task
before their shuffle, so a hot doctor or department costs one partial row per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.clock import (
    clock_hour,
    is_clock,
    month_abbreviation,
    weekday_name_of,
    weekday_no,
    year_month,
)
from carepulse.functions.measures import band, count_where, pct
from carepulse.operators.aggregates import count_share, equal_width_histogram
from carepulse.operators.joins import broadcast_if_small, join_dimension
from carepulse.plans.common import CANCELLED, COMPLETED, NO_SHOW, status_is, visits_once
from carepulse.sources.sinks import materialize
from carepulse.sources.tables import Tables


# ---------------------------------------------------------------- headline KPIs

def opd_kpis_of(appointments: DataFrame) -> DataFrame:
    """Visit counts by outcome, average wait/consultation of completed visits, rates."""
    a = visits_once(
        appointments.select("appointment_id", "status", "wait_time_mins", "consultation_mins")
    )
    done = status_is("status", COMPLETED)
    kpis = a.agg(
        F.count(F.lit(1)).alias("total_appts"),
        count_where(done).alias("completed"),
        count_where(status_is("status", NO_SHOW)).alias("no_shows"),
        count_where(status_is("status", CANCELLED)).alias("cancelled"),
        F.round(F.avg(F.when(done, F.col("wait_time_mins"))), 1).alias("avg_wait_mins"),
        F.round(F.avg(F.when(done, F.col("consultation_mins"))), 1).alias("avg_consult_mins"),
    )
    return kpis.select(
        "total_appts",
        "completed",
        "no_shows",
        "cancelled",
        "avg_wait_mins",
        "avg_consult_mins",
        F.round(pct("no_shows", "total_appts"), 2).alias("no_show_pct"),
        F.floor(pct("completed", "total_appts")).cast("long").alias("completed_pct"),
    )


def opd_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return opd_kpis_of(Tables(spark, data_dir).appointments)


OPD_KPIS_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointments),
k AS (
  SELECT count(*) AS total_appts,
         count(*) FILTER (WHERE status = 'Completed') AS completed,
         count(*) FILTER (WHERE status = 'No-Show') AS no_shows,
         count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
         avg(wait_time_mins) FILTER (WHERE status = 'Completed') AS w,
         avg(consultation_mins) FILTER (WHERE status = 'Completed') AS c
  FROM a)
SELECT total_appts, completed, no_shows, cancelled,
       round(w::DECIMAL(38,10), 1)::DOUBLE AS avg_wait_mins,
       round(c::DECIMAL(38,10), 1)::DOUBLE AS avg_consult_mins,
       round((100.0 * no_shows / nullif(total_appts, 0))::DECIMAL(38,10), 2)::DOUBLE AS no_show_pct,
       floor(100.0 * completed / nullif(total_appts, 0))::BIGINT AS completed_pct
FROM k
"""


# ---------------------------------------------------------------- status share

def appointment_status_share_of(appointments: DataFrame) -> DataFrame:
    """Appointments per status as stored and each status's percent of all appointments."""
    a = visits_once(appointments.select("appointment_id", "status"))
    return count_share(a, "status", "appointments")


def appointment_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return appointment_status_share_of(Tables(spark, data_dir).appointments)


APPOINTMENT_STATUS_SHARE_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT status, count(*) AS appointments,
       100.0 * count(*) / (SELECT count(*) FROM a) AS share_pct
FROM a GROUP BY status
"""


# ---------------------------------------------------------------- department ranking

def busiest_departments_of(appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments ranked by completed visits (ties by id), with average wait."""
    done = visits_once(
        appointments.where(status_is("status", COMPLETED)).select(
            "appointment_id", "department_id", "wait_time_mins"
        )
    )
    joined = join_dimension(done, departments.select("department_id", "dept_name"), "department_id")
    per_dept = joined.groupBy("department_id", "dept_name").agg(
        F.count(F.lit(1)).alias("visits"),
        F.round(F.avg("wait_time_mins"), 1).alias("avg_wait"),
    )
    # One row per known department: the ranking window sees a dimension-sized input.
    rank = F.row_number().over(Window.orderBy(F.col("visits").desc(), F.col("department_id")))
    return per_dept.select(
        rank.alias("rank"), "department_id", "dept_name", "visits", "avg_wait"
    )


def busiest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return busiest_departments_of(t.appointments, t.departments)


BUSIEST_DEPARTMENTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointments WHERE status = 'Completed'),
g AS (
  SELECT d.department_id, d.dept_name, count(*) AS visits, avg(a.wait_time_mins) AS w
  FROM a JOIN departments d ON a.department_id = d.department_id
  GROUP BY d.department_id, d.dept_name)
SELECT row_number() OVER (ORDER BY visits DESC, department_id)::INTEGER AS rank,
       department_id, dept_name, visits, round(w::DECIMAL(38,10), 1)::DOUBLE AS avg_wait
FROM g
"""


# ---------------------------------------------------------------- monthly volume

def monthly_appointment_volume_of(appointments: DataFrame) -> DataFrame:
    """Appointments per calendar month number (years merged) and the mean over months."""
    a = visits_once(
        appointments.where(F.col("appointment_date").isNotNull()).select(
            "appointment_id", "appointment_date"
        )
    )
    per_month = a.groupBy(F.month("appointment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("appointments")
    )
    return per_month.select(
        "month",
        month_abbreviation("month").alias("month_name"),
        "appointments",
        per_month.select(F.avg("appointments")).scalar().alias("avg_per_month"),
    )


def monthly_appointment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_appointment_volume_of(Tables(spark, data_dir).appointments)


MONTHLY_APPOINTMENT_VOLUME_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointments WHERE appointment_date IS NOT NULL),
g AS (SELECT month(appointment_date)::INTEGER AS month, count(*) AS appointments FROM a GROUP BY 1)
SELECT month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
       appointments, (SELECT avg(appointments) FROM g) AS avg_per_month
FROM g
"""


# ---------------------------------------------------------------- waiting time distribution

def _completed_waits(appointments: DataFrame) -> DataFrame:
    return visits_once(
        appointments.where(
            status_is("status", COMPLETED) & F.col("wait_time_mins").isNotNull()
        ).select("appointment_id", "department_id", "wait_time_mins")
    )


def wait_time_histogram_of(appointments: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of waiting minutes of completed visits."""
    return equal_width_histogram(_completed_waits(appointments), "wait_time_mins", bins)


def wait_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait_time_histogram_of(Tables(spark, data_dir).appointments)


def histogram_sql(values_sql: str, bins: int) -> str:
    """DuckDB statement for an equal-width histogram over ``SELECT v FROM (...)``."""
    return f"""
WITH v AS ({values_sql}),
r AS (SELECT min(v)::DOUBLE AS lo, max(v)::DOUBLE AS hi FROM v HAVING count(*) > 0),
b AS (
  SELECT CASE WHEN r.hi = r.lo THEN 1
              ELSE least(floor((v.v - r.lo) / ((r.hi - r.lo) / {bins}))::INTEGER + 1, {bins}) END AS bin
  FROM v, r),
grid AS (SELECT range::INTEGER AS bin, lo, hi FROM r, range(1, {bins} + 1))
SELECT grid.bin,
       (lo + (grid.bin - 1) * ((hi - lo) / {bins}))::DOUBLE AS lower,
       (CASE WHEN grid.bin = {bins} THEN hi ELSE lo + grid.bin * ((hi - lo) / {bins}) END)::DOUBLE AS upper,
       (SELECT count(*) FROM b WHERE b.bin = grid.bin) AS count
FROM grid
"""


WAIT_TIME_HISTOGRAM_SQL = histogram_sql(
    "SELECT DISTINCT appointment_id, wait_time_mins AS v FROM appointments "
    "WHERE status = 'Completed' AND wait_time_mins IS NOT NULL",
    30,
)


def wait_time_mean_median_of(appointments: DataFrame) -> DataFrame:
    """Count, mean and exact median of completed visits' waiting minutes.

    The exact median aggregates a value -> count map per task, so its memory
    follows the number of distinct waiting minutes, not the number of visits.
    """
    w = _completed_waits(appointments)
    return w.agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("wait_time_mins").alias("mean_wait"),
        F.median("wait_time_mins").cast("double").alias("median_wait"),
    )


def wait_time_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait_time_mean_median_of(Tables(spark, data_dir).appointments)


WAIT_TIME_MEAN_MEDIAN_SQL = """
WITH a AS (SELECT DISTINCT appointment_id, wait_time_mins FROM appointments
           WHERE status = 'Completed' AND wait_time_mins IS NOT NULL)
SELECT count(*) AS visits, avg(wait_time_mins) AS mean_wait,
       median(wait_time_mins)::DOUBLE AS median_wait FROM a
"""


# ---------------------------------------------------------------- department and doctor load

def _known_visits(
    appointments: DataFrame,
    departments: DataFrame,
    doctors: DataFrame,
    completed_only: bool,
    cols: list[str],
) -> DataFrame:
    """Visits with a known department and a known doctor, copies removed."""
    a = appointments
    if completed_only:
        a = a.where(status_is("status", COMPLETED))
    a = visits_once(a.select("appointment_id", "department_id", "doctor_id", *cols))
    a = join_dimension(a, departments.select("department_id", "dept_name"), "department_id")
    return join_dimension(a, doctors.select("doctor_id", "doctor_name"), "doctor_id")


def noshow_rate_by_department_of(
    appointments: DataFrame, departments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """No-show percent per department, banded high (>15), medium (>12) or low."""
    a = _known_visits(appointments, departments, doctors, False, ["status"])
    g = a.groupBy("department_id", "dept_name").agg(
        F.count(F.lit(1)).alias("appointments"),
        count_where(status_is("status", NO_SHOW)).alias("no_shows"),
    )
    return g.withColumn("noshow_pct", pct("no_shows", "appointments")).withColumn(
        "band", band("noshow_pct", 15, 12)
    )


def noshow_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return noshow_rate_by_department_of(t.appointments, t.departments, t.doctors)


_KNOWN_VISITS_SQL = """
SELECT a.*, d.dept_name, o.doctor_name
FROM (SELECT DISTINCT * FROM appointments) a
JOIN departments d ON a.department_id = d.department_id
JOIN doctors o ON a.doctor_id = o.doctor_id
"""

NOSHOW_RATE_BY_DEPARTMENT_SQL = f"""
WITH a AS ({_KNOWN_VISITS_SQL}),
g AS (SELECT department_id, dept_name, count(*) AS appointments,
             count(*) FILTER (WHERE status = 'No-Show') AS no_shows
      FROM a GROUP BY department_id, dept_name)
SELECT *, 100.0 * no_shows / appointments AS noshow_pct,
       CASE WHEN 100.0 * no_shows / appointments > 15 THEN 'high'
            WHEN 100.0 * no_shows / appointments > 12 THEN 'medium' ELSE 'low' END AS band
FROM g
"""


def wait_by_department_band_of(
    appointments: DataFrame, departments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Mean wait per department of completed visits, banded (>49, >47), with the plain mean over departments."""
    a = _known_visits(appointments, departments, doctors, True, ["wait_time_mins"])
    g = (
        a.where(F.col("wait_time_mins").isNotNull())
        .groupBy("department_id", "dept_name")
        .agg(F.avg("wait_time_mins").alias("avg_wait"))
    )
    return g.select(
        "department_id",
        "dept_name",
        "avg_wait",
        band("avg_wait", 49, 47).alias("band"),
        g.select(F.avg("avg_wait")).scalar().alias("overall_avg"),
    )


def wait_by_department_band(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return wait_by_department_band_of(t.appointments, t.departments, t.doctors)


WAIT_BY_DEPARTMENT_BAND_SQL = f"""
WITH a AS ({_KNOWN_VISITS_SQL}),
g AS (SELECT department_id, dept_name, avg(wait_time_mins) AS avg_wait
      FROM a WHERE status = 'Completed' AND wait_time_mins IS NOT NULL
      GROUP BY department_id, dept_name)
SELECT *, CASE WHEN avg_wait > 49 THEN 'high' WHEN avg_wait > 47 THEN 'medium' ELSE 'low' END AS band,
       (SELECT avg(avg_wait) FROM g) AS overall_avg
FROM g
"""


def doctor_load_band_of(
    appointments: DataFrame, departments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Completed visits per doctor, banded (>105, >95), with the plain mean load over doctors."""
    a = _known_visits(appointments, departments, doctors, True, [])
    g = a.groupBy("doctor_id", "doctor_name").agg(F.count(F.lit(1)).alias("visits"))
    return g.select(
        "doctor_id",
        "doctor_name",
        "visits",
        band("visits", 105, 95).alias("band"),
        g.select(F.avg("visits")).scalar().alias("avg_load"),
    )


def doctor_load_band(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return doctor_load_band_of(t.appointments, t.departments, t.doctors)


DOCTOR_LOAD_BAND_SQL = f"""
WITH a AS ({_KNOWN_VISITS_SQL}),
g AS (SELECT doctor_id, doctor_name, count(*) AS visits FROM a WHERE status = 'Completed'
      GROUP BY doctor_id, doctor_name)
SELECT *, CASE WHEN visits > 105 THEN 'high' WHEN visits > 95 THEN 'medium' ELSE 'low' END AS band,
       (SELECT avg(visits) FROM g) AS avg_load
FROM g
"""


def wait_heatmap_weekday_hour_of(
    appointments: DataFrame, departments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Mean wait of completed visits per weekday (Mon = 0) and slot hour."""
    a = _known_visits(
        appointments, departments, doctors, True, ["appointment_date", "slot_time", "wait_time_mins"]
    )
    cells = a.select(
        weekday_no("appointment_date").alias("weekday_no"),
        clock_hour("slot_time").alias("hour"),
        "wait_time_mins",
    ).where(
        F.col("weekday_no").isNotNull()
        & F.col("hour").isNotNull()
        & F.col("wait_time_mins").isNotNull()
    )
    g = cells.groupBy("weekday_no", "hour").agg(
        F.count("wait_time_mins").alias("visits"), F.avg("wait_time_mins").alias("avg_wait")
    )
    return g.select(
        F.col("weekday_no").cast("int").alias("weekday_no"),
        weekday_name_of("weekday_no").alias("weekday"),
        F.col("hour").cast("int").alias("hour"),
        "visits",
        "avg_wait",
    )


def wait_heatmap_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return wait_heatmap_weekday_hour_of(t.appointments, t.departments, t.doctors)


WAIT_HEATMAP_WEEKDAY_HOUR_SQL = f"""
WITH a AS ({_KNOWN_VISITS_SQL}),
c AS (SELECT (isodow(appointment_date) - 1)::INTEGER AS weekday_no,
             substr(slot_time, 1, 2)::INTEGER AS hour, wait_time_mins
      FROM a
      WHERE status = 'Completed' AND appointment_date IS NOT NULL AND wait_time_mins IS NOT NULL
        AND regexp_full_match(slot_time, '([01][0-9]|2[0-3]):[0-5][0-9]'))
SELECT weekday_no,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][weekday_no + 1] AS weekday,
       hour, count(*) AS visits, avg(wait_time_mins) AS avg_wait
FROM c GROUP BY weekday_no, hour
"""


# ---------------------------------------------------------------- slot-time quality

def unparsable_slot_times_of(appointments: DataFrame) -> DataFrame:
    """Slot-time texts that are not a strict ``HH:mm`` clock, with their counts."""
    a = visits_once(
        appointments.where(~is_clock("slot_time")).select("appointment_id", "slot_time")
    )
    return a.groupBy("slot_time").agg(F.count(F.lit(1)).alias("appointments"))


def unparsable_slot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return unparsable_slot_times_of(Tables(spark, data_dir).appointments)


UNPARSABLE_SLOT_TIMES_SQL = """
SELECT slot_time, count(*) AS appointments
FROM (SELECT DISTINCT * FROM appointments)
WHERE slot_time IS NULL OR NOT regexp_full_match(slot_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
GROUP BY slot_time
"""


# ---------------------------------------------------------------- estimates

def approx_distinct_patients_by_month_of(
    appointments: DataFrame, rsd: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """Visits per ``yyyy-MM`` and an estimate of distinct patients.

    The estimate is a HyperLogLog++ sketch (relative standard deviation
    ``rsd``), merged per task before the shuffle. Months whose estimate is
    near or below ``exact_below`` are recounted exactly with a two-level
    aggregation restricted to those months, so small months are exact and
    the exact pass never touches the large ones.
    """
    a = appointments.where(F.col("appointment_date").isNotNull()).select(
        "appointment_id", "patient_id", year_month("appointment_date").alias("month")
    )
    per_month = materialize(a.sparkSession, visits_once(a).groupBy("month").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("patient_id", rsd).alias("_estimate"),
    ), "month_counts")
    # A margin of many standard deviations keeps every month whose true count may be small.
    margin = exact_below * (1 + 10 * rsd) + 10
    small = per_month.where(F.col("_estimate") <= margin).select("month")
    exact = (
        a.where(F.col("patient_id").isNotNull())
        .join(broadcast_if_small(small), "month", "left_semi")
        .select("month", "patient_id")
        .distinct()
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    out = per_month.join(exact, "month", "left")
    return out.select(
        "month",
        "visits",
        F.when(F.col("_exact").isNotNull() & (F.col("_exact") <= exact_below), F.col("_exact"))
        .otherwise(F.col("_estimate"))
        .cast("long")
        .alias("patients_estimate"),
    )


def approx_distinct_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_patients_by_month_of(Tables(spark, data_dir).appointments)


def approx_wait_percentiles_by_department_of(
    appointments: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Median and 90th percentile of completed visits' waits per department.

    ``percentile_approx`` keeps a mergeable quantile summary per task; every
    returned value is a wait of the group with rank error at most n / accuracy.
    """
    w = _completed_waits(appointments)
    g = w.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile_approx("wait_time_mins", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "department_id",
        "visits",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def approx_wait_percentiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_wait_percentiles_by_department_of(Tables(spark, data_dir).appointments)


# ---------------------------------------------------------------- no-show rate per doctor

def doctor_noshow_rate_of(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Appointments, no-shows and no-show percent per known doctor, copies removed.

    Appointments are counted per doctor first (partial aggregation before the
    shuffle, so the walk-in doctor's many rows cost no more than any other
    doctor's), and only the per-doctor counts meet the doctor dimension.
    """
    a = visits_once(appointments.select("appointment_id", "doctor_id", "status"))
    per_doctor = a.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        count_where(status_is("status", NO_SHOW)).alias("no_shows"),
    )
    named = join_dimension(
        per_doctor, doctors.select("doctor_id", "doctor_name", "department_id"), "doctor_id"
    )
    return named.select(
        "doctor_id", "doctor_name", "department_id", "appointments", "no_shows",
        pct("no_shows", "appointments").alias("noshow_pct"),
    )


def doctor_noshow_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return doctor_noshow_rate_of(t.appointments, t.doctors)


DOCTOR_NOSHOW_RATE_SQL = """
WITH a AS (SELECT DISTINCT appointment_id, doctor_id, status FROM appointments),
g AS (SELECT doctor_id, count(*) AS appointments,
             count(*) FILTER (WHERE status = 'No-Show') AS no_shows
      FROM a GROUP BY doctor_id)
SELECT g.doctor_id, o.doctor_name, o.department_id, g.appointments, g.no_shows,
       100.0 * g.no_shows / g.appointments AS noshow_pct
FROM g JOIN doctors o ON g.doctor_id = o.doctor_id
"""


# ---------------------------------------------------------------- diagnoses per department

def diagnosis_by_department_of(appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """Completed visits per known department and diagnosis code, with the code's share of the department.

    Visits without a diagnosis code are left out. The grouped counts are
    small (departments × codes), so the per-department total is a window over
    them, not over the visits.
    """
    done = visits_once(
        appointments.where(status_is("status", COMPLETED) & F.col("diagnosis_code").isNotNull()).select(
            "appointment_id", "department_id", "diagnosis_code"
        )
    )
    g = done.groupBy("department_id", "diagnosis_code").agg(F.count(F.lit(1)).alias("visits"))
    named = join_dimension(g, departments.select("department_id", "dept_name"), "department_id")
    dept_total = F.sum("visits").over(Window.partitionBy("department_id"))
    return named.select(
        "department_id", "dept_name", "diagnosis_code", "visits",
        pct("visits", dept_total).alias("share_pct"),
    )


def diagnosis_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return diagnosis_by_department_of(t.appointments, t.departments)


DIAGNOSIS_BY_DEPARTMENT_SQL = """
WITH a AS (SELECT DISTINCT appointment_id, department_id, diagnosis_code FROM appointments
           WHERE status = 'Completed' AND diagnosis_code IS NOT NULL),
g AS (SELECT a.department_id, d.dept_name, a.diagnosis_code, count(*) AS visits
      FROM a JOIN departments d ON a.department_id = d.department_id
      GROUP BY a.department_id, d.dept_name, a.diagnosis_code)
SELECT department_id, dept_name, diagnosis_code, visits,
       100.0 * visits / sum(visits) OVER (PARTITION BY department_id) AS share_pct
FROM g
"""
