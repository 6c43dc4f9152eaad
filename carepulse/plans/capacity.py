"""How full the clinic is: use of the slot grid per doctor, and the waiting rooms' fullest moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.clock import MINUTES_PER_DAY, clock_minutes, format_clock, weekday_no
from carepulse.functions.measures import pct
from carepulse.operators.joins import join_dimension
from carepulse.plans.common import COMPLETED, status_is, visits_once
from carepulse.sources.tables import Tables

# The bookable half hours of a day, 08:00 to 17:30.
SLOT_TIMES = [f"{hour:02d}:{minute}" for hour in range(8, 18) for minute in ("00", "30")]


def slot_utilisation(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Booked and completed slots per doctor and weekday.

    A slot is one doctor, date and time of the grid. However many appointments
    hold it, it counts once, and as completed when one of them was. Times off
    the grid and missing dates are left out.
    """
    slots = (
        appointments.where(F.col("slot_time").isin(SLOT_TIMES) & F.col("appointment_date").isNotNull())
        .groupBy("doctor_id", "appointment_date", "slot_time")
        .agg(F.bool_or(status_is("status", COMPLETED)).alias("completed"))
    )
    days = slots.groupBy("doctor_id", "appointment_date").agg(
        F.count(F.lit(1)).alias("booked"), F.count_if("completed").alias("done")
    )
    use = days.groupBy("doctor_id", weekday_no("appointment_date").alias("weekday_no")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("booked").alias("booked_slots"), F.sum("done").alias("completed_slots")
    )
    return join_dimension(use, doctors.select("doctor_id", "doctor_name"), "doctor_id", "left").select(
        "doctor_id", "weekday_no", "doctor_name", "days", "booked_slots", "completed_slots",
        pct(F.col("completed_slots"), F.col("booked_slots")).alias("completed_pct"),
    )


def doctor_utilisation_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return slot_utilisation(t.appointments, t.doctors)


DOCTOR_UTILISATION_BY_SLOT_SQL = """
WITH s AS (
  SELECT doctor_id, appointment_date, slot_time, coalesce(bool_or(status = 'Completed'), false) AS completed
  FROM appointments
  WHERE appointment_date IS NOT NULL AND regexp_full_match(slot_time, '(0[89]|1[0-7]):[03]0')
  GROUP BY ALL)
SELECT s.doctor_id, (isodow(appointment_date) - 1)::INTEGER AS weekday_no, any_value(doctor_name) AS doctor_name,
       count(DISTINCT appointment_date) AS days, count(*) AS booked_slots,
       count(*) FILTER (WHERE completed) AS completed_slots,
       100.0 * count(*) FILTER (WHERE completed) / count(*) AS completed_pct
FROM s LEFT JOIN doctors d ON d.doctor_id = s.doctor_id
GROUP BY s.doctor_id, isodow(appointment_date)
"""


def fullest_moments(appointments: DataFrame) -> DataFrame:
    """The most patients waiting at once per department and day, and the first minute with that many.

    A visit waits from its check-in minute for ``wait_time_mins`` minutes.
    Arrivals and departures are summed per minute before anything is ordered,
    so a department's day is at most 1,440 rows however many patients it saw.
    """
    arrival, wait = clock_minutes("check_in_time"), F.col("wait_time_mins")
    visits = visits_once(
        appointments.where(
            status_is("status", COMPLETED) & F.col("appointment_date").isNotNull() & (wait > 0) & arrival.isNotNull()
        ).select(
            "appointment_id", "department_id", "appointment_date", arrival.alias("start"),
            (arrival.cast("long") + wait).alias("end"),
        )
    )
    change = F.inline(F.array(
        F.struct(F.col("start").cast("long").alias("minute"), F.lit(1).alias("arrived"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("minute"), F.lit(0).alias("arrived"), F.lit(-1).alias("change")),
    ))
    # Nobody arrives after midnight, so departures from then on cannot matter to the peak.
    minutes = (
        visits.select("department_id", "appointment_date", change)
        .where(F.col("minute") < MINUTES_PER_DAY)
        .groupBy("department_id", "appointment_date", "minute")
        .agg(F.sum("arrived").alias("arrived"), F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("department_id", "appointment_date").orderBy("minute")
    waiting = minutes.withColumn("waiting", F.sum("change").over(so_far))
    peak = F.max(F.struct("waiting", (-F.col("minute")).alias("earliest")))
    return waiting.groupBy("department_id", "appointment_date").agg(
        F.sum("arrived").alias("visits"), peak.alias("peak")
    ).select(
        "department_id", "appointment_date", "visits", F.col("peak.waiting").alias("peak_waiting"),
        format_clock(-F.col("peak.earliest")).alias("peak_from"),
    )


def waiting_room_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return fullest_moments(Tables(spark, data_dir).appointments)


WAITING_ROOM_PEAK_SQL = """
WITH v AS (
  SELECT DISTINCT appointment_id, department_id, appointment_date, check_in_time, wait_time_mins,
         60 * substr(check_in_time, 1, 2)::INTEGER + substr(check_in_time, 4, 2)::INTEGER AS start
  FROM (SELECT * FROM appointments WHERE regexp_full_match(check_in_time, '([01][0-9]|2[0-3]):[0-5][0-9]'))
  WHERE status = 'Completed' AND appointment_date IS NOT NULL AND wait_time_mins > 0),
n AS (
  SELECT a.department_id, a.appointment_date, a.appointment_id, a.check_in_time, count(*) AS waiting
  FROM v a JOIN v b ON a.department_id IS NOT DISTINCT FROM b.department_id
    AND a.appointment_date = b.appointment_date AND a.start >= b.start AND a.start < b.start + b.wait_time_mins
  GROUP BY ALL),
p AS (SELECT *, max(waiting) OVER (PARTITION BY department_id, appointment_date) AS peak FROM n)
SELECT department_id, appointment_date, count(*) AS visits, max(peak) AS peak_waiting,
       min(check_in_time) FILTER (WHERE waiting = peak) AS peak_from
FROM p GROUP BY department_id, appointment_date
"""
