"""Consultations during which the same doctor was also seeing another patient.

Comparing all visits of a doctor in pairs would grow with the square of a busy
doctor's visits. Instead, starts and ends are counted per doctor, date and
minute. A date has at most 1,441 such minutes, however many visits it has, and
running totals over them tell at a visit's start and end how many others it
met and how long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.clock import clock_minutes
from carepulse.plans.common import COMPLETED, status_is, visits_once
from carepulse.sources.tables import Tables

DAY = 24 * 60


def overlaps_of(appointments: DataFrame) -> DataFrame:
    """One row per completed visit that shares a minute with another visit of its doctor."""
    visits = visits_once(appointments.where(status_is("status", COMPLETED) & (F.col("consultation_mins") > 0)).select(
        "appointment_id", "doctor_id", "appointment_date", clock_minutes("consultation_start").alias("start"),
        "consultation_mins")).where(F.col("appointment_date").isNotNull() & F.col("start").isNotNull())
    end = F.col("start").cast("long") + F.col("consultation_mins")
    # A visit past midnight has a part on each date that it touches.
    parts = visits.withColumn("end", end).withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.floor((F.col("end") - 1) / DAY).cast("int")))).select(
        "appointment_id", "doctor_id", "appointment_date", F.date_add("appointment_date", F.col("later")).alias("date"),
        (F.col("later") == 0).alias("begins"),
        F.greatest(F.col("start") - F.col("later") * DAY, F.lit(0)).cast("int").alias("from"),
        F.least(F.col("end") - F.col("later") * DAY, F.lit(DAY)).cast("int").alias("to"))
    edges = parts.select("appointment_id", "doctor_id", "appointment_date", "date", F.inline(F.array(
        F.struct(F.col("from").alias("minute"), F.lit(1).alias("side"), F.col("begins").cast("int").alias("begins")),
        F.struct(F.col("to").alias("minute"), F.lit(-1).alias("side"), F.lit(0).alias("begins")))))

    minutes = edges.groupBy("doctor_id", "date", "minute").agg(F.sum("side").alias("change"), F.sum("begins").alias("begun"))
    by_time = Window.partitionBy("doctor_id", "date").orderBy("minute")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = minutes.withColumn("present", F.sum("change").over(so_far)).withColumn("begun_by", F.sum("begun").over(so_far))
    length = F.lead("minute").over(by_time) - F.col("minute")
    totals = present.withColumn("shared", F.when(F.col("present") > 1, length).otherwise(0)).select(
        "doctor_id", "date", "minute", "present", "begun", "begun_by", (F.sum("shared").over(so_far) - F.col("shared")).alias("shared_before"))

    # A pair meets first when the later of the two begins. At its start a visit counts those present, then up to its end
    # all that begin.
    met = F.when(F.col("side") < 0, F.col("begun_by") - F.col("begun")).when(
        F.col("begins") == 1, F.col("present") - 1 - F.col("begun_by")).otherwise(0)
    return edges.join(totals, ["doctor_id", "date", "minute"]).groupBy(
        "appointment_id", "doctor_id", "appointment_date").agg(
        F.sum(met).cast("long").alias("overlaps"), F.sum(-F.col("side") * F.col("shared_before")).cast("int").alias("shared_mins"),
    ).where(F.col("overlaps") > 0)


def overlapping_consultations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that overlap others of the same doctor, with how many and for how many minutes."""
    return overlaps_of(Tables(spark, data_dir).appointments)


OVERLAPPING_CONSULTATIONS_SQL = """
WITH v AS (
  SELECT DISTINCT appointment_id, doctor_id, CAST(appointment_date AS DATE) AS appointment_date, consultation_mins,
         (CAST(appointment_date AS DATE) - DATE '2000-01-01') * 1440 + CAST(substr(consultation_start, 1, 2) AS INTEGER) * 60
         + CAST(substr(consultation_start, 4, 2) AS INTEGER) AS s
  FROM appointments
  WHERE status = 'Completed' AND appointment_date IS NOT NULL AND consultation_mins > 0
    AND regexp_full_match(consultation_start, '([01][0-9]|2[0-3]):[0-5][0-9]')),
p AS (SELECT a.appointment_id, a.doctor_id, a.appointment_date, b.appointment_id AS other,
             greatest(a.s, b.s) AS s, least(a.s + a.consultation_mins, b.s + b.consultation_mins) AS e
      FROM v a JOIN v b ON a.doctor_id = b.doctor_id AND a.appointment_id <> b.appointment_id
        AND a.s < b.s + b.consultation_mins AND b.s < a.s + a.consultation_mins),
m AS (SELECT appointment_id, count(DISTINCT t) AS shared_mins
      FROM (SELECT appointment_id, unnest(range(s, e)) AS t FROM p) GROUP BY 1)
SELECT p.appointment_id, p.doctor_id, p.appointment_date, count(*) AS overlaps, any_value(m.shared_mins)::INTEGER AS shared_mins
FROM p JOIN m ON m.appointment_id = p.appointment_id GROUP BY ALL
"""
