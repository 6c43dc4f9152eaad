"""Alerts for claims that are still undecided after their insurer's usual approval days.

Each batch of the status feed adds to a log what it tells about its claims:
whether one was decided in time, and its latest status by the due date. The
feed's arrival times are the clock: once an update of any claim arrives on a
later date, a claim without a decision in time is overdue. Claims that have an
alert from an earlier batch get no other, so a decision or update that comes
later changes nothing. Restarts go on from the checkpoint, and a batch that is
run again replaces its own log entries and alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.joins import join_dimension
from carepulse.plans.common import APPROVED, REJECTED
from carepulse.sources.tables import Tables, table_path
from carepulse.streaming.claims import StreamRun, new_stream_run, read_feed

ALERT_SCHEMA = "claim_id long, insurer_id long, due_date date, known_status string"
CLAIM = ["claim_id", "insurer_id", "due_date"]


def claim_due_dates(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    """Insurer and due date of each claim: its submission plus the insurer's usual approval days."""
    known = join_dimension(claims.select("claim_id", "insurer_id", "submission_date"), insurers.select("insurer_id", "avg_approval_days"), "insurer_id")
    return known.select("claim_id", "insurer_id", F.date_add("submission_date", F.col("avg_approval_days")).alias("due_date"))


def claim_news(updates: DataFrame, due_dates: DataFrame) -> DataFrame:
    """What ``updates`` tell about each claim: decided in time or not, and the latest status by its due date."""
    in_time = F.to_date("received_at") <= F.col("due_date")
    return updates.join(due_dates, "claim_id").groupBy(*CLAIM).agg(
        F.coalesce(F.bool_or(in_time & F.col("claim_status").isin(APPROVED, REJECTED)), F.lit(False)).alias("decided"),
        F.max(F.when(in_time, F.struct("updated_at", "update_id", "claim_status"))).alias("latest"))


def overdue_claims(news: DataFrame, clock: DataFrame) -> DataFrame:
    """Alerts for the claims in ``news`` without a decision in time whose due date is before the date of ``clock``."""
    known = news.groupBy(*CLAIM).agg(F.bool_or("decided").alias("decided"), F.max("latest").alias("latest"))
    today = F.broadcast(clock.agg(F.to_date(F.max("received_at")).alias("today")))
    return known.crossJoin(today).where(~F.col("decided") & (F.col("due_date") < F.col("today"))).select(
        *CLAIM, F.col("latest.claim_status").alias("known_status"))


def run_overdue_alerts(spark: SparkSession, updates: DataFrame, due_dates: DataFrame, run: StreamRun) -> DataFrame:
    """Write the alerts due by what has arrived in ``updates`` since ``run`` last stopped; all alerts so far."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parts = {"clock": batch.agg(F.max("received_at").alias("received_at")), "news": claim_news(batch, due_dates)}
        for name, part in parts.items():
            part.write.mode("overwrite").parquet(f"{run.table}/{name}/batch={batch_id}")
        clock, news = (batch.sparkSession.read.parquet(f"{run.table}/{name}") for name in parts)
        earlier = batch.sparkSession.read.parquet(run.log).where(F.col("batch") < batch_id).select("claim_id")
        overdue_claims(news, clock).join(earlier, "claim_id", "left_anti").write.mode("overwrite").parquet(f"{run.log}/batch={batch_id}")

    spark.createDataFrame([], ALERT_SCHEMA).write.mode("overwrite").parquet(f"{run.log}/batch=-1")
    alerts = updates.writeStream.option("checkpointLocation", run.checkpoint)
    alerts.trigger(availableNow=True).foreachBatch(write).start().awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{run.log}/batch=*")


def overdue_claims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims still undecided after their insurer's usual approval days, found from the status feed read as a stream."""
    t = Tables(spark, data_dir)
    feed = read_feed(spark, table_path(data_dir, "claim_updates"))
    return run_overdue_alerts(spark, feed, claim_due_dates(t.insurance_claims, t.insurers), new_stream_run(spark, "overdue_claims"))


OVERDUE_CLAIMS_STREAM_SQL = """
WITH u AS (SELECT DISTINCT * FROM claim_updates),
d AS (SELECT c.claim_id, c.insurer_id, c.submission_date + i.avg_approval_days::INTEGER AS due_date
      FROM insurance_claims c JOIN insurers i ON i.insurer_id = c.insurer_id),
r AS (SELECT d.*, u.claim_status, u.updated_at, u.update_id, CAST(u.received_at AS DATE) <= d.due_date AS in_time
      FROM u JOIN d ON d.claim_id = u.claim_id)
SELECT claim_id, insurer_id, CAST(due_date AS DATE) AS due_date,
       arg_max(claim_status, {'a': updated_at, 'b': update_id}) FILTER (WHERE in_time) AS known_status
FROM r
WHERE due_date < (SELECT CAST(max(received_at) AS DATE) FROM u)
GROUP BY claim_id, insurer_id, due_date
HAVING count(*) FILTER (WHERE in_time AND claim_status IN ('Approved', 'Rejected')) = 0
"""
