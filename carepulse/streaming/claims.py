"""Streaming jobs over the claim status feed.

The feed is read with the file stream source, so every micro-batch is a set
of newly arrived files and the checkpoint records which files were taken.
Repeated deliveries are removed with streaming deduplication on update_id
(state keyed by update_id, spread over all tasks), and the result is a
streaming aggregation in update mode: each micro-batch emits only the keys
it changed, with their full running values.

Emitted rows go to an append-only change log, one folder per batch id. A
batch that is re-run after a failure rewrites its own folder, so the log
never holds a batch twice. The current table is the newest logged row of
each key. Stopping and restarting from the checkpoint therefore neither
loses nor double-counts an update, and late updates still land on their own
key (claim or day): nothing is dropped for lateness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carepulse import schemas
from carepulse.plans.common import APPROVED, REJECTED
from carepulse.session import work_dir
from carepulse.sources.tables import table_path

STATUS_VALUES = ["claim_status", "processing_days", "approved_amount", "rejection_code", "updated_at"]
BATCH_COLUMN = "_batch_id"


@dataclass
class StreamRun:
    """Folders of one streaming job: its checkpoint, its change log and its current table."""

    checkpoint: str
    log: str
    table: str


def new_stream_run(spark: SparkSession, job: str) -> StreamRun:
    folder = work_dir(spark, job)
    return StreamRun(checkpoint=f"{folder}/checkpoint", log=f"{folder}/log", table=f"{folder}/table")


def read_feed(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: T.StructType = schemas.CLAIM_UPDATES
) -> DataFrame:
    """The rows in ``path``, a Parquet file or a folder of them, as a stream; claim updates unless ``schema`` says otherwise."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A plain path must be a folder; a pattern that matches just this path may name a file too.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def latest_status(updates: DataFrame) -> DataFrame:
    """Running latest update and count of distinct updates per claim."""
    once = updates.dropDuplicates(["update_id"])
    order = F.struct("updated_at", "update_id")
    return once.groupBy("claim_id").agg(
        F.max_by(F.struct(*STATUS_VALUES), order).alias("latest"),
        F.count(F.lit(1)).alias("update_count"),
    ).select("claim_id", *[F.col(f"latest.{c}").alias(c) for c in STATUS_VALUES], "update_count")


def daily_decisions(updates: DataFrame) -> DataFrame:
    """Running count and approved total of decisions per calendar day of updated_at and status."""
    decided = updates.where(F.col("claim_status").isin(APPROVED, REJECTED))
    once = decided.dropDuplicates(["update_id"])
    return once.groupBy(F.to_date("updated_at").alias("decision_date"), "claim_status").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.sum("approved_amount").alias("approved_total"),
    )


def start_to_change_log(aggregated: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Start ``aggregated`` in update mode, logging each micro-batch's changed rows."""

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{run.log}/batch={batch_id}"))

    # An empty batch gives the log its schema, so it can be read before the first update arrives.
    empty = aggregated.sparkSession.createDataFrame([], aggregated.schema)
    log_batch(empty, -1)
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(log_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_rows(spark: SparkSession, run: StreamRun, keys: list[str], values: list[str]) -> DataFrame:
    """The newest logged row of every key: the current state of the streaming table."""
    log = spark.read.option("basePath", run.log).parquet(f"{run.log}/batch=*")
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


LATEST_COLUMNS = ["claim_status", "processing_days", "approved_amount", "rejection_code", "updated_at", "update_count"]
DECISION_COLUMNS = ["decisions", "approved_total"]


def write_current(spark: SparkSession, run: StreamRun, keys: list[str], values: list[str]) -> DataFrame:
    """Write the current state as one compact table, and read it back."""
    current = current_rows(spark, run, keys, values)
    current.write.mode("overwrite").parquet(run.table)
    return spark.read.schema(current.schema).parquet(run.table)


def run_latest_status(spark: SparkSession, feed: DataFrame, run: StreamRun) -> DataFrame:
    """Process everything available in ``feed`` into ``run`` and return the current claim statuses."""
    start_to_change_log(latest_status(feed), run).awaitTermination()
    return write_current(spark, run, ["claim_id"], LATEST_COLUMNS)


def run_daily_decisions(spark: SparkSession, feed: DataFrame, run: StreamRun) -> DataFrame:
    """Process everything available in ``feed`` into ``run`` and return the current daily counts."""
    start_to_change_log(daily_decisions(feed), run).awaitTermination()
    return current_rows(spark, run, ["decision_date", "claim_status"], DECISION_COLUMNS)


def claim_latest_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every claim, maintained from the claim status feed read as a stream."""
    feed = read_feed(spark, table_path(data_dir, "claim_updates"))
    return run_latest_status(spark, feed, new_stream_run(spark, "claim_latest_status"))


def claim_decisions_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval and rejection decisions per day, maintained from the claim status feed read as a stream."""
    feed = read_feed(spark, table_path(data_dir, "claim_updates"))
    return run_daily_decisions(spark, feed, new_stream_run(spark, "claim_decisions_daily"))


CLAIM_LATEST_STATUS_STREAM_SQL = """
WITH u AS (SELECT DISTINCT * FROM claim_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC, update_id DESC) AS rn,
             count(*) OVER (PARTITION BY claim_id) AS update_count FROM u)
SELECT claim_id, claim_status, processing_days, approved_amount, rejection_code, updated_at, update_count
FROM r WHERE rn = 1
"""

CLAIM_DECISIONS_DAILY_STREAM_SQL = """
SELECT CAST(updated_at AS DATE) AS decision_date, claim_status, count(*) AS decisions,
       sum(approved_amount) AS approved_total
FROM (SELECT DISTINCT * FROM claim_updates)
WHERE claim_status IN ('Approved', 'Rejected')
GROUP BY 1, 2
"""
