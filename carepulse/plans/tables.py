"""Table jobs: typed ingest, CSV export, keyed merges and the claim status upsert.

Ingest and export publish new versions of lasting tables under the session's
shared root, so readers get one complete copy at any time. The other jobs
write into a fresh folder of their own. Merges never rewrite what is already
stored: a keyed insert only appends rows whose key is absent,
and the claim upsert writes a new version of the claims table next to the
old one. Both can be rerun with the same input without changing the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.session import checkpoint_root, work_dir
from carepulse.sources import sinks
from carepulse.sources.tables import load_table, load_tables
from carepulse.sources.versions import VersionedTable

CLAIM_STATUS_COLUMNS = ["claim_status", "processing_days", "approved_amount", "rejection_code"]


@dataclass
class TableSet:
    """The folder of a job's lasting tables, where their current versions lie, and the job's summary rows."""

    folder: str
    paths: dict[str, str]
    summary: DataFrame


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, row_count (repeats included), min_date and max_date of its main date."""
    date_col = schemas.MAIN_DATES.get(name)
    if date_col is None:
        lo = hi = F.lit(None).cast("date")
    else:
        d = F.to_date(F.col(date_col))
        lo, hi = F.min(d), F.max(d)
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        lo.alias("min_date"),
        hi.alias("max_date"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str, write=sinks.write_parquet) -> dict[str, str]:
    """Publish each table below ``folder`` in place of its earlier version; where the new versions lie."""
    targets = {name: VersionedTable(spark, f"{folder}/{name}") for name in tables}
    return {name: target.find(target.publish(tables[name], write=write)).folder for name, target in targets.items()}


def ingest(spark: SparkSession, data_dir: str, fmt: str = "parquet", folder: str | None = None) -> TableSet:
    """Read the eight tables with their declared types and publish them as typed Parquet tables.

    ``folder`` holds the tables' versions, by default one under the shared root.

    A missing table fails with Spark's path error naming it; a missing column
    fails naming the table and column. The profile is computed on the tables
    as written, so it describes exactly what later jobs will read.
    """
    folder = folder or f"{checkpoint_root(spark)}/carepulse/typed"
    paths = publish_tables(spark, load_tables(spark, data_dir, fmt=fmt), folder)
    profile = union_all([table_profile(n, spark.read.parquet(p)) for n, p in paths.items()])
    return TableSet(folder, paths, profile)


def ingest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ingest of the eight tables; returns one profile row per table."""
    return ingest(spark, data_dir).summary


INGEST_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    + (
        "CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date"
        if col is None
        else f"min(CAST({col} AS DATE)) AS min_date, max(CAST({col} AS DATE)) AS max_date"
    )
    + f" FROM {name}"
    for name, col in schemas.MAIN_DATES.items()
)


def export_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> TableSet:
    """Export each table as CSV files with a header line, in place of its earlier export in ``folder``."""
    folder = folder or f"{checkpoint_root(spark)}/carepulse/export"
    tables = load_tables(spark, data_dir)
    paths = publish_tables(spark, tables, folder, sinks.write_csv)
    counts = union_all(
        [df.agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).cast("long").alias("rows_written"))
         for n, df in tables.items()]
    )
    return TableSet(folder, paths, counts)


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV export of every table; returns rows written per table."""
    return export_csv(spark, data_dir).summary


EXPORT_TABLES_CSV_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written FROM {name}" for name in schemas.TABLES
)


def create_empty_table(spark: SparkSession, path: str, like: DataFrame) -> str:
    """Write an empty table with the columns of ``like`` at ``path``."""
    sinks.write_parquet(spark.createDataFrame([], like.schema), path)
    return path


def insert_missing(spark: SparkSession, target_path: str, batch: DataFrame, key: str) -> str:
    """Append to the table at ``target_path`` the rows of ``batch`` whose ``key`` it lacks.

    For tables whose rows sharing a key are copies, this is an upsert: the
    target keeps one row per key, re-delivered or overlapping batches add
    nothing, and the batch order does not matter. Only the key column of the
    target is read; the anti join shuffles it against the batch's distinct keys.
    """
    stored = spark.read.parquet(target_path)
    fresh = batch.dropDuplicates([key]).join(stored.select(key), key, "left_anti")
    fresh.select(*stored.columns).write.mode("append").parquet(target_path)
    return target_path


def appointments_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the appointments table into a new keyed target; re-sent copies are dropped."""
    appointments = load_table(spark, data_dir, "appointments")
    target = create_empty_table(spark, work_dir(spark, "appointments_target"), appointments)
    insert_missing(spark, target, appointments, "appointment_id")
    return spark.read.parquet(target)


APPOINTMENTS_DEDUP_MERGE_SQL = "SELECT DISTINCT * FROM appointments"


def latest_updates(updates: DataFrame) -> DataFrame:
    """The latest update per claim: greatest updated_at, ties to the greatest update_id.

    ``max_by`` is a partial aggregate, so a claim with very many updates is
    reduced inside each task before the shuffle. Repeated deliveries of one
    update are copies and cannot change the maximum.
    """
    order = F.struct("updated_at", "update_id")
    values = F.struct(*CLAIM_STATUS_COLUMNS)
    return updates.groupBy("claim_id").agg(F.max_by(values, order).alias("_latest"))


def apply_latest_status(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Claims with status, days, amount and code taken from each claim's latest update.

    Claims without updates are unchanged; updates naming unknown claims are
    ignored. The result depends only on the set of updates, not their order.
    """
    latest = latest_updates(updates)
    joined = claims.join(latest, "claim_id", "left")
    has = F.col("_latest").isNotNull()
    cols = [
        F.when(has, F.col(f"_latest.{c}")).otherwise(F.col(c)).alias(c) if c in CLAIM_STATUS_COLUMNS else F.col(c)
        for c in claims.columns
    ]
    return joined.select(*cols)


def merge_claim_status(spark: SparkSession, claims_path: str, updates: DataFrame, new_path: str) -> str:
    """Write the claims stored at ``claims_path`` with the feed applied as a new version at ``new_path``."""
    merged = apply_latest_status(spark.read.parquet(claims_path), updates)
    return sinks.write_parquet(merged, new_path)


def claim_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the claims table, merge the status feed into it, return the new version."""
    folder = work_dir(spark, "claims")
    stored = sinks.write_parquet(load_table(spark, data_dir, "insurance_claims"), f"{folder}/v0")
    merged = merge_claim_status(spark, stored, load_table(spark, data_dir, "claim_updates"), f"{folder}/v1")
    return spark.read.parquet(merged)


CLAIM_STATUS_UPSERT_SQL = """
WITH u AS (SELECT DISTINCT * FROM claim_updates),
latest AS (
  SELECT * FROM (
    SELECT u.*, row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM u)
  WHERE rn = 1)
SELECT c.claim_id, c.bill_id, c.patient_id, c.insurer_id, c.claim_amount, c.submission_date,
       c.approval_date, c.settlement_date,
       CASE WHEN l.claim_id IS NULL THEN c.processing_days ELSE l.processing_days END AS processing_days,
       CASE WHEN l.claim_id IS NULL THEN c.claim_status ELSE l.claim_status END AS claim_status,
       c.rejection_reason,
       CASE WHEN l.claim_id IS NULL THEN c.approved_amount ELSE l.approved_amount END AS approved_amount,
       CASE WHEN l.claim_id IS NULL THEN c.rejection_code ELSE l.rejection_code END AS rejection_code
FROM insurance_claims c LEFT JOIN latest l ON c.claim_id = l.claim_id
"""
