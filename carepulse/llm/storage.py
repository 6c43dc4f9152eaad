"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carepulse.session import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, which cuts its lineage."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
