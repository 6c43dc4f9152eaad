"""Tables that are rebuilt in place: readers always get one complete version.

A version is written to a folder of its own. Only then does a line in the
table's log name it, and the log's newest line tells readers where to look. A
build that fails writes no line, so it changes nothing for them. Earlier
versions stay readable, and nothing is ever overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.sources.sinks import write_parquet

LOG_SCHEMA = "version long, label string, folder string, published_at timestamp"


class NoVersionError(LookupError):
    """A table has no finished version, or not the one asked for."""


class VersionedTable:
    """The versions of one table at ``path``, a lasting folder that every executor can reach.

    One writer at a time: of two builds that finish together, the one whose
    log line sorts last is current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def versions(self) -> DataFrame:
        """One row per finished version, with its number, label and folder."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def publish(self, df: DataFrame, label: str = "", write: Callable[[DataFrame, str], str] = write_parquet) -> int:
        """Write ``df`` as a new version, make it current, and return its number."""
        folder = f"{self.path}/versions/{uuid.uuid4().hex}"
        write(df, folder)
        newest = self.versions().agg(F.max("version")).first()[0] or 0
        line = self.spark.range(1).select(
            F.lit(newest + 1).alias("version"), F.lit(label).alias("label"), F.lit(folder).alias("folder"),
            F.current_timestamp().alias("published_at"))
        # One row in one file, which appears whole when Spark commits it.
        line.write.mode("append").json(f"{self.path}/log")
        return newest + 1

    def find(self, version: int | None = None):
        """The log row of a finished version, by default the current one."""
        known = self.versions() if version is None else self.versions().where(F.col("version") == version)
        row = known.orderBy(F.desc("version"), F.desc("published_at"), F.desc("folder")).first()
        if row is None:
            raise NoVersionError(f"{self.path} has no finished version" + ("" if version is None else f" {version}"))
        return row

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a finished Parquet version; a frame keeps its version when a newer one is published."""
        return self.spark.read.parquet(self.find(version).folder)
