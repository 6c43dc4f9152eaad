"""Table sinks: typed Parquet tables, CSV exports and the JSON run report.

Writers take a folder the job made for this run (see ``session.work_dir``)
and write one sub-folder per table. ``mode("overwrite")`` makes a retried
write replace its own partial output, so a rerun gives identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.session import work_dir

# CSV options that make an export read back to exactly the same rows: text
# with commas, quotes or line breaks is quoted, quotes are doubled, null is
# an empty unquoted field while empty text is a quoted "" (Spark's default),
# surrounding spaces are kept, and dates and timestamps are ISO.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "multiLine": "true",
}

# Reading back: the parser hands an unquoted empty field over as ``nullValue``
# and a quoted "" as the empty string; with ``nullValue`` set to a character
# that never stands alone in the data the two stay apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back."""
    return spark.read.parquet(write_parquet(df, work_dir(spark, job)))


def write_csv(df: DataFrame, path: str) -> str:
    """One folder of CSV part files with a header line each; decimals in plain notation."""
    plain = df.select(
        *[
            F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    writer = plain.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema)
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path)
