"""Typed table loading.

Tables are read from Parquet (or CSV with a header) and projected onto their
declared schema. A missing table fails with Spark's path error; a missing
column fails with an error naming the table and the column. The projection
is a plain ``select`` of casts, so Catalyst still prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import schemas
from carepulse.sources.sinks import CSV_READ_OPTIONS


class MissingColumnError(ValueError):
    """A table lacks a declared column."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def find_csv_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, list[str]]:
    """Path and header of ``<name>.csv`` (file or folder) or of a folder ``<name>`` of CSV files.

    Fails with Spark's path error when neither exists, and names declared
    columns that the header lacks.
    """
    for path in (table_path(data_dir, name, "csv"), f"{data_dir.rstrip('/')}/{name}"):
        try:
            header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
            break
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing = error
    else:
        raise missing
    absent = [c for c in schemas.READABLE[name].names if c not in header]
    if absent:
        raise MissingColumnError(f"table {name} lacks column(s): {', '.join(absent)}")
    return path, header


def read_csv_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as CSV, as text, with the columns of each file found by its own header.

    Files may order their columns differently, but each needs all declared
    ones. A value that is not of its column's type fails when it is cast.
    """
    path, header = find_csv_table(spark, data_dir, name)
    declared = schemas.READABLE[name].names

    def by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A file is never split between tasks, so its header is the first of its rows to come.
        file, places = None, []
        for batch in batches:
            files = batch.column(batch.num_columns - 1).to_pylist()
            cuts = [k for k in range(len(files)) if k == 0 or files[k] != files[k - 1]] + [len(files)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if files[start] != file:
                    file = files[start]
                    names = [c[start].as_py() for c in batch.columns[:-1]]
                    absent = [c for c in declared if c not in names]
                    if absent:
                        raise MissingColumnError(f"{file} lacks column(s): {', '.join(absent)}")
                    places, start = [names.index(c) for c in declared], start + 1
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column(k) for k in places], declared)

    as_text = T.StructType([T.StructField(f"_c{k}", T.StringType()) for k in range(len(header))])
    rows = spark.read.options(**{**CSV_READ_OPTIONS, "header": "false"}).schema(as_text).csv(path)
    text = T.StructType([T.StructField(c, T.StringType()) for c in declared])
    return rows.select("*", F.col("_metadata.file_path")).mapInArrow(by_header, text)


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` with their declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"table {table} lacks column(s): {', '.join(missing)}")
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if actual[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def load_table(
    spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read one table of the outpatient schema with its declared types."""
    schema = schemas.READABLE[name]
    if fmt == "parquet":
        raw = spark.read.parquet(table_path(data_dir, name))
    elif fmt == "csv":
        raw = read_csv_table(spark, data_dir, name)
    else:
        raise ValueError(f"unsupported format {fmt}")
    return conform(raw, schema, name)


def load_tables(
    spark: SparkSession, data_dir: str, names: list[str] | None = None, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    return {n: load_table(spark, data_dir, n, fmt) for n in (names or list(schemas.TABLES))}


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).appointments``."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.READABLE:
            raise AttributeError(name)
        # Keep the loaded frame, so a plan that uses a table twice reads its
        # schema once and both uses share one scan definition.
        df = load_table(self.spark, self.data_dir, name, self.fmt)
        setattr(self, name, df)
        return df
