"""Loading a delivery of CSV files into typed tables, with unreadable rows set aside.

Every field is first read as text. A row is loaded when each filled field
fits the declared type of its column and the record has as many fields as
the header; otherwise the row is kept as it came, so that it can be mended
and delivered again. No value is ever replaced by null or rounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import schemas
from carepulse.session import work_dir
from carepulse.sources.sinks import CSV_READ_OPTIONS, write_parquet
from carepulse.sources.tables import find_csv_table

DELIVERED = ["departments", "doctors", "insurers", "patients", "appointments", "billing", "insurance_claims"]
# Text of a record whose number of fields differs from the header's; null for all others.
BROKEN_RECORD = "_broken_record"
# What a value must look like, where a cast alone would also take (and change) other texts.
FORMATS = {
    T.IntegerType(): r"^[+-]?[0-9]+\z",
    T.LongType(): r"^[+-]?[0-9]+\z",
    T.DateType(): r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    schemas.MONEY: r"^[+-]?[0-9]+([.][0-9]{1,2})?\z",
}


def fits(field: T.StructField) -> Column:
    """True when the text of ``field`` is missing or a value of its declared type."""
    text = F.col(field.name)
    value = text.try_cast(field.dataType)
    pattern = FORMATS.get(field.dataType)
    return text.isNull() | (value.isNotNull() & (text.rlike(pattern) if pattern else F.lit(True)))


def split_rows(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rows set aside as text) of one delivered table."""
    path, header = find_csv_table(spark, folder, name)
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in [*header, BROKEN_RECORD]])
    # Each file's own header must match: a file with its columns in another order fails instead of being misread.
    raw = spark.read.options(
        **CSV_READ_OPTIONS, columnNameOfCorruptRecord=BROKEN_RECORD, enforceSchema="false"
    ).schema(as_text).csv(path)
    fields = schemas.READABLE[name].fields
    readable = reduce(Column.__and__, [fits(f) for f in fields], F.col(BROKEN_RECORD).isNull())
    typed = raw.where(readable).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    return typed, raw.where(~readable)


def control_totals(name: str, loaded: DataFrame, set_aside: DataFrame) -> DataFrame:
    """One row: rows loaded and set aside, filled values and characters of text among the loaded."""
    texts = [F.sum(F.char_length(f.name)) for f in loaded.schema.fields if f.dataType == T.StringType()]
    return loaded.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_loaded"),
        set_aside.select(F.count(F.lit(1))).scalar().alias("rows_set_aside"),
        reduce(Column.__add__, [F.count(c) for c in loaded.columns]).alias("filled_values"),
        reduce(Column.__add__, [F.coalesce(t, F.lit(0)) for t in texts], F.lit(0)).cast("long").alias("text_chars"),
    )


def load_delivery(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Load the CSV tables of ``folder`` and return their control totals.

    Typed rows go to ``loaded/<table>`` and rows set aside to
    ``set_aside/<table>`` in a fresh folder under the shared root. The totals
    are counted on what was written.
    """
    target = work_dir(spark, "delivery")
    totals = []
    for name in tables or DELIVERED:
        typed, unreadable = split_rows(spark, folder, name)
        loaded = spark.read.parquet(write_parquet(typed, f"{target}/loaded/{name}"))
        set_aside = spark.read.parquet(write_parquet(unreadable, f"{target}/set_aside/{name}"))
        totals.append(control_totals(name, loaded, set_aside))
    return reduce(DataFrame.unionByName, totals)
