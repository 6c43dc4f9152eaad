"""Category encoding: text columns to integer codes, fitted and applied as joins.

A code table holds each distinct value (null text read as ``'Unknown'``) of
each coded column with its rank 0, 1, ... in ascending binary order. All
columns are fitted in one pass: a distinct (partially aggregated before its
shuffle), then a rank over the distinct values only, so no task ever sees
more than the categories of one column. The code table is stored, so looking
at its size or joining it never reads the coded rows again. Values that were
not seen while fitting can get one extra code: the number of fitted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.joins import broadcast_if_small
from carepulse.sources.sinks import materialize

UNKNOWN = "Unknown"


def category_text(c: Column | str) -> Column:
    """The text used for coding: the value itself, or ``'Unknown'`` when null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(UNKNOWN))


def fit_codes(df: DataFrame, *columns: str) -> DataFrame:
    """Stored code table ``(column, value, code)`` of ``columns`` over the rows of ``df``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), category_text(c).alias("value")) for c in columns])
    values = df.select(F.inline(pairs)).distinct()
    rank = F.row_number().over(Window.partitionBy("column").orderBy("value"))
    return materialize(df.sparkSession, values.withColumn("code", (rank - 1).cast("int")), "codes")


def apply_codes(df: DataFrame, column: str, codes: DataFrame, out: str, unseen: bool = False) -> DataFrame:
    """``df`` with ``out`` = the code of ``column``; unseen values get the extra code when asked, else null."""
    key = f"_{out}_value"
    own = codes.where(F.col("column") == column)
    joined = df.withColumn(key, category_text(column)).join(
        broadcast_if_small(own.select(F.col("value").alias(key), F.col("code").alias(out))), key, "left"
    )
    if unseen:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(own.count()).cast("int")))
    return joined.drop(key)


def encode(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Fit and apply codes on the same rows: ``columns`` maps each text column to its code column.

    The rows are stored first, so the plan behind them runs once.
    """
    df = materialize(df.sparkSession, df, "coded_rows")
    codes = fit_codes(df, *columns)
    for column, out in columns.items():
        df = apply_codes(df, column, codes, out)
    return df
