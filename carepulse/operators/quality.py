"""Data-quality rule operators.

A rule is a name and a boolean column that is true on an offending row. All
rules of one table run in a single scan: ``count_rules`` aggregates every rule
with ``count_if`` in one ``agg``; ``broken_rules`` tags each row with the
array of rules it breaks, so offending rows stay a distributed DataFrame and
are never collected. Foreign-key rules become a left join to the parent's
distinct keys, so they fuse into the same scan as the row rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, fits_broadcast


@dataclass(frozen=True)
class Rule:
    """A named row-level rule; ``offends`` is true on a row that breaks it."""

    name: str
    offends: Column


def _safe(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def with_parent_flag(
    child: DataFrame,
    fk: str,
    parent: DataFrame,
    pk: str,
    flag: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add boolean ``flag``: true when ``fk`` is non-null and names no ``pk`` of ``parent``.

    The parent side is reduced to its distinct keys (so child rows are never
    multiplied) and broadcast when proven small; otherwise the join shuffles
    both sides on the key.
    """
    raw = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias(f"_{flag}_key"))
    keys = raw.distinct().withColumn(f"_{flag}_hit", F.lit(True))
    # Bound the parent's rows, not its distinct keys: the bounded scan stops
    # early, while counting distinct keys would run the whole aggregation twice.
    if fits_broadcast(raw, max_broadcast_rows):
        keys = F.broadcast(keys)
    joined = child.join(keys, F.col(fk) == F.col(f"_{flag}_key"), "left")
    return joined.withColumn(
        flag, F.col(fk).isNotNull() & F.col(f"_{flag}_hit").isNull()
    ).drop(f"_{flag}_key", f"_{flag}_hit")


def count_rules(df: DataFrame, rules: list[Rule], extra: list[Column] | None = None) -> DataFrame:
    """One row with one count column per rule (named after it), from one scan."""
    return df.agg(*[F.count_if(_safe(r.offends)).alias(r.name) for r in rules], *(extra or []))


def broken_rules(df: DataFrame, rules: list[Rule], column: str = "broken_rules") -> DataFrame:
    """``df`` with an array of the names of the rules each row breaks (empty when clean)."""
    names = F.array(*[F.when(_safe(r.offends), F.lit(r.name)) for r in rules])
    return df.withColumn(column, F.filter(names, lambda x: x.isNotNull()))


def stack_counts(wide: DataFrame, labels: list[tuple[str, ...]], names: list[str], label_cols: list[str], value: str) -> DataFrame:
    """Turn one wide row of counts into one row per label tuple (a ``stack``)."""
    parts = []
    for label, name in zip(labels, names):
        parts.extend([_sql_literal(v) for v in label])
        parts.append(f"`{name}`")
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({', '.join(label_cols + [value])})"
    return wide.selectExpr(expr)


def _sql_literal(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return f"CAST({v} AS INT)"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def pass_fail(count: Column | str) -> Column:
    c = F.col(count) if isinstance(count, str) else count
    return F.when(c == 0, "PASS").otherwise("FAIL")
