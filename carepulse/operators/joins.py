"""Join operators: size-checked dimension joins and orphan (anti) joins.

A dimension side is broadcast only after a bounded probe proves it small:
``offset(max_rows).limit(1)`` asks for the row after the first ``max_rows``.
Spark runs it as an incremental take (one partition, then a growing number
of them), so on a large stored table it reads a few partitions and stops. At
most ``max_rows + 1`` one-column rows pass through the driver. The probe runs
the plan of the side it looks at, so a grouped or joined side should be
stored first (``sources.sinks.materialize``). A side that fails the check
joins by the plan Spark picks on its own (sort-merge, or a runtime broadcast
by AQE once real sizes are known), with AQE's skew-join splitting hot keys
such as a walk-in doctor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task; above it the join shuffles.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (of a stored table it reads about that many)."""
    return not df.select(F.lit(1).alias("_row")).offset(max_rows).limit(1).collect()


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when it is proven small."""
    return fact.join(broadcast_if_small(dim, max_broadcast_rows), on, how)


def orphans(
    child: DataFrame,
    fk: str,
    parent: DataFrame,
    pk: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of ``child`` whose non-null ``fk`` matches no ``pk`` of ``parent``.

    Written as a left anti join on non-null keys (``NOT IN`` semantics without
    the null-aware plan, which Spark can only run as a broadcast).
    """
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    if fits_broadcast(keys, max_broadcast_rows):
        keys = F.broadcast(keys)
    else:
        keys = keys.distinct()
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
