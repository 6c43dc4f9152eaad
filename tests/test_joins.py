"""Size-checked broadcasts and orphan joins against brute-force answers on small rows built here."""

from __future__ import annotations

from carepulse.operators.joins import fits_broadcast, orphans
from carepulse.operators.quality import with_parent_flag


def test_broadcast_bound_is_exact(spark):
    df = spark.range(0, 1000, numPartitions=7)
    assert fits_broadcast(df, 1000)
    assert not fits_broadcast(df, 999)
    assert fits_broadcast(df.where("id < 0"), 0)
    assert not fits_broadcast(df, 0)


def _rows(spark):
    # Made-up child rows: null keys, repeated keys and keys without a parent.
    child = spark.createDataFrame(
        [(1, 10), (2, 10), (3, None), (4, 11), (5, 99), (6, 99), (7, None), (8, 12)],
        "row_id long, parent_id long",
    )
    parent = spark.createDataFrame([(10,), (11,), (11,), (None,), (12,)], "parent_id long")
    return child, parent


def _brute(child, parent):
    keys = {r[0] for r in parent.collect() if r[0] is not None}
    return sorted(r[0] for r in child.collect() if r[1] is not None and r[1] not in keys)


def test_orphans_match_brute_force(spark):
    child, parent = _rows(spark)
    expected = _brute(child, parent)
    assert expected == [5, 6]
    for bound in (0, 100):
        got = sorted(r["row_id"] for r in orphans(child, "parent_id", parent, "parent_id", bound).collect())
        assert got == expected


def test_parent_flag_keeps_every_child_row_once(spark):
    child, parent = _rows(spark)
    for bound in (0, 100):
        flagged = with_parent_flag(child, "parent_id", parent, "parent_id", "orphan", bound)
        rows = sorted((r["row_id"], r["orphan"]) for r in flagged.collect())
        assert [r for r, _ in rows] == list(range(1, 9))
        assert sorted(r for r, o in rows if o) == _brute(child, parent)
