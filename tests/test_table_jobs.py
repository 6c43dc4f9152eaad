"""Typed ingest, CSV export and keyed merges: round trips, reruns and re-deliveries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.plans import tables as jobs
from carepulse.session import work_dir
from carepulse.sources import sinks
from carepulse.sources.tables import MissingColumnError, load_table
from carepulse.sources.versions import NoVersionError, VersionedTable


def same_multiset(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_csv_export_reads_back_exactly(spark, odd):
    result = jobs.export_csv(spark, odd)
    for name, path in result.paths.items():
        original = load_table(spark, odd, name)
        back = sinks.read_csv(spark, path, schemas.TABLES[name])
        assert same_multiset(original, back), name
        with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))) as fh:
            assert fh.readline().strip() == ",".join(schemas.TABLES[name].fieldNames())


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    # made-up rows for the test: an empty name, a null name, and a comma and quote inside text
    df = spark.createDataFrame(
        [(1, "", None), (2, None, 'say "hi", ok'), (3, "a\nb", "x")], "id long, a string, b string"
    )
    path = sinks.write_csv(df, str(tmp_path / "t"))
    assert same_multiset(df, sinks.read_csv(spark, path, df.schema))


def test_ingest_rerun_gives_identical_tables(spark, odd):
    first = jobs.ingest(spark, odd)
    second = jobs.ingest(spark, odd)
    assert first.folder == second.folder and first.paths != second.paths
    for name in schemas.TABLES:
        a = spark.read.parquet(first.paths[name])
        b = spark.read.parquet(second.paths[name])
        assert a.schema == b.schema == schemas.TABLES[name]
        assert same_multiset(a, b)


def test_ingest_fails_naming_missing_table(spark, tmp_path):
    with pytest.raises(Exception, match="departments"):
        jobs.ingest_tables(spark, str(tmp_path))


def test_missing_column_is_named(spark, odd, tmp_path):
    df = spark.read.parquet(os.path.join(odd, "insurers.parquet")).drop("insurer_type")
    df.write.parquet(str(tmp_path / "insurers.parquet"))
    with pytest.raises(MissingColumnError, match="insurers.*insurer_type"):
        load_table(spark, str(tmp_path), "insurers")


def test_merge_in_batches_any_order_and_redelivered(spark, odd):
    appointments = load_table(spark, odd, "appointments")
    batches = [appointments.where(F.pmod(F.col("appointment_id"), F.lit(3)) == i) for i in range(3)]
    expected = appointments.distinct()

    forward = jobs.create_empty_table(spark, work_dir(spark, "merge_test"), appointments)
    for b in batches + [batches[1]]:
        jobs.insert_missing(spark, forward, b, "appointment_id")
    backward = jobs.create_empty_table(spark, work_dir(spark, "merge_test"), appointments)
    for b in reversed(batches):
        jobs.insert_missing(spark, backward, b, "appointment_id")
    jobs.insert_missing(spark, backward, appointments, "appointment_id")

    for target in (forward, backward):
        got = spark.read.parquet(target)
        assert got.count() == got.select("appointment_id").distinct().count()
        assert same_multiset(got, expected)


def test_upsert_twice_changes_nothing(spark, odd):
    claims = load_table(spark, odd, "insurance_claims")
    updates = load_table(spark, odd, "claim_updates")
    once = jobs.apply_latest_status(claims, updates)
    twice = jobs.apply_latest_status(once, updates)
    assert same_multiset(once, twice)
    assert once.count() == claims.count()


def test_upsert_ignores_arrival_order(spark, odd):
    claims = load_table(spark, odd, "insurance_claims")
    updates = load_table(spark, odd, "claim_updates")
    shuffled = updates.repartition(7, F.rand(seed=3))
    assert same_multiset(jobs.apply_latest_status(claims, updates), jobs.apply_latest_status(claims, shuffled))


def test_quarantine_keeps_every_row(spark, odd):
    from carepulse.plans import quarantine as q
    from carepulse.sources.tables import Tables

    run = q.quarantine(spark, odd)
    t = Tables(spark, odd)
    for name in ("appointments", "billing", "insurance_claims"):
        like = getattr(t, name)
        clean = q.read_split(spark, run, name, like, False)
        held = q.read_split(spark, run, name, like, True)
        assert clean.where(F.size(q.RULES_COLUMN) > 0).isEmpty()
        assert held.where(F.size(q.RULES_COLUMN) == 0).isEmpty()
        both = clean.select(like.columns).unionByName(held.select(like.columns))
        assert same_multiset(both, like), name


def test_readers_keep_the_last_finished_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    with pytest.raises(NoVersionError):
        table.read()
    assert table.publish(spark.range(3), "first") == 1
    before = table.read()
    assert table.publish(spark.range(5), "second") == 2
    broken = spark.range(9).where(F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail")).cast("boolean")).otherwise(F.lit(True)))
    with pytest.raises(Exception, match="made to fail"):
        table.publish(broken, "third")
    assert (before.count(), table.read().count(), table.read(1).count(), table.find().label) == (3, 5, 3, "second")
    assert table.publish(spark.range(0)) == 3 and table.read().count() == 0
    with pytest.raises(NoVersionError, match="9"):
        table.read(9)
