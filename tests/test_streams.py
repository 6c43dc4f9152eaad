"""The claim status streams survive a stop and restart and agree with batch results."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from carepulse.plans.tables import latest_updates
from carepulse.sources.tables import load_table
from carepulse.streaming import claims as streams
from oracle import assert_same_rows


def split_feed(spark, data_dir, staging, parts):
    """Cut the feed into ``parts`` files in arrival order (received_at), as it would arrive."""
    updates = load_table(spark, data_dir, "claim_updates")
    ranked = updates.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "update_id")))
    files = []
    for i in range(1, parts + 1):
        out = os.path.join(staging, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        files.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return files


def deliver(files, feed_dir):
    for f in files:
        shutil.copy(f, os.path.join(feed_dir, os.path.basename(os.path.dirname(f)) + ".parquet"))


def run_with_restart(spark, data_dir, tmp_path, build, keys, values):
    staging = str(tmp_path / "staging")
    feed_dir = str(tmp_path / "feed")
    os.makedirs(feed_dir)
    files = split_feed(spark, data_dir, staging, 5)
    run = streams.new_stream_run(spark, "restart_test")

    deliver(files[:2], feed_dir)
    streams.start_to_change_log(build(streams.read_feed(spark, feed_dir, max_files_per_trigger=1)), run).awaitTermination()
    # Re-deliver an already read file under a new name: its updates are repeats.
    shutil.copy(files[0], os.path.join(feed_dir, "again.parquet"))
    deliver(files[2:], feed_dir)
    streams.start_to_change_log(build(streams.read_feed(spark, feed_dir, max_files_per_trigger=1)), run).awaitTermination()
    return streams.current_rows(spark, run, keys, values)


def test_latest_status_restart(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    got = run_with_restart(spark, data_dir, tmp_path, streams.latest_status, ["claim_id"], streams.LATEST_COLUMNS)
    assert_same_rows(got, streams.CLAIM_LATEST_STATUS_STREAM_SQL, data_dir)


def test_daily_decisions_restart(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    got = run_with_restart(
        spark, data_dir, tmp_path, streams.daily_decisions, ["decision_date", "claim_status"], streams.DECISION_COLUMNS
    )
    assert_same_rows(got, streams.CLAIM_DECISIONS_DAILY_STREAM_SQL, data_dir)


def test_stream_agrees_with_batch_upsert(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    streamed = streams.claim_latest_status_stream(spark, data_dir)
    batch = latest_updates(load_table(spark, data_dir, "claim_updates")).select(
        "claim_id", *[F.col(f"_latest.{c}").alias(c) for c in ["claim_status", "processing_days", "approved_amount", "rejection_code"]]
    )
    assert streamed.select(batch.columns).exceptAll(batch).isEmpty()
    assert batch.exceptAll(streamed.select(batch.columns)).isEmpty()


def test_feed_stored_as_folder_and_empty_feed(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    load_table(spark, data_dir, "claim_updates").repartition(4).write.parquet(str(tmp_path / "claim_updates.parquet"))
    assert_same_rows(streams.claim_latest_status_stream(spark, str(tmp_path)), streams.CLAIM_LATEST_STATUS_STREAM_SQL, data_dir)
    (tmp_path / "none").mkdir()
    feed = streams.read_feed(spark, str(tmp_path / "none"))
    assert streams.run_latest_status(spark, feed, streams.new_stream_run(spark, "empty_feed")).count() == 0
