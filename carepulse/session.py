"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (ingest, export, quarantine, merges and
streams) put them under the cluster's shared checkpoint folder, the one named
by ``spark.checkpoint.dir``. A fresh sub-folder is taken for every run, so a
job never overwrites or removes anything it did not create itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: runtime re-planning (AQE) with skew-join
# splitting, a fixed time zone so calendar dates of timestamps are stable, and
# ANSI semantics so bad casts fail loudly unless a try_ function is used.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen update ids, running aggregates) can outgrow memory;
    # RocksDB keeps it on local disk and snapshots it to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "carepulse",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when a cluster session names none: jobs must not fall back to a
    folder that only one machine can see. A local session without the setting
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        # A single-machine session: every task sees the local disk, so a fresh
        # folder there is shared by all of them.
        root = tempfile.mkdtemp(prefix="carepulse-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/carepulse/{job}/{uuid.uuid4().hex}"
