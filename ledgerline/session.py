"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Feed objects may repeat a key; the later value must win, as in a JSON object
# read into a dictionary. Without this setting a duplicate key makes the whole
# response unreadable.
FEED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Classifying a feed element takes a few dozen aliased expressions. When
    # such projections meet in joins, inferring constraints across every alias
    # dominates planning (seconds per query) while adding nothing useful: the
    # jobs filter their join keys explicitly.
    "spark.sql.constraintPropagation.enabled": "false",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Feed bodies expand into many records when parsed, so a shuffle of a few
    # megabytes of bodies still carries seconds of work per megabyte. A small
    # floor keeps such shuffles spread over the cores; large shuffles are still
    # sized by the advisory partition size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Batch jobs need no web UI; turn it back on explicitly when wanted.
    "spark.ui.enabled": "false",
    **FEED_SETTINGS,
}


def build_session(master: str | None = None, app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_feed_settings(spark: SparkSession) -> None:
    """Settings the feed jobs rely on: later duplicate JSON keys win; lean planning."""
    for key, value in FEED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: every executor has to reach the
    folder. A local session without it gets a fresh folder of its own, which is
    then registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    folder = f"{root}/ledgerline/{job}/{uuid.uuid4().hex}"
    if "://" not in folder or folder.startswith("file:"):
        os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    return folder
