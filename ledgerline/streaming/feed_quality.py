"""Running reject counts while feed responses land.

Each micro-batch keeps only snapshot ids no earlier micro-batch has counted
(a response landed twice counts once), counts its rejected rows per reason and
response, and commits those partial counts with the ids it has seen. The
current report sums the committed partial counts. A replayed micro-batch finds
its batch committed and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import feed as feed_ops
from ledgerline.plans.state import VersionedState
from ledgerline.schemas import SNAPSHOT_SCHEMA
from ledgerline.session import apply_feed_settings, new_run_folder
from ledgerline.sources.tables import stream_table, table_path


def _seen(state: VersionedState, spark: SparkSession) -> DataFrame:
    paths = [state.table_dir("seen", v) for v in state.committed()]
    if not paths:
        return spark.createDataFrame([], "snapshot_id long")
    return spark.read.parquet(*paths)


def _process(state: VersionedState):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.is_committed(batch_id):
            return
        fresh = feed_ops.distinct_snapshots(batch).join(_seen(state, spark), "snapshot_id", "left_anti")
        staged = state.table_dir("_fresh", batch_id)
        fresh.write.mode("overwrite").parquet(staged)
        fresh = spark.read.parquet(staged)
        rejects = feed_ops.split_invalid(feed_ops.feed_records(fresh))
        partial = rejects.groupBy("reason", "snapshot_id").agg(F.count(F.lit(1)).cast("long").alias("n"))
        state.commit(batch_id, {"seen": fresh.select("snapshot_id"), "rejects": partial})

    return handle


def current_counts(state: VersionedState, spark: SparkSession) -> DataFrame:
    """``(reason, n, n_snapshots)`` over every committed micro-batch."""
    paths = [state.table_dir("rejects", v) for v in state.committed()]
    if not paths:
        return spark.createDataFrame([], "reason string, n long, n_snapshots long")
    partial = spark.read.parquet(*paths)
    return partial.groupBy("reason").agg(
        F.sum("n").cast("long").alias("n"), F.countDistinct("snapshot_id").cast("long").alias("n_snapshots")
    )


def run_quality_stream(
    spark: SparkSession, root: str, state_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Count rejects over everything landed under ``source`` and return the running totals."""
    apply_feed_settings(spark)
    run = state_dir or new_run_folder(spark, "stream_feed_quality")
    state = VersionedState(spark, f"{run}/state")
    stream = stream_table(spark, source or table_path(root, "feed_snapshots"), SNAPSHOT_SCHEMA)
    query = (
        stream.writeStream.foreachBatch(_process(state))
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_counts(state, spark)
