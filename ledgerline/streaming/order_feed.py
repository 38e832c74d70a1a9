"""Keep the order table and the customer summary current as feed responses land.

The landed responses are read as a file stream with the explicit response
schema. Each micro-batch runs the batch load (``plans.ingest.ingest_feed``) on
top of the newest committed version and commits the next one together with the
micro-batch's number. That number is stable across restarts, so a micro-batch
replayed after a failure changes nothing, also when orders were deleted or loaded
by other jobs while the stream was stopped. The stored arrival pair of each
key keeps out-of-order or replayed responses from rolling an order back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans import ingest as ingest_plan
from ledgerline.plans.state import VersionedState
from ledgerline.schemas import DELETE_SCHEMA, SNAPSHOT_SCHEMA
from ledgerline.session import apply_feed_settings, new_run_folder
from ledgerline.sources.tables import stream_table, table_path


def _process(state: VersionedState, compact_every: int, after_load: Callable[[int], None] | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = state.latest()
        if latest is None:
            raise RuntimeError("the order state has no starting version")
        if batch_id <= ingest_plan.last_stream_batch(state, latest):
            return
        ingest_plan.ingest_feed(
            spark, batch, state, latest + 1, compact_every=compact_every, stream_batch=int(batch_id)
        )
        if after_load is not None:
            after_load(latest + 1)

    return handle


def start_order_stream(
    spark: SparkSession,
    source: str,
    state: VersionedState,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "20 seconds",
    max_files_per_trigger: int | None = None,
    compact_every: int = 16,
    file_format: str = "parquet",
    after_load: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start loading landed responses under ``source`` into ``state``.

    Folders filled by ``sources.feed_api.land_snapshots`` have ``file_format="json"``.

    ``state`` must hold a starting version (see ``plans.ingest.bootstrap``).
    With ``available_now`` the query processes what has landed and stops;
    otherwise it polls every ``processing_time``. ``after_load`` is called with each
    version committed, before the next micro-batch; after a stop in between, the
    restarted stream does not call it for that version again.
    """
    apply_feed_settings(spark)
    stream = stream_table(spark, source, SNAPSHOT_SCHEMA, max_files_per_trigger, file_format)
    writer = stream.writeStream.foreachBatch(_process(state, compact_every, after_load))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_delete_stream(
    spark: SparkSession, source: str, state: VersionedState, checkpoint: str, compact_every: int = 16
) -> StreamingQuery:
    """Apply the deletes that landed under ``source`` (Parquet) since the last start, then stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = state.latest()
        if batch_id > ingest_plan.last_delete_batch(state, latest):
            ingest_plan.delete_orders(
                batch.sparkSession, state, batch, latest + 1, compact_every, delete_batch=int(batch_id)
            )

    stream = stream_table(spark, source, DELETE_SCHEMA)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def sync_orders(
    spark: SparkSession, state: VersionedState, responses: str, deletes: str, checkpoint: str, file_format: str = "json"
) -> OrderStreamRun:
    """Take up what has landed under ``responses`` and ``deletes`` since the last run.

    Each part is committed with its customers. However responses and deletes are
    spread over runs, the order table in the end is the same; a run without anything
    new commits nothing.
    """
    start_order_stream(
        spark, responses, state, f"{checkpoint}/responses", file_format=file_format
    ).awaitTermination()
    start_delete_stream(spark, deletes, state, f"{checkpoint}/deletes").awaitTermination()
    return OrderStreamRun(state)


@dataclass
class OrderStreamRun:
    state: VersionedState

    def final_orders(self) -> DataFrame:
        return ingest_plan.IngestResult(self.state.latest(), False, self.state).orders()

    def final_customers(self) -> DataFrame:
        """The committed summary, without customers that appeared only in between.

        A customer emptied by the feed keeps its zero row only if it had a row
        in the starting summary.
        """
        current = ingest_plan.IngestResult(self.state.latest(), False, self.state).customers()
        start = ingest_plan.IngestResult(0, False, self.state).customers().select("customer_code")
        live = current.where(F.col("total_orders") > 0)
        emptied = current.where(F.col("total_orders") == 0)
        kept = emptied.join(start, emptied["customer_code"].eqNullSafe(start["customer_code"]), "left_semi")
        return live.unionByName(kept)

    def counts(self) -> DataFrame:
        """Loader counts of every committed micro-batch."""
        parts = [
            self.state.read("counts", v).withColumn("version", F.lit(v)) for v in self.state.committed() if v > 0
        ]
        if not parts:
            return self.state.spark.createDataFrame([], "added long, updated long, version int")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def run_order_stream(
    spark: SparkSession,
    root: str,
    state_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 16,
    file_format: str = "parquet",
) -> OrderStreamRun:
    """Load everything landed under ``source`` (default: the feed table under ``root``)
    on top of ``root``'s order table, and wait until it is processed."""
    run = state_dir or new_run_folder(spark, "stream_order_feed")
    state = VersionedState(spark, f"{run}/state")
    ingest_plan.bootstrap(spark, state, orders_path=table_path(root, "order_state"))
    query = start_order_stream(
        spark,
        source or table_path(root, "feed_snapshots"),
        state,
        f"{run}/checkpoint",
        available_now=True,
        max_files_per_trigger=max_files_per_trigger,
        compact_every=compact_every,
        file_format=file_format,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return OrderStreamRun(state)

