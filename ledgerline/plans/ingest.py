"""Loading feed responses into the order table, with customers kept in step.

One load is one batch: parse and classify every element once and stage the
result, quarantine rejects, keep the last arrival per order, write the winners
as the batch's delta of the order table (see ``plans.order_store``), refresh the
customers the batch touched, and commit it all together (see ``plans.state``).

The order table keeps each key's arrival pair (``arrival_snapshot_id``,
``arrival_pos``). A batch record replaces a stored order only when it arrived
later than the stored version, so responses that are replayed, or delivered out
of order across batches, never roll an order back. Orders loaded from elsewhere
have no pair and are replaced by any record.

Deletes are batches too. Each hides the versions fetched up to its time, whenever
they are loaded; an order comes back with a version fetched later.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import customers as customer_ops
from ledgerline.operators import feed as feed_ops
from ledgerline.operators import orders as order_ops
from ledgerline.plans import customer_store
from ledgerline.plans.customer_store import CustomerStore
from ledgerline.plans.order_store import ARRIVAL_COLUMNS, LAYOUT, OrderStore, with_arrival
from ledgerline.plans.state import VersionedState, file_system
from ledgerline.schemas import ORDER_COLUMNS, ORDER_KEY, ORDER_VALUE_COLUMNS
from ledgerline.session import apply_feed_settings, new_run_folder

# The last micro-batches taken from the streams of responses and of deletes.
STREAM_BATCH = "stream_batch"
DELETE_BATCH = "delete_batch"


def newer_than_stored(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the batch rows that arrived after the stored version of their key.

    ``stored`` holds the current rows of (at least) the batch's keys.
    """
    arrival = stored.select(ORDER_KEY, *ARRIVAL_COLUMNS)
    joined = latest.join(arrival, ORDER_KEY, "left")
    newer = F.col("arrival_snapshot_id").isNull() | (
        F.struct("snapshot_id", "pos") > F.struct("arrival_snapshot_id", "arrival_pos")
    )
    return joined.where(newer).select(
        *ORDER_COLUMNS,
        F.col("snapshot_id").alias("arrival_snapshot_id"),
        F.col("pos").alias("arrival_pos"),
        F.col("fetched_at").alias("arrival_fetched_at"),
    )


@dataclass
class IngestResult:
    batch_id: int
    written: bool
    state: VersionedState

    @property
    def store(self) -> OrderStore:
        return OrderStore(self.state.spark, self.state)

    def layout(self) -> dict:
        return self.store.layout(self.batch_id)

    def orders(self) -> DataFrame:
        return self.store.current(self.layout()).select(*ORDER_COLUMNS)

    def orders_with_arrival(self) -> DataFrame:
        return self.store.current(self.layout())

    def customers(self) -> DataFrame:
        return CustomerStore(self.state.spark, self.state).current(
            CustomerStore(self.state.spark, self.state).layout(self.batch_id)
        )

    def counts(self) -> DataFrame:
        return self.state.read("counts", self.batch_id)

    def quarantine(self) -> DataFrame:
        return self.state.read("quarantine", self.batch_id)


class Scratch:
    """Intermediate tables of one load, in a new folder that is deleted at its end.

    Later steps read the stored tables, so the bodies are parsed once and a lost
    executor recomputes from them rather than from the raw feed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_run_folder(spark, "load")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *failure) -> None:
        filesystem, folder = file_system(self.folder)
        filesystem.delete_dir(folder)


def classified_records(snapshots: DataFrame, on_error: str = "reject") -> DataFrame:
    """Every element of the batch with its class; ``on_error="fail"`` accepts no rejected one."""
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    records = feed_ops.feed_records(snapshots)
    return feed_ops.reject_on_error(records) if on_error == "fail" else records


def version_before(state: VersionedState, batch_id: int) -> int:
    """The newest committed version, on which batch ``batch_id`` builds."""
    previous = state.latest()
    if previous is None or previous >= batch_id:
        raise ValueError(f"batch {batch_id} must follow the newest committed batch {previous}")
    return previous


def last_stream_batch(state: VersionedState, version: int) -> int:
    """The last micro-batch of the order stream that ``version`` contains, -1 for none."""
    return state.marker(version).get(STREAM_BATCH, version - 1)


def last_delete_batch(state: VersionedState, version: int) -> int:
    """The last micro-batch of the stream of deletes that ``version`` contains, -1 for none."""
    return state.marker(version).get(DELETE_BATCH, -1)


def _no_records(spark: SparkSession) -> dict[str, DataFrame]:
    """Counts and quarantine of a version that loads no feed."""
    return {
        "quarantine": spark.createDataFrame([], "snapshot_id long, pos int, reason string"),
        "counts": spark.createDataFrame([(0, 0)], "added long, updated long"),
    }


def ingest_feed(
    spark: SparkSession,
    snapshots: DataFrame,
    state: VersionedState,
    batch_id: int,
    on_error: str = "reject",
    compact_every: int = 16,
    stream_batch: int | None = None,
) -> IngestResult:
    """Load ``snapshots`` on top of the newest committed version as batch ``batch_id``.

    Commits the batch's order delta, the recomputed rows of the customers it
    touched (see ``plans.customer_store``), ``quarantine`` (snapshot_id, pos,
    reason) and ``counts`` (added, updated, as the loader reports them). A batch id that is already committed is left
    alone, so re-running a batch changes nothing. ``stream_batch`` is the number
    of the micro-batch when a stream loads it.
    """
    apply_feed_settings(spark)
    if state.is_committed(batch_id):
        return IngestResult(batch_id, False, state)
    previous = version_before(state, batch_id)
    store = OrderStore(spark, state, compact_every)
    layout = store.layout(previous)
    customer_table = CustomerStore(spark, state)
    customer_layout = customer_table.layout(previous)

    with Scratch(spark) as scratch:
        records = scratch.keep(classified_records(snapshots, on_error), "records")
        valid = feed_ops.valid_records(records)
        latest = order_ops.latest_per_order(valid, [*ORDER_VALUE_COLUMNS, "fetched_at"])
        latest = scratch.keep(latest, "latest")
        stored = scratch.keep(store.versions_for_keys(latest, layout), "stored")

        delta_dir = state.table_dir("orders_delta", batch_id)
        newer_than_stored(latest, stored).write.mode("overwrite").parquet(delta_dir)
        delta = spark.read.parquet(delta_dir)
        new_layout = store.add_delta(layout, delta_dir)

        before = store.visible(stored, layout)
        replaced = before.join(delta.select(ORDER_KEY), ORDER_KEY, "left_semi")
        codes = scratch.keep(changed_codes(replaced, store.visible(delta, layout)), "codes")
        touched_orders = store.current_for_codes(codes, new_layout).select(*ORDER_COLUMNS)
        recomputed = customer_ops.recompute_customers(touched_orders, codes, keep_empty=True)
        new_customer_layout = customer_table.write_delta(customer_layout, recomputed, batch_id)
        counts = order_ops.load_counts(before, valid)
        quarantine = feed_ops.split_invalid(records)

        compacted = store.compact_if_due(new_layout, batch_id)
        if compacted is not new_layout:
            new_customer_layout = customer_table.compact(new_customer_layout, batch_id)
        state.commit(
            batch_id,
            {"quarantine": quarantine, "counts": counts},
            info={
                LAYOUT: compacted,
                customer_store.LAYOUT: new_customer_layout,
                STREAM_BATCH: last_stream_batch(state, previous) if stream_batch is None else stream_batch,
                DELETE_BATCH: last_delete_batch(state, previous),
            },
        )
    return IngestResult(batch_id, True, state)


def changed_codes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers that held or now hold an order that differs between two tables of the same keys."""
    changes = order_ops.diff_orders(before.select(*ORDER_COLUMNS), after.select(*ORDER_COLUMNS))
    gone = before.join(after.select(ORDER_KEY), ORDER_KEY, "left_anti").select("customer_code")
    return customer_ops.moved_codes(changes).unionByName(gone).distinct()


def bootstrap(
    spark: SparkSession, state: VersionedState, orders_path: str | None = None, orders: DataFrame | None = None,
    batch_id: int = 0,
) -> IngestResult:
    """Commit the starting order table and its customer summary as batch ``batch_id``.

    Give ``orders_path`` to use an existing Parquet order table as the base
    without copying it, or ``orders`` to write a base from a DataFrame.
    """
    if not state.is_committed(batch_id):
        store = OrderStore(spark, state)
        if orders_path is not None:
            layout = store.base_layout(orders_path, has_arrival=False)
        else:
            path = state.table_dir("orders_base", batch_id)
            with_arrival(orders).write.mode("overwrite").parquet(path)
            layout = store.base_layout(path)
        base = store.current(layout).select(*ORDER_COLUMNS)
        customer_layout = CustomerStore(spark, state).write_base(customer_ops.customer_summary(base), batch_id)
        state.commit(
            batch_id,
            _no_records(spark),
            info={LAYOUT: layout, customer_store.LAYOUT: customer_layout, STREAM_BATCH: -1},
        )
    return IngestResult(batch_id, True, state)


def delete_orders(
    spark: SparkSession,
    state: VersionedState,
    deletes: DataFrame,
    batch_id: int,
    compact_every: int = 16,
    delete_batch: int | None = None,
) -> IngestResult:
    """Commit the deletes and the customers they touch as batch ``batch_id``.

    ``deletes`` holds keys and their ``deleted_at``, by default now. Unknown and
    repeated keys do nothing; a customer left without orders keeps a zero row. Only
    the deletes and the touched customers are written. Loads and streams go on from
    the new version; a version fetched after the delete brings its order back.
    ``delete_batch`` is the number of the micro-batch when a stream brings them.
    """
    if state.is_committed(batch_id):
        return IngestResult(batch_id, False, state)
    previous = version_before(state, batch_id)
    store, customer_table = OrderStore(spark, state, compact_every), CustomerStore(spark, state)
    layout = store.layout(previous)
    if "deleted_at" not in deletes.columns:
        now = F.lit(dt.datetime.now().isoformat(sep=" ")).cast("timestamp_ntz")
        deletes = deletes.withColumn("deleted_at", now)
    deletes_dir = state.table_dir("order_deletes", batch_id)
    dated = deletes.select(ORDER_KEY, F.col("deleted_at").cast("timestamp_ntz").alias("deleted_at"))
    dated.where(F.col("deleted_at").isNotNull()).distinct().write.mode("overwrite").parquet(deletes_dir)
    new_layout = store.add_deletes(layout, deletes_dir)

    with Scratch(spark) as scratch:
        named = store.visible(store.versions_for_keys(spark.read.parquet(deletes_dir), layout), layout)
        named = scratch.keep(named, "named")
        left = store.visible(named, new_layout)
        codes = scratch.keep(changed_codes(named, left), "codes")
        touched_orders = store.current_for_codes(codes, new_layout).select(*ORDER_COLUMNS)
        recomputed = customer_ops.recompute_customers(touched_orders, codes, keep_empty=True)
        customer_layout = customer_table.write_delta(customer_table.layout(previous), recomputed, batch_id)
        compacted = store.compact_if_due(new_layout, batch_id)
        if compacted is not new_layout:
            customer_layout = customer_table.compact(customer_layout, batch_id)
        state.commit(
            batch_id,
            _no_records(spark),
            info={
                LAYOUT: compacted,
                customer_store.LAYOUT: customer_layout,
                STREAM_BATCH: last_stream_batch(state, previous),
                DELETE_BATCH: last_delete_batch(state, previous) if delete_batch is None else delete_batch,
            },
        )
    return IngestResult(batch_id, True, state)
