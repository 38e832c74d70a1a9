"""Runnable jobs over a folder of ledger tables.

Each function takes a session and the folder holding the tables
(``order_state``, ``feed_snapshots``, ``feed_requests``, ``receipt_ledger``,
``download_failures``, ``receipt_responses``, ``order_deletes``, one Parquet
file or folder each) and returns a DataFrame. Jobs that write (loads, commits,
receipt files) do so in a new folder under the session's checkpoint directory
and return what they committed, read back.

Receipt downloads replay the recorded host answers in ``receipt_responses``;
feed requests replay the landed answers in ``feed_snapshots``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import receipts as receipt_fns
from ledgerline.operators import customers as customer_ops
from ledgerline.operators import feed as feed_ops
from ledgerline.operators import orders as order_ops
from ledgerline.operators import receipts as receipt_ops
from ledgerline.operators import reports
from ledgerline.operators import requests as request_ops
from ledgerline.operators.scans import range_borders
from ledgerline.plans import feed_profile, history, ledger_care
from ledgerline.plans import ingest as ingest_plan
from ledgerline.plans import receipts as receipt_plan
from ledgerline.plans.feed_archive import FeedArchive
from ledgerline.plans.state import VersionedState
from ledgerline.schemas import ORDER_KEY
from ledgerline.session import apply_feed_settings, new_run_folder
from ledgerline.sources import feed_api
from ledgerline.sources.receipt_files import ReceiptStore, audit_receipts
from ledgerline.sources.tables import Tables, read_parquet_table, table_path
from ledgerline.streaming.feed_quality import run_quality_stream
from ledgerline.streaming.order_feed import run_order_stream
from ledgerline.streaming.order_feed import sync_orders as sync_landed_orders
from ledgerline.streaming.receipts import run_receipt_stream

RECEIPT_BASE_DIR = receipt_ops.DEFAULT_BASE_DIR


def _tables(spark: SparkSession, root: str) -> Tables:
    apply_feed_settings(spark)
    return Tables(spark, root)


def _records(t: Tables) -> DataFrame:
    return feed_ops.feed_records(t.feed_snapshots)


def _valid(t: Tables) -> DataFrame:
    return feed_ops.flatten_orders(_records(t))


def _batch(t: Tables) -> DataFrame:
    return order_ops.latest_batch(_valid(t))


# ------------------------------------------------------------------ customers


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the customer table with the summary of the stored orders; return it."""
    t = _tables(spark, root)
    out = new_run_folder(spark, "customer_summary")
    path = f"{out}/customers"
    customer_ops.customer_summary(t.order_state).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    orders = t.order_state
    batch = _batch(t)
    inserted = batch.join(orders.select(ORDER_KEY), ORDER_KEY, "left_anti")
    after = order_ops.insert_new_orders(orders, batch)
    return customer_ops.upsert_customers(customer_ops.customer_summary(orders), after, inserted)


def update_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    orders = t.order_state
    batch = _batch(t)
    updated = batch.join(orders.select(ORDER_KEY), ORDER_KEY, "left_semi")
    after = order_ops.upsert_orders(orders, batch)
    return customer_ops.update_customers(customer_ops.customer_summary(orders), after, updated)


def customer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    orders = t.order_state
    batch = _batch(t)
    after = order_ops.upsert_orders(orders, batch)
    updated = batch.join(orders.select(ORDER_KEY), ORDER_KEY, "left_semi")
    stored = customer_ops.update_customers(customer_ops.customer_summary(orders), after, updated)
    return customer_ops.customer_reconciliation(stored, customer_ops.customer_summary(after))


def delete_orders(spark: SparkSession, root: str) -> DataFrame:
    """Remove deleted orders, refresh their customers, commit both; return the customers."""
    t = _tables(spark, root)
    state = VersionedState(spark, new_run_folder(spark, "delete_orders"))
    ingest_plan.bootstrap(spark, state, orders_path=table_path(root, "order_state"))
    return ingest_plan.delete_orders(spark, state, t.order_deletes, batch_id=1).customers()


def maintain_customers(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed and return the customer table committed with it."""
    return _ingest(spark, root).customers()


def stream_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return run_order_stream(spark, root).final_customers()


# ---------------------------------------------------------------------- feed


def _ingest(spark: SparkSession, root: str) -> ingest_plan.IngestResult:
    t = _tables(spark, root)
    state = VersionedState(spark, new_run_folder(spark, "ingest_order_feed"))
    ingest_plan.bootstrap(spark, state, orders_path=table_path(root, "order_state"))
    return ingest_plan.ingest_feed(spark, t.feed_snapshots, state, batch_id=1)


def ingest_order_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed response into the order table as one committed batch."""
    return _ingest(spark, root).orders()


def write_state(spark: SparkSession, root: str) -> DataFrame:
    """Commit the merged order table with its customer summary, then read the orders back."""
    result = _ingest(spark, root)
    # Writing the same batch id again is a no-op.
    again = ingest_plan.ingest_feed(spark, _tables(spark, root).feed_snapshots, result.state, 1)
    if again.written:
        raise RuntimeError("a committed batch was written twice")
    return result.orders()


def stream_order_feed(spark: SparkSession, root: str) -> DataFrame:
    return run_order_stream(spark, root).final_orders()


def sync_orders(spark: SparkSession, root: str) -> DataFrame:
    """Keep the order table right over several runs, responses and deletes landing in between.

    The first run takes what was fetched or deleted in the first half of the period,
    the second run the rest; a third finds nothing new.
    """
    t = _tables(spark, root)
    run = new_run_folder(spark, "sync_orders")
    state = VersionedState(spark, f"{run}/state")
    ingest_plan.bootstrap(spark, state, orders_path=table_path(root, "order_state"))
    fetched = F.col("fetched_at").cast("timestamp_ntz")
    half = t.feed_snapshots.agg(F.min(fetched) + (F.max(fetched) - F.min(fetched)) / 2).first()[0]
    early = {"fetched_at": fetched <= F.lit(half), "deleted_at": F.col("deleted_at") <= F.lit(half)}
    for number, part in enumerate((early, {name: ~first for name, first in early.items()}), 1):
        feed_api.land_snapshots(t.feed_snapshots.where(part["fetched_at"]), f"{run}/responses", number)
        t.order_deletes.where(part["deleted_at"]).write.parquet(f"{run}/deletes/part={number}")
        synced = sync_landed_orders(spark, state, f"{run}/responses", f"{run}/deletes", f"{run}/checkpoint")
    version = state.latest()
    if sync_landed_orders(spark, state, f"{run}/responses", f"{run}/deletes", f"{run}/checkpoint").state.latest() != version:
        raise RuntimeError("a run without new responses or deletes changed the order table")
    return synced.final_orders()


def stream_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    return run_quality_stream(spark, root)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.read_snapshots(_tables(spark, root).feed_snapshots)


def explode_records(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.explode_records(_tables(spark, root).feed_snapshots)


def snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.snapshot_counts(_tables(spark, root).feed_snapshots)


def drop_keyless(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.drop_keyless(_tables(spark, root).feed_snapshots)


def flatten_orders(spark: SparkSession, root: str) -> DataFrame:
    return _valid(_tables(spark, root))


def split_invalid(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.split_invalid(_records(_tables(spark, root)))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.parse_timestamp_fields(_tables(spark, root).feed_snapshots)


def parse_amount(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.parse_amount_field(_tables(spark, root).feed_snapshots)


def responsible_username(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.responsible_usernames(_tables(spark, root).feed_snapshots)


def latest_per_order(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.latest_per_order(_valid(_tables(spark, root)), columns=[]).select(ORDER_KEY, "snapshot_id", "pos")


def classify_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return order_ops.classify_orders(t.order_state, _valid(t))


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return order_ops.load_counts(t.order_state, _valid(t))


def insert_new_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return order_ops.insert_new_orders(t.order_state, _batch(t))


def upsert_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return order_ops.upsert_orders(t.order_state, _batch(t))


def diff_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return order_ops.diff_orders(t.order_state, _batch(t))


def customer_moves(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return order_ops.customer_moves(t.order_state, _batch(t))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.feed_quality_report(t.feed_snapshots, _records(t))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.reject_reason_counts(feed_ops.split_invalid(_records(_tables(spark, root))))


def replayed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return reports.replayed_snapshots(_tables(spark, root).feed_snapshots)


def late_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_snapshots(_tables(spark, root).feed_snapshots)


def feed_request_health(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.feed_request_health(t.feed_requests, t.feed_snapshots)


def order_version_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_version_history(_valid(_tables(spark, root)))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.status_transitions(t.order_state, _valid(t), range_borders(t.feed_snapshots, "snapshot_id"))


def out_of_order_updates(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.out_of_order_updates(_valid(t), range_borders(t.feed_snapshots, "snapshot_id"))


def order_history(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.order_history(spark, t.feed_snapshots, t.order_state)


def customer_summary_history(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.customer_summary_history(spark, t.feed_snapshots, t.order_state)


def approx_heavy_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_heavy_customers(_valid(_tables(spark, root)))


def filter_feed(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return request_ops.filter_feed(t.feed_requests, t.order_state)


def feed_page(spark: SparkSession, root: str) -> DataFrame:
    """One page per request over the orders the feed delivered (latest version of each)."""
    t = _tables(spark, root)
    return request_ops.feed_page(t.feed_requests, _batch(t))


def land_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every request and land the answers as JSON lines; read the landing back."""
    t = _tables(spark, root)
    landing = new_run_folder(spark, "land_snapshots")
    responses = feed_api.fetch_feed(t.feed_requests, feed_api.RecordedFeed(t.feed_snapshots))
    feed_api.land_snapshots(responses, landing, batch_id=1)
    return feed_api.read_landed(spark, landing).select("snapshot_id", "body")


# --------------------------------------------------------------- order table


def partner_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.partner_summary(_tables(spark, root).order_state)


def payment_method_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_method_summary(_tables(spark, root).order_state)


def responsible_user_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.responsible_user_summary(_tables(spark, root).order_state)


def top_customers_by_completed_amount(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers_by_completed_amount(_tables(spark, root).order_state)


def daily_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_order_counts(_tables(spark, root).order_state)


def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_customers_daily(_tables(spark, root).order_state)


def approx_completed_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_completed_amount_quantiles(_tables(spark, root).order_state)


def customer_code_variants(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_code_variants(_tables(spark, root).order_state)


def unsafe_receipt_paths(spark: SparkSession, root: str) -> DataFrame:
    return reports.unsafe_receipt_paths(_tables(spark, root).order_state)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the order table and the ledger in parallel slices; rows and slices per table.

    The tables here are Parquet; ``sources.tables.read_jdbc_table`` reads the
    same tables from a SQL database with one task per slice.
    """
    parts = []
    for name in ("order_state", "receipt_ledger"):
        df = read_parquet_table(spark, root, name)
        per_slice = df.groupBy(F.spark_partition_id().alias("slice")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_slice.agg(
                F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_slices")
            ).select(F.lit(name).alias("table"), "n_rows", "n_slices")
        )
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------------- receipts


def pending_receipts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return receipt_ops.pending_receipts(t.order_state, t.receipt_ledger)


def retry_receipts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return receipt_ops.retry_receipts(t.order_state, t.download_failures)


def url_extension(spark: SparkSession, root: str) -> DataFrame:
    urls = pending_receipts(spark, root).select("document_url").distinct()
    return urls.select("document_url", receipt_fns.url_extension(F.col("document_url")).alias("extension"))


def receipt_path(spark: SparkSession, root: str) -> DataFrame:
    pending = pending_receipts(spark, root)
    path = receipt_fns.receipt_path(RECEIPT_BASE_DIR, F.col("customer_code"), F.col(ORDER_KEY), F.col("document_url"))
    return pending.select(ORDER_KEY, path.alias("receipt_path"))


def _cycle_one(t: Tables) -> DataFrame:
    work = receipt_ops.pending_receipts(t.order_state, t.receipt_ledger)
    return receipt_ops.fetch_receipts(work, receipt_ops.CapturedAnswers(t.receipt_responses), 1)


def fetch_receipts(spark: SparkSession, root: str) -> DataFrame:
    results = _cycle_one(_tables(spark, root))
    return results.select(ORDER_KEY, "outcome", "http_status", "content", "error")


def content_md5(spark: SparkSession, root: str) -> DataFrame:
    return reports.content_md5(_tables(spark, root).receipt_responses)


def track_failures(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return receipt_ops.track_failures(_cycle_one(t), t.download_failures)


def add_failures(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return receipt_ops.add_failures(t.download_failures, _cycle_one(t))


def clear_failures(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return receipt_ops.clear_failures(t.download_failures, _cycle_one(t))


def append_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    rows = receipt_ops.new_ledger_rows(_cycle_one(t), dt.datetime.now(), RECEIPT_BASE_DIR)
    return receipt_ops.append_ledger(t.receipt_ledger, rows)


def _store(run: str) -> ReceiptStore:
    return ReceiptStore(RECEIPT_BASE_DIR, root=f"{run}/files")


def write_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Store every fetched receipt of cycle 1 and report what was written."""
    t = _tables(spark, root)
    run = new_run_folder(spark, "write_receipts")
    out = f"{run}/written"
    _store(run).write(_cycle_one(t)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def scan_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Store the receipts of cycle 1, then read the whole folder tree back with checksums."""
    t = _tables(spark, root)
    run = new_run_folder(spark, "scan_receipts")
    store = _store(run)
    store.write(_cycle_one(t)).write.mode("overwrite").parquet(f"{run}/written")
    return store.scan(spark)


def receipt_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Collect a cycle of receipts, then re-hash the stored files against the whole ledger."""
    t = _tables(spark, root)
    run = new_run_folder(spark, "receipt_integrity_audit")
    store = _store(run)
    state = VersionedState(spark, f"{run}/state")
    receipt_plan.collect_receipts(
        spark, t.order_state, t.receipt_ledger, t.download_failures,
        receipt_ops.CapturedAnswers(t.receipt_responses), state, 1, store,
    )
    ledger = receipt_plan.ledger_after(t.receipt_ledger, state)
    return audit_receipts(ledger, store.scan(spark), store)


def collect_receipts(spark: SparkSession, root: str) -> DataFrame:
    """One receipt cycle: files written, ledger rows and failure set committed; return the rows added."""
    t = _tables(spark, root)
    run = new_run_folder(spark, "collect_receipts")
    state = VersionedState(spark, f"{run}/state")
    result = receipt_plan.collect_receipts(
        spark, t.order_state, t.receipt_ledger, t.download_failures,
        receipt_ops.CapturedAnswers(t.receipt_responses), state, 1, _store(run),
    )
    return result.ledger_added().select(ORDER_KEY, "transaction_id", "customer_code", "receipt_path", "md5_hash")


def settle_receipts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    run = new_run_folder(spark, "settle_receipts")
    state = VersionedState(spark, f"{run}/state")
    return receipt_plan.settle(
        spark, t.order_state, t.receipt_ledger, t.download_failures,
        receipt_ops.CapturedAnswers(t.receipt_responses), state, _store(run),
    )


def ingest_and_collect_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed (committing the order table first), then settle receipts for it."""
    t = _tables(spark, root)
    loaded = _ingest(spark, root)
    run = new_run_folder(spark, "ingest_and_collect_receipts")
    state = VersionedState(spark, f"{run}/state")
    return receipt_plan.settle(
        spark, loaded.orders(), t.receipt_ledger, t.download_failures,
        receipt_ops.CapturedAnswers(t.receipt_responses), state, _store(run),
    )


def stream_receipts(spark: SparkSession, root: str) -> DataFrame:
    return run_receipt_stream(spark, root)


def receipt_age_report(spark: SparkSession, root: str, now: str = "2024-05-15 00:00:00") -> DataFrame:
    """How long each customer's pending receipts have waited."""
    t = _tables(spark, root)
    return reports.receipt_age_report(t.order_state, t.receipt_ledger, now)


def pending_receipts_by_customer(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    pending = receipt_ops.pending_receipts(t.order_state, t.receipt_ledger)
    return reports.pending_receipts_by_customer(pending, t.download_failures)


def missing_url_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    pending = receipt_ops.pending_receipts(t.order_state, t.receipt_ledger)
    return reports.missing_url_orders(pending, t.download_failures)


def duplicate_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_ledger_entries(_tables(spark, root).receipt_ledger)


def orphan_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.orphan_ledger_entries(t.receipt_ledger, t.order_state)


def receipts_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.receipts_per_customer(_tables(spark, root).receipt_ledger)


def receipt_url_drift(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.receipt_url_drift(t.receipt_ledger, t.order_state)


def receipt_success_by_host(spark: SparkSession, root: str) -> DataFrame:
    return reports.receipt_success_by_host(_tables(spark, root).receipt_responses)


def monthly_customer_statement(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.monthly_customer_statement(t.order_state, t.receipt_ledger)


def repair_receipt_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ledger by one row per existing order; the others are set aside with their reason."""
    t = _tables(spark, root)
    state = VersionedState(spark, new_run_folder(spark, "repair_receipt_ledger"))
    return ledger_care.repair_ledger(spark, t.receipt_ledger, t.order_state, state, batch_id=1)


def reused_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Collect a cycle of receipts, then find documents that stand for several orders."""
    t = _tables(spark, root)
    collected = collect_receipts(spark, root).withColumn("added_at", F.lit(None).cast("timestamp_ntz"))
    return ledger_care.reused_receipts(spark, t.receipt_ledger.unionByName(collected))


def compact_feed_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the landed responses in two runs, each distinct record once; where each element is stored."""
    t = _tables(spark, root)
    archive = FeedArchive(spark, VersionedState(spark, new_run_folder(spark, "compact_feed_archive")))
    for half in range_borders(t.feed_snapshots, "snapshot_id", 2):
        archive.add(t.feed_snapshots.where(F.col("snapshot_id") <= half))
    archive.add(t.feed_snapshots)
    return archive.table("contents")


def missed_order_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers between known ones that no table and no landed response holds."""
    t = _tables(spark, root)
    known = feed_ops.explode_records(t.feed_snapshots).select(F.col("order_id").alias(ORDER_KEY), "snapshot_id")
    for table in (t.order_state, t.order_deletes, t.receipt_ledger):
        known = known.unionByName(table.select(ORDER_KEY), allowMissingColumns=True)
    path = f"{new_run_folder(spark, 'missed_order_ranges')}/numbers"
    reports.order_numbers(known).write.parquet(path)
    numbers = spark.read.parquet(path)
    return reports.missed_order_ranges(numbers, range_borders(numbers, "number"))


def feed_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    return feed_profile.feed_schema_profile(spark, _tables(spark, root).feed_snapshots)


def order_field_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.order_field_changes(t.order_state, _batch(t))


def feed_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    return reports.feed_key_overlap(_valid(_tables(spark, root)))
