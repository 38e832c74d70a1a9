"""Receipt collection alongside the order stream.

Every micro-batch of orders is followed by a receipt cycle over the order table as it
then is. When nothing lands, cycles go on by themselves, so failed downloads keep being
retried. Cycles are committed one by one (see ``plans.receipts.ReceiptCollector``).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import receipts as receipt_ops
from ledgerline.plans import ingest as ingest_plan
from ledgerline.plans.receipts import ReceiptCollector
from ledgerline.plans.state import VersionedState
from ledgerline.session import new_run_folder
from ledgerline.sources.receipt_files import ReceiptStore
from ledgerline.sources.tables import read_parquet_table, table_path
from ledgerline.streaming.order_feed import OrderStreamRun, start_order_stream


def collect_while_loading(
    spark: SparkSession,
    source: str,
    orders: VersionedState,
    collector: ReceiptCollector,
    checkpoint: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    pause: float = 0.0,
    keep_running: bool = False,
) -> DataFrame:
    """Load what lands under ``source`` and collect receipts in between.

    Looks for new responses every ``pause`` seconds; without any, a cycle retries what
    is left. Ends when all is read and another cycle could store nothing, unless
    ``keep_running``. Returns the state of every order that had no receipt at first.
    """
    current = OrderStreamRun(orders)
    while True:
        version = orders.latest()
        start_order_stream(
            spark, source, orders, checkpoint, max_files_per_trigger=max_files_per_trigger, file_format=file_format,
            after_load=lambda _: collector.run(current.final_orders()),
        ).awaitTermination()
        if orders.latest() == version:
            if not keep_running and collector.is_settled(current.final_orders()):
                return collector.report(current.final_orders())
            collector.run(current.final_orders())
        time.sleep(pause)


def run_receipt_stream(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    base_dir: str = receipt_ops.DEFAULT_BASE_DIR,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load the feed under ``source`` (default: the feed table under ``root``) and settle all receipts.

    Starting again with the same ``run_dir`` goes on where the last run stopped.
    """
    run = run_dir or new_run_folder(spark, "stream_receipts")
    orders = VersionedState(spark, f"{run}/orders")
    ingest_plan.bootstrap(spark, orders, orders_path=table_path(root, "order_state"))
    collector = ReceiptCollector(
        spark,
        read_parquet_table(spark, root, "receipt_ledger"),
        read_parquet_table(spark, root, "download_failures"),
        receipt_ops.CapturedAnswers(read_parquet_table(spark, root, "receipt_responses")),
        VersionedState(spark, f"{run}/receipts"),
        ReceiptStore(base_dir, root=f"{run}/files"),
    )
    return collect_while_loading(
        spark, source or table_path(root, "feed_snapshots"), orders, collector, f"{run}/checkpoint",
        max_files_per_trigger=max_files_per_trigger,
    )
