"""Keeping the receipt ledger clean, and what its checksums tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.ingest import Scratch
from ledgerline.plans.state import VersionedState
from ledgerline.schemas import LEDGER_COLUMNS, ORDER_KEY
from ledgerline.session import new_run_folder

# Ledger times are compared by how long they lie before this one.
_END_OF_TIME = "9999-12-31 23:59:59"


def repair_ledger(
    spark: SparkSession, ledger: DataFrame, orders: DataFrame, state: VersionedState, batch_id: int
) -> DataFrame:
    """Cut the ledger down to one row per existing order; return the new ledger.

    The row with the latest ``added_at`` stays, as its download overwrote the file. Among
    equals, one with a checksum goes first, then the smallest path, checksum, transaction
    and customer, NULLs last. Every other row is ``set_aside`` with its reason, ``orphan``
    or ``repeat``. Both tables are one commit, and together they are the old ledger. A
    clean ledger is left alone, without a commit.
    """
    if state.is_committed(batch_id):
        return state.read("ledger", batch_id)
    age = F.lit(_END_OF_TIME).cast("timestamp_ntz") - F.col("added_at")
    texts = ["receipt_path", "md5_hash", "transaction_id", "customer_code"]
    nulls_last = [column for name in texts for column in (F.col(name).isNull(), F.col(name))]
    rank = F.struct(
        *[column.alias(f"r{at}") for at, column in enumerate([age.isNull(), age, F.col("md5_hash").isNull(), *nulls_last])]
    )
    with Scratch(spark) as scratch:
        # Equal rows are counted, so that copies of the kept row can be told from it.
        counted = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count("*").cast("int").alias("copies"))
        keys = orders.select(ORDER_KEY).distinct().withColumn("ordered", F.lit(True))
        rows = scratch.keep(counted.join(keys, ORDER_KEY, "left").withColumn("rank", rank), "rows")
        best = scratch.keep(rows.where("ordered").groupBy(ORDER_KEY).agg(F.min("rank").alias("best")), "best")
        marked = rows.join(best, ORDER_KEY, "left")
        kept = F.col("best").isNotNull() & F.col("rank").eqNullSafe(F.col("best"))
        left_over = F.col("copies") - F.when(kept, 1).otherwise(0)
        aside = marked.where(left_over > 0).select(
            *LEDGER_COLUMNS,
            F.explode(F.array_repeat(F.when(F.col("ordered"), "repeat").otherwise("orphan"), left_over)).alias("reason"),
        )
        if aside.isEmpty():
            return ledger.select(*LEDGER_COLUMNS)
        state.commit(batch_id, {"set_aside": aside, "ledger": marked.where(kept).select(*LEDGER_COLUMNS)})
    return state.read("ledger", batch_id)


def reused_receipts(spark: SparkSession, ledger: DataFrame) -> DataFrame:
    """Orders whose receipt has the same checksum as that of another order.

    ``n_orders`` and ``n_customers`` count what shares the checksum, no customer counting
    as one. Repeats are removed before anything is counted per checksum, and both sides
    of the last join are stored tables: one very common file, such as an empty one, can
    then be split over tasks.
    """
    path = f"{new_run_folder(spark, 'reused_receipts')}/reused"
    hashed = ledger.where(F.col("md5_hash").isNotNull())
    with Scratch(spark) as scratch:
        pairs = scratch.keep(hashed.select("md5_hash", ORDER_KEY).distinct(), "orders")
        per_file = pairs.groupBy("md5_hash").agg(F.count("*").alias("n_orders")).where("n_orders > 1")
        customers = hashed.select("md5_hash", "customer_code").distinct().groupBy("md5_hash").agg(
            F.count("*").alias("n_customers")
        )
        reused = scratch.keep(per_file.join(customers, "md5_hash"), "files")
        pairs.join(reused, "md5_hash").select("md5_hash", ORDER_KEY, "n_orders", "n_customers").write.parquet(path)
    return spark.read.parquet(path)
