"""What orders and customers looked like after each landed response.

Loading overwrites old values; these jobs rebuild them from the landed responses, in a
fixed number of steps however many responses there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.orders import completed_amount, completed_count
from ledgerline.operators import feed as feed_ops
from ledgerline.operators.scans import neighbours, range_borders
from ledgerline.plans.ingest import Scratch
from ledgerline.schemas import CUSTOMER_COLUMNS, MONEY, MONEY_SUM, ORDER_COLUMNS, ORDER_KEY, ORDER_VALUE_COLUMNS
from ledgerline.session import apply_feed_settings, new_run_folder

# What the customer measures depend on.
MEASURED_COLUMNS = ["customer_code", "status", "created_at", "updated_at", "payment_amount"]


def order_versions(orders: DataFrame, records: DataFrame, columns: list[str], borders: list[int]) -> DataFrame:
    """Stored orders and arriving records without those that repeat the one before.

    ``columns`` decide whether two versions differ. Returns the key, ``columns``,
    ``snapshot_id`` and ``pos`` (NULL for a stored order).
    """
    stored = orders.select(
        F.lit(None).cast("long").alias("snapshot_id"), F.lit(None).cast("int").alias("pos"), ORDER_KEY, *columns
    )
    arrived = stored.unionByName(records.select("snapshot_id", "pos", ORDER_KEY, *columns))
    # A digest is carried from row to row, not the values. JSON leaves NULLs out, so they equal only each other.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
    compared = neighbours(arrived.withColumn("_digest", digest), ORDER_KEY, F.col("_digest"), borders)
    is_new = F.col("previous").isNull() | (F.col("previous.v") != F.col("_digest"))
    return compared.where(is_new).select("snapshot_id", "pos", ORDER_KEY, *columns)


def order_history(spark: SparkSession, snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Every version of every order and the responses it held between.

    ``version`` counts from 1 per key. ``from_snapshot_id`` and ``from_pos`` name the
    record that brought it, NULL for the stored order; ``to_snapshot_id`` is where the next
    version came, NULL for the current one. A value that returns is a new version.
    """
    apply_feed_settings(spark)
    path = f"{new_run_folder(spark, 'order_history')}/versions"
    borders = range_borders(snapshots, "snapshot_id")
    with Scratch(spark) as scratch:
        records = scratch.keep(feed_ops.flatten_orders(feed_ops.feed_records(snapshots)), "records")
        versions = scratch.keep(order_versions(orders, records, ORDER_VALUE_COLUMNS, borders), "versions")
        numbered = neighbours(versions, ORDER_KEY, F.col("snapshot_id"), borders)
        numbered.select(
            F.col("place").cast("int").alias("version"),
            F.col("snapshot_id").alias("from_snapshot_id"),
            F.col("pos").alias("from_pos"),
            F.col("following.v").alias("to_snapshot_id"),
            *ORDER_COLUMNS,
        ).write.parquet(path)
    return spark.read.parquet(path)


def numbered_batches(snapshots: DataFrame, borders: list[int]) -> DataFrame:
    """``snapshot_id`` and number (``batch``, from 1) of every response that can be loaded."""
    loadable = feed_ops.read_snapshots(snapshots).where("loadable").select("snapshot_id")
    placed = neighbours(loadable.withColumn("_all", F.lit(0)), "_all", F.lit(0), borders, ["snapshot_id"])
    return placed.select("snapshot_id", F.col("place").alias("batch"))


def _spans(start: Column, end: Column, levels: int) -> Column:
    """The fewest aligned spans that together are ``start`` up to, not including, ``end``.

    A span of level n holds 2**n batches and has a ``number`` on its level.
    """
    spans = []
    for level in range(levels + 1):
        first = F.shiftright(start + (2**level - 1), level)
        stop = F.shiftright(end, level)
        open_left = (first < stop) & (first % 2 == 1)
        open_right = (first < stop) & (stop % 2 == 1)
        if level == levels:  # the span of all batches has no neighbour
            open_left, open_right = first < stop, F.lit(False)
        spans.append(F.when(open_left, F.struct(F.lit(level).alias("level"), first.alias("number"))))
        spans.append(F.when(open_right, F.struct(F.lit(level).alias("level"), (stop - 1).alias("number"))))
    return F.array_compact(F.array(*spans))


def customer_summary_history(spark: SparkSession, snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """The customer summary of the stored orders, and every row that a response changed.

    Each loadable response is a batch. An order's version counts for its customer from
    the batch that brought it until the batch that replaced it. That time is cut into
    aligned spans, and orders are summed up once per customer and span. The summary after
    a batch combines the spans around it, one per level: nothing has to be taken back out
    of a minimum or maximum, and a customer with very many orders is spread over spans.
    """
    apply_feed_settings(spark)
    path = f"{new_run_folder(spark, 'customer_summary_history')}/summaries"
    borders = range_borders(snapshots, "snapshot_id")
    with Scratch(spark) as scratch:
        records = scratch.keep(
            feed_ops.flatten_orders(feed_ops.feed_records(snapshots)).select("snapshot_id", "pos", ORDER_KEY, *MEASURED_COLUMNS),
            "records",
        )
        batches = scratch.keep(numbered_batches(snapshots, borders), "batches")
        levels = max(1, (batches.count() + 1).bit_length())
        # Of a key that a response repeats, the last record counts.
        last = F.max(F.struct("pos", *MEASURED_COLUMNS)).alias("last")
        records = records.groupBy(ORDER_KEY, "snapshot_id").agg(last).select(ORDER_KEY, "snapshot_id", "last.*")
        versions = scratch.keep(order_versions(orders, records, MEASURED_COLUMNS, borders), "versions")
        batch_of = batches.select(F.col("snapshot_id").alias("from_id"), F.col("batch").alias("start"))
        end_of = batches.select(F.col("snapshot_id").alias("to_id"), F.col("batch").alias("end"))
        held = (
            neighbours(versions, ORDER_KEY, F.col("snapshot_id"), borders)
            .withColumn("to_id", F.col("following.v"))
            .join(batch_of, F.col("snapshot_id") == F.col("from_id"), "left")
            .join(end_of, "to_id", "left")
            .select(*MEASURED_COLUMNS, F.coalesce("start", F.lit(0)).alias("start"), "end")
        )
        held = scratch.keep(held, "held")
        # A code may be NULL; in a struct it joins and groups like any other.
        customer = F.struct("customer_code").alias("customer")
        spans = _spans(F.col("start"), F.coalesce("end", F.lit(2**levels)), levels)
        sums = held.select("*", F.explode(spans).alias("span")).groupBy(customer, "span").agg(
            completed_count().alias("completed_orders"),
            F.count("*").alias("total_orders"),
            F.max(F.when(F.col("status") == 1, F.col("updated_at"))).alias("lastcompleted_order"),
            F.max("created_at").alias("last_order"),
            F.min(completed_amount()).alias("minamount"),
            F.max(completed_amount()).alias("maxamount"),
            F.sum(completed_amount()).cast(MONEY_SUM).alias("amount"),
            F.count(completed_amount()).alias("n_amounts"),
        )
        touched = held.select(customer, F.explode(F.array_compact(F.array("start", "end"))).alias("batch")).distinct()
        around = F.transform(
            F.sequence(F.lit(0), F.lit(levels)),
            lambda level: F.struct(level.alias("level"), F.call_function("shiftright", F.col("batch"), level).alias("number")),
        )
        added, largest = ["completed_orders", "total_orders", "n_amounts"], ["lastcompleted_order", "last_order", "maxamount"]
        summaries = (
            touched.select("customer", "batch", F.explode(around).alias("span"))
            .join(sums, ["customer", "span"], "left")
            .groupBy("customer", "batch")
            .agg(
                *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in added],
                *[F.max(c).alias(c) for c in largest],
                F.min("minamount").alias("minamount"),
                F.sum("amount").cast(MONEY_SUM).alias("amount"),
            )
        )
        summaries = scratch.keep(summaries, "summaries")
        measures = [c for c in summaries.columns if c not in ("customer", "batch")]
        customer_borders = range_borders(summaries, "batch")
        compared = neighbours(summaries, "customer", F.struct(*measures), customer_borders, ["batch"])
        changed = compared.where(F.col("previous").isNull() | _differs(F.col("previous.v"), measures))
        changed.join(batches, "batch", "left").select(
            "snapshot_id",
            "customer.customer_code",
            *[F.col(c).cast("long").alias(c) for c in ("completed_orders", "total_orders")],
            "lastcompleted_order",
            "last_order",
            *[F.col(c).cast(MONEY).alias(c) for c in ("minamount", "maxamount")],
            F.try_divide(F.col("amount").cast("double"), F.col("n_amounts").cast("double")).alias("avgamount"),
        ).select("snapshot_id", *CUSTOMER_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def _differs(before: Column, measures: list[str]) -> Column:
    """Whether a customer's measures changed; means are compared exactly, as fractions."""
    same = F.lit(True)
    for name in measures:
        if name not in ("amount", "n_amounts"):
            same &= before[name].eqNullSafe(F.col(name))
    mean = lambda amount, count: amount.cast("decimal(28,2)") * count.cast("decimal(10,0)")
    crossed = mean(before["amount"], F.col("n_amounts")).eqNullSafe(mean(F.col("amount"), before["n_amounts"]))
    return ~(same & crossed)
