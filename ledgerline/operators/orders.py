"""Merging a batch of feed records into the current-state order table.

Records carry their arrival pair ``(snapshot_id, pos)``; for each key the last
arriving valid record wins, even when its ``updated_at`` is older, and its NULLs
overwrite stored values. Keys compare as exact text.

Per-key reductions are aggregations, not windows: Spark combines them on the
map side before the shuffle, so an order delivered in thousands of responses
costs one partial row per input partition rather than one task holding them
all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import ORDER_COLUMNS, ORDER_KEY, ORDER_VALUE_COLUMNS


def _arrival() -> Column:
    return F.struct(F.col("snapshot_id"), F.col("pos"))


def stored_for(orders: DataFrame, keyed: DataFrame) -> DataFrame:
    """The stored rows whose key occurs in ``keyed``.

    A semi-join whose small side is the batch: adaptive execution broadcasts
    it when it is small, so the stored table is filtered where it is read
    instead of being shuffled whole to meet a batch a fraction of its size.
    """
    return orders.join(keyed.select(ORDER_KEY), ORDER_KEY, "left_semi")


def latest_per_order(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The last arriving record of each key: ``(partner_order_id, snapshot_id, pos, *columns)``.

    ``records`` are valid flat records. ``max`` over a struct led by the
    arrival pair picks the whole latest row in one aggregation.
    """
    columns = [c for c in (ORDER_VALUE_COLUMNS if columns is None else columns) if c != ORDER_KEY]
    latest = F.max(F.struct(F.col("snapshot_id"), F.col("pos"), *[F.col(c) for c in columns])).alias("latest")
    return records.groupBy(ORDER_KEY).agg(latest).select(
        ORDER_KEY, "latest.snapshot_id", "latest.pos", *[F.col(f"latest.{c}").alias(c) for c in columns]
    )


def latest_batch(records: DataFrame) -> DataFrame:
    """Latest record per key with all 23 order columns, in table order."""
    return latest_per_order(records).select(*ORDER_COLUMNS)


def first_arrivals(records: DataFrame) -> DataFrame:
    """``(partner_order_id, first_arrival)`` with the earliest arrival pair of each key."""
    return records.groupBy(ORDER_KEY).agg(F.min(_arrival()).alias("first_arrival"))


def classify_orders(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Mark each record ``insert`` or ``update``.

    ``update`` when the key is stored in ``orders`` or arrived earlier in the
    batch; so every new key has exactly one insert, its first arrival.
    """
    first = first_arrivals(records)
    stored = stored_for(orders.select(ORDER_KEY), first).withColumn("stored", F.lit(True))
    marked = records.join(first.join(stored, ORDER_KEY, "left"), ORDER_KEY, "left")
    is_insert = F.col("stored").isNull() & (_arrival() == F.col("first_arrival"))
    return marked.select(
        "snapshot_id", "pos", ORDER_KEY,
        F.when(is_insert, F.lit("insert")).otherwise(F.lit("update")).alias("action"),
    )


def load_counts(orders: DataFrame, records: DataFrame) -> DataFrame:
    """``(added, updated)``: inserted and matched records, as the loader reports them.

    Every matched record counts as updated, also when nothing changed and when
    a key repeats within the batch. Computed from per-key counts so no row
    needs its own arrival rank.
    """
    per_key = records.groupBy(ORDER_KEY).agg(F.count(F.lit(1)).alias("n"))
    stored = stored_for(orders.select(ORDER_KEY), per_key).withColumn("stored", F.lit(True))
    marked = per_key.join(stored, ORDER_KEY, "left")
    return marked.agg(
        F.count(F.when(F.col("stored").isNull(), F.lit(1))).cast("long").alias("added"),
        F.coalesce(F.sum(F.when(F.col("stored").isNull(), F.col("n") - 1).otherwise(F.col("n"))), F.lit(0))
        .cast("long").alias("updated"),
    )


def insert_new_orders(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """``orders`` plus the batch rows whose keys it lacks; stored rows stay as they are."""
    new = batch.select(*ORDER_COLUMNS).join(orders.select(ORDER_KEY), ORDER_KEY, "left_anti")
    return orders.select(*ORDER_COLUMNS).unionByName(new)


def upsert_orders(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace matched orders with the batch version (NULLs included) and add new ones.

    ``batch`` holds one row per key (see ``latest_batch``). Orders absent from
    the batch stay. Applying the same batch twice gives the same table.
    """
    kept = orders.select(*ORDER_COLUMNS).join(batch.select(ORDER_KEY), ORDER_KEY, "left_anti")
    return kept.unionByName(batch.select(*ORDER_COLUMNS))


def rows_differ(columns: list[str], left: str = "old", right: str = "new") -> Column:
    """True when any column differs, two NULLs counting as equal."""
    same = reduce(
        lambda acc, c: acc & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")),
        columns,
        F.lit(True),
    )
    return ~same


def diff_orders(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Label each batch key ``insert``, ``changed`` or ``unchanged`` with its old and new customer."""
    old = stored_for(orders, batch)
    joined = batch.alias("new").join(old.alias("old"), F.col(f"new.{ORDER_KEY}") == F.col(f"old.{ORDER_KEY}"), "left")
    change = (
        F.when(F.col(f"old.{ORDER_KEY}").isNull(), F.lit("insert"))
        .when(rows_differ(ORDER_VALUE_COLUMNS), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        F.col(f"new.{ORDER_KEY}").alias(ORDER_KEY),
        change.alias("change"),
        F.col("old.customer_code").alias("old_customer"),
        F.col("new.customer_code").alias("new_customer"),
    )


def customer_moves(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored orders whose customer code the batch changes (NULLs equal only to each other)."""
    joined = batch.alias("new").join(stored_for(orders, batch).alias("old"), ORDER_KEY, "inner")
    return joined.where(~F.col("old.customer_code").eqNullSafe(F.col("new.customer_code"))).select(
        ORDER_KEY,
        F.col("old.customer_code").alias("old_customer"),
        F.col("new.customer_code").alias("new_customer"),
    )


def delete_keys(orders: DataFrame, deletes: DataFrame) -> DataFrame:
    """``orders`` without the deleted keys; unknown and repeated deletions do nothing."""
    return orders.join(deletes.select(ORDER_KEY), ORDER_KEY, "left_anti")
