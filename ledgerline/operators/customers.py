"""Per-customer order measures and their incremental maintenance.

A customer row holds seven measures over that customer's orders (see
``customer_summary``). When orders change, only the customers that held or now
hold a changed order are recomputed; the rest of the table is carried over.
Customers are matched null-safely and as exact text: orders without a customer
form one row with ``customer_code`` NULL.

Recomputing a customer first narrows the orders to the touched codes with a
semi-join and then aggregates with map-side partial aggregation, so a customer
holding a large share of all orders is still combined in parallel. Adaptive
execution turns the semi-join into a broadcast only when the set of touched
codes proves small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.orders import amount_mean, completed_amount, completed_count, is_completed
from ledgerline.schemas import CUSTOMER_COLUMNS, MONEY

CODE = "customer_code"
MEASURES = [c for c in CUSTOMER_COLUMNS if c != CODE]

# DuckDB SQL computing the summary over a view ``order_state``.
CUSTOMER_SUMMARY_SQL = """
SELECT customer_code,
       CAST(COUNT(CASE WHEN status = 1 THEN 1 END) AS BIGINT) AS completed_orders,
       CAST(COUNT(*) AS BIGINT) AS total_orders,
       MAX(CASE WHEN status = 1 THEN updated_at END) AS lastcompleted_order,
       MAX(created_at) AS last_order,
       MIN(CASE WHEN status = 1 THEN payment_amount END) AS minamount,
       MAX(CASE WHEN status = 1 THEN payment_amount END) AS maxamount,
       CAST(SUM(CASE WHEN status = 1 THEN payment_amount END) AS DOUBLE)
         / NULLIF(COUNT(CASE WHEN status = 1 THEN payment_amount END), 0) AS avgamount
FROM order_state
GROUP BY customer_code
"""


def completed_orders() -> Column:
    """Number of completed orders; 0 when there are none."""
    return completed_count().cast("long").alias("completed_orders")


def total_orders() -> Column:
    """Number of orders of any status."""
    return F.count(F.lit(1)).cast("long").alias("total_orders")


def lastcompleted_order() -> Column:
    """Latest updated_at among completed orders."""
    return F.max(F.when(is_completed(), F.col("updated_at"))).alias("lastcompleted_order")


def last_order() -> Column:
    """Latest created_at among all orders."""
    return F.max("created_at").alias("last_order")


def minamount() -> Column:
    """Smallest non-NULL amount of a completed order."""
    return F.min(completed_amount()).cast(MONEY).alias("minamount")


def maxamount() -> Column:
    """Largest non-NULL amount of a completed order."""
    return F.max(completed_amount()).cast(MONEY).alias("maxamount")


def avgamount() -> Column:
    """Mean of the non-NULL completed amounts; NULL amounts leave the divisor."""
    return amount_mean(completed_amount()).alias("avgamount")


def customer_measures() -> list[Column]:
    """The seven measures as aggregate expressions, in table order."""
    return [
        completed_orders(), total_orders(), lastcompleted_order(), last_order(),
        minamount(), maxamount(), avgamount(),
    ]


def customer_summary(orders: DataFrame) -> DataFrame:
    """One row per customer_code with completed/total counts, latest dates and amounts.

    completed_orders and total_orders count completed (status 1) and all
    orders; lastcompleted_order is the latest updated_at of a completed order;
    last_order the latest created_at of any order; minamount, maxamount and
    avgamount range over the non-NULL amounts of completed orders, so NULL
    amounts leave the divisor of the mean.
    """
    return orders.groupBy(CODE).agg(*customer_measures())


def _null_safe_semi(left: DataFrame, codes: DataFrame, how: str = "left_semi") -> DataFrame:
    cond = left[CODE].eqNullSafe(codes[CODE])
    return left.join(codes, cond, how)


def empty_customers(codes: DataFrame) -> DataFrame:
    """Rows with zero counts and NULL measures for the given codes."""
    return codes.select(
        CODE,
        F.lit(0).cast("long").alias("completed_orders"),
        F.lit(0).cast("long").alias("total_orders"),
        F.lit(None).cast("timestamp_ntz").alias("lastcompleted_order"),
        F.lit(None).cast("timestamp_ntz").alias("last_order"),
        F.lit(None).cast(MONEY).alias("minamount"),
        F.lit(None).cast(MONEY).alias("maxamount"),
        F.lit(None).cast("double").alias("avgamount"),
    )


def recompute_customers(orders: DataFrame, codes: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Measures of ``codes`` over ``orders``.

    A code without orders gets a zero row when ``keep_empty`` is set, else no row.
    """
    codes = codes.select(CODE).distinct()
    fresh = customer_summary(_null_safe_semi(orders, codes))
    if not keep_empty:
        return fresh
    missing = _null_safe_semi(codes, fresh.select(CODE), "left_anti")
    return fresh.unionByName(empty_customers(missing))


def refresh_customers(customers: DataFrame, orders: DataFrame, codes: DataFrame, keep_empty: bool = True) -> DataFrame:
    """The customer table with the rows of ``codes`` recomputed over ``orders``.

    Codes not yet in ``customers`` are added; a touched customer left without
    orders keeps a zero row (``keep_empty``); every other row is carried over.
    """
    codes = codes.select(CODE).distinct()
    kept = _null_safe_semi(customers.select(*CUSTOMER_COLUMNS), codes, "left_anti")
    return kept.unionByName(recompute_customers(orders, codes, keep_empty))


def upsert_customers(customers: DataFrame, orders_after: DataFrame, inserted: DataFrame) -> DataFrame:
    """After inserts: recompute the customers of inserted orders, adding unseen ones."""
    return refresh_customers(customers, orders_after, inserted.select(CODE), keep_empty=False)


def update_customers(customers: DataFrame, orders_after: DataFrame, updated: DataFrame) -> DataFrame:
    """After updates, as a row-level update trigger would leave the table.

    Only customers that already have a row and equal the new customer_code of
    an updated order are recomputed; no row is added, so the previous customer
    of a moved order stays stale and an unseen new customer gets no row.
    """
    codes = _null_safe_semi(updated.select(CODE).distinct(), customers.select(CODE))
    return refresh_customers(customers, orders_after, codes, keep_empty=False)


def moved_codes(changes: DataFrame) -> DataFrame:
    """Old and new customer codes of inserted or changed orders (a ``diff_orders`` result)."""
    touched = changes.where(F.col("change") != "unchanged")
    old = touched.where(F.col("change") == "changed").select(F.col("old_customer").alias(CODE))
    new = touched.select(F.col("new_customer").alias(CODE))
    return old.unionByName(new).distinct()


def maintain_customers(customers: DataFrame, orders_after: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep the summary in step with a batch: refresh old and new customers of every change."""
    return refresh_customers(customers, orders_after, moved_codes(changes), keep_empty=True)


def delete_customers(customers: DataFrame, orders: DataFrame, remaining: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Refresh the customers whose orders were deleted; emptied customers keep a zero row."""
    codes = orders.join(deleted_keys.select("partner_order_id").distinct(), "partner_order_id", "left_semi").select(CODE)
    return refresh_customers(customers, remaining, codes, keep_empty=True)


def customer_reconciliation(stored: DataFrame, fresh: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Rows where a maintained summary disagrees with a full recompute.

    kind is ``missing`` (only in fresh), ``extra`` (only in stored) or
    ``stale`` (some measure differs; two NULLs are equal and avgamount
    compares within ``rel_tol``).
    """
    s = stored.alias("s")
    f = fresh.alias("f")
    joined = s.join(f, F.col(f"s.{CODE}").eqNullSafe(F.col(f"f.{CODE}")), "full_outer")
    in_s = F.col("s.total_orders").isNotNull()
    in_f = F.col("f.total_orders").isNotNull()
    differs = F.lit(False)
    for m in MEASURES:
        if m == "avgamount":
            a, b = F.col("s.avgamount"), F.col("f.avgamount")
            close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
            differs = differs | ~F.coalesce(a.eqNullSafe(b) | close, F.lit(False))
        else:
            differs = differs | ~F.col(f"s.{m}").eqNullSafe(F.col(f"f.{m}"))
    kind = (
        F.when(~in_s, F.lit("missing"))
        .when(~in_f, F.lit("extra"))
        .when(differs, F.lit("stale"))
    )
    return joined.select(
        F.coalesce(F.col(f"s.{CODE}"), F.col(f"f.{CODE}")).alias(CODE),
        kind.alias("kind"),
        F.col("s.total_orders").alias("stored_total"),
        F.col("f.total_orders").alias("fresh_total"),
    ).where(F.col("kind").isNotNull())
