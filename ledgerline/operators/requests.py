"""What each feed request body asks the order API for: its filter and its page.

A request has a ``filter`` map (order column -> required exact text; a NULL or
empty value means no condition), a ``sort`` map (column -> descending) and a
``limit`` struct ``(last_id, max_results, descending)`` where ``last_id`` 0
means no cursor.

Matching orders to requests is an equi-join on ``(column, value)`` between the
orders, unpivoted to the filtered columns, and the filter entries. A request
without conditions holds the single match-all entry ``("*", "*")`` that every
order carries, so both cases share the same join. The entries come from the
request table, which is small; they are broadcast only after their count is
checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.scans import top_k_per_group
from ledgerline.schemas import ORDER_COLUMNS, ORDER_KEY

MATCH_ALL = "*"
# Largest number of filter entries sent to every task as a broadcast.
MAX_BROADCAST_ENTRIES = 100_000


def filter_entries(requests: DataFrame) -> DataFrame:
    """``(request_id, column, value, n_conditions)``, with the match-all entry for unfiltered requests."""
    entries = requests.select("request_id", F.explode_outer("filter").alias("column", "value"))
    effective = entries.where(F.col("value").isNotNull() & (F.col("value") != ""))
    counts = effective.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_conditions"))
    unfiltered = requests.select("request_id").join(counts, "request_id", "left_anti").select(
        "request_id", F.lit(MATCH_ALL).alias("column"), F.lit(MATCH_ALL).alias("value"),
        F.lit(1).cast("long").alias("n_conditions"),
    )
    return effective.join(counts, "request_id").unionByName(unfiltered)


def _checked_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ENTRIES else df


def filter_feed(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """``(request_id, partner_order_id)`` for every order each request's filter admits."""
    entries = filter_entries(requests)
    columns = [
        r["column"] for r in entries.select("column").distinct().collect() if r["column"] in ORDER_COLUMNS
    ]
    # One pass over the orders: each order yields the match-all pair and one
    # (column, value) pair per filtered column.
    pairs = F.array(
        F.struct(F.lit(MATCH_ALL).alias("column"), F.lit(MATCH_ALL).alias("value")),
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns],
    )
    unpivoted = (
        orders.select(ORDER_KEY, F.explode(pairs).alias("_pair"))
        .select(ORDER_KEY, "_pair.column", "_pair.value")
        .where(F.col("value").isNotNull())
    )
    hits = unpivoted.join(_checked_broadcast(entries), ["column", "value"])
    matched = hits.groupBy("request_id", ORDER_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.first("n_conditions").alias("n_conditions")
    )
    return matched.where(F.col("n") == F.col("n_conditions")).select(F.col("request_id").cast("int"), ORDER_KEY)


def feed_page(requests: DataFrame, orders: DataFrame, salts: int | None = None) -> DataFrame:
    """One ordered page per request: filter, cursor, sort keys and page size applied.

    Orders are ranked by the request's sort columns that exist in the order
    table (a true value sorts descending), then by the numeric order id in the
    ``limit.descending`` direction. A non-zero ``last_id`` keeps ids past the
    cursor and applies only when no sort column is given. Each page keeps
    ``max_results`` rows; ranking uses a salted two-step top-k, so a request
    matching every order never puts them all in one task.
    """
    matched = filter_feed(requests, orders)
    sort_keys = [
        r["key"] for r in requests.select(F.explode("sort").alias("key", "desc")).select("key").distinct().collect()
        if r["key"] in ORDER_COLUMNS
    ]
    spec = requests.select(
        F.col("request_id").cast("int").alias("request_id"),
        F.col("limit.last_id").alias("last_id"),
        F.col("limit.max_results").alias("max_results"),
        F.coalesce(F.col("limit.descending"), F.lit(True)).alias("descending"),
        *[F.col("sort")[k].alias(f"_sort_{i}") for i, k in enumerate(sort_keys)],
    )
    n_sort = F.lit(0)
    for i in range(len(sort_keys)):
        n_sort = n_sort + F.col(f"_sort_{i}").isNotNull().cast("int")
    spec = spec.withColumn("_n_sort", n_sort)
    rows = matched.join(_checked_broadcast(spec), "request_id").join(orders, ORDER_KEY)
    order_id = F.col(ORDER_KEY).try_cast("decimal(38,0)")
    rows = rows.withColumn("_id", order_id)
    cursor_on = (F.col("_n_sort") == 0) & (F.coalesce(F.col("last_id"), F.lit(0)) != 0)
    past_cursor = F.when(F.col("descending"), F.col("_id") < F.col("last_id")).otherwise(F.col("_id") > F.col("last_id"))
    rows = rows.where(~cursor_on | F.coalesce(past_cursor, F.lit(False)))

    order_cols = []
    for i, k in enumerate(sort_keys):
        # A sort key the request does not name is NULL for all its rows, so it ties.
        flag = F.col(f"_sort_{i}")
        order_cols.append(F.when(flag, F.col(k)).desc_nulls_last())
        order_cols.append(F.when(~flag, F.col(k)).asc_nulls_last())
    order_cols.append(F.when(F.col("descending"), F.col("_id")).desc_nulls_last())
    order_cols.append(F.when(~F.col("descending"), F.col("_id")).asc_nulls_last())
    order_cols.append(F.col(ORDER_KEY).asc())
    page = top_k_per_group(rows, "request_id", order_cols, "max_results", ORDER_KEY, salts)
    return page.select(
        "request_id", F.col("rank").cast("int").alias("rank"), ORDER_KEY, "customer_code", "status",
        "payment_method_id", "updated_at",
    )
