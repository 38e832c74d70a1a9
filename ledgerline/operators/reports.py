"""Reports over the order table, the feed and the receipt ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.orders import amount_mean, amount_sum, completed_amount, completed_count, is_completed
from ledgerline.functions.receipts import is_unsafe_name, stored_extension, url_extension, url_host
from ledgerline.operators import feed as feed_ops
from ledgerline.operators.orders import stored_for
from ledgerline.operators.scans import max_before, neighbours, previous_by_key
from ledgerline.schemas import MONEY, ORDER_KEY, ORDER_VALUE_COLUMNS


# ---------------------------------------------------------------- order table


def group_summary(orders: DataFrame, key: str) -> DataFrame:
    """Order counts and completed amounts per value of ``key`` (NULL is one group)."""
    amount = completed_amount()
    return orders.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        completed_count().cast("long").alias("completed_orders"),
        amount_sum(amount).alias("completed_amount"),
        amount_mean(amount).alias("avgamount"),
    )


def partner_summary(orders: DataFrame) -> DataFrame:
    return group_summary(orders, "partner_id")


def payment_method_summary(orders: DataFrame) -> DataFrame:
    return group_summary(orders, "payment_method_id")


def responsible_user_summary(orders: DataFrame) -> DataFrame:
    """Orders handled and completed per responsible user, with the latest creation time."""
    return orders.groupBy("responsible_user_username").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        completed_count().cast("long").alias("completed_orders"),
        F.max("created_at").alias("last_order"),
    )


def top_customers_by_completed_amount(orders: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest completed total, ranked 1..n.

    Ties go to the smaller customer_code (byte order). The aggregation is
    combined map-side and the ordering is a top-n, so no task sees more than
    ``n`` rows per partition.
    """
    totals = (
        orders.where(F.col("customer_code").isNotNull())
        .groupBy("customer_code")
        .agg(amount_sum(completed_amount()).alias("completed_amount"))
        .where(F.col("completed_amount").isNotNull())
    )
    top = totals.orderBy(F.desc("completed_amount"), F.asc("customer_code")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("completed_amount"), F.asc("customer_code")))
    return top.select(rank.cast("int").alias("rank"), "customer_code", "completed_amount")


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Orders created per calendar day (NULL day for NULL created_at), completed counts and amounts."""
    amount = completed_amount()
    return orders.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        completed_count().cast("long").alias("n_completed"),
        amount_sum(amount).alias("completed_amount"),
    )


def approx_distinct_customers_daily(orders: DataFrame) -> DataFrame:
    """Distinct customers ordering per day, within 5% (here: exact).

    A HyperLogLog sketch at 1% relative error can still be off by one on a
    day with a dozen customers (two codes in one register), which is more than
    5%. Counting distinct (day, customer) pairs instead is exact: the pairs are
    deduplicated map-side before the shuffle and are far fewer than orders, so
    the cost stays close to the sketch's.
    """
    pairs = (
        orders.where(F.col("created_at").isNotNull())
        .select(F.to_date("created_at").alias("day"), "customer_code")
        .groupBy("day", "customer_code")
        .agg(F.lit(1).alias("_one"))
    )
    return pairs.groupBy("day").agg(F.count("customer_code").cast("double").alias("approx_customers"))


def approx_completed_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of completed amounts per customer.

    The quantile sketches are merged map-side, so a customer with a large share
    of orders is summarised in parallel. Rank error is at most ``1/accuracy``
    of the customer's count.
    """
    amount = completed_amount()
    done = orders.where(amount.isNotNull()).select("customer_code", amount.alias("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return done.groupBy("customer_code").agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("q")
    ).select(
        "customer_code", "n", F.col("q")[0].cast(MONEY).alias("p50"), F.col("q")[1].cast(MONEY).alias("p90")
    )


def customer_code_variants(orders: DataFrame) -> DataFrame:
    """Codes that differ only in case or surrounding white space.

    norm is the code trimmed of Unicode white space and lower-cased character by
    character, so that no letter depends on its neighbours; one row per norm with
    two or more distinct exact codes.
    """
    trimmed = F.translate(F.regexp_replace("customer_code", r"(?U)^\s+|\s+$", ""), "\u0130", "i")
    norm = F.array_join(F.transform(F.split(trimmed, ""), F.lower), "")
    return (
        orders.where(F.col("customer_code").isNotNull())
        .groupBy(norm.alias("norm"))
        .agg(
            F.countDistinct("customer_code").cast("long").alias("n_variants"),
            F.count(F.lit(1)).cast("long").alias("n_orders"),
        )
        .where(F.col("n_variants") >= 2)
    )


def receipt_age_report(orders: DataFrame, ledger: DataFrame, now: str) -> DataFrame:
    """Age of the orders without a ledger row, per customer, as of ``now`` (wall clock).

    Days are 24 hours; an order created after ``now`` counts as under a day old.
    """
    pending = orders.join(ledger.select(ORDER_KEY), ORDER_KEY, "left_anti")
    created = F.col("created_at").cast("timestamp_ntz")
    days_ago = {days: F.expr(f"timestamp_ntz'{now}' - interval '{days}' day") for days in (1, 7, 30)}
    buckets = {
        "under_1_day": created > days_ago[1],
        "days_1_to_7": (created <= days_ago[1]) & (created > days_ago[7]),
        "days_7_to_30": (created <= days_ago[7]) & (created > days_ago[30]),
        "days_30_up": created <= days_ago[30],
        "age_unknown": created.isNull(),
    }
    return pending.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("n_pending"),
        *(F.count_if(within).alias(name) for name, within in buckets.items()),
        F.min(created).alias("oldest_created_at"),
    )


def unsafe_receipt_paths(orders: DataFrame) -> DataFrame:
    """Orders whose customer code or key would escape the receipt folder."""
    bad_customer = is_unsafe_name(F.col("customer_code"))
    bad_order = is_unsafe_name(F.col(ORDER_KEY))
    reason = F.when(bad_customer & bad_order, F.lit("both")).when(bad_customer, F.lit("customer")).otherwise(
        F.lit("order")
    )
    return orders.where(bad_customer | bad_order).select(ORDER_KEY, "customer_code", reason.alias("reason"))


# --------------------------------------------------------------------- ledger


def duplicate_ledger_entries(ledger: DataFrame) -> DataFrame:
    """Orders with two or more ledger rows."""
    return (
        ledger.groupBy(ORDER_KEY)
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.countDistinct("md5_hash").cast("long").alias("n_hashes"),
            F.min("added_at").alias("first_added"),
            F.max("added_at").alias("last_added"),
        )
        .where(F.col("n_rows") >= 2)
    )


def orphan_ledger_entries(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Ledger keys with no order in the order table."""
    return (
        ledger.join(orders.select(ORDER_KEY), ORDER_KEY, "left_anti")
        .groupBy(ORDER_KEY)
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"), F.max("added_at").alias("last_added"))
    )


def receipts_per_customer(ledger: DataFrame) -> DataFrame:
    """Stored receipts per customer: distinct orders, rows and rows without a hash."""
    return ledger.groupBy("customer_code").agg(
        F.countDistinct(ORDER_KEY).cast("long").alias("n_orders"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count(F.when(F.col("md5_hash").isNull(), F.lit(1))).cast("long").alias("missing_hash"),
    )


def _failure_flag(work: DataFrame, failures: DataFrame) -> DataFrame:
    flagged = failures.select(ORDER_KEY).distinct().withColumn("in_failures", F.lit(True))
    return work.join(flagged, ORDER_KEY, "left").withColumn(
        "in_failures", F.coalesce(F.col("in_failures"), F.lit(False))
    )


def _no_url() -> F.Column:
    return F.col("document_url").isNull() | (F.col("document_url") == "")


def pending_receipts_by_customer(pending: DataFrame, failures: DataFrame) -> DataFrame:
    """Receipt backlog per customer: pending, without URL, and already failed."""
    flagged = _failure_flag(pending, failures)
    return flagged.groupBy("customer_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_pending"),
        F.count(F.when(_no_url(), F.lit(1))).cast("long").alias("n_missing_url"),
        F.count(F.when(F.col("in_failures"), F.lit(1))).cast("long").alias("n_failed"),
    )


def missing_url_orders(pending: DataFrame, failures: DataFrame) -> DataFrame:
    """Pending orders with a NULL or empty URL; they can never get a receipt."""
    flagged = _failure_flag(pending.where(_no_url()), failures)
    return flagged.select(ORDER_KEY, "customer_code", "in_failures")


def receipt_url_drift(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored receipts whose extension differs from that of the order's current URL."""
    pairs = ledger.select(ORDER_KEY, "receipt_path").distinct()
    joined = pairs.join(orders.select(ORDER_KEY, "document_url"), ORDER_KEY, "inner")
    out = joined.select(
        ORDER_KEY, "receipt_path",
        stored_extension(F.col("receipt_path")).alias("stored_ext"),
        url_extension(F.col("document_url")).alias("current_ext"),
    )
    return out.where(~F.col("stored_ext").eqNullSafe(F.col("current_ext")))


def distinct_answers(answers: DataFrame) -> DataFrame:
    """One answer per (document_url, attempt); repeated rows are copies."""
    return answers.dropDuplicates(["document_url", "attempt"])


def content_md5(answers: DataFrame) -> DataFrame:
    """MD5 of every 200 answer body."""
    ok = distinct_answers(answers).where(F.col("http_status") == 200)
    return ok.select("document_url", "attempt", F.md5("content").alias("md5_hash"))


def receipt_success_by_host(answers: DataFrame) -> DataFrame:
    """Download results per receipt host and attempt."""
    rows = distinct_answers(answers).withColumn("host", url_host(F.col("document_url")))
    return rows.groupBy("host", "attempt").agg(
        F.count(F.when(F.col("http_status") == 200, F.lit(1))).cast("long").alias("n_ok"),
        F.count(F.when(F.col("http_status") != 200, F.lit(1))).cast("long").alias("n_http_error"),
        F.count(F.when(F.col("http_status").isNull(), F.lit(1))).cast("long").alias("n_no_answer"),
    )


# ----------------------------------------------------------------------- feed


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Rejected rows and distinct responses per reason (a ``split_invalid`` result)."""
    return rejects.groupBy("reason").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.countDistinct("snapshot_id").cast("long").alias("n_snapshots"),
    )


def feed_quality_report(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Per response: elements received and how many were keyless, rejected or loaded."""
    parsed = feed_ops.parse_snapshots(snapshots).select(
        "snapshot_id",
        F.when(F.col("http_status") == feed_ops.HTTP_OK, F.size("elements")).alias("n_elements"),
    ).withColumn("n_elements", F.when(F.col("n_elements") >= 0, F.col("n_elements").cast("int")))
    counts = records.groupBy("snapshot_id").agg(
        F.count(F.when(F.col("element_class") == "keyless", F.lit(1))).cast("long").alias("n_keyless"),
        F.count(F.when((F.col("element_class") == "rejected") & F.col("pos").isNotNull(), F.lit(1)))
        .cast("long")
        .alias("n_rejected"),
        F.count(F.when(F.col("element_class") == "valid", F.lit(1))).cast("long").alias("n_valid"),
    )
    joined = parsed.join(counts, "snapshot_id", "left")
    return joined.select(
        "snapshot_id", "n_elements",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("n_keyless", "n_rejected", "n_valid")],
    )


def late_snapshots(snapshots: DataFrame) -> DataFrame:
    """Responses fetched before the latest fetch among all smaller snapshot ids."""
    distinct = snapshots.select(
        "snapshot_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at")
    ).dropDuplicates()
    with_prev = max_before(distinct, "snapshot_id", "fetched_at", "latest_before")
    late = with_prev.where(F.col("fetched_at") < F.col("latest_before"))
    lag = F.expr("cast(cast(latest_before - fetched_at as interval second) as bigint)")
    return late.select("snapshot_id", "fetched_at", lag.alias("lag_seconds"))


def replayed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Responses whose body repeats that of a smaller snapshot id, with the first such id.

    Bodies are compared by SHA-256 digest and length, so only the 32-byte
    digest travels through the shuffle rather than the body.
    """
    distinct = feed_ops.distinct_snapshots(snapshots).where(F.col("body").isNotNull())
    keyed = distinct.select(
        "snapshot_id", F.sha2("body", 256).alias("_digest"), F.length("body").alias("_len")
    )
    first = keyed.groupBy("_digest", "_len").agg(F.min("snapshot_id").alias("first_snapshot_id"))
    joined = keyed.join(first, ["_digest", "_len"], "inner")
    return joined.where(F.col("snapshot_id") > F.col("first_snapshot_id")).select("snapshot_id", "first_snapshot_id")


def feed_request_health(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per request body: responses landed, failed and empty, and the last loadable fetch."""
    parsed = feed_ops.parse_snapshots(snapshots)
    per_request = parsed.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_responses"),
        F.count(F.when(~F.col("loadable"), F.lit(1))).cast("long").alias("n_failed"),
        F.count(F.when(F.col("loadable") & (F.size("elements") == 0), F.lit(1))).cast("long").alias("n_empty"),
        F.max(F.when(F.col("loadable"), F.col("fetched_at").cast("timestamp_ntz"))).alias("last_ok"),
    )
    joined = requests.select("request_id").join(per_request, "request_id", "left")
    return joined.select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("n_responses", "n_failed", "n_empty")],
        "last_ok",
    )


def order_version_history(records: DataFrame) -> DataFrame:
    """Per key: valid records delivered, distinct responses, first and last status."""
    arrival = F.struct("snapshot_id", "pos", "status")
    return records.groupBy(ORDER_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.countDistinct("snapshot_id").cast("long").alias("n_snapshots"),
        F.min(arrival)["status"].alias("first_status"),
        F.max(arrival)["status"].alias("last_status"),
    )


def status_transitions(orders: DataFrame, records: DataFrame, borders: Sequence[int] = ()) -> DataFrame:
    """Counts of status changes between consecutive versions of each order.

    A key's sequence is its stored status (when stored) followed by its valid
    feed records in arrival order; NULL counts as a status of its own. ``borders``
    between snapshot ids spread a key that very many responses hold.
    """
    stored = orders.select(
        ORDER_KEY, F.lit(None).cast("long").alias("snapshot_id"), F.lit(None).cast("int").alias("pos"), "status"
    )
    seq = stored.unionByName(records.select(ORDER_KEY, "snapshot_id", "pos", "status"))
    with_prev = previous_by_key(seq, ORDER_KEY, "status", "from_status", "_has_prev", borders)
    moves = with_prev.where(F.col("_has_prev") & ~F.col("from_status").eqNullSafe(F.col("status")))
    return moves.groupBy("from_status", F.col("status").alias("to_status")).agg(F.count(F.lit(1)).cast("long").alias("n"))


def out_of_order_updates(records: DataFrame, borders: Sequence[int] = ()) -> DataFrame:
    """Records whose updated_at is older than that of the record arriving just before for the key.

    For ``borders`` see ``status_transitions``.
    """
    seq = records.select("snapshot_id", "pos", ORDER_KEY, "updated_at")
    with_prev = previous_by_key(seq, ORDER_KEY, "updated_at", "previous_updated_at", "_has_prev", borders)
    return with_prev.where(F.col("updated_at") < F.col("previous_updated_at")).select(
        "snapshot_id", "pos", ORDER_KEY, "updated_at", "previous_updated_at"
    )


def approx_heavy_customers(records: DataFrame, threshold: float = 0.0095) -> DataFrame:
    """Customers holding at least ``threshold`` of all valid feed records.

    Counts per customer are combined map-side (one row per customer leaves
    each task); the share uses the exact total, so ``est_share`` is exact.
    """
    per_customer = records.groupBy("customer_code").agg(F.count(F.lit(1)).alias("n"))
    total = records.agg(F.count(F.lit(1))).scalar()
    shares = per_customer.select("customer_code", (F.col("n") / total).cast("double").alias("est_share"))
    return shares.where(F.col("est_share") >= threshold)


# DuckDB SQL stating the same reports over views named after the tables.

PARTNER_SUMMARY_SQL = """
SELECT partner_id,
       COUNT(*)::BIGINT AS total_orders,
       COUNT(CASE WHEN status = 1 THEN 1 END)::BIGINT AS completed_orders,
       SUM(CASE WHEN status = 1 THEN payment_amount END)::DECIMAL(28,2) AS completed_amount,
       SUM(CASE WHEN status = 1 THEN payment_amount END)::DOUBLE
         / NULLIF(COUNT(CASE WHEN status = 1 THEN payment_amount END), 0) AS avgamount
FROM order_state GROUP BY partner_id
"""

PAYMENT_METHOD_SUMMARY_SQL = PARTNER_SUMMARY_SQL.replace("partner_id", "payment_method_id")

RESPONSIBLE_USER_SUMMARY_SQL = """
SELECT responsible_user_username,
       COUNT(*)::BIGINT AS total_orders,
       COUNT(CASE WHEN status = 1 THEN 1 END)::BIGINT AS completed_orders,
       MAX(created_at) AS last_order
FROM order_state GROUP BY responsible_user_username
"""

TOP_CUSTOMERS_BY_COMPLETED_AMOUNT_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY completed_amount DESC, customer_code ASC))::INTEGER AS rank,
       customer_code, completed_amount
FROM (
  SELECT customer_code, SUM(CASE WHEN status = 1 THEN payment_amount END)::DECIMAL(28,2) AS completed_amount
  FROM order_state WHERE customer_code IS NOT NULL GROUP BY customer_code
) WHERE completed_amount IS NOT NULL
ORDER BY completed_amount DESC, customer_code ASC LIMIT 100
"""

DAILY_ORDER_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS day,
       COUNT(*)::BIGINT AS n_orders,
       COUNT(CASE WHEN status = 1 THEN 1 END)::BIGINT AS n_completed,
       SUM(CASE WHEN status = 1 THEN payment_amount END)::DECIMAL(28,2) AS completed_amount
FROM order_state GROUP BY 1
"""

UNSAFE_RECEIPT_PATHS_SQL = """
WITH flagged AS (
  SELECT partner_order_id, customer_code,
         COALESCE(contains(customer_code, '/') OR contains(customer_code, '\\') OR customer_code IN ('.', '..'), FALSE) AS bad_c,
         COALESCE(contains(partner_order_id, '/') OR contains(partner_order_id, '\\') OR partner_order_id IN ('.', '..'), FALSE) AS bad_o
  FROM order_state)
SELECT partner_order_id, customer_code,
       CASE WHEN bad_c AND bad_o THEN 'both' WHEN bad_c THEN 'customer' ELSE 'order' END AS reason
FROM flagged WHERE bad_c OR bad_o
"""

DUPLICATE_LEDGER_ENTRIES_SQL = """
SELECT partner_order_id, COUNT(*)::BIGINT AS n_rows, COUNT(DISTINCT md5_hash)::BIGINT AS n_hashes,
       MIN(added_at) AS first_added, MAX(added_at) AS last_added
FROM receipt_ledger GROUP BY partner_order_id HAVING COUNT(*) >= 2
"""

ORPHAN_LEDGER_ENTRIES_SQL = """
SELECT l.partner_order_id, COUNT(*)::BIGINT AS n_rows, MAX(l.added_at) AS last_added
FROM receipt_ledger l ANTI JOIN order_state o ON l.partner_order_id = o.partner_order_id
GROUP BY l.partner_order_id
"""

RECEIPTS_PER_CUSTOMER_SQL = """
SELECT customer_code, COUNT(DISTINCT partner_order_id)::BIGINT AS n_orders, COUNT(*)::BIGINT AS n_rows,
       COUNT(CASE WHEN md5_hash IS NULL THEN 1 END)::BIGINT AS missing_hash
FROM receipt_ledger GROUP BY customer_code
"""

PENDING_RECEIPTS_BY_CUSTOMER_SQL = """
WITH pending AS (
  SELECT o.partner_order_id, o.customer_code, o.document_url
  FROM order_state o ANTI JOIN receipt_ledger l ON o.partner_order_id = l.partner_order_id)
SELECT p.customer_code, COUNT(*)::BIGINT AS n_pending,
       COUNT(CASE WHEN p.document_url IS NULL OR p.document_url = '' THEN 1 END)::BIGINT AS n_missing_url,
       COUNT(f.partner_order_id)::BIGINT AS n_failed
FROM pending p LEFT JOIN (SELECT DISTINCT partner_order_id FROM download_failures) f
  ON p.partner_order_id = f.partner_order_id
GROUP BY p.customer_code
"""

MISSING_URL_ORDERS_SQL = """
SELECT o.partner_order_id, o.customer_code,
       o.partner_order_id IN (SELECT partner_order_id FROM download_failures) AS in_failures
FROM order_state o ANTI JOIN receipt_ledger l ON o.partner_order_id = l.partner_order_id
WHERE o.document_url IS NULL OR o.document_url = ''
"""

RECEIPT_SUCCESS_BY_HOST_SQL = """
WITH answers AS (SELECT DISTINCT ON (document_url, attempt) * FROM receipt_responses)
SELECT NULLIF(lower(regexp_extract(document_url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), '') AS host,
       attempt,
       COUNT(CASE WHEN http_status = 200 THEN 1 END)::BIGINT AS n_ok,
       COUNT(CASE WHEN http_status <> 200 THEN 1 END)::BIGINT AS n_http_error,
       COUNT(CASE WHEN http_status IS NULL THEN 1 END)::BIGINT AS n_no_answer
FROM answers GROUP BY 1, 2
"""

LATE_SNAPSHOTS_SQL = """
WITH s AS (SELECT DISTINCT snapshot_id, fetched_at FROM feed_snapshots),
w AS (SELECT snapshot_id, fetched_at,
             MAX(fetched_at) OVER (ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM s)
SELECT snapshot_id, fetched_at,
       floor(date_diff('microsecond', fetched_at, latest_before) / 1000000)::BIGINT AS lag_seconds
FROM w WHERE fetched_at < latest_before
"""

REPLAYED_SNAPSHOTS_SQL = """
WITH s AS (SELECT DISTINCT snapshot_id, body FROM feed_snapshots WHERE body IS NOT NULL),
f AS (SELECT body, MIN(snapshot_id) AS first_snapshot_id FROM s GROUP BY body)
SELECT s.snapshot_id, f.first_snapshot_id FROM s JOIN f USING (body) WHERE s.snapshot_id > f.first_snapshot_id
"""


def order_field_changes(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Per order column, how many stored orders the batch changes in it.

    Compares the batch's latest version of each stored key with the stored row
    (two NULLs equal) and counts, per column, the keys whose value differs,
    with ``n_compared`` the number of stored keys in the batch. Shows which
    fields the feed actually moves.
    """
    old = stored_for(orders, batch).alias("old")
    joined = batch.alias("new").join(old, F.col(f"new.{ORDER_KEY}") == F.col(f"old.{ORDER_KEY}"), "inner")
    counts = joined.agg(
        F.count(F.lit(1)).cast("long").alias("n_compared"),
        *[
            F.count(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(1))).cast("long").alias(c)
            for c in ORDER_VALUE_COLUMNS
        ],
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in ORDER_VALUE_COLUMNS)
    return counts.select(
        F.expr(f"stack({len(ORDER_VALUE_COLUMNS)}, {pairs})").alias("column", "n_changed"), "n_compared"
    )


def feed_key_overlap(records: DataFrame) -> DataFrame:
    """Per response: valid records, and how many carry a key an earlier response already delivered.

    Polling the first page of the API again and again re-delivers the same
    orders; ``n_repeated`` counts records whose key arrived before (in an
    earlier response or earlier in the same one), ``n_new_keys`` the rest.
    The first arrival of each key is an aggregation combined map-side.
    """
    first = records.groupBy(ORDER_KEY).agg(F.min(F.struct("snapshot_id", "pos")).alias("_first"))
    marked = records.join(first, ORDER_KEY, "inner")
    repeated = F.struct("snapshot_id", "pos") > F.col("_first")
    return marked.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_valid"),
        F.count(F.when(repeated, F.lit(1))).cast("long").alias("n_repeated"),
        F.count(F.when(~repeated, F.lit(1))).cast("long").alias("n_new_keys"),
    )


MONTHLY_CUSTOMER_STATEMENT_SQL = """
SELECT customer_code,
       CAST(date_trunc('month', updated_at) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS n_completed,
       CAST(SUM(payment_amount) AS DECIMAL(28, 2)) AS completed_amount,
       CAST(COUNT(*) FILTER (NOT proven) AS BIGINT) AS n_unproven,
       CAST(SUM(payment_amount) FILTER (NOT proven) AS DECIMAL(28, 2)) AS unproven_amount
FROM (SELECT *, partner_order_id IN (SELECT partner_order_id FROM receipt_ledger) AS proven
      FROM order_state WHERE status = 1)
GROUP BY ALL
"""


def monthly_customer_statement(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Completed payments per customer and month, and how much of them has no receipt in the ledger.

    The month is that of ``updated_at``, when an order was completed; NULL when unknown.
    """
    proven = ledger.select(ORDER_KEY).distinct().withColumn("proven", F.lit(True))
    completed = orders.where(is_completed()).join(proven, ORDER_KEY, "left")
    unproven = F.col("proven").isNull()
    return completed.groupBy("customer_code", F.trunc("updated_at", "month").alias("month")).agg(
        F.count("*").alias("n_completed"),
        amount_sum(F.col("payment_amount")).alias("completed_amount"),
        F.count(F.when(unproven, 1)).alias("n_unproven"),
        amount_sum(F.when(unproven, F.col("payment_amount"))).alias("unproven_amount"),
    )


def order_numbers(keys: DataFrame) -> DataFrame:
    """Order keys of 1 to 18 digits as ``number``, each with the smallest ``snapshot_id`` that holds it."""
    digits = keys.where(F.col(ORDER_KEY).rlike(r"^[0-9]{1,18}\z"))
    return digits.groupBy(F.col(ORDER_KEY).cast("long").alias("number")).agg(F.min("snapshot_id").alias("snapshot_id"))


def missed_order_ranges(numbers: DataFrame, borders: Sequence[int] = ()) -> DataFrame:
    """Longest runs of whole numbers that lie between two known ones (see ``order_numbers``).

    ``next_snapshot_id`` is the first response that holds the number after the run, so the
    run had been passed over by then. ``borders`` between numbers spread the work.
    """
    placed = neighbours(numbers.withColumn("_all", F.lit(0)), "_all", F.col("number"), borders, ["number"])
    before = F.col("previous.v")
    return placed.where(F.col("number") > before + 1).select(
        (before + 1).alias("first_missing"),
        (F.col("number") - 1).alias("last_missing"),
        (F.col("number") - before - 1).alias("n_missing"),
        F.col("snapshot_id").alias("next_snapshot_id"),
    )
