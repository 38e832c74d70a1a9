"""Receipt collection: which orders need a receipt, what a download cycle did,
and how the ledger and the failure set change.

Work rows are ``(partner_order_id, transaction_id, customer_code,
document_url)``. A download cycle gives each work row one outcome:

- ``unsafe_path``: customer_code or partner_order_id would escape the receipt
  folder; nothing is requested or written;
- ``missing_url``: the order has no (or an empty) document_url;
- ``ok``: the host answered 200, with the body in ``content``;
- ``http_error``: the host answered another status;
- ``no_answer``: no answer at all (timeout, reset, nothing captured);
- ``write_error``: the answer came but could not be stored as a file.

Downloads go through a transport. ``CapturedAnswers`` replays recorded host
answers per ``(document_url, attempt)`` with a join, so a whole cycle is one
distributed step; ``sources.receipt_http.HttpReceiptTransport`` performs real requests on
the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.receipts import added_at, content_md5, is_unsafe_receipt, receipt_path
from ledgerline.schemas import LEDGER_COLUMNS, ORDER_KEY, WORK_COLUMNS

# Outcomes decided without a request.
UNREQUESTED = ["missing_url", "unsafe_path"]
OUTCOMES = ["ok", "http_error", "no_answer", "missing_url", "unsafe_path", "write_error"]
TRANSITIONS = ["first_failure", "repeat_failure", "recovered", "ok"]
DEFAULT_BASE_DIR = "/srv/receipts"


def pending_receipts(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orders without any ledger row, whatever their status or URL."""
    return orders.select(*WORK_COLUMNS).join(ledger.select(ORDER_KEY), ORDER_KEY, "left_anti")


def retry_receipts(orders: DataFrame, failures: DataFrame) -> DataFrame:
    """Current fetch details of orders in the failure set; the ledger is not consulted."""
    return orders.select(*WORK_COLUMNS).join(failures.select(ORDER_KEY), ORDER_KEY, "left_semi")


def pre_request_outcome(work: DataFrame) -> DataFrame:
    """Add ``blocked``: ``unsafe_path`` or ``missing_url`` decided before any request."""
    blocked = F.when(
        is_unsafe_receipt(F.col("customer_code"), F.col(ORDER_KEY)), F.lit("unsafe_path")
    ).when(F.col("document_url").isNull() | (F.col("document_url") == ""), F.lit("missing_url"))
    return work.withColumn("blocked", blocked)


class CapturedAnswers:
    """A transport replaying recorded host answers.

    ``answers`` has ``(document_url, attempt, http_status, content, error)``;
    identical rows count once. Cycle ``c`` sees the answer recorded for attempt
    ``c`` of a URL, unless the requests have an ``attempt`` of their own. No row
    means no answer.
    """

    def __init__(self, answers: DataFrame):
        self.answers = answers.dropDuplicates(["document_url", "attempt"])

    def has_answers(self, cycle: int) -> bool:
        """Whether any answer was recorded for ``cycle``; a cheap pushed-down probe."""
        return bool(self.answers.where(F.col("attempt") == cycle).select("attempt").limit(1).take(1))

    def fetch(self, requests: DataFrame, cycle: int) -> DataFrame:
        """``requests`` (with document_url) plus ``http_status``, ``content``, ``error``."""
        columns = ["document_url", "http_status", "content", "error"]
        if "attempt" in requests.columns:
            return requests.join(self.answers.select("attempt", *columns), ["document_url", "attempt"], "left")
        return requests.join(self.answers.where(F.col("attempt") == cycle).select(*columns), "document_url", "left")


def number_requests(work: DataFrame, requests: DataFrame) -> DataFrame:
    """``work`` with the ``attempt`` that an order's next request for its URL is.

    ``requests`` counts earlier ones: ``(partner_order_id, document_url, n)``.
    """
    counted = work.join(requests, [ORDER_KEY, "document_url"], "left")
    return counted.select(*WORK_COLUMNS, (F.coalesce("n", F.lit(0)) + 1).cast("int").alias("attempt"))


def count_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """``requests`` with those of a cycle's ``results`` added."""
    asked = results.where(~F.col("outcome").isin(UNREQUESTED)).select(ORDER_KEY, "document_url", F.lit(1).alias("n"))
    return requests.unionByName(asked).groupBy(ORDER_KEY, "document_url").agg(F.sum("n").cast("int").alias("n"))


def fetch_receipts(work: DataFrame, transport, cycle: int = 1) -> DataFrame:
    """One download attempt per work row: ``(work columns, outcome, http_status, content, error)``.

    Rows blocked before the request are not sent to the transport; the others are,
    with their ``attempt`` if they have one. ``content`` is kept only for ``ok``. A
    failure affects only its own row.
    """
    numbered = [c for c in ("attempt",) if c in work.columns]
    marked = pre_request_outcome(work)
    blocked = marked.where(F.col("blocked").isNotNull()).select(
        *WORK_COLUMNS,
        F.col("blocked").alias("outcome"),
        F.lit(None).cast("int").alias("http_status"),
        F.lit(None).cast("binary").alias("content"),
        F.lit(None).cast("string").alias("error"),
    )
    fetched = transport.fetch(marked.where(F.col("blocked").isNull()).select(*WORK_COLUMNS, *numbered), cycle)
    outcome = (
        F.when(F.col("http_status") == 200, F.lit("ok"))
        .when(F.col("http_status").isNotNull(), F.lit("http_error"))
        .otherwise(F.lit("no_answer"))
    )
    answered = fetched.select(
        *WORK_COLUMNS,
        outcome.alias("outcome"),
        "http_status",
        F.when(outcome == "ok", F.col("content")).alias("content"),
        "error",
    )
    return blocked.unionByName(answered)


def with_receipt_path(results: DataFrame, base_dir: str = DEFAULT_BASE_DIR) -> DataFrame:
    """Add ``receipt_path`` (NULL for unsafe rows) and, unless known, ``md5_hash`` of the content."""
    placed = results.withColumn(
        "receipt_path", receipt_path(base_dir, F.col("customer_code"), F.col(ORDER_KEY), F.col("document_url"))
    )
    return placed if "md5_hash" in results.columns else placed.withColumn("md5_hash", content_md5(F.col("content")))


def track_failures(results: DataFrame, failures: DataFrame) -> DataFrame:
    """Per-order failure transition of a cycle.

    ``first_failure`` (failed, not yet in the set; reported once),
    ``repeat_failure`` (failed again; not reported again), ``recovered`` (ok,
    was in the set) or ``ok``.
    """
    known = failures.select(ORDER_KEY).distinct().withColumn("known", F.lit(True))
    joined = results.select(ORDER_KEY, "outcome").join(known, ORDER_KEY, "left")
    failed = F.col("outcome") != "ok"
    was_known = F.col("known").isNotNull()
    transition = (
        F.when(failed & ~was_known, F.lit("first_failure"))
        .when(failed, F.lit("repeat_failure"))
        .when(was_known, F.lit("recovered"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(ORDER_KEY, "outcome", transition.alias("transition"))


def add_failures(failures: DataFrame, results: DataFrame) -> DataFrame:
    """The failure set plus every key that failed in the cycle, without repeats."""
    failed = results.where(F.col("outcome") != "ok").select(ORDER_KEY)
    return failures.select(ORDER_KEY).unionByName(failed).distinct()


def clear_failures(failures: DataFrame, results: DataFrame) -> DataFrame:
    """The failure set without the keys stored in the cycle; keys not in the cycle stay."""
    stored = results.where(F.col("outcome") == "ok").select(ORDER_KEY)
    return failures.select(ORDER_KEY).join(stored, ORDER_KEY, "left_anti")


def update_failures(failures: DataFrame, results: DataFrame) -> DataFrame:
    """Failure set after a cycle: failed keys added, stored keys removed."""
    return clear_failures(add_failures(failures, results), results)


def new_ledger_rows(results: DataFrame, now: dt.datetime | None = None, base_dir: str = DEFAULT_BASE_DIR) -> DataFrame:
    """One ledger row per ``ok`` result, stamped with the batch time ``now`` (whole seconds)."""
    ok = with_receipt_path(results.where(F.col("outcome") == "ok"), base_dir)
    return ok.select(
        ORDER_KEY, "transaction_id", "customer_code", "receipt_path",
        added_at(now).alias("added_at"), "md5_hash",
    )


def append_ledger(ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """The ledger with ``rows`` whose keys it lacks; every existing row is kept as is."""
    fresh = rows.select(*LEDGER_COLUMNS).join(ledger.select(ORDER_KEY), ORDER_KEY, "left_anti")
    return ledger.select(*LEDGER_COLUMNS).unionByName(fresh)


# DuckDB SQL for the work lists, over views named after the tables.

PENDING_RECEIPTS_SQL = """
SELECT o.partner_order_id, o.transaction_id, o.customer_code, o.document_url
FROM order_state o ANTI JOIN receipt_ledger l ON o.partner_order_id = l.partner_order_id
"""

RETRY_RECEIPTS_SQL = """
SELECT o.partner_order_id, o.transaction_id, o.customer_code, o.document_url
FROM order_state o SEMI JOIN download_failures f ON o.partner_order_id = f.partner_order_id
"""
