"""Downloading receipts over HTTP from the executors.

``HttpReceiptTransport`` plugs into ``operators.receipts.fetch_receipts``: each
task downloads its slice of the work with unauthenticated GET requests and a
timeout, so ``partitions`` bounds the number of concurrent downloads. A failed
download affects only its own row: a non-2xx answer becomes ``http_status``
with no content, and a timeout or connection error becomes a row without
status whose ``error`` names the failure.

Results should be materialised once (``plans.receipts.run_cycle`` stages them)
before they are used twice, so a retried task does not download again for a
second consumer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.schemas import WORK_COLUMNS

FETCHED_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in WORK_COLUMNS],
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)


class HttpReceiptTransport:
    """GET each ``document_url``; ``session_factory`` builds the HTTP session (``requests`` by default)."""

    def __init__(
        self,
        timeout: float = 30.0,
        partitions: int = 8,
        session_factory: Callable[[], object] | None = None,
    ):
        self.timeout = timeout
        self.partitions = partitions
        self.session_factory = session_factory

    def has_answers(self, cycle: int) -> bool:
        """A live host can always be asked again."""
        return True

    def fetch(self, requests_df: DataFrame, cycle: int) -> DataFrame:
        timeout, factory = self.timeout, self.session_factory
        columns = [f.name for f in FETCHED_SCHEMA.fields]

        # Runs on the executors: it uses only pandas and the HTTP client.
        def get_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            if factory is None:
                import requests

                session = requests.Session()
            else:
                session = factory()
            for pdf in batches:
                out = []
                for order, txn, customer, url in zip(
                    pdf["partner_order_id"], pdf["transaction_id"], pdf["customer_code"], pdf["document_url"]
                ):
                    status, content, error = None, None, None
                    try:
                        resp = session.get(url, timeout=timeout)
                        status = int(resp.status_code)
                        if 200 <= status < 300:
                            status = 200
                            content = bytes(resp.content)
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                    out.append((order, txn, customer, url, status, content, error))
                yield pd.DataFrame(out, columns=columns)

        return requests_df.repartition(self.partitions).mapInPandas(get_all, FETCHED_SCHEMA)
