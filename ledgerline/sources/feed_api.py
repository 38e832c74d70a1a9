"""The order API: sending request bodies and landing its answers.

A request row is ``(request_id, filter, sort, limit)``. Fetching turns each
request into response rows ``(snapshot_id, request_id, fetched_at,
http_status, body, error)``. Two transports are provided:

- ``HttpFeedTransport`` POSTs each body with a bearer token from the executors
  (one task per slice of requests, so ``partitions`` caps concurrency). On a 401
  it asks the token provider for a new token and retries once; any other error
  gives a row with no body.
- ``RecordedFeed`` replays answers already landed in a response table, matched
  by request_id; used to rebuild or re-run a landing from captured answers.

Landed responses are appended as JSON lines with the columns of the response
table, one folder per landing batch so that landing the same batch again replaces
it instead of duplicating it. The order stream reads that folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import SNAPSHOT_SCHEMA

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("request_id", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class HttpFeedTransport:
    """POST request bodies to ``api_url`` with a bearer token.

    ``token_provider(refresh: bool) -> str | None`` returns the current token,
    or a new one when ``refresh`` is true; it runs on the executors and must be
    picklable. ``session_factory`` builds the HTTP session (a ``requests``
    session by default); tests pass a fake one.
    """

    def __init__(
        self,
        api_url: str,
        token_provider: Callable[[bool], str | None],
        session_factory: Callable[[], object] | None = None,
        timeout: float = 60.0,
        partitions: int = 4,
    ):
        self.api_url = api_url
        self.token_provider = token_provider
        self.session_factory = session_factory
        self.timeout = timeout
        self.partitions = partitions

    def fetch(self, requests_df: DataFrame, batch_id: int) -> DataFrame:
        api_url, provider, factory, timeout = self.api_url, self.token_provider, self.session_factory, self.timeout
        columns = [f.name for f in RESPONSE_SCHEMA.fields]

        # Runs on the executors: it uses only the standard library, pandas and the HTTP client.
        def post_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            import datetime as dt
            import json

            def payload_of(filt, sort, limit) -> str:
                return json.dumps(
                    {"filter": dict(filt or {}), "sort": dict(sort or {}), "limit": dict(limit or {})},
                    ensure_ascii=False,
                )

            def post(session, token, payload):
                headers = {"Content-Type": "application/json;charset=UTF-8", "Authorization": f"Bearer {token}"}
                return session.post(api_url, data=payload.encode("utf-8"), headers=headers, timeout=timeout)

            if factory is None:
                import requests

                session = requests.Session()
            else:
                session = factory()
            token = provider(False)
            for pdf in batches:
                rows = []
                for request_id, filt, sort, limit in zip(pdf["request_id"], pdf["filter"], pdf["sort"], pdf["limit"]):
                    payload = payload_of(filt, sort, limit)
                    status, body, error = None, None, None
                    try:
                        if token is None:
                            token = provider(True)
                        if token is None:
                            raise RuntimeError("no token")
                        resp = post(session, token, payload)
                        if resp.status_code == 401:
                            token = provider(True)
                            if token is None:
                                raise RuntimeError("token refresh failed")
                            resp = post(session, token, payload)
                        status = int(resp.status_code)
                        if 200 <= status < 300:
                            body = resp.text
                        else:
                            error = f"http {status}"
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                    fetched = dt.datetime.now().replace(microsecond=0)
                    rows.append(((int(batch_id) << 32) + int(request_id), int(request_id), fetched, status, body, error))
                yield pd.DataFrame(rows, columns=columns)

        return requests_df.repartition(self.partitions).mapInPandas(post_all, RESPONSE_SCHEMA)


class RecordedFeed:
    """Replays answers recorded in a response table, matched on request_id."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def fetch(self, requests_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        recorded = self.responses.select(
            "snapshot_id", "request_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
            "http_status", "body",
        )
        joined = requests_df.select("request_id").join(recorded, "request_id", "inner")
        error = F.when(F.col("http_status") != 200, F.concat(F.lit("http "), F.col("http_status").cast("string")))
        return joined.select("snapshot_id", "request_id", "fetched_at", "http_status", "body", error.alias("error"))


def fetch_feed(requests_df: DataFrame, transport, batch_id: int = 0) -> DataFrame:
    """Send every request through ``transport``; one response row per answer."""
    return transport.fetch(requests_df, batch_id)


def land_snapshots(responses: DataFrame, landing_dir: str, batch_id: int) -> str:
    """Write responses as JSON lines into the landing batch folder.

    Re-landing the same ``batch_id`` overwrites that folder, so a retried
    landing leaves one copy. Returns the folder written.
    """
    folder = f"{landing_dir.rstrip('/')}/batch={int(batch_id)}"
    writer = responses.select(*SNAPSHOT_SCHEMA.names).write.mode("overwrite")
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder)
    return folder


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed responses with the explicit landing schema (no inference)."""
    return spark.read.schema(SNAPSHOT_SCHEMA).json(landing_dir).select(*SNAPSHOT_SCHEMA.names)
