"""Streaming jobs: landing in several files, out-of-order delivery, replays and restarts."""

import json
import os
import tempfile
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerline.plans import ingest, jobs
from ledgerline.plans.state import VersionedState
from ledgerline.schemas import ORDER_COLUMNS, ORDER_SCHEMA, REQUEST_SCHEMA, SNAPSHOT_SCHEMA
from ledgerline.session import checkpoint_root
from ledgerline.sources.feed_api import HttpFeedTransport, fetch_feed, land_snapshots
from ledgerline.streaming.feed_quality import run_quality_stream
from ledgerline.streaming.order_feed import OrderStreamRun, run_order_stream, start_order_stream
from tests import reference as ref
from tests.helpers import bag


def _land(rows, folder, groups):
    """Write ``rows`` of the response table as one Parquet file per group, in the given order."""
    schema = pq.read_schema(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "feed_snapshots.parquet"))
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(groups):
        table = pa.Table.from_pylist([rows[j] for j in idx], schema=schema)
        pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def _landing(sf01, order):
    rows = ref.rows(sf01, "feed_snapshots")
    folder = tempfile.mkdtemp(prefix="landing-")
    n = len(rows)
    idx = list(range(n))
    if order == "reversed":
        idx = idx[::-1]
    groups = [idx[i:i + 2] for i in range(0, n, 2)]
    # Land the last file's rows again in an extra file: a replayed response.
    groups.append(groups[0])
    _land(rows, folder, groups)
    return folder


def _expected_orders(sf01):
    return Counter(tuple(r[c] for c in ORDER_COLUMNS) for r in ref.merged_orders(sf01).values())


def test_stream_in_micro_batches_out_of_order(spark, sf01):
    for order in ("forward", "reversed"):
        landing = _landing(sf01, order)
        run = run_order_stream(spark, sf01, source=landing, max_files_per_trigger=1)
        assert bag(run.final_orders(), ORDER_COLUMNS) == _expected_orders(sf01)
        assert len(run.state.committed()) > 3
        stream_customers = {r["customer_code"]: r["total_orders"] for r in run.final_customers().collect()}
        batch_customers = {r["customer_code"]: r["total_orders"] for r in jobs.maintain_customers(spark, sf01).collect()}
        assert stream_customers == batch_customers


def test_stream_restart_gives_same_table(spark, sf01):
    landing = _landing(sf01, "forward")
    run_dir = tempfile.mkdtemp(prefix="stream-run-")
    files = sorted(os.listdir(landing))
    partial = tempfile.mkdtemp(prefix="landing-partial-")
    for f in files[:2]:
        os.link(os.path.join(landing, f), os.path.join(partial, f))
    run_order_stream(spark, sf01, state_dir=run_dir, source=partial, max_files_per_trigger=1)
    # More files land while the job is stopped; the restart picks up only those.
    for f in files[2:]:
        os.link(os.path.join(landing, f), os.path.join(partial, f))
    run = run_order_stream(spark, sf01, state_dir=run_dir, source=partial, max_files_per_trigger=1)
    assert bag(run.final_orders(), ORDER_COLUMNS) == _expected_orders(sf01)
    # A third start with nothing new changes nothing.
    before = run.state.latest()
    again = run_order_stream(spark, sf01, state_dir=run_dir, source=partial, max_files_per_trigger=1)
    assert again.state.latest() == before


def test_replaying_a_committed_batch_writes_nothing(spark, sf01):
    from ledgerline.sources.tables import Tables, table_path

    t = Tables(spark, sf01)
    state = VersionedState(spark, tempfile.mkdtemp(prefix="state-"))
    ingest.bootstrap(spark, state, orders_path=table_path(sf01, "order_state"))
    first = ingest.ingest_feed(spark, t.feed_snapshots, state, 1)
    second = ingest.ingest_feed(spark, t.feed_snapshots, state, 1)
    assert first.written and not second.written
    # Loading the same responses again as a new batch changes no order and no customer.
    third = ingest.ingest_feed(spark, t.feed_snapshots, state, 2)
    assert bag(third.orders()) == bag(first.orders())
    assert bag(third.customers()) == bag(first.customers())
    added, updated = first.counts().collect()[0]
    assert tuple(third.counts().collect()[0]) == (0, added + updated)


def test_compaction_keeps_the_table(spark, sf01):
    landing = _landing(sf01, "reversed")
    run = run_order_stream(spark, sf01, source=landing, max_files_per_trigger=1, compact_every=2)
    from ledgerline.plans.order_store import OrderStore

    layout = OrderStore(spark, run.state).layout()
    assert len(layout["deltas"]) < 2 and layout["base_arrival"]
    assert bag(run.final_orders(), ORDER_COLUMNS) == _expected_orders(sf01)


def test_stream_feed_quality_counts_each_snapshot_once(spark, sf01):
    landing = _landing(sf01, "forward")
    got = bag(run_quality_stream(spark, sf01, source=landing))
    assert got == bag(jobs.reject_reason_counts(spark, sf01))


class AnsweringSession:
    """Answers every request with one made-up order that carries the asked customer's name."""

    def post(self, url, data, headers, timeout):
        code = json.loads(data)["filter"]["customer_code"]
        body = json.dumps([{"order_id": f"order-{code}", "order_status": 1, "customer_code": code}])
        return SimpleNamespace(status_code=200, text=body)


def _orders(spark, keys):
    rows = [tuple({"partner_order_id": k, "status": 1, "customer_code": "old"}.get(c) for c in ORDER_COLUMNS) for k in keys]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_fetched_answers_are_landed_and_streamed_in_around_a_delete(spark, tmp_path):
    state = VersionedState(spark, f"{tmp_path}/state")
    ingest.bootstrap(spark, state, orders=_orders(spark, ["kept", "gone"]))
    transport = HttpFeedTransport("https://api.example.test", lambda refresh: "made-up", AnsweringSession, partitions=2)

    def fetch_and_load(batch_id, codes):
        asked = [(1000 * at, {"customer_code": code}, None, None) for at, code in enumerate(codes)]
        answers = fetch_feed(spark.createDataFrame(asked, REQUEST_SCHEMA), transport, batch_id)
        land_snapshots(answers, f"{tmp_path}/landing", batch_id)
        query = start_order_stream(
            spark, f"{tmp_path}/landing", state, f"{tmp_path}/checkpoint", file_format="json"
        )
        query.awaitTermination()
        return {r[0] for r in OrderStreamRun(state).final_orders().select("partner_order_id").collect()}

    assert fetch_and_load(1, ["a", "b"]) == {"kept", "gone", "order-a", "order-b"}
    deletes = spark.createDataFrame([("gone",), ("gone",), ("order-b",), ("unknown",)], "partner_order_id string")
    deleted = ingest.delete_orders(spark, state, deletes, state.latest() + 1)
    totals = {r["customer_code"]: r["total_orders"] for r in deleted.customers().collect()}
    assert totals == {"old": 1, "a": 1, "b": 0}
    assert fetch_and_load(2, ["c"]) == {"kept", "order-a", "order-c"}
    totals = {r["customer_code"]: r["total_orders"] for r in deleted.customers().collect()}
    assert totals == {"old": 1, "a": 1, "b": 0}


def test_a_load_moves_only_changed_orders(spark, tmp_path):
    """Stored orders are filtered where they are read; only delta rows are shuffled."""
    state = VersionedState(spark, f"{tmp_path}/state")
    ingest.bootstrap(spark, state, orders=_orders(spark, [f"order-{n}" for n in range(50)]))
    elements = [{"order_id": "order-7", "order_status": 0, "customer_code": "new"}]
    answer = spark.createDataFrame([(1, 1, None, 200, json.dumps(elements))], SNAPSHOT_SCHEMA)
    loaded = ingest.ingest_feed(spark, answer, state, 1)
    plan = loaded.orders()._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    codes = Counter(r["customer_code"] for r in loaded.orders().collect())
    assert codes == {"old": 49, "new": 1}
    assert not os.listdir(os.path.join(checkpoint_root(spark).removeprefix("file:"), "ledgerline", "load"))
