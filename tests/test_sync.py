"""The live order table under responses and deletes that come in any order. All orders are made up."""

import datetime as dt
import json
import random
from collections import Counter

import pytest

from ledgerline.plans import ingest, jobs
from ledgerline.plans.state import VersionedState
from ledgerline.schemas import DELETE_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA, SNAPSHOT_SCHEMA
from tests import reference as ref
from tests.helpers import bag

DAY = dt.datetime(2024, 3, 5)


def hour(n):
    return DAY + dt.timedelta(hours=n)


def synced_orders(root):
    """The order table after all responses and deletes, row by row."""
    fetched = {s["snapshot_id"]: s["fetched_at"] for s in ref.snapshots(root)}
    current = {r["partner_order_id"]: (None, r) for r in ref.rows(root, "order_state")}
    for key, r in ref.latest(ref.feed(root)[2]).items():
        current[key] = (fetched[r["snapshot_id"]], r)
    for d in ref.rows(root, "order_deletes"):
        at, _ = current.get(d["partner_order_id"], (DAY.max, None))
        if at is None or at <= d["deleted_at"]:
            current.pop(d["partner_order_id"], None)
    return Counter(tuple(r[c] for c in ORDER_COLUMNS) for _, r in current.values())


def test_sync_orders(spark, tables_dir):
    assert bag(jobs.sync_orders(spark, tables_dir), ORDER_COLUMNS) == synced_orders(tables_dir)


# Responses as (snapshot_id, hour fetched, {order: customer}); the third landed late.
RESPONSES = [(1, 1, {"a": "A", "b": "B"}), (2, 5, {"a": "A2", "c": "C"}), (3, 2, {"b": "B3", "c": "C3"}), (4, 9, {"s": "S4"})]
DELETES = [("a", 4), ("b", 3), ("b", 3), ("c", 3), ("stored", 0), ("s", 8), ("unknown", 5)]
LEFT = {"a": "A2", "s": "S4", "kept": "K"}


@pytest.mark.parametrize(("seed", "compact_every"), [(None, 16), (1, 2), (2, 16), (3, 1)])
def test_any_order_of_runs_gives_the_same_table(spark, tmp_path, seed, compact_every):
    steps = [("load", r) for r in RESPONSES] + [("delete", d) for d in DELETES]
    if seed:
        random.Random(seed).shuffle(steps)
    state = VersionedState(spark, str(tmp_path))
    stored = [tuple({"partner_order_id": k, "customer_code": c}.get(n) for n in ORDER_COLUMNS) for k, c in
              [("stored", "D"), ("s", "S"), ("kept", "K")]]
    ingest.bootstrap(spark, state, orders=spark.createDataFrame(stored, ORDER_SCHEMA))
    version = 0
    while steps:
        kind = steps[0][0]
        batch = []
        while steps and steps[0][0] == kind and len(batch) < 4:
            batch.append(steps.pop(0)[1])
        version += 1
        if kind == "load":
            rows = [(i, 1, hour(h), 200, json.dumps([{"order_id": k, "customer_code": c} for k, c in orders.items()]))
                    for i, h, orders in batch]
            ingest.ingest_feed(spark, spark.createDataFrame(rows, SNAPSHOT_SCHEMA), state, version, compact_every=compact_every)
        else:
            rows = [(k, hour(h)) for k, h in batch]
            ingest.delete_orders(spark, state, spark.createDataFrame(rows, DELETE_SCHEMA), version, compact_every)
    result = ingest.IngestResult(version, False, state)
    assert {r["partner_order_id"]: r["customer_code"] for r in result.orders().collect()} == LEFT
    totals = {r["customer_code"]: r["total_orders"] for r in result.customers().collect()}
    assert {code for code, n in totals.items() if n} == set(LEFT.values())
    assert totals["D"] == totals["S"] == 0
