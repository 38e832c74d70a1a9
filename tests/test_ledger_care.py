"""Ledger repair and shared receipts against plain-Python versions. Ledger rows are made up where not read."""

from collections import Counter, defaultdict

from ledgerline.plans import jobs, ledger_care
from ledgerline.plans.state import VersionedState
from ledgerline.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from ledgerline.sources.tables import Tables
from tests import reference as ref
from tests.helpers import bag


def kept_row(rows):
    texts = [3, 5, 1, 2]  # path, checksum, transaction, customer
    latest = max(r[4] for r in rows)
    return min((r for r in rows if r[4] == latest), key=lambda r: (r[5] is None, *[(r[t] is None, (r[t] or "").encode()) for t in texts]))


def test_repaired_ledger(spark, tables_dir, tmp_path):
    old = [tuple(r[c] for c in LEDGER_COLUMNS) for r in ref.rows(tables_dir, "receipt_ledger")]
    ordered = {r["partner_order_id"] for r in ref.rows(tables_dir, "order_state")}
    per_order = defaultdict(list)
    for row in old:
        if row[0] in ordered:
            per_order[row[0]].append(row)
    kept = Counter(kept_row(rows) for rows in per_order.values())
    aside = Counter((*r, "repeat" if r[0] in ordered else "orphan") for r in (Counter(old) - kept).elements())
    assert bag(jobs.repair_receipt_ledger(spark, tables_dir)) == kept

    t, state = Tables(spark, tables_dir), VersionedState(spark, str(tmp_path))
    repaired = ledger_care.repair_ledger(spark, t.receipt_ledger, t.order_state, state, 1)
    assert bag(state.read("set_aside", 1)) == aside
    again = ledger_care.repair_ledger(spark, repaired, t.order_state, state, 2)
    assert bag(again) == kept and state.committed() == [1]


def test_reused_receipts(spark, tables_dir):
    rows = [(r["md5_hash"], r["partner_order_id"], r["customer_code"]) for r in ref.rows(tables_dir, "receipt_ledger")]
    added = jobs.collect_receipts(spark, tables_dir)
    rows += [(r["md5_hash"], r["partner_order_id"], r["customer_code"]) for r in added.collect()]
    assert bag(jobs.reused_receipts(spark, tables_dir)) == shared(rows)


def shared(rows):
    orders, customers = defaultdict(set), defaultdict(set)
    for digest, order, customer in rows:
        if digest is not None:
            orders[digest].add(order)
            customers[digest].add(customer)
    return Counter((d, o, len(own), len(customers[d])) for d, own in orders.items() if len(own) > 1 for o in own)


def test_one_file_may_stand_for_very_many_orders(spark):
    rows = [(str(i), None, f"C{i % 7}" if i % 8 else None, "/x", None, "empty") for i in range(3000)]
    rows += [("1", None, "C1", "/x", None, "own"), ("1", None, "C2", "/x", None, "own"), ("2", None, "C", "/x", None, None)]
    got = ledger_care.reused_receipts(spark, spark.createDataFrame(rows, LEDGER_SCHEMA))
    assert bag(got) == shared([(r[5], r[0], r[2]) for r in rows]) and got.count() == 3000
