"""Histories against a plain replay of the feed, one response after the other."""

from collections import Counter

from ledgerline.plans import jobs
from ledgerline.schemas import ORDER_COLUMNS
from tests import reference as ref
from tests.helpers import bag, close

ZERO = (0, 0, None, None, None, None, None)


def test_order_history(spark, tables_dir):
    versions = {r["partner_order_id"]: [(None, None, r)] for r in ref.rows(tables_dir, "order_state")}
    for r in sorted(ref.feed(tables_dir)[2], key=lambda r: (r["snapshot_id"], r["pos"])):
        own = versions.setdefault(r["partner_order_id"], [])
        if not own or any(own[-1][2][c] != r[c] for c in ref.VALUE_COLUMNS):
            own.append((r["snapshot_id"], r["pos"], r))
    expected = Counter()
    for own in versions.values():
        ends = [start for start, _, _ in own[1:]] + [None]
        for number, ((start, pos, r), end) in enumerate(zip(own, ends, strict=True), 1):
            expected[(number, start, pos, end, *[r[c] for c in ORDER_COLUMNS])] += 1
    history = jobs.order_history(spark, tables_dir)
    assert bag(history) == expected
    assert bag(history.where("to_snapshot_id is null"), ORDER_COLUMNS) == bag(jobs.ingest_order_feed(spark, tables_dir))


def test_customer_summary_history(spark, tables_dir):
    orders = {r["partner_order_id"]: r for r in ref.rows(tables_dir, "order_state")}
    valid = {}
    for r in sorted(ref.feed(tables_dir)[2], key=lambda r: (r["snapshot_id"], r["pos"])):
        valid.setdefault(r["snapshot_id"], []).append(r)
    before = ref.summary(orders.values())
    expected = {(None, code): measures for code, measures in before.items()}
    for snapshot_id, records in valid.items():
        orders |= {r["partner_order_id"]: r for r in records}
        after = {code: ZERO for code in before} | ref.summary(orders.values())
        expected |= {(snapshot_id, code): m for code, m in after.items() if before.get(code) != m}
        before = after
    rows = jobs.customer_summary_history(spark, tables_dir).collect()
    got = {(r["snapshot_id"], r["customer_code"]): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) and set(got) == set(expected)
    for at, measures in expected.items():
        assert got[at][:6] == measures[:6] and close(got[at][6], measures[6]), at
