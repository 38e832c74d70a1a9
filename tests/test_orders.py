from collections import Counter

from ledgerline.plans import jobs
from tests import reference as ref
from tests.helpers import bag


def test_latest_per_order(spark, tables_dir):
    _, _, valid = ref.feed(tables_dir)
    expected = Counter((k, r["snapshot_id"], r["pos"]) for k, r in ref.latest(valid).items())
    assert bag(jobs.latest_per_order(spark, tables_dir)) == expected


def test_classify_and_load_counts(spark, tables_dir):
    stored = {r["partner_order_id"] for r in ref.rows(tables_dir, "order_state")}
    _, _, valid = ref.feed(tables_dir)
    seen = set(stored)
    expected = Counter()
    added = updated = 0
    for r in sorted(valid, key=lambda r: (r["snapshot_id"], r["pos"])):
        key = r["partner_order_id"]
        action = "update" if key in seen else "insert"
        seen.add(key)
        expected[(r["snapshot_id"], r["pos"], key, action)] += 1
        added += action == "insert"
        updated += action == "update"
    assert bag(jobs.classify_orders(spark, tables_dir)) == expected
    assert bag(jobs.load_counts(spark, tables_dir)) == Counter({(added, updated): 1})


def test_upsert_orders(spark, tables_dir):
    expected = Counter(tuple(r[c] for c in ref.ORDER_COLUMNS) for r in ref.merged_orders(tables_dir).values())
    assert bag(jobs.upsert_orders(spark, tables_dir), ref.ORDER_COLUMNS) == expected


def test_ingest_order_feed_equals_upsert(spark, tables_dir):
    expected = Counter(tuple(r[c] for c in ref.ORDER_COLUMNS) for r in ref.merged_orders(tables_dir).values())
    assert bag(jobs.ingest_order_feed(spark, tables_dir), ref.ORDER_COLUMNS) == expected


def test_insert_new_orders(spark, tables_dir):
    table = {r["partner_order_id"]: r for r in ref.rows(tables_dir, "order_state")}
    _, _, valid = ref.feed(tables_dir)
    for k, r in ref.latest(valid).items():
        table.setdefault(k, {c: r[c] for c in ref.ORDER_COLUMNS})
    expected = Counter(tuple(r[c] for c in ref.ORDER_COLUMNS) for r in table.values())
    assert bag(jobs.insert_new_orders(spark, tables_dir), ref.ORDER_COLUMNS) == expected


def test_diff_orders(spark, tables_dir):
    table = {r["partner_order_id"]: r for r in ref.rows(tables_dir, "order_state")}
    _, _, valid = ref.feed(tables_dir)
    expected = Counter()
    for k, r in ref.latest(valid).items():
        old = table.get(k)
        if old is None:
            change = "insert"
        elif any(old[c] != r[c] for c in ref.VALUE_COLUMNS):
            change = "changed"
        else:
            change = "unchanged"
        expected[(k, change, old["customer_code"] if old else None, r["customer_code"])] += 1
    assert bag(jobs.diff_orders(spark, tables_dir)) == expected


def test_customer_moves(spark, tables_dir):
    table = {r["partner_order_id"]: r for r in ref.rows(tables_dir, "order_state")}
    _, _, valid = ref.feed(tables_dir)
    expected = Counter(
        (k, table[k]["customer_code"], r["customer_code"])
        for k, r in ref.latest(valid).items()
        if k in table and table[k]["customer_code"] != r["customer_code"]
    )
    assert bag(jobs.customer_moves(spark, tables_dir)) == expected


def test_order_version_history(spark, tables_dir):
    _, _, valid = ref.feed(tables_dir)
    per = {}
    for r in sorted(valid, key=lambda r: (r["snapshot_id"], r["pos"])):
        per.setdefault(r["partner_order_id"], []).append(r)
    expected = Counter(
        (k, len(rs), len({r["snapshot_id"] for r in rs}), rs[0]["status"], rs[-1]["status"]) for k, rs in per.items()
    )
    assert bag(jobs.order_version_history(spark, tables_dir)) == expected


def test_status_transitions(spark, tables_dir):
    table = {r["partner_order_id"]: r for r in ref.rows(tables_dir, "order_state")}
    _, _, valid = ref.feed(tables_dir)
    seqs = {k: [r["status"]] for k, r in table.items()}
    for r in sorted(valid, key=lambda r: (r["snapshot_id"], r["pos"])):
        seqs.setdefault(r["partner_order_id"], []).append(r["status"])
    expected = Counter()
    for seq in seqs.values():
        for a, b in zip(seq, seq[1:]):
            if a != b:
                expected[(a, b)] += 1
    got = Counter({(r["from_status"], r["to_status"]): r["n"] for r in jobs.status_transitions(spark, tables_dir).collect()})
    assert got == expected


def test_out_of_order_updates(spark, tables_dir):
    _, _, valid = ref.feed(tables_dir)
    prev = {}
    expected = Counter()
    for r in sorted(valid, key=lambda r: (r["snapshot_id"], r["pos"])):
        k = r["partner_order_id"]
        p = prev.get(k, "none")
        if p not in ("none", None) and r["updated_at"] is not None and r["updated_at"] < p:
            expected[(r["snapshot_id"], r["pos"], k, r["updated_at"], p)] += 1
        prev[k] = r["updated_at"]
    assert bag(jobs.out_of_order_updates(spark, tables_dir)) == expected
