import math
import re
from collections import Counter, defaultdict

from ledgerline.plans import jobs
from tests import reference as ref
from tests.helpers import bag


def test_url_extension_on_pending(spark, tables_dir):
    orders = ref.pending(ref.rows(tables_dir, "order_state"), ref.rows(tables_dir, "receipt_ledger"))
    expected = Counter((u, ref.url_extension(u)) for u in {o["document_url"] for o in orders})
    assert bag(jobs.url_extension(spark, tables_dir)) == expected


def test_receipt_url_drift(spark, tables_dir):
    urls = {o["partner_order_id"]: o["document_url"] for o in ref.rows(tables_dir, "order_state")}
    pairs = {(r["partner_order_id"], r["receipt_path"]) for r in ref.rows(tables_dir, "receipt_ledger")}
    expected = Counter()
    for key, path in pairs:
        if key in urls:
            stored = path.rsplit("_receipt", 1)[1]
            current = ref.url_extension(urls[key])
            if stored != current:
                expected[(key, path, stored, current)] += 1
    assert bag(jobs.receipt_url_drift(spark, tables_dir)) == expected


def test_filter_feed(spark, tables_dir):
    orders = ref.rows(tables_dir, "order_state")
    expected = Counter()
    for req in ref.rows(tables_dir, "feed_requests"):
        conds = {k: v for k, v in (req["filter"] or []) if v not in (None, "")}
        for o in orders:
            if all(k in o and o[k] is not None and str(o[k]) == v for k, v in conds.items()):
                expected[(req["request_id"], o["partner_order_id"])] += 1
    assert bag(jobs.filter_feed(spark, tables_dir)) == expected


def test_feed_page_respects_size_and_filter(spark, tables_dir):
    pages = jobs.feed_page(spark, tables_dir).collect()
    limits = {r["request_id"]: r["limit"]["max_results"] for r in ref.rows(tables_dir, "feed_requests")}
    per = defaultdict(list)
    for r in pages:
        per[r["request_id"]].append(r["rank"])
    for rid, ranks in per.items():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
        assert len(ranks) <= limits[rid]


def test_feed_quality_report(spark, tables_dir):
    elements, rejects, valid = ref.feed(tables_dir)
    expected = {}
    for s in ref.snapshots(tables_dir):
        arr = ref.body_array(s["body"])
        n = len(arr) if (arr is not None and s["http_status"] == 200) else None
        expected[s["snapshot_id"]] = [n, 0, 0, 0]
    for sid, pos, rec in elements:
        if isinstance(rec, dict) and rec.get("order_id") is None:
            expected[sid][1] += 1
    for sid, pos, _ in rejects:
        if pos is not None:
            expected[sid][2] += 1
    for r in valid:
        expected[r["snapshot_id"]][3] += 1
    got = {r["snapshot_id"]: list(r)[1:] for r in jobs.feed_quality_report(spark, tables_dir).collect()}
    assert got == expected


def test_customer_code_variants(spark, tables_dir):
    groups = defaultdict(lambda: [set(), 0])
    for o in ref.rows(tables_dir, "order_state"):
        c = o["customer_code"]
        if c is not None:
            g = groups[c.strip().lower()]
            g[0].add(c)
            g[1] += 1
    expected = Counter((n, len(cs), k) for n, (cs, k) in groups.items() if len(cs) >= 2)
    assert bag(jobs.customer_code_variants(spark, tables_dir)) == expected


def test_approx_distinct_customers_daily_within_five_percent(spark, tables_dir):
    exact = defaultdict(set)
    days = set()
    for o in ref.rows(tables_dir, "order_state"):
        if o["created_at"] is not None:
            days.add(o["created_at"].date())
            if o["customer_code"] is not None:
                exact[o["created_at"].date()].add(o["customer_code"])
    got = {r["day"]: r["approx_customers"] for r in jobs.approx_distinct_customers_daily(spark, tables_dir).collect()}
    assert set(got) == days
    for day in days:
        assert abs(got[day] - len(exact[day])) <= 0.05 * len(exact[day])


def test_approx_quantiles_rank_bounds(spark, tables_dir):
    amounts = defaultdict(list)
    for o in ref.rows(tables_dir, "order_state"):
        if o["status"] == 1 and o["payment_amount"] is not None:
            amounts[o["customer_code"]].append(o["payment_amount"])
    got = {r["customer_code"]: r for r in jobs.approx_completed_amount_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(amounts)
    for code, values in amounts.items():
        values.sort()
        n = len(values)
        r = got[code]
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_heavy_customers(spark, tables_dir):
    _, _, valid = ref.feed(tables_dir)
    counts = Counter(r["customer_code"] for r in valid)
    total = sum(counts.values())
    got = {r["customer_code"]: r["est_share"] for r in jobs.approx_heavy_customers(spark, tables_dir).collect()}
    for code, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert code in got
        if share < 0.009:
            assert code not in got
        if code in got:
            assert abs(got[code] - share) <= 0.001


def test_missed_order_ranges(spark, tables_dir):
    first_seen = {}
    for snapshot_id, _, record in sorted(ref.feed(tables_dir)[0], key=lambda e: e[:2]):
        if isinstance(record, dict):
            first_seen.setdefault(ref.text(record.get("order_id")), snapshot_id)
    for table in ("order_state", "order_deletes", "receipt_ledger"):
        for r in ref.rows(tables_dir, table):
            first_seen.setdefault(r["partner_order_id"], None)
    numbers = {}
    for key, snapshot_id in first_seen.items():
        if key and re.fullmatch("[0-9]{1,18}", key):
            numbers.setdefault(int(key), []).append(snapshot_id)
    known = sorted(numbers)
    expected = Counter(
        (a + 1, b - 1, b - a - 1, min((s for s in numbers[b] if s is not None), default=None))
        for a, b in zip(known, known[1:]) if b > a + 1
    )
    assert expected and bag(jobs.missed_order_ranges(spark, tables_dir)) == expected


def test_order_field_changes(spark, tables_dir):
    table = {r["partner_order_id"]: r for r in ref.rows(tables_dir, "order_state")}
    _, _, valid = ref.feed(tables_dir)
    stored = [(table[k], r) for k, r in ref.latest(valid).items() if k in table]
    expected = Counter((c, sum(1 for o, n in stored if o[c] != n[c]), len(stored)) for c in ref.VALUE_COLUMNS)
    assert bag(jobs.order_field_changes(spark, tables_dir)) == expected


def test_feed_key_overlap(spark, tables_dir):
    _, _, valid = ref.feed(tables_dir)
    seen = set()
    per = defaultdict(lambda: [0, 0, 0])
    for r in sorted(valid, key=lambda r: (r["snapshot_id"], r["pos"])):
        row = per[r["snapshot_id"]]
        row[0] += 1
        if r["partner_order_id"] in seen:
            row[1] += 1
        else:
            row[2] += 1
            seen.add(r["partner_order_id"])
    expected = Counter((sid, *v) for sid, v in per.items())
    assert bag(jobs.feed_key_overlap(spark, tables_dir)) == expected
