from collections import Counter

from ledgerline.operators import feed as feed_ops
from ledgerline.plans import jobs
from ledgerline.schemas import SNAPSHOT_SCHEMA
from tests import reference as ref
from tests.helpers import bag


def test_read_snapshots(spark, tables_dir):
    expected = Counter()
    for s in ref.snapshots(tables_dir):
        loadable = s["http_status"] == 200 and ref.body_array(s["body"]) is not None
        expected[(s["snapshot_id"], s["request_id"], s["fetched_at"], s["http_status"], loadable)] += 1
    assert bag(jobs.read_snapshots(spark, tables_dir)) == expected


def test_snapshot_counts(spark, tables_dir):
    expected = Counter()
    for s in ref.snapshots(tables_dir):
        arr = ref.body_array(s["body"])
        expected[(s["snapshot_id"], None if arr is None else len(arr))] += 1
    assert bag(jobs.snapshot_counts(spark, tables_dir)) == expected


def test_explode_records(spark, tables_dir):
    elements, _, _ = ref.feed(tables_dir)
    expected = Counter(
        (sid, pos, ref.kind(rec), ref.text(rec.get("order_id")) if isinstance(rec, dict) else None)
        for sid, pos, rec in elements
    )
    assert bag(jobs.explode_records(spark, tables_dir)) == expected


def test_drop_keyless(spark, tables_dir):
    elements, _, _ = ref.feed(tables_dir)
    expected = Counter(
        (sid, pos, ref.text(rec["order_id"]))
        for sid, pos, rec in elements
        if isinstance(rec, dict) and rec.get("order_id") is not None
    )
    assert bag(jobs.drop_keyless(spark, tables_dir)) == expected


def test_split_invalid(spark, tables_dir):
    _, rejects, _ = ref.feed(tables_dir)
    assert bag(jobs.split_invalid(spark, tables_dir)) == Counter(rejects)


def test_flatten_orders(spark, tables_dir):
    _, _, valid = ref.feed(tables_dir)
    cols = ["snapshot_id", "pos", *ref.ORDER_COLUMNS]
    expected = Counter(tuple(r[c] for c in cols) for r in valid)
    assert bag(jobs.flatten_orders(spark, tables_dir), cols) == expected


def test_valid_and_rejected_are_disjoint(spark, tables_dir):
    valid = {(r["snapshot_id"], r["pos"]) for r in jobs.flatten_orders(spark, tables_dir).collect()}
    rejected = {(r["snapshot_id"], r["pos"]) for r in jobs.split_invalid(spark, tables_dir).collect()}
    assert not valid & rejected


def test_parse_timestamp(spark, tables_dir):
    elements, _, _ = ref.feed(tables_dir)
    expected = Counter()
    for sid, pos, rec in elements:
        if not isinstance(rec, dict) or rec.get("order_id") is None:
            continue
        for f in ("created_at", "updated_at"):
            if f in rec:
                value, ok = ref.parse_ts(rec[f])
                expected[(sid, pos, f, value, ok)] += 1
    assert bag(jobs.parse_timestamp(spark, tables_dir)) == expected


def test_parse_amount(spark, tables_dir):
    elements, _, _ = ref.feed(tables_dir)
    expected = Counter()
    for sid, pos, rec in elements:
        if isinstance(rec, dict) and rec.get("order_id") is not None and "payment_amount" in rec:
            amount, ok = ref.parse_amount(rec["payment_amount"])
            expected[(sid, pos, amount, ok)] += 1
    assert bag(jobs.parse_amount(spark, tables_dir)) == expected


def test_responsible_username(spark, tables_dir):
    elements, _, _ = ref.feed(tables_dir)
    expected = Counter()
    for sid, pos, rec in elements:
        if isinstance(rec, dict) and rec.get("order_id") is not None:
            ru = rec.get("responsible_user")
            name = ref.text(ru["username"]) if isinstance(ru, dict) and "username" in ru else None
            expected[(sid, pos, name)] += 1
    assert bag(jobs.responsible_username(spark, tables_dir)) == expected


def test_feed_quality_report_adds_up(spark, tables_dir):
    for r in jobs.feed_quality_report(spark, tables_dir).collect():
        if r["n_elements"] is not None:
            assert r["n_keyless"] + r["n_rejected"] + r["n_valid"] == r["n_elements"]
        else:
            assert r["n_keyless"] == r["n_rejected"] == r["n_valid"] == 0


def test_reject_reason_counts(spark, tables_dir):
    _, rejects, _ = ref.feed(tables_dir)
    per = {}
    for sid, _, reason in rejects:
        n, ids = per.get(reason, (0, set()))
        ids.add(sid)
        per[reason] = (n + 1, ids)
    expected = Counter((reason, n, len(ids)) for reason, (n, ids) in per.items())
    assert bag(jobs.reject_reason_counts(spark, tables_dir)) == expected


def test_landing_round_trip(spark, sf01):
    landed = bag(jobs.land_snapshots(spark, sf01))
    rows = ref.rows(sf01, "feed_snapshots")
    requests = {r["request_id"] for r in ref.rows(sf01, "feed_requests")}
    expected = Counter((r["snapshot_id"], r["body"]) for r in rows if r["request_id"] in requests)
    assert landed == expected


def test_bodies_landed_once_are_not_shuffled(spark):
    rows = [(i, 1, None, 200, f"[{i}]") for i in range(30)]
    once = feed_ops.distinct_snapshots(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), few_responses=0)
    assert "Exchange" not in once._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in once._jdf.queryExecution().sparkPlan().toString()
    copied = spark.createDataFrame(rows + rows[:3] + rows[:2], SNAPSHOT_SCHEMA)
    for most_repeated in (10, 1):
        assert bag(feed_ops.distinct_snapshots(copied, most_repeated, 0)) == Counter(rows)
