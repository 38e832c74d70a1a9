import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.receipts import url_extension
from ledgerline.plans import jobs
from tests import reference as ref
from tests.helpers import bag


def test_url_extension_cases(spark):
    cases = {
        "https://h.test/a/r.pdf": ".pdf",
        "https://h.test/r.pdf;v=1.2": ".pdf",
        "https://h.test/my r.pdf": ".pdf",
        "https://h.test/r.PDF?x=a.png#f.gif": ".PDF",
        "https://h.test/r.tar.gz": ".gz",
        "https://h.test/.a.b": ".b",
        "https://h.test/r.": ".",
        "https://h.test/v1.2/r": ".dat",
        "https://h.test/.hidden": ".dat",
        "https://h.test/..a": ".dat",
        "https://h.test/r.pdf/": ".dat",
        "https://h.test": ".dat",
        "": ".dat",
        None: ".dat",
    }
    df = spark.createDataFrame([(k,) for k in cases], "url string")
    got = {r["url"]: r["ext"] for r in df.select("url", url_extension(F.col("url")).alias("ext")).collect()}
    assert got == cases


def test_pending_and_retry(spark, tables_dir):
    orders = ref.rows(tables_dir, "order_state")
    ledger = ref.rows(tables_dir, "receipt_ledger")
    cols = ["partner_order_id", "transaction_id", "customer_code", "document_url"]
    expected = Counter(tuple(o[c] for c in cols) for o in ref.pending(orders, ledger))
    assert bag(jobs.pending_receipts(spark, tables_dir)) == expected
    failed = {r["partner_order_id"] for r in ref.rows(tables_dir, "download_failures")}
    expected = Counter(tuple(o[c] for c in cols) for o in orders if o["partner_order_id"] in failed)
    assert bag(jobs.retry_receipts(spark, tables_dir)) == expected


def test_receipt_path(spark, tables_dir):
    orders = ref.pending(ref.rows(tables_dir, "order_state"), ref.rows(tables_dir, "receipt_ledger"))
    expected = Counter((o["partner_order_id"], ref.receipt_path(o)) for o in orders)
    assert bag(jobs.receipt_path(spark, tables_dir)) == expected


def test_fetch_track_add_clear(spark, tables_dir):
    orders = ref.pending(ref.rows(tables_dir, "order_state"), ref.rows(tables_dir, "receipt_ledger"))
    ans = ref.answers(tables_dir)
    outs = {o["partner_order_id"]: ref.outcome(o, ans, 1) for o in orders}
    expected = Counter((k, *v) for k, v in outs.items())
    assert bag(jobs.fetch_receipts(spark, tables_dir)) == expected

    failures = {r["partner_order_id"] for r in ref.rows(tables_dir, "download_failures")}
    trans = Counter()
    for k, (oc, *_rest) in outs.items():
        failed = oc != "ok"
        t = ("repeat_failure" if k in failures else "first_failure") if failed else (
            "recovered" if k in failures else "ok")
        trans[(k, oc, t)] += 1
    assert bag(jobs.track_failures(spark, tables_dir)) == trans

    added = failures | {k for k, v in outs.items() if v[0] != "ok"}
    assert bag(jobs.add_failures(spark, tables_dir)) == Counter((k,) for k in added)
    cleared = failures - {k for k, v in outs.items() if v[0] == "ok"}
    assert bag(jobs.clear_failures(spark, tables_dir)) == Counter((k,) for k in cleared)


def test_append_ledger_keeps_rows_and_adds_ok(spark, tables_dir):
    ledger = ref.rows(tables_dir, "receipt_ledger")
    orders = ref.pending(ref.rows(tables_dir, "order_state"), ledger)
    ans = ref.answers(tables_dir)
    new = Counter()
    for o in orders:
        oc, _, content, _ = ref.outcome(o, ans, 1)
        if oc == "ok":
            digest = None if content is None else hashlib.md5(content).hexdigest()
            new[(o["partner_order_id"], o["transaction_id"], o["customer_code"], ref.receipt_path(o), digest)] += 1
    cols = ["partner_order_id", "transaction_id", "customer_code", "receipt_path", "md5_hash"]
    old = Counter(tuple(r[c] for c in cols) for r in ledger)
    got = jobs.append_ledger(spark, tables_dir)
    assert bag(got, cols) == old + new
    assert bag(jobs.collect_receipts(spark, tables_dir)) == new


def test_write_and_scan_receipts(spark, tables_dir):
    written = {r["partner_order_id"]: r for r in jobs.write_receipts(spark, tables_dir).collect()}
    orders = ref.pending(ref.rows(tables_dir, "order_state"), ref.rows(tables_dir, "receipt_ledger"))
    ans = ref.answers(tables_dir)
    expected = {}
    for o in orders:
        oc, _, content, _ = ref.outcome(o, ans, 1)
        if oc == "ok":
            body = content or b""
            expected[o["partner_order_id"]] = (ref.receipt_path(o), len(body), hashlib.md5(body).hexdigest())
    assert {k: (r["receipt_path"], r["n_bytes"], r["md5_hash"]) for k, r in written.items()} == expected
    scanned = {r["path"]: (r["n_bytes"], r["md5_hash"]) for r in jobs.scan_receipts(spark, tables_dir).collect()}
    assert scanned == {p[len("/srv/receipts/"):]: (n, h) for p, n, h in expected.values()}


def test_settle_receipts(spark, tables_dir):
    orders = ref.rows(tables_dir, "order_state")
    expected = ref.settle(orders, ref.rows(tables_dir, "receipt_ledger"), ref.answers(tables_dir))
    got = {r["partner_order_id"]: tuple(r)[1:] for r in jobs.settle_receipts(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("job", ["ingest_and_collect_receipts", "stream_receipts"])
def test_receipts_after_ingest(spark, sf01, job):
    orders = list(ref.merged_orders(sf01).values())
    expected = ref.settle(orders, ref.rows(sf01, "receipt_ledger"), ref.answers(sf01))
    got = {r["partner_order_id"]: tuple(r)[1:] for r in getattr(jobs, job)(spark, sf01).collect()}
    assert got == expected


def test_content_md5(spark, tables_dir):
    expected = Counter(
        (u, a, None if r["content"] is None else hashlib.md5(r["content"]).hexdigest())
        for (u, a), r in ref.answers(tables_dir).items()
        if r["http_status"] == 200
    )
    assert bag(jobs.content_md5(spark, tables_dir)) == expected


def test_receipt_integrity_audit_matches_new_files(spark, sf01):
    audit = jobs.receipt_integrity_audit(spark, sf01)
    statuses = Counter(r["status"] for r in audit.collect())
    n_new = jobs.collect_receipts(spark, sf01).count()
    assert statuses["match"] == n_new
    assert statuses["mismatch"] == 0
    assert os.path.isdir(spark.sparkContext.getCheckpointDir().removeprefix("file:"))


def test_url_host(spark):
    from ledgerline.functions.receipts import url_host

    cases = {
        "https://Receipts.Shop-1.TEST/r/1.pdf": "receipts.shop-1.test",
        "http://user@h.test:8080/x": "h.test",
        "https://h.test?q=1": "h.test",
        "/relative/path.pdf": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "url string")
    got = {r["url"]: r["host"] for r in df.select("url", url_host(F.col("url")).alias("host")).collect()}
    assert got == cases


def test_jdbc_slices_cover_every_bucket():
    from ledgerline.sources.tables import hash_slice_predicates

    preds = hash_slice_predicates("partner_order_id", 4)
    assert preds == [f"MOD(CRC32(partner_order_id), 4) = {i}" for i in range(4)]
