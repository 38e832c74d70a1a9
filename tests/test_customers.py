from collections import Counter

from ledgerline.plans import jobs
from tests import reference as ref
from tests.helpers import close

MEASURES = ["completed_orders", "total_orders", "lastcompleted_order", "last_order", "minamount", "maxamount", "avgamount"]


def as_dict(df):
    out = {}
    for r in df.collect():
        assert r["customer_code"] not in out, "one row per customer"
        out[r["customer_code"]] = tuple(r[m] for m in MEASURES)
    return out


def same(got: dict, expected: dict):
    assert set(got) == set(expected)
    for code, values in expected.items():
        g = got[code]
        assert g[:6] == values[:6], code
        assert close(g[6], values[6]), code


def test_customer_summary(spark, tables_dir):
    same(as_dict(jobs.customer_summary(spark, tables_dir)), ref.summary(ref.rows(tables_dir, "order_state")))


def test_customer_summary_small_cases(spark):
    rows = [
        ("a", 1, "A", 10), ("b", 1, "A", None), ("c", 1, "A", 30), ("d", 0, "A", 99),
        ("e", None, None, 5), ("f", 2, None, 7),
    ]
    df = spark.createDataFrame(
        rows, "partner_order_id string, status int, customer_code string, payment_amount int"
    ).selectExpr(
        "partner_order_id", "status", "customer_code",
        "cast(payment_amount as decimal(18,2)) as payment_amount",
        "timestamp_ntz'2024-01-01 00:00:00' as created_at", "timestamp_ntz'2024-01-02 00:00:00' as updated_at",
    )
    from ledgerline.operators.customers import customer_summary

    got = {r["customer_code"]: r for r in customer_summary(df).collect()}
    a = got["A"]
    assert (a["completed_orders"], a["total_orders"], a["minamount"], a["maxamount"], a["avgamount"]) == (
        3, 4, 10, 30, 20.0,
    )
    n = got[None]
    assert (n["completed_orders"], n["total_orders"], n["minamount"], n["avgamount"]) == (0, 2, None, None)


def test_upsert_customers_equals_full_summary(spark, tables_dir):
    table = {r["partner_order_id"]: r for r in ref.rows(tables_dir, "order_state")}
    _, _, valid = ref.feed(tables_dir)
    for k, r in ref.latest(valid).items():
        table.setdefault(k, {c: r[c] for c in ref.ORDER_COLUMNS})
    same(as_dict(jobs.upsert_customers(spark, tables_dir)), ref.summary(table.values()))


def test_update_customers_is_stale_like_a_trigger(spark, tables_dir):
    before_rows = ref.rows(tables_dir, "order_state")
    before = ref.summary(before_rows)
    stored_keys = {r["partner_order_id"] for r in before_rows}
    after = ref.merged_orders(tables_dir)
    _, _, valid = ref.feed(tables_dir)
    new_codes = {r["customer_code"] for k, r in ref.latest(valid).items() if k in stored_keys}
    fresh = ref.summary(after.values())
    expected = {code: (fresh[code] if code in new_codes else vals) for code, vals in before.items()}
    same(as_dict(jobs.update_customers(spark, tables_dir)), expected)


def test_maintain_customers(spark, tables_dir):
    before = ref.summary(ref.rows(tables_dir, "order_state"))
    after = ref.summary(ref.merged_orders(tables_dir).values())
    zero = (0, 0, None, None, None, None, None)
    expected = {code: after.get(code, zero) for code in set(before) | set(after)}
    same(as_dict(jobs.maintain_customers(spark, tables_dir)), expected)


def test_delete_orders(spark, tables_dir):
    orders = ref.rows(tables_dir, "order_state")
    deleted = {r["partner_order_id"] for r in ref.rows(tables_dir, "order_deletes")}
    after = ref.summary([o for o in orders if o["partner_order_id"] not in deleted])
    zero = (0, 0, None, None, None, None, None)
    expected = {code: after.get(code, zero) for code in ref.summary(orders)}
    same(as_dict(jobs.delete_orders(spark, tables_dir)), expected)


def test_customer_reconciliation(spark, tables_dir):
    stored = as_dict(jobs.update_customers(spark, tables_dir))
    fresh = ref.summary(ref.merged_orders(tables_dir).values())
    expected = Counter()
    for code in set(stored) | set(fresh):
        s, f = stored.get(code), fresh.get(code)
        if s is None:
            expected[(code, "missing", None, f[1])] += 1
        elif f is None:
            expected[(code, "extra", s[1], None)] += 1
        elif s[:6] != f[:6] or not close(s[6], f[6]):
            expected[(code, "stale", s[1], f[1])] += 1
    got = Counter(tuple(r) for r in jobs.customer_reconciliation(spark, tables_dir).collect())
    assert got == expected
