"""Hand-built cases. All order records, URLs and tokens here are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from ledgerline.operators import customers as customer_ops
from ledgerline.operators import feed as feed_ops
from ledgerline.operators import orders as order_ops
from ledgerline.schemas import ORDER_SCHEMA, SNAPSHOT_SCHEMA
from ledgerline.session import apply_feed_settings
from ledgerline.sources.feed_api import HttpFeedTransport, fetch_feed

T0 = dt.datetime(2024, 3, 5, 12, 0, 0)


def snapshots(spark, bodies):
    rows = [(i + 1, 1, T0, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def records(spark, elements, body=None):
    apply_feed_settings(spark)
    return feed_ops.feed_records(snapshots(spark, [body if body is not None else json.dumps(elements)]))


def by_pos(df):
    return {r["pos"]: r for r in df.collect()}


def test_timestamps(spark):
    values = [
        "2024-03-05T10:20:30.987+03:00", "2024-03-05T10:20:30Z", "2024-03-05 10:20:30", "2024-03-05",
        "", None, "junk", "2024-02-30T00:00:00", "2024-03-05T10:20+03:00", "31.12.2024", "n/a",
    ]
    recs = [{"order_id": str(i), "created_at": v} for i, v in enumerate(values)]
    got = by_pos(feed_ops.parse_timestamp_fields(snapshots(spark, [json.dumps(recs)])))
    expected_ok = [True] * 6 + [False] * 5
    for i, v in enumerate(values):
        assert got[i]["ok"] is expected_ok[i], v
    assert got[0]["value"] == got[1]["value"] == got[2]["value"] == dt.datetime(2024, 3, 5, 10, 20, 30)
    assert got[3]["value"] == dt.datetime(2024, 3, 5)
    assert all(got[i]["value"] is None for i in range(4, 11))


def test_amounts(spark):
    body = (
        '[{"order_id":"a","payment_amount":"12.50"},{"order_id":"b","payment_amount":7.25},'
        '{"order_id":"c","payment_amount":" 3 "},{"order_id":"d","payment_amount":"1e2"},'
        '{"order_id":"e","payment_amount":"0"},{"order_id":"f","payment_amount":0},'
        '{"order_id":"g","payment_amount":0.0},{"order_id":"h","payment_amount":""},'
        '{"order_id":"i","payment_amount":false},{"order_id":"j","payment_amount":null},'
        '{"order_id":"k","payment_amount":"1.005"},{"order_id":"l","payment_amount":"1,5"},'
        '{"order_id":"m","payment_amount":true},{"order_id":"n"}]'
    )
    got = by_pos(feed_ops.parse_amount_field(snapshots(spark, [body])))
    expected = [
        (Decimal("12.50"), True), (Decimal("7.25"), True), (Decimal("3.00"), True), (Decimal("100.00"), True),
        (Decimal("0.00"), True), (None, True), (None, True), (None, True), (None, True), (None, True),
        (Decimal("1.01"), True), (None, False), (None, False),
    ]
    assert [(got[i]["amount"], got[i]["ok"]) for i in range(13)] == expected
    assert 13 not in got


def test_record_shapes(spark):
    recs = [
        {"order_id": None},
        {"x": 1},
        {"order_id": 0},
        {"order_id": ""},
        {"order_id": "p1", "partner": None},
        {"order_id": "p2", "partner": "P?"},
        {"order_id": "r1", "responsible_user": None},
        {"order_id": "r2", "responsible_user": "op"},
        {"order_id": "r3", "responsible_user": {}},
        {"order_id": "r4", "responsible_user": {"username": "u"}},
        {"order_id": "s1", "order_status": "1"},
        {"order_id": "s2", "order_status": 1.5},
        {"order_id": "s3", "order_status": "done"},
        "order withdrawn",
        17,
        None,
    ]
    got = by_pos(records(spark, recs))
    assert got[0]["element_class"] == got[1]["element_class"] == "keyless"
    assert got[2]["partner_order_id"] == "0" and got[2]["element_class"] == "valid"
    assert got[3]["partner_order_id"] == "" and got[3]["element_class"] == "valid"
    assert got[4]["reason"] == got[5]["reason"] == "bad_object"
    assert [got[i]["responsible_user_username"] for i in (6, 7, 8, 9)] == [None, None, None, "u"]
    assert all(got[i]["element_class"] == "valid" for i in (6, 7, 8, 9))
    assert got[10]["status"] == 1
    assert got[11]["reason"] == got[12]["reason"] == "bad_status"
    assert all(got[i]["reason"] == "not_object" for i in (13, 14, 15))


def test_duplicate_key_last_wins_and_truncated_body(spark):
    body = '[{"order_id": "1", "customer_code": "A", "customer_code": "B"}]'
    got = records(spark, None, body=body).collect()
    assert got[0]["customer_code"] == "B"
    rejected = feed_ops.split_invalid(records(spark, None, body='[{"order_id": "1"}, {"order_id"')).collect()
    assert [(r["pos"], r["reason"]) for r in rejected] == [(None, "bad_body")]


def _orders(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in ORDER_SCHEMA.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in ORDER_SCHEMA.fields))
    return spark.createDataFrame(full, ORDER_SCHEMA)


def test_new_key_twice_and_older_update_wins(spark):
    recs = [
        {"order_id": "n1", "customer_code": "A", "updated_at": "2024-03-05 10:00:00"},
        {"order_id": "n1", "customer_code": "A", "updated_at": "2024-03-04 10:00:00"},
        {"order_id": "s1", "customer_code": "A", "payment_amount": None, "updated_at": "2024-01-01"},
    ]
    valid = feed_ops.flatten_orders(records(spark, recs))
    stored = _orders(spark, [{"partner_order_id": "s1", "customer_code": "A", "payment_amount": Decimal("5.00"),
                              "updated_at": dt.datetime(2024, 6, 1)}])
    counts = order_ops.load_counts(stored, valid).collect()[0]
    assert (counts["added"], counts["updated"]) == (1, 2)
    merged = {r["partner_order_id"]: r for r in order_ops.upsert_orders(stored, order_ops.latest_batch(valid)).collect()}
    assert merged["n1"]["updated_at"] == dt.datetime(2024, 3, 4, 10)
    assert merged["s1"]["payment_amount"] is None and merged["s1"]["updated_at"] == dt.datetime(2024, 1, 1)


def test_move_to_unseen_customer(spark):
    before = _orders(spark, [
        {"partner_order_id": "1", "customer_code": "A", "status": 1},
        {"partner_order_id": "2", "customer_code": "A", "status": 0},
    ])
    batch = _orders(spark, [{"partner_order_id": "1", "customer_code": "B", "status": 1}])
    after = order_ops.upsert_orders(before, batch)
    customers = customer_ops.customer_summary(before)
    updated = customer_ops.update_customers(customers, after, batch)
    assert {r["customer_code"]: r["total_orders"] for r in updated.collect()} == {"A": 2}
    changes = order_ops.diff_orders(before, batch)
    maintained = customer_ops.maintain_customers(customers, after, changes)
    assert {r["customer_code"]: (r["total_orders"], r["completed_orders"]) for r in maintained.collect()} == {
        "A": (1, 0), "B": (1, 1),
    }


class FakeResponse:
    def __init__(self, status, content=b""):
        self.status_code = status
        self.content = content
        self.text = content.decode("utf-8")


class FakeFeedSession:
    """Answers 401 to the made-up first token and 200 with one record afterwards."""

    def post(self, url, data, headers, timeout):
        if headers["Authorization"] == "Bearer first-made-up-token":
            return FakeResponse(401)
        return FakeResponse(200, b'[{"order_id": "9"}]')


def _token(refresh):
    return "second-made-up-token" if refresh else "first-made-up-token"


def test_feed_refreshes_token_once(spark):
    requests = spark.createDataFrame(
        [(1, {}, {}, (0, 512, True))],
        "request_id int, filter map<string,string>, sort map<string,boolean>, "
        "limit struct<last_id:bigint,max_results:int,descending:boolean>",
    )
    transport = HttpFeedTransport("https://api.example.test/orders", _token, session_factory=FakeFeedSession, partitions=1)
    rows = fetch_feed(requests, transport, batch_id=7).collect()
    assert len(rows) == 1
    assert rows[0]["http_status"] == 200 and rows[0]["body"] == '[{"order_id": "9"}]'
    assert rows[0]["snapshot_id"] == (7 << 32) + 1


class FlakySession:
    """Fails on the first two attempts of each made-up URL, then answers with its bytes."""

    def __init__(self, path):
        self.path = path

    def get(self, url, timeout):
        import os

        marker = os.path.join(self.path, "flaky-" + url.rsplit("/", 1)[-1])
        n = int(open(marker).read()) if os.path.exists(marker) else 0
        with open(marker, "w") as f:
            f.write(str(n + 1))
        if n < 2:
            raise TimeoutError("made-up timeout")
        return FakeResponse(200, b"abc")


def test_all_or_nothing_loading_fails_on_a_rejected_element(spark):
    import pytest

    recs = [{"order_id": "1", "order_status": 1}, {"order_id": "2", "order_status": 1.5}]
    with pytest.raises(Exception, match="rejected feed element: bad_status"):
        feed_ops.reject_on_error(records(spark, recs)).collect()


def test_zero_amount_can_be_kept(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions import json_values as J

    df = spark.createDataFrame([('{"a": 0}',), ('{"a": "0"}',), ('{"a": 0.0}',)], "j string")
    v = F.variant_get(F.parse_json("j"), "$.a", "variant")
    keep, _ = J.parse_amount(v, zero_as_null=False)
    drop, _ = J.parse_amount(v)
    got = [(r["keep"], r["drop"]) for r in df.select(keep.alias("keep"), drop.alias("drop")).collect()]
    assert got == [(Decimal("0.00"), None), (Decimal("0.00"), Decimal("0.00")), (Decimal("0.00"), None)]


def test_feed_page_cursor_order_and_filter(spark):
    from ledgerline.operators.requests import feed_page

    orders = _orders(spark, [
        {"partner_order_id": str(k), "payment_method_id": "M1" if k % 2 else "M2"} for k in range(1, 11)
    ])
    requests = spark.createDataFrame(
        [
            (1, {}, {}, (0, 3, True)),
            (2, {}, {}, (5, 2, False)),
            (3, {"payment_method_id": "M1"}, {}, (0, 10, True)),
            (4, {"payment_method_id": ""}, {}, (8, 2, True)),
        ],
        "request_id int, filter map<string,string>, sort map<string,boolean>, "
        "limit struct<last_id:bigint,max_results:int,descending:boolean>",
    )
    pages = {}
    for r in feed_page(requests, orders, salts=3).collect():
        pages.setdefault(r["request_id"], []).append((r["rank"], r["partner_order_id"]))
    assert sorted(pages[1]) == [(1, "10"), (2, "9"), (3, "8")]
    assert sorted(pages[2]) == [(1, "6"), (2, "7")]
    assert sorted(pages[3]) == [(1, "9"), (2, "7"), (3, "5"), (4, "3"), (5, "1")]
    assert sorted(pages[4]) == [(1, "7"), (2, "6")]


def test_reconciliation_after_a_move_and_deletes_that_empty_a_customer(spark):
    before = _orders(spark, [
        {"partner_order_id": "1", "customer_code": "A", "status": 1, "payment_amount": Decimal("10.00")},
        {"partner_order_id": "2", "customer_code": "A", "status": 0},
        {"partner_order_id": "3", "customer_code": None, "status": 1},
    ])
    batch = _orders(spark, [{"partner_order_id": "1", "customer_code": "B", "status": 1,
                             "payment_amount": Decimal("10.00")}])
    after = order_ops.upsert_orders(before, batch)
    stored = customer_ops.update_customers(customer_ops.customer_summary(before), after, batch)
    fresh = customer_ops.customer_summary(after)
    got = {r["customer_code"]: (r["kind"], r["stored_total"], r["fresh_total"])
           for r in customer_ops.customer_reconciliation(stored, fresh).collect()}
    assert got == {"A": ("stale", 2, 1), "B": ("missing", None, 1)}

    deletes = spark.createDataFrame([("2",), ("2",), ("unknown",)], "partner_order_id string")
    remaining = order_ops.delete_keys(after, deletes)
    refreshed = customer_ops.delete_customers(fresh, after, remaining, deletes)
    rows = {r["customer_code"]: (r["completed_orders"], r["total_orders"], r["minamount"]) for r in refreshed.collect()}
    assert rows == {"A": (0, 0, None), "B": (1, 1, Decimal("10.00")), None: (1, 1, None)}


def _responses(spark, *bodies):
    return spark.createDataFrame(
        [(i, 1, None, 200, body) for i, body in enumerate(bodies)],
        "snapshot_id long, request_id int, fetched_at timestamp_ntz, http_status int, body string",
    )


def test_only_complete_arrays_are_loaded(spark):
    from ledgerline.operators import feed

    bad = ['[{"order_id":1}] x', '[{"order_id":5}][{"order_id":6}]', "[1],[2]", "[1]] junk", "[1", '{"a":1}', None]
    loadable = feed.read_snapshots(_responses(spark, *bad, "[]", '[{"order_id":5}]')).orderBy("snapshot_id")
    assert [r["loadable"] for r in loadable.collect()] == [False] * len(bad) + [True, True]
    rejected = feed.feed_records(_responses(spark, *bad)).collect()
    assert {r["reason"] for r in rejected} == {"bad_body"} and len(rejected) == len(bad)


def test_values_are_read_from_their_full_text(spark):
    from decimal import Decimal

    from ledgerline.operators import feed

    body = (
        '[{"order_id":"a","order_status":1.00000000001},{"order_id":"b","created_at":"2024-03-05\\n"},'
        '{"order_id":"c","payment_amount":0.00499999999995,"order_status":1.0},'
        '{"order_id":"d","order_status":1e7},{"order_id":"e","order_status":1e-7},{"order_id":"f","order_status":1e300},'
        '{"order_id":"g","order_status":-2.5E9},{"order_id":"h","order_status":12345678.5},{"order_id":"i","order_status":1e2}]'
    )
    records = feed.feed_records(_responses(spark, body))
    reasons = {r["pos"]: r["reason"] for r in records.collect()}
    bad = dict.fromkeys([0, 4, 5, 6, 7], "bad_status")
    assert reasons == dict.fromkeys(range(9)) | bad | {1: "bad_timestamp"}
    rows = {r["partner_order_id"]: r for r in feed.flatten_orders(records).collect()}
    assert {key: r["status"] for key, r in rows.items()} == {"c": 1, "d": 10_000_000, "i": 100}
    assert rows["c"]["payment_amount"] == Decimal("0.00")


def test_wall_clock_values_do_not_depend_on_the_session_zone(spark):
    import datetime as dt

    from ledgerline.functions.receipts import added_at
    from ledgerline.operators.reports import late_snapshots

    times = [dt.datetime(2024, 3, 10, 4), dt.datetime(2024, 3, 10, 1)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        landed = spark.createDataFrame([(i, str(t)) for i, t in enumerate(times)], "snapshot_id long, t string")
        landed = landed.selectExpr("snapshot_id", "cast(t as timestamp_ntz) fetched_at")
        assert [r["lag_seconds"] for r in late_snapshots(landed).collect()] == [10800]
        stamped = spark.range(1).select(added_at(times[0]).cast("string").alias("t"))
        assert stamped.first()["t"] == "2024-03-10 04:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_code_variants_map_each_character_alone(spark):
    from ledgerline.operators.reports import customer_code_variants

    codes = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",), ("İx",), ("ix",), ("A",)], "customer_code string")
    assert {r["norm"] for r in customer_code_variants(codes).collect()} == {"οδοσ", "ix"}


class SteadySession:
    """Answers every made-up receipt request."""

    def get(self, url, **kwargs):
        return FakeResponse(200, b"abc")


def test_receipt_ages_fall_in_one_bucket_each(spark):
    from pyspark.sql import functions as F

    from ledgerline.operators.reports import receipt_age_report

    created = ["2024-05-16 00:00:00", "2024-05-14 00:00:00", "2024-05-14 00:00:01", "2024-05-08 00:00:00",
               "2024-04-15 00:00:01", "2024-04-15 00:00:00", None, "2020-01-01 00:00:00"]
    orders = spark.createDataFrame([(str(i), None, t) for i, t in enumerate(created)],
                                   "partner_order_id string, customer_code string, created_at string")
    orders = orders.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    ledger = spark.createDataFrame([("7",)], "partner_order_id string")
    (row,) = receipt_age_report(orders, ledger, "2024-05-15 00:00:00").collect()
    assert tuple(row)[1:7] == (7, 2, 1, 2, 1, 1) and str(row["oldest_created_at"]) == "2024-04-15 00:00:00"
