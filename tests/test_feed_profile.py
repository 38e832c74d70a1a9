"""The profile of feed fields against a recursive count in plain Python."""

import json
from collections import defaultdict

from ledgerline.plans import jobs
from ledgerline.plans.feed_profile import feed_schema_profile
from ledgerline.schemas import SNAPSHOT_SCHEMA
from tests import reference as ref

TOP = ["order_id", "internal_id", "order_status", "customer_code", "created_at", "updated_at", "payment_amount"]
INSIDE = {
    "additional_info": ["document_url", "aboutorder_info6", "aboutorder_info7"],
    "partner": ["internal_id", "aboutpartner_info1", "aboutpartner_info2", "aboutpartner_info3"],
    "payment_details": ["internal_id", "aboutpayment_info1", "aboutpayment_info2"],
    "responsible_user": ["username"],
}
LOADED = {(n,) for n in [*TOP, *INSIDE, *[f"aboutorder_info{i}" for i in range(1, 6)]]} | {(o, n) for o in INSIDE for n in INSIDE[o]}


def profile(elements):
    found = defaultdict(list)

    def walk(snapshot_id, value, path):
        for name, inner in value.items():
            found[(*path, name), ref.kind(inner)].append(snapshot_id)
            if isinstance(inner, dict):
                walk(snapshot_id, inner, (*path, name))

    for snapshot_id, _, record in elements:
        if isinstance(record, dict):
            walk(snapshot_id, record, ())
    return {(*at, len(ids), min(ids), max(ids), at[0] in LOADED) for at, ids in found.items()}


def rows(df):
    return {(tuple(r["path"]), *tuple(r)[1:]) for r in df.collect()}


def test_profile_of_the_feed(spark, tables_dir):
    assert rows(jobs.feed_schema_profile(spark, tables_dir)) == profile(ref.feed(tables_dir)[0])


def test_odd_names_and_deep_objects(spark):
    body = """[{"a.b": {"": {"$.x": [{"no": 1}], "\u00e9 ": 1e3}}, "partner": {"internal_id": null, "x": {}}, "partner.x": "t"},
               {"twice": 1, "twice": "later"}, "text", null, [{"in": 1}], {}, {"1": {"2": {"3": {"4": true}}}}]"""
    snapshots = spark.createDataFrame([(5, 1, None, 200, body), (6, 1, None, 500, body), (7, 1, None, 200, "[{")], SNAPSHOT_SCHEMA)
    expected = profile([(5, 0, record) for record in json.loads(body)])
    assert rows(feed_schema_profile(spark, snapshots)) == expected
    assert feed_schema_profile(spark, snapshots.limit(0)).count() == 0
