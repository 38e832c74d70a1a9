"""The feed archive against a plain-Python search for equal elements."""

import json
from collections import Counter

from ledgerline.plans import jobs
from ledgerline.plans.feed_archive import FeedArchive
from ledgerline.plans.state import VersionedState
from ledgerline.schemas import SNAPSHOT_SCHEMA
from ledgerline.sources.tables import Tables
from tests import reference as ref
from tests.helpers import bag


def comparable(value):
    """Equal for equal JSON values only; True and 1 differ, 1 and 1.0 do not."""
    if isinstance(value, dict):
        return "object", frozenset((name, comparable(inner)) for name, inner in value.items())
    if isinstance(value, list):
        return "array", tuple(map(comparable, value))
    return ref.kind(value), value


def first_places(elements):
    first, rows = {}, Counter()
    for snapshot_id, pos, value in sorted(elements, key=lambda e: e[:2]):
        rows[(snapshot_id, pos, *first.setdefault(comparable(value), (snapshot_id, pos)))] += 1
    return rows, len(first)


def test_every_element_is_found_where_it_first_came(spark, tables_dir):
    assert bag(jobs.compact_feed_archive(spark, tables_dir)) == first_places(ref.feed(tables_dir)[0])[0]


def test_responses_are_rebuilt(spark, tables_dir, tmp_path):
    archive = FeedArchive(spark, VersionedState(spark, str(tmp_path)))
    t = Tables(spark, tables_dir)
    assert archive.add(t.feed_snapshots) and not archive.add(t.feed_snapshots)
    assert archive.table("elements").count() == first_places(ref.feed(tables_dir)[0])[1]
    landed = {s["snapshot_id"]: s for s in ref.snapshots(tables_dir)}
    rebuilt = {r["snapshot_id"]: r.asDict() for r in archive.rebuild().collect()}
    assert set(rebuilt) == set(landed)
    for snapshot_id, old in landed.items():
        new = rebuilt[snapshot_id]
        values = ref.body_array(old["body"]) if old["http_status"] == 200 else None
        if values is None:
            assert new == old
        else:
            assert comparable(json.loads(new.pop("body"))) == comparable(values)
            assert new == {k: v for k, v in old.items() if k != "body"}


def test_numbers_compare_by_value_and_texts_exactly(spark, tmp_path):
    body = r"""[1000, 1e3, 1000.0, "1000", "1e3", {"a": 1.50, "b": [2.0]}, {"b": [2], "a": 1.5}, {"a": 1.5}, {"a": 1.5, "b": null},
        0.1, 1e-1, 1e20, 100000000000000000000, "x\" 1.0 ", "x\" 1 ", {"1.0": 1.0}, {"1": 1}, {"k": 1, "k": 2.5}, {"k": 2.5},
        true, "true", null, -0.0, 0, 1.5e300, [], {}, "", 12345678.5, 1.23456785E7, {"d": 1e-7, "t": "2.0"}, {"t": "2.0", "d": 0.0000001}]"""
    archive = FeedArchive(spark, VersionedState(spark, str(tmp_path)))
    archive.add(spark.createDataFrame([(1, 1, None, 200, body)], SNAPSHOT_SCHEMA))
    expected, _ = first_places([(1, pos, value) for pos, value in enumerate(json.loads(body))])
    assert bag(archive.table("contents")) == expected
