"""The order-dependent helpers against brute force on small hand-built rows."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.scans import max_before, neighbours, previous_by_key, range_borders, range_of, top_k_per_group


def test_max_before_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, rng.randint(0, 50)])) for i in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "id long, v int")
    got = {r["id"]: r["m"] for r in max_before(df, "id", "v", "m", ranges=7).collect()}
    for i, _ in rows:
        earlier = [v for j, v in rows if j < i and v is not None]
        assert got[i] == (max(earlier) if earlier else None)


def test_top_k_per_group_with_a_hot_group_and_ties(spark):
    rows = [("hot", f"k{i:04d}", i % 5, 3) for i in range(500)] + [("cold", "a", 1, 3), ("cold", "b", 1, 3)]
    df = spark.createDataFrame(rows, "g string, key string, score int, k int")
    got = top_k_per_group(df, "g", [F.desc("score"), F.asc("key")], "k", "key", salts=16).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["rank"], r["key"]))
    expected_hot = sorted((r for r in rows if r[0] == "hot"), key=lambda r: (-r[2], r[1]))[:3]
    assert sorted(by_group["hot"]) == [(i + 1, r[1]) for i, r in enumerate(expected_hot)]
    assert sorted(by_group["cold"]) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("borders", [(), (2, 4), (3,)])
def test_previous_by_key_across_responses_with_nulls(spark, borders):
    rows = [
        ("x", None, None, 5),  # the stored version comes first
        ("x", 1, 0, None),
        ("x", 1, 3, 7),
        ("x", 2, 1, 7),
        ("x", 4, 0, 2),
        ("y", 2, 2, 1),
        ("y", 2, 5, None),
    ] + [("hot", s, p, (s * 10 + p) % 4) for s in range(1, 6) for p in range(20)]
    df = spark.createDataFrame(rows, "key string, snapshot_id long, pos int, v int")
    got = {
        (r["key"], r["snapshot_id"], r["pos"]): (r["has"], r["prev"])
        for r in previous_by_key(df, "key", "v", "prev", "has", borders).collect()
    }
    ordered = sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], -1 if r[2] is None else r[2]))
    last = {}
    for key, s, p, v in ordered:
        expected = (True, last[key]) if key in last else (False, None)
        assert got[(key, s, p)] == expected, (key, s, p)
        last[key] = v


def test_neighbours_spread_a_key_that_is_in_every_response(spark):
    rows = [("hot", s, p, f"{s}-{p}") for s in range(200) for p in range(2)] + [("cold", 7, 0, "only")]
    df = spark.createDataFrame(rows, "key string, snapshot_id long, pos int, v string")
    borders = range_borders(df, "snapshot_id", 10)
    sizes = df.where("key = 'hot'").groupBy(range_of(F.col("snapshot_id"), borders)).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) <= 60
    got = {r["v"]: r for r in neighbours(df, "key", F.col("v"), borders).collect()}
    hot = [r[3] for r in rows if r[0] == "hot"]
    for at, v in enumerate(hot):
        assert got[v]["place"] == at + 1
        assert (got[v]["previous"] and got[v]["previous"]["v"]) == (hot[at - 1] if at else None)
        assert (got[v]["following"] and got[v]["following"]["v"]) == (hot[at + 1] if at + 1 < len(hot) else None)
    assert (got["only"]["place"], got["only"]["previous"], got["only"]["following"]) == (1, None, None)
