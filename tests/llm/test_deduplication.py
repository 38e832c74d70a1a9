"""Deduplication operators against brute force, on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, line_dedup, near_dedup, substring_dedup

SCHEMA = "doc_id long, text string, row_no int, node int"  # clashes with names used inside


def made_up_texts(count: int = 120) -> list[tuple]:
    """Texts with copies, small edits, shared passages, nulls and empty ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Ünïcode", "A,b"]
    texts: list[str | None] = [None, "", "  \n", "one", "one two", "A a", "x" * 5000]
    shared = " ".join(rng.choices(words, k=60))
    while len(texts) < count:
        own = rng.choices(words, k=rng.randint(10, 120))
        kind = rng.random()
        if kind < 0.3 and texts[-1]:
            own = texts[-1].split()
            own[rng.randrange(len(own))] = "changed"
        elif kind < 0.5:
            own = own + shared.split()
        texts.append(rng.choice([" ", "  ", "\n"]).join(own))
        if kind > 0.9:
            texts.append(texts[-1])
    rows = [(i, text, i, 0) for i, text in enumerate(texts)]
    return [*rows, rows[9], (None, texts[9], 1, 1)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(spark):
    rows = made_up_texts()
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    same = {}
    for doc_id, text, *_ in rows:
        same.setdefault(text or "", []).append(doc_id)
    assert len(got) == len(rows)
    for text, ids in same.items():
        own = [r for r in got if r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()]
        assert {(r["keep_id"], r["group_size"]) for r in own} == {(max(i for i in ids if i is not None), len(ids))}
        assert sum(r["kept"] for r in own) == 1


def test_equal_digests_do_not_make_texts_equal(spark):
    docs = spark.createDataFrame([(1, "a", 0, 0), (2, "a", 0, 0), (3, "b", 0, 0), (4, None, 0, 0)], SCHEMA)
    got = exact_dedup.exact_duplicates(docs, digest=lambda text: F.lit("same")).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in got} == {
        (1, 2, False), (2, 2, True), (3, 3, True), (4, 4, True)
    }
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages(spark):
    rows = [row for row in made_up_texts() if row[0] is not None]
    got = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    first = {}
    for doc_id, text, *_ in sorted(rows):
        own = words_of(text)
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at : at + 13]), doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        own = words_of(text)
        gone = {
            at + i for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < doc_id for i in range(13)
        }
        expected.append((doc_id, " ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone)))
    assert sorted(map(tuple, got)) == sorted(expected) and any(row[3] for row in expected)
    assert substring_dedup.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("block_texts", [near_dedup.BLOCK_TEXTS, 2])
def test_near_duplicates(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block_texts)
    rows = [row for row in made_up_texts() if row[0] is not None]
    for size in (2, 5):
        got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), words=size).collect()
        sets = {}
        for doc_id, text, *_ in rows:
            own = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words_of(text)]
            sets[doc_id] = {tuple(own[at : at + size]) for at in range(max(1, len(own) - size + 1))} if own else set()
        group = {doc_id: doc_id for doc_id in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    common = len(sets[a] & sets[b])
                    if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
            if all(group[group[a]] == group[a] for a in group):
                break
        assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
            (a, len(sets[a]), group[a], group[a] == a) for a in sets
        }
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def band_members(sets, signatures, components, band):
    """Texts as they meet in one of their bands."""
    bands = near_dedup._band_keys(signatures)
    return pd.DataFrame({
        "band": bands[0, band], "node": range(1, len(sets) + 1), "component": components, "bands": list(bands),
        "marks": [own.tobytes() for own in (signatures & np.uint64(255)).astype(np.uint8)],
        "shingles": [own.tobytes() for own in sets],
    })


def test_blocks_of_a_large_band_find_every_link(spark, monkeypatch):
    """One template with a growing number of changes: many groups share bands, few through the hub."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 5)
    rng = random.Random(8)
    texts = [[f"t{i}" for i in range(100)]]
    for _ in range(60):
        own = list(rng.choice(texts))
        for at in rng.sample(range(100), 4):
            own[at] = f"n{rng.random()}"
        texts.append(own)
    rows = [(i, " ".join(own), 0, 0) for i, own in enumerate(texts)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), words=1).collect()
    sets = [set(own) for own in texts]
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if 100 * len(one & other) >= 80 * len(one | other) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if own == high else own for own in group]
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))


def test_groups_of_one_band_are_joined_through_any_member():
    """The hub of a band need not resemble the texts that link its groups."""
    sets = [np.arange(at, at + 100, dtype=np.uint64) for at in (0, 9, 18, 500)]
    signatures = near_dedup.super_min_hash(sets)
    signatures[:, :4] = 1  # one band in common
    members = band_members(sets, signatures, [1, 1, 3, 4], band=0)
    assert near_dedup._links_across(members, 80).to_numpy().tolist() == [[3, 2]]


def test_bands_that_are_only_nearly_shared_do_not_count_as_shared():
    """Two texts whose first band differs, though not in its low bytes, are compared in a later one."""
    sets = [np.arange(at, at + 100, dtype=np.uint64) for at in (0, 5, 500)]
    signatures = np.full((3, near_dedup.PLACES), 7, dtype=np.uint64)
    signatures[1, :4] += np.uint64(256)
    signatures[2] = 8
    signatures[2, 20:24] = 7  # the third text shares the sixth band alone
    signatures[1, 4:20] = 9
    members = band_members(sets, signatures, [1, 2, 3], band=5)
    assert near_dedup._links_across(members, 80).to_numpy().tolist() == [[2, 1]]


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    common, one, other = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (800, 100, 100))
    pair = near_dedup.super_min_hash([np.concatenate([common, one]), np.concatenate([common, other])])
    assert abs((pair[0] == pair[1]).mean() - 0.8) < 0.15


def test_boilerplate_lines(spark):
    docs = [(i, f"Menu\nown {i}\n\n menu {i % 7}", "big") for i in range(40)] + [(99, "Menu\nkept", "small"), (100, None, None)]
    got = line_dedup.drop_boilerplate_lines(spark.createDataFrame(docs, "doc_id long, text string, source string"), ratio=0.5)
    texts = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in got.collect()}
    assert texts[3] == ("own 3\n\n menu 3", 4, 1)
    assert texts[99] == ("Menu\nkept", 2, 0) and texts[100] == (None, 0, 0)


def test_boilerplate_of_small_sites(spark):
    docs = [(i, f"Menu\nown {i}" if i else "own 0", "nine pages") for i in range(9)]
    docs += [(10 + i, "Page\nstored twice", "two pages") for i in range(2)]
    got = line_dedup.drop_boilerplate_lines(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {i: f"own {i}" for i in range(9)} | {
        10: "Page\nstored twice", 11: "Page\nstored twice"
    }


def plain_boilerplate(docs, ratio, least):
    """What is left of each text, by counting lines in plain Python."""
    bare = lambda line: line.strip(" \t\n\x0b\x0c\r")
    pages, counts = Counter(site for _, _, site in docs), Counter()
    for _, text, site in docs:
        counts.update({(site, bare(line)) for line in (text or "").split("\n")})
    drop = lambda site, line: line and counts[site, line] >= least and counts[site, line] > ratio * pages[site]
    return {
        doc_id: None if text is None else "\n".join(line for line in text.split("\n") if not drop(site, bare(line)))
        for doc_id, text, site in docs
    }


def test_boilerplate_equals_a_plain_count(spark):
    rng = random.Random(12)
    lines = ["Menu", " Menu\t", "Menu\r", "\r", "", " \t", "rare", "Ménu", *map(str, range(60))]
    docs = [
        (i, "\r\n".join(rng.choices(lines, k=rng.randint(0, 12))) if i % 9 else None, rng.choice(["a", "a", "b", None]))
        for i in range(200)
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("lines", F.lit("clash"))
    got = line_dedup.drop_boilerplate_lines(frame, ratio=0.3).collect()
    assert {r["doc_id"]: r["text"] for r in got} == plain_boilerplate(docs, 0.3, 3)
    assert line_dedup.drop_boilerplate_lines(frame.limit(0)).count() == 0
