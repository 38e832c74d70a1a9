"""Source mixing and importance resampling against plain-Python versions."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from ledgerline.llm.importance import Features, resample, smallest_keys
from ledgerline.llm.mixing import mix_sources, word_count

ODD_TEXTS = [None, "", " \t\n", "one", " a b\x0b\x0cc\r\n", "x\xa0y　z", "\x1c\x85 é😀", "word " * 3000]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string, rank int")


def made_up_rows(count, seed):
    rng = random.Random(seed)
    words = ["Tax", "tax", "naïve", "été", "x-1", "日本", "42", "\xa0", "the"]
    return [
        (i, rng.choice(["hot"] * 5 + ["b", "Ä", "a", None]), " ".join(rng.choices(words, k=rng.randint(0, 60))), "x", 1)
        for i in range(count)
    ]


def test_words_are_runs_between_spaces(spark):
    rows = documents(spark, [(i, "a", text, "x", 1) for i, text in enumerate(ODD_TEXTS)])
    got = rows.select("doc_id", word_count(rows["text"]).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in got} == {
        i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in enumerate(ODD_TEXTS)
    }


def shared_out(sizes, share, repeats, weights):
    """Targets by sharing the excess of full sources again and again."""
    sources = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[at % len(weights)] for at, s in enumerate(sources)}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_sources = [s for s in sources if s not in full]
        each = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        over = {s: repeats * sizes[s] for s in open_sources if each[s] > repeats * sizes[s]}
        if not over:
            return {**full, **each}
        full |= over
        left -= sum(over.values())


@pytest.mark.parametrize(("share", "range_rows"), [(1.5, 20), (0.3, 10_000), (2.0, 50)])
def test_sources_meet_their_targets(spark, share, range_rows):
    odd = [(1000 + i, "odd", text, "x", 1) for i, text in enumerate(ODD_TEXTS)]
    odd += [(None, "odd", "no id", "x", 1), (7, "odd", "id twice", "x", 1), (8, "empty", None, "x", 1)]
    rows = made_up_rows(300, 1) + odd
    docs = documents(spark, rows)
    got = mix_sources(docs, share=share, range_rows=range_rows).collect()
    sizes = Counter()
    for row in rows:
        sizes[row[1]] += len(re.findall(r"[^\x20\x09-\x0D]+", row[2] or ""))
    targets = shared_out(sizes, share, 2, (5, 2, 1))
    expected = Counter((round(targets[r[1]], 6), sizes[r[1]]) for r in rows)
    assert Counter((round(r["target"], 6), r["source_size"]) for r in got) == expected
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    taken = Counter()
    for r in got:
        taken[r["target"], r["source_size"]] += r["taken"]
    assert all(abs(total - target) <= 0.5 for (target, _), total in taken.items())
    again = mix_sources(docs.repartition(7), share=share, range_rows=range_rows).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert mix_sources(docs.limit(0)).count() == 0


def features_of(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


def drawn_by_hand(rows, target, longest, buckets, percent):
    def counts(texts):
        return Counter(crc32(f.encode()) % buckets for text in texts for f in features_of(text, longest)[1])

    raw, wanted = counts(r[2] for r in rows), counts(target)
    n_raw, n_wanted = sum(raw.values()), sum(wanted.values())
    scored = []
    for doc_id, _, text, *_ in rows:
        n_words, found = features_of(text, longest)
        weight = 0
        for f in found:
            b = crc32(f.encode()) % buckets
            ratio = (wanted[b] + 1) * (n_raw + buckets) / ((raw[b] + 1) * (n_wanted + buckets))
            weight += math.floor(1000 * math.log(ratio))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: at for at, r in enumerate(able[: len(able) * percent // 100], 1)}
    return {(*r[:4], ranks.get(r[0])) for r in scored}


@pytest.mark.parametrize(("longest", "few", "percent"), [(1, 10_000, 10), (2, 3, 37)])
def test_resampling_draws_the_highest_scores(spark, longest, few, percent):
    rows = made_up_rows(250, 2) + [(1000 + i, "odd", text, "x", 1) for i, text in enumerate(ODD_TEXTS)]
    target = ["the tax 42", None, "日本 été"]
    docs = documents(spark, rows).repartition(6)
    benchmark = spark.createDataFrame([(text,) for text in target], "text string")
    got = resample(docs, benchmark, percent, features=Features(500, longest), few=few).collect()
    assert {tuple(r) for r in got} == drawn_by_hand(rows, target, longest, 500, percent)
    assert len(got) == len(rows)


def test_resampling_of_odd_tables(spark):
    rows = [(3, "a", "same words " * 20, "x", 1)] * 7 + [(None, "a", "same words " * 20, "x", 1)] * 4
    docs = documents(spark, rows)
    got = resample(docs, spark.createDataFrame([], "text string"), percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5] and len(got) == 11
    assert resample(docs.limit(0), docs).count() == 0


def test_selection_is_exact_for_every_number_of_keys(spark):
    rng = random.Random(8)
    rows = [(rng.randint(0, 5), rng.choice(["é", "a", None]), i) for i in range(40)]
    keys = spark.createDataFrame(rows, "a long, b string, c long").repartition(4).persist()
    in_order = sorted(rows, key=lambda r: (r[0], r[1] is not None, (r[1] or "").encode(), r[2]))
    for wanted in (0, 1, 13, 39, 40):
        got = keys.where(smallest_keys(keys, wanted, few=1)).collect()
        assert {tuple(r) for r in got} == set(in_order[:wanted])
