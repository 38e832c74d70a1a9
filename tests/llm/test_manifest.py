"""The dataset manifest against a plain-Python tree."""

import hashlib
import random

import pytest

from ledgerline.llm.manifest import Shape, manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes, fanout):
    """(root, siblings of each node from the bottom up)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place - place % fanout
            others = nodes[run : run + fanout]
            paths[leaf].append("".join(others[: place - run] + others[place - run + 1 :]))
            at[leaf] = place // fanout
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def expected(rows, fanout):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    lower = {lang: tree([leaf_of(r) for r in groups[lang]], fanout) for lang in langs}
    root, upper = tree([lower[lang][0] for lang in langs], fanout)
    return sorted(
        (str(row[0]), leaf_of(row), lower[lang][0], root, digest(*path, *upper[at]))
        for at, lang in enumerate(langs)
        for row, path in zip(groups[lang], lower[lang][1], strict=True)
    )


def made_up_rows(count):
    rng = random.Random(5)
    langs = ["en"] * 6 + ["de", "é", None, "zz"]
    rows = [(i * 3, rng.choice(["a", None]), rng.choice(langs), rng.choice([None, i]), "x" * rng.randint(0, 9)) for i in range(count)]
    odd = [(None, "a", "en", 1, "no id"), (None, "a", "en", 1, "no id"), (3, "b", "en", 2, "id twice"), (7, "a", "lone", 1, None)]
    return rows + odd


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize(("fanout", "levels"), [(2, 1), (2, 2), (3, 1), (2, 10)])
def test_equals_a_plain_tree(spark, fanout, levels):
    rows = made_up_rows(45)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest(docs, shape=Shape(fanout, levels)).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got) == expected(
        rows, fanout
    )
    assert all(r["verified"] for r in got)


def test_altered_rows_fail_their_proof(spark):
    rows = [(*row, row[3] if i % 4 else 99, "extra") for i, row in enumerate(made_up_rows(20))]
    docs = spark.createDataFrame(rows, SCHEMA + ", received long, leaf string")
    got = manifest(docs, received={"n_chars": "received"}).collect()
    assert sorted(str(r["doc_id"]) for r in got if not r["verified"]) == sorted(str(r[0]) for r in rows if r[3] != r[5])
    assert manifest(docs.limit(0)).count() == 0
