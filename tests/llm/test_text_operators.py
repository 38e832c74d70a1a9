"""Operators on single texts, on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import decontamination, language_id, packing, quality, token_counts
from ledgerline.llm.byte_bpe import default_tokenizer
from ledgerline.llm.main_text import extract_main_text, main_texts

ODD_TEXTS = [None, "", " ", "a<|endoftext|>b", "aaaa" * 700, "it's 12 naïve 😀 cafés\n\n  x", "\x1c\x85\xa0　", "word " * 5000]


def encoded(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def documents(spark, texts):
    rows = [(i, text, 0, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, piece int, length string")


def test_token_counts_equal_the_tokenizer(spark):
    rng = random.Random(3)
    letters = [chr(c) for c in range(0x20, 0x500)] + [" ", "\n", "'s", "the", "ing"] * 40
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(200)]
    got = token_counts.count_tokens(documents(spark, texts), default_tokenizer()).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in got} == {
        i: (len((text or "").encode()), len(encoded(text))) for i, text in enumerate(texts)
    }


def test_pieces_give_back_the_tokens(spark):
    pieces = packing.token_pieces(documents(spark, ODD_TEXTS), default_tokenizer()).collect()
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = [np.frombuffer(r["ids"], dtype="<u4").tolist() for r in own]
        assert sum(ids, []) == [*encoded(text), 0]
        assert [len(piece) for piece in ids[1:]] == [2048] * (len(ids) - 1)


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(9)
    texts = ODD_TEXTS + ["word " * rng.randint(1, 1500) for _ in range(150)]
    packed = packing.pack_documents(documents(spark, texts), default_tokenizer()).collect()
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) / 2048 + 2
    assert packing.pack_documents(documents(spark, ["a"]).limit(0), default_tokenizer()).count() == 0


def test_best_fit_keeps_every_constraint():
    lengths = np.random.default_rng(2).integers(1, 100, 400)
    for rule in ("residual_norm", "dot_product"):
        capacity = packing.Capacity(tokens=100, documents=3, attention=6_000, weights=(1, 0.5, 0.5), rule=rule)
        lengths = np.minimum(lengths, 77)
        sequence, _ = packing.best_fit(lengths, capacity)
        assert np.bincount(sequence, lengths).max() <= 100
        assert np.bincount(sequence).max() <= 3
        assert np.bincount(sequence, lengths**2).max() <= 6_000


def test_best_fit_looks_past_sequences_that_are_full_of_documents():
    # The third piece fits only the sequence with fewer documents, though both have the same tokens left.
    lengths = np.array([60, 30, 30, 10, 10])
    sequence, offset = packing.best_fit(lengths, packing.Capacity(tokens=70, documents=2))
    assert sequence.tolist() == [0, 1, 1, 0, 2] and offset.tolist() == [0, 0, 30, 60, 0]


def test_languages_on_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"]}  # two made-up languages
    rows = [
        (i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang)
        for i, lang in enumerate(["aa", "bb"] * 60)
    ]
    docs = spark.createDataFrame([*rows, (500, None, "aa"), (501, "123 !", None)], "doc_id long, text string, lang string")
    trees = language_id.train(docs.where(~language_id.held_out()))
    got = language_id.identify(docs, trees, "lang").collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in got if r["doc_id"] < 500)
    assert {(r["lang_pred"], r["score"]) for r in got if r["doc_id"] >= 500} == {("und", 0.0)}
    assert language_id.drop_unidentified(docs).count() == 120
    assert language_id.drop_unidentified(docs.limit(0)).count() == 0


def test_quality_views_agree_on_held_out_labels(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        good = i % 3 > 0
        words = [f"word{rng.randrange(500)}" for _ in range(50)] if good else ["spam!!"] * 50
        rows.append((i, " ".join(words), "site" if good else "farm", "en", 300, int(good)))
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, None)],
                                 "doc_id long, text string, source string, lang string, n_chars long, quality int")
    model = quality.train(docs.drop("quality"), docs.where("doc_id < 200"))
    scored = quality.score_quality(docs, model).join(docs.select("doc_id", "quality"), "doc_id")
    assert scored.where("doc_id between 200 and 400 and kept <> (quality = 1)").count() == 0
    # Both sides hand over only what they are sure of, drawn from all documents.
    views = [np.zeros(256 + quality.WORD_FEATURES + 5), np.zeros(quality.METADATA_FEATURES + 1)]
    assert quality.sure_guesses(quality._inputs(docs), views, 0.5, 0).count() == 0
    views[0][-1] = 5
    assert quality.sure_guesses(quality._inputs(docs), views, 0.5, 0).count() == 0  # no bad ones to keep the balance
    assert quality.score_quality(docs.limit(0), model).count() == 0
    unlabelled = quality.train(docs, docs.limit(0))
    assert quality.score_quality(docs, unlabelled).where("kept and isnan(coalesce(score, double('nan')))").count() == 401


def test_benchmark_items_are_found(spark):
    rng = random.Random(7)
    text = lambda n: " ".join(f"w{rng.randrange(2000)}" for _ in range(n))
    items = [(i, text(rng.randint(20, 60))) for i in range(20)] + [(90, None), (91, "two words")]
    docs = [(i, text(200)) for i in range(20)]
    docs += [(100 + i, f"{text(30)}. {items[i][1].upper()}! {text(40)}") for i in range(10)]
    changed = items[15][1].split()
    changed[0] = "other"
    docs += [(200, " ".join(changed)), (201, None), (202, ""), (203, "Just two words."), (None, items[3][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("start", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(frame, benchmark).collect()}
    assert found == {(100 + i, i) for i in range(10)} | {(200, 15), (203, 91), (None, 3)}
    clean = decontamination.drop_contaminated(frame, benchmark)
    assert clean.columns == frame.columns and clean.count() == 23
    assert decontamination.find_leaks(frame.limit(0), benchmark).count() == 0
    assert decontamination.drop_contaminated(frame, benchmark.limit(0)).count() == len(docs)


def leaks_by_trying_every_window(docs, items):
    """The best similarity of each document and item; words are runs of a-z or single characters beyond."""
    def shingles(words, size):
        return Counter(tuple(words[at : at + size]) for at in range(len(words) - size + 1))

    found = {}
    for item_id, item in items:
        item = re.findall("[a-z]+|[一-龥]", item)
        own = shingles(item, min(5, len(item)))
        for doc_id, text in docs:
            words = re.findall("[a-z]+|[一-龥]", text)
            for start in range(max(1, len(words) - len(item) + 1)):
                other = shingles(words[start : start + len(item)], min(5, len(item)))
                similarity = (own & other).total() / (own | other).total()
                if similarity >= 0.8:
                    found[doc_id, item_id] = max(similarity, found.get((doc_id, item_id), 0))
    return found


def test_leaks_equal_those_of_every_window(spark):
    # Made-up words and characters; passages are changed, repeated, cut off or put in another order.
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    items = [(i, " ".join(word() for _ in range(rng.choice([2, 4, 5, 12, 30, 31, 45])))) for i in range(30)]
    items += [(40, "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(25))), (41, "la " * 20)]
    docs = []
    for i in range(300):
        words = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.randrange(2)] = rng.choice([[], [word()], [word(), word()]])
        half = len(words) // 2
        words = rng.choice([words, words, words + words, words[half:] + words[:half], words[: -len(words) // 9 or None]])
        around = [[word() for _ in range(rng.choice([0, 0, 3, 40]))] for _ in range(2)]
        docs.append((i, " ".join([*around[0], *words, *around[1]])))
    docs += [(500, f"前{items[30][1]}後"), (501, items[30][1][:-1]), (502, items[30][1][:15]), (503, "la " * 3000)]
    got = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    expected = leaks_by_trying_every_window(docs, items)
    assert len(expected) > 80 and len(got) == len(expected)
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in got} == {
        pair: round(similarity, 9) for pair, similarity in expected.items()
    }


def test_fingerprints_within_the_radius_share_a_block(spark):
    rng = random.Random(8)
    pairs = []
    for _ in range(50):
        one = rng.getrandbits(63)
        other = one
        for bit in rng.sample(range(63), decontamination.RADIUS):
            other ^= 1 << bit
        pairs.append((one, other))
    frame = spark.createDataFrame(pairs, "one long, other long")
    near = decontamination.block_values(F.col("one"), decontamination.RADIUS // decontamination.BLOCKS)
    assert frame.where(F.arrays_overlap(near, decontamination.block_values(F.col("other"), 0))).count() == 50


PAGE = (
    "<html><head><title>t</title><script>var x = '<p>';</script></head><body><nav><a href='/'>Home</a></nav>"
    "<div class='top-banner'>Buy</div><div>Same on every page</div>{body}<footer>&copy; site</footer>"
)


def test_main_text(spark):
    bodies = [f"<div><h1>Title {i}</h1><p>First &amp; <b>bo</b>ld {i}<br>line<p>Second</div>" for i in range(8)]
    assert main_texts([PAGE.format(body=body) for body in bodies])[3] == "Title 3 First & bold 3 line Second"
    article = "<article><p>Main<div id='user-comments'>Nice!</div></article><aside>More</aside>"
    rows = [(1, "http://a.test/1", PAGE.format(body=article)), (2, None, None), (3, "http://a.test/2", "<div>" * 5000 + "deep")]
    got = extract_main_text(spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in got) == [(1, "Main", 4), (1, "Main", 4), (2, "", 0), (3, "deep", 4)]


def test_fixed_text_within_articles_is_template():
    page = "<main>{notice}<div><p>Read our terms<p>Own {i}<p>Text {i}</div></main>"
    pages = [page.format(i=i, notice="<div>Shop closes early<p>Day {i}</div>".format(i=i)) for i in range(8)]
    assert main_texts(pages)[3] == "Day 3 Own 3 Text 3"
    assert main_texts([pages[0]] * 8)[3] == "Shop closes early Day 0 Read our terms Own 0 Text 0"


def test_names_of_the_frame_and_of_states_drop_nothing():
    blog = (
        "<html class='has-menu'><body class='single right-sidebar has-comments'><div id='page' class='with-sidebar'>"
        "<header class='site-header'>Site</header><div class='nav-menu'>Menu</div><article class='post comments-open'>"
        "<header class='entry-header'><h1>Title {i}</h1></header><h2>Ingredients</h2><p>Salt {i}</p><h2>Method</h2>"
        "<p>Stir {i}</p><div class='share-links'>Share</div></article><div class='comments-area'>Nice {i}</div></div>"
    )
    expected = [f"Title {i} Ingredients Salt {i} Method Stir {i}" for i in range(8)]
    assert main_texts([blog.format(i=i) for i in range(8)]) == expected
    assert main_texts([blog.format(i=0)]) == expected[:1]


def test_furniture_in_deeply_nested_pages():
    deep = "<div>" * 200 + "<script>code()</script><nav>Menu<div>Home</div></nav><div class='comments'>Nice</div>"
    assert main_texts([f"<section>{deep}<div>One</div>two{'</div>' * 200}three</section>"]) == ["One two three"]


def test_no_page_of_a_large_host_keeps_its_template(spark):
    rows = [(i, f"http://a.test/{i}", f"<div>Same on every page</div><p>Own {i}</p>") for i in range(258)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Own {i}" for i in range(258)}
