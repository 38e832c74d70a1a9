"""Passages of benchmark items inside documents, found with DataFrame functions alone.

Windows as long as an item are cut out of the documents, and windows and items get a
64-bit SimHash of their five-word shingles. Fingerprints are indexed in blocks: when two
differ in at most RADIUS bits, some block differs in at most a few, so looking up every
block with all such differences misses no pair within the radius. Found pairs are then
compared by their shingles, each weighted by how often it occurs.

Only windows that can reach the similarity get a fingerprint: those that begin with an
item's shingle and hold enough of them. Moving any other window on to its next such
shingle loses none that it shares with an item, so no match is missed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import hint_small, read_documents, stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Shingle sets of similarity 0.8 differ in about 10 of 64 bits, and in more than
# 23 practically never.
RADIUS = 23
BLOCK_BITS = 8
BLOCKS = 64 // BLOCK_BITS
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"[\p{{L}}\p{{N}}&&[^{UNSPACED}]]+|[\p{{L}}\p{{M}}\p{{N}}&&[{UNSPACED}]]"


def word_codes(text: Column) -> Column:
    """64-bit hashes of the words of a text, in lower case.

    A word is a run of letters and digits, or one character of a script without spaces.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda word: F.xxhash64(word))


def shingles(codes: Column, start: Column, words: Column, size: Column) -> Column:
    """Hashes of all runs of ``size`` words in the ``words`` words from position ``start`` on."""
    first = F.sequence(start + 1, start + words - size + 1)
    return F.when(words >= size, F.transform(first, lambda at: F.xxhash64(F.slice(codes, at, size)))).otherwise(
        F.array().cast("array<long>")
    )


def shingle_size(n_words: Column) -> Column:
    """Five words; an item with fewer is a single shingle."""
    return F.least(n_words, F.lit(SHINGLE_WORDS))


def simhash(hashes: Column) -> Column:
    """Each bit is set when it is set in more than half of the hashes.

    ``hashes`` is read once for every bit, so it should be a stored column.
    """
    votes = lambda at: F.aggregate(hashes, F.lit(0), lambda sum_, own: sum_ + F.getbit(own, at).cast("int"))
    one = F.lit(1).cast("long")
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("long"),
        lambda bits, at: bits.bitwiseOR(
            F.when(votes(at) * 2 > F.size(hashes), F.call_function("shiftleft", one, at)).otherwise(F.lit(0).cast("long"))
        ),
    )


def block_values(fingerprint: Column, differences: int) -> Column:
    """``block`` and ``value`` of every block, with up to ``differences`` bits flipped."""
    flips = [sum(1 << bit for bit in bits) for n in range(differences + 1) for bits in combinations(range(BLOCK_BITS), n)]
    values = [
        F.struct(
            F.lit(block).alias("block"),
            F.shiftrightunsigned(fingerprint, block * BLOCK_BITS).bitwiseAND(2**BLOCK_BITS - 1).alias("value"),
        )
        for block in range(BLOCKS)
    ]
    return F.flatten(
        F.transform(
            F.array(*values),
            lambda own: F.transform(
                F.array(*map(F.lit, flips)),
                lambda flip: F.struct(own["block"].alias("block"), own["value"].bitwiseXOR(flip).alias("value")),
            ),
        )
    )


def weighted_similarity(one: Column, other: Column) -> Column:
    """Common share of two shingle lists, a shingle counting as often as it occurs."""
    times = lambda own, among: F.size(F.filter(among, lambda each: each == own))
    common = F.aggregate(
        F.array_intersect(one, other), F.lit(0), lambda total, own: total + F.least(times(own, one), times(own, other))
    )
    return common / (F.size(one) + F.size(other) - common)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``n_words``, ``hashes`` and ``fingerprint`` of every item that has words."""
    items = benchmark.select("item_id", word_codes(F.col("text")).alias("codes")).withColumn("n_words", F.size("codes"))
    own = shingles(F.col("codes"), F.lit(0), F.col("n_words"), shingle_size(F.col("n_words")))
    hashed = items.where("n_words > 0").select("item_id", "n_words", own.alias("hashes"))
    return stage(hashed, "benchmark_items").withColumn("fingerprint", simhash(F.col("hashes")))


def window_starts(places: Column, length: Column, n_words: Column) -> Column:
    """Where windows of ``n_words`` can begin that reach the similarity with an item.

    ``places`` are the sorted positions, in a text of ``length`` words, of shingles that
    items of ``n_words`` have. A text shorter than the item is one window.
    """
    last = F.greatest(length - n_words, F.lit(0))
    held = F.least(length, n_words) - shingle_size(n_words) + 1
    asked = n_words - shingle_size(n_words) + 1
    # Sets of ``held`` and ``asked`` shingles with the similarity have this many in common.
    needed = F.ceil((held + asked) * SIMILARITY / (1 + SIMILARITY) - 1e-6).cast("int")
    full = lambda place, at: F.get(places, at + needed - 1) < F.least(place, last) + held
    return F.array_distinct(F.transform(F.filter(places, full), lambda place: F.least(place, last)))


def candidate_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id`` and its ``windows`` (``n_words``, ``start``) that can match an item."""
    known = stage(items.select("n_words", F.explode_outer("hashes").alias("shingle")).distinct(), "benchmark_shingles")
    sizes = [row[0] for row in known.select(shingle_size(F.col("n_words"))).distinct().collect()]  # five at most
    texts = docs.select("doc_id", word_codes(F.col("text")).alias("codes"))
    texts = texts.select("doc_id", "codes", F.explode_outer(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size"))
    hashes = shingles(F.col("codes"), F.lit(0), F.size("codes"), F.col("size"))
    texts = texts.select("doc_id", F.size("codes").alias("length"), hashes.alias("hashes"))
    # Outer explosion: a plain one filters by the array first and works it out twice.
    found = texts.select("doc_id", "length", F.posexplode_outer("hashes").alias("place", "shingle")).join(
        hint_small(known), "shingle"
    )
    places = found.groupBy("doc_id", "length", "n_words").agg(F.sort_array(F.collect_set("place")).alias("places"))
    starts = places.select(
        "doc_id", "n_words", F.explode(window_starts(F.col("places"), F.col("length"), F.col("n_words"))).alias("start")
    )
    return starts.groupBy("doc_id").agg(F.collect_set(F.struct("n_words", "start")).alias("windows"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for every document and benchmark item that it holds.

    Columns: ``doc_id``, ``item_id``, ``start`` and ``n_words`` (the best window, in
    words), ``distance`` (bits) and ``similarity`` (at least 0.8). Case and punctuation
    do not count. An item of fewer than five words is found where all its words follow
    each other. Texts without words, empty tables and documents without a match give no
    row; rows that share an id, or have none, are reported together.
    """
    items = stage(benchmark_items(benchmark), "fingerprints")
    asked = stage(candidate_windows(docs, items), "candidate_windows")
    small = hint_small(asked.withColumnRenamed("doc_id", "asked_id"))
    texts = docs.select("doc_id", "text").join(small, F.col("doc_id").eqNullSafe(F.col("asked_id")))
    cut = texts.select("doc_id", word_codes(F.col("text")).alias("codes"), F.explode_outer("windows").alias("window"))
    windows = cut.select(
        "doc_id",
        "window.*",
        shingles(
            F.col("codes"),
            F.col("window.start"),
            F.least(F.col("window.n_words"), F.size("codes") - F.col("window.start")),
            shingle_size(F.col("window.n_words")),
        ).alias("own_hashes"),
    )
    windows = stage(windows, "windows").withColumn("own_fingerprint", simhash(F.col("own_hashes")))
    looked_up = windows.select("*", F.explode_outer(block_values(F.col("own_fingerprint"), 0)).alias("key")).select(
        "*", "key.block", "key.value"
    )
    indexed = items.select("*", F.explode_outer(block_values(F.col("fingerprint"), RADIUS // BLOCKS)).alias("key")).select(
        "item_id", "n_words", "hashes", "fingerprint", "key.block", "key.value"
    )
    distance = F.bit_count(F.col("own_fingerprint").bitwiseXOR(F.col("fingerprint")))
    pairs = looked_up.join(indexed, ["n_words", "block", "value"]).withColumn("distance", distance)
    similarity = weighted_similarity(F.col("own_hashes"), F.col("hashes"))
    matches = pairs.where(F.col("distance") <= RADIUS).withColumn("similarity", similarity)
    best = F.max_by(F.struct("start", "n_words", "distance", "similarity"), F.struct("similarity", -F.col("start")))
    return (
        matches.where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns are unchanged.

    Items of fewer than ``least_words`` words remove nothing: ordinary texts hold such
    phrases too. Documents without text stay.
    """
    leaks = find_leaks(docs, benchmark).where(F.col("n_words") >= least_words)
    leaked = stage(leaks.select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked")
    return docs.join(hint_small(leaked), docs["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    return find_leaks(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
