"""Mixing sources to target weights, in DataFrame functions alone.

Every source gets a budget of words. Its documents are put in a random order, and
the running sum of their sizes tells how often each is taken: whole passes over the
source first, then the documents up to the point where the budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, stage
from ledgerline.llm.places import with_places

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
# Rows whose running sum one task computes at a time, on average.
RANGE_ROWS = 50_000
SEED = 2024


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    marks = F.regexp_replace(F.btrim(text, F.lit(SPACES)), r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, repeats: int, weights: Sequence[int]) -> DataFrame:
    """Add ``target`` to a stored table of ``site`` and ``source_size``.

    Sources in code point order, null last, take the ``weights`` in turn. Together they
    get ``share`` times all sizes, in proportion to their weights, but none more than
    ``repeats`` times its own size; what that leaves over is shared out again.
    """
    ordered = with_places(sources, [F.col("site.source").asc_nulls_last()], name="mix_sources")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    weighted = ordered.select(
        "site", "source_size", weight.alias("weight"), (F.col("source_size") * repeats).alias("most")
    )
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words for each unit of weight; it rises until no source is newly full
    while True:
        full = F.col("most") <= F.col("weight") * level
        spent, open_weight = weighted.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight or (wanted - spent) / open_weight <= level:
            break
        level = (wanted - spent) / open_weight
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level))
    return weighted.select("site", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column | None = None,
    source: str = "source",
    share: float = 1.5,
    repeats: int = 2,
    weights: Sequence[int] = (5, 2, 1),
    seed: int = SEED,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` of every row.

    ``size`` defaults to the words of ``text``. The words taken from a source add up to
    its target, rounded; the last document may be taken in part. The order depends on
    ``doc_id``, size and ``seed`` only, so that a new run takes the same. Null sources
    are one source; rows that repeat an id, or have none, are taken like any others.
    Empty documents, and sources that hold nothing else, give nothing.
    """
    own_size = word_count(F.col("text")) if size is None else size.cast("long")
    # A struct is never null, so that rows without a source are joined and grouped like all others.
    site = F.struct(F.col(source).alias("source"))
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = stage(docs.select("doc_id", site.alias("site"), own_size.alias("size"), order.alias("order")), "mix_sizes")

    # The order is random, so ranges of equal width hold equally many rows, also of the largest source.
    bits = max(1, ceil(log2(max(1, sized.count()) / range_rows)))
    ranged = sized.withColumn("range", F.shiftright("order", 64 - bits))
    ranges = stage(ranged.groupBy("site", "range").agg(F.sum("size").alias("range_size")), "mix_ranges")
    sources = stage(ranges.groupBy("site").agg(F.sum("range_size").alias("source_size")), "mix_totals")
    earlier = Window.partitionBy("site").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("site", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start"))
    starts = stage(starts.join(source_targets(sources, share, repeats, weights), "site"), "mix_starts")

    before = F.sum("size").over(
        Window.partitionBy("site", "range").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    summed = ranged.withColumn("before", before).join(starts, ["site", "range"])
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("range_start") - F.col("before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return summed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed to one and a half times its size."""
    return mix_sources(read_documents(spark, folder))
