"""Removal of lines that a site repeats on many of its pages, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import hint_small, read_documents, stage
from ledgerline.llm.mixing import SPACES

# A line on more than this share of a site's pages is boilerplate. On the smallest
# sites one or two pages exceed the share: a line of its own, or a page stored twice.
BOILERPLATE_RATIO = 0.05
LEAST_PAGES = 3


def bare(line: Column) -> Column:
    """A line without the white space around it, such as the carriage return of some files."""
    return F.btrim(line, F.lit(SPACES))


def line_code(line: Column) -> Column:
    return F.xxhash64(bare(line))


def boilerplate_lines(
    docs: DataFrame, site: str, ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``site`` and the codes of its boilerplate ``lines``, for sites that have any.

    Pages are counted before they are shuffled, so one site may hold any share of them.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: bare(line) != "")
    codes = docs.select(F.col(site).alias("site"), F.array_distinct(F.transform(lines, line_code)).alias("codes"))
    counted = codes.select("site", F.explode_outer("codes").alias("code")).groupBy("site", "code").agg(
        F.count("*").alias("pages")
    )
    totals = docs.groupBy(F.col(site).alias("own_site")).agg(F.count("*").alias("all_pages"))
    frequent = counted.where(F.col("code").isNotNull() & (F.col("pages") >= least_pages)).join(
        totals, F.col("site").eqNullSafe(F.col("own_site"))
    )
    return (
        frequent.where(F.col("pages") > ratio * F.col("all_pages"))
        .groupBy("site")
        .agg(F.collect_list("code").alias("lines"))
    )


def drop_boilerplate_lines(
    docs: DataFrame, site: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``doc_id``, the ``text`` that is left, ``n_lines`` and ``n_removed`` of every row.

    A line counts once per page and without the white space around it; blank lines
    are neither counted nor removed. A null text stays null and has no lines. Pages
    without a site form a site of their own. A row stored several times counts as
    several pages; an empty table gives no rows.
    """
    known = hint_small(stage(boilerplate_lines(docs, site, ratio, least_pages), "boilerplate_lines"))
    rows = docs.select("doc_id", F.col(site).alias("own_site"), F.split("text", "\n").alias("all_lines"))
    marked = rows.join(known, F.col("own_site").eqNullSafe(F.col("site")), "left")
    boilerplate = lambda line: F.array_contains("lines", line_code(line)) & (bare(line) != "")
    kept = F.when(F.col("lines").isNull(), F.col("all_lines")).otherwise(
        F.filter("all_lines", lambda line: ~boilerplate(line))
    )
    n_lines = F.when(F.col("all_lines").isNull(), 0).otherwise(F.size("all_lines"))
    return marked.select("doc_id", "all_lines", kept.alias("kept")).select(
        "doc_id",
        F.array_join("kept", "\n").alias("text"),
        n_lines.cast("long").alias("n_lines"),
        (n_lines - F.when(F.col("kept").isNull(), 0).otherwise(F.size("kept"))).cast("long").alias("n_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without the lines that their source repeats."""
    return drop_boilerplate_lines(read_documents(spark, folder))
