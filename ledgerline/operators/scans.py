"""Order-dependent computations that no single task has to carry.

A window without PARTITION BY runs in one task, and so does a hot key of a window with
one. These helpers cut the order into ranges between fixed borders, compute within each
range in parallel, and carry one row per range (and key) across the borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges that a column is cut into by default.
RANGES = 64


def range_borders(df: DataFrame, column: str, ranges: int = RANGES) -> list:
    """Values that cut ``column`` into up to ``ranges`` parts of about equal size.

    The borders are plain values, so every use of them gives the same parts.
    """
    shares = [F.lit(part / ranges) for part in range(1, ranges)]
    found = df.agg(F.percentile_approx(column, F.array(*shares))).first()[0] if shares else None
    return sorted(set(found or []))


def range_of(column: Column, borders: Sequence) -> Column:
    """Number of the part between ``borders`` that a value lies in, from 0; NULL lies in the first."""
    if not borders:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(border) for border in borders]), lambda border: border <= column))


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, ranges: int = RANGES) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be unique. Each range computes a running maximum, and the
    maxima of all earlier ranges (one row per range) are joined back.
    """
    ranged = df.withColumn("_range", range_of(F.col(order_col), range_borders(df, order_col, ranges)))
    local = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    # One row per range: a bounded table, so the prefix over ranges is cheap.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select("_range", F.max("_range_max").over(earlier).alias("_prefix_max"))
    joined = ranged.withColumn("_local_max", F.max(value_col).over(local)).join(F.broadcast(prefix), "_range", "left")
    return joined.withColumn(
        out_col, F.greatest(F.col("_local_max"), F.col("_prefix_max"))
    ).drop("_range", "_local_max", "_prefix_max")


def top_k_per_group(
    df: DataFrame, group_col: str, order_cols: list, k_col: str, salt_col: str, salts: int | None = None
) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols``, with ``rank`` 1..k.

    ``k`` comes from column ``k_col`` (constant within a group). A group is
    first split into ``salts`` parts by a hash of ``salt_col``; each part keeps
    its own first k rows, so the final per-group ranking sees at most
    ``salts * k`` rows however large the group is. ``salts`` defaults to the
    session's shuffle partition count, so a hot group spreads over the cluster.
    """
    if salts is None:
        salts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salts)))
    part_rank = F.row_number().over(Window.partitionBy(group_col, "_salt").orderBy(*order_cols))
    candidates = salted.withColumn("_part_rank", part_rank).where(F.col("_part_rank") <= F.col(k_col))
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= F.col(k_col))
        .drop("_salt", "_part_rank")
    )


def neighbours(
    df: DataFrame, key: str, value: Column, borders: Sequence = (), order: Sequence[str] = ("snapshot_id", "pos")
) -> DataFrame:
    """Add each row's ``place`` in the order of its key, from 1, and what its neighbours hold.

    ``previous`` and ``following`` are structs with the neighbour's ``value`` as ``v``,
    NULL where there is no neighbour. NULLs come first in the order, which must tell the
    rows of a key apart. ``borders`` (see ``range_borders``) cut the first column of the
    order into ranges: a key's rows are then spread over one task per range, and one row
    per key and range is carried over. Without borders every value is a range.
    """
    part = range_of(F.col(order[0]), borders) if borders else F.col(order[0])
    rows = df.withColumns({"_range": part, "_value": F.struct(value.alias("v"))})
    ends = F.struct(*order, "_value")
    carried = rows.groupBy(F.col(key).alias("_key"), F.col("_range").alias("_part")).agg(
        F.count("*").alias("_rows"), F.min(ends)["_value"].alias("_first"), F.max(ends)["_value"].alias("_last")
    )
    ranges = Window.partitionBy("_key").orderBy(F.asc_nulls_first("_part"))
    carried = carried.select(
        "_key",
        "_part",
        F.coalesce(F.sum("_rows").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(ranges).alias("_last_before"),
        F.lead("_first").over(ranges).alias("_first_after"),
    )
    local = Window.partitionBy(key, "_range").orderBy(*[F.asc_nulls_first(c) for c in order])
    placed = rows.withColumns(
        {"_place": F.row_number().over(local), "_lag": F.lag("_value").over(local), "_lead": F.lead("_value").over(local)}
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_range").eqNullSafe(F.col("_part"))
    return placed.join(carried, same).select(
        *df.columns,
        (F.col("_before") + F.col("_place")).alias("place"),
        F.coalesce("_lag", "_last_before").alias("previous"),
        F.coalesce("_lead", "_first_after").alias("following"),
    )


def previous_by_key(
    df: DataFrame, key: str, value_col: str, out_col: str, has_col: str, borders: Sequence = ()
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row arriving just before, for the same key.

    Arrival order is ``(snapshot_id, pos)`` ascending, with a NULL snapshot_id
    (a stored version) first. ``has_col`` tells whether a previous row exists,
    since the previous value itself may be NULL. For ``borders`` see ``neighbours``.
    """
    found = neighbours(df, key, F.col(value_col), borders)
    return found.select(*df.columns, F.col("previous").isNotNull().alias(has_col), F.col("previous.v").alias(out_col))
