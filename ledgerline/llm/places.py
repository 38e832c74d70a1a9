"""Places of rows in an order over a whole table, without one task that sees all of a group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stage

# Spark's generated row numbers hold the partition above these bits and the row in it below.
ROW_BITS = 33


def same_values(left: DataFrame, right: DataFrame, columns: dict[str, str]) -> Column:
    """Join condition on pairs of columns in which two nulls are equal."""
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in columns.items()])


def with_places(df: DataFrame, order: list[Column], group: str | None = None, name: str = "ordered") -> DataFrame:
    """Add ``place``, a row's place from 0 in its group, and ``group_rows``.

    Rows are dealt into sorted ranges and stored. A range knows its own places; only
    the number of rows in each range and group is then summed over the ranges.
    Without ``group`` the whole table is one. Rows equal in ``order`` get any order.
    """
    keys = [*([F.col(group).asc_nulls_first()] if group else []), *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stage(ranged.withColumn("row_no", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("range", F.shiftrightunsigned("row_no", ROW_BITS))
    own_group = F.col(group) if group else F.lit(0)
    runs = rows.groupBy(own_group.alias("run_group"), F.col("range").alias("run_range")).agg(
        F.min("row_no").alias("first_row"), F.count("*").alias("run_rows")
    )
    ranges = Window.partitionBy("run_group")
    earlier = ranges.orderBy("run_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns(
        {
            "rows_before": F.coalesce(F.sum("run_rows").over(earlier), F.lit(0)),
            "group_rows": F.sum("run_rows").over(ranges),
        }
    )
    placed = rows.join(runs, same_values(rows, runs, {"range": "run_range", **({group: "run_group"} if group else {})}))
    return placed.withColumn("place", F.col("row_no") - F.col("first_row") + F.col("rows_before")).select(
        *df.columns, "place", "group_rows"
    )
