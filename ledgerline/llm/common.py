"""Reading the corpus tables, staging intermediate tables and bounded broadcasts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ledgerline.session import new_run_folder

# A table up to this size in memory is sent to every executor; a larger one is
# joined by a shuffle instead.
BROADCAST_BYTES = 64 << 20

# Tasks work on slices of a batch of about this much text at a time.
SLICE_BYTES = 1 << 20


# Python workers take rows in batches of up to this size while a table is stored. Each
# task holds such a batch twice outside the JVM heap.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound batches for Python workers by BATCH_BYTES; afterwards the session is as it was."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The files outlive any executor, so later steps never recompute the table, and
    columns such as generated row numbers keep their values.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, name)}/table"
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _held_bytes(value: Column, kind: DataType) -> Column:
    """About how much memory a value takes in a row, eight bytes for plain numbers."""
    if isinstance(kind, (StringType, BinaryType)):
        own = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        width = 8 * (len(kind.elementType) + 2 if isinstance(kind.elementType, StructType) else 1)
        own = F.size(value) * width
    else:
        return F.lit(8)
    return F.coalesce(own, F.lit(0)) + 16


def hint_small(staged: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``staged`` marked for broadcast when its rows take at most ``max_bytes`` in memory.

    Arrays may hold numbers or structs of numbers.
    """
    row = sum((_held_bytes(F.col(field.name), field.dataType) for field in staged.schema), F.lit(16))
    held = staged.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(staged) if held <= max_bytes else staged


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``max_bytes`` of text each."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start = stop
