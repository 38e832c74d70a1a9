"""The customer summary as a base table plus per-batch deltas of recomputed rows.

A load recomputes only the customers it touched. Instead of rewriting the
whole summary, each load writes those rows, tagged with its batch id, as a
delta; the current summary is the newest row of each customer_code (NULL is a
code of its own) over the base and the deltas. Compaction folds the deltas into
a new base together with the order table's.

The layout of a committed version is recorded in its commit marker under
``customer_layout``: ``{"base": <folder>, "deltas": [<folder>, ...]}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.plans.state import VersionedState
from ledgerline.schemas import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA

LAYOUT = "customer_layout"
MEASURES = [c for c in CUSTOMER_COLUMNS if c != "customer_code"]
_STORED_SCHEMA = StructType([*CUSTOMER_SCHEMA.fields, StructField("_batch", LongType())])


class CustomerStore:
    """Merge-on-read customer summary committed through a ``VersionedState``."""

    def __init__(self, spark: SparkSession, state: VersionedState):
        self.spark = spark
        self.state = state

    def layout(self, batch_id: int | None = None) -> dict:
        if batch_id is None:
            batch_id = self.state.latest()
        return self.state.marker(batch_id)[LAYOUT]

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMA).parquet(path)

    def current(self, layout: dict | None = None) -> DataFrame:
        layout = layout or self.layout()
        base = self._read(layout["base"])
        if not layout["deltas"]:
            return base.select(*CUSTOMER_COLUMNS)
        rows = base
        for path in layout["deltas"]:
            rows = rows.unionByName(self._read(path))
        newest = F.max(F.struct(F.col("_batch"), *[F.col(m) for m in MEASURES])).alias("_v")
        return rows.groupBy("customer_code").agg(newest).select(
            "customer_code", *[F.col(f"_v.{m}").alias(m) for m in MEASURES]
        )

    def write_base(self, customers: DataFrame, batch_id: int) -> dict:
        path = self.state.table_dir("customers_base", batch_id)
        customers.select(*CUSTOMER_COLUMNS).withColumn("_batch", F.lit(int(batch_id)).cast("long")).write.mode(
            "overwrite"
        ).parquet(path)
        return {"base": path, "deltas": []}

    def write_delta(self, layout: dict, rows: DataFrame, batch_id: int) -> dict:
        path = self.state.table_dir("customers_delta", batch_id)
        rows.select(*CUSTOMER_COLUMNS).withColumn("_batch", F.lit(int(batch_id)).cast("long")).write.mode(
            "overwrite"
        ).parquet(path)
        return {**layout, "deltas": [*layout["deltas"], path]}

    def compact(self, layout: dict, batch_id: int) -> dict:
        if not layout["deltas"]:
            return layout
        current = self.current(layout)
        path = self.state.table_dir("customers_base", batch_id)
        current.withColumn("_batch", F.lit(int(batch_id)).cast("long")).write.mode("overwrite").parquet(path)
        return {"base": path, "deltas": []}
