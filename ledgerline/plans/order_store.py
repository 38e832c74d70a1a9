"""The current-state order table as a base snapshot plus per-batch deltas.

Rewriting the whole order table for every load costs as much as the table,
however small the load. Instead each load writes only its winning records (the
delta, with each key's arrival pair), and the current table is read as the
latest version of each key over the base and the deltas (merge on read). Every
``compact_every`` loads the current table is written as a new base and the
deltas start over, so reads stay bounded.

Lookups for one batch (the stored versions of its keys, or the orders of the
customers it touches) filter the table with semi-joins against the batch's keys or
codes. Both are stored first, so that the base is filtered where it is read.

Deletes are kept as rows of their own, each with its time. A delete hides an order
whose current version was fetched at or before that time, or never came from the feed.
Versions are merged first and hidden afterwards, so the table does not depend on the
order in which responses and deletes are taken up.

The layout of a committed version is recorded in its commit marker:
``{"base": <folder>, "deltas": [<folder>, ...], "deletes": [<folder>, ...]}``. The
base may be the original order table folder itself; it is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from ledgerline.plans.state import VersionedState
from ledgerline.schemas import DELETE_SCHEMA, ORDER_COLUMNS, ORDER_KEY, ORDER_SCHEMA, ORDER_VALUE_COLUMNS

ARRIVAL_SCHEMA = StructType(
    [
        StructField("arrival_snapshot_id", LongType()),
        StructField("arrival_pos", IntegerType()),
        StructField("arrival_fetched_at", TimestampNTZType()),
    ]
)
ARRIVAL_COLUMNS = ARRIVAL_SCHEMA.names
LAYOUT = "order_layout"


def with_arrival(orders: DataFrame) -> DataFrame:
    """The order columns plus where and when the version came in (NULL where the input has none)."""
    cols = [F.col(c) for c in ORDER_COLUMNS]
    for field in ARRIVAL_SCHEMA:
        known = field.name in orders.columns
        cols.append(F.col(field.name) if known else F.lit(None).cast(field.dataType).alias(field.name))
    return orders.select(*cols)


def without_deleted(versions: DataFrame, deletes: DataFrame) -> DataFrame:
    """``versions`` of orders that no delete hides; see the module's description."""
    times = deletes.select(F.col(ORDER_KEY).alias("_deleted_key"), "deleted_at")
    not_since = F.col("arrival_fetched_at").isNull() | (F.col("arrival_fetched_at") <= F.col("deleted_at"))
    return versions.join(times, (F.col(ORDER_KEY) == F.col("_deleted_key")) & not_since, "left_anti")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per key: the version with the latest arrival (base rows, without one, lose)."""
    latest = F.max(F.struct(*[F.col(c) for c in ARRIVAL_COLUMNS], *[F.col(c) for c in ORDER_COLUMNS if c != ORDER_KEY]))
    return rows.groupBy(ORDER_KEY).agg(latest.alias("_v")).select(
        ORDER_KEY, *[F.col(f"_v.{c}").alias(c) for c in ORDER_COLUMNS if c != ORDER_KEY],
        *[F.col(f"_v.{c}").alias(c) for c in ARRIVAL_COLUMNS],
    ).select(*ORDER_COLUMNS, *ARRIVAL_COLUMNS)


class OrderStore:
    """Merge-on-read order table committed through a ``VersionedState``."""

    def __init__(self, spark: SparkSession, state: VersionedState, compact_every: int = 16):
        self.spark = spark
        self.state = state
        self.compact_every = compact_every

    # ------------------------------------------------------------------ layout

    def layout(self, batch_id: int | None = None) -> dict:
        if batch_id is None:
            batch_id = self.state.latest()
        if batch_id is None:
            raise FileNotFoundError(f"no committed order table under {self.state.store}")
        return self.state.marker(batch_id)[LAYOUT]

    def _read(self, paths: list[str], has_arrival: bool) -> DataFrame:
        fields = [*ORDER_SCHEMA, *(ARRIVAL_SCHEMA if has_arrival else [])]
        return with_arrival(self.spark.read.schema(StructType(fields)).parquet(*paths))

    # ------------------------------------------------------------------- reads

    def versions(self, layout: dict) -> DataFrame:
        """The latest version of each key, deleted orders included (23 columns and arrival).

        A delta holds only versions newer than what was stored before it, so base
        rows without a key in the deltas pass through as they are and only delta
        rows are reduced.
        """
        base = self._read([layout["base"]], layout["base_arrival"])
        if not layout["deltas"]:
            return base
        changed = self._read(layout["deltas"], True)
        return base.join(changed.select(ORDER_KEY), ORDER_KEY, "left_anti").unionByName(latest_versions(changed))

    def visible(self, versions: DataFrame, layout: dict) -> DataFrame:
        """``versions`` without those that the layout's deletes hide."""
        if not layout.get("deletes"):
            return versions
        return without_deleted(versions, self.spark.read.schema(DELETE_SCHEMA).parquet(*layout["deletes"]))

    def current(self, layout: dict | None = None) -> DataFrame:
        """The order table: the latest version of each key that is not deleted."""
        layout = layout or self.layout()
        return self.visible(self.versions(layout), layout)

    def versions_for_keys(self, keys: DataFrame, layout: dict) -> DataFrame:
        """Latest versions of the given keys only, deleted orders included.

        Give ``keys`` as a stored table: its size is then known when the join is
        planned, and a small one is sent to where the order table is read.
        """
        return self.versions(layout).join(keys.select(ORDER_KEY), ORDER_KEY, "left_semi")

    def current_for_codes(self, codes: DataFrame, layout: dict | None = None) -> DataFrame:
        """Current rows whose customer_code is one of ``codes`` (NULL matching NULL), a stored table."""
        rows = self.current(layout)
        return rows.join(codes, rows["customer_code"].eqNullSafe(codes["customer_code"]), "left_semi")

    # ------------------------------------------------------------------ writes

    def base_layout(self, base_path: str, has_arrival: bool = True) -> dict:
        return {"base": base_path, "base_arrival": has_arrival, "deltas": []}

    def add_delta(self, layout: dict, delta_path: str) -> dict:
        return {**layout, "deltas": [*layout["deltas"], delta_path]}

    def add_deletes(self, layout: dict, deletes_path: str) -> dict:
        return {**layout, "deletes": [*layout.get("deletes", []), deletes_path]}

    def compact_if_due(self, layout: dict, batch_id: int) -> dict:
        """Write the current table as a new base when enough deltas or deletes have piled up.

        The new base keeps when a deleted order last came in, as a late response may
        still bring an older version, but not its values. One delete per key remains.
        """
        deletes = layout.get("deletes", [])
        if max(len(layout["deltas"]), len(deletes)) < self.compact_every:
            return layout
        path = self.state.table_dir("orders_base", batch_id)
        versions = self.versions(layout)
        if not deletes:
            versions.write.mode("overwrite").parquet(path)
            return self.base_layout(path)
        newest = self.spark.read.schema(DELETE_SCHEMA).parquet(*deletes).groupBy(ORDER_KEY).agg(
            F.max("deleted_at").alias("deleted_at")
        )
        deletes_path = self.state.table_dir("order_deletes_base", batch_id)
        newest.write.mode("overwrite").parquet(deletes_path)
        newest = self.spark.read.schema(DELETE_SCHEMA).parquet(deletes_path)
        hidden = F.col("deleted_at").isNotNull() & (
            F.col("arrival_fetched_at").isNull() | (F.col("arrival_fetched_at") <= F.col("deleted_at"))
        )
        versions.join(newest, ORDER_KEY, "left").select(
            ORDER_KEY, *[F.when(~hidden, F.col(c)).alias(c) for c in ORDER_VALUE_COLUMNS], *ARRIVAL_COLUMNS
        ).write.mode("overwrite").parquet(path)
        return self.add_deletes(self.base_layout(path), deletes_path)
