"""An archive of landed responses that stores every distinct record once.

Polls deliver much the same first page again and again. The archive keeps three tables:
``elements`` with each distinct array element, ``contents`` with the elements that every
response holds, and ``responses`` with all other columns. Bodies that cannot be loaded
are kept whole. Every run adds a batch with what has landed since the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import feed as feed_ops
from ledgerline.plans.ingest import Scratch
from ledgerline.plans.state import VersionedState
from ledgerline.schemas import SNAPSHOT_SCHEMA
from ledgerline.session import apply_feed_settings

SCHEMAS = {
    "elements": "digest string, snapshot_id long, pos int, value string",
    "contents": "snapshot_id long, pos int, stored_snapshot_id long, stored_pos int",
    "responses": "snapshot_id long, request_id int, fetched_at timestamp_ntz, http_status int, body string, loadable boolean",
}
# A text, a number, or what lies between them in JSON.
_JSON_PARTS = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'


def value_digest(record: Column) -> Column:
    """A digest that is the same for equal JSON values.

    Parsed objects have their fields in order, so their text is compared; only numbers
    with a fraction or exponent are written in one way first (``1e3`` and ``1000``).
    """
    text = F.to_json(record)

    def plain(part: Column) -> Column:
        number = part.try_cast("double")
        whole = (number == F.rint(number)) & (F.abs(number) < 1e37)
        same = F.when(whole, number.cast("decimal(38,0)").cast("string")).otherwise(number.cast("string"))
        return F.when(part.rlike(r"^-?[0-9]+[.eE]"), same).otherwise(part)

    parts = F.regexp_extract_all(text, F.lit(_JSON_PARTS), F.lit(0))
    has_fractions = F.schema_of_variant(record).rlike("DOUBLE|DECIMAL|FLOAT")
    return F.sha2(F.when(has_fractions, F.array_join(F.transform(parts, plain), "")).otherwise(text), 256)


class FeedArchive:
    """The archive committed through ``state``, batch by batch."""

    def __init__(self, spark: SparkSession, state: VersionedState):
        self.spark = spark
        self.state = state

    def table(self, name: str) -> DataFrame:
        folders = [self.state.table_dir(name, batch) for batch in self.state.committed()]
        reader = self.spark.read.schema(SCHEMAS[name])
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMAS[name])

    def add(self, snapshots: DataFrame) -> bool:
        """Take up the responses that the archive lacks; False when there are none.

        An element is stored where it first arrived. Responses should be added as they
        land; one that lands late refers to elements of responses archived before it.
        """
        apply_feed_settings(self.spark)
        with Scratch(self.spark) as scratch:
            new = snapshots.join(self.table("responses").select("snapshot_id"), "snapshot_id", "left_anti")
            parsed = feed_ops.parse_snapshots(new.select(*SNAPSHOT_SCHEMA.names))
            responses = scratch.keep(
                parsed.select(
                    "snapshot_id", "request_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                    "http_status", F.when(~F.col("loadable"), F.col("body")).alias("body"), "loadable",
                ),
                "responses",
            )
            if responses.isEmpty():
                return False
            exploded = parsed.where("loadable").select("snapshot_id", F.posexplode("elements").alias("pos", "record"))
            records = scratch.keep(
                exploded.select(
                    value_digest(F.col("record")).alias("digest"), "snapshot_id", "pos", F.to_json("record").alias("value")
                ),
                "records",
            )
            first = records.groupBy("digest").agg(F.min(F.struct("snapshot_id", "pos")).alias("first"))
            known = self.table("elements").select("digest", F.struct("snapshot_id", "pos").alias("known"))
            stored = scratch.keep(
                first.join(known, "digest", "left").select(
                    "digest", F.coalesce("known", "first").alias("stored"), F.col("known").isNull().alias("is_new")
                ),
                "stored",
            )
            placed = records.join(stored, "digest")
            is_first = F.col("is_new") & (F.struct("snapshot_id", "pos") == F.col("stored"))
            self.state.commit(
                (self.state.latest() or 0) + 1,
                {
                    "elements": placed.where(is_first).select("digest", "snapshot_id", "pos", "value"),
                    "contents": placed.select(
                        "snapshot_id", "pos",
                        F.col("stored.snapshot_id").alias("stored_snapshot_id"), F.col("stored.pos").alias("stored_pos"),
                    ),
                    "responses": responses,
                },
            )
        return True

    def rebuild(self) -> DataFrame:
        """All responses as they landed, their bodies with equal elements in the same order."""
        values = self.table("elements").select(
            F.col("snapshot_id").alias("stored_snapshot_id"), F.col("pos").alias("stored_pos"), "value"
        )
        held = self.table("contents").join(values, ["stored_snapshot_id", "stored_pos"])
        ordered = F.transform(F.array_sort(F.collect_list(F.struct("pos", "value"))), lambda element: element["value"])
        bodies = held.groupBy("snapshot_id").agg(F.concat(F.lit("["), F.array_join(ordered, ","), F.lit("]")).alias("rebuilt"))
        rebuilt = F.when(F.col("loadable"), F.coalesce("rebuilt", F.lit("[]"))).otherwise(F.col("body"))
        return self.table("responses").join(bodies, "snapshot_id", "left").withColumn("body", rebuilt).select(
            *SNAPSHOT_SCHEMA.names
        )
