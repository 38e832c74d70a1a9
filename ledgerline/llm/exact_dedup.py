"""Exact deduplication of a stream of documents.

Arriving texts are reduced to their SHA-256 digest. Keyed state on disk (RocksDB)
holds for every digest ever seen how often it came, the largest document id and
the row in which that document's content lies. The state has no expiry, so a copy
is recognised however late it comes. Where a digest was met more than once, the
texts themselves are compared, so that equal digests alone never drop a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import hint_small, read_documents, stage
from ledgerline.session import new_run_folder

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Every partition has a store with buffers outside the JVM heap. A table is
    # streamed in few, large batches, so no store stays open after its task.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # An executor keeps this much for good once it has had a store.
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
}
# Text that one micro-batch takes up; what it adds to the state is then safe.
BATCH_BYTES = 64 << 30

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def start_digest_stream(arrivals: DataFrame, found: str, checkpoint: str, digest: Digest = sha256, once: bool = False):
    """Keep the state of all texts in ``arrivals`` (a stream of ``row_no``, ``doc_id``, ``text``).

    Every micro-batch writes the digests it touched to a folder of its own under
    ``found``; a repeated batch writes the same folder again. The session of
    ``arrivals`` must have its state store set to RocksDB.
    """
    state = arrivals.groupBy(digest(F.col("text")).alias("digest")).agg(
        F.count("*").alias("group_size"),
        F.max("doc_id").alias("keep_id"),
        # Rows without an id stay only where no copy has one.
        F.coalesce(F.max_by("row_no", "doc_id"), F.max("row_no")).alias("keep_row"),
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{found}/batch={number}")

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if once else writer).start()


class LandedDocuments:
    """Documents stored in the shared folder with a ``row_no``, and their duplicate groups.

    The whole input row is kept in ``doc``, so no column name can clash.
    """

    def __init__(self, docs: DataFrame, digest: Digest = sha256):
        self.spark = docs.sparkSession
        self.digest = digest
        self.folder = new_run_folder(self.spark, "exact_dedup")
        landed = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row_no"))
        landed.write.parquet(f"{self.folder}/landed")
        self.schema = landed.schema
        self.rows = self._shaped(self.spark.read.schema(self.schema).parquet(f"{self.folder}/landed"))

    @staticmethod
    def _shaped(landed: DataFrame) -> DataFrame:
        text = F.coalesce("doc.text", F.lit(""))
        return landed.select("doc", "row_no", F.col("doc.doc_id").alias("doc_id"), text.alias("text"))

    def by_digest(self) -> DataFrame:
        """``digest``, ``group_size``, ``keep_id`` and ``keep_row`` after streaming in all rows."""
        session = self.spark.newSession()
        for setting, value in STATE_SETTINGS.items():
            session.conf.set(setting, value)
        session.conf.set("spark.sql.shuffle.partitions", self.spark.conf.get("spark.sql.shuffle.partitions"))
        reader = session.readStream.schema(self.schema).option("maxBytesPerTrigger", BATCH_BYTES)
        arrivals = self._shaped(reader.parquet(f"{self.folder}/landed")).drop("doc")
        found = f"{self.folder}/found"
        start_digest_stream(arrivals, found, f"{self.folder}/state", self.digest, once=True).awaitTermination()
        id_type = self.rows.schema["doc_id"].dataType.simpleString()
        updates = self.spark.read.schema(
            f"digest string, group_size long, keep_id {id_type}, keep_row long, batch long"
        ).parquet(found)
        # A digest's last update has seen most copies.
        last = F.max_by(F.struct("group_size", "keep_id", "keep_row"), "group_size").alias("last")
        return stage(updates.groupBy("digest").agg(last).select("digest", "last.*"), "digests")

    def shared_digests(self, groups: DataFrame) -> DataFrame:
        """Digests that differing texts have in common, found by comparing whole texts."""
        hits = groups.where("group_size > 1").select("digest")
        texts = self.rows.select(self.digest(F.col("text")).alias("digest"), "text").join(
            hint_small(hits), "digest", "left_semi"
        )
        return stage(
            texts.groupBy("digest", "text").count().groupBy("digest").count().where("count > 1").select("digest"),
            "shared_digests",
        )

    def decisions(self) -> DataFrame:
        """``row_no``, ``doc_id``, ``text_digest``, ``keep_id``, ``group_size`` and ``kept`` of every row."""
        groups = self.by_digest()
        shared = self.shared_digests(groups)
        rows = self.rows.select("row_no", "doc_id", "text", self.digest(F.col("text")).alias("digest"))
        told = rows.drop("text").join(groups, "digest")
        shape = ["row_no", "doc_id", "digest", "keep_id", "group_size", "kept"]
        told = told.withColumn("kept", F.col("row_no") == F.col("keep_row")).select(shape)
        if shared.isEmpty():
            return told
        same = Window.partitionBy("digest", "text")
        place = F.row_number().over(same.orderBy(F.col("doc_id").desc_nulls_last(), F.col("row_no").desc()))
        apart = (
            rows.join(shared, "digest")
            .withColumns({"keep_id": F.max("doc_id").over(same), "group_size": F.count("*").over(same)})
            .withColumn("kept", place == 1)
            .select(shape)
        )
        return told.join(shared, "digest", "left_anti").select(shape).unionByName(apart)


def exact_duplicates(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Texts are equal when identical byte for byte; a null text counts as empty. Of
    equal texts the row with the largest id stays; where rows repeat that id as
    well, one of them does. An empty table gives an empty result.
    """
    decisions = LandedDocuments(docs.select("doc_id", "text"), digest).decisions()
    return decisions.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns unchanged."""
    landed = LandedDocuments(docs)
    dropped = stage(landed.decisions().where(~F.col("kept")).select("row_no"), "dropped_rows")
    return landed.rows.join(hint_small(dropped), "row_no", "left_anti").select("doc.*")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return exact_duplicates(read_documents(spark, folder))
