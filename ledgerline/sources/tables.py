"""Reading the ledger's stored tables.

Tables live either as Parquet (one ``<name>.parquet`` per table under a root
folder) or in an operational SQL database reached over JDBC. Both readers use
the declared schemas, never inference, so a dirty file cannot change a column's
type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas

TABLE_SCHEMAS = {
    "order_state": schemas.ORDER_SCHEMA,
    "feed_snapshots": schemas.SNAPSHOT_SCHEMA,
    "feed_requests": schemas.REQUEST_SCHEMA,
    "receipt_ledger": schemas.LEDGER_SCHEMA,
    "download_failures": schemas.FAILURE_SCHEMA,
    "receipt_responses": schemas.RESPONSE_SCHEMA,
    "order_deletes": schemas.DELETE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if schema is not None:
        df = df.select(*[F.col(f.name) for f in schema.fields])
    return df


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    predicates: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` from a SQL database in parallel slices.

    Give either a numeric ``partition_column`` with bounds, or ``predicates``:
    one WHERE clause per slice (for text keys, for example a hash bucket each).
    Every slice is one task, so the read scales with ``num_partitions`` rather
    than going through one connection.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def hash_slice_predicates(column: str, slices: int) -> list[str]:
    """WHERE clauses splitting a text key into ``slices`` disjoint ranges.

    Uses CRC32, which most SQL databases provide, so the database itself
    evaluates the slice and each task reads only its share.
    """
    return [f"MOD(CRC32({column}), {slices}) = {i}" for i in range(slices)]


class Tables:
    """The ledger's tables under one Parquet root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_parquet_table(self.spark, self.root, name)


def stream_table(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None, file_format: str = "parquet"
) -> DataFrame:
    """A file stream over a table with an explicit schema.

    ``path`` may be a folder that files land in, or a single Parquet file; a
    single file is streamed from its folder with a file-name filter, since a
    file stream watches folders.
    """
    from pyarrow import fs

    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" in path and not path.startswith("file:"):
        filesystem, local = fs.FileSystem.from_uri(path)
    else:
        filesystem, local = fs.LocalFileSystem(), path.removeprefix("file:")
    if filesystem.get_file_info(local).type == fs.FileType.File:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path).select(*schema.names)
