"""Committed, versioned table sets.

A batch writes every table of the set into ``<store>/<table>/batch_id=<n>/``
and then, last, a small commit marker ``<store>/_commits/<n>``. Readers take the
newest committed batch, so they see either the previous complete set or the new
one, never a mix. Writing a batch id that is already committed writes nothing;
a batch that failed before its marker is simply written again (its folders are
overwritten).

Large tables are not rewritten per batch: the order table and the customer
summary keep a base plus per-batch deltas whose layout the marker records (see
``plans.order_store`` and ``plans.customer_store``). With a table format that
has transactions (Delta, Iceberg) the same jobs would MERGE instead.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def file_system(location: str):
    """The file system of ``location`` and the path in it."""
    from pyarrow import fs

    if "://" in location and not location.startswith("file:"):
        return fs.FileSystem.from_uri(location)
    return fs.LocalFileSystem(), location.removeprefix("file:")


class VersionedState:
    """A set of tables under ``store`` committed together, batch by batch."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")

    def table_dir(self, table: str, batch_id: int) -> str:
        return f"{self.store}/{table}/batch_id={int(batch_id)}"

    def committed(self) -> list[int]:
        from pyarrow import fs

        filesystem, base = file_system(f"{self.store}/{COMMITS}")
        if filesystem.get_file_info(base).type == fs.FileType.NotFound:
            return []
        names = [i.base_name for i in filesystem.get_file_info(fs.FileSelector(base)) if i.type == fs.FileType.File]
        return sorted(int(n) for n in names if n.isdigit())

    def is_committed(self, batch_id: int) -> bool:
        return int(batch_id) in set(self.committed())

    def latest(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def commit(self, batch_id: int, tables: dict[str, DataFrame], info: dict | None = None) -> bool:
        """Write ``tables`` for ``batch_id`` in the given order, then the marker.

        Returns False, writing nothing, when the batch is already committed.
        """
        if self.is_committed(batch_id):
            return False
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.table_dir(name, batch_id))
        self._write_marker(batch_id, {"tables": list(tables), **(info or {})})
        return True

    def _write_marker(self, batch_id: int, payload: dict) -> None:
        filesystem, base = file_system(f"{self.store}/{COMMITS}")
        filesystem.create_dir(base, recursive=True)
        temp = f"{base}/.{int(batch_id)}.tmp"
        with filesystem.open_output_stream(temp, compression=None) as out:
            out.write(json.dumps(payload).encode("utf-8"))
        filesystem.move(temp, f"{base}/{int(batch_id)}")

    def marker(self, batch_id: int) -> dict:
        filesystem, base = file_system(f"{self.store}/{COMMITS}")
        with filesystem.open_input_stream(f"{base}/{int(batch_id)}", compression=None) as stream:
            return json.loads(stream.read().decode("utf-8"))

    def read(self, table: str, batch_id: int | None = None) -> DataFrame:
        """Table ``table`` as of ``batch_id`` (default: the newest committed batch)."""
        if batch_id is None:
            batch_id = self.latest()
        if batch_id is None:
            raise FileNotFoundError(f"no committed batch under {self.store}")
        return self.spark.read.parquet(self.table_dir(table, batch_id))
