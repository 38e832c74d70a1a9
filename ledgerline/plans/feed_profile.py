"""Which fields the order feed really sends, of which types and since when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.json_values import json_kind
from ledgerline.operators.feed import ORDER_FIELD_PATHS, explode_elements
from ledgerline.plans.ingest import Scratch
from ledgerline.session import apply_feed_settings, new_run_folder


def is_loaded(path: Column) -> Column:
    """Whether loading takes a value from ``path`` (a list of names) or from a field inside it."""
    taken = {tuple(field.removeprefix("$.").split(".")) for field in ORDER_FIELD_PATHS.values()}
    outer = {field[:depth] for field in taken for depth in range(1, len(field) + 1)}
    return reduce(lambda a, b: a | b, [path == F.array(*[F.lit(name) for name in field]) for field in sorted(outer)])


def fields_of(objects: DataFrame) -> DataFrame:
    """One row per field of each JSON object: ``snapshot_id``, ``path``, ``json_type`` and ``value``.

    ``objects`` has ``snapshot_id``, ``path`` (names down to the object) and ``value``.
    """
    fields = objects.sparkSession.tvf.variant_explode(F.col("value").outer()).toDF("_pos", "_name", "_value")
    opened = objects.lateralJoin(fields)
    return opened.select(
        "snapshot_id",
        F.array_append("path", F.col("_name")).alias("path"),
        json_kind(F.col("_value")).alias("json_type"),
        F.col("_value").alias("value"),
    )


def feed_schema_profile(spark: SparkSession, snapshots: DataFrame) -> DataFrame:
    """Per field path and JSON type: elements that have it, first and last response, and whether it is loaded.

    Objects are opened level by level, as many levels as the feed has; arrays are not.
    Counts are combined before they are shuffled.
    """
    apply_feed_settings(spark)
    path = f"{new_run_folder(spark, 'feed_schema_profile')}/profile"
    elements = explode_elements(snapshots).where(json_kind(F.col("record")) == "object")
    objects = elements.select("snapshot_id", F.array().cast("array<string>").alias("path"), F.col("record").alias("value"))
    with Scratch(spark) as scratch:
        levels = []
        while True:
            fields = scratch.keep(fields_of(objects), f"fields_{len(levels)}")
            counts = fields.groupBy("path", "json_type").agg(
                F.count("*").alias("n_records"),
                F.min("snapshot_id").alias("first_snapshot_id"),
                F.max("snapshot_id").alias("last_snapshot_id"),
            )
            levels.append(scratch.keep(counts, f"counts_{len(levels)}"))
            if levels[-1].where("json_type = 'object'").isEmpty():
                break
            objects = fields.where("json_type = 'object'").select("snapshot_id", "path", "value")
        profile = reduce(DataFrame.unionByName, levels)
        profile.withColumn("loaded", is_loaded(F.col("path"))).write.parquet(path)
    return spark.read.parquet(path)
