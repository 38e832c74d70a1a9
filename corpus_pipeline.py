"""The training-corpus pipeline: filter and deduplicate documents, then pack them.

Every stage takes (spark, docs, folder of the tables) and returns a table; what it
returns is stored before the next stage reads it. All stages but the last return
documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from ledgerline.llm.byte_bpe import default_tokenizer
from ledgerline.llm.common import read_documents, stage


def identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.drop_unidentified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language_id", identified_languages),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put the ``documents`` table through all stages."""
    docs = read_documents(spark, sf_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
