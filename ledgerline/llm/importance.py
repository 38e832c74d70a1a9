"""Drawing documents that resemble a target corpus, by importance resampling.

The words of both corpora are counted in hashed buckets. A document's weight is the
log-likelihood ratio of its words, summed from an array of gains; with Gumbel noise
added, the highest scores are a draw without replacement in proportion to the weights.

The lowest score drawn is found without sorting all: every task names the median of
its keys, and the median of these, weighted by the number of keys behind each, splits
off at least a quarter of what is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, stage, text_slices
from ledgerline.llm.places import with_places

# Digits, letters and everything beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Features whose bucket a task remembers.
REMEMBERED = 500_000
# That many keys are sorted at once instead of being halved further.
FEW_KEYS = 10_000


@dataclass(frozen=True)
class Features:
    """Runs of up to ``longest`` words, hashed into ``buckets``."""

    buckets: int = 10_000
    longest: int = 1


class _Buckets(dict):
    """The bucket of every feature asked for."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = crc32(feature) % self.count
        return bucket


def _texts_in_buckets(texts: pa.Array, features: Features, known: _Buckets) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the buckets of all features of each text."""
    for start, stop in text_slices(texts):
        for text in texts[start:stop].cast(pa.large_binary()).to_pylist():
            words = WORD.findall((text or b"").lower())
            runs = list(words)
            for length in range(2, features.longest + 1):
                runs += map(b" ".join, zip(*[words[at:] for at in range(length)], strict=False))
            yield len(words), np.fromiter(map(known.__getitem__, runs), dtype=np.int64, count=len(runs))


def _count_batches(batches: Iterable[pa.RecordBatch], features: Features) -> Iterator[pa.RecordBatch]:
    counts, known = np.zeros(features.buckets, dtype=np.int64), _Buckets(features.buckets)
    for batch in batches:
        for _, found in _texts_in_buckets(batch.column("text"), features, known):
            np.add.at(counts, found, 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def feature_counts(docs: DataFrame, features: Features) -> np.ndarray:
    """How often each bucket occurs in all texts; the array is as long as there are buckets."""
    found = docs.select("text").mapInArrow(partial(_count_batches, features=features), "bucket long, n long")
    counts = np.zeros(features.buckets, dtype=np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each bucket in thousandths, rounded down, with one occurrence added to each."""
    buckets = len(raw)
    up = (target + 1.0) * (raw.sum() + buckets)
    down = (raw + 1.0) * (target.sum() + buckets)
    return np.floor(1000 * np.log(up / down)).astype(np.int64)


def _weigh_batches(batches: Iterable[pa.RecordBatch], features: Features, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    known = _Buckets(features.buckets)
    for batch in batches:
        rows = [(words, len(found), int(gains[found].sum())) for words, found in _texts_in_buckets(batch.column("text"), features, known)]
        columns = np.array(rows, dtype=np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(column) for column in columns.T]],
            names=["doc_id", "n_words", "n_features", "weight"],
        )


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths, rounded down, that depends on the id and the seed alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2**32))).cast("long")


def _medians(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lower median of a task's keys and their number."""
    filled = [batch for batch in batches if len(batch)]
    if filled:
        keys = pa.Table.from_batches(filled)
        by_column = [(name, "ascending") for name in keys.column_names]
        middle = pc.sort_indices(keys, sort_keys=by_column, null_placement="at_start")[(len(keys) - 1) // 2].as_py()
        median = keys.slice(middle, 1).append_column("keys", pa.array([len(keys)]))
        yield from median.to_batches()


def _key(df: DataFrame, values: Iterable | None = None) -> Column:
    """All columns as one comparable value, or the same of a single row's ``values``."""
    if values is None:
        return F.struct(*df.columns)
    fields = zip(df.schema.fields, values, strict=True)
    return F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for field, value in fields])


def smallest_keys(keys: DataFrame, wanted: int, few: int = FEW_KEYS) -> Column:
    """A condition on ``keys``, a stored table of distinct rows, that its first ``wanted`` rows meet.

    Rows compare by their columns from left to right, nulls first.
    """
    if wanted <= 0:
        return F.lit(False)
    left, total = keys, keys.count()
    if wanted >= total:
        return F.lit(True)
    medians_of = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in keys.schema.fields)}, keys long"
    while total > few:
        medians = left.mapInArrow(_medians, medians_of).collect()
        medians.sort(key=lambda row: [(value is not None, value) for value in row[:-1]])
        reached = np.cumsum([row["keys"] for row in medians])
        middle = _key(keys, medians[int(np.searchsorted(reached, total / 2))][:-1])
        lower = left.where(_key(keys) <= middle).count()
        if lower == wanted:
            return _key(keys) <= middle
        if lower > wanted:
            left, total = left.where(_key(keys) <= middle), lower
        else:
            left, total, wanted = left.where(_key(keys) > middle), total - lower, wanted - lower
        left = stage(left, "keys_left")
    last = left.orderBy(*left.columns).offset(wanted - 1).first()
    return _key(keys) <= _key(keys, last)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    features: Features = Features(),
    seed: int = 2024,
    few: int = FEW_KEYS,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred (rounded
    down) with the highest scores are drawn and ranked from 1; equal scores go to the
    smaller id, nulls first. The rank of all others is null. A null or empty text has no
    features and weight 0. Rows that repeat an id are drawn each for itself. Without
    a target text every bucket counts as seen once. Other columns are ignored.
    """
    gains = bucket_gains(feature_counts(target, features), feature_counts(docs, features))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(
        partial(_weigh_batches, features=features, gains=gains),
        f"doc_id {doc_id}, n_words long, n_features long, weight long",
    )
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    scored = stage(weighed.withColumns({"score": score, "row_no": F.monotonically_increasing_id()}), "scores")

    long_enough = scored.where(F.col("n_words") >= least_words)
    keys = long_enough.select((-F.col("score")).alias("loss"), "doc_id", "row_no")
    first = smallest_keys(keys, long_enough.count() * percent // 100, few)
    marked = scored.withColumn("loss", -F.col("score")).withColumn("drawn", (F.col("n_words") >= least_words) & first)
    columns = ["doc_id", "n_features", "weight", "score"]
    winners = with_places(
        marked.where("drawn").select(*columns, "row_no"),
        [F.desc("score"), F.asc_nulls_first("doc_id"), F.asc("row_no")],
        name="drawn",
    )
    return winners.select(*columns, (F.col("place") + 1).alias("rank")).unionByName(
        marked.where(~F.col("drawn")).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of ``documents`` that resembles the ``benchmark`` texts."""
    return resample(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
