"""Document quality by co-training two classifiers that see different things.

One sees the text (its bytes and words, and how they repeat), the other only the page's
metadata (source, language, length). Each round, both judge all documents without a
label, and either hands documents it is sure of to the other for training. Both are
then calibrated on labelled documents kept apart, and their log-odds are added up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, stage, text_slices
from ledgerline.llm.word_hashes import hash_words

# About how many documents train a classifier: whole texts, chosen by a hash of the
# document id, with a label or handed over by the other classifier in one round.
LABELLED_SAMPLE = 4_000
HANDED_OVER = 2_000
ROUNDS = 3
SURE = np.log(9)  # log-odds from which a guess is handed over: 90 %
METADATA_FEATURES = 128
WORD_FEATURES = 256
KEPT_FROM = 0.5


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of bytes and of hashed words, and word statistics of every text, one row each."""
    words = hash_words(texts)
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    shares = np.bincount(row * 256 + words.data, minlength=256 * len(sizes)).reshape(-1, 256) / np.maximum(sizes, 1)[:, None]
    counts = np.maximum(np.diff(words.borders), 1)
    owner = np.repeat(np.arange(len(sizes)), np.diff(words.borders))
    places = owner * WORD_FEATURES + (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
    used = np.bincount(places, minlength=WORD_FEATURES * len(sizes)).reshape(-1, WORD_FEATURES) / counts[:, None]
    order = np.lexsort((words.hashes, owner))
    sorted_words, sorted_owner = words.hashes[order], owner[order]
    again = (sorted_words[1:] == sorted_words[:-1]) & (sorted_owner[1:] == sorted_owner[:-1])
    stutter = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    repeated = np.bincount(owner[1:][stutter], minlength=len(sizes)) / counts
    known = np.bincount(sorted_owner[1:][again], minlength=len(sizes)) / counts
    length = np.bincount(owner, words.ends - words.starts, minlength=len(sizes)) / counts
    return np.column_stack([np.sqrt(shares), np.sqrt(used), repeated, known, np.log1p(length), np.log1p(counts) / 10])


def metadata_features(source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> np.ndarray:
    """Hashed indicators of source, language and length class, one row per document."""
    length = np.log2(n_chars.fillna(0).astype(float).clip(lower=0) + 1).astype(int).astype(str)
    features = np.zeros((len(source), METADATA_FEATURES))
    for name, column in (("source", source), ("lang", lang), ("length", length)):
        codes, values = pd.factorize(column.fillna("").astype(str))
        places = np.array([zlib.crc32(f"{name}={value}".encode()) % METADATA_FEATURES for value in values], dtype=int)
        features[np.arange(len(source)), places[codes]] += 1
    return features


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression (Newton's method); the last one is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty * len(x))
    ridge[-1] = 1e-6 * len(x)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        weights -= np.linalg.solve(curvature, x.T @ (p - labels) + ridge * weights)
    return weights


def log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(features @ weights[:-1] + weights[-1], -30, 30)


@dataclass(frozen=True)
class QualityModel:
    """Weights of each view, their calibration (slope, constant) and the log-odds of good documents.

    Without labels of both kinds there are no views, and ``prior`` says it all.
    """

    views: tuple[np.ndarray, ...]
    calibration: tuple[np.ndarray, ...]
    prior: float

    def score(self, views: tuple[np.ndarray, ...]) -> np.ndarray:
        total = np.full(len(views[0]), self.prior)
        for features, weights, scale in zip(views, self.views, self.calibration, strict=False):
            total += log_odds(log_odds(features, weights)[:, None], scale) - self.prior
        return 1 / (1 + np.exp(-total))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text = text_features(batch.column("text"))
    return text, metadata_features(*(batch.column(name).to_pandas() for name in ("source", "lang", "n_chars")))


def _feature_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            columns = [pa.array(list(view.astype(np.float32)), pa.list_(pa.float32())) for view in _views(part)]
            yield pa.RecordBatch.from_arrays(
                [part.column("spread"), part.column("for_text"), part.column("for_metadata"), *columns],
                names=["spread", "for_text", "for_metadata", "text", "metadata"],
            )


def _odds_batches(batches: Iterable[pa.RecordBatch], weights: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            odds = [pa.array(log_odds(view, own)) for view, own in zip(_views(part), weights, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *odds], names=["doc_id", "text_odds", "metadata_odds"])


def _score_batches(batches: Iterable[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            scores = pa.array(model.score(_views(part)), pa.float64(), from_pandas=True)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], names=["doc_id", "score"])


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "source", "lang", "n_chars")


def _training_rows(docs: DataFrame, marks: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels for each view, of the few documents in ``marks``.

    ``marks`` has one row per ``doc_id``, with its label ``for_text`` and ``for_metadata``
    (null: not for this view).
    """
    chosen = docs.join(F.broadcast(marks), "doc_id").dropDuplicates(["doc_id"]).withColumn("spread", F.xxhash64("doc_id"))
    found = chosen.mapInArrow(
        _feature_batches, "spread long, for_text double, for_metadata double, text array<float>, metadata array<float>"
    ).toPandas()
    found = found.sort_values("spread")  # the same rows train the same model in whatever order they arrive
    rows = []
    for view in ("text", "metadata"):
        own = found[found[f"for_{view}"].notna()]
        rows.append((np.array(own[view].tolist(), dtype=float), own[f"for_{view}"].to_numpy(dtype=float)))
    return rows


def sure_guesses(docs: DataFrame, weights: list[np.ndarray], good_share: float, turn: int) -> DataFrame:
    """Documents that one view is sure of, as labels for the other.

    All of ``docs`` are judged. About HANDED_OVER documents are drawn for each view from
    those above SURE on either side, good and bad ones in the ratio of the labels.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    judge = partial(_odds_batches, weights=weights)
    odds = stage(docs.mapInArrow(judge, f"doc_id {doc_id}, text_odds double, metadata_odds double"), "quality_odds")
    givers = {"for_text": F.col("metadata_odds"), "for_metadata": F.col("text_odds")}
    counts = odds.agg(
        *(F.count_if(own >= SURE).alias(f"{taker}_good") for taker, own in givers.items()),
        *(F.count_if(own <= -SURE).alias(f"{taker}_bad") for taker, own in givers.items()),
    ).first()
    luck = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(2**30)) / 2**30
    guesses = []
    for taker, own in givers.items():
        good, bad = counts[f"{taker}_good"], counts[f"{taker}_bad"]
        rows = min(HANDED_OVER, good / good_share, bad / (1 - good_share))
        guess = F.when((own >= SURE) & (luck < rows * good_share / max(good, 1)), 1.0)
        guesses.append(guess.when((own <= -SURE) & (luck < rows * (1 - good_share) / max(bad, 1)), 0.0).alias(taker))
    drawn = odds.select("doc_id", *guesses).where("for_text is not null or for_metadata is not null")
    return drawn.groupBy("doc_id").agg(*(F.min(taker).alias(taker) for taker in givers))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Co-train on ``docs``; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).

    Of labels that contradict each other the bad one counts. Every fourth labelled
    document only calibrates. Rows without an id are scored later but train nothing.
    """
    docs = _inputs(docs)
    usable = labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
    usable = usable.agg(F.min("quality").cast("double").alias("for_text"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, usable.count()))) < LABELLED_SAMPLE
    sample = usable.where(drawn).withColumn("for_metadata", F.col("for_text"))
    labelled = _training_rows(docs, sample)
    quality = labelled[0][1]
    apart = np.arange(len(quality)) % 4 == 3
    if min(np.bincount(quality[apart].astype(int), minlength=2)) < 2 or len(np.unique(quality[~apart])) < 2:
        share = (quality.sum() + 1) / (len(quality) + 2)
        return QualityModel((), (), float(np.log(share / (1 - share))) if len(quality) else np.nan)
    known = [(features[~apart], quality[~apart]) for features, _ in labelled]
    weights = [fit_logistic(*own) for own in known]
    unlabelled = docs.where("doc_id is not null").join(F.broadcast(sample), "doc_id", "left_anti")
    for turn in range(ROUNDS):
        handed = _training_rows(unlabelled, sure_guesses(unlabelled, weights, quality.mean(), turn))
        weights = [
            fit_logistic(*(np.concatenate(both) for both in zip(own, new, strict=True))) if len(new[1]) else fit_logistic(*own)
            for own, new in zip(known, handed, strict=True)
        ]
    calibration = tuple(
        fit_logistic(log_odds(features[apart], own)[:, None], quality[apart])
        for (features, _), own in zip(labelled, weights, strict=True)
    )
    share = quality[apart].mean()
    return QualityModel(tuple(weights), calibration, float(np.log(share / (1 - share))))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``kept`` (a score of 0.5 or more) of every row.

    Nulls count as empty. A model that had no labels gives no scores and keeps all;
    one that saw labels of one kind only gives every document the same score.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scored = _inputs(docs).mapInArrow(partial(_score_batches, model=model), f"doc_id {doc_id}, score double")
    return scored.withColumn("kept", F.coalesce(F.col("score") >= KEPT_FROM, F.lit(True)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learned from the ``labels`` table."""
    docs = read_documents(spark, folder)
    return score_quality(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
