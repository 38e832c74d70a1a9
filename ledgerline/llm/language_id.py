"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the bytes that followed them.
A byte costs its share in the longest known context; where it never followed, an
escape is paid and a shorter context decides. The language in which a text has
the shortest code wins. The statistics are frozen after training, so the cost of
every byte in every context is worked out once and scoring only looks it up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, stage, text_slices

ORDER = 3  # bytes of the longest context
# Documents per language that train the model, about; contexts seen less often
# than MIN_SEEN in them are left to shorter ones. Both bound the model's size.
TRAINING_DOCUMENTS = 1_000
MIN_SEEN = 80
UNDETERMINED = "und"
# A text is dropped as unidentified only when all languages are about as likely.
LEAST_SCORE = 0.3
LETTER = r"\p{L}"
SCORED_BYTES = 256 << 10  # text scored at a time; every byte has a cost in every language
FILL = b"\n"  # stands before a text's first byte


@dataclass(frozen=True)
class ContextTrees:
    """``child[node, symbol]`` is the context one byte longer; the last node is a dead end.

    ``cost[node, symbol]`` holds the code length in nats for every language.
    """

    languages: list[str]
    symbol: np.ndarray
    child: np.ndarray
    cost: np.ndarray


def _byte_strings(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.binary()).to_pylist()


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, each after ORDER fill bytes; start and length of each."""
    fill = FILL * ORDER
    data = np.frombuffer(fill + fill.join(texts), dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    starts = np.cumsum(lengths + ORDER) - lengths
    return data, starts, lengths


def _count_contexts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each run of up to ORDER + 1 bytes ends a position, per language."""
    for batch in batches:
        for lang, own in batch.groupby("lang"):
            data, starts, lengths = _laid_out(_byte_strings(pa.array(own["text"], pa.string())))
            inside = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            # The byte itself is lowest; the bytes before it follow upwards.
            runs = np.zeros(len(inside), dtype=np.int64)
            for back in range(ORDER + 1):
                runs |= data[inside - back].astype(np.int64) << (8 * back)
                values, counts = np.unique(runs, return_counts=True)
                yield pd.DataFrame({"lang": lang, "size": back, "run": values, "seen": counts})


def grow_trees(runs: pd.DataFrame, min_seen: int = MIN_SEEN) -> ContextTrees:
    """Context trees from counted runs (``lang``, context ``size``, ``run``, ``seen``)."""
    languages = sorted(runs["lang"].unique())
    known = np.unique(runs.loc[runs["size"] == 0, "run"].to_numpy())
    symbol = np.full(256, len(known), dtype=np.int64)  # bytes never seen share the last symbol
    symbol[known] = np.arange(len(known))
    width = len(known) + 1
    runs = runs.assign(context=runs["run"] // 256, language=np.searchsorted(languages, runs["lang"]))
    nodes: dict[tuple[int, int], int] = {(0, 0): 0}
    links: list[tuple[int, int]] = [(0, 0)]  # of each node: the shorter context, its farthest byte's symbol
    blocks = []
    for size, level in runs.groupby("size"):
        seen = level.groupby("context")["seen"].sum()
        for context in seen.index[seen >= min_seen] if size else []:
            shorter = nodes.get((size - 1, context % 256 ** (size - 1)))
            if shorter is not None:
                nodes[(size, context)] = len(links)
                links.append((shorter, int(symbol[context // 256 ** (size - 1)])))
        node = level["context"].map({context: at for (own, context), at in nodes.items() if own == size})
        blocks.append(level.assign(node=node).dropna(subset=["node"]))
    counts = np.zeros((len(links), width, len(languages)), dtype=np.float32)
    entries = pd.concat(blocks)
    counts[entries["node"].astype(int), symbol[entries["run"] % 256], entries["language"]] = entries["seen"]
    child = np.full((len(links) + 1, width), len(links), dtype=np.int32)
    share = np.empty_like(counts)
    for at, (shorter, farthest) in enumerate(links):
        below = share[shorter] if at else np.full((width, len(languages)), 1 / 256, dtype=np.float32)
        total, kinds = counts[at].sum(axis=0), (counts[at] > 0).sum(axis=0)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
        share[at] = np.where(counts[at] > 0, counts[at] / np.maximum(total + kinds, 1), escape * below)
        if at:
            child[shorter, farthest] = at
    return ContextTrees(languages, symbol, child, -np.log(share))


def code_lengths(texts: list[bytes], trees: ContextTrees) -> np.ndarray:
    """Nats that each text (lower case, UTF-8) takes in each language."""
    data, starts, lengths = _laid_out(texts)
    symbols = trees.symbol[data]
    dead_end = len(trees.child) - 1
    node = np.zeros(len(symbols) - ORDER, dtype=np.int32)
    reached = node
    for back in range(1, ORDER + 1):
        reached = trees.child[reached, symbols[ORDER - back : len(symbols) - back]]
        node = np.where(reached == dead_end, node, reached)
    totals = np.zeros((len(texts), len(trees.languages)))
    full = lengths > 0
    if full.any():
        # Each text's own bytes alternate with the fill before the next text.
        borders = np.stack([starts, starts + lengths], axis=1)[full].ravel() - ORDER
        borders = borders[:-1] if borders[-1] == len(node) else borders
        costs = trees.cost[node, symbols[ORDER:]]
        totals[full] = np.add.reduceat(costs, borders, axis=0, dtype=np.float64)[::2]
    return totals


def predict(texts: pa.Array, trees: ContextTrees) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of every text; nulls have no letters."""
    texts = texts.fill_null("")
    lettered = pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
    best, scores = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
    for start, stop in text_slices(texts, SCORED_BYTES):
        nats = code_lengths(_byte_strings(texts[start:stop]), trees)
        best[start:stop] = nats.argmin(axis=1)
        behind = nats - nats.min(axis=1, keepdims=True)
        scores[start:stop] = 1 / np.exp(-np.minimum(behind, 700)).sum(axis=1)
    languages = np.where(lettered, np.array(trees.languages, dtype=object)[best], UNDETERMINED)
    return languages, np.where(languages == UNDETERMINED, 0.0, scores)


def _score_batches(batches: Iterable[pa.RecordBatch], trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, scores = predict(batch.column("text"), trees.value)
        carried = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, carried), pa.array(languages, pa.string()), pa.array(scores)],
            names=[*carried, "lang_pred", "score"],
        )


def _identified_batches(batches: Iterable[pa.RecordBatch], trees, least_score: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, scores = predict(batch.column("text"), trees.value)
        yield batch.filter(pa.array((languages != UNDETERMINED) & (scores >= least_score)))


def held_out() -> Column:
    """Every fifth document by the checksum of its id, kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Trees from about ``documents`` whole texts of each ``lang``, chosen by a hash of the id.

    Rows without text or language are passed over. Trees that had nothing to learn
    from leave every language undetermined.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text <> '' and lang is not null")
    available = rows.groupBy("lang").count().withColumnRenamed("count", "available")
    chosen = (
        rows.join(F.broadcast(available), "lang")
        .where(F.pmod(F.xxhash64("doc_id"), F.col("available")) < documents)
        .select("lang", "text")
    )
    runs = stage(
        chosen.mapInPandas(_count_contexts, "lang string, size int, run long, seen long")
        .groupBy("lang", "size", "run")
        .agg(F.sum("seen").alias("seen"))
        .withColumn("context", F.shiftright("run", 8)),
        "byte_contexts",
    )
    # Contexts too rare for the trees stay behind; the driver sees only the model's size.
    frequent = runs.groupBy("size", "context").agg(F.sum("seen").alias("total")).where(F.col("total") >= MIN_SEEN)
    runs = runs.join(frequent.where("size > 0"), ["size", "context"], "left_semi").unionByName(runs.where("size = 0"))
    counted = runs.drop("context").toPandas()
    if counted.empty:
        counted = pd.DataFrame({"lang": [UNDETERMINED], "size": [0], "run": [0], "seen": [1]})
    return grow_trees(counted)


def identify(docs: DataFrame, trees: ContextTrees, *carried: str) -> DataFrame:
    """``doc_id``, the ``carried`` columns, ``lang_pred`` and ``score`` (0 to 1) of every row.

    A text that is null or has no letter is ``und`` with score 0. Ties go to the
    language that sorts first.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(trees)
    kept = docs.select("doc_id", *carried, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(partial(_score_batches, trees=shipped), f"{schema}, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without texts that have no letter or that no language claims; columns are unchanged.

    The languages are learned from the ``lang`` column of ``docs`` itself. Where no
    row has a text and a language, nothing can be told and no row is left.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(train(docs))
    return docs.mapInArrow(partial(_identified_batches, trees=shipped, least_score=least_score), docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from four fifths of it."""
    docs = read_documents(spark, folder)
    trees = train(docs.where(~held_out()))
    return identify(docs.withColumn("held_out", held_out()), trees, "held_out")
