"""Removal of passages that an earlier document already has.

Passages are found level by level. Short word windows are counted first; only
where one occurs in several documents can a window of twice the length be repeated,
so only those are looked at on the next level, until the wanted length is reached
or nothing is left. Short windows are thinned: every window of the wanted length is
represented by the one short window in it with the lowest hash, which is the same
one wherever the passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import hint_small, read_documents, stage, text_slices
from ledgerline.llm.word_hashes import Words, hash_words, mix, window_hashes

PASSAGE_WORDS = 13
SHORTEST = 7
# Bits of the filter that tells tasks which short windows are repeated: 16 MB
# however large the corpus. A full filter lets more windows through to the exact
# count on the last level, but never holds one back.
FILTER_BITS = 1 << 27
PROBES = 2
OTHER_HASH = 400  # salt of the second hash of whole passages
CHUNK_SHIFT = 13  # the filter is put together in parts of 2^13 64-bit words


def level_lengths(words: int) -> list[int]:
    """Window lengths from the shortest level to ``words``, each at most twice the one before."""
    lengths = [words]
    while lengths[0] > SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _probes(hashes: np.ndarray) -> list[np.ndarray]:
    return [(mix(hashes, 300 + probe) % np.uint64(FILTER_BITS)).astype(np.int64) for probe in range(PROBES)]


def _representatives(words: Words, length: int, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` words; for each passage the place of its lowest."""
    hashes = window_hashes(words.hashes, length)
    if length == passage or len(words.hashes) < passage:
        return hashes, np.arange(max(0, len(words.hashes) - passage + 1))
    lowest = sliding_window_view(hashes, passage - length + 1).argmin(axis=1)
    return hashes, lowest + np.arange(len(lowest))


def _candidates(words: Words, passage: int, filters: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Passages within one text all of whose shorter representatives are repeated."""
    count = max(0, len(words.hashes) - passage + 1)
    text = np.repeat(np.arange(len(words.borders) - 1), np.diff(words.borders))
    alive = text[:count] == text[passage - 1 :]
    for length, bits in filters:
        hashes, place = _representatives(words, length, passage)
        known = np.ones(len(hashes), dtype=bool)
        for probe in _probes(hashes):
            known &= (bits[probe >> 6] >> (probe & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
        alive &= known[place]
    return np.flatnonzero(alive)


def _window_batches(batches: Iterable[pa.RecordBatch], length: int, passage: int, filters) -> Iterator[pa.RecordBatch]:
    known = [(own, bits.value) for own, bits in filters]
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            words = hash_words(batch.column("text")[start:stop])
            hashes, place = _representatives(words, length, passage)
            at = np.unique(place[_candidates(words, passage, known)])
            row = np.searchsorted(words.borders, at, side="right") - 1
            # The text's code tells rows apart that repeat an id.
            code = batch.column("code").to_numpy()[start:stop][row]
            # What is removed must be equal: 128 bits tell whole passages apart.
            other = window_hashes(words.hashes, length, salt=OTHER_HASH)[at] if length == passage else hashes[at] * 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[at].view(np.int64)),
                    pa.array(other.view(np.int64)),
                    batch.column("doc_id").take(pa.array(row + start)),
                    pa.array(code << 32 | (at - words.borders[row])),
                ],
                names=["window", "other", "doc_id", "place"],
            )


def _repeated_bits(windows: DataFrame) -> np.ndarray | None:
    """A filter of the windows that several documents have, or None if there are none."""
    repeated = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    words = (
        repeated.where("low < high")
        .select("window")
        .mapInArrow(_bit_batches, "word int, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    chunks = words.groupBy(F.shiftright("word", CHUNK_SHIFT).alias("chunk")).applyInPandas(
        _joined_bits, "chunk int, bits binary"
    )
    bits, found = np.zeros((FILTER_BITS // 64 >> CHUNK_SHIFT, 1 << CHUNK_SHIFT), dtype=np.uint64), False
    for row in chunks.toLocalIterator():
        bits[row.chunk], found = np.frombuffer(row.bits, dtype=np.uint64), True
    return bits.reshape(-1) if found else None


def _joined_bits(words: pd.DataFrame) -> pd.DataFrame:
    """One part of the filter, small enough for the driver to take up part by part."""
    bits = np.zeros(1 << CHUNK_SHIFT, dtype=np.int64)
    bits[words["word"] % (1 << CHUNK_SHIFT)] = words["bits"]
    return pd.DataFrame({"chunk": [words["word"].iloc[0] >> CHUNK_SHIFT], "bits": [bits.tobytes()]})


def _bit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probe in _probes(batch.column("window").to_numpy().view(np.uint64)):
            bits = np.uint64(1) << (probe & 63).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array((probe >> 6).astype(np.int32)), pa.array(bits.view(np.int64))], names=["word", "bits"]
            )


def _kept_batches(batches: Iterable[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            words = hash_words(batch.column("text")[start:stop])
            edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            for name, words_on, step in (("firsts", 0, 1), ("lasts", passage, -1)):
                places = batch.column(name)[start:stop]
                text = np.repeat(words.borders[:-1], pc.list_value_length(places).to_numpy())
                np.add.at(edges, text + pc.list_flatten(places).to_numpy() + words_on, step)
            kept = np.cumsum(edges)[:-1] == 0
            kept_before = np.concatenate([[0], np.cumsum(kept)])[words.borders]
            n_words, n_kept = np.diff(words.borders), np.diff(kept_before)
            # Kept words are copied with the byte behind them, which becomes the one
            # space between words; the last word of a text has none.
            chosen = np.flatnonzero(kept)
            copied = np.zeros(len(words.data) + 1, dtype=np.int8)
            np.add.at(copied, words.starts[chosen], 1)
            np.add.at(copied, words.ends[chosen], -1)
            copied = np.cumsum(copied[:-1], dtype=np.int8).astype(bool)
            spaces = words.ends[np.delete(chosen, kept_before[1:][n_kept > 0] - 1)]
            copied[spaces] = True
            letters = words.data.copy()
            letters[spaces] = ord(" ")
            sizes = pc.binary_length(batch.column("text")[start:stop]).to_numpy()
            text_ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            offsets = np.concatenate([[0], np.cumsum(copied)])[text_ends].astype(np.int32)
            texts = pa.StringArray.from_buffers(
                stop - start, pa.py_buffer(offsets.tobytes()), pa.py_buffer(letters[copied].tobytes())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[start:stop], texts, pa.array(n_words), pa.array(n_words - n_kept)],
                names=["doc_id", "text", "n_words", "n_removed"],
            )


def drop_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id``, the ``text`` that is left, ``n_words`` and ``n_removed`` of every row.

    A word goes when it lies in a run of ``passage`` words that also starts in a
    document with a smaller id; all runs are judged on the input. The words that
    stay are joined by one space. A null text has no words. Rows without an id are
    left whole and remove nothing elsewhere; rows that share an id do not remove
    each other's words. An empty table gives no rows.
    """
    spark = docs.sparkSession
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), (F.xxhash64(text).bitwiseAND(2**31 - 1)).alias("code"))
    identified = rows.where("doc_id is not null")

    def windows(length: int, filters: list) -> DataFrame:
        return identified.mapInArrow(
            partial(_window_batches, length=length, passage=passage, filters=filters),
            f"window long, other long, doc_id {doc_id}, place long",
        )

    filters = []
    for length in level_lengths(passage)[:-1]:
        bits = _repeated_bits(windows(length, filters))
        if bits is None:
            bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
        filters.append((length, spark.sparkContext.broadcast(bits)))
    passages = windows(passage, filters)
    earliest = passages.groupBy("window", "other").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    # Stored first, so that a passage of very many documents can be split over tasks in the join.
    repeated = stage(earliest.where("low < high").select("window", "other", "low"), "repeated_windows")
    later = passages.join(repeated, ["window", "other"]).where("doc_id > low")
    spans = later.groupBy(F.col("doc_id").alias("id"), F.shiftright("place", 32).alias("id_code")).agg(
        F.collect_list(F.col("place").bitwiseAND(2**31 - 1)).alias("starts")
    )
    # Overlapping passages follow each other word by word: only the ends of such runs are kept.
    runs = spans.select("id", "id_code", F.array_sort("starts").alias("starts")).select(
        "id",
        "id_code",
        F.filter("starts", lambda at, i: F.coalesce(F.get("starts", i - 1) < at - 1, F.lit(True))).alias("firsts"),
        F.filter("starts", lambda at, i: F.coalesce(F.get("starts", i + 1) > at + 1, F.lit(True))).alias("lasts"),
    )
    runs = hint_small(stage(runs, "repeated_passages"))
    marked = rows.join(runs, (F.col("doc_id") == F.col("id")) & (F.col("code") == F.col("id_code")), "left")
    none = F.array().cast("array<long>")
    marked = marked.select("doc_id", "text", *(F.coalesce(name, none).alias(name) for name in ("firsts", "lasts")))
    return marked.mapInArrow(
        partial(_kept_batches, passage=passage), f"doc_id {doc_id}, text string, n_words long, n_removed long"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of the ``documents`` repeat earlier ones, and a digest of the rest."""
    kept = drop_repeated_passages(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
