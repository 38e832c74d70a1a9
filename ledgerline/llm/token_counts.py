"""Token counts of documents under a byte-level BPE vocabulary.

Texts are cut into pre-tokens; the distinct ones that a task has not met yet are
held together as one ragged array of symbols. Every step finds the lowest-ranked
adjacent pair of each pre-token and merges all its occurrences, in all pre-tokens
at once, until no pair can be merged. The symbols left are the tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import PRE_TOKEN_PATTERN, default_tokenizer, load_vocabulary
from ledgerline.llm.common import read_documents, text_slices

# Pre-tokens whose counts a task remembers before it starts afresh.
REMEMBERED = 500_000
NO_MERGE = np.iinfo(np.int32).max


class RankMerger:
    """Counts the symbols that are left of byte strings after all merges."""

    def __init__(self, path: str):
        vocabulary = load_vocabulary(path)
        self.byte_ids = np.array([vocabulary.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        merges = np.array(vocabulary.merges, dtype=np.int64).reshape(-1, 3)
        self.width = int(max(vocabulary.ranks.values())) + 1
        codes = merges[:, 0] * self.width + merges[:, 1]
        order = np.argsort(codes)
        # A last code that no pair has keeps every search inside the table.
        self.codes = np.append(codes[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, NO_MERGE).astype(np.int32)
        self.merged = merges[:, 2]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of neighbours, if they can be merged."""
        codes = left * self.width + right
        at = np.searchsorted(self.codes, codes)
        return np.where(self.codes[at] == codes, self.ranks[at], NO_MERGE)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols left of each piece; pieces must not be empty."""
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        counts = lengths.copy()
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = np.full(len(symbols), NO_MERGE, dtype=np.int32)
        ranks[:-1] = self.pair_ranks(symbols[:-1], symbols[1:])
        ranks[np.cumsum(lengths) - 1] = NO_MERGE
        rows = np.arange(len(pieces))
        while len(rows):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            active = lowest != NO_MERGE
            if not active.all():
                # Pre-tokens without a pair to merge are finished and leave the arrays.
                counts[rows] = lengths
                staying = np.repeat(active, lengths)
                symbols, ranks = symbols[staying], ranks[staying]
                rows, lengths, lowest = rows[active], lengths[active], lowest[active]
                starts = np.cumsum(lengths) - lengths
                if not len(rows):
                    break
            chosen = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # In a run such as "aaaa" the chosen pairs overlap: take every second one.
            new_run = np.diff(chosen, prepend=-2) != 1
            order = np.arange(len(chosen))
            chosen = chosen[(order - np.maximum.accumulate(np.where(new_run, order, 0))) % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            kept = np.ones(len(symbols), dtype=bool)
            kept[chosen + 1] = False
            ends_here = np.zeros(len(symbols), dtype=bool)
            ends_here[starts + lengths - 1] = True
            ends_here[chosen] = ends_here[chosen + 1]
            lengths = np.add.reduceat(kept, starts, dtype=np.int64)
            merged_at = (np.cumsum(kept) - 1)[chosen]
            symbols, ranks, ends_here = symbols[kept], ranks[kept], ends_here[kept]
            # Only pairs with a merged symbol on either side have a new rank.
            changed = np.concatenate([merged_at, merged_at[merged_at > 0] - 1])
            following = np.minimum(changed + 1, len(symbols) - 1)
            ranks[changed] = np.where(
                ends_here[changed], NO_MERGE, self.pair_ranks(symbols[changed], symbols[following])
            )
        return counts


@lru_cache(maxsize=1)
def _merger(path: str) -> RankMerger:
    return RankMerger(path)


def token_counts(texts: list[str], path: str, known: dict[str, int]) -> list[int]:
    """Tokens of each text; ``known`` carries counts of pre-tokens from call to call."""
    special = load_vocabulary(path).special
    cut = regex.compile(PRE_TOKEN_PATTERN)
    if special and any(token in text for token in special for text in texts):
        between = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))))
        parts = [between.split(text) for text in texts]
    else:
        parts = [[text] for text in texts]
    pieces = [[piece for part in own for piece in cut.findall(part)] for own in parts]
    fresh = list({piece for own in pieces for piece in own}.difference(known))
    if fresh:
        known.update(zip(fresh, _merger(path).count([piece.encode() for piece in fresh]).tolist(), strict=True))
    return [sum(map(known.__getitem__, own)) + len(part) - 1 for own, part in zip(pieces, parts, strict=True)]


def _count_batches(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    known: dict[str, int] = {}
    for batch in batches:
        texts = batch.column("text").fill_null("")
        counts: list[int] = []
        for start, stop in text_slices(texts):
            if len(known) > REMEMBERED:
                known.clear()
            counts += token_counts(texts[start:stop].to_pylist(), path, known)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())],
            names=["doc_id", "n_bytes", "n_tokens"],
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    A null or empty text has no tokens. Special tokens that stand inside a text
    count as one token each. Every input row gives one row, repeated ids included;
    other columns are ignored.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_count_batches, path=tokenizer_path), f"doc_id {doc_id}, n_bytes long, n_tokens long"
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = 512
) -> DataFrame:
    """Token counts of the ``documents`` table and whether each exceeds ``limit``."""
    counts = count_tokens(read_documents(spark, folder), tokenizer_path or default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
