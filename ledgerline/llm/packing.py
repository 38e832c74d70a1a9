"""Packing tokenized documents into fixed-size training sequences.

Documents are tokenized and closed by a separator; only those longer than a
sequence are cut. Pieces are then placed by vector best fit: a sequence has room
for tokens, for documents and for attention cost (the sum of squared piece
lengths), and a piece goes where all three suffice and the fit is best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import PRE_TOKEN_PATTERN, default_tokenizer, load_vocabulary
from ledgerline.llm.common import read_documents, stage, text_slices

SEPARATOR_ID = 0
SEQUENCE_TOKENS = 2048
# Pieces that one task places together. The sequences left half empty at the end
# of a group are a negligible share of the thousands that it fills.
GROUP_PIECES = 40_000


@dataclass(frozen=True)
class Capacity:
    """Room of one sequence and how fits are compared.

    ``documents`` and ``attention`` default to what ``tokens`` allows anyway, so
    that they bind only when they are set. ``rule`` is ``residual_norm`` (least
    weighted room left) or ``dot_product`` (demand best aligned with the room).
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    rule: str = "residual_norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=float)


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer file's vocabulary in tiktoken, which encodes it several times faster."""
    vocabulary = load_vocabulary(path)
    if any(merged != 256 + place for place, (_, _, merged) in enumerate(vocabulary.merges)):
        raise ValueError(f"{path}: token ids must follow the merge order")
    return tiktoken.Encoding(
        "corpus", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens=vocabulary.special
    )


def _cut_batches(batches: Iterable[pa.RecordBatch], path: str, tokens: int) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(path)
    end = np.array([SEPARATOR_ID], dtype="<u4")
    for batch in batches:
        texts = batch.column("text").fill_null("")
        for first, stop in text_slices(texts):
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(texts[first:stop].to_pylist(), first):
                encoded = np.append(encoding.encode_to_numpy(text, allowed_special="all").astype("<u4"), end)
                # Only the first piece may be short.
                borders = [0, *range(len(encoded) % tokens or tokens, len(encoded) + 1, tokens)]
                for piece, (start, close) in enumerate(zip(borders, borders[1:], strict=False)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    ids.append(encoded[start:close].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "piece", "start", "ids"],
            )


def token_pieces(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id``, ``piece``, ``start`` and ``ids`` (unsigned 32-bit, little-endian) of every piece.

    A null or empty text is a lone separator. Rows that repeat an id are cut
    like any other; other columns are ignored.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_cut_batches, path=tokenizer_path, tokens=tokens),
        f"doc_id {doc_id}, piece int, start long, ids binary",
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of each piece, longest pieces first.

    Every open sequence with room for the piece in all three respects is compared.
    Raises ``ValueError`` for a piece that fits no empty sequence.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    room = np.zeros((3, len(lengths)))  # tokens, documents and attention left in each sequence
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    used = 0
    for at in np.argsort(-lengths, kind="stable"):
        length = int(lengths[at])
        demand = np.array([length, 1, length * length], dtype=float)
        if (demand > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        tokens, documents, attention = room[:, :used]
        fits = np.flatnonzero((tokens >= length) & (documents >= 1) & (attention >= demand[2]))
        if len(fits):
            if capacity.rule == "dot_product":
                scores = -((weights * demand / limits**2) @ room[:, fits])
            else:
                scores = weights @ ((room[:, fits] - demand[:, None]) / limits[:, None]) ** 2
            chosen = fits[np.argmin(scores)]
        else:
            chosen = used
            room[:, chosen] = limits
            used += 1
        sequence[at], offset[at] = chosen, capacity.tokens - room[0, chosen]
        room[:, chosen] -= demand
    return sequence, offset


def _place_group(pieces: pd.DataFrame, capacity: Capacity) -> pd.DataFrame:
    sequence, offset = best_fit(pieces["length"].to_numpy(), capacity)
    # A sequence takes the number of the first piece in it, which no other holds.
    first = pieces["piece_no"].to_numpy()[np.unique(sequence, return_index=True)[1]]
    return pieces.drop(columns="slot").assign(sequence_id=first[sequence], offset=offset)


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    ``pieces`` needs a ``length`` and a unique ``piece_no`` and must give the same
    rows whenever it is read. Pieces as long as a sequence need no partner;
    the others are dealt evenly into groups that are packed in parallel.
    """
    full = (F.col("length") == capacity.tokens).cast("boolean")
    groups = max(1, -(-pieces.where(~full).count() // group_pieces))
    alone = pieces.where(full).withColumns({"sequence_id": F.col("piece_no"), "offset": F.lit(0).cast("long")})
    slot = F.pmod(F.xxhash64("piece_no"), F.lit(groups))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        return _place_group(group, capacity)

    packed = (
        pieces.where(~full)
        .withColumn("slot", slot)
        .groupBy("slot")
        .applyInPandas(place, alone.schema)
    )
    return packed.unionByName(alone)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids.

    An empty table gives an empty result.
    """
    digests = token_pieces(docs, tokenizer_path, capacity.tokens).select(
        "doc_id",
        "piece",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        F.monotonically_increasing_id().alias("piece_no"),
    )
    return pack(stage(digests, "token_pieces"), capacity).drop("piece_no")


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, folder), tokenizer_path or default_tokenizer())
