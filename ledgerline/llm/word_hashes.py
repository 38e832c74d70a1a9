"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32
# Random odd numbers: one for each byte, and the base that tells positions apart.
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """``hashes`` of all words; the words of text ``i`` are ``borders[i]:borders[i + 1]``.

    ``starts`` and ``ends`` are the words' byte positions in ``data``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = values + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    powers = np.full(max(count, 1), _BASE)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def hash_words(texts: pa.Array, lower_case: bool = False) -> Words:
    """Words of every text of a string column without nulls."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SEPARATOR[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    first[text_starts] = inside[text_starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    borders = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, np.zeros(0, dtype=np.uint64), starts, ends, borders)
    lengths = ends - starts
    letters = (_LOWER if lower_case else _AS_IS)[data[inside]]
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    codes = _BYTE_CODES[letters] * _powers(int(lengths.max()))[place]
    return Words(data, mix(np.add.reduceat(codes, begins)), starts, ends, borders)


def window_hashes(hashes: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """A hash of every run of ``size`` words, runs across text borders included."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for place, power in enumerate(_powers(size + 1)[1:]):
        total += mix(hashes[place : place + count], salt) * power if salt else hashes[place : place + count] * power
    return mix(total, salt)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct ``size``-word shingles of each text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    windows = window_hashes(words.hashes, size)
    sets = []
    for start, end in zip(words.borders[:-1].tolist(), words.borders[1:].tolist(), strict=True):
        if end - start >= size:
            own = np.sort(windows[start : end - size + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(window_hashes(words.hashes[start:end], end - start, salt=1) if end > start else windows[:0])
    return sets
