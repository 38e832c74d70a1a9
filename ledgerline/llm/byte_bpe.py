"""The vocabulary of a byte-level BPE tokenizer file, as plain tables.

The file is the JSON form that the ``tokenizers`` library reads: a byte-level
pre-tokenizer, a BPE model and added special tokens.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level BPE cuts a text before merging. White space is spelled out
# because the libraries differ in what their \s covers.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d"
    r"| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


@dataclass(frozen=True)
class Vocabulary:
    """``ranks``: token bytes to id; ``merges``: pairs of ids in merge order with the merged id."""

    ranks: dict[bytes, int]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def default_tokenizer() -> str:
    """The tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _printable_bytes() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes for
    successive characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    to_byte = _printable_bytes()
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    vocab = content["model"]["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    return Vocabulary(
        ranks={bytes(to_byte[c] for c in token): i for token, i in vocab.items() if token not in special},
        merges=[(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        special=special,
    )
