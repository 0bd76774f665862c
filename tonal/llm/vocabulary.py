"""Token vocabularies read from tokenizer files."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

#: How a byte-level vocabulary splits texts before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE: the bytes of each id, its merge rules, and special strings."""

    tokens: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]


def printed_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def read_vocabulary(text: str) -> Vocabulary:
    """Read the contents of a ``tokenizers`` JSON file with a byte-level BPE model."""
    data, value = json.loads(text), printed_bytes()
    raw = lambda token: bytes(value[c] for c in token)
    special = {x["content"]: x["id"] for x in data["added_tokens"]}
    merges = [x.split(" ") if isinstance(x, str) else x for x in data["model"]["merges"]]
    return Vocabulary({raw(k): v for k, v in data["model"]["vocab"].items() if k not in special},
                      [(raw(a), raw(b)) for a, b in merges], special)


def default_vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """The contents of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def default_piece_model(name: str = "piece_bpe_32k.model") -> bytes:
    """The contents of a piece model in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
