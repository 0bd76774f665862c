"""Word and shingle hashing of one text, in whole-array steps.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D).
White space never occurs inside a multi-byte UTF-8 character, so texts are
handled as bytes. Hashes are 64 bits wide; each one depends on every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 - 2  # odd, and 3 modulo 8
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
_K1, _K2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_powers = {"n": 0}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _K1
    x = (x ^ (x >> np.uint64(27))) * _K2
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if _powers["n"] < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers.update(n=size, up=np.cumprod(up), down=np.cumprod(down))
    return _powers["up"], _powers["down"]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~WHITE_SPACE[data]
    edges = np.diff(solid)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans may not be empty."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def text_words(text: bytes, lower: bool = False) -> np.ndarray:
    """The hash of each word of a text, in order."""
    data = np.frombuffer(text, np.uint8)
    return span_hashes(LOWER[data] if lower else data, *word_spans(data))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by start.

    Runs are joined from runs of half the length, so the cost grows with the
    logarithm of ``size``.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64)
    n, parts, at, length = len(words) - size + 1, None, 0, 1
    doubled, left = words, size
    while left:
        if left & 1:
            piece = doubled[at:at + n]
            parts = mix(piece + np.uint64(size)) if parts is None else mix(parts * _K2 + piece)
            at += length
        left >>= 1
        if left:
            doubled = mix(doubled[:-length] * _K1 + doubled[length:])
            length *= 2
    return parts


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased word shingles of a text.

    A text of fewer words counts as one shingle; one without words has none.
    """
    words = text_words(text, lower=True)
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def text_rows(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a batch; null counts as empty."""
    return (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in batch.column(column).cast(pa.binary()))
