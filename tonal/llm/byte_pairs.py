"""Byte-pair encoding and decoding of whole texts.

A text is split into words as the vocabulary's split pattern does. Words are
then encoded together, each as a row of a contiguous array of part ids. Next
to the parts lie the ranks of all neighbouring pairs. One step finds the
smallest rank of every word, deletes the boundary inside that pair, and
refreshes the ranks beside it; words without a mergeable pair are done. A
word costs as many steps as it has merges, and every distinct word of a block
of text is encoded once.
"""

from __future__ import annotations

import hashlib
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tonal.llm.frames import texts
from tonal.llm.vocabulary import default_vocabulary, read_vocabulary
from tonal.llm.words import span_hashes
from tonal.sources.tables import read_table

#: Characters of text whose words are encoded together.
BLOCK_CHARS = 1 << 20
#: Words whose ids an encoder remembers before it starts over.
MOST_WORDS = 1 << 20
_NONE = np.int64(1) << 40
_LETTER, _NUMBER, _SPACE, _OTHER = range(4)


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)),
                          np.uint8, sys.maxunicode + 1)
    classes[[*range(0x09, 0x0E), 0x85]] = _SPACE
    return classes


def split_words(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the words of some texts begin, given all their code points.

    Runs of one character class are words. A space goes to the run after it.
    Other white space before a run keeps its last character to itself. An
    apostrophe right after a word takes the s, t, m, d, re, ve or ll it
    stands before.
    """
    n = len(chars)
    kind = _character_classes()[chars]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    begin = first.copy()
    begin[1:n] |= kind[1:] != kind[:-1]
    # White space: the last character before a following run splits off, or joins it if it's a space.
    solid = np.flatnonzero(begin[:n] & ~first[:n] & (kind != _SPACE))
    solid = solid[kind[solid - 1] == _SPACE]
    begin[solid - 1] = True
    begin[solid[chars[solid - 1] == 0x20]] = False
    # Contractions.
    at = np.flatnonzero((chars[:-1] == 0x27) & begin[:n - 1] & begin[1:n] & ~first[1:n]) if n > 1 else np.zeros(0, int)
    if len(at):
        padded = np.append(chars, [0, 0])
        inside = ~first[np.minimum(at + 2, n)]
        one, two = padded[at + 1], np.where(inside, padded[at + 2], 0)
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        at, length = at[single | double], np.where(single, 2, 3)[single | double]
        begin[at + 1] = False
        begin[at + length] = True
    return np.flatnonzero(begin[:n])


class PairEncoder:
    """Encodes words with the merge rules of one vocabulary."""

    def __init__(self, vocabulary: str):
        found = read_vocabulary(vocabulary)
        ids = found.tokens
        self.special = found.special
        self.of_byte = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        count = max([*ids.values(), *found.special.values()]) + 1
        self.texts = [b""] * count
        for token, i in [*ids.items(), *((k.encode(), v) for k, v in found.special.items())]:
            self.texts[i] = token
        pairs = np.array([ids[a] << 20 | ids[b] for a, b in found.merges], np.int64)
        merged = np.array([ids[a + b] for a, b in found.merges], np.int64)
        # A hash table of the pairs: collisions move on to the next free slot.
        self.shift = np.uint64(64 - 18)
        self.keys, self.ranks, self.merged = np.full(1 << 18, -1), np.full(1 << 18, _NONE), merged
        left = np.arange(len(pairs))
        slot = self._slots(pairs)
        while len(left):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = pairs[left[free]]
            placed = self.keys[slot] == pairs[left]
            self.ranks[slot[placed]] = left[placed]
            left, slot = left[~placed], (slot[~placed] + 1) & (1 << 18) - 1
        self.numbers = [str(i) for i in range(count)]
        self._forget()

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids; pairs without a rule get the largest."""
        pairs = (left << 20 | right).ravel()
        slot = self._slots(pairs)
        ranks = np.where(self.keys[slot] == pairs, self.ranks[slot], _NONE)
        open_ = np.flatnonzero((self.keys[slot] != pairs) & (self.keys[slot] != -1))
        slot = slot[open_]
        while len(open_):
            slot = (slot + 1) & (1 << 18) - 1
            hit = self.keys[slot] == pairs[open_]
            ranks[open_[hit]] = self.ranks[slot[hit]]
            on = ~hit & (self.keys[slot] != -1)
            open_, slot = open_[on], slot[on]
        return ranks.reshape(left.shape)

    def encode_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of some words, given by their bytes; and where each word's ids begin, and how many it has."""
        ids, at, count, done = [], np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), 0
        order = np.argsort(lengths, kind="stable")
        bounds = np.flatnonzero(np.diff(lengths[order], prepend=-1))
        for a, b in zip(bounds, [*bounds[1:], len(order)], strict=True):
            size = int(lengths[order[a]])
            step = max(1, (1 << 19) // size)
            for low in range(a, b, step):
                rows = order[low:min(low + step, b)]
                parts, length = self._merge(self.of_byte[data[starts[rows][:, None] + np.arange(size)]])
                ids.append(parts[np.arange(size) < length[:, None]])
                at[rows], count[rows] = done + np.cumsum(length) - length, length
                done += len(ids[-1])
        return np.concatenate([np.zeros(0, np.int64), *ids]), at, count

    def _merge(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rows of byte ids as far as the rules go; the ids of a row and their number."""
        n, size = parts.shape
        length, columns = np.full(n, size), np.arange(size)
        ranks = np.full((n, size), _NONE)
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        active = np.arange(n if size > 1 else 0)
        while len(active):
            best = ranks[active].argmin(axis=1)
            rank = ranks[active, best]
            active, best, rank = (x[rank != _NONE] for x in (active, best, rank))
            # Delete the boundary: everything behind it moves up by one.
            take = np.minimum(columns + (columns > best[:, None]), size - 1)
            rows = active[:, None]
            parts[active], ranks[active] = parts[rows, take], ranks[rows, take]
            parts[active, best] = self.merged[rank]
            length[active] -= 1
            ranks[active, length[active] - 1] = _NONE
            for at in (best - 1, best):
                inner = (at >= 0) & (at < length[active] - 1)
                row, at = active[inner], at[inner]
                ranks[row, at] = self.rank(parts[row, at], parts[row, at + 1])
        return parts, length

    def _remember(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The row of each word among the remembered ones; new words are encoded."""
        names, where, which = np.unique(span_hashes(data, first, last), return_index=True, return_inverse=True)
        if len(self.known) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self.known, names)
        new = self.known[np.minimum(at, len(self.known) - 1)] != names
        if new.any():
            where = where[new]
            ids, start, count = self.encode_words(data, first[where], (last - first)[where])
            self.begin = np.insert(self.begin, at[new], start + len(self.ids))
            self.count = np.insert(self.count, at[new], count)
            self.known = np.insert(self.known, at[new], names[new])
            self.ids = np.append(self.ids, ids.astype(np.int32))
            at = np.searchsorted(self.known, names)
        return at[which]

    def _forget(self) -> None:
        self.known, self.ids = np.zeros(1, np.uint64), np.zeros(0, np.int32)
        self.begin = self.count = np.zeros(1, np.int64)

    def encode_texts(self, block: list[str]) -> list[np.ndarray]:
        """The ids of each text; special strings become their own ids."""
        joined = "".join(block)
        if any(k in joined for k in self.special):
            return [self._with_special(text) for text in block]
        if not joined:
            return [np.zeros(0, np.int32) for _ in block]
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(x) for x in block])
        begins = ends - [len(x) for x in block]
        words = split_words(chars, begins[begins < ends])
        data = np.frombuffer(joined.encode(), np.uint8)
        byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        row = self._remember(data, byte[words], byte[np.append(words[1:], len(chars))])
        total = np.append(0, np.cumsum(self.count[row]))
        ids = self.ids[np.repeat(self.begin[row] - total[:-1], self.count[row]) + np.arange(total[-1])]
        bounds = total[np.searchsorted(words, np.append(begins, len(chars)))]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def _with_special(self, text: str) -> np.ndarray:
        special, plain = zip(*self._around_special(text), strict=True)
        parts = [np.array([] if i is None else [i], np.int32) for i in special]
        return np.concatenate([x for pair in zip(parts, self.encode_texts(list(plain)), strict=True) for x in pair])

    def _around_special(self, text: str) -> Iterator[tuple[int | None, str]]:
        """Stretches of plain text, each with the special id before it."""
        before = None
        while found := min(((text.find(k), k) for k in self.special if k in text), default=None):
            yield before, text[:found[0]]
            before, text = self.special[found[1]], text[found[0] + len(found[1]):]
        yield before, text

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")

    def written(self, ids: list[int]) -> str:
        """The ids as decimal numbers joined by commas."""
        return ",".join(map(self.numbers.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> PairEncoder:
    return PairEncoder(vocabulary)


def blocks(values: list[str], most: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about ``most`` characters together."""
    held, size = [], 0
    for text in values:
        held.append(text)
        size += len(text)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids): the token ids of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``vocabulary`` is the contents of a tokenizer file. Null and empty texts
    have no ids. A special string in a text becomes its special id.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks([x or "" for x in batch.column("text").to_pylist()]):
                ids = pa.array(encoder(vocabulary).encode_texts(block), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(block)), ids], ["doc_id", "ids"])
                at += len(block)

    return texts(docs).mapInArrow(rows, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text): the text of each row's ``ids``; null ids give an empty text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [encoder(vocabulary).decode(ids.as_py() or []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(rows, "doc_id long, text string")


def round_trips(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of the ids of each text and of their decoding.

    Encodes and decodes in one pass, so no ids are moved. The digest of the
    ids is taken over decimal numbers joined by commas.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            sizes, names, back = [], [], []
            for block in blocks([x or "" for x in batch.column("text").to_pylist()]):
                for ids in map(np.ndarray.tolist, encoder(vocabulary).encode_texts(block)):
                    sizes.append(len(ids))
                    names.append(digest(encoder(vocabulary).written(ids)))
                    back.append(digest(encoder(vocabulary).decode(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names),
                                              pa.array(back)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts(docs).mapInArrow(rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every text of the documents table."""
    return round_trips(read_table(spark, tables_dir, "documents"), vocabulary or default_vocabulary())
