"""Alignment of the tokens that two tokenizers cut a text into.

Both tokenizers cover the same bytes. Where a token of A and one of B end
together lies a cut; the tokens between two cuts form a group, and each A
token of a group is linked with each of its B tokens.

The documents of a block are aligned in lockstep. One state vector holds a
pointer into the A and the B tokens of every document; each step moves the
pointer that lags behind, or both at a cut, links the token just entered with
those of the other side so far, and drops documents that are done. A long
document takes part as several stretches, each starting at a cut.

How often two ids are linked is counted over the whole corpus. Blocks of
documents send in each different pair once, with its number of documents, and
get the totals of their own pairs back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonal.llm.byte_pairs import blocks
from tonal.llm.frames import texts
from tonal.llm.vocabulary import SPLIT_PATTERN, default_piece_model, default_vocabulary, read_vocabulary
from tonal.session import fresh_dir
from tonal.sources.tables import read_table

#: A tokens after which a long document is continued as another stretch.
STRETCH = 256
#: Links of a group beyond which they are counted by ids, not one by one.
LARGE_GROUP = 4096
#: Texts are encoded by word. Words are remembered until they have more characters than this together.
MOST_CHARS = 1 << 21
#: Blocks of documents in one file. Spark reads up to 4096 rows at once, and a block is a row of about a megabyte.
FILE_BLOCKS = 32
_SPACE = r"\x09-\x0d\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No token of either kind reaches over such a place. A space that ends a text stays with the word before it,
#: since B encodes an empty string as nothing.
_WORD_START = re.compile(f"(?<=[^{_SPACE}])(?= .)", re.DOTALL)
_JOINED = re.compile(f"[^{_SPACE}▁]▁")


def spread(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... (count[0] of them), then the same for each other entry."""
    ends = np.cumsum(count)
    return np.repeat(begin - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


class Store:
    """The ids of many words, one after the other."""

    def __init__(self) -> None:
        self.ids, self.begin, self.count = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, words: list[list[int]]) -> None:
        count = np.array([len(x) for x in words], np.int64)
        self.begin = np.append(self.begin, len(self.ids) + np.cumsum(count) - count)
        self.count = np.append(self.count, count)
        self.ids = np.append(self.ids, np.array([i for x in words for i in x], np.int64))


class TwoTokenizers:
    """A byte-level vocabulary (A) and a piece model (B) that encode the same texts.

    A reads each text with a space before it; B adds that space by itself.
    """

    def __init__(self, vocabulary: str, pieces: bytes):
        tokens = read_vocabulary(vocabulary).tokens
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(x[1:-1], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()
                        for i, x in enumerate(names)]
        self.by_word = not any(_JOINED.search(x) for x in names)
        self.a_length = np.zeros(max(tokens.values()) + 1, np.int64)
        self.a_length[[*tokens.values()]] = [len(x) for x in tokens]
        self.b_length = np.array([len(x) for x in self.b_bytes])
        self._forget()

    def _forget(self) -> None:
        self.known, self.chars, self.same = {}, 0, np.zeros(0, bool)
        self.a_store, self.b_store = Store(), Store()

    def _learn(self, words: list[str]) -> None:
        self.chars += sum(map(len, words))
        b = self.b.encode([x[1:] for x in words], num_threads=1)
        self.a_store.add([self.a.encode_ordinary(x) for x in words])
        self.b_store.add(b)
        same = [b"".join(map(self.b_bytes.__getitem__, ids)) == x.encode() for ids, x in zip(b, words, strict=True)]
        self.same = np.append(self.same, np.array(same, bool))

    def encode(self, block: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All A ids, how many each text has, and the same for B; texts that B changes have none."""
        if self.chars > MOST_CHARS:
            self._forget()
        words = [(_WORD_START.split(" " + x) if self.by_word else [" " + x]) if x else [] for x in block]
        row, new = [], []
        for word in (x for text in words for x in text):
            at = self.known.get(word)
            if at is None:
                at = len(self.same) + len(new)
                new.append(word)
                self.known[word] = at
            row.append(at)
        self._learn(new)
        row, size = np.array(row, np.int64), np.array([len(x) for x in words])
        owner = np.repeat(np.arange(len(block)), size)
        good = np.bincount(owner[~self.same[row]], minlength=len(block)) == 0
        row, owner = row[good[owner]], owner[good[owner]]
        found = []
        for store in (self.a_store, self.b_store):
            found += [store.ids[spread(store.begin[row], store.count[row])],
                      np.bincount(owner, store.count[row], len(block)).astype(np.int64)]
        return tuple(found)


@lru_cache(maxsize=2)
def tokenizers(vocabulary: str, pieces: bytes) -> TwoTokenizers:
    return TwoTokenizers(vocabulary, pieces)


def stretch_starts(end_a: np.ndarray, end_b: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The A tokens at which documents and the further stretches of long ones begin."""
    first = np.cumsum(counts) - counts
    more = (counts - 1) // STRETCH * (counts > 0)
    at = np.repeat(first, more) + (spread(np.ones(len(more), np.int64), more)) * STRETCH
    found, left = [first[counts > 0]], at
    while len(left):
        cut = end_b[np.searchsorted(end_b, end_a[left - 1])] == end_a[left - 1]
        found.append(left[cut])
        left = np.unique(left[~cut] + 1)
    starts = np.unique(np.concatenate(found))
    return starts[starts < len(end_a)]


def lockstep(end_a: np.ndarray, end_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts and links of all stretches, given where each token ends.

    A cut is the last A and B token of a group. A link is (a, b, low, is_b):
    the token just entered, b if ``is_b`` and else a, goes with the tokens of
    the other side from ``low`` to the current one.
    """
    a, stop = starts, np.append(starts[1:], len(end_a))
    b = np.where(a > 0, np.searchsorted(end_b, end_a[a - 1]) + 1, 0)
    group_a, group_b, is_b = a, b, np.zeros(len(a), bool)
    cuts, links = [np.zeros((2, 0), np.int64)], [np.zeros((4, 0), np.int64)]
    while len(a):
        links.append(np.stack([a, b, np.where(is_b, group_a, group_b), is_b]))
        at_a, at_b = end_a[a], end_b[b]
        cut, is_b = at_a == at_b, at_b < at_a
        cuts.append(np.stack([a[cut], b[cut]]))
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)
        group_a, group_b = np.where(cut, a, group_a), np.where(cut, b, group_b)
        going = a < stop
        if not going.all():
            a, b, stop, group_a, group_b, is_b = (x[going] for x in (a, b, stop, group_a, group_b, is_b))
    cuts = np.concatenate(cuts, axis=1)
    return cuts[:, np.argsort(cuts[0])], np.concatenate(links, axis=1)


class Alignment:
    """The aligned tokens of some texts."""

    def __init__(self, two: TwoTokenizers, block: list[str]):
        self.a, self.n_a, self.b, self.n_b = two.encode(block)
        end_a, end_b = np.cumsum(two.a_length[self.a]), np.cumsum(two.b_length[self.b])
        (self.last_a, self.last_b), self.links = lockstep(end_a, end_b, stretch_starts(end_a, end_b, self.n_a))
        self.size_a, self.size_b = np.diff(self.last_a, prepend=-1), np.diff(self.last_b, prepend=-1)
        self.owner = np.searchsorted(np.cumsum(self.n_a), self.last_a, side="right")  # the text of each group
        self.n_groups = np.bincount(self.owner, minlength=len(block))
        links = self.size_a * self.size_b
        self.n_links = np.bincount(self.owner, links, len(block)).astype(np.int64)
        self.large = links > LARGE_GROUP

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, the two ids (a << 32 | b) and the number of each link; a link may come more than once."""
        a, b, low, is_b = self.links
        group = np.searchsorted(self.last_a, a)
        if self.large.any():
            a, b, low, is_b, group = (x[~self.large[group]] for x in (a, b, low, is_b, group))
        is_b = is_b.astype(bool)
        count = np.where(is_b, a, b) - low + 1
        other, is_b = spread(low, count), np.repeat(is_b, count)
        a, b = np.where(is_b, other, np.repeat(a, count)), np.where(is_b, np.repeat(b, count), other)
        found = [(self.owner[np.repeat(group, count)], self.a[a] << 32 | self.b[b], np.ones(len(a), np.int64))]
        for g in np.flatnonzero(self.large):
            own = [np.unique(ids[last + 1 - size:last + 1], return_counts=True) for ids, last, size in
                   ((self.a, self.last_a[g], self.size_a[g]), (self.b, self.last_b[g], self.size_b[g]))]
            names = (own[0][0][:, None] << 32 | own[1][0]).ravel()
            found.append((np.full(len(names), self.owner[g]), names, np.outer(own[0][1], own[1][1]).ravel()))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def digests(self) -> list[str]:
        """The SHA-256 of each text's groups, written as a1,a2|b1;a3|b2,b3; '' for texts without tokens."""
        group = np.arange(len(self.last_a))
        place_a = np.arange(len(self.a)) + np.repeat(self.last_b + 1 - self.size_b, self.size_a)
        place_b = np.arange(len(self.b)) + np.repeat(self.last_a + 1, self.size_b)
        ids, mark = np.zeros(len(self.a) + len(self.b), np.int64), np.full(len(self.a) + len(self.b), ord(","), np.uint8)
        ids[place_a], ids[place_b] = self.a, self.b
        mark[place_a[self.last_a[group]]], mark[place_b[self.last_b[group]]] = ord("|"), ord(";")
        digits = len(str(ids.max())) if len(ids) else 1
        cells = np.zeros((len(ids), digits + 1), np.uint8)
        left = ids
        for k in range(digits - 1, -1, -1):
            cells[:, k] = np.where((left > 0) | (k == digits - 1), left % 10 + ord("0"), 0)
            left = left // 10
        cells[:, digits] = mark
        written = np.count_nonzero(cells, axis=1)
        until = np.append(0, np.cumsum(written))[np.append(0, np.cumsum(self.n_a + self.n_b))]
        data = cells[cells > 0].tobytes()
        return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(until[:-1], until[1:], strict=True)]


ALIGNED = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
           "groups_sha256 array<string>, a array<int>, b array<int>, documents array<int>, until array<long>, "
           "pair array<int>, times array<long>")


def aligned_blocks(docs: DataFrame, vocabulary: str, pieces: bytes) -> DataFrame:
    """One row for each block of documents, with an array entry for each document or pair of ids.

    ``a`` and ``b`` are the different linked ids of the block and
    ``documents`` the number of documents that hold them linked. ``pair``
    (a place in those arrays) and ``times`` say which links each document has;
    its entries end at ``until``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, two = TaskContext.get().partitionId() << 33, tokenizers(vocabulary, pieces)
        for batch in batches:
            at = 0
            for block in blocks([x or "" for x in batch.column("text").to_pylist()]):
                found = Alignment(two, block)
                owner, pair, times = found.pairs()
                names, which = np.unique(pair, return_inverse=True)
                own, where = np.unique(owner * len(names) + which, return_inverse=True)
                held = own % max(len(names), 1)
                row = {"block": number, "doc_id": batch.column("doc_id").slice(at, len(block)).to_pylist(),
                       "n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": found.n_links,
                       "groups_sha256": found.digests(), "a": names >> 32, "b": names & 0xFFFFFFFF,
                       "documents": np.bincount(held, minlength=len(names)),
                       "until": np.searchsorted(own, np.arange(1, len(block) + 1) * len(names)),
                       "pair": held, "times": np.bincount(where, times, len(own)).astype(np.int64)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[f.name]], f.type) for f in schema], schema=schema)
                at += len(block)
                number += 1

    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    schema = pa.schema([("block", pa.int64()), *((x, longs) for x in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
                        ("groups_sha256", pa.list_(pa.string())), *((x, ints) for x in ("a", "b", "documents")),
                        ("until", longs), ("pair", ints), ("times", longs)])
    return texts(docs).mapInArrow(rows, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): how many documents link two ids, and whether A id ``a`` has no likelier partner.

    An id of A has at most as many partners as B has ids, which bounds the window.
    """
    sent = aligned.select(F.explode(F.arrays_zip("a", "b", "documents")).alias("x")).select("x.*")
    counts = sent.groupBy("a", "b").agg(F.sum("documents").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))


def token_alignments(docs: DataFrame, vocabulary: str, pieces: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``vocabulary`` and ``pieces`` are the contents of the two tokenizer files.
    Special strings in texts are plain text. ``n_best`` counts the links that
    are the likeliest for their A id in the whole corpus, ties included;
    ``count_sum`` adds up the corpus-wide counts of all links. Null and empty
    texts, and those that a tokenizer can't give back byte by byte, have no
    tokens: zeros and an empty digest. Repeated rows count as documents of
    their own; an empty table returns no rows.
    """
    path = fresh_dir(docs.sparkSession, "alignments")
    aligned_blocks(docs, vocabulary, pieces).write.option("maxRecordsPerFile", FILE_BLOCKS).parquet(path)
    aligned, sent = (docs.sparkSession.read.schema(ALIGNED).parquet(path) for _ in range(2))
    own = sent.select("block", F.posexplode(F.arrays_zip("a", "b")).alias("place", "x")).select("block", "place", "x.*")
    totals = own.join(link_counts(sent), ["a", "b"]).select("block", "place", "n", "best")

    def sums(table: pa.Table, total: pa.Table) -> pa.Table:
        array = lambda name: table.column(name).combine_chunks().flatten()
        place = total.column("place").to_numpy()
        until, pair, times = (np.append(0, array("until")), array("pair").to_numpy(), array("times").to_numpy())
        result = {x: array(x) for x in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
        for name, column in (("n_best", "best"), ("count_sum", "n")):
            value = np.zeros(len(place), np.int64)
            value[place] = total.column(column).to_numpy()
            result[name] = np.diff(np.append(0, np.cumsum(value[pair] * times))[until])
        return pa.table({**result, "groups_sha256": array("groups_sha256")})

    return (aligned.select("block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "until", "pair", "times")
            .groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
                sums, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                      "groups_sha256 string"))


def document_alignments(spark: SparkSession, tables_dir: str, vocabulary: str | None = None,
                        pieces: bytes | None = None) -> DataFrame:
    """Every text of the documents table, aligned between a byte-level and a piece vocabulary."""
    return token_alignments(read_table(spark, tables_dir, "documents"), vocabulary or default_vocabulary(),
                            pieces or default_piece_model())
