"""Toxicity scores of texts whose insults may be disguised.

Disguised words are first restored as if they had come through a noisy
channel: a digit or sign may stand for a letter, a letter may be repeated,
and letters may be spaced apart. All readings of such a word form a lattice
of characters. A Viterbi pass picks the reading that a character language
model finds likeliest. Words that have only one reading are left as they are.

The restored text is scored by its words. Labelled documents show how much
more often a word, or one with the same beginning, occurs in toxic texts. The
three strongest words of a document and its length give its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.llm.frames import saved, texts
from tonal.llm.words import LOWER, WHITE_SPACE, span_hashes, text_rows
from tonal.sources.tables import read_table

#: What a digit or sign may stand for within a word.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
#: Signs that may stand between the letters of a word.
SEPARATORS = ".-_*~ "
FEATURE_BITS = 20
PREFIXES = (4, 5, 6)
TOP_WORDS = 3
#: Labelled documents that the model learns from at most, chosen by a hash of their id.
MOST_LABELLED = 20_000
BLOCK_BYTES = 2 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_SIGN = np.isin(np.arange(256), [ord(c) for c in READINGS])
_CLOSING = np.isin(np.arange(256), [ord(c) for c in "!|("])
_BETWEEN = np.isin(np.arange(256), [ord(c) for c in SEPARATORS.strip()])


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence by hashed word or prefix, character trigrams, and the weights of the final score."""

    evidence: np.ndarray
    trigrams: np.ndarray
    weights: np.ndarray

    def __hash__(self) -> int:
        return id(self)


def _code(char: str) -> int:
    """a to z are 1 to 26; anything else ends a word."""
    return ord(char) - 96 if "a" <= char <= "z" else 0


def restored(word: str, model: ToxicityModel) -> str:
    """The likeliest plain reading of a word with signs, repeated or separated letters."""
    paths = {(0, 0): (0.0, "")}
    at = 0
    while at < len(word):
        char, run = word[at], 1
        while at + run < len(word) and word[at + run] == char:
            run += 1
        if char in READINGS:
            choices = [c * k for c in READINGS[char] for k in {1, min(run, 2)}]
            if char in "!|(" and at + run == len(word):
                choices.append("")
        elif char.isalpha():
            choices = [char * k for k in ({1, 2} if run > 2 else {run})]
        else:
            choices = [""]
        ahead: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for choice in choices:
                x, y, total = a, b, score
                for c in choice:
                    total += model.trigrams[x, y, _code(c)]
                    x, y = y, _code(c)
                if total > ahead.get((x, y), (-math.inf,))[0]:
                    ahead[x, y] = total, text + choice
        paths, at = ahead, at + run
    return max((score + model.trigrams[a, b, 0], text) for (a, b), (score, text) in paths.items())[1]


@lru_cache(maxsize=1 << 16)
def _restored_features(word: str, model: ToxicityModel) -> tuple[float, int]:
    """Evidence and name of a restored word."""
    data = np.frombuffer(restored(word, model).encode(), np.uint8)
    if not len(data):
        return 0.0, 0
    features = _features(data, np.zeros(1, np.int64), np.array([len(data)]))
    return float(model.evidence[features].max(initial=0)), int(features[0, 0])


def _features(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Word x feature: the word itself and its beginnings, hashed."""
    ends = [last, *(np.minimum(first + k, last) for k in PREFIXES)]
    return np.stack([(span_hashes(data, first, end) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
                     for end in ends], axis=1)


def _disguised(data: np.ndarray) -> list[tuple[int, str]]:
    """(first byte, word) of every word with more than one reading; ``data`` is lower-case."""
    letter, space = _LETTER[data], WHITE_SPACE[data]
    part = letter | _SIGN[data]
    before, after = np.append(False, part[:-1]), np.append(part[1:], False)
    # At the end of a word, some signs are mere punctuation.
    mark = _SIGN[data] & (after | before & ~_CLOSING[data])
    mark[:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    mark |= _BETWEEN[data] & before & after
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    first, last = edge[::2], edge[1::2]
    found = []
    if len(first):
        # Numbers have no letter and stay numbers.
        worded = np.add.reduceat(letter, first, dtype=np.int64) > 0
        marked = np.unique(np.searchsorted(first, np.flatnonzero(mark), side="right") - 1)
        for i in marked[worded[marked]]:
            found.append((int(first[i]), data[first[i]:last[i]].tobytes().decode("utf-8", "replace")))
        # Single letters and signs in a row are one word, spaced apart.
        single = np.concatenate([[False], (last - first == 1) & part[first], [False]])
        turns = np.flatnonzero(np.diff(single.astype(np.int8)))
        for a, b in zip(turns[::2], turns[1::2], strict=True):
            if b - a >= 4 and worded[a:b].any():
                found.append((int(first[a]), data[first[a:b]].tobytes().decode("utf-8", "replace")))
    return found


def _blocks(values: Iterator[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in values:
        held.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _plain_words(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, the runs of letters in them, and the text of each run."""
    data = LOWER[np.frombuffer(b" ".join([*block, b""]), np.uint8)]
    turns = np.flatnonzero(np.diff(np.concatenate([[False], _LETTER[data]]).astype(np.int8)))
    begins = np.cumsum([0, *(len(x) + 1 for x in block)])
    return data, turns[::2], turns[1::2], np.searchsorted(begins, turns[::2], side="right") - 1


def strongest_words(block: list[bytes], model: ToxicityModel, label: np.ndarray | None = None,
                    counts: np.ndarray | None = None, share: float = 0.5) -> np.ndarray:
    """Text x 4: the evidence of the three strongest different words, and the length.

    With ``label`` and ``counts`` (clean and toxic texts by feature, of which
    ``share`` are toxic), each text's own part in the counts is taken out
    first, as if the model hadn't learned from it.
    """
    data, first, last, text = _plain_words(block)
    features = _features(data, first, last)
    if label is None:
        evidence = model.evidence[features].max(axis=1, initial=0)
    else:
        own = label[text][:, None]
        clean, toxic = counts[:, features]
        evidence = _evidence(toxic - own, np.maximum(clean - (1 - own), 0), share).max(axis=1, initial=0)
    strong = evidence > 0.5
    rows = [text[strong], features[strong, 0], evidence[strong]]
    begins = np.cumsum([0, *(len(x) + 1 for x in block)])
    hidden = [(np.searchsorted(begins, at, side="right") - 1, *_restored_features(word, model)[::-1])
              for at, word in _disguised(data)]
    if hidden:
        rows = [np.append(a, b) for a, b in zip(rows, zip(*hidden, strict=True), strict=True)]
    order = np.lexsort((rows[1], -rows[2], rows[0]))
    owner, name, evidence = (x[order] for x in rows)
    out = np.zeros((len(block), TOP_WORDS + 1))
    out[:, -1] = np.log1p(np.bincount(text, minlength=len(block)))
    for place in range(TOP_WORDS):
        new = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, int)
        out[owner[new].astype(int), place] = evidence[new]
        taken = dict(zip(owner[new], name[new], strict=True))
        left = np.array([taken[o] != w for o, w in zip(owner, name, strict=True)], bool)
        owner, name, evidence = owner[left], name[left], evidence[left]
    return out


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How much a feature's occurrences raise the log odds of a text being toxic; few raise them little."""
    prior = 4.0
    return np.log((toxic + prior * share) / (clean + prior * (1 - share))) - math.log(share / (1 - share))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, intercept last."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def trained_model(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``most`` labelled rows are used, so the table sent to all tasks is
    small. Documents with equal texts count once. Without labels of both
    kinds every text scores 0.
    """
    chosen = (labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = saved(texts(docs).where("text is not null").join(F.broadcast(chosen), "doc_id")
                 .dropDuplicates(["text"]).select("text", "toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, chars, n = np.zeros((2, 1 << FEATURE_BITS), np.int64), np.zeros(27**3, np.int64), np.zeros(2, np.int64)
        for batch in batches:
            values, toxic, at = list(text_rows(batch)), batch.column("toxic").to_numpy(), 0
            n += np.bincount(toxic, minlength=2)
            for block in _blocks(iter(values)):
                data, first, last, text = _plain_words(block)
                pairs = np.unique(text[:, None] << FEATURE_BITS | _features(data, first, last))
                label = toxic[at:at + len(block)]
                for kind in (0, 1):
                    own = pairs[label[pairs >> FEATURE_BITS] == kind] & (1 << FEATURE_BITS) - 1
                    total[kind] += np.bincount(own, minlength=1 << FEATURE_BITS)
                code = np.where((data >= 97) & (data < 123), data - 96, 0).astype(np.int64)
                # Insults are a small part of any text; those of toxic texts weigh more.
                inside = np.repeat(1 + 20 * label, [len(x) + 1 for x in block])
                trigram = code[:-2] * 729 + code[1:-1] * 27 + code[2:]
                chars += np.bincount(trigram, inside[2:], 27**3).astype(np.int64)
                at += len(block)
        key = np.flatnonzero(total.any(axis=0))
        char = np.flatnonzero(chars)
        for kind, k, a, b in ((0, key, total[0][key], total[1][key]), (1, char, chars[char], chars[char]),
                              (2, np.zeros(1, np.int64), n[:1], n[1:])):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(k), kind)), *map(pa.array, (k, a, b))],
                                             ["kind", "key", "clean", "toxic"])

    # A feature that no toxic text has can't raise a score, so it stays out of the driver and the model.
    found = (rows.mapInArrow(count, "kind long, key long, clean long, toxic long").groupBy("kind", "key")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("kind > 0 or toxic > 0")
             .toPandas().astype(np.int64))
    chars = np.zeros(27**3)
    own = found[found["kind"] == 1]
    chars[own["key"]] = own["clean"]
    chars = chars.reshape(27, 27, 27)
    pair = chars.sum(axis=0, keepdims=True) + 0.1
    chars = chars + 5 * pair / pair.sum(axis=2, keepdims=True)
    trigrams = np.log(chars / chars.sum(axis=2, keepdims=True))
    own = found[found["kind"] == 2]
    clean, toxic = int(own["clean"].sum()), int(own["toxic"].sum())
    evidence = np.zeros(1 << FEATURE_BITS, np.float32)
    if not clean or not toxic:
        return ToxicityModel(evidence, trigrams, np.array([0.0] * (TOP_WORDS + 1) + [-30]))
    share = toxic / (clean + toxic)
    own = found[found["kind"] == 0]
    key, seen = own["key"].to_numpy(np.int32), own[["clean", "toxic"]].to_numpy(np.int32).T
    evidence[key] = _evidence(seen[1], seen[0], share)
    shared = docs.sparkSession.sparkContext.broadcast((trigrams, key, seen))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, key, seen = shared.value
        counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
        counts[:, key] = seen
        model = ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), trigrams, np.zeros(TOP_WORDS + 2))
        model.evidence[key] = _evidence(seen[1], seen[0], share)
        for batch in batches:
            toxic, at = batch.column("toxic").to_numpy(), 0
            for block in _blocks(text_rows(batch)):
                label = toxic[at:at + len(block)]
                found = strongest_words(block, model, label, counts, share)
                yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(list(found), pa.list_(pa.float64()))],
                                                 ["toxic", "found"])
                at += len(block)

    fit = rows.mapInArrow(describe, "toxic int, found array<double>").toPandas()
    shared.destroy()
    weights = _logistic(np.stack(fit["found"].tolist()), fit["toxic"].to_numpy(float))
    return ToxicityModel(evidence, trigrams, weights)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): from 0 to 1, higher for texts likelier to be toxic.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    and empty texts are scored like any text without a telling word. Equal
    texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            at = 0
            for block in _blocks(text_rows(batch)):
                found = strongest_words(block, model)
                logit = found @ model.weights[:-1] + model.weights[-1]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(block)),
                                                  pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))],
                                                 ["doc_id", "score"])
                at += len(block)

    return texts(docs).mapInArrow(rows, "doc_id long, score double")


def held_out() -> Column:
    """A third of all documents, whose labels the toxicity model never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every text, from a model of two thirds of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = trained_model(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
