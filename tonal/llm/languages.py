"""Language spans of mixed-language texts.

Each word gets a score for every language, from the byte trigrams that
labelled documents hold. The script of the word's letters, read off Unicode
ranges, first narrows the languages to those written in it. A Viterbi pass
then labels the words of a text: going on in the same language is free,
switching costs ``SWITCH_PENALTY``. So a single foreign-looking word doesn't
start a span, but a quotation does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.llm.frames import texts
from tonal.llm.words import LOWER, WHITE_SPACE, text_rows
from tonal.session import ship_library
from tonal.sources.tables import read_table

UNKNOWN = "und"
SWITCH_PENALTY = 12.0
#: A language is written in the scripts of at least this share of its words.
SCRIPT_SHARE = 0.01
TRIGRAM_BITS = 16
#: Bytes of text that are labelled together.
BLOCK_BYTES = 4 << 20

#: Scripts by the first byte of a letter in UTF-8; bytes that aren't here say nothing.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCB)],
    "greek": [0xCD, 0xCE, 0xCF],
    "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3],
    "hebrew": [0xD6, 0xD7],
    "arabic": [0xD8, 0xD9, 0xDA, 0xDB],
    "indic": [0xE0],
    "han and kana": [0xE3, 0xE4, 0xE5, 0xE6, 0xE7, 0xE8, 0xE9],
    "hangul": [0xEA, 0xEB, 0xEC, 0xED],
    "other": [0xD4, 0xD5, *range(0xDC, 0xE0), 0xE1],
}
MASKS = 1 << len(SCRIPTS)
#: By the first two bytes, as some first bytes are shared by scripts, or by letters and symbols.
_SCRIPT = np.zeros((256, 256), np.uint16)
for _i, _bytes in enumerate(SCRIPTS.values()):
    _SCRIPT[_bytes] = 1 << _i
_SCRIPT[0xE1, 0xB8:0xBC] = _SCRIPT[0x61, 0]
_SCRIPT[0xE1, 0xBC:0xC0] = _SCRIPT[0xCE, 0]
_SCRIPT[0xD6, 0x80:0x90] = _SCRIPT[0xE2, 0xB0:0xB8] = _SCRIPT[0xF0, 0x90:0x9F] = _SCRIPT[0xE1, 0x80]
_SCRIPT[0xF0, 0xA0:0xB4] = _SCRIPT[0xE4, 0]


@dataclass(frozen=True)
class LanguageModel:
    """Trigram scores by language, and the scripts each language is written in."""

    languages: list[str]
    scores: np.ndarray  # trigram x language
    scripts: np.ndarray


@dataclass(frozen=True)
class Words:
    """The words of a block of texts: trigrams of all bytes, and where words and texts begin."""

    trigrams: np.ndarray
    first: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    texts: np.ndarray


def _words(block: list[bytes]) -> Words:
    data = LOWER[np.frombuffer(b" " + b" ".join(block) + b" ", np.uint8)]
    space = WHITE_SPACE[data]
    data = np.where(space, np.uint8(0x20), data).astype(np.uint32)
    inner = np.flatnonzero(~space)
    code = data[inner - 1] << np.uint32(16) | data[inner] << np.uint32(8) | data[inner + 1]
    trigrams = code * np.uint32(0x9E3779B1) >> np.uint32(32 - TRIGRAM_BITS)
    first = np.flatnonzero(space[inner - 1])
    script = _SCRIPT[data[inner], data[inner + 1]]
    begins = np.cumsum([1, *(len(x) + 1 for x in block)])
    if len(first):
        scripts = np.bitwise_or.reduceat(script, first)
        letters = np.add.reduceat((script > 0).astype(np.int64), first)
    else:
        scripts, letters = np.zeros(0, np.uint16), np.zeros(0, np.int64)
    return Words(trigrams, first, scripts, letters, np.searchsorted(inner[first], begins))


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


def trained_model(docs: DataFrame, language: str = "lang") -> LanguageModel:
    """Learn from the texts of all rows whose ``language`` isn't null.

    Tasks count trigrams and scripts by language; what reaches Spark's driver
    is one row per language and trigram at most, however many rows there are.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            values = np.array([*text_rows(batch), None], object)[:-1]
            for name in set(names):
                total = found.setdefault(name, np.zeros((1 << TRIGRAM_BITS) + MASKS, np.int64))
                for block in _blocks(values[names == name]):
                    words = _words(block)
                    total += np.bincount(words.trigrams, minlength=len(total))
                    total += np.bincount(words.scripts.astype(np.int64) + (1 << TRIGRAM_BITS), minlength=len(total))
        for name, total in found.items():
            key = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(key), pa.string()), pa.array(key), pa.array(total[key])],
                                             ["lang", "key", "n"])

    known = docs.where(F.col(language).isNotNull() & F.col("text").isNotNull())
    ship_library(docs.sparkSession)
    rows = known.select("text", F.col(language).alias("lang")).mapInArrow(counts, "lang string, key long, n long")
    found = rows.groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found["lang"].unique())
    table = np.zeros(((1 << TRIGRAM_BITS) + MASKS, len(names)))
    table[found["key"].astype(int), pd.Categorical(found["lang"], names).codes] = found["n"]
    trigrams, scripts = table[:1 << TRIGRAM_BITS], table[1 << TRIGRAM_BITS:]
    log = np.log((trigrams + 0.5) / (trigrams.sum(axis=0) + 0.5 * len(trigrams)))
    used = [[scripts[np.arange(MASKS) & 1 << i > 0, j].sum() >= SCRIPT_SHARE * scripts[:, j].sum() for i in range(len(SCRIPTS))]
            for j in range(len(names))]
    return LanguageModel(names, (log - log.max(axis=1, keepdims=True, initial=-np.inf)).astype(np.float32),
                         np.array([sum(1 << i for i in range(len(SCRIPTS)) if x[i]) for x in used], np.uint16))


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Word x language; languages not written in a word's script are out of the question.

    Words without a letter, or in a script of no known language, speak for none.
    """
    if not len(words.first):
        return np.zeros((0, len(model.languages)), np.float32)
    scores = np.stack([np.add.reduceat(model.scores[:, j][words.trigrams], words.first)
                       for j in range(len(model.languages))], axis=1)
    fits = (words.scripts[:, None] & model.scripts) > 0
    scores[~fits] = -1e4
    scores[~fits.any(axis=1)] = 0
    return scores


def best_path(scores: np.ndarray, texts_at: np.ndarray) -> np.ndarray:
    """The language of each word, for all texts of a block side by side.

    ``texts_at`` holds the first word of each text, and the number of words.
    """
    length = np.diff(texts_at)
    order = np.argsort(-length, kind="stable")
    begin, length = texts_at[:-1][order], length[order]
    active = len(length) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), side="right")
    kind = np.min_scalar_type(scores.shape[1])
    came = np.zeros(scores.shape, kind)
    own = np.arange(scores.shape[1], dtype=kind)
    total = np.zeros((len(length), scores.shape[1]), np.float32)
    for t, k in enumerate(active):
        now, at = total[:k], begin[:k] + t
        best = now.argmax(axis=1)
        switched = now[np.arange(k), best][:, None] - SWITCH_PENALTY
        stay = now >= switched
        came[at] = np.where(stay, own, best[:, None])
        total[:k] = np.where(stay, now, switched) + scores[at]
        total[:k] -= total[:k].max(axis=1, keepdims=True)
    label = np.zeros(len(scores), kind)
    state = total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        at = begin[:active[t]] + t
        label[at] = state[:active[t]]
        state[:active[t]] = came[at, state[:active[t]]]
    return label


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every document.

    ``spans`` lists the stretches of one language as (start, length, lang) in
    words. ``lang_pred`` is the language of most letters, the first in
    alphabetical order if several tie, and ``score`` its share of them. Letters in
    scripts of no known language count against every language, so a text of
    such letters gets a score near 0. A null text and one without a letter get
    ``und``, a score of 0 and no spans; so does every text if the model knows no
    language. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            at = 0
            for block in _blocks(text_rows(batch)):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(block)), *labelled(block, model)],
                                                 ["doc_id", "lang_pred", "score", "spans"])
                at += len(block)

    return texts(docs).mapInArrow(rows, "doc_id long, lang_pred string, score double, "
                                        "spans array<struct<start: int, length: int, lang: string>>")


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("lang", pa.string())]))


def labelled(block: list[bytes], model: LanguageModel) -> list[pa.Array]:
    """The language, its share of the letters, and the spans of each text."""
    words = _words(block)
    names, shares, spans = [], [], []
    label = best_path(word_scores(words, model), words.texts) if model.languages else np.zeros(0, np.uint8)
    foreign = np.where((words.scripts[:, None] & model.scripts).any(axis=1), 0, words.letters)
    for i, text in enumerate(block):
        a, b = words.texts[i], words.texts[i + 1]
        # Bytes alone can't tell all letters from symbols.
        strange = foreign[a:b].sum()
        if not model.languages or not (text.isascii() and words.letters[a:b].any()
                                       or any(map(str.isalpha, text.decode("utf-8", "replace")))):
            names.append(UNKNOWN)
            shares.append(0.0)
            spans.append([])
            continue
        own = label[a:b]
        weight = np.bincount(own, np.maximum(words.letters[a:b] - foreign[a:b], 1e-3), len(model.languages))
        names.append(model.languages[weight.argmax()])
        shares.append(float(weight.max() / (weight.sum() + strange)))
        edges = np.append(np.flatnonzero(np.diff(own, prepend=own[0] + 1)), b - a).tolist()
        spans.append([{"start": x, "length": y - x, "lang": model.languages[own[x]]}
                      for x, y in zip(edges[:-1], edges[1:], strict=True)])
    return [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, _SPANS)]


def held_out() -> Column:
    """A quarter of all documents, which the language model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, from a model of three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_spans(docs, trained_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
