"""Jaccard join of word-shingle sets with PartEnum signatures.

The domain of all shingle hashes is partitioned into groups of three parts.
Of each group, every two parts make one signature: the hash of all that a set
has there. So one differing part is forgiven, and similar sets agree on some
of their signatures. Sets whose sizes differ too much can't be similar; hence
a signature holds for a band of sizes, and a set also signs for the next one.

A set of many shingles is judged by the ``FEATURES`` smallest of their hashes,
as its signatures would grow with the text otherwise. Parts that hold nothing
but a set's most common shingles aren't signed for: passages found in very
many documents make no long lists. Under both
rules, sets of the least similarity shared a signature in all of 200,000
simulated pairs of each size.

Sets that share one are compared by their smallest hashes. Those that may be
similar form candidate groups, directly or through others. Which of them are
linked is decided on full shingle sets, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.llm.components import connected_components
from tonal.llm.frames import saved, texts
from tonal.llm.near_duplicates import SKETCH_SIZE, likely_groups, similar_edges
from tonal.llm.words import mix, shingle_set, text_rows
from tonal.sources.tables import read_table

FEATURES = 48
GROUPS = 32
#: Of a full set of features, so many of the most common ones don't make a signature by themselves.
COMMON = FEATURES // 4
_PAIRS = ((0, 1), (0, 2), (1, 2))


def feature_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, features) of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, shingle_words) for text in text_rows(batch)]
            names = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(names, pa.binary()),
                 pa.array([x[:FEATURES].view(np.int64) for x in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "features"])

    return texts(docs).mapInArrow(rows, "doc_id long, n_shingles long, set_id binary, features array<long>")


def size_band(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Bands so wide that sets of the least similarity lie in the same one or in neighbours."""
    return np.floor(np.log(sizes) / np.log(100 / percent)).astype(np.int64) if percent < 100 else sizes


def set_signatures(owner: np.ndarray, value: np.ndarray, held: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of some sets, as (set, signature).

    ``value`` are the features of set ``owner``, each held by ``held`` sets in
    all. Signatures with a feature that no other set has are left out.
    """
    n, shape = len(bands), (len(bands), GROUPS, 3)
    order = np.lexsort((value, -held, owner))
    owner, value, held = owner[order], value[order].view(np.uint64), held[order]
    size = np.bincount(owner, minlength=n)
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    counts = (size[owner] < FEATURES) | (rank >= COMMON)
    part = owner * (3 * GROUPS) + (mix(value) % np.uint64(3 * GROUPS)).astype(np.int64)
    content = np.zeros(n * 3 * GROUPS, np.uint64)
    np.add.at(content, part, mix(value + np.uint64(1)))
    signs = np.bincount(part[counts], minlength=len(content)).reshape(shape) > 0
    alone = np.bincount(part[held == 1], minlength=len(content)).reshape(shape) > 0
    content, sets, names = content.reshape(shape), [], []
    for k, (i, j) in enumerate(_PAIRS):
        at, group = np.nonzero((signs[:, :, i] | signs[:, :, j]) & ~alone[:, :, i] & ~alone[:, :, j])
        name = mix(mix(content[at, group, i] + np.uint64(k)) + content[at, group, j] + group.astype(np.uint64))
        for next_ in (0, 1):
            sets.append(at)
            names.append(mix(name + (bands[at] + next_).astype(np.uint64)))
    return np.concatenate(sets), np.concatenate(names).view(np.int64)


def signatures(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, signature) of the sets, given their ``features`` and ``n_shingles``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            value, held = (features.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            owner = np.repeat(np.arange(len(batch)), np.diff(features.offsets.to_numpy()))
            at, names = set_signatures(owner, value, held, size_band(batch.column("n_shingles").to_numpy(), percent))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), pa.array(names)],
                                             ["doc_id", "signature"])

    values = sets.select("doc_id", "n_shingles", F.explode("features").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    known = (values.join(shared, "value", "left").groupBy("doc_id", "n_shingles")
             .agg(F.collect_list(F.struct("value", F.coalesce("held", F.lit(1)).alias("held"))).alias("features")))
    return known.select("doc_id", "n_shingles", "features").mapInArrow(rows, "doc_id long, signature long")


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, group): sets that share a signature and may be similar, directly or through others."""
    signed = saved(signatures(sets, percent).toDF("doc_id", "value"))
    return likely_groups(signed, sets.select("doc_id", F.slice("features", 1, SKETCH_SIZE).alias("sketch")), percent)


def linked_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored. Words are lower-cased (A-Z). A text of fewer than
    ``shingle_words`` words counts as one shingle; null, empty and blank texts
    have none and are linked with nothing. Documents are linked if
    100 * intersection >= ``percent`` * union of their sets; ``component_id``
    is the smallest doc_id that links lead to. An empty table returns no rows.
    """
    found = saved(feature_sets(docs, shingle_words))
    sets = found.where("n_shingles > 0")
    first = sets.groupBy("set_id").agg(F.min("doc_id").alias("same"))
    single = saved(sets.join(first, F.col("doc_id") == F.col("same")).select("doc_id", "n_shingles", "features"))
    edges = similar_edges(docs, candidate_groups(single, percent), single.select("doc_id", "n_shingles"), shingle_words,
                          percent)
    linked = connected_components(edges).toDF("same", "component")
    classes = first.join(linked, "same", "left").select("set_id", F.coalesce("component", "same").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.join(classes, "set_id", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked documents of the documents table: five-word shingles, similarity 0.8."""
    return linked_documents(read_table(spark, tables_dir, "documents"))
