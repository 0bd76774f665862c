"""Groups of near-duplicate documents, found with bottom-k sketches.

One hash function is applied to the word shingles of each text; the
``SKETCH_SIZE`` smallest hashes are its sketch. Of the smallest hashes of two
texts together, a share equal to their Jaccard similarity lies in both
sketches. So similar texts share many retained values, and all but one pair
in a million share at least ``least_shared`` of them. Such a pair also shares
one of the rarest values of each text, when all but that many are looked at.
Only those go into inverted lists, so a passage found in many documents makes
no long ones.

1. Documents with equal shingle sets are represented by the smallest id.
2. Documents that meet in an inverted list are compared by their sketches.
   Those that may be similar, directly or through others, form a candidate
   group. Groups only bound where links can be.
3. Each group is cut into blocks of bounded size, and each pair of blocks is
   one task's work: sketch overlaps drop pairs that can't be similar, full
   shingle sets decide the rest. A pair of blocks returns no more edges than
   it has documents, enough to keep its linked documents connected.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonal.llm.components import connected_components
from tonal.llm.frames import saved, texts
from tonal.llm.words import shingle_set, text_rows
from tonal.sources.tables import read_table

SKETCH_SIZE = 32
#: Weight of a block: its shingles and DOCUMENT_WEIGHT for each document, which bounds its memory.
BLOCK_WEIGHT = 1_200_000
DOCUMENT_WEIGHT = 1_000
#: Documents of an inverted list that are compared at once; longer lists are cut into such blocks.
LIST_BLOCK = 2_048
#: About as many entries of short lists are handled together.
LIST_ROWS = 20_000


def least_shared(percent: int) -> int:
    """The number of retained values that two sets of at least this similarity share, but for one pair in a million."""
    p, below = percent / 100, 0.0
    for k in range(SKETCH_SIZE + 1):
        below += math.comb(SKETCH_SIZE, k) * p**k * (1 - p) ** (SKETCH_SIZE - k)
        if below > 1e-6:
            return max(k, 1)
    return SKETCH_SIZE


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch) of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, kept = [], [], []
            for text in text_rows(batch):
                shingles = shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                kept.append(shingles[:SKETCH_SIZE].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(kept, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "sketch"])

    return texts(docs).mapInArrow(rows, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def block_pairs(members: DataFrame) -> DataFrame:
    """``members`` once for each pair of blocks (low, high) that they belong to, given the number of ``blocks``."""
    return (members.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .where("own != other or blocks = 1")
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other"))


def likely_groups(listed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, group): documents that may be similar, directly or through others.

    ``listed`` has the inverted lists as (doc_id, value), ``sets`` the sketches
    as (doc_id, sketch). Only documents of one list are compared. Documents
    that merely share a passage don't join a group, so groups don't grow
    together as documents are added.
    """
    heads = listed.groupBy("value").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.sum(
        F.xxhash64("doc_id").cast("decimal(38,0)")).alias("names")).where("n > 1")
    # Lists of the same documents are compared once.
    lists = saved(heads.groupBy("n", "first", "names").agg(F.min("value").alias("value")).select("value", "n"))
    parts = (lists.agg(F.sum("n")).first()[0] or 0) // LIST_ROWS + 1
    placed = block_pairs(listed.join(lists.withColumn("blocks", F.ceil(F.col("n") / LIST_BLOCK)), "value"))

    def edges(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("value", "ascending"), ("doc_id", "ascending")])
        ids, value = (table.column(x).to_numpy() for x in ("doc_id", "value"))
        sketch = table.column("sketch").combine_chunks()
        held, until = sketch.flatten().to_numpy().view(np.uint64), np.append(0, np.cumsum(sketch.value_lengths().to_numpy()))
        starts = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        first = np.concatenate([a + _connected(_likely([held[until[i]:until[i + 1]] for i in range(a, b)], percent))
                                for a, b in zip(starts, np.append(starts[1:], len(ids)), strict=True)])
        moved = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": ids[moved], "b": ids[first[moved]]})

    found = (placed.join(sets.select("doc_id", "sketch"), "doc_id")
             .select("doc_id", "value", "sketch", "low", "high", F.pmod(F.xxhash64("value"), F.lit(parts)).alias("part"))
             .groupBy("part", "low", "high").applyInArrow(edges, "a long, b long"))
    groups = saved(connected_components(found).toDF("doc_id", "group"))
    return groups.union(groups.select("group", "group").distinct())


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, group): documents that share rare sketch values and may be similar, directly or through others."""
    values = sets.select("doc_id", F.size("sketch").alias("n"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("df"), F.min("doc_id").alias("first")).where("df > 1")
    own = Window.partitionBy("doc_id")
    # The values that no other document has are the rarest ones.
    rank = F.row_number().over(own.orderBy("df", "value")) + F.col("n") - F.count("*").over(own)
    least = F.ceil(F.col("n") * least_shared(percent) / SKETCH_SIZE)
    listed = (values.join(shared, "value").withColumn("rank", rank)
              .where(F.col("rank") <= F.col("n") - least + 1).select("doc_id", "value"))
    return likely_groups(saved(listed), sets, percent)


def _shared_counts(sets: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """How many values each pair of sorted distinct sets has in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    value = np.concatenate(sets)
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    again = np.append(value[1:] == value[:-1], False)
    common = again | np.append(False, again[:-1])
    value, owner = value[common], owner[common]
    column = np.cumsum(np.append(False, value[1:] != value[:-1])) if len(value) else value.astype(np.int64)
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [first, first + columns])
        member = np.zeros((len(sets), int(column[b - 1]) - first + 1), np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        counts += member @ member.T
    np.fill_diagonal(counts, [len(x) for x in sets])
    return counts


def _likely(sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets share so many retained values that they may be similar."""
    least = np.array([-(-len(x) * least_shared(percent) // SKETCH_SIZE) for x in sketches])
    likely = _shared_counts(sketches) >= np.minimum(least[:, None], least)
    np.fill_diagonal(likely, False)
    return likely


def _connected(link: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that its links lead to."""
    first, left = np.arange(len(link)), link.any(axis=1)
    for i in np.flatnonzero(left):
        if left[i]:
            reached = front = np.arange(len(link)) == i
            while front.any():
                front = link[front].any(axis=0) & ~reached
                reached = reached | front
            first[reached] = i
            left &= ~reached
    return first


def linked_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set that links connect it to.

    Sets are linked if 100 * intersection >= percent * union.
    """
    first = np.arange(len(sets))
    some = np.flatnonzero(_likely([x[:SKETCH_SIZE] for x in sets], percent).any(axis=1))
    if not len(some):
        return first
    shared = _shared_counts([sets[i] for i in some]).astype(np.int64)
    size = np.diag(shared)
    first[some] = some[_connected(100 * shared >= percent * (size[:, None] + size - shared))]
    return first


def similar_edges(docs: DataFrame, groups: DataFrame, sizes: DataFrame, shingle_words: int,
                  percent: int) -> DataFrame:
    """Edges (a, b) that connect the linked documents of each candidate group."""
    members = groups.join(sizes, "doc_id")
    blocks = members.groupBy("group").agg(
        F.ceil(F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT) / BLOCK_WEIGHT).alias("blocks"))
    placed = block_pairs(members.join(blocks, "group"))
    wanted = placed.groupBy("doc_id").agg(F.collect_list(F.struct("group", "low", "high")).alias("places"))

    def edges(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        first = linked_components([shingle_set(x.as_buffer(), shingle_words)
                                   for x in table.column("text").cast(pa.binary())], percent)
        moved = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": ids[moved], "b": ids[first[moved]]})

    return (texts(docs).join(wanted, "doc_id").select("doc_id", "text", F.explode("places").alias("place"))
            .select("doc_id", "text", "place.*").groupBy("group", "low", "high")
            .applyInArrow(edges, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored. Words are lower-cased (A-Z). A text of fewer than
    ``shingle_words`` words counts as one shingle; null, empty and blank texts
    have none and are linked with nothing. Documents are linked if their sets
    have a Jaccard similarity of ``percent`` / 100 or more. ``component_id``
    is the smallest doc_id that links lead to, and ``kept`` marks that one
    document. An empty table returns no rows.
    """
    found = saved(sketches(docs, shingle_words))
    sets = found.where("n_shingles > 0")
    first = sets.groupBy("set_id").agg(F.min("doc_id").alias("same"))
    single = saved(sets.join(first, F.col("doc_id") == F.col("same")).select("doc_id", "n_shingles", "sketch"))
    groups = candidate_groups(single, percent)
    edges = similar_edges(docs, groups, single.select("doc_id", "n_shingles"), shingle_words, percent)
    linked = connected_components(edges).toDF("same", "component")
    classes = first.join(linked, "same", "left").select(
        "set_id", F.coalesce("component", "same").alias("component"))
    return (found.join(classes, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity 0.85."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
