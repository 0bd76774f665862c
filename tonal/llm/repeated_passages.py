"""Passages that repeat earlier documents, found by looking up every window of words.

A window is a run of ``min_words`` words. It is repeated if an earlier document
holds the same words in a row, and repeated windows that overlap or touch form
one passage, whichever documents they repeat.

The windows are indexed in blocks. The block of a window is named by its
anchor, the smallest hash among its runs of ``ANCHOR_WORDS`` words. Equal
windows have equal anchors, so one block holds all windows that can match,
and about fifteen windows in a row share a block and travel as one row.

1. Each batch of documents resolves the repeats within itself. Of equal
   windows only the earliest document's goes on, so a passage found in a
   third of all documents adds one row per batch to its block.
2. Blocks with a single row can't match and are dropped by Spark; the others
   are resolved in order of doc_id.
3. The passages found are cut out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonal.llm.frames import texts
from tonal.llm.words import mix, run_hashes, text_rows, text_words
from tonal.sources.tables import read_table

ANCHOR_WORDS = 20
#: Bytes of text whose windows are compared at once within a task.
BATCH_BYTES = 4 << 20


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n, reach = len(values) - width + 1, 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[width - reach:width - reach + n])


def _repeats(windows: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which windows also occur at a smaller ``doc``; ``doc`` ascends."""
    order = np.argsort(windows, kind="stable")
    ranked, owner = windows[order], doc[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    earliest = owner[np.flatnonzero(new)[np.cumsum(new) - 1]]
    repeated = np.zeros(len(windows), bool)
    repeated[order] = earliest < owner
    return repeated


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of rows with equal keys begin, and the number of rows at the end."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(new), len(new))


_PLACES = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                     ("length", pa.int64()), ("windows", pa.binary())])


def _places(block: np.ndarray, doc: np.ndarray, start: np.ndarray, windows: np.ndarray | None) -> pa.RecordBatch:
    """One row for each run of neighbouring windows with the same block."""
    at = _runs(block, doc, start - np.arange(len(start)))
    first = at[:-1]
    if windows is None:
        packed = pa.nulls(len(first), pa.binary())
    else:
        packed = pa.Array.from_buffers(pa.binary(), len(first),
                                       [None, pa.py_buffer((at * 8).astype(np.int32)), pa.py_buffer(windows.tobytes())])
    return pa.RecordBatch.from_arrays(
        [pa.array(block[first].view(np.int64)), pa.array(doc[first]), pa.array(start[first]),
         pa.array(np.diff(at)), packed], schema=_PLACES)


def _batch_places(docs: list[tuple[int, np.ndarray]], min_words: int) -> Iterator[pa.RecordBatch]:
    """Repeats within a batch (no windows attached), and the windows to look up elsewhere."""
    if not docs:
        return
    docs.sort(key=lambda x: x[0])
    windows = [run_hashes(words, min_words) for _, words in docs]
    anchor_words = min(ANCHOR_WORDS, min_words)
    block = np.concatenate([_sliding_minimum(run_hashes(words, anchor_words), min_words - anchor_words + 1)
                            for _, words in docs])
    doc = np.repeat(np.array([i for i, _ in docs], np.int64), [len(x) for x in windows])
    start = np.concatenate([np.arange(len(x)) for x in windows])
    windows = np.concatenate(windows)
    known = _repeats(windows, doc)
    yield _places(mix(doc[known].view(np.uint64)), doc[known], start[known], None)
    yield _places(block[~known], doc[~known], start[~known], windows[~known])


def window_places(docs: DataFrame, min_words: int) -> DataFrame:
    """Index rows of all windows: (block, doc_id, start, length, windows)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_rows(batch), strict=True):
                words = text_words(text)
                if len(words) >= min_words:
                    held.append((doc_id, words))
                    size += len(text)
                if size >= BATCH_BYTES:
                    yield from _batch_places(held, min_words)
                    held, size = [], 0
        yield from _batch_places(held, min_words)

    return texts(docs).where("text is not null").mapInArrow(
        rows, "block long, doc_id long, start long, length long, windows binary")


def _resolved(table: pa.Table) -> pa.RecordBatch:
    """The repeated windows of whole blocks, whose rows ascend by doc_id."""
    length = table.column("length").to_numpy()
    doc = np.repeat(table.column("doc_id").to_numpy(), length)
    within = np.arange(len(doc)) - np.repeat(np.cumsum(length) - length, length)
    start = np.repeat(table.column("start").to_numpy(), length) + within
    block = np.repeat(table.column("block").to_numpy(), length).view(np.uint64)
    windows = np.frombuffer(b"".join(table.column("windows").to_pylist()), np.uint64)
    order = np.argsort(doc, kind="stable")
    found = np.zeros(len(doc), bool)
    found[order] = _repeats(mix(windows[order]) ^ block[order], doc[order])
    return _places(block[found], doc[found], start[found], None)


def repeated_factors(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, start, length): runs of windows that an earlier document holds.

    ``start`` is the first word of the first window and ``length`` the number
    of windows, so a row covers ``length + min_words - 1`` words.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            known = batch.column("windows").is_null()
            yield batch.filter(known)
            table = pa.Table.from_batches([batch.filter(pc.invert(known))])
            table = pa.concat_tables([held, table]) if held is not None else table
            if not len(table):
                continue
            last = table.column("block").to_numpy() == table.column("block")[-1].as_py()
            whole = int(np.argmax(last))  # the last block may go on in the next batch
            if whole:
                yield _resolved(table.slice(0, whole))
            held = table.slice(whole)
        if held is not None and len(held):
            yield _resolved(held)

    places = window_places(docs, min_words)
    in_block = Window.partitionBy("block")
    return (places.withColumn("rows", F.count("windows").over(in_block))
            .where("rows > 1 or windows is null").drop("rows")
            .sortWithinPartitions("block", "doc_id")
            .mapInArrow(rows, "block long, doc_id long, start long, length long, windows binary")
            .select("doc_id", "start", "length"))


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every document.

    Each word is removed that a window of ``min_words`` words covers which
    also occurs in a document with a smaller doc_id. ``kept_text`` joins the
    other words by one space. Windows are judged on the given texts, so the
    result doesn't depend on any order of removal. ``docs`` needs ``doc_id``
    (unique) and ``text``; other columns are ignored. Null, empty and blank
    texts have no words. Repeats within one document stay.
    """
    spans = repeated_factors(docs, min_words).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            columns = (batch.column("starts").to_pylist(), batch.column("lengths").to_pylist())
            for text, starts, lengths in zip(text_rows(batch), *columns, strict=True):
                words = text.split()
                total.append(len(words))
                if starts:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.add(starts, lengths) + min_words - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return texts(docs).join(spans, "doc_id", "left").mapInArrow(
        rows, "doc_id long, n_words long, n_removed long, kept_text string")


def kept_text_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once passages of 50 words that repeat earlier ones are cut."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"), min_words=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
