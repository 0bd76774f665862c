"""Packing tokenized documents into fixed-length training sequences.

Each document is cut into pieces of at most ``capacity`` tokens. Full pieces
are sequences of their own. The others are packed by best fit in three steps:

1. every task packs its own pieces, longest first, each into the sequence
   with the least room that still takes it;
2. sequences with little room left are final; the underfull ones go on as
   items of their own, a few per task;
3. tasks merge their underfull sequences in a tree, by best fit again.

Best fit leaves at most one sequence per task half empty or more, and only
such a one can join another. So a task passes on that one and the
``FAN_IN`` roomiest of the others, enough for every half-empty sequence that
can arrive where they meet.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.llm.frames import saved, texts
from tonal.llm.vocabulary import SPLIT_PATTERN, default_vocabulary, read_vocabulary
from tonal.sources.tables import read_table

FAN_IN = 8
_LOCAL_BITS = 33


@lru_cache(maxsize=2)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """The fastest encoder for a byte-level vocabulary; merged tokens are numbered by rank."""
    found = read_vocabulary(vocabulary)
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=found.tokens,
                             special_tokens=found.special)


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """The bin and the offset of each item, and the fill of each bin.

    Items go longest first into the fullest bin that still takes them.
    """
    rooms, by_room, fill = [], {}, []
    place, offset = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            bins = by_room[room]
            to = bins.pop()
            if not bins:
                del rooms[at]
        else:
            to, room = len(fill), capacity
            fill.append(0)
        place[item], offset[item] = to, fill[to]
        fill[to] += size
        if room := room - size:
            if not by_room.get(room):
                by_room[room] = []
                insort(rooms, room)
            by_room[room].append(to)
    return place, offset, fill


def _open_bins(fill: list[int], capacity: int) -> set[int]:
    """The underfull bins that may still join others."""
    roomy = sorted((i for i, x in enumerate(fill) if x < capacity), key=lambda i: fill[i])
    return {*roomy[:FAN_IN + 1]}


def pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece, placed in the sequences of its own task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, base, full = _encoding(vocabulary), TaskContext.get().partitionId() << _LOCAL_BITS, 0
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        rest = []
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                for k, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start:first if k == 0 else start + capacity]
                    (found if len(part) == capacity else rest).append((doc_id, k, start, len(part), zlib.crc32(part)))
            table = pd.DataFrame(found, columns=names)
            table["sequence"] = base + full + np.arange(len(found))
            full += len(found)
            yield pa.RecordBatch.from_pandas(table.assign(shift=0, open=False), schema, preserve_index=False)
        place, offset, fill = best_fit([x[3] for x in rest], capacity)
        still = _open_bins(fill, capacity)
        table = pd.DataFrame(rest, columns=names)
        table["sequence"] = base + full + np.array(place, np.int64)
        table = table.assign(shift=np.array(offset, np.int64), open=[x in still for x in place])
        yield pa.RecordBatch.from_pandas(table, schema, preserve_index=False)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("sequence", pa.int64()), ("shift", pa.int64()), ("open", pa.bool_())])
    return texts(docs).mapInArrow(
        rows, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence long, shift long, open boolean")


def merged_bins(bins: DataFrame, capacity: int) -> DataFrame:
    """(sequence, into, moved): where each underfull sequence of the tasks ends up.

    ``bins`` holds ``sequence`` and ``fill``. Every round packs the sequences
    of ``FAN_IN`` neighbours together, until all have met.
    """

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("into")
        heads = group.drop_duplicates("into")
        place, offset, fill = best_fit(heads["fill"].tolist(), capacity)
        still = _open_bins(fill, capacity)
        name = {}
        for into, to in zip(heads["into"], place, strict=True):
            name.setdefault(to, into)
        moved = {into: (name[to], shift, fill[to], to in still)
                 for into, to, shift in zip(heads["into"], place, offset, strict=True)}
        new = [moved[x] for x in group["into"]]
        return group.assign(into=[x[0] for x in new], moved=group["moved"] + [x[1] for x in new],
                            fill=[x[2] for x in new], open=[x[3] for x in new])

    state = saved(bins.select("sequence", F.col("sequence").alias("into"), F.lit(0).cast("long").alias("moved"), "fill",
                              F.lit(True).alias("open"), F.shiftright("sequence", _LOCAL_BITS).alias("node")))
    done = state.where("false")
    while (state.agg(F.max("node")).first()[0] or 0) > 0:
        state = saved(state.withColumn("node", F.floor(F.col("node") / FAN_IN)).groupBy("node")
                      .applyInPandas(merge, state.schema))
        done, state = done.union(state.where("not open")), state.where("open")
    return done.union(state).select("sequence", "into", "moved")


def packed_sequences(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``vocabulary`` is the contents of a tokenizer file. A document's tokens
    end with ``end_id``, so a null or empty text makes one piece of one token.
    Documents of more than ``capacity`` tokens are cut so that only their
    first piece may be shorter. Pieces lie in their sequence without gaps or
    overlaps, from ``offset`` 0 on. ``ids_crc32`` is the CRC-32 of the ids as
    little-endian 32-bit numbers. Repeated rows are packed like any others;
    an empty table returns no rows.
    """
    placed = saved(pieces(docs, vocabulary, end_id, capacity))
    underfull = placed.where("open").groupBy("sequence").agg(F.sum("length").alias("fill"))
    merged = merged_bins(underfull, capacity)
    return placed.join(merged, "sequence", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("into", "sequence").alias("sequence_id"),
        (F.col("shift") + F.coalesce("moved", F.lit(0))).alias("offset"))


def training_sequences(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The documents table packed into sequences of 1024 tokens, each text followed by id 2."""
    return packed_sequences(read_table(spark, tables_dir, "documents"), vocabulary or default_vocabulary(), end_id=2)
