"""Code lengths of texts under a context tree of bytes.

Each byte is coded bit by bit, highest bit first. Every node of the tree
stands for a context, the last 0 to ``DEPTH`` bytes, and holds one estimator
for each prefix of the next byte's bits: the Krichevsky-Trofimov estimate
from its counts of zeros and ones. Context-tree weighting mixes the estimates
of all depths. A node's weight is the chance that its own estimate, rather
than the longer contexts below it, explains the counts, half and half at
first. So each bit gets a mean of estimates, and the probabilities of all
texts add up to one.

Contexts are counted over all documents, and every one of them is kept. So the
tree grows with the corpus and stays in a table, dealt out by the last
``SHARED`` bytes of the contexts. Only the nodes of shorter contexts, of which
there can't be many, are sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonal.llm.frames import saved, texts
from tonal.llm.words import LOWER, text_rows

DEPTH = 4
#: Contexts with the same last bytes, so many of them, are weighted together.
SHARED = 2
PARTS = 256
#: Stands before and after each text; no UTF-8 text has this byte.
EDGE = 0xFF
BLOCK_BYTES = 1 << 20


def _byte_contexts(text_block: list[bytes]) -> np.ndarray:
    """The last DEPTH bytes and the next one, for each byte of each text and the edge after it."""
    gap = bytes([EDGE]) * DEPTH
    data = LOWER[np.frombuffer(gap + gap.join(text_block) + bytes([EDGE]), np.uint8)].astype(np.uint64)
    code = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        code |= data[DEPTH - back:len(data) - back] << np.uint64(8 * back)
    if len(text_block) < 2:
        return code
    length = np.array([len(x) + 1 for x in text_block])
    start = np.cumsum(length + DEPTH - 1) - (length + DEPTH - 1)
    return code[np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())]


def text_blocks(values: Iterator[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in values:
        held.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def distinct_codes(values: list[bytes]) -> np.ndarray:
    """The different results of _byte_contexts over some texts, in order."""
    found = [np.zeros(0, np.uint64)]
    for block in text_blocks(iter(values)):
        codes = _byte_contexts(block)
        # One code of each slot drops out of the sorting with all its copies.
        slot, seen = _slots(codes, 18), np.full(1 << 18, _FREE)
        seen[slot] = codes
        found += [seen[seen != _FREE], np.unique(codes[seen[slot] != codes])]
    return np.unique(np.concatenate(found))


def _summed(codes: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct codes in order, and the sums of each one's values."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[first], *(np.add.reduceat(x[order], first) if len(first) else x for x in values)


def context_counts(docs: DataFrame) -> DataFrame:
    """(context, next, n): how often each byte follows each context of DEPTH bytes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for block in text_blocks(text_rows(batch)):
                found, n = np.unique(_byte_contexts(block), return_counts=True)
                codes, counts = _summed(np.append(codes, found), np.append(counts, n))
        yield pa.RecordBatch.from_arrays([pa.array((codes >> np.uint64(8)).astype(np.int64)),
                                          pa.array((codes & np.uint64(0xFF)).astype(np.int64)), pa.array(counts)],
                                         ["context", "next", "n"])

    return (texts(docs).mapInArrow(rows, "context long, next long, n long")
            .groupBy("context", "next").agg(F.sum("n").alias("n")))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    distinct, which = np.unique(x, return_inverse=True)
    return np.array([math.lgamma(v) for v in distinct.tolist()], float)[which]


def _estimated(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a bit sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


_FREE = np.uint64(2**64 - 1)


def _slots(codes: np.ndarray, bits: int) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def _context(codes: np.ndarray, depth: int) -> np.ndarray:
    """The last ``depth`` bytes before the coded one."""
    return codes >> np.uint64(8) & np.uint64((1 << 8 * depth) - 1)


@dataclass(frozen=True)
class Level:
    """The sorted nodes of one depth (context and bit prefix), the chance of a one, and the node's own weight."""

    nodes: np.ndarray
    ones: np.ndarray
    weights: np.ndarray


#: Nodes, how many bits each has seen, how many of them were ones, and the log probability of those bits.
Counted = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _shortened(counted: Counted, depth: int) -> Counted:
    """What the nodes of longer contexts add up to in contexts of ``depth`` bytes."""
    node, *values = counted
    return _summed(_context(node, depth) << np.uint64(8) | node & np.uint64(0xFF), *values)


def _weighted(counted: Counted) -> tuple[Level, Counted]:
    """Weigh the nodes' own estimates against those of the longer contexts, whose log probability is given."""
    node, total, one, longer = counted
    own = _estimated(total - one, one)
    weight = 1 / (1 + np.exp(np.clip(longer - own, -500, 500)))
    return (Level(node, (one + 0.5) / (total + 1.0), weight),
            (node, total, one, np.logaddexp(own, longer) - math.log(2)))


def _lower_levels(codes: np.ndarray, counts: np.ndarray) -> tuple[list[Level], Counted]:
    """The levels from DEPTH to SHARED for all learned codes that share their last bytes."""
    byte, parts = codes & np.uint64(0xFF), []
    for bit in range(8):
        key = _context(codes, DEPTH) << np.uint64(8) | byte >> np.uint64(8 - bit) | np.uint64(1 << bit)
        parts.append(_summed(key, counts, np.where(byte >> np.uint64(7 - bit) & np.uint64(1), counts, 0)))
    node, total, one = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(node)
    node, total, one = node[order], total[order], one[order]
    levels, counted = [Level(node, (one + 0.5) / (total + 1.0), np.ones(len(node)))], (node, total, one, _estimated(total - one, one))
    for depth in range(DEPTH - 1, SHARED - 1, -1):
        level, counted = _weighted(_shortened(counted, depth))
        levels.append(level)
    return levels, counted


def _log_probability(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Log10 probability of the last byte of each code after the bytes before it; longest contexts first."""
    total = np.zeros(len(codes))
    byte = codes & np.uint64(0xFF)
    for bit in range(8):
        prefix = byte >> np.uint64(8 - bit) | np.uint64(1 << bit)
        is_one = (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
        mixed = np.full(len(codes), 0.5)
        # Each node mixes its estimate with what lies below.
        for depth, level in zip(range(DEPTH, -1, -1), levels, strict=True):
            if len(level.nodes):
                key = _context(codes, depth) << np.uint64(8) | prefix
                at = np.minimum(np.searchsorted(level.nodes, key), len(level.nodes) - 1)
                weight = level.weights[at]
                mixed = np.where(level.nodes[at] == key, weight * level.ones[at] + (1 - weight) * mixed, mixed)
        total += np.log10(np.where(is_one, mixed, 1 - mixed))
    return total


def _part(context: Column) -> Column:
    return F.pmod(F.xxhash64(context % (1 << 8 * SHARED)), F.lit(PARTS))


def _learned(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    codes = rows.column("context").to_numpy() << 8 | rows.column("next").to_numpy()
    return codes.astype(np.uint64), rows.column("n").to_numpy()


@dataclass(frozen=True)
class ContextTree:
    """All learned contexts with their next bytes (part, context, next, n), and the levels above SHARED."""

    counts: DataFrame
    top: list[Level]

    def scored(self, codes: DataFrame) -> DataFrame:
        """(code, score) for distinct codes: the log10 probability of the last byte after those before it."""
        top = codes.sparkSession.sparkContext.broadcast(self.top)

        def scores(learned: pa.Table, asked: pa.Table) -> pa.Table:
            code = asked.column("code").to_numpy()
            levels = _lower_levels(*_learned(learned))[0] if len(code) else []
            found = _log_probability(code.astype(np.uint64), levels + top.value) if len(code) else np.zeros(0)
            return pa.table({"code": pa.array(code, pa.int64()), "score": pa.array(found, pa.float64())})

        asked = codes.select(_part(F.shiftright("code", 8)).alias("part"), "code")
        return self.counts.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(scores, "code long, score double")

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """The same for a few codes at hand."""
        distinct, which = np.unique(codes, return_inverse=True)
        asked = self.counts.sparkSession.createDataFrame([(int(x),) for x in distinct], "code long")
        return np.array([r["score"] for r in sorted(self.scored(asked).collect())])[which]


class CodeScores:
    """Looks up the scores of codes, most of them in a hash table."""

    def __init__(self, codes: np.ndarray, scores: np.ndarray) -> None:
        order = np.argsort(codes)
        self.codes, self.scores = codes[order], scores[order]
        self.bits = max(10, (2 * len(codes)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, _FREE), np.zeros(1 << self.bits)
        slot = _slots(self.codes, self.bits)
        self.keys[slot], self.values[slot] = self.codes, self.scores

    def text_scores(self, block: list[bytes]) -> np.ndarray:
        """Log10 probability of each text, its end included."""
        codes = _byte_contexts(block)
        slot = _slots(codes, self.bits)
        out = self.values[slot]
        missing = np.flatnonzero(self.keys[slot] != codes)
        out[missing] = self.scores[np.searchsorted(self.codes, codes[missing])]
        return np.add.reduceat(out, np.cumsum([0, *(len(x) + 1 for x in block[:-1])]))


def trained_tree(docs: DataFrame) -> ContextTree:
    """Learn from all texts of ``docs``; null texts count as empty."""
    counts = saved(context_counts(docs).select(_part(F.col("context")).alias("part"), "context", "next", "n"))

    def summary(learned: pa.Table) -> pa.Table:
        node, total, one, mixed = _shortened(_lower_levels(*_learned(learned))[1], SHARED - 1)
        return pa.table({"node": node.astype(np.int64), "total": total, "one": one, "mixed": mixed})

    found = (counts.groupBy("part").applyInArrow(summary, "node long, total long, one long, mixed double")
             .groupBy("node").agg(F.sum("total").alias("total"), F.sum("one").alias("one"), F.sum("mixed").alias("mixed"))
             .toPandas())
    counted = (found["node"].to_numpy(np.uint64), found["total"].to_numpy(np.int64), found["one"].to_numpy(np.int64),
               found["mixed"].to_numpy(float))
    top = []
    for depth in range(SHARED - 1, -1, -1):
        level, counted = _weighted(_shortened(counted, depth))
        top.append(level)
    return ContextTree(counts, top)
