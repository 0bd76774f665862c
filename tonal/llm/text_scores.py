"""Log probabilities of texts under a language model of the corpus.

Two models learn from the same documents: a context tree of bytes (see
``context_trees``), and as a plain base for comparison the counts of words.

A corpus has too many different words and contexts to send them to every task.
So documents are dealt into blocks by id. Each block asks for the counts of
its own words and the scores of its own bytes in context: one row per block
and word, or byte in context, is joined with the totals and travels back to
the block's texts, where all scores are added up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonal.llm.context_trees import CodeScores, ContextTree, distinct_codes, text_blocks, trained_tree
from tonal.llm.frames import saved
from tonal.llm.words import text_rows, text_words
from tonal.session import ship_library
from tonal.sources.tables import read_table

BLOCK_DOCUMENTS = 4096


def block_words(docs: DataFrame) -> DataFrame:
    """(block, word, n): the words of each block, and how often its learning documents hold them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = np.array(batch.column("block").fill_null(-1))
            learn = np.array(batch.column("learn"), bool)
            words = [text_words(text, lower=True) for text in text_rows(batch)]
            for block in np.unique(blocks):
                own = np.flatnonzero(blocks == block)
                size = [len(words[i]) for i in own]
                names, which = np.unique(np.concatenate([words[i] for i in own]), return_inverse=True)
                n = np.bincount(which, np.repeat(learn[own], size), len(names)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(names), block)), pa.array(names.view(np.int64)),
                                                  pa.array(n)], ["block", "word", "n"])

    return docs.select("block", "learn", "text").mapInArrow(rows, "block long, word long, n long")


def block_codes(docs: DataFrame) -> DataFrame:
    """(block, code): the different bytes in context of each block; some may come more than once."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, values = np.array(batch.column("block")), list(text_rows(batch))
            for block in np.unique(blocks):
                codes = distinct_codes([values[i] for i in np.flatnonzero(blocks == block)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), block)), pa.array(codes.view(np.int64))],
                                                 ["block", "code"])

    return docs.select("block", "text").mapInArrow(rows, "block long, code long")


def corpus_scores(docs: DataFrame, learn: Column, tree: ContextTree) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    ``learn`` says which documents the word counts come from; ``tree`` should
    have learned from the same ones. Letters A-Z are lower-cased. Tokens are
    the words of a text and one end. ``base_score`` adds up
    log10((c + 1) / (N + V + 1)), where c is a token's count, N the number of
    learned tokens and V that of different ones. ``score`` is the log10
    probability of the whole text under the tree. ``docs`` needs ``doc_id``
    and ``text``; other columns are ignored. Null and empty texts consist of
    an end alone.
    """
    ship_library(docs.sparkSession)
    placed = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"),
                         F.coalesce(F.floor(F.col("doc_id") / BLOCK_DOCUMENTS), F.lit(-1)).cast("long").alias("block"))
    own = Window.partitionBy("word")
    counts = (block_words(placed).withColumn("c", F.sum("n").over(own))
              .withColumn("first", F.row_number().over(own.orderBy("block")) == 1)
              .select("block", "word", "c", "first", F.lit(None).cast("double").alias("score")))
    codes = saved(block_codes(placed))
    contexts = codes.join(tree.scored(codes.select("code").distinct()), "code").select(
        "block", F.col("code").alias("word"), F.lit(0).cast("long").alias("c"), F.lit(False).alias("first"), "score")

    def scores(documents: pa.Table, asked: pa.Table) -> pa.Table:
        is_word = asked.column("score").is_null()
        contexts, words = asked.filter(pc.invert(is_word)), asked.filter(is_word).sort_by("word")
        lookup = CodeScores(contexts.column("word").to_numpy().astype(np.uint64), contexts.column("score").to_numpy())
        name, c = words.column("word").to_numpy(), words.column("c").to_numpy()
        new = int(np.count_nonzero(words.column("first").to_numpy() & (c > 0)))
        n, known, logs, trees = [], [], [], []
        for batch in documents.to_batches():
            for block in text_blocks(text_rows(batch)):
                trees.append(lookup.text_scores(block))
                for text in block:
                    found = c[np.searchsorted(name, text_words(text, lower=True).view(np.int64))]
                    n.append(len(found) + 1)
                    known.append(int(np.count_nonzero(found)))
                    logs.append(float(np.log10(found + 1.0).sum()))
        return pa.table({"doc_id": documents.column("doc_id"), "learn": documents.column("learn"),
                         "n_tokens": pa.array(n, pa.int64()), "n_known": pa.array(known, pa.int64()),
                         "logs": pa.array(logs, pa.float64()), "score": np.concatenate([np.zeros(0), *trees]),
                         "new_words": pa.array([new, *[0] * len(n)][:len(n)], pa.int64())})

    found = saved(placed.groupBy("block").cogroup(counts.unionByName(contexts).groupBy("block")).applyInArrow(
        scores, "doc_id long, learn boolean, n_tokens long, n_known long, logs double, score double, new_words long"))
    total, different, ends = found.agg(
        F.sum(F.when(F.col("learn"), F.col("n_tokens"))), F.sum("new_words"), F.sum(F.col("learn").cast("long"))).first()
    total, different, ends = total or 0, (different or 0) + bool(ends), ends or 0
    return found.select(
        "doc_id", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + math.log10(ends + 1) - F.col("n_tokens") * math.log10(total + different + 1)).alias("base_score"),
        "score")


def held_out() -> Column:
    """A seventh of all documents, which no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every text, learned from six sevenths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    found = corpus_scores(docs, ~held_out(), trained_tree(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
