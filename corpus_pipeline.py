"""From a table of raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept. ``run`` writes every stage's result as Parquet to the
shared checkpoint folder and goes on from there, so a lost executor costs no
more than the stage at hand. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.llm import languages, near_duplicates, packing, repeated_passages, toxicity
from tonal.llm.vocabulary import default_vocabulary
from tonal.session import fresh_dir
from tonal.sources.tables import read_table


def unused_name(docs: DataFrame) -> str:
    """A column name that the documents don't have."""
    return "new_" + "_".join(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a known language and set ``lang`` to it.

    Documents without a letter go, and so do those in which no language has
    at least half of the letters. The model learns from the given labels.
    """
    found = languages.language_spans(docs, languages.trained_model(docs))
    new = unused_name(docs)
    good = found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= 0.5)).select(
        "doc_id", F.col("lang_pred").alias(new))
    return docs.join(good, "doc_id").withColumn("lang", F.col(new)).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are unlikely to be toxic, judged by the labelled ones."""
    model = toxicity.trained_model(docs, read_table(spark, tables_dir, "labels"))
    clean = toxicity.toxicity_scores(docs, model).where("score < 0.7").select("doc_id")
    return docs.join(clean, "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    kept = near_duplicates.near_duplicate_groups(docs, shingle_words=5, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds; untouched texts keep their white space.

    Documents that consist of such passages alone go.
    """
    new = unused_name(docs)
    cut = (repeated_passages.without_repeats(docs, min_words=50).where("n_removed > 0")
           .select("doc_id", F.col("kept_text").alias(new)))
    text = F.coalesce(new, "text")
    return (docs.join(cut, "doc_id", "left").where(F.col(new).isNull() | (F.col(new) != ""))
            .withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents into sequences of 1024."""
    return packing.packed_sequences(docs, default_vocabulary(), end_id=2)


STAGES = [
    ("identify language", identify_language),
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
