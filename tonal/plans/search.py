"""Serving-table merges and searches over a folder of delivered tables.

The searches read the keys table (fresh keys over the saved snapshot), the
chords table (fresh recordings replacing saved ones) and the current
catalog. They take them from the ``warehouse`` that a corpus analysis wrote,
or without one derive them from the delivered tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.functions.timeutil import utc_date
from tonal.operators import search, serving
from tonal.plans.corpus import Corpus
from tonal.plans.tables import StoredTables
from tonal.session import checkpoint_root


def upsert_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).keys_table


def replace_chords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).chords_table


def key_changes_since_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = Corpus(spark, tables_dir)
    return serving.key_changes(corpus.saved_keys, corpus.keys)


def chord_rows_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = Corpus(spark, tables_dir)
    return serving.chord_rows_with_ids(corpus.chords, corpus.analysis_notes.select("id"))


def chord_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.chord_id_collisions(chord_rows_with_ids(spark, tables_dir))


def _tables(spark: SparkSession, tables_dir: str, warehouse: str | None) -> Corpus | StoredTables:
    """The tables stored in ``warehouse``; without one they are derived from the delivered tables."""
    return StoredTables(spark, warehouse) if warehouse else Corpus(spark, tables_dir)


def search_by_key(spark: SparkSession, tables_dir: str, text: str = "",
                  warehouse: str | None = None) -> DataFrame:
    return search.search_by_key(_tables(spark, tables_dir, warehouse).keys_table, text)


def search_by_chord(spark: SparkSession, tables_dir: str, text: str = "",
                    warehouse: str | None = None) -> DataFrame:
    return search.search_by_chord(_tables(spark, tables_dir, warehouse).chord_rows, text)


def search_by_composer(spark: SparkSession, tables_dir: str, text: str = "",
                       warehouse: str | None = None) -> DataFrame:
    corpus = _tables(spark, tables_dir, warehouse)
    return search.search_by_composer(corpus.catalog, corpus.keys_table, text)


def search_by_title(spark: SparkSession, tables_dir: str, text: str = "",
                    warehouse: str | None = None) -> DataFrame:
    corpus = _tables(spark, tables_dir, warehouse)
    return search.search_by_title(corpus.catalog, corpus.keys_table, text)


def search_by_progression(spark: SparkSession, tables_dir: str, text: str = "",
                          warehouse: str | None = None) -> DataFrame:
    return search.search_by_progression(_tables(spark, tables_dir, warehouse).chord_rows, text)


def recording_details(spark: SparkSession, tables_dir: str, text: str = "",
                      warehouse: str | None = None) -> DataFrame:
    corpus = _tables(spark, tables_dir, warehouse)
    return search.recording_details(corpus.catalog, corpus.keys_table, corpus.chord_rows, text)


def composer_titles(spark: SparkSession, tables_dir: str, text: str = "",
                    warehouse: str | None = None) -> DataFrame:
    return search.composer_titles(_tables(spark, tables_dir, warehouse).catalog, text)


def key_hits_with_metadata(spark: SparkSession, tables_dir: str, text: str = "",
                           warehouse: str | None = None) -> DataFrame:
    corpus = _tables(spark, tables_dir, warehouse)
    hits = search.search_by_key(corpus.keys_table, text)
    return search.with_catalog_fields(hits, corpus.catalog).select(
        "id", "song_key", "composer", "composition", "movement")


def chord_hits_with_metadata(spark: SparkSession, tables_dir: str, text: str = "",
                             warehouse: str | None = None) -> DataFrame:
    corpus = _tables(spark, tables_dir, warehouse)
    hits = search.search_by_chord(corpus.chord_rows, text)
    return search.with_catalog_fields(hits, corpus.catalog).select(
        "id", "chord_value", "composer", "composition", "movement")


def lookup_key(spark: SparkSession, tables_dir: str, id: int = 2001) -> DataFrame:
    """One recording's row of the keys table, or none."""
    keys_table = Corpus(spark, tables_dir).keys_table
    return keys_table.where(F.col("id") == F.lit(id)).select("id", "song_key")


def search_result_lines(spark: SparkSession, tables_dir: str, kind: str = "key",
                        text: str = "*") -> DataFrame:
    """The text lines a search page shows for ``kind`` and ``text``."""
    corpus = Corpus(spark, tables_dir)
    if kind == "key":
        hits = search.search_by_key(corpus.keys_table, text)
    elif kind == "chord":
        hits = search.search_by_chord(corpus.chord_rows, text)
    elif kind == "composer":
        hits = search.search_by_composer(corpus.catalog, corpus.keys_table, text)
    elif kind == "title":
        hits = search.search_by_title(corpus.catalog, corpus.keys_table, text)
    else:
        raise ValueError(f"unknown search kind {kind!r}")
    return search.result_lines(kind, hits)


def _serving_tables(corpus: Corpus) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Catalog, keys and chords tables, each computed once.

    The replay reads every serving table several times (once per search
    kind), so they are checkpointed first, as stored tables would be.
    """
    checkpoint_root(corpus.spark)
    corpus.materialize_weights()
    return (corpus.catalog.checkpoint(), corpus.keys_table.checkpoint(),
            corpus.chord_rows.checkpoint())


def replay_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = Corpus(spark, tables_dir)
    catalog, keys_table, chords_table = _serving_tables(corpus)
    return search.replay_search_log(corpus.search_log, catalog, keys_table, chords_table)


def search_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests with hits, per search kind and UTC day."""
    corpus = Corpus(spark, tables_dir)
    catalog, keys_table, chords_table = _serving_tables(corpus)
    replay = search.replay_search_log(corpus.search_log, catalog, keys_table, chords_table)
    days = corpus.search_log.select("request_id", utc_date(F.col("requested_at")).alias("day"))
    return (replay.join(days, "request_id").groupBy("search_kind", "day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("n_hits") > 0, 1)).alias("n_with_hits"))
        .withColumn("hit_rate", F.col("n_with_hits") / F.col("n_requests")))
