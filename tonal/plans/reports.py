"""Catalog, search-log and corpus reports over a folder of delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonal.operators import insights, profiles, suggestions
from tonal.plans.corpus import Corpus
from tonal.sources import catalog as catalog_source
from tonal.sources import notes as note_source


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current metadata row per recording id."""
    return Corpus(spark, tables_dir).catalog


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_source.catalog_quality_report(Corpus(spark, tables_dir).catalog_rows)


def composer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_source.composer_name_variants(Corpus(spark, tables_dir).catalog_rows)


def clean_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).search_log


def search_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.search_volume_by_hour(Corpus(spark, tables_dir).search_log)


def popular_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.popular_searches(Corpus(spark, tables_dir).search_log)


def approx_top_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.top_query_texts(Corpus(spark, tables_dir).search_log)


def approx_distinct_sessions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.approx_distinct_sessions_per_day(Corpus(spark, tables_dir).search_requests)


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    notes = note_source.read_note_files(Corpus(spark, tables_dir).note_rows,
                                        fields=["start_time", "end_time", "note_value"])
    return insights.approx_duration_quantiles(notes)


def approx_distinct_chords_per_composer(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = Corpus(spark, tables_dir)
    return insights.approx_distinct_chords_per_composer(corpus.catalog, corpus.chords)


def key_distribution_by_composer(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = Corpus(spark, tables_dir)
    return insights.key_distribution_by_composer(corpus.catalog, corpus.keys)


def chord_usage_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = Corpus(spark, tables_dir)
    return insights.chord_usage_by_key(corpus.chords, corpus.keys)


def composer_pitch_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = Corpus(spark, tables_dir)
    return insights.composer_pitch_profiles(corpus.catalog,
                                            profiles.recording_weights(corpus.analysis_notes))


def minor_share_by_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = Corpus(spark, tables_dir)
    return insights.minor_share_by_ensemble(corpus.catalog, corpus.keys)


def recording_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = Corpus(spark, tables_dir)
    return insights.recording_stats(profiles.recording_spans(corpus.analysis_notes), corpus.catalog)


def orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = Corpus(spark, tables_dir)
    return insights.orphan_report(corpus.catalog, corpus.analysis_notes.select("id"))


def suggest_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 'did you mean' for every searched text that matches nothing."""
    corpus = Corpus(spark, tables_dir)
    existing = suggestions.existing_texts(spark, corpus.catalog)
    return suggestions.suggest_corrections(corpus.search_requests, existing)


def related_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each searched text, the five others most often searched in the same session."""
    return suggestions.related_searches(Corpus(spark, tables_dir).search_requests)


def search_by_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best recordings for every logged composer and title search, by the words they share."""
    corpus = Corpus(spark, tables_dir)
    return suggestions.search_by_words(corpus.search_requests.where("search_kind in ('composer', 'title')"), corpus.catalog)
