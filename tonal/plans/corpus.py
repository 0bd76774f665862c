"""One place that turns a folder of delivered tables into analysed DataFrames.

``Corpus(spark, tables_dir)`` reads each table once per plan and derives the
typed notes, keys, chords and catalog from it lazily. Nothing is computed
until an action runs; every property is a DataFrame plan that Catalyst is
free to prune and push down.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tonal.operators import chords as chord_ops
from tonal.operators import keys as key_ops
from tonal.operators import profiles, serving
from tonal.session import checkpoint_root, ship_library
from tonal.sources import catalog as catalog_source
from tonal.sources import notes as note_source
from tonal.sources import search_log
from tonal.sources.tables import (ARCHIVE_MEMBERS, CATALOG_ROWS, NOTE_ROWS,
                                  SAVED_CHORDS, SAVED_KEYS, SEARCH_REQUESTS,
                                  read_table)


class Corpus:
    def __init__(self, spark: SparkSession, tables_dir: str):
        ship_library(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def note_rows(self) -> DataFrame:
        return self.table(NOTE_ROWS)

    @cached_property
    def catalog_rows(self) -> DataFrame:
        return self.table(CATALOG_ROWS)

    @cached_property
    def saved_keys(self) -> DataFrame:
        return self.table(SAVED_KEYS)

    @cached_property
    def saved_chords(self) -> DataFrame:
        return self.table(SAVED_CHORDS)

    @cached_property
    def search_requests(self) -> DataFrame:
        return self.table(SEARCH_REQUESTS)

    @cached_property
    def archive_members(self) -> DataFrame:
        return self.table(ARCHIVE_MEMBERS)

    @cached_property
    def notes(self) -> DataFrame:
        """Typed notes of kept files (one row per file line)."""
        return note_source.read_note_files(self.note_rows)

    @cached_property
    def analysis_notes(self) -> DataFrame:
        """Typed notes with only the fields the key and chord analyses read."""
        return note_source.read_note_files(self.note_rows, fields=note_source.ANALYSIS_FIELDS)

    @cached_property
    def weights_by_measure(self) -> DataFrame:
        """Pitch weights per (recording, measure), with a null-measure group."""
        return profiles.weights_by_measure(self.analysis_notes)

    def materialize_weights(self) -> None:
        """Checkpoint the measure weights, for jobs that derive several results.

        Keys and chords then read the checkpointed aggregate instead of the
        notes, which are read and de-duplicated once.
        """
        checkpoint_root(self.spark)
        self.__dict__["weights_by_measure"] = self.weights_by_measure.checkpoint()
        for name in ("keys", "chords", "keys_table", "chord_rows", "chords_table"):
            self.__dict__.pop(name, None)

    @cached_property
    def keys(self) -> DataFrame:
        return key_ops.keys_from_weights(profiles.roll_up_weights(self.weights_by_measure))

    @cached_property
    def chords(self) -> DataFrame:
        return chord_ops.chords_from_measures(self.weights_by_measure)

    @cached_property
    def catalog(self) -> DataFrame:
        """Current catalog row of each recording id."""
        return catalog_source.current_catalog(self.catalog_rows)

    @cached_property
    def search_log(self) -> DataFrame:
        return search_log.clean_search_log(self.search_requests)

    @cached_property
    def keys_table(self) -> DataFrame:
        """The keys table the searches read: fresh keys over saved ones."""
        return serving.upsert_keys(self.keys, self.saved_keys)

    @cached_property
    def chord_rows(self) -> DataFrame:
        """The chords the searches read: fresh recordings replace saved ones."""
        return serving.merge_chords(self.keys.select("id"), self.chords, self.saved_chords)

    @cached_property
    def chords_table(self) -> DataFrame:
        """The same chords with their ids, as the chords table stores them."""
        return serving.replace_chords(self.chord_rows)
