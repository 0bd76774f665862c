"""Note analyses over a folder of delivered tables.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame plan; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.operators import chords as chord_ops
from tonal.operators import keys as key_ops
from tonal.operators import harmonies, neighbours, networks
from tonal.operators import profiles
from tonal.operators import sequences
from tonal.plans.corpus import Corpus
from tonal.sources import notes as note_source


def read_note_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed note rows of kept files, keyed by the id in the file name."""
    return Corpus(spark, tables_dir).notes


def note_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered note file, its parsed id, counts and kept status."""
    return note_source.note_file_inventory(Corpus(spark, tables_dir).note_rows)


def detect_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One of 24 keys per recording."""
    return Corpus(spark, tables_dir).keys


def detect_chords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best of 115 chords for each analysable measure (last measure excluded)."""
    return Corpus(spark, tables_dir).chords


def detect_chords_with_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As detect_chords, also scoring each recording's last measure."""
    return chord_ops.detect_chords(Corpus(spark, tables_dir).analysis_notes, include_last=True)


def recording_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.recording_profiles(Corpus(spark, tables_dir).analysis_notes)


def measure_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.measure_profiles(Corpus(spark, tables_dir).analysis_notes)


def max_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.max_measure(Corpus(spark, tables_dir).analysis_notes)


def rank_pitch_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_ops.rank_pitch_classes(Corpus(spark, tables_dir).analysis_notes)


def match_scales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_ops.match_scales(Corpus(spark, tables_dir).analysis_notes)


def score_chords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chord_ops.score_chords(Corpus(spark, tables_dir).analysis_notes)


def count_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.count_notes(Corpus(spark, tables_dir).analysis_notes)


def instrument_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    notes = note_source.read_note_files(Corpus(spark, tables_dir).note_rows,
                                        fields=[*note_source.ANALYSIS_FIELDS, "instrument_id"])
    return profiles.instrument_usage(notes)


def chords_without_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chord rows with each recording's final chord row left out (the older serving layout)."""
    return chord_ops.drop_last_chord(Corpus(spark, tables_dir).chords)


def chord_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chord_ops.chord_quality_summary(Corpus(spark, tables_dir).chords)


def analyze_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and measure-ordered chords of each recording as one row."""
    corpus = Corpus(spark, tables_dir)
    return sequences.with_chord_list(corpus.keys, corpus.chords)


def notes_by_note_value(spark: SparkSession, tables_dir: str,
                        value: str = "Sixteenth") -> DataFrame:
    """Typed notes of one rhythmic value, matched exactly."""
    return Corpus(spark, tables_dir).notes.where(F.col("note_value") == F.lit(value))


def recording_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings numbered from 0 in ascending id order."""
    ids = Corpus(spark, tables_dir).analysis_notes.select("id").distinct()
    return sequences.dense_ordinal(ids, "id")


def chord_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recording's chords as one space-separated text in measure order."""
    return sequences.chord_sequence(Corpus(spark, tables_dir).chords)


def chord_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.chord_transitions(Corpus(spark, tables_dir).chords)


def top_progressions(spark: SparkSession, tables_dir: str, k: int = 4,
                     top: int = 20) -> DataFrame:
    return sequences.top_progressions(Corpus(spark, tables_dir).chords, k, top)


def detect_keys_leading_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys from the first quarter of each recording's notes in file order.

    A recording of under four notes keeps none, and gets the key of silence.
    """
    corpus = Corpus(spark, tables_dir)
    notes = note_source.read_note_files(corpus.note_rows, extra=["file_time"],
                                        fields=note_source.ANALYSIS_FIELDS)
    leading = sequences.leading_share(notes, "id", ["file_time", "source_file", "line_no"], divisor=4)
    weights = notes.select("id").distinct().join(profiles.recording_weights(leading), "id", "left")
    return key_ops.keys_from_weights(weights.fillna(0, profiles.WEIGHT_COLUMNS))


def corpus_subset_keys(spark: SparkSession, tables_dir: str, blocks: int = 4) -> DataFrame:
    """Keys of the first blocks/4 of the recordings by id (all for other values)."""
    corpus = Corpus(spark, tables_dir)
    return sequences.keep_leading_ids(corpus.keys, corpus.analysis_notes, blocks)


def chord_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each chord in the corpus-wide chord-transition network."""
    return networks.chord_rank(sequences.chord_transitions(Corpus(spark, tables_dir).chords))


def profile_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Recordings grouped into k clusters of similar pitch-class distribution."""
    weights = profiles.recording_weights(Corpus(spark, tables_dir).analysis_notes)
    return networks.profile_clusters(weights, k)


def similar_recordings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each recording, the k recordings with the most similar pitch-class profile."""
    weights = profiles.recording_weights(Corpus(spark, tables_dir).analysis_notes)
    return neighbours.similar_recordings(weights, k)


def section_keys(spark: SparkSession, tables_dir: str, section_length: int = 16) -> DataFrame:
    """Key of every 16-measure section of each recording, to show modulations."""
    return key_ops.section_keys(Corpus(spark, tables_dir).weights_by_measure, section_length)


def key_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How clearly each recording's key won, to flag keys decided by near-silent pitch classes."""
    return key_ops.key_confidence(Corpus(spark, tables_dir).analysis_notes)


def measure_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes and sounding time per measure, to find empty and overfull ones."""
    return sequences.measure_density(Corpus(spark, tables_dir).analysis_notes)


def sounding_harmonies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of time in which the same pitch classes sound, each with its chord name."""
    notes = note_source.read_note_files(Corpus(spark, tables_dir).note_rows, fields=["start_time", "end_time", "note_id"])
    return harmonies.sounding_harmonies(notes)


def tempo_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and beat length of every measure, to line up score and audio."""
    notes = note_source.read_note_files(Corpus(spark, tables_dir).note_rows, fields=["start_time", "measure", "beat"])
    return profiles.tempo_map(notes)
