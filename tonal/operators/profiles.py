"""Duration-weighted pitch-class profiles and per-recording note counts.

A profile is 12 sums, C to B: for each pitch class, the summed duration
(end_time - start_time, negatives included) of the notes with a valid pitch
of that class and two parsed times. The 12 sums are conditional aggregates
of one ``groupBy``, so Spark combines them map-side before the shuffle and
a recording with a huge share of the notes costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_COLUMNS = [f"w{p}" for p in range(12)]


def note_duration() -> Column:
    return F.col("end_time") - F.col("start_time")


def pitch_class() -> Column:
    return F.pmod(F.col("note_id"), F.lit(12))


def weight_sums() -> list[Column]:
    """The 12 profile aggregates w0..w11; a class with no note is 0."""
    pc = pitch_class()
    dur = note_duration()
    return [F.coalesce(F.sum(F.when(pc == p, dur)), F.lit(0).cast("bigint")).alias(f"w{p}")
            for p in range(12)]


def weights_array() -> Column:
    return F.array(*[F.col(c) for c in WEIGHT_COLUMNS])


def recording_weights(notes: DataFrame) -> DataFrame:
    """(id, w0..w11): one row per recording with at least one note row."""
    return notes.groupBy("id").agg(*weight_sums())


def measure_weights(notes: DataFrame) -> DataFrame:
    """(id, measure, w0..w11) for every valid measure holding a note row."""
    return (notes.where(F.col("measure").isNotNull())
            .groupBy("id", "measure").agg(*weight_sums()))


def weights_by_measure(notes: DataFrame) -> DataFrame:
    """(id, measure, w0..w11) including a null-measure group per recording.

    Both the recording profiles (its roll-up) and the measure profiles (its
    rows with a measure) come from this one aggregate, so a job needing keys
    and chords reads and de-duplicates the notes once.
    """
    return notes.groupBy("id", "measure").agg(*weight_sums())


def roll_up_weights(by_measure: DataFrame) -> DataFrame:
    """(id, w0..w11) from ``weights_by_measure``: the recording profile."""
    return by_measure.groupBy("id").agg(*[F.sum(c).alias(c) for c in WEIGHT_COLUMNS])


def recording_profiles(notes: DataFrame) -> DataFrame:
    return recording_weights(notes).select("id", weights_array().alias("weights"))


def measure_profiles(notes: DataFrame) -> DataFrame:
    return measure_weights(notes).select("id", "measure", weights_array().alias("weights"))


def max_measure(notes: DataFrame) -> DataFrame:
    """Largest valid measure of each recording, 0 when none is valid."""
    return notes.groupBy("id").agg(
        F.coalesce(F.max("measure"), F.lit(0)).alias("max_measure"))


def count_notes(notes: DataFrame) -> DataFrame:
    weighted = (F.col("note_id").isNotNull() & F.col("start_time").isNotNull()
                & F.col("end_time").isNotNull())
    return notes.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("note_id").alias("n_valid_pitch"),
        F.count(F.when(weighted, 1)).alias("n_weighted"),
        F.count_distinct("measure").alias("n_measures"))


def instrument_usage(notes: DataFrame) -> DataFrame:
    """Notes, valid pitches and sounding time per recording and instrument."""
    return notes.groupBy("id", "instrument_id").agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.count("note_id").alias("n_valid_pitch"),
        F.sum(note_duration()).alias("total_duration"))


def recording_spans(notes: DataFrame) -> DataFrame:
    """Notes, distinct measures and first/last times of each recording."""
    return (notes.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.count_distinct("measure").alias("n_measures"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"))
        .withColumn("span", F.col("last_end") - F.col("first_start")))


def tempo_map(notes: DataFrame) -> DataFrame:
    """(id, measure, measure_start, beat_length, n_notes): when each measure starts and how long its beats last.

    A straight line of least squares is laid through the starts of a measure's
    notes over their beats. Measures with notes on one beat alone have none.
    """
    beats = F.col("beat") - 1
    used = notes.where("measure is not null and start_time is not null and beat is not null")
    return (used.groupBy("id", "measure").agg(
        F.regr_intercept("start_time", beats).alias("measure_start"), F.regr_slope("start_time", beats).alias("beat_length"),
        F.count("*").alias("n_notes"), (F.min("beat") < F.max("beat")).alias("_has_length"))
        .where("_has_length").drop("_has_length"))
