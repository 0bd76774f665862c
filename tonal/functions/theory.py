"""Pitch names, major scales and the chord vocabulary.

These values decide the answers of the key and chord estimates, so they are
stated here once, as plain data, and everything else is generated from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pitch-class names, index = pitch number mod 12 (0 = C); sharps only.
PITCH_NAMES = ["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"]

# Semitone steps of a major scale above its tonic.
MAJOR_SCALE_STEPS = [0, 2, 4, 5, 7, 9, 11]

# The relative minor of a major key lies this many semitones above its tonic.
RELATIVE_MINOR_STEP = 9

# Chord qualities in vocabulary order: (suffix, long name, intervals above the
# root, number of roots counted up from C). Symmetric chords stop early
# because further roots would repeat a pitch set.
CHORD_QUALITIES = [
    ("", "Major", (0, 4, 7), 12),
    ("m", "Minor", (0, 3, 7), 12),
    ("*", "Diminished", (0, 3, 6), 12),
    ("+", "Augmented", (0, 4, 8), 4),
    ("sus4", "Suspended 4", (0, 5, 7), 12),
    ("M7", "Major 7th", (0, 4, 7, 11), 12),
    ("7", "Dominant 7th", (0, 4, 7, 10), 12),
    ("m7", "Minor 7th", (0, 3, 7, 10), 12),
    ("h*7", "Half-Diminished 7th", (0, 3, 6, 10), 12),
    ("*7", "Diminished 7th", (0, 3, 6, 9), 3),
    ("mM7", "Minor-Major 7th", (0, 3, 7, 11), 12),
]


@dataclass(frozen=True)
class Chord:
    ord: int
    name: str
    root: int
    suffix: str
    quality: str
    pitches: tuple[int, ...]


def chord_vocabulary() -> list[Chord]:
    """The 115 chords, quality by quality, roots ascending from C."""
    chords = []
    for suffix, quality, intervals, n_roots in CHORD_QUALITIES:
        for root in range(n_roots):
            pitches = tuple((root + step) % 12 for step in intervals)
            chords.append(Chord(len(chords), PITCH_NAMES[root] + suffix, root,
                                suffix, quality, pitches))
    return chords


def major_scale(tonic: int) -> tuple[int, ...]:
    return tuple((tonic + step) % 12 for step in MAJOR_SCALE_STEPS)


def pitch_name(pitch_class: Column) -> Column:
    """Name of a pitch class 0..11."""
    return F.array(*[F.lit(n) for n in PITCH_NAMES])[pitch_class]


def chord_quality(chord_value: Column) -> Column:
    """Long quality name of a chord name, from its suffix after the root.

    The root is a letter A-G with an optional '#'; the rest is the suffix.
    Unknown suffixes give null.
    """
    suffix = F.regexp_extract(chord_value, r"\A[A-G]#?(.*)\z", 1)
    valid = chord_value.rlike(r"\A[A-G]#?")
    mapping = F.create_map(*[x for s, q, _, _ in CHORD_QUALITIES
                             for x in (F.lit(s), F.lit(q))])
    return F.when(valid, mapping[suffix])


def scale_vocabulary(spark: SparkSession) -> DataFrame:
    """(tonic, tonic_name, pitches): the 12 major scales."""
    steps = F.array(*[F.lit(s) for s in MAJOR_SCALE_STEPS])
    return (spark.range(12).select(F.col("id").cast("int").alias("tonic"))
            .select("tonic", pitch_name(F.col("tonic")).alias("tonic_name"),
                    F.transform(steps, lambda s: F.pmod(F.col("tonic") + s, F.lit(12)))
                    .alias("pitches")))


def chord_vocabulary_frame(spark: SparkSession) -> DataFrame:
    """(ord, chord_value, root, quality, pitches): the 115 chords in order."""
    rows = [(c.ord, c.name, c.root, c.quality, list(c.pitches)) for c in chord_vocabulary()]
    return spark.createDataFrame(
        rows, "ord int, chord_value string, root int, quality string, pitches array<int>")
