"""Key of a recording by ranked scale elimination.

Rule: rank the 12 pitch classes by weight, descending, the higher class first
among equal weights. Start from the 12 major scales; for each class in rank
order keep the scales containing it, unless none does. The survivor's tonic
``t`` names the key, as '<t> Major', or as '<r> Minor' for its relative minor
``r = t + 9`` when ``w[r] > w[t]``.

Visiting classes in rank order and keeping scales that contain each one picks
the scale whose membership bits, read in rank order, are lexicographically
greatest. Giving the class at rank ``k`` the value ``2^(11-k)`` turns that into
a plain maximum of 12 sums, computed with built-in array functions on the
one aggregated row of each recording: no loop over notes and no UDF. All 12
scales hold different pitch sets, so the maximum is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonal.functions.theory import (MAJOR_SCALE_STEPS, RELATIVE_MINOR_STEP,
                                    pitch_name)
from tonal.operators.profiles import WEIGHT_COLUMNS, recording_weights


def _w(p: int) -> Column:
    return F.col(WEIGHT_COLUMNS[p])


def ranked_classes() -> Column:
    """Array of (weight, pitch_class) structs in rank order.

    Sorting the structs descending orders by weight, then by the higher class
    first, which is the tie rule.
    """
    pairs = F.array(*[F.struct(_w(p).alias("weight"), F.lit(p).alias("pitch_class"))
                      for p in range(12)])
    return F.sort_array(pairs, asc=False)


def in_scale(pitch: Column, tonic: Column) -> Column:
    """Whether the major scale on ``tonic`` holds a pitch class."""
    steps = F.array(*[F.lit(s) for s in MAJOR_SCALE_STEPS])
    return F.array_contains(steps, F.pmod(pitch - tonic, F.lit(12)))


def scale_scores(ranked: Column) -> Column:
    """score * 16 + tonic for each of the 12 major scales, given the ranked classes."""
    positions = F.sequence(F.lit(0), F.lit(11))

    def scale_score(t):
        # Class at rank k adds 2^(11 - k) when the scale on tonic t holds it.
        return F.aggregate(
            positions, F.lit(0).cast("bigint"),
            lambda acc, k: acc + F.when(
                in_scale(ranked[k]["pitch_class"], t),
                F.pow(F.lit(2), 11 - k).cast("bigint")).otherwise(F.lit(0).cast("bigint")))

    return F.transform(positions, lambda t: scale_score(t) * 16 + t)


def tonic_class(ranked: Column) -> Column:
    """Tonic of the surviving major scale, given the ranked classes."""
    return F.pmod(F.array_max(scale_scores(ranked)), F.lit(16)).cast("int")


def key_label(tonic: Column) -> Column:
    """'<r> Minor' when the relative minor outweighs the tonic, else '<t> Major'."""
    w = F.array(*[_w(p) for p in range(12)])
    relative = F.pmod(tonic + RELATIVE_MINOR_STEP, F.lit(12))
    return F.when(w[relative] > w[tonic],
                  F.concat(pitch_name(relative), F.lit(" Minor"))) \
            .otherwise(F.concat(pitch_name(tonic), F.lit(" Major")))


def with_tonic(weights: DataFrame) -> DataFrame:
    """Add tonic_class; the ranked classes are built once per recording."""
    return (weights.withColumn("_ranked", ranked_classes())
            .withColumn("tonic_class", tonic_class(F.col("_ranked"))).drop("_ranked"))


def keys_from_weights(weights: DataFrame) -> DataFrame:
    """(id, song_key) from (id, w0..w11)."""
    return with_tonic(weights).select("id", key_label(F.col("tonic_class")).alias("song_key"))


def detect_keys(notes: DataFrame) -> DataFrame:
    """One of 24 keys for every recording with at least one note row."""
    return keys_from_weights(recording_weights(notes))


def key_confidence(notes: DataFrame) -> DataFrame:
    """How clearly each recording's scale beat the runner-up, and which pitch class decided.

    ``deciding_class`` is the best-ranked class that the winning scale has and
    the runner-up lacks. ``deciding_share`` is its share of the sounding time; a
    share near 0 marks a key decided by a class that hardly sounds.
    """
    total = sum((_w(p) for p in range(1, 12)), _w(0))
    scored = (recording_weights(notes).withColumn("_ranked", ranked_classes())
              .withColumn("_scores", F.sort_array(scale_scores(F.col("_ranked")), asc=False)))
    tonic, second = (F.pmod(F.col("_scores")[i], F.lit(16)).cast("int") for i in (0, 1))
    deciding = F.filter("_ranked", lambda x: in_scale(x["pitch_class"], F.col("_tonic"))
                        & ~in_scale(x["pitch_class"], F.col("_second")))[0]
    found = scored.withColumns({"_tonic": tonic, "_second": second}).withColumn("_deciding", deciding)
    score = lambda i: F.shiftright(F.col("_scores")[i], 4)
    return found.select("id", key_label(F.col("_tonic")).alias("song_key"), pitch_name(F.col("_tonic")).alias("tonic"),
                        pitch_name(F.col("_second")).alias("runner_up"), (score(0) - score(1)).cast("int").alias("margin"),
                        F.col("_deciding.pitch_class").alias("deciding_class"),
                        F.when(total > 0, F.col("_deciding.weight") / total).alias("deciding_share"))


def match_scales(notes: DataFrame) -> DataFrame:
    """The surviving major scale of each recording, before the minor test."""
    tonic = with_tonic(recording_weights(notes))
    return tonic.select("id", "tonic_class", pitch_name(F.col("tonic_class")).alias("tonic"))


def rank_pitch_classes(notes: DataFrame) -> DataFrame:
    """12 rows per recording: rank, pitch class, its name and weight."""
    ranked = recording_weights(notes).select("id", F.posexplode(ranked_classes()))
    return ranked.select("id", F.col("pos").cast("int").alias("rank"),
                         F.col("col.pitch_class").alias("pitch_class"),
                         pitch_name(F.col("col.pitch_class")).alias("pitch_name"),
                         F.col("col.weight").alias("weight"))


def section_keys(by_measure: DataFrame, section_length: int = 16) -> DataFrame:
    """Key of each run of ``section_length`` measures of every recording.

    Sections are measures ``[s * L, (s + 1) * L)``; each gets the key rule
    over the summed weights of its measures. Notes without a valid measure
    belong to no section. Reads the (id, measure, w0..w11) aggregate, so it
    costs one more small aggregation.
    """
    sections = (by_measure.where(F.col("measure").isNotNull())
                .withColumn("section", F.floor(F.col("measure") / section_length).cast("int"))
                .groupBy("id", "section").agg(
                    F.min("measure").alias("first_measure"), F.max("measure").alias("last_measure"),
                    *[F.sum(c).alias(c) for c in WEIGHT_COLUMNS]))
    return with_tonic(sections).select(
        "id", "section", "first_measure", "last_measure",
        key_label(F.col("tonic_class")).alias("song_key"))
