"""Chord of each measure: score a measure profile against 115 chords.

A chord of n pitches scores the sum, over its pitches, of floor(w[p] / n);
pitches outside the chord cost nothing. The best score wins, ties going to
the chord that comes first in the vocabulary; a negative best gives ''.

Scores come from the one aggregated row of each measure: 24 floored
quotients, then one pass over a literal vocabulary array. The arg-max needs
no sort, no join with the vocabulary and no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonal.functions.theory import chord_quality, chord_vocabulary
from tonal.operators.profiles import WEIGHT_COLUMNS, measure_weights

CHORDS = chord_vocabulary()
_PACK = 128  # more than the number of chords, so ord fits below one score step
_PAD = 24  # index of a constant 0 that pads three-note chords to four terms


def floored_weights() -> Column:
    """floor(w[p] / 3) for p = 0..11, then floor(w[p] / 4), then a 0 pad.

    Integer arithmetic, exact for negative sums.
    """
    def floored(p: int, n: int) -> Column:
        w = WEIGHT_COLUMNS[p]
        return F.expr(f"({w} - pmod({w}, {n})) div {n}")
    return F.array(*[floored(p, 3) for p in range(12)],
                   *[floored(p, 4) for p in range(12)],
                   F.lit(0).cast("bigint"))


def _term_indexes(pitches: tuple[int, ...]) -> list[int]:
    if len(pitches) == 3:
        return list(pitches) + [_PAD]
    return [12 + p for p in pitches]


def vocabulary() -> Column:
    """The chords as one literal array of (ord, name, i0..i3) structs.

    The i are positions in the floored-weights array.
    """
    return F.array(*[
        F.struct(F.lit(c.ord).alias("ord"), F.lit(c.name).alias("name"),
                 *[F.lit(i).alias(f"i{k}") for k, i in enumerate(_term_indexes(c.pitches))])
        for c in CHORDS])


def _score(f: Column, chord: Column) -> Column:
    return f[chord["i0"]] + f[chord["i1"]] + f[chord["i2"]] + f[chord["i3"]]


def with_best_chord(measures: DataFrame) -> DataFrame:
    """(id, measure, chord_value, score): the arg-max over the 115 chords.

    One higher-order ``transform`` over the vocabulary per measure packs
    ``score * 128 + (127 - ord)``, so one maximum picks the best score and,
    among equal scores, the earliest chord. The maximum is taken as an
    aggregate over (id, measure), which the rows are already clustered by,
    so it adds no shuffle; it also keeps later filters on the chord from
    being pushed down as copies of the whole scoring expression.
    """
    packed = F.array_max(F.transform(
        vocabulary(), lambda c: _score(F.col("_f"), c) * _PACK + (_PACK - 1 - c["ord"])))
    names = F.array(*[F.lit(c.name) for c in CHORDS])
    best = (measures.withColumn("_f", floored_weights())
            .groupBy("id", "measure").agg(F.max(packed).alias("_packed")))
    best_ord = (_PACK - 1) - F.pmod(F.col("_packed"), F.lit(_PACK))
    score = F.shiftright(F.col("_packed"), 7)
    return best.select(
        "id", "measure",
        F.when(score < 0, F.lit("")).otherwise(names[best_ord]).alias("chord_value"),
        score.alias("score"))


def measures_to_score(notes: DataFrame, include_last: bool = False) -> DataFrame:
    """Measure weights of the analysable measures.

    Every valid measure holding a note row counts; unless ``include_last``,
    each recording's largest valid measure is left out.
    """
    return analysable_measures(measure_weights(notes), include_last)


def analysable_measures(measures: DataFrame, include_last: bool = False) -> DataFrame:
    """Drop each recording's largest measure unless ``include_last``.

    The largest measure comes from a per-recording aggregate that is sent to
    all tasks: recording ids are bounded, so it stays small, and the measures
    of a very long recording stay where they are.
    """
    measures = measures.where(F.col("measure").isNotNull())
    if include_last:
        return measures
    last = measures.groupBy("id").agg(F.max("measure").alias("_last"))
    return (measures.join(F.broadcast(last), "id")
            .where(F.col("measure") < F.col("_last")).drop("_last"))


def detect_chords(notes: DataFrame, include_last: bool = False) -> DataFrame:
    """(id, measure, chord_value, score): one row per analysable measure."""
    return chords_from_measures(measure_weights(notes), include_last)


def chords_from_measures(measures: DataFrame, include_last: bool = False) -> DataFrame:
    """Chords from (id, measure, w0..w11) rows; null-measure rows are ignored."""
    scored = with_best_chord(analysable_measures(measures, include_last))
    return scored.select("id", "measure", "chord_value", "score")


def score_chords(notes: DataFrame) -> DataFrame:
    """Every analysable measure against all 115 chords: 115 rows per measure."""
    rows = F.transform(vocabulary(), lambda c: F.struct(
        c["ord"].alias("chord_ord"), c["name"].alias("chord_value"),
        _score(F.col("_f"), c).alias("score")))
    measures = measures_to_score(notes).withColumn("_f", floored_weights())
    return measures.select("id", "measure", F.inline(rows))


def drop_last_chord(chords: DataFrame) -> DataFrame:
    """Leave out each recording's chord row with the largest measure."""
    last = chords.groupBy("id").agg(F.max("measure").alias("_last"))
    return chords.join(F.broadcast(last), "id").where(F.col("measure") < F.col("_last")).drop("_last")


def chord_quality_summary(chords: DataFrame) -> DataFrame:
    """Measures and recordings per chord quality; '' chords are left out."""
    named = chords.where(F.col("chord_value") != "")
    return (named.withColumn("quality", chord_quality(F.col("chord_value")))
            .where(F.col("quality").isNotNull())
            .groupBy("quality").agg(F.count(F.lit(1)).alias("n_measures"),
                                    F.count_distinct("id").alias("n_recordings")))
