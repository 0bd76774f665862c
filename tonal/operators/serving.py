"""Merging fresh analyses into the serving tables the searches read.

The keys table holds one key per recording; the chords table one chord per
(recording, measure) with a ``chord_id`` of ``ordinal * 1024 + measure``,
ordinal being the recording's position among all ids of the table. These are
pure DataFrame merges; ``tonal.plans.tables`` writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonal.functions.parsing import digits_value
from tonal.operators.sequences import dense_ordinal

MEASURES_PER_ORDINAL = 1024


def upsert_keys(fresh_keys: DataFrame, saved_keys: DataFrame) -> DataFrame:
    """(id, song_key, origin): fresh keys replace saved ones by id."""
    fresh = fresh_keys.select("id", "song_key", F.lit("fresh").alias("origin"))
    kept = (saved_keys.join(fresh_keys.select("id"), "id", "left_anti")
            .select("id", "song_key", F.lit("saved").alias("origin")))
    return fresh.unionByName(kept)


def with_chord_ids(chords: DataFrame, ordinals: DataFrame) -> DataFrame:
    """Add chord_id = ordinal * 1024 + measure as decimal text."""
    return (chords.join(ordinals, "id")
            .withColumn("chord_id", (F.col("ordinal") * MEASURES_PER_ORDINAL
                                     + F.col("measure")).cast("string"))
            .drop("ordinal"))


def chord_rows_with_ids(chords: DataFrame, note_ids: DataFrame) -> DataFrame:
    """Chord rows shaped for the chords table, numbered by note-file ids."""
    rows = with_chord_ids(chords, dense_ordinal(note_ids, "id"))
    return rows.select("id", "measure", "chord_value", "chord_id")


def merge_chords(fresh_ids: DataFrame, fresh_chords: DataFrame, saved_chords: DataFrame) -> DataFrame:
    """(id, measure, chord_value, origin): fresh recordings replace all their saved rows.

    Saved rows of other recordings stay when their id is present and their
    measure is digits.
    """
    fresh = fresh_chords.select("id", "measure", "chord_value", F.lit("fresh").alias("origin"))
    saved = (saved_chords.where(F.col("id").isNotNull())
             .select("id", digits_value(F.col("measure")).alias("measure"), "chord_value")
             .where(F.col("measure").isNotNull())
             .join(fresh_ids.select("id"), "id", "left_anti")
             .withColumn("origin", F.lit("saved")))
    return fresh.unionByName(saved)


def replace_chords(merged: DataFrame) -> DataFrame:
    """Number the merged chord rows anew."""
    rows = with_chord_ids(merged, dense_ordinal(merged.select("id"), "id"))
    return rows.select("id", "measure", "chord_value", "chord_id", "origin")


def chord_id_collisions(rows_with_ids: DataFrame) -> DataFrame:
    """chord_id values that two or more chord rows receive."""
    return (rows_with_ids.groupBy("chord_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("id")).alias("ids"))
        .where(F.col("n_rows") >= 2))


def key_changes(saved_keys: DataFrame, fresh_keys: DataFrame) -> DataFrame:
    """(id, saved_key, fresh_key, change) for new, gone and changed keys."""
    saved = saved_keys.select("id", F.col("song_key").alias("saved_key"), F.lit(True).alias("_s"))
    fresh = fresh_keys.select("id", F.col("song_key").alias("fresh_key"), F.lit(True).alias("_f"))
    both = saved.join(fresh, "id", "full_outer")
    change = (F.when(F.col("_s").isNull(), "new")
              .when(F.col("_f").isNull(), "gone")
              .when(~F.col("saved_key").eqNullSafe(F.col("fresh_key")), "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("id", "saved_key", "fresh_key", "change"))
