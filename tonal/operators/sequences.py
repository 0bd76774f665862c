"""Order-dependent operators over recordings: positions, runs and sequences.

A recording can hold a large share of all rows, so nothing here sorts a whole
recording inside one task (as ``Window.partitionBy("id")`` would). Instead
rows get a global position from one range-partitioned sort, which splits a
hot recording over many tasks:

1. ``orderBy`` range-partitions and sorts the rows;
2. ``monotonically_increasing_id`` tags each row with (partition, offset);
3. the tagged rows are checkpointed to the shared checkpoint folder, which
   fixes the layout (a lost executor cannot reshuffle it) and cuts lineage;
4. per-partition row counts (one row per partition, so a bounded table)
   give each partition its starting position.

"Next row in the same recording" is then an equi-join on position + 1, and a
run of k rows is a ``groupBy`` of at most k rows per run start. Both shuffle
on near-unique keys, so skew cannot build up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonal.operators.profiles import note_duration
from tonal.session import checkpoint_root

_OFFSET_BITS = 33  # monotonically_increasing_id keeps the row offset in the low 33 bits


def global_positions(df: DataFrame, order_cols: list[str | Column],
                     name: str = "pos") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order.

    ``order_cols`` must order the rows totally (no ties), so that the result
    is deterministic.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _OFFSET_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0))
                            .alias("_start"))
    low = F.col("_mid").bitwiseAND(F.lit((1 << _OFFSET_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, F.col("_start") + low)
            .drop("_mid", "_part", "_start"))


def dense_ordinal(ids: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, ordinal): ordinal = number of distinct ids below it."""
    distinct_ids = ids.select(id_col).distinct()
    return global_positions(distinct_ids, [id_col], "ordinal").select(id_col, "ordinal")


def leading_share(df: DataFrame, group_col: str, order_cols: list[str],
                  divisor: int = 4) -> DataFrame:
    """Keep the first floor(n / divisor) rows of each group in the given order."""
    positioned = global_positions(df, [group_col, *order_cols], "_gpos")
    bounds = positioned.groupBy(group_col).agg(F.min("_gpos").alias("_first"),
                                               F.count(F.lit(1)).alias("_n"))
    return (positioned.join(bounds, group_col)
            .where(F.col("_gpos") - F.col("_first") < F.floor(F.col("_n") / divisor))
            .drop("_gpos", "_first", "_n"))


def keep_leading_ids(rows: DataFrame, notes: DataFrame, blocks: int = 4) -> DataFrame:
    """Rows of the first floor(blocks * N / 4) recordings by ascending id.

    N counts the recordings with note rows. Any ``blocks`` other than 1, 2 or
    3 keeps every recording.
    """
    if blocks not in (1, 2, 3):
        return rows
    ordinals = dense_ordinal(notes.select("id"), "id")
    n = ordinals.count()
    kept = ordinals.where(F.col("ordinal") < (blocks * n) // 4).select("id")
    return rows.join(kept, "id", "left_semi")


def positioned_chords(chords: DataFrame) -> DataFrame:
    """Chord rows with their global position in (id, measure) order."""
    return global_positions(chords, ["id", "measure"], "_gpos")


def chord_transitions(chords: DataFrame) -> DataFrame:
    """(from_chord, to_chord, n) over consecutive chord rows of each recording."""
    pos = positioned_chords(chords).select("id", "_gpos", "chord_value")
    nxt = pos.select(F.col("id").alias("_nid"), (F.col("_gpos") - 1).alias("_gpos"),
                     F.col("chord_value").alias("to_chord"))
    pairs = pos.join(nxt, "_gpos").where(F.col("id") == F.col("_nid"))
    return (pairs.groupBy(F.col("chord_value").alias("from_chord"), "to_chord")
            .agg(F.count(F.lit(1)).alias("n")))


def chord_runs(chords: DataFrame, k: int) -> DataFrame:
    """(id, start_measure, end_measure, progression) for every run of k rows.

    Each row is sent to the k runs it can belong to, keyed by run start; a
    run is complete when its group holds k rows of one recording.
    """
    pos = positioned_chords(chords)
    fanned = pos.select("id", "measure", "chord_value",
                        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_j"),
                        "_gpos").withColumn("_start", F.col("_gpos") - F.col("_j"))
    runs = (fanned.groupBy("id", "_start").agg(
        F.array_sort(F.collect_list(F.struct("_j", "measure", "chord_value"))).alias("_run"))
        .where(F.size("_run") == k))
    return runs.select(
        "id",
        F.col("_run")[0]["measure"].alias("start_measure"),
        F.col("_run")[k - 1]["measure"].alias("end_measure"),
        F.array_join(F.transform("_run", lambda x: F.coalesce(x["chord_value"], F.lit(""))),
                     " ").alias("progression"))


def top_progressions(chords: DataFrame, k: int = 4, top: int = 20) -> DataFrame:
    """The ``top`` most frequent runs of k chords; ties by progression text."""
    counts = chord_runs(chords, k).groupBy("progression").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.orderBy(F.col("n").desc(), F.col("progression").asc()).limit(top)
    w = Window.orderBy(F.col("n").desc(), F.col("progression").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "progression", "n")


def find_progression(chords: DataFrame, names: list[str]) -> DataFrame:
    """(id, start_measure, end_measure) of each run of rows matching ``names``.

    Only rows whose chord is one of the names are sent on, each to the run
    starts where its name fits.
    """
    k = len(names)
    if k == 0:
        return chords.sparkSession.createDataFrame(
            [], "id bigint, start_measure int, end_measure int")
    pos = positioned_chords(chords)
    slots = F.filter(F.sequence(F.lit(0), F.lit(k - 1)),
                     lambda j: F.array(*[F.lit(n) for n in names])[j] == F.col("chord_value"))
    fanned = (pos.where(F.col("chord_value").isin(names))
              .select("id", "measure", "_gpos", F.explode(slots).alias("_j"))
              .withColumn("_start", F.col("_gpos") - F.col("_j")))
    runs = fanned.groupBy("id", "_start").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("measure").alias("start_measure"),
        F.max("measure").alias("end_measure"))
    return runs.where(F.col("_n") == k).select("id", "start_measure", "end_measure")


def chord_sequence(chords: DataFrame) -> DataFrame:
    """(id, sequence): chord names in measure order joined by single spaces.

    One row per recording holds one entry per chord row (one per measure),
    far fewer than its notes.
    """
    return (chords.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("measure", "chord_value"))).alias("_s"))
        .select("id", F.array_join(
            F.transform("_s", lambda x: F.coalesce(x["chord_value"], F.lit(""))),
            " ").alias("sequence")))


def with_chord_list(keys: DataFrame, chords: DataFrame) -> DataFrame:
    """(id, song_key, chords): keys with their chords sorted by measure."""
    lists = chords.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("measure", "chord_value", "score")))
        .alias("chords"))
    empty = F.array().cast("array<struct<measure:int,chord_value:string,score:bigint>>")
    return (keys.join(lists, "id", "left")
            .select("id", "song_key", F.coalesce("chords", empty).alias("chords")))


def measure_density(notes: DataFrame) -> DataFrame:
    """Notes and sounding time of every measure, and how many empty ones lie before it."""
    weighted = F.when(F.col("note_id").isNotNull() & note_duration().isNotNull(), 1)
    measures = notes.where("measure is not null").groupBy("id", "measure").agg(
        F.count("*").alias("n_notes"), F.count(weighted).alias("n_weighted"), F.sum(note_duration()).alias("total_duration"))
    placed = global_positions(measures, ["id", "measure"], "_at")
    before = placed.select("id", (F.col("_at") + 1).alias("_at"), F.col("measure").alias("_before"))
    return placed.join(before, ["id", "_at"], "left").select(
        "id", "measure", "n_notes", "n_weighted", "total_duration",
        (F.col("measure") - F.coalesce("_before", F.lit(-1)) - 1).alias("n_empty_before"))
