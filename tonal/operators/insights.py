"""Corpus reports that combine analyses with the catalog and the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonal.functions.text import composer_key, search_text
from tonal.functions.timeutil import utc_date, utc_hour
from tonal.operators.profiles import WEIGHT_COLUMNS
from tonal.operators.ranking import top_k_per_group


def with_composer_key(metadata: DataFrame) -> DataFrame:
    """Catalog rows with a non-null composer and their spelling-insensitive key."""
    return (metadata.where(F.col("composer").isNotNull())
            .withColumn("composer_key", composer_key(F.col("composer"))))


def key_distribution_by_composer(metadata: DataFrame, keys: DataFrame) -> DataFrame:
    return (with_composer_key(metadata).select("id", "composer_key").join(keys, "id")
            .groupBy("composer_key", "song_key").agg(F.count(F.lit(1)).alias("n_recordings")))


def chord_usage_by_key(chords: DataFrame, keys: DataFrame) -> DataFrame:
    """Chord counts within the recordings of each key, with their share.

    The share's denominator is a window over the aggregated rows: at most 24
    keys times the chord vocabulary, whatever the corpus size.
    """
    counts = (chords.join(keys, "id").groupBy("song_key", "chord_value")
              .agg(F.count(F.lit(1)).alias("n_measures")))
    per_key = Window.partitionBy("song_key")
    return counts.withColumn("share", F.col("n_measures") / F.sum("n_measures").over(per_key))


def composer_pitch_profiles(metadata: DataFrame, weights: DataFrame) -> DataFrame:
    """Average pitch-class distribution per composer: summed weights over their total."""
    joined = with_composer_key(metadata).select("id", "composer_key").join(weights, "id")
    sums = joined.groupBy("composer_key").agg(
        *[F.sum(c).alias(c) for c in WEIGHT_COLUMNS], F.count(F.lit(1)).alias("n_recordings"))
    total = sum((F.col(c) for c in WEIGHT_COLUMNS[1:]), F.col(WEIGHT_COLUMNS[0]))
    shares = F.when(total != 0, F.array(*[F.col(c) / total for c in WEIGHT_COLUMNS]))
    return sums.select("composer_key", shares.alias("shares"), "n_recordings")


def minor_share_by_ensemble(metadata: DataFrame, keys: DataFrame) -> DataFrame:
    joined = metadata.where(F.col("ensemble").isNotNull()).select("id", "ensemble").join(keys, "id")
    return (joined.groupBy("ensemble").agg(
        F.count(F.lit(1)).alias("n_recordings"),
        F.count(F.when(F.col("song_key").endswith(" Minor"), 1)).alias("n_minor"))
        .withColumn("minor_share", F.col("n_minor") / F.col("n_recordings")))


def recording_stats(spans: DataFrame, metadata: DataFrame) -> DataFrame:
    return spans.join(metadata.select("id", "seconds", "composer"), "id", "left").select(
        "id", "n_notes", "n_measures", "first_start", "last_end", "span", "seconds", "composer")


def orphan_report(metadata: DataFrame, note_ids: DataFrame) -> DataFrame:
    """Catalogued ids without notes, and note ids without a catalog row."""
    ids = note_ids.select("id").distinct()
    catalogued = metadata.select("id")
    no_notes = catalogued.join(ids, "id", "left_anti").withColumn("problem", F.lit("no_notes"))
    no_catalog = ids.join(catalogued, "id", "left_anti").withColumn("problem", F.lit("no_catalog"))
    return no_notes.unionByName(no_catalog)


def approx_distinct_chords_per_composer(metadata: DataFrame, chords: DataFrame,
                                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct chord names per composer, one pass."""
    joined = with_composer_key(metadata).select("id", "composer_key").join(chords, "id")
    return joined.groupBy("composer_key").agg(
        F.approx_count_distinct("chord_value", rsd).alias("n_chords"),
        F.count(F.lit(1)).alias("n_measures"))


def approx_duration_quantiles(notes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate q50, q90, q99 of note durations per rhythmic value.

    ``percentile_approx`` returns durations that occur in the group, with a
    rank error of at most n / accuracy.
    """
    dur = F.col("end_time") - F.col("start_time")
    q = F.percentile_approx(dur, [0.5, 0.9, 0.99], accuracy)
    return (notes.where(dur.isNotNull()).groupBy("note_value").agg(q.alias("_q"))
            .select("note_value", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                    F.col("_q")[2].alias("q99")))


def approx_distinct_sessions_per_day(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (requests.groupBy(utc_date(F.col("requested_at")).alias("day"))
            .agg(F.approx_count_distinct("session", rsd).alias("n_sessions")))


def search_volume_by_hour(search_log: DataFrame) -> DataFrame:
    return (search_log.groupBy("search_kind", utc_hour(F.col("requested_at")).alias("hour"))
            .agg(F.count_distinct("request_id").alias("n_requests"),
                 F.count_distinct("session").alias("n_sessions")))


def popular_searches(search_log: DataFrame, top: int = 10) -> DataFrame:
    """Top texts per search kind; texts are NFC with outer spaces removed.

    ``search_log`` holds one row per request. Requests are counted by their
    text as typed, so that only distinct texts are normalised.
    """
    typed = search_log.groupBy("search_kind", "query_text").agg(F.count("request_id").alias("n"))
    texts = (typed.withColumn("query_text", search_text(F.col("query_text")))
             .where(F.col("query_text").isNotNull() & (F.col("query_text") != "")))
    counts = texts.groupBy("search_kind", "query_text").agg(F.sum("n").alias("n_requests"))
    ranked = top_k_per_group(counts, ["search_kind"],
                             [F.col("n_requests").desc(), F.col("query_text").asc()], top,
                             salt_by=["query_text"])
    return ranked.select("search_kind", "rank", "query_text", "n_requests")


def top_query_texts(search_log: DataFrame, top: int = 10) -> DataFrame:
    """The most requested raw texts over all kinds (null left out).

    Counting is exact (distinct request ids per text), which meets any
    approximation bound; the final top-k is a bounded sort.
    """
    counts = (search_log.where(F.col("query_text").isNotNull())
              .groupBy("query_text").agg(F.count_distinct("request_id").alias("n_requests")))
    return counts.orderBy(F.col("n_requests").desc(), F.col("query_text").asc()).limit(top)
