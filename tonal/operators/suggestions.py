"""Help for searchers: corrections of texts that match nothing, and related searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.functions.text import composer_key, full_title, search_text, text_words
from tonal.functions.theory import PITCH_NAMES, chord_vocabulary
from tonal.operators.ranking import top_k_per_group
from tonal.session import checkpoint_root, ship_library

MOST_EDITS = 2
#: Different searches beyond which a session's pairs aren't listed one by one.
BUSY_SESSION = 1000
#: Search texts, and recordings, that are matched by their words in one task.
SEARCHES_TOGETHER = 20_000
RECORDINGS_TOGETHER = 50_000


def existing_texts(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """(search_kind, text): every text that a search of its kind can find."""
    keys = [("key", f"{name} {mode}") for name in PITCH_NAMES for mode in ("Major", "Minor")]
    chords = [("chord", chord.name) for chord in chord_vocabulary()]
    composers = catalog.select(F.lit("composer"), "composer")
    titles = catalog.select(F.lit("title"), full_title(F.col("composition"), F.col("movement")))
    return (spark.createDataFrame(keys + chords, "search_kind string, text string").union(composers).union(titles)
            .where(F.col("text").rlike(r"\S")).distinct())


def _part_start(length: Column, part: Column) -> Column:
    return F.floor(part * length / (MOST_EDITS + 1)).cast("int")


def _parts(text: Column) -> Column:
    """The (length, part, piece) under which a text is listed: it is cut into one part more than edits are allowed."""
    length = F.length(text)
    return F.transform(F.sequence(F.lit(0), F.lit(MOST_EDITS)), lambda i: F.struct(
        length.alias("length"), i.alias("part"),
        F.substring(text, _part_start(length, i) + 1, _part_start(length, i + 1) - _part_start(length, i)).alias("piece")))


def _probes(text: Column) -> Column:
    """The listings that any text within ``MOST_EDITS`` has one of.

    So few edits leave one part of the other text as it is, moved by no more
    places than there are edits.
    """
    own = F.length(text)

    def pieces(length: Column, i: Column) -> Column:
        start, size = _part_start(length, i), _part_start(length, i + 1) - _part_start(length, i)
        moves = F.filter(F.sequence(start - MOST_EDITS, start + MOST_EDITS), lambda p: (p >= 0) & (p + size <= own))
        return F.transform(moves, lambda p: F.struct(length.alias("length"), i.alias("part"),
                                                     F.substring(text, p + 1, size).alias("piece")))

    lengths = F.sequence(F.greatest(own - MOST_EDITS, F.lit(1)), own + MOST_EDITS)
    parts = F.sequence(F.lit(0), F.lit(MOST_EDITS))
    return F.array_distinct(F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(parts, lambda i: pieces(n, i))))))


def similar_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """(search_kind, plain, known, distance): pairs of texts of one kind within ``MOST_EDITS`` edits.

    Both inputs hold distinct (search_kind, plain). Known texts are listed by
    their parts, so only texts with a part in common are compared.
    """
    listed = known.select("search_kind", F.col("plain").alias("known"), F.inline(_parts(F.col("plain"))))
    asked = texts.select("search_kind", "plain", F.inline(_probes(F.col("plain"))))
    pairs = asked.join(listed, ["search_kind", "length", "part", "piece"]).select("search_kind", "plain", "known").distinct()
    return pairs.withColumn("distance", F.levenshtein("plain", "known", MOST_EDITS)).where("distance >= 0")


def suggest_corrections(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """(search_kind, query_text, suggestion, distance, n_requests): the nearest existing text of each failed search.

    Texts are compared by their plain forms (NFC, lower case, single spaces).
    Among equally near ones the nearest as written wins, then the first in
    code-point order. Chord progressions, '*' and blank texts aren't corrected.
    """
    # Chord names hold no spaces, so a chord text with one inside is a progression.
    failed = (requests.where("query_text != '*'").groupBy("search_kind", "query_text")
              .agg(F.count_distinct("request_id").alias("n_requests"))
              .join(existing.withColumnRenamed("text", "query_text"), ["search_kind", "query_text"], "left_anti")
              .withColumn("plain", composer_key(F.col("query_text")))
              .where((F.col("plain") != "") & ((F.col("search_kind") != "chord") | ~F.col("plain").contains(" "))))
    known = existing.withColumn("known", composer_key(F.col("text")))
    near = similar_texts(failed.select("search_kind", "plain").distinct(),
                         known.select("search_kind", F.col("known").alias("plain")).distinct())
    choice = F.struct("distance", F.levenshtein("query_text", "text").alias("as_written"), "text")
    return (failed.join(near, ["search_kind", "plain"]).join(known, ["search_kind", "known"])
            .groupBy("search_kind", "query_text", "n_requests").agg(F.min(choice).alias("best"))
            .select("search_kind", "query_text", F.col("best.text").alias("suggestion"), "best.distance", "n_requests"))


def related_searches(requests: DataFrame, top: int = 5, busy: int = BUSY_SESSION) -> DataFrame:
    """(search_kind, query_text, rank, other_kind, other_text, n_sessions): what the same sessions searched as well.

    Sessions with more than ``busy`` different searches, such as those of
    robots, would make a pair of every two. Searches made by the same busy
    sessions share all of these, so they form classes. Only the first few of a
    class can be among the top, and pairs of classes are counted instead.
    """
    search = F.struct(F.col("search_kind").alias("kind"), search_text(F.col("query_text")).alias("text"))
    made = requests.select("session", search.alias("a")).where("a.text != ''").distinct()
    sizes = made.groupBy("session").agg((F.count("*") > busy).alias("is_busy"))
    made = made.join(sizes, "session")
    plain = made.where("not is_busy")
    pairs = (plain.join(plain.select("session", F.col("a").alias("b")), "session").where("a != b")
             .groupBy("a", "b").agg(F.count("*").alias("n")))

    classes = made.where("is_busy").groupBy("a").agg(F.array_sort(F.collect_list("session")).alias("sessions"))
    first = top_k_per_group(classes, ["sessions"], [F.col("a")], top + 1).select("sessions", F.col("a").alias("b"))
    own = classes.select("sessions").distinct().withColumn("session", F.explode("sessions"))
    other = own.select("session", F.col("sessions").alias("others"))
    shared = own.join(other, "session").groupBy("sessions", "others").agg(F.count("*").alias("n"))
    likely = shared.join(first.withColumnRenamed("sessions", "others"), "others").select("sessions", "b", "n")
    likely = top_k_per_group(likely, ["sessions"], [F.col("n").desc(), F.col("b")], top + 1).select("sessions", "b", "n")
    of_classes = classes.join(likely, "sessions").where("a != b").select("a", "b", "n")

    # A listed pair also counts the busy sessions that made both, so it is never behind its class's count.
    both = F.size(F.array_intersect("sessions", "others"))
    listed = (pairs.join(classes, "a", "left")
              .join(classes.select(F.col("a").alias("b"), F.col("sessions").alias("others")), "b", "left")
              .select("a", "b", (F.col("n") + F.when(F.col("sessions").isNotNull() & F.col("others").isNotNull(), both)
                                 .otherwise(0)).alias("n")))
    found = listed.union(of_classes).groupBy("a", "b").agg(F.max("n").alias("n"))
    ranked = top_k_per_group(found, ["a"], [F.col("n").desc(), F.col("b")], top)
    return ranked.select(F.col("a.kind").alias("search_kind"), F.col("a.text").alias("query_text"), "rank",
                         F.col("b.kind").alias("other_kind"), F.col("b.text").alias("other_text"),
                         F.col("n").alias("n_sessions"))


def _best_matches(searches: pa.Table, recordings: pa.Table, top: int) -> pa.Table:
    """(words, id, score): the ``top`` recordings for each set of words, ties by smaller id."""
    recordings = recordings.sort_by("id")
    ids, n = recordings.column("id").to_numpy(), len(recordings)
    listed = recordings.column("weights").combine_chunks()
    word, weight = listed.flatten().field("word"), listed.flatten().field("weight").to_numpy()
    names = pc.unique(word)
    code = pc.index_in(word, names).to_numpy()
    order = np.argsort(code, kind="stable")
    ends = np.cumsum(np.bincount(code, minlength=len(names)))
    held = np.split(np.repeat(np.arange(n), listed.value_lengths().to_numpy())[order], ends[:-1])
    weights = weight[order][ends - 1]
    words = searches.column("words").combine_chunks()
    asked = pc.fill_null(pc.index_in(words.flatten(), names), -1).to_numpy()
    until = np.cumsum(words.value_lengths().to_numpy())
    later, found = np.arange(n)[::-1], []
    for first, last in zip(np.append(0, until[:-1]), until, strict=True):
        score = np.zeros(n, np.int64)
        for x in asked[first:last]:
            if x >= 0:
                score[held[x]] += weights[x]
        order = score * n + later
        best = np.argpartition(order, n - top)[n - top:] if n > top else np.arange(n)
        best = best[score[best] > 0]
        found.append((best, score[best]))
    best, score = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"words": words.take(pa.array(np.repeat(np.arange(len(words)), [len(x) for x, _ in found]))),
                     "id": ids[best], "score": score})


def search_by_words(texts: DataFrame, catalog: DataFrame, top: int = 10) -> DataFrame:
    """(query_text, rank, id, score): the recordings that share the rarest words with each text.

    A word weighs 1000 * ln(recordings / recordings with the word). Texts with
    the same words are answered once. Words that all recordings have weigh
    nothing and are left out. Common words would join most recordings with
    most texts, so blocks of both meet instead, and each block of recordings
    returns its ``top`` ones for a text.
    """
    ship_library(texts.sparkSession)
    fields = [F.coalesce(c, F.lit("")) for c in ("composer", "composition", "movement", "catalog_name")]
    n_recordings = catalog.count()
    held = catalog.select("id", F.explode(text_words(F.concat_ws(" ", *fields))).alias("word"))
    share = F.count("*") / F.lit(n_recordings)
    weights = held.groupBy("word").agg(F.round(-1000 * F.log(share)).cast("bigint").alias("weight")).where("weight > 0")
    recordings = held.join(weights, "word").groupBy("id").agg(F.collect_list(F.struct("word", "weight")).alias("weights"))
    checkpoint_root(texts.sparkSession)
    asked = texts.where("query_text is not null").select("query_text").distinct().withColumn(
        "words", F.array_sort(text_words(F.col("query_text")))).checkpoint()
    sets = asked.where(F.size("words") > 0).select("words").distinct()
    slices, blocks = asked.count() // SEARCHES_TOGETHER + 1, n_recordings // RECORDINGS_TOGETHER + 1

    def place(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def matches(some: pa.Table, of: pa.Table) -> pa.Table:
        if len(some) and len(of):
            return _best_matches(some, of, top)
        return pa.schema([("words", pa.list_(pa.string())), ("id", pa.int64()), ("score", pa.int64())]).empty_table()

    placed_sets = sets.select("words", place("words", slices).alias("slice"), every(blocks).alias("block"))
    placed = recordings.select("id", "weights", place("id", blocks).alias("block"), every(slices).alias("slice"))
    scores = (placed_sets.groupBy("slice", "block").cogroup(placed.groupBy("slice", "block"))
              .applyInArrow(matches, "words array<string>, id bigint, score bigint"))
    best = top_k_per_group(scores, ["words"], [F.col("score").desc(), F.col("id")], top, salt_buckets=1)
    return asked.join(best, "words").select("query_text", "rank", "id", "score")
