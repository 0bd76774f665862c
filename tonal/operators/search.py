"""Searches over the serving tables, and replaying the search log.

Searches match exactly: case, spaces and Unicode form matter and no pattern
matching is done. The single text '*' returns every row. Each search is a
filter (pushed into the scan when the table is read from Parquet) plus at
most one join on id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonal.functions.parsing import is_digits
from tonal.functions.text import full_title
from tonal.operators.sequences import find_progression, global_positions, positioned_chords

ALL = "*"
RESULT_COLUMNS = ["id", "composition", "movement", "composer", "ensemble", "seconds", "song_key"]
CATALOG_FIELDS = ["composer", "composition", "movement"]
#: Stretches of one repeated chord by which a progression is looked up at once.
PIECE = 8
#: Stretches of one recording that a task orders in one go.
BLOCK_STRETCHES = 1 << 12
#: Numbers by which chord names that no search asks for are left out early.
NAME_HASHES = 1 << 13


def _match(df: DataFrame, column, text: str) -> DataFrame:
    if text == ALL:
        return df
    return df.where(column == F.lit(text))


def search_by_key(keys_table: DataFrame, text: str = "") -> DataFrame:
    return _match(keys_table, F.col("song_key"), text).select("id", "song_key")


def search_by_chord(chords_table: DataFrame, text: str = "") -> DataFrame:
    """One row per matching chord row; repeated rows stay."""
    return _match(chords_table, F.col("chord_value"), text).select("id", "chord_value")


def search_by_composer(metadata: DataFrame, keys_table: DataFrame, text: str = "") -> DataFrame:
    """A composer's recordings with their keys; recordings without a key drop out."""
    hits = _match(metadata, F.col("composer"), text)
    return hits.join(keys_table.select("id", "song_key"), "id").select(*RESULT_COLUMNS)


def search_by_title(metadata: DataFrame, keys_table: DataFrame, text: str = "") -> DataFrame:
    """Recordings whose 'composition movement' equals the text, with their keys."""
    hits = _match(metadata, full_title(F.col("composition"), F.col("movement")), text)
    return hits.join(keys_table.select("id", "song_key"), "id").select(*RESULT_COLUMNS)


def composer_titles(metadata: DataFrame, text: str = "") -> DataFrame:
    """Every title of a composer, with or without a key."""
    hits = _match(metadata, F.col("composer"), text)
    return hits.select("id", full_title(F.col("composition"), F.col("movement")).alias("title"))


def progression_names(text: str | None) -> list[str]:
    """Chord names of a progression text: split on single spaces, empties dropped."""
    return [name for name in (text or "").split(" ") if name]


def search_by_progression(chords_table: DataFrame, text: str = "") -> DataFrame:
    """(id, start_measure, end_measure) of each run matching the progression."""
    return find_progression(chords_table.select("id", "measure", "chord_value"),
                            progression_names(text))


def chord_text(chords_table: DataFrame) -> DataFrame:
    """(id, chords): chord names in measure order, null names as ''."""
    rows = chords_table.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("measure", "chord_value"))).alias("_s"))
    return rows.select("id", F.array_join(
        F.transform("_s", lambda x: F.coalesce(x["chord_value"], F.lit(""))), " ").alias("chords"))


def recording_details(metadata: DataFrame, keys_table: DataFrame, chords_table: DataFrame,
                      text: str = "") -> DataFrame:
    """Title search plus each recording's chord sequence (null without chords)."""
    hits = search_by_title(metadata, keys_table, text)
    return hits.join(chord_text(chords_table), "id", "left")


def with_catalog_fields(hits: DataFrame, metadata: DataFrame) -> DataFrame:
    """Attach composer, composition and movement; null without a catalog row."""
    return hits.join(metadata.select("id", *CATALOG_FIELDS), "id", "left")


def result_lines(kind: str, hits: DataFrame) -> DataFrame:
    """(id, line): the plain text a search page shows for each hit."""
    if kind in ("key", "chord"):
        label = "song_key" if kind == "key" else "chord_value"
        return hits.select("id", F.concat(F.col("id").cast("string"), F.lit(" "),
                                          F.coalesce(F.col(label), F.lit(""))).alias("line"))

    def field(name):
        return F.coalesce(F.col(name).cast("string"), F.lit(""))
    line = F.concat(F.lit("Composition: "), field("composition"),
                    F.lit("\nMovement: "), field("movement"),
                    F.lit("\nComposer: "), field("composer"),
                    F.lit("\nEnsemble: "), field("ensemble"),
                    F.lit("\nLength: "), field("seconds"), F.lit(" seconds"),
                    F.lit("\nKey: "), field("song_key"))
    return hits.select("id", line.alias("line"))


def replay_search_log(requests: DataFrame, metadata: DataFrame, keys_table: DataFrame,
                      chords_table: DataFrame) -> DataFrame:
    """(request_id, search_kind, n_hits) for every logged request.

    Instead of running one search per request, each search kind counts its
    hits per distinct value once (a group-by over the serving table) and the
    requests join those counts on their text. '*' takes the table's total.
    Chord texts holding a space are progressions; see
    ``progression_hit_counts``.
    """
    reqs = requests.select("request_id", "search_kind",
                           F.coalesce(F.col("query_text"), F.lit("")).alias("text"))
    titled = metadata.select("id", full_title(F.col("composition"), F.col("movement")).alias("value"))
    keyed_meta = metadata.select("id", F.col("composer").alias("value"))
    keyed = keys_table.select("id")
    per_kind = {
        "key": keys_table.select(F.col("song_key").alias("value")),
        "chord": chords_table.select(F.col("chord_value").alias("value")),
        "composer": keyed_meta.join(keyed, "id").select("value"),
        "title": titled.join(keyed, "id").select("value"),
    }
    counts = None
    for kind, values in per_kind.items():
        by_value = values.where(F.col("value").isNotNull()).groupBy("value").agg(
            F.count(F.lit(1)).alias("n"))
        total = values.agg(F.count(F.lit(1)).alias("n")).select(F.lit(ALL).alias("value"), "n")
        kind_counts = by_value.where(F.col("value") != ALL).unionByName(total) \
            .withColumn("search_kind", F.lit(kind))
        counts = kind_counts if counts is None else counts.unionByName(kind_counts)
    is_progression = (F.col("search_kind") == "chord") & F.col("text").contains(" ")
    simple = (reqs.where(~is_progression)
              .join(counts.withColumnRenamed("value", "text"), ["search_kind", "text"], "left")
              .select("request_id", "search_kind", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_hits")))
    progressions = reqs.where(is_progression)
    prog_counts = progression_hit_counts(progressions.select("text").distinct(), chords_table)
    prog = (progressions.join(prog_counts, "text", "left")
            .select("request_id", "search_kind", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_hits")))
    return simple.unionByName(prog)


def equal_stretches(placed_chords: DataFrame) -> DataFrame:
    """(id, at, chord_value, n): the stretches of one repeated chord, numbered in the order of ``_gpos``."""
    rows = placed_chords.select("id", "_gpos", "chord_value")
    before = rows.select((F.col("_gpos") + 1).alias("_gpos"), F.col("id").alias("_id"), F.col("chord_value").alias("_value"))
    goes_on = F.col("id").eqNullSafe(F.col("_id")) & F.col("chord_value").eqNullSafe(F.col("_value"))
    begun = global_positions(rows.join(before, "_gpos", "left").where(~goes_on).drop("_id", "_value"), ["_gpos"], "at")
    following = begun.select((F.col("at") - 1).alias("at"), F.col("_gpos").alias("_end"))
    last = rows.agg((F.max("_gpos") + 1).alias("_last"))
    return begun.join(following, "at", "left").crossJoin(F.broadcast(last)).select(
        "id", "at", "chord_value", (F.coalesce("_end", "_last") - F.col("_gpos")).alias("n"))


def _next_stretches(stretches: DataFrame) -> DataFrame:
    """(id, at, ahead): each stretch with those after it in the recording, ``PIECE`` in all.

    A long recording is cut into blocks; the first stretches of a block also go to the block before it.
    """
    block = lambda at: F.floor(at / BLOCK_STRETCHES)
    dealt = stretches.withColumn("_block", F.explode(F.array_distinct(
        F.array(block(F.col("at")), block(F.col("at") - (PIECE - 1))))))
    ahead = Window.partitionBy("id", "_block").orderBy("at").rowsBetween(0, PIECE - 1)
    return (dealt.withColumn("ahead", F.collect_list(F.struct("chord_value", "n")).over(ahead))
            .where(F.col("_block") == block(F.col("at"))).select("id", "at", "ahead"))


def _heads(rows: DataFrame, stretches: Column, size: Column) -> DataFrame:
    """Add what the first ``size`` stretches must agree on, and the lengths of the first and last of them."""
    return rows.withColumns({
        "names": F.slice(stretches["chord_value"], 1, size), "inner": F.slice(stretches["n"], 2, F.greatest(size - 2, F.lit(0))),
        "first": F.get(stretches, F.lit(0))["n"], "last": F.get(stretches, size - 1)["n"]})


def progression_hits(texts: DataFrame, placed_chords: DataFrame) -> DataFrame:
    """(text, id, n): how often each progression text occurs in each recording, for chord rows placed by ``_gpos``.

    Texts and recordings are compared by their stretches of one repeated
    chord. A progression of one chord fits several times into a longer
    stretch. Any other fits where the inner stretches are equally long and the
    outer ones long enough. So each place in a recording is looked up once for
    each number of stretches, however many texts there are, and only places
    whose chord names may be asked for are counted. Progressions of
    more than ``PIECE`` stretches are found by their first ones, and the rest
    is looked up by position.
    """
    names = F.filter(F.split(F.col("text"), " "), lambda x: x != "")
    order = Window.partitionBy("text").orderBy("i")
    wanted = (texts.select("text", F.size(names).alias("k"), F.posexplode(names).alias("i", "chord_value"))
              .withColumn("before", F.lag("chord_value").over(order)).where("before is null or before != chord_value")
              .withColumn("n", (F.coalesce(F.lead("i").over(order), "k") - F.col("i")).cast("bigint"))
              .groupBy("text").agg(F.array_sort(F.collect_list(F.struct("i", "chord_value", "n"))).alias("own"))
              .withColumn("size", F.size("own")))
    stretches = equal_stretches(placed_chords)
    ahead = _next_stretches(stretches)

    short = _heads(wanted.where(F.col("size") <= PIECE), F.col("own"), F.col("size")).select(
        "text", "size", "names", "inner", F.col("first").alias("least_first"), F.col("last").alias("least_last"))
    sizes = F.broadcast(short.select("size").distinct())  # PIECE rows at most
    asked = lambda rows: rows.withColumn("asked", F.pmod(F.xxhash64("names"), F.lit(NAME_HASHES)))
    asked_for = F.broadcast(asked(short).select("size", "asked").distinct())  # PIECE * NAME_HASHES rows at most
    places = (asked(_heads(ahead.join(sizes, F.size("ahead") >= F.col("size")), F.col("ahead"), F.col("size")))
              .join(asked_for, ["size", "asked"], "left_semi")
              .groupBy("id", "names", "inner", "first", "last").agg(F.count("*").alias("places")))
    fitting = F.when(F.col("size") == 1, F.col("first") - F.col("least_first") + 1).otherwise(1)
    found = (places.join(short, ["names", "inner"]).where("first >= least_first and last >= least_last")
             .groupBy("text", "id").agg(F.sum(F.col("places") * fitting).alias("n")))

    long = _heads(wanted.where(F.col("size") > PIECE), F.col("own"), F.lit(PIECE)).withColumnRenamed("first", "least_first")
    begun = (_heads(ahead.where(F.size("ahead") == PIECE), F.col("ahead"), F.lit(PIECE)).drop("ahead")
             .join(long, ["names", "inner", "last"]).where("first >= least_first"))
    rest = (begun.select("text", "id", "at", "size", F.posexplode("own").alias("k", "x")).where(F.col("k") >= PIECE)
            .select("text", "id", F.col("at").alias("start"), "size", "k", (F.col("at") + F.col("k")).alias("at"),
                    "x.chord_value", F.col("x.n").alias("least")))
    whole = (rest.join(stretches, ["id", "at", "chord_value"]).where("n = least or (k = size - 1 and n > least)")
             .groupBy("text", "id", "start", "size").agg(F.count("*").alias("same")).where(F.col("same") == F.col("size") - PIECE))
    return found.unionByName(whole.groupBy("text", "id").agg(F.count("*").alias("n")))


def progression_hit_counts(texts: DataFrame, chords_table: DataFrame) -> DataFrame:
    """(text, n): matches of each progression text in the chords table."""
    placed = positioned_chords(chords_table.select("id", "measure", "chord_value"))
    matched = progression_hits(texts, placed).groupBy("text").agg(F.sum("n").alias("n"))
    return texts.join(matched, "text", "left").select(
        "text", F.coalesce("n", F.lit(0)).alias("n"))


def result_pages(requests: DataFrame, metadata: DataFrame, saved_keys: DataFrame, saved_chords: DataFrame) -> DataFrame:
    """(search_kind, query_text, id, n_hits): what every searched text finds in the saved tables.

    All texts are answered at once: the tables are counted by value and id, and
    the texts pick their values. ``n_hits`` counts an id's rows, or its runs for
    a chord progression. Composers and titles count if the id has a saved key.
    """
    texts = requests.select("search_kind", F.coalesce("query_text", F.lit("")).alias("query_text")).distinct()
    keyed = metadata.join(saved_keys.select("id"), "id", "left_semi")
    chords = saved_chords.where(F.col("id").isNotNull() & is_digits(F.col("measure")))
    values = {"key": saved_keys.select("id", F.col("song_key").alias("query_text")),
              "chord": chords.select("id", F.col("chord_value").alias("query_text")),
              "composer": keyed.select("id", F.col("composer").alias("query_text")),
              "title": keyed.select("id", full_title(F.col("composition"), F.col("movement")).alias("query_text"))}
    counts = None
    for kind, rows in values.items():
        rows = rows.withColumn("search_kind", F.lit(kind))
        counts = rows if counts is None else counts.unionByName(rows)
    counts = counts.groupBy("search_kind", "query_text", "id").agg(F.count("*").alias("n_hits"))
    every = counts.groupBy("search_kind", "id").agg(F.sum("n_hits").alias("n_hits")).withColumn("query_text", F.lit(ALL))
    is_progression = (F.col("search_kind") == "chord") & F.col("query_text").contains(" ")
    found = texts.where(~is_progression).join(counts.where(F.col("query_text") != ALL).unionByName(every),
                                              ["search_kind", "query_text"])
    order = F.col("measure").cast("decimal(38,0)")
    placed = global_positions(chords, ["id", order, "chord_id"], "_gpos")
    runs = progression_hits(texts.where(is_progression).select(F.col("query_text").alias("text")), placed)
    of_runs = runs.select(F.lit("chord").alias("search_kind"), F.col("text").alias("query_text"), "id", F.col("n").alias("n_hits"))
    return found.select("search_kind", "query_text", "id", "n_hits").union(of_runs)
