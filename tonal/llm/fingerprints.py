"""Fingerprints that tell how much of a document changed between versions.

A document is a set of paragraphs, each known by a 64-bit digest. Its
fingerprint is an invertible Bloom lookup table: every digest is added to one
cell in each of three rows, and a cell holds the number and the exclusive or
of its digests. The tables of two versions subtract cell by cell. What both
hold cancels out, and the rest is recovered by peeling: a cell with a single
digest gives it away, and taking that digest out of its other cells exposes
more.

Cells are rows of a DataFrame, so tables are built, subtracted and peeled by
hash aggregates over all documents at once. Each table has room for all
digests of both versions. The few that can't be peeled are built again, larger
and with other places for their digests, until none is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonal.llm.frames import saved_in_place
from tonal.operators.sequences import global_positions
from tonal.sources.tables import read_table

#: Paragraphs end with their line, and with every sentence.
PARAGRAPH_END = r"[\n ](?:(?<=\n)|(?<=[.!?\u2026\u061F\u06D4\u0964\u1362] ))"
WIDE_STOPS = "\u3002\uFF01\uFF1F"
#: Those of so many characters are cut further, after words that a hash picks: one in WORDS_A_CUT.
LONG_PARAGRAPH = 100
WORDS_A_CUT = 8
#: Scripts without spaces between words are taken character by character.
WORD_END = r"(?<= )|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}])"
#: Only texts with such characters can hold those scripts.
MAYBE_UNSPACED = r"[^\x00-\u0DFF\u2000-\u206F]"
ROWS = 3
#: Cells in each row of a published fingerprint.
ROW_CELLS = 12
#: Steps that leave next to no table of the usual size unpeeled. Each one empties single cells of one row.
PEELING_STEPS = 9
BLOCK_DOCUMENTS = 100


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text. Where one ends depends only on the words there, so an edit leaves the others as they are."""
    def marked(word: Column, space: str = "") -> Column:
        picked = F.pmod(F.xxhash64(F.concat(word, F.lit(space))), F.lit(WORDS_A_CUT)) == 0
        return F.when(picked, F.concat(word, F.lit("\n"))).otherwise(word)

    def cut(long: Column) -> Column:
        unspaced = (F.octet_length(long) > F.length(long)) & long.rlike(MAYBE_UNSPACED)
        return F.split(F.when(unspaced, F.array_join(F.transform(F.split(long, WORD_END), lambda w: marked(w)), ""))
                       .otherwise(F.array_join(F.transform(F.split(long, " "), lambda w: marked(w, " ")), " ")), "\n")

    for stop in WIDE_STOPS:
        text = F.replace(text, F.lit(stop), F.lit(stop + "\n"))
    found = F.transform(F.split(text, PARAGRAPH_END),
                        lambda x: F.when(F.length(x) >= LONG_PARAGRAPH, cut(x)).otherwise(F.array(x)))
    return F.filter(F.transform(F.flatten(found), lambda x: F.trim(x)), lambda x: x != "")


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of the paragraphs of a text."""
    return F.array_distinct(F.transform(paragraphs(text), lambda x: F.xxhash64(x)))


def _place(digest: Column, row: Column, attempt: int, width: Column) -> Column:
    """The cell of a digest in one row of a table: its number there times four, plus the row."""
    return F.pmod(F.xxhash64(digest, row, F.lit(attempt)), width) * 4 + row


def _row(place: Column) -> Column:
    return place.bitwiseAND(F.lit(3))


def _summed(cells: DataFrame, keys: list[str]) -> DataFrame:
    """One row per cell, from any number of additions to it."""
    return cells.groupBy(*keys, "place").agg(
        F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("proof").alias("proof"))


def lookup_cells(digests: DataFrame, keys: list[str], attempt: int = 0) -> DataFrame:
    """The cells (keys, place, n, digest, proof) of one lookup table per key.

    ``digests`` has the keys, the ``width`` of the table's rows, a ``digest``
    and ``n``: 1 to add it, -1 to subtract it.
    """
    rows = F.explode(F.array(*(F.lit(r) for r in range(ROWS)))).alias("row")
    return _summed(digests.select("*", F.xxhash64("digest").alias("proof"), rows)
                   .withColumn("place", _place(F.col("digest"), F.col("row"), attempt, F.col("width"))), keys)


def peeled(cells: DataFrame, keys: list[str], attempt: int, each: bool) -> DataFrame:
    """Subtracted cells after PEELING_STEPS. ``keys`` must hold ``width``.

    Digests taken out are in row ROWS: one by one with ``each``, in ``digest``,
    with ``n`` telling which version held them, or else only their number. A
    table has been peeled if nothing is left in its other rows.
    """
    filled = (F.col("n") != 0) | (F.col("digest") != 0)
    for step in range(PEELING_STEPS):
        # In one row a digest has one cell, so no step takes it out twice.
        single = ((_row(F.col("place")) == step % ROWS) & (F.abs("n") == 1) & (F.xxhash64("digest") == F.col("proof")))
        others = [F.lit(r) for r in range(ROWS + 1) if r != step % ROWS]
        to = F.explode(F.when(single, F.array(*others)).otherwise(F.array(F.lit(-1)))).alias("to")
        out = F.col("to") == ROWS
        # Places of single digests are kept apart by the digest itself.
        found = F.shiftleft("digest", 2).bitwiseOR(F.lit(ROWS)) if each else F.lit(ROWS).cast("long")
        kept = lambda name: F.col(name) if each else F.when(out, F.lit(0)).otherwise(F.col(name))
        cells = _summed(cells.where(filled).select("*", to).select(
            *keys, F.when(out, found).when(F.col("to") < 0, F.col("place"))
            .otherwise(_place(F.col("digest"), F.col("to"), attempt, F.col("width"))).alias("place"),
            F.when(out, F.col("n") if each else F.abs("n")).when(F.col("to") < 0, F.col("n")).otherwise(-F.col("n")).alias("n"),
            kept("digest").alias("digest"), kept("proof").alias("proof")), keys)
    return cells.where(filled)


def differences(pairs: DataFrame, keys: list[str], each: bool = False) -> DataFrame:
    """What only one of two sets of digests holds, recovered from their lookup tables.

    ``pairs`` has unique, non-null keys and the arrays ``a`` and ``b`` of
    distinct digests, and is read again for tables that have to grow. Returns
    the keys and ``n_different``; with ``each`` also the arrays ``only_a`` and
    ``only_b``. Pairs of equal sets have no row.
    """
    done, attempt, rest = None, 0, pairs
    while True:
        room = ((F.size("a") + F.size("b")) * (1 << attempt) + 2).cast("long")
        held = rest.select(*keys, room.alias("width"), F.size("a").alias("size"), F.posexplode(F.concat("a", "b")))
        digests = held.select(*keys, "width", F.col("col").alias("digest"),
                              F.when(F.col("pos") < F.col("size"), 1).otherwise(-1).cast("long").alias("n"))
        wide = [*keys, "width"]
        left = peeled(lookup_cells(digests, wide, attempt), wide, attempt, each)
        out = _row(F.col("place")) == ROWS
        sides = [F.collect_list(F.when(out & (F.col("n") == n), F.col("digest"))).alias(name)
                 for name, n in (("only_a", 1), ("only_b", -1))] if each else []
        found = saved_in_place(left.groupBy(*keys).agg(
            F.sum(F.when(out, F.abs("n")).otherwise(0)).alias("n_different"), *sides, F.max(~out).alias("_stuck")))
        whole = found.where("not _stuck").drop("_stuck")
        done = whole if done is None else done.unionByName(whole)
        stuck = found.where("_stuck").select(*keys)
        if stuck.isEmpty():
            return done
        rest, attempt = pairs.join(stuck, keys, "left_semi"), attempt + 1


def fingerprints(docs: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """The keys and, under the same names, the lookup tables of some arrays of digests as text.

    The cells are given row by row, each by nine bytes: the number of its
    digests modulo 256 and their exclusive or. A row of ``docs`` without any
    digest has none.
    """
    size = ROWS * ROW_CELLS
    each = docs.select(*keys, F.explode(F.array(*(F.struct(F.lit(i).alias("version"), F.col(name).alias("digests"))
                                                  for i, name in enumerate(names)))).alias("x"))
    held = each.select(*keys, "x.version", F.explode("x.digests").alias("digest")).select(
        "*", F.lit(ROW_CELLS).alias("width"), F.lit(1).cast("long").alias("n"))
    at = (F.col("version") * size + _row(F.col("place")) * ROW_CELLS + F.shiftright("place", 2)).cast("int")
    value = F.concat(F.lpad(F.hex(F.pmod("n", F.lit(256))), 2, "0"), F.lpad(F.hex("digest"), 16, "0"))
    cells = lookup_cells(held, [*keys, "version"]).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(at, value))).alias("cells"))
    return cells.select(*keys, *(F.base64(F.unhex(F.array_join(F.transform(
        F.sequence(F.lit(i * size), F.lit(i * size + size - 1)),
        lambda at: F.coalesce(F.col("cells")[at], F.lit("0" * 18))), ""))).alias(name) for i, name in enumerate(names)))


def with_next_digests(docs: DataFrame) -> DataFrame:
    """(block, nr, doc_id, text, own, next_text, next): each text and that of the next doc_id, with their digests.

    The last text is followed by the first. Documents are dealt into blocks
    of neighbouring ids, so texts move once; only the first one of each block
    is also sent to the block before it.
    """
    block = F.coalesce(F.floor(F.col("doc_id") / BLOCK_DOCUMENTS), F.lit(-(1 << 62)))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), block.alias("block"))
    places = global_positions(placed.select("block").distinct(), ["block"], "place").select("block", "place")
    count = places.count()
    before = places.join(places.select((F.pmod(F.col("place") + 1, F.lit(max(count, 1)))).alias("place"),
                                       F.col("block").alias("before")), "place").select("block", "before")
    order = Window.partitionBy("block").orderBy("doc_id", F.xxhash64("text"))
    rows = placed.withColumn("next_text", F.lead("text").over(order)).withColumn("nr", F.row_number().over(order))
    firsts = rows.where("nr = 1").join(before, "block").select("before", F.col("text").alias("first_text"))
    rows = rows.withColumn("own", paragraph_digests(F.col("text"))).withColumn("next", F.lead("own").over(order))
    joined = rows.join(firsts, (F.col("block") == F.col("before")) & F.col("next_text").isNull(), "left")
    return joined.select("block", "nr", "doc_id", "text", "own", F.coalesce("next_text", "first_text").alias("next_text"),
                         F.coalesce("next", paragraph_digests(F.col("first_text"))).alias("next"))


def revision_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are.

    The edited text has the last half of its characters replaced by the first
    as many of the next document. ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. Null texts count as empty, and repeated rows are taken
    one by one. Equal texts have equal fingerprints; that of a text without a
    paragraph is empty, and two such texts have a likeness of 1. An empty table
    returns no rows.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    keys = ["block", "nr"]
    rows = saved_in_place(with_next_digests(docs).select(
        *keys, "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"), "own", paragraph_digests(edited).alias("edited"), "next"))
    pair = lambda i, other: F.struct(F.lit(i).alias("other"), F.col("own").alias("a"), F.col(other).alias("b"))
    different = differences(rows.select(*keys, F.explode(F.array(pair(0, "edited"), pair(1, "next"))).alias("x"))
                            .select(*keys, "x.*"), [*keys, "other"])
    count = lambda i, other: F.sum(F.when(F.col("other") == i, F.col("n_different"))).alias(f"{other}_different")
    tables = fingerprints(rows, keys, ["own", "edited"]).toDF(*keys, "fingerprint", "edited_fingerprint")

    def likeness(other: str) -> Column:
        both, found = F.col("n_own") + F.col(f"n_{other}"), F.coalesce(f"{other}_different", F.lit(0))
        return F.when(both == 0, 1.0).otherwise((both - found) / (both + found)).alias(f"near_{other}")

    sizes = (F.size(name).alias(f"n_{name}") for name in ("own", "edited", "next"))
    return (rows.select(*keys, "doc_id", "n_chars", "edited_sha256", *sizes)
            .join(different.groupBy(*keys).agg(count(0, "edited"), count(1, "next")), keys, "left").join(tables, keys, "left")
            .select("doc_id", "n_chars", "edited_sha256", F.coalesce("fingerprint", F.lit("")).alias("fingerprint"),
                    F.coalesce("edited_fingerprint", F.lit("")).alias("edited_fingerprint"),
                    likeness("edited"), likeness("next")))


def document_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the documents table and of half-replaced versions of its texts."""
    return revision_fingerprints(read_table(spark, tables_dir, "documents"))
