"""Line-first cleaning of documents, in DataFrame functions only.

Every line is judged by itself: its punctuation, whether it is navigation,
and whether it is boilerplate. Lines that fail are taken out, and a document
that loses too much of its text this way is rejected. So a good article keeps
its text when only a menu or a licence line clings to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.sources.tables import read_table

WORDS = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5
#: Share of its words that a document may lose with its failed lines.
MOST_LOST = 0.5

#: Lines that come with a page or a file rather than with its text.
BOILERPLATE = (r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookies?|subscribe|newsletter"
               r"|sign (in|up)|log ?in|copyright|licen[cs]ed? under|released under|permission is hereby granted"
               r"|click here|read more|share (this|on)|powered by)\b")
#: Of lines with at least this many words, those made of other words than text fail.
SHORT_LINE = 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def line_fails(line: Column) -> Column:
    """Whether a line, given by its trimmed text, breaks a rule.

    * Punctuation: over a third of the words carry two or more signs in a
      row, as in ``word!!`` or ``word$$$``.
    * Navigation: words or short phrases separated by bars, bullets or
      angle brackets.
    * Boilerplate: a line of up to 30 words with a phrase of BOILERPLATE.
    """
    words = F.size(F.split(line, " "))
    noisy = F.regexp_count(line, F.lit(r"[#*$%&!?=~^+<>{}\[\]\\]{2,}"))
    bars = F.regexp_count(line, F.lit(r" [|>»•·] "))
    return ((noisy * 3 > words) | ((bars >= 2) & (bars * 6 > words))
            | ((words <= 30) & line.rlike(BOILERPLATE)))


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW_WORDS words that occurs twice or more in the array.

    Windows are told apart by 64-bit hashes. They are sorted, so that equal
    ones meet, which takes n log n steps for n words.
    """
    n = F.size(words) - WINDOW_WORDS + 1

    def starts(ranked: Column) -> Column:
        same = lambda i, j: ranked[i]["h"] == ranked[j]["h"]
        at = F.sequence(F.lit(0), F.size(ranked) - 1)
        found = F.filter(at, lambda i: ((i > 0) & same(F.greatest(i - 1, F.lit(0)), i))
                         | ((i < F.size(ranked) - 1) & same(i, F.least(i + 1, F.size(ranked) - 1))))
        return F.sort_array(F.transform(found, lambda i: ranked[i]["i"]))

    def covered(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(found, start, lambda done, i: F.struct(
            (done["n"] + i + WINDOW_WORDS - F.greatest(done["end"], i)).alias("n"), (i + WINDOW_WORDS).alias("end")))["n"]

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW_WORDS)))))

    def counted(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Most texts repeat nothing, and need no sorting.
        return (F.when(F.size(F.array_distinct(found)) == F.size(found), 0)
                .otherwise(let(ranked, lambda r: covered(starts(r)))))

    return F.when(n < 2, 0).otherwise(let(windows, counted))


def line_cleaned(docs: DataFrame) -> DataFrame:
    """Add ``line_text``, the text without its failed lines, and ``lost``, the share of words in them.

    ``docs`` needs ``text``; its other columns stay. A text without a word
    loses nothing. Null texts give null.
    """
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(
        x.alias("line"), F.when(F.trim(x) == "", F.lit(False)).otherwise(line_fails(F.trim(x))).alias("fails")))
    judged = docs.withColumn("_lines", lines)
    kept = F.transform(F.filter("_lines", lambda x: ~x["fails"]), lambda x: x["line"])
    failed = F.aggregate("_lines", F.lit(0), lambda n, x: n + F.when(x["fails"], F.length(x["line"])).otherwise(0))
    return (judged.withColumn("line_text", F.array_join(kept, "\n"))
            .withColumn("lost", F.when(F.length("text") == 0, 0.0).otherwise(failed / F.length("text"))).drop("_lines"))


def judged_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null,
    empty and blank texts have no words and fail. ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` the words in
    windows of five that occur twice or more. ``base_failed`` marks texts of
    under 10 words or with over a fifth of them repeated. Other documents are
    kept unless lines with more than MOST_LOST of their text fail.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORDS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = line_cleaned(docs.select("doc_id", text.alias("text"))).select(
        "doc_id", "lost",
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    failed = (F.col("w.n_words") < 10) | (100 * F.col("w.n_repeat_words") > 20 * F.col("w.n_words"))
    return counted.select("doc_id", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
                          failed.alias("base_failed"), (~failed & (F.col("lost") <= MOST_LOST)).alias("kept"),
                          "lost")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the line-first rules on every document."""
    return judged_documents(read_table(spark, tables_dir, "documents"))
