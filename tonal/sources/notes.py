"""Note files: from delivered text lines to typed note rows.

A delivered note file is a CSV with a header and eight text columns. The
recording id is the integer file name; files with other names, and ids above
``MAX_RECORDING_ID``, are not analysed. Rows arrive as ``note_rows``: one row
per data line, tagged with ``source_file`` and ``line_no``, where a line
loaded twice appears twice with the same file and line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tonal.functions.parsing import (decimal_value, digits_value, is_digits,
                                     is_signed_integer, signed_integer_value)

# The eight text fields of a note CSV, in file order.
NOTE_TEXT_FIELDS = ["start_time", "end_time", "instrument_id", "note_id",
                    "measure", "beat", "note_value", "song_id"]

NOTE_CSV_SCHEMA = StructType([StructField(f, StringType(), True)
                              for f in NOTE_TEXT_FIELDS])

# Quoted text may hold commas, doubled quotes and line breaks.
NOTE_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "pathGlobFilter": "*.csv"}

# Consecutive lines of a file that are searched for copies in one task.
LINES_TOGETHER = 1024
# The most lines that one task searches for copies, at about 500 bytes of memory each.
TASK_LINES = 1 << 19

# Largest recording id the analysis accepts.
MAX_RECORDING_ID = 72677

TYPED_NOTE_COLUMNS = ["id", "source_file", "line_no", "start_time", "end_time",
                      "instrument_id", "note_id", "measure", "beat",
                      "note_value", "song_id"]

FILE_NAME_PATTERN = r"\A[0-9]+[.]csv\z"


def file_name(source_file: Column) -> Column:
    """The text after the last '/'."""
    return F.substring_index(source_file, "/", -1)


def file_recording_id(source_file: Column) -> Column:
    """Recording id of a note file named ``<digits>.csv``, else null."""
    name = file_name(source_file)
    return F.when(name.rlike(FILE_NAME_PATTERN),
                  F.regexp_extract(name, r"\A([0-9]+)", 1).try_cast("bigint"))


def is_kept_file(source_file: Column) -> Column:
    file_id = file_recording_id(source_file)
    return file_id.isNotNull() & (file_id <= MAX_RECORDING_ID)


def kept_note_lines(note_rows: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Raw lines of kept files, one per (source_file, line_no), with ``id``.

    A line loaded twice is identical in every column, so a ``distinct`` over
    (source_file, line_no) and the wanted text fields removes exactly the
    copies while distinct lines with equal content stay. Lines are dealt out
    in runs of ``LINES_TOGETHER``: one very large file still spreads over all
    tasks, while the notes of a measure mostly stay together, so that sums by
    measure shrink before they are moved. The number of tasks follows from that
    of the lines and is fixed, so that adaptive execution doesn't merge them. A
    task gets a quarter of ``TASK_LINES`` while the session's usual number of
    tasks allows it, as dealing lines out to more tasks takes memory as well.
    """
    kept = note_rows.where(is_kept_file(F.col("source_file")))
    wanted = ["source_file", "line_no", *(fields if fields is not None else
                                          [c for c in note_rows.columns
                                           if c not in ("source_file", "line_no")])]
    run = F.floor(F.col("line_no") / LINES_TOGETHER).alias("_run")
    lines = note_rows.count()  # Parquet files know their number of rows
    usual = int(note_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(lines // TASK_LINES + 1, min(lines // (TASK_LINES // 4) + 1, usual))
    return (kept.select(*wanted, run).repartition(tasks, "source_file", "_run").distinct().drop("_run")
            .withColumn("id", file_recording_id(F.col("source_file"))))


_TYPED = {
    "start_time": lambda: signed_integer_value(F.col("start_time")),
    "end_time": lambda: signed_integer_value(F.col("end_time")),
    "instrument_id": lambda: signed_integer_value(F.col("instrument_id"), "int"),
    "note_id": lambda: digits_value(F.col("note_id")),
    "measure": lambda: digits_value(F.col("measure")),
    "beat": lambda: decimal_value(F.col("beat")),
    "note_value": lambda: F.col("note_value"),
    "song_id": lambda: F.col("song_id"),
}

# Fields the key and chord analyses read.
ANALYSIS_FIELDS = ["start_time", "end_time", "note_id", "measure"]


def typed_note_columns(extra: list[str] | None = None,
                       fields: list[str] | None = None) -> list[Column]:
    chosen = NOTE_TEXT_FIELDS if fields is None else fields
    cols = [F.col("source_file"), F.col("line_no")]
    cols += [_TYPED[f]().alias(f) for f in NOTE_TEXT_FIELDS if f in chosen]
    return cols + [F.col(c) for c in (extra or [])]


def read_note_files(note_rows: DataFrame, extra: list[str] | None = None,
                    fields: list[str] | None = None) -> DataFrame:
    """Typed notes of kept files, one row per distinct (source_file, line_no).

    Times and instrument take an optionally signed integer after trimming
    spaces; pitch and measure take ASCII digits only; beat takes a plain
    decimal. Anything else becomes null, so a dirty field never stops a job.
    ``fields`` limits the note fields read (all eight by default), and fields
    are typed first, so that the de-duplication shuffle carries only what an
    analysis needs, as numbers.
    """
    typed = note_rows.select(*typed_note_columns(extra, fields))
    return kept_note_lines(typed).select("id", *typed.columns)


def typed_file_lines(lines: DataFrame) -> DataFrame:
    """Typed notes of kept files, every line kept (for input read from files,
    where each line is read exactly once and carries no line number)."""
    kept = lines.where(is_kept_file(F.col("source_file")))
    return kept.select(file_recording_id(F.col("source_file")).alias("id"), *typed_note_columns())


def read_note_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered note CSV files (with header) under ``path`` as raw lines.

    The declared eight-column text schema binds by position, never inferred.
    ``source_file`` is the file's path. CSV files carry no line number, so
    ``line_no`` is null; jobs over CSV input treat every line as distinct.
    """
    return file_lines(spark.read.schema(NOTE_CSV_SCHEMA).options(**NOTE_CSV_OPTIONS)
                      .option("recursiveFileLookup", True).csv(path))


def file_lines(scan: DataFrame) -> DataFrame:
    """Raw lines of a scan of note CSV files with their file; empty text counts as null."""
    return scan.select(F.col("_metadata.file_path").alias("source_file"), F.lit(None).cast("int").alias("line_no"),
                       *[F.nullif(F.col(c), F.lit("")).alias(c) for c in NOTE_TEXT_FIELDS],
                       F.col("_metadata.file_modification_time").alias("file_time"))


def filter_id_range(df: DataFrame, lo: int, hi: int, id_col: str = "id") -> DataFrame:
    """Rows whose recording id lies in [lo, hi], both inclusive."""
    return df.where(F.col(id_col).between(lo, hi))


def union_recordings(*frames: DataFrame) -> DataFrame:
    """Concatenate note inputs by column name, keeping every row."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result


def note_file_inventory(note_rows: DataFrame) -> DataFrame:
    """One row per delivered file: parsed id, whether it is kept, row counts."""
    name = file_name(F.col("source_file"))
    file_id = file_recording_id(F.col("source_file"))
    per_file = note_rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("line_no").alias("n_lines"),
        F.min("file_time").alias("file_time"))
    return per_file.select(
        "source_file",
        name.alias("file_name"),
        file_id.alias("id"),
        F.when(file_id.isNull(), "bad_name")
         .when(file_id > MAX_RECORDING_ID, "out_of_range")
         .otherwise("kept").alias("status"),
        "n_rows", "n_lines", "file_time")


def quarantine_bad_notes(note_rows: DataFrame) -> DataFrame:
    """Kept lines with fields the analysis cannot use, one row per reason.

    Reasons: bad_pitch, bad_measure, bad_time, negative_duration. The
    analyses still read these lines, treating bad fields as null.
    """
    lines = kept_note_lines(note_rows)
    start_ok = is_signed_integer(F.col("start_time"))
    end_ok = is_signed_integer(F.col("end_time"))
    negative = (start_ok & end_ok &
                (signed_integer_value(F.col("end_time")) <
                 signed_integer_value(F.col("start_time"))))
    reasons = F.filter(F.array(
        F.when(~is_digits(F.col("note_id")), F.lit("bad_pitch")),
        F.when(~is_digits(F.col("measure")), F.lit("bad_measure")),
        F.when(~(start_ok & end_ok), F.lit("bad_time")),
        F.when(F.coalesce(negative, F.lit(False)), F.lit("negative_duration")),
    ), lambda r: r.isNotNull())
    return (lines.select("id", "source_file", "line_no",
                         F.explode(reasons).alias("reason"),
                         "note_id", "measure", "start_time", "end_time"))
