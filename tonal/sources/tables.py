"""Reading the delivered tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NOTE_ROWS = "note_rows"
CATALOG_ROWS = "catalog_rows"
SAVED_KEYS = "saved_keys"
SAVED_CHORDS = "saved_chords"
SEARCH_REQUESTS = "search_requests"
ARCHIVE_MEMBERS = "archive_members"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One delivered table, e.g. ``read_table(spark, folder, "note_rows")``."""
    return spark.read.parquet(table_path(tables_dir, name))
