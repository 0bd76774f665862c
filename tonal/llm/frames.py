"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonal.session import checkpoint_root, ship_library


def saved(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved_in_place(df: DataFrame) -> DataFrame:
    """Save the rows, and let later steps know by which columns they are dealt out.

    Grouping them by these and more columns then moves no row, and a join in a
    later call of this function moves the other side only. An adaptive plan
    doesn't pass this on, so the rows are written by a fixed one.
    """
    conf = df.sparkSession.conf
    fixed = {"spark.sql.adaptive.enabled": "false", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    before = {name: conf.get(name) for name in fixed}
    try:
        for name, value in fixed.items():
            conf.set(name, value)
        return saved(df.select("*"))
    finally:
        for name, value in before.items():
            conf.set(name, value)


def texts(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id and the text of each row, ready for Python functions."""
    ship_library(df.sparkSession)
    return df.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
