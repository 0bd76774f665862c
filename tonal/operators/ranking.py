"""Exact top-k per group without ranking a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64,
                    salt_by: list[str] | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k.

    The rows of a group are first spread over ``salt_buckets`` buckets by a
    hash of ``salt_by`` columns; each bucket keeps only its own first k. The
    final ranking then sees at most ``k * salt_buckets`` rows per group, so a
    group holding most of the rows is still ranked in parallel. The result
    is exact: a row in the overall first k is in its bucket's first k.
    ``order`` must be a total order within each group.
    """
    salt_source = salt_by or [c for c in df.columns if c not in group_cols]
    bucket = F.pmod(F.xxhash64(*salt_source), F.lit(salt_buckets))
    salted = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    candidates = (salted.withColumn("_r", F.row_number().over(in_bucket))
                  .where(F.col("_r") <= k).drop("_r", "_bucket"))
    overall = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(overall).cast("int"))
            .where(F.col(rank_col) <= k))
