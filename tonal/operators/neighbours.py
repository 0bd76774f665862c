"""Exact nearest recordings by cosine similarity of pitch-class profiles.

Comparing every pair of recordings does not scale, so candidates come from a
one-dimensional order instead. Profiles are scaled to unit length and
projected on the direction of greatest spread (the top eigenvector of their
12 x 12 second-moment matrix, the only data brought to the driver). For unit
vectors, ``|t(p) - t(q)| <= |p - q|`` and ``cos(p, q) = 1 - |p - q|^2 / 2``, so
a recording whose k-th best candidate similarity exceeds ``1 - gap^2 / 2``,
``gap`` being the projection distance to the nearest recording outside its
window, cannot have a better neighbour outside the window.

Rounds: each pending recording takes the ``2W`` recordings next to it in
projection order as candidates (an equi-join on exact positions, so no group
of pairs forms); resolved recordings are final, the rest go on with a window
four times wider. The answer is exact; only the number of rounds depends on
the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonal.operators.profiles import WEIGHT_COLUMNS
from tonal.operators.sequences import global_positions
from tonal.session import checkpoint_root

_MARGIN = 1e-12


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def unit_profiles(weights: DataFrame) -> DataFrame:
    """(id, v): profiles of non-zero length scaled to unit length."""
    norm = F.sqrt(sum((F.col(c).cast("double") * F.col(c) for c in WEIGHT_COLUMNS[1:]),
                      F.col(WEIGHT_COLUMNS[0]).cast("double") * F.col(WEIGHT_COLUMNS[0])))
    return (weights.withColumn("_norm", norm).where(F.col("_norm") > 0)
            .select("id", F.array(*[F.col(c) / F.col("_norm") for c in WEIGHT_COLUMNS]).alias("v")))


def _spread_direction(points: DataFrame) -> list[float]:
    dims = len(WEIGHT_COLUMNS)
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(dims)]
    products = [F.sum(F.col("v")[i] * F.col("v")[j]).alias(f"p{i}_{j}")
                for i in range(dims) for j in range(i, dims)]
    row = points.agg(F.count(F.lit(1)).alias("n"), *sums, *products).first()
    n = max(row["n"], 1)
    mean = np.array([row[f"s{i}"] or 0.0 for i in range(dims)]) / n
    moments = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            moments[i, j] = moments[j, i] = (row[f"p{i}_{j}"] or 0.0) / n
    spread = moments - np.outer(mean, mean)
    _, vectors = np.linalg.eigh(spread)
    return [float(x) for x in vectors[:, -1]]


def similar_recordings(weights: DataFrame, k: int = 5, first_window: int = 16) -> DataFrame:
    """(id, rank, other_id, similarity): the k most similar other recordings.

    Ties are broken by the smaller other id; fewer than k rows when fewer
    other recordings exist.
    """
    spark = weights.sparkSession
    checkpoint_root(spark)
    points = unit_profiles(weights).checkpoint()
    u = F.array(*[F.lit(x) for x in _spread_direction(points)])
    projected = points.withColumn("t", _dot(F.col("v"), u))
    positioned = global_positions(projected, ["t", "id"], "pos").checkpoint()
    n = positioned.count()
    others = positioned.select(F.col("pos").alias("qpos"), F.col("id").alias("other_id"),
                               F.col("v").alias("qv"))
    edges = positioned.select(F.col("pos").alias("epos"), F.col("t").alias("et"))

    pending = positioned.select("id", "pos", "v", "t")
    done = None
    window = first_window
    while True:
        offsets = F.filter(F.sequence(F.lit(-window), F.lit(window)), lambda o: o != 0)
        cands = (pending.select("id", "pos", "v", F.explode(offsets).alias("off"))
                 .withColumn("qpos", F.col("pos") + F.col("off"))
                 .join(others, "qpos")
                 .select("id", "other_id", _dot(F.col("v"), F.col("qv")).alias("similarity")))
        order = Window.partitionBy("id").orderBy(F.col("similarity").desc(), F.col("other_id"))
        top = (cands.withColumn("rank", F.row_number().over(order).cast("int"))
               .where(F.col("rank") <= k).checkpoint())
        kth = top.groupBy("id").agg(F.count(F.lit(1)).alias("_found"),
                                    F.min("similarity").alias("_kth"))
        left = edges.select((F.col("epos") + window + 1).alias("pos"), F.col("et").alias("_tl"))
        right = edges.select((F.col("epos") - window - 1).alias("pos"), F.col("et").alias("_tr"))
        bounded = (pending.select("id", "pos", "t").join(left, "pos", "left")
                   .join(right, "pos", "left").join(kth, "id", "left"))
        gap = F.least(F.coalesce(F.col("t") - F.col("_tl"), F.lit(float("inf"))),
                      F.coalesce(F.col("_tr") - F.col("t"), F.lit(float("inf"))))
        covers_all = (F.col("pos") - window <= 0) & (F.col("pos") + window >= n - 1)
        certain = (F.col("_found") >= k) & (1 - gap * gap / 2 < F.col("_kth") - _MARGIN)
        status = bounded.select("id", (covers_all | certain).alias("_resolved")).checkpoint()
        resolved_top = top.join(status.where("_resolved").select("id"), "id", "left_semi")
        done = resolved_top if done is None else done.unionByName(resolved_top)
        unresolved = status.where(~F.col("_resolved")).select("id")
        if unresolved.count() == 0:
            break
        pending = pending.join(unresolved, "id", "left_semi").checkpoint()
        window *= 4
    return done.select("id", "rank", "other_id", "similarity")
