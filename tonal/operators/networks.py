"""Corpus-level models: chord importance and pitch-profile clusters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonal.operators.profiles import WEIGHT_COLUMNS
from tonal.session import checkpoint_root

DAMPING = 0.85


def _stationary_rank(edges: pd.DataFrame) -> pd.DataFrame:
    """Exact damped random-walk rank of a small graph, by one linear solve.

    r = (1 - d) / V + d * (P^T r + D / V), D the rank held by nodes without
    out-edges, is linear in r: (I - d P^T - d/V * 1 * dangling^T) r = (1-d)/V.
    """
    nodes = sorted(set(edges["from_chord"]) | set(edges["to_chord"]))
    index = {name: i for i, name in enumerate(nodes)}
    v = len(nodes)
    weights = np.zeros((v, v))
    for a, b, n in zip(edges["from_chord"], edges["to_chord"], edges["n"]):
        weights[index[a], index[b]] += n
    out = weights.sum(axis=1)
    dangling = (out == 0).astype(float)
    transition = np.divide(weights, out[:, None], out=np.zeros_like(weights), where=out[:, None] > 0)
    system = np.eye(v) - DAMPING * transition.T - (DAMPING / v) * np.outer(np.ones(v), dangling)
    rank = np.linalg.solve(system, np.full(v, (1 - DAMPING) / v))
    rank = rank / rank.sum()
    return pd.DataFrame({"chord_value": nodes, "rank": rank})


def chord_rank(transitions: DataFrame) -> DataFrame:
    """(chord_value, rank): importance in the chord-transition network.

    The transition counts are computed by Spark over the whole corpus; the
    graph they form has one node per chord name, at most the vocabulary plus
    the empty name, so its rank is solved exactly in one task.
    """
    edges = transitions.select("from_chord", "to_chord", F.col("n").cast("double").alias("n"))
    return (edges.withColumn("_graph", F.lit(0)).groupBy("_graph")
            .applyInPandas(lambda pdf: _stationary_rank(pdf.drop(columns=["_graph"])),
                           "chord_value string, rank double"))


def profile_points(weights: DataFrame) -> DataFrame:
    """(id, point): profiles with all weights >= 0 and a positive sum, scaled to sum 1."""
    total = sum((F.col(c) for c in WEIGHT_COLUMNS[1:]), F.col(WEIGHT_COLUMNS[0]))
    nonnegative = F.least(*[F.col(c) for c in WEIGHT_COLUMNS]) >= 0
    return (weights.where(nonnegative & (total > 0))
            .select("id", F.array(*[(F.col(c) / total) for c in WEIGHT_COLUMNS]).alias("point")))


def _squared_distance(point, centroid) -> F.Column:
    return F.aggregate(F.zip_with(point, centroid, lambda a, b: (a - b) * (a - b)),
                       F.lit(0.0), lambda acc, x: acc + x)


def _assign(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    literal = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centroids])
    nearest = F.array_min(F.transform(
        literal, lambda c, i: F.struct(_squared_distance(F.col("point"), c).alias("d"),
                                       i.alias("i"))))
    return points.withColumn("cluster", nearest["i"]).withColumn("_d", nearest["d"])


def profile_clusters(weights: DataFrame, k: int = 8) -> DataFrame:
    """(id, cluster): k-means (Lloyd) over normalised pitch-class profiles.

    Points are checkpointed once; every round assigns each point to its
    nearest centroid (the k centroids travel as literals) and averages the
    clusters in one aggregate, so only k centroids ever reach the driver.
    Seeds are picked farthest-first, which keeps them distinct. A cluster
    that empties is reseeded with the point farthest from its centroid.
    Rounds stop when no centroid moves by 1e-12 or more, at which point
    every point's own centroid, the mean of its cluster, is its nearest one.
    """
    checkpoint_root(weights.sparkSession)
    points = profile_points(weights).checkpoint(eager=True)
    distinct = points.select("point").distinct().count()
    k = min(k, distinct)
    if k == 0:
        return points.select("id", F.lit(0).alias("cluster")).limit(0)

    first = points.orderBy("id").select("point").first()["point"]
    centroids = [list(first)]
    while len(centroids) < k:
        far = _assign(points, centroids).orderBy(F.col("_d").desc(), F.col("id")).first()
        centroids.append(list(far["point"]))

    dims = len(WEIGHT_COLUMNS)
    while True:
        assigned = _assign(points, centroids)
        means = assigned.groupBy("cluster").agg(
            *[F.avg(F.col("point")[j]).alias(f"m{j}") for j in range(dims)]).collect()
        updated = [list(c) for c in centroids]
        for row in means:
            updated[row["cluster"]] = [row[f"m{j}"] for j in range(dims)]
        used = {row["cluster"] for row in means}
        for empty in sorted(set(range(k)) - used):
            far = _assign(points, updated).orderBy(F.col("_d").desc(), F.col("id")).first()
            updated[empty] = list(far["point"])
        moved = max(abs(a - b) for u, c in zip(updated, centroids) for a, b in zip(u, c))
        if moved < 1e-12:
            break
        centroids = updated
    return _assign(points, centroids).select("id", F.col("cluster").cast("int"))
