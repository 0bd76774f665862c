"""The exact chord ranks equal those of a long random walk (made-up transitions)."""

import pytest

from tonal.operators.networks import DAMPING, chord_rank


def test_ranks_equal_a_long_walk(spark):
    # Nothing follows F, so a walk goes on from there to any chord.
    edges = [("C", "G", 3), ("G", "C", 1), ("G", "Am", 2), ("Am", "F", 1)]
    found = chord_rank(spark.createDataFrame(edges, "from_chord string, to_chord string, n long")).collect()
    names = {"C", "G", "Am", "F"}
    leaving = {a: sum(n for x, _, n in edges if x == a) for a in names}
    rank = dict.fromkeys(names, 1 / 4)
    for _ in range(300):
        rank = {b: (1 - DAMPING + DAMPING * rank["F"]) / 4
                + DAMPING * sum(rank[a] * n / leaving[a] for a, x, n in edges if x == b) for b in names}
    assert {r["chord_value"]: r["rank"] for r in found} == pytest.approx(rank)
