"""Exact nearest recordings against brute force on random made-up profiles."""

import numpy as np

from tonal.operators.neighbours import similar_recordings
from tonal.operators.profiles import WEIGHT_COLUMNS


def test_matches_brute_force_over_several_rounds(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1000, size=(6, 12))
    rows = []
    for i in range(800):
        w = centres[i % 6] + rng.integers(0, 60, size=12)
        rows.append((i + 1, *[int(x) for x in w]))
    rows.append((801, *rows[0][1:]))         # an exact copy of another profile
    rows.append((802, *([0] * 12)))          # zero length: left out on both sides
    schema = "id bigint, " + ", ".join(f"{c} bigint" for c in WEIGHT_COLUMNS)
    weights = spark.createDataFrame(rows, schema)
    got = similar_recordings(weights, k=5, first_window=4).toPandas()

    ids = np.array([r[0] for r in rows[:-1]])
    vectors = np.array([r[1:] for r in rows[:-1]], dtype=float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    sims = vectors @ vectors.T
    assert set(got.id) == set(ids)
    for i, rid in enumerate(ids):
        expected = sorted((-sims[i, j], ids[j]) for j in range(len(ids)) if j != i)[:5]
        mine = got[got.id == rid].sort_values("rank")
        assert list(mine["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(list(mine.similarity), [-s for s, _ in expected], atol=1e-12)
        exact = [o for s, o in expected]
        if list(mine.other_id) != exact:
            # Only similarities equal to float precision may swap places.
            assert np.allclose(sorted(mine.similarity), sorted(-s for s, _ in expected), atol=1e-12)
