"""Order-dependent operators against brute force on small made-up chord rows."""

from tonal.operators import sequences


def chords_df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, measure int, chord_value string")


def test_overlapping_progressions(spark):
    rows = [(1, m, c) for m, c in zip([0, 1, 3, 4, 6], ["C", "G", "C", "G", "C"])]
    rows += [(2, 0, "C"), (2, 1, "G")]
    got = sorted(tuple(r) for r in sequences.find_progression(chords_df(spark, rows), ["C", "G", "C"]).collect())
    assert got == [(1, 0, 3), (1, 3, 6)]
    assert sequences.find_progression(chords_df(spark, rows), []).count() == 0


def test_transitions_do_not_span_recordings(spark):
    rows = [(1, 0, "C"), (1, 5, "C"), (1, 7, ""), (2, 0, "Am"), (3, 2, "F")]
    got = sorted(tuple(r) for r in sequences.chord_transitions(chords_df(spark, rows)).collect())
    assert got == [("C", "", 1), ("C", "C", 1)]


def test_leading_share_over_many_partitions(spark):
    # One large group and several small ones, spread over many sort ranges.
    rows = [(1, i) for i in range(2000)] + [(2, i) for i in range(7)] + [(3, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g bigint, o bigint").repartition(16)
    kept = sequences.leading_share(df, "g", ["o"], 4).collect()
    got = {}
    for r in kept:
        got.setdefault(r["g"], []).append(r["o"])
    assert sorted(got[1]) == list(range(500))
    assert sorted(got[2]) == [0]
    assert 3 not in got


def test_dense_ordinal(spark):
    ids = spark.createDataFrame([(i,) for i in [50, 3, 3, 7, 1000, 8]], "id bigint")
    got = sorted(tuple(r) for r in sequences.dense_ordinal(ids).collect())
    assert got == [(3, 0), (7, 1), (8, 2), (50, 3), (1000, 4)]


def test_top_k_per_group_with_a_hot_group(spark):
    from pyspark.sql import functions as F

    from tonal.operators.ranking import top_k_per_group

    # Made-up counts: group "hot" holds most rows, with ties on n.
    rows = [("hot", f"t{i:04d}", i % 37) for i in range(3000)] + [("cold", "a", 1), ("cold", "b", 2)]
    df = spark.createDataFrame(rows, "g string, text string, n bigint")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("text").asc()], 10,
                          salt_by=["text"]).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["rank"], r["text"]))
    expected_hot = sorted(((-n, t) for g, t, n in rows if g == "hot"))[:10]
    assert sorted(by_group["hot"]) == [(i + 1, t) for i, (_, t) in enumerate(expected_hot)]
    assert sorted(by_group["cold"]) == [(1, "b"), (2, "a")]
