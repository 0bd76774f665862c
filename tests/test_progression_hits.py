"""Progression texts counted in chord rows, against a plain loop; chords and texts made up for these tests."""

import random
from collections import Counter

from tonal.operators import search
from tonal.operators.sequences import positioned_chords


def made_up_chords():
    rng = random.Random(3)
    for song in range(6):
        chord, measure = "C", 0
        for _ in range(400):
            measure += rng.randint(1, 2)
            chord = rng.choice(["C", "G", "Am", "", None, "C G"]) if rng.random() < 0.4 else chord
            yield song, measure, chord


def test_hits_equal_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_STRETCHES", 16)
    rows, rng = list(made_up_chords()), random.Random(4)
    songs = {song: [x[2] for x in rows if x[0] == song] for song in range(6)}
    texts = {"C G", "C  G ", " C", " ", "C C", "C C C C", "C " * 9, "G nothing", "Am G C"}
    while len(texts) < 60:  # runs taken from the chords, up to 40 rows long
        song, start = songs[rng.randrange(6)], rng.randrange(360)
        run = song[start:start + rng.choice([2, 3, 4, 5, 12, 40])]
        texts.add(" ".join(x for x in run if x) + " ")
    texts |= {" ".join(rng.choice([["C"] * 3, ["G"], ["Am"] * 2])) + " " for _ in range(5)}
    steady = ["C", "G", "Am"] * 30
    songs[6] = steady
    rows += [(6, i, x) for i, x in enumerate(steady)]
    texts |= {" ".join(steady[:n]) for n in (7, 8, 9, 10, 50)}
    expected = Counter()
    for text in texts:
        names = [x for x in text.split(" ") if x]
        for song, chords in songs.items():
            n = sum(chords[i:i + len(names)] == names for i in range(len(chords) - len(names) + 1)) if names else 0
            if n:
                expected[text, song] = n
    placed = positioned_chords(spark.createDataFrame(rows, "id long, measure int, chord_value string"))
    found = search.progression_hits(spark.createDataFrame([(x,) for x in texts], "text string"), placed).collect()
    assert len(found) == len(expected) and {(x["text"], x["id"]): x["n"] for x in found} == expected


def test_work_does_not_grow_with_texts_times_chords(spark):
    rows = [(song, i, "C") for song in range(5) for i in range(900)]
    texts = [(" ".join(["C"] * n),) for n in range(2, 300)]
    placed = positioned_chords(spark.createDataFrame(rows, "id long, measure int, chord_value string"))
    # One by one these would be a million runs of up to 299 chords.
    found = search.progression_hits(spark.createDataFrame(texts, "text string"), placed)
    assert {(x["text"].count("C"), x["id"], x["n"]) for x in found.collect()} == {
        (n, song, 901 - n) for n in range(2, 300) for song in range(5)}


def test_only_places_that_may_be_asked_for_are_counted(spark):
    rows = [(1, i, x) for i, x in enumerate(["C", "G", "Am", "C", "G", "F"])]
    placed = positioned_chords(spark.createDataFrame(rows, "id long, measure int, chord_value string"))
    found = search.progression_hits(spark.createDataFrame([("C G",)], "text string"), placed)
    assert [tuple(x) for x in found.collect()] == [("C G", 1, 2)]
    lines = found._jdf.queryExecution().optimizedPlan().toString().split("\n")
    counted = next(i for i, x in enumerate(lines) if "AS places" in x)
    assert "LeftSemi" in "".join(lines[counted:counted + 3])
