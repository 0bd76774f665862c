"""Hand-derived key and chord cases, and parsing edge cases, on small made-up rows.

Weights are given per pitch class; each becomes one note of that duration in
measure 0 of recording 1, so the profile equals the weights.
"""

import pytest
from pyspark.sql import functions as F

from tonal.functions.theory import PITCH_NAMES, chord_vocabulary
from tonal.operators import chords as chord_ops
from tonal.operators import keys as key_ops
from tonal.sources.notes import NOTE_TEXT_FIELDS, kept_note_lines, read_note_files

NOTE_ROW_SCHEMA = ("source_file string, line_no int, start_time string, end_time string, "
                   "instrument_id string, note_id string, measure string, beat string, "
                   "note_value string, song_id string")


def note_rows(spark, rows):
    """rows: (file, line, start, end, note_id, measure) tuples of text."""
    data = [(f, line, s, e, "1", n, m, "1", "Quarter", None) for f, line, s, e, n, m in rows]
    return spark.createDataFrame(data, NOTE_ROW_SCHEMA)


def weighted(spark, weights, measure="0", file="landing/b0/1.csv"):
    rows = []
    for i, (name, w) in enumerate(weights.items()):
        pc = PITCH_NAMES.index(name)
        rows.append((file, i + 2, "0", str(w), str(60 + pc), measure))
    return rows


def key_of(spark, weights):
    notes = read_note_files(note_rows(spark, weighted(spark, weights)))
    return key_ops.detect_keys(notes).first()["song_key"]


@pytest.mark.parametrize("weights,expected", [
    ({"C": 400, "G": 350, "E": 300, "D": 100, "F": 100, "A": 100, "B": 100}, "C Major"),
    ({"A": 400, "E": 350, "C": 300, "D": 100, "F": 100, "G": 100, "B": 100}, "A Minor"),
    ({n: 100 for n in ["C", "D", "E", "F", "G", "A", "B"]}, "C Major"),
    ({"C": 100}, "G Major"),
    ({"C": 300, "E": 200, "G": 100}, "E Minor"),
    ({"C": 500, "C#": 400, "D": 300, "G": 200}, "G# Major"),
    ({"C": 400, "G": 350, "E": 300, "D": 200, "A": 200, "B": 200, "F": 100, "F#": 100}, "G Major"),
])
def test_key_cases(spark, weights, expected):
    assert key_of(spark, weights) == expected


def test_no_weight_gives_f_sharp_major(spark):
    rows = [("landing/b0/1.csv", 2, "0", "10", "x", "0")]
    assert key_ops.detect_keys(read_note_files(note_rows(spark, rows))).first()["song_key"] == "F# Major"


def chord_of(spark, weights):
    # Measure 0 is scored because a later measure exists.
    rows = weighted(spark, weights) + [("landing/b0/1.csv", 99, "0", "1", "60", "1")]
    chords = chord_ops.detect_chords(read_note_files(note_rows(spark, rows)))
    row = chords.where("measure = 0").first()
    return row["chord_value"], row["score"]


@pytest.mark.parametrize("weights,expected", [
    ({"C": 120, "E": 120, "G": 120}, ("C", 120)),
    ({"A": 120, "C": 120, "E": 120}, ("Am", 120)),
    ({"C": 120, "B": 120, "E": 60, "G": 60}, ("CM7", 90)),
    ({"C": 120, "E": 120, "G": 120, "B": 120}, ("C", 120)),
    ({"C": 100, "E": 100, "G": 100, "B": 100}, ("CM7", 100)),
    ({"E": 120, "G#": 120, "C": 120}, ("C+", 120)),
    ({"C": 100, "D#": 100, "F#": 100, "A": 100}, ("C*7", 100)),
    ({"C": 120}, ("C", 40)),
])
def test_chord_cases(spark, weights, expected):
    assert chord_of(spark, weights) == expected


def test_all_negative_weights_give_empty_chord(spark):
    rows = [("landing/b0/1.csv", 2 + p, "1", "0", str(60 + p), "0") for p in range(12)]
    rows.append(("landing/b0/1.csv", 99, "0", "1", "60", "1"))
    chords = chord_ops.detect_chords(read_note_files(note_rows(spark, rows)))
    row = chords.where("measure = 0").first()
    assert (row["chord_value"], row["score"]) == ("", -3)


def test_vocabulary():
    chords = chord_vocabulary()
    assert len(chords) == 115
    assert len({frozenset(c.pitches) for c in chords}) == 115
    assert [c.name for c in chords[:3]] == ["C", "C#", "D"]
    assert chords[-1].name == "BmM7"


def test_measures_and_last_measure(spark):
    rows = [("landing/b0/1.csv", 2 + m, "0", "10", "60", str(m)) for m in (0, 1, 3, 4)]
    notes = read_note_files(note_rows(spark, rows))
    assert sorted(r["measure"] for r in chord_ops.detect_chords(notes).collect()) == [0, 1, 3]
    with_last = chord_ops.detect_chords(notes, include_last=True).collect()
    assert sorted(r["measure"] for r in with_last) == [0, 1, 3, 4]
    trimmed = chord_ops.drop_last_chord(chord_ops.detect_chords(notes)).collect()
    assert sorted(r["measure"] for r in trimmed) == [0, 1]


def test_dirty_fields(spark):
    f = "landing/b0/1.csv"
    rows = [
        (f, 2, "0", "10", "x", "0"), (f, 3, "0", "10", "-1", "0"), (f, 4, "0", "10", "60.0", "0"),
        (f, 5, "0", "10", "", "0"), (f, 6, "0", "10", " 60", "0"), (f, 7, "0", "10", "+60", "0"),
        (f, 8, "0", "10", "60", "x"), (f, 9, "0", "10", "60", "-1"), (f, 10, "0", "10", "60", "07"),
        (f, 11, "0", "abc", "60", "0"), (f, 12, " 5 ", "+15", "60", "0"), (f, 13, "0", "10", "60\n", "0"),
    ]
    notes = {r["line_no"]: r for r in read_note_files(note_rows(spark, rows)).collect()}
    assert [notes[i]["note_id"] for i in range(2, 8)] == [None] * 6
    assert notes[8]["measure"] is None and notes[9]["measure"] is None
    assert notes[10]["measure"] == 7
    assert notes[11]["end_time"] is None
    assert (notes[12]["start_time"], notes[12]["end_time"]) == (5, 15)
    assert notes[13]["note_id"] is None


def test_files_and_copies(spark):
    rows = [
        ("landing/b0/1727.csv", 2, "0", "10", "60", "0"),
        ("landing/b0/1727.csv", 2, "0", "10", "60", "0"),   # the same line loaded twice
        ("landing/b0/1727.csv", 3, "0", "10", "60", "0"),   # a different line, equal content
        ("landing/b0/0001728.csv", 2, "0", "10", "60", "0"),
        ("landing/b0/99999.csv", 2, "0", "10", "60", "0"),
        ("landing/b0/readme.txt", 2, "0", "10", "60", "0"),
        ("landing/b0/abc.csv", 2, "0", "10", "60", "0"),
        ("landing/b0/1729_old.csv", 2, "0", "10", "60", "0"),
    ]
    notes = read_note_files(note_rows(spark, rows))
    counts = {r["id"]: r["count"] for r in notes.groupBy("id").count().collect()}
    assert counts == {1727: 2, 1728: 1}


def test_key_rule_matches_elimination_loop(spark):
    """The closed form equals the elimination loop on random profiles."""
    import random

    rng = random.Random(7)

    def loop_key(w):
        order = sorted(range(12), key=lambda p: (w[p], p), reverse=True)
        alive = list(range(12))
        for p in order:
            keep = [t for t in alive if (p - t) % 12 in (0, 2, 4, 5, 7, 9, 11)]
            if keep:
                alive = keep
        t = alive[0]
        r = (t + 9) % 12
        return f"{PITCH_NAMES[r]} Minor" if w[r] > w[t] else f"{PITCH_NAMES[t]} Major"

    profiles = [[rng.choice([0, 0, 5, 10, 10, 20, rng.randint(0, 50)]) for _ in range(12)]
                for _ in range(200)]
    rows = []
    for rid, w in enumerate(profiles):
        for p in range(12):
            rows.append((f"landing/b0/{rid + 1}.csv", p + 2, "0", str(w[p]), str(48 + p), "0"))
    got = {r["id"]: r["song_key"]
           for r in key_ops.detect_keys(read_note_files(note_rows(spark, rows))).collect()}
    assert got == {rid + 1: loop_key(w) for rid, w in enumerate(profiles)}


def test_chord_rule_matches_brute_force(spark):
    import random

    rng = random.Random(11)
    vocab = chord_vocabulary()

    def best(w):
        scored = [(sum(w[p] // len(c.pitches) for p in c.pitches), -c.ord, c.name) for c in vocab]
        score, _, name = max(scored)
        return ("" if score < 0 else name), score

    profiles = [[rng.randint(-20, 400) for _ in range(12)] for _ in range(150)]
    rows = []
    for m, w in enumerate(profiles):
        for p in range(12):
            rows.append(("landing/b0/5.csv", m * 20 + p + 2, "0", str(w[p]), str(60 + p), str(m)))
    rows.append(("landing/b0/5.csv", 99999, "0", "1", "60", str(len(profiles))))
    got = {r["measure"]: (r["chord_value"], r["score"])
           for r in chord_ops.detect_chords(read_note_files(note_rows(spark, rows))).collect()}
    assert got == {m: best(w) for m, w in enumerate(profiles)}


def test_vocabulary_frames(spark):
    from tonal.functions.theory import chord_vocabulary_frame, scale_vocabulary

    scales = {r["tonic_name"]: sorted(r["pitches"]) for r in scale_vocabulary(spark).collect()}
    assert scales["C"] == [0, 2, 4, 5, 7, 9, 11]
    assert scales["G"] == sorted([7, 9, 11, 0, 2, 4, 6])
    chords = chord_vocabulary_frame(spark).orderBy("ord").collect()
    assert len(chords) == 115 and chords[36]["chord_value"] == "C+"
    assert chords[36]["quality"] == "Augmented"


def test_section_keys_follow_a_modulation(spark):
    from tonal.operators.profiles import weights_by_measure

    # Made-up recording: C major weights in measures 0-15, A minor weights in 16-31.
    c_major = {"C": 400, "G": 350, "E": 300, "D": 100, "F": 100, "A": 100, "B": 100}
    a_minor = {"A": 400, "E": 350, "C": 300, "D": 100, "F": 100, "G": 100, "B": 100}
    rows, line = [], 2
    for m in range(32):
        names = c_major if m < 16 else a_minor
        for name, w in names.items():
            rows.append(("landing/b0/7.csv", line, "0", str(w), str(60 + PITCH_NAMES.index(name)), str(m)))
            line += 1
    notes = read_note_files(note_rows(spark, rows))
    got = {r["section"]: (r["first_measure"], r["last_measure"], r["song_key"])
           for r in key_ops.section_keys(weights_by_measure(notes)).collect()}
    assert got == {0: (0, 15, "C Major"), 1: (16, 31, "A Minor")}


def test_nearby_lines_stay_together_without_copies(spark):
    fields = ["start_time", "end_time", "note_id", "measure"]
    rows = [("a/2001.csv", i, str(i), str(i + 5), "60", str(i // 20)) for i in [*range(1, 1000), *range(1, 50)]]
    notes = spark.createDataFrame(rows, ["source_file", "line_no", *fields])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = kept_note_lines(notes, fields).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted(r["line_no"] for r in found) == list(range(1, 1000))
    assert len({r["task"] for r in found}) == 1


def test_notes_are_moved_as_numbers(spark):
    columns = ", ".join(f"{name} string" for name in ["source_file", *NOTE_TEXT_FIELDS])
    plan = read_note_files(spark.createDataFrame([], f"{columns}, line_no int"))._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().head()
    assert {"start_time: bigint", "end_time: bigint", "beat: double"} <= {
        f"{x.name()}: {x.dataType().sql().lower()}" for x in (plan.output().apply(i) for i in range(plan.output().size()))}
