"""Corrections and related searches against all pairs, on searches made up for these tests."""

import math
import random
from collections import Counter

from tonal.operators import suggestions
from tonal.operators.suggestions import related_searches, similar_texts, suggest_corrections


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randint(0, len(chars))
        chars[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "a"])
    return "".join(chars) or "x"


def test_similar_texts_equal_all_pairs(spark):
    rng = random.Random(9)
    known = {"".join(rng.choices("aébc ", k=rng.choice([1, 2, 3, 5, 9, 30]))) for _ in range(60)} | {"long " * 60}
    asked = {edited(rng, x, n) for x in known for n in (0, 1, 2, 3)}
    frame = lambda texts: spark.createDataFrame([("k", x) for x in texts] + [("other", "abc")], "search_kind string, plain string")
    got = {tuple(r)[1:] for r in similar_texts(frame(asked), frame(known)).where("search_kind = 'k'").collect()}
    assert got == {(a, b, d) for a in asked for b in known if (d := distance(a, b)) <= 2}


def test_corrections(spark):
    existing = spark.createDataFrame([("composer", "Bach"), ("composer", "Bath"), ("composer", "Dvo\u0159\u00e1k"), ("key", "C Major"),
                                      ("chord", "Am"), ("chord", "C")], "search_kind string, text string")
    rows = [(1, "composer", "Bach"), (2, "composer", "bach"), (3, "composer", "Bacth"), (3, "composer", "Bacth"), (4, "composer", "Bacth"),
            (5, "composer", "Dvor\u030ca\u0301k "), (6, "key", "Bach"), (7, "key", "c  major"), (8, "chord", "Am C"), (9, "chord", "Amm "),
            (10, "key", None), (11, "key", "*"), (12, "composer", "  "), (13, "composer", "Beethoven")]
    requests = spark.createDataFrame(rows, "request_id long, search_kind string, query_text string")
    got = {tuple(r) for r in suggest_corrections(requests, existing).collect()}
    assert got == {("composer", "bach", "Bach", 0, 1), ("composer", "Bacth", "Bach", 1, 2), ("key", "c  major", "C Major", 0, 1),
                   ("composer", "Dvor\u030ca\u0301k ", "Dvo\u0159\u00e1k", 0, 1), ("chord", "Amm ", "Am", 1, 1)}


def test_related_searches_with_busy_sessions_equal_all_pairs(spark):
    rng = random.Random(2)
    kinds = ["key", "title"]
    sessions = {f"s{i}": {(rng.choice(kinds), f"t{min(int(rng.expovariate(0.12)), 40)}") for _ in range(rng.choice([1, 2, 4, 30]))}
                for i in range(60)}
    pairs = Counter((a, b) for made in sessions.values() for a in made for b in made if a != b)
    expected = []
    for a in {a for a, _ in pairs}:
        best = sorted((-n, y) for (x, y), n in pairs.items() if x == a)[:5]
        expected += [(*a, i + 1, *y, -n) for i, (n, y) in enumerate(best)]
    rows = [(s, k, f" {t}") for s, made in sessions.items() for k, t in made] + [("s1", "key", None), ("s1", "key", " ")]
    requests = spark.createDataFrame(rows * 2, "session string, search_kind string, query_text string")
    for busy in (1000, 8):
        assert sorted(map(tuple, related_searches(requests, busy=busy).collect())) == sorted(expected)


def test_word_search_in_several_blocks_equals_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "SEARCHES_TOGETHER", 7)
    monkeypatch.setattr(suggestions, "RECORDINGS_TOGETHER", 11)
    names = ["suite", "trio", "minor", "major", "largo", "no", "7"]
    words = lambda i, n: [x for k, x in enumerate(names) if (i * 2654435761 >> k + 8) % n == 0]
    recordings = {i: set(words(i, 2)) for i in range(60)}
    texts = [" ".join(words(i + 500, 3)) for i in range(40)]
    catalog = spark.createDataFrame([(i, None, " ".join(x), None, "all") for i, x in recordings.items()],
                                    "id long, composer string, composition string, movement string, catalog_name string")
    found = suggestions.search_by_words(spark.createDataFrame([(x,) for x in [*texts, None]], "query_text string"), catalog, 3)
    weight = {x: round(1000 * math.log(60 / sum(x in r for r in recordings.values()))) for x in names}
    expected = set()
    for text in texts:
        scores = sorted((-sum(weight[x] for x in r & set(text.split())), i) for i, r in recordings.items())
        expected |= {(text, k + 1, i, -score) for k, (score, i) in enumerate(scores[:3]) if score}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
