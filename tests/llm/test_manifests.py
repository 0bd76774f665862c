"""The manifest against a plain tree over all rows; documents made up for these tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tonal.llm.manifests import verified_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, pos int, tree string, value string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = ["-" if x is None else f"{len(str(x).encode())}:{x}" for x in [*row[:4], text]]
    return digest(*fields)


def way_up(values, at, claimed):
    """Siblings and the digest that ``claimed`` at one place leads to, run by run."""
    siblings = []
    while len(values) > 1:
        first = at // 8 * 8
        run = values[first:first + 8]
        siblings += run[:at - first] + run[at - first + 1:]
        claimed = digest(*run[:at - first], claimed, *run[at - first + 1:])
        values, at = [digest(*values[i:i + 8]) for i in range(0, len(values), 8)], at // 8
    return values[0], siblings, claimed


def expected(rows, claim):
    order = lambda x: (x is not None, x.encode() if isinstance(x, str) else x or 0)
    languages = sorted({r[2] for r in rows}, key=order)
    trees = [sorted((r for r in rows if r[2] == lang), key=lambda r: (order(r[0]), leaf(r, r[4]))) for lang in languages]
    leaves = [[leaf(r, r[4]) for r in tree] for tree in trees]
    subroots = [way_up(x, 0, x[0])[0] for x in leaves]
    found = []
    for k, tree in enumerate(trees):
        for i, row in enumerate(tree):
            _, near, value = way_up(leaves[k], i, leaf(row, claim(row[4])))
            root, far, value = way_up(subroots, k, value)
            found.append((row[0], leaves[k][i], subroots[k], root, digest(*near, *far), value, value == root))
    return sorted(found, key=repr)


def made_up(n, languages, seed=3):
    rng = random.Random(seed)
    rows = [(i * 3, rng.choice(["a", None, "é"]), rng.choice(languages), rng.choice([None, i]),
             rng.choice([None, "", "Mixed CASE ÄÖ", f"plain {i}", "漢字 Text"]), i, "x", "y") for i in range(n)]
    return rows + rows[:3] + [(None, None, None, None, None, None, None, None)] * 2 * (n > 1)


@pytest.mark.parametrize("n, languages", [(1, ["en"]), (9, ["en"]), (700, ["en", "en", "en", "en", "fr", None, "z", "Z"]),
                                          (60, [f"l{i}" for i in range(11)])])
def test_manifest_equals_a_plain_tree(spark, n, languages):
    rows = made_up(n, languages)[:n if n == 1 else None]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = verified_rows(docs, F.lower("text"))
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows, lambda x: x and x.lower())


def test_empty_table(spark):
    assert verified_rows(spark.createDataFrame([], SCHEMA), F.col("text")).collect() == []
