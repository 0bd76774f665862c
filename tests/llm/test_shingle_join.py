"""The shingle join against all pairs; documents made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tonal.llm import near_duplicates, shingle_join
from tonal.llm.shingle_join import linked_documents, set_signatures, size_band

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 7))) for _ in range(300)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n", "One", "one", "two words", "a b c d", "A b\tc  d", "a b c d e"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([6, 9, 14, 30, 80, 400]))
        if rng.random() < 0.5:
            base[3:3] = passage
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy[rng.randint(0, 1):]))
    return texts


def components(texts, size, percent):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        k = min(size, len(words))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set())
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("size, percent", [(5, 80), (2, 60)])
def test_join_equals_all_pairs(spark, size, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, x, 1, "g", 2) for i, x in enumerate(texts)],
                                 "doc_id long, text string, signature int, group string, n int")
    found = sorted(map(tuple, linked_documents(docs.repartition(4), size, percent).collect()))
    assert found == components(texts, size, percent)
    assert any(i != c for i, _, c in found)


@pytest.mark.parametrize("n", [5, 12, 60, 3000])
def test_least_similar_sets_share_a_signature(n):
    rng = np.random.default_rng(n)
    for _ in range(150):
        whole = np.unique(rng.integers(-2**63, 2**63, n).view(np.uint64))
        part = np.sort(rng.permutation(whole)[:-(-4 * len(whole) // 5)])
        names = []
        for x in (whole, part):
            x = x[:48].view(np.int64)
            held = 2 + (x & 7)
            names.append(set(set_signatures(np.zeros(len(x), np.int64), x, held,
                                            size_band(np.array([len(whole) if len(names) == 0 else len(part)]), 80))[1]))
        assert names[0] & names[1]


@pytest.mark.parametrize("make, column, of", [(near_duplicates.sketches, "sketch", near_duplicates),
                                              (shingle_join.feature_sets, "features", shingle_join)])
def test_groups_do_not_grow_together_over_shared_passages(spark, make, column, of):
    passages = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(41)]
    texts = [f"{a} {b}" for a, b in zip(passages, passages[1:])] + [f"{passages[0]} {passages[1]} end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = make(docs, 3).select("doc_id", "n_shingles", column)
    groups = dict(map(tuple, of.candidate_groups(sets, 90).collect()))
    assert groups[0] == groups[40] == 0
    # Sketches may take a few neighbours for similar, but never the whole chain.
    assert max(Counter(groups.values()).values()) <= 4


def test_empty_table(spark):
    assert linked_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
