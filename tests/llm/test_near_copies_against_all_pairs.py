"""Classes of near copies equal those found by comparing every pair of texts.  All texts are made up for the tests."""

import random
from collections import Counter

import pytest

from roadpulse.llm import near_documents


def similarity(a: list[str], b: list[str]) -> float:
    """Longest common subsequence of two texts' five-word runs, over all runs less the common ones."""
    a, b = [[tuple(t[i:i + 5]) for i in range(len(t) - 4)] for t in (a, b)]
    if (Counter(a) & Counter(b)).total() < 0.8 * max(len(a), len(b)):
        return 0.0
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1] / (len(a) + len(b) - row[-1])


def families(seed: int, count: int, members: int) -> list[list[str]]:
    """Families of texts that share two thirds of their words with all others; members differ in up to eight words."""
    rng = random.Random(seed)
    shared = [f"common{i}" for i in range(80)]
    texts = []
    for family in range(count):
        base = shared + [f"family{family}word{i}" for i in range(40)]
        for member in range(members):
            text = list(base)
            for place in rng.sample(range(len(text)), rng.randint(0, 8)):
                text[place] = f"edit{family}x{member}x{place}"
            texts.append(text)
    return texts


@pytest.mark.parametrize("crowd", [2, 1000])
def test_classes_equal_those_of_all_pairs(spark, crowd):
    texts = families(seed=3, count=6, members=25)
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if want[i] != want[j] and similarity(texts[i], texts[j]) >= 0.8:
                old, new = max(want[i], want[j]), min(want[i], want[j])
                want = [new if c == old else c for c in want]
    assert 6 < len(set(want)) < len(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_documents.near_duplicate_groups(docs, crowd=crowd).collect()}
    assert [found[i] for i in range(len(texts))] == want
