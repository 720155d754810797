"""Similarity groups against a comparison of all pairs, on made-up texts."""

import re
from random import Random

import numpy as np
import pytest

from claimscope.llm import similarity_join

WORDS = [f"w{i * 7 % 997}" for i in range(400)]


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def groups(texts, percent):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def changed_copies(seed):
    """Texts that differ from one of three passages at some words, among unrelated and odd ones."""
    random, texts = Random(seed), [None, "", " \n", "one", "ONE", "one two three four", "x" * 30_000]
    for i in range(120):
        words = WORDS[100 * (i % 3):100 * (i % 3) + random.choice([40, 90, 100])]
        for _ in range(random.randrange(5)):
            words[random.randrange(len(words))] = f"x{random.randrange(30)}"
        texts.append(" ".join(words))
        texts.append(" ".join(WORDS[:60] + [f"y{random.randrange(10**6)}" for _ in range(i)]))
    return texts + texts[7:30]


@pytest.mark.parametrize("seed, percent", [(1, 80), (2, 60), (3, 95)])
def test_groups_equal_those_of_all_pairs(spark, seed, percent):
    texts = changed_copies(seed)
    table = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)],
                                  "doc_id long, text string, set_id string, node long").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_groups(table, percent).collect()}
    want = groups(texts, percent)
    assert got == want and 10 < len({g for _, g in want.values()}) < len(texts) - 30


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, "z"), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similarity_join.similar_groups(table).collect()), key=repr)
    assert got == [(3, 2, 3), (3, 2, 3), (5, 0, 5), (None, 1, None), (None, 2, 3)]
    assert similarity_join.similar_groups(table.limit(0)).count() == 0


def test_matches_grow_while_that_saves_comparisons():
    choose = similarity_join.cheapest_matches
    assert choose(np.array([2] * 5), 4, 5) == 1
    assert choose(np.array([50] * 400), 10, 400) > 5
    assert choose(np.array([2] * 6 + [50_000] * 40), 5, 46) == 1
