"""The prefix trie against one built from Python dictionaries, on made-up chats."""

import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from claimscope.llm import conversation_trie, list_ranking

SCHEMA = "conv_id long, turn long, role string, text string, depth long, content string"


def made_up_chats():
    random, rows = Random(4), []
    for c in range(0, 70_000, 1000):
        for turn in range(random.choice([1, 2, 3, 5, 9])):
            text = random.choice(["hello there", "how are you", None, "", f"only  here {c}"])
            rows.append((c, turn or None, ["user", None][turn % 2], text))
    rows += [(70_001, t, "user", f"long chat {t}") for t in range(300)] + [(70_002, t, "user", f"long chat {t}") for t in range(299)]
    return rows


def trie(turns, ids):
    chats = {c: [] for c in ids}
    for c, turn, role, text in sorted(turns, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        chats[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[tuple(chats[c][:d])].append(c)
    rows = {k: [m[0], len(k), members[k[:-1]][0] if k else None, len(m), 0, 0, 0,
                hashlib.sha256(",".join(str(c) for c in m if len(chats[c]) == len(k)).encode()).hexdigest()]
            for k, m in members.items()}
    for k in members:
        if k:
            rows[k[:-1]][4] += 1
    for k, m in members.items():
        saved = (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) if k else 0
        for d in range(len(k) + 1):
            rows[k[:d]][5] += not rows[k][4]
            rows[k[:d]][6] += saved
    return sorted(map(tuple, rows.values()), key=lambda r: r[:2])


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, coalesce):
    turns = made_up_chats()
    ids = sorted({r[0] for r in turns} | {5, 70_003})
    table = spark.createDataFrame([(*r, 9, "clash") for r in turns], SCHEMA).repartition(4)
    monkeypatch.setattr(conversation_trie, "ID_RANGE_BITS", 12)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, coalesce)
    try:  # without coalescing, the long chats span several slices
        got = conversation_trie.prefix_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id long"), bucket_nodes=20)
        assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == trie(turns, ids)
    finally:
        spark.conf.set(setting, "true")


def test_equal_turns_repeat_and_rows_without_id_are_ignored(spark):
    rows = [(1, 1, "user", "a b"), (1, 1, "user", "a b"), (2, 1, "user", "a b"), (None, 1, "user", "c")]
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(tuple(r)[:7] for r in got.collect()) == [(1, 0, None, 2, 1, 1, 2), (1, 1, 1, 2, 1, 1, 2), (1, 2, 1, 1, 0, 1, 0)]
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_sums_along_a_list_in_several_rounds(spark):
    order = np.random.default_rng(1).permutation(500)
    rows = [(int(a), int(b), int(a) % 7, 1) for a, b in zip(order, [*order[1:], -1])]
    links = spark.createDataFrame(rows, "element long, following long, value long, one long").repartition(3)
    got = {r.element: (r.value, r.one) for r in list_ranking.ranked(links, last_elements=50).collect()}
    assert got == {int(a): (int(sum(order[i:] % 7)), 500 - i) for i, a in enumerate(order)}
