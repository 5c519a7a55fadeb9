"""The prefix trie against a plain Python one. All conversations are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from terracat.llm import trie


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(set)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        inner = [below(child) for child in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        return max(1, sum(i[0] for i in inner)), saved + sum(i[1] for i in inner)

    rows = []
    for node, who in members.items():
        ends = ",".join(str(c) for c in sorted(who) if len(chats[c]) == len(node))
        rows.append((min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(children[node]),
                     *below(node), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def of_spark(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("block", [1, 3, 4])
def test_trie_matches_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "ID_BITS", 2)
    rng, chats = random.Random(block), {}
    for c in rng.sample(range(500), 90):
        start = list(chats[rng.choice(list(chats))]) if chats and rng.random() < 0.8 else []
        start = start[:rng.choice([0, 2, 4, 8, 12, 99])]
        chats[c] = start + [(rng.choice("ua"), rng.choice(["", "é", "go on", "x" * 30])) for _ in range(rng.choice([0, 0, 1, 5, 9]))]
    rows = [(c, d, *turn) for c, turns in chats.items() for d, turn in enumerate(turns, 1)]
    turns = spark.createDataFrame(rows, "conv_id long, depth long, role string, text string")
    members = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert of_spark(trie.prefix_trie(turns, members, block)) == plain_trie(chats)


def test_trie_of_odd_conversations(spark):
    rows = [(1, 1, "u", "b"), (1, None, None, "a"), (1, 1, "u", "b"), (2, 0, "", "a"), (2, 5, "u", "b"), (None, 1, "u", "lost"),
            (3, 1, "u", None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    numbered = trie.number_turns(chats)
    want = {1: [("", "a"), ("u", "b"), ("u", "b")], 2: [("", "a"), ("u", "b")], 3: [("u", "")], 4: []}
    members = spark.createDataFrame([(c,) for c in [1, 2, 3, 4, 4, None]], "conv_id long")
    assert of_spark(trie.prefix_trie(numbered, members)) == plain_trie(want)
    assert trie.prefix_trie(numbered.limit(0), members.limit(0)).count() == 0
    assert of_spark(trie.prefix_trie(numbered.limit(0), members)) == plain_trie(dict.fromkeys([1, 2, 3, 4], []))
