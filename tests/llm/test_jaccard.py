"""The shingle-set join against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from terracat.llm import jaccard


def sets_of(texts, words):
    found = []
    for t in texts:
        w = (t or "").encode().lower().split()
        found.append({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    return found


def brute_force(texts, words=5, percent=80):
    sets = sets_of(texts, words)
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def varied(rng, base, changes):
    words = base.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


@pytest.mark.parametrize("per_entry", [16, 0.2])
def test_components_match_brute_force(spark, monkeypatch, per_entry):
    monkeypatch.setattr(jaccard, "PAIRS_PER_ENTRY", per_entry)
    rng = random.Random(2)
    prose = [" ".join(rng.choice("abcdefghijklmnop") * rng.randrange(1, 4) for _ in range(n)) for n in (6, 9, 30, 80, 200)]
    texts = [None, "", " \t", "One two", "one  TWO", "one two three", "É a b c d e", "é a b c d e", *prose]
    texts += [varied(rng, p, rng.randrange(6)) for p in prose[2:] for _ in range(40)] + [p.upper() for p in prose]
    texts += [prose[2] + " " + varied(rng, prose[3], 2) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert got == brute_force(texts)


def test_limit_is_exact(spark):
    words = [f"w{i}" for i in range(13)]
    just, short = words[:12] + ["x"], words[:11] + ["x"]
    texts = [" ".join(words), " ".join(just), " ".join(short)]
    sets = sets_of(texts, 5)
    assert [100 * len(sets[0] & s) / len(sets[0] | s) for s in sets[1:]] == [80.0, 70.0]
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {i: root for i, (_, root) in brute_force(texts).items()}


def test_odd_rows(spark):
    rows = [(7, "a b c d e f"), (7, "other words stand in this one"), (None, "A b c d e f"), (3, "a b c d e f"), (None, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect())
    assert got == sorted([("7", 2, 3), ("7", 2, 7), ("None", 2, 3), ("3", 2, 3), ("None", 0, None), ("5", 0, 5)])
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_longer_prefixes_where_shingles_are_rare():
    rare, then_common = np.ones(40), np.concatenate([np.ones(21), np.full(19, 1e6)])
    assert jaccard.choose_matches(rare, 100, 21) > jaccard.choose_matches(then_common, 100, 21) == 1


@pytest.mark.parametrize("per_entry", [16, 0.2])
def test_loose_groups_match_brute_force(spark, monkeypatch, per_entry):
    monkeypatch.setattr(jaccard, "DENSE", 0)
    test_components_match_brute_force(spark, monkeypatch, per_entry)


def test_pairs_of_loose_groups_match_brute_force(spark, monkeypatch):
    groups = jaccard._groups
    monkeypatch.setattr(jaccard, "_groups", lambda entries: groups(entries).withColumn("dense", F.lit(False)))
    test_components_match_brute_force(spark, monkeypatch, 16)


def test_groups_in_many_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 5000)
    test_components_match_brute_force(spark, monkeypatch, 16)


def test_versions_of_a_template_are_not_paired_for_each_shared_shingle(spark, monkeypatch):
    def pairs(*_):
        raise AssertionError("a dense group was joined entry by entry")

    monkeypatch.setattr(jaccard, "_candidates", pairs)
    rng = random.Random(5)
    template = " ".join(f"w{i}" for i in range(150))
    texts = [varied(rng, template, rng.randrange(1, 9)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert got == brute_force(texts)


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_sketches_lose_no_link(percent):
    rng, sets = np.random.default_rng(1), []
    for _ in range(144):
        if len(sets) % 12 == 0:
            base = rng.integers(0, 2**63, rng.integers(1, 900)).astype(np.uint64)
        fresh = rng.integers(0, 2**63, 1 + int(len(base) * rng.random() / 10)).astype(np.uint64)
        sets.append(np.unique(np.concatenate([base[rng.random(len(base)) > 0.3 * rng.random()], fresh])))
    sizes, apart = np.array([len(s) for s in sets]), np.arange(len(sets))
    family = jaccard.linkable([jaccard.sketch(s) for s in sets], sizes, apart, percent)
    assert (family == family[jaccard.linked(sets, percent)]).all()
    assert (jaccard.linkable([jaccard.sketch(s) for s in sets], sizes, apart * 0, percent) == apart).all()


@pytest.mark.parametrize("changes", [3, 60])
def test_sets_of_a_large_group_do_not_move_once_for_each_block(spark, monkeypatch, changes):
    moved, compared = [], jaccard._compared

    def counted(dealt, connect):
        moved.append(0 if "size" in dealt.columns else dealt.count())  # sketches come with the size
        return compared(dealt, connect)

    monkeypatch.setattr(jaccard, "BLOCK", 20_000)
    monkeypatch.setattr(jaccard, "_compared", counted)
    rng = random.Random(6)
    template = " ".join(f"w{i}" for i in range(400))
    texts = [varied(rng, template, changes) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert got == brute_force(texts)
    assert sum(moved) <= 2 * len(texts)
