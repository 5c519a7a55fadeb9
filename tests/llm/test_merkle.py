"""The Merkle manifest against a plain Python one. All rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from terracat.llm import merkle, running


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each leaf's siblings by level, from a list of leaves."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            first = place - place % 8
            paths[leaf].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 8])))
        nodes, at = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [p // 8 for p in at]
    return nodes[0], paths


def expected(rows):
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups}
    trees = {g: climb([r[2] for r in leaves[g]]) for g in groups}
    root, over = climb([trees[g][0] for g in groups])
    return sorted((str(r[0]), str(g), r[2], trees[g][0], root, tuple(trees[g][1][i] + over[k]))
                  for k, g in enumerate(groups) for i, r in enumerate(leaves[g]))


@pytest.mark.parametrize("odd", [False, True])
def test_manifest_matches_plain_python(spark, odd):
    rng = random.Random(3)
    ids = rng.sample(range(-300, 40_000), 700) + [2**62, -2**63]
    rows = [(i, rng.choice(["en", "fr", "é", ""] + [None] * odd), digest(str(i))) for i in ids] + [(5_000_000, "lone", digest("lone"))]
    if odd:
        rows += [(i, "en", digest(str(i), "again")) for i in ids[:20] * 2] + [(None, "en", digest(str(i))) for i in range(12)]
    found = merkle.manifest(spark.createDataFrame(rows, "doc_id long, lang string, at string"), "doc_id", "lang", "at")
    got = found.withColumn("folded", merkle.fold(F.col("at"), F.col("path"))).collect()
    assert {r.folded for r in got} == {got[0].root}
    assert sorted((str(r.doc_id), str(r.lang), r["at"], r.subroot, r.root, tuple((a, b) for a, b in r.path)) for r in got) == expected(rows)


def test_small_manifests(spark):
    leaf = digest("leaf")
    one = spark.createDataFrame([(1, None, leaf)], "doc_id long, lang string, leaf string")
    assert merkle.manifest(one, "doc_id", "lang", "leaf").collect() == [(1, None, leaf, leaf, leaf, [])]
    assert merkle.manifest(one.limit(0), "doc_id", "lang", "leaf").count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "abc"), ("", "abc"), ("é", None)], "a string, b string")
    got = [r[0] for r in rows.select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest("1:a2:bc"), digest("2:ab1:c"), digest("-3:abc"), digest("0:3:abc"), digest("2:é-")]


@pytest.mark.parametrize("total", [F.sum, F.bit_xor])
def test_totals_before_over_long_and_sparse_groups(spark, total):
    rng = random.Random(4)
    rows = [(g, p, rng.randrange(1000)) for g in ("a", None) for p in rng.sample(range(-50_000, 50_000), 300) + [2**50]]
    found = running.totals_before(spark.createDataFrame(rows, "g string, p long, v long"), "g", "p", ["v"], total)
    for g, p, _, before in found.collect():
        want = 0
        for v in (r[2] for r in rows if r[0] == g and r[1] < p):
            want = want ^ v if total is F.bit_xor else want + v
        assert before == want
