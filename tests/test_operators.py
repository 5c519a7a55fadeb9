"""Operators on small hand-made frames, checked against brute-force Python."""

from __future__ import annotations

import json
import math
import random
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from terracat.operators import filters as FL
from terracat.operators import geometry as G
from terracat.operators import paging as P
from terracat.operators import timeseries as TS
from terracat.operators.graph import transitive_closure
from terracat.operators.partition_tree import partition_tree


@pytest.fixture
def small_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_group_positions_with_a_hot_group(spark, small_batches):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 50), i) for i in range(60)] + [(f"g{i % 5}", rnd.randint(0, 9), 100 + i) for i in range(25)]
    rows += [(None, 1, 500), (None, 0, 501)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {r.id: r._pos for r in P.group_positions(df, ["g"], [F.col("v"), F.col("id")], num_partitions=6).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))):
            want[r[2]] = pos
    assert got == want


def test_nearest_rank_uses_half_even_index(spark):
    vals = [("a", float(v)) for v in range(11)] + [("b", 5.0)] + [("c", float(v)) for v in (3, 1, 2, 4)]
    df = spark.createDataFrame(vals, "k string, x double")
    got = {r.k: (r.n, r.p_value, r.max_value) for r in P.nearest_rank(df, ["k"], "x", 0.95).collect()}
    # n=11: the index is round(0.95 * 10); the product is 9.4999.. in binary floating point, so 9
    assert got["a"] == (11, float(round(0.95 * 10)), 10.0)
    assert got["b"] == (1, 5.0, 5.0)
    assert got["c"] == (4, float(sorted([3, 1, 2, 4])[round(0.95 * 3)]), 4.0)


def test_nearest_rank_of_odd_groups(spark):
    vals = [("tied", 2.0)] * 40 + [("tied", 1.0)] * 2 + [("nan", v) for v in (1.0, math.nan, 3.0)] + [("nulls", None), ("nulls", 4.0), ("none", None), (None, 7.0)]
    df = spark.createDataFrame(vals, "k string, x double")
    got = {r.k: (r.n, r.p_value, str(r.max_value)) for r in P.nearest_rank(df, ["k"], "x", 0.5).collect()}
    assert got == {"tied": (42, 2.0, "2.0"), "nan": (3, 3.0, "nan"), "nulls": (1, 4.0, "4.0")}
    assert P.nearest_rank(df.filter("k = 'none'"), ["k"], "x", 0.5).collect() == []


def test_global_index_is_a_total_order_position(spark):
    rows = [(i % 7, i) for i in range(40)]
    df = spark.createDataFrame(rows, "a int, b int")
    got = {(r.a, r.b): r._idx for r in P.global_index(df, [F.col("a"), F.col("b")], 5).collect()}
    want = {k: i for i, k in enumerate(sorted(rows))}
    assert got == want


def test_prefix_max_before(spark, small_batches):
    rnd = random.Random(3)
    rows = [(i, float(rnd.randint(0, 100))) for i in range(50)]
    df = spark.createDataFrame(rows, "id int, v double")
    got = {r.id: r._max_before for r in P.prefix_max_before(df, [F.col("id")], "v", 4).collect()}
    best, want = None, {}
    for i, v in rows:
        want[i] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_offset_page_has_next_and_total(spark):
    df = spark.createDataFrame([(i,) for i in range(25)], "i int")
    page = P.offset_page(df, [F.col("i")], 20, 4).collect()
    assert [r.i for r in page] == [20, 21, 22, 23] and all(r.has_next for r in page) and page[0].number_matched == 25
    last = P.offset_page(df, [F.col("i")], 22, 4).collect()
    assert [r.i for r in last] == [22, 23, 24] and not any(r.has_next for r in last)


def test_keyset_page(spark):
    df = spark.createDataFrame([(i // 3, i) for i in range(12)], "a int, b int")
    got = [(r.a, r.b) for r in P.keyset_page(df, ["a", "b"], (1, 4), 3).collect()]
    assert got == [(1, 5), (2, 6), (2, 7)]


def test_transitive_closure_cycle_self_edge_diamond(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("s", "s"), ("d", "e"), ("d", "f"), ("e", "g"), ("f", "g"), ("d", "e")]
    df = spark.createDataFrame(edges, "p string, c string")
    got = {(r.a, r.b): r.depth for r in transitive_closure(df, "p", "c").collect()}
    adj = {}
    for p, c in set(edges):
        adj.setdefault(p, set()).add(c)
    want = {}
    for s in adj:
        frontier, depth, seen = {s}, 0, {}
        while frontier:
            depth += 1
            nxt = set()
            for n in frontier:
                for m in adj.get(n, ()):
                    if (s, m) not in want:
                        want[(s, m)] = depth
                        nxt.add(m)
            frontier = nxt
    assert got == want
    assert got[("a", "a")] == 3 and got[("s", "s")] == 1 and got[("d", "g")] == 2


def _pip(x, y, ring):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def test_access_policies_deny_wins_and_empty_allow(spark):
    rows = [("r1", "A", "x", ["draft"]), ("r2", "A", "x", ["ok"]), ("r3", "A", "y", None), ("r4", "B", None, ["draft"]),
            ("r5", "C", "x", None)]
    df = spark.createDataFrame(rows, "id string, coll string, kind string, tags array<string>")
    policies = [FL.AccessPolicy("sa", "A", allow=[FL.Clause("kind", "in", ["x"])], deny=[FL.Clause("tags", "in", ["draft"])]),
                FL.AccessPolicy("sb", "B", allow=[]), FL.AccessPolicy("sc", "C", allow_all=True, deny_all=True)]
    fields = {"kind": (F.col("kind"), False), "tags": (F.col("tags"), True)}
    got = {r.id: r.scope for r in FL.apply_access(df, policies, lambda n: fields[n], "coll").collect()}
    assert got == {"r2": "sa"}


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    import datetime as dt
    base = dt.datetime(2025, 1, 1, 22, 0)
    rows = []
    for k in ("s1", "s2"):
        t = base
        for _ in range(60):
            t = t + dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 90]))
            rows.append((k, t))
    rows.append(("s1", rows[3][1]))  # repeated instant
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = {(r.k, r.session_start, r.session_end, r.n) for r in TS.sessions(df, "k", "t", 1800).collect()}
    want = set()
    for k in ("s1", "s2"):
        ts = sorted(t for kk, t in rows if kk == k)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() > 1800:
                want.add((k, start, last + dt.timedelta(minutes=30), n))
                start, n = t, 0
            last, n = t, n + 1
        want.add((k, start, last + dt.timedelta(minutes=30), n))
    assert got == want


def _dp_reference(pts, tol):
    if len(pts) < 3:
        return list(pts)
    (ax, ay), (bx, by) = pts[0], pts[-1]
    best, idx = -1.0, 0
    for i in range(1, len(pts) - 1):
        px, py = pts[i]
        dx, dy = bx - ax, by - ay
        seg2 = dx * dx + dy * dy
        t = 0.0 if seg2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / seg2))
        d = ((px - (ax + t * dx)) ** 2 + (py - (ay + t * dy)) ** 2) ** 0.5
        if d > best:
            best, idx = d, i
    if best > tol:
        return _dp_reference(pts[:idx + 1], tol)[:-1] + _dp_reference(pts[idx:], tol)
    return [pts[0], pts[-1]]


def test_douglas_peucker_matches_recursive_reference(spark):
    rnd = random.Random(2)
    rings = []
    for _ in range(20):
        pts = [(rnd.uniform(0, 0.01), rnd.uniform(0, 0.01)) for _ in range(rnd.randint(3, 30))]
        rings.append(pts + [pts[0]])
    df = spark.createDataFrame([(i, [{"x": a, "y": b} for a, b in r]) for i, r in enumerate(rings)],
                               "i int, r array<struct<x:double,y:double>>")
    got = {row.i: [(p.x, p.y) for p in row.s] for row in df.select("i", G.douglas_peucker(F.col("r"), 0.0005).alias("s")).collect()}
    assert got == {i: _dp_reference(r, 0.0005) for i, r in enumerate(rings)}


def test_planar_measures_unit_square_and_l_shape(spark):
    from terracat.functions import geo
    sq = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    ell = [(0, 0), (2, 0), (2, 1), (1, 1), (1, 2), (0, 2), (0, 0)]
    df = spark.createDataFrame([(1, [{"x": float(a), "y": float(b)} for a, b in sq]),
                                (2, [{"x": float(a), "y": float(b)} for a, b in ell])], "i int, r array<struct<x:double,y:double>>")
    out = {row.i: row for row in df.select("i", F.abs(geo.signed_area("r")).alias("a"), geo.path_length("r").alias("p"),
                                          G.area_centroid("r").alias("c"), G.convex_hull_area("r").alias("h")).collect()}
    assert out[1].a == 1.0 and out[1].p == 4.0 and (out[1].c.x, out[1].c.y) == (0.5, 0.5) and out[1].h == 1.0
    assert out[2].a == 3.0 and out[2].h == 3.5 and out[2].a / out[2].h < 1


def test_uuid5_matches_python(spark):
    ns = "7b3f1d28-5c4a-4e9b-8a16-2f9c0e7d4b61"
    names = ["cat|coll|x", "city-parcels|parcels|ab c ", "é|ü|😀"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(G.uuid5(ns, F.col("n"))).collect()]
    assert got == [str(uuid.uuid5(uuid.UUID(ns), n)) for n in names]


def test_canonical_json_ignores_key_order(spark):
    docs = ['{"a": 1, "b": {"x": [1, {"q": 2, "p": 1}], "y": "s"}}', '{"b": {"y": "s", "x": [1, {"p": 1, "q": 2.0}]}, "a": 1.0}',
            '{"a": 2}', "{bad", None]
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    got = [r[0] for r in df.select(G.canonical_json(F.col("d"))).collect()]
    assert got[0] == got[1] and got[0] != got[2] and got[3] is None and got[4] is None


def test_snap_to_grid_drops_consecutive_repeats(spark):
    pts = [(0.00049, 0.0), (0.0004, 0.0001), (0.0015, 0.0), (-0.0005, 0.0), (0.0014, 0.0)]
    df = spark.createDataFrame([([{"x": a, "y": b} for a, b in pts],)], "r array<struct<x:double,y:double>>")
    got = [(p.x, p.y) for p in df.select(G.snap_to_grid(F.col("r"), 0.001)).first()[0]]
    assert got == [(0.0, 0.0), (0.002, 0.0), (-0.001, 0.0), (0.001, 0.0)]


def test_partition_tree_matches_recursive_split(spark):
    rnd = random.Random(9)
    items = []
    for i in range(300):
        x, y = rnd.uniform(-50, 50), rnd.uniform(-10, 10)
        w = rnd.uniform(0, 2)
        items.append((f"f{i}", {"xmin": x, "ymin": y, "xmax": x + w, "ymax": y + w}))
    items += [(f"d{i}", {"xmin": 5.0, "ymin": 5.0, "xmax": 5.0, "ymax": 5.0}) for i in range(40)]
    df = spark.createDataFrame(items, "id string, bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>")
    got = {r.id: (r.path, r.depth) for r in partition_tree(df, "id", max_items=25, max_depth=20).collect()}

    def split(members, path, depth, out):
        x0 = min(b["xmin"] for _, b in members); x1 = max(b["xmax"] for _, b in members)
        y0 = min(b["ymin"] for _, b in members); y1 = max(b["ymax"] for _, b in members)
        if len(members) <= 25 or depth >= 20:
            out.update({i: (path, depth) for i, _ in members}); return
        use_x = (x1 - x0) >= (y1 - y0)
        mid = (x0 + x1) / 2 if use_x else (y0 + y1) / 2
        c = lambda b: (b["xmin"] + b["xmax"]) / 2 if use_x else (b["ymin"] + b["ymax"]) / 2
        lo = [m for m in members if c(m[1]) < mid]; hi = [m for m in members if c(m[1]) >= mid]
        if not lo or not hi:
            out.update({i: (path, depth) for i, _ in members}); return
        for digit, part in (("0", lo), ("1", hi)):
            split(part, digit if path == "" else f"{path}_{digit}", depth + 1, out)

    want = {}
    split(items, "", 0, want)
    assert got == want


def _greedy(sizes, budget):
    out, cur, n = [], -1, 0
    fill, count = 0, 0
    for s in sizes:
        if count == 0 or fill + s > budget:
            cur, fill, count = cur + 1, 0, 0
        fill += s
        count += 1
        out.append(cur)
    return out


@pytest.mark.parametrize("seed,budget", [(1, 100), (2, 37), (3, 1000), (4, 5)])
def test_greedy_chunks_match_sequential_scan(spark, seed, budget):
    from terracat.operators.chunking import greedy_chunks
    rnd = random.Random(seed)
    sizes = [rnd.choice([0, 1, 3, 10, 20, 40, 99, 150]) for _ in range(300)]
    df = spark.createDataFrame([(f"k{i:04d}", s) for i, s in enumerate(sizes)], "k string, s int")
    got = [r.chunk for r in greedy_chunks(df, [F.col("k")], F.col("s"), budget, num_partitions=7).orderBy("k").collect()]
    assert got == _greedy(sizes, budget)


def test_neighbours_in_group_match_window_functions(spark):
    rnd = random.Random(21)
    rows = [("hot", i, rnd.choice([None, "u", "d", None]), float(i)) for i in range(80)]
    rows += [(f"g{i % 6}", i, rnd.choice([None, "u", "d"]), float(i)) for i in range(30)]
    rows += [(None, 900 + i, "u" if i == 0 else None, 1.0) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, t int, op string, v double")
    got = {(r.g, r.t): (r._prev_v, r._next_v, r._last_op)
           for r in P.neighbours_in_group(df, ["g"], [F.col("t")], ["v"], ["op"], num_partitions=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        grp = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        last = None
        for i, r in enumerate(grp):
            want[(g, r[1])] = (grp[i - 1][3] if i else None, grp[i + 1][3] if i + 1 < len(grp) else None, last)
            if r[2] is not None:
                last = r[2]
    assert got == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_neighbours_carry_across_many_partitions(spark, seed):
    rnd = random.Random(seed)
    rows = [("hot", i, "u" if rnd.random() < 0.02 else None, float(i)) for i in range(200)]
    rows += [("a", i, "d" if rnd.random() < 0.5 else None, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, t int, op string, v double")
    got = {(r.g, r.t): r._last_op for r in P.neighbours_in_group(df, ["g"], [F.col("t")], ["v"], ["op"], num_partitions=12).collect()}
    want = {}
    for g in ("hot", "a"):
        last = None
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            want[(g, r[1])] = last
            if r[2] is not None:
                last = r[2]
    assert got == want


def test_group_positions_two_keys_with_nulls(spark, small_batches):
    rnd = random.Random(17)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, 2, None]), rnd.random(), i) for i in range(120)]
    df = spark.createDataFrame(rows, "g1 string, g2 int, v double, id int")
    got = {r.id: r._pos for r in P.group_positions(df, ["g1", "g2"], [F.col("v"), F.col("id")], num_partitions=5).collect()}
    want = {}
    for key in {(r[0], r[1]) for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if (r[0], r[1]) == key), key=lambda r: (r[2], r[3]))):
            want[r[3]] = pos
    assert got == want
