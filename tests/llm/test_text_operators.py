"""Text operators against brute force and hand-made odd rows. All texts are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from terracat.llm import exact, language, mixing, neighbours, passages, queries, simhash, toxicity, warc

ODD = "doc_id long, text string, lang string, source string, N string, Score int"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, None, None, None, "a", 1), (2, "", "en", None, None, 2), (3, "one two", "en", "b", "c", None),
            (4, "one two", "fr", "a", "c", 3), (4, "one two", "fr", "a", "c", 3), (5, "long text here. " * 4000, "en", "a", "", 0)]
    return spark.createDataFrame(rows, ODD)


def test_exact_duplicates(spark, odd):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(odd).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (4, 3, False), 4: (4, 3, True), 5: (5, 1, True)}
    assert exact.exact_duplicates(odd.limit(0)).count() == 0


def test_exact_duplicate_groups_match_sql(spark, sf_dir):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf_dir}/documents.parquet'")
        want = {tuple(r) for r in db.execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()}
    assert {tuple(r) for r in queries.exact_duplicate_groups(spark, sf_dir).collect()} == want


def test_repeated_passages_match_brute_force(spark):
    rng, length = random.Random(5), 24
    part = "".join(rng.choice("ab") for _ in range(60))
    texts = [part + "x" + part, part[5:50] + "yy", None, "", "short", "z" * 90, "é" * 40,
             *("".join(rng.choice("ab") for _ in range(rng.randrange(20, 90))) for _ in range(40)), part]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i:i + length]] = seen.get(d[i:i + length], 0) + 1
    got = {r.doc_id: r for r in passages.drop_repeats(docs, length=length, anchor=10).collect()}
    for n, d in enumerate(data):
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - length + 1):
            gone[i:i + length] |= seen[d[i:i + length]] > 1
        left = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        assert (got[n].n_removed, got[n].kept_sha256) == (int(gone.sum()), hashlib.sha256(left).hexdigest())


def test_repeated_passages_of_rows_with_one_id(spark):
    shared, single, other = "".join(map(str, range(60))), "x" + "ab" * 70 + "cde" * 20, "q" * 3 + "".join(map(str, range(300, 360)))
    rows = [(7, shared), (7, single[:140]), (8, shared), (None, other), (None, shared), (None, other[:50]), (9, other), (10, "xyz" + "".join(map(chr, range(65, 90))))]
    got = passages.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=24, anchor=10).collect()
    found = sorted((str(r.doc_id), r.n_bytes, bytes(r.kept_bytes)) for r in got)
    texts = [t.encode() for _, t in rows]
    want = []
    for (doc_id, _), data in zip(rows, texts, strict=True):
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 23):
            times = sum(t[j:j + 24] == data[i:i + 24] for t in texts for j in range(len(t) - 23))
            gone[i:i + 24] |= times > 1
        want.append((str(doc_id), len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    assert found == sorted(want)


@pytest.mark.parametrize("crowd", [64, 1])
def test_simhash_links_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.RandomState(1)
    base = rng.randint(0, 2**62, 30)
    codes = np.unique(np.concatenate([base, *(base ^ (1 << rng.randint(0, 62, 30)) for _ in range(4))]))
    root = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if int(codes[i] ^ codes[j]).bit_count() <= 2:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    links = simhash.links(spark.createDataFrame([(int(c),) for c in codes], "code long"))
    got = dict(simhash.components(links).collect())
    assert [got.get(int(c), int(c)) for c in codes] == [int(codes[r]) for r in root]


def test_near_duplicates_odd_rows(odd):
    got = {r.doc_id: (r.code == 0, r.component_id) for r in simhash.near_duplicates(odd).collect()}
    assert got[1] == got[2] == (True, 1) and got[3] == got[4] == (False, 3)
    assert {r.doc_id for r in simhash.drop_near_duplicates(odd).collect()} == {1, 3, 5}


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(0, 40), ["a", "b", "c", None][i % 4]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got, again = (mixing.mix(docs).collect() for _ in range(2))
    assert sorted(got) == sorted(again) and max(r.copies for r in got) <= 2
    for source in ("a", "b", "c", None):
        some = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in some) - some[0].target) <= 80
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r.size for r in got))


def test_mix_odd_rows(odd):
    mixed = mixing.mix(odd)
    assert {r.doc_id for r in mixed.collect()} == {1, 2, 3, 4, 5}
    assert mixing.apply_mix(odd, mixed).columns == odd.columns
    assert mixing.mix(odd.limit(0)).count() == 0


def test_page_text_with_open_head_and_cut_payload():
    page = "<html><head><title>T</title><meta name=a><style>b {}</style><body><p>First words<p>Second"
    assert warc.plain_text(page) == "First words\nSecond"
    lines_in = "\n".join(f"line {i * i}" for i in range(3000))
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\nContent-Encoding: gzip\r\n\r\n" + gzip.compress(lines_in.encode())
    text = list(warc.derive_one("r", None, None, block[:-2000]))[1]["block"]  # cut off for this test
    assert len(text) > 1000 and lines_in.startswith(text)


def test_mix_takes_rows_without_an_id(spark):
    rows = [(None, "one two three", "a"), (None, "four", "a"), (1, "five six", "b"), (2, "seven", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, weights=(1, 1), share=1.0, most=2.0)
    copies = {r.doc_id: r.copies for r in mixed.collect()}
    assert set(copies) == {None, 1, 2} and None not in copies.values()
    ones = mixed.withColumn("copies", F.lit(2))
    assert mixing.apply_mix(docs, ones).filter("doc_id is null").count() == 4


def test_languages_and_odd_rows(spark, sf_dir, odd):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    held = queries.languages(spark, sf_dir).filter("held_out").join(docs, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    got = {r.doc_id: r.p.lang for r in odd.select("doc_id", language.predict(odd, language.fit(odd)).alias("p")).collect()}
    assert got[1] == got[2] == "und" and got[5] == "en"
    assert language.fit(odd.limit(0)).languages == []


def test_toxicity_held_out_and_inserted_letters(spark, sf_dir, odd):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    held = queries.toxicity_scores(spark, sf_dir).filter("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in held if r.toxic == x] for x in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.85
    slots, table = toxicity.landmark_table(["idiot"])
    assert toxicity.describe(["you id.i.ot", "i d i o t", "an idiiot"], slots, table).min() > 0
    assert toxicity.describe([None, "", "a clean text"], slots, table).max() == 0
    assert toxicity.fit(odd, odd.select("doc_id", F.lit(1).alias("toxic"))) is None


def test_neighbours_recall_and_odd_vectors(spark):
    x = np.random.RandomState(2).randn(1500, 16) * np.linspace(0.5, 2, 1500)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"), k=10, block=600).collect()
    hits = 0
    for q in range(0, 1500, 50):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 300 and hits >= 270
    assert neighbours.nearest(vectors.filter("vec_id >= 9000"), vectors).count() == 0


def test_warc_derivatives_refer_to_their_response(spark):
    page = b"<title>T &amp; U</title><script>no()</script><p>Hello <b>you</b><p>there <a href='/x'>x</a>"
    rows = [("<urn:uuid:1>", "http://a.example/", "2025-01-01T00:00:00Z", b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page),
            ("<urn:uuid:2>", None, None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"), ("<urn:uuid:3>", None, None, None),
            (None, "http://b.example/", None, b"")]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")
    got = {(r.refers_to, r.warc_type): r for r in warc.derivatives(responses).withColumn("raw", warc.serialised()).collect()}
    text = got["<urn:uuid:1>", "conversion"]
    assert text.block == "Hello you\nthere x" and text.source_digest == warc.digest(page)
    assert text.source_headers == {"content-type": "text/html"} and "WARC-Refers-To: <urn:uuid:1>\r\n" in text.raw
    assert '"title": "T & U"' in got["<urn:uuid:1>", "metadata"].block
    assert ("<urn:uuid:2>", "conversion") not in got and ("<urn:uuid:3>", "metadata") in got and len(got) <= 5


def test_neighbours_of_equal_vectors_and_other_lengths(spark):
    rng = np.random.RandomState(9)
    for size in (45, 51):
        base = rng.normal(size=(3, 64))
        rows = [(i, base[i % 3].tolist()) for i in range(size)] + [(900, [1.0] * 65), (901, [2.0, 1.0]), (902, [1.0, 1.0])]
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        got = neighbours.nearest(vectors, vectors, k=20).orderBy("query_id", "rank").collect()
        for q in range(size):
            mine = [(r.score, r.vec_id) for r in got if r.query_id == q]
            assert mine == sorted(mine, key=lambda m: (-m[0], m[1])) and len(mine) == 20
            alike = [m for m in mine if m[1] % 3 == q % 3]
            assert len({score for score, _ in alike}) == 1 and [i for _, i in alike] == [i for i in range(size) if i % 3 == q % 3 and i != q][:len(alike)]
        assert [(r.query_id, r.vec_id, r.score) for r in got if r.query_id >= 900] == [(901, 902, 3.0), (902, 901, 3.0)]
