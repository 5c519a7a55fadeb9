"""Piece encoding: equal to the reference library without dropout, lossless with it."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from terracat.llm import pieces

TEXTS = ["Hello  world\n\ta ", " lead", "a", "", "  ", "ﬁ①Å é", "\x00é�", "a\r\nb", "​", "<s> </s> <0x0A> <unk>",
         "   a   b    ", "word " * 3000, "x" * 5000, "über die Brücke gehen 😀😀"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocab(model_file):
    return pieces.read_vocabulary(model_file)


def ids_of(texts, vocab, **options):
    ids, at = pieces.encode_texts(texts, vocab, **options)
    return [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


def test_without_dropout_equals_the_library(vocab, model_file):
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert [x.tolist() for x in ids_of(TEXTS, vocab)] == [sp.encode(t) for t in TEXTS]


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_is_lossless_and_repeatable(vocab, dropout):
    texts = [*TEXTS, "▁ as a character"]
    first, again, other = (ids_of(texts, vocab, dropout=dropout, seed=s) for s in (1, 1, 2))
    assert [pieces.decode_ids(x, vocab) for x in first] == texts
    assert [x.tolist() for x in first] == [x.tolist() for x in again]
    if dropout < 1:
        assert [x.tolist() for x in first] != [x.tolist() for x in other]


def test_every_occurrence_of_a_word_is_drawn_by_itself(vocab):
    (whole,), (ids,) = ids_of(["extraordinary"], vocab), ids_of(["extraordinary " * 20000], vocab, dropout=0.1, seed=1)
    blank = np.array([b.startswith(b" ") for b in vocab.bytes_of])
    forms = Counter(tuple(x.tolist()) for x in np.split(ids, np.flatnonzero(blank[ids])))
    assert len(forms) > 50 and forms[tuple(whole.tolist())] > 4000


def test_frame_keeps_nulls_and_other_columns(spark, vocab):
    rows = [(1, None, "n", 7), (2, "", "e", 8), (3, "some text", None, 9), (3, "some text", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, N_IDS int")
    got = {(r.doc_id, r.source, None if r.ids is None else len(r.ids), r.n_ids, r.lossless)
           for r in pieces.encode(docs, vocab, dropout=0.2).collect()}
    assert {(1, "n", None, None, True), (2, "e", 0, 0, True)} <= got and len(got) == 3 and all(g[4] for g in got)
    assert pieces.encode(docs.limit(0), vocab).count() == 0
