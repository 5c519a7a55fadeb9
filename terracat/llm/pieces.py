"""Encoding text into the pieces of a SentencePiece BPE vocabulary, with merge-dropout, and
decoding it again without loss.

A text is cut before each run of blanks; no merge crosses such a cut. Every part has an
agenda of candidate merges, best score first and leftmost among equals. With dropout, a
candidate taken from the agenda is skipped if a hash keyed by the seed, the text, the part's
position in it and the number of candidates taken before falls below the rate. So every
occurrence of a word is drawn by itself, and the same seed always gives the same pieces. All
of them decode to the text. Characters outside the vocabulary become bytes.

Batches are processed as arrays: each round takes the best candidate of every part at once,
so there is no loop over characters or words. Occurrences of a word that skip the same
candidates are processed once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MARK = "▁"
PART = re.compile(" +[^ ]*")
NEVER = np.int64(1) << 30
#: Occurrences of a word with fewer skips than this share their work if they skip alike.
SHARED_SKIPS = 2
CHUNK = 2_000_000
SLOT_BITS = 19


@dataclass(frozen=True)
class Vocabulary:
    """``bytes_of``: what each id decodes to. ``char_id``: symbol of each code point; those from
    ``size`` up stand for characters that are no piece. ``pairs``, ``ranks``, ``joined``: the
    merges. ``slots``: two hash tables of merge numbers, the second for what collides in the
    first."""

    size: int
    bytes_of: list[bytes]
    byte_ids: np.ndarray
    char_id: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    joined: np.ndarray
    slots: list[tuple[int, np.ndarray]]


def _slot(pair: np.ndarray, factor: int) -> np.ndarray:
    return ((pair.astype(np.uint64) * np.uint64(factor)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _hash_tables(pairs: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Tables that together hold the number of every pair, one a slot."""
    tables, left, factor = [], np.arange(len(pairs)), 0x9E3779B97F4A7C15
    while len(left):
        table = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        at = _slot(pairs[left], factor)
        table[at] = left
        tables.append((factor, table))
        left, factor = left[table[at] != left], (factor * 0xD1342543DE82EF95 + 2) % (1 << 64) | 1
    return tables


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece BPE model with byte fallback. The file is read here only; tasks
    get its tables."""
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = sp.get_piece_size()
    pieces = [sp.id_to_piece(i) for i in range(size)]
    plain = {p: i for i, p in enumerate(pieces)
             if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
    byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
    bytes_of = [p.replace(MARK, " ").encode() if p in plain else b"" for p in pieces]
    for b, i in enumerate(byte_ids):
        bytes_of[i] = bytes([b])
    char_id = np.arange(0x110000, dtype=np.int64) + size
    for p, i in plain.items():
        if len(p) == 1:
            char_id[ord(p)] = i
    char_id[ord(" ")], char_id[ord(MARK)] = plain[MARK], size + ord(MARK)

    def symbol(part: str) -> int | None:
        return plain.get(part, size + ord(part) if len(part) == 1 else None)

    order = np.unique([-sp.get_score(i) for i in plain.values()], return_inverse=True)[1]
    merges = [(a * (size + 0x110000) + b, rank, i) for (p, i), rank in zip(plain.items(), order, strict=True)
              for cut in range(1, len(p)) if (a := symbol(p[:cut])) is not None and (b := symbol(p[cut:])) is not None]
    pairs, ranks, joined = (np.array(x, dtype=np.int64) for x in zip(*merges, strict=True))
    return Vocabulary(size, bytes_of, byte_ids, char_id, pairs, ranks, joined, _hash_tables(pairs))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _skips(keys: np.ndarray, step: int, dropout: float) -> np.ndarray:
    """Whether the occurrences with these ``keys`` skip the candidate they take at ``step``."""
    return _mixed(keys + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64))) < np.uint64(min(dropout, 1.0) * (2**64 - 2**12))


def _next_skip(keys: np.ndarray, start: np.ndarray, steps: np.ndarray, dropout: float) -> np.ndarray:
    """The first step from ``start`` and before ``steps`` that each occurrence skips, or -1."""
    found, left, step = np.full(len(keys), -1), np.flatnonzero(start < steps), 0
    while len(left):
        hit = _skips(keys[left], step, dropout) & (start[left] <= step)
        found[left[hit]] = step
        step += 1
        left = left[~hit & (steps[left] > step)]
    return found


def _segment(parts: list[str], keys: np.ndarray, until: np.ndarray, vocab: Vocabulary,
             dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all ``parts`` in a row, how many each part has, and how many candidates it
    took. ``keys`` decide what is skipped at the steps before ``until``; later none is."""
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    s = vocab.char_id[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    unit = np.repeat(np.arange(len(parts)), lengths)
    rank, whole = np.full(len(s), NEVER), np.zeros(len(s), dtype=np.int64)

    def look_up(at: np.ndarray) -> None:
        at = at[at < len(s) - 1]
        at = at[unit[at] == unit[at + 1]]
        pair = s[at] * (vocab.size + 0x110000) + s[at + 1]
        for factor, table in vocab.slots:
            found = table[_slot(pair, factor)]
            known = vocab.pairs[found] == pair
            rank[at[known]], whole[at[known]] = vocab.ranks[found[known]], vocab.joined[found[known]]
            taken = (found >= 0) & ~known  # only these can be in the next table
            at, pair = at[taken], pair[taken]

    look_up(np.arange(len(s)))
    done_s, done_unit = [], []
    steps, step = np.zeros(len(parts), dtype=np.int64), 0
    while len(s):
        first = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1])))
        best = np.minimum.reduceat((rank << 32) | np.arange(len(s)), first)
        at, busy = best & 0xFFFFFFFF, (best >> 32) < NEVER
        gone = np.zeros(len(s), dtype=bool)
        stale = np.zeros(len(s), dtype=bool)
        if not busy.all():
            gone = np.repeat(~busy, np.diff(np.append(first, len(s))))
            done_s.append(s[gone])
            done_unit.append(unit[gone])
            steps[unit[first[~busy]]] = step
        at = at[busy]
        if dropout > 0 and len(at):
            skipped = _skips(keys[unit[at]], step, dropout) & (step < until[unit[at]])
            rank[at[skipped]] = NEVER
            at = at[~skipped]
        s[at] = whole[at]
        gone[at + 1] = True
        stale[at] = True
        before = at[at > 0] - 1
        stale[before[unit[before] == unit[before + 1]]] = True
        rank[stale] = NEVER
        stay = ~gone
        s, unit, rank, whole, stale = s[stay], unit[stay], rank[stay], whole[stay], stale[stay]
        look_up(np.flatnonzero(stale))
        step += 1
    if not done_s:
        return s, np.zeros(len(parts), dtype=np.int64), steps
    owner = np.concatenate(done_unit)
    return np.concatenate(done_s)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(parts)), steps


def _as_bytes(s: np.ndarray, counts: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace symbols that are no piece by the ids of their UTF-8 bytes."""
    odd = s >= vocab.size
    if not odd.any():
        return s, counts
    chars, which = np.unique(s[odd] - vocab.size, return_inverse=True)
    coded = [chr(c).encode("utf-8", "replace") for c in chars]
    size = np.ones(len(s), dtype=np.int64)
    size[odd] = np.array([len(c) for c in coded])[which]
    out = np.repeat(s, size)
    start = np.cumsum(size) - size
    for n in range(4):
        some = size[odd] > n
        out[start[odd][some] + n] = vocab.byte_ids[np.array([c[n] if len(c) > n else 0 for c in coded])[which[some]]]
    ends = np.concatenate(([0], np.cumsum(size)))[np.concatenate(([0], np.cumsum(counts)))]
    return out, np.diff(ends)


def encode_texts(texts: list[str | None], vocab: Vocabulary, dropout: float = 0.0, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's ids start, with the end added. Null
    and empty texts have none."""
    split = [PART.findall(" " + t) if t else [] for t in texts]
    parts = np.array([len(x) for x in split], dtype=np.int64)
    flat = [p for x in split for p in x]
    if not flat:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
    number: defaultdict[str, int] = defaultdict(count().__next__)
    codes = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
    distinct = list(number)
    keys = np.zeros(len(flat), dtype=np.uint64)
    if dropout > 0:
        own = np.array([xxhash.xxh64_intdigest((t or "").encode("utf-8", "replace"), seed % (1 << 64)) for t in texts], dtype=np.uint64)
        turn = np.arange(len(flat)) - np.repeat(np.cumsum(parts) - parts, parts)
        keys = _mixed(np.repeat(own, parts) + turn.astype(np.uint64))
    # Each pass settles the occurrences that skip nothing more; the last one draws to the end.
    which, until = np.zeros(len(flat), dtype=np.int64), np.zeros(len(flat), dtype=np.int64)
    left, group, found, total = np.arange(len(flat)), codes, [], 0
    for skips in range(SHARED_SKIPS + 1):
        if skips == SHARED_SKIPS:
            group, until[left] = np.arange(len(left)), NEVER
        cases, one = np.unique(group, return_index=True)
        case = np.searchsorted(cases, group)
        some = left[one]
        *coded, steps = _segment([distinct[i] for i in codes[some].tolist()], keys[some], until[some], vocab, dropout)
        found.append(_as_bytes(*coded, vocab))
        which[left] = case + total
        total += len(cases)
        if dropout <= 0 or skips == SHARED_SKIPS:
            break
        skip = _next_skip(keys[left], until[left], steps[case], dropout)
        more = skip >= 0
        left, group = left[more], case[more] * (steps.max() + 1) + skip[more]
        until[left] = skip[more] + 1
        if not len(left):
            break
    ids, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
    starts, size = (np.cumsum(sizes) - sizes)[which], sizes[which]
    ends = np.cumsum(size)
    out = ids[np.arange(ends[-1]) + np.repeat(starts - (ends - size), size)].astype(np.int32)
    return out, np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(parts)))]


def decode_ids(ids: np.ndarray, vocab: Vocabulary) -> str:
    """The text that ``ids`` came from."""
    return b"".join(map(vocab.bytes_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def encode(docs: DataFrame, vocab: Vocabulary, text: str = "text", dropout: float = 0.0, seed: int = 0) -> DataFrame:
    """``docs`` without ``text``, with the piece ``ids`` of each whole text, their number ``n_ids``,
    and ``lossless``, whether they decode to the text again.

    A null text has null ids, an empty one none. Columns of ``docs`` named like a new column
    are replaced. Results leave in batches of a bounded number of characters.
    """
    new = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("n_ids", T.IntegerType()).add("lossless", T.BooleanType())
    others = [c for c in docs.columns if c.lower() not in {text.lower(), *new.names}]
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < batch.num_rows:
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + CHUNK)))
                part = batch.slice(first, last - first)
                texts = part.column(0).to_pylist()
                ids, at = encode_texts(texts, shared.value, dropout, seed)
                null = np.array([t is None for t in texts])
                same = [t is None or decode_ids(ids[a:b], shared.value) == t for t, a, b in zip(texts, at[:-1], at[1:], strict=True)]
                found = [pa.ListArray.from_arrays(pa.array(at, pa.int32(), mask=np.append(null, False)), pa.array(ids)),
                         pa.array(np.diff(at), pa.int32(), mask=null), pa.array(same)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *found], names=[*others, *new.names])
                first = last

    schema = T.StructType([docs.schema[c] for c in others] + new.fields)
    return docs.select(text, *others).mapInArrow(coded, schema)
