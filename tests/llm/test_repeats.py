"""Suffix arrays and repeat removal against plain sorting and counting."""

from collections import Counter

import numpy as np
import pytest

from boheom.llm import repeats
from boheom.llm.suffix_array import common_prefixes, suffix_array
from tests.llm.texts import by_key, documents, frame, sentence


def strip(texts: dict, length: int, keep_first: bool = False) -> dict:
    """Kept bytes and removed runs, by counting every string of ``length`` bytes."""
    data = {key: (text or "").encode() for key, text in texts.items()}
    count = Counter(d[i:i + length] for d in data.values() for i in range(len(d) - length + 1))
    out, seen = {}, set()
    for key, d in sorted(data.items()):
        covered = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1 and (not keep_first or d[i:i + length] in seen):
                covered[i:i + length] = True
            seen.add(d[i:i + length])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], covered]).astype(int)))
        out[key] = (bytes(b for b, gone in zip(d, covered) if not gone), list(zip(edges[::2].tolist(), edges[1::2].tolist())))
    return out


def found(df) -> dict:
    return {key: (bytes(row.kept), [tuple(run) for run in row.removed]) for key, row in by_key(df).items()}


def test_suffixes_and_prefixes_of_random_strings():
    draw = np.random.default_rng(1)
    for turn in range(150):
        part = draw.integers(1, draw.integers(2, 6), draw.integers(0, 50)).astype(np.uint8)
        text = np.concatenate([part, part, [0]] if turn % 3 == 0 else [part, [0]]).astype(np.uint8)
        data = text.tobytes()
        assert suffix_array(text, len(text)).tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        for depth in (1, 4):
            order = suffix_array(text, depth)
            assert [data[i:i + depth] for i in order] == sorted(data[i:i + depth] for i in range(len(data)))
            common = common_prefixes(text, order, depth)
            for a, b in zip(order, order[1:]):
                same = next((k for k in range(depth) if data[a + k:a + k + 1] != data[b + k:b + k + 1]), depth)
                assert common[b] == same


@pytest.mark.parametrize("length, keep_first", [(40, False), (40, True), (200, False), (400, False), (400, True)])
def test_odd_documents(spark, length, keep_first):
    texts = {row[0]: row[1] for row in documents()}
    assert found(repeats.remove_repeats(frame(spark), length=length, keep_first=keep_first)) == strip(texts, length, keep_first)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_across_shards(spark, monkeypatch, keep_first):
    """Passages shared by different documents, in more shards than documents of a kind."""
    monkeypatch.setattr(repeats, "SHARD_ANCHORS", 5)
    passages = [sentence(100 + i, 30) for i in range(6)]
    rows = [(i, " ".join([sentence(i, 20), passages[i % 6], sentence(1000 + i, 9), passages[i * i % 5]]), None, "", "", "") for i in range(40)]
    assert found(repeats.remove_repeats(frame(spark, rows), length=80, keep_first=keep_first)) == strip({row[0]: row[1] for row in rows}, 80, keep_first)


def test_text_longer_than_a_piece(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE_BYTES", 1 << 10)
    monkeypatch.setattr(repeats, "_PLACE", np.uint64(2047))
    text = sentence(1, 900) + sentence(2, 50) + sentence(3, 900) + sentence(2, 50)
    data = {0: text, 1: sentence(4, 100) + text[3000:3600]}
    marks = [set(), set()]
    for owner, anchor, low, high in repeats.anchors([data[0].encode(), data[1].encode()], 100):
        for i, a, start, end in zip(owner, anchor, low, high):
            marks[i] |= {(int(a), s) for s in range(start, end + 1)}
    # Every string has an anchor, and equal strings have the same one.
    anchor_of = {}
    for i in (0, 1):
        assert {s for _, s in marks[i]} == set(range(len(data[i]) - 99))
        for a, s in marks[i]:
            anchor_of.setdefault(data[i][s:s + 100], set()).add(a)
    assert all(len(a) == 1 for a in anchor_of.values())


def test_no_documents(spark):
    assert repeats.remove_repeats(frame(spark, [])).collect() == []
