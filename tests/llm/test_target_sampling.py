"""Sampling towards a target against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

from boheom.llm import target_sampling
from tests.llm.texts import by_key, documents, frame, sentence


def buckets(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(docs, target):
    own = {row[0]: buckets(row[1]) for row in docs}
    source, wanted = Counter(b for _, bs in own.values() for b in bs), Counter(b for text in target for b in buckets(text)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (wanted.total() + 10_000))))
    out = {}
    for key, (words, bs) in own.items():
        weight = sum(map(gain, bs)) // len(bs) if bs else 0
        draw = (int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        out[key] = [len(bs), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None]
    enough = sorted((k for k in own if own[k][0] >= 20), key=lambda k: (-out[k][2], k))
    for rank, key in enumerate(enough[:25 * len(enough) // 100], 1):
        out[key][3] = rank
    return out


def test_weights_and_draw_equal_plain_python(spark):
    docs = documents() + [(10_000 + i, sentence(i % 37, 20 + i % 9), "xx", "clash", "clash", "clash") for i in range(200)]
    target = [sentence(5, 60), None, "", sentence(1, 80), "Ünïcode — ½"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id int, text string")
    found = by_key(target_sampling.resample(frame(spark, docs), benchmark))
    assert {k: list(row)[1:] for k, row in found.items()} == expected(docs, target)


def test_empty_tables_and_missing_keys(spark):
    none = spark.createDataFrame([], "text string")
    assert target_sampling.resample(frame(spark, []), none).collect() == []
    rows = [(None, sentence(1, 30), "", "", "", ""), (1, sentence(1, 30), "", "", "", ""), (1, sentence(1, 30), "", "", "", "")]
    found = target_sampling.resample(frame(spark, rows), none, hundredths=100).collect()
    assert sorted((r.doc_id, r.rank) for r in found) == [(1, 1), (1, 2)]
