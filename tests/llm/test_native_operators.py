"""Sharding, fingerprints and benchmark search against plain Python."""

import re

import pytest
from pyspark.sql import functions as F

from boheom.llm import decontamination, fingerprints, sharding, storage
from tests.llm.texts import by_key, documents, frame, sentence


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(3000).withColumn("slot", F.lit("clash"))
    for shards in (1, 2, 7, 16):
        found = sharding.shard_rows(rows, "id", shards).collect()
        assert {row.shard for row in found} == set(range(shards))
        assert all(row.grown_shard in (row.shard, shards) for row in found)
        moved = sum(row.grown_shard == shards for row in found)
        assert abs(moved - 3000 / (shards + 1)) < 5 * (3000 / (shards + 1)) ** 0.5
        for shard in range(shards):
            slots = sorted(row.slot for row in found if row.shard == shard)
            assert slots == list(range(len(slots)))


def test_shards_of_odd_keys(spark):
    rows = spark.createDataFrame([(None,), (None,), (5,), (5,), (6,)], "k bigint")
    found = sharding.shard_rows(rows, "k", 4).collect()
    assert len(found) == 5
    assert len({(row.k, row.shard) for row in found}) == 3
    assert sharding.shard_rows(rows.where("k = 99"), "k", 4).collect() == []
    with pytest.raises(ValueError):
        sharding.jump_shard(F.col("k"), 0)


def shingles(text):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_estimate_likeness(spark):
    found = by_key(fingerprints.compare_with_edits(frame(spark)))
    texts = {row[0]: row[1] or "" for row in documents()}
    keys = sorted(texts)
    assert sorted(found) == keys
    for key, following in zip(keys, keys[1:] + keys[:1]):
        text, n = texts[key], len(texts[key]) // 4
        edited = text[:len(text) - n] + texts[following][:n]
        row = found[key]
        assert (row.n_chars, row.edited) == (len(text), edited)
        for near, other in ((row.near_edited, edited), (row.near_next, texts[following])):
            a, b = shingles(text), shingles(other)
            expected = len(a & b) / len(a | b) if a | b else 1.0
            assert abs(near - expected) < (0.2 if len(a | b) > fingerprints.SKETCH_SIZE else 1e-9)
    assert found[0].sketch == found[20].sketch  # equal texts


def test_merged_fingerprints_are_those_of_the_whole(spark):
    a, b = sentence(1, 900), sentence(1, 500) + " " + sentence(2, 500)
    left, right = fingerprints.sketch(F.lit(a)), fingerprints.sketch(F.lit(b))
    row = spark.range(1).select(
        fingerprints.distinct_shingles(left).alias("n"), fingerprints.containment(left, right).alias("within"),
        fingerprints.merge(left, right).alias("both"),
        F.slice(F.array_sort(F.array_union(fingerprints.sketch(F.lit(a), 10 ** 6), fingerprints.sketch(F.lit(b), 10 ** 6))), 1, 128).alias("whole")).first()
    assert row.both == row.whole
    assert abs(row.n / len(shingles(a)) - 1) < 0.3
    assert abs(row.within - len(shingles(a) & shingles(b)) / len(shingles(a))) < 0.25


def test_no_documents_to_fingerprint(spark):
    assert fingerprints.compare_with_edits(frame(spark, [])).collect() == []


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def benchmark_hits(texts: dict, items: list[tuple]) -> dict:
    out = {}
    for key, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            size = min(10, len(w))
            for i in range(len(w) - size + 1 if w else 0):
                for j in range(len(own) - size + 1):
                    if own[j:j + size] == w[i:i + size]:
                        hit |= set(range(j, j + size))
                        found.add(item)
        out[key] = (len(own), len(hit), found)
    return out


@pytest.mark.parametrize("broadcast_rows", [storage.BROADCAST_ROWS, 0])
def test_benchmark_windows_at_every_offset(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(storage, "BROADCAST_ROWS", broadcast_rows)
    item = sentence(50, 25)
    w = item.split()
    items = [(1, item), (2, "Short item"), (3, None), (4, " .. "), (5, " ".join(w[3:20]).upper()), (6, sentence(3, 12)), (7, "one")]
    rows = documents() + [(1000 + i, f"{sentence(i, i)}, {' - '.join(w[i % 9:i % 9 + 8 + i % 5])} {sentence(i + 1, 5)} short, ITEM", None, "", "", "")
                          for i in range(25)]
    docs, bench = frame(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")
    found = by_key(decontamination.benchmark_hits(docs, bench))
    expected = benchmark_hits({row[0]: row[1] for row in rows}, items)
    assert {key: (row.n_words, row.n_hit, set(row["items"])) for key, row in found.items()} == expected
    kept = by_key(decontamination.drop_contaminated(docs, bench))
    assert set(kept) == {key for key, (_, n_hit, _) in expected.items() if not n_hit}


def test_empty_benchmark_or_documents(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert all(row.n_hit == 0 for row in decontamination.benchmark_hits(frame(spark), none).collect())
    one = spark.createDataFrame([(1, "one")], none.schema)
    assert decontamination.benchmark_hits(frame(spark, []), one).collect() == []
