"""Removing passages that occur more than once in a corpus.

A passage is repeated if a string of a given number of bytes starts at two
places. Equal strings are found with suffix arrays, one for each shard of the
corpus. To keep those small and to bring equal strings together, each string is
first marked by the smallest hash among the shorter strings in it, its anchor:

1. Only strings whose anchor occurs twice can be repeated. They are few.
2. Documents are put in shards by an anchor, so most copies meet in one.
3. A shard's suffix array puts equal strings next to each other.
4. Strings whose anchor also occurs in other shards are compared across shards
   by a fingerprint, of which each shard sends one for all its equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boheom.llm.shingles import mix, powers
from boheom.llm.storage import limit_batches, stored
from boheom.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 400
#: Bytes of text hashed together, and about how many anchors a shard holds.
PIECE_BYTES, SHARD_ANCHORS = 1 << 18, 4_000
_PLACE = np.uint64(2 * PIECE_BYTES - 1)
_BASE = 0xA0761D6478BD642F
_SEPARATOR = 0xFF  # no byte of UTF-8 text, moved up by one, comes near it

MARK_SCHEMA = "id bigint, anchor bigint, low bigint, high bigint"
FOUND_SCHEMA = "id bigint, low bigint, high bigint, fingerprint bigint"


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on."""
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)))
    sums = np.concatenate([np.zeros(1, np.uint64), sums])
    return mix((sums[size:] - sums[:-size]) * powers(pow(_BASE, -1, 1 << 64), len(data) - size + 1))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    least, covered = values, 1
    while 2 * covered <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    count = len(values) - width + 1
    return np.minimum(least[:count], least[width - covered:width - covered + count])


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (text, offset, bytes). A long text comes in pieces that overlap by less than a string."""
    group, size = [], 0
    for i, data in enumerate(texts):
        for start in range(0, len(data) - length + 1, PIECE_BYTES - length):
            piece = data[start:start + PIECE_BYTES - 1]
            if size + len(piece) > PIECE_BYTES:
                yield group
                group, size = [], 0
            group.append((i, start, piece))
            size += len(piece)
    if group:
        yield group


def anchors(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For strings of ``length`` bytes: text, anchor, and the first and last start that share the anchor's place."""
    short = length // 4
    for group in _pieces(texts, length):
        if not group:
            continue
        hashes = window_hashes(np.frombuffer(b"".join(data for _, _, data in group), np.uint8), short)
        # The place in the low bits tells equal hashes apart and picks the leftmost.
        least = _sliding_least(hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), length - short + 1)
        sizes = np.array([len(data) for _, _, data in group])
        begins = np.cumsum(sizes) - sizes
        edge = np.zeros(len(least) + 1, np.int8)
        edge[begins] += 1
        edge[begins + sizes - length + 1] -= 1
        inside = np.cumsum(edge[:-1]) > 0  # strings that don't reach into the next piece
        change = np.append(True, least[1:] != least[:-1])
        change[begins] = True
        low = np.flatnonzero(inside & change)
        high = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True))
        owner = np.searchsorted(begins, low, "right") - 1
        shift = np.array([start for _, start, _ in group])[owner] - begins[owner]
        yield np.array([i for i, _, _ in group])[owner], hashes[least[low] & _PLACE].view(np.int64), low + shift, high + shift


def mark_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``MARK_SCHEMA`` rows of ``id`` and ``text``."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for owner, anchor, low, high in anchors([t.as_py() or b"" for t in batch["text"]], length):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (ids[owner], anchor, low, high))), ["id", "anchor", "low", "high"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(mark, MARK_SCHEMA)


def _runs(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each id, in order, as runs without a gap."""
    if not len(places):
        return ids, places, places
    starts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (places[1:] != places[:-1] + 1)))
    ends = np.append(starts[1:], len(places)) - 1
    return ids[starts], places[starts], places[ends]


def compare_in_shard(spans: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """``FOUND_SCHEMA`` rows for a shard's spans of text (``id``, ``low``, ``data``, ``crossing``).

    Rows without a fingerprint are starts of repeated strings, with ``keep_first``
    of all but the first of equal ones. The others are to be compared with other
    shards: the first of equal strings here. It has no id if it is among the rows
    without a fingerprint. ``crossing`` has the starts in the span, first and
    last, whose anchors occur elsewhere too.
    """
    spans = spans.take(pc.sort_indices(spans.select(["id", "low"]), [("id", "ascending"), ("low", "ascending")]))
    data = [np.frombuffer(d.as_buffer(), np.uint8) for d in spans["data"]]
    sizes = np.array([len(d) + 1 for d in data])
    begins = np.cumsum(sizes) - sizes
    text = np.full(sizes.sum() + 1, _SEPARATOR, np.uint8)
    text[-1] = 0
    abroad = np.zeros(len(text), bool)
    for begin, part, crossing in zip(begins, data, spans["crossing"].to_pylist()):
        text[begin:begin + len(part)] = np.minimum(part, 253) + 1
        for c in crossing:
            abroad[begin + c["low"]:begin + c["high"] + 1] = True
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(owner)) - begins[owner]
    whole = np.append(at + length < sizes[owner], False)  # strings within one span
    order = suffix_array(text, length)
    equal = common_prefixes(text, order, length)[order] >= length  # to the one before
    repeated = np.zeros(len(text), bool)
    repeated[order] = equal | np.append(equal[1:], False)
    first = np.zeros(len(text), bool)
    first[np.minimum.reduceat(order, np.flatnonzero(~equal))] = True  # spans are in order, so this is the first of all
    ids, lows = spans["id"].to_numpy(), spans["low"].to_numpy()
    cut = repeated & ~first if keep_first else repeated
    here = np.flatnonzero(cut & whole)
    found_ids, found_low, found_high = _runs(ids[owner[here]], lows[owner[here]] + at[here])
    asked = np.flatnonzero(first & whole & abroad)
    prints = window_hashes(text, length)[asked].view(np.int64) if len(asked) else np.zeros(0, np.int64)
    places = lows[owner[asked]] + at[asked]
    none = np.zeros(len(found_ids), bool)
    return pa.table({
        "id": pa.array(np.concatenate([found_ids, ids[owner[asked]]]), mask=np.concatenate([none, cut[asked]])),
        "low": np.concatenate([found_low, places]), "high": np.concatenate([found_high, places]),
        "fingerprint": pa.array(np.concatenate([np.zeros(len(none), np.int64), prints]), mask=np.concatenate([~none, np.zeros(len(asked), bool)]))})


def packed(text: Column) -> Column:
    """Texts compressed one by one, since they take most of the room when rows are exchanged."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3).compress
        return pa.array((compress(t.as_buffer()) for t in texts), pa.binary())

    return pack(text.cast("binary"))


def unpack(data: pa.Scalar) -> bytes:
    return zstandard.decompress(data.as_buffer())


def cut_spans(docs: DataFrame, length: int) -> DataFrame:
    """The stretches of packed ``data`` that hold strings with repeated anchors, from ``id``, ``shard``, ``data`` and ``marks``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("id", pa.int64()), ("shard", pa.int32()), ("low", pa.int64()), ("data", pa.binary()),
                          ("crossing", pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))])
        for batch in batches:
            rows = []
            for i, shard, data, marks in zip(*(batch[c] for c in ("id", "shard", "data", "marks"))):
                text, spans = unpack(data), []
                for m in sorted(marks.as_py(), key=lambda m: m["low"]):
                    if not spans or m["low"] > spans[-1]["high"] + 1:
                        spans.append({"low": m["low"], "high": m["high"], "crossing": []})
                    span = spans[-1]
                    span["high"] = max(span["high"], m["high"])
                    if m["crosses"]:
                        span["crossing"].append({"low": m["low"] - span["low"], "high": m["high"] - span["low"]})
                rows += [{"id": i.as_py(), "shard": shard.as_py(), "low": s["low"], "crossing": s["crossing"],
                          "data": text[s["low"]:s["high"] + length]} for s in spans]
            yield pa.RecordBatch.from_pylist(rows, schema=kind)

    return docs.mapInArrow(cut, "id bigint, shard int, low bigint, data binary, crossing array<struct<low:bigint,high:bigint>>")


def repeated_starts(docs: DataFrame, skipped: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """``id``, ``low`` and ``high``: first and last start of runs of repeated
    strings in ``id`` and ``text``, without the documents in ``skipped``.
    With ``keep_first``, the first of equal strings, by ``id`` and place, is not among them."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = stored(mark_anchors(docs, length), "anchors").join(skipped, "id", "left_anti")
    twice = marks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    marks = stored(marks.join(twice, "anchor"), "repeated-anchors")
    shards = max(parts, -(-marks.count() // SHARD_ANCHORS))
    homes = marks.groupBy("id").agg(F.min("anchor").alias("home")).repartitionByRange(shards, "home", "id") \
        .select("id", F.spark_partition_id().alias("shard"))
    placed = marks.join(stored(homes, "shards"), "id")
    spread = placed.groupBy("anchor").agg((F.min("shard") != F.max("shard")).alias("crosses"))
    own = placed.join(spread, "anchor").groupBy("id", "shard").agg(F.collect_list(F.struct("low", "high", "crosses")).alias("marks"))
    spans = cut_spans(docs.select("id", packed(F.col("text")).alias("data")).join(own, "id").select("id", "shard", "data", "marks"), length)
    found = spans.groupBy("shard").applyInArrow(lambda table: compare_in_shard(table, length, keep_first), FOUND_SCHEMA)
    found = stored(found, "repeats")
    # Each shard asks once for equal strings, so none has many rows, and one exchange serves both the counts and the join.
    asked = found.where("fingerprint is not null").select("id", "low", "high", "fingerprint").repartition("fingerprint")
    place = F.struct("id", "low")
    elsewhere = asked.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1").select("fingerprint", "first")
    across = asked.where("id is not null").join(elsewhere, "fingerprint").where(place != F.col("first") if keep_first else F.lit(True))
    return found.where("fingerprint is null").select("id", "low", "high").unionAll(across.select("id", "low", "high"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, carried: tuple[str, ...] = (),
                   keep_first: bool = False) -> DataFrame:
    """Per document: ``kept``, the bytes of its text that are in no repeated
    string, ``removed``, the runs of the others (``start``, ``end``, not included),
    and the columns ``carried`` along, which saves a join with the texts.

    A string of ``length`` bytes is repeated if it also starts anywhere else, in
    the same document or another. It counts as it stands in the input, and all
    its places are removed, or, with ``keep_first``, all but the first by key and
    place. A null text counts as empty. Rows without a key are left out; rows that
    share a key and a text are copies of each other. ``keep_first`` needs keys that
    differ.
    """
    limit_batches(docs.sparkSession)
    own = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where(F.col("id").isNotNull())
    # Of equal texts only the first is searched, however many there are.
    bytes_ = F.octet_length("text").cast("bigint")
    digests = stored(own.where(bytes_ >= length).select("id", F.sha2("text", 256).alias("digest"), (bytes_ - length).alias("high")), "digests")
    copied = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = stored(digests.join(copied, "digest").select("id", "high", (F.col("id") != F.col("first")).alias("later")), "copies")
    found = repeated_starts(own, copies.where("later").select("id"), length, keep_first)
    runs = found.unionAll((copies.where("later") if keep_first else copies).select("id", F.lit(0).cast("bigint").alias("low"), "high")) \
        .groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("runs"))

    @F.arrow_udf("struct<kept:binary,removed:array<struct<start:bigint,end:bigint>>>")
    def strip(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for data, own_runs in zip(texts, runs):
            data, kept, removed = unpack(data), [], []
            for low, high in sorted((r["low"], r["high"]) for r in own_runs.as_py() or []):
                if removed and low <= removed[-1]["end"]:
                    removed[-1]["end"] = max(removed[-1]["end"], high + length)
                else:
                    removed.append({"start": low, "end": high + length})
            at = 0
            for run in removed:
                kept.append(data[at:run["start"]])
                at = run["end"]
            rows.append({"kept": b"".join([*kept, data[at:]]), "removed": removed})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), packed(F.coalesce(text, F.lit(""))).alias("data"),
                                                      F.struct(F.lit(0).alias("_"), *carried).alias("carried"))
    return texts.join(runs, "id", "left").withColumn("left", strip("data", "runs")) \
        .select(F.col("id").alias(key), "left.kept", "left.removed", *[F.col("carried")[c].alias(c) for c in carried])
