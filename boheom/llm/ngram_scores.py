"""Scoring documents by how usual their word pairs are in the rest of the corpus.

The score is stupid backoff (Brants et al., 2007) over pairs of words: a word
after another one scores the pair's count over the first word's count, or, if
no other document has the pair, 0.4 times the word's own share of all words.

Documents' pairs are spread by hash, and each is joined with its count where they
meet. Counts of words are a table as well. Its frequent words are so few that
each task can hold them; the others' counts are joined. Each pair needs the count
of one word only: of the first if the pair is known, else of the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boheom.llm.shingles import mix, word_groups
from boheom.llm.storage import limit_batches, stored

#: A word is frequent if it is at least one in so many of all words, so there are no more frequent words than this.
FREQUENT_SHARE = 1 << 21
BACKOFF = 0.4
#: Parts that pairs are dealt into, for each partition of an exchange. More parts spread more evenly, but rows get shorter and take more space.
PARTS_EACH = 4
#: A task packs its pairs as soon as it has so many (about 30 bytes each).
PACKED_PAIRS = 1 << 18
_START = np.uint64(0x5851F42D4C957F2D)  # stands before a document's first word
_RARE = np.uint64(1 << 63)  # marks the hash of a word that isn't frequent


def word_codes(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted hashes ``frequent``, or a negative number from its own hash."""
    if not len(frequent):
        return (words | _RARE).view(np.int64)
    place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[place] == words, place, (words | _RARE).view(np.int64))


def byte_columns(name: str, numbers: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
    """Lists of 64-bit numbers as eight lists of bytes. Those of equal place are alike and compress well."""
    places = numbers.astype("<i8").view(np.int8).reshape(-1, 8)
    return {f"{name}_{k}": pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(places[:, k]))) for k in range(8)}


def number_at(name: str, place: Column) -> Column:
    """The number at ``place`` in lists made by ``byte_columns``."""
    return reduce(Column.bitwiseOR, (F.shiftleft(F.get(f"{name}_{k}", place).cast("bigint").bitwiseAND(F.lit(255)), 8 * k) for k in range(8)))


def document_pairs(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``part``, ``id``, ``before``, ``word`` (codes of two words) and ``n``: how often each pair is in each document.

    Equal pairs are in the same part, and Spark knows the rows as partitioned by it. Many pairs
    are exchanged as one row, which takes half the space that a row for each would.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    parts = PARTS_EACH * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, before, word, n = (np.concatenate(column) for column in zip(*found))
        part = (mix(before.view(np.uint64) * np.uint64(3) + word.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((before, part))
        part = part[order]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = pa.array(np.append(starts, len(part)).astype(np.int32))
        columns = {"part": pa.array(part[starts]), "n": pa.ListArray.from_arrays(ends, pa.array(n[order]))}
        for name, numbers in (("id", ids), ("before", before), ("word", word)):
            columns |= byte_columns(name, numbers[order], ends)
        return pa.RecordBatch.from_pydict(columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            ids, at = batch["id"].to_numpy(), 0
            for words, bounds in word_groups(batch["text"].to_pylist()):
                before = np.append(_START, words[:-1])
                before[[a for a, b in zip(bounds, bounds[1:]) if b > a]] = _START
                pairs = mix(before * np.uint64(3) + words)
                for i, a, b in zip(ids[at:], bounds, bounds[1:]):
                    if b > a:
                        _, first, n = np.unique(pairs[a:b], return_index=True, return_counts=True)
                        found.append((np.full(len(n), i), word_codes(before[first + a], shared.value), word_codes(words[first + a], shared.value), n.astype(np.int32)))
                        waiting += len(n)
                at += len(bounds) - 1
                if waiting >= PACKED_PAIRS:
                    yield pack(found)
                    found, waiting = [], 0
        if found:
            yield pack(found)

    numbers = ("id", "before", "word")
    schema = ", ".join(["part int", "n array<int>", *[f"{name}_{k} array<tinyint>" for name in numbers for k in range(8)]])
    packed = docs.select("id", "text").mapInArrow(count, schema).repartition("part")
    return packed.withColumn("place", F.explode(F.sequence(F.lit(0), F.size("n") - 1))) \
        .select("part", *[number_at(name, F.col("place")).alias(name) for name in numbers], F.get("n", F.col("place")).alias("n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``: how often each word occurs, and document starts with them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, bounds in word_groups(batch["text"].to_pylist()):
                found, n = np.unique(np.append(words, np.full(np.count_nonzero(np.diff(bounds)), _START)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``log_score``, the sum of its words' natural log
    scores, and ``mean_log_score``, which compares documents of any length.

    Words are split at white space, with A-Z in lower case. A text without words,
    or null, has ``log_score`` 0 and no mean. Rows without a key are left out;
    rows that share a key are scored as one document, once for each of them.
    """
    limit_batches(docs.sparkSession)
    own = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    counts = stored(word_counts(own), "word-counts")
    n_all = counts.agg(F.sum("n")).first()[0] or 1
    often = F.col("n") * FREQUENT_SHARE >= n_all
    found = counts.where(often).toArrow()
    hashes = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast(np.log(found["n"].to_numpy()[order]))

    @F.arrow_udf("double")
    def log_count(words: pa.Array) -> pa.Array:
        code = words.to_numpy()
        out = np.zeros(len(code))
        out[code >= 0] = shared.value[code[code >= 0]]
        return pa.array(out)

    pairs = document_pairs(own, hashes[order])
    others = F.col("total") - F.col("n")
    known = (others > 0) & (F.col("first") < F.col("last"))  # rows that share an id are no other documents
    # The hash comes first since rows are sorted by the beginning of the first column, which should tell pairs apart.
    same = Window.partitionBy(F.xxhash64("before", "word"), "part", "before", "word")
    scored = pairs.withColumns({"total": F.sum("n").over(same), "first": F.min("id").over(same), "last": F.max("id").over(same)}).select(
        "id", "n", F.when(known, F.col("before")).otherwise(F.col("word")).alias("needed"), F.when(known, -F.col("n")).otherwise(F.col("n")).alias("times"),
        (F.col("n") * F.when(known, F.log(others)).otherwise(F.lit(float(np.log(BACKOFF / n_all))))).alias("part"))
    # Codes of rare words are negative. The other rows of a document become one, under a number that no rare word has.
    # Their number of times isn't needed any more, and equal numbers take less space in the exchange.
    rare = F.when(F.col("needed") < 0, F.col("needed")).otherwise(F.col("id").bitwiseAND(F.lit((1 << 63) - 1)))
    later = F.when(F.col("needed") < 0, F.col("times")).otherwise(0)
    parts = scored.withColumns({"part": F.col("part") + F.col("times") * log_count("needed"), "rare": rare, "times": later}) \
        .groupBy("id", "rare").agg(F.sum("n").alias("n"), F.sum("part").alias("part"), F.sum("times").alias("times"))
    # Two hashes may differ in the marked bit only; their words then count as one.
    rare_counts = counts.where(~often).groupBy(F.col("word").bitwiseOR(F.lit(-1 << 63)).alias("rare")).agg(F.sum("n").alias("count"))
    score = F.col("part") + F.when(F.col("count").isNotNull(), F.col("times") * F.log("count")).otherwise(0.0)
    sums = parts.join(rare_counts, "rare", "left").groupBy("id").agg(F.sum("n").alias("n_words"), F.sum(score).alias("log_score"))
    return own.select("id").join(sums, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("log_score", F.lit(0.0)).alias("log_score"), (F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
