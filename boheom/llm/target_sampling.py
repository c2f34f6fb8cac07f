"""Drawing the documents that look most like a target text collection.

Each text becomes counts of its words and word pairs, hashed into a fixed number
of buckets. A bucket's gain says how much more usual it is in the target than in
the documents, and a document weighs as much as its features gain on average.
Documents are then drawn by weight without replacement: a random number is added
to each weight, and the highest sums win (importance resampling, Xie et al., 2023,
with Gumbel noise).

A text is split once. Its buckets are stored, two bytes each, and read for both
the totals and the weights.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from boheom.llm.storage import limit_batches, stored
from boheom.llm.wordset import NOT_ALPHANUMERIC

BUCKETS = 10_000
#: Documents with fewer words are weighed but never drawn.
LEAST_WORDS = 20
#: Hundredths of the documents with enough words that are drawn.
DRAWN = 25
SEED = 7

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def feature_buckets(text: str | None, splitter: pre_tokenizers.Split) -> tuple[int, np.ndarray]:
    """The number of words of ``text``, and the bucket of each word and of each pair of neighbours."""
    lowered = (text or "").translate(_LOWER)
    crcs, pairs, before = [], [], None
    for _, (start, end) in splitter.pre_tokenize_str(lowered):
        word = lowered[start:end].encode()
        crcs.append(zlib.crc32(word))
        if before is not None:
            pairs.append(zlib.crc32(word, zlib.crc32(b" ", before)))
        before = crcs[-1]
    return len(crcs), (np.array(crcs + pairs, np.int64) % BUCKETS).astype(np.uint16)


def hashed_features(texts: DataFrame) -> DataFrame:
    """``id``, ``n_words`` and ``buckets`` (16-bit numbers as bytes) of ``id`` and ``text``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = pre_tokenizers.Split(Regex(NOT_ALPHANUMERIC), "removed")
        for batch in batches:
            rows = [feature_buckets(text.as_py(), splitter) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([n for n, _ in rows], pa.int64()),
                                              pa.array([b.tobytes() for _, b in rows], pa.binary())], ["id", "n_words", "buckets"])

    return texts.select("id", "text").mapInArrow(split, "id bigint, n_words bigint, buckets binary")


def bucket_totals(features: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each bucket. Only these ``BUCKETS`` numbers reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch["buckets"]:
                totals += np.bincount(np.frombuffer(buckets.as_buffer(), np.uint16), minlength=BUCKETS)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["bucket", "n"])

    found = features.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(BUCKETS, np.int64)
    totals[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, one added to each count."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def rank_highest(scored: DataFrame, eligible: Column, hundredths: int) -> DataFrame:
    """Add ``rank`` to rows of ``id`` and ``score``: 1, 2, … for so many hundredths of the eligible ones, highest scores first, else null.

    Scores are whole numbers in a range that the gains bound, so counts by score
    are a small table. They give each score its first rank, and rows are only
    sorted among those of their own score.
    """
    scored = scored.withColumn("eligible", eligible)
    by_score = scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * hundredths / 100)
    firsts = by_score.select("score", above.alias("above"), drawn.alias("drawn"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("id"))
    return scored.join(F.broadcast(firsts), "score", "left").withColumn("place", place) \
        .withColumn("rank", F.when(F.col("eligible") & (F.col("place") <= F.col("drawn")), F.col("place")).cast("bigint"))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", hundredths: int = DRAWN,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Per document: ``n_features``, ``weight``, ``score`` and ``rank`` (null if it isn't drawn).

    ``target`` holds the texts to look like, in a column of the same name. A null
    text, or one without words, has no features and weight 0. Rows without a key
    are left out. Rows that share a key have the same random number, but each
    counts and is ranked on its own. Equal scores go to the smaller key first.
    """
    limit_batches(docs.sparkSession)
    own = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    features = stored(hashed_features(own), "features")
    wanted = hashed_features(target.select(F.lit(None).cast("bigint").alias("id"), F.col(text).alias("text")))
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_totals(features), bucket_totals(wanted)))

    @F.arrow_udf("bigint")
    def weigh(buckets: pa.Array) -> pa.Array:
        rows = [gains.value[np.frombuffer(b.as_buffer(), np.uint16)] for b in buckets]
        return pa.array([int(r.sum()) // len(r) if len(r) else 0 for r in rows], pa.int64())

    draw = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2 ** 32
    scored = features.select("id", "n_words", (F.octet_length("buckets") / 2).cast("bigint").alias("n_features"), weigh("buckets").alias("weight")) \
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))
    return rank_highest(stored(scored, "scores"), F.col("n_words") >= least_words, hundredths) \
        .select(F.col("id").alias(key), "n_features", "weight", "score", "rank")
