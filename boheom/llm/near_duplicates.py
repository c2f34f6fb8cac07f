"""Near-duplicate documents by MinHash.

Each document's shingle hashes are dealt into bins once, and the smallest hash
of each bin makes the signature (one-permutation hashing). Empty bins copy a
filled one drawn by hash, so that short texts compare as well as long ones
(optimal densification, Shrivastava 2017). Documents whose signatures agree in
a band of bins meet in a bucket.

In a bucket, documents are not paired with each other but with a few centres,
so the number of pairs grows with the number of documents. Each pair is then
checked on the full shingle sets. Documents that a bucket leaves unconnected
are compared with further centres, until that finds hardly any new link. Those
still unconnected then go through an exact join: two sets that have enough in
common also share one of their rarest shingles (Chaudhuri et al., 2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boheom.llm.components import connected_components
from boheom.llm.shingles import mix, shingle_sets
from boheom.llm.storage import limit_batches, small_side, stored

BINS, BANDS, BAND_BINS = 128, 25, 5
#: Documents of a bucket that the others are compared with in a round.
CENTRES = 4
#: A round of centres that links fewer than one in so many documents is the last.
WORTHWHILE = 100
#: Hundredths of the shingles of two linked documents that they have in common, at least.
LEAST_COMMON = 80


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BINS`` hashes for each non-empty set of sorted hashes."""
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
    first = np.stack([np.searchsorted(s, edges) for s in sets])
    sizes = np.array([len(s) for s in sets])
    filled = first < np.column_stack([first[:, 1:], sizes])
    starts = np.cumsum(sizes) - sizes
    values = np.append(np.concatenate(sets), np.uint64(0))[np.where(filled, starts[:, None] + first, -1)]
    rows, bins = np.nonzero(~filled)
    attempt = 0
    while len(rows):
        attempt += 1
        source = (mix(np.uint64(attempt * BINS) + np.arange(BINS, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64)[bins]
        found = filled[rows, source]
        values[rows[found], bins[found]] = values[rows[found], source[found]]
        rows, bins = rows[~found], bins[~found]
    return values


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BANDS`` bucket keys for each set."""
    used = signatures(sets)[:, :BANDS * BAND_BINS].reshape(len(sets), BANDS, BAND_BINS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), used.shape[:2])
    for k in range(BAND_BINS):
        key = mix(key * np.uint64(31) + used[:, :, k])
    return key.view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` (equal for equal sets, null for empty ones) and ``keys`` of ``id`` and ``text``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, waiting = [], [], [], []
            for shingles in shingle_sets(batch["text"].to_pylist()):
                sizes.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                if len(shingles):
                    waiting.append(shingles)
                if len(waiting) == 512:
                    keys.append(band_keys(waiting))
                    waiting = []
            if waiting:
                keys.append(band_keys(waiting))
            flat = np.concatenate(keys).ravel() if keys else np.zeros(0, np.int64)
            ends = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64) > 0) * BANDS]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.ListArray.from_arrays(ends, pa.array(flat))], ["id", "n_shingles", "digest", "keys"])

    return docs.select("id", "text").mapInArrow(sketch, "id bigint, n_shingles bigint, digest binary, keys array<bigint>")


def shingle_table(docs: DataFrame) -> DataFrame:
    """``id`` and ``shingles``, the sorted hashes of ``text`` as bytes."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array((s.tobytes() for s in shingle_sets(texts.to_pylist())), pa.binary())

    return docs.select("id", pack("text").alias("shingles"))


def confirm(pairs: DataFrame, shingles: DataFrame, least_common: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets have enough in common."""
    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            place = np.searchsorted(a, b)
            common = int((a[np.minimum(place, len(a) - 1)] == b).sum())
            out.append(100 * common >= least_common * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    pairs = stored(pairs, "pairs")
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ends")
    shingles = shingles.join(small_side(ends), "id", "left_semi")
    of = lambda end: shingles.select(F.col("id").alias(end), F.col("shingles").alias(f"of_{end}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(alike("of_a", "of_b")).select("a", "b")


def rarest_shingles(sets: DataFrame, least_common: int) -> DataFrame:
    """The shingles of each set of which a set close to it has at least one, too.

    ``size`` is the set's, and ``rest`` how many of its shingles are not rarer
    than this one. Shingles of one set only are left out. ``sets`` has ``id``,
    ``component`` and ``shingles``. Shingles are counted exactly: text that many
    sets share must come last, or all of these sets would be compared.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(data.as_buffer()) // 8 for data in batch["shingles"]], np.int64)
            rows = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            flat = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(data.as_buffer(), np.int64) for data in batch["shingles"]]])
            yield pa.RecordBatch.from_arrays([pa.array(flat), batch["id"].take(rows), batch["component"].take(rows), pa.array(np.repeat(sizes, sizes))],
                                             ["shingle", "id", "component", "size"])

    held = sets.select("id", "component", "shingles").mapInArrow(unpack, "shingle bigint, id bigint, component bigint, size bigint")
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = Window.partitionBy("id")
    # Shingles of one set only are the rarest, so they take the first places.
    place = F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("n", "shingle")) - 1
    return held.join(shared, "shingle").withColumn("rest", F.col("size") - place).where(100 * F.col("rest") >= least_common * F.col("size")) \
        .select("shingle", "id", "component", "rest", "size")


def possible_pairs(sets: DataFrame, least_common: int) -> DataFrame:
    """All pairs ``a``, ``b`` from different components that may have enough in common."""
    rare = stored(rarest_shingles(sets, least_common), "rarest-shingles")
    # Of two components, one isn't the shingle's largest. So the members of a large one are never tried with each other.
    parts = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("parts")) \
        .where("parts > 1").select("shingle", F.col("most.component").alias("largest"))
    others = rare.join(largest, "shingle").where("component != largest") \
        .select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "rest", "size")])
    # At the rarest shingle of both, what follows it in either set bounds what they have in common.
    enough = (100 + least_common) * F.least("rest", "other_rest") >= least_common * (F.col("size") + F.col("other_size"))
    return rare.join(others, "shingle").where((F.col("component") != F.col("other_component")) & enough) \
        .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def link_documents(docs: DataFrame, sketches: DataFrame, least_common: int = LEAST_COMMON) -> DataFrame:
    """Components (``id``, ``component``) of documents linked with another one.

    ``sketches`` has a row for each different shingle set. In buckets of up to
    ``CENTRES + 1`` documents, all pairs are checked.
    """
    buckets = sketches.select("id", "n_shingles", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Edits of a text may be close to that text only. It meets most of them in most of its
    # buckets, so such documents come first, and a group has about the same centres in all its buckets.
    company = F.sum("n").over(Window.partitionBy("id"))
    buckets = stored(buckets.join(shared, "key").withColumn("rank", -company).drop("n"), "buckets")
    crowd = stored(buckets.select("id").distinct(), "documents-in-buckets")
    shingles = stored(shingle_table(docs.join(small_side(crowd), "id", "left_semi").dropDuplicates(["id"])), "shingles")
    few = crowd.count() // WORTHWHILE
    links, members = None, None
    while True:
        turn = F.row_number().over(Window.partitionBy("key").orderBy("rank", F.xxhash64("id"), "id"))
        centres = buckets.withColumn("turn", turn).where(F.col("turn") <= CENTRES) \
            .select("key", F.col("id").alias("centre"), F.col("n_shingles").alias("n"))
        # Sets whose sizes are too far apart can't have enough in common.
        near = (100 * F.least("n", "n_shingles") >= least_common * F.greatest("n", "n_shingles")) & (F.col("id") != F.col("centre"))
        pairs = buckets.join(centres, "key").where(near).select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
        if members is not None:
            of = lambda end: members.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}"))
            apart = ~F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False))
            pairs = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").where(apart).select("a", "b")
        found = stored(confirm(pairs, shingles, least_common), "confirmed")
        n_found = found.count()
        if members is None or n_found:
            links = found if links is None else links.unionAll(found)
            members = connected_components(links)
        # Centres have met their whole bucket and leave it. Buckets whose others are not all in one component go on,
        # with members of small components as the next centres: they meet all of a large one at once.
        sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("rank"))
        met = centres.select("key", F.col("centre").alias("id"))
        left = buckets.drop("rank", "component").join(met, ["key", "id"], "left_anti").join(members.join(sizes, "component"), "id", "left") \
            .withColumns({"component": F.coalesce("component", "id"), "rank": F.coalesce("rank", F.lit(1))})
        open_keys = left.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
        buckets = stored(left.join(open_keys, "key"), "buckets")
        if buckets.isEmpty():
            return members
        if n_found <= few:
            break
    apart = stored(buckets.select("id", "component").distinct(), "unconnected")
    found = confirm(possible_pairs(shingles.join(small_side(apart), "id"), least_common), shingles, least_common)
    return connected_components(links.unionAll(found))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least_common: int = LEAST_COMMON) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the smallest key it is linked
    to, itself included, over any number of links) and ``kept`` (it has that key).

    Two documents are linked if at least ``least_common`` hundredths of their
    distinct shingles of five words are in both. A null text, or one without
    words, is linked with nothing. Rows without a key are left out; rows that
    share a key count as one document.
    """
    limit_batches(docs.sparkSession)
    own = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    sketches = stored(sketch_documents(own), "sketches")
    # Equal sets are one node of the graph, whatever their number.
    first = sketches.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
    first = stored(first, "first-of-equals")
    nodes = sketches.where("digest is not null").join(first.select(F.col("first").alias("id")), "id", "left_semi")
    members = link_documents(own, nodes.dropDuplicates(["id"]), least_common)
    groups = first.join(members, F.col("first") == F.col("id"), "left") \
        .select("digest", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.join(groups, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))
