"""Bottom-k fingerprints of documents.

A fingerprint holds the ``k`` smallest hashes of a text's word shingles. Those
of parts merge into that of the whole, and two of them estimate how alike two
texts are, how much of one lies in the other, and how many shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boheom.llm.storage import stored
from boheom.llm.wordset import WHITE_SPACE, let, shingle_hashes, words

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(text: Column, k: int = SKETCH_SIZE, size: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest distinct shingle hashes in ascending order; none for a text without words."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(words(text, WHITE_SPACE), size))), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both; 1 if neither has any."""
    common = F.array_intersect(a, b)
    return let(merge(a, b, k), lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(both, common)) / F.size(both)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    own = distinct_shingles(a, k)
    return F.when(own == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / own))


def as_text(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def predecessors(df: DataFrame, key: str, *carried: str) -> DataFrame:
    """For each distinct key, the one before it in ascending order (``before``), with its columns.

    The first key comes after the last one. Keys are dealt out in ranges, so
    that each range looks only at itself and at the last key of the range before.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.where(F.col(key).isNotNull()).groupBy(key).agg(*(F.max(c).alias(c) for c in carried))
    ranges = stored(keys.repartitionByRange(parts, key).withColumn("_range", F.spark_partition_id()), "key-ranges")
    row = F.struct(F.col(key), *(F.col(c) for c in carried))
    lasts = ranges.groupBy("_range").agg(F.max(row).alias("_last"))  # a row for each range
    order = Window.orderBy("_range")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = lasts.select("_range", F.coalesce(F.lag("_last").over(order), F.last("_last").over(everything)).alias("_entry"))
    before = F.lag(row).over(Window.partitionBy("_range").orderBy(key))
    return (ranges.withColumn("_before", before).join(F.broadcast(entry), "_range")
            .select(key, F.coalesce("_before", "_entry").alias("before")))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edit replaces the last quarter of a text's characters by as many from
    the start of the next document in key order (after the last comes the
    first), or by all it has. Returns the key, ``n_chars``, ``edited``,
    ``sketch``, ``edited_sketch``, ``near_edited`` and ``near_next``.

    A null text counts as empty. Rows without a key are left out. Rows with a
    repeated key each give a row; as the next document, one of them stands for all.
    """
    own = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body")) \
        .where(F.col("id").isNotNull())
    before = predecessors(own.select("id", F.char_length("body").alias("n")), "id", "n")
    # A document's start and sketch go to the document before it, which needs no more of it.
    heads = own.join(before, "id").select(
        F.col("before.id").alias("id"),
        F.struct(F.expr("substring(body, 1, before.n div 4)").alias("head"), sketch(F.col("body"), k).alias("sketch")).alias("next"))
    heads = heads.groupBy("id").agg(F.max("next").alias("next"))
    n = F.char_length("body")
    edited = own.join(heads, "id").select(
        "id", n.alias("n_chars"), "next", sketch(F.col("body"), k).alias("sketch"),
        F.expr("concat(substring(body, 1, char_length(body) - char_length(body) div 4),"
               " substring(next.head, 1, char_length(body) div 4))").alias("edited"))
    edited = edited.withColumn("edited_sketch", sketch(F.col("edited"), k))
    return edited.select(F.col("id").alias(key), F.col("n_chars").cast("bigint"), "edited", "sketch", "edited_sketch",
                         resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
                         resemblance(F.col("sketch"), F.col("next.sketch"), k).alias("near_next"))
