"""Corpus jobs over a folder of tables: each takes ``(spark, source_dir)`` and returns one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boheom.llm import (bpe, decontamination, fingerprints, language, near_duplicates, near_vectors, ngram_scores, repeats, sharding,
                        target_sampling, warc)
from boheom.llm.storage import limit_batches
from boheom.sources.landed import read_table

SHARDS = 16


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents out to shards by their id."""
    text = F.col("text")
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.shard_rows(docs, "doc_id", SHARDS) \
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint all documents and edited forms of them, to see how well likeness is estimated."""
    return fingerprints.compare_with_edits(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"), "near_edited", "near_next")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the benchmark items that occur in each document and the words they cover."""
    hits = decontamination.benchmark_hits(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return hits.select("doc_id", F.col("n_words").cast("bigint"), F.col("n_hit").cast("bigint"),
                       F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the records read back."""
    return warc.archive_and_read_back(read_table(spark, source_dir, "pages")).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenize_documents(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode all documents to token ids and decode them again."""
    limit_batches(spark)
    tokenizer = bpe.read_tokenizer(tokenizer_path)
    coded = read_table(spark, source_dir, "documents").select("doc_id", bpe.encode(F.col("text"), tokenizer).alias("ids")) \
        .withColumn("decoded", bpe.decode(F.col("ids"), tokenizer))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from three quarters of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents that are copies or near copies and mark the one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, source_dir, "documents"), least_common=85)


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut every passage that occurs more than once out of all documents."""
    docs = repeats.remove_repeats(read_table(spark, source_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return docs.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                       F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document by how usual its word pairs are in the other documents."""
    return ngram_scores.score_documents(read_table(spark, source_dir, "documents"))


def link_near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link all embeddings that point almost the same way and share a label, and mark the one of each group to keep."""
    return near_vectors.near_vectors(read_table(spark, source_dir, "embeddings"))


def resample_towards_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weigh all documents by how much they look like the benchmark and draw a quarter of them."""
    return target_sampling.resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
