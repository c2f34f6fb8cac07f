"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, source_dir)``, where ``docs`` is what the stage
before it kept. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boheom.llm import bpe, decontamination, language, near_duplicates, repeats
from boheom.llm.storage import limit_batches, stored
from boheom.llm.wordset import NOT_ALPHANUMERIC, words
from boheom.sources.landed import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Bytes that a passage must have to be cut as a repeat: about 30 words.
REPEATED_BYTES = 200
#: Words that a benchmark item must have, since documents may hold a few words by chance.
BENCHMARK_WORDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labelled documents show. Without labels, all stay."""
    model = language.fit(docs)
    return language.identify(docs, model).where("not rejected").select(COLUMNS) if model.languages else docs.select(COLUMNS)


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, since ids may be repeated or missing."""
    return stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies.

    Repeated rows are copies of each other. Different texts under one id are
    different documents, and one without an id is kept if its group has no other.
    """
    docs = number_rows(docs)
    groups = near_duplicates.near_duplicates(docs, key="row").select("row", "component_id", "n_shingles")
    # Texts without words are in no group, so their rows are copies if they have the same id.
    wordless = F.col("n_shingles") == 0
    kept = docs.select("row", "doc_id").join(groups, "row") \
        .groupBy(wordless, F.when(wordless & F.col("doc_id").isNotNull(), F.col("doc_id")).otherwise(F.col("component_id")),
                 wordless & F.col("doc_id").isNull()) \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least")).select("least.row")
    return docs.join(kept, "row", "left_semi").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that occurred before, so that each stays in one place. Documents of nothing else go."""
    docs = number_rows(docs)
    left = repeats.remove_repeats(docs, key="row", length=REPEATED_BYTES, carried=("doc_id", "lang", "source"), keep_first=True) \
        .where((F.octet_length("kept") > 0) | (F.size("removed") == 0))
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    # A cut may fall inside a character, whose other bytes then go as well.
    whole = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    return left.withColumn("text", whole).withColumn("n_chars", F.char_length("text").cast("bigint")).select(COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark. Shorter items than ``BENCHMARK_WORDS`` are no passages."""
    items = read_table(spark, source_dir, "benchmark").where(F.size(words(F.col("text"), NOT_ALPHANUMERIC)) >= BENCHMARK_WORDS)
    return decontamination.drop_contaminated(docs, items).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode texts to token ids. A text that doesn't come back from them is an error."""
    limit_batches(spark)
    tokenizer = bpe.read_tokenizer()
    coded = docs.withColumn("tokens", bpe.encode(F.col("text"), tokenizer))
    same = F.coalesce("text", F.lit("")) == bpe.decode(F.col("tokens"), tokenizer)
    checked = F.when(same, F.col("tokens")).otherwise(F.raise_error(F.lit("a text changed when it was encoded and decoded")))
    return coded.select("doc_id", "lang", "source", checked.alias("tokens")).withColumn("n_tokens", F.size("tokens"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
