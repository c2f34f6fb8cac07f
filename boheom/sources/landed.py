"""Reading the landed input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boheom import catalog as C

#: Pages that a task reads at a time, at most. Spark's default of 4,096 is for short rows, and a page holds hundreds of items.
PAGE_BATCH_ROWS = 64


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """``<source_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def limit_page_batches(spark: SparkSession) -> None:
    """Have the session read Parquet files in batches of ``PAGE_BATCH_ROWS`` rows at most."""
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    if int(spark.conf.get(setting)) > PAGE_BATCH_ROWS:
        spark.conf.set(setting, PAGE_BATCH_ROWS)


def read_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    limit_page_batches(spark)
    return read_table(spark, source_dir, "api_pages")


def read_facts(spark: SparkSession, source_dir: str,
               tables: tuple[str, ...] = C.COMPANY_FACTS) -> dict[str, DataFrame]:
    return {t: read_table(spark, source_dir, t) for t in tables}
