"""Exactly-once bookkeeping for foreachBatch sinks.

A micro-batch may run again after a failure with the same batch id. Each
batch therefore writes into ``batch=<id>/attempt=<uuid>``; an attempt counts
only once it committed (its ``_SUCCESS`` marker exists), and readers take
one committed attempt per batch. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from boheom.sources.warehouse import _Fs


def committed_attempts(spark: SparkSession, base: str) -> dict[int, str]:
    """{batch id: path of its first committed attempt} under ``base``."""
    fs = _Fs(spark)
    out: dict[int, str] = {}
    for b in sorted(n for n in fs.list_names(base) if n.startswith("batch=")):
        for a in sorted(fs.list_names(f"{base}/{b}")):
            if fs.exists(f"{base}/{b}/{a}/_SUCCESS"):
                out[int(b[len("batch="):])] = f"{base}/{b}/{a}"
                break
    return out


def write_batch_once(df: DataFrame, base: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` unless a committed attempt exists; True if written."""
    if batch_id in committed_attempts(df.sparkSession, base):
        return False
    df.write.mode("errorifexists").parquet(f"{base}/batch={batch_id}/attempt={uuid.uuid4().hex[:8]}")
    return True


def read_batches(spark: SparkSession, base: str, schema) -> DataFrame:
    paths = list(committed_attempts(spark, base).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
