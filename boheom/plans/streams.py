"""Streaming jobs run over a folder of landed tables until it is drained.

Both jobs keep their Spark checkpoints and their state under the session's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from boheom import catalog as C
from boheom.plans import warehouse as W
from boheom.session import scratch_path
from boheom.sources.landed import read_pages
from boheom.sources.warehouse import _Fs
from boheom.streaming import landed_pages, quality_counts


def _table_stream_path(spark: SparkSession, source_dir: str, table: str) -> tuple[str, str]:
    """(folder, glob) that makes a file stream read one table, stored as a file or as a folder of part files."""
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    return (path, "*.parquet") if _Fs(spark).is_folder(path) else (source_dir.rstrip("/"), f"{table}.parquet")


def stream_load_landed_pages(spark: SparkSession, source_dir: str,
                             run_ts: dt.datetime | None = None) -> DataFrame:
    """Load api_pages as a stream into a fresh warehouse; returns the per-period report."""
    root = scratch_path(spark, "stream-load")
    wh = W.create_warehouse(spark, f"{root}/warehouse", run_ts=run_ts)
    folder, glob = _table_stream_path(spark, source_dir, "api_pages")
    landed_pages.start(spark, folder, wh, f"{root}/checkpoint", run_ts=run_ts, pathGlobFilter=glob).awaitTermination()
    landed_pages.quarantine(wh, read_pages(spark, source_dir), run_ts)
    return landed_pages.report(wh)


def stream_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and duplicate-key counts of the company facts, kept by a stream."""
    root = scratch_path(spark, "stream-quality")
    streams = {}
    for t in C.COMPANY_FACTS:
        folder, glob = _table_stream_path(spark, source_dir, t)
        streams[t] = spark.readStream.schema(C.TABLES[t].schema).option("pathGlobFilter", glob).parquet(folder)
    for q in quality_counts.start_streams(spark, streams, root, f"{root}/checkpoint"):
        q.awaitTermination()
    return quality_counts.counts(spark, root)
