"""Load pages continuously as they land.

The landing folder of raw pages is read as a file stream. Pages of one request may
arrive in different micro-batches and in any order. Each batch parses its own pages
and adds them to the warehouse's page store, unless a failed attempt already did.
The paging rule then runs over the page-level rows of the periods that the batch
touched, and a period is replaced once its effective request changed. So a later
valid request replaces a period, a later invalid one changes nothing, and no page is
parsed twice. Spark's checkpoint records the files already read, so a restart
resumes without loss or double loading.

A request that lacks pages may still be arriving. So invalid requests are put aside
only by ``quarantine``, when the landing folder is drained.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boheom import catalog as C
from boheom.plans import warehouse as W
from boheom.plans.loads import load_report
from boheom.sources.page_store import PAGE_SCHEMA, PageStore


def process_batch(wh: W.Warehouse, batch: DataFrame, run_ts: dt.datetime) -> None:
    touched = batch.select("dataset", "bas_ym").distinct().collect()  # bounded by the fixed datasets and periods
    datasets = tuple(op for op in C.DATASETS if op in {r.dataset for r in touched})
    if datasets:
        PageStore(wh).add(batch)
        W.load_known_pages(wh, W.request_walk(wh, datasets, sorted({r.bas_ym for r in touched})), datasets, run_ts)


def start(spark: SparkSession, landing: str, wh: W.Warehouse, checkpoint: str, available_now: bool = True,
          run_ts: dt.datetime | None = None, **options: str | int) -> StreamingQuery:
    """Start the stream from the ``landing`` folder of page files, with ``options`` of Spark's file source."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    stream = spark.readStream.schema(PAGE_SCHEMA).options(**options).parquet(landing)
    writer = stream.writeStream.foreachBatch(lambda batch, _: process_batch(wh, batch, run_ts)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def quarantine(wh: W.Warehouse, pages: DataFrame, run_ts: dt.datetime | None = None) -> None:
    """Put the requests that are invalid by now, and their ``pages``, aside."""
    W.write_quarantine(wh, pages, W.request_walk(wh), W.run_name(run_ts or dt.datetime.now()))


def report(wh: W.Warehouse) -> DataFrame:
    """Per (dataset, period): what the stream has loaded."""
    return load_report(W.request_walk(wh))
