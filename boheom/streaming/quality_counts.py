"""Keep null and duplicate-key counts current while fact rows are appended.

The appended rows of all company fact tables are stacked into one stream
keyed by (table, business key), and two built-in streaming aggregations
(state kept by Spark's state store, on the JVM) run over it:

* per key, the number of rows seen (update mode). In each micro-batch the
  keys whose count has reached two are anti-joined with the keys already
  settled as duplicates and the new ones are appended to that set, so a key
  counts once however many copies follow. The settled set grows with
  duplicate keys only, never with all keys.
* per table, the NULL counts of the required columns (all of which are part
  of the key), kept as running totals.

Each micro-batch writes its results exactly once (``write_batch_once``), so
a restart from the checkpoint neither loses nor double-counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.operators.facts import stacked
from boheom.streaming.common import committed_attempts, read_batches, write_batch_once

KEY = ["table_name", "date_key", "company_name", "title", "code"]
SETTLED_SCHEMA = "table_name string, date_key string, company_name string, title string, code string"
NULLS_SCHEMA = "table_name string, date_key bigint, company_name bigint, code bigint, batch long"


def _settle(base: str):
    def sink(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        settled = f"{base}/settled"
        if batch_id in committed_attempts(spark, settled):
            return
        known = read_batches(spark, settled, SETTLED_SCHEMA)
        fresh = updated.where(F.col("rows") >= 2).select(*KEY) \
            .join(known, [updated[c].eqNullSafe(known[c]) for c in KEY], "left_anti")
        write_batch_once(fresh, settled, batch_id)
    return sink


def _totals(base: str):
    def sink(updated: DataFrame, batch_id: int) -> None:
        write_batch_once(updated.withColumn("batch", F.lit(batch_id).cast("long")), f"{base}/nulls", batch_id)
    return sink


def start_streams(spark: SparkSession, streams: dict[str, DataFrame], base: str, checkpoint: str,
                  available_now: bool = True) -> list:
    """Start both counting queries over streaming fact rows ({table: stream})."""
    rows = stacked(streams)
    per_key = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    nulls = rows.groupBy("table_name").agg(
        F.count_if(F.col("date_key").isNull()).alias("date_key"),
        F.count_if(F.col("company_name").isNull()).alias("company_name"),
        F.count_if(F.col("code").isNull()).alias("code"))
    queries = []
    for name, df, sink in (("keys", per_key, _settle(base)), ("nulls", nulls, _totals(base))):
        w = df.writeStream.outputMode("update").foreachBatch(sink) \
            .option("checkpointLocation", f"{checkpoint}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries


def start(spark: SparkSession, landing: dict[str, str], base: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> list:
    """Stream the fact folders in ``landing`` ({table: folder}); returns the StreamingQueries."""
    streams = {}
    for t, p in landing.items():
        reader = spark.readStream.schema(C.TABLES[t].schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams[t] = reader.parquet(p)
    return start_streams(spark, streams, base, checkpoint, available_now)


def counts(spark: SparkSession, base: str, tables=C.COMPANY_FACTS) -> DataFrame:
    """(check, table_name, column_name, count) over every row streamed so far."""
    dups = read_batches(spark, f"{base}/settled", SETTLED_SCHEMA).groupBy("table_name") \
        .agg(F.count(F.lit(1)).alias("n"))
    latest = read_batches(spark, f"{base}/nulls", NULLS_SCHEMA)
    last = latest.groupBy("table_name").agg(F.max("batch").alias("batch"))
    latest = latest.join(last, ["table_name", "batch"])
    generic = {"date_key": "date_key", "company_name": "company_name"}
    rows = [("null", t, c, generic.get(c, "code")) for t in tables for c in C.QUALITY_RULES[t].required]
    grid = spark.createDataFrame(rows, "check string, table_name string, column_name string, slot string")
    value = (F.when(F.col("slot") == "date_key", F.col("date_key"))
             .when(F.col("slot") == "company_name", F.col("company_name")).otherwise(F.col("code")))
    null_rows = grid.join(latest, "table_name", "left").select(
        "check", "table_name", "column_name", F.coalesce(value, F.lit(0)).cast("bigint").alias("count"))
    dup_grid = spark.createDataFrame([("duplicate", t, None) for t in tables],
                                     "check string, table_name string, column_name string")
    dup_rows = dup_grid.join(dups, "table_name", "left").select(
        "check", "table_name", "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"))
    return null_rows.unionByName(dup_rows)
