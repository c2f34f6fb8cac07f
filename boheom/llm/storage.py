"""Intermediate tables and join hints shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boheom.session import scratch_path

#: Most rows that a side may have to be broadcast (tens of bytes a row).
BROADCAST_ROWS = 500_000
#: Tasks that the rows asking for one key of a larger table are dealt out to.
COPIES = 16
#: Texts that a Python task gets at a time, at most. Spark's default of 10,000 is for short rows.
BATCH_ROWS = 1_000
#: A batch ends with the row that brings it to so many bytes, since a few texts may be very long.
BATCH_BYTES = 16 << 20


def limit_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python tasks in batches of ``BATCH_ROWS`` and about ``BATCH_BYTES`` at most."""
    for unit, most in (("Records", BATCH_ROWS), ("Bytes", BATCH_BYTES)):
        setting = f"spark.sql.execution.arrow.max{unit}PerBatch"
        now = spark.conf.get(setting).rstrip("b")
        if not (now.isdecimal() and 0 < int(now) <= most):
            spark.conf.set(setting, most)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later plans start from the files, so a lost executor costs a reread and
    not the work that made them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, on: list[str], spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a stored table that is broadcast if it is small enough.

    Else both are exchanged. Many rows may then ask for one key, so they are dealt
    out by ``spread_by`` to ``COPIES`` tasks, and each of these has the table's entry.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), on, how)
    copies = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    return rows.withColumn("_copy", F.pmod(F.xxhash64(spread_by), F.lit(COPIES)).cast("int")).join(copies, [*on, "_copy"], how).drop("_copy")


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a stored table if it is small enough, else leave the join to Spark."""
    return F.broadcast(table) if table.count() <= rows else table
