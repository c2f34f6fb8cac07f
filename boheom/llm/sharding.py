"""Dealing rows out to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone (Lamping and
Veach, 2014), so there is no ring or table to keep. With one more shard, the
only rows that move are those that go to the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a key.

    The key's jumps go from shard to shard, each to a higher one, at lengths
    drawn from a hash of the key and the shard it stands on. The last jump that
    stays below ``shards`` decides. Jumps don't depend on ``shards``, and there
    are never more than ``shards`` of them.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1) / F.lit(2.0 ** 31)
        target = F.floor((at["next"] + 1) / draw)
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), target.alias("next"))).otherwise(at)

    start = F.struct(F.lit(-1).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)["shard"].cast("int")


def number_within(df: DataFrame, group: str, key: str, name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without a gap.

    A group may hold a large share of all rows, so each is cut into parts by a
    hash of ``key``. Parts are numbered on their own and start where the
    sizes of the parts before them end.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    sizes = cut.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key)) - 1
    return (cut.withColumn("_place", place).join(F.broadcast(starts), [group, "_part"])  # groups x parts rows
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_part", "_place", "_start"))


def shard_rows(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (the row's number in its shard) and ``grown_shard``
    (its shard if there were one more).

    Rows with equal keys share a shard, and so do all rows without a key. An
    empty table stays empty. Columns of these names are replaced.
    """
    dealt = df.withColumns({"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)})
    return number_within(dealt.drop("slot"), "shard", key)
