"""Keys: dense surrogate ids, duplicate resolution and company-name variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boheom.functions import text as X
from boheom.operators.facts import stacked, union_all


def dense_ids(df: DataFrame, order: list[str], start: Column | int, buckets: int | None = None,
              name: str = "id") -> DataFrame:
    """Add ids start, start+1, … over ``df`` without a single-partition sort.

    Rows are hashed on their (unique) ``order`` columns into ``buckets``
    groups, by default as many as there are shuffle partitions; each group is
    numbered locally, and a running sum over the group sizes (a tiny window)
    gives each group's offset. Ids are deterministic for the same input rows
    and number of groups.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start_col = F.lit(start) if isinstance(start, int) else start
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    local = b.withColumn("_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_bucket", (F.sum("_size").over(w) - F.col("_size")).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_bucket")  # at most ``buckets`` rows
    return out.withColumn(name, (start_col + F.col("_offset") + F.col("_n") - 1).cast("bigint")) \
        .drop("_bucket", "_n", "_offset")


def resolve_duplicates(facts: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id) of the surviving row of every business key.

    The survivor has the latest created_at (NULL ranks below any time), ties
    to the larger id. A max over a struct keeps the partial aggregate, so a
    key repeated many times never gathers its rows in one place.
    """
    s = stacked(facts, keep=("id", "created_at"))
    best = F.max(F.struct(F.col("created_at").isNotNull().alias("has_ts"), "created_at", "id"))
    return s.groupBy("table_name", "date_key", "company_name", "title", "code") \
        .agg(best["id"].alias("id")).select("table_name", "id")


def name_variants(facts: dict[str, DataFrame]) -> DataFrame:
    """(canonical, variant, rows) for names stored in two or more forms.

    The canonical form is NFC with surrounding white space removed. Names are
    counted first, so the normaliser runs once per distinct stored name.
    """
    names = union_all([df.where(F.col("company_name").isNotNull()).select("company_name")
                       for df in facts.values()])
    counts = names.groupBy("company_name").agg(F.count(F.lit(1)).alias("rows"))
    canon = counts.select(X.canonical_name(F.col("company_name")).alias("canonical"),
                          F.col("company_name").alias("variant"), "rows")
    w = Window.partitionBy("canonical")
    return canon.withColumn("_forms", F.count(F.lit(1)).over(w)).where(F.col("_forms") >= 2) \
        .select("canonical", "variant", F.col("rows").cast("bigint"))
