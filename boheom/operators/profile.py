"""Profiles of stored tables: counts, spans, period coverage and distinct companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boheom.functions import dates as D
from boheom.functions import text as X
from boheom.operators.facts import union_all


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) of every table; repeats and rows with nulls included."""
    return union_all([df.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"))
                      for name, df in tables.items()])


def first_and_last(facts: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """The k first and k last rows of each table by (date_key, id), ranked 1..k.

    Each side is a top-k (TakeOrderedAndProject: every partition keeps k
    rows), so no table is fully sorted; ranks are numbered over the k rows.
    """
    parts = []
    for name, df in facts.items():
        base = df.where(F.col("date_key").isNotNull()).select("id", F.col("date_key").cast("string"))
        for side, order in (("first", [F.col("date_key").asc(), F.col("id").asc()]),
                            ("last", [F.col("date_key").desc(), F.col("id").desc()])):
            top = base.orderBy(*order).limit(k)
            w = Window.partitionBy(F.lit(1)).orderBy(*order)  # over the k rows only
            parts.append(top.select(F.lit(name).alias("table_name"), F.lit(side).alias("side"),
                                    F.row_number().over(w).cast("int").alias("rank"), "id", "date_key"))
    return union_all(parts)


def period_coverage(facts: dict[str, DataFrame]) -> DataFrame:
    """(table_name, date_key, rows, companies) for every table and every date seen anywhere.

    Distinct companies are counted exactly: the (table, date, company)
    triples are folded map-side before the shuffle.
    """
    s = union_all([df.where(F.col("date_key").isNotNull())
                   .select(F.lit(name).alias("table_name"), F.col("date_key").cast("string").alias("date_key"),
                           "company_name") for name, df in facts.items()])
    per_name = s.groupBy("table_name", "date_key", "company_name").agg(F.count(F.lit(1)).alias("n"))
    counts = per_name.groupBy("table_name", "date_key").agg(
        F.sum("n").alias("rows"), F.count("company_name").alias("companies"))
    names = F.array(*[F.lit(n) for n in facts])
    grid = counts.select("date_key").distinct().select("date_key", F.explode(names).alias("table_name"))
    return grid.join(counts, ["table_name", "date_key"], "left").select(
        "table_name", "date_key", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies"))


def reporting_gaps(facts: dict[str, DataFrame]) -> DataFrame:
    """(table_name, company_name, gap_start, gap_end, months): months without a row of a
    company that has rows in the table before and after them.

    Names are compared in canonical form. Rows without a name or a real date are
    ignored. Rows are folded to one per stored name and month first, so the window
    sees only a company's months, however many rows it has.
    """
    day = D.key_to_date(F.col("date_key").cast("string"))
    rows = union_all([df.select(F.lit(name).alias("table_name"), "company_name",
                                (F.year(day) * 12 + F.month(day) - 1).alias("month")) for name, df in facts.items()])
    stored = rows.where("company_name is not null and month is not null").distinct()
    reported = stored.select("table_name", X.canonical_name(F.col("company_name")).alias("company_name"), "month") \
        .where("company_name != ''").distinct()
    before = F.lag("month").over(Window.partitionBy("table_name", "company_name").orderBy("month"))
    period = lambda m: F.format_string("%04d%02d", F.floor(m / 12), m % 12 + 1)
    return reported.withColumn("before", before).where("month - before > 1").select(
        "table_name", "company_name", period(F.col("before") + 1).alias("gap_start"),
        period(F.col("month") - 1).alias("gap_end"), (F.col("month") - F.col("before") - 1).alias("months"))


def approx_companies(facts: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """(table_name, date_key, companies): estimated distinct companies per period.

    A mergeable HLL sketch per group (fixed size, folded map-side); small
    groups stay in the sketch's exact list mode, larger ones carry about
    1.04/sqrt(2^lg_k) relative error.
    """
    s = union_all([df.where(F.col("date_key").isNotNull())
                   .select(F.lit(name).alias("table_name"), F.col("date_key").cast("string").alias("date_key"),
                           "company_name") for name, df in facts.items()])
    # The sketch skips empty strings, but '' is a stored name: a common prefix
    # keeps names distinct and makes it countable.
    name = F.concat(F.lit("#"), F.col("company_name"))
    return s.groupBy("table_name", "date_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(name, lg_k)).cast("double").alias("companies"))
