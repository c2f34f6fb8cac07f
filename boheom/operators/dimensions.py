"""Dimensions: the calendar, insurance companies and insurance types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.functions import dates as D
from boheom.operators.facts import union_all
from boheom.operators.keys import dense_ids

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
             run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (4,018 by default).

    Its size is known from the bounds before it runs, which is what makes it
    safe to broadcast.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    attrs = D.calendar_attributes(d)
    df = spark.range(0, days, 1, max(1, min(8, days // 2000 + 1))).select(
        D.date_key(d).alias("date_key"), d.alias("full_date"), *attrs[:7],
        F.lit(run_ts).cast("timestamp_ntz").alias("created_at"))
    return df.select(*[F.col(c.name).cast(c.dtype) for c in C.TABLES["dim_date"].columns])


def calendar_size(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    return (end - start).days + 1


def fact_date_attributes(facts: dict[str, DataFrame]) -> DataFrame:
    """Calendar attributes for every distinct non-null fact date key, valid or not."""
    keys = union_all([df.where(F.col("date_key").isNotNull()).select(F.col("date_key").cast("string"))
                      for df in facts.values()]).distinct()
    d = D.key_to_date(F.col("date_key"))
    return keys.select("date_key", d.alias("full_date")).select(
        "date_key", F.col("full_date").isNotNull().alias("valid"), "full_date",
        *D.calendar_attributes(F.col("full_date")))


def company_dimension(facts: dict[str, DataFrame], run_ts: dt.datetime | None = None,
                      existing: DataFrame | None = None) -> DataFrame:
    """One row per distinct stored company name that fits its 100-character column.

    company_type is the sector when the name occurs in one sector only and
    NULL when in both. Rows in ``existing`` stay, also those whose names the
    facts no longer carry, and keep their ids; new names continue after the
    largest id.
    """
    limit = C.TABLES["dim_insurance_company"].column("company_name").limit
    names = union_all([df.where(F.col("company_name").isNotNull())
                       .select("company_name", F.lit(C.sector_of(t)).alias("sector"))
                       for t, df in facts.items()])
    per_name = names.groupBy("company_name").agg(
        F.max(F.col("sector") == C.LIFE).alias("life"), F.max(F.col("sector") == C.NONLIFE).alias("nonlife"))
    per_name = per_name.where(F.char_length(F.rtrim("company_name")) <= limit)
    typed = per_name.select(
        "company_name",
        F.when(F.col("life") & ~F.col("nonlife"), F.lit(C.LIFE))
        .when(F.col("nonlife") & ~F.col("life"), F.lit(C.NONLIFE)).alias("company_type"))
    ts = F.lit(run_ts).cast("timestamp_ntz").alias("created_at")
    if existing is None:
        return dense_ids(typed, ["company_name"], 1, name="company_id") \
            .select("company_id", "company_name", "company_type", ts)
    now = typed.select("company_name", F.struct("company_type").alias("now"))
    known = existing.join(now, "company_name", "left").select(
        "company_id", "company_name",
        F.when(F.col("now").isNotNull(), F.col("now.company_type")).otherwise(F.col("company_type")).alias("company_type"),
        "created_at")
    fresh = typed.join(existing.select("company_name"), "company_name", "left_anti")
    start = existing.agg((F.coalesce(F.max("company_id"), F.lit(0)) + 1).alias("s")).first()["s"]
    fresh = dense_ids(fresh, ["company_name"], int(start), name="company_id")
    return known.unionByName(fresh.select("company_id", "company_name", "company_type", ts))


def insurance_type_dimension(facts: dict[str, DataFrame]) -> DataFrame:
    """Distinct insurance type names with their category, from the company facts.

    Types are the life contract types and the non-life lines of business;
    the category names the sector and the kind of figure. Blank and NULL names
    are left out. Names over the 100-character column limit can't be stored: they
    have no ``type_id``, and ``violation`` is 'length' as in the constraint report.
    """
    sources = [
        ("fact_life_business", "contract_type_name", f"{C.LIFE}_신계약"),  # life new-contract types
        ("fact_nonlife_business", "ins_type_name", f"{C.NONLIFE}_경과손해율"),  # non-life lines of business
    ]
    limit = C.TABLES["dim_insurance_type"].column("type_name").limit
    parts = [facts[t].select(F.col(col).alias("type_name"), F.lit(cat).alias("type_category"))
             for t, col, cat in sources if t in facts]
    types = union_all(parts).where(F.col("type_name").isNotNull() & (F.trim("type_name") != "")).distinct()
    fits = F.char_length(F.rtrim("type_name")) <= limit
    stored = dense_ids(types.where(fits), ["type_category", "type_name"], 1, name="type_id") \
        .select("type_id", "type_name", "type_category", F.lit(None).cast("string").alias("violation"))
    return stored.unionByName(types.where(~fits).select(
        F.lit(None).cast("bigint").alias("type_id"), "type_name", "type_category", F.lit("length").alias("violation")))
