"""Splitting fact rows into those that a strict warehouse would take and those it would refuse."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.functions import dates as D
from boheom.functions import text as X
from boheom.operators.dimensions import CALENDAR_END, CALENDAR_START
from boheom.operators.facts import union_all
from boheom.operators.keys import resolve_duplicates
from boheom.session import cut_lineage

PUBLISHED, SUPERSEDED = "published", "superseded"
#: Most names written in more than one form that are broadcast; more are joined by exchange.
BROADCAST_NAMES = 500_000


def unify_names(facts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Give every company name its canonical form. Only names that change travel to the rows."""
    names = union_all([df.select("company_name") for df in facts.values()]).where("company_name is not null").distinct()
    changed = cut_lineage(names.withColumn("canonical", X.canonical_name(F.col("company_name"))).where("canonical != company_name"))
    side = F.broadcast(changed) if changed.count() <= BROADCAST_NAMES else changed
    return {t: df.join(side, "company_name", "left").withColumn("company_name", F.coalesce("canonical", "company_name")).select(df.columns)
            for t, df in facts.items()}


def row_fault(table: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """The first rule that a row breaks on its own: a required column, the calendar, a column's limit; NULL if none."""
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in C.QUALITY_RULES[table].required])
    day = D.key_to_date(F.col("date_key"))
    limited = [c for c in C.TABLES[table].columns if c.limit is not None and c.name != "date_key"]
    too_long = reduce(Column.__or__, [F.coalesce(F.char_length(F.rtrim(c.name)) > c.limit, F.lit(False)) for c in limited])
    return F.when(missing, "null_required").when(~F.coalesce(day.between(F.lit(start), F.lit(end)), F.lit(False)), "no_calendar_day").when(too_long, "too_long")


def judge_rows(facts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's rows with unified company names and their ``outcome``.

    Of the rows that break no rule, the latest revision of each business key is
    'published' and the others are 'superseded'.
    """
    faults = {t: df.withColumn("fault", row_fault(t)) for t, df in unify_names(facts).items()}
    best = cut_lineage(resolve_duplicates({t: df.where("fault is null") for t, df in faults.items()}))
    out = {}
    for t, df in faults.items():
        own = best.where(F.col("table_name") == t).select("id", F.lit(PUBLISHED).alias("best"))
        out[t] = df.join(own, "id", "left").withColumn("outcome", F.coalesce("fault", "best", F.lit(SUPERSEDED))).select(*facts[t].columns, "outcome")
    return out


def published(facts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: df.where(F.col("outcome") == PUBLISHED).drop("outcome") for t, df in judge_rows(facts).items()}
