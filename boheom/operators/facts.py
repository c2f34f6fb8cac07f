"""Fact tables stacked into one keyed stream.

Reports over many tables union the tables' narrow projections first and then
aggregate once, so a report costs one exchange for all tables instead of one
per table, and every aggregate keeps its map-side partial step (which folds
the rows of a very large company before the shuffle).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boheom import catalog as C


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def stacked(facts: dict[str, DataFrame], columns: dict[str, "Column | str | None"] | None = None,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Union of the tables as ``table_name`` plus the generic business key.

    Generic key: date_key, company_name, title (NULL where the table has
    none) and code (the table's code column). ``keep`` adds columns every
    table has (e.g. id, created_at).
    """
    parts = []
    for name, df in facts.items():
        rule = C.QUALITY_RULES[name]
        if name in C.CODE_COLUMN:
            title = F.col("title") if "title" in df.columns else F.lit(None).cast("string")
            company, code = F.col("company_name"), F.col(C.CODE_COLUMN[name]).cast("string")
        else:
            # Tables keyed by something other than a company: the rest of the
            # key travels as JSON text (a NULL field is left out, so NULLs
            # still group together).
            rest = [c for c in rule.business_key if c != "date_key"]
            title = company = F.lit(None).cast("string")
            code = F.to_json(F.struct(*[F.col(c) for c in rest]))
        cols = [F.lit(name).alias("table_name"), F.col("date_key").cast("string").alias("date_key"),
                company.alias("company_name"), title.alias("title"), code.alias("code")]
        cols += [F.col(c) for c in keep]
        parts.append(df.select(*cols))
    return union_all(parts)


def table_names(spark, names) -> DataFrame:
    """A small DataFrame of table names (a literal list, not data)."""
    return spark.createDataFrame([(n,) for n in names], "table_name string")
