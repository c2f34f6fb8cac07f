"""Quality checks: required columns, repeated business keys, keys and limits.

A Parquet table store enforces no primary, unique or foreign key, nor
character limits, so these run as jobs before or after a write and return
their violations as DataFrames. Only the small per-table reports are ever
collected, to build the failure messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.operators.facts import stacked, table_names, union_all

NULL_CHECK, DUPLICATE_CHECK = "null", "duplicate"


def null_counts(facts: dict[str, DataFrame],
                rules: dict[str, C.QualityRule] = C.QUALITY_RULES) -> DataFrame:
    """(table_name, column_name, null_count) for every required column, in rule order.

    One scan and one global aggregate per table; an empty table counts 0.
    """
    parts = []
    for name, df in facts.items():
        req = rules[name].required
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in req])
        pairs = ", ".join(f"'{c}', `{c}`" for c in req)
        parts.append(agg.selectExpr(f"stack({len(req)}, {pairs}) as (column_name, null_count)")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.col("null_count").cast("bigint").alias("null_count")))
    return union_all(parts)


def duplicate_key_groups(facts: dict[str, DataFrame]) -> DataFrame:
    """Every business key carried by more than one row, with its row count.

    NULLs group together and text compares exactly.
    """
    s = stacked(facts)
    return s.groupBy("table_name", "date_key", "company_name", "title", "code") \
        .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def duplicate_counts(facts: dict[str, DataFrame]) -> DataFrame:
    """(table_name, duplicate_groups): repeated keys per table, 0 when none."""
    spark = next(iter(facts.values())).sparkSession
    groups = duplicate_key_groups(facts).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("duplicate_groups"))
    return table_names(spark, list(facts)).join(groups, "table_name", "left").select(
        "table_name", F.coalesce("duplicate_groups", F.lit(0)).cast("bigint").alias("duplicate_groups"))


def gate_report(nulls: DataFrame, dups: DataFrame) -> DataFrame:
    """Null check then duplicate check as one report with pass, fail or skipped.

    When any null count fails, the duplicate rows are 'skipped' with a NULL
    count, as the duplicate check only runs after the null check passes.
    The verdict is a window over the report itself (one row per check).
    """
    n = nulls.select(F.lit(NULL_CHECK).alias("check"), "table_name", "column_name",
                     F.col("null_count").alias("count"))
    d = dups.select(F.lit(DUPLICATE_CHECK).alias("check"), "table_name",
                    F.lit(None).cast("string").alias("column_name"),
                    F.col("duplicate_groups").alias("count"))
    report = n.unionByName(d)
    null_failed = F.coalesce(F.max(F.when(F.col("check") == NULL_CHECK, F.col("count") > 0))
                             .over(Window.partitionBy()), F.lit(False))
    report = report.withColumn("_skip", (F.col("check") == DUPLICATE_CHECK) & null_failed)
    status = (F.when(F.col("_skip"), F.lit("skipped"))
              .when(F.col("count") > 0, F.lit("fail")).otherwise(F.lit("pass")))
    return report.select("check", "table_name", "column_name",
                         F.when(F.col("_skip"), F.lit(None).cast("bigint")).otherwise(F.col("count")).alias("count"),
                         status.alias("status"))


def null_failure_message(nulls: DataFrame, rules=C.QUALITY_RULES) -> str | None:
    """'NULL check failed: <table>.<column> null=<n>, …' in rule order, or None."""
    rows = {(r.table_name, r.column_name): r.null_count
            for r in nulls.where(F.col("null_count") > 0).collect()}  # small report
    items = [f"{t}.{c} null={rows[(t, c)]}" for t, rule in rules.items()
             for c in rule.required if (t, c) in rows]
    return "NULL check failed: " + ", ".join(items) if items else None


def duplicate_failure_message(dups: DataFrame, rules=C.QUALITY_RULES) -> str | None:
    """'Duplicate check failed: <table> duplicate_groups=<n>, …' or None."""
    rows = {r.table_name: r.duplicate_groups
            for r in dups.where(F.col("duplicate_groups") > 0).collect()}  # small report
    items = [f"{t} duplicate_groups={rows[t]}" for t in rules if t in rows]
    return "Duplicate check failed: " + ", ".join(items) if items else None


class QualityCheckFailed(Exception):
    """Raised by the quality gate with the check's message."""


def enforce_nulls(nulls: DataFrame) -> None:
    msg = null_failure_message(nulls)
    if msg:
        raise QualityCheckFailed(msg)


def enforce_duplicates(dups: DataFrame) -> None:
    msg = duplicate_failure_message(dups)
    if msg:
        raise QualityCheckFailed(msg)


def primary_key_violations(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, key_value, rows) for NULL keys and keys on two or more rows."""
    parts = [df.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"))
             for name, (df, key) in tables.items()]
    s = union_all(parts)
    return s.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("rows")) \
        .where(F.col("key_value").isNull() | (F.col("rows") > 1))


def orphan_date_keys(facts: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """(table_name, date_key, rows) for non-null fact date keys absent from the calendar.

    Keys are counted first (a few hundred per table), so the anti-join works
    on aggregated keys and the calendar side stays a small broadcast.
    """
    parts = [df.where(F.col("date_key").isNotNull())
             .select(F.lit(name).alias("table_name"), F.col("date_key").cast("string").alias("date_key"))
             for name, df in facts.items()]
    counts = union_all(parts).groupBy("table_name", "date_key").agg(F.count(F.lit(1)).alias("rows"))
    keys = calendar.select(F.col("date_key").cast("string").alias("date_key")).distinct()
    return counts.join(keys, "date_key", "left_anti").select("table_name", "date_key", "rows")


def length_violations(facts: dict[str, DataFrame],
                      tables: dict[str, C.TableSpec] = C.TABLES) -> DataFrame:
    """(table_name, id, column_name, length) for text over its declared limit.

    Length counts code points after removing trailing spaces only; the
    check is a narrow per-row filter with no shuffle. Date keys are left to
    the calendar check.
    """
    parts = []
    for name, df in facts.items():
        limited = [c for c in tables[name].columns if c.limit is not None and c.name in df.columns and c.name != "date_key"]
        cells = F.array(*[F.struct(F.lit(c.name).alias("column_name"),
                                   F.char_length(F.rtrim(F.col(c.name))).alias("length"),
                                   F.lit(c.limit).alias("limit")) for c in limited])
        parts.append(df.select(F.lit(name).alias("table_name"), "id", F.inline(cells))
                     .where(F.col("length") > F.col("limit"))
                     .select("table_name", "id", "column_name", F.col("length").cast("int")))
    return union_all(parts)


def enforce_gate(facts: dict[str, DataFrame]) -> None:
    """Raise the null check's message if it fails, else the duplicate check's.

    The duplicate check runs only once the null check has passed; each check
    raises once with all of its failures in rule order.
    """
    enforce_nulls(null_counts(facts))
    enforce_duplicates(duplicate_counts(facts))


def unique_violations(df: DataFrame, columns: tuple[str, ...], table: str) -> DataFrame:
    """(table_name, key, rows) for values of a UNIQUE or PRIMARY KEY set on two or more rows.

    As in SQL, rows with a NULL in the key never collide.
    """
    keyed = df.dropna(subset=list(columns))
    key = F.to_json(F.struct(*[F.col(c) for c in columns]))
    return keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1) \
        .select(F.lit(table).alias("table_name"), key.alias("key"), "rows")


def not_null_violations(df: DataFrame, spec: C.TableSpec) -> DataFrame:
    """(table_name, column_name, null_count) for NOT NULL columns holding NULLs."""
    required = [c.name for c in spec.columns if not c.nullable]
    if not required:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, null_count bigint")
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    pairs = ", ".join(f"'{c}', `{c}`" for c in required)
    return agg.selectExpr(f"stack({len(required)}, {pairs}) as (column_name, null_count)") \
        .where(F.col("null_count") > 0) \
        .select(F.lit(spec.name).alias("table_name"), "column_name", F.col("null_count").cast("bigint"))


def constraint_violations(df: DataFrame, spec: C.TableSpec) -> DataFrame:
    """Every declared-constraint violation of one table as (table_name, rule, detail, rows).

    Rules: 'not_null', 'primary_key', 'unique' and 'length' (text over its
    character limit after trailing spaces).
    """
    parts = [not_null_violations(df, spec).select(
        "table_name", F.lit("not_null").alias("rule"), F.col("column_name").alias("detail"),
        F.col("null_count").alias("rows"))]
    keys = [("primary_key", spec.primary_key)] if spec.primary_key else []
    keys += [("unique", u) for u in spec.unique]
    for rule, cols in keys:
        parts.append(unique_violations(df, cols, spec.name).select(
            "table_name", F.lit(rule).alias("rule"), F.col("key").alias("detail"), "rows"))
    limited = [c for c in spec.columns if c.limit is not None]
    if limited:
        over = [F.count_if(F.char_length(F.rtrim(F.col(c.name))) > c.limit).alias(c.name) for c in limited]
        pairs = ", ".join(f"'{c.name}', `{c.name}`" for c in limited)
        parts.append(df.agg(*over).selectExpr(f"stack({len(limited)}, {pairs}) as (detail, rows)")
                     .where(F.col("rows") > 0)
                     .select(F.lit(spec.name).alias("table_name"), F.lit("length").alias("rule"),
                             "detail", F.col("rows").cast("bigint")))
    return union_all(parts)
