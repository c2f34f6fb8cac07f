"""Mapping of kept items into typed fact rows, with gapless surrogate ids.

A dataset spec says which item field feeds which column and how it converts.
Each loaded row carries the month end of the requested period as its date
key. Ids continue a table's sequence: id = start + offset of the request in
the table + offset of the page in the request + the item's position, so ids
are dense and unique without a global sort or a single-partition window
over rows (only over effective requests, one per dataset and period).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.functions import dates as D
from boheom.functions import json as J
from boheom.functions import numbers as N
from boheom.functions import text as X
from boheom.operators import pages as P
from boheom.session import cut_lineage

#: Most kept pages of a dataset that are broadcast (tens of bytes each); more are joined by exchange.
BROADCAST_PAGES = 1_000_000


def field_value(spec_field: C.Field, item: Column) -> Column:
    """Value of a column that holds no number, from an item (VARIANT)."""
    kind, src = spec_field.kind, spec_field.source
    if kind == C.CONST:
        return F.lit(src)
    v = J.get(item, f"$.{src}")
    if kind == C.TEXT:
        return J.get(v, "$", "string")
    if kind == C.KPI_TEXT:
        return X.kpi_text(v)
    raise ValueError(f"unknown field kind {kind}")


def typed_pages(pages: DataFrame, datasets: dict[str, C.DatasetSpec] = C.DATASETS) -> DataFrame:
    """``page_facts`` of each landed page, and its items as typed rows in a column named like the fact table.

    Whatever a load, a comparison or a history needs of a page is in here, so a
    payload is parsed once. A page fills the column of its own dataset only.
    Parsing takes far longer than reading, so pages are dealt out evenly first: a large file may be readable by one task only.
    """
    # One expression converts the numbers of all datasets, whose field names come from a lookup. That keeps the plan small.
    whole, ratio = P.field_lookup(datasets, C.INT), P.field_lookup(datasets, C.RATIO)

    def numbers(item: Column) -> Column:
        return F.transform(F.array(J.get(item, "$", "map<string,variant>")), lambda m: F.struct(
            item.alias("item"), F.transform(whole, lambda f: N.clean_int(m[f])).alias(C.INT), F.transform(ratio, lambda f: N.clean_ratio(m[f])).alias(C.RATIO)))[0]

    def rows(spec: C.DatasetSpec) -> Column:
        def value(f: C.Field, row: Column) -> Column:
            return row[f.kind][spec.sources_of(f.kind).index(f.source)]["value"] if f.kind in (C.INT, C.RATIO) else field_value(f, row["item"])

        typed = F.transform("converted", lambda row: F.struct(*[value(f, row).alias(f.target) for f in spec.fields]))
        return F.when(F.col("dataset") == spec.operation, typed)

    p = P.parsed_pages(pages.repartition("page_id"), datasets).withColumn("converted", F.transform("item_arr", numbers))
    fails = F.exists("converted", lambda row: F.exists(row[C.INT], lambda n: ~n["ok"]) | F.exists(row[C.RATIO], lambda n: ~n["ok"]))
    p = p.withColumns({"bad_value": F.coalesce(fails, F.lit(False)), **{s.table: rows(s) for s in datasets.values()}})
    return P.with_problem(p, *[s.table for s in datasets.values()])


def request_offsets(walk: DataFrame) -> DataFrame:
    """Effective requests with the number of rows loaded before them in their table.

    One row per (dataset, bas_ym) with an effective request; the window runs
    over these few rows only (bounded by datasets x periods).
    """
    reqs = P.requests(walk)
    eff = P.effective_requests(reqs).where(F.col("effective_request_id").isNotNull()) \
        .select("dataset", F.col("effective_request_id").alias("request_id"))
    sized = eff.join(reqs.select("request_id", "bas_ym", "kept_items"), "request_id")
    w = Window.partitionBy("dataset").orderBy("bas_ym", "request_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sized.select("dataset", "bas_ym", "request_id", "kept_items",
                        (F.sum("kept_items").over(w) - F.col("kept_items")).alias("request_offset"))


def id_starts(spark, stored: dict[str, DataFrame]) -> DataFrame:
    """(dataset, start): one more than the largest stored id of each dataset's table, else 1."""
    parts = []
    for op, spec in C.DATASETS.items():
        if spec.table in stored:
            parts.append(stored[spec.table].agg(
                (F.coalesce(F.max("id"), F.lit(0)) + 1).alias("start")).select(F.lit(op).alias("dataset"), "start"))
        else:
            parts.append(spark.range(1).select(F.lit(op).alias("dataset"), F.lit(1).cast("bigint").alias("start")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chosen_pages(walk: DataFrame, starts: DataFrame | None) -> DataFrame:
    """Kept pages of effective requests with the first id of each page."""
    offs = request_offsets(walk).select("request_id", "request_offset")
    pages = P.effective_pages(walk).join(offs, "request_id")
    if starts is None:
        base = F.lit(1).cast("bigint")
    else:
        pages = pages.join(F.broadcast(starts), "dataset", "left")  # one row per dataset
        base = F.coalesce(F.col("start"), F.lit(1)).cast("bigint")
    return pages.select("page_id", "dataset", "page_no",
                        (base + F.col("request_offset") + F.col("page_offset")).alias("first_id"))


def kept_rows(typed: DataFrame, spec: C.DatasetSpec, kept: DataFrame) -> DataFrame:
    """The rows of a dataset on the ``kept`` pages (``page_id`` and columns to carry along): those, ``item_pos``, ``date_key`` and the fact columns.

    The side with the items is never broadcast. Its files are well compressed, so Spark takes it for far smaller than it is in memory.
    """
    own = typed.where(F.col("dataset") == spec.operation).select("page_id", "bas_ym", spec.table)
    carried = [c for c in kept.columns if c not in own.columns]
    kept = cut_lineage(kept.select("page_id", *carried))
    rows = own.join(F.broadcast(kept) if kept.count() <= BROADCAST_PAGES else kept.hint("merge"), "page_id") \
        .select("page_id", "bas_ym", *carried, F.posexplode(spec.table).alias("item_pos", "row"))
    return rows.select("page_id", "bas_ym", *carried, "item_pos", D.month_end_key(F.col("bas_ym")).alias("date_key"), "row.*")


def fact_rows(typed: DataFrame, spec: C.DatasetSpec, walk: DataFrame,
              starts: DataFrame | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rows a load writes for one dataset: every kept item of each effective request.

    ``typed`` has the pages of ``typed_pages``. Returns the fact table's columns
    plus ``page_id``, ``item_pos`` and ``bas_ym`` (the loaded period).
    """
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    chosen = chosen_pages(walk.where(F.col("dataset") == spec.operation), starts)
    rows = kept_rows(typed, spec, chosen.select("page_id", "first_id")) \
        .withColumn("id", (F.col("first_id") + F.col("item_pos")).cast("bigint")) \
        .withColumn("created_at", F.lit(run_ts).cast("timestamp_ntz"))
    return rows.select(*C.TABLES[spec.table].column_names, "page_id", "item_pos", "bas_ym")


def surrogate_ids(pages: DataFrame, walk: DataFrame, starts: DataFrame) -> DataFrame:
    """(page_id, item_pos, table_name, id) for every item to be loaded.

    The item positions come from the page-level counts, so no payload is
    parsed here: each kept page expands to ``item_count`` ids.
    """
    table_of = F.create_map(*[x for d in C.DATASETS.values() for x in (F.lit(d.operation), F.lit(d.table))])
    chosen = chosen_pages(walk, starts)
    counts = P.effective_pages(walk).select("page_id", "item_count")
    return chosen.join(counts, "page_id").select(
        "page_id", table_of[F.col("dataset")].alias("table_name"), "first_id",
        F.explode(F.when(F.col("item_count") > 0, F.sequence(F.lit(0), F.col("item_count") - 1)))
        .alias("item_pos"),
    ).select(
        "page_id", F.col("item_pos").cast("int").alias("item_pos"), "table_name",
        (F.col("first_id") + F.col("item_pos")).alias("id"))
