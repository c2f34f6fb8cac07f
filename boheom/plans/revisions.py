"""Jobs that compare the loads of a period: what each fetch changed, the history, what each day loaded, and what the next load would change."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.functions import dates as D
from boheom.operators import loading as L
from boheom.operators import pages as P
from boheom.operators.facts import stacked, union_all
from boheom.plans import stored_loads as S
from boheom.plans import warehouse as W
from boheom.plans.loads import LOADED, load_report
from boheom.session import scratch_path
from boheom.sources.landed import read_pages, read_table
from boheom.sources.page_store import PageStore
from boheom.sources.warehouse import Warehouse

HISTORY_COLUMNS = ["table_name", "request_id", "revision", "valid_from", "valid_to", "date_key"]


def revisions(walk: DataFrame) -> DataFrame:
    """Valid requests of each dataset and period in order of their time, numbered from 1, with the one before and the time of the next."""
    order = Window.partitionBy("dataset", "bas_ym").orderBy("request_time", "request_id")
    return P.requests(walk).where("valid").select(
        "dataset", "bas_ym", "request_id", F.row_number().over(order).alias("revision"), F.lag("request_id").over(order).alias("previous_request_id"),
        F.lead("request_id").over(order).alias("next_request_id"), F.col("request_time").alias("valid_from"),
        F.lead("request_time").over(order).alias("valid_to"), F.col("kept_items").alias("rows_after"), F.lag("kept_items").over(order).alias("rows_before"))


def compare_revisions(typed: DataFrame, walk: DataFrame) -> DataFrame:
    """How many rows each revision of a period adds and removes, repeats counted.

    Rows are compared by two hashes, which keep NULLs of different columns apart.
    Each revision's counts go to itself and to the next one, so no two revisions'
    rows are paired and a period may have any number of them.
    """
    order = revisions(walk)
    kept = P.kept_pages(walk).join(order.select("request_id"), "request_id", "left_semi").select("page_id", "request_id")
    parts = []
    for spec in C.DATASETS.values():
        rows = L.kept_rows(typed, spec, kept)
        cells = [F.struct(F.col(f.target).isNull(), F.col(f.target).cast("string")) for f in spec.fields]
        parts.append(rows.select("request_id", F.xxhash64(*cells).alias("h"), F.xxhash64(F.lit(1), *cells).alias("g")))
    counts = union_all(parts).groupBy("request_id", "h", "g").agg(F.count(F.lit(1)).alias("n")) \
        .join(order.select("request_id", "next_request_id"), "request_id")
    sides = F.array(F.struct(F.col("request_id").alias("to"), F.col("n").alias("change")), F.struct(F.col("next_request_id").alias("to"), (-F.col("n")).alias("change")))
    changes = counts.select("h", "g", F.inline(sides)).groupBy("to", "h", "g").agg(F.sum("change").alias("change")) \
        .groupBy(F.col("to").alias("request_id")).agg(F.sum(F.greatest("change", F.lit(0))).alias("added"), F.sum(-F.least("change", F.lit(0))).alias("removed"))
    return order.where("previous_request_id is not null").join(changes, "request_id", "left").select(
        "dataset", "bas_ym", "request_id", "previous_request_id", "rows_before", "rows_after",
        F.coalesce("added", F.lit(0)).alias("rows_added"), F.coalesce("removed", F.lit(0)).alias("rows_removed"))


def _known_pages(spark: SparkSession, source_dir: str, root: str | None, datasets: tuple[str, ...] = tuple(C.DATASETS)) -> Warehouse:
    """The warehouse in ``root``, or a new one, once it has met all landed pages of ``datasets``."""
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    PageStore(wh).add(read_pages(spark, source_dir).where(F.col("dataset").isin(list(datasets))))
    return wh


def compare_period_revisions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """What each refetch of a period changed in the rows that a load would store."""
    wh = _known_pages(spark, source_dir, root)
    return compare_revisions(PageStore(wh).pages(), W.request_walk(wh))


def load_auto_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Append every new revision of the auto insurance facts to their history and return it.

    Stored rows never change. When a revision is replaced follows from the requests,
    so a late page or fetch needs no stored row to be written again.
    """
    wh = _known_pages(spark, source_dir, root, C.AUTO_DATASETS)
    base, walk = f"{wh.root}/_history", W.request_walk(wh, C.AUTO_DATASETS)
    order = revisions(walk)

    def stored() -> list[str]:
        return [f"{base}/{name}" for name in wh.fs.list_names(base) if wh.fs.exists(f"{base}/{name}/_SUCCESS")]

    new = order.where("rows_after > 0").select("request_id")
    if stored():
        new = new.join(spark.read.parquet(*stored()).select("request_id").distinct(), "request_id", "left_anti")
    if not stored() or not new.isEmpty():
        kept = P.kept_pages(walk).join(new, "request_id", "left_semi").select("page_id", "request_id")
        specs = [C.DATASETS[op] for op in C.AUTO_DATASETS]
        rows = [L.kept_rows(PageStore(wh).pages(), spec, kept).withColumn("table_name", F.lit(spec.table)).drop("page_id", "bas_ym", "item_pos") for spec in specs]
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).write.parquet(f"{base}/load={uuid.uuid4().hex}")
    history = spark.read.parquet(*stored()).join(order.select("request_id", "revision", "valid_from", "valid_to"), "request_id")
    return history.select(*HISTORY_COLUMNS, *[c for c in history.columns if c not in HISTORY_COLUMNS])


def daily_changes(walk: DataFrame) -> DataFrame:
    """The periods whose effective request changed with the pages of each day.

    A request becomes valid on the day on which the last page it needs was fetched,
    and stays so. So one pass tells what a run on each day would have done.
    """
    valid = walk.where("valid and page_no <= stop_page").groupBy("dataset", "bas_ym", "request_id", "request_time", "kept_items") \
        .agg(F.max(F.to_date("fetched_at")).alias("load_date"))
    best = valid.groupBy("dataset", "bas_ym", "load_date").agg(F.max(F.struct("request_time", "request_id", "kept_items")).alias("best"))
    days = Window.partitionBy("dataset", "bas_ym").orderBy("load_date")
    now = best.withColumn("now", F.max("best").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return now.withColumn("before", F.lag("now.request_id").over(days)).where(~F.col("now.request_id").eqNullSafe(F.col("before"))).select(
        "load_date", "dataset", "bas_ym", F.col("now.request_id").alias("request_id"), F.col("before").alias("previous_request_id"),
        F.col("now.kept_items").alias("rows_loaded"))


def load_new_pages_daily(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the pages of all days since the last finished one, and report which periods each of these days replaced.

    Days that have piled up are loaded in one go: only the last of their requests for
    a period is written, and only pages that the warehouse hasn't met are parsed.
    """
    wh = S.open_warehouse(spark, source_dir, C.ALL_FACTS, root)
    pages, marks = read_pages(spark, source_dir), f"{wh.root}/_days"
    finished = max(wh.fs.list_names(marks), default="")
    W.load_datasets(spark, pages, wh, run_ts=run_ts)
    changes = daily_changes(W.request_walk(wh)).where(F.col("load_date").cast("string") > finished)
    last = pages.agg(F.max(F.to_date("fetched_at")).cast("string")).first()[0]
    if last is not None and last > finished:
        wh.fs.create_text(f"{marks}/{last}", "")
    return changes


def preview_load(typed: DataFrame, walk: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """The business keys whose ``stored`` rows a load would add to, remove or change, with the rows on either side.

    Only periods that a load replaces count. Equal rows are counted before they are
    compared, by two hashes of all columns but the id and the load time.
    """
    periods = load_report(walk).where(F.col("status") == LOADED).select("table_name", D.month_end_key(F.col("bas_ym")).alias("date_key")).dropna()
    kept, sides = P.effective_pages(walk).select("page_id"), []
    for loaded in (0, 1):
        facts = {}
        for table, rows in stored.items():
            spec = C.DATASETS[C.DATASET_OF_TABLE[table]]
            if loaded:
                rows = L.kept_rows(typed, spec, kept)
            types = C.TABLES[table].schema
            cells = [F.struct(F.col(f.target).isNull(), F.col(f.target).cast(types[f.target].dataType).cast("string")) for f in spec.fields]
            facts[table] = rows.withColumns({"h": F.xxhash64(*cells), "g": F.xxhash64(F.lit(1), *cells)})
        sides.append(stacked(facts, keep=("h", "g")).withColumn("loaded", F.lit(loaded)))
    key = ["table_name", "date_key", "company_name", "title", "code"]
    rows = union_all(sides).join(F.broadcast(periods), ["table_name", "date_key"], "left_semi")  # at most a row for each dataset and month
    counts = rows.groupBy(*key, "h", "g").agg(F.sum("loaded").alias("loaded"), F.sum(1 - F.col("loaded")).alias("stored")) \
        .groupBy(*key).agg(F.sum("stored").alias("rows_stored"), F.sum("loaded").alias("rows_loaded"), F.max(F.col("stored") != F.col("loaded")).alias("differs"))
    change = F.when(F.col("rows_stored") == 0, "added").when(F.col("rows_loaded") == 0, "removed").otherwise("changed")
    return counts.where("differs").select(*key, "rows_stored", "rows_loaded", change.alias("change"))


def preview_warehouse_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """What loading the landed pages would change in the stored facts of life and non-life insurers. No fact is written.

    Fact tables that the warehouse in ``root`` lacks are read from ``source_dir``.
    """
    operations = (*C.LIFE_DATASETS, *C.NONLIFE_DATASETS)
    wh = _known_pages(spark, source_dir, root, operations)
    stored = {t: wh.read(t) if wh.exists(t) else read_table(spark, source_dir, t) for t in C.COMPANY_FACTS}
    return preview_load(PageStore(wh).pages(), W.request_walk(wh, operations), stored)
