"""Reports over landed API pages: decoding, paging, request choice and item values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.functions import dates as D
from boheom.functions import json as J
from boheom.functions import numbers as N
from boheom.functions import text as X
from boheom.operators import pages as P
from boheom.sources.landed import read_pages


def _walk(pages: DataFrame) -> DataFrame:
    """The paging walk, materialised once in the shared checkpoint folder.

    Several branches of a job read it; cutting its lineage keeps the
    payloads from being parsed again for each branch. It holds one small
    row per page.
    """
    return P.materialized_walk(pages)


def parse_page_envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed page: readable body or not, result code and number of tables."""
    f = P.page_facts(read_pages(spark, source_dir))
    return f.select("page_id", "ok", "result_code", "table_count")


def select_titled_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable pages: position of the wanted response table and the titles present."""
    f = P.page_facts(read_pages(spark, source_dir))
    return f.where("ok").select("page_id", "table_index", "available_titles")


def explode_page_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item of every page's selected table, as JSON text."""
    items = P.page_items(read_pages(spark, source_dir))
    return items.select("page_id", "item_pos", F.to_json("item").alias("item"))


def cut_pages_at_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per request: where paging stops, its status and the number of kept items."""
    return P.requests(_walk(read_pages(spark, source_dir))).select(
        "request_id", "status", "stop_page", "kept_items")


def choose_effective_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and period: request counts and the request a load uses."""
    return P.effective_requests(P.requests(_walk(read_pages(spark, source_dir)))).select(
        "dataset", "bas_ym", "effective_request_id", "requests", "valid_requests")


def quarantine_failed_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests a load must not use, with the first problem found."""
    return P.quarantine(_walk(read_pages(spark, source_dir)))


def reconcile_item_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Announced, kept and landed item counts of each effective request."""
    return P.reconcile(_walk(read_pages(spark, source_dir)))


def _complete_items(pages: DataFrame, walk: DataFrame, datasets: dict[str, C.DatasetSpec],
                    project) -> DataFrame:
    kept = P.kept_pages(walk.where(F.col("dataset").isin(list(datasets))))
    ds_pages = pages.where(F.col("dataset").isin(list(datasets)))
    return P.items_of(ds_pages, kept.select("page_id"), project=project, datasets=datasets)


def item_field_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and source field: how often items carry it and in which form."""
    pages = read_pages(spark, source_dir)

    walk = _walk(pages)
    kept = P.kept_pages(walk).select("page_id")

    def project(items: DataFrame) -> DataFrame:
        obj = J.get(F.col("item"), "$", "map<string,variant>")
        ex = items.select("page_id", "item_pos", "dataset", F.explode(obj).alias("field", "v"))
        kind = J.scalar_kind(F.col("v"))
        s = J.get(F.col("v"), "$", "string")
        return ex.select("page_id", "item_pos", "dataset", "field",
                         (kind == "null").alias("is_null"),
                         ((kind == "string") & s.isin("", "-")).alias("is_blank"),
                         kind.isin("integer", "decimal", "double").alias("is_number"),
                         ((kind == "string") & ~s.isin("", "-")).alias("is_text"))

    rows = P.items_of(pages, kept, project=project)
    return rows.groupBy("dataset", "field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("is_null"), 1)).alias("nulls"),
        F.count(F.when(F.col("is_blank"), 1)).alias("blanks"),
        F.count(F.when(F.col("is_number"), 1)).alias("numbers"),
        F.count(F.when(F.col("is_text"), 1)).alias("texts"),
    )


def parse_item_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every integer source field of kept items, converted as the loader does."""
    pages = read_pages(spark, source_dir)
    walk = _walk(pages)
    int_fields = {op: spec.sources_of(C.INT) for op, spec in C.DATASETS.items()}
    names = F.create_map(*[x for op, fs in int_fields.items()
                           for x in (F.lit(op), F.array(*[F.lit(f) for f in fs]))])

    def project(items: DataFrame) -> DataFrame:
        ex = items.select("page_id", "item_pos", "item",
                          F.explode(names[F.col("dataset")]).alias("field"))
        conv = N.clean_int(J.get(F.col("item"), "$", "map<string,variant>")[F.col("field")])
        return ex.select("page_id", "item_pos", "field",
                         conv["value"].alias("value"), conv["ok"].alias("ok"))

    return _complete_items(pages, walk, C.DATASETS, project)


def parse_item_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """The asset-ratio field of kept finance items as a four-place decimal."""
    pages = read_pages(spark, source_dir)
    walk = _walk(pages)
    finance = {op: s for op, s in C.DATASETS.items() if s.sources_of(C.RATIO)}

    def project(items: DataFrame) -> DataFrame:
        conv = N.clean_ratio(J.get(F.col("item"), "$.astSmryStfnpsAcitCmpsRto"))
        return items.select("page_id", "item_pos", conv["value"].alias("value"), conv["ok"].alias("ok"))

    return _complete_items(pages, walk, finance, project)


def kpi_value_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The free-form non-life indicator value of kept items as the loader stores it."""
    pages = read_pages(spark, source_dir)
    walk = _walk(pages)
    ds = {"getNonlInsuCompKeyManaIndi": C.DATASETS["getNonlInsuCompKeyManaIndi"]}

    def project(items: DataFrame) -> DataFrame:
        return items.select("page_id", "item_pos",
                            X.kpi_text(J.get(F.col("item"), "$.cpaqItemValCtt")).alias("kpi_value"))

    return _complete_items(pages, walk, ds, project)


def month_end_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each requested period with the month-end date key its rows carry."""
    periods = read_pages(spark, source_dir).select("bas_ym").distinct()
    return periods.select("bas_ym", D.month_end_key(F.col("bas_ym")).alias("date_key"))


def current_reporting_period(spark: SparkSession, source_dir: str,
                             override: str | None = None) -> DataFrame:
    """Default period a fetch at each page's time would request, and whether the page matches."""
    pages = read_pages(spark, source_dir)
    default = D.reporting_period(F.col("fetched_at"), F.lit(override).cast("string"))
    return pages.select("page_id", default.alias("default_bas_ym"), "bas_ym") \
        .select("page_id", "default_bas_ym",
                F.coalesce(F.col("bas_ym") == F.col("default_bas_ym"), F.lit(False)).alias("matches"))


def plan_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source filter parameters of every landed (dataset, period), without the key."""
    from boheom.sources.api import request_plan
    return request_plan(read_pages(spark, source_dir))
