"""Scheduled fetches: carrying them out on recorded answers, fetching live, and planning those that are missing."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.functions import dates as D
from boheom.operators import dimensions as DIM
from boheom.operators import pages as P
from boheom.plans import warehouse as W
from boheom.session import scratch_path
from boheom.sources import api
from boheom.sources.landed import read_pages, read_table
from boheom.sources.page_store import PAGE_SCHEMA, PageStore
from boheom.sources.warehouse import Warehouse


class RunsFailed(Exception):
    """Some runs could not be loaded. The others are, and the periods of the failed ones keep their old rows."""


def _parameters(query: Column) -> Column:
    """(name, value) pairs of a form-encoded query."""
    return F.transform(F.split(query, "&"), lambda p: F.struct(
        F.try_url_decode(F.substring_index(p, "=", 1)).alias("param_name"), F.try_url_decode(F.regexp_replace(p, "^[^=]*=?", "")).alias("param_value")))


def answered_pages(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Recorded answers to the requests that ``runs`` (``run_id``, ``dataset``, ``bas_ym``) make, as landed pages.

    An answer belongs to a run if it was recorded during it and its address asks for
    the same service, operation and parameters, in any order. Of several answers to
    one request the first received counts. The run is the request, the answer the page.
    """
    services = F.create_map(*[F.lit(x) for op in C.DATASETS for x in (op, f"{api.service_of(op)}/{op}")])
    wanted = api.request_plan(runs.where(F.col("dataset").isin(list(C.DATASETS)))).groupBy("dataset", "bas_ym") \
        .agg(F.array_sort(F.collect_list(F.struct("param_name", "param_value"))).alias("wanted"))
    asked = responses.select("response_id", "run_id", "received_at", "payload", F.substring_index("url", "?", 1).alias("path"),
                             _parameters(F.regexp_replace("url", r"^[^?]*\??", "")).alias("asked"))
    number = F.filter("asked", lambda p: p["param_name"] == "pageNo")
    asked = asked.withColumns({"page_no": F.when((F.size(number) == 1) & F.get(number, F.lit(0))["param_value"].rlike("^[1-9][0-9]{0,8}$"),
                                                 F.get(number, F.lit(0))["param_value"]).cast("int"),
                               "asked": F.array_sort(F.filter("asked", lambda p: p["param_name"] != "pageNo"))}).where("page_no is not null")
    matched = asked.join(runs.select("run_id", "dataset", "bas_ym").join(wanted, ["dataset", "bas_ym"]), "run_id") \
        .where((F.col("path") == services[F.col("dataset")]) & (F.col("asked") == F.col("wanted")))
    first = matched.groupBy("run_id", "page_no").agg(F.min(F.struct("received_at", "response_id")).alias("first")).select("first.response_id")
    return matched.join(first, "response_id", "left_semi").select(
        F.col("response_id").alias("page_id"), F.col("run_id").alias("request_id"), "dataset", "bas_ym", "page_no", F.lit(C.PAGE_SIZE).alias("num_of_rows"),
        F.convert_timezone(F.lit("UTC"), F.lit(D.SEOUL), F.col("received_at").cast("timestamp_ntz")).alias("fetched_at"), "payload")


def fetch_and_load_runs(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None, fail: bool = False) -> DataFrame:
    """Carry out all scheduled runs on the answers recorded for them, load what they fetched, and report each run.

    A run asks for its own period, or by default for the month two months before its
    start in Korea. It reads pages until the announced total is reached or a page
    fails or is missing. Answers past that are not landed. A valid run's rows replace
    its period unless a later valid run does. Running again loads no run twice. With
    ``fail``, the job ends with an error that names the failed runs.
    """
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    runs = read_table(spark, source_dir, "fetch_runs").select("run_id", "dataset", D.reporting_period(F.col("run_at"), F.col("bas_ym"), "UTC").alias("bas_ym"))
    answers = answered_pages(runs, read_table(spark, source_dir, "api_responses"))
    PageStore(wh).add(answers)
    walk = W.request_walk(wh)
    reached = walk.where("reached").select("page_id")
    landing = f"{wh.root}/_landing"
    landed = [f"{landing}/{name}" for name in wh.fs.list_names(landing) if wh.fs.exists(f"{landing}/{name}/_SUCCESS")]
    if landed:
        reached = reached.join(spark.read.parquet(*landed).select("page_id"), "page_id", "left_anti")
    if not landed or not reached.isEmpty():
        answers.join(reached, "page_id", "left_semi").write.parquet(f"{landing}/{W.run_name(run_ts)}")
    W.write_quarantine(wh, answers, walk, W.run_name(run_ts))
    W.load_known_pages(wh, walk, tuple(C.DATASETS), run_ts)
    table_of = F.create_map(*[F.lit(x) for spec in C.DATASETS.values() for x in (spec.operation, spec.table)])
    fetched = walk.groupBy("request_id").agg(F.count_if("reached").alias("pages"))
    outcome = P.requests(walk).select("request_id", "valid", "kept_items").join(fetched, "request_id").withColumnRenamed("request_id", "run_id")
    chosen = P.effective_requests(P.requests(walk)).select(F.col("effective_request_id").alias("run_id"), F.lit(True).alias("current")).where("run_id is not null")
    valid = F.coalesce("valid", F.lit(False))
    report = runs.join(outcome, "run_id", "left").join(chosen, "run_id", "left").select(
        "run_id", "dataset", "bas_ym", table_of[F.col("dataset")].alias("table_name"), F.coalesce("pages", F.lit(0)).alias("pages"),
        F.when(valid, "loaded").otherwise("failed").alias("status"), F.when(valid, F.col("kept_items")).otherwise(0).cast("bigint").alias("rows_loaded"),
        F.coalesce("current", F.lit(False)).alias("current"))
    if fail:
        failed = [str(r.run_id) for r in report.where("status = 'failed'").select("run_id").orderBy("run_id").collect()]
        if failed:
            raise RunsFailed("Runs failed: " + ", ".join(failed))
    return report


def fetch_and_land(spark: SparkSession, periods: DataFrame, endpoint: str, service_key: str, landing: str, **options: str | int) -> DataFrame:
    """Fetch all pages of each dataset and month in ``periods`` and add them to the ``landing`` folder; returns the new pages.

    Requests run in parallel. Their ids continue those that have landed.
    """
    schema = spark.createDataFrame([], PAGE_SCHEMA).schema
    wh = Warehouse(spark, landing)
    known = [f"{wh.root}/{name}" for name in wh.fs.list_names(wh.root) if wh.fs.exists(f"{wh.root}/{name}/_SUCCESS")]
    last = spark.read.schema(schema).parquet(*known).agg(F.max("request_id")).first()[0] if known else None
    path = f"{wh.root}/fetch={uuid.uuid4().hex}"
    api.fetch_pages(spark, api.request_plan(periods), endpoint, service_key, first_request_id=(last or 0) + 1, **options) \
        .select(schema.names).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def plan_backfill(spark: SparkSession, source_dir: str, root: str | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Every dataset and month without a usable fetch, from the calendar's start to the default period at ``clock``.

    ``clock`` is a time in Korea, by default that of the latest landed page. The plan is
    also written to the warehouse as runs that ``fetch_and_load_runs`` can carry out.
    """
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    pages = read_pages(spark, source_dir)
    clock = clock or pages.agg(F.max("fetched_at")).first()[0]
    PageStore(wh).add(pages)
    requests = P.requests(W.request_walk(wh))
    loaded = P.effective_requests(requests).where("effective_request_id is not null").select("dataset", "bas_ym")
    failed = requests.where(~F.col("valid")).groupBy("dataset", "bas_ym").agg(
        F.count(F.lit(1)).alias("failed_requests"), F.max(F.struct("request_time", "request_id", "reason"))["reason"].alias("last_reason"))
    now = F.lit(clock).cast("timestamp_ntz")
    months = F.sequence(F.lit(DIM.CALENDAR_START), F.add_months(F.trunc(F.to_date(now), "month"), -2), F.expr("interval 1 month"))
    some = now.isNotNull() & (F.add_months(F.trunc(F.to_date(now), "month"), -2) >= F.lit(DIM.CALENDAR_START))
    wanted = spark.createDataFrame([(op,) for op in C.DATASETS], "dataset string").select("dataset", F.explode(F.when(some, months)).alias("month")) \
        .select("dataset", F.date_format("month", "yyyyMM").alias("bas_ym"))
    plan = wanted.join(loaded, ["dataset", "bas_ym"], "left_anti").join(failed, ["dataset", "bas_ym"], "left") \
        .select("dataset", "bas_ym", F.coalesce("failed_requests", F.lit(0)).cast("bigint").alias("failed_requests"), "last_reason")
    path = f"{wh.root}/_plans/{uuid.uuid4().hex}"
    run_at = F.convert_timezone(F.lit(D.SEOUL), F.lit("UTC"), now).alias("run_at")
    plan.select(F.xxhash64("dataset", "bas_ym").alias("run_id"), "dataset", run_at, "bas_ym", "failed_requests", "last_reason").write.parquet(path)
    return spark.read.parquet(path).select(plan.columns)
