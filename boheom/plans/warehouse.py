"""Jobs that write the warehouse: create tables, load periods, refresh the mart.

All writes go through ``boheom.sources.warehouse.Warehouse``, so each table
or period is replaced in one commit and a failure keeps the old rows.
Intermediate results that several steps read (the parsed page facts) are
cut from their lineage into the shared checkpoint folder, so a lost executor
recomputes from there and the payloads are parsed once per run.
"""

from __future__ import annotations

import calendar
import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.operators import dimensions as DIM
from boheom.operators import keys as K
from boheom.operators import loading as L
from boheom.operators import mart as M
from boheom.operators import pages as P
from boheom.operators import quality as Q
from boheom.plans.loads import LOADED, load_report
from boheom.session import cut_lineage
from boheom.sources.page_store import PageStore
from boheom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = ("dataset string, bas_ym string, table_name string, request_id bigint, "
                 "rows_loaded bigint, status string")


#: Datasets whose small write jobs run side by side.
LOADS_AT_ONCE = 6


class LoadFailed(Exception):
    """Some datasets could not be written; their periods keep their old rows and are tried again by the next run."""


def month_end(bas_ym: str | None) -> str | None:
    if bas_ym is None or len(bas_ym) != 6 or not bas_ym.isdigit() or not 1 <= int(bas_ym[4:]) <= 12 \
            or int(bas_ym[:4]) < 1:
        return None
    y, m = int(bas_ym[:4]), int(bas_ym[4:])
    return f"{y:04d}{m:02d}{calendar.monthrange(y, m)[1]:02d}"


def create_warehouse(spark: SparkSession, root: str, reset: bool = False,
                     calendar_start: dt.date = DIM.CALENDAR_START, calendar_end: dt.date = DIM.CALENDAR_END,
                     run_ts: dt.datetime | None = None) -> Warehouse:
    """Create (or reset) the fifteen declared tables and fill the calendar.

    The calendar is inserted if absent: existing days keep their rows.
    """
    wh = Warehouse(spark, root)
    for name in C.TABLES:
        wh.create(name, reset=reset)
    insert_if_absent(wh, "dim_date", DIM.calendar(spark, calendar_start, calendar_end, run_ts), ["date_key"])
    return wh


def insert_if_absent(wh: Warehouse, table: str, rows: DataFrame, key: list[str]) -> int:
    """Add the rows whose key is not stored yet; stored rows win, so a rerun changes nothing.

    Returns the number of rows added. Nothing is written when all keys exist.
    """
    old = wh.read(table)
    new = rows.dropDuplicates(key).join(old.select(*key), key, "left_anti")
    new = cut_lineage(new)
    added = new.count()
    if added:
        wh.replace(table, old.unionByName(new.select(*old.columns)))
    return added


def describe_tables(wh: Warehouse) -> DataFrame:
    """(table_name, column_name, data_type, char_limit, nullable, rows) of every declared table."""
    spark = wh.spark
    counts = {t: wh.read(t).count() for t in wh.tables}
    rows = [(t, c.name, c.dtype.simpleString(), c.limit, c.nullable, counts[t])
            for t, spec in wh.tables.items() for c in spec.columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                       "char_limit int, nullable boolean, rows bigint")


def import_tables(wh: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Replace warehouse tables with already stored rows (e.g. a migrated snapshot)."""
    for name, df in tables.items():
        wh.replace(name, df)


def write_quarantine(wh: Warehouse, pages: DataFrame, walk: DataFrame, run_id: str) -> None:
    """Put invalid requests, with the reason, and their landed pages aside, unless they already are."""
    bad, base = P.quarantine(walk), f"{wh.root}/_quarantine"
    written = [f"{base}/{run}/requests" for run in wh.fs.list_names(base) if wh.fs.exists(f"{base}/{run}/pages/_SUCCESS")]
    if written:
        bad = bad.join(wh.spark.read.parquet(*written).select("request_id", "reason"), ["request_id", "reason"], "left_anti")
    bad = cut_lineage(bad.select("request_id", "dataset", "bas_ym", "reason", "page_no"))
    if not bad.isEmpty():
        bad.write.parquet(f"{base}/run={run_id}/requests")
        pages.join(bad.select("request_id"), "request_id", "left_semi").write.parquet(f"{base}/run={run_id}/pages")


def run_name(run_ts: dt.datetime) -> str:
    return f"{run_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


def period_key(bas_ym: str) -> str:
    """The partition that holds a period's rows: its month end, or its own name if it is no month."""
    return month_end(bas_ym) or f"period {bas_ym}"


def load_datasets(spark: SparkSession, pages: DataFrame, wh: Warehouse,
                  datasets: tuple[str, ...] = tuple(C.DATASETS), run_ts: dt.datetime | None = None,
                  periods: list[str] | None = None, force: bool = False) -> DataFrame:
    """Load every landed period of ``datasets`` into their fact tables.

    ``pages`` are the landed pages. Only those that the warehouse hasn't met are
    parsed; then all that it has of these datasets and periods count.

    Per (dataset, period) the effective request's kept items replace the
    period's stored rows as a whole; periods without a valid request keep
    their rows. Periods already loaded from the same request are skipped
    unless ``force``, so a rerun or a restart after a stop loads nothing
    twice. Each dataset is independent: one failing does not stop the
    others, but in the end ``LoadFailed`` names those that failed. Rows of a
    period that is no month have no date key, but are replaced like others.
    Returns the per-period report.
    """
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    pages = pages.where(F.col("dataset").isin(list(datasets)))
    if periods is not None:
        pages = pages.where(F.col("bas_ym").isin(periods))
    PageStore(wh).add(pages)
    walk = request_walk(wh, datasets, periods)
    write_quarantine(wh, pages, walk, run_name(run_ts))
    return load_known_pages(wh, walk, datasets, run_ts, force)


def request_walk(wh: Warehouse, datasets: tuple[str, ...] = tuple(C.DATASETS), periods: list[str] | None = None) -> DataFrame:
    """The paging walk (see ``request_pages``) over the pages that the warehouse has met."""
    known = PageStore(wh).pages().drop(*C.ALL_FACTS).where(F.col("dataset").isin(list(datasets)))
    return cut_lineage(P.request_pages(known if periods is None else known.where(F.col("bas_ym").isin(periods))))


def load_known_pages(wh: Warehouse, walk: DataFrame, datasets: tuple[str, ...], run_ts: dt.datetime, force: bool = False) -> DataFrame:
    """Replace the periods in ``walk`` whose effective request isn't loaded yet; see ``load_datasets``."""
    report = load_report(walk).collect()  # one row per (dataset, period): small
    typed = PageStore(wh).pages()

    def load(op: str) -> list[tuple]:
        spec, rows = C.DATASETS[op], [r for r in report if r.dataset == op]
        done = wh.loads(spec.table)
        todo = [r for r in rows if r.status == LOADED and (force or done.get(r.bas_ym) != r.request_id)]
        if todo:
            starts = wh.read(spec.table).agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("start")) \
                .select(F.lit(op).alias("dataset"), "start")
            todo_walk = walk.where((F.col("dataset") == op) & F.col("bas_ym").isin([r.bas_ym for r in todo]))
            key = F.coalesce("date_key", F.concat(F.lit("period "), "bas_ym"))
            wh.replace_partitions(spec.table, L.fact_rows(typed, spec, todo_walk, starts, run_ts), [period_key(r.bas_ym) for r in todo],
                                  loads={r.bas_ym: r.request_id for r in todo}, part=key)
        return [tuple(r) for r in rows]

    out, failed = [], {}
    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        for op, loaded in {op: pool.submit(load, op) for op in datasets}.items():
            try:
                out += loaded.result()
            except Exception as error:
                log.exception("load of %s failed; its periods keep their old rows", op)
                failed[op] = error
    if failed:
        raise LoadFailed("Load failed: " + ", ".join(failed)) from next(iter(failed.values()))
    return wh.spark.createDataFrame(out, REPORT_SCHEMA)


def refresh_mart(wh: Warehouse, run_ts: dt.datetime | None = None, facts: dict[str, DataFrame] | None = None) -> int:
    """Rebuild the monthly summary mart in one commit, from the stored facts unless ``facts`` are given."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    facts = facts or {t: wh.read(t) for t in M.MEASURE_TABLES}
    rows = M.monthly_summary(facts)
    with_ids = K.dense_ids(rows, ["date_key", "company_name", "company_type", "total_employee_cnt",
                                  "total_asset", "new_contract_cnt"], 1)
    return wh.replace("mart_monthly_summary", with_ids.withColumn("updated_at", F.lit(run_ts).cast("timestamp_ntz")))


def write_gate_report(wh: Warehouse, run_key: str) -> DataFrame:
    """Run the quality gate over the stored company facts and keep its report."""
    facts = {t: wh.read(t) for t in C.COMPANY_FACTS}
    report = Q.gate_report(Q.null_counts(facts), Q.duplicate_counts(facts))
    path = f"{wh.root}/_quality/run={run_key}/attempt={uuid.uuid4().hex[:8]}"
    report.write.mode("errorifexists").parquet(path)
    return wh.spark.read.parquet(path)


def daily_run(spark: SparkSession, pages: DataFrame, wh: Warehouse, run_key: str,
              run_ts: dt.datetime | None = None) -> DataFrame:
    """Load landed pages, gate the facts' quality, then rebuild the mart.

    Stages are ordered by time only, as in a scheduled day: a failing gate
    is recorded but does not stop the mart. Each finished stage leaves a
    marker, so a rerun with the same ``run_key`` resumes after the last one.
    """
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    marks = f"{wh.root}/_runs/run={run_key}"

    def done(stage: str) -> bool:
        return wh.fs.exists(f"{marks}/{stage}.done")

    def finish(stage: str) -> None:
        wh.fs.create_text(f"{marks}/{stage}.done", run_ts.isoformat())

    if not done("load"):
        load_datasets(spark, pages, wh, run_ts=run_ts).collect()
        finish("load")
    if not done("quality"):
        report = write_gate_report(wh, run_key)
        failed = report.where(F.col("status") == "fail").count()
        if failed:
            log.warning("quality gate: %d checks failed (run %s)", failed, run_key)
        finish("quality")
    if not done("mart"):
        refresh_mart(wh, run_ts)
        finish("mart")
    return wh.read("mart_monthly_summary")


def create_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a fresh warehouse in the shared folder, import the stored company
    facts of ``source_dir`` and describe every declared table with its rows."""
    from boheom.session import scratch_path
    from boheom.sources.landed import read_facts
    wh = create_warehouse(spark, scratch_path(spark, "warehouse"))
    import_tables(wh, read_facts(spark, source_dir))
    return describe_tables(wh)
