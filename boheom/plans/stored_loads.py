"""Scheduled jobs that write a warehouse and return what it holds afterwards.

Each job takes the warehouse's folder. Without one, it works in a new warehouse
in the shared folder. A table that the warehouse lacks starts with the rows
stored in ``source_dir``. Jobs can run again after a stop: what is loaded stays.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.plans import warehouse as W
from boheom.plans.facts import MART_INPUTS
from boheom.plans.loads import KEPT_OLD, LOADED
from boheom.session import scratch_path
from boheom.sources.landed import read_pages, read_table
from boheom.sources.warehouse import Warehouse

MART_COLUMNS = ["date_key", "company_name", "company_type", "total_employee_cnt", "total_asset", "new_contract_cnt"]


def open_warehouse(spark: SparkSession, source_dir: str, tables: tuple[str, ...], root: str | None = None) -> Warehouse:
    """The warehouse in ``root`` with at least ``tables`` in it."""
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))

    def fill(table: str) -> None:
        if wh.exists(table):
            return
        if table in C.COMPANY_FACTS:
            wh.replace(table, read_table(spark, source_dir, table))
        else:
            wh.create(table)

    with ThreadPoolExecutor(W.LOADS_AT_ONCE) as pool:
        list(pool.map(fill, tables))
    return wh


def _load_one(spark: SparkSession, source_dir: str, operation: str, root: str | None, run_ts: dt.datetime | None) -> DataFrame:
    table = C.DATASETS[operation].table
    wh = open_warehouse(spark, source_dir, (table,), root)
    report = W.load_datasets(spark, read_pages(spark, source_dir), wh, (operation,), run_ts)
    loaded = report.where(F.col("status") == LOADED).select("bas_ym").collect()  # a row for each period
    return wh.read(table, [W.period_key(r.bas_ym) for r in loaded])


def load_auto_contract(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load auto insurance subscriptions and return the rows of the loaded periods."""
    return _load_one(spark, source_dir, "getContractInfo", root, run_ts)


def load_auto_loss(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load auto insurance losses and return the rows of the loaded periods."""
    return _load_one(spark, source_dir, "getLosCircumstance", root, run_ts)


def load_auto_victim(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load traffic accident victims and return the rows of the loaded periods."""
    return _load_one(spark, source_dir, "getVictimInfo", root, run_ts)


def load_life_general(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load life insurers' staff and agents and return the rows of the loaded periods."""
    return _load_one(spark, source_dir, "getLifeInsuCompGeneInfo", root, run_ts)


def load_life_finance(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load life insurers' asset accounts and return the rows of the loaded periods."""
    return _load_one(spark, source_dir, "getLifeInsuCompFinaInfo", root, run_ts)


def load_life_business(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load life insurers' new contracts and return the rows of the loaded periods."""
    return _load_one(spark, source_dir, "getLifeInsuCompMajoBusiActi", root, run_ts)


def load_life_kpi(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load life insurers' capital adequacy indicators and return the rows of the loaded periods."""
    return _load_one(spark, source_dir, "getLifeInsuCompKeyManaIndi", root, run_ts)


def load_nonlife_general(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load non-life insurers' staff and agents and return the rows of the loaded periods."""
    return _load_one(spark, source_dir, "getNonlInsuCompGeneInfo", root, run_ts)


def load_nonlife_finance(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load non-life insurers' asset accounts and return the rows of the loaded periods."""
    return _load_one(spark, source_dir, "getNonlInsuCompFinaInfo", root, run_ts)


def load_nonlife_business(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load non-life insurers' loss-ratio figures and return the rows of the loaded periods."""
    return _load_one(spark, source_dir, "getNonlInsuCompMajoBusiActi", root, run_ts)


def load_nonlife_kpi(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load non-life insurers' capital adequacy indicators and return the rows of the loaded periods."""
    return _load_one(spark, source_dir, "getNonlInsuCompKeyManaIndi", root, run_ts)


def _load_many(spark: SparkSession, source_dir: str, operations: tuple[str, ...], root: str | None, run_ts: dt.datetime | None) -> DataFrame:
    wh = open_warehouse(spark, source_dir, tuple(C.DATASETS[op].table for op in operations), root)
    return W.load_datasets(spark, read_pages(spark, source_dir), wh, operations, run_ts)


def load_all_datasets(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load all eleven datasets and report every landed period."""
    return _load_many(spark, source_dir, tuple(C.DATASETS), root, run_ts)


def load_auto_datasets(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the auto insurance datasets and report every landed period."""
    return _load_many(spark, source_dir, tuple(C.AUTO_DATASETS), root, run_ts)


def load_life_datasets(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the life insurer datasets and report every landed period."""
    return _load_many(spark, source_dir, tuple(C.LIFE_DATASETS), root, run_ts)


def load_nonlife_datasets(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the non-life insurer datasets and report every landed period."""
    return _load_many(spark, source_dir, tuple(C.NONLIFE_DATASETS), root, run_ts)


def reload_one_period(spark: SparkSession, source_dir: str, dataset: str = "getLifeInsuCompFinaInfo", bas_ym: str | None = None,
                      root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load one dataset for one period again, by default for the latest landed one, and report it."""
    pages = read_pages(spark, source_dir).where(F.col("dataset") == dataset)
    bas_ym = bas_ym or pages.agg(F.max("bas_ym")).first()[0]
    table = C.DATASETS[dataset].table
    wh = open_warehouse(spark, source_dir, (table,), root)
    report = W.load_datasets(spark, pages, wh, (dataset,), run_ts, periods=[bas_ym], force=True)
    nothing_landed = [(dataset, bas_ym, table, None, 0, KEPT_OLD)]
    return spark.createDataFrame(nothing_landed, W.REPORT_SCHEMA) if report.isEmpty() else report


def refresh_monthly_summary_mart(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild the monthly summary mart from the stored facts and return its rows.

    Fact tables that the warehouse lacks are read where they are."""
    wh = open_warehouse(spark, source_dir, ("mart_monthly_summary",), root)
    W.refresh_mart(wh, run_ts, {t: wh.read(t) if wh.exists(t) else read_table(spark, source_dir, t) for t in MART_INPUTS})
    return wh.read("mart_monthly_summary").select(MART_COLUMNS)


def daily_warehouse_run(spark: SparkSession, source_dir: str, root: str | None = None, run_key: str = "daily",
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Load landed pages, write the quality report, rebuild the mart and return its rows."""
    wh = open_warehouse(spark, source_dir, tuple(C.ALL_FACTS), root)
    return W.daily_run(spark, read_pages(spark, source_dir), wh, run_key, run_ts).select(MART_COLUMNS)
