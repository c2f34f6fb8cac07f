"""Writes: atomic replacement, per-period loads, reruns, resume and the daily run."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.operators import mart as M
from boheom.plans import warehouse as W
from boheom.sources.landed import read_facts, read_pages
from boheom.sources.warehouse import Warehouse

RUN_TS = dt.datetime(2026, 12, 1, 3, 0, 0)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="boheom-wh-")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def rows(df, drop=("id", "created_at", "updated_at")):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_create_fills_calendar_once(spark, root):
    wh = W.create_warehouse(spark, root, run_ts=RUN_TS)
    assert set(C.TABLES) == {t for t in C.TABLES if wh.exists(t)}
    assert wh.read("dim_date").count() == 4018
    seq = wh.manifest("dim_date")["seq"]
    W.create_warehouse(spark, root, run_ts=RUN_TS)
    assert wh.read("dim_date").count() == 4018
    assert wh.manifest("dim_date")["seq"] == seq
    assert wh.read("fact_life_general").count() == 0
    wider = W.create_warehouse(spark, root, calendar_end=dt.date(2031, 1, 2), run_ts=RUN_TS)
    assert wider.read("dim_date").count() == 4020


def test_failed_replace_keeps_old_rows(spark, root):
    wh = Warehouse(spark, root)
    wh.create("fact_life_kpi")
    good = spark.createDataFrame([(1, "20240131", "a", "K1", "n", 5, RUN_TS)],
                                 "id long, date_key string, company_name string, kpi_code string, "
                                 "kpi_name string, kpi_amount long, created_at timestamp_ntz")
    assert wh.replace("fact_life_kpi", good) == 1
    bad = good.withColumn("kpi_amount", F.raise_error(F.lit("boom")).cast("long"))
    with pytest.raises(Exception):
        wh.replace("fact_life_kpi", bad)
    assert rows(wh.read("fact_life_kpi")) == rows(good)


def test_empty_period_replacement_empties_it(spark, root):
    wh = Warehouse(spark, root)
    wh.create("fact_life_kpi")
    schema = ("id long, date_key string, company_name string, kpi_code string, "
              "kpi_name string, kpi_amount long, created_at timestamp_ntz")
    two = spark.createDataFrame([(1, "20240131", "a", "K1", "n", 5, RUN_TS),
                                 (2, "20240229", "a", "K1", "n", 6, RUN_TS)], schema)
    wh.replace("fact_life_kpi", two)
    wh.replace_partitions("fact_life_kpi", spark.createDataFrame([], schema), ["20240131"])
    assert [r.id for r in wh.read("fact_life_kpi").collect()] == [2]


def test_tables_of_no_rows_can_be_written(spark, root):
    """Emptiness that only shows when the job runs."""
    wh = Warehouse(spark, root)
    one = spark.createDataFrame([(1, "20240131", "a", "K1", "n", 5, RUN_TS)], C.TABLES["fact_life_kpi"].schema)
    assert wh.replace("fact_life_kpi", one) == 1
    none = one.repartition(2).where(F.col("kpi_amount") > F.length("company_name") + 10)
    assert wh.replace_partitions("fact_life_kpi", none, ["20240131"]) == 0
    assert wh.replace("fact_life_kpi", none) == 0
    assert wh.read("fact_life_kpi").count() == 0
    assert W.refresh_mart(wh) == 0
    assert wh.read("mart_monthly_summary").count() == 0


def test_daily_run_equals_its_stages_and_resumes(spark, root, odd):
    wh = W.create_warehouse(spark, root, run_ts=RUN_TS)
    W.import_tables(wh, read_facts(spark, odd))
    old = {t: rows(wh.read(t)) for t in C.COMPANY_FACTS}
    mart = W.daily_run(spark, read_pages(spark, odd), wh, "2026-12-01", RUN_TS)
    for t in C.COMPANY_FACTS:
        loaded = {W.period_key(ym) for ym in wh.loads(t)}
        assert [r for r in rows(wh.read(t)) if r[0] not in loaded] == [r for r in old[t] if r[0] not in loaded]
        ids = [r.id for r in wh.read(t).select("id").collect()]
        assert len(ids) == len(set(ids)), t
    assert rows(mart) == rows(M.monthly_summary({t: wh.read(t) for t in M.MEASURE_TABLES}))
    ids = [r.id for r in mart.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert spark.read.parquet(f"{root}/_quarantine/*/requests").count() > 0
    seq = wh.manifest("mart_monthly_summary")["seq"]
    W.daily_run(spark, read_pages(spark, odd), wh, "2026-12-01", RUN_TS)
    assert wh.manifest("mart_monthly_summary")["seq"] == seq
