"""Loads into a warehouse: what is written, what stays, and what a failure leaves. All rows are made up."""

import datetime as dt
import tempfile

import pytest

from boheom import catalog as C
from boheom.operators import loading as L
from boheom.operators import mart as M
from boheom.plans import stored_loads as S
from boheom.plans import warehouse as W
from boheom.sources.landed import read_pages
from boheom.sources.warehouse import Warehouse
from tests.test_page_cases import DS, TITLE, body, item, items, landed, table

TS = dt.datetime(2025, 1, 2, 3, 4, 5)
FINANCE = "fact_life_finance"


def finance(spark, *rows):
    """(id, date_key, amount) as stored asset rows."""
    return spark.createDataFrame([(i, key, "Han", "A1", "총자산", amount, None, TS) for i, key, amount in rows], C.TABLES[FINANCE].schema)


@pytest.fixture()
def source(spark):
    """A folder with stored rows of two months and pages of one of them."""
    folder = tempfile.mkdtemp(prefix="boheom-source-")
    finance(spark, (7, "20240131", 1), (8, "20231231", 2), (9, None, 3)).write.parquet(f"{folder}/{FINANCE}.parquet")
    landed(spark, [(1, 1, 1, 0, body([table(TITLE, 2, items(item(10), item(20)))]))]).write.parquet(f"{folder}/api_pages.parquet")
    return folder


def amounts(wh):
    return sorted((r.date_key or "", r.amount) for r in wh.read(FINANCE).collect())


def test_a_load_replaces_its_period_only(spark, source):
    root = tempfile.mkdtemp(prefix="boheom-wh-")
    rows = S.load_life_finance(spark, source, root, TS).collect()
    assert sorted((r.id, r.date_key, r.amount, r.created_at) for r in rows) == [(10, "20240131", 10, TS), (11, "20240131", 20, TS)]
    wh = Warehouse(spark, root)
    assert amounts(wh) == [("", 3), ("20231231", 2), ("20240131", 10), ("20240131", 20)]
    version = wh.manifest(FINANCE)["seq"]
    S.load_life_finance(spark, source, root, TS + dt.timedelta(days=1))
    assert wh.manifest(FINANCE)["seq"] == version


def test_reload_reports_a_period_without_pages(spark, source):
    assert [tuple(r) for r in S.reload_one_period(spark, source, DS, "202401").collect()] == [(DS, "202401", FINANCE, 1, 2, "loaded")]
    assert [tuple(r) for r in S.reload_one_period(spark, source, DS, "202405").collect()] == [(DS, "202405", FINANCE, None, 0, "kept_old")]


def test_unusable_items_and_periods_delete_nothing(spark, source):
    wh = S.open_warehouse(spark, source, (FINANCE,))
    before = amounts(wh)
    W.load_datasets(spark, landed(spark, [(1, 1, 1, 0, body([table(TITLE, 1, {"item": None})]))]), wh, (DS,), TS)
    assert amounts(wh) == before
    pages = landed(spark, [(2, 2, 1, 0, body([table(TITLE, 1, items(item(5)))]))]).replace("202401", "202413", ["bas_ym"])
    W.load_datasets(spark, pages, wh, (DS,), TS)
    assert amounts(wh) == sorted([*before, ("", 5)])
    # The period is replaced as a whole, when it is fetched again or loaded again.
    later = landed(spark, [(3, 3, 1, 9, body([table(TITLE, 1, items(item(6)))]))]).replace("202401", "202413", ["bas_ym"])
    W.load_datasets(spark, later, wh, (DS,), TS)
    W.load_datasets(spark, later, wh, (DS,), TS, force=True)
    assert amounts(wh) == sorted([*before, ("", 6)])


def test_a_request_without_items_empties_its_period(spark, source):
    wh = S.open_warehouse(spark, source, (FINANCE,))
    report = W.load_datasets(spark, landed(spark, [(1, 1, 1, 0, body([table(TITLE, 0, items())]))]), wh, (DS,), TS)
    assert [tuple(r)[3:] for r in report.collect()] == [(1, 0, "loaded")]
    assert amounts(wh) == [("", 3), ("20231231", 2)]


def test_a_failed_load_is_named_and_tried_again(spark, source, monkeypatch):
    wh = S.open_warehouse(spark, source, (FINANCE,))
    before, pages = amounts(wh), spark.read.parquet(f"{source}/api_pages.parquet")

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(L, "fact_rows", fail)
        with pytest.raises(W.LoadFailed, match=f"^Load failed: {DS}$"):
            W.load_datasets(spark, pages, wh, (DS,), TS)
    assert amounts(wh) == before
    W.load_datasets(spark, pages, wh, (DS,), TS)
    assert ("20240131", 20) in amounts(wh)


def test_a_manifest_is_never_overwritten(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="boheom-wh-"))
    wh.fs.create_text(f"{wh.root}/x.json", "1")
    with pytest.raises(Exception, match="exist"):
        wh.fs.create_text(f"{wh.root}/x.json", "2")
    assert wh.fs.read_text(f"{wh.root}/x.json") == "1"


def test_company_totals(spark):
    general = spark.createDataFrame([(1, "20240131", "Han", "t", "staff", 5, 4, TS), (2, "20240131", "Han", "t", "agents", 9, 6, TS),
                                     (3, "20240229", "Han", "t", "staff", 1, None, TS)], C.TABLES["fact_life_general"].schema)
    none = spark.createDataFrame([], C.TABLES["fact_nonlife_general"].schema)
    found = M.staff_totals({"fact_life_general": general, "fact_nonlife_general": none}).collect()
    assert {(r.date_key, r.company_name): r.total_employee_cnt for r in found}[("20240131", "Han")] == 10


def test_pages_are_read_a_few_at_a_time(spark, source):
    """A page holds hundreds of items, so thousands of pages at a time don't fit into a task's memory."""
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.unset(setting)
    read_pages(spark, source)
    assert int(spark.conf.get(setting)) <= 64
    spark.conf.set(setting, 16)
    read_pages(spark, source)
    assert int(spark.conf.get(setting)) == 16
    spark.conf.unset(setting)
