"""Refetched periods: what changed, the history, and daily loads. All pages are made up."""

import datetime as dt
import json
import tempfile

import pytest

from boheom import catalog as C
from boheom.plans import revisions
from boheom.sources.page_store import PAGE_SCHEMA, PageStore
from boheom.sources.warehouse import Warehouse
from tests.test_page_cases import DS, TITLE, body, item, items, table

DAY = dt.datetime(2024, 5, 1, 12)


@pytest.fixture()
def folder(spark):
    """Writes (request, day, dataset, page number, payload) as landed pages of one period."""
    path = tempfile.mkdtemp(prefix="boheom-source-")

    def write(*pages, first=1):
        rows = [(i, request, dataset, "202401", page, 500, DAY + dt.timedelta(days=day, seconds=i), payload)
                for i, (request, day, dataset, page, payload) in enumerate(pages, first)]
        spark.createDataFrame(rows, PAGE_SCHEMA).write.mode("append").parquet(f"{path}/api_pages.parquet")
        return path

    return write


def finance(total, *rows):
    return body([table(TITLE, total, items(*rows))])


def test_changes_count_repeated_rows(spark, folder):
    other = {**item(10), "fncoNm": None}
    path = folder((1, 0, DS, 1, finance(3, item(10), item(20), item(20))), (2, 1, DS, 1, finance(3, item("20.0"), item(10), item("2,0"))),
                  (3, 2, DS, 1, "{"), (4, 3, DS, 1, finance(3, item(20), other, other)), (5, 4, DS, 1, finance(0)))
    found = sorted(tuple(r)[2:] for r in revisions.compare_period_revisions(spark, path).collect())
    assert found == [(2, 1, 3, 3, 0, 0), (4, 2, 3, 3, 2, 2), (5, 4, 3, 0, 0, 3)]


def contracts(*counts):
    rows = [{"insTypeNm": "t", "joinCnt": n} for n in counts]
    return json.dumps({"response": {"body": {"tableList": [{"totalCount": len(rows), "items": {"item": rows}}]}}})


def test_history_keeps_every_revision_once(spark, folder):
    root = tempfile.mkdtemp(prefix="boheom-wh-")
    path = folder((1, 0, "getContractInfo", 1, contracts(1, 2)), (3, 2, "getContractInfo", 1, contracts(3)))

    def history():
        rows = revisions.load_auto_history(spark, path, root).collect()
        return sorted((r.revision, r.request_id, r.join_cnt, r.valid_to and (r.valid_to - DAY).days, r.date_key) for r in rows)

    assert history() == [(1, 1, 1, 2, "20240131"), (1, 1, 2, 2, "20240131"), (2, 3, 3, None, "20240131")]
    folders = Warehouse(spark, root).fs.list_names(f"{root}/_history")
    history()
    assert Warehouse(spark, root).fs.list_names(f"{root}/_history") == folders
    # A fetch between the two lands late.
    folder((2, 1, "getContractInfo", 1, contracts(5)), first=50)
    assert [r[:4] for r in history()] == [(1, 1, 1, 1), (1, 1, 2, 1), (2, 2, 5, 2), (3, 3, 3, None)]


def test_days_report_what_they_replaced(spark, folder):
    for name in C.COMPANY_FACTS:
        path = folder()
        spark.createDataFrame([], C.TABLES[name].schema).write.parquet(f"{path}/{name}.parquet")
    folder((1, 0, DS, 1, finance(2, item(1))), (2, 1, DS, 1, finance(1, item(2))), (1, 2, DS, 2, finance(2, item(3))),
           (3, 3, DS, 1, finance(1, item(4))), (3, 3, DS, 1, finance(1, item(4))), (4, 4, DS, 1, "{"))
    root = tempfile.mkdtemp(prefix="boheom-wh-")

    def run():
        rows = revisions.load_new_pages_daily(spark, path, root).collect()
        return sorted(((r.load_date - DAY.date()).days, r.request_id, r.previous_request_id, r.rows_loaded) for r in rows)

    assert run() == [(1, 2, None, 1), (3, 3, 2, 1)]
    wh = Warehouse(spark, root)
    assert [r.amount for r in wh.read("fact_life_finance").collect()] == [4]
    folder((5, 5, DS, 1, finance(1, item(5))), first=50)
    assert run() == [(5, 5, 3, 1)]
    assert [r.amount for r in wh.read("fact_life_finance").collect()] == [5]
    assert PageStore(wh).pages().count() == 7
    assert run() == []


def test_preview_names_what_a_load_changes(spark, folder):
    path, root = folder(), tempfile.mkdtemp(prefix="boheom-wh-")
    named = lambda name, amount: {**item(amount), "fncoNm": name}
    folder((1, 0, DS, 1, finance(5, named("same", 1), named("same", 1), named("more", 2), named("new", 3), named(None, 4))), (2, 1, DS, 1, "{"))
    for name in C.COMPANY_FACTS:
        spark.createDataFrame([], C.TABLES[name].schema).write.parquet(f"{path}/{name}.parquet")
    revisions.S.load_life_finance(spark, path, root)
    wh = Warehouse(spark, root)
    assert revisions.preview_warehouse_load(spark, path, root).isEmpty()
    rows = [r.asDict() for r in wh.read("fact_life_finance").collect()]
    others = [r for r in rows if r["company_name"] in ("same", None)] + [{**r, "amount": 5} for r in rows if r["company_name"] == "more"]
    gone, elsewhere = {**rows[0], "company_name": "gone"}, {**rows[0], "date_key": "20240229"}
    wh.replace("fact_life_finance", spark.createDataFrame([*others, others[0], gone, elsewhere], C.TABLES["fact_life_finance"].schema))
    found = revisions.preview_warehouse_load(spark, path, root).collect()
    assert {(r.table_name, r.date_key, r.title) for r in found} == {("fact_life_finance", "20240131", None)}
    first = others[0]["company_name"]
    copies = sum(r["company_name"] == first for r in rows)
    assert sorted((r.company_name or "", r.rows_stored, r.rows_loaded, r.change) for r in found) == sorted(
        [("gone", 1, 0, "removed"), ("more", 1, 1, "changed"), ("new", 0, 1, "added"), (first or "", copies + 1, copies, "changed")])
