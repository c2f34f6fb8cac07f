"""Runs carried out on recorded answers, fetched pages, and missing fetches. Hand-made answers are invented for the tests."""

import datetime as dt
import os
import tempfile
from urllib.parse import parse_qsl, urlencode
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from boheom import catalog as C
from boheom.plans import fetches
from boheom.sources.api import service_of
from boheom.sources.warehouse import Warehouse
from tests import page_rules as R
from tests.test_page_cases import DS, TITLE, body, item, items, table

RUNS = "run_id bigint, dataset string, run_at timestamp_ntz, bas_ym string"
RESPONSES = "response_id bigint, run_id bigint, url string, received_at timestamp_ntz, payload string"
EVENING = dt.datetime(2024, 3, 31, 15, 30)  # in UTC; in Korea it is April


def address(dataset, page, size="500", **period):
    return f"{service_of(dataset)}/{dataset}?" + urlencode({"pageNo": page, "numOfRows": size, "resultType": "json", **period})


def write(spark, runs, responses):
    folder = tempfile.mkdtemp(prefix="boheom-runs-")
    spark.createDataFrame(runs, RUNS).write.parquet(f"{folder}/fetch_runs.parquet")
    rows = [(i, run, url, EVENING + dt.timedelta(minutes=i), payload) for i, (run, url, payload) in enumerate(responses)]
    spark.createDataFrame(rows, RESPONSES).write.parquet(f"{folder}/api_responses.parquet")
    return folder


def test_runs_report_their_outcome_and_resume(spark):
    page = lambda total, *amounts: body([table(TITLE, total, items(*map(item, amounts)))])
    february = {"title": TITLE, "basYm": "202402"}
    folder = write(spark, [(1, DS, EVENING, None), (2, DS, EVENING, "202402"), (3, "getOther", EVENING, ""), (4, DS, EVENING, "202312"), (5, DS, EVENING, "")], [
        (1, address(DS, 2, **february), page(3, 30)), (1, address(DS, 1, **february), page(3, 10, 20)),
        (1, address(DS, 1, **february), page(1, 99)), (1, address(DS, 3, **february), page(3, 98)),
        (1, address(DS, 1, size="100", **february), page(1, 97)), (1, address(DS, 1, title=TITLE, basYm="202401"), page(1, 96)),
        (2, address(DS, 1, **february), page(2, 40)), (3, "x/getOther?pageNo=1", page(1, 1))])
    root = tempfile.mkdtemp(prefix="boheom-wh-")
    expected = [(1, DS, "202402", "fact_life_finance", 2, "loaded", 3, True), (2, DS, "202402", "fact_life_finance", 1, "failed", 0, False),
                (3, "getOther", "202402", None, 0, "failed", 0, False), (4, DS, "202312", "fact_life_finance", 0, "failed", 0, False),
                (5, DS, "202402", "fact_life_finance", 0, "failed", 0, False)]
    assert sorted(tuple(r) for r in fetches.fetch_and_load_runs(spark, folder, root).collect()) == expected
    wh = Warehouse(spark, root)
    assert sorted(r.amount for r in wh.read("fact_life_finance").collect()) == [10, 20, 30]
    before = (wh.manifest("fact_life_finance")["seq"], wh.fs.list_names(f"{root}/_landing"))
    assert spark.read.parquet(f"{root}/_landing/*").count() == 3
    with pytest.raises(fetches.RunsFailed, match="^Runs failed: 2, 3, 4, 5$"):
        fetches.fetch_and_load_runs(spark, folder, root, fail=True)
    assert before == (wh.manifest("fact_life_finance")["seq"], wh.fs.list_names(f"{root}/_landing"))


def test_runs_follow_the_paging_rule(spark, data_root):
    """Recorded runs against the plain-Python statement of the rules."""
    source = os.path.join(data_root, "odd")
    pages, periods = {}, {}
    for run in pq.read_table(f"{source}/fetch_runs.parquet").to_pylist():
        month = run["run_at"].replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo("Asia/Seoul"))
        months = month.year * 12 + month.month - 1 - 2
        periods[run["run_id"]] = (run["dataset"], run["bas_ym"] or f"{months // 12:04d}{months % 12 + 1:02d}")
    answers = pq.read_table(f"{source}/api_responses.parquet").to_pylist()
    for answer in sorted(answers, key=lambda a: (a["received_at"], a["response_id"])):
        dataset, period = periods.get(answer["run_id"], (None, None))
        path, _, query = answer["url"].partition("?")
        asked = dict(parse_qsl(query))
        page = int(asked.pop("pageNo"))
        spec = C.DATASETS.get(dataset)
        filters = spec and ({"title": spec.title, "basYm": period} if spec.title else {spec.period_param: period})
        if spec and path == f"{service_of(dataset)}/{dataset}" and asked == {"numOfRows": "500", "resultType": "json", **filters}:
            pages.setdefault((answer["run_id"], page), {
                "page_id": answer["response_id"], "request_id": answer["run_id"], "dataset": dataset, "bas_ym": period, "page_no": page,
                "num_of_rows": 500, "fetched_at": answer["received_at"], "payload": answer["payload"]})
    _, requests, effective = R.build(list(pages.values()))
    current = {best.request_id for best, _, _ in effective.values() if best}
    found = fetches.fetch_and_load_runs(spark, source).collect()
    assert len(found) == len(periods)
    for run in found:
        request = requests.get(run.run_id)
        valid = bool(request and request.valid)
        assert (run.dataset, run.bas_ym) == periods[run.run_id]
        assert (run.status, run.rows_loaded, run.current) == ("loaded" if valid else "failed", request.kept if valid else 0, run.run_id in current)
        assert run.pages == (len(request.walked) if request else 0)


def test_fetched_pages_have_ids_and_a_missing_page_stops_its_request_only(spark):
    folder = tempfile.mkdtemp(prefix="boheom-recorded-")
    for month, total in (("202401", 2), ("202402", 5)):
        os.makedirs(f"{folder}/{DS}/{month}")
        for page in (1, 2):
            with open(f"{folder}/{DS}/{month}/{page}.json", "w", encoding="utf-8") as file:
                file.write(body([table(TITLE, total, items(item(page)))]))
    periods = spark.createDataFrame([(DS, "202401"), (DS, "202402")], "dataset string, bas_ym string")
    landing = tempfile.mkdtemp(prefix="boheom-landing-")
    landed = [fetches.fetch_and_land(spark, periods, f"file:{folder}", "", landing).collect() for _ in range(2)]
    assert [sorted((r.request_id, r.bas_ym, r.page_no) for r in rows) for rows in landed] == [
        [(i, "202401", 1), (i, "202401", 2), (i + 1, "202402", 1), (i + 1, "202402", 2)] for i in (1, 3)]
    assert len({r.page_id for rows in landed for r in rows}) == 8


def test_backfill_plans_what_no_load_has(spark):
    folder = tempfile.mkdtemp(prefix="boheom-source-")
    rows = [(1, 1, DS, "202001", 1, 500, dt.datetime(2020, 4, 1), body([table(TITLE, 1, items(item()))])),
            (2, 2, DS, "202002", 1, 500, dt.datetime(2020, 4, 2), "{"), (3, 3, DS, "202002", 1, 500, dt.datetime(2020, 4, 3), "{}")]
    spark.createDataFrame(rows, fetches.PAGE_SCHEMA).write.parquet(f"{folder}/api_pages.parquet")
    plan = {(r.dataset, r.bas_ym): (r.failed_requests, r.last_reason) for r in fetches.plan_backfill(spark, folder).collect()}
    assert len(plan) == 11 * 2 - 1
    assert plan[DS, "202002"] == (2, "no_body")
    assert plan["getVictimInfo", "202001"] == (0, None)
    assert fetches.plan_backfill(spark, folder, clock=dt.datetime(2020, 2, 1)).collect() == []
