"""Table selection, item flattening and the paging rule on hand-built pages.

Every payload here is made up for the test, shaped like the statistics API's.
"""

import datetime as dt
import json

import pytest

from boheom.operators import pages as P

TITLE = "생보_재무현황_요약재무상태표(자산-전체)"
DS = "getLifeInsuCompFinaInfo"
T0 = dt.datetime(2024, 3, 1, 2, 0, 0)


def body(tables):
    return json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"tableList": tables}}},
                      ensure_ascii=False)


def table(title, total, items="absent"):
    t = {"title": title, "totalCount": total}
    if items != "absent":
        t["items"] = items
    return t


def items(*xs):
    return {"item": list(xs)}


def item(n=1):
    return {"fncoNm": "회사A", "astSmryStfnpsAcitAmt": str(n), "astSmryStfnpsAcitCmpsRto": "1.5"}


def landed(spark, rows):
    """rows: (page_id, request_id, page_no, minutes after T0, payload)."""
    data = [(pid, rid, DS, "202401", no, 500, T0 + dt.timedelta(minutes=m), payload)
            for pid, rid, no, m, payload in rows]
    return spark.createDataFrame(data, "page_id long, request_id long, dataset string, bas_ym string, "
                                       "page_no int, num_of_rows int, fetched_at timestamp_ntz, payload string")


def facts_of(spark, rows):
    return {r.page_id: r for r in P.page_facts(landed(spark, rows)).collect()}


def test_first_matching_title_wins_and_missing_titles_report(spark):
    f = facts_of(spark, [
        (1, 1, 1, 0, body([table("decoy", 1, items(item())), table(TITLE, 2, items(item(), item())),
                           table(TITLE, 1, items(item()))])),
        (2, 2, 1, 0, body([table("생보_재무현황_요약재무상태표 (자산-전체)", 1, items(item()))])),
        (3, 3, 1, 0, json.dumps({"response": {"body": {}}})),
        (4, 4, 1, 0, '{"response": {"body": {"tableList": [{"title": '),
        (5, 5, 1, 0, json.dumps({"response": {"header": {"resultCode": "30"}}})),
    ])
    assert (f[1].table_index, f[1].item_count, f[1].available_titles) == (1, 2, f"decoy, {TITLE}, {TITLE}")
    assert (f[2].table_index, f[2].problem) == (None, "no_title")
    assert (f[3].ok, f[3].table_count, f[3].table_index, f[3].available_titles) == (True, 0, None, "")
    assert (f[4].ok, f[4].problem, f[4].result_code) == (False, "bad_json", None)
    assert (f[5].ok, f[5].problem, f[5].result_code) == (False, "no_body", "30")


def test_item_shapes(spark):
    f = facts_of(spark, [
        (1, 1, 1, 0, body([table(TITLE, 2, items(item(), item()))])),
        (2, 2, 1, 0, body([table(TITLE, 1, {"item": item()})])),
        (3, 3, 1, 0, body([table(TITLE, 0)])),
        (4, 4, 1, 0, body([table(TITLE, 1, "")])),
        (5, 5, 1, 0, body([table(TITLE, 1, None)])),
        (6, 6, 1, 0, body([table(TITLE, 1, {})])),
    ])
    assert [f[i].item_count for i in range(1, 7)] == [2, 1, 0, 0, 0, 0]
    assert [f[i].problem for i in range(1, 7)] == [None, None, None, "bad_items", "bad_items", None]
    unusable = facts_of(spark, [(i, i, 1, 0, body([table(TITLE, 1, {"item": value})])) for i, value in enumerate([None, "", 7, "x", True])])
    assert {r.problem for r in unusable.values()} == {"bad_items"}


def walk(spark, rows):
    return {r.request_id: r for r in P.requests(P.request_pages(P.page_facts(landed(spark, rows)))).collect()}


def test_paging_rule(spark):
    two = items(item(), item())
    w = walk(spark, [
        # sizes 2, 2, 2 with total 3: stops on page 2 keeping its extra item
        (1, 1, 1, 0, body([table(TITLE, 3, two)])), (2, 1, 2, 1, body([table(TITLE, 3, two)])),
        (3, 1, 3, 2, body([table(TITLE, 3, two)])),
        # sizes 2, 0, 2 with total 9: stops at the empty page
        (4, 2, 1, 0, body([table(TITLE, 9, two)])), (5, 2, 2, 1, body([table(TITLE, 9, items())])),
        (6, 2, 3, 2, body([table(TITLE, 9, two)])),
        # no totalCount: page 1 only
        (7, 3, 1, 0, body([{"title": TITLE, "items": two}])), (8, 3, 2, 1, body([table(TITLE, 9, two)])),
        # page 2 missing before the total is reached
        (9, 4, 1, 0, body([table(TITLE, 6, two)])), (10, 4, 3, 1, body([table(TITLE, 6, two)])),
        # a repeated page: the earlier fetch counts, the later broken one is ignored
        (11, 5, 1, 5, body([table(TITLE, 2, two)])), (12, 5, 1, 9, "{broken"),
        # broken page before the stop
        (13, 6, 1, 0, body([table(TITLE, 4, two)])), (14, 6, 2, 1, "{broken"),
        # an item value that does not convert on a kept page
        (15, 7, 1, 0, body([table(TITLE, 1, items({"astSmryStfnpsAcitAmt": "N/A"}))])),
    ])
    got = {k: (r.status, r.stop_page, r.kept_items, r.valid, r.reason, r.reason_page) for k, r in w.items()}
    assert got[1][:4] == ("complete", 2, 4, True)
    assert got[2][:4] == ("complete", 2, 2, True)
    assert got[3][:4] == ("complete", 1, 2, True)
    assert got[4] == ("incomplete", None, None, False, "incomplete", 2)
    assert got[5][:4] == ("complete", 1, 2, True)
    assert got[6] == ("failed", None, None, False, "bad_json", 2)
    assert got[7] == ("complete", 1, 1, False, "bad_value", 1)


def test_latest_valid_request_is_effective(spark):
    good = body([table(TITLE, 1, items(item()))])
    rows = [(1, 10, 1, 0, good), (2, 11, 1, 60, good), (3, 12, 1, 120, "{broken")]
    eff = P.effective_requests(P.requests(P.request_pages(P.page_facts(landed(spark, rows))))).first()
    assert (eff.effective_request_id, eff.requests, eff.valid_requests) == (11, 3, 2)


@pytest.mark.parametrize("block", [1, 2, 3])
def test_walk_does_not_depend_on_block_size(spark, data_root, block):
    import os
    pages = spark.read.parquet(os.path.join(data_root, "odd", "api_pages.parquet"))
    facts = P.page_facts(pages).cache()
    cols = ["page_id", "request_id", "rn", "run_total", "page_offset", "reached", "status", "stop_page",
            "kept_items", "valid", "reason", "reason_page"]
    small = sorted(tuple(r) for r in P.request_pages(facts, block).select(*cols).collect())
    default = sorted(tuple(r) for r in P.request_pages(facts).select(*cols).collect())
    facts.unpersist()
    assert small == default
