"""The paged API source: request plans and parallel fetching from recorded responses."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from boheom.operators import pages as P
from boheom.sources.api import fetch_pages, plan_as_json, request_plan


def page(title, total, items):
    # A made-up response page for the test, shaped like the statistics API's.
    return json.dumps({"response": {"header": {"resultCode": "00"}, "body": {
        "tableList": [{"title": "decoy", "totalCount": 1, "items": {"item": [{}]}},
                      {"title": title, "totalCount": total, "items": {"item": items}}]}}}, ensure_ascii=False)


def test_plan_has_one_filter_form_and_no_key(spark):
    periods = spark.createDataFrame([("getContractInfo", "202401"), ("getVictimInfo", "202401"),
                                     ("getLifeInsuCompFinaInfo", "202401")], "dataset string, bas_ym string")
    got = {(r.dataset, r.param_name): r.param_value for r in request_plan(periods).collect()}
    assert got[("getContractInfo", "likeIsuCmpyOfrYm")] == "202401"
    assert got[("getVictimInfo", "likeAtmbAcdnCnlsYm")] == "202401"
    assert got[("getLifeInsuCompFinaInfo", "title")] == "생보_재무현황_요약재무상태표(자산-전체)"
    assert got[("getLifeInsuCompFinaInfo", "basYm")] == "202401"
    assert all(r[1] not in ("serviceKey", "pageNo") for r in got)
    assert sum(1 for d, _ in got if d == "getContractInfo") == 3


def test_fetch_follows_paging_rule_per_request(spark):
    root = tempfile.mkdtemp(prefix="boheom-api-")
    title = "생보_재무현황_요약재무상태표(자산-전체)"
    pages = {("getLifeInsuCompFinaInfo", "202401"): [page(title, 3, [{"a": 1}, {"a": 2}]),
                                                     page(title, 3, [{"a": 3}, {"a": 4}]),
                                                     page(title, 3, [{"a": 5}])],
             ("getLifeInsuCompFinaInfo", "202402"): [page(title, 9, {"a": 1}), page(title, 9, [])]}
    for (ds, ym), ps in pages.items():
        os.makedirs(os.path.join(root, ds, ym))
        for i, text in enumerate(ps, start=1):
            with open(os.path.join(root, ds, ym, f"{i}.json"), "w", encoding="utf-8") as f:
                f.write(text)
    periods = spark.createDataFrame(list(pages), "dataset string, bas_ym string")
    plan = request_plan(periods)
    assert "secret-key" not in plan_as_json(plan)
    got = fetch_pages(spark, plan, "file://" + root, "secret-key")
    assert "secret-key" not in got._jdf.queryExecution().toString()
    rows = sorted((r.bas_ym, r.page_no) for r in got.collect())
    assert rows == [("202401", 1), ("202401", 2), ("202402", 1), ("202402", 2)]
    landed = got.withColumn("page_id", F.monotonically_increasing_id())
    walk = P.requests(P.request_pages(P.page_facts(landed)))
    assert sorted((r.bas_ym, r.status, r.kept_items) for r in walk.collect()) == \
        [("202401", "complete", 4), ("202402", "complete", 1)]
