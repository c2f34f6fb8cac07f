"""One invented item of each dataset and the row that it becomes, written by hand."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.operators import loading as L
from boheom.operators import pages as P
from boheom.session import cut_lineage
from boheom.sources.page_store import PAGE_SCHEMA

TS = dt.datetime(2024, 5, 1)
CASES = {
    "getContractInfo": (None, "fact_auto_contract", {
        "insTypeNm": "개인용", "covgNm": "대인배상", "sexNm": "여", "ageNm": "31~40세", "domesticImportNm": "국산", "carTypeNm": "중형", "joinCnt": "1,234", "elpsPrm": "56.9"},
        {"ins_type": "개인용", "coverage": "대인배상", "sex": "여", "age_group": "31~40세", "origin": "국산", "car_type": "중형", "join_cnt": 1234, "elapsed_premium": 56}),
    "getLosCircumstance": (None, "fact_auto_loss", {
        "insTypeNm": "업무용", "covgNm": "자차", "carTypeNm": "대형", "lossAmt": 900, "injrCnt": "-", "deathCnt": "2"},
        {"ins_type": "업무용", "coverage": "자차", "car_type": "대형", "loss_amount": 900, "injury_cnt": 0, "death_cnt": 2}),
    "getVictimInfo": (None, "fact_auto_victim", {
        "dthInjrTypeNm": "부상", "dablYn": "N", "injrGrdNm": "3급", "dablGrdNm": "1급", "personCnt": "7"},
        {"death_injury_type": "부상", "is_disabled": "N", "injury_level": "3급", "disability_level": "1급", "person_cnt": 7}),
    "getLifeInsuCompGeneInfo": ("생보_일반현황_임직원 및 설계사 현황", "fact_life_general", {
        "fncoNm": "가나생명 ", "xcsmPlnpnDcdNm": "임직원", "xcsmPlnpnCnt": "12"},
        {"company_name": "가나생명 ", "title": "생보_일반현황_임직원 및 설계사 현황", "employee_type": "임직원", "person_cnt": 12, "employee_cnt": 12}),
    "getLifeInsuCompFinaInfo": ("생보_재무현황_요약재무상태표(자산-전체)", "fact_life_finance", {
        "fncoNm": "가나생명", "astSmryStfnpsAcitCd": "A1", "astSmryStfnpsAcitCdNm": "총자산", "astSmryStfnpsAcitAmt": "-5", "astSmryStfnpsAcitCmpsRto": "1.23455"},
        {"company_name": "가나생명", "account_code": "A1", "account_name": "총자산", "amount": -5, "ratio": Decimal("1.2346")}),
    "getLifeInsuCompMajoBusiActi": ("생보_주요영업활동_신계약", "fact_life_business", {
        "fncoNm": "가나생명", "spacsbDcd": "B1", "spacsbDcdNm": "개인", "spacsbClsfThqrAmt": "100", "spacsbClsfThqrCcnt": "3"},
        {"company_name": "가나생명", "contract_type_code": "B1", "contract_type_name": "개인", "quarter_amount": 100, "quarter_cnt": 3}),
    "getLifeInsuCompKeyManaIndi": ("생보_주요경영지표_자본적정성", "fact_life_kpi", {
        "fncoNm": "가나생명", "cpaqItemCd": "K1", "cpaqItemCdNm": "지급여력비율", "cpaqItemAmt": "250"},
        {"company_name": "가나생명", "kpi_code": "K1", "kpi_name": "지급여력비율", "kpi_amount": 250}),
    "getNonlInsuCompGeneInfo": ("손보_일반현황_임직원및설계사현황", "fact_nonlife_general", {
        "fncoNm": "다라화재", "xcsmPlnpnDcdNm": "설계사", "xcsmPlnpnCnt": None},
        {"company_name": "다라화재", "title": "손보_일반현황_임직원및설계사현황", "employee_type": "설계사", "person_cnt": 0, "employee_cnt": 0}),
    "getNonlInsuCompFinaInfo": ("손보_재무현황_요약재무상태표(자산-전체)", "fact_nonlife_finance", {
        "fncoNm": "다라화재", "astSmryStfnpsAcitCd": "A2", "astSmryStfnpsAcitCdNm": "현금", "astSmryStfnpsAcitAmt": "8", "astSmryStfnpsAcitCmpsRto": 0.5},
        {"company_name": "다라화재", "account_code": "A2", "account_name": "현금", "amount": 8, "ratio": Decimal("0.5000")}),
    "getNonlInsuCompMajoBusiActi": ("손보_주요영업활동_보험종류별 경과손해율", "fact_nonlife_business", {
        "fncoNm": "다라화재", "isuKindElpsLosRatDcd": "C1", "isuKindElpsLosRatDcdNm": "화재", "isuKindElpsLosRatClsfAmt": "77"},
        {"company_name": "다라화재", "ins_type_code": "C1", "ins_type_name": "화재", "amount": 77}),
    "getNonlInsuCompKeyManaIndi": ("손보_주요경영지표_자본적정성", "fact_nonlife_kpi", {
        "fncoNm": None, "cpaqItemCd": "K2", "cpaqItemCdNm": "지급여력비율", "cpaqItemValCtt": 215.30},
        {"company_name": None, "kpi_code": "K2", "kpi_name": "지급여력비율", "kpi_value": "215.3"}),
}


@pytest.fixture(scope="module")
def typed(spark):
    rows = [(i, i, operation, "202402", 1, 500, TS, json.dumps({"response": {"body": {"tableList": [{"title": title, "totalCount": "1", "items": {"item": item}}]}}}))
            for i, (operation, (title, _, item, _)) in enumerate(CASES.items(), 1)]
    return cut_lineage(L.typed_pages(spark.createDataFrame(rows, PAGE_SCHEMA)))


@pytest.mark.parametrize("operation", CASES)
def test_an_item_becomes_its_row(typed, operation):
    _, table, _, expected = CASES[operation]
    walk = P.request_pages(typed.drop(*C.ALL_FACTS))
    [row] = L.fact_rows(typed, C.DATASETS[operation], walk, run_ts=TS).select(C.TABLES[table].column_names).collect()
    assert row.asDict() == {"id": 1, "date_key": "20240229", **expected, "created_at": TS}


def test_every_dataset_has_a_case():
    assert set(CASES) == set(C.DATASETS)


@pytest.fixture(scope="module")
def stored_pages(spark, typed):
    folder = tempfile.mkdtemp(prefix="boheom-typed-")
    typed.write.parquet(f"{folder}/pages")
    return spark.read.parquet(f"{folder}/pages")


@pytest.mark.parametrize("operation", C.DATASETS)
def test_items_are_never_broadcast(stored_pages, typed, operation, monkeypatch):
    """Items are many times larger in memory than in their files, by whose size Spark would choose."""
    walk, found = cut_lineage(P.request_pages(typed.drop(*C.ALL_FACTS))), []
    for most, join in ((L.BROADCAST_PAGES, "BuildRight"), (0, "SortMergeJoin")):
        monkeypatch.setattr(L, "BROADCAST_PAGES", most)
        rows = L.fact_rows(stored_pages, C.DATASETS[operation], walk, run_ts=TS)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert join in plan and "BuildLeft" not in plan
        found.append(rows.collect())
    assert found[0] == found[1] and len(found[0]) == 1


def test_pages_of_one_file_are_parsed_by_many_tasks(spark):
    pages = spark.createDataFrame([(i, i, "getVictimInfo", "202402", 1, 500, TS, "{}") for i in range(40)], PAGE_SCHEMA).coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = L.typed_pages(pages).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) == 4 and sum(t["count"] for t in tasks) == 40
