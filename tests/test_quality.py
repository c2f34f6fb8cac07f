"""Quality checks on small hand-built tables."""

import datetime as dt

import pytest

from boheom import catalog as C
from boheom.operators import dimensions as DIM
from boheom.operators import mart as M
from boheom.operators import quality as Q

TS = dt.datetime(2024, 2, 1)
AUTO_SCHEMA = ("id long, date_key string, ins_type string, coverage string, sex string, age_group string, "
               "origin string, car_type string, join_cnt long, elapsed_premium long, created_at timestamp_ntz")
VALID = ("20250430", "개인용", "대물", "여", "50대", "외산", "화물차", 17, 4321, TS)  # made up


def auto(spark, *rows):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], AUTO_SCHEMA)


def test_null_and_duplicate_checks_on_planted_faults(spark):
    ok = auto(spark, VALID)
    with_null = auto(spark, (VALID[0], None, *VALID[2:]))
    twice = auto(spark, VALID, VALID)
    rules = {"fact_auto_contract": C.QUALITY_RULES["fact_auto_contract"]}
    nulls = {r.column_name: r.null_count for r in Q.null_counts({"fact_auto_contract": with_null}, rules).collect()}
    assert nulls == {"date_key": 0, "ins_type": 1, "coverage": 0}
    assert Q.null_failure_message(Q.null_counts({"fact_auto_contract": with_null}, rules), rules) == \
        "NULL check failed: fact_auto_contract.ins_type null=1"
    assert Q.null_failure_message(Q.null_counts({"fact_auto_contract": ok}, rules), rules) is None
    groups = Q.duplicate_key_groups({"fact_auto_contract": twice}).collect()
    assert len(groups) == 1 and groups[0].rows == 2


def test_duplicate_groups_count_keys_not_rows(spark):
    three = auto(spark, VALID, VALID, VALID)
    null_sex = auto(spark, (*VALID[:3], None, *VALID[4:7], 1, 2, TS), (*VALID[:3], None, *VALID[4:7], 3, 4, TS))
    assert Q.duplicate_key_groups({"fact_auto_contract": three}).count() == 1
    assert Q.duplicate_key_groups({"fact_auto_contract": null_sex}).count() == 1


def test_gate_skips_duplicates_after_a_null_failure(spark):
    facts = {"fact_auto_contract": auto(spark, (VALID[0], None, *VALID[2:]), VALID, VALID)}
    rules = {"fact_auto_contract": C.QUALITY_RULES["fact_auto_contract"]}
    report = Q.gate_report(Q.null_counts(facts, rules), Q.duplicate_counts(facts)).collect()
    dup = [r for r in report if r.check == "duplicate"][0]
    assert (dup.status, dup["count"]) == ("skipped", None)
    assert {r.status for r in report if r.check == "null"} == {"pass", "fail"}


def test_enforced_gate_raises_duplicate_message(spark):
    life = spark.createDataFrame(
        [(1, "20240131", "회사A", "t", "직원", 1, 1, TS), (2, "20240131", "회사A", "t", "직원", 1, 1, TS)],
        "id long, date_key string, company_name string, title string, employee_type string, "
        "person_cnt long, employee_cnt long, created_at timestamp_ntz")
    with pytest.raises(Q.QualityCheckFailed, match="^Duplicate check failed: fact_life_general duplicate_groups=1$"):
        Q.enforce_duplicates(Q.duplicate_counts({"fact_life_general": life}))


def test_unique_constraint_ignores_null_keys(spark):
    spec = C.TABLES["dim_insurance_company"]
    df = spark.createDataFrame([(1, "a", None, TS), (2, "a", None, TS), (3, None, None, TS), (3, None, None, TS)],
                               spec.schema)
    got = {(r.rule, r.detail, r.rows) for r in Q.constraint_violations(df, spec).collect()}
    assert got == {("unique", '{"company_name":"a"}', 2), ("primary_key", '{"company_id":3}', 2),
                   ("not_null", "company_name", 2)}


def test_mart_multiplies_rows_for_a_name_in_both_sectors(spark):
    g = "id long, date_key string, company_name string, title string, employee_type string, person_cnt long, employee_cnt long, created_at timestamp_ntz"
    f = "id long, date_key string, company_name string, account_code string, account_name string, amount long, ratio decimal(10,4), created_at timestamp_ntz"
    lb = "id long, date_key string, company_name string, contract_type_code string, contract_type_name string, quarter_amount long, quarter_cnt long, created_at timestamp_ntz"
    nb = "id long, date_key string, company_name string, ins_type_code string, ins_type_name string, amount long, created_at timestamp_ntz"
    k = ("20250531", "두루보험")  # a made-up insurer in both sectors
    facts = {
        "fact_life_general": spark.createDataFrame([(1, *k, "t", "직원", 38, 36, TS)], g),
        "fact_nonlife_general": spark.createDataFrame([(1, *k, "t", "직원", 7, 7, TS)], g),
        "fact_life_finance": spark.createDataFrame([(1, *k, "A9", "총자산", 70250, None, TS)], f),
        "fact_nonlife_finance": spark.createDataFrame([(1, *k, "001", "부채", 5, None, TS)], f),
        "fact_life_business": spark.createDataFrame([(1, *k, "01", "x", 0, 3, TS)], lb),
        "fact_nonlife_business": spark.createDataFrame([(1, *k, "01", "x", 9, TS)], nb),
    }
    rows = M.monthly_summary(facts).collect()
    assert len(rows) == 8
    by_sector = {(r.company_type, r.total_asset, r.new_contract_cnt) for r in M.monthly_summary(facts, by_sector=True).collect()}
    assert by_sector == {("생명", 70250, 3), ("손해", 0, 9)}
    only_staff = {"fact_life_general": facts["fact_life_general"],
                  **{t: spark.createDataFrame([], facts[t].schema) for t in facts if t != "fact_life_general"}}
    assert [tuple(r) for r in M.monthly_summary(only_staff).collect()] == [(*k, "생명", 36, 0, 0)]


def test_insurance_types_that_do_not_fit_are_reported(spark):
    names = ["a" * 100 + "  ", "b" * 101, "c" * 200, "c" * 200, " ", None]
    facts = {"fact_life_business": spark.createDataFrame([(n,) for n in names], "contract_type_name string")}
    got = {(r.type_id, r.type_name, r.violation) for r in DIM.insurance_type_dimension(facts).collect()}
    assert got == {(1, names[0], None), (None, "b" * 101, "length"), (None, "c" * 200, "length")}
