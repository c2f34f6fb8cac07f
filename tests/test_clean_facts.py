"""Publishing clean facts, and figures over them. All companies are made up."""

import datetime as dt
import os
import tempfile

import pytest

from boheom import catalog as C
from boheom.operators import cleaning
from boheom.operators import dimensions as DIM
from boheom.operators import keys as K
from boheom.operators import quality as Q
from boheom.plans import clean_facts
from boheom.plans import facts as F
from boheom.sources.warehouse import Warehouse

TS = dt.datetime(2025, 1, 2)
TOTAL = C.TOTAL_ASSETS_ACCOUNT


def asset_rows(spark, table, *rows):
    """(id, date_key, company, code, account, amount, day of loading)"""
    data = [(i, key, name, code, account, amount, None, None if day is None else TS + dt.timedelta(days=day)) for i, key, name, code, account, amount, day in rows]
    return spark.createDataFrame(data, C.TABLES[table].schema)


def test_each_row_has_the_first_outcome_that_applies(spark):
    long = "x" * 101
    judged = cleaning.judge_rows({"fact_life_finance": asset_rows(
        spark, "fact_life_finance",
        (1, "20240131", None, "A", "a", 1, 0), (2, None, long, "A", "a", 1, 0), (3, "20191231", long, "A", "a", 1, 0), (4, "20240132", "Han", "A", "a", 1, 0),
        (5, "20240131", long, "A", "a", 1, 0), (6, "20240131", "x" * 99 + "   ", "A", "a", 1, 0), (7, "20240131", "Han", "A", "a", 1, 0),
        (8, "20240131", " Han", "A", "a", 2, 0), (9, "20240131", "Han", "A", "a", 3, None), (10, "20240131", "한", "A", "a", 1, 1),
        (11, "20240131", "한 ", "A", "a", 1, 0), (12, "20240131", "", "A", "a", 1, 0))})["fact_life_finance"]
    found = {r.id: (r.company_name, r.outcome) for r in judged.collect()}
    assert {i: outcome for i, (_, outcome) in found.items()} == {
        1: "null_required", 2: "null_required", 3: "no_calendar_day", 4: "no_calendar_day", 5: "too_long", 6: "published", 7: "superseded",
        8: "published", 9: "superseded", 10: "published", 11: "superseded", 12: "published"}
    assert (found[8][0], found[11][0], found[12][0]) == ("Han", "한", "")


def test_published_tables_pass_every_rule(spark, data_root):
    source, root = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="boheom-clean-")
    outcomes = clean_facts.publish_clean_facts(spark, source, root)
    counts = {(r.table_name, r.outcome): r["count"] for r in outcomes.groupBy("table_name", "outcome").count().collect()}
    wh = Warehouse(spark, root)
    facts = {t: wh.read(t) for t in C.COMPANY_FACTS}
    Q.enforce_gate(facts)
    for broken in (Q.orphan_date_keys(facts, DIM.calendar(spark)), Q.length_violations(facts), K.name_variants(facts)):
        assert broken.isEmpty()
    for r in F.table_row_counts(spark, source).where("table_name != 'api_pages'").collect():
        own = {outcome: n for (t, outcome), n in counts.items() if t == r.table_name}
        assert sum(own.values()) == r[1]
        assert facts[r.table_name].count() == own["published"]
        assert spark.read.parquet(f"{root}/_rejected/{r.table_name}").count() == r[1] - own["published"]


@pytest.fixture()
def source(spark):
    folder = tempfile.mkdtemp(prefix="boheom-source-")
    life = asset_rows(spark, "fact_life_finance", (1, "20230228", "A", "1", TOTAL, 100, 0), (2, "20240229", "A", "1", TOTAL, 150, 0), (3, "20240229", "A ", "1", TOTAL, 150, 0),
                      (4, "20240229", "B", "1", TOTAL, 150, 0), (5, "20240229", "C", "1", TOTAL, 100, 0), (6, "20240229", "D", "1", "other", 9, 0), (7, "20240229", "E", "1", TOTAL, None, 0))
    nonlife = asset_rows(spark, "fact_nonlife_finance", (1, "20240229", "A", "1", TOTAL, 0, 0))
    life.write.parquet(f"{folder}/fact_life_finance.parquet")
    nonlife.write.parquet(f"{folder}/fact_nonlife_finance.parquet")
    kpi = lambda table, rows: spark.createDataFrame([(i, key, name, str(i), clean_facts.SOLVENCY_RATIO, value, TS) for i, (key, name, value) in enumerate(rows)], C.TABLES[table].schema) \
        .write.parquet(f"{folder}/{table}.parquet")
    kpi("fact_life_kpi", [("20240131", "A", 0), ("20240131", "B", 99)])
    kpi("fact_nonlife_kpi", [("20240131", "A", "1,215.30%"), ("20240131", "A", " 2e3 "), ("20240229", "A", "99.9 %"), ("20240331", "A", "-"), ("20240331", "A", "5%%"),
                             ("20240331", "A", None), ("20240331", "A", "0.0"), ("20240331", "A", "1e999"), ("20240430", "A", "1215.3")])
    return folder


def test_shares_and_ranks(spark, source):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in clean_facts.company_market_shares(spark, source).collect()}
    assert found == {("20230228", C.LIFE, "A"): (100, 1.0, 1), ("20240229", C.LIFE, "A"): (150, 0.375, 1), ("20240229", C.LIFE, "B"): (150, 0.375, 1),
                     ("20240229", C.LIFE, "C"): (100, 0.25, 3), ("20240229", C.NONLIFE, "A"): (0, None, 1)}


def test_growth_needs_both_years(spark, source):
    assert [tuple(r) for r in clean_facts.sector_asset_growth(spark, source).collect()] == [("20240229", C.LIFE, 1, 150, 100, 0.5)]


def test_solvency_from_numbers_and_texts(spark, source):
    assert sorted(tuple(r) for r in clean_facts.insurer_solvency_watch(spark, source).collect()) == sorted([
        ("20240131", C.LIFE, "B", 99.0, None, True), ("20240131", C.NONLIFE, "A", 1215.3, None, False),
        ("20240229", C.NONLIFE, "A", 99.9, 1215.3, True), ("20240430", C.NONLIFE, "A", 1215.3, 99.9, False)])


def test_companies_keep_their_ids(spark, data_root):
    root = tempfile.mkdtemp(prefix="boheom-wh-")
    ids = [{r.company_name: r.company_id for r in F.build_company_dimension(spark, os.path.join(data_root, folder), TS, root).collect()} for folder in ("odd", "sf0.001", "odd")]
    assert ids[0] and ids[0].items() <= ids[1].items()
    assert ids[1] == ids[2] and len(set(ids[2].values())) == len(ids[2])


def test_checks_end_a_run_with_their_message(spark):
    folder = tempfile.mkdtemp(prefix="boheom-source-")

    def write(**rows):
        for t in C.COMPANY_FACTS:
            df = spark.createDataFrame(rows.get(t, []), C.TABLES[t].schema)
            df.write.mode("overwrite").parquet(f"{folder}/{t}.parquet")

    write(fact_life_kpi=[(1, "20240131", None, "K", "n", 1, TS)], fact_nonlife_kpi=[(1, None, "a", "K", "n", "1", TS), (2, None, "a", "K", "n", "1", TS)])
    message = "^NULL check failed: fact_life_kpi.company_name null=1, fact_nonlife_kpi.date_key null=2$"
    for check in (F.check_required_columns, F.quality_gate):
        with pytest.raises(Q.QualityCheckFailed, match=message):
            check(spark, folder, fail=True)
    write(fact_life_kpi=[(i, "20240131", "a", "K", "n", 1, TS) for i in range(3)])
    for check in (F.check_duplicate_keys, F.quality_gate):
        with pytest.raises(Q.QualityCheckFailed, match="^Duplicate check failed: fact_life_kpi duplicate_groups=1$"):
            check(spark, folder, fail=True)
    assert F.check_required_columns(spark, folder, fail=True).count() > 0
    root = tempfile.mkdtemp(prefix="boheom-wh-")
    assert [tuple(r) for r in F.resolve_duplicate_keys(spark, folder, root).collect()] == [("fact_life_kpi", 2)]
    assert [r.id for r in Warehouse(spark, root).read("fact_life_kpi").collect()] == [2]


def test_asset_changes_by_hand(spark):
    folder = tempfile.mkdtemp(prefix="boheom-source-")
    asset_rows(spark, "fact_life_finance", (1, "20240131", "A", "1", TOTAL, 100, 0), (2, "20240131", "A", "1", TOTAL, 80, 0), (3, "20240331", "A", "1", TOTAL, 150, 0),
               (4, "20240430", "A", "1", "other", 7, 0), (5, None, "A", "1", TOTAL, 9, 0)).write.parquet(f"{folder}/fact_life_finance.parquet")
    asset_rows(spark, "fact_nonlife_finance", (1, "20240229", "A", "1", TOTAL, 5, 0)).write.parquet(f"{folder}/fact_nonlife_finance.parquet")
    assert sorted(F.company_asset_changes(spark, folder).collect()) == sorted([
        ("20240131", "A", C.LIFE, 100, None, None, None, None), ("20240331", "A", C.LIFE, 150, "20240131", 100, 50, 0.5),
        ("20240430", "A", C.LIFE, None, "20240331", 150, None, None), ("20240229", "A", C.NONLIFE, 5, None, None, None, None)])
