"""Approximate distinct companies stay within the allowed error of the exact counts."""

import os

import pytest
from pyspark.sql import functions as F

from boheom.operators import profile as PR
from boheom.plans import facts


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_estimates_within_error(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    approx = {(r.table_name, r.date_key): r.companies for r in facts.approx_distinct_companies(spark, source).collect()}
    exact = {(r.table_name, r.date_key): r.companies
             for r in facts.dataset_period_coverage(spark, source).collect() if r.rows > 0}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert approx[k] == v if v < 100 else abs(approx[k] - v) <= 0.05 * v, (k, approx[k], v)


def test_estimate_of_a_large_group(spark):
    names = spark.range(0, 120000).select(
        F.lit("fact_life_general").alias("table_name"), F.lit("20240131").alias("date_key"),
        (F.col("id") % 40000).cast("string").alias("company_name"))
    got = PR.approx_companies({"fact_life_general": names.drop("table_name")}).first().companies
    assert abs(got - 40000) <= 0.05 * 40000


def test_gaps_between_reports(spark):
    rows = [("A", "20231130"), ("A ", "20240201"), ("A", "20240229"), ("A", "20240630"), ("A", "20240431"), (None, "20240331"),
            ("B", "20240131"), ("B", "20240229"), (" ", "20240131"), (" ", "20240630"), ("C", None), ("C", "20240131")]
    facts = {"fact_life_kpi": spark.createDataFrame(rows, "company_name string, date_key string"),
             "fact_life_general": spark.createDataFrame([("A", "20240331")], "company_name string, date_key string")}
    assert sorted(map(tuple, PR.reporting_gaps(facts).collect())) == [
        ("fact_life_kpi", "A", "202312", "202401", 2), ("fact_life_kpi", "A", "202403", "202405", 3)]
