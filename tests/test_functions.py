"""Column rules on small hand-built inputs, plus property tests against Python."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boheom.functions import dates as D
from boheom.functions import json as J
from boheom.functions import numbers as N
from boheom.functions import text as X
from boheom.operators import dimensions as DIM


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


INT_CASES = [
    ("null", 0, True), ('""', 0, True), ('"-"', 0, True), ('"1,234"', 1234, True),
    ('"12.9"', 12, True), ('"-12.9"', -12, True), ('"1e3"', 1000, True), ('" 7 "', 7, True),
    ('"9007199254740993"', 9007199254740993, True), ('"abc"', None, False), ('" "', None, False),
    ('"NaN"', None, False), ('"N/A"', None, False), ('"12%"', None, False), ("true", None, False),
    ("1.5", 1, True), ("2e3", 2000, True), ('"9223372036854775808"', None, False),
    ('"0.9999999999999999999"', 0, True), ("{}", None, False),
    ('"0.00000000000000000012e20"', 12, True), ('"9999999999999999999e-19"', 0, True), ('"-12.5e+1"', -125, True),
    ('"1e99999999999"', None, False), ('"1e-99999999999"', 0, True), ('"0e999"', 0, True), ('".5E1"', 5, True),
]


def test_only_whole_texts_are_json(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1}}', '{"a":1}]', '{"a":1}{"a":2}', '{"a":', "", "null", "7"]
    assert one_col(spark, texts, lambda c: J.parse(c).isNotNull()) == [True, True] + [False] * 6 + [True, True]


def test_integer_rule(spark):
    got = one_col(spark, [c[0] for c in INT_CASES], lambda c: N.clean_int(J.parse(c)))
    assert [(r.value, r.ok) for r in got] == [(c[1], c[2]) for c in INT_CASES]


RATIO_CASES = [
    ('"-"', Decimal("0.0000"), True), ('"1.23455"', Decimal("1.2346"), True),
    ('"-1.23455"', Decimal("-1.2346"), True), ('"1000000"', None, False),
    ('"999999.99995"', None, False), ('"999999.99994"', Decimal("999999.9999"), True),
    ("100.0", Decimal("100.0000"), True), ('"12%"', None, False),
]


def test_ratio_rule(spark):
    got = one_col(spark, [c[0] for c in RATIO_CASES], lambda c: N.clean_ratio(J.parse(c)))
    assert [(r.value, r.ok) for r in got] == [(c[1], c[2]) for c in RATIO_CASES]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("-1e15"), max_value=Decimal("1e15"),
                            allow_nan=False, allow_infinity=False, places=6), min_size=1, max_size=200))
def test_integer_and_ratio_rules_agree_with_python_decimal(spark, values):
    texts = [f'"{v:,}"' for v in values]
    ints = one_col(spark, texts, lambda c: N.clean_int(J.parse(c)))
    ratios = one_col(spark, texts, lambda c: N.clean_ratio(J.parse(c)))
    for v, i, r in zip(values, ints, ratios):
        assert (i.value, i.ok) == (int(v), True)
        q = v.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        assert (r.value, r.ok) == ((q, True) if abs(q) < 1000000 else (None, False))


KPI_CASES = ["null", "0", "0.0", "false", "true", '"0"', '"-"', '" 215.3 "', '"215.31%"',
             "215.30", "2e3", "1e16", "1.5e-05", "0.0001", "-2.50", "12345678901234567890", '""',
             "1e100", "-1.5e-300"]
KPI_EXPECTED = ["", "", "", "", "True", "0", "-", " 215.3 ", "215.31%", "215.3", "2000.0", "1e+16",
                "1.5e-05", "0.0001", "-2.5", "12345678901234567890", "", "1e+100", "-1.5e-300"]


def test_indicator_text_rule(spark):
    assert one_col(spark, KPI_CASES, lambda c: X.kpi_text(J.parse(c))) == KPI_EXPECTED


@settings(max_examples=12, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64).filter(lambda f: f != 0),
                min_size=1, max_size=200))
def test_float_text_matches_python_repr(spark, values):
    got = one_col(spark, values, X.python_float_text, "double")
    assert got == [repr(v) for v in values]


def test_month_end_keys(spark):
    got = one_col(spark, ["202402", "202302", "202412", "202413", "2024", None, "20240"], D.month_end_key)
    assert got == ["20240229", "20230228", "20241231", None, None, None, None]


def test_reporting_period(spark):
    clocks = [dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 3, 1, 0, 0, 0),
              dt.datetime(2024, 1, 15, 12, 0, 0)]
    got = one_col(spark, clocks, lambda c: D.reporting_period(c), "timestamp_ntz")
    assert got == ["202312", "202401", "202311"]
    utc = [dt.datetime(2024, 2, 29, 14, 59, 59), dt.datetime(2024, 2, 29, 15, 0, 0)]
    assert one_col(spark, utc, lambda c: D.reporting_period(c, None, "UTC"), "timestamp_ntz") == ["202312", "202401"]
    assert one_col(spark, clocks[:1], lambda c: D.reporting_period(c, ""), "timestamp_ntz") == ["202312"]
    assert one_col(spark, clocks[:1], lambda c: D.reporting_period(c, "202001"), "timestamp_ntz") == ["202001"]


def test_date_keys_must_name_real_days(spark):
    got = one_col(spark, ["20240229", "20230229", "2024013", "20241301", "00000101", "2024-1-1"], D.key_to_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_default_calendar(spark):
    cal = DIM.calendar(spark)
    assert cal.count() == 4018 == DIM.calendar_size()
    assert cal.where("is_weekend").count() == 1148
    assert cal.where("week_of_year = 53").count() == 14
    r = cal.where("date_key = '20210101'").first()
    assert (r.year, r.week_of_year, r.day_of_week) == (2021, 53, 5)
    weekend = {x.date_key: x.is_weekend for x in cal.where("date_key in ('20240106','20240107','20240108')").collect()}
    assert weekend == {"20240106": True, "20240107": True, "20240108": False}
    quarters = [x.quarter for x in cal.where("date_key in ('20200115','20200415','20200715','20201015')")
                .orderBy("date_key").collect()]
    assert quarters == [1, 2, 3, 4]


@pytest.mark.parametrize("name", [" 회사A", "회사A ", "회사A"])
def test_canonical_company_name(spark, name):
    assert one_col(spark, [name], X.canonical_name) == ["회사A"]
