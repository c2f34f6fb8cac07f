"""Text rules: the stored form of free-text indicator values and company names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boheom.functions import json as J


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda over Columns).

    Spark inlines a reused sub-expression at every reference; binding it
    through a one-element ``transform`` keeps long text rules compact.
    """
    return F.transform(F.array(value), body)[0]


def _digits(text: Column) -> Column:
    """struct<D, point> of an unsigned decimal text (plain or with an exponent):
    the significant digits D and the position of the decimal point, value = 0.D x 10^point."""
    mant = F.regexp_extract(text, r"^([0-9.]+)", 1)
    exp = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    int_part = F.split(mant, r"\.").getItem(0)
    digits = F.concat(int_part, F.coalesce(F.split(mant, r"\.").getItem(1), F.lit("")))
    no_lead = F.regexp_replace(digits, "^0+", "")
    return F.struct(F.regexp_replace(no_lead, "0+$", "").alias("D"),
                    (F.length(int_part) + exp - (F.length(digits) - F.length(no_lead))).alias("point"))


def python_float_text(d: Column) -> Column:
    """Shortest round-trip text of a double in the notation Python prints.

    Positional with at least one fraction digit for decimal exponents -4..15
    ('215.3', '2000.0', '0.0001'), scientific otherwise ('1e+16', '1.5e-05').
    The JVM's digits can be one or two longer than the shortest on Java
    versions before 19, so the correctly rounded 15- and 16-digit forms are
    tried first and kept when they read back as the same double.
    """
    a = F.abs(d)
    java = _digits(a.cast("string"))
    c15, c16 = F.format_string("%.14e", a), F.format_string("%.15e", a)
    n = F.length(java["D"])
    chosen = (F.when((n > 15) & (c15.cast("double") == a), _digits(c15))
              .when((n > 16) & (c16.cast("double") == a), _digits(c16))
              .otherwise(java))
    parts = F.struct((d < 0).alias("neg"), chosen["D"].alias("D"), chosen["point"].alias("point"))

    def layout(p: Column) -> Column:
        D, point = p["D"], p["point"]  # value = 0.D x 10^point
        n = F.length(D)
        sci_exp = point - 1
        positional = (
            F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), D))
            .when(point >= n, F.concat(D, F.repeat(F.lit("0"), point - n), F.lit(".0")))
            .otherwise(F.concat(F.substr(D, F.lit(1), point), F.lit("."), F.substr(D, point + 1)))
        )
        scientific = F.concat(
            F.substr(D, F.lit(1), F.lit(1)),
            F.when(n > 1, F.concat(F.lit("."), F.substr(D, F.lit(2)))).otherwise(F.lit("")),
            F.lit("e"),
            F.when(sci_exp < 0, F.lit("-")).otherwise(F.lit("+")),
            F.when(F.abs(sci_exp) < 10, F.lit("0")).otherwise(F.lit("")),
            F.abs(sci_exp).cast("string"),
        )
        text = F.when((sci_exp >= -4) & (sci_exp < 16), positional).otherwise(scientific)
        return F.when(D == "", F.lit("0.0")).otherwise(
            F.concat(F.when(p["neg"], F.lit("-")).otherwise(F.lit("")), text))

    return let(parts, layout)


def kpi_text(v: Column) -> Column:
    """Stored text of a free-form indicator value (a JSON VARIANT); never NULL.

    Missing, JSON null, false, the string '' and numbers equal to zero give
    ''; true gives 'True'; strings stay exactly as sent; integers give their
    digits; other numbers give Python's float text ('215.30' -> '215.3').
    """
    schema = F.schema_of_variant(v)
    facts = F.struct(
        J.scalar_kind(v).alias("kind"),
        J.get(v, "$", "string").alias("s"),
        J.get(v, "$", "double").alias("d"),
        (schema.startswith("DECIMAL(") & schema.endswith(",0)")
         & (F.regexp_extract(schema, r"DECIMAL\((\d+),", 1).try_cast("int") >= 19)).alias("big_int"),
        (J.get(v, "$", "double") == 0).alias("zero"),
        J.get(v, "$", "boolean").alias("b"),
        F.to_json(v).alias("json"),
    )

    def rule(q: Column) -> Column:
        kind = q["kind"]
        number = kind.isin("integer", "decimal", "double")
        return (
            F.when(kind.isin("missing", "null"), F.lit(""))
            .when(kind == "boolean", F.when(q["b"], F.lit("True")).otherwise(F.lit("")))
            .when(kind == "string", q["s"])
            .when(number & F.coalesce(q["zero"], F.lit(False)), F.lit(""))
            .when((kind == "integer") | q["big_int"], q["s"])
            .when(number, python_float_text(q["d"]))
            .otherwise(F.coalesce(q["json"], F.lit("")))
        )

    return F.coalesce(let(facts, rule), F.lit(""))


def _canonical_name_udf():
    """Build the normaliser as a closure so workers receive it by value (no package import)."""

    def canonical(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip())

    return F.pandas_udf(canonical, T.StringType())


def canonical_name(names: Column) -> Column:
    """Unicode NFC form with surrounding white space removed; case kept.

    Spark has no Unicode normaliser, so this runs as an Arrow-batched pandas
    UDF. Callers apply it to distinct names only, after aggregation.
    """
    return _canonical_name_udf()(names)
