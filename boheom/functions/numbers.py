"""Whole-number and ratio conversion of loosely formatted source values.

Source values arrive as JSON strings, JSON numbers or nulls, with thousands
separators, padding and placeholders. The rules (same as the loader's):

* missing, JSON null, ``""`` and ``"-"`` mean zero;
* otherwise commas are dropped, surrounding blanks ignored, and the rest must
  be a finite decimal number with optional sign and exponent;
* integers truncate toward zero and must fit a BIGINT; ratios round half away
  from zero to four places and must stay below 1,000,000 in absolute value.

Every conversion returns ``struct<value, ok>`` so a caller can both load the
value and flag the item. All of it is built from native expressions; values
go through DECIMAL(38,18), never through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boheom.functions import json as J

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WIDE = "decimal(38,18)"
#: Places that an exponent moves the point at most; farther on, a number is out of range or zero.
FARTHEST_POINT = 5000


def source_text(v: Column) -> Column:
    """struct<kind, text> of a JSON value: 'blank' (zero), 'text' or 'invalid'.

    Strings keep their text, numbers give their decimal text; booleans,
    objects and arrays are invalid.
    """
    def rule(q: Column) -> Column:
        kind, s = q["kind"], q["s"]
        return (
            F.when(kind.isin("missing", "null"), _pair("blank", None))
            .when((kind == "string") & s.isin("", "-"), _pair("blank", None))
            .when(kind.isin("string", "integer", "decimal", "double"), _pair("text", s))
            .otherwise(_pair("invalid", None))
        )

    return let(F.struct(J.scalar_kind(v).alias("kind"), J.get(v, "$", "string").alias("s")), rule)


def _pair(kind: str, text: Column | None) -> Column:
    t = F.lit(None).cast("string") if text is None else text
    return F.struct(F.lit(kind).alias("kind"), t.alias("text"))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``; see ``text.let``."""
    return F.transform(F.array(value), body)[0]


def _without_exponent(number: Column) -> Column:
    """A number's text with its point moved to where the exponent puts it."""
    def part(pattern: str) -> Column:
        return F.regexp_extract(number, pattern, 1)

    def moved(p: Column) -> Column:
        far = F.when(p["power"].startswith("-"), F.lit(-FARTHEST_POINT)).otherwise(F.lit(FARTHEST_POINT))
        power = F.greatest(F.lit(-FARTHEST_POINT), F.least(F.lit(FARTHEST_POINT), F.coalesce(p["power"].try_cast("int"), far)))
        point = F.char_length(p["whole"]) + power
        before = F.greatest(point, F.lit(0))
        digits = F.concat(F.repeat(F.lit("0"), F.greatest(-point, F.lit(0))), p["whole"], p["fraction"])
        digits = F.concat(digits, F.repeat(F.lit("0"), F.greatest(before - F.char_length(digits), F.lit(0))))
        return F.concat(p["sign"], digits.substr(F.lit(1), before), F.lit("."),
                        digits.substr(before + 1, F.char_length(digits)))

    return let(F.struct(part("^([+-]?)").alias("sign"), part("^[+-]?([0-9]*)").alias("whole"),
                        part(r"\.([0-9]*)").alias("fraction"), part("[eE]([+-]?[0-9]+)$").alias("power")), moved)


#: Most numbers need no rule: whole ones that surely fit, with commas or not, and ratios of up to four places.
PLAIN_INTEGER, PLAIN_RATIO = r"^[+-]?[0-9][0-9,]{0,17}$", r"^[+-]?[0-9]{1,6}([.][0-9]{1,4})?$"


def _wide_decimal(text: Column) -> Column:
    """DECIMAL(38,18) of a numeric text after dropping commas and blanks, or NULL.

    Fraction digits past the 18th are cut (not rounded), once an exponent has
    moved the point, so neither truncation to an integer nor rounding to four
    places can be pushed across a boundary by the intermediate type.
    """
    t = F.regexp_replace(F.regexp_replace(text, ",", ""), r"(?U)^\s+|\s+$", "")

    def convert(x: Column) -> Column:
        plain = F.when(x.rlike("[eE]"), _without_exponent(x)).otherwise(x)
        return F.when(x.rlike(NUMBER_PATTERN), F.regexp_replace(plain, r"(\.[0-9]{18})[0-9]+", "$1").try_cast(_WIDE))

    return let(t, convert)


def clean_int_text(kind: Column, text: Column) -> Column:
    """struct<value bigint, ok boolean> from a (kind, text) pair of source_text."""
    return (
        F.when(kind == "blank", F.struct(F.lit(0).cast("bigint").alias("value"), F.lit(True).alias("ok")))
        .when(kind == "invalid", F.struct(F.lit(None).cast("bigint").alias("value"), F.lit(False).alias("ok")))
        .when(text.rlike(PLAIN_INTEGER), F.struct(F.translate(text, ",", "").cast("bigint").alias("value"), F.lit(True).alias("ok")))
        .otherwise(let(_wide_decimal(text).try_cast("bigint"),
                       lambda x: F.struct(x.alias("value"), x.isNotNull().alias("ok"))))
    )


def clean_ratio_text(kind: Column, text: Column) -> Column:
    """struct<value decimal(10,4), ok boolean> from a (kind, text) pair."""
    return (
        F.when(kind == "blank", F.struct(F.lit(0).cast("decimal(10,4)").alias("value"), F.lit(True).alias("ok")))
        .when(kind == "invalid", F.struct(F.lit(None).cast("decimal(10,4)").alias("value"), F.lit(False).alias("ok")))
        .when(text.rlike(PLAIN_RATIO), F.struct(text.cast("decimal(10,4)").alias("value"), F.lit(True).alias("ok")))
        .otherwise(let(F.round(_wide_decimal(text), 4).try_cast("decimal(10,4)"),
                       lambda x: F.struct(x.alias("value"), x.isNotNull().alias("ok"))))
    )


def clean_int(v: Column) -> Column:
    """struct<value bigint, ok boolean> of a JSON value (VARIANT)."""
    return let(source_text(v), lambda st: clean_int_text(st["kind"], st["text"]))


def clean_ratio(v: Column) -> Column:
    """struct<value decimal(10,4), ok boolean> of a JSON value (VARIANT)."""
    return let(source_text(v), lambda st: clean_ratio_text(st["kind"], st["text"]))


def clean_int_string(s: Column) -> Column:
    """The integer rule applied to a plain string column (NULL counts as blank)."""
    kind = F.when(s.isNull() | s.isin("", "-"), F.lit("blank")).otherwise(F.lit("text"))
    return clean_int_text(kind, s)
