"""Helpers over Spark's VARIANT type for loosely typed JSON values.

Pages are parsed once with ``try_parse_json``; fields are then read with
``try_variant_get`` so a malformed or oddly typed value becomes NULL instead
of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """VARIANT of a JSON text, NULL when the text is not valid JSON.

    The parser stops after the first complete value. So the text must be the only
    element of an array and also the only field of an object: what could follow a
    value in one of them is invalid in the other.
    """
    alone = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v"))
    element = get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(alone & (F.size(element) == 1), F.get(element, F.lit(0)))


def get(v: Column, path: str, type_: str | None = None) -> Column:
    """Value at ``path``; NULL when absent or not convertible to ``type_``."""
    return F.try_variant_get(v, path, type_ or "variant")


def is_object(v: Column) -> Column:
    """True for a JSON object (cheap: converts to an empty struct)."""
    return F.coalesce(get(v, "$", "struct<>").isNotNull(), F.lit(False))


def as_array(v: Column) -> Column:
    """array<variant> for a JSON array, NULL otherwise."""
    return get(v, "$", "array<variant>")


def is_json_null(v: Column) -> Column:
    """True for an explicit JSON null (a missing value gives NULL, not True)."""
    return F.is_variant_null(v)


def scalar_kind(v: Column) -> Column:
    """Kind of a scalar JSON value: 'missing', 'null', 'string', 'integer',
    'decimal', 'double', 'boolean' or 'container'.

    Numbers keep their JSON form: an integer literal is 'integer' (or a
    'decimal' with scale 0 beyond 18 digits); a literal with a fraction is
    'decimal' even when the fraction is zero; an exponent gives 'double'.
    """
    return F.transform(F.array(F.struct(v.isNull().alias("absent"), F.schema_of_variant(v).alias("s"))),
                       lambda q: _kind_of(q["absent"], q["s"]))[0]


def _kind_of(absent: Column, s: Column) -> Column:
    return (
        F.when(absent, F.lit("missing"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(s.startswith("DECIMAL"), F.lit("decimal"))
        .when(s.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("container"))
    )
