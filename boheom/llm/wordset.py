"""Words and word shingles as column expressions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space separates words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Everything in ASCII but digits and letters separates words.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often ``use`` names it.

    Without it, a lambda function inside ``use`` would work it out for each element.
    """
    return F.transform(F.array(value), lambda v: use(v))[0]


def words(text: Column, gap: str) -> Column:
    """The words of ``text`` with A-Z in lower case; none for a null text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, gap), ""), F.array().cast("array<string>"))


def shingle_hashes(tokens: Column, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` words; a shorter text counts as one run."""
    def runs(t: Column) -> Column:
        last = F.greatest(F.size(t) - size, F.lit(0))
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(t, i + 1, size)))
        return F.when(F.size(t) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    return let(tokens, runs)
