"""Reporting periods, date keys and calendar attributes.

A reporting period is a ``YYYYMM`` string; every fact row loaded for it
carries the period's month end as a ``YYYYMMDD`` date key. Calendar
attributes follow ISO-8601 weeks with Monday as day 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])$"
DATE_KEY_PATTERN = r"^[0-9]{8}$"
SEOUL = "Asia/Seoul"


def month_end_key(period: Column) -> Column:
    """'YYYYMMDD' month end of a 'YYYYMM' period; NULL when it names no month."""
    first = F.try_to_date(F.concat(period, F.lit("01")), "yyyyMMdd")
    return F.when(period.rlike(PERIOD_PATTERN) & (F.year(first) >= 1),
                  F.date_format(F.last_day(first), "yyyyMMdd"))


def key_to_date(key: Column) -> Column:
    """DATE of an eight-digit 'YYYYMMDD' key naming a real day, else NULL."""
    d = F.try_to_date(key, "yyyyMMdd")
    return F.when(key.rlike(DATE_KEY_PATTERN) & (F.year(d) >= 1)
                  & (F.date_format(d, "yyyyMMdd") == key), d)


def date_key(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd")


def reporting_period(clock: Column, override: Column | str | None = None,
                     clock_zone: str | None = None) -> Column:
    """Default period a fetch at ``clock`` requests: two calendar months back.

    ``clock`` is local time in Asia/Seoul; pass ``clock_zone`` when it is a
    wall-clock time of another zone (for example 'UTC'). A non-empty
    ``override`` wins.
    """
    local = clock
    if clock_zone is not None and clock_zone != SEOUL:
        local = F.convert_timezone(F.lit(clock_zone), F.lit(SEOUL), clock.cast("timestamp_ntz"))
    month = F.trunc(F.to_date(local), "month")
    default = F.date_format(F.add_months(month, -2), "yyyyMM")
    if override is None:
        return default
    o = F.lit(override) if isinstance(override, str) else override
    return F.coalesce(F.nullif(o, F.lit("")), default)


def calendar_attributes(d: Column) -> list[Column]:
    """year, month, day, quarter, ISO week, weekday (Mon=1..Sun=7), weekend, month end."""
    dow = F.weekday(d) + 1
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        dow.isin(6, 7).alias("is_weekend"),
        (F.last_day(d) == d).alias("is_month_end"),
    ]
