"""Filtering web captures by dated URL lists.

Lists change: a site is added one month and taken off another. A capture is
judged by the entries that held when it was fetched. The dated changes of each
entry become intervals in which it holds, and captures join the intervals that
their fetch time falls into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boheom.llm.storage import look_up, stored

FOREVER = "9999-12-31 00:00:00"


def host(url: Column) -> Column:
    """The host of an address in lower case, without user, port and final dot; null if there is none."""
    found = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?::[0-9]*)?(?:[/?#]|$)", 1)
    return F.when(found != "", found)


def rule_keys(url: Column) -> Column:
    """All rules that could cover an address: its host and each parent domain, and
    the host with each folder of its path (``site.org/a/``)."""
    labels = F.split(host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(F.trim(url), r"^[^/?#]*//[^/?#]*(/[^?#]*)", 1)
    steps = F.split(path, "/")
    folders = F.when(F.size(steps) > 2, F.transform(
        F.sequence(F.lit(2), F.size(steps) - 1),
        lambda i: F.concat(host(url), F.array_join(F.slice(steps, 1, i), "/"), F.lit("/")))).otherwise(F.array().cast("array<string>"))
    return F.concat(domains, folders)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn ``list``, ``rule``, ``listed`` (true: added, false: taken off) and
    ``changed_at`` into ``list``, ``rule``, ``valid_from`` and ``valid_to`` (not included).

    Repeated changes count once. If an entry is added and taken off at the same
    time, it is off. Changes with a null in any of these columns are ignored.
    """
    changes = entries.select("list", F.lower("rule").alias("rule"), "listed", "changed_at").dropna() \
        .groupBy("list", "rule", "changed_at").agg(F.min("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("list", "rule").orderBy("changed_at"))
    return changes.withColumn("valid_to", F.coalesce(following, F.lit(FOREVER).cast("timestamp"))).where("listed") \
        .select("list", "rule", F.col("changed_at").cast("timestamp").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """Each capture with the ``lists`` that named it when it was fetched, and whether it is ``blocked``.

    A rule is a domain, which covers its subdomains, or a domain with a folder.
    A capture without an address, host or fetch time is on no list. Captures
    that share a key share their lists; those without a key are left out.
    """
    known = captures.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(fetched_at).cast("timestamp").alias("at")) \
        .where(F.col("id").isNotNull())
    intervals = stored(validity_intervals(entries), "list-intervals")
    asked = known.where(host(F.col("url")).isNotNull()).select("id", "at", F.explode(F.array_distinct(rule_keys(F.col("url")))).alias("rule"))
    active = look_up(asked, intervals, ["rule"], spread_by="id").where("at >= valid_from and at < valid_to")
    named = active.groupBy("id").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return known.join(named, "id", "left").select(
        F.col("id").alias(key), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("lists").isNotNull().alias("blocked"))
