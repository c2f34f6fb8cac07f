"""Per-company monthly measures and the monthly summary mart.

The mart joins three per-company aggregates (staff, total assets, new
contracts) of both sectors on (date_key, company_name). Rather than six
aggregates and two joins, every input row is tagged with its measure and
sector and folded by ONE aggregation keyed on (date_key, company_name); the
left joins' row multiplication is then rebuilt from per-sector presence
flags inside each group. The plan has a single exchange, its map-side partial
aggregate absorbs the very large company, and the output is already
partitioned by the mart's key.

Semantics kept on purpose: asset and contract groups of both sectors are
pooled without their sector, so a name present in both sectors multiplies
rows; NULL keys never match; a missing or NULL matched value becomes 0;
the staff total is not coalesced. ``by_sector=True`` matches within the
sector instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.operators.facts import union_all

STAFF, ASSET, CONTRACT = "staff", "asset", "contract"

# (measure, sector, table, column expression of the measure)
MEASURES = (
    (STAFF, C.LIFE, "fact_life_general", lambda: F.col("employee_cnt")),
    (STAFF, C.NONLIFE, "fact_nonlife_general", lambda: F.col("employee_cnt")),
    (ASSET, C.LIFE, "fact_life_finance",
     lambda: F.when(F.col("account_name") == C.TOTAL_ASSETS_ACCOUNT, F.col("amount"))),
    (ASSET, C.NONLIFE, "fact_nonlife_finance",
     lambda: F.when(F.col("account_name") == C.TOTAL_ASSETS_ACCOUNT, F.col("amount"))),
    (CONTRACT, C.LIFE, "fact_life_business", lambda: F.col("quarter_cnt")),
    (CONTRACT, C.NONLIFE, "fact_nonlife_business", lambda: F.col("amount")),
)
_SECTOR_TAG = {C.LIFE: "life", C.NONLIFE: "nonlife"}
MEASURE_TABLES = tuple(m[2] for m in MEASURES)


def _slot(measure: str, sector: str) -> str:
    return f"{measure}_{_SECTOR_TAG[sector]}"


def company_measures(facts: dict[str, DataFrame], measures=(STAFF, ASSET, CONTRACT)) -> DataFrame:
    """One row per (date_key, company_name) with each measure per sector.

    For every slot (e.g. staff_life) ``<slot>_rows`` counts the input rows
    and ``<slot>`` is the sum (staff, contracts) or the largest total-assets
    amount (assets). NULL keys form their own groups.
    """
    used = [m for m in MEASURES if m[0] in measures]
    parts = [facts[table].select(F.col("date_key").cast("string").alias("date_key"), "company_name",
                                 F.lit(_slot(m, s)).alias("slot"), expr().cast("bigint").alias("v"))
             for m, s, table, expr in used]
    rows = union_all(parts)
    aggs = []
    for m, s, _, _ in used:
        slot = _slot(m, s)
        hit = F.col("slot") == slot
        aggs.append(F.count(F.when(hit, 1)).alias(f"{slot}_rows"))
        value = F.when(hit, F.col("v"))
        aggs.append((F.max(value) if m == ASSET else F.sum(value)).alias(slot))
    return rows.groupBy("date_key", "company_name").agg(*aggs)


def _per_sector(wide: DataFrame, measure: str, out: str) -> DataFrame:
    """(date_key, company_name, company_type, <out>) for sectors with rows of ``measure``."""
    cells = F.array(*[F.struct(F.lit(s).alias("company_type"),
                               (F.col(f"{_slot(measure, s)}_rows") > 0).alias("present"),
                               F.col(_slot(measure, s)).alias("value"))
                      for s in (C.LIFE, C.NONLIFE)])
    return wide.select("date_key", "company_name", F.inline(cells)).where("present") \
        .select("date_key", "company_name", "company_type", F.col("value").alias(out))


def staff_totals(facts: dict[str, DataFrame]) -> DataFrame:
    return _per_sector(company_measures(facts, (STAFF,)), STAFF, "total_employee_cnt")


def total_assets(facts: dict[str, DataFrame]) -> DataFrame:
    return _per_sector(company_measures(facts, (ASSET,)), ASSET, "total_asset")


def new_contracts(facts: dict[str, DataFrame]) -> DataFrame:
    return _per_sector(company_measures(facts, (CONTRACT,)), CONTRACT, "new_contract_cnt")


def _matches(measure: str, keyed: Column) -> Column:
    """Values of ``measure`` a staff row of this group joins to (pooled over sectors)."""
    cells = F.array(*[F.struct((F.col(f"{_slot(measure, s)}_rows") > 0).alias("present"),
                               F.col(_slot(measure, s)).alias("value"))
                      for s in (C.LIFE, C.NONLIFE)])
    hits = F.filter(cells, lambda c: c["present"])
    none = F.array(F.struct(F.lit(True).alias("present"), F.lit(None).cast("bigint").alias("value")))
    return F.when(keyed & (F.size(hits) > 0), hits).otherwise(none)


def monthly_summary(facts: dict[str, DataFrame], by_sector: bool = False) -> DataFrame:
    """The monthly summary mart rows.

    Columns: date_key, company_name, company_type, total_employee_cnt,
    total_asset, new_contract_cnt.
    """
    wide = company_measures(facts)
    keyed = F.col("date_key").isNotNull() & F.col("company_name").isNotNull()
    staff = F.array(*[F.struct(F.lit(s).alias("company_type"),
                               (F.col(f"{_slot(STAFF, s)}_rows") > 0).alias("present"),
                               F.col(_slot(STAFF, s)).alias("total_employee_cnt"),
                               F.when(keyed, F.col(_slot(ASSET, s))).alias("own_asset"),
                               F.when(keyed, F.col(_slot(CONTRACT, s))).alias("own_contract"))
                      for s in (C.LIFE, C.NONLIFE)])
    rows = wide.select("date_key", "company_name",
                       F.inline(F.filter(staff, lambda c: c["present"])),
                       _matches(ASSET, keyed).alias("assets"),
                       _matches(CONTRACT, keyed).alias("contracts"))
    if by_sector:
        return rows.select("date_key", "company_name", "company_type", "total_employee_cnt",
                           F.coalesce("own_asset", F.lit(0)).cast("bigint").alias("total_asset"),
                           F.coalesce("own_contract", F.lit(0)).cast("bigint").alias("new_contract_cnt"))
    # Row multiplication of the two left joins: staff x matched assets x matched contracts.
    rows = rows.select("date_key", "company_name", "company_type", "total_employee_cnt", "contracts",
                       F.inline(F.transform("assets", lambda a: F.struct(a["value"].alias("asset")))))
    rows = rows.select("date_key", "company_name", "company_type", "total_employee_cnt", "asset",
                       F.inline(F.transform("contracts", lambda c: F.struct(c["value"].alias("contract")))))
    return rows.select("date_key", "company_name", "company_type", "total_employee_cnt",
                       F.coalesce("asset", F.lit(0)).cast("bigint").alias("total_asset"),
                       F.coalesce("contract", F.lit(0)).cast("bigint").alias("new_contract_cnt"))


def asset_changes(facts: dict[str, DataFrame]) -> DataFrame:
    """Month-over-month change of each company's total assets, per sector.

    Rows: every (date_key, company_name, company_type) group of the finance
    facts with a non-null date key and name. previous_date_key and
    previous_total_asset come from the same company and sector's latest
    earlier date key (text order); change is the difference when both
    amounts exist, change_ratio the change over a non-zero previous amount.
    The window partitions the already aggregated rows (one per company and
    month), so a very large company adds only its months to a partition.
    """
    assets = total_assets(facts).where(F.col("date_key").isNotNull() & F.col("company_name").isNotNull())
    w = Window.partitionBy("company_name", "company_type").orderBy("date_key")
    prev_key = F.lag("date_key").over(w)
    prev = F.lag("total_asset").over(w)
    out = assets.select("date_key", "company_name", "company_type", "total_asset",
                        prev_key.alias("previous_date_key"), prev.alias("previous_total_asset"))
    change = F.col("total_asset") - F.col("previous_total_asset")
    return out.select("*", change.alias("change"),
                      F.when(F.col("previous_total_asset") != 0,
                             change.cast("double") / F.col("previous_total_asset").cast("double"))
                      .alias("change_ratio"))
