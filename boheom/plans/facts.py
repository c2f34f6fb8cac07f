"""Reports, checks and the mart over the stored company fact tables."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boheom.operators import dimensions as DIM
from boheom.operators import keys as K
from boheom.operators import mart as M
from boheom.operators import profile as PR
from boheom.operators import quality as Q
from boheom.session import cut_lineage, scratch_path
from boheom.sources.landed import read_facts, read_pages
from boheom.sources.warehouse import Warehouse

MART_INPUTS = ("fact_life_general", "fact_life_finance", "fact_life_business",
               "fact_nonlife_general", "fact_nonlife_finance", "fact_nonlife_business")


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows of the landed-page table and every company fact table."""
    tables = {"api_pages": read_pages(spark, source_dir), **read_facts(spark, source_dir)}
    return PR.row_counts(tables)


def duplicate_key_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated business key of every fact table, with its row count."""
    return Q.duplicate_key_groups(read_facts(spark, source_dir))


def check_required_columns(spark: SparkSession, source_dir: str, fail: bool = False) -> DataFrame:
    """Nulls per required column of every fact table. With ``fail``, any null ends the job with an error that names them."""
    report = Q.null_counts(read_facts(spark, source_dir))
    if fail:
        Q.enforce_nulls(report)
    return report


def check_duplicate_keys(spark: SparkSession, source_dir: str, fail: bool = False) -> DataFrame:
    """Repeated business keys per fact table. With ``fail``, any ends the job with an error that names their tables."""
    report = Q.duplicate_counts(read_facts(spark, source_dir))
    if fail:
        Q.enforce_duplicates(report)
    return report


def quality_gate(spark: SparkSession, source_dir: str, fail: bool = False) -> DataFrame:
    """Null check, then duplicate check, as one pass/fail/skipped report. With ``fail``, the first that fails ends the job."""
    facts = read_facts(spark, source_dir)
    if fail:
        Q.enforce_gate(facts)
    return Q.gate_report(Q.null_counts(facts), Q.duplicate_counts(facts))


def orphan_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact date keys with no day in the default calendar."""
    return Q.orphan_date_keys(read_facts(spark, source_dir), DIM.calendar(spark))


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated row ids of the page table and the fact tables."""
    tables = {"api_pages": (read_pages(spark, source_dir), "page_id")}
    tables.update({t: (df, "id") for t, df in read_facts(spark, source_dir).items()})
    return Q.primary_key_violations(tables)


def length_and_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values over their declared column limits."""
    return Q.length_violations(read_facts(spark, source_dir))


def first_and_last_rows(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k earliest and k latest rows of every fact table by date key."""
    return PR.first_and_last(read_facts(spark, source_dir), k)


def resolve_duplicate_keys(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the fact tables with only the latest revision of every business key, and return these rows as (table_name, id)."""
    wh = Warehouse(spark, root or scratch_path(spark, "deduplicated"))
    facts = read_facts(spark, source_dir)
    best = cut_lineage(K.resolve_duplicates(facts))

    def write(table: str) -> None:
        wh.replace(table, facts[table].join(best.where(F.col("table_name") == table), "id", "left_semi"))

    with ThreadPoolExecutor(len(facts)) as pool:
        list(pool.map(write, facts))
    return best


def company_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company names stored in several blank or Unicode forms."""
    return K.name_variants(read_facts(spark, source_dir))


def fact_date_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of every distinct fact date key."""
    return DIM.fact_date_attributes(read_facts(spark, source_dir))


def dataset_period_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and companies of every fact table for every date seen anywhere."""
    return PR.period_coverage(read_facts(spark, source_dir))


def company_reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a company is missing from a fact table though it reported before and after."""
    return PR.reporting_gaps(read_facts(spark, source_dir))


def approx_distinct_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct companies per fact table and date key (HLL sketch)."""
    return PR.approx_companies(read_facts(spark, source_dir))


def company_staff_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff and agents per company, date and sector."""
    return M.staff_totals(read_facts(spark, source_dir, ("fact_life_general", "fact_nonlife_general")))


def company_total_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total assets per company, date and sector."""
    return M.total_assets(read_facts(spark, source_dir, ("fact_life_finance", "fact_nonlife_finance")))


def company_new_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """New-contract figure per company, date and sector."""
    return M.new_contracts(read_facts(spark, source_dir, ("fact_life_business", "fact_nonlife_business")))


def refresh_monthly_summary_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly per-company summary mart rows."""
    return M.monthly_summary(read_facts(spark, source_dir, MART_INPUTS))


def monthly_summary_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart with sector added to the match."""
    return M.monthly_summary(read_facts(spark, source_dir, MART_INPUTS), by_sector=True)


def build_company_dimension(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Write the insurance-company dimension from the names the facts carry, and return it. Stored names keep their ids."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    wh.replace("dim_insurance_company", DIM.company_dimension(read_facts(spark, source_dir), run_ts, wh.read("dim_insurance_company")))
    return wh.read("dim_insurance_company")


def build_insurance_type_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The insurance-type dimension from the business facts' type names."""
    return DIM.insurance_type_dimension(read_facts(spark, source_dir))


def company_asset_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of each company's total assets, to spot jumps and restatements."""
    return M.asset_changes(read_facts(spark, source_dir, ("fact_life_finance", "fact_nonlife_finance")))
