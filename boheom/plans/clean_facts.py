"""Publishing clean fact tables, and figures that must not count a row twice."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.functions import dates as D
from boheom.operators import cleaning
from boheom.operators.facts import union_all
from boheom.plans.warehouse import LOADS_AT_ONCE
from boheom.session import scratch_path
from boheom.sources.landed import read_facts
from boheom.sources.warehouse import Warehouse

SOLVENCY_RATIO = "지급여력비율"
#: A number as published: commas are dropped first, blanks and one per cent sign may follow it.
PERCENTAGE = r"^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*%?\s*$"


def publish_clean_facts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the company facts that pass all rules to the warehouse, and the others aside; returns every row's outcome."""
    wh = Warehouse(spark, root or scratch_path(spark, "clean-warehouse"))
    base = scratch_path(spark, "judged-facts")

    def publish(table: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{base}/{table}")
        judged = spark.read.schema(rows.schema).parquet(f"{base}/{table}")
        good = F.col("outcome") == cleaning.PUBLISHED
        wh.replace(table, judged.where(good))
        judged.where(~good).write.mode("overwrite").parquet(f"{wh.root}/_rejected/{table}")
        return judged.select(F.lit(table).alias("table_name"), "id", "company_name", "outcome")

    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        return union_all(list(pool.map(lambda item: publish(*item), cleaning.judge_rows(read_facts(spark, source_dir)).items())))


def company_market_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each insurer's total assets, and its share and rank in its sector, for every reporting date."""
    facts = cleaning.published(read_facts(spark, source_dir, ("fact_life_finance", "fact_nonlife_finance")))
    totals = union_all([df.where((F.col("account_name") == C.TOTAL_ASSETS_ACCOUNT) & F.col("amount").isNotNull())
                        .select("date_key", F.lit(C.sector_of(t)).alias("company_type"), "company_name", "amount") for t, df in facts.items()]) \
        .groupBy("date_key", "company_type", "company_name").agg(F.max("amount").alias("total_asset"))
    sector = Window.partitionBy("date_key", "company_type")
    everything = F.sum(F.col("total_asset").cast("decimal(38,0)")).over(sector)
    return totals.select("*", F.when(everything != 0, F.col("total_asset").cast("double") / everything.cast("double")).alias("share"),
                         F.rank().over(sector.orderBy(F.desc("total_asset"))).alias("asset_rank"))


def sector_asset_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly growth of each sector's total assets over the insurers that reported in both years."""
    month = D.key_to_date(F.col("date_key"))
    totals = company_market_shares(spark, source_dir).select("date_key", "company_type", "company_name", "total_asset", month.alias("day")) \
        .where(F.col("day") == F.last_day("day"))
    earlier = totals.select("company_type", "company_name", F.last_day(F.add_months("day", 12)).alias("day"), F.col("total_asset").alias("before"))
    pairs = totals.join(earlier, ["company_type", "company_name", "day"]).groupBy("date_key", "company_type").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("total_asset").alias("total_asset"), F.sum("before").alias("year_ago_asset"))
    change = (F.col("total_asset") - F.col("year_ago_asset")).cast("double") / F.col("year_ago_asset").cast("double")
    return pairs.withColumn("growth", F.when(F.col("year_ago_asset") != 0, change))


def insurer_solvency_watch(spark: SparkSession, source_dir: str, minimum: float = 100.0) -> DataFrame:
    """Each insurer's solvency ratio in per cent, the one before it, and whether it is under ``minimum``.

    Zeros are left out, since loads store them for blanks. Of several figures the smallest counts.
    """
    facts = cleaning.published(read_facts(spark, source_dir, ("fact_life_kpi", "fact_nonlife_kpi")))
    number = F.regexp_extract(F.translate("kpi_value", ",", ""), PERCENTAGE, 1).try_cast("double")
    figures = {"fact_life_kpi": F.col("kpi_amount").cast("double"), "fact_nonlife_kpi": number}
    ratios = union_all([df.where(F.col("kpi_name") == SOLVENCY_RATIO)
                        .select("date_key", F.lit(C.sector_of(t)).alias("company_type"), "company_name", figures[t].alias("figure")) for t, df in facts.items()])
    usable = (F.col("figure") != 0) & (F.abs("figure") < float("inf"))
    ratios = ratios.where(usable).groupBy("date_key", "company_type", "company_name").agg(F.min("figure").alias("solvency_ratio"))
    history = Window.partitionBy("company_type", "company_name").orderBy("date_key")
    return ratios.select("*", F.lag("solvency_ratio").over(history).alias("previous_ratio"), (F.col("solvency_ratio") < minimum).alias("below_minimum"))
