"""Reports and ids of loads, and figures straight from landed pages, as lazy plans.

``load_report`` says per (dataset, period) what a load does. Writing the rows is the
job of ``boheom.plans.warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.operators import loading as L
from boheom.operators import pages as P
from boheom.session import cut_lineage
from boheom.sources.landed import read_pages, read_table

LOADED, KEPT_OLD = "loaded", "kept_old"


def stored_company_facts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The company fact tables present in ``source_dir`` (the stored warehouse)."""
    return {t: read_table(spark, source_dir, t) for t in C.COMPANY_FACTS}


def load_report(walk: DataFrame, datasets: tuple[str, ...] | None = None) -> DataFrame:
    """(dataset, bas_ym, table_name, request_id, rows_loaded, status) per landed period."""
    table_of = F.create_map(*[x for d in C.DATASETS.values() for x in (F.lit(d.operation), F.lit(d.table))])
    reqs = P.requests(walk)
    eff = P.effective_requests(reqs)
    sized = eff.join(reqs.select(F.col("request_id").alias("effective_request_id"), "kept_items"),
                     "effective_request_id", "left")
    out = sized.select(
        "dataset", "bas_ym", table_of[F.col("dataset")].alias("table_name"),
        F.col("effective_request_id").alias("request_id"),
        F.coalesce("kept_items", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(F.col("effective_request_id").isNotNull(), F.lit(LOADED)).otherwise(F.lit(KEPT_OLD)).alias("status"))
    if datasets is not None:
        out = out.where(F.col("dataset").isin(list(datasets)))
    return out


def assign_surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """New row ids for every item to be loaded, continuing each table's sequence."""
    walk = P.materialized_walk(read_pages(spark, source_dir))
    starts = L.id_starts(spark, stored_company_facts(spark, source_dir))
    return L.surrogate_ids(read_pages(spark, source_dir), walk, starts)


def landed_rows(spark: SparkSession, source_dir: str, operations: tuple[str, ...]) -> list[DataFrame]:
    """For each dataset, the rows that a load of its landed pages writes. Its pages are parsed once."""
    specs = {op: C.DATASETS[op] for op in operations}
    typed = cut_lineage(L.typed_pages(read_pages(spark, source_dir).where(F.col("dataset").isin(list(specs))), specs))
    walk = cut_lineage(P.request_pages(typed.drop(*[spec.table for spec in specs.values()])))
    return [L.fact_rows(typed, spec, walk) for spec in specs.values()]


def auto_loss_ratio_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss ratio per month, insurance type, coverage and car type from the auto loads.

    Both loads are folded by one aggregation on the segment key (partial
    aggregation first), then the ratio is taken per segment.
    """
    seg = ["date_key", "ins_type", "coverage", "car_type"]
    contracts, losses = landed_rows(spark, source_dir, ("getContractInfo", "getLosCircumstance"))
    contract = contracts.select(
        *seg, F.col("elapsed_premium").alias("premium"), F.lit(None).cast("bigint").alias("loss"))
    loss = losses.select(
        *seg, F.lit(None).cast("bigint").alias("premium"), F.col("loss_amount").alias("loss"))
    rows = contract.unionByName(loss).dropna(subset=seg)
    agg = rows.groupBy(*seg).agg(
        F.coalesce(F.sum("premium"), F.lit(0)).cast("bigint").alias("elapsed_premium"),
        F.coalesce(F.sum("loss"), F.lit(0)).cast("bigint").alias("loss_amount"))
    return agg.select(*seg, "elapsed_premium", "loss_amount",
                      F.when(F.col("elapsed_premium") != 0,
                             F.col("loss_amount").cast("double") / F.col("elapsed_premium").cast("double"))
                      .alias("loss_ratio"))
