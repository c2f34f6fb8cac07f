"""The paginated statistics API as a source: request plans and page fetching.

``request_plan`` turns (dataset, period) pairs into request parameters;
``StatisticsApiSource`` is a Python data source that fetches the pages of
many requests in parallel, one input partition per request. Paging within a
request is serial by definition (the total is only known from the pages), so
the parallelism is across requests. The access key is a reader option only:
it never appears in a column, a plan string or a log line.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import urllib.parse
import urllib.request
from dataclasses import dataclass
from itertools import count
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from boheom import catalog as C

log = logging.getLogger(__name__)

#: A page's id is its request's id times this, plus its number.
PAGES_OF_REQUEST = 1 << 20
#: Pages are stamped with Korean time, on which reporting periods depend.
KOREA = ZoneInfo("Asia/Seoul")
PAGE_SCHEMA = ("page_id bigint, request_id bigint, dataset string, bas_ym string, page_no int, "
               "num_of_rows int, fetched_at timestamp_ntz, payload string")


def request_plan(periods: DataFrame, datasets: dict[str, C.DatasetSpec] = C.DATASETS) -> DataFrame:
    """(dataset, bas_ym, param_name, param_value) for each planned request.

    Every request asks for numOfRows and resultType; then exactly one filter
    form: the dataset's period parameter when it has no response title, else
    the title and basYm. No access key and no page number appear.
    """
    titled = F.create_map(*[x for d in datasets.values() if d.title is not None
                            for x in (F.lit(d.operation), F.lit(d.title))])
    period_param = F.create_map(*[x for d in datasets.values()
                                  for x in (F.lit(d.operation), F.lit(d.period_param))])
    title = titled[F.col("dataset")]
    params = F.array(
        F.struct(F.lit("numOfRows").alias("k"), F.lit(str(C.PAGE_SIZE)).alias("v")),
        F.struct(F.lit("resultType").alias("k"), F.lit(C.RESULT_TYPE).alias("v")),
        F.struct(F.when(title.isNull(), period_param[F.col("dataset")]).otherwise(F.lit("title")).alias("k"),
                 F.when(title.isNull(), F.col("bas_ym")).otherwise(title).alias("v")),
        F.struct(F.lit("basYm").alias("k"), F.when(title.isNotNull(), F.col("bas_ym")).alias("v")),
    )
    return periods.select("dataset", "bas_ym").distinct() \
        .select("dataset", "bas_ym", F.inline(params)) \
        .where(F.col("v").isNotNull()) \
        .select("dataset", "bas_ym", F.col("k").alias("param_name"), F.col("v").alias("param_value"))


@dataclass
class RequestPartition(InputPartition):
    request_id: int
    dataset: str
    bas_ym: str
    params: dict


def http_get(url: str, timeout: float) -> str:
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.read().decode("utf-8")


def page_size(payload: str, title: str | None) -> tuple[int, int]:
    """Items that a page holds and items that it announces for the whole request; (0, 0) if it can't be read."""
    try:
        match json.loads(payload):
            case {"response": {"body": {"tableList": list(tables)}}}:
                wanted = next((t for t in tables if title in (None, t.get("title"))), None)
            case _:
                return 0, 0
        match wanted:
            case {"items": {"item": list(rows)}}:
                return len(rows), int(wanted.get("totalCount") or 0)
            case {"items": {"item": {}}}:
                return 1, int(wanted.get("totalCount") or 0)
    except (ValueError, TypeError, AttributeError):
        pass
    return 0, 0


def service_of(dataset: str) -> str:
    """The API service that offers a dataset."""
    if dataset in C.AUTO_DATASETS:
        return "GetFPAtmbInsujoinInfoService"
    return "GetLifeInsuCompInfoService" if dataset in C.LIFE_DATASETS else "GetNonlInsuCompInfoService"


class StatisticsApiReader(DataSourceReader):
    def __init__(self, options: dict, plan: list[dict]):
        self.options = options
        self.plan = plan

    def partitions(self):
        return [RequestPartition(i, p["dataset"], p["bas_ym"], p["params"]) for i, p in enumerate(self.plan)]

    def read(self, partition: RequestPartition):
        base = self.options["endpoint"].rstrip("/")
        key = self.options.get("api_secret", "")
        timeout = float(self.options.get("timeout", "30"))
        first_id = int(self.options.get("first_request_id", "1"))
        spec = C.DATASETS[partition.dataset]
        landed = 0
        for page in count(1):
            if base.startswith("file:"):
                # Recorded responses laid out as <endpoint>/<dataset>/<period>/<page>.json
                url = f"{base}/{partition.dataset}/{partition.bas_ym}/{page}.json"
            else:
                query = urllib.parse.urlencode({"serviceKey": key, "pageNo": page, **partition.params})
                url = f"{base}/{service_of(partition.dataset)}/{partition.dataset}?{query}"
            try:
                payload = http_get(url, timeout)
            except OSError as error:  # the request stays incomplete; the others go on
                log.warning("page %d of %s for %s could not be fetched: %s", page, partition.dataset, partition.bas_ym, type(error).__name__)
                return
            fetched = dt.datetime.now(KOREA).replace(tzinfo=None)
            request = first_id + partition.request_id
            yield (request * PAGES_OF_REQUEST + page, request, partition.dataset, partition.bas_ym, page,
                   int(partition.params.get("numOfRows", C.PAGE_SIZE)), fetched, payload)
            items, announced = page_size(payload, spec.title)
            landed += items
            if not items or landed >= announced:
                return
            time.sleep(float(self.options.get("pause", "0")))


class StatisticsApiSource(DataSource):
    """``spark.read.format("statistics_api")``: raw pages of planned requests.

    Options: ``endpoint`` (base URL; service and dataset are appended; a
    ``file:`` URL reads recorded responses from ``<dataset>/<period>/<page>.json``),
    ``api_secret`` (the access key; Spark redacts options named like secrets in plans), ``plan`` (JSON list of {dataset, bas_ym, params}),
    ``timeout`` seconds, ``pause`` between pages, ``first_request_id``.
    """

    @classmethod
    def name(cls):
        return "statistics_api"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return StatisticsApiReader(dict(self.options), json.loads(self.options["plan"]))


def plan_as_json(plan: DataFrame) -> str:
    """The request plan collected as the source's ``plan`` option.

    The plan has one row per parameter of each (dataset, period) request;
    datasets and periods are fixed sets, so the plan stays small.
    """
    grouped = plan.groupBy("dataset", "bas_ym").agg(
        F.map_from_entries(F.collect_list(F.struct("param_name", "param_value"))).alias("params"))
    return json.dumps([{"dataset": r.dataset, "bas_ym": r.bas_ym, "params": dict(r.params)}
                       for r in grouped.orderBy("dataset", "bas_ym").collect()])


def fetch_pages(spark, plan: DataFrame, endpoint: str, service_key: str, **options) -> DataFrame:
    """Fetch every page of every planned request in parallel (one task per request)."""
    spark.dataSource.register(StatisticsApiSource)
    reader = spark.read.format("statistics_api").option("endpoint", endpoint) \
        .option("api_secret", service_key).option("plan", plan_as_json(plan))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
