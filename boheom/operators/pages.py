"""Landed API response pages: decoding, table selection, paging and request choice.

A landed page row is ``(page_id, request_id, dataset, bas_ym, page_no,
num_of_rows, fetched_at, payload)``. The serial fetch loop of a paginated API
("read page 1, then 2, … until the running item count reaches the announced
total or a page comes back empty") is restated as a rule over landed pages:

* every payload is parsed once into a small page-level row (``page_facts``);
* the walk over page numbers runs as window functions over those small rows,
  partitioned by request (``request_pages``), so payloads never shuffle;
* per dataset and period, the latest valid request is the effective one.

Items are exploded per page (``page_items``) only where needed; they keep the
page id and their 0-based position so every item has a stable identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.functions import json as J
from boheom.functions import numbers as N
from boheom.session import cut_lineage

PAGE_COLUMNS = ["page_id", "request_id", "dataset", "bas_ym", "page_no", "fetched_at"]

# Page problems in the order they are checked on each page.
BAD_JSON, NO_BODY, NO_TITLE, BAD_ITEMS, BAD_VALUE, INCOMPLETE = (
    "bad_json", "no_body", "no_title", "bad_items", "bad_value", "incomplete")
FAILED, COMPLETE = "failed", "complete"


def title_lookup(datasets: dict[str, C.DatasetSpec] | None = None) -> Column:
    """Map of dataset -> response table title, for datasets that ask for one."""
    datasets = datasets or C.DATASETS
    pairs = [x for d in datasets.values() if d.title is not None
             for x in (F.lit(d.operation), F.lit(d.title))]
    if not pairs:
        return F.lit(None).cast("map<string,string>")
    return F.create_map(*pairs)


def parsed_pages(pages: DataFrame, datasets: dict[str, C.DatasetSpec] | None = None) -> DataFrame:
    """Page rows with the selected response table's items as array<variant>.

    Adds ``doc``, ``ok``, ``result_code``, ``table_count``, ``table_index``,
    ``available_titles``, ``total_count``, ``items_state`` ('object',
    'missing' or 'bad'; NULL without a selected table) and ``item_arr``.
    Each step is its own projection so the parse is evaluated once.
    """
    datasets = datasets or C.DATASETS
    df = pages.select(*PAGE_COLUMNS, J.parse(F.col("payload")).alias("doc"))
    df = df.withColumn("body", J.get(F.col("doc"), "$.response.body"))
    df = df.select(
        "*",
        J.is_object(F.col("body")).alias("ok"),
        J.get(F.col("doc"), "$.response.header.resultCode", "string").alias("result_code"),
        J.get(F.col("body"), "$.tableList", "array<variant>").alias("tables"),
    )
    wanted = title_lookup(datasets)[F.col("dataset")]
    titles = F.transform("tables", lambda t: F.coalesce(J.get(t, "$.title", "string"), F.lit("")))
    df = df.select(
        *[c for c in df.columns if c not in ("body", "doc")],
        F.col("doc").isNotNull().alias("doc_ok"),
        F.when(F.col("ok"), F.coalesce(F.size("tables"), F.lit(0))).alias("table_count"),
        F.when(F.col("ok"), F.coalesce(F.array_join(titles, ", "), F.lit(""))).alias("available_titles"),
        F.when(~F.col("ok") | F.col("tables").isNull(), F.lit(None))
        .when(wanted.isNull(), F.when(F.size("tables") > 0, F.lit(0)))
        .when(F.array_position(titles, wanted) > 0, (F.array_position(titles, wanted) - 1).cast("int"))
        .alias("table_index"),
    )
    df = df.withColumn("sel", F.element_at("tables", F.col("table_index") + 1)).drop("tables")
    df = df.withColumn("items_v", J.get(F.col("sel"), "$.items"))
    items_state = (F.when(F.col("sel").isNull(), F.lit(None))
                   .when(F.col("items_v").isNull(), F.lit("missing"))
                   .when(J.is_object(F.col("items_v")), F.lit("object"))
                   .otherwise(F.lit("bad")))
    df = df.select(
        *[c for c in df.columns if c != "items_v"],
        F.coalesce(J.get(F.col("sel"), "$.totalCount", "bigint"), F.lit(0)).alias("total_count"),
        items_state.alias("items_state"),
        J.get(F.col("items_v"), "$.item").alias("item_v"),
    )
    # An item that is there but holds no rows, such as null or "", is a fault and not an empty page.
    unusable = F.col("item_v").isNotNull() & J.as_array(F.col("item_v")).isNull() & ~J.is_object(F.col("item_v"))
    df = df.withColumn("items_state", F.when((F.col("items_state") == "object") & unusable, F.lit("bad"))
                       .otherwise(F.col("items_state")))
    empty = F.array().cast("array<variant>")
    item_arr = (F.when(F.col("items_state") != "object", empty)
                .otherwise(F.coalesce(J.as_array(F.col("item_v")),
                                      F.when(J.is_object(F.col("item_v")), F.array(F.col("item_v"))),
                                      empty)))
    return df.select(*[c for c in df.columns if c not in ("sel", "item_v")], item_arr.alias("item_arr"))


def field_lookup(datasets: dict[str, C.DatasetSpec], *kinds: str) -> Column:
    """array of the dataset's source fields of the given kinds (empty for none)."""
    pairs = [x for op, spec in datasets.items()
             for x in (F.lit(op), F.array(*[F.lit(f) for f in spec.sources_of(*kinds)]).cast("array<string>"))]
    return F.coalesce(F.create_map(*pairs)[F.col("dataset")], F.array().cast("array<string>"))


def _bad_value_any(datasets: dict[str, C.DatasetSpec]) -> Column:
    """True when any item of ``item_arr`` has an integer or ratio field that fails to convert.

    One expression for every dataset: each item becomes a map once, and the
    dataset's field names come from a lookup, keeping generated code small.
    """
    int_fields = field_lookup(datasets, C.INT)
    ratio_fields = field_lookup(datasets, C.RATIO)
    maps = F.transform("item_arr", lambda x: J.get(x, "$", "map<string,variant>"))
    return F.coalesce(F.exists(maps, lambda m: (
        F.exists(int_fields, lambda f: ~N.clean_int(m[f])["ok"])
        | F.exists(ratio_fields, lambda f: ~N.clean_ratio(m[f])["ok"]))), F.lit(False))


def page_facts(pages: DataFrame, datasets: dict[str, C.DatasetSpec] | None = None) -> DataFrame:
    """One small row per landed page: validity, selected table and item count.

    ``problem`` is the first problem on the page in check order (bad_json,
    no_body, no_title, bad_items, bad_value) or NULL. ``bad_value`` is true
    when any item of the selected table has a field that does not convert.
    """
    datasets = datasets or C.DATASETS
    # The item check is computed once into its own column: Spark does not
    # merge repeated lambda expressions, and ``problem`` reads it again.
    p = parsed_pages(pages, datasets).withColumn("bad_value", _bad_value_any(datasets))
    return with_problem(p)


def with_problem(parsed: DataFrame, *extra: str) -> DataFrame:
    """The page-level columns of parsed pages with their first ``problem``, and ``extra`` ones."""
    p = parsed.select(*PAGE_COLUMNS, "doc_ok", "ok", "result_code", "table_count", "table_index",
                      "available_titles", "total_count", "items_state", F.size("item_arr").alias("item_count"),
                      "bad_value", *extra)
    problem = (F.when(~F.col("doc_ok"), F.lit(BAD_JSON))
               .when(~F.col("ok"), F.lit(NO_BODY))
               .when(F.col("table_index").isNull(), F.lit(NO_TITLE))
               .when(F.col("items_state") == "bad", F.lit(BAD_ITEMS))
               .when(F.col("bad_value"), F.lit(BAD_VALUE)))
    return p.select(*[c for c in p.columns if c != "doc_ok" and c not in extra], problem.alias("problem"), *extra)


def page_items(pages: DataFrame, datasets: dict[str, C.DatasetSpec] | None = None) -> DataFrame:
    """One row per item of each page's selected table: page columns, item_pos, item (VARIANT).

    An array gives its elements in order, a lone object one item; pages with
    no selected table or with unusable items give none.
    """
    p = parsed_pages(pages, datasets)
    # inline over a transformed array evaluates the item array once per page;
    # posexplode over the same computed array re-derives it per element.
    numbered = F.transform("item_arr", lambda x, i: F.struct(i.cast("int").alias("item_pos"), x.alias("item")))
    return p.select(*PAGE_COLUMNS, F.inline(numbered))


PAGE_BLOCK = 512  # page numbers per block of the walk's prefix sums


def request_pages(facts: DataFrame, block: int = PAGE_BLOCK) -> DataFrame:
    """The paging walk: one row per (request, page number) with request outcome.

    A repeated page number keeps its earliest fetch (then smallest page_id).
    Walking page numbers 1, 2, …, each page adds its item count; the stop
    page is the first page with no items or whose running total reaches its
    announced total. A bad page up to the stop makes the request 'failed'; a
    missing page number before the stop makes it 'incomplete'; otherwise it
    is 'complete'. A complete request whose kept items all convert is valid.

    The walk is a blocked prefix sum, so even a request with a huge share of
    all pages is spread over many tasks: pages are numbered and summed within
    blocks of ``block`` page numbers, block offsets come from a window over
    per-block totals, and every request outcome is one aggregate with a
    map-side partial step. Only small page-level rows take part.
    """
    f = facts.where(F.col("page_no") >= 1) \
        .withColumn("block", F.floor((F.col("page_no") - 1) / block))
    # One exchange of page-level rows by (request, block) serves the page
    # dedup, the block sizes, the join with block offsets and the in-block
    # window; a huge request still spreads over its blocks.
    f = f.repartition("request_id", "block")
    rest = [c for c in f.columns if c not in ("request_id", "block", "page_no", "fetched_at", "page_id")]
    first = F.min(F.struct("fetched_at", "page_id", *rest)).alias("p")
    chosen = f.groupBy("request_id", "block", "page_no").agg(first, F.min("fetched_at").alias("first_fetch")) \
        .select("request_id", "block", "page_no", "p.*", "first_fetch")

    sizes = chosen.groupBy("request_id", "block").agg(F.count(F.lit(1)).alias("_pages"),
                                                     F.sum("item_count").alias("_items"))
    before = Window.partitionBy("request_id").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("request_id", "block",
                           F.coalesce(F.sum("_pages").over(before), F.lit(0)).alias("pages_before"),
                           F.coalesce(F.sum("_items").over(before), F.lit(0)).alias("items_before"))
    inside = Window.partitionBy("request_id", "block").orderBy("page_no")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pages = chosen.join(offsets, ["request_id", "block"]).select(
        *[c for c in chosen.columns if c != "block"],
        (F.col("pages_before") + F.row_number().over(inside)).alias("rn"),
        (F.col("items_before") + F.sum("item_count").over(running)).alias("run_total"))

    bad = F.col("problem").isin(BAD_JSON, NO_BODY, NO_TITLE, BAD_ITEMS)
    contiguous = F.col("page_no") == F.col("rn")
    terminal = contiguous & (bad | (F.col("item_count") == 0) | (F.col("run_total") >= F.col("total_count")))
    outcome = pages.groupBy("request_id").agg(
        F.min("first_fetch").alias("request_time"),
        F.min(F.when(terminal, F.struct("page_no", bad.alias("bad"), "run_total"))).alias("_stop"),
        F.min(F.when(contiguous & F.col("problem").isNotNull(), F.struct("page_no", "problem")))
        .alias("_problem"),
        F.count(F.when(contiguous, 1)).alias("_contiguous"))
    stop, prob = F.col("_stop"), F.col("_problem")
    reached_problem = prob.isNotNull() & (stop.isNull() | (prob["page_no"] <= stop["page_no"]))
    status = (F.when(stop["bad"], F.lit(FAILED))
              .when(stop.isNull(), F.lit(INCOMPLETE)).otherwise(F.lit(COMPLETE)))
    outcome = outcome.select(
        "request_id", "request_time", status.alias("status"),
        F.when(status == COMPLETE, stop["page_no"]).cast("int").alias("stop_page"),
        F.when(status == COMPLETE, stop["run_total"]).cast("bigint").alias("kept_items"),
        ((status == COMPLETE) & ~reached_problem).alias("valid"),
        F.when(reached_problem, prob["problem"]).otherwise(F.lit(INCOMPLETE)).alias("reason"),
        F.when(reached_problem, prob["page_no"]).otherwise(F.col("_contiguous") + 1).cast("int")
        .alias("reason_page"),
        stop["page_no"].alias("_stop_raw"))
    # One outcome row per request joins its pages; a request with a huge
    # share of pages is a skewed key that AQE's skew-join handling splits.
    walk = pages.join(outcome, "request_id")
    reached = (F.col("page_no") == F.col("rn")) & (
        F.col("_stop_raw").isNull() | (F.col("page_no") <= F.col("_stop_raw")))
    return walk.select(
        *PAGE_COLUMNS, "problem", "total_count", "item_count", "bad_value", "rn", "run_total",
        (F.col("run_total") - F.col("item_count")).alias("page_offset"),
        reached.alias("reached"), "request_time", "status", "stop_page", "kept_items", "valid",
        "reason", "reason_page")


def materialized_walk(pages: DataFrame, datasets: dict[str, C.DatasetSpec] | None = None) -> DataFrame:
    """The paging walk, cut from its lineage in the shared checkpoint folder.

    The page facts are materialised first (every payload is parsed exactly
    once), then the walk over those small rows; jobs that read the walk in
    several branches then re-parse nothing. Both hold one small row per page.
    """
    facts = cut_lineage(page_facts(pages, datasets))
    return cut_lineage(request_pages(facts))


def requests(walk: DataFrame) -> DataFrame:
    """One row per request with its outcome (from ``request_pages``)."""
    return walk.where(F.col("rn") == 1).select(
        "request_id", "dataset", "bas_ym", "status", "stop_page", "kept_items", "valid",
        "request_time", "reason", "reason_page")


def effective_requests(reqs: DataFrame) -> DataFrame:
    """Per (dataset, bas_ym): request counts and the latest valid request.

    Latest means the latest request time (its earliest page fetch), ties to
    the larger request_id. A later failed fetch never displaces a valid one.
    """
    best = F.max(F.when(F.col("valid"), F.struct("request_time", "request_id")))
    return reqs.groupBy("dataset", "bas_ym").agg(
        best["request_id"].alias("effective_request_id"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_requests"),
    )


def kept_pages(walk: DataFrame) -> DataFrame:
    """Pages of complete requests up to the stop page (one per page number)."""
    return walk.where((F.col("status") == COMPLETE) & (F.col("page_no") <= F.col("stop_page"))) \
        .select("page_id", "request_id", "dataset", "bas_ym", "page_no", "page_offset", "item_count")


def effective_pages(walk: DataFrame) -> DataFrame:
    """Kept pages of each (dataset, bas_ym)'s effective request."""
    eff = effective_requests(requests(walk)).where(F.col("effective_request_id").isNotNull()) \
        .select(F.col("effective_request_id").alias("request_id"))
    return kept_pages(walk).join(eff, "request_id", "left_semi")


def quarantine(walk: DataFrame) -> DataFrame:
    """Requests a load must not use, with the first problem met and its page."""
    return requests(walk).where(~F.col("valid")).select(
        "request_id", "dataset", "bas_ym", "reason", F.col("reason_page").alias("page_no"))


def reconcile(walk: DataFrame) -> DataFrame:
    """Announced, kept and landed item counts of every effective request."""
    eff = effective_requests(requests(walk)).where(F.col("effective_request_id").isNotNull()) \
        .select("dataset", "bas_ym", F.col("effective_request_id").alias("request_id"))
    per_req = walk.groupBy("request_id").agg(
        F.max(F.when(F.col("page_no") == 1, F.col("total_count"))).alias("announced"),
        F.max("kept_items").alias("kept"),
        F.sum("item_count").alias("landed"),
        F.count(F.when(F.col("page_no") > F.col("stop_page"), 1)).cast("int").alias("extra_pages"),
    )
    return eff.join(per_req, "request_id", "left").select(
        "dataset", "bas_ym", "request_id",
        F.coalesce("announced", F.lit(0)).cast("bigint").alias("announced"),
        F.col("kept").cast("bigint").alias("kept"),
        F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
        F.coalesce("extra_pages", F.lit(0)).alias("extra_pages"))


def items_of(pages: DataFrame, chosen: DataFrame, project=None,
             datasets: dict[str, C.DatasetSpec] | None = None) -> DataFrame:
    """Items of the chosen pages (rows of ``kept_pages`` or ``effective_pages``).

    ``project`` narrows the exploded items (it must keep page_id and
    item_pos) before the join, so only narrow item rows, never payloads,
    reach the exchange; under AQE a small chosen side becomes a broadcast.
    """
    items = page_items(pages, datasets)
    if project is not None:
        items = project(items)
    extra = [c for c in chosen.columns if c not in items.columns or c == "page_id"]
    return items.join(chosen.select(*extra), "page_id", "inner")
