"""Linking vectors that point almost the same way, by spherical caps.

Filters are directions spread over the sphere. Each is a product code: a vector's
coordinates fall into blocks, each block has a few random directions, and one
direction of each block makes a filter. So a vector is tested against all filters
by a few small products (Becker et al., 2016).

A vector lives at the filter that it is closest to, and also visits the filters
that it is almost as close to. If two vectors are near each other but live at
different filters, one of them is near the border between the two and visits the
other's filter. There they are compared in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boheom.llm.components import connected_components
from boheom.llm.storage import limit_batches, small_side, stored

LEAST_COSINE = 0.98
BLOCKS = 2
#: Filters are so many that about this number of vectors of one label live at each.
VECTORS_PER_FILTER = 1_000
LEAST_DIRECTIONS = 4
#: Vectors of a crowded filter are compared in slices of about so many.
SLICE_ROWS = 4_096
#: How far into another filter's side of the border a near vector may lie, in standard deviations
#: of a random difference. At five, chance loses fewer than one in a million links at the least cosine.
BORDER_DEVIATIONS = 5.0


def filter_code(dimensions: int, directions: int) -> list[np.ndarray]:
    """For each block of coordinates, ``directions`` random unit vectors, at right angles as far as there is room."""
    draw = np.random.default_rng(dimensions)
    code = []
    for width in (len(part) for part in np.array_split(np.arange(dimensions), min(BLOCKS, dimensions))):
        bases = [np.linalg.qr(draw.normal(size=(width, width)))[0] for _ in range(-(-directions // width))]
        code.append(np.concatenate(bases)[:directions])
    return code


def near_filters(vectors: np.ndarray, directions: int, least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The filter that each unit vector lives at, and the filters that it lives at or visits, as rows and filters.

    The lists grow block by block and keep only choices that may still end near the border.
    """
    count, dimensions = vectors.shape
    # Near vectors differ by at most this length, so one of them is within half of it of the border.
    reach = math.sqrt(2 - 2 * least_cosine) / 2 * min(1.0, BORDER_DEVIATIONS / math.sqrt(dimensions))
    blocks = filter_code(dimensions, directions)
    home, start = np.zeros(count, np.int64), 0
    rows, filters, behind, apart = np.arange(count), np.zeros(count, np.int64), np.zeros(count), np.zeros(count)
    for left, block in zip(range(len(blocks))[::-1], blocks):
        score = vectors[:, start:start + block.shape[1]] @ block.T
        start += block.shape[1]
        best = score.argmax(1)
        home = home * directions + best
        loss = score[np.arange(count), best][:, None] - score
        owner, choice = np.nonzero(loss <= 2 * reach * math.sqrt(len(blocks)))
        first, last = np.searchsorted(owner, rows), np.searchsorted(owner, rows, "right")
        source = np.repeat(np.arange(len(rows)), last - first)
        option = np.arange(len(source)) + np.repeat(first - np.cumsum(last - first) + last - first, last - first)
        rows, choice = rows[source], choice[option]
        filters = filters[source] * directions + choice
        behind = behind[source] + loss[rows, choice]
        apart = apart[source] + np.maximum(2 - 2 * block @ block.T, 0)[best[rows], choice]
        near = (behind <= reach * np.sqrt(apart + 4 * left)) | (filters == home[rows])
        rows, filters, behind, apart = rows[near], filters[near], behind[near], apart[near]
    return home, rows, filters


def unit_vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """Lists of ``dimensions`` finite numbers, not all zero, as unit vectors in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    values = values / np.abs(values).max(1)[:, None]
    return values / np.linalg.norm(values, axis=1)[:, None]


def at_filters(nodes: DataFrame, directions: int, least_cosine: float, columns: list[str]) -> DataFrame:
    """A row for each filter that a vector lives at or visits, with ``columns`` of ``nodes``, its ``home`` and all its ``filters``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["dimensions"].to_numpy()
            for dimensions in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == dimensions))
                home, rows, filters = near_filters(unit_vectors(part["vector"], dimensions), directions, least_cosine)
                order = np.argsort(rows, kind="stable")
                rows, filters = rows[order], filters[order]
                ends = np.searchsorted(rows, np.arange(len(home) + 1)).astype(np.int32)
                lists, taken = pa.ListArray.from_arrays(ends, pa.array(filters)), pa.array(rows)
                yield pa.RecordBatch.from_arrays([*[part[c].take(taken) for c in columns], pa.array(filters), pa.array(home[rows]), lists.take(taken)],
                                                 [*columns, "filter", "home", "filters"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.select(columns).schema)
    return nodes.mapInArrow(decode, f"{kinds}, filter bigint, home bigint, filters array<bigint>")


def compare_at_filter(rows: pa.Table, least_cosine: float) -> pa.Table:
    """Links between vectors at one filter: ``id``, ``links`` (others linked here) and ``other`` (one that it is connected with).

    Only pairs with a vector that lives here are compared. If both could be
    compared at each other's filter, they are at the smaller one.
    """
    rows = rows.combine_chunks()
    repeated = len(set(rows["id"].to_pylist())) < len(rows)
    if repeated:  # equal rows are one
        rows = rows.take(list({(row["id"], *row["vector"]): i for i, row in enumerate(rows.select(["id", "vector"]).to_pylist())}.values())).combine_chunks()
    here, column = rows["filter"][0].as_py(), lambda name: rows[name].to_numpy()
    ids, copies, home, part = column("id"), column("copies"), column("home"), column("slice")
    vectors = unit_vectors(rows["vector"].chunk(0), rows["dimensions"][0].as_py())
    lives = np.flatnonzero(home == here)
    linked = np.zeros((len(lives), len(ids)), bool)
    for start in range(0, len(lives), 256):
        some = lives[start:start + 256]
        linked[start:start + 256] = vectors[some] @ vectors.T >= least_cosine
    linked[np.arange(len(lives)), lives] = False
    if repeated:
        linked &= ids[lives][:, None] != ids[None, :]
    if rows["low"][0] != rows["high"][0]:
        linked &= part[lives][:, None] != part[None, :]
    lists = rows["filters"].chunk(0)
    owner, visited = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
    for other in np.unique(home[home < here]).tolist():
        there = np.isin(lives, owner[visited == other])
        linked[np.ix_(there, home == other)] = False
    links = np.zeros(len(ids), np.int64)
    links[lives] = linked @ copies
    visits = np.flatnonzero(home != here)
    links[visits] = copies[lives] @ linked[:, visits]
    # Vectors that live here are connected through their first one; visitors with the first of each group that they are near.
    ends, firsts, group = [], [], np.full(len(lives), -1)
    among = linked[:, lives]
    for first in np.flatnonzero(linked.any(1)):
        if group[first] < 0:
            group[first], edge = first, np.array([first])
            while len(edge):
                edge = np.flatnonzero(among[edge].any(0) & (group < 0))
                group[edge] = first
            members = group == first
            ends += [lives[members], visits[linked[members][:, visits].any(0)]]
            firsts += [np.full(len(e), lives[first]) for e in ends[-2:]]
    counted = np.flatnonzero(links)
    ends, firsts = np.concatenate([counted[:0], *ends]), np.concatenate([counted[:0], *firsts])
    return pa.table({"id": ids[np.concatenate([counted, ends])], "links": np.concatenate([links[counted], np.zeros(len(ends), np.int64)]),
                     "other": ids[np.concatenate([counted, firsts])]})


def link_vectors(nodes: DataFrame, least_cosine: float) -> DataFrame:
    """``id``, ``links`` and ``other`` rows for all links between ``nodes`` (``id``, ``label``, ``dimensions``, ``vector``, ``copies``)."""
    most = nodes.groupBy("label", "dimensions").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    directions = max(LEAST_DIRECTIONS, math.ceil((most / VECTORS_PER_FILTER) ** (1 / BLOCKS)))
    place = ["label", "dimensions", "filter"]
    crowded = at_filters(nodes, directions, least_cosine, ["label", "dimensions"]).groupBy(place).agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") > SLICE_ROWS).select(*place, F.ceil(F.col("n") / SLICE_ROWS).cast("int").alias("slices"))
    rows = at_filters(nodes, directions, least_cosine, ["id", "label", "dimensions", "vector", "copies"]) \
        .join(small_side(stored(crowded, "crowded-filters")), place, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    # Each two slices of a crowded filter meet in a task of their own.
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))) \
        .withColumns({"low": F.least("slice", "with"), "high": F.greatest("slice", "with")}).drop("slices", "with")
    return rows.groupBy(*place, "low", "high").applyInArrow(lambda table: compare_at_filter(table, least_cosine), "id bigint, links bigint, other bigint")


def near_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Per vector: ``n_links`` (others that it is linked with), ``component_id`` (the
    smallest key it reaches over links, itself included) and ``kept`` (it has that key).

    Two vectors are linked if their labels are equal and their cosine is at least
    ``least_cosine``. Vectors of different lengths, without a label, of zeros only,
    or with a null, infinite or undefined number in them are linked with nothing.
    Rows without a key are left out. Equal rows count as one; other rows that share
    a key each have the links of all of them.
    """
    limit_batches(table.sparkSession)
    own = table.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")).where(F.col("id").isNotNull())
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.coalesce(usable, F.lit(False))
    # Equal vectors are compared once, whatever their number.
    digests = own.where(usable).select("id", F.struct("label", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias("digest")).distinct()
    copied = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = stored(digests.join(copied, "digest").select("id", "first", "copies").dropDuplicates(["id"]), "equal-vectors")
    nodes = own.where(usable).join(small_side(copies), "id", "left").where("first is null or first = id") \
        .select("id", "label", F.size("vector").alias("dimensions"), "vector", F.coalesce("copies", F.lit(1)).alias("copies"))
    found = stored(link_vectors(nodes, least_cosine), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    members = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    node = F.coalesce("first", "id")
    known = own.select("id").join(copies, "id", "left").select("id", node.alias("node"), (F.coalesce("copies", F.lit(1)) - 1).alias("equals"))
    component = F.coalesce("component", "node")
    return known.join(links.withColumnRenamed("id", "node"), "node", "left").join(members.withColumnRenamed("id", "node"), "node", "left") \
        .select(F.col("id").alias(key), (F.coalesce("links", F.lit(0)) + F.col("equals")).alias("n_links"),
                component.alias("component_id"), (component == F.col("id")).alias("kept"))
