"""Finding benchmark passages in training documents.

Benchmark items are cut into windows of consecutive words. Documents are not
searched at every word: a window of ten words always covers a whole block of
five that starts at a multiple of five, so only those blocks are looked up in
the set of blocks that occur in windows. Around the few hits, the full windows
are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boheom.llm.storage import look_up, small_side, stored
from boheom.llm.wordset import NOT_ALPHANUMERIC, let, words

WINDOW_WORDS = 10


def item_windows(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Each distinct window (``gram``, ``length``) with the items it is from."""
    cut = items.select(F.col(key).alias("item"), words(F.col(text), NOT_ALPHANUMERIC).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(size))
    starts = cut.select("item", "w", length.alias("length"),
                        F.explode(F.sequence(F.lit(1), F.size("w") - length + 1)).alias("at"))
    return starts.select("item", "length", F.slice("w", F.col("at"), F.col("length")).alias("gram")) \
        .groupBy("length", "gram").agg(F.collect_set("item").alias("items"))


def _block(length: int) -> int:
    """Words in the blocks that stand for windows of a length."""
    return (length + 1) // 2


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place where a window occurs: ``id``, ``start``, ``end`` (word positions) and ``items``.

    ``docs`` has ``id`` and ``text``. ``windows`` is a stored table of ``item_windows``.
    """
    lengths = [r.length for r in windows.select("length").distinct().collect()]  # at most the window size
    if not lengths:
        lengths = [1]
    tokens = words(F.col("text"), NOT_ALPHANUMERIC)

    def probes(w: Column, length: int) -> Column:
        step = _block(length)
        places = F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - step, F.lit(0)), F.lit(step)),
                             lambda at: F.struct(F.lit(length).alias("length"), F.greatest(at - step + 1, F.lit(0)).alias("low"), at.alias("high"),
                                                 F.xxhash64(F.slice(w, at + 1, step)).alias("block")))
        return F.when(F.size(w) >= length, places).otherwise(F.array().cast("array<struct<length:int,low:int,high:int,block:bigint>>"))

    step = F.expr("(length + 1) div 2").cast("int")
    blocks = windows.select("length", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("length") - step + 1),
        lambda at: F.xxhash64(F.slice("gram", at, step)))).alias("block")).distinct()
    blocks = stored(blocks, "window-blocks")
    # Blocks are looked up without the words of their text, which are fetched for the few hits only.
    asked = docs.select("id", F.explode(let(tokens, lambda w: reduce(F.concat, [probes(w, n) for n in lengths]))).alias("p")).select("id", "p.*")
    hits = look_up(asked, blocks, ["length", "block"], spread_by="id", how="left_semi") \
        .groupBy("id").agg(F.collect_set(F.struct("length", "low", "high")).alias("hits"))
    hits = stored(hits, "block-hits")

    def tried(w: Column) -> Column:
        starts = F.flatten(F.transform("hits", lambda hit: F.transform(
            F.sequence(hit["low"], hit["high"]), lambda start: F.struct(hit["length"].alias("length"), start.alias("start")))))
        inside = F.filter(starts, lambda s: s["start"] + s["length"] <= F.size(w))
        return F.transform(inside, lambda s: F.struct(s["length"].alias("length"), s["start"].alias("start"),
                                                      F.slice(w, s["start"] + 1, s["length"]).alias("gram")))

    grams = docs.join(small_side(hits), "id").select("id", F.explode(let(tokens, tried)).alias("g")).select("id", "g.*")
    return look_up(grams, windows, ["length", "gram"], spread_by="id") \
        .select("id", "start", (F.col("start") + F.col("length")).alias("end"), "items")


def _covered(spans: Column) -> Column:
    """Number of positions covered by sorted spans that may overlap."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(so_far: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0), span["end"] - F.greatest(so_far["reach"], span["start"]))
        return F.struct((so_far["n"] + more).alias("n"), F.greatest(so_far["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, start, add)["n"]


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                   item_text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its number of words, the sorted ``spans`` of words that are
    from windows of ``items``, ``n_hit`` words covered by them, and the ``items``.

    Words are compared with A-Z in lower case. An item of fewer than ``size``
    words is one window. Null or empty texts have no words: such documents have
    no hit and such items no window. Rows without a key are left out; rows that
    share a key share their spans.
    """
    windows = stored(item_windows(items, item_key, item_text, size), "benchmark-windows")
    own = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    hits = find_windows(own, windows).groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    no_spans = F.array().cast(hits.schema["spans"].dataType)
    no_items = F.array().cast(hits.schema["items"].dataType)
    return own.select("id", F.size(words(F.col("text"), NOT_ALPHANUMERIC)).alias("n_words")).join(hits, "id", "left").select(
        F.col("id").alias(key), "n_words", F.coalesce("spans", no_spans).alias("spans"),
        F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"), F.coalesce("items", no_items).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without any benchmark window, as they were."""
    hit = benchmark_hits(docs, items, key, text).where(F.col("n_hit") > 0).select(F.col(key).alias("_hit"))
    return docs.join(hit, F.col(key) == F.col("_hit"), "left_anti")
