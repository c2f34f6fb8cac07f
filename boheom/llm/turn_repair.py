"""Repairing the structure of conversations at the least cost.

A whole conversation is an optional system turn and then user and assistant turns
by turns, or nothing. Turns may be kept, given another role, deleted, or added
without text, and the cheapest such edits are found by dynamic programming.

Each turn is one of a few symbols, and what the rest of a conversation costs from
each state of the grammar is a short vector of numbers. Less their smallest number,
only a few such vectors exist. So a table tells for each of them and each block of
symbols which vector comes before the block and what was taken off (the method of
the Four Russians). A conversation is worked through by a lookup a block, from its
end. Blocks are then expanded, also from their ends, to read the edits off from the
start, so that the first in the alphabet win among edits of equal cost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boheom.llm.storage import limit_batches, stored

RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns looked up at a time.
BLOCK = 4
WHITE_SPACE = " \t\n\x0b\f\r"

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES, FINAL = range(4), (0, 3)
#: The state that follows when a turn of the role due is added, and that role. A system turn is never added.
DUE = {0: (2, "user"), 1: (2, "user"), 2: (3, "assistant"), 3: (2, "user")}
#: The state that follows when a turn of a role is kept: system, user, assistant, or any other.
KEPT = [{0: 1}, {0: 2, 1: 2, 3: 2}, {2: 3}, {}]
#: Symbols: a turn to delete, then each role, whole and truncated, and one that stands for no turn.
MUST_DELETE, NO_TURN = 0, 9
SYMBOLS = range(10)


def _added(costs: list[int]) -> list[int]:
    """Costs from each state if turns may be added first."""
    for _ in STATES:
        costs = [min(costs[q], INSERT + costs[DUE[q][0]]) for q in STATES]
    return costs


def _before(symbol: int, after: tuple[int, ...]) -> list[int]:
    """Costs from each state before a turn, given those after it."""
    if symbol == NO_TURN:
        return list(after)
    costs = [DELETE + after[q] for q in STATES]
    if symbol != MUST_DELETE:
        role, cut = divmod(symbol - 1, 2)
        for q in STATES:
            costs[q] = min(costs[q], RETYPE + cut * TRUNCATED + after[DUE[q][0]])
            if q in KEPT[role]:
                costs[q] = min(costs[q], cut * TRUNCATED + after[KEPT[role][q]])
    return _added(costs)


@cache
def single_steps() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All cost vectors less their smallest number, the end's first; for each and each symbol, the one before it and what was taken off."""
    end = _added([0 if q in FINAL else 1 << 20 for q in STATES])
    vectors, steps, taken = [tuple(end)], [], []
    for vector in vectors:
        rows = [_before(symbol, vector) for symbol in SYMBOLS]
        lowest = [min(row) for row in rows]
        found = [tuple(c - low for c in row) for row, low in zip(rows, lowest)]
        vectors += [v for v in dict.fromkeys(found) if v not in vectors]
        steps.append([vectors.index(v) for v in found])
        taken.append(lowest)
    return vectors, np.array(steps), np.array(taken)


@cache
def block_table() -> tuple[np.ndarray, np.ndarray]:
    """The same for blocks of ``BLOCK`` symbols, written as one number, first symbol first."""
    _, steps, taken = single_steps()
    blocks = np.array(list(product(SYMBOLS, repeat=BLOCK)))
    vector = np.repeat(np.arange(len(steps))[:, None], len(blocks), 1)
    total = np.zeros_like(vector)
    for at in range(BLOCK)[::-1]:
        total += taken[vector, blocks[:, at]]
        vector = steps[vector, blocks[:, at]]
    return vector, total


@cache
def next_edit(after: int, symbol: int, state: int) -> tuple[str, int]:
    """The first edit before or at a turn and the state that follows, given the number of the cost vector after the turn."""
    vectors, _, _ = single_steps()
    then, costs = vectors[after], _before(symbol, vectors[after])
    if DELETE + then[state] == costs[state]:
        return "D", state
    if INSERT + costs[DUE[state][0]] == costs[state]:
        return "I", DUE[state][0]
    role, cut = divmod(symbol - 1, 2)
    if state in KEPT[role] and cut * TRUNCATED + then[KEPT[role][state]] == costs[state]:
        return "K", KEPT[role][state]
    return "R", DUE[state][0]


def cheapest_edits(symbols: bytes) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, edits (initials of keep, retype, delete and insert) and the turns left:
    the place of each, null if it was added, and its new role, null if it keeps its own."""
    _, steps, _ = single_steps()
    table, taken = block_table()
    padded = np.frombuffer(symbols + bytes([NO_TURN]) * (-len(symbols) % BLOCK), np.uint8).astype(np.int64).reshape(-1, BLOCK)
    blocks = (padded @ 10 ** np.arange(BLOCK)[::-1]).tolist()
    vector, cost, behind = 0, 0, [0] * len(blocks)
    for b in range(len(blocks))[::-1]:
        behind[b] = vector
        cost += int(taken[vector, blocks[b]])
        vector = int(table[vector, blocks[b]])
    cost += single_steps()[0][vector][0]
    edits, left, state = [], [], 0
    for b, after in enumerate(behind):
        own = symbols[b * BLOCK:(b + 1) * BLOCK]
        vectors = [after]
        for symbol in own[:0:-1]:
            vectors.append(int(steps[vectors[-1], symbol]))
        for place, (symbol, after) in enumerate(zip(own, reversed(vectors)), b * BLOCK):
            edit = "I"
            while edit == "I":
                due = DUE[state][1]
                edit, state = next_edit(after, symbol, state)
                edits.append(edit)
                if edit != "D":
                    left.append((None if edit == "I" else place, None if edit == "K" else due))
    while state not in FINAL:
        edits.append("I")
        left.append((None, DUE[state][1]))
        state = DUE[state][0]
    return cost, "".join(edits), left


def place_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``id``, ``turn``, ``role``, ``text``) with their ``place`` (0, 1, …), first ``fault``, ``symbol``, and whether they
    follow the turn before them illegally or share its number (``illegal``, ``again``)."""
    filled = turns.select("id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    placed = filled.select("*", (F.row_number().over(order) - 1).alias("place"), (~pair.isin("su", "ua", "au")).alias("illegal"),
                           F.lag("turn").over(order).eqNullSafe(F.col("turn")).alias("again"))
    earlier = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("place")) > 1
    ending = F.substring(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), -1, 1)
    placed = placed.withColumn("fault", F.when(ending == "", "blank").when(earlier, "duplicate").when(~ending.isin(".", "!", "?"), "truncated"))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    truncated = F.coalesce(F.col("fault") == "truncated", F.lit(False))
    return placed.withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), MUST_DELETE).otherwise(1 + 2 * role + truncated.cast("int")))


def judge_conversations(placed: DataFrame) -> DataFrame:
    """Per conversation: its faults and the cheapest edits that mend it.

    ``left`` holds the turns after the edits. Of each turn, only its place and symbol are gathered here.
    """
    @F.arrow_udf("struct<cost:bigint,audit:string,left:array<struct<place:int,role:string>>>")
    def mend(conversations: pa.Array) -> pa.Array:
        rows = []
        for turns in conversations:
            symbols = turns.values.field("symbol").to_numpy()[np.argsort(turns.values.field("place").to_numpy())]
            cost, audit, left = cheapest_edits(symbols.astype(np.uint8).tobytes())
            rows.append({"cost": cost, "audit": audit, "left": [{"place": place, "role": role} for place, role in left]})
        return pa.array(rows, pa.struct([("cost", pa.int64()), ("audit", pa.string()),
                                         ("left", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))]))

    numbers = F.count_if(F.col("turn").isNotNull() & ~F.col("again"))
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    return placed.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - numbers, F.lit(0)).alias("gaps"), *faults, F.count_if("illegal").alias("illegal"),
        F.collect_list(F.struct("place", "symbol")).alias("turns")).withColumn("mended", mend("turns")).select("id", "gaps", "blank", "duplicate", "truncated", "illegal", "mended.*")


def repaired_turns(placed: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns after the edits: ``id``, ``number`` (0, 1, …), ``role`` and ``text``."""
    left = judged.select("id", F.posexplode("left").alias("number", "edit")).select("id", "number", F.col("edit.place").alias("place"), F.col("edit.role").alias("new_role"))
    return left.join(placed.select("id", "place", "role", "text"), ["id", "place"], "left") \
        .select("id", "number", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``sha256`` of each conversation's turns as lines of role, colon and text. Turns stream by; none are gathered."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("sha256", pa.string())])
        own, state = None, None
        for batch in batches:
            done = []
            for key, role, text in zip(*(batch[c].to_pylist() for c in ("id", "role", "text"))):
                if key != own:
                    if state:
                        done.append({"id": own, "sha256": state.hexdigest()})
                    own, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"id": own, "sha256": state.hexdigest()}], schema)

    return repaired.withColumnRenamed(key, "id").repartition("id").sortWithinPartitions("id", "number").select("id", "role", "text").mapInArrow(digest, "id bigint, sha256 string") \
        .withColumnRenamed("id", key)


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Judge and mend conversations of ``key``, ``turn``, ``role`` and ``text``; returns the verdicts and the repaired turns.

    Turns are taken by number, those without one first, and by role and text if
    numbers are equal. A turn's first fault counts: ``blank``, ``duplicate`` (its
    role and text came before) or ``truncated`` (no full stop, exclamation or
    question mark at the end). A null role or text counts as one blank. Blank and
    duplicate turns are always deleted. Rows without a key are left out.
    """
    limit_batches(turns.sparkSession)
    own = turns.select(F.col(key).cast("bigint").alias("id"), "turn", "role", "text").where(F.col("id").isNotNull())
    placed = stored(place_turns(own), "placed-turns")
    judged = stored(judge_conversations(placed), "judged-conversations")
    return judged.withColumnRenamed("id", key), repaired_turns(placed, judged).withColumnRenamed("id", key)
