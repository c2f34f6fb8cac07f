"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from boheom.llm import turn_repair
from tests.llm.texts import by_key

WHOLE, BEGUN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, place string"


def cheapest(symbols):
    """The least cost and the first edits in the alphabet that have it, by trying edits in that order."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(symbols) and WHOLE.fullmatch(roles):
            return cost, edits
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [(2, "I", at, r) for r in "ua"]
        if at < len(symbols):
            steps.append((3, "D", at + 1, ""))
            if symbols[at]:
                role, cut = divmod(symbols[at] - 1, 2)
                steps += [(cut, "K", at + 1, "suax"[role]), (2 + cut, "R", at + 1, "u"), (2 + cut, "R", at + 1, "a")]
        for price, edit, then, role in steps:
            if BEGUN.fullmatch(roles + role):
                heapq.heappush(waiting, (cost + price, edits + edit, then, roles + role))


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(5)
    for length in range(12):
        for _ in range(60):
            symbols = bytes(draw.randrange(9) for _ in range(length))
            assert turn_repair.cheapest_edits(symbols)[:2] == cheapest(symbols)


def test_a_very_long_conversation():
    cost, audit, left = turn_repair.cheapest_edits(bytes([3, 5] * 50_000 + [3]))
    assert (cost, len(left)) == (2, 100_002)
    assert audit == "K" * 100_001 + "I"


def repaired(spark, rows):
    turns = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)
    judged, left = turn_repair.repair_conversations(turns)
    texts = {}
    for row in sorted(left.collect(), key=lambda r: (r.conv_id, r.number)):
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    return by_key(judged, "conv_id"), texts, by_key(turn_repair.conversation_digests(left), "conv_id")


def test_faults_and_texts(spark):
    judged, texts, digests = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 8, "user", " \t"), (2, None, None, None), (2, 9, "assistant", "cut of"),
        (3, 0, "tool", "42."), (None, 0, "user", "No conversation.")])
    assert set(judged) == {1, 2, 3}
    assert tuple(judged[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert texts[1] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")]
    assert tuple(judged[2])[1:8] == (2, 2, 1, 1, 3, 10, "DKDDK")
    assert texts[2] == [("user", "One."), ("assistant", "cut of")]
    assert (judged[3].cost, judged[3].audit, 3 in texts) == (3, "D", False)
    assert digests[1].sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi!").hexdigest()


def test_no_conversations(spark):
    judged, texts, digests = repaired(spark, [])
    assert (judged, texts, digests) == ({}, {}, {})
