"""Small invented documents with the odd cases that every corpus operator must take."""

from __future__ import annotations

import random

#: A column named like the operators' own columns must not disturb them.
SCHEMA = "doc_id bigint, text string, lang string, id string, n string, shard string"


def sentence(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeiou") + draw.choice("bdklmnrst") for _ in range(draw.randint(1, 4))) for _ in range(words))


def documents() -> list[tuple]:
    base = sentence(1, 120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    texts = [base, near, base, None, "", "  \t\n ", "one", "ONE ", "one two three", sentence(2, 3000), sentence(3, 40),
             "Ünïcode — ½ text 日本語 " + sentence(3, 40), base.upper(), "... !!! ...", sentence(4, 30) + " " + sentence(5, 90),
             sentence(6, 30) + "\n" + sentence(5, 90), "a" * 3000, near + " and more of it"]
    return [(10 * i, text, "xx" if i % 2 else None, "clash", "clash", "clash") for i, text in enumerate(texts)]


def frame(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(3)


def by_key(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found
