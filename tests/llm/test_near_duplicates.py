"""Near duplicates against all pairs of shingle sets."""

import numpy as np
import pytest

from boheom.llm.components import connected_components
from boheom.llm.near_duplicates import near_duplicates, possible_pairs, shingle_table, signatures
from tests.llm.texts import by_key, documents, frame, sentence


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts: dict) -> dict:
    """Smallest key reachable over links of at least 85 hundredths, by trying all pairs."""
    sets = {key: shingle_set(text) for key, text in texts.items()}
    label = {key: key for key in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if label[a] < label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
                elif label[b] < label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return label


def check(spark, rows):
    found = by_key(near_duplicates(frame(spark, rows), least_common=85))
    texts = {row[0]: row[1] for row in rows}
    expected = components(texts)
    assert {key: row.component_id for key, row in found.items()} == expected
    assert {key: row.n_shingles for key, row in found.items()} == {key: len(shingle_set(text)) for key, text in texts.items()}
    assert all(row.kept == (row.component_id == key) for key, row in found.items())


def test_odd_documents(spark):
    check(spark, documents())


def test_chains_and_groups_of_copies(spark):
    words, texts = sentence(7, 150).split(), []
    for step in range(12):  # each differs a little from the one before, and much from the first
        words[10 * step] = f"step{step}"
        texts += [" ".join(words)] * (step % 3 + 1)
    check(spark, [(i, text, None, "", "", "") for i, text in enumerate(texts)])


def test_edits_that_are_close_to_their_original_only(spark):
    words, texts = sentence(8, 400).split(), []
    for edit in range(60):  # each shares 90 hundredths with the original, and about 81 with other edits
        changed = list(words)
        for place in range(4):
            changed[(edit * 7 + place * 97) % 400] = f"edit{edit}"
        texts.append(" ".join(changed))
    texts.insert(30, " ".join(words))
    check(spark, [(i, text, None, "", "", "") for i, text in enumerate(texts)])


def test_near_copies_among_pages_of_one_template(spark):
    template, texts = sentence(9, 200), []
    for page in range(300):  # pages share about 80 hundredths, and a few have a copy with 86
        own = sentence(1000 + page, 24)
        texts.append(f"{template} {own}")
        if page % 12 == 0:
            texts.append(f"{template} {' '.join(own.split()[:8])} {sentence(2000 + page, 16)}")
    check(spark, [(i, text, None, "", "", "") for i, text in enumerate(texts)])


def test_pages_of_one_template_are_not_all_compared(spark):
    template = sentence(9, 100)
    texts = [f"{template} {sentence(1000 + page, 40)}" for page in range(200)] + [f"{sentence(1000, 40)} {template}"]
    sets = shingle_table(frame(spark, [(i, text, None, "", "", "") for i, text in enumerate(texts)]).selectExpr("doc_id as id", "text"))
    assert [tuple(r) for r in possible_pairs(sets.selectExpr("*", "id as component"), 80).collect()] == [(0, 200)]


def test_no_documents(spark):
    assert near_duplicates(frame(spark, [])).collect() == []


def test_signature_bins_agree_as_often_as_sets():
    draw = np.random.default_rng(0)
    pool = draw.integers(0, 2 ** 63, (200, 300)).astype(np.uint64) * np.uint64(2)
    agree = [np.mean(np.equal(*signatures([np.unique(p[:270]), np.unique(p[30:])]))) for p in pool]
    assert abs(np.mean(agree) - 240 / 300) < 0.02


@pytest.mark.parametrize("links, expected", [
    ([(1, 2), (3, 2), (4, 5)], {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}),
    ([(i, i + 1) for i in range(40)], {i: 0 for i in range(41)}),
    ([(3, 3)], {}),
    ([], {}),
])
def test_connected_components(spark, links, expected):
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted((r.id, r.component) for r in found) == sorted(expected.items())
