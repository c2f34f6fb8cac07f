"""The tokenizer against the library that made its file, and languages on held-out texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boheom.llm import bpe, language
from tests.llm.texts import by_key, documents, frame, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(PATH)
CODEC = bpe.BytePairCodec(bpe.read_tokenizer(PATH))


def encode(text: str) -> list[int]:
    flat, ends = CODEC.encode([text])
    assert ends == [len(flat) // 4]
    return memoryview(flat).cast("i").tolist()


@pytest.mark.parametrize("text", ["", " ", "a  b   c \n d\n  e ", "don't I'LL", "x<|endoftext|> y<|endoftext|>", "ab" * 2000, "\x00\x85 ½²​日本"])
def test_same_tokens_as_library(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert encode(text) == ids
    assert CODEC.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\tthe'sandingE1,.")), max_size=60))
def test_same_tokens_for_any_text(text):
    assert encode(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_words_merged_side_by_side_get_the_tokens_they_get_alone():
    words = ["a", " thndhathhetionwh", "éé", " " * 9, "aaaaaaa", " ciónueñdo", "日本語"]
    together = CODEC.merge([w.encode() for w in words])
    assert [memoryview(ids).cast("i").tolist() for ids in together] == [LIBRARY.encode(w, add_special_tokens=False).ids for w in words]


def test_cut_off_characters_decode_alike():
    ids = LIBRARY.encode("日本語", add_special_tokens=False).ids[:-1]
    assert CODEC.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_round_trip_of_odd_documents(spark):
    content = bpe.read_tokenizer(PATH)
    coded = frame(spark).withColumn("ids", bpe.encode("text", content)).withColumn("back", bpe.decode("ids", content))
    found = by_key(coded.select("doc_id", "ids", "back"))
    for key, text, *_ in documents():
        assert found[key].back == (text or "")
        assert found[key].ids == LIBRARY.encode(text or "", add_special_tokens=False).ids


def invented(lang: str, seed: int) -> str:
    """Words of an invented language with its own endings."""
    return " ".join(word + {"aa": "ung", "bb": "eau", "cc": "ción"}[lang] for word in sentence(seed, 12).split())


def labelled(start: int, count: int) -> list[tuple]:
    return [(i, invented(lang, i), lang, "", "", "") for i in range(start, start + count) for lang in (["aa", "bb", "cc"][i % 3],)]


def test_held_out_texts_are_told_apart(spark):
    model = language.fit(frame(spark, labelled(0, 300)))
    assert model.languages == ["aa", "bb", "cc"]
    rows = labelled(1000, 200) + [(1, None, "aa", "", "", ""), (2, "", "aa", "", "", ""), (3, "12 – !?", "aa", "", "", "")]
    found = by_key(language.identify(frame(spark, rows), model))
    assert sum(found[row[0]].lang_pred == row[2] for row in rows[:200]) >= 190
    assert sum(found[row[0]].rejected for row in rows[:200]) <= 2
    for key in (1, 2, 3):
        assert (found[key].lang_pred, found[key].score, found[key].rejected) == ("und", 0.0, True)


def test_prediction_does_not_depend_on_other_texts():
    model = language.train([row[1] for row in labelled(0, 90)], [row[2] for row in labelled(0, 90)], epochs=5)
    texts = [invented("bb", 5), "x", invented("aa", 6) * 3000]
    together = model.predict(texts)
    for i, text in enumerate(texts):
        alone = model.predict([text])
        assert alone[0][0] == together[0][i] and alone[1][0] == pytest.approx(together[1][i], abs=1e-6)


def test_without_labels_nothing_is_known(spark):
    rows = [(1, "some words", None, "", "", ""), (2, None, None, "", "", "")]
    found = by_key(language.identify(frame(spark, rows), language.fit(frame(spark, rows))))
    assert {key: row.lang_pred for key, row in found.items()} == {1: "und", 2: "und"}
    assert language.identify(frame(spark, []), language.fit(frame(spark, []))).collect() == []


def test_copies_of_a_text_are_drawn_once(spark):
    texts = [sentence(seed, 5) for seed in range(30)]
    rows = [(text, "xx") for text in texts for _ in range(20)] + [(texts[0], "yy")]
    drawn = language.draw_sample(spark.createDataFrame(rows, "text string, lang string"), rows=25).collect()
    assert len(drawn) == len(set(drawn)) == 25
