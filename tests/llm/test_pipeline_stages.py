"""Stages of the corpus pipeline on small invented rows."""

import tempfile

import corpus_pipeline
from tests.llm.texts import sentence

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def deduplicated(spark, texts: list[tuple]) -> list[tuple]:
    """Ids and texts left by the stages for near duplicates and for repeated passages."""
    docs = spark.createDataFrame([(key, text, "xx", "made up", len(text)) for key, text in texts], SCHEMA).repartition(3)
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    return sorted(((row.doc_id, row.text) for row in docs.collect()), key=str)


def test_repeated_and_missing_ids_keep_one_clean_text(spark):
    long, short, other, nameless, shared = (sentence(seed, words) for seed, words in ((20, 90), (21, 12), (22, 90), (23, 90), (24, 90)))
    rows = [(1, long), (1, long), (2, short), (2, short), (3, other), (3, sentence(25, 90)), (None, nameless), (None, nameless),
            (None, shared), (4, shared)]
    expected = [(1, long), (2, short), (3, other), (3, sentence(25, 90)), (None, nameless), (4, shared)]
    assert deduplicated(spark, rows) == sorted(expected, key=str)


def test_one_of_two_texts_with_82_hundredths_in_common_stays_whole(spark):
    words = sentence(26, 204).split()  # 200 shingles, of which an edit changes the last 20
    edited = [*words[:184], *sentence(27, 20).split()]
    assert deduplicated(spark, [(1, " ".join(words)), (2, " ".join(edited))]) == [(1, " ".join(words))]


def test_a_shared_passage_stays_in_the_first_document(spark):
    passage = sentence(40, 60)
    own = [sentence(41 + i, 60) for i in range(3)]
    found = deduplicated(spark, [(i, f"{own[i]}|{passage}|{own[-1 - i] if i else own[0][::-1]}") for i in range(2)])
    assert passage in found[0][1] and passage not in found[1][1]
    assert own[0] in found[0][1] and found[1][1].startswith(own[1])


def test_a_corpus_without_labels_and_short_benchmark_items_lose_nothing(spark):
    rows = [(i, sentence(30 + i, 40), None, "made up", 1) for i in range(3)]
    docs, folder = spark.createDataFrame(rows, SCHEMA), tempfile.mkdtemp(prefix="boheom-corpus-")
    items = [(0, rows[0][1].split()[3]), (1, None), (2, " ".join(rows[1][1].split()[5:30]))]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.keep_known_languages(spark, docs, folder).count() == 3
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, folder).collect()) == [0, 2]


def test_an_empty_corpus_goes_through(spark):
    docs, folder = spark.createDataFrame([], SCHEMA), tempfile.mkdtemp(prefix="boheom-corpus-")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
