"""Single stages of the corpus pipeline on small tables."""
from collections import Counter

import corpus_pipeline


def test_unlabelled_documents_stay(spark):
    # Made up for the test.
    texts = [(1, "the cat", None), (2, None, None), (3, "12 !?", None), (4, "\u6f22\u5b57", None), (None, "x", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"the cat", "\u6f22\u5b57", "x"}


def test_one_row_of_each_group_of_similar_texts_stays(spark):
    # Made up for the test: repeated rows, an id with two texts, and copies without an id.
    texts = [(4, "a b c d e f"), (4, "x"), (2, "x"), (7, "same row"), (7, "same row"), (None, "no id"), (None, "no id"), (None, "late"), (9, "late"),
             (5, None), (5, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(4, "a b c d e f"), (2, "x"), (7, "same row"), (None, "no id"), (9, "late"), (5, None), (5, None)])
