"""Stages of the corpus pipeline on odd tables."""

from __future__ import annotations

import corpus_pipeline


def test_texts_without_any_label_stay(spark):
    # made-up documents, none with a language
    rows = [(1, "some words", None), (2, "été", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == {1, 2}
