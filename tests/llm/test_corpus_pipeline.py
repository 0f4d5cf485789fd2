"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "日本", None), (3, "12 + 3", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_sequences_carry_their_tokens(spark, byte_bpe):
    docs = spark.createDataFrame([(1, "some words"), (2, "other words " * 3000)], "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {1, 2} and all(len(r.ids) == r.length for r in rows)


def test_columns_of_the_same_name_as_a_result_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None, "own", 7)], "doc_id long, text string, lang string, lang_pred string, score int")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and kept.collect() == docs.collect()
