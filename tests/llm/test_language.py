"""Language profiles: accuracy on held-out rows of the small tables, and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerspark.llm import jobs
from ledgerspark.llm.language import identify_language, learn_profiles


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").where("held_out")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert total > 150 and right / total > 0.95


def test_odd_texts(odd_docs, no_docs):
    rows = {r.doc_id: r for r in identify_language(odd_docs, learn_profiles(odd_docs)).collect()}
    assert {k for k, r in rows.items() if r.lang_pred == "und"} == {104, 105, 106, 109}
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in identify_language(odd_docs, learn_profiles(no_docs)).collect()} == {"und"}
    assert identify_language(no_docs, {}).count() == 0
