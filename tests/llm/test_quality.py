"""Ordinal grades: held-out accuracy on the small tables, and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerspark.llm.jobs import held_out
from ledgerspark.llm.quality import FeatureHasher, grade_documents, learn_grades


def test_grades_of_unseen_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    model = learn_grades(docs.where(~held_out()), grade)
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    test = docs.where(held_out())
    rows = grade_documents(test, model).join(test.select("doc_id", grade.alias("grade")), "doc_id")
    kept = {r.grade: r.kept for r in rows.groupBy("grade").agg(F.avg((F.col("tail_probability") >= 0.2).cast("int")).alias("kept")).collect()}
    assert kept[2] > 0.95 and kept[1] < 0.3 and kept[0] < 0.2


def test_odd_texts(odd_docs, no_docs):
    model = learn_grades(odd_docs, F.when(F.col("doc_id") < 10, 0).when(F.col("doc_id") < 20, 1).when(F.col("doc_id") < 30, 2))
    rows = grade_documents(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.expected_grade <= 2 and 0 <= r.tail_probability <= 1 for r in rows)
    empty = learn_grades(no_docs, F.lit(1))
    assert {r.tail_probability for r in grade_documents(odd_docs, empty).collect()} == {0.5} and grade_documents(no_docs, empty).count() == 0


def test_whole_words_count_and_only_short_ones_are_remembered():
    hasher = FeatureHasher()
    assert hasher._describe("a" * 50 + "7")[1] == "a0"
    hasher.features(" ".join("字" * 5000 + str(k) for k in range(20)))
    assert not hasher.known
