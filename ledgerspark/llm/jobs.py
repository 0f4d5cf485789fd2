"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import exact, language, main_text, packing, phrases, pieces, quality, repeated_lines, sanitise, shingle_join, simhash

#: A document is selected when it gets the highest grade with at least this probability.
LEAST_TAIL = 0.2
#: Tokens in a packed sequence.
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays for its text (the largest), case of A-Z aside."""
    return exact.mark_copies(_table(spark, folder, "documents"), keep="largest")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def held_out(document_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, to measure accuracy on: a fifth, by a checksum of the id."""
    return F.crc32(F.col(document_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, from profiles learned on the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(~held_out()))
    return language.identify_language(docs, profiles, keep=("doc_id", held_out().alias("held_out")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document holds, and where: counts by kind, all spans, and a digest of the plain values' spans."""
    found = sanitise.find_personal_data(_table(spark, folder, "documents"))
    values = F.filter("spans", lambda s: s["kind"] != "term")
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in sanitise.PATTERNS]
    digest = F.sha2(_written(values), 256).alias("base_sha256")
    return found.select(F.col("id").alias("doc_id"), *counts, digest, _written(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document, and whether it is selected.

    Grades are learned from labelled documents: 0 for toxic text, 1 for other
    text of low quality, 2 for good text.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "quality", "toxic")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = quality.learn_grades(docs.join(labels, "doc_id"), grade)
    return quality.grade_documents(docs, model).withColumn("kept", F.col("tail_probability") >= LEAST_TAIL)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The best and next best segmentations of every document into vocabulary pieces, with their scores."""
    return pieces.encode_documents(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of repeated runs of lines."""
    return repeated_lines.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.collocations(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and the smallest id of the group of documents that share nearly all of them."""
    return shingle_join.similar_groups(_table(spark, folder, "documents"))
