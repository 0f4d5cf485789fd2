"""The corpus pipeline: identify languages, drop exact and near copies, mask personal data, pack into sequences.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import exact, jobs, language, packing, sanitise, simhash
from ledgerspark.sources.tables import materialise


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter, whose language cannot be determined; all others stay, also if no language could be learned."""
    profiles = language.learn_profiles(docs.where(~jobs.held_out()))
    found = language.identify_language(docs, profiles, keep=(F.struct(*docs.columns).alias("document"),))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) | F.col("document.text").rlike(r"\p{L}")).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of equal texts."""
    return exact.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Generalise personal data in the texts."""
    return sanitise.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences; the result carries the tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is written once and read by the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
