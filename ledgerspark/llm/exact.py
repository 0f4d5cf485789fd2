"""Exact deduplication: equal texts grouped by content hash and bytes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_ascii_case(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it was; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def equal_text_groups(docs: DataFrame, text: str = "text", id_column: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """One row per distinct text: digest, the id that stays and the number of copies.

    Rows are grouped by the first 128 bits of the digest together with the
    text itself, so two texts that share a hash stay apart. Copies combine on
    the map side: a text that fills a third of the table reaches the shuffle
    once per task.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    rows = docs.select(F.col(id_column).alias("id"), fold_ascii_case(F.col(text)).alias("content"))
    return (
        rows.groupBy(F.substring(F.sha2("content", 256), 1, 32).alias("content_hash"), "content")
        .agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )


def mark_copies(docs: DataFrame, text: str = "text", id_column: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """Every document with the id that stays for its text.

    Returns ``id_column``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Texts are equal when identical after lower-casing A-Z;
    NULL counts as the empty text. Ids are expected to be unique; rows that
    repeat both id and text are all marked kept, and ``drop_copies`` leaves
    one of them. A group whose ids are all NULL keeps the NULL id. An empty
    table gives an empty result.
    """
    groups = equal_text_groups(docs, text, id_column, keep)
    rows = docs.select(F.col(id_column).alias("id"), F.sha2(fold_ascii_case(F.col(text)), 256).alias("text_sha256"))
    return rows.join(groups, "text_sha256").select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, text: str = "text", id_column: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """The documents without later copies, columns as they came.

    The surviving rows are picked by id and digest, so rows that share an id
    but hold different texts all stay.
    """
    groups = equal_text_groups(docs, text, id_column, keep).select(
        F.col("keep_id").alias("__keep_id"), F.col("text_sha256").alias("__keep_sha256")
    )
    rows = docs.withColumn("__sha256", F.sha2(fold_ascii_case(F.col(text)), 256))
    kept = rows.join(
        groups,
        (F.col("__sha256") == F.col("__keep_sha256")) & F.col(id_column).eqNullSafe(F.col("__keep_id")),
        "left_semi",
    )
    return kept.dropDuplicates([id_column, "__sha256"]).drop("__sha256")
