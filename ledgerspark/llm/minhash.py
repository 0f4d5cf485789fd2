"""Document fingerprints by MinHash, and near-duplicate pairs found through their bands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerspark.sources.tables import materialise

SHINGLE_WORDS = 5
#: Hash permutations; each gives 16 bits of the fingerprint.
PERMUTATIONS = 128
#: Permutations in a band: documents of similarity 0.8 share one of the 25 bands with probability 0.9999.
BAND_ROWS = 5
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
_PLACES = _RANDOM.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every run of five words; a shorter text is one shingle, also the empty one."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or "").split()] or [0], np.uint64)
    count = max(1, len(hashes) - SHINGLE_WORDS + 1)
    total = np.zeros(count, np.uint64)
    for place, factor in enumerate(_PLACES[: len(hashes)]):
        total += hashes[place : place + count] * factor
    return total ^ total >> np.uint64(29)


def signature(text: str | None) -> bytes:
    """The fingerprint: the smallest value of each permutation over all shingles, 16 bits of each."""
    shingles = shingle_hashes(text)
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[at : at + 2048, None] * _FACTORS + _TERMS).min(axis=0))
    return (least >> np.uint64(20)).astype("<u2").tobytes()


def add_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """The rows with the MinHash fingerprint of ``text`` as binary column ``name``.

    Equal texts have equal fingerprints; NULL counts as the empty text. An
    empty table gives an empty result.
    """
    rows = docs.select("*", F.col(text).alias("__text"))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signature(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.binary())], names)

    schema = docs.select("*").schema.add(name, "binary")
    names = schema.names
    return rows.mapInArrow(mapped, schema)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of permutations in which two fingerprints agree, an estimate of the texts' Jaccard similarity."""
    a, b = (np.frombuffer(b"".join(s), "<u2").reshape(-1, PERMUTATIONS) for s in (left, right))
    return pd.Series((a == b).mean(axis=1))


def _jaccard(a: Column, b: Column) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def near_duplicate_pairs(docs: DataFrame, text: str = "text", id_column: str = "doc_id", similarity: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Pairs of distinct shingle sets with at least this Jaccard similarity, and the documents of each set.

    The first frame has ``a``, ``b`` and ``jaccard``, where ``a`` < ``b`` are the
    smallest ids of two sets; the second gives each document its ``set_id``.
    Copies are represented by one id, so their pairs are never listed. Candidates
    share a band of the fingerprint and are verified on their shingles. Rows
    with a NULL id are left out.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sets = [np.unique(shingle_hashes(t)).view(np.int64) for t in texts]
            keys = [xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets]
            prints = [signature(t) for t in texts]
            yield pa.record_batch([batch.column(0), pa.array(keys), pa.array(prints, pa.binary()), pa.array(sets, pa.list_(pa.int64()))], names)

    names = ["id", "content", "print", "shingles"]
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    rows = materialise(rows.mapInArrow(hashed, "id long, content string, print binary, shingles array<long>"), "shingles")
    first = rows.groupBy("content").agg(F.min("id").alias("set_id"))
    members = rows.select("id", "content").join(first, "content").select(F.col("id").alias(id_column), "set_id")
    sets = rows.join(first, (rows.id == first.set_id) & (rows.content == first.content), "left_semi").dropDuplicates(["content"])
    width = 2 * BAND_ROWS
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("print", k * width + 1, width)) for k in range(PERMUTATIONS // BAND_ROWS)])
    banded = sets.select("id", F.explode(bands).alias("band"))
    candidates = banded.withColumnRenamed("id", "a").join(banded.withColumnRenamed("id", "b"), "band").where("a < b").select("a", "b").distinct()
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    scored = candidates.join(left, "a").join(right, "b").select("a", "b", _jaccard(F.col("sa"), F.col("sb")).alias("jaccard"))
    return scored.where(F.col("jaccard") >= similarity), members
