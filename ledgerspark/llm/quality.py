"""Quality grades by ordinal regression on hashed text.

A cumulative-link model: one weight for each hashed feature, shared by all
grades, and ordered thresholds between the grades. The probability that a
document's grade is above threshold k is the logistic function of its score
less that threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
#: Graded documents that the model is fitted on, about.
FIT_DOCUMENTS = 20_000
#: Words that a worker remembers, and the characters of the longest of them: under 200 MB.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 40
_SHAPES = ((re.compile(r"[A-ZÀ-Þ]+"), "A"), (re.compile(r"[a-zß-ÿ]+"), "a"), (re.compile(r"[0-9]+"), "0"))


def _hash(feature: str) -> int:
    return xxhash.xxh3_64_intdigest(feature) % FEATURES


class FeatureHasher:
    """Features of a text: its distinct words, and how common each shape of word is in it."""

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, str]] = {}

    def _describe(self, word: str) -> tuple[int, str]:
        shape = word
        for pattern, letter in _SHAPES:
            shape = pattern.sub(letter, shape)
        found = (_hash("w " + word.strip(".,;:!?\"'()").lower()), shape)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = found
        return found

    def features(self, text: str | None) -> list[int]:
        words = (text or "").split()
        found = [self.known.get(w) or self._describe(w) for w in words]
        shapes: dict[str, int] = {}
        for _, shape in found:
            shapes[shape] = shapes.get(shape, 0) + 1
        shares = {_hash(f"s {shape} {min(3, 10 * n // len(words))}") for shape, n in shapes.items()}
        return sorted({f for f, _ in found} | shares | {_hash(f"n {min(12, len(words)).bit_length()}")})


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the hashed features and ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: list[int]) -> np.ndarray:
        """The probability of a grade above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[features].sum(), -50, 50)))


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, steps: int = 150, rate: float = 0.05, ridge: float = 2e-4, lasso: float = 5e-5) -> OrdinalModel:
    """Maximum likelihood by Adam steps over all rows; grades weigh alike whatever their number.

    Features of a single row get no weight, and small weights shrink to zero.
    """
    classes = int(grades.max()) + 1
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    flat = np.fromiter((f for r in rows for f in r), np.int64, len(at))
    common = np.bincount(flat, minlength=FEATURES)[flat] > 1
    at, flat = at[common], flat[common]
    share = 1 / np.bincount(grades, minlength=classes).clip(1)[grades] / len(np.unique(grades))
    weights, cuts = np.zeros(FEATURES), np.arange(classes - 1) - (classes - 2) / 2
    moments = [np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(classes - 1), np.zeros(classes - 1)]
    for step in range(1, steps + 1):
        score = np.bincount(at, weights[flat], len(rows))
        above = np.concatenate(([np.inf], -cuts, [-np.inf]))
        upper, lower = (1 / (1 + np.exp(-np.clip(score + above[grades + k], -50, 50))) for k in (0, 1))
        likely = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = share * upper * (1 - upper) / likely, share * lower * (1 - lower) / likely
        slope = d_lower - d_upper
        d_cuts = np.bincount(grades, d_upper, classes)[1:] - np.bincount(grades, d_lower, classes)[:-1]
        d_weights = np.bincount(flat, slope[at], FEATURES) + ridge * weights + lasso * np.sign(weights)
        for k, (value, slope_) in enumerate(((weights, d_weights), (cuts, d_cuts))):
            first, second = moments[2 * k], moments[2 * k + 1]
            first += 0.1 * (slope_ - first)
            second += 0.01 * (slope_**2 - second)
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        cuts.sort()
    weights[np.abs(weights) < 1e-3] = 0
    return OrdinalModel(weights, cuts)


def learn_grades(docs: DataFrame, grade: Column, text: str = "text", fit_documents: int = FIT_DOCUMENTS) -> OrdinalModel:
    """A model of integer grades from 0 up, from about ``fit_documents`` rows drawn by a hash of the text.

    Rows without a grade are left out. Without any graded row every document
    gets the middle of two grades.
    """
    graded = docs.select(grade.cast("int").alias("grade"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("grade is not null")
    share = min(1.0, fit_documents / max(graded.count(), 1))
    sample = graded.where(F.pmod(F.xxhash64("text", F.lit(2)), F.lit(1_000_000)) < share * 1_000_000)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = FeatureHasher()
        for batch in batches:
            found = [hasher.features(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["grade", "features"])

    rows = sample.mapInArrow(mapped, "grade int, features array<int>").toArrow()
    if not len(rows):
        return OrdinalModel(np.zeros(FEATURES), np.zeros(1))
    return fit_ordinal(rows["features"].to_pylist(), rows["grade"].to_numpy())


def grade_documents(docs: DataFrame, model: OrdinalModel, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The ``expected_grade`` of every document and the ``tail_probability`` of the highest grade.

    NULL counts as the empty text. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column), F.col(text).alias("__text"))

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = FeatureHasher()
        for batch in batches:
            tails = [model.tails(hasher.features(t)) for t in batch.column(1).to_pylist()]
            columns = [pa.array([float(t.sum()) for t in tails], pa.float64()), pa.array([float(t[-1]) for t in tails], pa.float64())]
            yield pa.record_batch([batch.column(0), *columns], [id_column, "expected_grade", "tail_probability"])

    schema = rows.drop("__text").schema.add("expected_grade", "double").add("tail_probability", "double")
    return rows.mapInArrow(graded, schema)
