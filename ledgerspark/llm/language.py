"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language in order. A
document is compared with each profile by its own most frequent n-grams: every
n-gram adds the distance between its two ranks, or the profile's length where
the profile lacks it. The language with the smallest sum wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams in a profile and at most as many compared from a document.
PROFILE_LENGTH = 400
#: Documents of each language that profiles are learned from, about.
FIT_DOCUMENTS = 5000
#: An n-gram must make up this share of a language's n-grams to enter its profile.
LEAST_SHARE = 1e-5
UNDETERMINED = "und"
_GAP = 1


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams of one to three lower-cased letters as numbers, and their counts.

    Whatever stands between words counts as one gap, which is part of longer
    n-grams. The result is empty if there is no letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = _letters()[codes]
    if not is_letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    chars = np.concatenate(([_GAP], np.where(is_letter, codes, _GAP), [_GAP])).astype(np.int64)
    chars = chars[np.concatenate(([True], (chars[1:] != _GAP) | (chars[:-1] != _GAP)))]
    pairs = chars[:-1] << 21 | chars[1:]
    triples = pairs[:-1] << 21 | chars[2:]
    return np.unique(np.concatenate((chars[chars != _GAP], pairs, triples)), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent n-grams in order; the smaller number goes first in ties."""
    return grams[np.lexsort((grams, -counts))[:length]]


def learn_profiles(
    docs: DataFrame, text: str = "text", language: str = "lang", fit_documents: int = FIT_DOCUMENTS, length: int = PROFILE_LENGTH
) -> dict[str, np.ndarray]:
    """Profiles of the languages named in ``language``, from about ``fit_documents`` documents of each.

    The sample is drawn by a hash of the text. Rows without text or language
    are left out. What reaches the driver is bounded: an n-gram needs a least
    share of its language's n-grams.
    """
    named = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).cast("string").alias("language"), F.col(text).alias("text")
    )
    sizes = {r["language"]: r["count"] for r in named.groupBy("language").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, fit_documents / n))])
    sample = named.where(F.pmod(F.xxhash64("text", F.lit(9)), F.lit(1_000_000)) < share[F.col("language")] * 1_000_000)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for name, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found.setdefault(name, []).append(count_ngrams(value))
            for name, parts in found.items():
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
                yield pa.record_batch([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["language", "gram", "n"])

    grams = sample.mapInArrow(counted, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("language").agg(F.sum("n").alias("total"))
    common = grams.join(totals, "language").where(F.col("n") >= LEAST_SHARE * F.col("total")).select("language", "gram", "n").toPandas()
    return {
        name: most_frequent(part["gram"].to_numpy(), part["n"].to_numpy(), length)
        for name, part in sorted(common.groupby("language"))
    }


class ProfileMatcher:
    """Compares texts with a set of profiles."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        self.length = max((len(p) for p in profiles.values()), default=0)
        self.grams = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1)
        for k, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing in common) to 1 (same order)."""
        grams, counts = count_ngrams(text)
        if not len(grams) or not self.names:
            return UNDETERMINED, 0.0
        own = most_frequent(grams, counts, self.length)
        at = np.searchsorted(self.grams, own)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != own)] = len(self.grams)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.names[best], float(1 - apart[best] / (self.length * len(own)))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` for every document.

    A text that is NULL or has no letter is ``und`` with score 0, as are all
    texts if there are no profiles. Equal distances go to the first language in
    alphabetical order.
    """
    matcher = ProfileMatcher(profiles)
    rows = docs.select(*keep, F.col(text).alias("__text"))
    names = rows.columns[:-1]

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.predict(t) for t in batch.column(len(names)).to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.record_batch([*batch.columns[:-1], *columns], [*names, "lang_pred", "score"])

    schema = rows.drop("__text").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predicted, schema)
