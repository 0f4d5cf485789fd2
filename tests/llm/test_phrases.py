"""Collocations and the sort that counts them, against plain counting over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerspark.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, rank long, a string"


def brute_force(texts: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    f: dict[str, Counter] = {}
    for lang, text in texts:
        counts = f.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update(tuple(words[k : k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        n, rows = sum(c for p, c in counts.items() if len(p) == 1), []
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        for phrase, a in frequent.items():
            holders = [b for p, b in frequent.items() if len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:])]
            if any(100 * b >= 50 * a for b in holders):
                continue
            cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((10**6 * a * a // (x * y), k) for k, (x, y) in enumerate(cuts))
            rows.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


def made_up_texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(8)
    words = ["the", "The", "of", "é", "É", "日本", "x" * 3000, "a-b", "1", "new", "york", "city\t", "\x85", "\x1c"] + [f"w{k}" for k in range(15)]
    ends = [" "] * 12 + ["  ", "\n", ". ", ",", "\r\n", "!?"]
    texts = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 200)))) for _ in range(90)]
    hot = [("en", f"very common w{k % 40}") for k in range(300)]
    return [*texts, *hot, ("en", None), (None, None), ("fr", ""), ("en", "echo " * 5000), ("en", " \t\n.")]


@pytest.mark.parametrize(("most", "block", "bucket", "piece"), [(2000, 1 << 22, 1 << 21, 1 << 20), (25, 500, 700, 50)])
def test_collocations_match_brute_force(spark, monkeypatch, most, block, bucket, piece):
    for name, size in (("BLOCK_WORDS", block), ("BUCKET_SUFFIXES", bucket), ("SLICE_BYTES", piece)):
        monkeypatch.setattr(phrases, name, size)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, g, "clashing", 1, 2, "name") for k, (g, t) in enumerate(texts)], SCHEMA).repartition(6)
    found = [tuple(r) for r in phrases.collocations(docs, most=most).collect()]
    assert sorted(found) == sorted(brute_force(texts, 10, most))


@pytest.mark.parametrize("least", [1, 4])
def test_sort_counts_equal_suffixes(least):
    rng = np.random.default_rng(2)
    suffixes = rng.zipf(1.3, (3, 20000)) % 1000 << 50
    weights = rng.integers(1, 3, 20000)
    found, sums = phrases.equal_prefixes(suffixes, weights, least)
    counts: Counter = Counter()
    for suffix, weight in zip(suffixes.T.tolist(), weights.tolist(), strict=True):
        counts[tuple(suffix)] += weight
    assert {tuple(p): n for p, n in zip(found.T.tolist(), sums.tolist(), strict=True)} == {p: n for p, n in counts.items() if n >= least}


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
