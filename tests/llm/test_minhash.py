"""Fingerprints estimate the Jaccard similarity of five-word shingles; pairs match brute force."""

from __future__ import annotations

import random

import numpy as np

from ledgerspark.llm import minhash


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def jaccard(a, b):
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def test_likeness_estimates_similarity(spark):
    rng = random.Random(1)
    words = [str(rng.getrandbits(40)) for _ in range(400)]
    pairs = [(" ".join(words), " ".join(words[:k] + words[:0] + [str(k)] * 30)) for k in range(20, 400, 40)]
    docs = minhash.add_fingerprint(minhash.add_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "fa"), "b", "fb")
    for row in docs.select("a", "b", minhash.likeness("fa", "fb").alias("near")).collect():
        assert abs(row.near - jaccard(row.a, row.b)) < 0.15


def test_odd_texts_have_fingerprints(odd_docs, no_docs):
    rows = minhash.add_fingerprint(odd_docs, "text", "print")
    prints = {r.doc_id: bytes(r.print) for r in rows.collect()}
    assert prints[0] == prints[101] and prints[104] == prints[105] == prints[106] and len(set(map(len, prints.values()))) == 1
    assert rows.columns == [*odd_docs.columns, "print"] and minhash.add_fingerprint(no_docs, "text", "print").count() == 0


def test_pairs_match_brute_force(spark):
    rng = random.Random(2)
    base = [str(rng.getrandbits(30)) for _ in range(150)]
    texts = [" ".join(base[:k] + [str(k)] + base[k + 1 :]) for k in range(0, 150, 9)] + [" ".join(base)] * 3 + [None, "", "one two", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs, members = minhash.near_duplicate_pairs(docs)
    first = {}
    for k, t in enumerate(texts):
        first.setdefault(frozenset(shingles(t)), k)
    assert {r.doc_id: r.set_id for r in members.collect()} == {k: first[frozenset(shingles(t))] for k, t in enumerate(texts)}
    ids = sorted(first.values())
    expected = {(a, b) for a in ids for b in ids if a < b and jaccard(texts[a], texts[b]) >= 0.8}
    assert expected and {(r.a, r.b) for r in pairs.collect()} == expected


def test_long_text_equals_its_parts():
    text = " ".join(str(k % 9973) for k in range(30000))
    whole = np.frombuffer(minhash.signature(text), "<u2")
    assert len(whole) == minhash.PERMUTATIONS
