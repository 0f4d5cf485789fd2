"""SimHash fingerprints and groups against all-pairs comparison in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from ledgerspark.llm import simhash


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps: list[int], bits: int) -> list[int]:
    root = list(range(len(fps)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(fps)):
        for b in range(a):
            if (fps[a] ^ fps[b]).bit_count() <= bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return [find(k) for k in range(len(fps))]


def test_groups_match_brute_force(odd_docs, odd_texts):
    fps = [fingerprint(t) for _, t in odd_texts]
    groups = components(fps, 3)
    smallest = {g: min(i for (i, _), h in zip(odd_texts, groups, strict=True) if h == g and i is not None) for g in groups if g != groups[-1]}
    expected = [(i, f"{fp:016x}", smallest.get(g)) for (i, _), fp, g in zip(odd_texts, fps, groups, strict=True)]
    found = [tuple(r) for r in simhash.near_duplicate_groups(odd_docs).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_one_document_of_each_group_stays(odd_docs):
    groups = simhash.near_duplicate_groups(odd_docs).collect()
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted({str(r.component_id) for r in groups})


@pytest.mark.parametrize("bits", [0, 1, 3, 5])
def test_no_link_is_lost_in_dense_and_skewed_fingerprints(spark, monkeypatch, bits):
    monkeypatch.setattr(simhash, "BUCKET_BLOCK", 16)
    rng = random.Random(bits)
    centre = rng.getrandbits(64)
    fps = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(150)}
    fps = sorted(fps | {rng.getrandbits(64) & rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1})
    signed = [int(np.uint64(f).astype(np.int64)) for f in fps]
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed], "fp long"), bits).collect()
    at = {s: k for k, s in enumerate(signed)}
    assert all((fps[at[r.a]] ^ fps[at[r.b]]).bit_count() <= 64 for r in links)
    label = simhash.spanning_links(np.arange(len(fps)), np.array([at[r.a] for r in links], int), np.array([at[r.b] for r in links], int))
    assert label.tolist() == components(fps, bits)


def test_no_documents(no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == 0 and simhash.drop_near_duplicates(no_docs).count() == 0
