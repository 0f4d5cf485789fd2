"""Groups of similar documents against all-pairs comparison in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerspark.llm import shingle_join


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))) if words else frozenset()


def components(texts: list[tuple[int, str | None]], percent: int) -> list[tuple]:
    sets = [shingles(t) for _, t in texts]
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    smallest: dict[int, int] = {}
    for k, (i, _) in enumerate(texts):
        smallest[find(k)] = min(i, smallest.get(find(k), i))
    return [(i, len(s), smallest[find(k)]) for k, ((i, _), s) in enumerate(zip(texts, sets, strict=True))]


def near_copies() -> list[tuple[int, str]]:
    """Made-up texts around the threshold: chains of edits, groups with a common passage, and many copies."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    passage, out = [word() for _ in range(60)], []
    for size in (5, 12, 40, 150):
        for _ in range(12):
            words = [word() for _ in range(size)]
            for _ in range(6):
                out.append(" ".join(words))
                for _ in range(rng.choice([0, 1, 1, 2])):
                    words[rng.randrange(size)] = word()
    out += [" ".join([*passage, *[word() for _ in range(rng.choice([2, 6, 9, 30]))]]) for _ in range(60)]
    out += [out[3]] * 50
    return [(1000 + k, t) for k, t in enumerate(out)]


@pytest.mark.parametrize(("percent", "block"), [(85, 1024), (85, 8), (60, 1024)])
def test_groups_match_brute_force(spark, monkeypatch, odd_docs, odd_texts, percent, block):
    monkeypatch.setattr(shingle_join, "GROUP_BLOCK", block)
    texts = near_copies()
    docs = odd_docs.select("doc_id", "text", "n_chars", "value").unionByName(
        spark.createDataFrame(texts, "doc_id long, text string").repartition(4), allowMissingColumns=True
    )
    found = [tuple(r) for r in shingle_join.similar_groups(docs, percent=percent).collect()]
    assert sorted(found) == sorted(components([r for r in odd_texts if r[0] is not None] + texts, percent))


def test_connected_sets_compares_everything_needed():
    rng = random.Random(6)
    sets = [np.unique(rng.choices(range(40), k=rng.randint(1, 30))) for _ in range(120)]
    label = list(range(120))
    for a, b in shingle_join.connected_sets(sets, 50):
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 50 * len(np.union1d(sets[a], sets[b]))
        label = [label[a] if x == label[b] else x for x in label]
    for a in range(120):
        for b in range(a):
            if 2 * len(np.intersect1d(sets[a], sets[b])) >= len(np.union1d(sets[a], sets[b])):
                assert label[a] == label[b]


def test_no_documents(no_docs):
    assert shingle_join.similar_groups(no_docs).count() == 0
