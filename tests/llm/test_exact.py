"""Exact copies against a grouping in plain Python."""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict

import pytest

from ledgerspark.llm.exact import drop_copies, mark_copies

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_copies_match_brute_force(odd_docs, odd_texts, keep):
    groups = defaultdict(list)
    for doc_id, text in odd_texts:
        groups[(text or "").translate(FOLD)].append(doc_id)
    pick = max if keep == "largest" else min
    expected = []
    for text, ids in groups.items():
        best = pick((i for i in ids if i is not None), default=None)
        expected += [(i, best, len(ids), i == best, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    found = [tuple(r) for r in mark_copies(odd_docs, keep=keep).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    left = drop_copies(odd_docs, keep=keep)
    assert left.columns == odd_docs.columns
    kept = sorted((str(r.doc_id), (r.text or "").translate(FOLD)) for r in left.collect())
    assert kept == sorted({(str(e[1]), t) for t, ids in groups.items() for e in expected if e[0] in ids})


def test_case_folds_only_ascii(odd_docs):
    sizes = {r.doc_id: r.group_size for r in mark_copies(odd_docs).collect()}
    assert sizes[107] == sizes[108] == 1 and sizes[100] == 3 and sizes[104] == 2


def test_no_documents(no_docs):
    assert mark_copies(no_docs).count() == 0 and drop_copies(no_docs).count() == 0
