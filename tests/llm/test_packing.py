"""Packing: every token once, no sequence over capacity, no gap in a sequence."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerspark.llm import packing


def test_encoder_equals_the_tokenizer(byte_bpe, odd_texts):
    encode = packing.text_encoder(open(byte_bpe, encoding="utf-8").read())
    tokenizer = Tokenizer.from_file(byte_bpe)
    odd = ["a  b   c", " lead", "tail  ", "a \n b\n\nc", " x   y", "it's 12 3!", "a<|endoftext|> b", "\x1c \x1d", "日本 語🙂 é", "\t\tx\r\n y"]
    for text in [*odd, *(t for _, t in odd_texts if t)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("capacity", [7, 64, 2048])
def test_packing_is_whole_and_gapless(odd_docs, odd_texts, byte_bpe, capacity):
    tokenizer = Tokenizer.from_file(byte_bpe)
    tokens = defaultdict(list)
    for doc_id, text in odd_texts:
        tokens[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    pieces = packing.pack_documents(odd_docs, byte_bpe, capacity, with_ids=True).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, copies in tokens.items():
        own = Counter((p.piece, p.start, tuple(p.ids)) for p in by_document[doc_id])
        ids = copies[0]
        cuts = [(k, s, tuple(ids[s : s + n])) for k, (s, n) in enumerate(packing.cut_points(len(ids), capacity))]
        assert own == Counter(cuts * len(copies))
        assert len(cuts) == -(-len(ids) // capacity)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(by_sequence) <= 1.15 * sum(p.length for p in pieces) / capacity + 1


def test_runs_are_best_fit_longest_first():
    """Against the same rule applied to one piece after another."""
    rng = np.random.default_rng(3)
    for capacity in (10, 50):
        lengths = sorted(rng.integers(1, capacity + 1, 400).tolist(), reverse=True)
        gaps: list[int] = []
        for length in lengths:
            fitting = [g for g in gaps if g >= length]
            gap = min(fitting, default=capacity)
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - length)
        counts = Counter(lengths)
        runs = packing.best_fit_runs(counts, capacity)
        filled: Counter = Counter()
        for length, number in counts.items():
            own = [r for r in runs if r[0] == length]
            for rank in range(number):
                _, first, each, sequence, _ = max(r for r in own if r[1] <= rank)
                filled[sequence + (rank - first) // each] += length
        assert sorted(capacity - f for f in filled.values()) == sorted(gaps)


def test_no_documents(no_docs, byte_bpe):
    assert packing.pack_documents(no_docs, byte_bpe).count() == 0
