"""N-best segmentation against enumeration of all segmentations, and round trips."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

from ledgerspark.llm import pieces


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_scores(lattice, text):
    text = "▁" + text.replace(" ", "▁")
    edges = lattice._edges(text)

    def scores(end):
        if end == 0:
            return [0.0]
        return [s + score for length, score, _ in edges[end] for s in scores(end - length)]

    return sorted(scores(len(text)), reverse=True)


def test_lattice_has_every_piece_of_the_vocabulary(model):
    lattice = pieces.PieceLattice(open(model, "rb").read())
    usable = {t for t in lattice.texts if not (t[0] == "<" and t[-1] == ">" and len(t) > 2)}
    for word in ["▁", "▁internationally", "▁été,###", "▁a\n\n日本", "▁<s>", "▁▁▁▁▁x"]:
        for end, found in enumerate(lattice._edges(word)):
            expected = {end - start for start in range(end) if word[start:end] in usable}
            assert sorted(length for length, _, _ in found) == sorted(expected | ({1} if end else set()))


def test_best_segmentations_match_enumeration(model):
    lattice = pieces.PieceLattice(open(model, "rb").read())
    for text in ["", "a", "in the", "one two on", "x\ny é", "日 本", "  ab ", "a   b", "a\n    b"]:
        found = lattice.encode(text, 8)
        assert np.allclose([s for s, _ in found], all_scores(lattice, text)[:8])
        assert len({ids for _, ids in found}) == len(found)
        assert all(lattice.decode(ids) == text for _, ids in found)


def test_spaces_in_a_row_share_pieces(model):
    lattice = pieces.PieceLattice(open(model, "rb").read())
    ids = np.frombuffer(lattice.encode("if x:" + " " * 12 + "return", 1)[0][1], "<i4")
    assert any(set(lattice.texts[k]) == {"▁"} and len(lattice.texts[k]) > 1 for k in ids)


def test_round_trip(odd_docs, no_docs, model):
    decoded = pieces.decode_documents(pieces.encode_documents(odd_docs, model), model)
    expected = sorted((str(r.doc_id), r.text or "") for r in odd_docs.collect())
    assert sorted((str(r.doc_id), r.text) for r in decoded.collect()) == expected
    assert pieces.encode_documents(no_docs, model).count() == 0


def test_next_best_segmentations_are_returned(spark, model):
    docs = spark.createDataFrame([(1, "one  two"), (2, None)], "doc_id long, text string")
    lattice = pieces.PieceLattice(open(model, "rb").read())
    for row in pieces.encode_documents(docs, model, best=3).collect():
        found = lattice.encode({1: "one  two", 2: ""}[row.doc_id], 3)
        assert [row.ids, *row.next_ids] == [np.frombuffer(ids, "<i4").tolist() for _, ids in found]
        assert row.scores == [score for score, _ in found]


def test_texts_need_no_more_pieces_than_merging(model):
    """Merging is how the vocabulary was made; likely segmentations are about as short."""
    lattice = pieces.PieceLattice(open(model, "rb").read())
    merging = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")["text"].drop_null().to_pylist()
    texts = [" ".join(t.split()) for t in texts]
    own = sum(len(lattice.encode(t, 1)[0][1]) // 4 for t in texts)
    assert own <= 1.02 * sum(map(len, merging.encode(texts)))
    ids = np.frombuffer(lattice.encode("The committee published its findings.", 1)[0][1], "<i4")
    assert [lattice.texts[k] for k in ids] == ["▁The", "▁committee", "▁published", "▁its", "▁findings", "."]


def test_only_short_words_are_remembered(model):
    lattice = pieces.PieceLattice(open(model, "rb").read())
    for k in range(50):
        lattice.encode("日本語の文章" * 100 + str(k), 2)
    assert not lattice.words
