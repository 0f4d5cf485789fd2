"""Encoding with a SentencePiece vocabulary: best and next best segmentations, and decoding.

Texts are cut before spaces that no piece can cross. A forward Viterbi pass scores
every position of a word's piece lattice. These
scores are exact estimates of what is left for an A-star search that runs
backwards from the end, so complete segmentations leave its queue in order of
their score.

Scores are logarithms of probabilities. A unigram vocabulary brings them along. A
byte-pair vocabulary has the order of its merges instead, most frequent first;
by the law of Zipf and Mandelbrot a piece's probability falls with its place in this order.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import insort
from collections.abc import Iterator
from functools import cache
from itertools import count
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What SentencePiece writes for a space.
SPACE = "▁"
#: Score of a character without a piece, below the lowest score of the vocabulary.
UNKNOWN_PENALTY = 10.0
#: Scores are multiples of 1 / EXACT, so that their sums are exact and equal ways to segment a very long word compare as equal.
EXACT = 1 << 20
#: What the law of Zipf and Mandelbrot adds to a piece's place; the most frequent pieces are less frequent than their place alone says.
ZIPF_OFFSET = 30
#: Segmented words that a worker remembers, and the characters of the longest of them: under 300 MB for two segmentations each.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 40

#: A score and token ids as little-endian 32-bit numbers.
Segmentation = tuple[float, bytes]
#: Of a word the best score and ids, what its second segmentation loses, and all its segmentations.
Word = tuple[float, bytes, float, tuple[Segmentation, ...]]


class PieceLattice:
    """N-best segmentation of words with the scores of a vocabulary."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        special = [vocabulary.is_control(k) or vocabulary.is_unknown(k) or vocabulary.is_byte(k) for k in range(size)]
        self.texts = [vocabulary.id_to_piece(k) for k in range(size)]
        usable = [k for k in range(size) if not special[k]]
        scores = {k: round(v * EXACT) / EXACT for k, v in _log_probabilities({k: vocabulary.get_score(k) for k in usable}).items()}
        crossed = {t[at - 1] for t in (self.texts[k] for k in usable) for at in range(1, len(t)) if t[at] == SPACE}
        self.cuts = re.compile(SPACE + (f"(?<![{re.escape(''.join(sorted(crossed)))}]{SPACE})" if crossed else ""))
        self.finder = ahocorasick.Automaton()
        for k in usable:
            self.finder.add_word(self.texts[k], (len(self.texts[k]), scores[k], _written([k])))
        self.finder.make_automaton()
        self.characters = {self.texts[k] for k in usable if len(self.texts[k]) == 1}
        self.bytes = {int(self.texts[k][3:5], 16): k for k in range(size) if vocabulary.is_byte(k)}
        self.byte_values = {k: b for b, k in self.bytes.items()}
        self.unknown = vocabulary.unk_id()
        self.lowest = min(scores.values()) - UNKNOWN_PENALTY
        self.words: dict[str, Word] = {}
        self.best = 0

    def _edges(self, word: str) -> list[list[tuple[int, float, bytes]]]:
        """For every position the pieces that end there: length, score and id.

        A character without a piece of its own is written in bytes.
        """
        edges: list[list[tuple[int, float, bytes]]] = [[] for _ in range(len(word) + 1)]
        for last, piece in self.finder.iter(word):
            edges[last + 1].append(piece)
        if not self.characters.issuperset(word):
            for at, character in enumerate(word):
                if character not in self.characters:
                    raw = character.encode("utf-8", "replace")
                    edges[at + 1].append((1, self.lowest, _written([self.bytes.get(b, self.unknown) for b in raw])))
        return edges

    def segment(self, word: str, best: int) -> list[Segmentation]:
        """The ``best`` segmentations with the highest scores, in order.

        Every entry of the queue stands for other segmentations and carries the exact
        score of its best one, so entries beyond the ``best`` highest are never needed.
        """
        edges, ahead = self._edges(word), [0.0]
        for end in range(1, len(edges)):
            ahead.append(max([ahead[end - length] + score for length, score, _ in edges[end]]))
        found: list[Segmentation] = []
        tick = 0
        queue: list[tuple] = [(ahead[-1], tick, len(word), 0.0, None)]
        while queue:
            _, _, at, behind, chain = queue.pop()
            if at == 0:
                ids = []
                while chain:
                    ids.append(chain[0])
                    chain = chain[1]
                found.append((behind, b"".join(ids)))
                best -= 1
                continue
            for length, score, own in edges[at]:
                score += behind
                total = score + ahead[at - length]
                if len(queue) < best or total > queue[0][0]:
                    tick += 1
                    insort(queue, (total, tick, at - length, score, (own, chain)))
                    if len(queue) > best:
                        del queue[0]
        return found

    def _look_up(self, word: str) -> Word:
        options = tuple(self.segment(SPACE + word, self.best))
        score, ids = options[0]
        found = score, ids, score - options[1][0] if len(options) > 1 else math.inf, options
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = found
        return found

    def encode(self, text: str, best: int) -> list[Segmentation]:
        """The ``best`` segmentations of a text. No piece crosses a cut, so the parts combine freely; spaces in a row stay with the word after them."""
        if best != self.best:
            self.words, self.best = {}, best
        known = self.words.get
        words = [known(word) or self._look_up(word) for word in self.cuts.split(SPACE + text.replace(" ", SPACE))[1:]]
        scores, ids, losses, options = zip(*words, strict=True)
        total, found = sum(scores), []
        for loss, changed in _least_losses(losses, options, best):
            other = ids
            if changed:
                other = list(ids)
                for word, level in changed.items():
                    other[word] = options[word][level][1]
            found.append((total - loss, b"".join(other)))
        return found

    def decode(self, ids: bytes) -> str:
        """The text of token ids: the inverse of ``encode``, but for the space symbol, which becomes a space."""
        raw = bytearray()
        for k in np.frombuffer(ids, "<i4").tolist():
            raw += bytes([self.byte_values[k]]) if k in self.byte_values else self.texts[k].encode()
        return raw.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def _log_probabilities(scores: dict[int, float]) -> dict[int, float]:
    """The scores of a unigram vocabulary as they are; those of a byte-pair vocabulary, 0, -1, -2 and so on in the order of merges, by the law of Zipf and Mandelbrot."""
    if any(score > 0 or score % 1 for score in scores.values()):
        return scores
    places = {k: place for place, k in enumerate(sorted(scores, key=lambda k: (-scores[k], k)), ZIPF_OFFSET)}
    total = math.log(sum(1 / place for place in places.values()))
    return {k: -math.log(place) - total for k, place in places.items()}


def _written(ids: list[int]) -> bytes:
    return np.array(ids, "<i4").tobytes()


def _least_losses(losses: tuple[float, ...], options: tuple[tuple[Segmentation, ...], ...], best: int) -> list[tuple[float, dict[int, int]]]:
    """The ``best`` ways to change words to lower options, by the score lost; the first changes nothing.

    ``losses`` are those of each word's second option. Changes are sorted by them; the
    last of the ``best`` ways needs no word beyond the first ``best`` - 1. A way is extended by the next word in this
    order, moves its last change on to it, or takes that word's next option.
    """
    order = [change for change in heapq.nsmallest(best - 1, zip(losses, count())) if change[0] < math.inf]
    found, tick = [(0.0, {})], count()
    queue = [(order[0][0], next(tick), 0, {order[0][1]: 1})] if order else []
    while queue and len(found) < best:
        loss, _, at, changed = heapq.heappop(queue)
        found.append((loss, changed))
        word = order[at][1]
        own, level = options[word], changed[word]
        if level + 1 < len(own):
            heapq.heappush(queue, (loss + own[level][0] - own[level + 1][0], next(tick), at, changed | {word: level + 1}))
        if at + 1 < len(order):
            step, following = order[at + 1]
            heapq.heappush(queue, (loss + step, next(tick), at + 1, changed | {following: 1}))
            if level == 1:
                rest = {k: v for k, v in changed.items() if k != word}
                heapq.heappush(queue, (loss - order[at][0] + step, next(tick), at + 1, rest | {following: 1}))
    return found


@cache
def _lattice(model: bytes) -> PieceLattice:
    return PieceLattice(model)


def encode_documents(docs: DataFrame, model_file: str, best: int = 2, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The ``best`` segmentations of every text with the highest scores.

    Returns ``id_column``, the first one's ``ids``, the ``scores`` of all
    (descending) and ``next_ids``, the ids of those after the first. Line breaks and
    other characters without a piece are written in bytes. NULL counts as the
    empty text, which is the space symbol alone.
    """
    model = Path(model_file).read_bytes()
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text), F.lit("")).alias("__text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [lattice.encode(t, best) for t in part.column(1).to_pylist()]
                ids = pa.array([np.frombuffer(f[0][1], "<i4") for f in found], pa.list_(pa.int32()))
                scores = pa.array([[s for s, _ in f] for f in found], pa.list_(pa.float64()))
                others = pa.array([[np.frombuffer(own, "<i4") for _, own in f[1:]] for f in found], pa.list_(pa.list_(pa.int32())))
                yield pa.record_batch([part.column(0), ids, scores, others], [id_column, "ids", "scores", "next_ids"])

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(encoded, f"`{id_column}` {kind}, ids array<int>, scores array<double>, next_ids array<array<int>>")


def decode_documents(encoded: DataFrame, model_file: str, ids: str = "ids", name: str = "text") -> DataFrame:
    """The rows with the text of their token ids in column ``name``."""
    model = Path(model_file).read_bytes()
    rows = encoded.select("*", F.coalesce(F.col(ids), F.array()).alias("__ids"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for batch in batches:
            texts = [lattice.decode(_written(t)) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string())], names)

    schema = encoded.select("*").schema.add(name, "string")
    names = schema.names
    return rows.mapInArrow(decoded, schema)
