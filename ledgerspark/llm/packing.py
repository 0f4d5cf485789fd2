"""Best-fit packing of tokenised documents into sequences of fixed capacity."""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ledgerspark.sources.tables import materialise

#: Split rule of the byte-level vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a worker remembers, and the characters of the longest of them: under 150 MB.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 40
#: Pieces of one length are numbered in so many parts at once.
RANK_PARTS = 256
END_OF_DOCUMENT = 0


def _byte_symbols() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


@cache
def text_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit numbers.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file. A
    token never has white space after another character, so words are encoded
    once, with the space before them, and then looked up. Texts with a space
    after other white space are encoded whole.
    """
    spec = json.loads(tokenizer_json)
    symbols = _byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(symbols[c] for c in k): v for k, v in spec["model"]["vocab"].items() if k not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    space_after_space = re.compile(r"\s ")

    def encoded(part: str) -> bytes:
        ids = encoding.encode(part, allowed_special="all") if "<" in part else encoding.encode_ordinary(part)
        return np.array(ids, "<u4").tobytes()

    class SpacedWords(dict):
        def __missing__(self, word: str) -> bytes:
            out = encoded(" " + word)
            if len(word) <= LONGEST_REMEMBERED:
                if len(self) >= REMEMBERED:
                    self.clear()
                self[word] = out
            return out

    words = SpacedWords()

    def encode(text: str) -> bytes:
        if space_after_space.search(text):
            return encoded(text)
        first, *rest = text.split(" ")
        return encoded(first) + b"".join(map(words.__getitem__, rest))

    return encode


def cut_points(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece: full ones, after a shorter first one where the length asks for it."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, text: str = "text", id_column: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """The pieces of every document's tokens, an end-of-document token included.

    Returns ``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, on
    request, the token ids themselves.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_json)
        for batch in batches:
            source, found, ids = [], [], []
            for row, value in enumerate(batch.column(1).to_pylist()):
                tokens = encode(value or "") + end
                for piece, (start, length) in enumerate(cut_points(len(tokens) // 4, capacity)):
                    own = tokens[4 * start : 4 * (start + length)]
                    source.append(row)
                    found.append((piece, start, length, zlib.crc32(own)))
                    if with_ids:
                        ids.append(np.frombuffer(own, "<u4").astype(np.int32))
            numbers = np.array(found, np.int64).reshape(-1, 4).T
            columns = [pa.array(numbers[0].astype(np.int32)), *map(pa.array, numbers[1:])]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.record_batch([batch.column(0).take(pa.array(source, pa.int64())), *columns], names)

    schema = rows.select("id").schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    schema = schema.add("ids", ArrayType(IntegerType())) if with_ids else schema
    names = schema.names
    return rows.mapInArrow(cut, schema)


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, from how many there are of each length: best fit, longest first.

    Pieces in order of length and sequences in order of their gap are both
    kept as runs of equals. One sweep places all pieces of a length: they go to
    the smallest gaps that hold them, each sequence of a run takes as many as
    fit, ranks decide which piece goes to which sequence, and the gaps shrink
    for the next sweep. A run ``(length, rank, each, sequence, offset)`` says
    that the pieces of this length from ``rank`` on go in groups of ``each`` to
    consecutive sequences, at ``offset``. Lengths are at most ``capacity``, so
    the sweeps do not grow with the number of documents.
    """
    runs, gaps, opened = [], [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                fresh = -(-left // (capacity // length))
                gaps.append((capacity, opened, fresh))
                opened += fresh
            gap, sequence, number = gaps.pop(at)
            each = min(gap // length, left)
            taken = min(number, left // each)
            runs.append((length, rank, each, sequence, capacity - gap))
            rank, left = rank + taken * each, left - taken * each
            if gap > each * length:
                insort(gaps, (gap - each * length, sequence, taken))
            if number > taken:
                insort(gaps, (gap, sequence + taken, number - taken))
    return runs


def _ranked(pieces: DataFrame) -> DataFrame:
    """The pieces with their ``rank`` among all of equal length, numbered in parts of bounded share."""
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(RANK_PARTS)))
    sizes = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece"))
    return parted.withColumn("own", own).join(sizes, ["length", "part"]).withColumn("rank", F.col("before") + F.col("own") - 1)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, text: str = "text", id_column: str = "doc_id", with_ids: bool = False
) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` tokens.

    Returns ``id_column``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, on request, the piece's token ``ids``. Only
    documents longer than ``capacity`` are cut. NULL counts as the empty text,
    which still has its end-of-document token. Repeated rows are packed as
    often as they occur. An empty table gives an empty result.
    """
    pieces = materialise(token_pieces(docs, Path(tokenizer_file).read_text(encoding="utf-8"), capacity, text, id_column, with_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(best_fit_runs(counts, capacity)), np.int64).reshape(-1, 5)
    lengths, ranks = runs[:, 0], runs[:, 1]
    order = lengths << 48 | ranks
    ranked = _ranked(pieces).select(*pieces.columns, "rank")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = runs[np.searchsorted(order, length << 48 | rank, side="right") - 1]
            group, place = np.divmod(rank - run[:, 1], run[:, 2])
            where = [pa.array(run[:, 3] + group), pa.array(run[:, 4] + place * length)]
            yield pa.record_batch([*batch.columns[:-1], *where], names)

    schema = pieces.select("*").schema.add("sequence_id", "long").add("offset", "long")
    names = schema.names
    out = ranked.mapInArrow(placed, schema).withColumnRenamed("id", id_column)
    return out.select(*[c for c in out.columns if c != "ids"], *(["ids"] if with_ids else []))
