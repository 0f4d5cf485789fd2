"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted by a multikey three-way quicksort of suffix pointers. Each
task turns its texts into word numbers, merges equal suffixes of two and three
words, and sends them to buckets by their leading words. A bucket is split
word by word into smaller, equal and larger suffixes; equal ones go on to the
next word until the longest phrase is reached. Their number is the phrase's
count, and a part with too few suffixes is given up at once.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.tables import materialise

#: Words that a task numbers and merges at a time; its memory is bounded by them and by its longest text.
BLOCK_WORDS = 1 << 22
#: Bytes of a text that are cut into words at a time.
SLICE_BYTES = 1 << 20
#: Suffixes that are sorted at a time.
BUCKET_SUFFIXES = 1 << 21
#: A byte that no UTF-8 text has: it stands between two pieces of text.
_CUT = b"\xff"
_PIECES = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\n\v\f\r", string.ascii_lowercase.encode() + _CUT * 10)


class Block:
    """Words of many texts as numbers; every language has words of its own."""

    def __init__(self) -> None:
        self.numbers = count(1)
        self.words: dict[str, dict[bytes, int]] = {}
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        if lang not in self.words:
            self.words[lang] = defaultdict(self.numbers.__next__, {_CUT: 0})
        number, data, at = self.words[lang].__getitem__, text.encode().translate(_PIECES).replace(_CUT, b" \xff ") + b" \xff", 0
        while at < len(data):
            end = data.find(b" ", at + SLICE_BYTES) % (len(data) + 1)
            tokens = data[at:end].split()
            self.texts.append(np.fromiter(map(number, tokens), np.int64, len(tokens)))
            self.size += len(tokens)
            at = end

    def vocabulary(self) -> tuple[list[str], list[bytes]]:
        """The language and the word of every number from 1."""
        pairs = sorted((n, lang, word) for lang, known in self.words.items() for word, n in known.items() if n)
        return [p[1] for p in pairs], [p[2] for p in pairs]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    block = Block()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            block.add(lang, text)
            if block.size >= BLOCK_WORDS:
                yield block
                block = Block()
    if block.size:
        yield block


def _hashes(langs: list[str], words: list[bytes], seed: int) -> np.ndarray:
    """A positive 63-bit number for each language's word."""
    of = {lang: xxhash.xxh3_64_intdigest(lang, seed) for lang in set(langs)}
    return np.array([xxhash.xxh3_64_intdigest(w, of[g]) >> 1 or 1 for g, w in zip(langs, words, strict=True)], np.int64)


def word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """``lang``, ``word``, its hash ``h`` and how often it occurs, from rows ``lang``, ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            langs, words = block.vocabulary()
            n = np.bincount(np.concatenate(block.texts), minlength=len(words) + 1)[1:]
            names = pa.array(words, pa.binary()).cast(pa.string())
            for at in range(0, len(words), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield pa.record_batch([pa.array(langs[part], pa.string()), names[part], _hashes(langs[part], words[part], seed), n[part]], ["lang", "word", "h", "n"])

    rows = texts.mapInArrow(counted, "lang string, word string, h long, n long")
    return rows.groupBy("lang", "word", "h").agg(F.sum("n").alias("n"))


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns of 63-bit numbers, each number written once and then named by its place."""
    names, places = np.unique(np.concatenate(columns), return_inverse=True)
    return zstandard.compress(np.int64(len(names)).tobytes() + names.tobytes() + places.astype(np.uint32).tobytes(), 1)


def _unpacked(packed: bytes, columns: int) -> np.ndarray:
    raw = zstandard.decompress(packed)
    end = 8 + 8 * int(np.frombuffer(raw, np.int64, 1)[0])
    return np.frombuffer(raw[8:end], np.int64)[np.frombuffer(raw, np.uint32, -1, end)].reshape(columns, -1)


def equal_prefixes(suffixes: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffixes of at least this weight, and their weights, by three-way quicksort on one word at a time.

    ``suffixes`` has a row for each word position. All parts of one round are
    split together, each by the median of three of its own words.
    """
    depths, found, sums = len(suffixes), [], []
    rows = np.arange(suffixes.shape[1])
    part, depth = np.zeros(len(rows), np.int64), np.zeros(1, np.int64)
    while len(rows):
        word = suffixes[depth[part], rows]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        last = np.append(first[1:], len(rows)) - 1
        pivot = np.sort([word[first], word[(first + last) // 2], word[last]], axis=0)[1]
        side = np.sign(word - pivot[part])
        parts, new_depth, new_rows, new_part = 0, [], [], []
        for which in (-1, 0, 1):
            chosen = np.flatnonzero(side == which)
            weight = np.bincount(part[chosen], weights[rows[chosen]], len(depth))
            deeper = depth + (which == 0)
            if which == 0:
                done = np.flatnonzero((weight >= least) & (deeper == depths))
                a_row = np.zeros(len(depth), np.int64)
                a_row[part[chosen]] = rows[chosen]
                found.append(suffixes[:, a_row[done]])
                sums.append(weight[done])
            goes_on = (weight >= least) & (deeper < depths)
            chosen = chosen[goes_on[part[chosen]]]
            new_rows.append(rows[chosen])
            new_part.append((np.cumsum(goes_on) - 1 + parts)[part[chosen]])
            new_depth.append(deeper[goes_on])
            parts += int(goes_on.sum())
        rows, part, depth = np.concatenate(new_rows), np.concatenate(new_part), np.concatenate(new_depth)
    if not found:
        return suffixes[:, :0], weights[:0]
    return np.concatenate(found, axis=1), np.concatenate(sums).astype(np.int64)


def merged_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of two and of three word numbers (the third 0 for two) without a 0 between them, and how often each occurs."""
    a, b, c = ids[:-1], ids[1:], np.append(ids[2:], 0)
    whole = (a > 0) & (b > 0)
    pairs, place, n = np.unique(a[whole] << 32 | b[whole], return_inverse=True, return_counts=True)
    c = c[whole]
    triples, m = np.unique(place[c > 0] << 32 | c[c > 0], return_counts=True)
    first = np.concatenate((pairs, pairs[triples >> 32]))
    third = np.concatenate((np.zeros(len(pairs), np.int64), triples & 0xFFFFFFFF))
    return np.stack((first >> 32, first & 0xFFFFFFFF, third)), np.concatenate((n, m))


def phrase_counts(texts: DataFrame, seed: int, total: int, least: int) -> DataFrame:
    """The word hashes ``a``, ``b``, ``c`` (0 for two words) and the count ``f`` of all phrases that occur often enough."""
    buckets = max(1, -(-2 * total // BUCKET_SUFFIXES))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            name = np.concatenate(([0], _hashes(*block.vocabulary(), seed)))
            words, n = merged_suffixes(np.concatenate(block.texts))
            words = name[words]
            mixed = (words * np.array([[3], [5], [7]])).sum(axis=0).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            bucket = ((mixed >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            for part in np.split(order, starts[1:]) if len(order) else []:
                yield pa.record_batch([[int(bucket[part[0]])], [_packed([*words[:, part], n[part]])]], ["bucket", "suffixes"])

    def sort(parts: list[bytes]) -> pa.RecordBatch:
        columns = np.concatenate([_unpacked(p, 4) for p in parts], axis=1)
        phrases, f = equal_prefixes(columns[:3], columns[3], least)
        return pa.record_batch([*phrases, f], ["a", "b", "c", "f"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts = None, []
        for batch in batches:
            for k, suffixes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if k != bucket and parts:
                    yield sort(parts)
                    parts = []
                bucket = k
                parts.append(suffixes)
        if parts:
            yield sort(parts)

    rows = texts.mapInArrow(dealt, "bucket long, suffixes binary").repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(counted, "a long, b long, c long, f long")


def first_of_each(rows: DataFrame, group: str, order: str, most: int) -> DataFrame:
    """The first ``most`` rows of each group with their ``rank``; all groups are first ranked in parts, so no task gets a large one whole."""
    rows = materialise(rows, "ranked")
    parts = max(1, int((rows.count() / most) ** 0.5))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    for keys in ([group, "part"], [group]):
        rank = F.expr(f"row_number() over (partition by {', '.join(keys)} order by {order})")
        dealt = dealt.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)
    return dealt.drop("part")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, contained: int = 50, most: int = 2000
) -> DataFrame:
    """The ``most`` strongest phrases of two or three words of each language.

    A-Z are lower-cased, texts are cut at ``. , ; : ! ?`` and line ends, and words
    are what stands between spaces and tabs. A phrase that occurs ``a`` times,
    ``least`` or more, is split into the two parts that explain it best; if they
    occur ``l`` and ``r`` times, its score is a² / (l r), in millionths and rounded
    down. A phrase is left out if a longer one that holds it occurs at least
    ``contained`` percent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``, ordered by score, count and phrase. NULL texts
    count as empty and a NULL language as ``und``. Copies of a text count each
    time. An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    for seed in count():
        words = materialise(word_counts(texts, seed), "words")
        if words.groupBy("h").count().where("count > 1").isEmpty():
            break
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    phrases = materialise(phrase_counts(texts, seed, total, least), "phrases")
    known = words.where(F.col("n") >= least)

    def word(name: str) -> DataFrame:
        return known.select(F.col("h").alias(name), F.col("word").alias(f"word_{name}"), F.col("n").alias(f"f_{name}"))

    def pair(first: str, second: str) -> DataFrame:
        return phrases.where("c = 0").select(F.col("a").alias(first), F.col("b").alias(second), F.col("f").alias(f"f_{first}{second}"))

    def scored(a: str, l: str, r: str) -> Column:
        a, l, r = (f"cast({x} as decimal(16, 0))" for x in (a, l, r))
        return F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})")

    first = word("a").join(known.select(F.col("h").alias("a"), "lang"), "a")
    triples = phrases.where("c <> 0")
    longer = triples.select("a", "b", "f").union(triples.select("b", "c", "f")).groupBy("a", "b").agg(F.max("f").alias("longer"))
    pairs = phrases.where("c = 0").join(longer, ["a", "b"], "left").where(F.coalesce(100 * F.col("longer") < contained * F.col("f"), F.lit(True)))
    pairs = pairs.join(first, "a").join(word("b"), "b")
    pairs = pairs.select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("f").alias("a"), F.col("f_a").alias("l"), F.col("f_b").alias("r"))
    pairs = pairs.withColumn("score", scored("a", "l", "r"))
    triples = triples.join(pair("a", "b"), ["a", "b"]).join(pair("b", "c"), ["b", "c"]).join(first, "a").join(word("b"), "b").join(word("c"), "c")
    triples = triples.withColumns({"early": scored("f", "f_a", "f_bc"), "late": scored("f", "f_ab", "f_c")})
    late = F.col("late") < F.col("early")
    triples = triples.select(
        "lang",
        F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"),
        F.col("f").alias("a"),
        F.when(late, F.col("f_ab")).otherwise(F.col("f_a")).alias("l"),
        F.when(late, F.col("f_c")).otherwise(F.col("f_bc")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    best = first_of_each(pairs.unionByName(triples), "lang", "score desc, a desc, phrase", most)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
