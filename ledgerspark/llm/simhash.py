"""Near-duplicate documents by SimHash fingerprints.

Every fingerprint pair within ``max_bits`` is found by a generalised
pigeonhole filter: the 64 bits are grouped into blocks, correlated bits
together, and each block gets its own threshold. If the thresholds add up to
``max_bits - blocks + 1``, a pair within ``max_bits`` differs in some block by
no more than that block's threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.graphs import component_roots
from ledgerspark.sources.tables import materialise

BITS = 64
#: Fingerprints of one bucket that are compared within one task; fuller buckets are split into blocks of this size.
BUCKET_BLOCK = 1024
#: Cost of shuffling one row, in comparisons of two fingerprints.
ROW_COST = 200.0
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def text_fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text as an unsigned number.

    A-Z are lower-cased and words are runs of other characters than ASCII
    white space. A bit is set when it is set in more than half of the hashes of
    all shingles, repeats included. A text with fewer words is one shingle; a
    text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    count = max(1, len(words) - words_per_shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:count].tolist()
    stops = ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    ones, block = np.zeros(BITS, np.int64), 1 << 16
    for at in range(0, count, block):
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[at : at + block], stops[at : at + block], strict=True)]
        raw = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(raw, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", id_column: str = "doc_id", words_per_shingle: int = 3) -> DataFrame:
    """``id`` and the fingerprint ``fp`` (its 64 bits as a signed long) of every document."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t, words_per_shingle) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(mapped, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def _pair_counts(fps: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j, as a 64 x 64 matrix over all of them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.record_batch([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel().astype(np.int64))], ["cell", "n"])

    cells = fps.select("fp").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    matrix = np.zeros(BITS * BITS)
    for row in cells.collect():
        matrix[row.cell] = row.n
    return matrix.reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, blocks: int) -> list[list[int]]:
    """The bits in blocks of nearly equal width, each grown by the bit most correlated with it."""
    left, out = set(range(len(correlation))), []
    for k in range(blocks):
        width = -(-len(left) // (blocks - k))
        block = [max(left, key=lambda b: (correlation[b, sorted(left)].sum(), -b))]
        left.remove(block[0])
        while len(block) < width:
            best = max(left, key=lambda b: (correlation[b, block].sum(), -b))
            block.append(best)
            left.remove(best)
        out.append(sorted(block))
    return out


def _block_costs(ones: np.ndarray, total: float, most: int) -> list[float]:
    """Estimated cost of a block at thresholds -1 (not probed), 0, 1 ... ``most``.

    Values that each lost up to t bits can meet when 2 t bits differ, so the
    candidates are the pairs that differ in no more of the block's bits.
    """
    differ = np.array([1.0])
    for p in ones:
        q = 2 * p * (1 - p)
        differ = np.convolve(differ, [1 - q, q])
    costs, keys, choose = [0.0], 0.0, 1.0
    for t in range(most + 1):
        keys += choose
        choose *= max(ones.sum() - t, 0) / (t + 1)
        costs.append(total * total / 2 * differ[: 2 * t + 1].sum() + ROW_COST * total * keys)
    return costs


def allocate_thresholds(pair_counts: np.ndarray, total: float, max_bits: int) -> list[tuple[list[int], int]]:
    """Blocks of bits with their thresholds, of least estimated cost over the number of blocks.

    For a given number of blocks, dynamic programming over the blocks finds
    the thresholds that add up to ``max_bits - blocks + 1``.
    """
    ones = np.diag(pair_counts) / max(total, 1)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    correlation = np.abs(pair_counts / max(total, 1) - np.outer(ones, ones)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for count in range(max(1, min(2, max_bits + 1)), max_bits + 2):
        blocks = group_bits(correlation, count)
        most = max(0, min(2, max_bits - count + 1))
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for block in blocks:
            costs, longer = _block_costs(ones[block], total, most), {}
            for spent, (cost, chosen) in plans.items():
                for t in range(-1, most + 1):
                    option = (cost + costs[t + 1], [*chosen, t])
                    longer[spent + t] = min(longer.get(spent + t, option), option)
            plans = longer
        cost, chosen = plans.get(max_bits - count + 1, (np.inf, []))
        if cost < best[0]:
            best = (cost, [(b, t) for b, t in zip(blocks, chosen, strict=True) if t >= 0])
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _bucket_keys(fp: Column, number: int, bits: list[int], threshold: int) -> Column:
    """The block's value with up to ``threshold`` of its set bits cleared, in every way.

    Two values that differ in no more bits than that share the key that has
    their common bits.
    """
    value = fp.bitwiseAND(F.lit(_signed(bits)))
    cleared = F.array(*[F.lit(_signed(c)) for n in range(threshold + 1) for c in combinations(bits, n)])
    fits = F.filter(cleared, lambda c: value.bitwiseAND(c) == c)
    return F.transform(fits, lambda c: F.xxhash64(F.lit(number), value.bitwiseXOR(c)))


def spanning_links(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (each item's group as its smallest member) after joining the groups of all a and b."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label != label[label]).any():
            label = label[label]


def _near(cell: np.ndarray, fp: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links that connect all fingerprints within ``max_bits`` in each run of equal cells, at most one per row."""
    label, at, step = np.arange(len(fp)), np.arange(len(fp)), 1
    while len(at := at[at + step < len(fp)]) and len(at := at[cell[at] == cell[at + step]]):
        near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= max_bits]
        label = spanning_links(label, near, near + step)
        step += 1
    moved = np.flatnonzero((label != np.arange(len(fp))) & (fp != fp[label]))
    return pa.record_batch([pa.array(fp[moved].view(np.int64)), pa.array(fp[label[moved]].view(np.int64))], ["a", "b"])


def near_links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp``: everything within ``max_bits`` is connected.

    Each compared group reports a spanning forest, not all of its pairs. A
    bucket that many fingerprints share is dealt out as pairs of blocks of
    bounded size, so no task holds it whole and no member is skipped.
    """
    total = fps.count()
    plan = allocate_thresholds(_pair_counts(fps), total, max_bits)
    fp = F.col("fp")
    keys = F.concat(*[_bucket_keys(fp, k, bits, t) for k, (bits, t) in enumerate(plan)])
    entries = materialise(fps.select("fp", F.explode(keys).alias("bucket")), "buckets")
    full = entries.groupBy("bucket").count().where(F.col("count") > BUCKET_BLOCK)
    full = full.select("bucket", F.ceil(F.col("count") / BUCKET_BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("parts")).cast("int")
    dealt = entries.join(full, "bucket", "left").withColumn("part", part)
    others = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: o != F.col("part"))
    )
    dealt = dealt.select("fp", "bucket", "part", F.explode(others).alias("other"))
    part, other = F.coalesce("part", F.lit(0)), F.col("other")
    cells = dealt.select(F.xxhash64("bucket", F.least(part, other), F.greatest(part, other)).alias("cell"), "fp")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, fps = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            cell = np.concatenate((cell, batch.column(0).to_numpy()))
            fps = np.concatenate((fps, batch.column(1).to_numpy().view(np.uint64)))
            if len(cell):
                whole = int(np.searchsorted(cell, cell[-1]))
                yield _near(cell[:whole], fps[:whole], max_bits)
                cell, fps = cell[whole:], fps[whole:]
        yield _near(cell, fps, max_bits)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", words_per_shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Every document with its fingerprint and the smallest id reachable over links.

    Returns ``id_column``, ``fingerprint`` (16 lowercase hexadecimal digits)
    and ``component_id``. Documents whose fingerprints differ in at most
    ``max_bits`` bits are linked. NULL and empty texts have fingerprint zero and
    are linked like any other; equal fingerprints count once in the search.
    Rows with a NULL id get a component through the other rows of their group,
    or NULL. An empty table gives an empty result.
    """
    rows = materialise(fingerprints(docs, text, id_column, words_per_shingle), "fingerprints")
    distinct = materialise(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = component_roots(near_links(distinct.select("fp"), max_bits))
    placed = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", F.xxhash64("fp")).alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = placed.join(smallest, "root").select("fp", "component_id")
    return rows.join(classes, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", words_per_shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """One document of each group stays, that with the smallest id; columns as they came.

    Of rows that repeat this id, one stays. Rows with a NULL id stay, one for
    each distinct text.
    """
    groups = near_duplicate_groups(docs, text, id_column, words_per_shingle, max_bits)
    gone = groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("__gone")).distinct()
    left = docs.join(gone, F.col(id_column) == F.col("__gone"), "left_anti")
    unnamed = F.when(F.col(id_column).isNull(), F.xxhash64(text))
    return left.withColumn("__unnamed", unnamed).dropDuplicates([id_column, "__unnamed"]).drop("__unnamed")
