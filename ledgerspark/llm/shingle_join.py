"""Similarity join of documents on the Jaccard similarity of their word shingles.

Two sets that are similar enough share one of their rarest shingles. So each
set is listed under the rarest of its shingles only, rare first in one order
for all, and sets that meet there are compared in three cheap ways before
their shingles are: by size, by the places of the shared shingle, and by how
the shingles spread over ranges of hashes. What passes is joined into clusters,
and every pair of a cluster is compared once at most, on all its shingles.

Neither the lists nor the clusters are written out as pairs: each gives links
that connect what belongs together, fewer than it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.graphs import component_roots
from ledgerspark.llm.simhash import spanning_links
from ledgerspark.sources.tables import materialise

#: Members of a list or cluster that are compared within one task; larger ones are split into blocks of this size.
GROUP_BLOCK = 1024
#: Counters of how often shingles occur; many shingles share one, so only those that stand out count as frequent.
COUNTERS = 1 << 16
#: Ranges of hashes over which a set's shingles are counted.
RANGES = 256
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The hashes of a text's distinct shingles in ascending order; a text with fewer words is one shingle, one without words none."""
    tokens = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    count = max(1, len(tokens) - words + 1)
    total = np.full(count, min(len(tokens), words), np.uint64)
    for place in range(min(len(tokens), words)):
        total = (total ^ total >> np.uint64(31)) * _FACTORS[place % len(_FACTORS)] + hashes[place : place + count]
    return np.unique((total ^ total >> np.uint64(29)) * _FACTORS[0])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) % COUNTERS


def _spread(shingles: np.ndarray) -> bytes:
    counts = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % RANGES, minlength=RANGES)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """Of every document ``id``, ``text`` its set's size ``n``, name (``hi``, ``lo``) and ``spread``; and rows ``counter``, ``seen``."""
    fields = {"id": pa.int64(), "n": pa.int64(), "hi": pa.int64(), "lo": pa.int64(), "spread": pa.binary(), "counter": pa.int64(), "seen": pa.int64()}

    def table(**columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.record_batch([pa.array(columns[c], kind) if c in columns else pa.nulls(size, kind) for c, kind in fields.items()], list(fields))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            n, names, spreads = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, words)
                seen += np.bincount(_counter(shingles), minlength=COUNTERS)
                n.append(len(shingles))
                names.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                spreads.append(_spread(shingles))
            hi, lo = np.frombuffer(b"".join(names), np.int64).reshape(-1, 2).T
            yield table(id=batch.column(0), n=n, hi=hi, lo=lo, spread=spreads)
        used = np.flatnonzero(seen)
        yield table(counter=used, seen=seen[used])

    schema = "id long, n long, hi long, lo long, spread binary, counter long, seen long"
    return docs.mapInArrow(described, schema)


def frequency_levels(described: DataFrame) -> np.ndarray:
    """A level for each counter: 0 for what chance explains, more for counters with frequent shingles."""
    seen = np.zeros(COUNTERS)
    for row in described.where("counter is not null").groupBy("counter").agg(F.sum("seen").alias("seen")).collect():
        seen[row.counter] = row.seen
    usual = np.median(seen)
    return np.where(seen > usual + 6 * np.sqrt(usual) + 6, np.log2(np.maximum(seen - usual, 1)).astype(np.int64) + 1, 0).astype(np.uint8)


def rarest_shingles(docs: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``shingle``, the set's name (``hi``, ``lo``), its size ``n`` and the shingle's ``place``, for the rarest shingles of every set.

    If two sets are similar enough, one of these is common to both. Equal sets
    of a task are listed once.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set()
        for batch in batches:
            lists = []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, words)
                name = xxhash.xxh3_128_digest(shingles.tobytes())
                if len(shingles) and name not in known:
                    known.add(name)
                    n = len(shingles)
                    first = shingles[np.argsort(levels[_counter(shingles)], kind="stable")[: n + -n * percent // 100 + 1]]
                    hi, lo = np.frombuffer(name, np.int64)
                    lists.append(np.stack([first.view(np.int64), *[np.full(len(first), x) for x in (hi, lo, n)], np.arange(len(first))]))
            columns = np.concatenate(lists, axis=1) if lists else np.zeros((5, 0), np.int64)
            for at in range(0, columns.shape[1], 1 << 17):
                yield pa.record_batch([*columns[:, at : at + (1 << 17)]], ["shingle", "hi", "lo", "n", "place"])

    return docs.mapInArrow(listed, "shingle long, hi long, lo long, n long, place long")


def shared_shingles(entries: DataFrame) -> DataFrame:
    """The entries without repeated ones and without shingles that only one set has."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros((5, 0), np.int64)
        for batch in batches:
            rows = np.concatenate((before, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
            if not rows.size:
                continue
            rows = rows[:, np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0))]
            same = np.concatenate(([False], rows[0, 1:] == rows[0, :-1], [False]))
            out = (same[1:] | same[:-1])[:-1]
            # The last row waits for the next batch. The one before it stays too, marked as written, if it has the same shingle.
            keep = rows[:, :-1][:, out]
            yield pa.record_batch([*keep[:, keep[4] >= 0]], names)
            before = rows[:, -2:] if same[-2] else rows[:, -1:]
            if same[-2]:
                before = before.copy()
                before[4, 0] = -1
        if before.shape[1] == 2:
            yield pa.record_batch([*before[:, 1:]], names)

    names = entries.columns
    rows = entries.repartition("shingle").sortWithinPartitions("shingle", "hi", "lo")
    return rows.mapInArrow(shared, entries.schema)


def in_blocks(rows: DataFrame, group: str, member: str) -> DataFrame:
    """The rows with a ``cell``: any two members of a group meet in one, and none has more than about two blocks of them."""
    full = rows.groupBy(group).count().where(F.col("count") > GROUP_BLOCK)
    full = full.select(group, F.ceil(F.col("count") / GROUP_BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(member, F.lit(1)), F.col("parts")).cast("int")
    others = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: o != F.col("part"))
    )
    dealt = rows.join(full, group, "left").withColumn("part", part).withColumn("other", F.explode(others))
    part, other = F.coalesce("part", F.lit(0)), F.col("other")
    cell = F.xxhash64(group, F.least(part, other), F.greatest(part, other))
    return dealt.select(*rows.columns, cell.alias("cell"))


def by_cell(rows: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch]) -> DataFrame:
    """The distinct links ``a``, ``b`` that ``compare`` finds among whole cells."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column("cell").to_numpy()
            last = int(np.searchsorted(cell, cell[-1]))
            if last or (waiting and waiting[-1].column("cell")[-1].as_py() != cell[-1]):
                yield compare(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "a long, b long").distinct()


def _least_common(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """The shingles that two sets of these sizes must have in common."""
    return -(-percent * (x + y) // (100 + percent))


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def likely_links(entries: DataFrame, percent: int) -> DataFrame:
    """Links that connect all sets which share a listed shingle and pass the filters."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        cell, name, n, place = (rows.column(c).to_numpy() for c in ("cell", "set", "n", "place"))
        spread = np.frombuffer(b"".join(rows.column("spread").to_pylist()), np.uint8).reshape(-1, RANGES)
        label, at, step = np.arange(len(cell)), np.arange(len(cell)), 1
        while len(at := at[at + step < len(cell)]) and len(at := at[cell[at] == cell[at + step]]):
            a = at[label[at] != label[at + step]]
            b = a + step
            need = _least_common(n[a], n[b], percent)
            fits = (100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])) & (np.minimum(n[a] - place[a], n[b] - place[b]) >= need)
            a, b, need = a[fits], b[fits], need[fits]
            near = np.zeros(len(a), bool)
            for k in range(0, len(a), 1 << 14):
                s = slice(k, k + (1 << 14))
                apart = np.abs(spread[a[s]].astype(np.int16) - spread[b[s]]).sum(axis=1)
                near[s] = apart <= n[a[s]] + n[b[s]] - 2 * need[s]
            label = spanning_links(label, a[near], b[near])
            step += 1
        moved = np.flatnonzero(label != np.arange(len(label)))
        return _links(name[moved], name[label[moved]])

    return by_cell(in_blocks(entries, "shingle", "set"), compare)


def connected_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets: each set reached looks for similar ones among those not reached yet."""
    n = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(flat, np.cumsum(n)[:-1])
    wanted, links, left, reached = np.zeros(flat.max() + 1, np.int32), [], np.arange(len(sets)), []
    joined, ends = flat, np.cumsum(n)
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
            joined = joined[ends[0] :]
            ends = ends[1:] - ends[0]
            continue
        x = reached.pop()
        wanted[places[x]] = 1
        common = np.diff(np.concatenate(([0], np.cumsum(wanted[joined])))[np.concatenate(([0], ends))])
        wanted[places[x]] = 0
        similar = 100 * common >= percent * (n[x] + n[left] - common)
        if similar.any():
            links += [(x, y) for y in left[similar]]
            reached += left[similar].tolist()
            joined = joined[np.repeat(~similar, n[left])]
            left = left[~similar]
            ends = np.cumsum(n[left])
    return links


def similar_links(clusters: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of each cluster, from rows ``root``, ``set``, ``shingles``."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        cell, name = (rows.column(c).to_numpy() for c in ("cell", "set"))
        shingles = rows.column("shingles").combine_chunks()
        starts, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        sets = [values[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        found: list[tuple[int, int]] = []
        bounds = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            found += [(a + x, a + y) for x, y in connected_sets(sets[a:b], percent)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return _links(name[a], name[b])

    return by_cell(in_blocks(clusters, "root", "set"), compare)


def similar_groups(docs: DataFrame, text: str = "text", id_column: str = "doc_id", words: int = 4, percent: int = 85) -> DataFrame:
    """Every document with its number of distinct shingles and the smallest id reachable over similar documents.

    Returns ``id_column``, ``n_shingles`` and ``component_id``. Two documents are
    linked if the shingles they share are at least ``percent`` percent of those
    that either has. A-Z are lower-cased, and words are runs of other characters
    than ASCII white space. A text with fewer words than a shingle is one
    shingle; NULL, empty and blank texts have none and are linked with nothing.

    Equal sets are compared once. Rows that repeat an id are returned as often;
    rows with a NULL id are left out. An empty table gives an empty result.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    described = materialise(describe_sets(rows, words), "sets")
    own = described.where("id is not null").select("id", "n", "hi", "lo")
    sets = described.where("n > 0").groupBy("hi", "lo").agg(F.min("id").alias("set"), F.first("spread").alias("spread"))
    sets = materialise(sets, "distinct-sets")
    entries = materialise(shared_shingles(rarest_shingles(rows, words, percent, frequency_levels(described))), "shared-shingles")
    likely = likely_links(entries.join(sets, ["hi", "lo"]).select("shingle", "set", "n", "place", "spread"), percent)
    clusters = component_roots(likely).select(F.col("node").alias("set"), "root")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t, words).view(np.int64) for t in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["root", "set", "shingles"])

    texts = rows.join(clusters, rows.id == clusters.set).select("root", "set", "text")
    members = materialise(texts.mapInArrow(hashed, "root long, set long, shingles array<long>"), "clusters")
    roots = component_roots(similar_links(members, percent))
    placed = sets.join(roots, sets.set == roots.node, "left").select("hi", "lo", "set", F.coalesce("root", F.xxhash64("set")).alias("root"))
    smallest = placed.groupBy("root").agg(F.min("set").alias("component_id"))
    classes = placed.join(smallest, "root").select("hi", "lo", "component_id")
    return own.join(classes, ["hi", "lo"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
