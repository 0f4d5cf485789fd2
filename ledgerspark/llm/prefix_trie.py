"""The prefix trie of a set of conversations: how many share each opening, and what sharing it would save.

A node is a distinct sequence of first turns. The trie is peeled from the
longest conversations upwards: at each depth the conversations that end there
join the nodes left over from below, equal sequences merge into one node, and
then every node loses its last turn. Each node is found and summed up in the
same pass.

Below an opening that few conversations share, one task peels them all; only
the openings that many share are peeled by a shuffle for each depth. So the
number of rounds is the depth at which crowds part, not the longest
conversation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.tables import materialise

#: Different conversations with a common opening that one task may peel.
GROUP_PATHS = 256
#: Ids written into one row before their digest is taken.
IDS_PER_ROW = 1 << 16
NO_IDS = hashlib.sha256(b"").hexdigest()
WORDS = r"[^\x20\x09-\x0D]+"
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: A node with the names and last words of all nodes above it; ``top`` marks those whose parent is not complete yet.
NODE = (
    "depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "names array<binary>, words array<long>, top boolean"
)


def conversation_paths(turns: DataFrame, id_column: str, order: list[str], role: str, text: str, ids: DataFrame | None) -> DataFrame:
    """``id`` of every conversation, the ``names`` of its nodes from the root, and the ``words`` of each node's last turn.

    A node's name digests its turns one after the other.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    digest = F.md5(F.concat(F.char_length(said[0]).cast("string"), F.lit(":"), *said))
    turn = [digest.alias("turn"), F.regexp_count(said[1], F.lit(WORDS)).cast("long").alias("words")]
    placed = F.struct(*[F.col(c).alias(f"o{k}") for k, c in enumerate(order)], *turn)
    rows = turns.select(F.col(id_column).cast("long").alias("id"), placed.alias("said"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_column).cast("long").alias("id")).distinct(), allowMissingColumns=True)
    rows = rows.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for path in batch.column(1).to_pylist():
                names.append([hashlib.md5(b"").digest()])
                for digest in path:
                    names[-1].append(hashlib.md5(names[-1][-1] + digest.encode()).digest())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.list_(pa.binary())), batch.column(2)], ["id", "names", "words"])

    rows = rows.select("id", "said.turn", F.concat(F.array(F.lit(0).cast("long")), "said.words").alias("words"))
    return rows.mapInArrow(named, "id long, names array<binary>, words array<long>")


def peel(paths: list[dict], top: int) -> Iterator[dict]:
    """All nodes from the longest of the paths up to depth ``top``, at which they are all one."""
    ending = defaultdict(list)
    for path in paths:
        ending[len(path["names"]) - 1].append(path)
    left: list[dict] = []
    for depth in range(max(ending), top - 1, -1):
        level: dict[bytes, dict] = {}
        for part in [*ending[depth], *left]:
            name = part["names"][depth]
            node = level.setdefault(name, dict.fromkeys(SUMS, 0) | {k: part[k] for k in ("conv_id", "names", "words")} | {"depth": depth})
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            below = "depth" in part
            node["n_convs"] += part["n_convs"]
            node["n_children"] += below
            node["n_leaves"] += part["n_leaves"] if below else 0
            node["saved_tokens"] += part["saved_tokens"] if below else 0
        left = list(level.values())
        for node in left:
            node["n_leaves"] = max(node["n_leaves"], 1)
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"][depth]
            names = node["names"]
            kept = names[: depth + 1] if depth == top else names[max(depth - 1, 0) : depth + 1]
            yield node | {"top": depth == top, "names": kept, "words": node["words"][: depth + 1] if depth == top else []}


def peel_groups(paths: DataFrame) -> DataFrame:
    """The nodes of all groups of paths, which share their node at depth ``cut``; each group is peeled within a task."""

    def peeled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []
        for batch in batches:
            done: list[dict] = []
            for path in batch.to_pylist():
                if group and path["shared"] != group[0]["shared"]:
                    done += peel(group, group[0]["cut"])
                    group = []
                group.append(path)
            yield from _records(done)
        if group:
            yield from _records(list(peel(group, group[0]["cut"])))

    return paths.repartition("shared").sortWithinPartitions("shared").mapInArrow(peeled, NODE)


def _records(nodes: list[dict]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int32(), *[pa.int64()] * 5, pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]
    names = [c.split()[0] for c in NODE.split(", ")]
    if nodes:
        yield pa.record_batch([pa.array([n[c] for n in nodes], kind) for c, kind in zip(names, kinds, strict=True)], names)


def split_crowds(paths: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Paths that end where a crowd is still together, all others in groups, and the largest depth of a group.

    A group's paths share their node ``shared`` at depth ``cut``, the first that
    at most ``GROUP_PATHS`` of them have.
    """
    ended, groups, crowd, depth = [], [], paths, 0
    while not depth or not crowd.isEmpty():
        depth += 1
        ended.append(crowd.where(F.size("names") <= depth))
        going = crowd.where(F.size("names") > depth).withColumn("shared", F.try_element_at("names", F.lit(depth + 1)))
        crowds = going.groupBy("shared").count().where(F.col("count") > GROUP_PATHS).select("shared", F.lit(True).alias("crowded"))
        marked = materialise(going.join(crowds, "shared", "left"), "openings")
        groups.append(marked.where("crowded is null").drop("crowded").withColumn("cut", F.lit(depth)))
        crowd = marked.where("crowded").drop("shared", "crowded")
    return reduce(DataFrame.unionByName, ended), reduce(DataFrame.unionByName, groups), depth


def id_digests(named: DataFrame) -> DataFrame:
    """The SHA-256 of every ``node``'s ids in ascending order, in decimal and joined by commas, from rows ``node``, ``id``.

    The rows are sorted over all tasks, which write runs of ids as text. Only
    these few rows of a node meet in one task, which digests them one by one:
    a node with a third of all conversations is never held as a list.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, run = None, []
        for batch in batches:
            done = []
            for name, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if run and (name != node or len(run) == IDS_PER_ROW):
                    done.append((node, run[0], ",".join(map(str, run))))
                    run = []
                node = name
                run.append(number)
            yield table(done, runs)
        if run:
            yield table([(node, run[0], ",".join(map(str, run)))], runs)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if name == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
            yield table(done, digests)
        if digest:
            yield table([(node, digest.hexdigest())], digests)

    def table(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(columns.values())], list(columns))

    runs = {"node": pa.binary(), "first": pa.int64(), "ids": pa.string()}
    digests = {"node": pa.binary(), "ends_sha256": pa.string()}
    rows = named.repartitionByRange("node", "id").sortWithinPartitions("node", "id").mapInArrow(joined, "node binary, first long, ids string")
    return rows.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digested, "node binary, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    id_column: str = "conv_id",
    order: tuple[str, ...] = ("turn",),
    role: str = "role",
    text: str = "text",
    ids: DataFrame | None = None,
) -> DataFrame:
    """One row per node of the trie, from the root without turns down.

    ``turns`` has one row per turn, put in order by the columns ``order`` (NULL
    first; ties in a fixed order). ``ids`` may name conversations without any
    turn, which are members of the root alone.

    Returns ``conv_id`` (the node's smallest member), ``depth``,
    ``parent_conv_id`` (NULL at the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in the subtree, the node included),
    ``saved_tokens`` (over the subtree, the words of each node's last turn
    times its members but one) and ``ends_sha256`` (the digest of the ids that
    end at the node).

    NULL roles and texts count as empty; rows that repeat are turns of their
    own; rows with a NULL id are left out. An empty table gives an empty
    result.
    """
    turns = turns.where(F.col(id_column).isNotNull())
    convs = materialise(conversation_paths(turns, id_column, [*order], role, text, ids), "conversations")
    last = F.element_at("names", -1)
    same = convs.groupBy(last.alias("node")).agg(
        F.first("names").alias("names"), F.first("words").alias("words"), F.min("id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    )
    ended, groups, crowded = split_crowds(materialise(same.drop("node"), "paths"))
    found = [materialise(peel_groups(groups), "nodes")]
    below = found[0].where("top")
    for depth in range(crowded - 1, -1, -1):
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        ending = ended.where(F.size("names") == depth + 1).select(
            "names", "words", "conv_id", "n_convs", none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens")
        )
        left = below.where(F.col("depth") == depth + 1).select(
            "names", "words", "conv_id", "n_convs", one.alias("n_children"), "n_leaves", "saved_tokens"
        )
        nodes = ending.unionByName(left).groupBy(F.try_element_at("names", F.lit(depth + 1)).alias("name")).agg(
            F.first(F.slice("names", 1, depth + 1)).alias("names"),
            F.first(F.slice("words", 1, depth + 1)).alias("words"),
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in SUMS],
        )
        saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.element_at("words", -1)
        nodes = nodes.withColumns({"n_leaves": F.greatest("n_leaves", one), "saved_tokens": saved, "depth": F.lit(depth), "top": F.lit(True)})
        found.append(materialise(nodes.select(found[0].columns), "nodes"))
        below = found[0].where("top").unionByName(found[-1])
    nodes = reduce(DataFrame.unionByName, found)
    nodes = nodes.withColumns({"node": F.element_at("names", -1), "above": F.when(F.col("depth") > 0, F.try_element_at("names", F.lit(-2)))})
    parents = nodes.where("n_children > 0").select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    ends = id_digests(convs.select(last.alias("node"), "id"))
    return (
        nodes.join(ends, "node", "left")
        .join(parents, "above", "left")
        .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", *SUMS, F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
    )
