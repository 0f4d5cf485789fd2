"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.tables import materialise


def component_roots(edges: DataFrame) -> DataFrame:
    """The root of every node's component, from edges ``a``, ``b`` of type long.

    Returns ``node`` and ``root`` for all nodes that have an edge to another
    node. Each round points every node at its smallest neighbour, follows the
    pointers once more and replaces the ends of all edges by what they point
    at; edges inside one node vanish. Node numbers are mixed first, so chains
    of ascending numbers contract as fast as others and the rounds grow with
    the logarithm of the component size. A component's root is any one of its
    nodes.
    """
    mixed = edges.where("a <> b").select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v"), "a", "b")
    mixed = materialise(mixed, "edges")
    names = mixed.select(F.col("u").alias("n"), F.col("a").alias("node")).union(mixed.select("v", "b")).distinct()
    roots = names.select("node", F.col("n").alias("root"))
    open_edges = mixed.select("u", "v").distinct()
    while not open_edges.isEmpty():
        both = open_edges.union(open_edges.select("v", "u"))
        first = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("p"))
        second = first.select(F.col("u").alias("p"), F.col("p").alias("pp"))
        points = materialise(first.join(second, "p").select("u", F.col("pp").alias("p")), "pointers")
        left = points.select("u", F.col("p").alias("pu"))
        right = points.select(F.col("u").alias("v"), F.col("p").alias("pv"))
        moved = open_edges.join(left, "u").join(right, "v").where("pu <> pv")
        open_edges = materialise(
            moved.select(F.least("pu", "pv").alias("u"), F.greatest("pu", "pv").alias("v")).distinct(), "edges"
        )
        roots = roots.join(points.withColumnRenamed("u", "root"), "root", "left").select(
            "node", F.coalesce("p", "root").alias("root")
        )
    return roots
