"""Connected components of a graph given as links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.stored import store

BLOCK = 500_000  # nodes that a task holds at once


def _joined_up(links: DataFrame) -> DataFrame:
    """Replace each block of links that a task reads by stars around the smallest nodes that they join.

    This keeps what is connected, needs no shuffle and leaves fewer links.
    """

    def root(parent: dict, node: object) -> object:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = above
        return node

    def stars(parent: dict, schema: pa.Schema) -> pa.RecordBatch:
        found = [(node, root(parent, node)) for node in list(parent)]
        ends = list(zip(*((node, top) for node, top in found if node != top))) or [[], []]
        return pa.RecordBatch.from_arrays([pa.array(end, field.type) for end, field in zip(ends, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, schema = {}, None
        for batch in batches:
            schema = batch.schema
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                low, high = sorted((root(parent, a), root(parent, b)))
                parent[high] = low
            if len(parent) > BLOCK:
                yield stars(parent, schema)
                parent = {}
        if parent:
            yield stars(parent, schema)

    return links.mapInArrow(run, links.schema)


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours, and the node itself, on the smallest one near it.

    ``links`` holds (a, b) with a > b.  Repeating both steps in turn leaves stars around
    each component's smallest node.
    """
    if larger_only:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = near.join(least, "a")
    hung = joined.where("b > a") if larger_only else joined.where("b > least")
    moved = hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least if not larger_only else least.limit(0)
    return moved.union(own).where("a > b").distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one link at most to a smaller one, which has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not ends.agg(F.count_if(F.expr("up > 1 or up = 1 and down = 1"))).first()[0]


def with_more_links(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components that ``links`` (``a``, ``b``) make of those found already."""
    return smallest_reachable(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links.select("a", "b")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Map nodes to the smallest node of their component: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``; loops and repeated links do no harm.  A component's
    smallest node, which may have no link at all, is not returned as a ``node``.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    while True:
        links = store(_joined_up(links), "links")
        if _only_stars(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = store(_toward_smallest(_toward_smallest(links, True), False), "links")
