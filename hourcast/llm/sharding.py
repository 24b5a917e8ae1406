"""Assignment of documents to shards by a tree of weighted hash draws.

A document descends from regions to racks to shards.  At each level every child draws a
hash of the document and its own name, scaled by its weight, and the best draw wins.  A
change of weights therefore moves documents only into or out of the subtrees that changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.stored import store
from hourcast.sources.tables import read_table


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; a shard has no children and its own ``shard`` number."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int = -1


def shard_tree(shards: int, per_rack: int = 5, racks_per_region: int = 2) -> Node:
    """Shards of equal weight, filled rack by rack and region by region."""
    leaves = [Node(f"shard{i}", 1.0, shard=i) for i in range(shards)]

    def gathered(nodes: list[Node], size: int, kind: str) -> list[Node]:
        groups = [tuple(nodes[i : i + size]) for i in range(0, len(nodes), size)]
        return [Node(f"{kind}{i}", sum(n.weight for n in g), g) for i, g in enumerate(groups)]

    regions = gathered(gathered(leaves, per_rack, "rack"), racks_per_region, "region")
    return Node("all", float(shards), tuple(regions))


def draw(key: Column, node: Node) -> Column:
    """A draw for one child: the larger its weight, the likelier the largest draw of all."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.log(uniform) / F.lit(node.weight)


def place(key: Column, node: Node) -> Column:
    """The shard that ``key`` reaches from ``node``, following the best draw at each level."""
    if not node.children:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return place(key, node.children[0])
    draws = [F.struct(draw(key, child).alias("draw"), F.lit(i).alias("child")) for i, child in enumerate(node.children)]
    best = F.array_max(F.array(*draws))["child"]
    if not node.children[0].children:
        return F.element_at(F.array(*(F.lit(c.shard) for c in node.children)), best + 1)
    chosen = F.lit(None).cast("int")
    for i, child in enumerate(node.children):
        chosen = F.when(best == i, place(key, child)).otherwise(chosen)
    return chosen


# Rows of a shard are numbered in this many lots, so that no task holds a whole shard.
LOTS = 1024


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Give each document a shard from 0 up and a gapless ``slot`` in it.

    Returns ``doc_id``, ``size`` (bytes of the text plus 16 for the row), ``text_crc32``,
    ``law``, ``shard``, ``slot`` and ``grown_shard``, the place it would have with one more
    shard, which stands in a region of its own when all racks are full.  Null texts count as
    empty.  Rows with equal or null ids share a shard, each with a slot of its own.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = store(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            place(key, shard_tree(shards)).alias("shard"),
            place(key, shard_tree(shards + 1)).alias("grown_shard"),
            (F.spark_partition_id() % LOTS).alias("lot"),
        ),
        "shards",
    )
    counts = rows.groupBy("shard", "lot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "lot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_slot"))
    rank = F.row_number().over(Window.partitionBy("shard", "lot").orderBy("doc_id", "text_crc32"))
    return (
        rows.withColumn("rank", rank)
        .join(starts, ["shard", "lot"])
        .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("first_slot") + F.col("rank") - 1).alias("slot"), "grown_shard")
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Spread all documents over the shards of the store."""
    return assign_shards(read_table(spark, sf_dir, "documents"), shards)
