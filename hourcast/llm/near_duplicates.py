"""Near-duplicate documents by an inverted join on MinHash coordinates.

Each document's set of word shingles is reduced to forty coordinates of four minima each.
Documents are posted under every coordinate; two documents whose sets are 80 % alike share
four of them at least but for a few pairs in a million.  So only documents with that many
shared coordinates go on, and a pair must meet in the rarest of them.  Candidates are
confirmed on the full sets.  A coordinate of four minima is rarely shared by documents that
have only a common passage, whose pairs would otherwise flood the join.

Texts with equal sets are one node, and pairs inside a component already found are never
listed: each node is first compared with the most typical node it meets, which joins up a
large group in linear time, and only nodes of different components are paired after that.
Groups that this joins without all their links being confirmed are searched again by what
sets their members apart from the group's centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.components import smallest_reachable, with_more_links
from hourcast.llm.stored import store, wanted_rows
from hourcast.llm.wordhash import BLANK_SEPARATED, mix, shingle_hashes, word_hashes
from hourcast.sources.tables import read_table

COORDINATES = 40
MINIMA = 4  # per coordinate
MISSED = 1e-5  # chance that a pair just alike enough shares too few coordinates
SLICE = 8192  # shingles whose minima are taken at once


def least_matches(similarity: float) -> int:
    """Coordinates that a pair of this similarity shares, except with chance ``MISSED``."""
    k, equal, missed = COORDINATES, similarity**MINIMA, 0.0
    for t in range(k + 1):
        missed += comb(k, t) * equal**t * (1 - equal) ** (k - t)
        if missed > MISSED:
            return max(1, t)
    return k


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode(), BLANK_SEPARATED), words))


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, a 128-bit digest of the set and its coordinates."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_shingles", "digest_a", "digest_b", "coordinates"]
    factors = mix(np.arange(1, MINIMA * COORDINATES + 1, dtype=np.uint64))[:, None] | np.uint64(1)
    own = mix(np.arange(COORDINATES, dtype=np.uint64))

    def sketch(text: str | None) -> tuple[int, int, int, list[int]]:
        found = shingle_set(text, words)
        if not len(found):
            return 0, 0, 0, []
        # The hashes are scrambled already: a product with an odd number orders them anew.
        least = np.min([(found[i : i + SLICE] * factors).min(axis=1) for i in range(0, len(found), SLICE)], axis=0)
        coordinates = mix(own + sum(mix(part + np.uint64(k)) for k, part in enumerate(least.reshape(MINIMA, -1))))
        a, b = mix(found).sum(), mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum()
        return len(found), int(a.astype(np.int64)), int(b.astype(np.int64)), coordinates.astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(sketch(t.as_py()) for t in batch.column("text")))) or [[], [], [], []]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    schema = f"doc_id {kind}, n_shingles long, digest_a long, digest_b long, coordinates array<long>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def full_sets(documents: DataFrame, words: int) -> DataFrame:
    """Per row: ``node`` (its doc_id) and ``shingles``, the hashes of its whole set."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words).astype(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, f"node {kind}, shingles array<long>")


def rarest_postings(nodes: DataFrame, matches: int) -> DataFrame:
    """Nodes that can have a partner, posted under the coordinates in which each pair must meet.

    A partner shares ``matches`` of the node's coordinates, so as many are held by two nodes at
    least, and one of them is among any ``shared - matches + 1`` of those: the rarest are taken.
    ``typical`` is higher the more nodes share the node's coordinates.
    """
    posted = nodes.select("node", "n_shingles", F.explode_outer("coordinates").alias("coordinate"))
    common = posted.groupBy("coordinate").agg(F.count("*").alias("n")).where("n > 1")
    met = posted.join(common, "coordinate").groupBy("node")
    shared = met.agg(F.max("n_shingles").alias("n_shingles"), F.sort_array(F.collect_list(F.struct("n", "coordinate"))).alias("shared"))
    return shared.where(F.size("shared") >= matches).select(
        "node",
        "n_shingles",
        F.aggregate("shared", F.lit(0).cast("long"), lambda total, s: total + s["n"]).alias("typical"),
        F.explode_outer(F.slice("shared", 1, F.size("shared") - matches + 1)["coordinate"]).alias("coordinate"),
    )


def most_typical_partner(postings: DataFrame) -> DataFrame:
    """For each node the pair with the most typical node that it meets most often."""
    centres = postings.groupBy("coordinate").agg(F.max(F.struct("typical", (-F.col("node")).alias("minus"))).alias("centre"), F.count("*").alias("n")).where("n > 1")
    met = postings.join(centres.select("coordinate", (-F.col("centre.minus")).alias("centre"), F.col("centre.typical").alias("of")), "coordinate")
    often = met.where("node != centre").groupBy("node", "centre", "of").agg(F.count("*").alias("n"))
    return often.groupBy("node").agg(F.max_by("centre", F.struct("n", "of", -F.col("centre"))).alias("b")).select(F.col("node").alias("a"), "b")


def pairs_across(postings: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that meet under a coordinate, belong to different components and aren't too unequal in size."""
    placed = postings.join(components, "node", "left").select("node", "n_shingles", "coordinate", F.coalesce("component", "node").alias("component"))
    several = placed.groupBy("coordinate").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = store(placed.join(several.select("coordinate"), "coordinate"), "postings")
    a = placed.select("coordinate", F.col("component").alias("one"), F.col("node").alias("a"), F.col("n_shingles").alias("size_a"))
    b = placed.select("coordinate", F.col("component").alias("other"), F.col("node").alias("b"), F.col("n_shingles").alias("size_b"))
    meeting = a.select("coordinate", "one").distinct().join(b.select("coordinate", "other").distinct(), "coordinate").where("one < other")
    alike = F.expr(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    ends = meeting.join(a, ["coordinate", "one"]).withColumnsRenamed({"coordinate": "at", "other": "beyond"})
    pairs = ends.join(b, (F.col("at") == F.col("coordinate")) & (F.col("beyond") == F.col("other")) & alike)
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def agreeing(pairs: DataFrame, nodes: DataFrame, matches: int) -> DataFrame:
    """The pairs that share at least ``matches`` coordinates."""
    both = pairs.join(nodes.select(F.col("node").alias("a"), F.col("coordinates").alias("x")), "a")
    both = both.join(nodes.select(F.col("node").alias("b"), F.col("coordinates").alias("y")), "b")
    same = F.filter(F.zip_with("x", "y", lambda x, y: x == y), lambda equal: equal)
    return both.where(F.size(same) >= matches).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are alike enough: 100 * intersection >= percent * union."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def broken_families(likely: DataFrame, families: DataFrame, linked: DataFrame) -> DataFrame:
    """Nodes that likely links join but confirmed ones don't: ``node``, ``family`` and its ``centre``, the node with most likely links.

    ``families`` and ``linked`` are the components of both kinds of links.
    """
    members = families.union(families.select("component", "component").distinct())
    placed = members.withColumnRenamed("component", "family").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ends = likely.select(F.col("a").alias("node")).union(likely.select("b")).groupBy("node").agg(F.count("*").alias("n"))
    centres = placed.join(ends, "node").groupBy("family").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.max_by("node", F.struct("n", "node")).alias("centre")
    )
    return placed.join(centres.where("low < high"), "family").select("node", "family", "centre")


def edits(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How each member differs from its family's centre.

    ``edits`` are the shingles that only one of both has.  Two members differ in the edits that
    only one of them has, so they are alike enough just when their ``slack`` together is at most
    2 * (100 + percent) for each edit they share.
    """
    both = members.join(sets, "node").join(sets.select(F.col("node").alias("centre"), F.col("shingles").alias("other")), "centre")
    changed = F.concat(F.array_except("shingles", "other"), F.array_except("other", "shingles"))
    both = both.select("node", "family", F.size("shingles").cast("long").alias("n"), changed.alias("edits"))
    return both.select("node", "family", "edits", ((100 + percent) * F.size("edits") - (100 - percent) * F.col("n")).alias("slack"))


def nearest_to_centre(edited: DataFrame) -> DataFrame:
    """Links to the member with least slack of all that are alike enough whatever edits they share.

    Two members that are alike enough without sharing edits are both linked to it.
    """
    nearest = edited.groupBy("family").agg(F.min(F.struct("slack", "node")).alias("nearest"))
    return edited.join(nearest, "family").where("slack + nearest.slack <= 0").select(F.col("node").alias("a"), F.col("nearest.node").alias("b"))


def sharing_edits(edited: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between members of different components, which must share edits.

    One end of such a link lies outside the component around the family's centre.  Members are
    posted under the edits that someone outside has, rarest first.  Where two meet first, both
    must have enough edits left to make up for their slack.
    """
    each = 2 * (100 + percent)
    placed = edited.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    families = placed.groupBy("family").agg(F.min(F.struct("slack", "component")).alias("nearest"))
    placed = placed.join(families, "family").withColumn("outside", F.col("component") != F.col("nearest.component"))
    bounds = placed.where("outside").groupBy("family").agg(F.min("slack").alias("least_outside"))
    placed = placed.join(bounds, "family").select("node", "family", "component", "outside", "slack", "least_outside", F.col("nearest.slack").alias("least"), "edits")

    held = placed.select("node", "family", "outside", F.explode("edits").alias("edit"))
    shared = held.groupBy("family", "edit").agg(F.count("*").alias("n"), F.max("outside").alias("wanted")).where("n > 1 and wanted")
    order = held.join(shared, ["family", "edit"]).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "edit")))["edit"].alias("shared"))
    posted = placed.drop("edits").join(order, "node").select("*", F.posexplode("shared").alias("place", "edit")).withColumn("left", F.size("shared") - F.col("place"))
    posted = store(posted.where(f"{each} * left >= slack + if(outside, least, least_outside)").drop("shared", "place", "least", "least_outside"), "postings")

    a = posted.where("outside").select("family", "edit", *(F.col(c).alias(f"{c}_a") for c in ("node", "component", "slack", "left")))
    b = posted.select("family", "edit", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "slack", "left")))
    enough = F.expr(f"component_a != component_b and {each} * least(left_a, left_b) >= slack_a + slack_b")
    met = a.join(b, (a["family"] == b["family"]) & (a["edit"] == b["edit"]) & enough)
    pairs = met.select(F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b")).distinct()

    both = pairs.join(edited.select(F.col("node").alias("a"), F.col("edits").alias("x"), F.col("slack").alias("slack_a")), "a")
    both = both.join(edited.select(F.col("node").alias("b"), F.col("edits").alias("y"), F.col("slack").alias("slack_b")), "b")
    return both.where(each * F.size(F.array_intersect("x", "y")) >= F.col("slack_a") + F.col("slack_b")).select("a", "b")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are ``percent`` % alike or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over
    such links) and ``kept`` (whether that is the document itself), one row per input row.
    Words are what stands between ASCII blanks, A-Z lower-cased; a text of fewer words is one
    shingle.  Null and blank texts have none and are linked with nothing.  Rows that repeat a
    doc_id count as one document; rows without one are linked with nothing.
    """
    matches = least_matches(percent / 100)
    found = store(sketches(documents, words), "sketches")
    usable = found.where("n_shingles > 0 and doc_id is not null")
    # Texts with equal sets are one node, named after the smallest of their ids.
    nodes = store(usable.groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("coordinates").alias("coordinates")), "nodes")
    postings = store(rarest_postings(nodes, matches), "postings")

    # Likely links show which nodes have a partner at all; only their full sets are gathered.
    likely = store(agreeing(most_typical_partner(postings), nodes, matches), "pairs")
    families = smallest_reachable(likely)
    apart = store(agreeing(pairs_across(postings, families, percent), nodes, matches), "pairs")
    families, likely = with_more_links(families, apart), likely.union(apart)
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    sets = store(full_sets(wanted_rows(documents.select("doc_id", "text"), F.col("doc_id"), wanted), words), "shingle_sets")

    linked = smallest_reachable(confirmed(likely, sets, percent))
    edited = store(edits(broken_families(likely, families, linked), sets, percent), "edits")
    linked = with_more_links(linked, nearest_to_centre(edited))
    components = with_more_links(linked, sharing_edits(edited, linked, percent))

    named = nodes.join(components, "node", "left").select("digest_a", "digest_b", F.coalesce("component", "node").alias("component_id"))
    linked = usable.select("doc_id", "n_shingles", "digest_a", "digest_b").join(named, ["digest_a", "digest_b"])
    alone = found.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    every = linked.select("doc_id", "n_shingles", "component_id").union(alone)
    return every.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), words=2)
