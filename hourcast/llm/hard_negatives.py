"""Hard negatives: rows of another label that an anchor takes for almost as close as its own kind.

Closeness is the inner product.  A vector is cut into segments, and each segment's mean and
deviation are stored.  Over a segment the inner product of two vectors lies within the product
of their deviations around the product of their means, each times the segment's length.  Added
up, these bound the score of a pair without reading the vectors.  Pairs that can't matter go
by four long segments, then by sixteen short ones; what is left is scored exactly.

Anchors are taken in blocks of bounded size.  Each task holds one block, reads its rows once
and keeps the best few for each search, so no pair of rows is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.config import new_run_dir
from hourcast.llm.stored import store
from hourcast.llm.vectors import matrix_of, scaled

SEGMENTS = (4, 16)
LARGEST = 2**27  # of a scaled entry, so that inner products fit in a long
BLOCK = 4096  # anchors that tasks hold at once, about
TILE = 2**21  # pairs looked at together
SLACK = 1e-6  # rounding of stored means and deviations, as a share of both vectors' lengths


def summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Means, then deviations, of each vector's segments, times the root of the segment's length."""
    edges = np.unique(np.linspace(0, x.shape[1], segments + 1).astype(int))
    parts = [x[:, a:b].astype(float) for a, b in zip(edges, edges[1:])]
    return np.column_stack([p.mean(1) * p.shape[1] ** 0.5 for p in parts] + [p.std(1) * p.shape[1] ** 0.5 for p in parts])


def summarised(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``x`` with a column of segment summaries for each size of segment."""
    names = ["vec_id", "label", "x", *(f"segments_{s}" for s in SEGMENTS)]
    label = rows.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.clip(matrix_of(batch.column("x")), -LARGEST, LARGEST)
                found = [pa.array(list(summary(x, s).astype(np.float32)), pa.list_(pa.float32())) for s in SEGMENTS]
                whole = pa.array(list(x.astype(np.int32)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), whole, *found], names)

    schema = f"vec_id long, label {label}, x array<int>, " + ", ".join(f"segments_{s} array<float>" for s in SEGMENTS)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "x").where(F.size("x") > 0).mapInArrow(run, schema)


@dataclass
class Block:
    """Rows with their ids, labels, vectors and the summaries of each level."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    levels: list[np.ndarray]

    @staticmethod
    def of(table: pa.RecordBatch | pa.Table) -> Block:
        whole = lambda name: (c.combine_chunks() if isinstance(c := table.column(name), pa.ChunkedArray) else c)
        levels = [matrix_of(whole(f"segments_{s}")).astype(float) for s in SEGMENTS]
        return Block(whole("vec_id").to_numpy(), whole("label").to_numpy(zero_copy_only=False), matrix_of(whole("x")), levels)

    def part(self, rows: slice) -> Block:
        return Block(self.ids[rows], self.labels[rows], self.x[rows], [level[rows] for level in self.levels])


@dataclass
class Searches:
    """Searches for the best scores from ``low`` to ``high``, each from one anchor's place in its block.

    ``same`` looks among rows of the anchor's label, other than itself; else among all other labels.
    Scores below ``floor`` are known not to be among the best.
    """

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    floor: np.ndarray
    same: bool


def possible(rows: Block, anchors: Block, searches: Searches) -> tuple[np.ndarray, np.ndarray]:
    """Places of the row and the anchor of each pair whose score some search may want, by the bounds."""
    low, high = np.full(len(anchors.ids), np.inf), np.full(len(anchors.ids), -np.inf)
    np.minimum.at(low, searches.anchor, np.maximum(searches.low, searches.floor).astype(float))
    np.maximum.at(high, searches.anchor, searches.high.astype(float))
    wanted = (rows.labels[:, None] == anchors.labels) == searches.same
    if searches.same:
        wanted &= rows.ids[:, None] != anchors.ids
    lengths = np.linalg.norm(rows.levels[0], axis=1)[:, None] * np.linalg.norm(anchors.levels[0], axis=1)
    for a, b in zip(rows.levels, anchors.levels):
        n = a.shape[1] // 2
        near, spread = a[:, :n] @ b[:, :n].T, a[:, n:] @ b[:, n:].T + SLACK * lengths + 1
        wanted &= (near + spread >= low) & (near - spread <= high)
        if not wanted.any():
            break
    return np.nonzero(wanted)


def scores(rows: Block, anchors: Block, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of the pairs (i, j): one product of matrices if that is less work than one for each pair."""
    largest = float(np.abs(rows.x).max(initial=0)) * float(np.abs(anchors.x).max(initial=0)) * rows.x.shape[1]
    if largest < 2**53 and 16 * len(i) > len(rows.ids) * len(anchors.ids):
        return (rows.x.astype(float) @ anchors.x.T.astype(float))[i, j].astype(np.int64)
    pieces = [slice(k, k + 2**18) for k in range(0, len(i), 2**18)]
    return np.concatenate([np.empty(0, np.int64), *(np.einsum("ij,ij->i", rows.x[i[p]].astype(np.int64), anchors.x[j[p]].astype(np.int64)) for p in pieces)])


def keep_best(search: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` highest scores of each search, ties by smaller id, in that order."""
    order = np.lexsort((ids, -score, search))
    search, score, ids = search[order], score[order], ids[order]
    first = np.flatnonzero(np.r_[True, search[1:] != search[:-1]]) if len(search) else np.empty(0, int)
    rank = np.arange(len(search)) - np.repeat(first, np.diff(np.r_[first, len(search)]))
    kept = rank < count
    return search[kept], score[kept], ids[kept]


def best(rows: DataFrame, anchors: Block, searches: Searches, count: int) -> DataFrame:
    """``search`` (its number), ``rank`` from 1, ``vec_id`` and ``score`` of the best rows for each search."""
    by_anchor = np.argsort(searches.anchor, kind="stable")
    first, after = (np.searchsorted(searches.anchor[by_anchor], np.arange(len(anchors.ids)), side) for side in ("left", "right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(searches, floor=searches.floor.copy())
        found = (np.empty(0, np.int64),) * 3
        for batch in batches:
            block, height = Block.of(batch), max(1, TILE // len(anchors.ids))
            for start in range(0, batch.num_rows, height):
                tile = block.part(slice(start, start + height))
                i, j = possible(tile, anchors, own)
                score = scores(tile, anchors, i, j)
                # Each pair goes to all searches of its anchor.
                each = (after - first)[j]
                pair = np.repeat(np.arange(len(j)), each)
                search = by_anchor[np.repeat(first[j], each) + np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)]
                score = score[pair]
                good = (score >= own.low[search]) & (score <= own.high[search]) & (score >= own.floor[search])
                new = (search[good], score[good], tile.ids[i[pair[good]]])
                found = keep_best(*(np.concatenate(both) for both in zip(found, new)), count)
                full = np.flatnonzero(np.bincount(found[0], minlength=len(own.floor)) == count)
                last = np.searchsorted(found[0], full, "right") - 1
                own.floor[full] = np.maximum(own.floor[full], found[1][last])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["search", "score", "vec_id"])

    held = rows.mapInArrow(run, "search long, score long, vec_id long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return held.select("search", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def search_all(rows: DataFrame, anchor_rows: DataFrame, anchors: Block, searches: Searches, count: int) -> DataFrame:
    """``best`` over all rows, where the few anchors alone first show which scores are too low."""
    floors = best(anchor_rows, anchors, searches, count).where(F.col("rank") == count).select("search", "score").collect()
    searches.floor[[r["search"] for r in floors]] = [r["score"] for r in floors]
    return best(rows, anchors, searches, count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``.  Entries count as floor(256 * entry),
    2**27 at most.  A negative scores no more than the positive, and ``percent`` % of that at
    least; a positive with a negative score has none.  Ties go to the smaller ``vec_id``.  Rows
    without a label or a vector, or with a null or non-finite entry, take no part.  Rows that
    repeat a ``vec_id`` are separate candidates but one anchor, and never their own positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.
    """
    out = new_run_dir(rows.sparkSession, "hard_negatives")
    all_rows = store(summarised(scaled(rows.where("label is not null and vec_id is not null"))), "vectors")
    inside = F.struct(*(c for c in all_rows.columns if c != "vec_id"))
    anchor_rows = store(all_rows.where(is_anchor).groupBy("vec_id").agg(F.min(inside).alias("row")).select("vec_id", "row.*"), "anchors")
    blocks = -(-anchor_rows.count() // BLOCK)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for number in range(blocks):
        block_rows = anchor_rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        anchors = Block.of(block_rows.toArrow())
        n = len(anchors.ids)
        if not n:
            continue
        least, most = -(2**62), 2**62
        everything = Searches(np.arange(n), np.full(n, least), np.full(n, most), np.full(n, least), same=True)
        close = search_all(all_rows, block_rows, anchors, everything, positives).toArrow()
        anchor, found, score = (close.column(c).to_numpy().astype(np.int64) for c in ("search", "vec_id", "score"))
        # Exact for any long: the product with a percentage might not fit.
        low = np.array([-(-percent * int(s) // 100) for s in score], np.int64)
        hard = search_all(all_rows, block_rows, anchors, Searches(anchor, low, score, np.full(len(anchor), least), same=False), negatives)
        searched = pa.table({"search": np.arange(len(anchor)), "anchor_id": anchors.ids[anchor], "positive_id": found, "positive_score": score})
        named = hard.join(F.broadcast(rows.sparkSession.createDataFrame(searched)), "search")
        named.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(out)
    return rows.sparkSession.read.schema(schema).parquet(out) if blocks else rows.sparkSession.createDataFrame([], schema)
