"""Text quality learnt from trusted good documents and unlabelled text alone.

Bad documents are never shown to the learner.  Each text is reduced to a few statistics of
its characters, words and lines.  The classifier is linear in steps of these, and minimises
the non-negative positive-unlabelled risk

    prior * R(good, taken as good) + max(0, R(all, taken as bad) - prior * R(good, taken as bad))

under squared loss.  That risk depends on the documents only through sums of products of
their steps, so one pass over the whole corpus is enough to minimise it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.stored import extended
from hourcast.llm.wordhash import BLANK_SEPARATED, word_hashes
from hourcast.sources.tables import read_table

# A statistic lies between 0 and 1; it is described by which of these it exceeds.
STEPS = np.array([0.0, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.97])
KINDS = [b" \t\v\f\r", b"\n", bytes(range(65, 91)), b"0123456789", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"]
STATISTICS = len(KINDS) + 6
LONGEST_WORD, LONGEST_TEXT = 32, 2**24  # sizes that count as 1; larger ones too
RIDGE = 1e-4
COMMON = 0.5  # share of good documents that an event must hold to speak about the prior


def _kind_of_byte() -> np.ndarray:
    """Per byte: the place of its kind, or one more for lower-case letters and all beyond ASCII."""
    table = np.full(256, len(KINDS), np.uint8)
    for k, members in enumerate(KINDS):
        table[np.frombuffer(members, np.uint8)] = k
    return table


KIND_OF_BYTE = _kind_of_byte()


def statistics(text: str | None) -> np.ndarray:
    """Shares of each kind of character, of new words and lines and of words said twice running; word and text length."""
    data = (text or "").encode()
    if not data:
        return np.zeros(STATISTICS)
    kinds = np.bincount(KIND_OF_BYTE[np.frombuffer(data, np.uint8)], minlength=len(KINDS) + 1)
    words, lines = word_hashes(data, BLANK_SEPARATED), data.split(b"\n")
    n = max(1, len(words))
    letters = len(data) - kinds[0] - kinds[1]
    return np.array([
        *kinds / len(data),
        len(np.unique(words)) / n,
        np.count_nonzero(words[1:] == words[:-1]) / n,
        len(set(lines)) / len(lines),
        min(1.0, letters / n / LONGEST_WORD),
        min(1.0, np.log(len(data)) / np.log(LONGEST_TEXT)),
    ])


def steps(texts: list[str | None]) -> np.ndarray:
    """One row per text: a constant 1, then 1 for each step that a statistic exceeds, else 0."""
    found = np.array([statistics(t) for t in texts]).reshape(-1, STATISTICS)
    exceeded = (found[:, :, None] > STEPS).reshape(len(texts), STATISTICS * len(STEPS))
    return np.hstack([np.ones((len(texts), 1)), exceeded])


@dataclass
class QualityModel:
    """Weight of each step, and the share of good documents that it was fitted with."""

    weights: np.ndarray
    prior: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        return (1 + np.tanh(steps(texts) @ self.weights)) / 2


def class_prior(good: np.ndarray, every: np.ndarray) -> float:
    """Share of good documents, from the shares of good and of all documents that show each event.

    If a share p of all documents is good, an event that a share g of them shows is shown by
    p * g of all documents or more.  So each event bounds p; the tightest bound is taken over
    all pairs of steps, each exceeded or not.  ``good`` and ``every`` hold the shares that
    exceed both steps.  Events that few good documents show are too uncertain to use.
    """

    def events(both: np.ndarray) -> np.ndarray:
        one = np.diag(both)
        first, second = one[:, None] - both, one[None, :] - both
        return np.stack([both, first, second, 1 - both - first - second])

    held, shown = events(good), events(every)
    usable = held >= COMMON
    return float(np.clip((shown[usable] / held[usable]).min(), 0.01, 1.0))


def least_risk(good: np.ndarray, every: np.ndarray, prior: float) -> np.ndarray:
    """Weights with the least non-negative risk; the matrices hold mean products of the steps.

    The part under the maximum counts by a factor from 0 to 1.  It is 1 if that part isn't
    negative then, else the factor that makes the part zero.
    """

    def solve(factor: float) -> np.ndarray:
        curve = prior * (1 - factor) * good + factor * every
        return np.linalg.solve(curve + RIDGE * np.eye(len(good)), prior * (1 + factor) * good[0] - factor * every[0])

    def taken_as_bad(products: np.ndarray, w: np.ndarray) -> float:
        return float(1 + 2 * products[0] @ w + w @ products @ w) / 4

    def rest(w: np.ndarray) -> float:
        return taken_as_bad(every, w) - prior * taken_as_bad(good, w)

    if rest(solve(1.0)) >= 0:
        return solve(1.0)
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if rest(solve(middle)) > 0 else (low, middle)
    return solve(high)


def fit_quality(documents: DataFrame, trusted: DataFrame) -> QualityModel:
    """Fit on all ``documents``, of which those whose ``doc_id`` is in ``trusted`` are known to be good.

    Only sums of products of steps reach the driver, whose number doesn't depend on the data.
    Without a document, or without a trusted one, every score is one half.
    """
    size = 1 + STATISTICS * len(STEPS)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = np.packbits(steps(batch.column("text").to_pylist()).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([row.tobytes() for row in packed], pa.binary())], ["doc_id", "steps"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size, size))
        for batch in batches:
            if batch.num_rows:
                packed = np.frombuffer(b"".join(batch.column("steps").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                rows = np.unpackbits(packed, axis=1)[:, :size].astype(float)
                sure = rows[batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)]
                total += np.stack([sure.T @ sure, rows.T @ rows])
        place = np.flatnonzero(total[1])
        columns = [pa.array(place, pa.int32()), *(pa.array(t.ravel()[place]) for t in total)]
        yield pa.RecordBatch.from_arrays(columns, ["place", "good", "every"])

    known = trusted.select("doc_id", F.lit(True).alias("known")).distinct()
    described = documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, steps binary").join(known, "doc_id", "left")
    sums = described.select("steps", F.col("known").isNotNull().alias("trusted")).mapInArrow(add_up, "place int, good double, every double")
    rows = sums.groupBy("place").agg(F.sum("good"), F.sum("every")).collect()

    products = np.zeros((2, size * size))
    for place, good, every in rows:
        products[:, place] = good, every
    good, every = products.reshape(2, size, size)
    if not good[0, 0]:
        return QualityModel(np.zeros(size), 0.5)
    good, every = good / good[0, 0], every / every[0, 0]
    prior = class_prior(good, every)
    return QualityModel(least_risk(good, every, prior), prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, from 0 to 1: above one half if the text is more likely good than bad.

    Whole texts are read, however long.  Null and empty texts count as the same text, with
    all statistics zero.  A column of that name is replaced; all other columns stay.
    """
    rows = documents.drop("quality")
    names = [*rows.columns, "quality"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names)

    return rows.mapInArrow(run, extended(rows.schema, "quality double"))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are only used to measure the model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model that has not seen the held-out third's labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    scored = score_quality(documents, fit_quality(documents, good))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
    )
