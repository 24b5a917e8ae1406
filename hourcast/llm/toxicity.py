"""Toxic spans and document scores from a linear-chain conditional random field.

The field labels each word clean or toxic from the word, its first letters and its
neighbours' labels.  Forward-backward gives every word's marginal probability; their sum is
turned into a document's score, and words above one half become offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.stored import extended
from hourcast.llm.wordhash import LETTERS_AND_DIGITS, mix, shingle_hashes, word_hashes
from hourcast.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
CHUNK = 64  # words of a training sequence
# Labelled documents that the model is fitted on, at most: toxic and clean ones.
SAMPLE_DOCUMENTS = (500, 2000)
NEUTRAL = 0.7  # words whose evidence is closer to the usual one than this count as usual


def features(word: str) -> list[str]:
    return [f"={word}", *(f"{n}{word[:n]}" for n in PREFIXES if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Evidence per feature, the usual evidence, transition scores and the score's calibration."""

    weights: dict[str, float]
    bias: float
    transitions: np.ndarray  # log scores from label (row) to label (column)
    calibration: tuple[float, float]

    def evidence(self, word: str) -> float:
        """How far the word speaks for being toxic beyond what any word does; 0 for usual words."""
        total = sum(self.weights.get(f, 0.0) for f in features(word))
        return total if abs(total) > NEUTRAL else 0.0

    def powers(self, steps: int) -> np.ndarray:
        """Transfer matrices over runs of 0, 1, 2, ... usual words, each scaled to a largest entry of 1."""
        step = np.exp(self.transitions + np.array([0.0, self.bias]))
        found = [np.eye(2)]
        for _ in range(steps):
            found.append(found[-1] @ step)
            found[-1] /= found[-1].max()
        return np.array(found)

    def marginals(self, places: list[int], evidence: list[float], n: int, powers: np.ndarray) -> list[float]:
        """Probability of being toxic for the words at ``places``; all others are usual words.

        Runs of usual words are crossed in one step, beyond the last power in its limit.
        """
        longest = len(powers) - 1
        crossing = lambda gap: powers[min(gap, longest)]
        forward, at = [], -1
        state = np.array([1.0, 0.0])  # nothing toxic stands before the text
        for place, extra in zip(places, evidence):
            state = state @ crossing(place - at)
            state = state * (1.0, np.exp(extra))
            state = state / state.sum()
            forward.append(state)
            at = place
        after, at, out = np.ones(2), n - 1, []
        for k in range(len(places) - 1, -1, -1):
            after = crossing(at - places[k]) @ after
            both = forward[k] * after
            out.append(float(both[1] / both.sum()))
            after = after * (1.0, np.exp(evidence[k]))
            after, at = after / after.sum(), places[k]
        return out[::-1]

    def score(self, toxic_words: float) -> float:
        a, b = self.calibration
        return float(1 / (1 + np.exp(-np.clip(a + b * np.log(toxic_words + 1e-3), -30, 30))))


def token_labels(texts: list[list[str]], toxic: list[int]) -> tuple[dict[str, int], set[str]]:
    """Features to learn from, numbered, and those of them that mark toxic words.

    Documents are labelled, words are not.  A feature marks toxic words if toxic documents
    hold it more often than chance explains, given how many features are looked at.  Words of
    toxic documents with such a mark are taken as toxic; all their features are learnt from.
    """
    seen = (Counter(), Counter())
    for words, label in zip(texts, toxic):
        seen[label].update({f for w in set(words) for f in features(w)})
    names = [f for f in seen[1] if seen[1][f] >= 3]
    held = np.array([[seen[0][f], seen[1][f]] for f in names], float).reshape(-1, 2)
    expected = max(1, sum(toxic)) / max(2, len(toxic))
    share = held[:, 1] / held.sum(1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = held[:, 1] * np.log(share / expected) + np.where(share < 1, held[:, 0] * np.log((1 - share) / (1 - expected)), 0.0)
    marks = {f for f, s, q in zip(names, surprise, share) if q > (1 + expected) / 2 and s > np.log(len(names)) + 2}
    learnt = {f for doc in texts for w in set(doc) if not marks.isdisjoint(own := features(w)) for f in own}
    return {f: i for i, f in enumerate(sorted(f for f in learnt if seen[0][f] + seen[1][f] >= 3))}, marks


def without_copies(texts: list[str]) -> list[int]:
    """Places of the texts that are no near copies of earlier ones, whose words would count many times."""
    salts, seen, kept = mix(np.arange(1, 5, dtype=np.uint64))[:, None], set(), []
    for i, text in enumerate(texts):
        shingles = shingle_hashes(word_hashes(text.encode(), LETTERS_AND_DIGITS), 5)
        least = set(enumerate(mix(shingles ^ salts).min(axis=1).tolist())) if len(shingles) else set()
        if len(least & seen) < 2:
            kept.append(i)
        seen |= least
    return kept


def fit(texts: list[str], toxic: list[int], passes: int = 30) -> ToxicityModel:
    """Fit the field by gradient steps on the likelihood of the labelled words.

    Without a document of each class there is nothing to learn: every score is then the
    share of toxic documents (one half without any).
    """
    kept = without_copies(texts)
    toxic = [toxic[i] for i in kept]
    words = [WORD.findall(texts[i].lower()) for i in kept]
    known, marks = token_labels(words, toxic)
    share = (sum(toxic) + 0.5) / (len(toxic) + 1)
    if not marks or not any(toxic) or all(toxic):
        return ToxicityModel({}, -10.0, np.zeros((2, 2)), (float(np.log(share / (1 - share))), 0.0))
    types = {w: i for i, w in enumerate(dict.fromkeys(w for doc in words for w in doc))}
    of_type = [[known[f] for f in features(w) if f in known] for w in types]
    owner = np.repeat(np.arange(len(types)), [len(f) for f in of_type])
    feature = np.array([f for fs in of_type for f in fs], np.int64)
    marked = np.array([any(f in marks for f in features(w)) for w in types])

    # Clean words look alike, so as many clean documents as toxic ones will do.
    clean = [i for i, label in enumerate(toxic) if not label][: sum(toxic)]
    chosen = [*clean, *(i for i, label in enumerate(toxic) if label)]
    chunks = [(words[d][i : i + CHUNK], toxic[d]) for d in chosen for i in range(0, len(words[d]), CHUNK)]
    ids = np.full((len(chunks), CHUNK), -1, np.int64)
    for row, (chunk, _) in zip(ids, chunks):
        row[: len(chunk)] = [types[w] for w in chunk]
    there = ids >= 0
    truth = (marked[ids] & there & (np.array([label for _, label in chunks]) == 1)[:, None]).astype(float)
    # Words after a chunk's end have no evidence and are left out of the gradient.
    pairs = there[:, 1:]
    before, now = truth[:, :-1], truth[:, 1:]
    true_pairs = np.array([[((1 - before) * (1 - now) * pairs).sum(), ((1 - before) * now * pairs).sum()], [(before * (1 - now) * pairs).sum(), (before * now * pairs).sum()]])

    weights = np.zeros(len(known) + 5)  # then the bias and the transitions
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    weights[len(known)] = -3.0
    for k in range(1, passes + 1):
        by_type = np.bincount(owner, weights[feature], len(types)) + weights[len(known)]
        local = np.where(there, np.exp(np.clip(by_type, -30, 30))[ids], 1.0)
        step = np.exp(weights[-4:].reshape(2, 2))
        ahead, back = np.empty((CHUNK, len(ids), 2)), np.ones((CHUNK, len(ids), 2))
        state = np.ones((len(ids), 2))
        for t in range(CHUNK):
            state = (state @ step if t else state) * np.stack([np.ones(len(ids)), local[:, t]], 1)
            state = ahead[t] = state / state.sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(CHUNK - 1, 0, -1):
            arriving = back[t] * np.stack([np.ones(len(ids)), local[:, t]], 1)
            joint = ahead[t - 1][:, :, None] * step * arriving[:, None, :]
            expected += (joint / joint.sum((1, 2), keepdims=True) * there[:, t, None, None]).sum(0)
            # What comes after a chunk's last word says nothing about it.
            left = np.where(there[:, t, None], arriving @ step.T, 1.0)
            back[t - 1] = left / left.sum(1, keepdims=True)
        both = ahead * back
        toxic_now = (both[:, :, 1] / both.sum(2)).T
        miss = np.where(there, truth - toxic_now, 0.0)
        miss_by_type = np.bincount(ids[there], miss[there], len(types))
        slope = np.concatenate([np.bincount(feature, miss_by_type[owner], len(known)), [miss.sum()], (true_pairs - expected).ravel()])
        slope -= 0.05 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.3 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)

    names = list(known)
    kept = {names[i]: float(weights[i]) for i in np.flatnonzero(np.abs(weights[: len(known)]) > 0.01)}
    model = ToxicityModel(kept, float(weights[len(known)]), weights[-4:].reshape(2, 2), (0.0, 1.0))
    powers = model.powers(CHUNK)
    totals = np.log(np.array([toxic_words(model, doc, powers, {})[0] for doc in words]) + 1e-3)
    model.calibration = calibrate(totals, np.array(toxic, float))
    return model


def calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly damped logistic regression on one variable, by Newton's method."""
    design, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        beta = beta + np.linalg.solve(curve, design.T @ (y - p) - 0.01 * beta)
    return float(beta[0]), max(0.0, float(beta[1]))


def toxic_words(model: ToxicityModel, words: list[str], powers: np.ndarray, cache: dict[str, float]) -> tuple[float, list[int]]:
    """Expected number of toxic words, and the places of those that are toxic more likely than not."""
    for w in set(words).difference(cache):
        cache[w] = model.evidence(w)
    evidence = [(i, e) for i, e in enumerate(map(cache.__getitem__, words)) if e]
    if not evidence:
        return 0.0, []
    places, extra = map(list, zip(*evidence))
    chances = model.marginals(places, extra, len(words), powers)
    return sum(chances), [i for i, p in zip(places, chances) if p >= 0.5]


def tag_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (start and end code points of offending words).

    Neighbouring toxic words form one span.  Null and empty texts have no spans and the score
    of a text without a toxic word.  Columns of those names are replaced.
    """
    rows = documents.drop("toxicity", "toxic_spans")
    names = [*rows.columns, "toxicity", "toxic_spans"]
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def spans(text: str, places: list[int]) -> list[dict[str, int]]:
        found, wanted, last = [], set(places), -2
        for i, m in enumerate(WORD.finditer(text)) if places else ():
            if i in wanted:
                if last == i - 1:
                    found[-1]["end"] = m.end()
                else:
                    found.append({"start": m.start(), "end": m.end()})
                last = i
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, cache = model.powers(CHUNK), {}
        for batch in batches:
            scores, places = [], []
            for text in (t.as_py() or "" for t in batch.column("text")):
                if len(cache) > 500_000:
                    cache.clear()
                total, where = toxic_words(model, [w.lower() for w in WORD.findall(text)], powers, cache)
                scores.append(model.score(total))
                places.append(spans(text, where))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(places, span)], names)

    return rows.mapInArrow(run, extended(rows.schema, "toxicity double, toxic_spans array<struct<start: int, end: int>>"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``sample`` toxic and clean labelled documents, chosen by the hash of their id."""
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    chosen = labels.where("toxic = 1").orderBy(order).limit(sample[0]).union(labels.where("toxic = 0").orderBy(order).limit(sample[1]))
    # The samples bound the ids, so these are few enough to send to every task.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return fit([r["text"] or "" for r in rows], [r["toxic"] for r in rows])


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are only used to measure the model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that has not seen the held-out fifth's labels."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    tagged = tag_toxic(documents, fit_toxicity(documents, labels))
    return tagged.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_spans").alias("n_spans"),
    )
