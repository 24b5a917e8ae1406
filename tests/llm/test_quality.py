"""The quality classifier on made-up prose and junk, and its risk and prior against plain versions."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from hourcast.llm import quality


def made_up(n: int) -> list[tuple[int, str | None, int]]:
    """Prose, shouted text and symbol soup, made up for the tests."""
    rng, rows = random.Random(5), []
    for i in range(n):
        words = ["".join(rng.choices("aeiorstnl", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 90))]
        good = rng.random() < 0.7
        text = " ".join(words) if good else " ".join(w.upper() + "!!" if i % 2 else w + "$%#" for w in words)
        rows.append((i, text + ".", int(good)))
    return rows


def write(spark, folder, rows, labels) -> None:
    spark.createDataFrame(rows, "doc_id long, text string, quality string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_held_out_documents_are_told_apart_without_seeing_bad_ones(spark, tmp_path):
    rows = made_up(1500)
    odd = [(-1, None, None), (-2, "", None), (-3, "word " * 200_000, None), (-4, "\n\n\n", None)]
    labels = [(i, q) for i, _, q in rows if q or zlib.crc32(str(i).encode()) % 3 == 1] + [(0, None), (2, 1), (2, 1)]
    write(spark, tmp_path, [(i, t, "clash") for i, t, _ in rows + odd], labels)
    got = {r["doc_id"]: r for r in quality.quality_scores(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in got.values())
    assert got[-1]["score"] == got[-2]["score"]
    held = [(q, got[i]["predicted"]) for i, _, q in rows if got[i]["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in got.items())
    assert len(held) > 400 and np.mean([a == b for a, b in held]) > 0.97


def test_held_out_labels_change_nothing(spark, tmp_path):
    rows = made_up(300)
    found = []
    for flip in (0, 1):
        labels = [(i, q ^ flip if zlib.crc32(str(i).encode()) % 3 == 1 else q) for i, _, q in rows]
        write(spark, tmp_path / str(flip), [(i, t, None) for i, t, _ in rows], labels)
        found.append(sorted(tuple(r) for r in quality.quality_scores(spark, str(tmp_path / str(flip))).collect()))
    assert found[0] == found[1]


@pytest.mark.parametrize("rows", [[], [(1, "some text", None)]])
def test_nothing_to_learn_from(spark, tmp_path, rows):
    write(spark, tmp_path, rows, [])
    assert [r["score"] for r in quality.quality_scores(spark, str(tmp_path)).collect()] == [0.5] * len(rows)


def test_scores_keep_other_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "text_id int, text string, quality string")
    scored = quality.score_quality(docs, quality.QualityModel(np.zeros(1 + quality.STATISTICS * len(quality.STEPS)), 0.5))
    assert scored.columns == ["text_id", "text", "quality"] and scored.first()["quality"] == 0.5


def test_prior_is_bounded_by_events_of_good_documents():
    rng = np.random.default_rng(2)
    good = np.column_stack([np.ones(4000), rng.random(4000) < 0.9, rng.random(4000) < 0.2]).astype(float)
    bad = np.column_stack([np.ones(1000), rng.random(1000) < 0.05, rng.random(1000) < 0.9]).astype(float)
    mean = lambda rows: rows.T @ rows / len(rows)
    assert quality.class_prior(mean(good), mean(np.vstack([good, bad]))) == pytest.approx(0.8, abs=0.02)


@pytest.mark.parametrize("prior", [0.3, 0.75, 0.98])
def test_least_risk_beats_nearby_weights(prior):
    rng = np.random.default_rng(4)
    rows = np.column_stack([np.ones(600), rng.random((600, 4)) < 0.4]).astype(float)
    good, every = rows[rows[:, 1] > 0], rows

    def risk(w):
        as_good, as_bad = (lambda x: np.mean((1 - x @ w) ** 2) / 4), (lambda x: np.mean((1 + x @ w) ** 2) / 4)
        return prior * as_good(good) + max(0.0, as_bad(every) - prior * as_bad(good)) + quality.RIDGE * (w @ w) / 4

    best = quality.least_risk(good.T @ good / len(good), every.T @ every / len(every), prior)
    for _ in range(300):
        assert risk(best) <= risk(best + rng.normal(size=5) * rng.choice([0.3, 0.03, 0.003])) + 1e-6
