"""Licence notices inside documents, retrieved by MinHash and verified exactly.

Notices are short wordings, standard headers and full texts.  Most documents are ruled out
at once, as they hold too few shingles of any notice.  The five-word shingles of the others
(shorter ones for notices of fewer words) are read in overlapping windows about as long as
the notices sought.  A window and a notice that agree in any of a window's minima make a
candidate; there are enough minima that a window holding four fifths of a notice is missed
once in a million.  A candidate counts when the window really holds that share of the
notice's shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hourcast.llm.license_wordings import usual_wordings
from hourcast.llm.wordhash import LETTERS_AND_DIGITS, mix, shingle_hashes, word_hashes, word_spans
from hourcast.sources.tables import read_table

SHINGLE = 5
CONTAINED = 0.8
MISSED = 1e-6

# Usual one-sentence notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
}


class Notices:
    """Templates of one size class: up to ``size`` shingles, more than half as many."""

    def __init__(self, size: int, templates: list[tuple[str, np.ndarray]]) -> None:
        self.names, self.sets = zip(*templates)
        self.known = np.unique(np.concatenate(self.sets))
        self.least = min(math.ceil(CONTAINED * len(s)) for s in self.sets)
        self.stride = max(1, size // 4)
        self.width = size + self.stride - 1  # any run of ``size`` shingles lies in one window
        # Likeness of the least similar window that still holds enough of a template.
        least = min(math.ceil(CONTAINED * len(s)) / (self.width + len(s) - math.ceil(CONTAINED * len(s))) for s in self.sets)
        bands = math.ceil(math.log(MISSED) / math.log(1 - least)) if least < 1 else 1
        # Shingle hashes are scrambled already: a product with an odd number orders them anew.
        self.factors = mix(np.arange(1, bands + 1, dtype=np.uint64)) | np.uint64(1)
        self.minima = np.array([[(s * factor).min() for s in self.sets] for factor in self.factors])
        # Most windows are ruled out by twelve bits of their minimum.
        self.possible = np.zeros((bands, 4096), bool)
        for row, minima in zip(self.possible, self.minima):
            row[minima & np.uint64(4095)] = True

    def windows(self, shingles: np.ndarray) -> np.ndarray:
        """First shingle of every window."""
        return np.arange(0, max(1, len(shingles) - self.width + self.stride), self.stride)

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """Window starts and templates that agree in a minimum."""
        starts, found = self.windows(shingles), set()
        width = min(self.width, len(shingles))
        starts = np.minimum(starts, len(shingles) - width)
        for factor, minima, possible in zip(self.factors, self.minima, self.possible):
            # Minima over spans of 1, 2, 4, ... shingles; two such spans cover a window.
            least, span = shingles * factor, 1
            while 2 * span <= width:
                least, span = np.minimum(least[:-span], least[span:]), 2 * span
            of_window = np.minimum(least[starts], least[starts + width - span])
            for w in np.flatnonzero(possible[of_window & np.uint64(4095)]):
                found.update((int(starts[w]), int(t)) for t in np.flatnonzero(minima == of_window[w]))
        return found

    def matches(self, shingles: np.ndarray) -> Iterator[tuple[str, int, int, int, float]]:
        """Licence, first and last shingle, shingles held and their share, once per window that holds a template."""
        for start, t in sorted(self.candidates(shingles)):
            window = shingles[start : start + self.width]
            hit = np.isin(window, self.sets[t])
            held = len(np.unique(window[hit]))
            if held >= CONTAINED * len(self.sets[t]):
                first, last = densest(hit)
                yield self.names[t], start + first, start + last, held, held / len(self.sets[t])


def densest(hit: np.ndarray) -> tuple[int, int]:
    """First and last place of the passage with most hits, where four others weigh as much as a hit.

    Stray phrases that a long text shares with what stands around it are left out.
    """
    score = np.cumsum(np.where(hit, 4, -1))
    before = np.concatenate([[0], score[:-1]])
    last = int(np.argmax(score - np.minimum.accumulate(before)))
    return int(np.argmin(before[: last + 1])), last


class Shingled:
    """All templates with shingles of ``words`` words."""

    def __init__(self, words: int, templates: list[tuple[str, np.ndarray]]) -> None:
        sizes: dict[int, list[tuple[str, np.ndarray]]] = {}
        for name, shingles in templates:
            sizes.setdefault(1 << (len(shingles) - 1).bit_length(), []).append((name, shingles))
        self.words, self.classes = words, [Notices(size, some) for size, some in sorted(sizes.items())]
        self.known = np.unique(np.concatenate([c.known for c in self.classes]))
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.known & np.uint64(len(self.possible) - 1)] = True

    def matches(self, shingles: np.ndarray) -> Iterator[tuple[str, int, int, int, float]]:
        """Matches of the size classes of which the text holds enough shingles for a template."""
        held = shingles[self.possible[shingles & np.uint64(len(self.possible) - 1)]]
        held = held[self.known[np.minimum(np.searchsorted(self.known, held), len(self.known) - 1)] == held]
        if len(held):
            held = np.unique(held)
            for notices in self.classes:
                if len(held) >= notices.least and np.isin(held, notices.known).sum() >= notices.least:
                    yield from notices.matches(shingles)


def by_shingle(notices: dict[str, str | list[str]]) -> list[Shingled]:
    templates: dict[int, list[tuple[str, np.ndarray]]] = {}
    for name, wordings in notices.items():
        for text in [wordings] if isinstance(wordings, str) else wordings:
            words = word_hashes(text.encode(), LETTERS_AND_DIGITS)
            if len(words):
                size = min(SHINGLE, len(words))
                templates.setdefault(size, []).append((name, np.unique(shingle_hashes(words, size))))
    return [Shingled(size, some) for size, some in sorted(templates.items())]


def scan_licenses(documents: DataFrame, notices: dict[str, str | list[str]]) -> DataFrame:
    """Every licence notice in every text: ``doc_id``, ``license``, ``start``, ``end``, ``containment``.

    ``notices`` has one or more wordings of each licence.  ``start`` and ``end`` are code points
    of the passage.  Overlapping hits of the same licence are one row with their best
    containment; where licences overlap, such as two versions of one, only those stay of which
    the passage holds most.  Documents without a notice, null and empty ones
    included, give no row; rows that repeat give their hits again.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "license", "start", "end", "containment"]

    def hits(text: str, templates: list[Shingled]) -> list[tuple[str, int, int, float]]:
        data = text.encode()
        words = word_hashes(data, LETTERS_AND_DIGITS)
        found: dict[str, list[tuple]] = {}
        for some in templates:
            if len(words) >= some.words:
                for name, first, last, held, share in some.matches(shingle_hashes(words, some.words)):
                    found.setdefault(name, []).append((first, last + some.words, held + some.words - 1, share))
        if not found:
            return []
        every: list[list] = []
        for name, spans in found.items():
            for first, end, held, share in sorted(spans):
                if every and every[-1][0] == name and first < every[-1][2]:
                    every[-1][2:] = map(max, every[-1][2:], (end, held, share))
                else:
                    every.append([name, first, end, held, share])
        best = [x for x in every if not any(y[3:] > x[3:] and y[1] < x[2] and x[1] < y[2] for y in every)]
        starts, ends, _ = word_spans(data, LETTERS_AND_DIGITS)
        place = lambda byte: len(data[:byte].decode())
        return [(name, place(starts[first]), place(ends[end - 1]), share) for name, first, end, _, share in best]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = by_shingle(notices)
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(batch.column("text")):
                new = hits(text.as_py() or "", templates)
                source += [i] * len(new)
                rows += new
            if rows:
                made = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(source)), *made], names)

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, license string, start long, end long, containment double")


def document_licenses(spark: SparkSession, sf_dir: str, notices: dict[str, str | list[str]] | None = None) -> DataFrame:
    """Licence notices of all documents, by default in all usual wordings."""
    if notices is None:
        notices = {name: [*wordings, *([NOTICES[name]] if name in NOTICES else [])] for name, wordings in usual_wordings().items()}
    return scan_licenses(read_table(spark, sf_dir, "documents"), notices)
