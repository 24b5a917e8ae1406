"""Allow and block rules for page addresses, all matched at once by a bit-parallel automaton.

A rule names a host and the start of a path, such as ``example.org/blog/``; it covers the
host and all its subdomains.  The rules become wildcard patterns over the canonical address
``.host/path``.  Their states are packed into 64-bit words, and one Shift-And step per
character moves the states of all patterns for all addresses of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.stored import extended
from hourcast.sources.tables import read_table

ANY, NOT_SLASH = "**", "*"


class WildcardAutomaton:
    """Shift-And masks of glob patterns: ``*`` is any run without a slash, ``**`` any run."""

    def __init__(self, patterns: list[str]) -> None:
        starts, literals, loops, finals, bit = [], [], [], [], 0
        for pattern in patterns:
            starts.append(bit)
            rest = pattern
            while rest:
                for star in (ANY, NOT_SLASH):
                    if rest.startswith(star):
                        loops.append((bit, star))
                        rest = rest[len(star) :]
                        break
                else:
                    bit += 1
                    literals.append((bit, rest[0]))
                    rest = rest[1:]
            finals.append(bit)
            bit += 1
        self.words = bit // 64 + 1
        # Characters that no pattern names share the last row of the masks.
        self.alphabet = np.array(sorted({ord("/"), *(ord(c) for _, c in literals)}), np.uint32)
        self.step = np.zeros((len(self.alphabet) + 1, self.words), np.uint64)
        self.stay = np.zeros_like(self.step)
        slash = int(np.searchsorted(self.alphabet, ord("/")))
        for at, c in literals:
            self._set(self.step[np.searchsorted(self.alphabet, ord(c))], at)
        for at, star in loops:
            for row in range(len(self.stay)):
                if star == ANY or row != slash:
                    self._set(self.stay[row], at)
        self.start = np.zeros(self.words, np.uint64)
        for at in starts:
            self._set(self.start, at)
        self.finals = np.array(finals, np.int64)

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= np.uint64(1 << bit % 64)

    def match(self, texts: list[str]) -> np.ndarray:
        """For each text and pattern, whether the pattern covers the whole text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        codes = np.where(self.alphabet[at] == points, at, len(self.alphabet)) if len(points) else at
        offsets = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        going = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for k, n in enumerate(going):
            now, code = state[:n], codes[offsets[:n] + k]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (shifted & self.step[code]) | (now & self.stay[code])
        found = np.empty((len(texts), len(self.finals)), bool)
        found[order] = (state[:, self.finals // 64] >> (self.finals % 64).astype(np.uint64)) & np.uint64(1)
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.substring(rest, F.char_length(host) + 1, F.char_length(rest))


def filter_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow", url: str = "url") -> DataFrame:
    """Judge every address by the longest rule that covers it.

    ``rules`` maps rules to verdicts.  Adds ``host``, ``path``, ``rule`` (null if none covers
    the address) and ``verdict`` (``default`` then), replacing columns of those names.  A null
    address, or one without ``://``, has an empty host and path and gets the default.
    """
    names = sorted(rules, key=lambda r: (-len(r), r))
    split = [rule.partition("/") for rule in names]
    automaton = WildcardAutomaton([f"{NOT_SLASH}.{host}{slash}{path}{ANY}" for host, slash, path in split])
    host, path = host_and_path(F.col(url))
    rows = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    columns = [*rows.columns, "rule", "verdict"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [f".{h}{p}" for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            found = automaton.match(texts)
            first = np.where(found.any(axis=1), found.argmax(axis=1), -1) if names else np.full(len(texts), -1)
            rule = [names[i] if i >= 0 else None for i in first]
            verdict = [rules.get(r, default) for r in rule]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())], columns)

    return rows.mapInArrow(run, extended(rows.schema, "rule string, verdict string"))


# Rules for crawled pages by top-level domain and language section.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, sf_dir: str, rules: dict[str, str] = PAGE_RULES) -> DataFrame:
    """Which crawled pages may enter the corpus, by their address."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
