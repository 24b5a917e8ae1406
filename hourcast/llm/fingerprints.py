"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for every length, the polynomial hash of its first code
points.  The hash of any span follows from two entries, so any two spans are compared
without reading them again, and the longest common extension of two positions is found
by binary search.  A fingerprint is the hash of the whole text followed by a sketch of
its spans of eight code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hourcast.llm.wordhash import mix

PRIMES = (2147483647, 2147483629)  # two primes below 2**31: products fit in 64 bits
BASES = (1103515249, 1566083941)
SPAN = 8  # code points in a sketched span
BINS = 64  # spans kept in a sketch


class _Powers:
    """Powers of a base and of its inverse modulo a prime, extended as longer texts come."""

    def __init__(self, base: int, prime: int) -> None:
        self.prime = prime
        self.steps = (base, pow(base, -1, prime))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int, inverse: bool = False) -> np.ndarray:
        table = self.tables[inverse]
        while len(table) < n:
            factor = np.uint64(pow(self.steps[inverse], len(table), self.prime))
            table = np.concatenate([table, table * factor % np.uint64(self.prime)])
        self.tables[inverse] = table
        return table[:n]


class PrefixHashes:
    """Prefix arrays of one text under two primes."""

    powers = [_Powers(b, p) for b, p in zip(BASES, PRIMES)]

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(points)
        self.prefix = []
        for power in self.powers:
            sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum(points * power.upto(self.n) % np.uint64(power.prime), out=sums[1:])
            self.prefix.append(sums % np.uint64(power.prime))

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hash of the code points from ``start`` up to ``end``, wherever they stand."""
        return tuple(
            (int(sums[end]) - int(sums[start])) * pow(power.steps[1], start, power.prime) % power.prime
            for power, sums in zip(self.powers, self.prefix)
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Code points that agree from ``start`` here and from ``other_start`` in ``other``."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        whole = self.span(0, self.n)
        width = min(SPAN, self.n)
        sketch = np.zeros(BINS, ">u2")
        if width:
            sums, power = self.prefix[0], self.powers[0]
            prime = np.uint64(power.prime)
            spans = (sums[width:] + prime - sums[: self.n - width + 1]) % prime
            spans = np.sort(mix(spans * power.upto(len(spans), inverse=True) % prime))
            firsts = np.searchsorted(spans, np.arange(BINS, dtype=np.uint64) << np.uint64(58))
            ends = np.append(firsts[1:], len(spans))
            full = firsts < ends
            sketch[full] = np.maximum(spans[firsts[full]] & np.uint64(0xFFFF), 1)
        return f"{self.n:08x}{whole[0]:08x}{whole[1]:08x}{sketch.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """Estimated share of spans that two fingerprinted texts have in common, 1 for equal texts."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[-4 * BINS :]), ">u2") for f in (a, b))
    return float(((x == y) & (x > 0)).sum() / max(1, ((x > 0) | (y > 0)).sum()))


def compare_texts(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint a text column and compare it with other texts of the same row.

    ``others`` maps text columns to the names used in the result.  The text columns are
    replaced by ``fingerprint`` and, per name, ``<name>_fingerprint``, ``near_<name>``
    (likeness of the fingerprints, 0 to 1) and ``same_start_<name>`` (code points that
    both texts share from their start).  Other columns stay; one that has a result's name
    gives way to it.  Null counts as the empty text; equal texts have equal fingerprints.
    """
    results = {"fingerprint": T.StringType()}
    for name in others.values():
        results |= {f"{name}_fingerprint": T.StringType(), f"near_{name}": T.DoubleType(), f"same_start_{name}": T.LongType()}
    texts = [text, *others]
    kept = [f for f in df.schema.fields if f.name not in texts and f.name not in results]
    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in results.items())])
    names = [f.name for f in kept]

    def compared(row: tuple[str | None, ...]) -> list:
        first, *rest = (PrefixHashes(t or "") for t in row)
        print_ = first.fingerprint()
        out = [print_]
        for other in rest:
            other_print = other.fingerprint()
            out += [other_print, likeness(print_, other_print), first.common_extension(0, other, 0)]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [compared(row) for row in zip(*(batch.column(c).to_pylist() for c in texts))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), *[pa.string(), pa.float64(), pa.int64()] * len(others)])]
            if rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], [*names, *results])

    return df.select(*names, *texts).mapInArrow(run, schema)
