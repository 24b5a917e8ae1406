"""Whitening of embeddings through the exact characteristic polynomial of their scatter.

Vectors are scaled to whole numbers, so that the scatter of all distinct ones is a matrix of
whole numbers without any rounding.  Its characteristic polynomial is found modulo many
primes by reduction to Hessenberg form, one prime per row of a Spark job, and put together by
Chinese remainders.  A symmetric matrix has real roots only, and for such polynomials
Descartes' rule of signs counts the roots above any point exactly.  That isolates the largest
ones, repeated roots included, to far more digits than a double holds.  Inverse iteration in
long decimals then finds the null space of the scatter less each root: the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.stored import extended, store
from hourcast.llm.vectors import matrix_of, scaled
from hourcast.sources.tables import read_table

LIMB = 32  # bits of the parts in which whole sums travel
ROOT_BITS = 200  # of the largest root; smaller ones are found on the same grid
DIGITS = 100  # of the decimals in inverse iteration


@dataclass
class Whitening:
    """Mean, components (one unit vector per row), their variances and the total variance of ``n`` distinct vectors."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers: in doubles where these hold it, else in Python's own integers."""
    largest = (int(np.abs(a.astype(float)).max(initial=0)) + 1) * (int(np.abs(b.astype(float)).max(initial=0)) + 1)
    if largest * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64).astype(object)
    return a.astype(object) @ b.astype(object)


def limbs(value: int) -> Iterator[int]:
    """Parts of ``LIMB`` bits, lowest first; the last one carries the sign."""
    while not -(1 << LIMB) < value < 1 << LIMB:
        yield value & ((1 << LIMB) - 1)
        value >>= LIMB
    yield value


def scatter(distinct: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number and sums of the vectors ``x``, and n * sum(x x') - sum(x) sum(x)', all exact."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = np.hstack([np.ones((batch.num_rows, 1), np.int64), matrix_of(batch.column("x"))])
                total = total + exact_products(x.T, x)
        if np.ndim(total):
            size = len(total)
            parts = [(i * size + j, k, part) for i in range(size) for j in range(i, size) for k, part in enumerate(limbs(int(total[i, j])))]
            arrays = [pa.array(c, t) for c, t in zip(zip(*parts), (pa.int64(), pa.int32(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["place", "limb", "part"])

    parts = distinct.select("x").mapInArrow(add_up, "place long, limb int, part long").groupBy("place", "limb").agg(F.sum("part")).collect()
    size = int(max((p for p, _, _ in parts), default=0) ** 0.5) + 1
    products = np.zeros((size, size), object)
    for place, limb, part in parts:
        products[divmod(place, size)] += part << (LIMB * limb)
    products = np.triu(products) + np.triu(products, 1).T
    n, sums = products[0, 0], products[0, 1:]
    return n, list(sums), n * products[1:, 1:] - np.outer(sums, sums)


def primes_below(limit: int) -> Iterator[int]:
    """Odd primes in falling order; the bases decide every number below 3 * 10**9."""
    for p in range(limit - 1 | 1, 11, -2):
        odd, twos = p - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if p < limit and all(pow(b, odd, p) == 1 or any(pow(b, odd << k, p) == p - 1 for k in range(twos)) for b in (2, 3, 5, 7)):
            yield p


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo the prime ``p``, the constant one first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):  # clear what is below the subdiagonal, by steps that keep the polynomial
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(1)) % p
    # The polynomial of each leading block follows from those of the smaller ones.
    found, below = np.zeros((size + 1, size + 1), np.int64), np.zeros(0, np.int64)
    found[0, 0] = 1
    for k in range(size):
        if k:
            below = np.append(below, 1) * h[k, k - 1] % p
        lower = (h[:k, k] * below % p)[:, None] * found[:k] % p
        found[k + 1] = (np.roll(found[k], 1) - h[k, k] * found[k] % p - lower.sum(0)) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(t - matrix) for a symmetric matrix of whole numbers without negative roots, the constant one first."""
    size = len(matrix)
    # With roots r_i >= 0 no coefficient is larger than the product of 1 + r_i, nor that than its value at equal roots.
    largest, modulus, primes = (int(matrix.trace()) // size + 2) ** size, 1, []
    for p in primes_below(2**31):
        if modulus > largest:
            break
        modulus, primes = modulus * p, [*primes, p]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))], ["p", "coefficients"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(run, "p long, coefficients array<long>").collect()
    total = [0] * (size + 1)
    for p, coefficients in rows:
        rest = modulus // p
        share = rest * pow(rest, -1, p)
        total = [t + c * share for t, c in zip(total, coefficients)]
    # Signs alternate from the leading coefficient down.
    return [t % modulus if (size - k) % 2 == 0 else -(-t % modulus) for k, t in enumerate(total)]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``: the changes of sign after moving it to zero."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += point * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest roots rounded up to whole numbers, repeated ones as often as they occur."""

    def value_sign(point: int) -> int:
        total = 0
        for c in reversed(polynomial):
            total = total * point + c
        return (total > 0) - (total < 0)

    bound = 1 - polynomial[-2]  # no root is larger than their sum
    counted = {-1: len(polynomial) - 1, bound: 0}
    found = []
    for j in range(1, count + 1):
        low = max(p for p, n in counted.items() if n >= j)
        high = min(p for p, n in counted.items() if n < j)
        while high - low > 1:
            middle = (low + high) // 2
            if counted[low] - counted[high] > 1:
                counted[middle] = roots_above(polynomial, middle)
            else:  # one root is left in between, so the sign at a point tells its side
                sign = value_sign(middle)
                counted[middle] = counted[high] if not sign or sign == (-1) ** counted[high] else counted[low]
            low, high = (middle, high) if counted[middle] >= j else (low, middle)
        found.append(high)
    return found


def null_space(matrix: np.ndarray, root: Decimal, dimension: int) -> np.ndarray:
    """Orthonormal vectors that the symmetric ``matrix`` multiplies by ``root``, by inverse iteration."""
    size = len(matrix)
    as_decimal = np.vectorize(Decimal, otypes=[object])
    found = as_decimal(np.random.default_rng(7).integers(1, 1000, (size, dimension)).astype(object))
    with localcontext(prec=DIGITS):
        shifted = as_decimal(matrix) - np.diag(np.full(size, root, object)) + as_decimal(np.zeros((size, size), int))
        tiny = max(abs(root), Decimal(1)).scaleb(-DIGITS)
        for _ in range(3):
            rows = np.hstack([shifted, found])
            for k in range(size):
                pivot = k + int(np.argmax(np.abs(rows[k:, k])))
                rows[[k, pivot]] = rows[[pivot, k]]
                rows[k, k] = rows[k, k] or tiny
                rows[k + 1 :, k:] -= np.outer(rows[k + 1 :, k] / rows[k, k], rows[k, k:])
            found = np.zeros((size, dimension), object)
            for k in range(size - 1, -1, -1):
                found[k] = (rows[k, size:] - rows[k, k + 1 : size] @ found[k + 1 :]) / rows[k, k]
            for i in range(dimension):
                for j in range(i):
                    found[:, i] -= found[:, j] * (found[:, i] @ found[:, j])
                found[:, i] /= (found[:, i] @ found[:, i]).sqrt()
        return found.T.astype(float)


def fit_whitening(distinct: DataFrame, components: int = 4) -> Whitening:
    """The leading components of the distinct vectors ``x``; those without variance are left out.

    The scatter has as many rows as a vector has entries, and only it reaches the driver.
    """
    n, sums, spread = scatter(distinct)
    total = int(spread.trace()) if len(spread) else 0
    if not total:
        return Whitening(int(n), sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    polynomial = characteristic_polynomial(distinct.sparkSession, spread)
    rank = next(len(polynomial) - 1 - k for k, c in enumerate(polynomial) if c)
    # Roots of the matrix times a power of two are whole numbers with as many more bits.
    more = max(0, ROOT_BITS - total.bit_length())
    finer = [c << (more * (len(polynomial) - 1 - k)) for k, c in enumerate(polynomial)]
    roots = largest_roots(finer, min(components, rank))
    vectors = []
    for root in dict.fromkeys(roots):
        with localcontext(prec=DIGITS):
            value = Decimal(root) / (1 << more)
        # A repeated root has as many components; those beyond the wanted number are not used.
        vectors.append(null_space(spread, value, roots.count(root)))
    variances = np.array([root / (n * n << more) for root in roots])
    return Whitening(int(n), sums, np.vstack(vectors), variances, total / (n * n))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Add ``deviation``, the exact sum of (n * x - sums)**2, and ``whitened``, one value per component.

    Each value is the centred vector along the component, over the component's standard deviation.
    """
    names = [*rows.columns, "deviation", "whitened"]
    wide, sums = pa.decimal128(38, 0), np.array(model.sums, object)
    onto = model.components / np.sqrt(model.variances)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch.column("x"))
            away = x.astype(object) * model.n - sums
            exact = float(np.abs(away.astype(float)).max(initial=0)) ** 2 * max(1, len(sums)) < 2**62
            squares = (away.astype(np.int64) ** 2 if exact else away**2).sum(1)
            values = (away.astype(float) / max(1, model.n)) @ onto.T
            arrays = [pa.array([Decimal(int(s)) for s in squares], wide), pa.array(list(values), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names)

    return rows.mapInArrow(run, extended(rows.schema, "deviation decimal(38, 0), whitened array<double>"))


def identity_error(whitened: DataFrame, components: int) -> DataFrame:
    """One row: how far the covariance of ``whitened`` is from the identity, in its worst entry."""
    entry = lambda i: F.col("whitened")[i]
    misses = [F.abs(F.covar_pop(entry(i), entry(j)) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.greatest(F.lit(0.0), F.lit(0.0), *misses).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four whitened values for each embedding, fitted on every distinct vector once.

    Copies would weigh as often as they occur, so each distinct vector counts once.  Without
    any spread there is no component and no row.
    """
    rows = scaled(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")).select("vec_id", "x")
    distinct = store(rows.select("x").distinct(), "vectors")
    model = fit_whitening(distinct)
    count = len(model.variances)
    every = F.posexplode("whitened").alias("place", "value")
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.variances)).cast("array<double>")
    found = whiten(rows, model).select("vec_id", "deviation", every)
    return found.join(F.broadcast(identity_error(whiten(distinct, model), count)), F.lit(True)).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(shares, F.col("place")).alias("explained"),
        "identity_error",
    )
