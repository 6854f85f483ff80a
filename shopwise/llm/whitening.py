"""Whitening of embeddings with exact statistics.

Vector entries become whole steps of ``1 / scale``, so sums of products over
any number of rows are exact integers and do not depend on how the rows are
partitioned. The scatter matrix's characteristic polynomial is found modulo
many primes, each by Hessenberg reduction in a task of its own, and put
together by Chinese remaindering. All its roots are real, so counting sign
changes tells how many lie above a number, which isolates them to any
precision. Inverse iteration then finds each root's null space, the principal
components. Only sums over rows, as many as the vectors' length
decides, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Roots are found to within the sum of all divided by two to this power; closer ones count as equal.
ROOT_BITS = 128
_DIGITS = 80  # of the inverse iteration; well beyond the roots' precision
_BASE = 18  # bits of a digit in exact matrix products
_LOW = 60  # bits of a sum's lower part


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``n`` vectors in whole steps, by falling variance."""

    scale: int
    n: int
    sums: tuple[int, ...]  # of the steps, by dimension
    components: np.ndarray  # one unit vector a row
    variances: np.ndarray  # along the components
    explained: np.ndarray  # each variance's share of the total


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector has entries, all of them finite numbers."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return (vectors.filter(finite & (F.size("embedding") > 0))
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")))


def _steps(vectors: pa.Array, scale: int) -> np.ndarray:
    """The vectors in whole steps, one a row; beyond two to the power 62 they stay there."""
    sizes = np.unique(vectors.value_lengths())
    if sizes.size > 1:
        raise ValueError(f"vectors of different lengths: {sizes.tolist()}")
    entries = np.floor(vectors.flatten().to_numpy() * scale)
    return np.clip(entries, -2.0 ** 62, 2.0 ** 62).astype(np.int64).reshape(len(vectors), -1)


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in exact integers of any size, for up to 100,000 rows."""
    digits = []
    while rows.any():
        low = ((rows + (1 << _BASE - 1)) & ((1 << _BASE) - 1)) - (1 << _BASE - 1)
        digits.append(low.astype(float))
        rows = (rows - low) >> _BASE
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, one in enumerate(digits):
        for j, other in enumerate(digits):  # floats hold these products exactly
            total += (one.T @ other).astype(np.int64).astype(object) << _BASE * (i + j)
    return total


def _scatter(vectors: DataFrame, scale: int) -> tuple[int, list[int], list[list[int]]]:
    """Count, sums and the matrix ``n * sum(x x') - sum(x) sum(x)'`` of all steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), 100_000):
                steps = _steps(batch["embedding"].slice(at, 100_000), scale)
                found = _products(np.column_stack([np.ones(len(steps), np.int64), steps]))
                if total is not None and len(total) != len(found):
                    raise ValueError(f"vectors of different lengths: {[len(total) - 1, len(found) - 1]}")
                total = found if total is None else total + found
        if total is not None:
            sums = total.ravel().tolist()
            parts = [[Decimal(s >> _LOW) for s in sums], [Decimal(s & ((1 << _LOW) - 1)) for s in sums]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sums), len(total))), pa.array(np.arange(len(sums))),
                 *(pa.array(part, pa.decimal128(38, 0)) for part in parts)], ["width", "cell", "high", "low"])

    cells = (vectors.select("embedding").mapInArrow(run, "width long, cell long, high decimal(38,0), low decimal(38,0)")
             .groupBy("width", "cell").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect())
    widths = {row["width"] for row in cells}
    if len(widths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(w - 1 for w in widths)}")
    if not cells:
        return 0, [], []
    width = widths.pop()
    sums = {row["cell"]: (int(row["high"]) << _LOW) + int(row["low"]) for row in cells}
    n, first = sums[0], [sums[i] for i in range(1, width)]
    return n, first, [[n * sums[i * width + j] - first[i - 1] * first[j - 1] for j in range(1, width)]
                      for i in range(1, width)]


def _primes() -> Iterator[int]:
    """The primes under two to the power 31, falling."""
    sieve = np.ones(46_341, bool)  # up to the square root
    sieve[:2] = False
    for i in range(2, 216):
        sieve[i * i::i] = False
    divisors = np.flatnonzero(sieve)
    return (p for p in range((1 << 31) - 1, divisors[-1], -2) if (p % divisors).all())


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The coefficients of ``det(x - matrix)`` modulo the prime ``p`` (under 2 to the power 31), constant first."""
    h = matrix % p
    size = len(h)
    for m in range(1, size - 1):
        filled = np.flatnonzero(h[m:, m - 1])
        if not filled.size:
            continue
        pivot = m + filled[0]
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factors % p).sum(axis=1)) % p
    polynomials = np.zeros((size + 1, size + 1), np.int64)  # of the leading blocks
    polynomials[0, 0] = 1
    for k in range(size):
        # Products of the entries under the diagonal, from each row on down to row k.
        under = list(accumulate(range(k, 0, -1), lambda product, i: product * int(h[i, i - 1]) % p, initial=1))
        factors = h[:k + 1, k] * np.array(under[::-1]) % p
        polynomials[k + 1] = (np.roll(polynomials[k], 1)
                              - (factors[:, None] * polynomials[:k + 1] % p).sum(axis=0)) % p
    return polynomials[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The integer coefficients of ``det(x - matrix)``, constant first, for a matrix without negative eigenvalues."""
    size = len(matrix)
    # With eigenvalues from 0 on, no coefficient exceeds this power of their mean.
    bound = 2 * (sum(matrix[i][i] for i in range(size)) // size + 2) ** size
    chosen, modulus = [], 1
    for p in _primes():
        chosen.append(p)
        modulus *= p
        if modulus > bound:
            break
    entries = np.array(matrix, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo((entries % p).astype(np.int64), p).tolist() for p in batch["p"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["p"], pa.array(found, pa.list_(pa.int64()))], ["p", "found"])

    rows = spark.createDataFrame([(p,) for p in chosen], "p long").mapInArrow(run, "p long, found array<long>").collect()
    total = [0] * (size + 1)
    for p, found in rows:
        rest = modulus // p
        unit = rest * pow(rest, -1, p)
        total = [t + unit * f for t, f in zip(total, found)]
    return [(t + modulus // 2) % modulus - modulus // 2 for t in total]


def largest_roots(polynomial: list[int], most: int, bits: int) -> list[tuple[int, int]]:
    """The largest positive roots, ``most`` or some more, of a polynomial whose roots are all real.

    Returns pairs: a root in units of two to the power ``-bits``, rounded up,
    and how many roots share that unit. Coefficients come constant first and
    the last is 1.
    """
    scaled = [c << bits * i for i, c in enumerate(reversed(polynomial))]  # highest power first

    def above(t: int) -> int:
        """How many roots exceed ``t`` units: the sign changes of the polynomial moved there."""
        moved, signs = scaled, []
        while moved:
            *moved, value = accumulate(moved, lambda carried, c: carried * t + c)
            if value:
                signs.append(value > 0)
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(t: int) -> int:
        return reduce(lambda carried, c: carried * t + c, scaled)

    found = []
    top = 1 << max(0, -scaled[1]).bit_length()  # no root exceeds the sum of all
    ranges = [(0, top, above(0), 0)]  # roots in (low, high] and how many exceed low and high
    while ranges:
        low, high, over_low, over_high = ranges.pop()  # the topmost range
        if over_low == over_high or over_high >= most:
            continue
        while over_low - over_high == 1 and high - low > 1:  # a single root: the sign tells its side
            middle = (low + high) // 2
            root_beyond = value(middle) < 0 if over_high % 2 == 0 else value(middle) > 0
            low, high = (middle, high) if root_beyond else (low, middle)
        if high - low == 1:
            found.append((high, over_low - over_high))
            continue
        middle = (low + high) // 2
        over_middle = above(middle)
        ranges += [(low, middle, over_low, over_middle), (middle, high, over_middle, over_high)]
    return found


def null_space(matrix: np.ndarray, shift: Decimal, size: int) -> np.ndarray:
    """``size`` orthonormal eigenvectors, one a column, for the eigenvalues closest to ``shift``, which is none itself.

    Inverse iteration on a symmetric ``matrix`` of Decimals: every round
    multiplies what is left of other eigenvectors by the ratio of the distances.
    """
    rows = matrix - shift * np.eye(len(matrix), dtype=int).astype(object)
    order = np.arange(len(rows))
    for k in range(len(rows) - 1):
        pivot = max(range(k, len(rows)), key=lambda i: abs(rows[i, k]))
        rows[[k, pivot]], order[[k, pivot]] = rows[[pivot, k]], order[[pivot, k]]
        rows[k + 1:, k] /= rows[k, k]
        rows[k + 1:, k + 1:] -= np.outer(rows[k + 1:, k], rows[k, k + 1:])
    start = np.random.default_rng(0).integers(1, 1 << 30, (len(rows), size))
    found = np.vectorize(lambda x: Decimal(int(x)), otypes=[object])(start)
    for _ in range(3):
        found = found[order]
        for k in range(len(rows)):
            found[k + 1:] -= np.outer(rows[k + 1:, k], found[k])
        for k in reversed(range(len(rows))):
            found[k] /= rows[k, k]
            found[:k] -= np.outer(rows[:k, k], found[k])
        for i in range(size):
            for j in range(i):
                found[:, i] -= found[:, j] * found[:, j].dot(found[:, i])
            found[:, i] /= found[:, i].dot(found[:, i]).sqrt()
    return found


def fit(vectors: DataFrame, most: int = 32, scale: int = 64) -> Whitening:
    """The ``most`` first principal components of all vectors (``embedding``), in steps of ``1 / scale``.

    Null and empty vectors and those with null or non-finite entries take no
    part; repeated rows each count. Vectors of different lengths raise an
    error. Directions without any variance are left out, so few or equal
    vectors have fewer components, and an empty table has none. The driver's
    work grows steeply with the vectors' length: it suits some hundred entries.
    """
    n, sums, scatter = _scatter(_usable(vectors.select(F.lit(0).alias("vec_id"), "embedding")), scale)
    total = sum(scatter[i][i] for i in range(len(scatter)))
    if not total:
        return Whitening(scale, n, tuple(sums), np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    bits = max(0, ROOT_BITS - total.bit_length())
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), most, bits)
    units = 1 << bits
    variances = [root for root, size in roots for _ in range(size)][:most]
    return Whitening(scale, n, tuple(sums), _components(vectors.sparkSession, scatter, roots, bits)[:most],
                     np.array([v / (units * n * n) for v in variances]),
                     np.array([v / (units * total) for v in variances]))


def _components(spark: SparkSession, matrix: list[list[int]], roots: list[tuple[int, int]], bits: int) -> np.ndarray:
    """The eigenvectors of ``matrix`` for the ``roots`` found, one a row; each root has a task's row of its own."""
    digits = _DIGITS + len(str(max(map(max, matrix))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with localcontext(prec=digits):
            entries = np.array([[Decimal(x) for x in row] for row in matrix], object)
            for batch in batches:
                found = [null_space(entries, Decimal(int(root) + 1) / (1 << bits), size).astype(float).T.ravel()
                         for root, size in zip(batch["root"].to_pylist(), batch["size"].to_pylist())]
                yield pa.RecordBatch.from_arrays([batch["place"], pa.array(found, pa.list_(pa.float64()))],
                                                 ["place", "vectors"])

    rows = [(place, str(root), size) for place, (root, size) in enumerate(roots)]
    found = (spark.createDataFrame(rows, "place long, root string, size long")
             .mapInArrow(run, "place long, vectors array<double>").collect())
    return np.concatenate([row["vectors"] for row in sorted(found)]).reshape(-1, len(matrix))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Every usable vector (``vec_id``, ``embedding``) on the components of ``model``, scaled to unit variance.

    Returns ``vec_id``, ``whitened`` (an array, first component first) and
    ``deviation``: the sum over dimensions of the squares of n times the step
    less the sum of all steps, exact; null if it has more than 38 digits.
    Unusable vectors are those that :func:`fit` leaves out. Repeated rows and
    rows without a vec_id each return a row.
    """
    n, sums = model.n, np.array(model.sums, object)
    mean = np.array([s / n for s in model.sums]) if n else np.zeros(0)
    weights = (model.components / np.sqrt(model.variances)[:, None]).T
    largest = max(map(abs, model.sums), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            steps = _steps(batch["embedding"], model.scale)
            bound = n * int(np.abs(steps).max()) + largest
            fits = bound * bound * steps.shape[1] < 1 << 63
            from_mean = (steps if fits else steps.astype(object)) * n - (sums.astype(np.int64) if fits else sums)
            deviation = [Decimal(d) if d < 10 ** 38 else None for d in (from_mean * from_mean).sum(axis=1).tolist()]
            whitened = (steps - mean) @ weights
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(deviation, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(np.arange(len(steps) + 1, dtype=np.int32) * weights.shape[1],
                                          np.ascontiguousarray(whitened).ravel())],
                ["vec_id", "deviation", "whitened"])

    return _usable(vectors.select(F.col("vec_id").cast("long"), "embedding")).mapInArrow(
        run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """The largest absolute entry of the covariance of ``whitened`` less the identity; 0 without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                rows = batch["whitened"].flatten().to_numpy().reshape(len(batch), -1)
                rows = np.column_stack([np.ones(len(rows)), rows])
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    cells = (whitened.select("whitened").mapInArrow(run, "cell long, part double")
             .groupBy("cell").agg(F.sum("part").alias("total")).collect())
    if len(cells) < 2:
        return 0.0
    products = np.array([total for _, total in sorted(cells)]).reshape(int(len(cells) ** 0.5), -1)
    n, means = products[0, 0], products[0, 1:] / products[0, 0]
    return float(np.abs(products[1:, 1:] / n - np.outer(means, means) - np.eye(len(means))).max())
