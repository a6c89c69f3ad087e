"""Whitening of embeddings with components from an exact characteristic polynomial.

Vectors are rounded to whole numbers, so their scatter matrix is known exactly.
Its characteristic polynomial is worked out modulo many primes, each by reduction
to Hessenberg form, and put together by the Chinese remainder theorem. All roots
of the polynomial are real, so the signs of its shifted coefficients count those
above any number; bisection on whole numbers isolates each variance to far more
digits than a double holds. Inverse iteration in the null space of the shifted
matrix, in fixed-point arithmetic, then gives the component. No rounding error
of the data's sums can therefore mix components whose variances lie close.

What reaches the driver is bounded by the vectors' dimension d: d² sums, and d + 1
remainders per prime, of which there are about d times the bits of the trace / 31.
The primes are shared out over Spark's tasks; the work grows as d⁴, so
this suits up to a few hundred dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.config import materialize

TOP_PRIME = 1 << 31  # products of two remainders fit in 64 bits
ROOT_BITS = 100  # of a root behind the binary point, in units of the integer scatter
LIMB = 60  # bits of the lower part of a sum, so that Spark can add very large ones


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each entry times ``scale``, rounded down; NULL for a vector that is NULL, empty or holds a NULL or non-finite entry."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(column: pa.Array, n_dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_dims)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without rounding, as Python integers."""
    largest = max(abs(int(x.max())), abs(int(x.min()))) ** 2 * len(x)
    if largest < 1 << 53:
        x = x.astype(np.float64)
        return (x.T @ x).astype(np.int64).astype(object)
    x = x if largest < 1 << 63 else x.astype(object)
    return (x.T @ x).astype(object)


def integer_moments(vectors: DataFrame, n_dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of ``vectors``, their sums and the sums of their products, all exact."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_dims + 1, n_dims + 1), dtype=object)
        for batch in batches:
            x = _matrix(batch.column(0), n_dims)
            if len(x):
                total += exact_products(np.hstack([np.ones((len(x), 1), dtype=np.int64), x]))
        cells = total[np.triu_indices(n_dims + 1)].tolist()
        high, low = [Decimal(v >> LIMB) for v in cells], [Decimal(v & ((1 << LIMB) - 1)) for v in cells]
        kind = pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int32()), pa.array(high, kind), pa.array(low, kind)], ["cell", "high", "low"])

    parts = vectors.select("x").mapInArrow(run, "cell int, high decimal(38,0), low decimal(38,0)")
    sums = parts.groupBy("cell").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    total = np.zeros((n_dims + 1, n_dims + 1), dtype=object)
    rows, columns = np.triu_indices(n_dims + 1)
    for part in sums:
        i, j = rows[part.cell], columns[part.cell]
        total[i, j] = total[j, i] = (int(part.high) << LIMB) + int(part.low)
    return total[0, 0], total[0, 1:], total[1:, 1:]


def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``top``, by sieving windows downwards."""
    small = np.ones(int(top**0.5) + 2, dtype=bool)
    small[:2] = False
    for i in range(2, int(len(small) ** 0.5) + 1):
        small[i * i :: i] &= not small[i]
    found, width = [], 1 << 18
    while len(found) < count:
        bottom = top - width
        window = np.ones(width, dtype=bool)
        for p in np.flatnonzero(small).tolist():
            window[-bottom % p :: p] = False
        found += (bottom + np.flatnonzero(window)[::-1]).tolist()
        top = bottom
    return found[:count]


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """``values`` to the power of ``primes - 2``, which is their inverse."""
    result, power, left = np.ones_like(values), values.copy(), primes - 2
    while left.any():
        result = np.where(left & 1 == 1, result * power % primes, result)
        power, left = power * power % primes, left >> 1
    return result


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients, constant first, of the matrix's characteristic polynomial modulo each prime."""
    d, all_primes = len(matrix), np.arange(len(primes))
    a = np.stack([(matrix % p).astype(np.int64) for p in primes.tolist()])
    p1, p2 = primes[:, None], primes[:, None, None]
    for k in range(d - 2):
        pivot = k + 1 + (a[:, k + 1 :, k] != 0).argmax(axis=1)
        for view in (a, a.transpose(0, 2, 1)):  # swap the rows, then the columns
            held = view[all_primes, pivot].copy()
            view[all_primes, pivot], view[:, k + 1] = view[:, k + 1].copy(), held
        times = a[:, k + 2 :, k] * _inverse(a[:, k + 1, k], primes)[:, None] % p1
        a[:, k + 2 :] = (a[:, k + 2 :] - times[:, :, None] * a[:, k + 1 : k + 2] % p2) % p2
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2 :] * times[:, None, :] % p2).sum(axis=2)) % p1
    found = [np.zeros((len(primes), d + 1), dtype=np.int64)]
    found[0][:, 0] = 1
    for k in range(d):
        now = (np.roll(found[k], 1, axis=1) - a[:, k, k, None] * found[k] % p1) % p1
        below = np.ones(len(primes), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            below = below * a[:, i + 1, i] % primes
            now = (now - (below * a[:, i, k] % primes)[:, None] * found[i] % p1) % p1
        found.append(now)
    return found[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, of a positive semi-definite integer matrix."""
    trace = int(np.trace(matrix))
    # No coefficient is larger than (1 + trace)^d; one more prime holds the sign.
    primes = primes_below(TOP_PRIME, len(matrix) * (trace + 1).bit_length() // 30 + 2)
    table = spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(min(len(primes), spark.sparkContext.defaultParallelism))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 32):
                some = batch.slice(part, 32).column(0)
                found = polynomials_modulo(matrix, some.to_numpy()).tolist() if len(some) else []
                yield pa.RecordBatch.from_arrays([some, pa.array(found, pa.list_(pa.int64()))], ["prime", "remainders"])

    product, values = 1, np.zeros(len(matrix) + 1, dtype=object)
    for row in table.mapInArrow(run, "prime bigint, remainders array<bigint>").collect():
        step = (np.array(row.remainders, dtype=object) - values) * pow(product, -1, row.prime) % row.prime
        values, product = values + step * product, product * row.prime
    return [v - product if v > product // 2 else v for v in values.tolist()]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots of a polynomial with real roots only are larger than ``at``, repeated ones included."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += at * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bound: int) -> list[int]:
    """The ``count`` largest roots times 2^ROOT_BITS, rounded up, none above ``bound``."""
    degree = len(polynomial) - 1
    scaled = [c << (ROOT_BITS * (degree - i)) for i, c in enumerate(polynomial)]
    found, top = [], bound << ROOT_BITS
    for rank in range(min(count, degree)):
        low, high = -1, top
        while high - low > 1 and (high - low).bit_length() > high.bit_length() - ROOT_BITS:
            middle = (low + high) // 2
            low, high = (low, middle) if roots_above(scaled, middle) <= rank else (middle, high)
        found.append(high)
        top = high
    return found


def null_vector(matrix: np.ndarray, root: int, others: list[np.ndarray], rounds: int = 3) -> np.ndarray:
    """Unit vector that ``matrix - root`` all but maps to zero, at right angles to ``others``, by inverse iteration."""
    d = len(matrix)
    bits = 2 * ROOT_BITS + 2 * int(root).bit_length()
    shifted = matrix * (1 << ROOT_BITS)
    shifted[np.diag_indices(d)] -= root
    start = np.random.default_rng(d).standard_normal(d)
    for _ in range(rounds):
        for _ in range(2):
            for other in others:
                start = start - other * (other @ start)
        start = start / np.linalg.norm(start)
        right = np.array([int(v * 2**53) << bits for v in start.tolist()], dtype=object)
        a = np.column_stack([shifted * (1 << bits), right])
        for k in range(d):
            pivot = k + int(np.argmax([abs(v) for v in a[k:, k]]))
            a[[k, pivot]] = a[[pivot, k]]
            a[k, k] = a[k, k] or 1  # the root was hit exactly
            times = a[k + 1 :, k] * (1 << bits) // a[k, k]
            a[k + 1 :, k:] -= times[:, None] * a[k, k:] >> bits
        solved = np.zeros(d, dtype=object)
        for k in range(d - 1, -1, -1):
            solved[k] = ((a[k, d] - (a[k, k + 1 : d] @ solved[k + 1 :] >> bits)) << bits) // a[k, k]
        spare = max(0, max(abs(v).bit_length() for v in solved) - 900)
        start = np.array([float(v >> spare) for v in solved])
        start /= np.abs(start).max()
    for other in others:
        start = start - other * (other @ start)
    start /= np.linalg.norm(start)
    return start * np.sign(start[np.abs(start).argmax()])


@dataclass
class Whitening:
    """What ``fit_whitening`` found: number and sums of the vectors, and components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one unit vector per row
    variances: np.ndarray
    explained: np.ndarray  # share of the whole variance


def fit_whitening(vectors: DataFrame, n_dims: int, n_components: int = 4) -> Whitening:
    """Components of integer ``vectors`` (column ``x``, ``n_dims`` entries each); those without variance are left out."""
    n, sums, products = integer_moments(vectors, n_dims)
    scatter = n * products - np.outer(sums, sums)  # n² times the covariance
    trace = int(np.trace(scatter)) if n else 0
    if not trace:
        return Whitening(n, sums, np.zeros((0, n_dims)), np.zeros(0), np.zeros(0))
    roots = [r for r in largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), n_components, trace + 1) if r > 1]
    components: list[np.ndarray] = []
    for i, root in enumerate(roots):
        components.append(null_vector(scatter, root, components))
    unit = n * n << ROOT_BITS
    return Whitening(n, sums, np.array(components), np.array([r / unit for r in roots]), np.array([r / (trace << ROOT_BITS) for r in roots]))


def exact_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``n * x - sums``, and per row the sum of its squares, both without overflow."""
    largest = n * max(abs(int(x.max())), abs(int(x.min())), 1) + max(abs(s) for s in sums)
    if largest**2 * x.shape[1] >= 1 << 63:
        x = x.astype(object)
    off = x * n - sums.astype(x.dtype)
    return off, (off * off).sum(axis=1)


def whiten(rows: DataFrame, model: Whitening, id_col: str) -> DataFrame:
    """``(id_col, deviation, whitened)`` per row of integer vectors ``x``.

    ``deviation`` is n² times the squared distance from the mean, exact up to 38
    digits and NULL beyond; ``whitened`` has a value per component, of variance 1.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    n_dims = len(model.sums)
    onto = (model.components / np.sqrt(model.variances)[:, None] / max(model.n, 1)).T
    limit = 10**38

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            off, squares = exact_deviations(_matrix(batch.column(1), n_dims), model.n, model.sums)
            whitened = off.astype(np.float64) @ onto
            if squares.dtype == object:
                deviations = pa.array([Decimal(v) if v < limit else None for v in squares], pa.decimal128(38, 0))
            else:
                deviations = pa.array(squares).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviations, pa.array(list(whitened), pa.list_(pa.float64()))], [id_col, "deviation", "whitened"])

    return rows.select(id_col, "x").mapInArrow(run, f"`{id_col}` {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, n_components: int) -> float | None:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity matrix."""
    pairs = list(combinations_with_replacement(range(n_components), 2))
    if not pairs:
        return None
    entries = [F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - (1.0 if i == j else 0.0) for i, j in pairs]
    return whitened.agg(F.greatest(*map(F.abs, entries), F.lit(0.0)).alias("error")).first()["error"]


def whitened_embeddings(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n_components: int = 4, scale: int = 256) -> DataFrame:
    """Fit on the distinct vectors of ``rows`` and whiten every row, one result row per component.

    Returns ``(id_col, component, n, deviation, whitened, explained, identity_error)``;
    see ``whiten`` and ``identity_error``. Rows whose vector is NULL, empty or holds
    a NULL or non-finite entry are dropped, and so are those with another number of
    entries than most (of two as frequent, the longer one stays). Copies count once
    in the fit and each get their rows. Components without variance are left out,
    so a table of equal vectors, like an empty one, gives no rows.
    """
    vectors = rows.select(F.col(id_col), whole_numbers(F.col(vector_col), scale).alias("x")).where(F.col("x").isNotNull())
    distinct = materialize(vectors.select("x").distinct(), "distinct_vectors")
    usual = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    n_dims = usual["d"] if usual else 1
    of_usual_size = F.size("x") == n_dims
    distinct = distinct.where(of_usual_size)
    model = fit_whitening(distinct, n_dims, n_components)
    error = identity_error(whiten(distinct.withColumn("id", F.lit(0)), model, "id"), len(model.variances))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    found = whiten(vectors.where(of_usual_size), model, id_col).select(id_col, "deviation", F.posexplode(F.arrays_zip("whitened", shares.alias("explained"))))
    return found.select(
        id_col,
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        F.col("col.whitened").alias("whitened"),
        F.col("col.explained").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
