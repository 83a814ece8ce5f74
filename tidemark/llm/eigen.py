"""Leading eigenpairs of a large-valued integer matrix, from its exact characteristic polynomial.

The matrix is symmetric and has no negative eigenvalue, as scatter matrices have. Its characteristic polynomial
is reduced modulo many primes, each in a Spark task, and put together by the Chinese remainder theorem. Root
counts of the exact polynomial bracket each eigenvalue, however close others are, and inverse iteration in long
decimals gives its eigenvector.
"""

from collections.abc import Iterator
from decimal import Context, Decimal, localcontext
from fractions import Fraction
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

DIGITS = 80  # of the decimals in inverse iteration
ROOT_BITS = 200  # an eigenvalue's bracket is narrower than the eigenvalue by this power of two
PRIMES_PER_TASK = 16


def is_prime(n: int) -> bool:
    """Exact for n below 3,215,031,751, by strong probable prime tests to the bases 2, 3, 5 and 7."""
    if n < 11:
        return n in (2, 3, 5, 7)
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x != 1 and all(pow(x, 1 << k, n) != n - 1 for k in range(twos)):
            return False
    return True


def primes_beyond(least: int) -> list[int]:
    """The largest primes below 2**31, so many that their product is more than ``least``."""
    found, n, product = [], 1 << 31, 1
    while product <= least:
        n -= 1
        if is_prime(n):
            found.append(n)
            product *= n
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of det(x - matrix) modulo the prime ``p`` below 2**31, by Hessenberg reduction."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        filled = np.flatnonzero(h[k:, k - 1])
        if not filled.size:
            continue
        row = k + filled[0]
        h[[k, row]] = h[[row, k]]
        h[:, [k, row]] = h[:, [row, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(1, size + 1):
        leading[k, 1:] = leading[k - 1, :-1]
        below, weights = 1, np.zeros(k, np.int64)
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % p).sum(0)) % p
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), constant first, for an object array of Python integers."""
    size = len(matrix)
    # The elementary symmetric functions of non-negative numbers are largest when all are equal.
    bound = (1 + -(-int(np.trace(matrix)) // size)) ** size
    primes = primes_beyond(2 * bound)
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(shared.value, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["p", "found"])

    table = spark.createDataFrame([(p,) for p in primes], "p long").repartition(-(-len(primes) // PRIMES_PER_TASK), "p")
    rows = table.mapInArrow(reduce, "p long, found array<long>").collect()
    whole = prod(primes)
    weights = [whole // r.p * pow(whole // r.p, -1, r.p) for r in rows]
    total = [sum(w * r.found[k] for w, r in zip(weights, rows)) % whole for k in range(size + 1)]
    return [c - whole if c > whole // 2 else c for c in total]


def roots_above(polynomial: list[int], at: Fraction) -> int:
    """How many roots lie above ``at``, repeated ones counted each time; all roots must be real.

    For such polynomials this is the number of sign changes among the coefficients of f(x + at).
    """
    top, bottom, degree = at.numerator, at.denominator, len(polynomial) - 1
    shifted = [c * bottom ** (degree - k) for k, c in enumerate(polynomial)]
    for start in range(degree):
        for k in range(degree - 1, start - 1, -1):
            shifted[k] += top * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value_at(polynomial: list[int], at: Fraction) -> int:
    """The polynomial's value times a positive number."""
    total, scale = 0, 1
    for c in reversed(polynomial):
        total, scale = total * at.numerator + c * scale, scale * at.denominator
    return total


def largest_root(polynomial: list[int], rank: int, above: int) -> Fraction:
    """The ``rank``-th largest root (from 1), rounded; 0 if it is no more than that. All roots must lie below ``above``."""
    low, high = Fraction(0), Fraction(above)
    if roots_above(polynomial, low) < rank:
        return low
    over_low, over_high = len(polynomial) - 1, 0
    while (high - low) * 2 ** ROOT_BITS > high:
        middle = (low + high) / 2
        if over_low - over_high == 1:  # a single root is left, so the sign tells its side
            over = over_low if value_at(polynomial, middle) * (-1) ** over_low > 0 else over_high
        else:
            over = roots_above(polynomial, middle)
        if over >= rank:
            low, over_low = middle, over
        else:
            high, over_high = middle, over
    return high


def null_vector(matrix: np.ndarray, root: Fraction, others: list[np.ndarray]) -> np.ndarray:
    """A unit vector that ``matrix`` only stretches by ``root``, at right angles to ``others``, by inverse iteration."""
    size = len(matrix)
    a = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
    shift = Decimal(root.numerator) / Decimal(root.denominator)
    a[range(size), range(size)] -= shift
    tiny = shift.scaleb(10 - DIGITS)
    order = np.arange(size)
    for k in range(size):  # LU decomposition with row exchanges; a vanishing pivot is what makes the root show
        row = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, row]], order[[k, row]] = a[[row, k]], order[[row, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= a[k + 1:, k, None] * a[k, k + 1:]
    v = np.array([Decimal(1 + (k * k + 7 * k) % 11) for k in range(size)], object)
    for _ in range(4):
        v = v[order]
        for k in range(size):
            v[k] -= a[k, :k] @ v[:k] if k else 0
        for k in range(size - 1, -1, -1):
            v[k] = (v[k] - (a[k, k + 1:] @ v[k + 1:] if k < size - 1 else 0)) / a[k, k]
        for _ in range(2):
            v = v / (v @ v).sqrt()
            for other in others:
                v = v - (v @ other) * other
        v = v / (v @ v).sqrt()
    return v


def leading_eigenpairs(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[np.ndarray, list[Fraction]]:
    """Unit eigenvectors (as rows of doubles) of the ``count`` largest eigenvalues, and these, by falling value.

    ``matrix`` holds Python integers, is symmetric and has no negative eigenvalue. Eigenvalues of 0 are left out.
    """
    trace = int(np.trace(matrix))
    if not trace:
        return np.zeros((0, len(matrix))), []
    polynomial = characteristic_polynomial(spark, matrix)
    vectors, values = [], []
    with localcontext(Context(prec=DIGITS)):
        for rank in range(1, min(count, len(matrix)) + 1):
            value = largest_root(polynomial, rank, trace + 1)
            if not value:
                break
            vectors.append(null_vector(matrix, value, vectors))
            values.append(value)
    return np.array(vectors, float).reshape(-1, len(matrix)), values
