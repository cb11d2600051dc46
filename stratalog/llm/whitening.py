"""Whiten embeddings with principal components that are found from exact whole numbers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import count, islice
from math import isqrt, log2, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.llm.knn import whole_vector
from stratalog.llm.tables import work_table

#: Bits behind the binary point of an eigenvalue, and of a component's coordinates.
ROOT_BITS, UNIT_BITS = 64, 192

#: Products that stay below this are exact as doubles.
_EXACT = 2.0**53


def _rows(vectors: pa.Array) -> np.ndarray:
    """A list column, all of one length, as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as Python integers, whatever their size."""
    largest = max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0))))
    step = int(_EXACT // max(1, largest * largest))
    if not step:
        big = x.astype(object)
        return big.T @ big
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for first in range(0, len(x), step):
        part = x[first:first + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def scatter_matrix(whole: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors ``x``, their sums, and ``n * sum(x x') - sum(x) sum(x)'``: n^2 times the covariance, exactly.

    Every task adds up its own vectors first, so what is shuffled and what the driver gets
    depends on the vectors' ``size`` only.
    """
    upper = np.triu_indices(size + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column("x"))
                # A last component of 1 makes the products hold the sums and the count too.
                total += _products(np.hstack([x, np.ones((len(x), 1), np.int64)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0].astype(np.int32)), pa.array(upper[1].astype(np.int32)),
             pa.array([Decimal(int(v)) for v in total[upper]], pa.decimal128(38, 0))], names=["i", "j", "v"])

    sums = np.zeros((size + 1, size + 1), object)
    for r in whole.select("x").mapInArrow(add, "i int, j int, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        sums[r["i"], r["j"]] = sums[r["j"], r["i"]] = int(r["v"])
    n, total = sums[-1, -1], sums[-1, :-1]
    return n, total.tolist(), n * sums[:-1, :-1] - np.outer(total, total)


def _is_prime(n: int) -> bool:
    """Miller-Rabin test; these bases decide every number below 3.4 * 10^9."""
    if any(n % p == 0 for p in (2, 3, 5, 7)):
        return n in (2, 3, 5, 7)
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(a, odd, n) == 1 or any(pow(a, odd << i, n) == n - 1 for i in range(twos)) for a in (2, 3, 5, 7))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo ``p`` (a prime below 2^31) of a matrix's characteristic polynomial, constant first.

    Similarity steps bring the matrix to Hessenberg form: nothing is left below the first
    subdiagonal. The polynomials of its leading blocks then follow from each other.
    """
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for m in range(1, n - 1):
        found = np.flatnonzero(h[m:, m - 1])
        if not len(found):
            continue
        pivot = m + int(found[0])
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % p).sum(axis=1)) % p
    known = np.zeros((n + 1, n + 1), np.int64)
    known[0, 0] = 1
    for k in range(1, n + 1):
        known[k, 1:] = known[k - 1, :-1]
        chain, weights = 1, np.zeros(k, np.int64)
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        known[k] = (known[k] - (weights[:, None] * known[:k] % p).sum(axis=0)) % p
    return known[n]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Coefficients of a scatter matrix's characteristic polynomial, constant first.

    They are found modulo as many primes as their size needs, each prime in a task of its
    own, and put together by the Chinese remainder theorem.
    """
    size = len(scatter)
    # No eigenvalue is negative, so the coefficients are largest if all are the same.
    bits = size * log2(2 + int(np.trace(scatter)) // size) + 2
    primes = list(islice((p for p in count(2**31 - 1, -2) if _is_prime(p)), int(bits / 30.9) + 1))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(scatter, p).tolist() for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))],
                                             names=["p", "rests"])

    table = spark.createDataFrame([(p,) for p in primes], "p long")
    modulus, total = prod(primes), [0] * (size + 1)
    for r in table.mapInArrow(solve, "p long, rests array<long>").collect():
        others = modulus // r["p"]
        weight = others * pow(others, -1, r["p"])
        total = [(a + weight * b) % modulus for a, b in zip(total, r["rests"], strict=True)]
    return [a - modulus if 2 * a > modulus else a for a in total]


def _roots_above(polynomial: Sequence[int], at: int) -> int:
    """How many roots are greater than ``at``, if all are real: the sign changes of the shifted coefficients."""
    shifted = list(polynomial)
    for first in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, first - 1, -1):
            shifted[i] += at * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: Sequence[int], k: int, bits: int = ROOT_BITS) -> list[int]:
    """The ``k`` largest positive roots, times 2^bits and rounded up, of a polynomial with real roots only.

    Counting the roots on both sides of a point halves the interval of each until it is
    alone there; from then on, the polynomial's sign tells its side. Roots that are the
    same stay together to the end, and each is returned.
    """
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
    top = 1 << (max(abs(c) for c in polynomial).bit_length() + 1 if degree == 1 else
                max(-(-abs(c).bit_length() // (degree - i)) for i, c in enumerate(polynomial[:-1])) + 2) + bits
    known = {0: _roots_above(scaled, 0), top: 0}
    found = []
    for number in range(1, min(k, known[0]) + 1):
        low = max(at for at, above in known.items() if above >= number)
        high = min(at for at, above in known.items() if above < number)
        while high - low > 1:
            middle = (low + high) // 2
            if known[low] - known[high] == 1:
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                above = known[high] + (value != 0 and (value < 0) != (known[high] % 2 == 1))
            else:
                above = _roots_above(scaled, middle)
            known[middle] = above
            low, high = (middle, high) if above >= number else (low, middle)
        found.append(high)
    return found


def _unit(vector: np.ndarray, others: Sequence[np.ndarray]) -> np.ndarray:
    """The vector's part at right angles to ``others``, at length 1 (times 2^UNIT_BITS)."""
    for _ in range(2):
        for other in others:
            vector = vector - (other * ((vector @ other) >> UNIT_BITS) >> UNIT_BITS)
        vector = vector * (1 << 2 * UNIT_BITS) // max(1, isqrt(int(vector @ vector) << 2 * UNIT_BITS))
    return vector


def _factors(matrix: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Triangular factors of a matrix of whole numbers in one table, and the order of its rows."""
    a, order = matrix.copy(), list(range(len(matrix)))
    for k in range(len(a)):
        pivot = k + max(range(len(a) - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        a[k, k] = a[k, k] or 1  # the matrix has next to no rank left here, which is what is sought
        a[k + 1:, k] = (a[k + 1:, k] << UNIT_BITS) // a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:]) >> UNIT_BITS
    return a, order


def unit_components(scatter: np.ndarray, roots: Sequence[int], bits: int = ROOT_BITS, rounds: int = 3) -> np.ndarray:
    """A unit eigenvector for each eigenvalue of :func:`largest_roots`, one a line, at right angles to each other.

    At an eigenvalue the shifted matrix has a null space, and solving with it turns any vector
    there. All of it is done in whole numbers with ``UNIT_BITS`` bits behind the point, so
    close and equal eigenvalues are no problem.
    """
    size, found = len(scatter), []
    guard = UNIT_BITS - bits
    for number, root in enumerate(roots):
        shifted = (scatter << UNIT_BITS) - np.diag([root << guard] * size)
        factors, order = _factors(shifted)
        vector = np.array([pow(7, i * (number + 1) + 1, 1_000_003) - 500_000 for i in range(size)], object)
        vector = _unit(vector << UNIT_BITS, found)
        for _ in range(rounds):
            solved = (vector << UNIT_BITS)[order]
            for i in range(size):
                solved[i] -= int(factors[i, :i] @ solved[:i]) >> UNIT_BITS if i else 0
            for i in range(size - 1, -1, -1):
                rest = solved[i] - (int(factors[i, i + 1:] @ solved[i + 1:]) >> UNIT_BITS if i + 1 < size else 0)
                solved[i] = (rest << UNIT_BITS) // factors[i, i]
            vector = _unit(solved, found)
        found.append(vector)
    return np.array([[float(Fraction(int(v), 1 << UNIT_BITS)) for v in line] for line in found]).reshape(len(found), size)


def whiten_vectors(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Project vectors on their main components, so that the results are uncorrelated with variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are made whole numbers,
    ``floor(scale * c) + shift``. Their scatter matrix and its characteristic polynomial are
    then exact, whatever the vectors' mean; its roots are the variances, and their null
    spaces the directions. Only matrices of the vectors' size reach the driver.

    Returns one row a vector: ``vec_id, n`` (vectors used), ``deviation`` (n^2 times the squared
    distance from the mean, exact), and ``whitened`` and ``explained`` with an entry for each
    component, by falling variance, as well as ``identity_error``, how far any entry of the
    result's covariance is from that of the identity matrix.

    Vectors that are null, empty, or have null, infinite or undefined entries, or another length
    than most, take no part. There are fewer components if the vectors vary in fewer
    directions, and none if all are the same. Repeated rows count each. No vectors give no rows.
    """
    spark = vectors.sparkSession
    whole = work_table(vectors.select("vec_id", F.transform(whole_vector(F.col("embedding"), scale), lambda x: x + shift).alias("x"))
                       .where("size(x) > 0"), "whitening-vectors")
    common = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>"
    if common is None:
        return spark.createDataFrame([], f"{schema}, explained array<double>, identity_error double")
    whole = whole.where(F.size("x") == common["size"])
    n, sums, scatter = scatter_matrix(whole, common["size"])
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    lines = unit_components(scatter, roots)
    values = [Fraction(root, 1 << ROOT_BITS) for root in roots]
    # The scatter matrix is n^2 times the covariance, and n * x - S is n times the distance from the mean.
    weights = lines / np.sqrt([float(value) for value in values])[:, None]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column("x"))
            largest = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums))
            away = (x * n - np.array(sums)) if largest < 2**62 else x.astype(object) * n - np.array(sums, object)
            most = max(abs(int(away.min())), abs(int(away.max())))
            squares = away if most * most * x.shape[1] < 2**63 else away.astype(object)
            deviation = [Decimal(int(v)) for v in (squares * squares).sum(axis=1)]
            white = away.astype(np.float64) @ weights.T
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(np.full(len(x), n)), pa.array(deviation, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(weights)), pa.array(white.ravel()))],
                names=["vec_id", "n", "deviation", "whitened"])

    white = work_table(whole.mapInArrow(project, schema), "whitened")
    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    entry = lambda i: F.col("whitened")[i]
    errors = white.agg(*[F.abs(F.covar_pop(entry(i), entry(j)) - float(i == j)) for i, j in pairs]).first() if pairs else [0.0]
    trace = int(np.trace(scatter))
    return white.withColumns({"explained": F.array(*[F.lit(float(value / trace)) for value in values]).cast("array<double>"),
                              "identity_error": F.lit(float(max(errors)))})
