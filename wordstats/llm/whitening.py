"""Whitening of vectors: uncorrelated components of variance one, from a spectral divide and conquer.

Spark adds up the covariance; it has one row per dimension, however many
vectors there are. Its eigenvectors come from polar decompositions. The
orthogonal polar factor of the matrix less a shift has eigenvalue 1 where the
matrix lies above the shift and -1 where it lies below, so it gives the
projector that splits the space in two. Both halves are split again until
single components are left. All vectors are then projected where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries become whole numbers, this many to a unit, so that sums are exact.
SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
EPS = np.finfo(float).eps
#: Shares of the largest eigenvalue below which a component has no variance to scale.
FLAT = 1e-12
#: Largest magnitude of an entry; greater ones are set to it, so that whole numbers stay exact.
LIMIT = 2.0**40


def polar_factor(a: np.ndarray) -> np.ndarray | None:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps; None if it is close to singular."""
    size = len(a)
    x = a / np.linalg.norm(a)
    try:
        low = 1 / (np.sqrt(size) * np.linalg.norm(np.linalg.inv(x), 1))
    except np.linalg.LinAlgError:
        return None
    if not low > 10 * size * EPS:
        return None
    low = min(low, 1.0)
    for _ in range(30):
        gamma = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + gamma)
        a_k = root + np.sqrt(8 - 4 * gamma + 8 * (2 - low**2) / (low**2 * root)) / 2
        b_k = (a_k - 1) ** 2 / 4
        c_k = a_k + b_k - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c_k) * x, np.eye(size)]))
        step = b_k / c_k * x + (a_k - b_k / c_k) / np.sqrt(c_k) * q[:size] @ q[size:].T
        step = (step + step.T) / 2
        moved = np.linalg.norm(step - x)
        x, low = step, min(1.0, low * (a_k + b_k * low**2) / (1 + c_k * low**2))
        if moved < size * EPS ** (1 / 3) and 1 - low < 10 * EPS:
            break
    return x


def split_space(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the eigenvectors of ``a`` above a shift, and their number.

    The shift is the median of the diagonal at first. Where it meets an
    eigenvalue or leaves one side empty, others between the bounds of the
    spectrum are tried. None if all eigenvalues are equal to working precision.
    """
    size = len(a)
    diagonal = np.diag(a)
    spread = np.linalg.norm(a - diagonal.mean() * np.eye(size))
    if spread <= 4 * size * EPS * np.linalg.norm(a):
        return None
    middle = diagonal.mean()
    shifts = [np.median(diagonal), middle, *(middle + spread * s * k / 16 for k in range(1, 16) for s in (0.377, -0.377))]
    for shift in shifts:
        factor = polar_factor(a - shift * np.eye(size))
        if factor is None:
            continue
        above = round((np.trace(factor) + size) / 2)
        if 0 < above < size:
            projector = (factor + np.eye(size)) / 2
            start = np.random.default_rng(size).standard_normal((size, above))
            for _ in range(2):
                basis, _ = np.linalg.qr(projector @ start, mode="complete")
                start = basis[:, :above]
            return basis, above
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns."""
    size = len(a)
    vectors = np.eye(size)
    waiting = [(0, size)]
    while waiting:
        first, last = waiting.pop()
        part = vectors[:, first:last]
        inner = part.T @ a @ part
        found = split_space((inner + inner.T) / 2) if last - first > 1 else None
        if found:
            basis, above = found
            vectors[:, first:last] = part @ basis
            waiting += [(first, first + above), (first + above, last)]
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whole_entries(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and their entries as whole numbers, one row each.

    A vector is left out when it is null, when one of its entries is null or
    not finite, or when it does not have ``size`` entries.
    """
    entries = vectors.flatten()
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.maximum(lengths, 0))
    usable = lengths == size
    flat = entries.cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = flat[(ends[usable] - size)[:, None] + np.arange(size)]
    finite = np.isfinite(rows).all(axis=1)
    usable[usable] = finite
    return usable, np.floor(SCALE * np.clip(rows[finite], -LIMIT, LIMIT)).astype(np.int64) + OFFSET


@dataclass
class Whitening:
    """What every vector is projected with: the fit list's ``count`` and ``sums``, the components' ``values`` and ``vectors``, and their share of all variance."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of whole entries; not a number where a component has no variance."""
        scale = np.where(self.values > FLAT * max(self.values.max(initial=0), 1.0), self.values, np.nan)
        return centred(x, self.count, self.sums) @ self.vectors / np.sqrt(scale)


def centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean. The mean's whole part is taken off first, which loses no digits."""
    whole = sums // count
    return (x - whole) - (sums - whole * count) / count


def column_sums(vectors: DataFrame, column: str, size: int) -> tuple[int, np.ndarray]:
    """The number of usable vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(size, np.int64)
        for batch in batches:
            usable, x = whole_entries(batch.column(0), size)
            count += int(usable.sum())
            sums += x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(sums), pa.array([count] * size)], ["dim", "total", "n"])

    parts = vectors.select(column).mapInArrow(add, "dim int, total long, n long")
    rows = parts.groupBy("dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()
    totals = {r.dim: int(r.total) for r in rows}
    return (rows[0].n if rows else 0), np.array([totals.get(i, 0) for i in range(size)], dtype=np.int64)


def covariance(vectors: DataFrame, column: str, size: int, values: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> np.ndarray:
    """The covariance of ``values``, which have mean zero, over all usable vectors.

    Each task adds up its own products and hands on one row per dimension.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            y = values(whole_entries(batch.column(0), size)[1])
            products += y.T @ y
        places = np.arange(width * width, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(products.ravel())], ["place", "product"])

    parts = vectors.select(column).mapInArrow(add, "place int, product double")
    found = np.zeros(width * width)
    for row in parts.groupBy("place").agg(F.sum("product").alias("product")).collect():
        found[row.place] = row.product
    return found.reshape(width, width) / count


def fit_whitening(vectors: DataFrame, column: str, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit over every usable vector; None if there is none."""
    count, sums = column_sums(vectors, column, size)
    if not count:
        return None
    spread = covariance(vectors, column, size, lambda x: centred(x, count, sums), size, count)
    values, basis = eigenvectors((spread + spread.T) / 2)
    total = np.trace(spread)
    explained = values[:components] / total if total > 0 else np.full(min(components, size), np.nan)
    return Whitening(count, sums, values[:components], basis[:, :components], explained)


def exact_deviation(x: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """The sum of squares of count * x - sums for each row; None where it does not fit a 64-bit integer."""
    whole = sums // count
    away = x - whole
    largest = (int(np.abs(away).max(initial=0)) + 1) * count
    exact = np.int64 if largest**2 * x.shape[1] < 2**63 else object
    away = away.astype(exact) * count - (sums - whole * count).astype(exact)
    return [int(d) if d < 2**63 else None for d in (away * away).sum(axis=1)]


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: the vector's ``key`` and its ``whitened`` value there.

    Entries are first made whole numbers, ``SCALE`` to a unit, so that ``n``,
    the number of vectors, and ``deviation``, the squared distance of n times a
    vector from the sum of all, are exact; a deviation beyond 64 bits is null.
    ``explained`` is the component's share of all variance, and
    ``identity_error`` how far the covariance of the whitened values, measured
    over all vectors, is from the identity.

    Vectors that are null, not of the table's most common length, or hold a
    null or non-finite entry give no rows. A component without variance has null
    values. Repeated rows are answered each, other columns are ignored, and a
    table without usable vectors gives no rows.
    """
    entries = F.size(column)
    size = vectors.agg(F.mode(F.when(entries > 0, entries), True)).first()[0]
    fitted = fit_whitening(vectors, column, size, components) if size else None
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = len(fitted.values)
    real = np.isfinite(fitted.project(np.full((1, size), OFFSET))[0])
    measured = covariance(vectors, column, size, lambda x: np.nan_to_num(fitted.project(x)), width, fitted.count)
    error = float(np.abs(measured - np.eye(width))[np.ix_(real, real)].max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = whole_entries(batch.column(1), size)
            rows = len(x)
            deviation = pa.array(exact_deviation(x, fitted.count, fitted.sums), pa.int64())
            of_row = pa.array(np.repeat(np.arange(rows), width))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).filter(pa.array(usable)).take(of_row),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * width, fitted.count)),
                    deviation.take(of_row),
                    pa.array(fitted.project(x).ravel(), from_pandas=True),
                    pa.array(np.tile(fitted.explained, rows), from_pandas=True),
                    pa.array(np.full(rows * width, error)),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.select(key, column).mapInArrow(project, schema)
