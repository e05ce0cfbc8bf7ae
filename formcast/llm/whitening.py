"""Whitening of embeddings: centred vectors on their leading principal components, each scaled to variance one.

Components are rounded down to 1/256, and each distinct vector counts once in the fit, so a
vector that stands in a third of all rows does not bend the axes. The distinct vectors are stored once;
sums, covariance and the final check are added up per task, and only model-sized sums reach the driver.

The eigenvectors come from spectrum slicing. For a shift s, the signs of D in the factorisation
``V - s I = L D L'`` tell how many eigenvalues of V lie above s. Bisection with these counts isolates
each leading eigenvalue, Rayleigh quotient iteration sharpens it, and two more counts certify its number.

Defined results: NULL and empty vectors and vectors with a NULL or non-finite component are left out; vectors of each
length have a fit of their own; axes without any variance are not returned, so a single distinct vector has none;
``deviation`` is NULL where a long cannot hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.tables import stored

LONGEST = float(2**63)  # beyond every long


class Spectrum:
    """Counts the eigenvalues of a symmetric matrix above any shift."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        work, size = matrix.copy(), len(matrix)
        for i in range(size - 2):
            # A reflection that clears column i below its first entry under the diagonal.
            mirror = work[i + 1 :, i].copy()
            mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
            if (length := np.linalg.norm(mirror)) == 0:
                continue
            mirror /= length
            work[i + 1 :, i:] -= 2 * np.outer(mirror, mirror @ work[i + 1 :, i:])
            work[i:, i + 1 :] -= 2 * np.outer(work[i:, i + 1 :] @ mirror, mirror)
        self.diagonal, beside = np.diag(work).copy(), np.append(np.diag(work, 1), 0.0)
        self.squares = beside**2
        reach = np.abs(beside) + np.abs(np.roll(beside, 1))
        self.low, self.high = float((self.diagonal - reach).min()), float((self.diagonal + reach).max())
        self.error = 4 * size * np.finfo(float).eps * max(abs(self.low), abs(self.high), np.finfo(float).tiny)

    def above(self, shift: float) -> int:
        """How many eigenvalues are greater than ``shift``: the positive pivots of the shifted matrix."""
        count, pivot, square = 0, 1.0, 0.0
        for entry, following in zip(self.diagonal - shift, self.squares):
            pivot = entry - square / pivot
            if pivot == 0:
                pivot = -self.error * np.finfo(float).eps
            count += pivot > 0
            square = following
        return count


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``k`` greatest positive eigenvalues, falling, and their unit eigenvectors as rows."""
    if not matrix.any():
        return np.zeros(0), np.zeros((0, len(matrix)))
    spectrum, random = Spectrum(matrix), np.random.default_rng(0)
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(k, len(matrix)) + 1):
        low, high = spectrum.low - spectrum.error, spectrum.high + spectrum.error

        def halve(low: float, high: float) -> tuple[float, float]:
            middle = (low + high) / 2
            return (middle, high) if spectrum.above(middle) >= number else (low, middle)

        while high - low > spectrum.error and spectrum.above(low) - spectrum.above(high) > 1:
            low, high = halve(low, high)
        while True:
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, random, spectrum.error)
            certified = spectrum.above(value + 2 * spectrum.error) < number <= spectrum.above(value - 2 * spectrum.error)
            if certified or high - low <= spectrum.error:
                break
            low, high = halve(low, high)
        if value <= 2 * spectrum.error:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, random: np.random.Generator, error: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, at right angles to those ``found`` before."""
    vector, same = random.standard_normal(len(matrix)), np.eye(len(matrix))
    best = (np.inf, shift, vector)
    for step in range(12):
        try:
            vector = np.linalg.solve(matrix - shift * same, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + error) * same, vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        rest = float(np.linalg.norm(matrix @ vector - value * vector))
        if rest < best[0]:
            best = (rest, value, vector)
        elif step > 2:
            break
        # The first steps stay at the given shift, so that the nearest eigenvalue wins.
        shift = value if step else shift
    return best[1], best[2]


@dataclass(frozen=True)
class Whitening:
    """Axes of ``n`` distinct vectors of one length, with the sums behind them."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """One column for each component."""
        return (vectors - self.sums / self.n) @ self.axes.T / np.sqrt(self.values)

    def deviation(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance from the mean, times n squared, as exact whole numbers, and where a long cannot hold them."""
        size = ((self.n * vectors.astype(float) - self.sums) ** 2).sum(axis=1)
        return ((self.n * vectors - self.sums) ** 2).sum(axis=1), size >= LONGEST * (1 - 1e-9)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(fit: DataFrame, size: int, cells: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``part`` of every batch of vectors, added up over all; the sums of each task are added before they are moved."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0), size)).ravel() for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(cells, dtype=np.int64), "value": total})

    sums = fit.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = dict(sums.collect())
    return np.array([found.get(cell, 0) for cell in range(cells)])


def fit_whitening(fit: DataFrame, size: int, components: int) -> Whitening | None:
    """Axes of the distinct vectors in the one column of ``fit``; none if no component has any variance."""
    n = fit.count()
    sums = _summed(fit, size, size, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _summed(fit, size, size * size, products, "double").reshape(size, size) / n
    values, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return None
    model = Whitening(n, sums, values, axes, float(np.trace(covariance)))

    def whitened(x: np.ndarray) -> np.ndarray:
        return model.apply(x).T @ model.apply(x)

    check = _summed(fit, size, len(values) ** 2, whitened, "double").reshape(len(values), -1) / n
    return Whitening(n, sums, values, axes, model.trace, float(np.abs(check - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, components: int = 4, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per vector and component: ``(vec_id, component, n, deviation, whitened, explained, identity_error)``."""
    values = F.col(embedding).cast("array<double>")
    sound = (F.size(embedding) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * 256))
    rows = vectors.filter(sound).select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("x"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    result = vectors.sparkSession.createDataFrame([], schema)
    for size in sorted(row[0] for row in distinct.select(F.size("x")).distinct().collect()):
        model = fit_whitening(distinct.filter(F.size("x") == size), size, components)
        if model is not None:
            result = result.union(rows.filter(F.size("x") == size).mapInArrow(_rows(model, size), schema))
    return result


def _rows(model: Whitening, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    k = len(model.values)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids = _matrix(batch.column(1), size), batch.column(0).to_numpy(zero_copy_only=False)
            number = len(ids) * k
            deviation, too_large = model.deviation(x)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids, k), pa.int64()),
                    pa.array(np.tile(np.arange(1, k + 1), len(ids)), pa.int32()),
                    pa.array(np.full(number, model.n), pa.int64()),
                    pa.array(np.repeat(deviation, k), pa.int64(), mask=np.repeat(too_large, k)),
                    pa.array(model.apply(x).ravel(), pa.float64()),
                    pa.array(np.tile(model.values / model.trace, len(ids)), pa.float64()),
                    pa.array(np.full(number, model.identity_error), pa.float64()),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return write
