"""Whitening of vectors: their principal components, each scaled to variance 1.

Spark adds up the covariance matrix.  Its largest eigenvalues are then found interval
by interval: a contour around an interval, on which the shifted matrix is solved for a
few complex points, projects random vectors onto the eigenvectors inside, a small
Rayleigh-Ritz problem separates these, and the inertia of the matrix shifted to the
interval's ends tells how many there must be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnlab.llm import vectors as V

#: Entries are taken in steps of 1/64 and moved by this, which has no effect on the result.
STEPS, SHIFT = 64, 1_000_000
#: Entries as large as this can't be summed exactly.
LARGEST = 2.0 ** 30
MOST_COMPONENTS = 32

#: Intervals with more eigenvalues are divided.
MOST_AT_ONCE = 8
#: Points on the upper half of each contour.
CONTOUR_POINTS = 8
#: Variance below this share of the whole is rounding error.
NO_VARIANCE = 1e-12


def eigenvalues_above(symmetric: np.ndarray, bound: float) -> int:
    """The number of eigenvalues above ``bound``: the positive pivots of the shifted
    matrix, by symmetric elimination with blocks of one or two rows."""
    rest, found = symmetric - bound * np.eye(len(symmetric)), 0
    while len(rest):
        sizes = np.abs(rest)
        one = int(np.argmax(np.diag(sizes)))
        first, second = np.unravel_index(np.argmax(sizes), sizes.shape)
        if not sizes[first, second]:
            break
        chosen = [one] if sizes[one, one] >= 0.64 * sizes[first, second] else [first, second]
        block = rest[np.ix_(chosen, chosen)]
        # A block of two is only taken where it has one positive and one negative part.
        found += 1 if len(chosen) == 2 else int(block[0, 0] > 0)
        others = np.delete(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return found


def _free_cut(symmetric: np.ndarray, low: float, high: float, inside: int) -> float:
    """A point in the middle half of an interval, well away from all eigenvalues.  Of
    more windows than there are eigenvalues, one is free."""
    edges = np.linspace(low + (high - low) / 4, high - (high - low) / 4, inside + 2)
    above = [eigenvalues_above(symmetric, edge) for edge in edges]
    free = min((i for i in range(inside + 1) if above[i] == above[i + 1]), key=lambda i: abs(i - inside / 2), default=inside // 2)
    return float(edges[free] + edges[free + 1]) / 2


def intervals(symmetric: np.ndarray, low: float, high: float, wanted: int) -> Iterator[tuple[float, float, int]]:
    """Intervals from the top down, each with the number of eigenvalues in it, until
    ``wanted`` eigenvalues are covered.  All eigenvalues lie between ``low`` and ``high``."""
    narrow, open_ones, covered = 1e-6 * (high - low), [(low, high)], 0
    while open_ones and covered < wanted:
        start, end = open_ones.pop()
        inside = eigenvalues_above(symmetric, start) - eigenvalues_above(symmetric, end)
        if inside > MOST_AT_ONCE and end - start > narrow:
            middle = _free_cut(symmetric, start, end, inside)
            open_ones += [(start, middle), (middle, end)]
        elif inside:
            covered += inside
            yield start, end, inside


def eigenvectors_between(symmetric: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """The eigenvectors of all ``inside`` eigenvalues in an interval, as columns."""
    size = len(symmetric)
    points, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(0.5j * np.pi * (points + 1)) * (high - low) / 2
    basis = np.random.default_rng(size).standard_normal((size, min(size, inside + max(4, inside // 2))))
    for _ in range(40):
        projected = sum(weight / 2 * (turn * np.linalg.solve(((low + high) / 2 + turn) * np.eye(size) - symmetric, basis)).real
                        for turn, weight in zip(turns, weights))
        orthogonal = np.linalg.qr(projected)[0]
        values, mix = np.linalg.eigh(orthogonal.T @ symmetric @ orthogonal)
        basis = orthogonal @ mix
        within = (values > low) & (values < high)
        errors = np.linalg.norm(symmetric @ basis - basis * values, axis=0)
        if within.sum() == inside and errors[within].max() < 1e-14 * size * np.linalg.norm(symmetric):
            return basis[:, within]
    raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but {within.sum()} were found")


def largest_eigenpairs(symmetric: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their eigenvectors as columns.  Those whose
    share of the trace is no more than rounding error are left out."""
    trace = float(np.trace(symmetric))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(symmetric), 0))
    scaled = symmetric / trace
    found = [eigenvectors_between(scaled, *part) for part in intervals(scaled, -0.01, 1.01, wanted)]
    # Together once more, so that vectors from different intervals are orthogonal too.
    basis = np.linalg.qr(np.hstack(found))[0]
    values, mix = np.linalg.eigh(basis.T @ scaled @ basis)
    order = [i for i in np.argsort(-values)[:wanted] if values[i] > NO_VARIANCE]
    return values[order] * trace, basis @ mix[:, order]


@dataclass
class Whitening:
    """What a list of vectors was fitted to: their number, the sum of each dimension
    (of whole steps), and the components with their share of the variance."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """Vectors less their mean, which is taken off in two parts to lose no digits."""
        whole = np.array([total // self.n for total in self.sums])
        return (steps - whole) - np.array([total % self.n / self.n for total in self.sums])

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, steps: np.ndarray) -> list[int]:
        """Sums over the dimensions of (n x - S) squared, exactly."""
        return (((steps.astype(object) * self.n - np.array(self.sums, object)) ** 2).sum(axis=1)).tolist()


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``steps`` (whole numbers) of the rows that can be whitened.  Left
    out are vectors that are null or empty, hold an entry that is null, not finite or
    beyond ``LARGEST``, or have another length than most."""
    fine = table.filter(V.all_within(vector_column, LARGEST))
    usual = fine.groupBy(F.size(vector_column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return fine.filter(F.size(vector_column) == (usual.length if usual else 0)).select(
        F.col(id_column).alias("vec_id"), V.whole_parts(vector_column, STEPS, SHIFT).alias("steps"))


def _products(steps: DataFrame, size: int, centre) -> np.ndarray:
    """The sum over all rows of the outer product of ``centre`` of each with itself."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((size, size))
        for batch in batches:
            rows = centre(V.matrix(batch.column("steps")))
            found += rows.T @ rows
        yield from V.slots(found)

    return V.total(steps.select("steps").mapInArrow(multiply, "slot int, value double"), (size, size), "f8")


def fit_whitening(steps: DataFrame, most: int = MOST_COMPONENTS) -> Whitening | None:
    """Fits up to ``most`` components on all rows of :func:`usable_vectors`; None
    without rows."""
    first = steps.select("steps").first()
    if first is None:
        return None
    size = len(first.steps)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, "i8")
        for batch in batches:
            found += np.append(V.matrix(batch.column("steps")).sum(axis=0), batch.num_rows)
        yield from V.slots(found)

    *sums, n = V.total(steps.select("steps").mapInArrow(add, "slot int, value long"), (size + 1,), "i8").tolist()
    fitted = Whitening(n, sums, np.zeros(0), np.zeros((size, 0)), np.zeros(0))
    covariance = _products(steps, size, fitted.centred) / n
    fitted.values, fitted.vectors = largest_eigenpairs(covariance, min(most, size))
    fitted.explained = fitted.values / max(float(np.trace(covariance)), np.finfo(float).tiny)
    return fitted


def identity_error(steps: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    size = len(fitted.values)
    if not size:
        return 0.0
    return float(np.abs(_products(steps, size, fitted.whitened) / fitted.n - np.eye(size)).max())


def whiten(steps: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` (the sum of (n x - S) squared, exact) and ``whitened``
    (one number for each component) of every row of :func:`usable_vectors`."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = V.matrix(batch.column("steps"))
            exact = pa.array([Decimal(found) for found in fitted.deviations(rows)], pa.decimal128(38, 0))
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "deviation": exact,
                                   "whitened": pa.array(list(fitted.whitened(rows)), pa.list_(pa.float64()))})

    kind = steps.schema["vec_id"].dataType.simpleString()
    return steps.mapInArrow(scale, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
