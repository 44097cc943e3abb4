"""Whiten vectors: rotate and scale them so that their components are uncorrelated and have variance one.

Two passes over the vectors sum up their means and their covariance. The
covariance is small (its size follows from the length of a vector, not from
their number), so the driver splits it into principal components, and the
resulting matrix is broadcast to the tasks that whiten the vectors.

The components come from spectral divide and conquer. The polar factor of the
shifted covariance is +1 on the directions whose variance lies above the shift
and -1 on the others. That gives a projector on each side, and each side is
split again until its directions are single components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.sums import summed_arrays

_EPS = float(np.finfo(np.float64).eps)


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers other than NaN and infinity."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (
        F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix's polar decomposition.

    Dynamically weighted Halley steps, each by a QR factorisation, so nothing
    is inverted. ``low`` bounds the singular values from below.
    """
    eye = np.eye(len(a))
    x, low = a / (np.linalg.norm(a) or 1.0), _EPS / 8
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[: len(a)] @ both[len(a):].T
        new = (new + new.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        moved, x = np.linalg.norm(new - x), new
        if 1 - low < 10 * _EPS and moved < 1e-9:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the larger eigenvalues' directions, and their number.

    None if all eigenvalues are equal. They lie on both sides of the mean of
    the diagonal; the shift moves on if it meets an eigenvalue.
    """
    n, middle = len(a), float(np.trace(a)) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(n))
    if spread <= n * _EPS * np.linalg.norm(a):
        return None
    rng = np.random.default_rng(n)
    for step in range(32):
        shift = middle + spread / n * 0.01 * step * (-1) ** step
        sign = polar_factor(a - shift * np.eye(n))
        above = round((np.trace(sign) + n) / 2)
        if not 0 < above < n or np.linalg.norm(sign @ sign - np.eye(n)) > 1e-10 * n:
            continue
        projector, basis = (sign + np.eye(n)) / 2, rng.standard_normal((n, above))
        for _ in range(3):
            basis = np.linalg.qr(projector @ basis[:, :above], mode="complete")[0]
        if np.linalg.norm(basis[:, :above].T @ a @ basis[:, above:]) <= 100 * n * _EPS * np.linalg.norm(a):
            return basis, above
    raise ArithmeticError("the matrix could not be split")


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix, and its unit eigenvectors as columns."""
    values, vectors, open_parts = [], [], [(a, np.eye(len(a)))]
    while open_parts:
        part, basis = open_parts.pop()
        found = _split(part) if len(part) > 1 else None
        if found is None:
            values += np.diag(part).tolist()
            vectors.append(basis)
            continue
        turn, above = found
        for side in (turn[:, :above], turn[:, above:]):
            inner = side.T @ part @ side
            open_parts.append(((inner + inner.T) / 2, basis @ side))
    vectors = np.hstack(vectors) if vectors else np.zeros((0, 0))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    if len(order):  # the entry that is largest in size is positive, so that reruns agree
        vectors = vectors * np.sign(vectors[np.argmax(np.abs(vectors), axis=0), np.arange(len(order))])
    return values[order], vectors


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: sums and number of the vectors it was fitted on, and their principal components."""

    count: int
    sums: np.ndarray
    variances: np.ndarray  # of each component, falling
    axes: np.ndarray       # one column for each component
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.count)

    def matrix(self, components: int) -> np.ndarray:
        """Columns that turn centred vectors into whitened ones. A component without variance has NaN."""
        values = self.variances[:components]
        real = values > len(self.variances) * _EPS * self.variances[:1]
        return self.axes[:, :components] / np.sqrt(np.where(real, values, np.nan))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_length(column: pa.Array) -> dict[int, np.ndarray]:
    lengths = np.asarray(column.value_lengths())
    return {n: _matrix(column.filter(pa.array(lengths == n))) for n in np.unique(lengths).tolist()}


def _sums(column: pa.Array) -> dict[int, np.ndarray]:
    """For each length of vectors their sum, and below it their number."""
    return {n: np.vstack([rows.sum(axis=0), np.full(n, len(rows))]) for n, rows in _by_length(column).items()}


def covariance(vectors: DataFrame, mean: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """The covariance (divisor n) of vectors of the mean's length, centred and then, if given, multiplied by ``turn``.

    Without ``turn``, centring on whole numbers keeps the sums of whole-numbered
    vectors exact; what remains of the mean is taken off at the end.
    """
    centre = np.round(mean)

    def add(column: pa.Array) -> dict[int, np.ndarray]:
        rows = _by_length(column).get(len(mean), np.zeros((0, len(mean))))
        rows = rows - centre if turn is None else (rows - mean) @ turn
        rows = np.hstack([rows, np.ones((len(rows), 1))])
        return {0: rows.T @ rows}

    sums = summed_arrays(vectors, add, np.float64)[0]
    rest = sums[-1, :-1] / sums[-1, -1]
    return sums[:-1, :-1] / sums[-1, -1] - np.outer(rest, rest)


def usable(table: DataFrame, vector: str, size: int | None = None) -> DataFrame:
    """Rows whose vector is finite and not empty, and has ``size`` components if that is given."""
    column = F.col(f"`{vector}`")
    right = finite(column) & (F.size(column) > 0)
    return table.where(right if size is None else right & (F.size(column) == size))


def fit_whitening(table: DataFrame, vector: str) -> Whitening:
    """Learn the principal components of all usable vectors.

    Null and empty vectors and those that hold null, NaN or infinity are left
    out. If lengths differ, the most frequent one counts (of equally frequent
    ones the longest), and the others are left out. Repeated rows count as often
    as they occur. Without any usable vector the model is empty.
    """
    vectors = usable(table, vector).select(F.col(f"`{vector}`").alias("v"))
    whole = dict(vectors.dtypes)["v"] in ("array<bigint>", "array<int>")
    sums = summed_arrays(vectors, _sums, np.int64 if whole else np.float64)
    if not sums:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    size = max(sums, key=lambda n: (sums[n][1][0], n))
    total, count = sums[size][0], int(sums[size][1][0])
    spread = covariance(vectors, total / count)
    values, axes = principal_components(spread)
    return Whitening(count, total, values, axes, float(np.trace(spread)))


def identity_error(table: DataFrame, vector: str, model: Whitening, components: int) -> float | None:
    """How far the whitened vectors' covariance is from the identity at most; components without variance don't count."""
    turn = model.matrix(components)
    turn = turn[:, ~np.isnan(turn).any(axis=0)]
    if not turn.size:
        return None
    spread = covariance(usable(table, vector).select(F.col(f"`{vector}`").alias("v")), model.mean, turn)
    return float(np.abs(spread - np.eye(len(spread))).max())


def whiten(table: DataFrame, vector: str, model: Whitening, components: int, result: str = "whitened") -> DataFrame:
    """The usable rows of the model's length, with their first whitened components, strongest first, as column ``result``.

    All other columns stay as they are; one that already has the result's name
    is replaced. A component without variance (all vectors agree in it) is null.
    """
    mean, turn = model.mean, table.sparkSession.sparkContext.broadcast(model.matrix(components))

    @F.arrow_udf("array<double>")
    def whitened(column: pa.Array) -> pa.Array:
        rows = (_matrix(column) - mean) @ turn.value if len(column) else np.zeros((0, 0))
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * rows.shape[1],
                                        pa.array(rows.ravel(), from_pandas=True))

    return usable(table, vector, len(mean)).withColumn(result, whitened(F.col(f"`{vector}`")))
