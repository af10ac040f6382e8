"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

The components are eigenvectors of the covariance V, found by subspace iteration with a Chebyshev
filter. V itself is never formed: one pass over the centred vectors X gives XᵀXQ for a narrow
matrix Q, the only thing that the method needs. Repeated products follow the recurrence of a
Chebyshev polynomial, which stays small on the unwanted part of V's spectrum and grows steeply
above it. The columns are then made orthogonal (QR), turned into estimates of eigenvectors
(Rayleigh-Ritz), and filtered again until V maps each of them to a multiple of itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.vectors import blocks, matrix_sum, whole_numbers

#: Columns that are filtered beyond those asked for; they keep the last of these apart from the rest.
GUARD = 16
#: Residuals relative to the largest eigenvalue: certified at the first; at the second if rounding allows no less.
EXACT, ENOUGH = 1e-14, 1e-10
#: Directions whose variance is a smaller share of the largest are rounding errors.
RANK = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


def lower_bound(product: Product, dimensions: int, steps: int = 10) -> float:
    """A number that no eigenvalue is below by more than rounding, from a few Lanczos steps."""
    q = np.random.default_rng(7).standard_normal((dimensions, 1))
    basis, a, b = [q / np.linalg.norm(q)], [], []
    for _ in range(min(steps, dimensions)):
        w = product(basis[-1])
        a.append((basis[-1].T @ w).item())
        known = np.hstack(basis)
        for _ in range(2):
            w = w - known @ (known.T @ w)
        b.append(np.linalg.norm(w))
        if b[-1] <= RANK * max(a):
            break
        basis.append(w / b[-1])
    values = np.linalg.eigvalsh(np.diag(a) + np.diag(b[:-1], 1) + np.diag(b[:-1], -1))
    return max(0.0, values[0] - b[-1])


def leading_eigenvectors(product: Product, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns, of the symmetric
    matrix without negative eigenvalues that `product` multiplies by."""
    width = min(dimensions, wanted + GUARD)
    low = lower_bound(product, dimensions) if width < dimensions else 0.0
    q = np.linalg.qr(np.random.default_rng(11).standard_normal((dimensions, width)))[0]
    last = np.inf
    while True:
        vq = product(q)
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)  # Rayleigh-Ritz
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        top = max(values[0], np.finfo(float).tiny)
        residual = np.linalg.norm(vq - q * values, axis=0)[:wanted].max() / top
        if residual <= EXACT or residual > last / 2 and residual <= ENOUGH:
            return values[:wanted], q[:, :wanted]
        last = min(last, residual)
        # The unwanted spectrum: from `low` to the least of the current estimates.
        high = max(values[-1], low + RANK * top)
        centre, half = (high + low) / 2, (high - low) / 2
        growth = np.arccosh(max((top - centre) / half, 1 + RANK))
        degree = int(np.clip(np.log(1e10) / growth, 1, 10))  # more would leave only the largest in sight
        sigma = half / (top - centre)
        before, now, step = q, (vq - centre * q) * (sigma / half), sigma
        for _ in range(degree - 1):
            following = 1 / (2 / sigma - step)
            before, now = now, (product(now) - centre * now) * (2 * following / half) - step * following * before
            step = following
        q = np.linalg.qr(now)[0]


def whiten(vectors: DataFrame, components: int = 32, dimensions: int = 64, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id column, n, deviation, whitened, explained, identity_error) for every usable vector.

    With x = floor(scale * entry), n usable vectors and their sum S: deviation is the sum over the
    dimensions of (n*x - S)^2, exact; whitened holds x - S/n projected on each component, largest
    variance first, and divided by its standard deviation; explained is each component's share of
    the whole variance; identity_error is the largest difference between the covariance of all
    whitened vectors and the identity matrix, one value for all rows.

    `whole_numbers` says which vectors are left out; they take no part in the sums either.
    Directions without variance are no components, so `whitened` may be shorter, or empty where
    all vectors are equal. Repeated rows count each time. Other columns are ignored."""
    kind = vectors.schema[id_column].dataType.simpleString()
    stored = whole_numbers(vectors, dimensions, id_column, vector_column, scale)
    n = max(stored.count(), 1)
    total = matrix_sum(stored, dimensions, lambda x: x.sum(0)[None], (1, dimensions))[0]
    floor, rest = total // n, total % n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - floor) - rest / n

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ q)

        return matrix_sum(stored, dimensions, part, q.shape, "double") / n

    variance = matrix_sum(stored, dimensions, lambda x: (centred(x) ** 2).sum(0)[None], (1, dimensions), "double").sum() / n
    values, axes = leading_eigenvectors(product, dimensions, min(components, dimensions))
    found = values > RANK * max(values[0], np.finfo(float).tiny)
    values, axes = values[found], axes[:, found]
    scaled = axes / np.sqrt(values)

    def covariance(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled
        return w.T @ w

    size = len(values)
    error = float(np.abs(matrix_sum(stored, dimensions, covariance, (size, size), "double") / n - np.eye(size)).max()) if size else 0.0

    def project(batches):
        for part, x in blocks(batches, dimensions):
            c = x - floor
            fits = int(np.abs(c).max(initial=0)) * dimensions * n < 1 << 62
            crossed = c @ rest if fits else c.astype(object) @ rest.astype(object)
            own, common = (c**2).sum(1).astype(object), sum(r * r for r in rest.tolist())
            deviation = own * (n * n) - crossed.astype(object) * (2 * n) + common
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(deviation.tolist(), pa.decimal128(38, 0)), pa.array(list(centred(x) @ scaled), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    projected = stored.mapInArrow(project, f"id {kind}, deviation decimal(38,0), whitened array<double>")
    explained = F.array(*[F.lit(float(v / variance)) for v in values]).cast("array<double>")
    return projected.select(F.col("id").alias(id_column), F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
