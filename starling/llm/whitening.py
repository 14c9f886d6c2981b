"""Whiten embeddings: project them on the leading components of their covariance, each scaled to
variance one.

The components come from a Jacobi-Davidson search that never forms the covariance matrix.  It only
asks for products of the covariance with a few vectors, and Spark computes those from the centred
data in one pass.  Each round takes the best approximations from the subspace found so far
(Rayleigh-Ritz), locks the leading ones whose residuals have reached double precision, and extends
the subspace by approximate solutions of the others' correction equations.  These are solved by a
few steps of MINRES, all at once, so a step costs one pass however many components are open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starling.llm.vectors import finite_vectors, grid_blocks, on_grid, summed

EPSILON = np.finfo(np.float64).eps

Product = Callable[[np.ndarray], np.ndarray]


def minres(operator: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of ``operator(x) = right``, a symmetric system for each column."""
    tiny = np.finfo(np.float64).tiny
    rest = np.linalg.norm(right, axis=0)
    now, before = right / np.maximum(rest, tiny), np.zeros_like(right)
    cos, cos_before, sin, sin_before = 1.0, 1.0, 0.0, 0.0
    step, step_before, found = (np.zeros_like(right) for _ in range(3))
    beta = np.zeros(right.shape[1])
    for _ in range(steps):
        ahead = operator(now)
        alpha = (now * ahead).sum(axis=0)
        ahead = ahead - alpha * now - beta * before
        length = np.linalg.norm(ahead, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations and a new one.
        far, near = sin_before * beta, sin * alpha + cos_before * cos * beta
        corner = cos * alpha - cos_before * sin * beta
        pivot = np.maximum(np.hypot(corner, length), tiny)
        cos_before, sin_before, cos, sin = cos, sin, corner / pivot, length / pivot
        step, step_before = (now - far * step_before - near * step) / pivot, step
        found += cos * rest * step
        rest = -sin * rest
        now, before, beta = ahead / np.maximum(length, tiny), now, length
    return found


def orthonormal(new: np.ndarray, base: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns ``new`` add to the orthonormal ``base``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(np.float64).tiny)
    for _ in range(2):
        new = new - base @ (base.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def leading_eigenpairs(product: Product, size: int, count: int, inner_steps: int = 5,
                       largest_basis: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors.

    ``product`` multiplies the matrix with the columns of its argument.  A pair is locked when its
    residual is below ``size`` units in the last place of the largest eigenvalue, or when the
    subspace has become the whole space, where nothing is left to correct.  The subspace is cut to
    its best third when it exceeds ``largest_basis`` times ``count`` columns.
    """
    count = min(count, size)
    values, locked = np.zeros(0), np.zeros((size, 0))
    basis = orthonormal(np.random.default_rng(0).standard_normal((size, count)), locked)
    image = product(basis)
    largest = 0.0
    while True:
        # Rayleigh-Ritz.
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(largest, float(ritz[0]) if len(ritz) else 0.0)
        wanted = count - len(values)
        residual = image[:, :wanted] - basis[:, :wanted] * ritz[:wanted]
        whole = locked.shape[1] + basis.shape[1] == size
        done = np.linalg.norm(residual, axis=0) <= max(size, 64) * EPSILON * largest
        ready = wanted if whole else int(np.argmin(np.append(done, False)))
        values = np.append(values, ritz[:ready])
        locked = np.hstack([locked, basis[:, :ready]])
        basis, image, ritz = basis[:, ready:], image[:, ready:], ritz[ready:]
        wanted -= ready
        if not wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if basis.shape[1] > largest_basis * count:
            keep = largest_basis * count // 3
            basis, image, ritz = basis[:, :keep], image[:, :keep], ritz[:keep]
        # Correction equations of the open pairs, outside the pairs found and the open ones.
        residual, found = residual[:, ready:], np.hstack([locked, basis[:, :wanted]])
        open_ones = np.flatnonzero(~done[ready:])

        def outside(x: np.ndarray, found: np.ndarray = found) -> np.ndarray:
            return x - found @ (found.T @ x)

        def shifted(x: np.ndarray, shift: np.ndarray = ritz[open_ones]) -> np.ndarray:
            x = outside(x)
            return outside(product(x) - shift * x)

        new = orthonormal(minres(shifted, -outside(residual[:, open_ones]), inner_steps),
                          np.hstack([locked, basis]))
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(basis.shape[1]).standard_normal((size, count)),
                              np.hstack([locked, basis]))
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])


def whiten(table: DataFrame, count: int = 32, steps: int = 64) -> DataFrame:
    """Each vector's coordinates on up to ``count`` whitened components.

    Entries are first rounded down to multiples of 1 / ``steps``; lengths below are in these steps.
    A row for each vector and component holds vec_id, component (from 1, by falling variance), n
    (vectors fitted), deviation (squared distance from the mean times n squared, exact), whitened,
    explained (the component's share of all variance) and identity_error (how far the covariance of
    all whitened coordinates is from the identity).  Covariances divide by n.

    Rows whose vector is null or has null or non-finite entries are left out, and so are those of
    another than the most common length.  Repeated rows count and return each.  Directions without
    variance can't be scaled and give no component, so equal vectors, a single one or an empty
    table give no rows.  Only vec_id and embedding are read.  Entries times ``steps`` times the
    number of rows must fit into 64 bits.
    """
    vectors, length = finite_vectors(table.select("vec_id", "embedding"))
    blocks = grid_blocks(vectors, length, steps)
    exact = summed(blocks, length, lambda x: np.append(x.sum(axis=0), len(x)), (length + 1,),
                   np.int64)
    sums, n = exact[:-1], int(exact[-1])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(right: np.ndarray) -> np.ndarray:
        def make(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            return rows.T @ (rows @ right)
        return summed(blocks, length, make, right.shape) / n

    components, explained, error = np.zeros((length, 0)), np.zeros(0), 0.0
    if n:
        total = float(summed(blocks, length, lambda x: np.square(centred(x)).sum(), ())) / n
        values, found = leading_eigenpairs(product, length, count)
        some = values > length * EPSILON * total
        components, explained = found[:, some] / np.sqrt(values[some]), values[some] / (total or 1)
        if some.any():
            def squares(x: np.ndarray) -> np.ndarray:
                rows = centred(x) @ components
                return rows.T @ rows
            covariance = summed(blocks, length, squares, (int(some.sum()),) * 2) / n
            error = float(np.abs(covariance - np.eye(len(covariance))).max())
    width = components.shape[1]

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            rows = batch.num_rows
            if not rows or not width:
                continue
            x = on_grid(batch.column(1), length, steps)
            each = np.repeat(np.arange(rows), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)),
                 pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * width, n)),
                 pa.array(np.square(n * x - sums).sum(axis=1)[each]),
                 pa.array((centred(x) @ components).ravel()),
                 pa.array(np.tile(explained, rows)),
                 pa.array(np.full(rows * width, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained",
                 "identity_error"])

    id_type = table.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(
        batches, f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, "
                 "explained double, identity_error double")
