"""Leading components of an embedding table, with every vector whitened along them.

The components are the eigenvectors of the vectors' covariance with the largest
eigenvalues.  The covariance is summed on the cluster; its size depends on the
vectors' dimensions alone.  FEAST then finds the components: solves with the
covariance shifted to points on a contour in the complex plane project onto the
eigenvectors whose eigenvalues the contour encloses, and a Rayleigh-Ritz step
takes them apart.  The signs in a symmetric elimination count the eigenvalues
above any limit (inertia), which sets the contour and shows that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settled
from shoplens.llm.textscan import binary_rows, joined_cells

COMPONENTS = 4
SCALE = 256  # entries are rounded down to whole 256ths
NODES = 16  # quadrature points on the upper half of the contour
MAX_PASSES = 500  # a handful suffice where the components are apart by a thousandth of the variance
LARGEST = 2.0**62  # entries beyond it in size are set to it


def count_above(matrix: np.ndarray, limit: float) -> int:
    """How many eigenvalues of a symmetric matrix are above limit: the positive pivots of matrix - limit * I.

    Pivots are chosen for size among single entries of the diagonal and two by
    two blocks (one of each sign), so that no small one spoils the count.
    """
    rest = matrix - limit * np.eye(len(matrix))
    above = 0
    while len(rest):
        single = np.abs(np.diag(rest)).argmax()
        i, j = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        if abs(rest[single, single]) >= 0.64 * abs(rest[i, j]):
            pivot = [single]
            above += int(rest[single, single] > 0)
            if rest[single, single] == 0:  # nothing but zeros is left
                break
        else:
            pivot = [i, j]
            above += 1
        others = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
        rest = (rest + rest.T) / 2
    return above


def _enclosing(matrix: np.ndarray, k: int, floor: float) -> tuple[float, float, int]:
    """An interval that holds the k largest eigenvalues, or more if the k-th is tied, and ends in gaps; and their number."""
    width = 1e-6

    def nth(n: int) -> float:
        low, high = floor, 1.0 + width
        while high - low > width / 4:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= n else (low, middle)
        return low

    high, here = nth(1) + width, nth(k)
    while k < len(matrix):
        below = nth(k + 1)
        if here - below > width:
            return (here + below) / 2, high, k
        k, here = k + 1, below
    return -width, high, k


def leading_eigenpairs(matrix: np.ndarray, k: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a covariance, falling, and unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out, so there may be fewer.
    """
    size, trace = len(matrix), float(np.trace(matrix))
    if not size or not trace > 0:
        return np.zeros(0), np.zeros((size, 0))
    unit = matrix / trace  # all eigenvalues now lie between 0 and 1
    floor = size * 1e-14
    k = min(k, count_above(unit, floor))
    low, high, inside = _enclosing(unit, k, floor)
    centre, radius = (low + high) / 2, (high - low) / 2
    angle = np.pi * (np.arange(NODES) + 0.5) / NODES
    points = radius * np.exp(1j * angle)
    solvers = [np.linalg.inv((centre + p) * np.eye(size) - unit) for p in points]
    rng = np.random.default_rng(1)
    basis = rng.normal(size=(size, min(size, 2 * inside + 4)))
    before = np.inf
    for _ in range(MAX_PASSES):
        projected = sum((p * (solver @ basis)).real for p, solver in zip(points, solvers)) / NODES
        basis, _ = np.linalg.qr(projected)
        values, turn = np.linalg.eigh(basis.T @ unit @ basis)
        basis = basis @ turn
        found = values > low
        off = np.abs(unit @ basis[:, found] - basis[:, found] * values[found]).max(initial=0.0)
        if found.sum() == inside and (off < 1e-15 or before <= off < 1e-12):  # none is missed, and rounding is all that is left
            break
        before = off
    else:
        raise ArithmeticError(f"the eigenvectors did not settle in {MAX_PASSES} passes")
    order = np.argsort(-values, kind="stable")[:k]
    return values[order] * trace, basis[:, order]


def _rows(column: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as whole numbers, a row each; missing last entries count as zero."""
    values = np.clip(np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)
    sizes = pc.list_value_length(column).to_numpy()
    if (sizes == dims).all():
        return values.reshape(len(sizes), dims)
    out = np.zeros((len(sizes), dims), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum of (n * x - sums)**2 in each row; null where it takes more than 64 bits."""
    if len(x) and x.shape[1] * (float(n) * np.abs(x).max(initial=0) + max(map(abs, sums), default=0)) ** 2 < 2.0**62:
        off = n * x - sums.astype(np.int64)
        return pa.array((off * off).sum(axis=1))
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    return pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())


def _summed(fit: DataFrame, dims: int, matrix_of) -> np.ndarray:
    """The sum over all fitted vectors of a small matrix made of each block of them."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + matrix_of(joined_cells(batch.column(0), np.int64).reshape(-1, dims).astype(np.float64))
        if np.ndim(total):
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "v"])

    cells = fit.mapInArrow(parts, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    i, j = cells["i"].to_numpy(), cells["j"].to_numpy()
    out = np.zeros((max(i, default=-1) + 1, max(j, default=-1) + 1))
    out[i, j] = cells["v"].to_numpy()
    return out


def whitened(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): each vector along each component.

    Vectors that are null or hold null or non-finite entries are left out.  The
    covariance counts every distinct vector once, and n is their number.
    deviation tells how far the whole vector lies from their mean: n**2 times the
    squared distance, in units of 256ths, null beyond 64 bits.  whitened has mean
    0 and variance 1 over the distinct vectors; identity_error is the largest
    entry by which its covariance differs from that.  explained is the component's share of
    the variance.  Vectors shorter than the longest one count as zero in what
    they lack.  Where all vectors are equal there is no component, and no row;
    with less than `components` directions there are fewer rows for each vector.
    Repeated rows and rows without a key have their own results.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    rows = embeddings.where(F.col(vector).isNotNull() & finite).select(F.col(key).alias("vec_id"), F.col(vector).alias("vector"))
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(0), dims)
            yield pa.RecordBatch.from_arrays([binary_rows(x.ravel(), np.full(len(x), dims))], names=["x"])

    def exact_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = joined_cells(batch.column(0), np.int64).reshape(-1, dims)
            # two halves of 32 bits, so that no sum overflows
            for shift, half in ((32, x >> 32), (0, x & 0xFFFFFFFF)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(dims, dtype=np.int32)), pa.array(np.full(dims, shift, np.int32)), pa.array(half.sum(axis=0)), pa.array(np.full(dims, len(x)))], names=["i", "shift", "s", "n"]
                )

    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not dims:  # no vectors, or empty ones only
        return embeddings.sparkSession.createDataFrame([], shape)
    fit = settled(rows.select("vector").mapInArrow(packed, "x binary").distinct(), "distinct-vectors")
    sums, n = np.zeros(dims, object), 0
    for row in fit.mapInArrow(exact_sums, "i int, shift int, s long, n long").groupBy("i", "shift").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"), F.sum("n").alias("n")).collect():
        sums[row["i"]] += int(row["s"]) << row["shift"]
        n = row["n"]
    mean = (sums / n).astype(np.float64)
    covariance = _summed(fit, dims, lambda x: (x - mean).T @ (x - mean)) / n
    values, vectors = leading_eigenpairs(covariance, components)
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], shape)
    turn = vectors / np.sqrt(values)
    spread = _summed(fit, dims, lambda x: ((x - mean) @ turn).T @ ((x - mean) @ turn)) / n
    error = float(np.abs(spread - np.eye(len(values))).max())
    explained, k = values / np.trace(covariance), len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(1), dims)
            if not len(x):
                continue
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    _deviations(x, n, sums).take(each),
                    pa.array(((x - mean) @ turn).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select(F.col("vec_id").cast("long"), "vector").mapInArrow(project, shape)
