"""Whitening of vectors along the directions in which they vary most.

The directions are eigenvectors of the covariance, found by the
Jacobi-Davidson method.  The covariance is never formed: each pass over the
data multiplies a few directions by it, as sums of centred products that Spark
adds up.  Everything else happens on matrices of the vectors' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.storage import stored
from isotherm.llm.vectors import matrix, usual_length

_BLOCK_ROWS = 1 << 14
_INNER_STEPS = 4
_EPS = float(np.finfo(float).eps)


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, scale: float, most_known: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix of ``size`` rows, and its unit eigenvectors as columns.

    ``product`` multiplies the matrix by columns.  ``scale`` is the size of the
    sums behind its results, which limits how exact they are; the residuals of
    all pairs end below what that allows.

    All columns multiplied so far are known directions.  For each pair that is
    not locked, the correction equation, projected off the present
    eigenvectors, is solved to the least residual over the known directions.
    While that leaves more than a tenth, what remains is multiplied and becomes
    known, a few times at most, as early approximations aren't worth more.  The corrections extend the search space, whose Rayleigh-Ritz pairs
    are the next approximation.
    """
    count = min(count, size)
    known, times = np.empty((size, 0)), np.empty((size, 0))

    def learn(columns: np.ndarray) -> bool:
        nonlocal known, times
        for _ in range(2):
            columns = columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300)
            columns = columns - known @ (known.T @ columns)
        left, weight, _ = np.linalg.svd(columns, full_matrices=False)
        new = left[:, weight > 1e-8][:, : size - known.shape[1]]
        new = np.linalg.qr(new - known @ (known.T @ new))[0]
        if new.shape[1]:
            known, times = np.hstack([known, new]), np.hstack([times, product(new)])
        return new.shape[1] > 0

    learn(np.random.default_rng(0).normal(size=(size, count)))
    space = np.eye(count)  # the search space, as combinations of known directions
    while True:
        inner = known.T @ times
        small = space.T @ ((inner + inner.T) / 2) @ space
        value, turn = np.linalg.eigh(small)
        ritz = space @ turn[:, ::-1]
        value = value[::-1][:count]
        pair = ritz[:, :count]
        vectors, images = known @ pair, times @ pair
        residual = images - vectors * value
        open_ = np.flatnonzero(np.linalg.norm(residual, axis=0) > 16 * _EPS * scale)
        if not len(open_):
            return value, vectors
        if known.shape[1] > most_known:
            basis = ritz[:, : 2 * count]
            known, times = known @ basis, times @ basis
            ritz, pair = np.eye(basis.shape[1]), np.eye(basis.shape[1])[:, :count]

        for left in range(_INNER_STEPS, -1, -1):
            free = np.linalg.qr(pair, mode="complete")[0][:, pair.shape[1] :]
            off, image = known @ free, times @ free
            image = image - vectors @ (vectors.T @ image)
            square, both = image.T @ image, off.T @ image
            steps, rests = [], []
            for i in open_:
                system = image - value[i] * off
                normal = square - value[i] * (both + both.T)
                normal[np.diag_indices(len(normal))] += value[i] ** 2 + _EPS * scale**2 + 1e-300
                step = np.linalg.solve(normal, -system.T @ residual[:, i])
                steps.append(free @ step)
                rests.append(residual[:, i] + system @ step)
            rest = np.stack(rests, axis=1)
            far = np.linalg.norm(rest, axis=0) > 0.1 * np.linalg.norm(residual[:, open_], axis=0)
            if not far.any() or not left or not learn(rest[:, far]):
                break
            grown = known.shape[1] - len(pair)
            pair, ritz = (np.vstack([x, np.zeros((grown, x.shape[1]))]) for x in (pair, ritz))
        step = np.stack(steps, axis=1)
        step = step / np.maximum(np.linalg.norm(step, axis=0), 1e-300)
        kept = ritz[:, : 4 * count]
        for _ in range(2):
            step = step - kept @ (kept.T @ step)
        basis, weight, _ = np.linalg.svd(step, full_matrices=False)
        fresh = basis[:, weight > 1e-12]
        if not fresh.shape[1]:
            fresh = np.linalg.svd(np.eye(len(kept)) - kept @ kept.T)[0][:, : len(kept) - kept.shape[1]]
        space = np.linalg.qr(np.hstack([kept, fresh]))[0]


@dataclass(frozen=True)
class Whitening:
    """What the fit list says: its size, the sums of its dimensions, and the directions.

    values are the variances along the unit columns of vectors, total that of
    all dimensions; error is the greatest difference between the covariance of
    the whitened vectors and the identity.
    """

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    total: float
    error: float

    @property
    def weights(self) -> np.ndarray:
        """Columns that whiten a centred vector; nan where there is no variance."""
        with np.errstate(invalid="ignore", divide="ignore"):
            return self.vectors / np.where(self.values > 1e-12 * self.total, np.sqrt(np.abs(self.values)), np.nan)


def _blocks(length: int, scale: float, shift: int):
    """Usable vectors as whole numbers, many in a row of the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), _BLOCK_ROWS):
                part = batch.slice(low, _BLOCK_ROWS)
                rows, values = matrix(part.column("embedding"), length)
                values = np.floor(values * scale) + shift
                fits = (np.abs(values) < 2**31).all(axis=1)
                if fits.any():
                    ids = part.column("vec_id").take(pa.array(rows[fits]))
                    ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                    yield pa.RecordBatch.from_arrays([ids, pa.array([values[fits].astype("<i4").tobytes()], pa.binary())], ["ids", "x"])

    return run


def _whole(data: bytes, length: int) -> np.ndarray:
    return np.frombuffer(data, "<i4").reshape(-1, length).astype(np.int64)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (x - sums // n) - (sums % n) / n


def _sums(length: int):
    """Counts and sums of whole numbers, which no order of rows can change; place -1 counts the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1, np.int64)
        for batch in batches:
            for data in batch.column("x").to_pylist():
                x = _whole(data, length)
                total += np.append(x.sum(axis=0), len(x))
        yield pa.RecordBatch.from_arrays([pa.array(range(length + 1), pa.int32()), pa.array(total)], ["at", "part"])

    return run


def _products(length: int, n: int, sums: np.ndarray, columns: np.ndarray):
    """Each task's share of the covariance times ``columns``, and last of the total variance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, spread = np.zeros(columns.shape), 0.0
        for batch in batches:
            for data in batch.column("x").to_pylist():
                x = _centred(_whole(data, length), n, sums)
                total += x.T @ (x @ columns)
                spread += float(np.einsum("ij,ij->", x, x))
        part = np.append(total.ravel(), spread) / n
        yield pa.RecordBatch.from_arrays([pa.array(range(len(part)), pa.int32()), pa.array(part)], ["at", "part"])

    return run


def _added(parts: DataFrame) -> np.ndarray:
    return np.array([r["part"] for r in parts.groupBy("at").agg(F.sum("part").alias("part")).orderBy("at").collect()])


def _whitened(length: int, model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, floor, rest = len(model.values), model.sums // model.n, model.sums % model.n
        for batch in batches:
            for ids, data in zip(batch.column("ids"), batch.column("x").to_pylist()):
                x = _whole(data, length)
                away = x - floor
                if (float(np.abs(away).max()) + 1) * model.n * length**0.5 >= 2**31.5:
                    away = away.astype(object)
                square = pa.array(((away * model.n - rest) ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0))
                places = pa.array(np.repeat(np.arange(len(x)), count))
                value = (_centred(x, model.n, model.sums) @ model.weights).ravel()
                component = np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(places), pa.array(component), square.take(places), pa.array(value, from_pandas=True), pa.array(np.tile(model.values / (model.total or 1), len(x)))],
                    ["vec_id", "component", "deviation", "whitened", "explained"],
                )

    return run


def whiten(vectors: DataFrame, components: int = 8, scale: float = 1024, shift: int = 0) -> tuple[DataFrame, Whitening | None]:
    """Project all vectors on their leading ``components``, scaled to unit variance.

    ``vectors`` has vec_id and embedding, an array of numbers; other columns are
    ignored.  Entries are taken as whole numbers, floor(``scale`` * x) +
    ``shift``.  Returns rows (vec_id, component from 1, deviation, whitened,
    explained) and the model.  deviation is the exact squared distance of
    n * x from the sums of the dimensions; explained is the component's share of
    the total variance.

    Vectors are left out when they are null, hold a null or a non-finite entry,
    have another length than most, or an entry beyond 32 bits.  Repeated rows
    count each time.  Along a component without variance whitened is null.
    Without any vector there are no rows and no model.
    """
    length = usual_length(vectors, "embedding")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    blocks = stored(vectors.select("vec_id", "embedding").mapInArrow(_blocks(length, scale, shift), f"ids array<{kind}>, x binary"), "vector-blocks")
    *sums, n = _added(blocks.select("x").mapInArrow(_sums(length), "at int, part long")).tolist() or [0]
    schema = f"vec_id {kind}, component int, deviation decimal(38,0), whitened double, explained double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema), None
    sums = np.array(sums, np.int64)

    def multiplied(columns: np.ndarray) -> tuple[np.ndarray, float]:
        *flat, spread = _added(blocks.select("x").mapInArrow(_products(length, n, sums, columns), "at int, part double"))
        return np.array(flat).reshape(columns.shape), float(spread)

    total = multiplied(np.empty((length, 0)))[1]
    values, directions = leading_eigenpairs(lambda c: multiplied(c)[0], length, components, total)
    model = Whitening(n, sums, directions, values, total, 0.0)
    real = model.weights[:, ~np.isnan(model.weights).any(axis=0)]
    error = np.abs(real.T @ multiplied(real)[0] - np.eye(real.shape[1])).max(initial=0.0)
    model = Whitening(n, sums, directions, values, total, float(error))
    return blocks.mapInArrow(_whitened(length, model), schema), model
