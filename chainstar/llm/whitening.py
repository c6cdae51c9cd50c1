"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without building it. Every
step multiplies the centred vectors X with a thin block Q as XᵀXQ, one pass in which
each task adds up its own share. A Chebyshev polynomial of the covariance, applied
by its three-term recurrence, keeps directions of small variance small while it
enlarges the leading ones; the block is then made orthonormal and rotated to the
best eigenvectors within it (Rayleigh-Ritz). This repeats until the residual of
every wanted eigenvector certifies it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.llm.vectors import is_whole, matrix, scaled_floor, width_of
from chainstar.sources.storage import new_run_dir, write_parquet

SCALE = 64
DEGREE = 8
LANCZOS_STEPS = 10
TOLERANCE = 1e-13
_LIMIT = 1 << 30
_STALLED = 6


@dataclass(frozen=True)
class Whitening:
    """Mean and leading principal directions of ``n`` integer vectors.

    ``sums`` holds the exact sum of each dimension, ``directions`` one unit
    eigenvector a column, ``variances`` their eigenvalues in falling order,
    ``total`` the trace of the covariance and ``identity_error`` the largest
    departure of the whitened covariance from the identity.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` of all whole vectors, ``x`` being ``floor(64 * component)``."""
    kept = vectors.where(is_whole("embedding")).select("vec_id", "embedding")
    width = width_of(kept, "embedding")

    def run(batches):
        for batch in batches:
            x = scaled_floor(matrix(batch.column("embedding"), width), SCALE, _LIMIT)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _lists(x.astype(np.int32))],
                                             ["vec_id", "x"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(run, f"vec_id {kind}, x array<int>")


def _lists(rows: np.ndarray) -> pa.Array:
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(rows.ravel()))


def _added_up(x: DataFrame, share: Callable[[np.ndarray], np.ndarray], width: int, columns: int,
              kind: str) -> np.ndarray:
    """Sum over all vectors of ``share(batch)``, a matrix of ``width`` rows.

    Each task adds up its batches; Spark adds the tasks' matrices row by row.
    """
    names = [f"c{i}" for i in range(columns)]

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                own = share(matrix(batch.column("x"), width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(width, dtype=np.int32)), *(pa.array(c.copy()) for c in total.T)],
                ["place", *names])

    parts = x.select("x").mapInArrow(run, "place int, " + ", ".join(f"{c} {kind}" for c in names))
    rows = parts.groupBy("place").agg(*(F.sum(c).alias(c) for c in names)).collect()
    return np.array([list(r[1:]) for r in sorted(rows)], np.int64 if kind == "long" else np.float64)


def _spectrum_ends(times: Callable[[np.ndarray], np.ndarray], width: int, draw) -> tuple[float, float]:
    """Estimates just outside the smallest and the largest eigenvalue, from a short Lanczos run."""
    basis, diagonal, beside = [draw.standard_normal(width)], [], []
    basis[0] /= np.linalg.norm(basis[0])
    for _ in range(min(LANCZOS_STEPS, width)):
        step = times(basis[-1][:, None])[:, 0]
        diagonal.append(float(step @ basis[-1]))
        for _ in range(2):
            step -= np.array(basis).T @ (np.array(basis) @ step)
        beside.append(float(np.linalg.norm(step)))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(step / beside[-1])
    inner = beside[:len(diagonal) - 1]
    found, turned = np.linalg.eigh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
    unsure = beside[-1] * np.abs(turned[-1])
    return max(0.0, found[0] - unsure[0]), found[-1] + unsure[-1]


def leading_directions(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int,
                       seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors.

    ``times(Q)`` multiplies a block by a symmetric matrix without negative
    eigenvalues. The block is half as wide again as what is wanted; should it
    stall on eigenvalues that lie close together, it is widened, at last to the
    whole space, where one rotation is exact.
    """
    draw = np.random.default_rng(seed)
    size = min(width, wanted + max(8, wanted // 2))
    block = np.linalg.qr(draw.standard_normal((width, size)))[0]
    bottom, top = _spectrum_ends(times, width, draw) if size < width else (0.0, 0.0)
    turn = 0
    while True:
        image = times(block)
        values, turned = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        block, image = block @ turned, image @ turned
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if residual <= TOLERANCE * max(values[0], 1e-300) or block.shape[1] == width:
            return values[:wanted], block[:, :wanted]
        turn += 1
        if turn % _STALLED == 0:
            more = min(width - block.shape[1], block.shape[1])
            block = np.linalg.qr(np.hstack([block, draw.standard_normal((width, more))]))[0]
            continue
        block = np.linalg.qr(_filtered(times, block, image, bottom, values[-1], max(top, values[0])))[0]


def _filtered(times, block, image, low, high, top) -> np.ndarray:
    """The Chebyshev polynomial that is at most 1 on ``low`` to ``high``, times the block.

    It is scaled to 1 near ``top``, so that nothing overflows. ``image`` is the
    block's first product, which the caller already has.
    """
    half, middle = max((high - low) / 2, 1e-12 * top), (high + low) / 2
    first = scale = half / (top - middle)
    before, now = block, (image - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        after_scale = 1 / (2 / first - scale)
        after = 2 * after_scale / half * (times(now) - middle * now) - scale * after_scale * before
        before, now, scale = now, after, after_scale
    return now


def fit_whitening(x: DataFrame, components: int = 32) -> Whitening:
    """Fit on all vectors of a stored table that ``integer_vectors`` made.

    Directions without variance are left out, so fewer than ``components`` may
    come back, and none for an empty table or equal vectors.
    """
    width = width_of(x, "x")
    none = Whitening(0, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    if not width:
        return none

    def sum_and_count(v):
        return np.column_stack([v.sum(0, dtype=np.int64), np.full(width, len(v))])

    sums, counts = _added_up(x, sum_and_count, width, 2, "long").T
    n = int(counts[0])

    def spread(v):
        return (_centred(v, n, sums) ** 2).sum(0)[:, None] / n

    total = float(_added_up(x, spread, width, 1, "double").sum())
    if not total:
        return none

    def times(block):
        def share(v):
            centred = _centred(v, n, sums)
            return centred.T @ (centred @ block) / n
        return _added_up(x, share, width, block.shape[1], "double")

    values, directions = leading_directions(times, width, min(components, width))
    real = values > 1e-12 * values[0]
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ times(scaled) - np.eye(len(values))).max())
    return Whitening(n, sums, directions, values, total, error)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``, rounded once."""
    return _times_n(x, n, sums) / n


def _times_n(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return x.astype(np.int64) * n - sums


def _squared_lengths(rows: np.ndarray) -> list[int]:
    """Exact sum of squares of every row, also where it takes more than 64 bits on the way."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * rows.shape[1] < 1 << 63:
        return (rows * rows).sum(1)
    return [sum(v * v for v in row) for row in rows.tolist()]


def whiten(x: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector and component.

    Columns: ``vec_id``, ``component`` (from 1), ``deviation`` (exact squared length
    of ``n * x - sums``), ``whitened`` and ``explained`` (the component's share of
    the variance).
    """
    k, width = len(model.variances), len(model.sums)
    scaled = model.directions / np.sqrt(model.variances)
    explained = model.variances / (model.total or 1.0)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                exact = _times_n(matrix(part.column("x"), width), model.n, model.sums)
                rows = len(exact)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                     pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                     pa.array(np.repeat(np.array(_squared_lengths(exact), np.int64), k)),
                     pa.array((exact / model.n @ scaled).ravel()),
                     pa.array(np.tile(explained, rows))],
                    ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = x.schema["vec_id"].dataType.simpleString()
    return x.mapInArrow(run, f"vec_id {kind}, component int, deviation long, whitened double, explained double")


def whitened_embeddings(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whiten the whole vectors of ``vectors(vec_id, embedding)``, fitted on all of them.

    Adds ``n`` and ``identity_error`` to the columns of ``whiten``. Vectors that are
    NULL or hold NULL, NaN or infinity are left out; repeated rows count each time.
    Vectors of different lengths are an error, as are components beyond 16 million.
    """
    folder = new_run_dir(vectors.sparkSession, "whitening")
    x = write_parquet(integer_vectors(vectors), f"{folder}/x")
    model = fit_whitening(x, components)
    return whiten(x, model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        "explained", F.lit(model.identity_error).alias("identity_error"))
