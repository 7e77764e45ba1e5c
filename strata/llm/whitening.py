"""Whitening of embeddings: uncorrelated components of equal spread.

The components are the right singular vectors of the centred vectors X, found by
Golub-Kahan-Lanczos bidiagonalisation. Each step takes a direction v, forms
u = X v and then the next direction from X' u; both products are made by Spark in
one pass over the vectors. Every new u and v is made orthogonal to all earlier
ones. The values gathered on the way fill a small bidiagonal matrix, whose
singular value decomposition gives the components and their deviations.

A left vector u has an entry for every embedding, so it is never stored: it is
kept as the combination w with u = X w, which is as short as one embedding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

COMPONENTS = 32
BLOCK_VALUES = 1 << 19  # vector entries that one stored block holds


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector x: ``(x - mean) @ components / deviations``, for components by falling deviation.

    ``mean`` is ``origin + rest``: a whole number and what is left, so that vectors
    of whole numbers are centred without rounding. ``sums`` are the exact sums of
    whole-number vectors. ``explained`` is each component's share of the total
    variance, and ``identity_error`` the largest entry by which the covariance of
    the whitened vectors differs from the identity.
    """

    n: int
    sums: list
    origin: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _total(parts: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of a short array over all batches of a frame: added up in each task, then once more."""

    def add_up(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["total"])

    schema = f"total array<{kind}>"
    sums = parts.mapInArrow(lambda batches: add_up(of_batch(b) for b in batches if b.num_rows), schema)
    once = sums.repartition(1).mapInArrow(lambda batches: add_up(_matrix(b.column("total")).sum(0) for b in batches), schema)
    rows = once.collect()
    return np.array(rows[0]["total"] if rows else [])


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and holds only finite entries."""
    return vectors.where(F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))))


def bidiagonalise(
    multiply: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, steps: int | None = None, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (as columns) and singular values of X, largest first.

    ``multiply`` takes w and returns ``X' X w`` and the squared length of ``X w``.
    After ``size`` steps all directions are known, those of equal deviation
    included; fewer ``steps`` give good approximations of the first ones.
    """
    draw = np.random.default_rng(seed)
    steps = min(steps or size, size)
    right, left, back = np.zeros((0, size)), np.zeros((0, size)), np.zeros((0, size))  # v, w, and X' u for u = X w
    matrix, beta, scale = np.zeros((steps, steps)), 0.0, 0.0
    v = None
    for step in range(steps):
        if v is None:  # nothing is left in the directions reached so far: go on from a new one
            v = draw.standard_normal(size)
            for _ in range(2):
                v -= right.T @ (right @ v)
            v /= np.linalg.norm(v)
        w = v - beta * left[-1] if step else v.copy()
        for _ in range(2):
            w -= left.T @ (back @ w)
        product, squared = multiply(w)
        alpha = np.sqrt(squared)
        scale = max(scale, alpha)
        if alpha > 1e-12 * scale:
            w, product = w / alpha, product / alpha
        else:
            alpha, w, product = 0.0, np.zeros(size), np.zeros(size)
        right, left, back = np.vstack([right, v]), np.vstack([left, w]), np.vstack([back, product])
        matrix[step, step] = alpha
        v = product - alpha * v
        for _ in range(2):
            v -= right.T @ (right @ v)
        beta = np.linalg.norm(v)
        if beta > 1e-12 * scale:
            v /= beta
        else:
            beta, v = 0.0, None
        if step + 1 < steps:
            matrix[step, step + 1] = beta
    _, values, rows = np.linalg.svd(matrix)
    return right.T @ rows.T, values


def fit_whitening(
    vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS, steps: int | None = None
) -> Whitening | None:
    """Learn the whitening of all vectors of a table, which must be usable and equally long; None for an empty table.

    Takes one pass over the vectors for each step, by default as many as they have
    entries; for long vectors, a few times ``components`` steps are enough unless
    deviations lie very close together. Components in which the vectors do not
    differ are left out, so equal or few vectors give fewer, or none. Repeated
    vectors count as often as they stand there.
    """
    whole = vectors.schema[vector_col].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    kind = "long" if whole else "double"
    rows = vectors.select(F.col(vector_col).cast(f"array<{kind}>").alias("vector"))
    head = _total(rows, lambda b: np.append(_matrix(b.column("vector")).sum(0), b.num_rows), kind)
    if not len(head):
        return None
    n, sums, size = int(head[-1]), head[:-1].tolist(), len(head) - 1
    origin = np.array([round(s / n) for s in sums], np.int64 if whole else np.float64)
    rest = np.array([(s - n * o) / n for s, o in zip(sums, origin.tolist())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        height = max(1, BLOCK_VALUES // max(size, 1))
        for batch in batches:
            centred = (_matrix(batch.column("vector")) - origin) - rest
            blocks = [centred[at : at + height].tobytes() for at in range(0, len(centred), height)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    blocks = stored(rows.mapInArrow(pack, "block binary"))
    unpack = lambda batch: (np.frombuffer(x.as_buffer()).reshape(-1, size) for x in batch.column("block"))

    def multiply(w: np.ndarray) -> tuple[np.ndarray, float]:
        def both(batch: pa.RecordBatch) -> np.ndarray:
            total = np.zeros(size + 1)
            for x in unpack(batch):
                u = x @ w
                total += np.append(x.T @ u, u @ u)
            return total

        total = _total(blocks, both)
        return total[:-1], total[-1]

    found, values = bidiagonalise(multiply, size, steps)
    variance = _total(blocks, lambda batch: sum((np.array([np.square(x).sum()]) for x in unpack(batch)), np.zeros(1)))[0]
    real = np.flatnonzero(values[:components] > 1e-10 * max(values[0], 1e-300)) if variance else np.zeros(0, np.int64)
    found, values = found[:, real], values[real]
    deviations = values / np.sqrt(n)
    error = 0.0
    if len(real):
        project = found / deviations
        spread = _total(blocks, lambda batch: sum((y.T @ y for y in (x @ project for x in unpack(batch)))).reshape(-1))
        error = float(np.abs(spread.reshape(len(real), -1) / n - np.eye(len(real))).max())
    return Whitening(n, sums, origin, rest, found, deviations, values**2 / variance if len(real) else values, error)


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", out_col: str = "whitened") -> DataFrame:
    """The rows of a table with ``out_col``, the whitened vector (array of double), in place of their vector."""
    others = [c for c in vectors.columns if c not in (vector_col, out_col)]
    rows = vectors.select(*[F.col(f"`{c}`") for c in others], F.col(vector_col).alias(out_col))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = (_matrix(batch.column(out_col)) - model.origin) - model.rest
                out = centred @ model.components / model.deviations
                limits = np.arange(0, out.size + 1, max(out.shape[1], 1), dtype=np.int32) if out.shape[1] else np.zeros(len(out) + 1, np.int32)
                whitened = pa.ListArray.from_arrays(pa.array(limits), pa.array(out.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], whitened], [*others, out_col])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(project, ", ".join(f"`{c}` {kinds[c]}" for c in others) + f"{', ' if others else ''}`{out_col}` array<double>")
