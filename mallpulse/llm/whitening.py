"""Whiten embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors, one row each, the method builds orthonormal u and v
such that X v_j = beta_(j-1) u_(j-1) + alpha_j u_j and X' u_j = alpha_j v_j +
beta_j v_(j+1). The singular values of the small bidiagonal matrix of all alpha
and beta are those of X, and its right singular vectors turn the v into
principal components.

The vectors stay in Spark. A u has an entry for every row, so it is never
stored: u_j = X w_j for a short w_j that is kept instead. Each step is one pass,
in which every block of rows multiplies by v and by the earlier w, and adds its
part of X' X v and of the products with all earlier u. With these, u_j and
v_(j+1) are made orthogonal to all of their predecessors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.llm.vectors import common_length, complete, pack, unpack
from mallpulse.session import checkpoint_root

COMPONENTS = 8
#: Relative size below which a remainder is rounding.
TINY = 1e-13


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], length: int, kind: str = "double") -> np.ndarray:
    """Sum of ``part(matrix)`` over all blocks, each task sending one sum for each place of the result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column("x").to_pylist():
                total = part(unpack(x, length)) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])
    sums = blocks.select("x").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sums.orderBy("place").collect()])


def bidiagonalise(product: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], length: int, trace: float,
                  wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of X, falling, and right singular vectors as columns; at least the ``wanted`` largest, if not zero.

    ``product(v, w)`` returns X' X v and (X w)' X v; ``trace`` is the sum of all squared singular values.

    It ends when the wanted vectors are exact and what is left of the trace is
    too little for another value of their size, or when nothing is left.
    """
    rng = np.random.default_rng(7)
    v, w, xu = (np.zeros((length, 0)) for _ in range(3))
    bidiagonal = np.zeros((0, 0))

    def orthogonal(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - v @ (v.T @ x)
        return x

    def fresh() -> np.ndarray | None:
        """A direction that X doesn't map to zero, orthogonal to all before."""
        if v.shape[1] == length:
            return None
        start = orthogonal(rng.standard_normal(length))
        start = orthogonal(product(start / np.linalg.norm(start), w)[0])
        size = np.linalg.norm(start)
        return start / size if size > TINY * trace else None

    following, beta = fresh(), 0.0
    while following is not None:
        image, along = product(following, w)
        alpha = np.sqrt(max(following @ image - along @ along, 0.0))
        if alpha <= TINY * np.sqrt(trace):
            break
        w = np.column_stack([w, (following - w @ along) / alpha])
        xu = np.column_stack([xu, (image - xu @ along) / alpha])
        v = np.column_stack([v, following])
        bidiagonal = np.pad(bidiagonal, (0, 1))
        bidiagonal[-1, -1] = alpha
        if len(bidiagonal) > 1:
            bidiagonal[-2, -1] = beta
        left, values, right = np.linalg.svd(bidiagonal)
        rest = orthogonal(xu[:, -1])
        beta = np.linalg.norm(rest)
        inexact = beta * np.abs(left[-1, :wanted]).max()
        if len(values) >= wanted and inexact <= 1e-15 * values[0] and trace - values @ values < values[wanted - 1] ** 2:
            break
        if beta > TINY * values[0]:
            following = rest / beta
        else:
            following, beta = fresh(), 0.0
    if not len(bidiagonal):
        return np.zeros(0), np.zeros((length, 0))
    return values, v @ right.T


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector along the principal components, each scaled to variance 1.

    ``vectors`` needs ``vec_id`` and ``vector``, an array of whole numbers (embeddings
    in fixed point, so that means are exact). Returns one row for each vector and
    component, numbered from 1 by falling variance: ``vec_id``, ``component``, ``n``
    (vectors in all), ``deviation`` (squared distance of n times the vector from the
    sum of all, exact; NULL if it exceeds a long), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (by how much
    the covariance of the result misses the identity, at most).

    Missing vectors and those with missing or non-finite entries are left out, and
    so are those of another length than most (of equally frequent lengths, the
    greater counts). Repeated rows count and return each time. Directions without
    any variance are no components; without variance at all the result is empty.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = vectors.where(complete("vector")).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    common = common_length(usable, "vector")
    id_kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if common is None:
        return spark.createDataFrame([], schema)
    length, n = common
    # Read once for every step, so kept as packed matrices.
    blocks = usable.where(F.size("vector") == length).mapInArrow(
        pack("vector", ["vec_id"]), f"vec_id array<{id_kind}>, x binary").checkpoint()
    sums = _total(blocks, lambda x: x.sum(axis=0), length, "long")
    # Whole and fractional part of the mean, so that centring loses nothing to the size of the entries.
    whole, mean = sums // n, sums % n / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - mean

    trace = _total(blocks, lambda x: np.array([np.square(centred(x)).sum()]), length)[0]

    def product(v: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            image = x @ v
            return np.concatenate([image @ x, image @ (x @ w)])
        both = _total(blocks, part, length)
        return both[:length], both[length:]

    values, directions = bidiagonalise(product, length, trace, min(components, length))
    kept = min(components, len(values))
    scaled, explained = directions[:, :kept] * np.sqrt(n) / values[:kept], np.square(values[:kept]) / trace
    if not kept:
        return spark.createDataFrame([], schema)

    def covariance(x: np.ndarray) -> np.ndarray:
        result = centred(x) @ scaled
        return (result.T @ result).ravel()
    error = float(np.abs(_total(blocks, covariance, length).reshape(kept, kept) / n - np.eye(kept)).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data in enumerate(batch.column("x").to_pylist()):
                x = unpack(data, length)
                ids = batch.column("vec_id").slice(i, 1).flatten().take(pa.array(np.repeat(np.arange(len(x)), kept)))
                deviation = np.square(n * x - sums).sum(axis=1)
                too_large = np.square(centred(x)).sum(axis=1) * float(n) ** 2 > 2.0 ** 63 * (1 - 1e-9)
                rows = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))), pa.array(np.full(rows, n)),
                     pa.array(np.repeat(deviation, kept), mask=np.repeat(too_large, kept)), pa.array((centred(x) @ scaled).ravel()),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(rows, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return blocks.mapInArrow(coordinates, schema)
