"""What the vector operators share: which vectors are usable, and packing many into one matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Matrix entries of one packed row, 8 bytes each.
ENTRIES = 1 << 18


def complete(vector: str) -> Column:
    """True for vectors without missing and non-finite entries; a missing vector isn't complete."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite)


def common_length(vectors: DataFrame, vector: str) -> tuple[int, int] | None:
    """The most frequent length of a vector and how many have it; of equally frequent lengths the greatest.

    Empty vectors don't count. None if there are no others.
    """
    lengths = vectors.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    found = lengths.where("length > 0").orderBy(F.desc("n"), F.desc("length")).first()
    return tuple(found) if found else None


def pack(vector: str, carry: list[str]):
    """Turn rows into blocks: the columns named in ``carry`` as lists, ``x`` the vectors as one matrix of longs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = max(1, ENTRIES // max(1, len(batch.column(vector)[0])))
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                whole = pa.array([0, part.num_rows], pa.int32())
                values = part.column(vector).flatten().to_numpy().astype("<i8")
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(whole, part.column(c)) for c in carry), pa.array([values.tobytes()])], [*carry, "x"])
    return run


def unpack(x: bytes, length: int) -> np.ndarray:
    """The matrix of a block, one vector a row."""
    return np.frombuffer(x, "<i8").reshape(-1, length)
