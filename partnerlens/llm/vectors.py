"""Reading vector columns in Spark and in Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str) -> Column:
    """True for vectors that can be compared: not null, not all zero, every component a finite number."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def usable_rows(vectors: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the embedding of rows with an id and a usable vector."""
    rows = vectors.select(*keys, F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col(keys[0]).isNotNull() & usable("embedding"))


def matrices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length: their rows in ``column``, and the vectors as a matrix."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values = pc.list_flatten(column.take(pa.array(rows)))
        values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        yield rows, values.to_numpy(zero_copy_only=False).reshape(len(rows), length)


def unit(points: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for very large or small components."""
    points = points / np.abs(points).max(1)[:, None]
    return points / np.sqrt((points**2).sum(1))[:, None]
