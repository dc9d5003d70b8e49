"""Embedding vectors as integers, and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(embeddings: DataFrame, scale: int, largest: int | None = None) -> DataFrame:
    """``embeddings`` with a column ``vector`` (each component times ``scale``, rounded down) for ``embedding``.

    Rows whose vector is null or holds a null, infinite or not-a-number component
    are left out.  Integers beyond plus or minus ``largest`` count as that.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))

    def scaled(x):
        whole = F.floor(x.cast("double") * scale)
        return whole if largest is None else F.greatest(F.least(whole, F.lit(largest)), F.lit(-largest))

    others = [F.col(f"`{c}`") for c in embeddings.columns if c not in ("embedding", "vector")]
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(*others, F.transform("embedding", scaled).alias("vector"))


def vector_width(vectors: DataFrame) -> int:
    """The length of the longest vector; 0 for an empty table."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def dense_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors are padded with 0."""
    lengths = vectors.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(vectors), width), np.int64)
    out[row, column] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
