"""Whitening of embeddings along their strongest principal components.

Components are eigenvectors of the covariance of the distinct vectors.  The
covariance is never formed: Jacobi-Davidson asks for its products with a few
columns, and each product is one pass of Spark over the centred vectors, which are
stored as blocks of a matrix.  Only sums as wide as a vector reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from regtriage.llm.jacobi_davidson import largest_eigenpairs
from regtriage.llm.steps import stored
from regtriage.llm.vectors import dense_rows, vector_width
from regtriage.workers import ship_package

# Numbers in a block of the stored matrix (4 MB).
BLOCK_SIZE = 1 << 19


@dataclass
class Whitening:
    """A fitted transformation: ``values`` are falling variances, ``components`` unit columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def _blocks(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    rows = max(1, BLOCK_SIZE // max(1, width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), rows):
                points = dense_rows(batch["vector"].slice(first, rows), width)
                yield pa.RecordBatch.from_pydict({
                    "rows": pa.array([len(points)], pa.int64()), "sums": pa.array([points.sum(axis=0)], pa.list_(pa.int64())),
                    "points": pa.array([points.astype(float).tobytes()], pa.binary()),
                })

    return pack


class _FitList:
    """The distinct vectors, and sums over them."""

    def __init__(self, vectors: DataFrame):
        self.width = vector_width(vectors)
        distinct = vectors.select("vector").distinct()
        self.blocks = stored(distinct.mapInArrow(_blocks(self.width), "rows long, sums array<long>, points binary"), "fit-list")
        total = self.blocks.agg(F.sum("rows"), F.count("*")).first()
        self.n, blocks = total[0] or 0, total[1]
        self.sums = np.zeros(self.width, np.int64)
        for place, value in self.blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
            self.sums[place] = value
        self.mean = self.sums / max(1, self.n)
        self.groups = math.isqrt(max(1, blocks))

    def summed(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``part`` (a function of centred rows) over all blocks.

        Tasks add up their blocks, and a few more tasks add up those sums, so the
        driver gets no more of them than the square root of the number of blocks.
        """
        width, mean = self.width, self.mean

        def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for points in batch["points"]:
                    found = part(np.frombuffer(points.as_buffer()).reshape(-1, width) - mean)
                    total = found if total is None else total + found
            if total is not None:
                yield pa.RecordBatch.from_pydict({"total": pa.array([total.ravel()], pa.list_(pa.float64()))})

        def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [total.values.to_numpy() for batch in batches for total in batch["total"]]
            if found:
                yield pa.RecordBatch.from_pydict({"total": pa.array([np.sum(found, axis=0)], pa.list_(pa.float64()))})

        sums = self.blocks.select("points").mapInArrow(add_blocks, "total array<double>")
        return np.sum([r.total for r in sums.repartition(self.groups).mapInArrow(add_sums, "total array<double>").collect()], axis=0)


def fit_whitening(vectors: DataFrame, count: int = 4) -> Whitening:
    """Fit on the distinct rows of the column ``vector`` (integers).

    Shorter vectors count as padded with 0.  There are fewer than ``count``
    components if the vectors vary in fewer directions, and none for an empty
    table or a single distinct vector.
    """
    ship_package(vectors.sparkSession)
    fit = _FitList(vectors)
    n, width = fit.n, fit.width
    trace = float(fit.summed(lambda rows: np.array([(rows * rows).sum()]))[0]) / n if n and width else 0.0
    if not trace:
        return Whitening(n, fit.sums, np.zeros(0), np.zeros((width, 0)), np.zeros(0), 0.0)

    def covariance(columns: np.ndarray) -> np.ndarray:
        return fit.summed(lambda rows: rows.T @ (rows @ columns)).reshape(columns.shape) / n

    values, components = largest_eigenpairs(covariance, width, count)
    scaled = components / np.sqrt(values)

    def squares(rows: np.ndarray) -> np.ndarray:
        white = rows @ scaled
        return white.T @ white

    identity = fit.summed(squares).reshape(len(values), -1) / n
    return Whitening(n, fit.sums, values, components, values / trace, float(np.abs(identity - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` (array<double>, one number per component) and ``deviation`` for ``vector``.

    ``deviation`` is the exact squared distance between n times the vector and the
    sums of the fit; it is null where it exceeds a long.
    """
    ship_package(vectors.sparkSession)
    width, n, sums = len(model.sums), model.n, model.sums
    scaled = model.components / np.sqrt(model.values)
    others = [c for c in vectors.columns if c not in ("vector", "whitened", "deviation")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = dense_rows(batch["vector"], width)
            white = (points - sums / n) @ scaled
            largest = (float(np.abs(points).max(initial=0)) * n + float(np.abs(sums).max(initial=0))) ** 2 * width
            if largest < 2.0**62:
                deviation = ((n * points - sums) ** 2).sum(axis=1).tolist()
            else:  # Python's integers have no limit
                deviation = ((n * points.astype(object) - sums.astype(object)) ** 2).sum(axis=1).tolist()
                deviation = [d if d < 1 << 63 else None for d in deviation]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in others), pa.array(list(white), pa.list_(pa.float64())), pa.array(deviation, pa.int64())],
                [*others, "whitened", "deviation"],
            )

    schema = StructType([vectors.schema[c] for c in others]).add("whitened", ArrayType(DoubleType())).add("deviation", LongType())
    return vectors.select(*(f"`{c}`" for c in others), "vector").mapInArrow(project, schema)
