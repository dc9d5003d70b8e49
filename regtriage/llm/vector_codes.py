"""Compression of vectors to a few bytes: one codebook entry for each part of a vector.

Vectors are stored in blocks, dimension by dimension, as a dictionary of the
distinct integers and a code for each row.  To compare all rows of a block with
all entries of a codebook, the squared differences of the dictionary's integers to
the entries are tabulated once; the distance of a part is then the sum of one table
row per dimension, looked up by code.  Everything is exact integer arithmetic, so
neither the order of rows nor a repeated task changes a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from regtriage.llm.steps import stored
from regtriage.llm.vectors import dense_rows, vector_width
from regtriage.workers import ship_package

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Components beyond this would overflow the sums of squares of long vectors.
LARGEST = 1 << 25
# Numbers in a block, which also bounds a block's rows and thereby its codes.
BLOCK_SIZE = 1 << 19
_BLOCK_ROWS = 1 << 13


def _encoder(width: int, others: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    most = max(1, min(_BLOCK_ROWS, BLOCK_SIZE // max(1, width)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), most):
                part = batch.slice(first, most)
                found = [np.unique(column, return_inverse=True) for column in dense_rows(part["vector"], width).T]
                rows = pa.StructArray.from_arrays([part[c] for c in others], others)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), rows),
                        pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                        pa.array([np.concatenate([values for values, _ in found] or [np.zeros(0, np.int64)])], pa.list_(pa.int64())),
                        pa.array([b"".join(codes.astype(np.uint16).tobytes() for _, codes in found)], pa.binary()),
                    ],
                    ["rows", "sizes", "values", "codes"],
                )

    return encode


def dictionary_blocks(vectors: DataFrame) -> DataFrame:
    """Store the rows of ``vectors`` in dictionary-coded blocks; other columns go along in ``rows``.

    Shorter vectors are padded with 0 up to a common multiple of ``PARTS``.
    """
    ship_package(vectors.sparkSession)
    width = -(-vector_width(vectors) // PARTS) * PARTS
    others = [c for c in vectors.columns if c != "vector"]
    schema = (
        StructType().add("rows", ArrayType(StructType([vectors.schema[c] for c in others])))
        .add("sizes", ArrayType(IntegerType())).add("values", ArrayType(LongType())).add("codes", BinaryType())
    )
    return stored(vectors.mapInArrow(_encoder(width, others), schema), "vector-blocks")


def _dimensions(batch: pa.RecordBatch) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each block its row and its dimensions, as (distinct integers, code of each row)."""
    for k in range(len(batch)):
        sizes = batch["sizes"][k].values.to_numpy()
        values = np.split(batch["values"][k].values.to_numpy(), np.cumsum(sizes)[:-1]) if len(sizes) else []
        codes = np.frombuffer(batch["codes"][k].as_buffer(), np.uint16)
        yield k, list(zip(values, codes.reshape(len(sizes), -1) if len(sizes) else []))


def _nearest(dimensions: list[tuple[np.ndarray, np.ndarray]], codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry (columns of ``codebook`` are dimensions) of each row, and its squared distance."""
    distance = 0
    for (values, codes), entries in zip(dimensions, codebook.T):
        distance = distance + ((values[:, None] - entries) ** 2)[codes]
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(best)), best]


def _split(dimensions: list, parts: int) -> list[list]:
    size = len(dimensions) // parts
    return [dimensions[k * size : (k + 1) * size] for k in range(parts)]


def first_codebooks(vectors: DataFrame, entries: int = ENTRIES) -> np.ndarray:
    """The parts of the vectors with the smallest vec_id, as an array (part, entry, dimension in the part).

    Rows without vec_id come last, equal ids go by vector.  A table with fewer
    rows gives fewer entries.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    width = -(-vector_width(vectors) // PARTS) * PARTS
    rows = dense_rows(pa.array([r.vector for r in first], pa.list_(pa.int64())), width)
    return rows.reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2)


def fit_codebooks(blocks: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Move every entry to the middle (rounded down) of the parts nearest to it, ``rounds`` times.

    Ties go to the lower entry; an entry without parts stays.  Each round is one
    pass over the blocks, of which only the sums for each entry reach the driver.
    """
    parts, entries, size = codebooks.shape

    def add(now: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, entries, size + 1), np.int64)  # the last column counts
            for batch in batches:
                for _, dimensions in _dimensions(batch):
                    for part, own in enumerate(_split(dimensions, parts)):
                        best, _ = _nearest(own, now[part])
                        total[part, :, size] += np.bincount(best, minlength=entries)
                        for k, (values, codes) in enumerate(own):
                            # Sums of a block stay far below 2 ** 53, so doubles hold them exactly.
                            total[part, :, k] += np.bincount(best, values[codes], entries).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

        return run

    for _ in range(rounds if codebooks.size else 0):
        total = np.zeros(parts * entries * (size + 1), np.int64)
        sums = blocks.select("sizes", "values", "codes").mapInArrow(add(codebooks), "place long, total long")
        for place, value in sums.groupBy("place").agg(F.sum("total")).collect():
            total[place] = value
        total = total.reshape(parts, entries, size + 1)
        count = total[:, :, size:]
        codebooks = np.where(count > 0, total[:, :, :size] // np.maximum(count, 1), codebooks)
    return codebooks


def encode_vectors(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The rows of the blocks with ``code`` (binary, the nearest entry of each part) and ``error``.

    ``error`` is the squared distance between a vector and what its code stands for.
    """
    own = blocks.schema["rows"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, dimensions in _dimensions(batch):
                rows = batch["rows"][k].values
                found = [_nearest(d, c) for d, c in zip(_split(dimensions, len(codebooks)), codebooks)] if dimensions else []
                codes = np.array([best for best, _ in found], np.uint8).reshape(len(found), len(rows)).T
                error = sum((e for _, e in found), np.zeros(len(rows), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], [*own.names, "code", "error"]
                )

    return blocks.mapInArrow(run, StructType(list(own)).add("code", BinaryType()).add("error", LongType()))


def decode_vectors(codes: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for, as rows of a matrix."""
    entries = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), len(codebooks))
    return np.concatenate([book[column] for book, column in zip(codebooks, entries.T)], axis=1)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' integers in the order part, entry, dimension, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, code (two hexadecimal digits per part), error, label_error, codebooks_sha256.

    Takes ``vectors`` (vec_id, vector, label), fits the codebooks on all of them and
    codes each.  ``label_error`` is the error summed over the rows with the same
    label, null being a label too.  An empty table gives an empty result.
    """
    blocks = dictionary_blocks(vectors.select("vec_id", "label", "vector"))
    codebooks = fit_codebooks(blocks, first_codebooks(vectors))
    coded = stored(encode_vectors(blocks, codebooks), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, coded["label"].eqNullSafe(labels["of_label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
