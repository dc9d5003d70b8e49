"""Words of a whole batch of texts at once, as numbers.

Comparing passages needs a hash for every word of the corpus.  A Python loop
over words would dominate every job, so the functions here work on the byte
buffer of an Arrow string column: they find all words of half a megabyte
of text in a handful of NumPy passes.

Words are maximal runs of bytes other than the space and the five ASCII
control characters from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes (a longer text forms
# a slice of its own), which bounds the memory a task needs.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits, for words without punctuation.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


@dataclass
class Words:
    """The words of consecutive texts: byte range, hash, and where each text's words begin."""

    data: np.ndarray  # the bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # 64-bit hash of each word
    first: np.ndarray  # index of each text's first word, and the number of words at the end


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, offsets) slices; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def find_words(
    data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, separators: np.ndarray = _IS_SPACE
) -> Words:
    """Locate and hash all words; ``fold_case`` first lower-cases A-Z.

    ``separators`` says for each byte value whether it parts words.
    """
    global _powers, _inverse_powers
    n = len(data)
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        _powers, _inverse_powers = (
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))])
            for b in (_BASE, _BASE_INVERSE)
        )
    if fold_case:
        data = _LOWER[data]
    inside = ~separators[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if n else inside
    after = np.concatenate([inside[1:], [False]]) if n else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    # The hash of a word is a polynomial of its bytes, read off prefix sums.
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:n], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * _inverse_powers[start])
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (runs may span two texts)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, size):
        total = total * _STEP + hashes[k : k + count]
    return mixed(total)


def ints(lists: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one integer array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    values = np.concatenate(lists) if lists else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))
