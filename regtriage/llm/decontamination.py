"""Training documents that contain benchmark items.

The items form a BM25 index with block maxima: for each block of items, the most
that a word can add to the score of any of them.  Every document is cut into
overlapping passages, and each passage is a query.  Only blocks whose maxima add
up to the threshold are scored item by item, and of the items above it those are
reported whose question and answer both occur in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtriage.llm.steps import stored
from regtriage.llm.words import find_words, ints, text_slices, window_hashes
from regtriage.workers import ship_package

K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
# A passage must reach this share of the score that the item's own text gets.
LEAST_SCORE = 0.6
# Share of the word triples of question and answer that a passage must hold.
LEAST_OVERLAP = 0.5
GRAM = 3
# Limits of one index.  A larger benchmark has several, which one pass over the
# documents searches together, as long as they take no more than PASS_BYTES.
INDEX_ITEMS, INDEX_WORDS = 256, 20_000
PASS_BYTES = 100_000_000
LEAST_STRIDE = 16


def _grams(hashes: np.ndarray, size: int) -> np.ndarray:
    return np.unique(window_hashes(hashes, size))


def _stride(length: int) -> int:
    """Half the length of the passages that are compared with an item of ``length`` words.

    A power of two, so that many items share their passages, with room for a
    copy that has a quarter more words than the item.
    """
    return max(LEAST_STRIDE, 1 << (length * 5 // 4 - 1).bit_length())


class ItemIndex:
    """BM25 impacts of benchmark items, as shares of each item's score for its own text.

    ``items`` are ids and word hashes.  ``vocabulary`` has their distinct words in
    order, and ``holders`` how many items of the whole benchmark have each; its
    number of items and their mean length are the other two.  So an item's
    impacts do not depend on the items that share its index.
    """

    def __init__(
        self, items: list[tuple[int, np.ndarray]], vocabulary: np.ndarray, holders: np.ndarray, n_items: int, mean_length: float
    ):
        items = sorted(items, key=lambda item: _stride(len(item[1])))
        words = [w for _, w in items]
        self.ids = np.array([i for i, _ in items])
        self.vocabulary = vocabulary
        counts = np.zeros((len(self.vocabulary) + 1, len(items)), np.float32)
        for k, own in enumerate(words):
            np.add.at(counts[:, k], np.searchsorted(self.vocabulary, own), 1)
        length = np.array([len(w) for w in words])
        idf = np.append(np.log1p((n_items - holders + 0.5) / (holders + 0.5)), 0)[:, None]
        impact = idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean_length))
        impact = (impact / impact.sum(axis=0)).astype(np.float32)
        # For each stride, the first item of each block and the blocks' maxima.
        strides = np.array([_stride(len(w)) for w in words])
        self.groups = []
        for stride in np.unique(strides):
            a, b = np.searchsorted(strides, [stride, stride + 1])
            starts = np.arange(a, b, BLOCK_ITEMS)
            most = np.maximum.reduceat(impact[:, a:b], starts - a, axis=1)
            self.groups.append((int(stride), starts, most))
        # For the first item of each block, the words of the block and their impacts on its items.
        self.blocks = {}
        for stride, starts, most in self.groups:
            ends = np.append(starts[1:], np.searchsorted(strides, stride, "right"))
            for start, end, own in zip(starts.tolist(), ends.tolist(), most.T):
                held = np.flatnonzero(own)
                self.blocks[start] = held, impact[held, start:end]
        # Question and answer: the last third of an item's words answers the rest.
        # In a short item both reach into each other to fill a triple, as one or two
        # words alone are in many texts; an item of one or two words counts whole.
        self.gram = [min(GRAM, len(w)) for w in words]
        self.question = [_grams(w[: max(len(w) - len(w) // 3, n)], n) for w, n in zip(words, self.gram)]
        self.answer = [_grams(w[-max(len(w) // 3, n) :], n) for w, n in zip(words, self.gram)]

    def size(self) -> int:
        """Bytes of the large arrays."""
        parts = [self.vocabulary, *(most for _, _, most in self.groups), *self.question, *self.answer]
        return sum(x.nbytes for x in parts) + sum(held.nbytes + own.nbytes for held, own in self.blocks.values())

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) for texts whose words begin at ``first``."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        term = np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))
        for stride, blocks, block_most in self.groups:
            yield from self._group_matches(hashes, term, first, stride, blocks, block_most)

    def _group_matches(
        self, hashes: np.ndarray, term: np.ndarray, first: np.ndarray, stride: int, blocks: np.ndarray, block_most: np.ndarray
    ) -> Iterator[tuple[int, int, float, float, float]]:
        """The matches of the items that have one stride."""
        # Two consecutive steps hold any item whole.
        steps = [np.arange(a, b, stride) for a, b in zip(first[:-1], first[1:])]
        text = np.repeat(np.arange(len(steps)), [len(s) for s in steps])
        if not len(text):
            return
        start = np.concatenate(steps)
        end = np.minimum(np.append(start[1:], len(hashes)), first[1:][text])
        most = np.add.reduceat(block_most[term], start, axis=0)
        joined = np.append(text[1:] == text[:-1], False)
        most[:-1] += np.where(joined[:-1, None], most[1:], 0)
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for p in np.flatnonzero((most >= LEAST_SCORE).any(axis=1)):
            own = slice(start[p], end[p + 1] if joined[p] else end[p])
            present, grams = np.zeros(len(self.vocabulary) + 1, bool), {}
            present[term[own]] = True
            for block in blocks[most[p] >= LEAST_SCORE].tolist():
                held, impact = self.blocks[block]
                score = impact[present[held]].sum(axis=0)
                for k in np.flatnonzero(score >= LEAST_SCORE):
                    item = block + k
                    size = self.gram[item]
                    if size not in grams:
                        grams[size] = _grams(hashes[own], size)
                    question, answer = (np.isin(part, grams[size]).mean() for part in (self.question[item], self.answer[item]))
                    if min(question, answer) >= LEAST_OVERLAP:
                        key = (int(text[p]), int(item))
                        found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (float(score[k]), float(question), float(answer)))
        for (row, item), values in found.items():
            yield row, int(self.ids[item]), *values


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch["text"]):
            words = find_words(data, offsets, fold_case=True)
            lists = np.split(words.hash.view(np.int64), words.first[1:-1])
            yield pa.RecordBatch.from_arrays([batch["item_id"].slice(row, len(lists)), ints(lists, pa.int64())], ["item_id", "words"])


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of bounded size over all items that have words, weighted by the whole benchmark."""
    spark = benchmark.sparkSession
    given = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    table = stored(given.mapInArrow(_item_words, "item_id long, words array<long>").where("size(words) > 0"), "benchmark-words")
    n_items, mean_length = table.agg(F.count("*"), F.avg(F.size("words"))).first()
    if not n_items:
        return
    distinct = table.select(F.explode(F.array_distinct("words")).alias("word"))
    holders = stored(distinct.groupBy("word").agg(F.count("*").alias("holders")), "benchmark-holders")

    def index(items: list[tuple[int, np.ndarray]]) -> ItemIndex:
        vocabulary = np.unique(np.concatenate([w for _, w in items]))
        own = spark.createDataFrame(pa.table({"word": vocabulary.view(np.int64)}))
        found = holders.join(F.broadcast(own), "word").toArrow()
        order = np.argsort(found["word"].to_numpy().view(np.uint64))
        return ItemIndex(items, vocabulary, found["holders"].to_numpy()[order], n_items, mean_length)

    items: list[tuple[int, np.ndarray]] = []
    size = 0
    for item_id, words in table.toLocalIterator():
        if items and (len(items) == INDEX_ITEMS or size + len(words) > INDEX_WORDS):
            yield index(items)
            items, size = [], 0
        items.append((item_id, np.array(words, np.int64).view(np.uint64)))
        size += len(words)
    yield index(items)


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, score, question_overlap, answer_overlap.

    Takes doc_id and text, and item_id and text, and ignores other columns.
    Words are compared in lower case.  Null, empty and blank texts match nothing;
    of equal items each is reported.  Documents without a match have no row.
    """
    spark = documents.sparkSession
    ship_package(spark)
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def searched(indexes: list[ItemIndex]) -> DataFrame:
        shared = spark.sparkContext.broadcast(indexes)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, data, offsets in text_slices(batch["text"]):
                    words = find_words(data, offsets, fold_case=True)
                    found = [m for index in shared.value for m in index.matches(words.hash, words.first)]
                    if found:
                        rows, *values = map(list, zip(*found))
                        ids = batch["doc_id"].take(pa.array([row + r for r in rows]))
                        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, values)], names)

        names = [part.split()[0] for part in schema.split(", ")]
        return documents.select("doc_id", "text").mapInArrow(search, schema)

    parts, together, size = [], [], 0
    for index in _indexes(benchmark):
        if together and size + index.size() > PASS_BYTES:
            parts.append(searched(together))
            together, size = [], 0
        together.append(index)
        size += index.size()
    if not together:
        return spark.createDataFrame([], schema)
    parts.append(searched(together))
    return reduce(DataFrame.unionByName, parts).select(*(F.col(c) for c in parts[0].columns))
