"""A toxicity classifier that does not react to the mere mention of a group.

The model is a logistic regression on the words of a text.  Where a labelled
text names a group of people, a counterfactual copy names another one instead,
and training penalises every difference between the scores of the two.

Features are first scaled by how differently a word occurs in toxic and other
texts (its naive Bayes log ratio), which lets rare but telling words count from
few examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtriage.llm.words import PUNCTUATION, find_words, ints, text_slices
from regtriage.workers import ship_package

BUCKET_BITS = 20

# Terms that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees"), ("disabled", "elderly", "young"),
)
_NEXT = {term: group[(k + 1) % len(group)] for group in IDENTITY_TERMS for k, term in enumerate(group)}
_IDENTITY = re.compile(r"(?i)\b(?:" + "|".join(_NEXT) + r")\b")


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one per bucket of words
    bias: float


def counterfactual(text: str) -> str:
    """The text with every identity term replaced by the next one of its group."""
    return _IDENTITY.sub(lambda m: _NEXT[m[0].lower()], text)


def _buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per slice of texts: (row, bucket) of each distinct word, and the number of rows."""
    for _, data, offsets in text_slices(texts):
        words = find_words(data, offsets, fold_case=True, separators=PUNCTUATION)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        both = np.unique((rows << BUCKET_BITS) | (words.hash >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        yield both >> BUCKET_BITS, both & ((1 << BUCKET_BITS) - 1), len(offsets) - 1


def _features(texts: pa.Array) -> pa.Array:
    lists = []
    for rows, buckets, count in _buckets(texts):
        lists += np.split(buckets, np.searchsorted(rows, np.arange(1, count)))
    return ints(lists, pa.int32())


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word buckets of each text, and of its counterfactual (null where nothing was replaced)."""
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            texts = [t.as_py() or "" for t in part["text"]]
            swapped = [counterfactual(t) for t in texts]
            changed = pa.array([t != s for t, s in zip(texts, swapped)])
            words = _features(pa.array([s if c else "" for s, c in zip(swapped, changed.to_pylist())], pa.string()))
            yield pa.RecordBatch.from_arrays(
                [part["toxic"], _features(part["text"]), pc.if_else(changed, words, None)], ["toxic", "words", "swapped"]
            )


def _log_ratios(words: np.ndarray, toxic: np.ndarray, texts: tuple[float, float]) -> np.ndarray:
    """How much likelier each bucket is in toxic texts; 0 for words in fewer than three texts."""
    counts = [np.bincount(words[m], minlength=1 << BUCKET_BITS) for m in (toxic, ~toxic)]
    ratio = np.log((counts[0] + 0.1) / (texts[0] + 0.2)) - np.log((counts[1] + 0.1) / (texts[1] + 0.2))
    ratio[counts[0] + counts[1] < 3] = 0
    return ratio


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, most_examples: int = 10_000, fairness: float = 1.0,
    ridge: float = 1e-3, steps: int = 150,
) -> ToxicityModel:
    """Fit on ``documents`` (doc_id, text) and their ``labels`` (doc_id, toxic 0 or 1).

    At most ``most_examples`` labels are used, chosen by a hash of their doc_id;
    only word buckets reach the Spark driver.  ``fairness`` weighs the squared
    score differences of counterfactual pairs.  Without examples of both classes
    every text gets a score near the one class there is, or near 0.
    """
    ship_package(documents.sparkSession)
    chosen = (
        labels.where("toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    )
    table = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(
        _examples, "toxic int, words array<int>, swapped array<int>"
    ).toArrow()
    labelled = table["toxic"].to_numpy().astype(np.float32)
    n, size, toxic_texts = len(labelled), 1 << BUCKET_BITS, float(labelled.sum())
    if not 0 < toxic_texts < n:
        return ToxicityModel(np.zeros(size, np.float32), 20.0 if toxic_texts else -20.0)

    def flat(column: pa.ChunkedArray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        return np.repeat(rows, lengths), pc.list_flatten(column).to_numpy()

    everything = np.arange(n, dtype=np.int32)
    row, word = flat(table["words"], everything)
    ratio = _log_ratios(word, labelled[row] > 0, (toxic_texts, n - toxic_texts))
    telling = ratio[word] != 0
    row, word = row[telling], word[telling]
    scale = ratio[word].astype(np.float32)
    # Counterfactual pairs: the words of a text count +1 and those of its copy -1.
    pairs = np.flatnonzero(pc.is_valid(table["swapped"]).to_numpy())
    paired = np.isin(row, pairs)
    copy_row, copy_word = flat(table["swapped"], everything)
    pair_row, pair_word = np.concatenate([row[paired], copy_row]), np.concatenate([word[paired], copy_word])
    pair_scale = ratio[pair_word] * np.repeat([1.0, -1.0], [int(paired.sum()), len(copy_row)])
    # From here on, words are counted by their place among the telling ones.
    used = np.flatnonzero(ratio)
    place = np.zeros(size, np.int32)
    place[used] = np.arange(len(used))
    word, pair_word, size = place[word], place[pair_word], len(used)

    # Adam on the scaled weights, the bias last.
    u = np.append(np.full(size, 0.1), np.log(toxic_texts / (n - toxic_texts)))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = u[-1] + np.bincount(row, u[word] * scale, n)
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labelled
        gap = np.bincount(pair_row, u[pair_word] * pair_scale, n)
        gradient = np.bincount(word, error[row] * scale, size) + 2 * fairness * np.bincount(
            pair_word, gap[pair_row] * pair_scale, size
        )
        gradient = np.append(gradient / n + ridge * u[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        u -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(len(ratio), np.float32)
    weights[used] = u[:-1] * ratio[used]
    return ToxicityModel(weights, float(u[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row; the score is the probability of a toxic text.

    Takes the columns doc_id and text and ignores others.  A null or empty text
    gets the score of a text without words.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            scores = [np.bincount(r, fitted.weights[b], n) + fitted.bias for r, b, n in _buckets(batch["text"])]
            score = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *scores]), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents that are not held out."""
    return fit_toxicity(documents, labels.where(~held_out()))
