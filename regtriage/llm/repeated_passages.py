"""Removal of passages that an earlier document already contains.

A window is ``WINDOW`` consecutive words of one document.  Every word covered
by a window that also starts in a document with a smaller doc_id is removed.

1. Candidates: each window is named by the smallest hash among the short
   shingles inside it.  Equal windows have equal names, and neighbouring windows
   mostly share theirs, so a quarter of the positions stands for all of them.
   Windows whose name occurs in one text only cannot recur.
2. Confirmation: neighbouring windows with the same name form a run.  Runs are
   grouped by the hashes of their windows, and the windows of distinct runs by
   their own, which gives the first document of each recurring passage.
3. Location: the passages are cut from their first documents once, in parts of
   bounded length.  Documents are dealt into blocks of bounded size.  Each block
   gets the parts that occur in it, compiles them into an Aho-Corasick automaton
   over words and streams its documents through.  A passage quoted everywhere is
   one entry in each block's automaton.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtriage.llm.steps import stored
from regtriage.llm.words import find_words, ints, text_slices, window_hashes
from regtriage.workers import ship_package

WINDOW = 13
# Words of the shingles that name windows: long enough to recur rarely by chance.
ANCHOR = 7
# Every window contains one of the pieces into which a passage is cut.
PIECE = (WINDOW + 1) // 2
# Windows that start in one part of a document; passages are cut and sent to blocks by part.
PART = 256
# Characters that spell one word for the automaton; enough for 64**4 different words.
LETTERS = 4
# Words of the documents in one block, which bounds its automaton.
BLOCK_WORDS = 200_000


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _window_names(hashes: np.ndarray) -> np.ndarray:
    """For every window the smallest hash among its shingles of ANCHOR words."""
    shingles = window_hashes(hashes, ANCHOR)
    count = max(0, len(hashes) - WINDOW + 1)
    smallest = shingles[:count].copy()
    for k in range(1, WINDOW - ANCHOR + 1):
        np.minimum(smallest, shingles[k : k + count], out=smallest)
    return smallest.view(np.int64)


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: number of words, digest of the words, distinct window names."""
    for batch in batches:
        counts, digests, names = [], [], []
        for _, data, offsets in text_slices(batch["text"]):
            words = find_words(data, offsets)
            named = _window_names(words.hash)
            text, ends = data.tobytes(), offsets.tolist()
            for row, (first, last) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                counts.append(last - first)
                digests.append(_digest(text[ends[row] : ends[row + 1]].split()))
                found = named[first : max(first, last - WINDOW + 1)]
                names.append(np.unique(found))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests), ints(names, pa.int64())],
            ["doc_id", "n_words", "sha256", "names"],
        )


def _candidate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's windows that have a recurring name, in runs of neighbours that share it.

    ``place`` is the first window of a run and ``hashes`` are those of its windows.
    """
    longest = WINDOW - ANCHOR + 1
    for batch in batches:
        rows, places, begins, hashes = [], [], [], []
        row = total = 0
        for _, data, offsets in text_slices(batch["text"]):
            words = find_words(data, offsets)
            named, whole = _window_names(words.hash), window_hashes(words.hash, WINDOW).view(np.int64)
            for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                last = max(first, last - WINDOW + 1)
                at = np.flatnonzero(np.isin(named[first:last], batch["names"][row].values.to_numpy()))
                name = named[first + at]
                apart = np.flatnonzero((np.diff(at) > 1) | (name[1:] != name[:-1])) + 1
                lengths = np.diff(np.concatenate([[0], apart, [len(at)]]))
                # A name that repeats within a few words could make a run of any length.
                within = np.arange(len(at)) - np.repeat(np.concatenate([[0], apart]), lengths)
                begin = np.flatnonzero(within % longest == 0)
                rows.append(np.full(len(begin), row))
                places.append(at[begin])
                begins.append(total + begin)
                hashes.append(whole[first + at])
                total += len(at)
                row += 1
        if total:
            ends = pa.array(np.append(np.concatenate(begins), total).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(np.concatenate(rows))),
                    pa.array(np.concatenate(places).astype(np.int32)),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(hashes))),
                ],
                ["doc_id", "place", "hashes"],
            )


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the text of recurring windows out of their first document, part by part.

    Parts overlap by less than a window, so that each window is whole in the part it starts in.
    """
    for batch in batches:
        rows, parts, cut = [], [], []
        for row, (text, spans) in enumerate(zip(batch["text"], batch["spans"])):
            words = text.as_py().encode().split()
            at = np.unique(np.concatenate([np.arange(s["place"], s["place"] + s["n"]) for s in spans.as_py()]))
            runs = np.split(at, np.flatnonzero((np.diff(at) > 1) | (np.diff(at // PART) > 0)) + 1)
            for part, members in itertools.groupby(runs, lambda run: int(run[0]) // PART):
                rows.append(row)
                parts.append(part)
                cut.append([b" ".join(words[run[0] : run[-1] + WINDOW]) for run in members])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(parts, pa.int32()), pa.array(cut, pa.list_(pa.binary()))],
            ["first_doc", "part", "passages"],
        )


def _letters(number: int) -> str:
    """A word's number as LETTERS characters; each place has its own 64 characters.

    An automaton searches the characters that may follow a state one by one, so
    a small alphabet keeps it fast, and separate ones keep it in step with words.
    """
    return "".join(chr(64 * (k + 1) + (number >> 6 * k) % 64) for k in range(LETTERS))


def _agreement(agree: Callable[[int], bool], most: int) -> int:
    """The largest n up to ``most`` for which ``agree(n)`` holds, given that it holds for all smaller ones."""
    if agree(most):
        return most
    low, high = 0, most
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if agree(middle) else (low, middle)
    return low


def _strip_block(documents: pd.DataFrame, passages: pd.DataFrame) -> pd.DataFrame:
    """Locate a block's passages in its documents and take out the words they cover.

    The automaton holds each passage as consecutive pieces of PIECE words: any
    window of a passage has a whole piece in it.  A piece that is found is
    extended to both sides for as long as document and passage agree, unless all
    windows around it are known to recur: texts of few distinct words have the
    same pieces in very many places.
    """
    spelled: dict[bytes, str] = {}
    known: list[tuple[int, str]] = []  # first document and spelling of each passage
    pieces: dict[str, list[tuple[int, int]]] = {}  # where each piece stands, earliest documents first
    passages = passages.sort_values("first_doc")
    for first_doc, texts in zip(passages["first_doc"], passages["passages"]):
        for text in texts:
            words = text.split()
            for word in words:
                if word not in spelled:
                    spelled[word] = _letters(len(spelled) + 1)
            spelling = "".join(map(spelled.__getitem__, words))
            for k in range(0, len(words) - PIECE + 1, PIECE):
                pieces.setdefault(spelling[k * LETTERS : (k + PIECE) * LETTERS], []).append((len(known), k))
            known.append((first_doc, spelling))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
    for piece, places in pieces.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()

    rows, unknown = [], _letters(0)
    for doc_id, text in documents[["doc_id", "text"]].drop_duplicates().itertuples(index=False):
        words = text.encode().split()
        spelling = "".join([spelled.get(w, unknown) for w in words])
        recurs = bytearray(max(0, len(words) - WINDOW + 1))  # by window: 1 if an earlier document has it
        reached: dict[tuple[int, int], int] = {}  # by passage and shift: how far it was followed
        for last, places in automaton.iter(spelling):
            end = last // LETTERS + 1
            for number, offset in places:
                shift = end - PIECE - offset
                first_doc, passage = known[number]
                if first_doc >= doc_id or recurs.find(0, max(0, end - WINDOW), end - PIECE + 1) < 0:
                    break
                if reached.get((number, shift), 0) >= end:
                    continue
                i, j = end * LETTERS, (offset + PIECE) * LETTERS
                ahead = _agreement(
                    lambda n: spelling[i : i + n * LETTERS] == passage[j : j + n * LETTERS],
                    min(len(spelling) - i, len(passage) - j) // LETTERS,
                )
                back = _agreement(
                    lambda n: spelling[i - n * LETTERS : i] == passage[j - n * LETTERS : j], min(i, j) // LETTERS
                )
                reached[number, shift] = end + ahead
                new = back + ahead - WINDOW + 1
                if new > 0:
                    recurs[end - back : end - back + new] = b"\1" * new
        covered = np.zeros(len(words) + 1, np.int64)
        covered[: len(recurs)] += np.frombuffer(recurs, np.uint8)
        covered[len(covered) - len(recurs) :] -= np.frombuffer(recurs, np.uint8)
        gone = np.cumsum(covered[:-1]) > 0
        kept = [w for w, out in zip(words, gone.tolist()) if not out]
        rows.append((doc_id, _digest(words), len(words) - len(kept), _digest(kept), b" ".join(kept)))
    return pd.DataFrame(rows, columns=["doc_id", "sha256", "n_removed", "kept", "kept_text"]).drop_duplicates(["doc_id", "sha256"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, and kept_text where words were removed.

    Takes the columns doc_id and text and ignores others.  Words are compared
    unchanged; the digest is that of the kept words joined by single spaces.  A
    null, empty or blank text has no words.  A text of fewer than ``WINDOW``
    words has no window and stays whole.  Rows without a doc_id have no earlier
    document and stay whole.  Repeated rows get the same result each.  Of texts with the same words only the first is
    searched for passages; the others lose all their words, as each of their
    windows starts in the first.  An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text")

    named = stored(
        texts.mapInArrow(_names, "doc_id long, n_words long, sha256 string, names array<long>"), "window-names"
    )
    long_enough = named.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= WINDOW))
    firsts = long_enough.groupBy("sha256").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))

    # Names that occur in more than one text, and the runs of windows that carry them.
    marks = long_enough.join(firsts.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("names").alias("name"))
    recurring = marks.groupBy("name").agg(F.count("*").alias("texts")).where("texts > 1")
    marked = stored(
        marks.join(recurring.select("name"), "name").groupBy("doc_id").agg(F.collect_set("name").alias("names")), "recurring-names"
    )
    runs = stored(
        texts.join(marked, "doc_id").mapInArrow(_candidate_runs, "doc_id long, place int, hashes array<long>"), "runs"
    ).withColumn("run", F.xxhash64("hashes"))

    # A run that an earlier document has too is one repeat.  In the document where
    # a run is new, its windows can still be old ones in other surroundings; they
    # are compared one by one, each as it stands in the first document of a run.
    first = F.min("doc_id").alias("first_doc"), F.min_by("place", "doc_id").alias("first_place")
    new_runs = stored(runs.groupBy("run").agg(*first, F.first("hashes").alias("hashes")), "new-runs")
    sizes = new_runs.select("run", "first_doc", F.col("first_place").alias("place"), F.size("hashes").alias("n"))
    old_runs = runs.select("doc_id", "run").join(sizes, "run").where("doc_id > first_doc").drop("run")
    windows = new_runs.select(F.col("first_doc").alias("doc_id"), "first_place", F.posexplode("hashes").alias("k", "window")).select(
        "doc_id", (F.col("first_place") + F.col("k")).alias("place"), "window"
    )
    new_windows = windows.groupBy("window").agg(*first, F.max("doc_id").alias("latest")).where("first_doc < latest")
    old_windows = windows.drop("place").join(new_windows, "window").where("doc_id > first_doc").select(
        "doc_id", "first_doc", F.col("first_place").alias("place"), F.lit(1).alias("n")
    )
    repeats = stored(old_runs.unionByName(old_windows), "repeats")

    later = repeats.select("doc_id").distinct()
    words = named.join(later, "doc_id", "left_semi").agg(F.sum("n_words")).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(1 + words // BLOCK_WORDS)).alias("block")
    # The texts are joined under the same column names as below, so that Spark shuffles them once for both.
    cut = (
        repeats.groupBy("first_doc").agg(F.collect_set(F.struct("place", "n")).alias("spans"))
        .withColumnRenamed("first_doc", "doc_id").join(texts, "doc_id").select("doc_id", "text", "spans")
        .mapInArrow(_passages, "first_doc long, part int, passages array<binary>")
    )
    parts = F.sequence(F.floor(F.col("place") / PART), F.floor((F.col("place") + F.col("n") - 1) / PART))
    wanted = repeats.select(block, "first_doc", F.explode(parts.cast("array<int>")).alias("part")).distinct()
    passages = wanted.join(cut, ["first_doc", "part"]).select("block", "first_doc", "passages")
    stripped = (
        texts.join(later, "doc_id", "left_semi").select(block, "doc_id", "text").groupBy("block")
        .cogroup(passages.groupBy("block"))
        .applyInPandas(_strip_block, "doc_id long, sha256 string, n_removed long, kept string, kept_text binary")
    )
    stripped = stored(stripped, "stripped")
    copied = firsts.where("copies > 1").select("sha256", F.col("doc_id").alias("first_copy"))
    copy = F.coalesce(F.col("first_copy") < F.col("doc_id"), F.lit(False))
    return (
        named.drop("names").join(stripped, ["doc_id", "sha256"], "left").join(copied, "sha256", "left")
        .select(
            "doc_id", "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
            F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "sha256")).alias("kept_sha256"),
            F.when(copy, F.lit("")).otherwise(F.col("kept_text").cast("string")).alias("kept_text"),
        )
    )
