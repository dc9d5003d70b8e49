"""Groups of near-duplicate documents, found with bottom-k sketches.

A document is the set of its distinct five-word shingles, each hashed once.
Its sketch is the ``SKETCH`` smallest hashes.  Two documents are linked when
their full sets have a Jaccard similarity of at least 3/4:

1. Inverted lists of the retained hashes bring together documents that share
   some.  A document is listed only under the rarest of its hashes, as many as
   it takes for a similar document to share at least one, so a passage that
   thousands of documents quote brings two of them together only if it makes up
   most of both.
2. The sketch of the union of two documents, read off their own sketches,
   estimates their similarity; clearly different pairs are dropped.
3. The full sets decide.

Large groups are not compared pair by pair.  Each list first compares its
documents with a few common partners, which joins up nearly all of a group;
only documents that are still in different groups are then compared with each
other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtriage.llm.components import connected_components
from regtriage.llm.steps import stored
from regtriage.llm.words import find_words, ints, mixed, text_slices, window_hashes
from regtriage.workers import ship_package

SHINGLE = 5
SKETCH = 128
# Of the 128 hashes in the sketch of the union of two documents, each lies in
# both with a chance of 3/4 or more: 96 on average, with a standard deviation
# of 4.9.  67 is six deviations below (about one pair in a billion is missed).
SHARED = 67
# Members of a list that are compared with the same partner.
SUBLIST = 256
# Inverted lists are built for one range of hashes after the other, so that the
# shuffle files of all hashes never lie on the disks at once.
RANGES = 4
# Bits of the filter that finds the texts to read again (4 MB).  With many
# millions of such texts it lets others pass too; a join then drops those.
FILTER_BITS = 25


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for _, data, offsets in text_slices(texts):
        words = find_words(data, offsets, fold_case=True)
        hashes = window_hashes(words.hash, SHINGLE).view(np.int64)
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            size = last - first
            if size >= SHINGLE:
                found = np.sort(hashes[first : last - SHINGLE + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif size:
                yield window_hashes(words.hash[first:last], size).view(np.int64)
            else:
                yield np.zeros(0, np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, kept = [], [], []
        for hashes in shingle_sets(batch["text"]):
            sizes.append(len(hashes))
            keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
            kept.append(hashes[:SKETCH])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), ints(kept, pa.int64())],
            ["doc_id", "n_shingles", "set_key", "sketch"],
        )


def _marks(nodes: np.ndarray) -> np.ndarray:
    """The two bits of the filter that stand for each node."""
    scrambled = mixed(nodes.astype(np.int64).view(np.uint64))
    return np.stack([scrambled >> np.uint64(64 - FILTER_BITS), scrambled & np.uint64((1 << FILTER_BITS) - 1)]).astype(np.int64)


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A Bloom filter of the column node, as 64-bit words; its size is fixed."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            bits[_marks(batch["node"].to_numpy())] = True
        words = np.packbits(bits, bitorder="little").view(np.int64)
        place = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(words[place])], ["place", "word"])

    found = nodes.mapInArrow(mark, "place long, word long").groupBy("place").agg(F.bit_or("word").alias("word")).toArrow()
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[found["place"].to_numpy()] = found["word"].to_numpy()
    return words


def _full_sets(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, hashes): the full shingle sets of the documents named by the column node.

    Texts never leave their partition: tasks look their ids up in a small filter
    and pass on only the sets, and the join removes those the filter let through.
    """
    spark = documents.sparkSession
    words = spark.sparkContext.broadcast(_node_filter(nodes))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            marks = _marks(batch["doc_id"].to_numpy())
            wanted = ((words.value[marks >> 6] >> (marks & 63)) & 1).all(axis=0)
            batch = batch.filter(pa.array(wanted))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ints(list(shingle_sets(batch["text"])), pa.int64())], ["node", "hashes"])

    found = documents.select("doc_id", "text").mapInArrow(sets, "node long, hashes array<long>")
    return found.join(nodes.select("node").distinct(), "node", "left_semi")


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The integer arrays of a list column."""
    values, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy()).tolist()
    return (values[a:b] for a, b in zip([0, *ends], ends))


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose union sketch allows a similarity of 3/4 (six standard deviations)."""
    for batch in batches:
        keep = []
        for a, b in zip(_rows(batch["sketch_a"]), _rows(batch["sketch_b"])):
            if len(a) < SKETCH and len(b) < SKETCH:
                shared = _shared(a, b)
                keep.append(100 * shared >= 75 * (len(a) + len(b) - shared))
            else:
                both = np.sort(np.concatenate([a, b]), kind="stable")
                again = both[1:] == both[:-1]
                keep.append(int(np.count_nonzero(again & (np.cumsum(~again) < SKETCH))) >= SHARED)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full sets have a similarity of at least 3/4."""
    for batch in batches:
        keep = []
        for a, b in zip(_rows(batch["hashes_a"]), _rows(batch["hashes_b"])):
            shared = _shared(a, b)
            keep.append(100 * shared >= 75 * (len(a) + len(b) - shared))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _inverted_lists(sets: DataFrame, hashes: str, kept: Column, needed: Column, name: str) -> DataFrame:
    """(node, size, value, listed, position, kept): each set only under the rarest of its hashes.

    ``sets`` has the columns node, size and ``hashes``; ``kept`` is the number of a
    set's hashes and ``needed`` how many of them a similar set shares at least.
    Position counts from 1 in the order from rare to common.  All sets order
    their hashes alike, so of two similar ones the first shared hash lies among
    the first ``kept - needed + 1`` of each.
    """
    def in_range(part: int) -> DataFrame:
        postings = sets.select("node", "size", F.explode(hashes).alias("value")).where(F.pmod("value", F.lit(RANGES)) == part)
        common = postings.groupBy("value").agg(F.count("*").alias("listed")).where("listed > 1")
        return stored(postings.join(common, "value"), f"{name}-{part}")

    by_node = Window.partitionBy("node")
    shared = reduce(DataFrame.unionByName, map(in_range, range(RANGES)))
    own = F.col("kept") - F.count("*").over(by_node)  # hashes that no other set has are the rarest
    return stored(
        shared.withColumn("kept", kept)
        .withColumn("position", own + F.row_number().over(by_node.orderBy("listed", "value")))
        .where(F.col("position") <= F.col("kept") - needed + 1),
        name,
    )


def near_duplicate_links(documents: DataFrame, sketches: DataFrame) -> DataFrame:
    """(node, component) of the linked sets; ``sketches`` has one row (node, size, sketch) for each distinct set."""
    retained = F.least("size", F.lit(SKETCH))
    lists = _inverted_lists(sketches, "sketch", retained, F.least(F.ceil(retained * 0.75), F.lit(SHARED)), "inverted-lists")

    def both(pairs: DataFrame, side: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(side.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
        return pairs.select("a", "b", f"{column}_a", f"{column}_b")

    def confirmed(pairs: DataFrame, name: str, sets: DataFrame | None = None) -> DataFrame:
        likely = stored(both(pairs, sketches, "sketch").mapInArrow(_likely_pairs, "a long, b long"), f"likely-{name}")
        sets = sets or stored(_full_sets(documents, likely.select(F.explode(F.array("a", "b")).alias("node"))), f"sets-{name}")
        return stored(both(likely, sets, "hashes").mapInArrow(_similar_pairs, "a long, b long"), f"links-{name}")

    # First every member with its list's smallest document and with neighbours
    # in short stretches of the list; a long list is cut into such stretches.
    stretch = F.pmod(F.xxhash64("node"), F.ceil(F.col("listed") / SUBLIST))
    nearby = Window.partitionBy("value", stretch)
    hubs = lists.groupBy("value").agg(F.min("node").alias("hub"), F.count("*").alias("members")).where("members > 1")
    partners = F.array(
        "hub", F.min("node").over(nearby), F.lag("node").over(nearby.orderBy("size", "node")),
        F.lag("node").over(nearby.orderBy(F.xxhash64("node"))),
    )
    first = (
        lists.join(hubs, "value").withColumn("partners", partners).select("node", F.explode("partners").alias("hub"))
        .where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    )
    links = confirmed(first, "first")
    groups = stored(connected_components(links), "groups")

    # Then the documents of a list that are still apart.  Their full sets are
    # listed in the same way: now positions are exact, and two documents meet
    # only if the hashes from the first shared one on can reach 3/4.
    placed = lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("value").agg(F.min("component").alias("l"), F.max("component").alias("h")).where("l < h")
    apart = stored(placed.join(split, "value", "left_semi").select("node", "component").distinct(), "apart")
    sets = stored(_full_sets(documents, apart), "sets-rest")
    size = F.size("hashes")
    placed = stored(
        _inverted_lists(sets.withColumn("size", size), "hashes", F.col("size"), F.ceil(F.col("size") * 0.75), "full-lists").join(apart, "node"),
        "placed",
    )
    a, b = placed.alias("a"), placed.alias("b")
    reach = 1 + F.least(F.col("a.kept") - F.col("a.position"), F.col("b.kept") - F.col("b.position"))
    rest = (
        a.join(b, "value")
        .where("a.node < b.node and a.component <> b.component")
        .where(7 * reach >= 3 * (F.col("a.kept") + F.col("b.kept")))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    )
    return connected_components(links.unionByName(confirmed(rest, "rest", sets)))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked doc_id), kept.

    Takes the columns doc_id and text and ignores others.  A null, empty or
    blank text has no shingles and is linked with nothing.  Documents with the
    same set (exact copies among them) are linked through their smallest
    doc_id.  A row without doc_id keeps a null component_id and is kept.  An
    empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    sketches = stored(
        documents.mapInArrow(_sketches, "doc_id long, n_shingles long, set_key binary, sketch array<long>"), "sketches"
    )
    classes = (
        sketches.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    chosen = sketches.join(classes.select("doc_id"), "doc_id", "left_semi")
    nodes = stored(chosen.select(F.col("doc_id").alias("node"), F.col("n_shingles").cast("int").alias("size"), "sketch"), "distinct-sketches")
    groups = near_duplicate_links(documents, nodes).withColumnRenamed("node", "doc_id")
    moved = (
        classes.join(groups, "doc_id", "left").where("copies > 1 or component is not null")
        .select("set_key", F.coalesce("component", "doc_id").alias("component"))
    )
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(moved, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.coalesce(component == F.col("doc_id"), F.lit(True))).alias("kept")
    )
