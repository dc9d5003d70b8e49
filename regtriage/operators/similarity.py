"""The rows most similar to each query, by the dot product of sparse weights.

Texts of one field share their common words, so nearly every query has a word in
common with nearly every row.  Joining the two sides on their words would store a
record for each such pair.  Both sides are dealt into blocks instead, and a task
compares one block of queries with one block of rows in memory: it sums up the
products along the rows of each word, and passes on only the best rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regtriage.sources.store import new_output_path
from regtriage.workers import ship_package

# About as many weights are in one block of queries, and of rows.
QUERY_BLOCK = 500_000
ROW_BLOCK = 1_000_000
# Similarities are first compared by the largest of each so many.
_STRIDE = 64


def _in_blocks(df: DataFrame, own: str, weights: int) -> tuple[DataFrame, int]:
    """One stored record (own, terms, weights, block) for each query or row, and the number of blocks."""
    path = new_output_path(df.sparkSession, f"{own}-weights")
    listed = df.groupBy(own).agg(F.collect_list(F.struct("term", "weight")).alias("all"))
    listed.select(own, F.col("all.term").alias("terms"), F.col("all.weight").alias("weights")).write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    blocks = 1 + (stored.agg(F.sum(F.size("terms"))).first()[0] or 0) // weights
    return stored.withColumn(f"{own}_block", F.pmod(F.xxhash64(own), F.lit(blocks))), blocks


def _entries(side: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Position of the record, term and weight of every entry."""
    terms = side["terms"].combine_chunks()
    return pc.list_parent_indices(terms).to_numpy(), terms.flatten(), side["weights"].combine_chunks().flatten().to_numpy()


def _searcher(k: int, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return schema.empty_table()
        place, terms, weights = _entries(rows)
        terms = terms.dictionary_encode()
        codes = terms.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        place, weights = place[order], weights[order]
        starts = np.searchsorted(codes[order], np.arange(len(terms.dictionary) + 1))

        asked, words, shares = _entries(queries)
        known = pc.index_in(words, value_set=terms.dictionary).fill_null(-1).to_numpy()
        bounds = np.searchsorted(asked, np.arange(queries.num_rows + 1))
        ids = rows["row"].to_numpy()
        similarity = np.zeros(-(-len(ids) // _STRIDE) * _STRIDE)
        found = []
        for query in range(queries.num_rows):
            similarity[:] = 0
            for entry in range(bounds[query], bounds[query + 1]):
                if known[entry] >= 0:
                    listed = slice(starts[known[entry]], starts[known[entry] + 1])
                    similarity[place[listed]] += shares[entry] * weights[listed]
            # The k-th largest of these is no more than the k-th largest similarity.
            largest = similarity.reshape(_STRIDE, -1).max(axis=0)
            least = np.partition(largest, -k)[-k] if len(largest) >= k else 0
            near = np.flatnonzero(similarity >= least if least > 0 else similarity > 0)
            near = near[np.lexsort((ids[near], -similarity[near]))[:k]]
            found.append((np.full(len(near), query), near, similarity[near]))
        query, near, best = map(np.concatenate, zip(*found))
        return pa.table([queries["query"].take(pa.array(query)), rows["row"].take(pa.array(near)), pa.array(best)], schema=schema)

    return search


def most_similar(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """(query, row, similarity, rank): for each query the ``k`` rows with the largest similarity above 0.

    ``queries`` has the columns query, term and weight, ``rows`` has row, term and
    weight; each (query, term) and (row, term) occurs once, and query and row are
    longs.  Ties go by row.
    """
    ship_package(queries.sparkSession)
    asked, query_blocks = _in_blocks(queries, "query", QUERY_BLOCK)
    listed, row_blocks = _in_blocks(rows, "row", ROW_BLOCK)
    asked = asked.withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)).cast("array<long>")))
    listed = listed.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>")))
    schema = pa.schema([("query", pa.int64()), ("row", pa.int64()), ("similarity", pa.float64())])
    found = (
        asked.groupBy("query_block", "row_block").cogroup(listed.groupBy("query_block", "row_block"))
        .applyInArrow(_searcher(k, schema), "query long, row long, similarity double")
    )
    ranked = Window.partitionBy("query").orderBy(F.desc("similarity"), "row")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
