"""Mixing sources to target weights by Poisson replication.

Each document of a source is repeated a Poisson-distributed number of times
whose mean is the source's target share of the mixture over its present one.
The number follows from a hash of the document's id and a seed, so a repeated or
retried run gives the same mixture.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rates of this many sources are broadcast; beyond it, Spark joins them by key.
MANY_SOURCES = 10_000
# A larger rate is divided among several draws, so that no table of chances is long.
LARGEST_RATE = 500


def _poisson_table(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... events, until what is left is below 1e-12.

    Works with logarithms, so that large rates do not underflow.
    """
    longest = F.ceil(rate + 8 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.ln(rate) - F.ln(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), longest), start, add)["sums"]).otherwise(F.array(F.lit(1.0).cast("double")))


def mix_sources(
    documents: DataFrame, weights: Mapping[str, float] | None = None, rows: int | None = None,
    tempering: float = 0.5, seed: int = 17,
) -> DataFrame:
    """The mixture in random order: the columns of ``documents``, each row repeated by its count.

    ``weights`` gives target shares by source (sources it does not name get
    none); without it a source's share is its number of documents to the power
    of ``tempering``, which lifts small sources.  ``rows`` is the expected size
    of the mixture, by default that of the input.  A null source is a source of
    its own.  Rows that repeat a doc_id repeat its count.  An empty table gives an
    empty result.
    """
    spark = documents.sparkSession
    sizes = documents.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        targets = sizes.withColumn("weight", F.pow("n", F.lit(float(tempering))))
    else:
        given = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        targets = sizes.join(given, sizes["source"].eqNullSafe(given["source"]), "left").select(
            sizes["source"], "n", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    totals = targets.agg(F.sum("weight").alias("all_weights"), F.sum("n").alias("all_rows"))
    share = F.col("weight") / F.greatest("all_weights", F.lit(1e-300))
    wanted = F.lit(rows) if rows is not None else F.col("all_rows")
    rate = share * wanted / F.col("n")
    draws = F.greatest(F.ceil(rate / LARGEST_RATE), F.lit(1)).cast("int")
    rates = targets.join(F.broadcast(totals)).select(
        F.col("source").alias("of_source"), draws.alias("draws"), _poisson_table(rate / draws).alias("chances")
    )
    few = len(sizes.limit(MANY_SOURCES + 1).select("n").collect()) <= MANY_SOURCES
    rates = F.broadcast(rates) if few else rates

    def drawn(total: Column, draw: Column) -> Column:
        # A uniform number in [0, 1) from the upper 53 bits of a hash.
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", draw), 11) / F.lit(float(1 << 53))
        return total + F.size(F.filter("chances", lambda c: c <= chance))

    # The row goes along whole, so its columns may have any names.
    whole_rows = documents.select(F.struct("*").alias("row"))
    counted = whole_rows.join(rates, F.col("row.source").eqNullSafe(F.col("of_source"))).select(
        "row", F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), drawn).alias("copies")
    )
    place = F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy")
    return (
        counted.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .select("row", place.alias("place")).repartition("place").sortWithinPartitions("place").select("row.*")
    )
