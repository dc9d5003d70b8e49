"""Exact, seeded sampling: stratified splits, oversampling and permutations.

Membership is decided by a seeded hash of each row's id, so results depend
only on the seed and the rows, never on partitioning or task order.  Class
quotas are computed exactly on the small per-class table; ranking inside a
class is spread over hash buckets (see ``ranking``), so a class holding most
rows does not end up in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regtriage.operators.ranking import default_buckets, rank_by_key, seeded_key
from regtriage.sources.store import write_and_reload

DEFAULT_SEED = 42


def split_quotas(counts: DataFrame, label: str, share: Decimal | float | str) -> DataFrame:
    """Per class held-out quota: ``ceil(share·n)`` rows shared out by largest remainder.

    ``counts`` has one row per class with its size ``n``.  Class ``c`` gets
    ``floor(T·n_c/n)`` and the remaining rows go one each to the largest
    fractional remainders, ties to the smaller label.  Exact decimal
    arithmetic: no floating-point rounding at the boundaries.
    """
    share = Decimal(str(share))
    whole = Window.partitionBy()
    d = counts.withColumn("_n", F.col("n").cast("decimal(38,0)"))
    d = d.withColumn("_total", F.sum("_n").over(whole))
    d = d.withColumn("_t", F.ceil(F.col("_total") * F.lit(share)).cast("decimal(38,0)"))
    d = d.withColumn("_prod", F.col("_t") * F.col("_n"))
    d = d.withColumns({"_base": F.floor(F.col("_prod") / F.col("_total")).cast("long"),
                       "_rem": F.pmod(F.col("_prod"), F.col("_total"))})
    d = d.withColumn("_left", (F.col("_t") - F.sum("_base").over(whole)).cast("long"))
    order = Window.orderBy(F.col("_rem").desc(), F.col(label).asc())
    d = d.withColumn("_order", F.row_number().over(order))
    quota = F.col("_base") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0)
    return d.select(label, "n", quota.cast("long").alias("quota"))


def stratified_split(df: DataFrame, label: str, id_col: str, share=Decimal("0.3"), seed: int = DEFAULT_SEED,
                     names: tuple[str, str] = ("train", "test"), split_col: str = "split",
                     salt: str = "split") -> DataFrame:
    """Add ``split_col``: exactly each class's quota of rows in ``names[1]``, the rest in ``names[0]``.

    The held-out rows of a class are those with the smallest seeded hash of
    ``id_col``.  ``df`` is scanned several times; pass a stored table.
    """
    keyed = df.withColumn("_sk", seeded_key(seed, F.lit(salt), F.col(id_col)))
    quotas = split_quotas(keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n")), label, share)
    ranked = rank_by_key(keyed, [label], "_sk", name="_srank", tie_cols=[id_col])
    q = quotas.select(F.col(label).alias("_q_label"), "quota")
    joined = ranked.join(q, ranked[label].eqNullSafe(q["_q_label"]))
    out = joined.withColumn(split_col, F.when(F.col("_srank") < F.col("quota"), F.lit(names[1]))
                            .otherwise(F.lit(names[0])))
    return out.drop("_sk", "_srank", "_q_label", "quota")


def three_way_split(df: DataFrame, label: str, id_col: str, seed: int = DEFAULT_SEED,
                    held_out=Decimal("0.3"), test_of_held_out=Decimal("0.5"), split_col: str = "split") -> DataFrame:
    """70/15/15 by default: ``stratified_split``, then the same rule on the held-out rows.

    The second stage puts ``ceil(0.5·m)`` held-out rows in ``test`` and the
    rest in ``validation``.
    """
    # The first stage feeds both outputs and the second stage's counts: store it.
    first = write_and_reload(stratified_split(df, label, id_col, held_out, seed, ("train", "held_out"), split_col,
                                              salt="split"), "first-split")
    train = first.where(F.col(split_col) == "train")
    rest = stratified_split(first.where(F.col(split_col) == "held_out").drop(split_col), label, id_col,
                            test_of_held_out, seed, ("validation", "test"), split_col, salt="holdout")
    return train.unionByName(rest)


def oversample(df: DataFrame, label: str, id_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw every class with replacement up to the largest class size, the largest included.

    Returns ``(label, draw, id_col)`` with ``draw`` 0..max_n-1 per class.
    Draws are generated by ``spark.range`` (distributed) and matched to the
    class's rows by a seeded hash of (label, draw) modulo the class size,
    an equi-join on (label, rank) with no hot key.
    """
    spark = df.sparkSession
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    classes = counts.withColumns({"_cls": F.row_number().over(Window.orderBy(label)) - 1,
                                  "max_n": F.max("n_c").over(Window.partitionBy())})
    bounds = classes.agg(F.max("max_n").alias("max_n"), F.count(F.lit(1)).alias("k")).first()
    if not bounds or not bounds["max_n"]:
        return spark.createDataFrame([], f"{label} string, draw long, {id_col} long")
    max_n, k = int(bounds["max_n"]), int(bounds["k"])
    parts = max(1, min(k * max_n // 100_000 + 1, default_buckets(df)))
    draws = spark.range(0, k * max_n, numPartitions=parts).select(
        (F.col("id") / F.lit(max_n)).cast("long").alias("_cls"), (F.col("id") % F.lit(max_n)).alias("draw"))
    # One row per class: a table bounded by the number of classes.
    draws = draws.join(F.broadcast(classes.select("_cls", label, "n_c")), "_cls")
    draws = draws.withColumn("_src", F.pmod(seeded_key(seed, F.lit("draw"), F.col(label), F.col("draw")),
                                             F.col("n_c")))
    ranked = rank_by_key(df.withColumn("_ok", seeded_key(seed, F.lit("order"), F.col(id_col))), [label], "_ok",
                         name="_src", tie_cols=[id_col]).select(label, "_src", id_col)
    return draws.join(ranked, [label, "_src"]).select(label, "draw", id_col)


def permutation(df: DataFrame, key_cols: list[str], seed: int = DEFAULT_SEED, name: str = "position") -> DataFrame:
    """Add ``name``: a seeded permutation 0..n-1 of the rows, keyed by ``key_cols`` (unique)."""
    keyed = df.withColumn("_pk", seeded_key(seed, F.lit("shuffle"), *key_cols))
    return rank_by_key(keyed, [], "_pk", name=name, tie_cols=key_cols).drop("_pk")


def inverse_frequency_weights(counts: DataFrame, label: str, classes: list[str]) -> DataFrame:
    """``u_c = 1/(max(n_c,1)+0.01)``, ``w_c = k·u_c/Σu`` over a fixed class list (absent classes n=0)."""
    spark = counts.sparkSession
    listed = spark.createDataFrame([(c,) for c in classes], f"{label} string")
    d = listed.join(counts.select(label, "n"), label, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    d = d.withColumn("_u", 1.0 / (F.greatest(F.col("n"), F.lit(1)) + F.lit(0.01)))
    return d.select(label, "n", (F.lit(float(len(classes))) * F.col("_u") / F.sum("_u").over(
        Window.partitionBy())).alias("weight"))


def balanced_weights(counts: DataFrame, label: str) -> DataFrame:
    """``w_c = n/(k·n_c)`` over the labels present."""
    whole = Window.partitionBy()
    return counts.select(label, "n", (F.sum("n").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n")))
                         .cast("double").alias("weight"))
