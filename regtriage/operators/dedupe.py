"""Per-key selection and multi-label grouping operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_top_per_key(df: DataFrame, key: str, rank: str, order: str) -> DataFrame:
    """Keep, per non-null ``key``, the whole row of highest ``rank``; lowest ``order`` wins ties.

    Rows with a null key or null rank never win, so keys without a ranked row
    vanish.  ``row_number() == 1`` lets Spark cut each group to its best row
    before the shuffle, so a hot key costs one row per map task.
    """
    w = Window.partitionBy(key).orderBy(F.col(rank).desc(), F.col(order).asc())
    return (df.where(F.col(key).isNotNull() & F.col(rank).isNotNull())
            .withColumn("_top", F.row_number().over(w))
            .where(F.col("_top") == 1)
            .drop("_top"))


def value_sets(df: DataFrame, key: str, value: Column | str, name: str, count_name: str | None = None) -> DataFrame:
    """Per ``key`` (nulls forming one group): sorted distinct non-null values, and optionally the row count.

    ``collect_set`` is combined map-side, and a set is bounded by the number of
    distinct values (departments), not by the group's size.
    """
    v = F.col(value) if isinstance(value, str) else value
    aggs = [F.array_sort(F.collect_set(v)).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(key).agg(*aggs)


def one_hot_flags(df: DataFrame, col: str, values: list[str], prefix: str) -> DataFrame:
    """One 0/1 column ``<prefix><value>`` per given value; null matches nothing."""
    return df.select("*", *[F.coalesce(F.array_contains(F.col(col), v), F.lit(False)).cast("int").alias(
        f"{prefix}{v}") for v in values])
