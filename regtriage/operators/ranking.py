"""Exact row numbering without funnelling a table through one task.

``row_number()`` over a window with no (or a low-cardinality) partition key
runs in a single task.  These helpers number rows in two levels instead:
cut the sort order into buckets with a deterministic, order-preserving bucket
key, count each bucket, take running totals of the (small) bucket table, join
them back (adaptive execution broadcasts the totals when they are small) and
number rows inside each bucket with a window partitioned by the bucket.  A hot
group is thereby spread over many buckets and tasks.

Bucket keys are plain expressions of the row (top bits of a seeded hash, or
quantile splits of a numeric column), so a recomputed task after an executor
loss lands every row in the same bucket again.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY_BITS = 63


def default_buckets(df: DataFrame) -> int:
    """Bucket count: four per shuffle partition, a power of two."""
    n = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return 1 << max(1, (n - 1).bit_length())


def seeded_key(seed: int, *cols: Column | str) -> Column:
    """Non-negative 63-bit pseudo-random key determined by the seed and the values."""
    h = F.xxhash64(F.lit(f"seed:{seed}"), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 1)


def key_bucket(key: Column | str, num_buckets: int) -> Column:
    """Bucket of a non-negative 63-bit key by its top bits (order-preserving)."""
    bits = max(1, (num_buckets - 1).bit_length())
    key = F.col(key) if isinstance(key, str) else key
    return F.shiftrightunsigned(key, _KEY_BITS - bits)


def unique_key_bucket(key: Column | str, width: int = 4096) -> Column:
    """Bucket of a unique integer key by fixed-width ranges (order-preserving).

    Because the key is unique, no bucket holds more than ``width`` rows, so a
    bucket is never hot; needs no pass over the data to set up.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.floor(key / F.lit(width)).cast("long")


def with_quantile_bucket(df: DataFrame, col: str, name: str, num_buckets: int | None = None) -> DataFrame:
    """Add ``name``: the bucket of numeric ``col`` between approximate quantiles.

    The split points are a bounded list (``num_buckets`` values), computed in
    one aggregation; the bucketing itself is a JVM-side binary search.
    """
    num_buckets = num_buckets or default_buckets(df)
    probs = [i / num_buckets for i in range(1, num_buckets)]
    qs = df.select(F.percentile_approx(F.col(col).cast("double"), probs, 10 * num_buckets)).first()[0] or []
    splits = sorted({float(q) for q in qs if q is not None})
    splits = [float("-inf"), *splits, float("inf")]
    tmp = f"_{name}_value"
    out = df.withColumn(tmp, F.col(col).cast("double"))
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=name, handleInvalid="keep").transform(out)
    return out.withColumn(name, F.col(name).cast("long")).drop(tmp)


# Buckets that are counted together where a table has very many.
_BUCKET_GROUP = 4096


def _before(counts: DataFrame, order: list[str], within: list[str]) -> DataFrame:
    """Add ``_gp_off``: the sum of ``_gp_n`` over all earlier rows of the group ``within``."""
    earlier = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_gp_off", F.coalesce(F.sum("_gp_n").over(earlier), F.lit(0)))


def _bucket_offsets(counts: DataFrame, bucket_cols: list[str], grows: bool) -> DataFrame:
    """``_gp_off`` for each bucket: the rows in all buckets before it.

    If the number of buckets ``grows`` with the data, they are summed in groups
    first, so that the task that puts all in order sees only one row per group.
    """
    if not grows:
        return _before(counts, bucket_cols, [])
    *outer, last = bucket_cols
    grouped = counts.withColumn("_gp_group", F.floor(F.col(last) / _BUCKET_GROUP))
    keys = [*outer, "_gp_group"]
    groups = _before(grouped.groupBy(*keys).agg(F.sum("_gp_n").alias("_gp_n")), keys, []).select(
        *[F.col(k).alias(f"_gp_k_{k}") for k in keys], F.col("_gp_off").alias("_gp_start"))
    inside = _before(grouped, [last], keys)
    same = [inside[k].eqNullSafe(groups[f"_gp_k_{k}"]) for k in keys]
    return inside.join(groups, same).select(*bucket_cols, (F.col("_gp_start") + F.col("_gp_off")).alias("_gp_off"))


def global_position(df: DataFrame, order_cols: list, bucket_cols: list[str], name: str = "position",
                    grows: bool = False) -> DataFrame:
    """Add ``name``: 0-based position of each row in the order of ``order_cols``.

    ``bucket_cols`` must be non-decreasing in that order (a coarser version of
    it) and ``order_cols`` must order the rows totally, so the result does not
    depend on partitioning.  The offsets table has one row per bucket; ``grows``
    says that their number grows with the data (the last column is then an integer).
    """
    counts = df.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_gp_n"))
    offsets = _bucket_offsets(counts, bucket_cols, grows).select(*[F.col(c).alias(f"_gp_b_{c}") for c in bucket_cols], "_gp_off")
    # One row per bucket.  Adaptive execution broadcasts it when it is small;
    # otherwise the join shuffles by bucket, which the window below reuses.
    cond = [df[c].eqNullSafe(offsets[f"_gp_b_{c}"]) for c in bucket_cols]
    joined = df.join(offsets, cond)
    inside = Window.partitionBy(*bucket_cols).orderBy(*order_cols)
    return joined.withColumn(name, (F.col("_gp_off") + F.row_number().over(inside) - 1).cast("long")).drop(
        "_gp_off", *[f"_gp_b_{c}" for c in bucket_cols])


def rank_by_key(df: DataFrame, group_cols: list[str], key: str, name: str = "rank",
                num_buckets: int | None = None, tie_cols: list[str] | None = None) -> DataFrame:
    """Add ``name``: 0-based rank within ``group_cols`` by a uniform 63-bit ``key``.

    Same as ``row_number() - 1`` over ``partitionBy(group_cols).orderBy(key)``,
    but each group is cut into hash buckets so that a hot group is numbered
    by many tasks.  ``tie_cols`` break (improbable) key collisions.
    """
    num_buckets = num_buckets or default_buckets(df)
    b = df.withColumn("_rk_bucket", key_bucket(key, num_buckets))
    order = [*group_cols, key, *(tie_cols or [])]
    pos = global_position(b, order, [*group_cols, "_rk_bucket"], name="_rk_pos")
    if not group_cols:
        return pos.withColumnRenamed("_rk_pos", name).drop("_rk_bucket")
    # Rank inside the group = global position minus the group's first position.
    starts = (b.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rk_n"))
              .withColumn("_rk_start", F.coalesce(F.sum("_rk_n").over(
                  Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select(*[F.col(c).alias(f"_rk_g_{c}") for c in group_cols], "_rk_start"))
    cond = [pos[c].eqNullSafe(starts[f"_rk_g_{c}"]) for c in group_cols]
    out = pos.join(starts, cond).withColumn(name, F.col("_rk_pos") - F.col("_rk_start"))
    return out.drop("_rk_pos", "_rk_start", "_rk_bucket", *[f"_rk_g_{c}" for c in group_cols])


def cumulative_sums(df: DataFrame, order_cols: list, bucket_cols: list[str], value_cols: list[str],
                    group_cols: list[str] | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><v>``: running sums of ``value_cols`` in the order of ``order_cols``, per group.

    Inclusive of the current row.  Two levels as ``global_position``: bucket
    totals (one row per group and bucket) plus a window inside each bucket.
    """
    group_cols = list(group_cols or [])
    keys = [*group_cols, *bucket_cols]
    totals = df.groupBy(*keys).agg(*[F.sum(v).alias(f"_cs_t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_cs_k_{k}") for k in keys], *[
        F.coalesce(F.sum(f"_cs_t_{v}").over(before), F.lit(0)).alias(f"_cs_o_{v}") for v in value_cols])
    cond = [df[k].eqNullSafe(offsets[f"_cs_k_{k}"]) for k in keys]
    # One row per group and bucket; adaptive execution picks the join.
    joined = df.join(offsets, cond)
    inside = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumns({f"{prefix}{v}": F.col(f"_cs_o_{v}") + F.sum(v).over(inside) for v in value_cols})
    return out.drop(*[f"_cs_k_{k}" for k in keys], *[f"_cs_o_{v}" for v in value_cols])
