"""Evaluation operators over tables of labels with scores or predictions.

Each takes optional ``by`` columns, so many models (or cut-offs) are
evaluated in one pass.  Counting is a distributed aggregation down to one
row per (group, class pair) or per (group, distinct score); only those small
tables are windowed.  A zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtriage.operators.ranking import cumulative_sums, with_quantile_bucket

F1_EPSILON = 1e-9
DEFAULT_THRESHOLD = 0.5


def safe_div(num: Column, den: Column) -> Column:
    """``num/den`` as a double, 0 when ``den`` is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def pr_curve(df: DataFrame, label: str, score: str, by: list[str] | None = None,
             num_buckets: int | None = None) -> DataFrame:
    """Precision and recall of ``score >= t`` for every distinct score ``t``.

    Returns ``by…, threshold, tp, fp, fn, precision, recall``.  The running
    counts from the highest score down are two-level prefix sums, so even a
    table with millions of distinct scores is not windowed in one task.
    """
    user_by = list(by or [])
    # A constant group stands in for "no grouping", so every join is on keys.
    by = user_by or ["_all"]
    if not user_by:
        df = df.withColumn("_all", F.lit(0))
    per_score = df.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg"))
    per_score = with_quantile_bucket(per_score.withColumn("_neg_t", -F.col("threshold")), "_neg_t", "_pr_b",
                                     num_buckets)
    cum = cumulative_sums(per_score, [F.col("threshold").desc()], ["_pr_b"], ["pos", "neg"], by)
    positives = F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_p")
    if user_by:
        out = cum.join(df.groupBy(*by).agg(positives), by)
    else:  # joining on the constant group would be a cartesian product
        out = cum.withColumn("_p", F.lit(df.agg(positives).first()[0] or 0))
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    fn = F.col("_p") - tp
    return out.select(*user_by, "threshold", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                      safe_div(tp, tp + fp).alias("precision"), safe_div(tp, tp + fn).alias("recall"))


def best_f1_threshold(curve: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Point of a PR curve with the largest ``2PR/(P+R+1e-9)``; the lowest threshold wins ties.

    Without a point of positive F1 the threshold is 0.5 and the rest 0.
    """
    by = list(by or [])
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(F1_EPSILON))
    pts = curve.withColumn("f1", f1)
    best = pts.groupBy(*by).agg(F.max_by(F.struct("threshold", "precision", "recall", "f1"),
                                         F.struct(F.col("f1"), -F.col("threshold"))).alias("_b"))
    found = F.col("_b.f1") > 0
    return best.select(
        *by,
        F.when(found, F.col("_b.threshold")).otherwise(F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        F.when(found, F.col("_b.precision")).otherwise(F.lit(0.0)).alias("precision"),
        F.when(found, F.col("_b.recall")).otherwise(F.lit(0.0)).alias("recall"),
        F.when(found, F.col("_b.f1")).otherwise(F.lit(0.0)).alias("f1"))


def apply_threshold(score: Column | str, threshold: float | Column) -> Column:
    """Inclusive cut-off: 1 when ``score >= threshold``."""
    s = F.col(score) if isinstance(score, str) else score
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (s >= t).cast("int")


def pair_counts(df: DataFrame, actual: str, predicted: str, by: list[str] | None = None) -> DataFrame:
    """Rows per (actual, predicted) pair."""
    by = list(by or [])
    return df.groupBy(*by, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, actual: str, predicted: str, classes: list, by: list[str] | None = None,
                     grid: DataFrame | None = None) -> DataFrame:
    """Counts of actual against predicted class over the whole class grid, zero cells included.

    The grid is the product of the given class list with itself (k² rows),
    per ``by`` group when ``grid`` supplies the groups.
    """
    by = list(by or [])
    spark = df.sparkSession
    pairs = pair_counts(df, actual, predicted, by)
    grid_cells = F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                                     for a in classes for p in classes])).alias("_cell")
    if by:
        groups = (grid if grid is not None else pairs).select(*by).distinct()
        cells = groups.select(*by, grid_cells)
    else:
        cells = spark.range(1).select(grid_cells)
    cells = cells.select(*by, "_cell.actual", "_cell.predicted")
    keys = [*by, "actual", "predicted"]
    pairs = pairs.withColumns({"actual": F.col("actual").cast("string"), "predicted": F.col("predicted").cast("string")})
    return cells.join(pairs, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def per_class(df: DataFrame, actual: str, predicted: str, by: list[str] | None = None) -> DataFrame:
    """Per class seen in either column: support, tp, predicted count, precision, recall, f1."""
    by = list(by or [])
    pairs = pair_counts(df, actual, predicted, by)
    as_actual = pairs.select(*by, F.col("actual").alias("label"), F.col("n").alias("support"),
                             F.lit(0).cast("long").alias("n_pred"),
                             F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp"))
    as_pred = pairs.select(*by, F.col("predicted").alias("label"), F.lit(0).cast("long").alias("support"),
                           F.col("n").alias("n_pred"), F.lit(0).cast("long").alias("tp"))
    classes = as_actual.unionByName(as_pred).where(F.col("label").isNotNull()).groupBy(*by, "label").agg(
        F.sum("support").alias("support"), F.sum("n_pred").alias("n_pred"), F.sum("tp").alias("tp"))
    tp, sup, npred = F.col("tp"), F.col("support"), F.col("n_pred")
    return classes.select(*by, "label", sup.cast("long").alias("support"), tp.cast("long").alias("tp"),
                          npred.cast("long").alias("n_pred"), safe_div(tp, npred).alias("precision"),
                          safe_div(tp, sup).alias("recall"), safe_div(2 * tp, sup + npred).alias("f1"))


def macro_metrics(df: DataFrame, actual: str, predicted: str, by: list[str] | None = None) -> DataFrame:
    """Accuracy and unweighted means of per-class precision, recall and F1."""
    by = list(by or [])
    pc = per_class(df, actual, predicted, by)
    return pc.groupBy(*by).agg(
        safe_div(F.sum("tp"), F.sum("support")).alias("accuracy"),
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"))


def classification_report(df: DataFrame, actual: str, predicted: str, by: list[str] | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    by = list(by or [])
    pc = per_class(df, actual, predicted, by)
    classes = pc.select(*by, F.col("label").cast("string").alias("label"), "precision", "recall", "f1", "support")
    agg = pc.groupBy(*by).agg(
        F.sum("support").alias("_n"), F.sum("tp").alias("_tp"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"))
    null = F.lit(None).cast("double")
    n = F.col("_n").cast("long")
    accuracy = agg.select(*by, F.lit("accuracy").alias("label"), null.alias("precision"), null.alias("recall"),
                          safe_div(F.col("_tp"), F.col("_n")).alias("f1"), n.alias("support"))
    macro = agg.select(*by, F.lit("macro avg").alias("label"), F.col("_mp").alias("precision"),
                       F.col("_mr").alias("recall"), F.col("_mf").alias("f1"), n.alias("support"))
    weighted = agg.select(*by, F.lit("weighted avg").alias("label"),
                          safe_div(F.col("_wp"), F.col("_n")).alias("precision"),
                          safe_div(F.col("_wr"), F.col("_n")).alias("recall"),
                          safe_div(F.col("_wf"), F.col("_n")).alias("f1"), n.alias("support"))
    return classes.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def binary_metrics(df: DataFrame, label: str, prediction: str, by: list[str] | None = None) -> DataFrame:
    """n, tp, fp, fn, tn, accuracy and class-1 F1 of a 0/1 prediction."""
    by = list(by or [])
    y, p = F.col(label), F.col(prediction)

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    c = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), cnt((y == 1) & (p == 1)).alias("tp"),
                            cnt((y == 0) & (p == 1)).alias("fp"), cnt((y == 1) & (p == 0)).alias("fn"),
                            cnt((y == 0) & (p == 0)).alias("tn"))
    return c.select(*by, "n", "tp", "fp", "fn", "tn",
                    safe_div(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                    safe_div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))


def log_softmax_at(logits: Column | str, index: Column) -> Column:
    """``ln softmax(logits)[index]`` (0-based), computed stably with log-sum-exp."""
    z = F.col(logits) if isinstance(logits, str) else logits
    m = F.array_max(z)
    lse = m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return F.get(z, index) - lse


def weighted_log_loss(df: DataFrame, label: str, logits: str, weights: DataFrame, classes: list[str],
                      by: list[str] | None = None) -> DataFrame:
    """``Σ w_y·(−ln softmax(logits)_y) / Σ w_y`` over the whole table.

    ``weights`` has one row per class (``label``, ``weight``); ``classes``
    gives the order of the logits.
    """
    by = list(by or [])
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)).cast("int") - 1
    w = weights.select(F.col(label).alias("_w_label"), F.col("weight").alias("_w"))
    # One row per class: bounded by the class count.
    j = df.join(F.broadcast(w), df[label] == w["_w_label"])
    nll = -log_softmax_at(logits, idx)
    return j.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                              (F.sum(F.col("_w") * nll) / F.sum("_w")).alias("loss"))


def leaderboard(scores: DataFrame, metric: str, order_col: str) -> DataFrame:
    """Rank models by ``metric`` descending, ties by declared order; ``best`` marks rank 1."""
    w = Window.orderBy(F.col(metric).desc(), F.col(order_col).asc())
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("best", F.col("rank") == 1)


def roc_auc(df: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve (tied scores count half), from aggregates only."""
    curve = pr_curve(df, label, score)
    per = df.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("neg"))
    j = curve.join(per, "threshold")
    totals = df.agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("p"),
                    F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("n")).first()
    p, n = totals["p"] or 0, totals["n"] or 0
    if not p or not n:
        return 0.5
    # Negatives strictly below a score are all negatives minus those at or above it.
    num = j.agg(F.sum(F.col("pos") * (F.lit(n) - F.col("fp") + 0.5 * F.col("neg")))).first()[0]
    return float(num) / (float(p) * float(n))
