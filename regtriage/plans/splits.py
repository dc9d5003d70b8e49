"""Training populations of the subject table: splits, oversampling, permutation, class weights.

Every split is exact per class and a function of seed 42 and the rows only.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtriage.functions import text as tx
from regtriage.operators import sampling as sm
from regtriage.plans.assessments import SUBJECT_TABLE_CTE
from regtriage.plans.features import stored_subjects
from regtriage.sources.store import write_and_reload

SEED = sm.DEFAULT_SEED
TEST_SHARE = Decimal("0.3")


def applicability_rows(subjects: DataFrame) -> DataFrame:
    """Subject rows with a strict applicability label (``Sim`` 1, ``Não`` 0)."""
    return subjects.withColumn("label", tx.applicable_label("applicable")).where(F.col("label").isNotNull())


def relevance_rows(subjects: DataFrame) -> DataFrame:
    """Applicable (exactly ``Sim``) subject rows rated Baixa, Média or Alta; label is the class name."""
    return subjects.where((F.col("applicable") == "Sim") & F.col("relevance").isin(*tx.RATED_CLASSES)).withColumn(
        "label", F.col("relevance"))


def applicability_split(subjects: DataFrame, seed: int = SEED) -> DataFrame:
    """70/30 stratified split of the applicability rows."""
    return sm.stratified_split(applicability_rows(subjects), "label", "row_id", TEST_SHARE, seed)


def relevance_split(subjects: DataFrame, seed: int = SEED) -> DataFrame:
    """70/15/15 stratified split of the relevance rows."""
    return sm.three_way_split(relevance_rows(subjects), "label", "row_id", seed)


def class_sizes(df: DataFrame, label: str = "label") -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# Jobs over the stored workbooks.


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test membership of each labelled subject row."""
    return applicability_split(stored_subjects(spark, data_dir)).select("row_id", "label", "split")


def three_way_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/validation/test membership of each relevance-labelled subject row."""
    return relevance_split(stored_subjects(spark, data_dir)).select("row_id", "label", "split")


def oversampled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the relevance split, every class drawn up to the largest class size."""
    train = relevance_split(stored_subjects(spark, data_dir)).where(F.col("split") == "train")
    # Oversampling scans its input several times (counts, ranks, draws): store it.
    return sm.oversample(write_and_reload(train.select("row_id", "label"), "train-rows"), "label", "row_id", SEED)


def shuffled_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oversampled training rows with a seeded permutation position."""
    return sm.permutation(write_and_reload(oversampled_train(spark, data_dir), "draws"), ["label", "draw"], SEED).select(
        "label", "draw", "row_id", "position")


def relevance_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency weights of the three relevance classes over the training rows."""
    train = relevance_split(stored_subjects(spark, data_dir)).where(F.col("split") == "train")
    w = sm.inverse_frequency_weights(class_sizes(train), "label", list(tx.RATED_CLASSES))
    return w.select(F.col("label").alias("relevance"), "n", "weight")


def applicability_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights of the applicability labels over the training rows."""
    train = applicability_split(stored_subjects(spark, data_dir)).where(F.col("split") == "train")
    return sm.balanced_weights(class_sizes(train), "label").select("label", "n", "weight")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.  Split membership is open, but per-class
# counts are fixed by the quota rule, so the weights can be stated exactly.


def _quota_sql(counts: str, share: str) -> str:
    return f"""
SELECT label, n, base + CASE WHEN ord <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM (
  SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS ord FROM (
    SELECT label, n, t, (t * n) // total AS base, (t * n) % total AS rem FROM (
      SELECT label, n, sum(n) OVER () AS total,
             CAST(ceil(CAST(sum(n) OVER () AS DECIMAL(38, 0)) * {share}) AS BIGINT) AS t FROM ({counts}))))
"""


APPLICABILITY_TRAIN_COUNTS_SQL = SUBJECT_TABLE_CTE + f"""
SELECT label, n - quota AS n FROM ({_quota_sql(
    "SELECT label, count(*) AS n FROM (SELECT CASE applicable WHEN 'Sim' THEN 1 WHEN 'Não' THEN 0 END AS label "
    "FROM subjects) WHERE label IS NOT NULL GROUP BY label", "0.3")})
"""

RELEVANCE_TRAIN_COUNTS_SQL = SUBJECT_TABLE_CTE + f"""
SELECT label, n - quota AS n FROM ({_quota_sql(
    "SELECT relevance AS label, count(*) AS n FROM subjects WHERE applicable = 'Sim' "
    "AND relevance IN ('Alta', 'Baixa', 'Média') GROUP BY relevance", "0.3")})
"""

APPLICABILITY_CLASS_WEIGHTS_SQL = f"""
SELECT label, n, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM ({APPLICABILITY_TRAIN_COUNTS_SQL})
"""

RELEVANCE_CLASS_WEIGHTS_SQL = f"""
WITH c AS ({RELEVANCE_TRAIN_COUNTS_SQL}),
k AS (SELECT * FROM (VALUES ('Alta'), ('Baixa'), ('Média')) v(relevance)),
u AS (SELECT relevance, coalesce(c.n, 0) AS n, 1.0 / (greatest(coalesce(c.n, 0), 1) + 0.01) AS u
      FROM k LEFT JOIN c ON k.relevance = c.label)
SELECT relevance, n, 3 * u / sum(u) OVER () AS weight FROM u
"""
