"""Scoring submitted texts: applicability, relevance and the triage verdicts.

Scoring is row-local (dedupe aside): no shuffle between reading a request
and writing its result, so the same plan serves batches and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtriage.functions import text as tx
from regtriage.plans.assessments import assessments_of
from regtriage.plans.bundles import ApplicabilityBundle, RelevanceBundle
from regtriage.sources.store import write_and_reload
from regtriage.sources.tables import read_table


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Requests with a non-blank text, stripped; a redelivered request counts once."""
    r = requests.withColumn("text", tx.py_strip("text")).where(F.length("text") > 0)
    return r.dropDuplicates(["request_id"])


def triage(requests: DataFrame, applicability: ApplicabilityBundle, relevance: RelevanceBundle) -> DataFrame:
    """Both predictions per accepted text, independent of each other, plus the verdict columns."""
    scored = relevance.score(applicability.score(requests, "text"), "text")
    return scored.select("request_id", "client", "submitted_at", "applicable", "relevance",
                         *tx.verdict_columns("relevance", "applicable"))


def score_applicability_job(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """Applicability of every stored request, by the bundle saved at ``bundle_path``."""
    reqs = accepted_requests(read_table(spark, data_dir, "scoring_requests"))
    return ApplicabilityBundle.load(spark, bundle_path).score(reqs, "text").select("request_id", "score", "applicable")


def score_relevance_job(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """Relevance of every stored request, by the bundle saved at ``bundle_path``."""
    reqs = accepted_requests(read_table(spark, data_dir, "scoring_requests"))
    return RelevanceBundle.load(spark, bundle_path).score(reqs, "text").select("request_id", "scores", "relevance")


def triage_batch_job(spark: SparkSession, data_dir: str, applicability_path: str, relevance_path: str) -> DataFrame:
    """Both predictions and the verdicts for every stored request."""
    reqs = accepted_requests(read_table(spark, data_dir, "scoring_requests"))
    return triage(reqs, ApplicabilityBundle.load(spark, applicability_path), RelevanceBundle.load(spark, relevance_path))


def unrated_notices(assessments: DataFrame) -> DataFrame:
    """(link, subject): notices that no assessment rates Baixa, Média or Alta.

    The subject is the first, by row id, that is more than a placeholder; null if there is none.
    """
    subject = tx.clean_subject("subject")
    usable = F.when(~subject.isin("", tx.SUBJECT_PLACEHOLDER.strip()), F.struct("row_id", subject.alias("subject")))
    notices = assessments.where("link is not null").groupBy("link").agg(
        F.max(F.coalesce(F.col("relevance").isin(*tx.RATED_CLASSES), F.lit(False))).alias("rated"), F.min(usable).alias("first"))
    return notices.where("not rated").select("link", "first.subject")


def triage_backlog_job(spark: SparkSession, data_dir: str, applicability_path: str, relevance_path: str,
                       path: str | None = None) -> DataFrame:
    """Both predictions for every notice that nobody has rated, written to ``path`` (by default a new folder).

    A notice without a subject has no predictions.
    """
    applicability, relevance = ApplicabilityBundle.load(spark, applicability_path), RelevanceBundle.load(spark, relevance_path)
    scored = relevance.score(applicability.score(unrated_notices(assessments_of(spark, data_dir)), "subject"), "subject")
    known = F.col("subject").isNotNull()
    return write_and_reload(
        scored.select("link", "subject", *(F.when(known, F.col(c)).alias(c) for c in ("score", "applicable", "relevance"))), "backlog", path)
