"""Precedents: assessed notices whose subjects equal a submitted text or are most like it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regtriage.functions import text as tx
from regtriage.functions.tokens import tokenize
from regtriage.operators import features as fx
from regtriage.operators.similarity import most_similar
from regtriage.plans.features import stored_subjects
from regtriage.sources.tables import read_table

PRECEDENTS = 5


def find_precedents(requests: DataFrame, subjects: DataFrame, k: int = PRECEDENTS) -> DataFrame:
    """request_id, rank, link, similarity, applicable, relevance: up to ``k`` notices for each request.

    The similarity is the dot product of normalised TF-IDF weights fitted on the
    subjects.  Requests without text, and words that no subject has, count for
    nothing.  Redelivered requests count once.
    """
    notices = subjects.withColumn("tokens", tokenize("subject"))
    idf = fx.fit_idf(fx.term_counts(notices, "row_id", "tokens"), "row_id", notices.count())
    asked = requests.where("trim(text) <> ''").dropDuplicates(["request_id"]).withColumn("tokens", tokenize("text"))

    # Notices with equal subjects are compared once, and so are requests with
    # equal texts; of the notices, no more than k can have a place.
    asked, notices = (side.where(F.size("tokens") > 0) for side in (asked, notices))
    same = Window.partitionBy("tokens")
    notices = notices.withColumn("row", F.min("row_id").over(same))
    members = notices.withColumn("place", F.row_number().over(Window.partitionBy("row").orderBy("row_id"))).where(F.col("place") <= k)
    asked = asked.select("request_id", "tokens", F.min("request_id").over(same).alias("query"))

    def weights(texts: DataFrame, own: str, name: str) -> DataFrame:
        single = texts.where(F.col(own) == F.col(name)).select(name, "tokens")
        return fx.tfidf_long(fx.term_counts(single, name, "tokens"), name, idf)

    found = most_similar(weights(asked, "request_id", "query"), weights(notices, "row_id", "row"), k)
    ranked = Window.partitionBy("query").orderBy(F.desc("similarity"), "row_id")
    chosen = (
        found.drop("rank").join(members.select("row", "row_id", "link", "applicable", "relevance"), "row")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    )
    return asked.select("request_id", "query").join(chosen, "query").select(
        "request_id", "rank", "link", "similarity", "applicable", "relevance")


def precedents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar assessed notices for every submitted text."""
    return find_precedents(read_table(spark, data_dir, "scoring_requests"), stored_subjects(spark, data_dir))


def answer_from_assessments(requests: DataFrame, subjects: DataFrame) -> DataFrame:
    """What the assessments of the very same subject say about each request with text.

    request_id, n_notices, n_applicable, n_not_applicable, relevance (the highest).
    Case, outer white space and line breaks don't matter.  Redelivered requests count once.
    """
    applicable = tx.applicable_label("applicable")
    rated = F.when(F.col("relevance").isNotNull(), F.struct(tx.relevance_rank("relevance"), "relevance"))
    answers = subjects.where("subject <> ''").groupBy(F.lower("subject").alias("same")).agg(
        F.count("*").alias("n_notices"), F.count_if(applicable == 1).alias("n_applicable"),
        F.count_if(applicable == 0).alias("n_not_applicable"), F.max(rated).alias("highest"))
    asked = requests.where(F.length(tx.py_strip("text")) > 0).dropDuplicates(["request_id"])
    joined = asked.select("request_id", F.lower(tx.clean_subject("text")).alias("same")).join(answers, "same", "left")
    counts = (F.coalesce(c, F.lit(0)).alias(c) for c in ("n_notices", "n_applicable", "n_not_applicable"))
    return joined.select("request_id", *counts, F.col("highest.relevance").alias("relevance"))


def answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers from the subject table for every submitted text."""
    return answer_from_assessments(read_table(spark, data_dir, "scoring_requests"), stored_subjects(spark, data_dir))
