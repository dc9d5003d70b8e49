"""Subject text features: tokens, n-grams, vocabulary, IDF and TF-IDF weights.

All jobs read the subject table (built from the stored workbooks) and keep
its ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtriage.functions.tokens import tokenize, with_bigrams
from regtriage.operators import features as fx
from regtriage.plans.assessments import SUBJECT_TABLE_CTE, subjects_of
from regtriage.sources.store import stored_once


def stored_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subject table written once to the shared folder and read back.

    Jobs that scan the subject table several times (counts, ranks, joins)
    start from the stored copy instead of recomputing it from the workbooks;
    the copy is written once per session and data folder.
    """
    return stored_once(spark, "subjects", data_dir, lambda: subjects_of(spark, data_dir))


def subject_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each subject-table row."""
    return subjects_of(spark, data_dir).select("row_id", tokenize("subject").alias("tokens"))


def subject_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigrams followed by bigrams of each subject-table row."""
    return subjects_of(spark, data_dir).select("row_id", with_bigrams(tokenize("subject")).alias("terms"))


def _corpus(spark: SparkSession, data_dir: str):
    subjects = stored_subjects(spark, data_dir).select("row_id", tokenize("subject").alias("tokens"))
    return subjects, fx.term_counts(subjects, "row_id", "tokens")


def capped_vocabulary(spark: SparkSession, data_dir: str, max_features: int = fx.CAPPED_VOCABULARY) -> DataFrame:
    """The most frequent subject unigrams (10,000 by default), indexed alphabetically."""
    _, tf = _corpus(spark, data_dir)
    return fx.fit_vocabulary(tf, "row_id", max_features)


def subject_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed idf of every subject unigram."""
    docs, tf = _corpus(spark, data_dir)
    return fx.fit_idf(tf, "row_id", docs.count())


def subject_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain TF-IDF weights of subject unigrams in long form."""
    docs, tf = _corpus(spark, data_dir)
    return fx.tfidf_long(tf, "row_id", fx.fit_idf(tf, "row_id", docs.count()))


def subject_tfidf_sublinear(spark: SparkSession, data_dir: str,
                            max_features: int = fx.CAPPED_VOCABULARY) -> DataFrame:
    """Capped sublinear TF-IDF weights of subject unigrams in long form."""
    docs, tf = _corpus(spark, data_dir)
    vocab = fx.fit_vocabulary(tf, "row_id", max_features)
    idf = vocab.select("term", fx.smoothed_idf(F.col("doc_count"), docs.count()).alias("idf"))
    return fx.tfidf_long(tf, "row_id", idf, sublinear=True, capped=True)


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

TOKENS_SQL_EXPR = r"regexp_extract_all(lower(coalesce(subject, '')), '[\p{L}\p{N}_]{2,}')"

SUBJECT_TOKENS_SQL = SUBJECT_TABLE_CTE + f"SELECT row_id, {TOKENS_SQL_EXPR} AS tokens FROM subjects"

SUBJECT_TERMS_SQL = SUBJECT_TABLE_CTE + f"""
SELECT row_id, list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS terms
FROM (SELECT row_id, {TOKENS_SQL_EXPR} AS t FROM subjects)
"""

_TF_CTE = SUBJECT_TABLE_CTE + f""",
toks AS (SELECT row_id, {TOKENS_SQL_EXPR} AS t FROM subjects),
tf AS (SELECT row_id, term, count(*) AS tf FROM (SELECT row_id, unnest(t) AS term FROM toks) GROUP BY ALL),
stats AS (SELECT term, sum(tf) AS total_count, count(*) AS doc_count FROM tf GROUP BY term),
ndocs AS (SELECT count(*) AS n FROM subjects)
"""

CAPPED_VOCABULARY_SQL = _TF_CTE + f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, total_count, doc_count
FROM (SELECT * FROM stats ORDER BY total_count DESC, term LIMIT {fx.CAPPED_VOCABULARY})
"""

SUBJECT_IDF_SQL = _TF_CTE + """
SELECT term, doc_count, ln((1 + n) / (1 + doc_count)) + 1 AS idf FROM stats, ndocs
"""

SUBJECT_TFIDF_SQL = _TF_CTE + """,
w AS (SELECT row_id, tf.term, tf * (ln((1 + n) / (1 + doc_count)) + 1) AS w
      FROM tf JOIN stats USING (term), ndocs)
SELECT row_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY row_id)) AS weight FROM w
"""

SUBJECT_TFIDF_SUBLINEAR_SQL = _TF_CTE + f""",
vocab AS (SELECT * FROM stats ORDER BY total_count DESC, term LIMIT {fx.CAPPED_VOCABULARY}),
w AS (SELECT row_id, tf.term, (1 + ln(tf)) * (ln((1 + n) / (1 + doc_count)) + 1) AS w
      FROM tf JOIN vocab USING (term), ndocs)
SELECT row_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY row_id)) AS weight FROM w
"""
