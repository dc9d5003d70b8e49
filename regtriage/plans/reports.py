"""Operational reports over the assessment tables and fetch logs.

* ``assessment_conflicts``: notices assessed in both workbooks whose
  normalised relevance or applicability disagree, to review before training.
* ``department_workload``: kept notices per department and relevance class.
* ``fetch_retry_report``: per requested URL, how its attempts went, to size
  retry budgets and timeouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtriage.functions import text as tx
from regtriage.plans.assessments import SUBJECT_TABLE_CTE, UNIFIED_ASSESSMENTS_SQL, _strip_sql, assessments_of
from regtriage.plans.features import stored_subjects
from regtriage.sources.tables import read_table


def conflicts(assessments: DataFrame) -> DataFrame:
    """Links with rows from both workbooks and more than one relevance or applicability value."""
    per = assessments.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.count(F.when(F.col("source") == "a", 1)).alias("n_rows_a"),
        F.count(F.when(F.col("source") == "b", 1)).alias("n_rows_b"),
        F.array_sort(F.collect_set("relevance")).alias("relevances"),
        F.array_sort(F.collect_set(tx.applicable_flag("applicable"))).alias("applicable_flags"))
    return per.where((F.col("n_rows_a") > 0) & (F.col("n_rows_b") > 0) & (
        (F.size("relevances") > 1) | (F.size("applicable_flags") > 1)))


def assessment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices assessed in both workbooks with disagreeing relevance or applicability."""
    return conflicts(assessments_of(spark, data_dir)).select(
        "link", "n_rows_a", "n_rows_b", "relevances", "applicable_flags")


def department_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept notices per department and relevance class (a notice counts once per department)."""
    s = stored_subjects(spark, data_dir)
    return (s.select(F.explode("areas").alias("area"), "relevance")
            .groupBy("area", "relevance").agg(F.count(F.lit(1)).alias("n_notices")))


def _outcome():
    usable = (F.col("status") == 200) & F.col("body").isNotNull()
    return (F.when(usable, F.lit("ok"))
            .when(F.col("status").isNotNull(), F.concat(F.lit("http_"), F.col("status").cast("string")))
            .otherwise(F.lit("no_response")))


def retry_report(log: DataFrame, kind: str, url_col: str) -> DataFrame:
    """Per URL: distinct attempts, first and last outcome, and seconds from first attempt to first success."""
    d = (log.select(F.col(url_col).alias("url"), "fetched_at", _outcome().alias("outcome"))
         .dropDuplicates(["url", "fetched_at"]))
    first_ok = F.min(F.when(F.col("outcome") == "ok", F.col("fetched_at")))
    g = d.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by("outcome", "fetched_at").alias("first_outcome"),
        F.max_by("outcome", "fetched_at").alias("last_outcome"),
        (F.unix_micros(first_ok) - F.unix_micros(F.min("fetched_at"))).alias("_us"))
    return g.select(F.lit(kind).alias("kind"), "url", "attempts", "first_outcome", "last_outcome",
                    (F.col("_us") / 1e6).alias("seconds_to_success"))


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt history per requested URL of both fetch logs."""
    return (retry_report(read_table(spark, data_dir, "api_responses"), "api", "request_url")
            .unionByName(retry_report(read_table(spark, data_dir, "link_responses"), "link", "url")))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

ASSESSMENT_CONFLICTS_SQL = f"""
WITH ua AS ({UNIFIED_ASSESSMENTS_SQL}),
per AS (
  SELECT link, count(*) FILTER (WHERE source = 'a') AS n_rows_a, count(*) FILTER (WHERE source = 'b') AS n_rows_b,
         coalesce(list_sort(list_distinct(list(relevance) FILTER (WHERE relevance IS NOT NULL))), []::VARCHAR[])
           AS relevances,
         list_sort(list_distinct(list(coalesce(lower({_strip_sql('applicable')}) = 'sim', false))))
           AS applicable_flags
  FROM ua WHERE link IS NOT NULL GROUP BY link)
SELECT * FROM per WHERE n_rows_a > 0 AND n_rows_b > 0 AND (len(relevances) > 1 OR len(applicable_flags) > 1)
"""

DEPARTMENT_WORKLOAD_SQL = SUBJECT_TABLE_CTE + """
SELECT area, relevance, count(*) AS n_notices FROM (SELECT unnest(areas) AS area, relevance FROM subjects)
GROUP BY ALL
"""

_RETRY_SQL = """
SELECT '{kind}' AS kind, url, count(*) AS attempts, arg_min(outcome, fetched_at) AS first_outcome,
       arg_max(outcome, fetched_at) AS last_outcome,
       (epoch_us(min(fetched_at) FILTER (WHERE outcome = 'ok')) - epoch_us(min(fetched_at))) / 1e6
         AS seconds_to_success
FROM (SELECT DISTINCT ON (url, fetched_at) url, fetched_at,
             CASE WHEN status = 200 AND body IS NOT NULL THEN 'ok'
                  WHEN status IS NOT NULL THEN 'http_' || status ELSE 'no_response' END AS outcome
      FROM (SELECT {url_col} AS url, * EXCLUDE ({url_col}) FROM {table}))
GROUP BY url
"""

FETCH_RETRY_REPORT_SQL = (_RETRY_SQL.format(kind="api", url_col="request_url", table="api_responses")
                          + " UNION ALL "
                          + _RETRY_SQL.format(kind="link", url_col="url", table="link_responses"))
