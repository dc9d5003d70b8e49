"""Fetch notices over HTTP as a Spark job, recording every attempt in a response log.

The request table is repartitioned by URL and each task calls the transport
for its URLs in turn, so the number of partitions bounds the concurrency
against the remote servers.  Responses (status, type, raw bytes, error) are
written to the log before anything parses them: a rerun of a later stage
never repeats a request, and a task retried by Spark at worst repeats a GET.
"""

from __future__ import annotations

import datetime as dt
import string
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regtriage.functions import text as tx
from regtriage.plans.assessments import assessments_of
from regtriage.plans.fulltext import kept_notices, refetch_candidates, choose_responses
from regtriage.sources.tables import LINK_RESPONSES_SCHEMA, stored_files
from regtriage.workers import ship_package

# A transport takes (url, timeout seconds, page that the request comes from or
# None) and returns (status, content type, body bytes); it raises on a failed attempt.
Transport = Callable[[str, float], tuple]

FETCH_TIMEOUT = 20.0
# Request headers; callers with other needs pass their own to ``http_transport``.
LINK_HEADERS = {"User-Agent": "regtriage/1.0"}
API_HEADERS = {**LINK_HEADERS, "Accept": "application/json, text/plain, */*"}
# Responses that a task holds before it hands them on.
HELD_RESPONSES = 16

LOG_SCHEMA = T.StructType([T.StructField("kind", T.StringType()), *LINK_RESPONSES_SCHEMA.fields])


class HttpError(Exception):
    """A response with an error status; it still carries the response."""

    def __init__(self, status, content_type, body, reason):
        super().__init__(f"HTTPError: {status} {reason}")
        self.status, self.content_type, self.body = status, content_type, body


def request_headers(headers: dict, referer: str | None) -> dict:
    """The headers with the Referer, if any, in characters that a header may hold."""
    return {**headers, "Referer": urllib.parse.quote(referer, safe=string.punctuation)} if referer else headers


def http_transport(headers: dict | None = None) -> Transport:
    """GET with ``urllib``; error statuses raise ``HttpError`` with the response kept."""
    hdrs = dict(headers or LINK_HEADERS)

    def get(url: str, timeout: float, referer: str | None):
        req = urllib.request.Request(url, headers=request_headers(hdrs, referer))
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.headers.get("Content-Type"), resp.read()
        except urllib.error.HTTPError as e:
            raise HttpError(e.code, e.headers.get("Content-Type") if e.headers else None, e.read(), e.reason) from e
    return get


def fetch(requests: DataFrame, transport: Transport, timeout: float = FETCH_TIMEOUT,
          num_partitions: int | None = None, attempt_col: str | None = None) -> DataFrame:
    """One log row per requested ``(kind, url)``: status, content type, body, error, time, attempt.

    Requests with a column ``referer`` are sent as coming from that page.
    """
    ship_package(requests.sparkSession)
    n = num_partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = ["kind", "url"] + ([attempt_col] if attempt_col else []) + (["referer"] if "referer" in requests.columns else [])
    reqs = requests.select(*cols).repartition(n, "url")

    def run(batches):
        for pdf in (b.iloc[k:k + HELD_RESPONSES] for b in batches for k in range(0, len(b), HELD_RESPONSES)):
            out = []
            for rec in pdf.to_dict("records"):
                status = ctype = body = err = None
                try:
                    status, ctype, body = transport(rec["url"], timeout, rec.get("referer"))
                except HttpError as e:
                    status, ctype, body, err = e.status, e.content_type, e.body, str(e)
                except Exception as e:
                    err = f"{type(e).__name__}: {e}"
                out.append({"kind": rec["kind"], "url": rec["url"], "status": status, "content_type": ctype,
                            "body": body, "error": err,
                            "fetched_at": dt.datetime.now(dt.timezone.utc),
                            "attempt": int(rec[attempt_col]) if attempt_col else 1})
            yield pd.DataFrame(out, columns=LOG_SCHEMA.fieldNames())

    return reqs.mapInPandas(run, LOG_SCHEMA)


def plan_requests(assessments: DataFrame, base_url: str = tx.DEFAULT_API_BASE, page: str = tx.DEFAULT_NOTICE_PAGE) -> DataFrame:
    """kind, url, referer, fallback, n_notices: every request that a full fetch of the kept notices may need.

    'api' requests come first and name the notice's own page as referer.  The 'link'
    of a notice with an API address is a ``fallback``, requested only if the API gives no text.
    """
    kept = kept_notices(assessments, base_url).select("link", "api_url", tx.notice_page("doc_type", "doc_number", page).alias("page"))
    api = kept.where("api_url is not null").groupBy("api_url").agg(F.min("page").alias("referer"), F.count("*").alias("n_notices"))
    api = api.select(F.lit("api").alias("kind"), F.col("api_url").alias("url"), "referer", F.lit(False).alias("fallback"), "n_notices")
    links = kept.select(F.lit("link").alias("kind"), F.col("link").alias("url"), F.lit(None).cast("string").alias("referer"),
                        F.col("api_url").isNotNull().alias("fallback"), F.lit(1).cast("long").alias("n_notices"))
    return api.unionByName(links)


def plan_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests that fetching all notices of both workbooks may need."""
    return plan_requests(assessments_of(spark, data_dir))


def append_log(log: DataFrame, path: str, kind: str) -> None:
    """Append attempts of one kind to a stored response log."""
    url_col = "request_url" if kind == "api" else "url"
    log.where(F.col("kind") == kind).select(F.col("url").alias(url_col), "status", "content_type", "body",
                                            "error", "fetched_at", "attempt").write.mode("append").parquet(path)


def fetch_notice_texts(spark: SparkSession, assessments: DataFrame, api_log: str, link_log: str,
                       api_transport: Transport | None = None, link_transport: Transport | None = None,
                       timeout: float = FETCH_TIMEOUT) -> None:
    """Fetch the API for routed notices, then the links of notices still lacking text.

    Both logs are appended to; the link step reads the stored API log, so the
    API is never asked twice for the same run.
    """
    api_transport = api_transport or http_transport(API_HEADERS)
    link_transport = link_transport or http_transport(LINK_HEADERS)
    append_log(fetch(plan_requests(assessments).where("kind = 'api'"), api_transport, timeout), api_log, "api")
    refetch_links(spark, assessments, api_log, link_log, link_transport, timeout)


def refetch_links(spark: SparkSession, assessments: DataFrame, api_log: str, link_log: str,
                  transport: Transport, timeout: float = FETCH_TIMEOUT) -> DataFrame:
    """Fetch only the kept links that still lack text; append the attempts to the link log."""
    from regtriage.sources.tables import API_RESPONSES_SCHEMA
    api = choose_responses(spark.read.schema(API_RESPONSES_SCHEMA).parquet(api_log), "api", "request_url",
                           with_attempts=False)
    # Only a log that does not exist yet counts as empty; one that cannot be read is an error.
    links = (spark.read.schema(LINK_RESPONSES_SCHEMA).parquet(link_log) if stored_files(spark, link_log)
             else spark.createDataFrame([], LINK_RESPONSES_SCHEMA))
    todo = refetch_candidates(assessments, api, links).select(
        F.lit("link").alias("kind"), F.col("link").alias("url"), (F.col("attempts") + 1).alias("attempt"))
    attempts = fetch(todo, transport, timeout, attempt_col="attempt")
    append_log(attempts, link_log, "link")
    return spark.read.schema(LINK_RESPONSES_SCHEMA).parquet(link_log)
