"""Full-text table: choose fetched responses, extract their text, resolve one text per notice.

The fetch logs keep every attempt (retries, replays, failures).  Each job
below reads the stored logs, never the network, so a rerun repeats no
request.  Notice text comes from the notice API when the notice is routed
there and the API gave something, else from the notice's own link (an HTML
page or a PDF).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regtriage.functions import extract as ex
from regtriage.functions import text as tx
from regtriage.functions.pdf import PageReader, pdf_pages, pdf_text
from regtriage.plans.assessments import assessments_of, top_per_link
from regtriage.sources.store import write_and_reload
from regtriage.sources.tables import read_table

RESPONSE_COLUMNS = ("kind", "url", "ok", "status", "content_type", "body", "error", "fetched_at", "attempts")


def usable(df: DataFrame) -> F.Column:
    """A response that can carry text: HTTP 200 with a body."""
    return (F.col("status") == 200) & F.col("body").isNotNull()


def choose_responses(log: DataFrame, kind: str, url_col: str = "url", with_attempts: bool = True) -> DataFrame:
    """One response per requested URL: the latest usable attempt, else the latest attempt.

    ``attempts`` counts distinct attempts (a replayed log row counts once);
    it is a narrow aggregate joined on the URL, left out when not wanted.
    The choice is a ``row_number() == 1`` window, which Spark trims to one
    row per URL and map task before shuffling the bodies.
    """
    d = log.withColumnRenamed(url_col, "url").withColumn("ok", F.coalesce(usable(log), F.lit(False)))
    w = Window.partitionBy("url").orderBy(F.col("ok").desc(), F.col("fetched_at").desc())
    chosen = d.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
    if with_attempts:
        attempts = (d.select("url", "fetched_at").dropDuplicates(["url", "fetched_at"])
                    .groupBy("url").agg(F.count(F.lit(1)).alias("attempts")))
        chosen = chosen.join(attempts, "url")
    else:
        chosen = chosen.withColumn("attempts", F.lit(None).cast("long"))
    return chosen.select(F.lit(kind).alias("kind"), *RESPONSE_COLUMNS[1:])


def chosen_api(spark: SparkSession, data_dir: str, with_attempts: bool = False) -> DataFrame:
    return choose_responses(read_table(spark, data_dir, "api_responses"), "api", "request_url", with_attempts)


def chosen_links(spark: SparkSession, data_dir: str, with_attempts: bool = False) -> DataFrame:
    return choose_responses(read_table(spark, data_dir, "link_responses"), "link", "url", with_attempts)


def api_html(chosen_api_df: DataFrame) -> DataFrame:
    """HTML fragment of each usable notice-API reply (null when the reply has none)."""
    return chosen_api_df.where("ok").select("url", ex.api_payload_html("body").alias("html"))


def api_texts(chosen_api_df: DataFrame) -> DataFrame:
    """Text of each notice-API fragment."""
    return api_html(chosen_api_df).where(F.col("html").isNotNull()).select(
        "url", ex.fragment_text("html").alias("text"))


def link_kinds(chosen_links_df: DataFrame) -> DataFrame:
    """Whether each usable link response is a PDF or an HTML page."""
    return chosen_links_df.where("ok").select("url", "content_type", "body",
                                              ex.content_kind("content_type", "url").alias("kind"))


def page_texts(chosen_links_df: DataFrame) -> DataFrame:
    """Visible text of each usable HTML link response."""
    pages = link_kinds(chosen_links_df).where(F.col("kind") == "html")
    return pages.select("url", ex.page_text(ex.decode_body("body", "content_type")).alias("text"))


def pdf_texts(chosen_links_df: DataFrame, page_reader: PageReader) -> DataFrame:
    """Text of each usable PDF link response, page by page with ``page_reader``.

    Only the PDF rows, and only their bodies, cross into Python.
    """
    pdfs = link_kinds(chosen_links_df).where(F.col("kind") == "pdf").select("url", "body")
    pages = pdfs.select("url", pdf_pages("body", page_reader).alias("pages"))
    return pages.select("url", "pages", pdf_text("pages").alias("text"))


def link_texts(chosen_links_df: DataFrame, page_reader: PageReader | None) -> DataFrame:
    """Text per usable link response: HTML pages, plus PDFs when a reader is given.

    One pass over the chosen responses: only PDF bodies are handed to the
    Python page reader (HTML rows pass a null), HTML stays in the JVM.
    """
    kinds = link_kinds(chosen_links_df)
    is_pdf = F.col("kind") == "pdf"
    html = F.when(~is_pdf, ex.page_text(ex.decode_body("body", "content_type")))
    if page_reader is None:
        return kinds.where(~is_pdf).select("url", html.alias("text"))
    pages = kinds.select("url", "kind", "content_type", "body",
                         pdf_pages(F.when(is_pdf, F.col("body")), page_reader).alias("pages"))
    return pages.select("url", F.when(is_pdf, pdf_text("pages")).otherwise(html).alias("text"))


def kept_notices(assessments: DataFrame, base_url: str = tx.DEFAULT_API_BASE) -> DataFrame:
    """Best-rated assessment per link with its notice API URL (null when not routed)."""
    top = top_per_link(assessments)
    return top.withColumn("api_url", tx.route_request("doc_type", "doc_number", "origin", base_url))


def with_api_text(kept: DataFrame, api_text: DataFrame) -> DataFrame:
    """Add ``api_text``, the text that the notice API gave for the notice's ``api_url``."""
    a = api_text.select(F.col("url").alias("_api_url"), F.col("text").alias("api_text"))
    # Notices without an API address match nothing; a key of their own spreads them over all tasks.
    key = F.coalesce(kept["api_url"], F.concat(F.lit("none "), kept["link"]))
    return kept.join(a, key == a["_api_url"], "left").drop("_api_url")


def resolve_text(kept: DataFrame, api_text: DataFrame, link_text: DataFrame) -> DataFrame:
    """Prefer the API text; fall back to the link's text when the API gave null or ''."""
    lk = link_text.select(F.col("url").alias("_link_url"), F.col("text").alias("link_text"))
    j = with_api_text(kept, api_text).join(lk, F.col("link") == lk["_link_url"], "left")
    use_api = F.col("api_text").isNotNull() & (F.col("api_text") != "")
    return j.withColumns({
        "text": F.when(use_api, F.col("api_text")).otherwise(F.col("link_text")),
        "text_source": F.when(use_api, F.lit("api")).when(F.col("link_text").isNotNull(), F.lit("link")),
    }).drop("_link_url")


def fulltext_table(assessments: DataFrame, chosen_api_df: DataFrame, chosen_links_df: DataFrame,
                   page_reader: PageReader | None) -> DataFrame:
    """One row per kept notice link whose text could be obtained, with its labels.

    Without a ``page_reader`` (None), notices that are PDF files have no text.
    """
    kept = kept_notices(assessments)
    resolved = resolve_text(kept, api_texts(chosen_api_df), link_texts(chosen_links_df, page_reader))
    return resolved.where(F.length("text") > 0).select(
        "link", "text", tx.applicable_flag("applicable").alias("applicable"), "relevance")


def refetch_candidates(assessments: DataFrame, chosen_api_df: DataFrame, link_log: DataFrame) -> DataFrame:
    """Kept links that still lack text: no API text and no usable link response.

    ``attempts`` counts distinct recorded attempts at the link; ``last_error``
    is the error of its latest attempt.
    """
    resolved = with_api_text(kept_notices(assessments), api_texts(chosen_api_df))
    no_api = resolved.where(F.col("api_text").isNull() | (F.col("api_text") == "")).select("link")
    got = link_log.where(usable(link_log)).select(F.col("url").alias("link")).distinct()
    missing = no_api.join(got, "link", "left_anti")
    tried = (link_log.select(F.col("url").alias("link"), "fetched_at", "error")
             .dropDuplicates(["link", "fetched_at"])
             .groupBy("link").agg(F.count(F.lit(1)).alias("attempts"),
                                  F.max_by("error", "fetched_at").alias("last_error")))
    out = missing.join(tried, "link", "left")
    return out.select("link", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_error",
                      F.coalesce(F.col("attempts") == 0, F.lit(True)).alias("never_fetched"))


def failure_summary(chosen: DataFrame) -> DataFrame:
    """Number of URLs per log, host and outcome (ok, http_<status> or no_response)."""
    outcome = (F.when(F.col("ok"), F.lit("ok"))
               .when(F.col("status").isNotNull(), F.concat(F.lit("http_"), F.col("status").cast("string")))
               .otherwise(F.lit("no_response")))
    return (chosen.select("kind", ex.host_of("url").alias("host"), outcome.alias("outcome"))
            .groupBy("kind", "host", "outcome").agg(F.count(F.lit(1)).alias("n_urls")))


# ---------------------------------------------------------------------------
# Jobs over the stored tables.


def chosen_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen response per URL of both fetch logs, with attempt counts."""
    return chosen_api(spark, data_dir, True).unionByName(chosen_links(spark, data_dir, True))


def api_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_html(chosen_api(spark, data_dir))


def link_content_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_kinds(chosen_links(spark, data_dir)).select("url", "kind")


def html_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_texts(chosen_links(spark, data_dir))


def api_fragment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_texts(chosen_api(spark, data_dir))


def pdf_page_texts(spark: SparkSession, data_dir: str, page_reader: PageReader) -> DataFrame:
    """PDF notices with their page texts and joined text."""
    return pdf_texts(chosen_links(spark, data_dir), page_reader)


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_summary(chosen_api(spark, data_dir).unionByName(chosen_links(spark, data_dir)))


def resolved_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept notice link: API URL, where its text came from, and the text (HTML links only)."""
    kept = kept_notices(assessments_of(spark, data_dir))
    chosen_l = chosen_links(spark, data_dir)
    out = resolve_text(kept, api_texts(chosen_api(spark, data_dir)), page_texts(chosen_l))
    return out.select("link", "api_url", F.col("text_source").alias("source"), "text")


def fulltexts_of(spark: SparkSession, data_dir: str, page_reader: PageReader | None) -> DataFrame:
    """The full-text table, computed lazily from the stored tables and logs."""
    return fulltext_table(assessments_of(spark, data_dir), chosen_api(spark, data_dir),
                          chosen_links(spark, data_dir), page_reader)


def fulltext_table_job(spark: SparkSession, data_dir: str, page_reader: PageReader | None, path: str | None = None) -> DataFrame:
    """Build the full-text table from the stored logs, write it to ``path`` (by default a new folder) and return it."""
    return write_and_reload(fulltexts_of(spark, data_dir, page_reader), "fulltexts", path)


def links_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept notice links still lacking text after the recorded fetch runs."""
    return refetch_candidates(assessments_of(spark, data_dir), chosen_api(spark, data_dir),
                              read_table(spark, data_dir, "link_responses"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the stored logs registered as views.

CHOSEN_RESPONSES_CTE = """
WITH logs AS (
  SELECT 'api' AS kind, request_url AS url, status, content_type, body, error, fetched_at FROM api_responses
  UNION ALL
  SELECT 'link', url, status, content_type, body, error, fetched_at FROM link_responses
),
d AS (SELECT DISTINCT ON (kind, url, fetched_at) * FROM logs),
c AS (SELECT *, coalesce(status = 200 AND body IS NOT NULL, false) AS ok,
             count(*) OVER (PARTITION BY kind, url) AS attempts FROM d),
chosen AS (
  SELECT kind, url, ok, status, content_type, body, error, fetched_at, attempts FROM c
  QUALIFY row_number() OVER (PARTITION BY kind, url ORDER BY ok DESC, fetched_at DESC) = 1
)
"""

CHOSEN_RESPONSES_SQL = CHOSEN_RESPONSES_CTE + "SELECT * FROM chosen"

API_PAYLOADS_SQL = CHOSEN_RESPONSES_CTE + """
SELECT url, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s, '$.conteudo[0].Texto') = 'VARCHAR'
                 THEN json_extract_string(s, '$.conteudo[0].Texto') END AS html
FROM (SELECT url, try(decode(body)) AS s FROM chosen WHERE kind = 'api' AND ok)
"""

LINK_CONTENT_KINDS_SQL = CHOSEN_RESPONSES_CTE + """
SELECT url, CASE WHEN coalesce(contains(lower(content_type), 'pdf'), false)
                   OR coalesce(ends_with(lower(url), '.pdf'), false) THEN 'pdf' ELSE 'html' END AS kind
FROM chosen WHERE kind = 'link' AND ok
"""

FETCH_OUTCOMES_SQL = CHOSEN_RESPONSES_CTE + """
SELECT kind, lower(regexp_extract(url, '://([^/?:]*)', 1)) AS host,
       CASE WHEN ok THEN 'ok' WHEN status IS NOT NULL THEN 'http_' || status ELSE 'no_response' END AS outcome,
       count(*) AS n_urls
FROM chosen GROUP BY ALL
"""
