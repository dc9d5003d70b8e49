"""Which assessments concern the same notice, although links are missing, shared or spelt differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regtriage.functions import text as tx
from regtriage.operators.components import connected_components
from regtriage.plans.assessments import assessments_of
from regtriage.sources.store import write_and_reload

# The search page that stands in many rows in place of the notice's own link.
SEARCH_PAGE = "https://normas.bc.example/busca?tipo=todos&ordem=data"


def link_key(link: Column | str, search_page: str = SEARCH_PAGE) -> Column:
    """The link without outer white space and http(s); null if that is empty or the search page."""
    def bare(c: Column) -> Column:
        return F.regexp_replace(tx.py_strip(c), "^https?://", "")

    key = bare(F.col(link) if isinstance(link, str) else link)
    return F.when((key != "") & (key != bare(F.lit(search_page))), key)


def document_key() -> Column:
    """Type, number and date of the notice, whatever the spelling of the first two; null if one is missing."""
    kind = F.lower(tx.py_strip("doc_type"))
    number = F.replace(F.regexp_replace(tx.py_strip("doc_number"), r"\.0\z", ""), F.lit("."), F.lit(""))
    return F.when((kind != "") & (number != "") & F.col("issued_on").isNotNull(), F.to_json(F.struct(kind, number, "issued_on")))


def identify_notices(assessments: DataFrame, search_page: str = SEARCH_PAGE) -> DataFrame:
    """row_id, notice_id, link: one row per assessment.

    Rows that share a link or a document, directly or through other rows, concern the
    same notice.  ``notice_id`` is its lowest row_id, ``link`` that of its lowest
    row_id with a link of its own.  A row with neither is its own notice.
    """
    rows = write_and_reload(assessments.select(
        "row_id", "link",
        # Rows without a key get one of their own, which spreads them over all tasks.
        *(F.coalesce(F.concat(F.lit("key "), key), F.concat(F.lit("row "), "row_id")).alias(name)
          for name, key in (("by_link", link_key("link", search_page)), ("by_document", document_key())))), "notice-keys")

    # The first row of each key stands for it; a row with both keys ties their first rows together.
    first_link = rows.groupBy("by_link").agg(
        F.min("row_id").alias("a"), F.min_by(F.when(F.col("by_link").startswith("key "), F.col("link")), "row_id").alias("own_link"))
    first_document = rows.groupBy("by_document").agg(F.min("row_id").alias("b"))
    tied = write_and_reload(
        rows.select("row_id", "by_link", "by_document").join(first_link, "by_link").join(first_document, "by_document")
        .select("row_id", "a", "b", "own_link"), "notice-ties")
    components = connected_components(tied.select("a", "b"), "notices")
    notice = tied.join(components, tied["a"] == components["node"], "left").select(
        "row_id", F.coalesce("component", "a").alias("notice_id"), "own_link")
    links = notice.where("own_link is not null").groupBy("notice_id").agg(F.min_by("own_link", "row_id").alias("link"))
    return notice.drop("own_link").join(links, "notice_id", "left").select("row_id", "notice_id", "link")


def identify_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notice that each assessment of both workbooks concerns."""
    return identify_notices(assessments_of(spark, data_dir))
