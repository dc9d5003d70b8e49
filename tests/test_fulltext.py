import html
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F
from regtriage.plans import fulltext as FT
from tests.compare import assert_same

CASES = [
    (FT.chosen_responses, FT.CHOSEN_RESPONSES_SQL),
    (FT.api_payloads, FT.API_PAYLOADS_SQL),
    (FT.link_content_kinds, FT.LINK_CONTENT_KINDS_SQL),
    (FT.fetch_outcomes, FT.FETCH_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


class _Visible(HTMLParser):
    """Brute-force text extraction with the standard library parser."""

    def __init__(self, skip=("script", "style", "noscript"), strip_nodes=False):
        super().__init__(convert_charrefs=True)
        self.skip, self.depth, self.parts, self.strip_nodes = skip, 0, [], strip_nodes

    def handle_starttag(self, tag, attrs):
        if tag in self.skip:
            self.depth += 1

    def handle_endtag(self, tag):
        if tag in self.skip and self.depth:
            self.depth -= 1

    def handle_data(self, data):
        if not self.depth:
            self.parts.append(data.strip() if self.strip_nodes else data)


def brute_page_text(page: str) -> str:
    p = _Visible()
    p.feed(page)
    p.close()
    return " ".join(" ".join(p.parts).split())


def brute_fragment_text(fragment: str) -> str:
    p = _Visible(skip=(), strip_nodes=True)
    p.feed(fragment)
    p.close()
    return " ".join(x for x in p.parts if x)


def test_fulltext_table_rules(spark, sf001):
    full = FT.fulltexts_of(spark, sf001, None)
    resolved = FT.resolved_texts(spark, sf001)
    n = full.count()
    assert n > 0
    assert full.where(F.length("text") == 0).count() == 0
    assert full.select("link").distinct().count() == n
    # every link with an API or HTML text is in the full-text table with that text
    with_text = resolved.where(F.length("text") > 0).select("link", F.col("text").alias("t"))
    j = with_text.join(full, "link", "left")
    assert j.where(F.col("text").isNull() | (F.col("text") != F.col("t"))).count() == 0


def test_refetch_list_has_no_text(spark, sf001):
    listed = FT.links_to_refetch(spark, sf001)
    full = FT.fulltexts_of(spark, sf001, None)
    without_pdfs = FT.resolved_texts(spark, sf001).where(F.length("text") > 0)
    assert listed.count() > 0 and full.count() > 0
    assert listed.join(without_pdfs, "link", "left_semi").count() == 0
    assert listed.where(F.col("never_fetched") != (F.col("attempts") == 0)).count() == 0
    assert listed.select("link").distinct().count() == listed.count()


def test_pdf_text_from_the_readers_pages(spark):
    # Made-up files of a reader that knows pages by line; one of them it cannot read.
    def lines(data: bytes) -> list:
        if data == b"broken":
            raise ValueError("not a file of lines")
        return [line or None for line in data.decode().split("\n")]

    rows = [("u1", "a  b\n\nc"), ("u2", "broken"), ("u3", "")]
    chosen = spark.createDataFrame([("link", u, True, "application/pdf", bytearray(b.encode())) for u, b in rows],
                                   "kind string, url string, ok boolean, content_type string, body binary")
    assert {r.url: r.text for r in FT.pdf_texts(chosen, lines).collect()} == {"u1": "a b c", "u2": None, "u3": ""}
    assert {r.url: r.text for r in FT.link_texts(chosen, lines).collect()} == {"u1": "a b c", "u2": None, "u3": ""}
    assert FT.link_texts(chosen, None).count() == 0
