"""Assessments of the same notice are found through links and documents, however spelt."""

import datetime as dt

from regtriage.plans.assessments import assessments_of
from regtriage.plans.notices import SEARCH_PAGE, identify_notices, identify_notices_job


def notices(rows):
    """Brute force: each row joins the groups of its keys; the lowest row of a group names it."""
    def bare(link):
        link = (link or "").strip()
        return link[link.startswith("https://") * 8 or link.startswith("http://") * 7:]

    rows = sorted(rows, key=lambda r: r.row_id)
    leader: dict = {}

    def find(x):
        while leader.setdefault(x, x) != x:
            x = leader[x]
        return x

    linked = {r.row_id for r in rows if bare(r.link) not in ("", bare(SEARCH_PAGE))}
    for r in rows:
        number = (r.doc_number or "").strip().removesuffix(".0").replace(".", "")
        keys = [("link", bare(r.link))] if r.row_id in linked else []
        if (r.doc_type or "").strip() and number and r.issued_on:
            keys.append(("document", r.doc_type.strip().lower(), number, r.issued_on))
        for key in keys:
            leader[find(key)] = find(r.row_id)
    lowest: dict = {}
    links: dict = {}
    for r in rows:
        lowest.setdefault(find(r.row_id), r.row_id)
        if r.row_id in linked:
            links.setdefault(find(r.row_id), r.link)
    return {r.row_id: (lowest[find(r.row_id)], links.get(find(r.row_id))) for r in rows}


def test_notices_equal_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {r.row_id: (r.notice_id, r.link) for r in identify_notices_job(spark, folder).collect()}
        assert got == notices(assessments_of(spark, folder).collect())


def test_chains_and_missing_keys(spark):
    day = dt.date(2024, 5, 1)
    rows = [
        (0, " http://a.example/1 ", None, None, None), (1, "https://a.example/1", "Lei", "4.966", day),
        (2, SEARCH_PAGE, " lei ", "4966.0", day), (3, "https://a.example/2", "LEI", " 4966", day), (4, "http://a.example/2", None, "1", day),
        (5, None, "Lei", "4966", None), (6, " ", "Lei", ".0", day), (7, SEARCH_PAGE.replace("https", "http"), "", "", day),
        (8, "https://A.example/1", None, None, None),
    ]
    table = spark.createDataFrame(rows, "row_id long, link string, doc_type string, doc_number string, issued_on date")
    got = {r.row_id: (r.notice_id, r.link) for r in identify_notices(table).collect()}
    assert got == {**{k: (0, " http://a.example/1 ") for k in range(5)}, **{k: (k, None) for k in (5, 6, 7)}, 8: (8, "https://A.example/1")}
    assert identify_notices(table.limit(0)).count() == 0
