import os
import tempfile
import tracemalloc
import urllib.parse
import zipfile
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T
from regtriage.plans.assessments import assessments_of
from regtriage.plans.fulltext import kept_notices, links_to_refetch
from regtriage.sources import fetch as FE
from regtriage.sources.tables import LINK_RESPONSES_SCHEMA, read_table
from regtriage.sources.workbooks import first_sheet_rows, iter_first_sheet, read_workbooks

_SHEET = ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
          'spreadsheetml/2006/main"><sheetData>'
          '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
          '<row r="2"><c r="A2" t="inlineStr"><is><t> Crédito </t></is></c><c r="C2"><v>45000</v></c></row>'
          '<row r="4"><c r="B4"><v>4966</v></c></row>'
          '</sheetData></worksheet>')
_SHARED = ('<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/'
           '2006/main"><si><t>subject</t></si><si><t>doc_number</t></si><si><t>issued_on</t></si></sst>')
_WORKBOOK = ('<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/'
             'spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/'
             'relationships"><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
_RELS = ('<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/'
         '2006/relationships"><Relationship Id="rId7" Type="x" Target="worksheets/sheet9.xml"/></Relationships>')


def _workbook(path):
    # A made-up workbook with shared strings, an inline string, a date serial and a gap row.
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/worksheets/sheet9.xml", _SHEET)
        z.writestr("xl/sharedStrings.xml", _SHARED)


def test_long_sheets_are_read_row_by_row(tmp_path):
    # A made-up workbook whose sheet is far longer than what may be held of it.
    path = tmp_path / "long.xlsx"
    _workbook(str(path))
    row = '<row r="{0}">' + "".join(f'<c r="{c}{{0}}" t="inlineStr"><is><t>{c} {{0}}</t></is></c>' for c in "ABCDEF") + "</row>"
    with zipfile.ZipFile(path) as z:
        parts = {n: z.read(n) for n in z.namelist()}
    parts["xl/worksheets/sheet9.xml"] = (_SHEET.split("<row")[0] + "".join(row.format(r) for r in range(1, 10_001)) + "</sheetData></worksheet>").encode()
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for name, part in parts.items():
            z.writestr(name, part)
    data, last = path.read_bytes(), None
    del parts
    tracemalloc.start()
    for last in iter_first_sheet(data):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert last == (10_000, [f"{c} 10000" for c in "ABCDEF"])
    assert peak < 4_000_000


def test_workbook_reader(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    _workbook(os.path.join(folder, "a.xlsx"))
    rows = first_sheet_rows(open(os.path.join(folder, "a.xlsx"), "rb").read())
    assert rows[0] == (1, ["subject", "doc_number", "issued_on"])
    schema = T.StructType([T.StructField("subject", T.StringType()), T.StructField("doc_number", T.StringType()),
                           T.StructField("issued_on", T.DateType()), T.StructField("origin", T.StringType())])
    got = read_workbooks(spark, folder, schema).orderBy("sheet_row").collect()
    assert [(r.sheet_row, r.subject, r.doc_number, str(r.issued_on), r.origin) for r in got] == [
        (2, " Crédito ", None, "2023-03-15", None), (4, None, "4966", "None", None)]


def make_transport():
    # Made-up responses: API replies for routed notices, a page per link, one server failure.
    # Built inside a function so that Spark ships it by value to the Python workers.
    http_error = FE.HttpError

    def transport(url, timeout, referer):
        if url.endswith("/500"):
            raise http_error(503, "text/html", b"busy", "Service Unavailable")
        if "/conteudo/app/" in url:
            return 200, "application/json", b'{"conteudo":[]}'
        return 200, "text/html; charset=utf-8", f"<p>{url}</p>".encode()
    return transport


def test_fetch_records_every_attempt(spark):
    reqs = spark.createDataFrame([("link", "https://x.example/1"), ("link", "https://x.example/500"),
                                  ("api", "https://api.example/conteudo/app/normativos/a?p1=A&p2=1")],
                                 "kind string, url string")
    log = {r.url: r for r in FE.fetch(reqs, make_transport(), num_partitions=2).collect()}
    assert log["https://x.example/1"].status == 200 and log["https://x.example/1"].body.startswith(b"<p>")
    assert log["https://x.example/500"].status == 503 and "503" in log["https://x.example/500"].error
    assert all(r.attempt == 1 for r in log.values())


def test_refetch_only_missing_links(spark, sf001):
    work = tempfile.mkdtemp(prefix="fetch-")
    api_log, link_log = os.path.join(work, "api"), os.path.join(work, "link")
    read_table(spark, sf001, "api_responses").write.parquet(api_log)
    read_table(spark, sf001, "link_responses").write.parquet(link_log)
    listed = links_to_refetch(spark, sf001)
    n = listed.count()
    assert n > 0
    before = spark.read.parquet(link_log).count()
    after = FE.refetch_links(spark, assessments_of(spark, sf001), api_log, link_log, make_transport())
    assert after.count() == before + n
    new = after.where(F.col("fetched_at") > F.lit("2026-01-01")).select(F.col("url").alias("link"))
    assert sorted(r.link for r in new.collect()) == sorted(r.link for r in listed.collect())
    assert spark.read.schema(LINK_RESPONSES_SCHEMA).parquet(link_log).count() == before + n


def test_planned_requests(spark, sf001):
    plan = FE.plan_requests_job(spark, sf001).collect()
    kept = kept_notices(assessments_of(spark, sf001)).collect()
    links = {r.url: r for r in plan if r.kind == "link"}
    api = {r.url: r for r in plan if r.kind == "api"}
    assert len(links) + len(api) == len(plan)
    assert {(r.link, r.api_url is not None) for r in kept} == {(r.url, r.fallback) for r in links.values()}
    assert Counter(r.api_url for r in kept if r.api_url) == {url: r.n_notices for url, r in api.items()}
    for url, r in api.items():  # the page names the same type and number as the address, but unencoded
        asked = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query, keep_blank_values=True))
        assert r.referer == f"https://www.bc.example/estabilidadefinanceira/exibenormativo?tipo={asked['p1']}&numero={asked['p2']}"
        assert not r.fallback
    assert all(r.referer is None and r.n_notices == 1 for r in links.values())


def test_requests_name_the_page_they_come_from(spark):
    requests = spark.createDataFrame([("api", "u1", "https://x.example/?tipo=Resolução&numero= 4"), ("link", "u2", None)],
                                     "kind string, url string, referer string")
    log = FE.fetch(requests, lambda url, timeout, referer: (200, referer, b""), num_partitions=1).collect()
    assert {r.url: r.content_type for r in log} == {"u1": "https://x.example/?tipo=Resolução&numero= 4", "u2": None}
    sent = FE.request_headers({"Accept": "*/*"}, "https://x.example/?tipo=Resolução&numero= 4")
    assert sent == {"Accept": "*/*", "Referer": "https://x.example/?tipo=Resolu%C3%A7%C3%A3o&numero=%204"}
