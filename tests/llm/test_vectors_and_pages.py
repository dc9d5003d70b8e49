"""Vector search against brute force, and the round trip of the web archive."""

import base64
import hashlib
import math
import re
import tempfile

import numpy as np

from regtriage.llm import vector_search
from regtriage.llm.vector_search import nearest_vectors, scaled_vectors
from regtriage.llm.web_archive import archive_report, read_archive, warc_bytes, write_archive


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 5)
    draw = np.random.default_rng(1)
    rows = [(k, [float(x) for x in draw.normal(size=6)]) for k in range(1000)]
    rows += [(k, [0.5] * 6) for k in range(1000, 1400)]  # one common vector: ties
    odd = [(2000, None), (2100, [1.0, None]), (2200, [math.nan]), (2300, [math.inf])]
    vectors = scaled_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
    whole = {k: np.floor(np.array(v) * 1024).astype(int) for k, v in rows}
    want = set()
    for q in (k for k in whole if k % 100 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:10]
        want |= {(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_rows_take_one_place(spark):
    draw = np.random.default_rng(6)
    once = spark.createDataFrame([(k, draw.integers(-50, 50, 4).tolist()) for k in range(120)], "vec_id long, vector array<long>")
    want = nearest_vectors(once, once.where("vec_id % 100 = 0")).collect()
    twice = once.unionByName(once).repartition(3)
    assert len(want) == 20 and sorted(nearest_vectors(twice, twice.where("vec_id % 100 = 0")).collect()) == sorted(want)


def test_archive_round_trip(spark):
    html = {1: "<p>é</p>", 2: "<p>x</p>", 3: "<p>é</p>", 4: None, 5: "", 6: "<p>é</p>", -7: "x" * 100_000}
    pages = spark.createDataFrame([(k, f"http://a/{k}\n", h, "clash") for k, h in html.items()], "page_id long, url string, html string, payload string")
    path = tempfile.mkdtemp(prefix="archive-") + "/new"
    write_archive(pages, path)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    records = read_archive(spark, path)
    first = {3: 1, 6: 1, 5: 4}
    for r in archive_report(records).collect():
        payload = (html[r.page_id] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = "revisit" if r.page_id in first else "response"
        assert tuple(r)[1:] == (len(payload), digest, kind, first.get(r.page_id))
    block = {r.page_id: bytes(r.b) for r in records.select("page_id", warc_bytes(records.header, records.payload).alias("b")).collect()}
    assert block[1].endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode()) and b"Content-Length: 0\r\n\r\n\r\n\r\n" in block[3]
    fields = {r.page_id: dict(line.split(": ", 1) for line in r.header.split("\r\n")[1:] if line) for r in records.collect()}
    for page_id, header in fields.items():
        assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length"} <= header.keys()
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", header["WARC-Date"])
        assert ("WARC-Profile" in header) == ("WARC-Refers-To" in header) == (page_id in first)
