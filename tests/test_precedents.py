"""Similar notices against a comparison of every request with every notice."""

import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from regtriage.functions.text import clean_subject
from regtriage.operators import similarity
from regtriage.operators.similarity import most_similar
from regtriage.plans.features import stored_subjects
from regtriage.plans.precedents import answers_job, precedents_job
from regtriage.sources.store import shared_dir
from regtriage.sources.tables import read_table


@pytest.mark.parametrize("block", [1_000_000, 90])
def test_search_equals_all_comparisons(spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "QUERY_BLOCK", block, raising=False)
    monkeypatch.setattr(similarity, "ROW_BLOCK", 2 * block, raising=False)
    draw = random.Random(8)
    terms = [f"t{k}" for k in range(60)]

    def table(n):  # a few terms are in nearly every row
        return {i: {t: draw.uniform(0.1, 1) for t in {*draw.choices(terms[:3], k=2), *draw.choices(terms, k=draw.randrange(6))}} for i in range(n)}

    queries, rows = table(80), table(400)
    frames = [spark.createDataFrame([(i, t, w) for i, ws in side.items() for t, w in ws.items()], f"{name} long, term string, weight double")
              for side, name in ((queries, "query"), (rows, "row"))]
    want = set()
    for q, own in queries.items():
        scores = sorted((-sum(w * row.get(t, 0) for t, w in own.items()), i) for i, row in rows.items())
        want |= {(q, i, round(-s, 9), rank) for rank, (s, i) in enumerate(scores[:4], 1) if s < 0}
    found = {(r.query, r.row, round(r.similarity, 9), r["rank"]) for r in most_similar(*frames, 4).collect()}
    assert found == want
    assert most_similar(frames[0], frames[1].limit(0), 4).count() == 0


def test_search_does_not_store_all_pairs(spark):
    def stored():
        return sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*.parquet"))

    before = stored()
    queries = spark.range(1200).selectExpr("id AS query", "explode(array('de', 'para')) AS term", "sqrt(0.5D) AS weight")
    found = most_similar(queries, queries.withColumnRenamed("query", "row"), 3).collect()
    assert sorted((r.query, r.row) for r in found) == [(q, row) for q in range(1200) for row in range(3)]
    assert stored() - before < 300_000


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_precedents_equal_all_comparisons(spark, request, which):
    data_dir = request.getfixturevalue(which)

    def tokens(text):
        return re.findall(r"[^\W]{2,}", (text or "").lower())

    notices = stored_subjects(spark, data_dir).collect()
    counts = Counter(t for r in notices for t in set(tokens(r.subject)))

    def vector(text):
        own = {t: n * (math.log((1 + len(notices)) / (1 + counts[t])) + 1) for t, n in Counter(tokens(text)).items() if t in counts}
        norm = math.sqrt(sum(w * w for w in own.values()))
        return {t: w / norm for t, w in own.items()}

    postings = defaultdict(list)
    for r in notices:
        for t, w in vector(r.subject).items():
            postings[t].append((r.link, w))
    texts = {r.request_id: r.text for r in read_table(spark, data_dir, "scoring_requests").collect() if (r.text or "").strip(" ")}
    found = defaultdict(dict)
    for r in precedents_job(spark, data_dir).collect():
        found[r.request_id][r["rank"]] = r
    assert found.keys() <= texts.keys() and len(found) > 20
    for request_id, text in texts.items():
        scores = defaultdict(float)
        for t, w in vector(text).items():
            for link, other in postings[t]:
                scores[link] += w * other
        best = sorted(scores.values(), reverse=True)[:5]
        got = found[request_id]
        assert sorted(got) == list(range(1, len(best) + 1)) and len({r.link for r in got.values()}) == len(best)
        for rank, similarity in enumerate(best, 1):
            assert got[rank].similarity == pytest.approx(similarity, abs=1e-6)
            assert scores[got[rank].link] == pytest.approx(similarity, abs=1e-6)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_answers_of_equal_subjects(spark, request, which):
    data_dir = request.getfixturevalue(which)
    same = defaultdict(list)
    for r in stored_subjects(spark, data_dir).collect():
        if r.subject:
            same[r.subject.lower()].append(r)
    order = ["0", "Baixa", "Média", "Alta"]
    want = {}
    for r in read_table(spark, data_dir, "scoring_requests").withColumn("clean", clean_subject("text")).collect():
        if (r.text or "").strip():
            rows = same[r.clean.lower()]
            highest = max((order.index(x.relevance) for x in rows if x.relevance in order), default=None)
            labels = [x.applicable for x in rows]
            want[r.request_id] = (len(rows), labels.count("Sim"), labels.count("Não"), None if highest is None else order[highest])
    assert {r.request_id: tuple(r)[1:] for r in answers_job(spark, data_dir).collect()} == want
    assert which == "odd" or any(n for n, *_ in want.values())
