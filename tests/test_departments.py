"""Laws of the department model, and suggestions by its saved bundle."""

import math

import pytest
from pyspark.sql import functions as F

from regtriage.functions.text import clean_subject
from regtriage.plans.departments import suggest_departments, train_department_model
from regtriage.plans.features import stored_subjects
from regtriage.sources.tables import read_table


def test_department_model_and_suggestions(spark, sf001, tmp_path):
    path = str(tmp_path / "bundle")
    report = train_department_model(spark, sf001, path).collect()
    rows = stored_subjects(spark, sf001).where("subject is not null")
    sizes = {r.a: r["count"] for r in rows.select(F.explode("areas").alias("a")).groupBy("a").count().collect()}
    assert {r.department: r.n_notices for r in report} == sizes and len(report) == len(sizes) > 1
    n_test = math.ceil(rows.count() * 3 / 10)
    for r in report:
        assert r.support <= min(n_test, r.n_notices) and 0 <= r.threshold <= 1
        assert r.f1 >= 2 * r.support / (n_test + r.support) - 1e-9  # what giving it to every notice would reach
        if r.precision + r.recall:
            assert r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall))
    every = [2 * r.support / (n_test + r.support) for r in report]
    assert sum(r.f1 for r in report) > sum(every)

    found = suggest_departments(spark, sf001, path).collect()
    thresholds = {r.department: r.threshold for r in report}
    assert found and all(r.score >= r.threshold == thresholds[r.department] for r in found)
    assert len({(r.request_id, r.department) for r in found}) == len(found)
    texts = {r.request_id: r.t for r in read_table(spark, sf001, "scoring_requests").select("request_id", clean_subject("text").alias("t")).collect()}
    by_text: dict = {}
    for r in found:
        assert texts[r.request_id]
        assert by_text.setdefault((texts[r.request_id], r.department), r.score) == r.score
    with pytest.raises(Exception):
        suggest_departments(spark, sf001, str(tmp_path / "none"))
