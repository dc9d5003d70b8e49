import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regtriage.operators import ranking
from regtriage.operators import sampling as sm
from regtriage.plans import splits as S
from tests.compare import assert_same

CASES = [
    (S.relevance_class_weights, S.RELEVANCE_CLASS_WEIGHTS_SQL),
    (S.applicability_class_weights, S.APPLICABILITY_CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_quota_example(spark):
    counts = spark.createDataFrame([("a", 10), ("b", 6), ("c", 4)], "label string, n long")
    got = {r.label: r.quota for r in sm.split_quotas(counts, "label", Decimal("0.3")).collect()}
    assert got == {"a": 3, "b": 2, "c": 1}


def test_weights_example(spark):
    counts = spark.createDataFrame([("a", 10), ("b", 6), ("c", 4)], "label string, n long")
    inv = {r.label: r.weight for r in sm.inverse_frequency_weights(counts, "label", ["a", "b", "c"]).collect()}
    assert [round(inv[k], 6) for k in "abc"] == [0.581191, 0.968007, 1.450803]
    bal = {r.label: r.weight for r in sm.balanced_weights(counts, "label").collect()}
    assert [round(bal[k], 6) for k in "abc"] == [0.666667, 1.111111, 1.666667]


def _labelled(spark, n=1000):
    # Made-up labelled rows: one class holds most rows, as a hot group would.
    rows = [(i, "big" if i % 10 < 7 else ("mid" if i % 10 < 9 else "small")) for i in range(n)]
    return spark.createDataFrame(rows, "row_id long, label string")


def test_split_exact_and_partition_independent(spark):
    df = _labelled(spark)
    one = {r.row_id: r.split for r in sm.stratified_split(df.repartition(1), "label", "row_id").collect()}
    many = {r.row_id: r.split for r in sm.stratified_split(df.repartition(17), "label", "row_id").collect()}
    assert one == many and len(one) == 1000
    test = [i for i, s in one.items() if s == "test"]
    assert len(test) == math.ceil(0.3 * 1000)
    per = {}
    for i in test:
        lab = "big" if i % 10 < 7 else ("mid" if i % 10 < 9 else "small")
        per[lab] = per.get(lab, 0) + 1
    assert per == {"big": 210, "mid": 60, "small": 30}


def test_three_way_split_sizes(spark):
    df = _labelled(spark, 997)
    out = sm.three_way_split(df, "label", "row_id")
    counts = {(r.label, r.split): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert sum(counts.values()) == 997
    for lab in ("big", "mid", "small"):
        held = counts.get((lab, "validation"), 0) + counts.get((lab, "test"), 0)
        assert held > 0
    assert out.select("row_id").distinct().count() == 997


def test_oversample_and_permutation(spark):
    df = _labelled(spark, 200)
    over = sm.oversample(df, "label", "row_id").cache()
    sizes = {r.label: r["count"] for r in over.groupBy("label").count().collect()}
    assert set(sizes.values()) == {140}
    src = {r.row_id: r.label for r in df.collect()}
    assert all(src[r.row_id] == r.label for r in over.collect())
    draws = over.groupBy("label").agg(F.min("draw"), F.max("draw"), F.countDistinct("draw")).collect()
    assert all(tuple(r)[1:] == (0, 139, 140) for r in draws)
    perm = sm.permutation(over, ["label", "draw"])
    pos = sorted(r.position for r in perm.collect())
    assert pos == list(range(420))
    again = {(r.label, r.draw): r.position for r in sm.permutation(over.repartition(3), ["label", "draw"]).collect()}
    assert again == {(r.label, r.draw): r.position for r in perm.collect()}


def test_relevance_split_on_data(spark, sf001):
    out = S.three_way_split_job(spark, sf001)
    assert out.groupBy("row_id").count().where("count > 1").count() == 0
    over = S.oversampled_train(spark, sf001)
    train = out.where("split = 'train'").select("row_id", "label")
    assert over.join(train, ["row_id", "label"], "left_anti").count() == 0


def test_positions_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_BUCKET_GROUP", 3)
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, 'b', 'a') AS source", "id * 7 % 1000 AS key").repartition(5)
    rows = rows.withColumn("bucket", ranking.unique_key_bucket("key", 10))
    found = ranking.global_position(rows, ["source", "key"], ["source", "bucket"], grows=True).collect()
    assert [r.position for r in sorted(found, key=lambda r: (r.source, r.key))] == list(range(1000))
