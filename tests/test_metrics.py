import math
import random

import pytest
from pyspark.sql import functions as F

from regtriage.operators import metrics as M


@pytest.fixture
def scored(spark):
    # Made-up scores and labels from the documented example.
    return spark.createDataFrame([(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 1), (0.2, 0)], "score double, label int")


def test_pr_curve_example(scored):
    got = {r.threshold: (r.tp, r.fp, r.fn, round(r.precision, 6), round(r.recall, 6))
           for r in M.pr_curve(scored, "label", "score").collect()}
    assert got == {0.9: (1, 0, 2, 1.0, round(1 / 3, 6)), 0.8: (2, 1, 1, round(2 / 3, 6), round(2 / 3, 6)),
                   0.4: (3, 1, 0, 0.75, 1.0), 0.2: (3, 2, 0, 0.6, 1.0)}


def test_best_threshold_example(scored):
    r = M.best_f1_threshold(M.pr_curve(scored, "label", "score")).first()
    assert (r.threshold, r.precision, r.recall) == (0.4, 0.75, 1.0)


def test_best_threshold_without_positive_f1(spark):
    df = spark.createDataFrame([(0.3, 0), (0.1, 0)], "score double, label int")
    r = M.best_f1_threshold(M.pr_curve(df, "label", "score")).first()
    assert (r.threshold, r.precision, r.recall, r.f1) == (0.5, 0.0, 0.0, 0.0)


def test_binary_and_macro_example(scored):
    pred = scored.withColumn("pred", M.apply_threshold("score", 0.4))
    b = M.binary_metrics(pred, "label", "pred").first()
    assert (b.tp, b.fp, b.fn, b.tn) == (3, 1, 0, 1)
    assert b.accuracy == pytest.approx(0.8) and b.f1 == pytest.approx(0.857143, abs=1e-6)
    m = M.macro_metrics(pred.withColumn("label", F.col("label").cast("string"))
                        .withColumn("pred", F.col("pred").cast("string")), "label", "pred").first()
    assert m.macro_f1 == pytest.approx(0.761905, abs=1e-6)


def test_pr_curve_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(round(rnd.random(), 2), rnd.randint(0, 1), rnd.choice("ab")) for _ in range(500)]
    df = spark.createDataFrame(rows, "score double, label int, model string")
    got = {(r.model, r.threshold): (r.tp, r.fp, r.fn) for r in M.pr_curve(df, "label", "score", ["model"],
                                                                         num_buckets=8).collect()}
    for (model, t), v in got.items():
        sub = [x for x in rows if x[2] == model]
        tp = sum(1 for s, y, _ in sub if s >= t and y == 1)
        fp = sum(1 for s, y, _ in sub if s >= t and y == 0)
        fn = sum(1 for s, y, _ in sub if s < t and y == 1)
        assert v == (tp, fp, fn)
    assert len(got) == len({(m, s) for s, _, m in rows})


def test_confusion_and_report(spark):
    rows = [("Alta", "Alta"), ("Alta", "Baixa"), ("Baixa", "Baixa"), ("Média", "Alta")]
    df = spark.createDataFrame(rows, "actual string, predicted string")
    cm = {(r.actual, r.predicted): r.n for r in M.confusion_matrix(df, "actual", "predicted",
                                                                     ["Alta", "Baixa", "Média"]).collect()}
    assert len(cm) == 9 and cm[("Alta", "Alta")] == 1 and cm[("Média", "Média")] == 0
    rep = {r.label: r for r in M.classification_report(df, "actual", "predicted").collect()}
    assert rep["accuracy"].f1 == pytest.approx(0.5) and rep["accuracy"].support == 4
    assert rep["Média"].f1 == 0.0 and rep["Alta"].precision == pytest.approx(0.5)
    assert rep["macro avg"].f1 == pytest.approx((0.5 + 2 / 3 + 0) / 3)


def test_weighted_log_loss(spark):
    df = spark.createDataFrame([("Alta", [1.0, 0.0, 0.0]), ("Baixa", [0.0, 2.0, 1.0])],
                               "label string, logits array<double>")
    w = spark.createDataFrame([("Alta", 1.0), ("Baixa", 3.0), ("Média", 1.0)], "label string, weight double")
    got = M.weighted_log_loss(df, "label", "logits", w, ["Alta", "Baixa", "Média"]).first().loss

    def nll(z, i):
        return -(z[i] - math.log(sum(math.exp(x) for x in z)))

    want = (1.0 * nll([1, 0, 0], 0) + 3.0 * nll([0, 2, 1], 1)) / 4.0
    assert got == pytest.approx(want)


def test_roc_auc(spark, scored):
    assert M.roc_auc(scored, "label", "score") == pytest.approx(4.5 / 6)


def test_pr_curve_joins_no_constant_group(spark, scored):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = M.pr_curve(scored, "label", "score")._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
