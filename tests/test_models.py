"""Laws of the model jobs on the sf0.01 tables (slower: each fits MLlib models)."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from regtriage.operators import metrics as M
from regtriage.operators import models as md
from regtriage.operators.ranking import seeded_key
from regtriage.plans import splits as S
from regtriage.plans import training as T
from regtriage.plans.features import stored_subjects


def _majority_macro_f1(df, label):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    n, top, k = sum(counts), max(counts), len(counts)
    return (2 * top / (n + top)) / k


def test_logistic_law(spark, sf001):
    scores = T.logistic_test_scores(spark, sf001).cache()
    split = S.stratified_split_job(spark, sf001)
    test_ids = {r.row_id for r in split.where("split = 'test'").collect()}
    assert {r.row_id for r in scores.collect()} == test_ids
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert M.roc_auc(scores, "label", "score") > 0.6


def test_validation_selection_law(spark, sf001):
    rounds = sorted(tuple(r) for r in T.validation_rounds(spark, sf001).collect())
    assert [r[0] for r in rounds] == list(range(1, len(rounds) + 1)) and len(rounds) <= 30
    best = [r for r in rounds if r[2]]
    assert len(best) == 1
    top = max(r[1] for r in rounds)
    assert best[0][1] == top and best[0][0] == min(r[0] for r in rounds if r[1] == top)
    if len(rounds) < 30:
        assert rounds[-1][0] - best[0][0] == 4


def test_relevance_mlp_beats_majority(spark, sf001):
    pred = T.mlp_test_scores(spark, sf001, "relevance").cache()
    macro = M.macro_metrics(pred, "label", "prediction").first()["macro_f1"]
    assert set(r.prediction for r in pred.collect()) <= {"Alta", "Baixa", "Média"}
    assert macro > _majority_macro_f1(pred, "label")


def test_weighted_classifier_scores(spark, sf001):
    out = T.weighted_classifier_scores(spark, sf001).cache()
    rows = out.collect()
    assert rows and all(abs(sum(r.scores) - 1) < 1e-9 for r in rows)
    labels = ["Alta", "Baixa", "Média"]
    assert all(r.prediction == labels[r.scores.index(max(r.scores))] for r in rows)
    assert {r.split for r in rows} == {"validation", "test"}
    subjects = stored_subjects(spark, sf001)
    assert subjects.count() > 0


def test_fit_rows_are_bounded(spark):
    rows = spark.range(4000).selectExpr("id AS row_id", "if(id % 4 = 0, 'test', 'train') AS split")
    assert T.fit_rows(rows).count() == 3000
    some = T.fit_rows(rows, most=1000)
    assert 850 < some.count() < 1150
    assert some.where("split != 'train'").count() == 0


def test_no_cached_table_is_left(spark, sf001):
    spark.catalog.clearCache()
    T.logistic_test_scores(spark, sf001, max_iter=5)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_fulltext_experiment_tunes_its_cutoff(spark, sf001):
    report = T.fulltext_applicability_experiment(spark, sf001, models=("logistic",)).collect()
    f1 = {(r.cutoff, r.label): r.f1 for r in report}
    assert set(f1) == {(c, k) for c in ("tuned", "default") for k in ("0", "1", "accuracy")}
    assert f1["tuned", "1"] >= f1["default", "1"] - 1e-6
    assert {r.threshold for r in report if r.cutoff == "default"} == {0.5}


def test_comparison_of_applicability_models(spark, sf001):
    board = T.compare_applicability_models(spark, sf001, models=("logistic", "mlp")).collect()
    assert {(r.model, r["rank"]) for r in board} in ({("logistic", 1), ("mlp", 2)}, {("logistic", 2), ("mlp", 1)})
    assert [r.f1 for r in board if r.best] == [max(r.f1 for r in board)]


def _check_scores(spark, data_dir, scores, name="score"):
    """Exactly the split's test rows, scores in [0, 1], and better than chance."""
    split = S.stratified_split_job(spark, data_dir).where("split = 'test'").select("row_id", "label")
    rows = scores.select("row_id", F.col(name).alias("score")).join(split, "row_id", "full")
    assert rows.where("score is null or label is null or score < 0 or score > 1").count() == 0
    assert scores.count() == split.count()
    assert M.roc_auc(rows, "label", "score") > 0.6, scores.first()


def test_network_stops_early(spark):
    """Noise features and half of the labels at random: more iterations only learn the noise."""
    rows = spark.range(600).selectExpr("id AS row_id", "double(if(rand(1) < 0.3, rand(2) < 0.5, id % 2 = 0)) AS label_index",
                                       "array(double(id % 2), " + ", ".join(f"randn({k})" for k in range(10, 40)) + ") AS x")
    train = rows.withColumn("features", array_to_vector("x")).persist()
    stopping = md.EarlyStopping(md.mlp(31, (8,), 2, 500), "row_id")
    model, history = stopping.fit_with_history(train)
    assert [done for done, _ in history] == [stopping.every * (k + 1) for k in range(len(history))] and len(history) < 20
    best = min(range(len(history)), key=lambda k: history[k][1])
    assert len(history) - 1 - best == stopping.patience
    held = train.where(seeded_key(md.SEED, F.lit("aside"), "row_id") < int(0.1 * 2**63))
    assert 30 < held.count() < 90 and abs(md.log_loss(model.transform(held)) - history[best][1]) < 1e-9
    assert stopping.fit_with_history(train.where("row_id = 0"))[1] == []  # nothing to set aside


@pytest.mark.parametrize("preset", ["weighted", "plain"])
def test_forest_presets(spark, sf001, preset, monkeypatch):
    used = []
    featurize = T.featurize
    monkeypatch.setattr(T, "featurize", lambda *a, **k: used.append(k) or featurize(*a, **k))
    _check_scores(spark, sf001, T.forest_test_scores(spark, sf001, preset, trees=20))
    assert used == [{"sublinear": preset == "plain"}]


def test_boosted_trees(spark, sf001):
    scores = T.boosted_test_scores(spark, sf001, rounds=3)
    assert scores.where("prediction not in ('0', '1') or score < 0.5").count() == 0
    relevance = T.relevance_boosted_test_scores(spark, sf001, rounds=2)
    classes = {r.prediction for r in relevance.select("prediction").distinct().collect()}
    assert classes and classes <= {"Alta", "Baixa", "Média"}
    assert {len(r.scores) for r in relevance.collect()} == {3}


def test_positive_scores_of_four_models(spark, sf001):
    scores = T.positive_scores(spark, sf001, trees=20, rounds=15)
    assert {r.model for r in scores.select("model").distinct().collect()} == set(T.BINARY_MODELS)
    for model in T.BINARY_MODELS:
        _check_scores(spark, sf001, scores.where(F.col("model") == model))


def test_train_applicability_report(spark, sf001, tmp_path):
    metrics = {r.metric: r.value for r in T.train_applicability(spark, sf001, str(tmp_path / "bundle")).collect()}
    split = S.stratified_split_job(spark, sf001)
    sizes = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert (metrics["n_train"], metrics["n_test"]) == (sizes["train"], sizes["test"])
    assert 0 <= metrics["threshold"] <= 1
    assert metrics["macro_f1"] > _majority_macro_f1(split.where("split = 'test'"), "label")
    assert (tmp_path / "bundle" / "model").exists()


def test_train_relevance_report(spark, sf001, tmp_path):
    report = {r.label: r for r in T.train_relevance(spark, sf001, str(tmp_path / "bundle")).collect()}
    assert set(report) == {"Alta", "Baixa", "Média", "macro avg", "weighted avg", "loss"}
    test = S.three_way_split_job(spark, sf001).where("split = 'test'")
    assert report["macro avg"].support == test.count() and report["loss"].f1 > 0
    assert report["macro avg"].f1 > _majority_macro_f1(test, "label")


def test_comparisons_take_estimators_of_the_caller(spark, sf001):
    own = {"bayes": NaiveBayes(labelCol="label_index"), "logistic": md.logistic(100, 20)}
    board = T.compare_relevance_models(spark, sf001, models=own).collect()
    assert {r.model for r in board} == set(own) and sorted(r["rank"] for r in board) == [1, 2]
    assert [r.macro_f1 for r in board if r.best] == [max(r.macro_f1 for r in board)]
    assert {r.model for r in T.compare_applicability_models(spark, sf001, models={"bayes": NaiveBayes(labelCol="label_index")}).collect()} == {"bayes"}


def test_relevance_on_embeddings_of_the_caller(spark, sf001, tmp_path):
    scores = T.train_relevance_on_embeddings(spark, sf001, bundle_path=str(tmp_path / "bundle")).cache()
    test = S.three_way_split_job(spark, sf001).where("split = 'test'")
    assert scores.select("row_id", "label").exceptAll(test.select("row_id", "label")).count() == 0 and scores.count() == test.count()
    rows = scores.collect()
    assert {len(r.embedding) for r in rows} == {T.HASHED_WIDTH} and all(abs(sum(r.scores) - 1) < 1e-9 for r in rows)
    macro = M.macro_metrics(scores, "label", "prediction").first()["macro_f1"]
    assert macro > _majority_macro_f1(scores, "label")
    own = T.train_relevance_on_embeddings(spark, sf001, lambda text: F.array(F.length(text).cast("double"), F.lit(1.0)))
    assert all(r.embedding[1] == 1.0 for r in own.collect())
    with pytest.raises(ValueError, match="different lengths"):
        T.train_relevance_on_embeddings(spark, sf001, lambda text: F.array_repeat(F.lit(1.0), F.length(text) % 3))


def test_hashed_words_read_the_text_once(spark):
    texts = spark.createDataFrame([("Crédito rural e crédito",), ("",)], "text string")
    vectors = texts.select(T.hashed_words(F.col("text")).alias("v"))
    assert vectors._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    first, empty = (r.v for r in vectors.collect())
    assert abs(sum(x * x for x in first) - 1) < 1e-9 and set(empty) == {0.0} and len(empty) == T.HASHED_WIDTH


def test_network_reads_bounded_partitions(spark):
    """Each partition that a fit keeps in memory has few enough rows for their dense copies."""
    rows = spark.range(0, 600, 1, 1).selectExpr("id AS row_id", "double(id % 2) AS label_index", "array_repeat(double(id % 2), 98) AS x")
    train = rows.withColumn("features", array_to_vector("x"))
    stopping = md.EarlyStopping(md.mlp(98, (2,), 2, 5), "row_id", partition_bytes=80_000)  # 100 rows
    assert max(len(part) for part in stopping.spread(train).rdd.glom().collect()) <= 110
    assert md.EarlyStopping(stopping.network, "row_id").spread(train).rdd.getNumPartitions() == 1
    assert stopping.fit(train).numFeatures == 98


def test_boosted_trees_equal_those_of_mllib(spark):
    """With few distinct values, negative ones too, both trainers know the same splits."""
    rows = spark.range(0, 800, 1, 4).selectExpr(
        "id AS row_id", "double((id % 7 < 3) != (id % 11 = 2) OR id % 13 = 5) AS label_index",
        "array(double(id % 7), double(id % 11) - 5, double(id % 13 = 5), double(id % 5)) AS x")
    rows = rows.withColumn("features", array_to_vector("x")).persist()
    known = GBTClassifier(labelCol="label_index", maxIter=12, maxDepth=4).fit(rows).transform(rows)
    found = md.boosted_trees(12, depth=4).fit(rows).transform(rows)
    for name in ("rawPrediction", "probability"):
        pairs = known.select("row_id", vector_to_array(name).alias("a")).join(found.select("row_id", vector_to_array(name).alias("b")), "row_id").collect()
        assert len(pairs) == 800 and max(abs(p.a[1] - p.b[1]) for p in pairs) < 1e-6
    assert known.select("row_id", "prediction").exceptAll(found.select("row_id", "prediction")).isEmpty()
    rows.unpersist()


def test_boosted_trees_of_all_classes_share_their_jobs(spark):
    rows = spark.range(0, 300, 1, 2).selectExpr("double(id % 3) AS label_index", "array(double(id % 3), double(id % 4)) AS x")
    rows = rows.withColumn("features", array_to_vector("x")).persist()
    jobs = []
    for rounds in (1, 4):
        spark.sparkContext.setJobGroup(f"boosted-{rounds}", "fit")
        model = md.boosted_trees(rounds, depth=3, multiclass=True).fit(rows)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosted-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] == 3 * 3  # one for each level of a tree
    assert model.transform(rows).where("prediction != label_index").isEmpty()
    rows.unpersist()
