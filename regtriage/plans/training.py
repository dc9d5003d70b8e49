"""Model jobs: fit, tune, evaluate and compare applicability and relevance classifiers.

Each job splits the stored subject (or full-text) table exactly and seeded,
fits TF-IDF on training rows only, fits MLlib models on the distributed
feature matrix and evaluates with the library's metric operators.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regtriage.functions import text as tx
from regtriage.functions.pdf import PageReader
from regtriage.functions.tokens import tokenize, with_bigrams
from regtriage.operators import metrics as M
from regtriage.operators import models as md
from regtriage.operators import sampling as sm
from regtriage.operators.features import CAPPED_VOCABULARY, TfidfModel, fit_tfidf
from regtriage.operators.ranking import seeded_key
from regtriage.plans.features import stored_subjects
from regtriage.plans.fulltext import fulltexts_of
from regtriage.plans.splits import applicability_split, class_sizes, relevance_split
from regtriage.sources.store import stored_once, write_and_reload

log = logging.getLogger("regtriage")
SEED = sm.DEFAULT_SEED


def with_terms(df: DataFrame, text_col: str, bigrams: bool, name: str = "terms") -> DataFrame:
    """Add the TF-IDF input terms of ``text_col`` (null text counts as empty)."""
    toks = tokenize(text_col)
    return df.withColumn(name, with_bigrams(toks) if bigrams else toks)


def encode(df: DataFrame, labels: list, label: str = "label") -> DataFrame:
    """``label_index``: position of the label in ``labels`` (0-based, as a double)."""
    arr = F.array(*[F.lit(str(x)) for x in labels])
    return df.withColumn("label_index", (F.array_position(arr, F.col(label).cast("string")) - 1).cast("double"))


def decode(col: str, labels: list) -> F.Column:
    return F.element_at(F.array(*[F.lit(str(x)) for x in labels]), (F.col(col) + 1).cast("int"))


def sorted_labels(df: DataFrame, label: str = "label") -> list:
    """Distinct labels in code-point order (a bounded list: the classes)."""
    return [r[0] for r in df.select(F.col(label).cast("string")).distinct().orderBy(label).collect()
            if r[0] is not None]


# Labelled rows that a model is fitted on at most.  They bound the vocabulary, the
# model and each pass of a fit; evaluation and scoring use all rows.
FIT_ROWS = 200_000


def fit_rows(rows: DataFrame, id_col: str = "row_id", most: int = FIT_ROWS) -> DataFrame:
    """The training rows of a split; where there are more than ``most``, a seeded sample of about that many."""
    train = rows.where(F.col("split") == "train")
    share = most / max(train.count(), 1)
    return train if share >= 1 else train.where(seeded_key(SEED, F.lit("fit"), id_col) < int(share * 2**63))


# Rows of sparse TF-IDF vectors per partition of a cached feature matrix: at
# most, and at least if there are idle cores.
ROWS_PER_PARTITION = 50_000
FEWEST_ROWS = 500


def sized(df: DataFrame, n_rows: int) -> DataFrame:
    """Cache ``df`` in a number of partitions that suits an iterative fit on ``n_rows`` rows.

    Such a fit runs one Spark job per optimiser step: a matrix split into far more
    partitions than it needs pays task overhead on every step, one split into
    fewer than the cores leaves them idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(min(cores, -(-n_rows // FEWEST_ROWS)), -(-n_rows // ROWS_PER_PARTITION), 1)).persist()


def featurize(train: DataFrame, test: DataFrame, max_features: int | None = None, sublinear: bool = False,
              bigrams: bool = False, id_col: str = "row_id") -> tuple[TfidfModel, DataFrame, DataFrame]:
    """Fit TF-IDF on the training rows and vectorise both sides (kept in memory for several fits)."""
    model = fit_tfidf(train, id_col, "terms", max_features, sublinear, bigrams)
    train_v = sized(model.to_vectors(train, "terms"), model.n_docs)
    test_v = sized(model.to_vectors(test, "terms"), model.n_docs)
    return model, train_v, test_v


def small_result(df: DataFrame, *cached: DataFrame) -> DataFrame:
    """Materialise a small report (a few rows per class or model) and release the job's caches."""
    out = df.sparkSession.createDataFrame(df.collect(), df.schema)
    for c in cached:
        c.unpersist()
    return out


def stored_scores(df: DataFrame, name: str, *cached: DataFrame) -> DataFrame:
    """Write per-row scores to the shared folder, release the job's caches, return the stored copy."""
    out = write_and_reload(df, name)
    for c in cached:
        c.unpersist()
    return out


def binary_scores(model, test_v: DataFrame) -> DataFrame:
    pred = model.transform(test_v)
    return pred.withColumn("score", md.class1_score(pred))


# ---------------------------------------------------------------------------
# Applicability on subjects.


def applicability_data(spark: SparkSession, data_dir: str, bigrams: bool) -> tuple[DataFrame, DataFrame]:
    rows = applicability_split(stored_subjects(spark, data_dir))
    rows = write_and_reload(with_terms(encode(rows, [0, 1]), "subject", bigrams), "applicability-rows")
    return fit_rows(rows), rows.where(F.col("split") == "test")


def logistic_test_scores(spark: SparkSession, data_dir: str, max_iter: int = 1000) -> DataFrame:
    """L2 logistic regression (C = 1) on plain subject TF-IDF; class-1 score per test row."""
    train, test = applicability_data(spark, data_dir, bigrams=False)
    _, train_v, test_v = featurize(train, test)
    fitted = md.logistic(train_v.count(), max_iter).fit(train_v)
    out = binary_scores(fitted, test_v)
    return stored_scores(out.select("row_id", "label", "score", M.apply_threshold("score", 0.5).alias("prediction")),
                         "logistic-scores", train_v, test_v)


def forest_test_scores(spark: SparkSession, data_dir: str, preset: str = "weighted", trees: int | None = None) -> DataFrame:
    """Random forest for applicability on the 10,000 most frequent terms.

    'weighted': 200 trees on plain TF-IDF with balanced class weights; 'plain': 300
    unweighted trees on sublinear TF-IDF.
    """
    train, test = applicability_data(spark, data_dir, bigrams=False)
    weighted = preset == "weighted"
    if weighted:
        w = sm.balanced_weights(class_sizes(train), "label").select("label", F.col("weight").alias("w"))
        train = train.join(F.broadcast(w), "label")
    _, train_v, test_v = featurize(train, test, CAPPED_VOCABULARY, sublinear=not weighted)
    fitted = md.forest(trees or (200 if weighted else 300), "w" if weighted else None).fit(train_v)
    out = binary_scores(fitted, test_v)
    return stored_scores(out.select("row_id", "label", "score", M.apply_threshold("score", 0.5).alias("prediction")),
                         "forest-scores", train_v, test_v)


def plain_forest_test_scores(spark: SparkSession, data_dir: str, trees: int | None = None) -> DataFrame:
    """The unweighted random forest of 300 trees for applicability."""
    return forest_test_scores(spark, data_dir, "plain", trees)


def boosted_test_scores(spark: SparkSession, data_dir: str, task: str = "applicability", rounds: int = 300) -> DataFrame:
    """Boosted trees (300 rounds, rate 0.1, depth 6) on capped sublinear TF-IDF.

    ``applicability``: binary on the 70/30 split.  ``relevance``: one model
    per class on the 70/15/15 split's train rows, scored on its test rows.
    """
    if task == "applicability":
        train, test = applicability_data(spark, data_dir, bigrams=False)
        labels = [0, 1]
    else:
        rows = with_terms(relevance_split(stored_subjects(spark, data_dir)), "subject", bigrams=False)
        labels = sorted(tx.RATED_CLASSES)
        rows = write_and_reload(encode(rows, labels), "relevance-rows")
        train, test = fit_rows(rows), rows.where(F.col("split") == "test")
    _, train_v, test_v = featurize(train, test, CAPPED_VOCABULARY, sublinear=True)
    fitted = md.boosted_trees(rounds, multiclass=task != "applicability").fit(train_v)
    pred = fitted.transform(test_v)
    score = (md.predicted_score(pred).alias("score") if task == "applicability"
             else md.class_scores(pred).alias("scores"))
    return stored_scores(pred.select("row_id", F.col("label").cast("string").alias("label"), score,
                                     decode("prediction", labels).alias("prediction")),
                         "boosted-scores", train_v, test_v)


def mlp_test_scores(spark: SparkSession, data_dir: str, preset: str = "applicability") -> DataFrame:
    """Neural network on bigram subject TF-IDF: 'applicability' (50, 30) or 'relevance' (55, 30)."""
    if preset == "applicability":
        train, test = applicability_data(spark, data_dir, bigrams=True)
        labels, hidden = [0, 1], (50, 30)
    else:
        rows = relevance_rows_any(stored_subjects(spark, data_dir))
        rows = sm.stratified_split(rows, "label", "row_id", Decimal("0.3"), SEED)
        labels, hidden = sorted(tx.RATED_CLASSES), (55, 30)
        rows = write_and_reload(with_terms(encode(rows, labels), "subject", bigrams=True), "relevance-rows")
        train, test = fit_rows(rows), rows.where(F.col("split") == "test")
    tf_model, train_v, test_v = featurize(train, test, bigrams=True)
    fitted = md.EarlyStopping(md.mlp(len(tf_model.vocabulary), hidden, len(labels), 500), "row_id").fit(train_v)
    pred = fitted.transform(test_v)
    score = md.class1_score(pred).alias("score") if preset == "applicability" else md.class_scores(pred).alias("scores")
    return stored_scores(pred.select("row_id", F.col("label").cast("string").alias("label"), score,
                                     decode("prediction", labels).alias("prediction")),
                         "mlp-scores", train_v, test_v)


def relevance_rows_any(subjects: DataFrame) -> DataFrame:
    """Rated subject rows (Baixa, Média, Alta) of any applicability; label is the class name."""
    return subjects.where(F.col("relevance").isin(*tx.RATED_CLASSES)).withColumn("label", F.col("relevance"))


def positive_scores(spark: SparkSession, data_dir: str, trees: int = 200, rounds: int = 300) -> DataFrame:
    """Class-1 score per test row and applicability model: logistic, forest, boosted_trees and mlp.

    All four share one split; each has the features of its own preset.  The fits
    are independent and run at the same time.
    """
    words, test = applicability_data(spark, data_dir, bigrams=False)
    pairs, test_pairs = applicability_data(spark, data_dir, bigrams=True)
    w = sm.balanced_weights(class_sizes(words), "label").select("label", F.col("weight").alias("w"))
    words = words.join(F.broadcast(w), "label")
    all_terms, frequent = featurize(words, test), featurize(words, test, CAPPED_VOCABULARY)
    sublinear = featurize(words, test, CAPPED_VOCABULARY, sublinear=True)
    bigrams = featurize(pairs, test_pairs, bigrams=True)
    network = md.EarlyStopping(md.mlp(len(bigrams[0].vocabulary), (50, 30), 2, 500), "row_id")
    models = {
        "logistic": (md.logistic(all_terms[1].count(), 1000), all_terms),
        "forest": (md.forest(trees, "w"), frequent),
        "boosted_trees": (md.boosted_trees(rounds), sublinear),
        "mlp": (network, bigrams),
    }
    fitted = md.fit_all({name: (estimator, features[1]) for name, (estimator, features) in models.items()}, words)
    scores = [binary_scores(fitted[name], features[2]).select("row_id", F.lit(name).alias("model"), "score")
              for name, (_, features) in models.items()]
    cached = [table for _, features in models.values() for table in features[1:]]
    return stored_scores(reduce(DataFrame.unionByName, scores), "positive-scores", *cached)


def train_applicability(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Fit the subject applicability model, tune its threshold, report, save and verify the bundle."""
    from regtriage.plans.bundles import ApplicabilityBundle
    train, test = applicability_data(spark, data_dir, bigrams=True)
    tf_model, train_v, test_v = featurize(train, test, bigrams=True)
    n_train, n_test = train_v.count(), test_v.count()
    fitted = md.EarlyStopping(md.mlp(len(tf_model.vocabulary), (50, 30), 2, 500), "row_id").fit(train_v)
    scored = binary_scores(fitted, test_v).select("row_id", "label", "score").persist()
    best = M.best_f1_threshold(M.pr_curve(scored, "label", "score")).first()
    threshold = float(best["threshold"])
    pred = scored.withColumn("pred", M.apply_threshold("score", threshold))
    b = M.binary_metrics(pred, "label", "pred").first()
    macro = M.macro_metrics(pred.withColumns({"label": F.col("label").cast("string"),
                                              "pred": F.col("pred").cast("string")}), "label", "pred").first()
    bundle = ApplicabilityBundle(tf_model, fitted, threshold)
    path = bundle.save(spark, bundle_path)
    reloaded = ApplicabilityBundle.load(spark, path)
    again = reloaded.score(test.select("row_id", F.col("subject").alias("text")), "text")
    diff = again.join(pred, "row_id").where(F.col("applicable").cast("int") != F.col("pred")).count()
    if diff:
        raise RuntimeError(f"reloaded bundle changed {diff} test predictions")
    log.info("applicability bundle saved to %s", path)
    tp, fp = b["tp"], b["fp"]
    rows = [("threshold", threshold), ("accuracy", b["accuracy"]),
            ("precision_1", tp / (tp + fp) if tp + fp else 0.0), ("recall_1", best_recall(b)),
            ("f1_1", b["f1"]), ("macro_f1", macro["macro_f1"]), ("n_train", float(n_train)),
            ("n_test", float(n_test))]
    for c in (train_v, test_v, scored):
        c.unpersist()
    return spark.createDataFrame(rows, "metric string, value double")


def best_recall(b) -> float:
    return b["tp"] / (b["tp"] + b["fn"]) if b["tp"] + b["fn"] else 0.0


# ---------------------------------------------------------------------------
# Relevance: balanced, class-weighted softmax selected on validation.

MAX_ROUNDS = 30
PATIENCE = 4


def relevance_rows(spark: SparkSession, data_dir: str) -> tuple[list, DataFrame, DataFrame, DataFrame, DataFrame]:
    """Labels, all split rows, distinct training rows, oversampled ones with their class weight ``w``, and the weights."""
    labels = sorted(tx.RATED_CLASSES)
    rows = encode(with_terms(relevance_split(stored_subjects(spark, data_dir)), "subject", bigrams=False), labels)
    rows = write_and_reload(rows, "relevance-rows")
    train = fit_rows(rows)
    over = write_and_reload(sm.oversample(train.select("row_id", "label"), "label", "row_id", SEED), "oversampled-rows")
    weights = sm.inverse_frequency_weights(class_sizes(over), "label", labels).select("label", F.col("weight").alias("w"))
    return labels, rows, train, over.join(train.drop("label"), "row_id").join(F.broadcast(weights), "label"), weights


def relevance_training_data(spark: SparkSession, data_dir: str):
    """Split, oversampled training rows with class weights, and TF-IDF vectors for every split."""
    labels, rows, train, over, weights = relevance_rows(spark, data_dir)
    tf_model = fit_tfidf(train, "row_id", "terms")
    train_v = sized(tf_model.to_vectors(over, "terms"), over.count())
    others = sized(tf_model.to_vectors(rows.where(F.col("split") != "train"), "terms"), tf_model.n_docs)
    return labels, tf_model, train_v, others, weights


def select_on_validation(train_v: DataFrame, valid_v: DataFrame, max_rounds: int = MAX_ROUNDS,
                         patience: int = PATIENCE, concurrency: int = 4):
    """Fit with budgets 1, 2, … iterations; stop ``patience`` rounds past the best; keep the best.

    Rounds are independent fits, so they run in concurrent batches of
    ``concurrency``; the stopping rule is applied to the ordered results and
    rounds past the stop are discarded.  Returns ``(history, best_model)``
    with history ``(round, macro_f1)``.
    """
    from concurrent.futures import ThreadPoolExecutor

    def run(r):
        model = md.softmax(r, "w").fit(train_v)
        f1 = M.macro_metrics(model.transform(valid_v), "label_index", "prediction").first()["macro_f1"]
        return r, float(f1), model

    history, best_model, best_f1, best_round = [], None, None, 0
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        r = 1
        while r <= max_rounds:
            batch = list(pool.map(run, range(r, min(r + concurrency, max_rounds + 1))))
            for rnd, f1, model in batch:
                history.append((rnd, f1))
                if best_f1 is None or f1 > best_f1:
                    best_f1, best_round, best_model = f1, rnd, model
                elif rnd - best_round >= patience:
                    return history, best_model
            r += concurrency
    return history, best_model


def validation_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation macro F1 per training round and the round kept."""
    _, _, train_v, others, _ = relevance_training_data(spark, data_dir)
    history, _ = select_on_validation(train_v, others.where(F.col("split") == "validation"))
    train_v.unpersist()
    others.unpersist()
    best = max(history, key=lambda h: (h[1], -h[0]))[0]
    return spark.createDataFrame([(r, f, r == best) for r, f in history], "round int, macro_f1 double, best boolean")


def weighted_classifier_scores(spark: SparkSession, data_dir: str, rounds: int = MAX_ROUNDS) -> DataFrame:
    """Class-weighted softmax on oversampled training rows; scores for validation and test rows."""
    labels, _, train_v, others, _ = relevance_training_data(spark, data_dir)
    model = md.softmax(rounds, "w").fit(train_v)
    from pyspark.ml.functions import vector_to_array
    pred = model.transform(others)
    scores = vector_to_array("probability")
    return stored_scores(pred.select("row_id", "split", "label", scores.alias("scores"),
                                     tx.argmax_label(scores, labels).alias("prediction")),
                         "weighted-classifier-scores", train_v, others)


def train_relevance(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Fit, select on validation, report on test and save the relevance bundle."""
    from pyspark.ml.functions import vector_to_array

    from regtriage.plans.bundles import RelevanceBundle
    labels, tf_model, train_v, others, weights = relevance_training_data(spark, data_dir)
    _, model = select_on_validation(train_v, others.where(F.col("split") == "validation"))
    test = model.transform(others.where(F.col("split") == "test"))
    test = test.withColumn("predicted", decode("prediction", labels)).persist()
    cm = M.confusion_matrix(test, "label", "predicted", labels).collect()
    log.info("relevance confusion matrix: %s", [tuple(r) for r in cm])
    path = RelevanceBundle(tf_model, model, labels).save(spark, bundle_path)
    log.info("relevance bundle saved to %s", path)
    rep = M.classification_report(test, "label", "predicted").where(F.col("label") != "accuracy")
    loss = M.weighted_log_loss(test.withColumn("logits", vector_to_array("rawPrediction")), "label", "logits",
                               weights.withColumnRenamed("w", "weight"), labels)
    loss_row = loss.select(F.lit("loss").alias("label"), F.lit(None).cast("double").alias("precision"),
                           F.lit(None).cast("double").alias("recall"), F.col("loss").alias("f1"),
                           F.col("n").alias("support"))
    return small_result(rep.unionByName(loss_row), test, train_v, others)


# Turns a text column into a column of dense vectors, array<double>.
Encoder = Callable[[Column], Column]
HASHED_WIDTH = 128


def hashed_words(text: Column) -> Column:
    """A stand-in for a language model's encoder: word counts by hash, at unit length."""
    places = F.transform(tokenize(text), lambda t: F.pmod(F.xxhash64(t), F.lit(HASHED_WIDTH)))

    def unit_counts(found: Column) -> Column:
        counts = F.transform(F.sequence(F.lit(0), F.lit(HASHED_WIDTH - 1)), lambda k: F.size(F.filter(found, lambda p: p == k)).cast("double"))
        return tx.once(counts, lambda c: tx.once(_length(c), lambda norm: F.transform(c, lambda x: x / norm)))

    return tx.once(places, unit_counts)


def _length(vector: Column) -> Column:
    return F.greatest(F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)), F.lit(1e-12))


def train_relevance_on_embeddings(spark: SparkSession, data_dir: str, encoder: Encoder = hashed_words,
                                  bundle_path: str | None = None) -> DataFrame:
    """Fit the relevance classifier on the vectors of ``encoder``, save it, and score the test rows with the saved copy.

    Everything but the features is as in ``train_relevance``.  A null subject counts
    as empty text; vectors of different lengths are an error.
    """
    from regtriage.plans.bundles import EmbeddingBundle
    labels, rows, _, over, _ = relevance_rows(spark, data_dir)
    vectors = write_and_reload(rows.select("row_id", encoder(F.coalesce("subject", F.lit(""))).alias("embedding")), "subject-vectors")
    lengths = [r.n for r in vectors.select(F.size("embedding").alias("n")).distinct().limit(2).collect()]
    if len(lengths) > 1 or -1 in lengths:
        raise ValueError("the encoder gives vectors of different lengths")
    over, others = (side.join(vectors, "row_id").withColumn("features", array_to_vector("embedding"))
                    for side in (over, rows.where(F.col("split") != "train")))
    train_v, others = sized(over, over.count()), sized(others, others.count())
    _, model = select_on_validation(train_v, others.where(F.col("split") == "validation"))
    test = others.where(F.col("split") == "test").select("row_id", "label", "embedding")
    bundle = EmbeddingBundle(model, labels)
    path = bundle.save(spark, bundle_path)
    scored = EmbeddingBundle.load(spark, path).score(test)
    changed = scored.join(bundle.score(test).select("row_id", F.col("relevance").alias("before")), "row_id").where("relevance <> before")
    if not changed.isEmpty():
        raise RuntimeError("the reloaded classifier changed test predictions")
    log.info("relevance classifier on embeddings saved to %s", path)
    return stored_scores(scored.select("row_id", "label", "embedding", "scores", F.col("relevance").alias("prediction")),
                         "embedding-scores", train_v, others)


def relevance_mlp_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relevance network (55, 30) on rated subjects, scored on held-out rows."""
    return mlp_test_scores(spark, data_dir, "relevance")


def relevance_boosted_test_scores(spark: SparkSession, data_dir: str, rounds: int = 300) -> DataFrame:
    """One-versus-rest boosted trees for relevance, scored on held-out rows."""
    return boosted_test_scores(spark, data_dir, "relevance", rounds)


def relevance_mlp_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated subjects, bigram TF-IDF, network (55, 30): per-class report on the 70/30 split."""
    pred = mlp_test_scores(spark, data_dir, "relevance")
    return M.classification_report(pred, "label", "prediction")


# ---------------------------------------------------------------------------
# Full-text experiments and model comparisons.


def stored_fulltexts(spark: SparkSession, data_dir: str, page_reader: PageReader | None) -> DataFrame:
    """The full-text table, stored once per session, data folder and page reader."""
    name = f"fulltexts-{getattr(page_reader, '__qualname__', page_reader)}"
    return stored_once(spark, name, data_dir, lambda: fulltexts_of(spark, data_dir, page_reader))


def fulltext_applicability_data(spark: SparkSession, data_dir: str, page_reader: PageReader | None):
    full = stored_fulltexts(spark, data_dir, page_reader)
    rows = full.withColumn("label", F.col("applicable").cast("int"))
    rows = sm.stratified_split(rows, "label", "link", Decimal("0.3"), SEED)
    rows = write_and_reload(with_terms(encode(rows, [0, 1]), "text", bigrams=False), "fulltext-rows")
    return fit_rows(rows, "link"), rows.where(F.col("split") == "test")


BINARY_MODELS = ("logistic", "mlp", "forest", "boosted_trees")
# Model names to compare, or names with estimators of the caller's own.
Models = tuple[str, ...] | Mapping[str, Estimator]


def _estimators(models: Models, n_features: int, n_train: int, n_classes: int = 2, hidden: tuple = (10, 5),
                max_iter: int = 1000) -> dict:
    """The estimators to compare; those of the caller read ``features`` and ``label_index``."""
    if isinstance(models, Mapping):
        return dict(models)
    known = {
        "logistic": lambda: md.logistic(n_train, max_iter),
        "mlp": lambda: md.mlp(n_features, hidden, n_classes, 300),
        "forest": lambda: md.forest(300),
        "boosted_trees": lambda: md.boosted_trees(multiclass=n_classes > 2),
    }
    return {name: known[name]() for name in models}


def fulltext_applicability_experiment(spark: SparkSession, data_dir: str, page_reader: PageReader | None = None,
                                      models: Models = ("logistic", "mlp", "forest")) -> DataFrame:
    """Per model: class reports at the tuned and at the default 0.5 cut-off, plain TF-IDF on full text."""
    train, test = fulltext_applicability_data(spark, data_dir, page_reader)
    tf_model, train_v, test_v = featurize(train, test, id_col="link")
    n_train = train_v.count()
    w = sm.balanced_weights(class_sizes(train_v), "label").select("label", F.col("weight").alias("w"))
    weighted = train_v.join(F.broadcast(w), "label").persist()
    estimators = _estimators(models, len(tf_model.vocabulary), n_train)
    if "forest" in models and not isinstance(models, Mapping):
        estimators["forest"] = (md.forest(200, "w"), weighted)
    plain = md.fit_all(estimators, train_v)
    out = None
    for name in models:
        scored = binary_scores(plain[name], test_v).select("label", "score").persist()
        tuned = float(M.best_f1_threshold(M.pr_curve(scored, "label", "score")).first()["threshold"])
        rep = threshold_report(scored, {"tuned": tuned, "default": 0.5}).withColumn("model", F.lit(name))
        out = rep if out is None else out.unionByName(rep)
    return small_result(out.select("model", "cutoff", "threshold", "label", "precision", "recall", "f1", "support"),
                        train_v, test_v, weighted)


def threshold_report(scored: DataFrame, cutoffs: dict) -> DataFrame:
    """Class reports (labels '0', '1' and accuracy) of ``score >= t`` for each named cut-off."""
    cut = F.explode(F.array(*[F.struct(F.lit(k).alias("cutoff"), F.lit(float(v)).alias("threshold"))
                              for k, v in cutoffs.items()]))
    p = scored.select("label", "score", cut.alias("c")).select("label", "score", "c.cutoff", "c.threshold")
    p = p.withColumns({"label": F.col("label").cast("string"),
                       "pred": M.apply_threshold("score", F.col("threshold")).cast("string")})
    rep = M.classification_report(p, "label", "pred", by=["cutoff", "threshold"])
    return rep.where(F.col("label").isin("0", "1", "accuracy"))


def compare_applicability_models(spark: SparkSession, data_dir: str, page_reader: PageReader | None = None,
                                 models: Models = BINARY_MODELS) -> DataFrame:
    """Binary models on one split and one capped sublinear feature matrix, ranked by tuned F1.

    ``models`` names presets, or maps names to MLlib estimators of the caller's own.
    """
    train, test = fulltext_applicability_data(spark, data_dir, page_reader)
    tf_model, train_v, test_v = featurize(train, test, CAPPED_VOCABULARY, sublinear=True, id_col="link")
    n_train = train_v.count()
    fitted = md.fit_all(_estimators(models, len(tf_model.vocabulary), n_train), train_v)
    scored = None
    for order, name in enumerate(models):
        s = binary_scores(fitted[name], test_v).select(
            F.lit(name).alias("model"), F.lit(order).alias("model_order"), "label", "score")
        scored = s if scored is None else scored.unionByName(s)
    scored = scored.persist()
    best = M.best_f1_threshold(M.pr_curve(scored, "label", "score", ["model", "model_order"]),
                               ["model", "model_order"])
    pred = scored.join(best.select("model", "threshold"), "model").withColumn(
        "pred", M.apply_threshold("score", F.col("threshold")))
    met = M.binary_metrics(pred, "label", "pred", ["model", "model_order", "threshold"])
    board = M.leaderboard(met, "f1", "model_order").persist()
    winner = board.where("best").first()["model"]
    cm = M.confusion_matrix(pred.where(F.col("model") == winner).withColumns(
        {"label": F.col("label").cast("string"), "pred": F.col("pred").cast("string")}), "label", "pred", ["0", "1"])
    log.info("best applicability model %s, confusion matrix %s", winner, [tuple(r) for r in cm.collect()])
    return small_result(board.select("model", "accuracy", "f1", "threshold", "rank", "best"),
                        board, scored, train_v, test_v)


def compare_relevance_models(spark: SparkSession, data_dir: str, page_reader: PageReader | None = None,
                             models: Models = BINARY_MODELS) -> DataFrame:
    """Multiclass models among applicable full texts, ranked by macro F1.

    ``models`` names presets, or maps names to MLlib estimators of the caller's own.
    """
    full = stored_fulltexts(spark, data_dir, page_reader)
    rows = full.where(F.col("applicable") & F.col("relevance").isNotNull()).withColumn(
        "label", F.col("relevance"))
    labels = sorted_labels(rows)
    rows = sm.stratified_split(rows, "label", "link", Decimal("0.3"), SEED)
    rows = write_and_reload(with_terms(encode(rows, labels), "text", bigrams=False), "fulltext-rows")
    train, test = fit_rows(rows, "link"), rows.where(F.col("split") == "test")
    tf_model, train_v, test_v = featurize(train, test, CAPPED_VOCABULARY, sublinear=True, id_col="link")
    n_train, k = train_v.count(), len(labels)
    fitted = md.fit_all(_estimators(models, len(tf_model.vocabulary), n_train, k, (128, 64), 2000), train_v)
    preds = None
    for order, name in enumerate(models):
        p = fitted[name].transform(test_v).select(
            F.lit(name).alias("model"), F.lit(order).alias("model_order"), "label",
            decode("prediction", labels).alias("predicted"))
        preds = p if preds is None else preds.unionByName(p)
    preds = preds.persist()
    met = M.macro_metrics(preds, "label", "predicted", ["model", "model_order"])
    board = M.leaderboard(met, "macro_f1", "model_order").persist()
    winner = board.where("best").first()["model"]
    w = preds.where(F.col("model") == winner)
    log.info("best relevance model %s, confusion matrix %s, report %s", winner,
             [tuple(r) for r in M.confusion_matrix(w, "label", "predicted", labels).collect()],
             [tuple(r) for r in M.classification_report(w, "label", "predicted").collect()])
    return small_result(board.select("model", "accuracy", "macro_f1", "rank", "best"),
                        board, preds, train_v, test_v)
