"""Classifier presets on MLlib, and helpers to read their scores.

Fitting is distributed: each optimiser step is an aggregation over the
training partitions, and only parameters come back to the driver.  Parity
with other libraries is in capability, not fitted weights: MLlib's network
uses sigmoid hidden units with L-BFGS, its trees stop at depth 30, and boosted
trees are binary (one-versus-rest for several classes).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtriage.operators import networks
from regtriage.operators.boosting import BoostedTrees
from regtriage.operators.ranking import seeded_key

SEED = 42
# Deepest tree MLlib grows; stands for "unlimited depth".
MAX_TREE_DEPTH = 30


def logistic(n_train: int, max_iter: int = 100, C: float = 1.0, weight_col: str | None = None,
             family: str = "auto", features: str = "features", label: str = "label_index") -> LogisticRegression:
    """L2 logistic regression with penalty strength ``C`` on unscaled features.

    ``C·Σ loss + ½‖w‖²`` divided by ``C·n`` is MLlib's ``mean loss + λ/2‖w‖²``
    with ``λ = 1/(C·n)``.
    """
    lr = LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                            regParam=1.0 / (C * max(n_train, 1)), elasticNetParam=0.0,
                            standardization=False, family=family)
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def softmax(max_iter: int, weight_col: str | None = None, features: str = "features",
            label: str = "label_index") -> LogisticRegression:
    """Multinomial softmax minimising the (class-weighted) mean negative log-likelihood."""
    lr = LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.0,
                            family="multinomial", standardization=False)
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def forest(trees: int, weight_col: str | None = None, features: str = "features",
           label: str = "label_index") -> RandomForestClassifier:
    """Random forest of ``trees`` deep trees with square-root feature subsets."""
    rf = RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees, maxDepth=MAX_TREE_DEPTH,
                                featureSubsetStrategy="sqrt", seed=SEED)
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def boosted_trees(rounds: int = 300, rate: float = 0.1, depth: int = 6, multiclass: bool = False,
                  features: str = "features", label: str = "label_index") -> BoostedTrees:
    """Gradient-boosted trees; one-versus-rest (highest score wins, first class on ties) for several classes."""
    return BoostedTrees(rounds, rate, depth, multiclass, features, label)


def mlp(n_features: int, hidden: tuple, n_classes: int, max_iter: int, features: str = "features",
        label: str = "label_index") -> MultilayerPerceptronClassifier:
    """Feed-forward network ``[n_features, *hidden, n_classes]``."""
    return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label,
                                          layers=[n_features, *hidden, n_classes], maxIter=max_iter, seed=SEED)


@dataclass
class EarlyStopping:
    """Fits a network until it no longer improves on training rows that are set aside.

    The network is fitted in runs of ``every`` iterations, each starting from the
    weights where the last one ended.  After each run the mean log loss of the
    rows set aside (``share`` of them, chosen by a seeded hash of ``id_col``) is
    taken.  ``patience`` runs without a lower loss end the fit, as does the
    network's own limit of iterations; the weights with the lowest loss are kept.
    """

    network: MultilayerPerceptronClassifier
    id_col: str
    share: float = 0.1
    every: int = 25
    patience: int = 1
    # The network reads dense copies of the vectors; a partition's copies take about this much at most.
    partition_bytes: int = 256_000_000
    # Where all copies would take more than this, the fit reads the sparse vectors instead.
    dense_bytes: int = 1_000_000_000

    def fit(self, train: DataFrame) -> MultilayerPerceptronClassificationModel:
        return self.fit_with_history(train)[0]

    def copied_bytes(self, train: DataFrame) -> int:
        """Size of dense copies of all vectors."""
        layers = self.network.getLayers()
        return train.count() * (layers[0] + layers[-1]) * 8

    def spread(self, train: DataFrame) -> DataFrame:
        """``train`` in enough partitions for ``partition_bytes``."""
        needed = -(-self.copied_bytes(train) // self.partition_bytes)
        return train.repartition(needed) if needed > train.rdd.getNumPartitions() else train

    def fit_with_history(self, train: DataFrame) -> tuple[MultilayerPerceptronClassificationModel, list[tuple[int, float]]]:
        """The model, and the loss after each number of iterations."""
        aside = seeded_key(SEED, F.lit("aside"), self.id_col) < int(self.share * 2**63)
        train = self.spread(train)
        fitted, held = train.where(~aside).persist(), train.where(aside).persist()
        most = self.network.getMaxIter()
        network, best, lowest, history = self.network.copy(), None, math.inf, []
        sparse = networks.packed(fitted, network) if self.copied_bytes(train) > self.dense_bytes else None
        try:
            if held.isEmpty() or fitted.isEmpty():  # too few rows to set any aside
                return self.network.fit(train), history
            for done in range(self.every, most + self.every, self.every):
                network.setMaxIter(min(self.every, most - done + self.every))
                model = networks.fit(train.sparkSession, network, sparse) if sparse else network.fit(fitted)
                loss = log_loss(model.transform(held), self.network.getLabelCol())
                history.append((min(done, most), loss))
                if loss < lowest:
                    best, lowest = model, loss
                elif len(history) - history.index(min(history, key=lambda h: h[1])) > self.patience:
                    break
                network.setInitialWeights(model.weights)
            return best or model, history
        finally:
            fitted.unpersist()
            held.unpersist()
            if sparse:
                sparse.unpersist()


def log_loss(pred: DataFrame, label: str = "label_index") -> float:
    """Mean negative logarithm of the probability that each row's own class got."""
    own = F.element_at(vector_to_array("probability"), F.col(label).cast("int") + 1)
    return float(pred.agg(F.avg(-F.log(F.greatest(own, F.lit(1e-15))))).first()[0])


def class1_score(df: DataFrame) -> Column:
    """Probability of class 1 when the model gives probabilities, else its 0/1 prediction."""
    if "probability" in df.columns:
        return vector_to_array("probability")[1]
    return F.col("prediction").cast("double")


def class_scores(pred: DataFrame) -> Column:
    """One score per class, in the order of the class indices: probabilities where the model has them."""
    return vector_to_array("probability" if "probability" in pred.columns else "rawPrediction")


def predicted_score(df: DataFrame) -> Column:
    """Score of the predicted class: its probability, or the largest raw score."""
    if "probability" in df.columns:
        return F.array_max(vector_to_array("probability"))
    return F.array_max(vector_to_array("rawPrediction"))


def fit_all(estimators: dict, data: DataFrame, max_workers: int = 4) -> dict:
    """Fit independent estimators concurrently, each on ``data`` or on its own table.

    ``estimators`` maps a name to an estimator or to ``(estimator, table)``.
    Each fit is a sequence of Spark jobs; running several at once keeps the
    cluster busy while one model waits on its driver-side optimiser step.
    """
    from concurrent.futures import ThreadPoolExecutor

    jobs = {name: (e if isinstance(e, tuple) else (e, data)) for name, e in estimators.items()}
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(jobs)))) as pool:
        futures = {name: pool.submit(est.fit, table) for name, (est, table) in jobs.items()}
        return {name: f.result() for name, f in futures.items()}
