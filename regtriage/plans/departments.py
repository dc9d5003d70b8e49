"""Which departments a notice concerns: a multi-label model on subjects, and its suggestions."""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtriage.functions import text as tx
from regtriage.operators import metrics as M
from regtriage.operators import models as md
from regtriage.operators import sampling as sm
from regtriage.operators.features import TfidfModel
from regtriage.plans.bundles import _read_meta, _write_meta
from regtriage.plans.features import stored_subjects
from regtriage.plans.splits import TEST_SHARE
from regtriage.plans.training import featurize, fit_rows, with_terms
from regtriage.sources.store import new_output_path, write_and_reload
from regtriage.sources.tables import read_table


class DepartmentBundle:
    """TF-IDF, and for each department a binary classifier and its threshold."""

    def __init__(self, features: TfidfModel, departments: list[str], models: list, thresholds: list[float]):
        self.features, self.departments, self.models, self.thresholds = features, departments, models, thresholds

    def save(self, spark: SparkSession, path: str | None = None) -> str:
        path = path or new_output_path(spark, "department-bundle")
        self.features.save(os.path.join(path, "features"))
        for k, model in enumerate(self.models):
            model.write().save(os.path.join(path, f"model-{k}"))
        _write_meta(spark, path, {"kind": "departments", "departments": self.departments, "thresholds": self.thresholds})
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DepartmentBundle":
        meta = _read_meta(spark, path)
        if meta.get("kind") != "departments":
            raise ValueError(f"{path} is not a department bundle")
        models = [LogisticRegressionModel.load(os.path.join(path, f"model-{k}")) for k in range(len(meta["departments"]))]
        return cls(TfidfModel.load(spark, os.path.join(path, "features")), meta["departments"], models, meta["thresholds"])

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """The rows of ``df`` once for each department, with ``department``, ``score`` and ``threshold``."""
        out = self.features.to_vectors(with_terms(df, text_col, bigrams=True, name="_terms"), "_terms", "features")
        for k, model in enumerate(self.models):
            own = model.copy().setRawPredictionCol(f"_raw_{k}").setPredictionCol(f"_class_{k}").setProbabilityCol(f"_score_{k}")
            out = own.transform(out).drop(f"_raw_{k}", f"_class_{k}")
        scores = [
            F.struct(F.lit(d).alias("department"), vector_to_array(f"_score_{k}")[1].alias("score"), F.lit(float(t)).alias("threshold"))
            for k, (d, t) in enumerate(zip(self.departments, self.thresholds))
        ]
        empty = F.array().cast("array<struct<department:string,score:double,threshold:double>>")
        return out.select(*df.columns, F.inline(F.array(*scores) if scores else empty))


def train_department_model(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Fit one classifier per department on 70 % of the subjects, tune their thresholds, report, save and verify."""
    rows = stored_subjects(spark, data_dir).where("subject is not null").select("row_id", "subject", "areas", F.lit("all").alias("label"))
    sizes = {r.department: r.n for r in rows.select(F.explode("areas").alias("department")).groupBy("department").agg(
        F.count("*").alias("n")).collect()}
    departments = sorted(sizes)
    rows = write_and_reload(
        with_terms(sm.stratified_split(rows, "label", "row_id", TEST_SHARE), "subject", bigrams=True)
        .select("*", *(F.array_contains("areas", d).cast("double").alias(f"in_{k}") for k, d in enumerate(departments))), "department-rows")
    test = rows.where("split = 'test'").select("row_id", "subject", "areas")
    features, train_v, test_v = featurize(fit_rows(rows), rows.where("split = 'test'"), bigrams=True)
    n_train = train_v.count()
    fitted = md.fit_all({d: md.logistic(n_train, label=f"in_{k}") for k, d in enumerate(departments)}, train_v)
    bundle = DepartmentBundle(features, departments, [fitted[d] for d in departments], [0.5] * len(departments))

    scored = write_and_reload(bundle.score(test, "subject").withColumn(
        "label", F.array_contains("areas", F.col("department")).cast("int")), "department-scores")
    held = scored.where("label = 1").select("department").distinct()
    best = M.best_f1_threshold(M.pr_curve(scored.join(held, "department", "left_semi"), "label", "score", ["department"]), ["department"])
    chosen = {r.department: float(r.threshold) for r in best.collect()}
    bundle.thresholds = [chosen.get(d, 0.5) for d in departments]
    again = DepartmentBundle.load(spark, bundle.save(spark, bundle_path)).score(test, "subject")

    # The report is made from the saved bundle's predictions, which must be those of the fit.
    known = scored.select("row_id", "department", "label", F.col("score").alias("before"))
    judged = again.join(known, ["row_id", "department"]).withColumn("pred", M.apply_threshold("score", F.col("threshold")))
    if not judged.where(F.abs(F.col("score") - F.col("before")) > 1e-9).isEmpty():
        raise RuntimeError("the reloaded bundle changed test scores")
    n, hit = F.col("n_notices"), F.count_if((F.col("pred") == 1) & (F.col("label") == 1))
    totals = judged.groupBy("department", "threshold").agg(
        F.count_if(F.col("label") == 1).alias("support"), F.count_if(F.col("pred") == 1).alias("given"), hit.alias("hit"))
    counts = spark.createDataFrame(list(sizes.items()), "department string, n_notices long")

    def ratio(a, b):
        return F.when((F.col("support") > 0) & (b > 0), a / b).otherwise(0.0)

    report = write_and_reload(counts.join(totals, "department").select(
        "department", n, "support", "threshold", ratio(F.col("hit"), F.col("given")).alias("precision"),
        ratio(F.col("hit"), F.col("support")).alias("recall"), ratio(2 * F.col("hit"), F.col("given") + F.col("support")).alias("f1")),
        "department-report")
    train_v.unpersist()
    test_v.unpersist()
    return report


def suggest_departments(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """request_id, department, score, threshold: the departments that each submitted text concerns, by a saved bundle."""
    requests = read_table(spark, data_dir, "scoring_requests").dropDuplicates(["request_id"]).select(
        "request_id", tx.clean_subject("text").alias("text")).where("text <> ''")
    scored = DepartmentBundle.load(spark, bundle_path).score(requests, "text")
    return scored.where("score >= threshold").select("request_id", "department", "score", "threshold")
