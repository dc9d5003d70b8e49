"""TF-IDF features: vocabulary, smoothed IDF, and weights in long form or as MLlib vectors.

The long form ``(id, term, weight)`` is plain Spark aggregation and joins.
The vector form feeds MLlib: ``CountVectorizerModel`` counts terms on the
JVM, ``ElementwiseProduct`` applies the IDF and ``Normalizer`` the L2 norm;
only the sublinear variant needs a small per-row Python step.

``idf = ln((1 + n)/(1 + df)) + 1`` (MLlib's ``IDF`` lacks the ``+ 1``), with
``n`` counting every fitted row, rows without tokens included.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regtriage.workers import ship_package

# Vocabulary cap of the capped presets.
CAPPED_VOCABULARY = 10_000
# As many of the most frequent terms are joined by broadcast.  Any other term has
# at most a 10,000th of all (row, term) pairs, so it is no hot join key.
FREQUENT_TERMS = 10_000


def term_counts(df: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    """``(id, term, tf)``: occurrences of each term per row.

    Rows are shuffled once by id; the per-row counts and the per-row norm
    later reuse that partitioning.
    """
    exploded = df.select(id_col, F.explode(terms_col).alias("term")).repartition(id_col)
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_stats(tf: DataFrame, id_col: str) -> DataFrame:
    """Per term: ``total_count`` (occurrences) and ``doc_count`` (rows containing it)."""
    return tf.groupBy("term").agg(F.sum("tf").alias("total_count"), F.count(id_col).alias("doc_count"))


def fit_vocabulary(tf: DataFrame, id_col: str, max_features: int | None = None) -> DataFrame:
    """Kept terms with ``term_index`` (alphabetical), ``total_count`` and ``doc_count``.

    With ``max_features`` only the most frequent terms are kept (ties by
    term); the cut is a bounded top-k, the index a window over at most k rows.
    """
    stats = term_stats(tf, id_col)
    if max_features is not None:
        stats = stats.orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(max_features)
    w = Window.orderBy("term")
    return stats.withColumn("term_index", (F.row_number().over(w) - 1).cast("int")).select(
        "term", "term_index", "total_count", "doc_count")


def smoothed_idf(doc_count, n_docs: int):
    """``ln((1 + n)/(1 + df)) + 1`` as a Column expression."""
    return F.log((F.lit(float(n_docs)) + 1.0) / (doc_count + 1.0)) + 1.0


def fit_idf(tf: DataFrame, id_col: str, n_docs: int, vocabulary: DataFrame | None = None) -> DataFrame:
    """``(term, doc_count, idf)`` for every term, or for the vocabulary's terms."""
    stats = term_stats(tf, id_col)
    if vocabulary is not None:
        stats = stats.join(vocabulary.select("term"), "term")
    return stats.select("term", "doc_count", smoothed_idf(F.col("doc_count"), n_docs).alias("idf"))


def _with_idf(tf: DataFrame, id_col: str, idf: DataFrame) -> DataFrame:
    """Add ``idf`` to each (id, term); terms that ``idf`` lacks are dropped."""
    frequent = F.broadcast(idf.orderBy(F.desc("doc_count"), "term").limit(FREQUENT_TERMS).select(
        F.col("term").alias("_frequent"), F.col("idf").alias("_frequent_idf")))
    rare = idf.join(frequent, F.col("term") == F.col("_frequent"), "left_anti").select(
        F.col("term").alias("_rare"), F.col("idf").alias("_rare_idf"))
    j = tf.join(frequent, F.col("term") == F.col("_frequent"), "left")
    # What already has its idf goes to the second join under a key that spreads it and matches no term.
    key = F.when(F.col("_frequent").isNull(), F.col("term")).otherwise(F.concat(F.lit(" "), F.col(id_col).cast("string")))
    return j.join(rare, key == F.col("_rare"), "left").select(
        *tf.columns, F.coalesce("_frequent_idf", "_rare_idf").alias("idf")).where("idf is not null")


def tfidf_long(tf: DataFrame, id_col: str, idf: DataFrame, sublinear: bool = False, capped: bool = False) -> DataFrame:
    """``(id, term, weight)``: tf × idf, L2-normalised per row; unknown terms are ignored.

    ``idf`` has the columns term, doc_count and idf.  A ``capped`` one is small
    enough to be broadcast whole.
    """
    j = tf.join(F.broadcast(idf.select("term", "idf")), "term") if capped else _with_idf(tf, id_col, idf)
    tfw = (1.0 + F.log(F.col("tf"))) if sublinear else F.col("tf").cast("double")
    j = j.withColumn("_w", tfw * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(id_col)))
    return j.select(id_col, "term", (F.col("_w") / norm).alias("weight"))


@dataclass
class TfidfModel:
    """A fitted TF-IDF: alphabetical vocabulary, its idf values and the TF variant."""

    vocabulary: list
    idf: list
    n_docs: int
    sublinear: bool = False
    bigrams: bool = False

    def to_vectors(self, df: DataFrame, terms_col: str, output_col: str = "features") -> DataFrame:
        """Add a sparse L2-normalised TF-IDF vector; no known term gives the zero vector."""
        cv = CountVectorizerModel.from_vocabulary(self.vocabulary, inputCol=terms_col, outputCol="_tf")
        out = cv.transform(df)
        if self.sublinear:
            ship_package(df.sparkSession)
            out = out.withColumn("_tf", _sublinear_udf()("_tf"))
        scale = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_tf", outputCol="_tfidf")
        out = Normalizer(p=2.0, inputCol="_tfidf", outputCol=output_col).transform(scale.transform(out))
        return out.drop("_tf", "_tfidf")

    def idf_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(zip(self.vocabulary, self.idf)), "term string, idf double")

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.idf_table(spark).write.mode("errorifexists").parquet(os.path.join(path, "vocabulary"))
        meta = {"n_docs": self.n_docs, "sublinear": self.sublinear, "bigrams": self.bigrams}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "errorifexists").text(os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TfidfModel":
        rows = spark.read.parquet(os.path.join(path, "vocabulary")).orderBy("term").collect()
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        return cls([r.term for r in rows], [r.idf for r in rows], meta["n_docs"], meta["sublinear"],
                   meta["bigrams"])


def _sublinear_udf():
    @F.udf(returnType=VectorUDT())
    def sublinear(v):
        if v is None:
            return None
        sv = v if isinstance(v, SparseVector) else SparseVector(len(v), *zip(*[(i, x) for i, x in enumerate(v) if x]))
        return SparseVector(sv.size, sv.indices, 1.0 + np.log(sv.values))
    return sublinear


def fit_tfidf(df: DataFrame, id_col: str, terms_col: str, max_features: int | None = None,
              sublinear: bool = False, bigrams: bool = False) -> TfidfModel:
    """Fit vocabulary and idf on ``df`` (training rows only).

    The vocabulary and idf vector come back to the driver: they are the
    model, as in any MLlib vectoriser, and their size is the vocabulary size.
    """
    n_docs = df.count()
    stats = term_stats(term_counts(df, id_col, terms_col), id_col)
    if max_features is not None:
        stats = stats.orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(max_features)
    rows = stats.select("term", smoothed_idf(F.col("doc_count"), n_docs).alias("idf")).collect()
    rows.sort(key=lambda r: r.term)
    return TfidfModel([r.term for r in rows], [float(r.idf) for r in rows], n_docs, sublinear, bigrams)
