"""Jobs over the stored tables of a data folder, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtriage.llm.decontamination import find_contamination
from regtriage.llm.exact_copies import mark_exact_copies
from regtriage.llm.license_scan import scan_licenses
from regtriage.llm.near_duplicates import near_duplicate_groups
from regtriage.llm.repeated_passages import remove_repeated_passages
from regtriage.llm.secret_scan import scan_secrets
from regtriage.llm.source_mixing import mix_sources
from regtriage.llm.token_counts import count_tokens
from regtriage.llm.toxicity import fit_on_labels, held_out, score_toxicity
from regtriage.llm.vector_codes import LARGEST, compress_vectors
from regtriage.llm.vector_search import nearest_vectors, scaled_vectors
from regtriage.llm.vectors import integer_vectors
from regtriage.llm.web_archive import archive_report, read_archive, write_archive
from regtriage.llm.whitening import fit_whitening, whiten
from regtriage.sources.store import new_output_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_count_job(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document; the model defaults to piece_bpe_32k.model in $TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(_table(spark, data_dir, "documents"), model_file)


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(_table(spark, data_dir, "documents"))


def near_duplicate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled ones that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = fit_on_labels(documents, _table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages from earlier ones."""
    return remove_repeated_passages(_table(spark, data_dir, "documents")).drop("kept_text")


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def source_mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mixture of all documents in which small sources are lifted."""
    return mix_sources(_table(spark, data_dir, "documents"))


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows to every hundredth vector, by vec_id."""
    vectors = scaled_vectors(_table(spark, data_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), 10)


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def web_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and report its records."""
    path = new_output_path(spark, "web-archive")
    write_archive(_table(spark, data_dir, "pages"), path)
    return archive_report(read_archive(spark, path))


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four strongest principal components, at unit variance."""
    vectors = integer_vectors(_table(spark, data_dir, "embeddings"), 256)
    model = fit_whitening(vectors, 4)
    explained = F.array(*(F.lit(float(x)) for x in model.explained)).cast("array<double>")
    return whiten(vectors.select("vec_id", "vector"), model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def exact_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the first one with the same text."""
    return mark_exact_copies(_table(spark, data_dir, "documents"))


def vector_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of eight bytes, with what the code loses."""
    return compress_vectors(integer_vectors(_table(spark, data_dir, "embeddings"), 4096, LARGEST))
