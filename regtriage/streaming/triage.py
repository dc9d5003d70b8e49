"""Continuous triage of submitted texts with Structured Streaming.

Requests are read in arrival order from the request folder, redelivered
request ids are dropped with streaming deduplication state (no watermark, so
no late request is ever dropped), each text is scored row-locally and the
result is appended to a Parquet sink.  The checkpoint makes a stopped query
resume where it left off, and the file sink's commit log writes each result
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regtriage.plans.bundles import ApplicabilityBundle, RelevanceBundle
from regtriage.plans.scoring import accepted_requests, triage
from regtriage.sources.tables import SCORING_REQUESTS_SCHEMA, require_columns, table_path


def request_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of scoring requests from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(SCORING_REQUESTS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# Deduplication keeps one key per request id ever seen; RocksDB keeps that
# state on local disk instead of the executor heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Choose the RocksDB state store unless the session already chose one.

    Must happen before the query's first checkpoint; a checkpoint keeps the
    provider it was started with.
    """
    current = spark.conf.get(_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)


def start_triage_stream(requests: DataFrame, applicability: ApplicabilityBundle, relevance: RelevanceBundle,
                        sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the triage query: dedupe, score, append to ``sink`` with ``checkpoint``."""
    use_disk_backed_state(requests.sparkSession)
    out = triage(accepted_requests(requests), applicability, relevance)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def triage_stream_job(spark: SparkSession, data_dir: str, applicability_path: str, relevance_path: str,
                      sink: str, checkpoint: str) -> DataFrame:
    """Triage the requests stored so far as a stream and return the sink's rows.

    A later call with the same ``sink`` and ``checkpoint`` scores only requests
    that arrived since.
    """
    path = table_path(data_dir, "scoring_requests")
    require_columns(spark.read.parquet(path), SCORING_REQUESTS_SCHEMA, "scoring_requests")
    # As a pattern, the path may name one file or a folder of part files.
    requests = request_stream(spark, f"{path[:-1]}[{path[-1]}]")
    start_triage_stream(requests, ApplicabilityBundle.load(spark, applicability_path),
                        RelevanceBundle.load(spark, relevance_path), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)
