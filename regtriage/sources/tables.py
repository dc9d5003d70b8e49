"""Declared schemas and readers of the workload's stored tables.

Every source is read with an explicit schema.  Spark fills a column that the
stored table lacks with nulls, so the readers check for missing columns first
and raise an error that names them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType(), T.BinaryType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Workbook A: one assessment per row.
REVIEW_A_SCHEMA = _schema(
    ("sheet_row", L), ("doc_type", S), ("doc_number", S), ("origin", S), ("link", S),
    ("subject", S), ("applicable", S), ("relevance_1", S), ("relevance_2", S), ("area", S),
    ("issued_on", D),
)

# Workbook B: the same facts under other headers plus eleven extra columns.
REVIEW_B_SCHEMA = _schema(
    ("sheet_row", L), ("doc_type", S), ("norm_number", S), ("norm_origin", S), ("link", S),
    ("subject", S), ("applies_to_company", S), ("relevance", S), ("area", S), ("sanctioned_on", D),
    ("performing_area", S), ("url", S), ("bulletin", S), ("area_response", S), ("deadline", D),
    ("analysis_created_at", TS), ("library_added_at", TS), ("analysis_tags", T.ArrayType(S)),
    ("action_plan_criticality", S), ("task_status", S), ("focal_relevance", S),
)

# Log of requests to the notice API, one attempt per row.
API_RESPONSES_SCHEMA = _schema(
    ("request_url", S), ("status", I), ("content_type", S), ("body", B), ("error", S),
    ("fetched_at", TS), ("attempt", I),
)

# Log of GET requests to the notices' own links, one attempt per row.
LINK_RESPONSES_SCHEMA = _schema(
    ("url", S), ("status", I), ("content_type", S), ("body", B), ("error", S),
    ("fetched_at", TS), ("attempt", I),
)

# Texts submitted for triage, in arrival order.
SCORING_REQUESTS_SCHEMA = _schema(
    ("request_id", L), ("client", S), ("submitted_at", TS), ("received_at", TS), ("text", S),
)

SCHEMAS = {
    "review_a": REVIEW_A_SCHEMA,
    "review_b": REVIEW_B_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "link_responses": LINK_RESPONSES_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table with the columns it really has."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(stored: DataFrame, schema: T.StructType, name: str) -> None:
    """Raise ``ValueError`` naming the columns of ``schema`` that a stored table lacks."""
    missing = [c for c in schema.fieldNames() if c not in stored.columns]
    if missing:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}; it has {', '.join(stored.columns)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table with its declared schema; missing columns are an error."""
    stored = stored_table(spark, data_dir, name)
    if name not in SCHEMAS:
        return stored
    require_columns(stored, SCHEMAS[name], name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_files(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """(path, size, modification time) of a stored table's files; empty where there is none."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        return ()
    found = files.listStatus(location)
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found))
