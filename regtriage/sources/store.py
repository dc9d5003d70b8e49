"""Where jobs write their finished tables, and how they report them.

Finished tables go under the shared folder the cluster names in
``spark.checkpoint.dir``; every run writes a fresh sub-folder, so reruns never
overwrite or delete earlier results.  Writing the table and reading it back
cuts the lineage: a lost executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from regtriage.sources.tables import SCHEMAS, stored_files, table_path

log = logging.getLogger("regtriage")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder (``spark.checkpoint.dir``).

    A local-mode session without one gets a fresh private folder; on a
    cluster an unset folder is an error, since executors share no local disk.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it to a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="regtriage-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output of table ``name``."""
    return os.path.join(shared_dir(spark), "regtriage", f"{name}-{uuid.uuid4().hex}")


def write_counted(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` to ``path``, which must be new, and return its number of rows.

    The stored files are counted: for Parquet that reads no column.  Observing the
    rows on the way would spare it, but a session that has observed a table can
    no longer send fitted MLlib models with a training summary to its tasks.
    """
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path).count()


def write_and_reload(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df``, log its row count and return the stored table."""
    path = path or new_output_path(df.sparkSession, name)
    log.info("table %s: %d rows written to %s", name, write_counted(df, path, fmt), path)
    return df.sparkSession.read.format(fmt).load(path)


# Stored intermediate tables of this session, by session, name and source files.
_STORED: dict[tuple, str] = {}


def stored_once(spark: SparkSession, name: str, data_dir: str, build) -> DataFrame:
    """Write ``build()`` once per session and state of the source tables, and reuse the stored copy.

    Downstream jobs (splits, features, models) scan the subject or full-text
    table several times; they all read one stored copy instead of each
    recomputing it from the raw tables.  A source file that was added, removed
    or rewritten since then leads to a new copy.
    """
    sources = tuple(stored_files(spark, table_path(data_dir, table)) for table in SCHEMAS if table != "scoring_requests")
    key = (spark.sparkContext.applicationId, name, data_dir, sources)
    path = _STORED.get(key)
    if path is None:
        path = new_output_path(spark, name)
        write_and_reload(build(), name, path)
        _STORED[key] = path
    return spark.read.parquet(path)
