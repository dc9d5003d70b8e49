"""Intermediate tables of jobs with several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regtriage.sources.store import new_output_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the stored table.

    A lost executor then costs a re-read.  The shuffle files behind the table
    are of no more use, so Spark is told to remove them once it is written
    instead of at some later garbage collection; on large inputs they would
    fill the disks.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.parquet(path)
