"""Publish the finished tables at a place of the caller's, and bring them up to date.

Each publication goes to a folder of its own, and its last step adds one row to
the table ``published`` beside it.  Readers follow the newest row, so they see the
earlier version until the new one is complete and never a mixture.  Earlier
versions stay on disk until the owner of the place removes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtriage.functions.pdf import PageReader
from regtriage.plans.assessments import subject_table, unify_assessments
from regtriage.plans.fulltext import chosen_api, chosen_links, fulltext_table
from regtriage.sources.store import new_output_path, write_counted
from regtriage.sources.tables import read_table


def _write_tables(spark: SparkSession, data_dir: str, folder: str, page_reader: PageReader | None) -> dict[str, int]:
    """Write the assessment, subject and full-text tables below ``folder``; returns their row counts.

    The last two are built from the assessments as stored, so that no table is computed twice.
    """
    a, b = (read_table(spark, data_dir, name) for name in ("review_a", "review_b"))
    counts = {"assessments": write_counted(unify_assessments(a, b), f"{folder}/assessments")}
    assessments = spark.read.parquet(f"{folder}/assessments")
    responses = chosen_api(spark, data_dir), chosen_links(spark, data_dir)
    counts["subjects"] = write_counted(subject_table(assessments), f"{folder}/subjects")
    counts["fulltexts"] = write_counted(fulltext_table(assessments, *responses, page_reader), f"{folder}/fulltexts")
    return counts


def table_row_counts(spark: SparkSession, data_dir: str, page_reader: PageReader | None = None) -> DataFrame:
    """Build the three tables and report how many rows each has."""
    counts = _write_tables(spark, data_dir, new_output_path(spark, "tables"), page_reader)
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows long")


def _new_version(path: str) -> str:
    return os.path.join(path, "versions", uuid.uuid4().hex)


def _announce(spark: SparkSession, path: str, version: str, tables: list[str]) -> None:
    """Make ``version`` the one that readers of the named tables get."""
    row = spark.createDataFrame([(version, tables)], "version string, tables array<string>")
    row.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(os.path.join(path, "published"))


def published_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The newest version of table ``name`` at ``path``."""
    versions = spark.read.parquet(os.path.join(path, "published")).where(F.array_contains("tables", name))
    newest = versions.orderBy(F.desc("published_at"), "version").first()
    if newest is None:
        raise ValueError(f"no table {name} has been published at {path}")
    return spark.read.parquet(os.path.join(newest.version, name))


def _column_report(table: DataFrame, name: str) -> DataFrame:
    """table_name, column_name, data_type, n_rows, n_null: one row per column, from one pass."""
    nulls = [F.count_if(F.col(f.name).isNull()).alias(f.name) for f in table.schema]
    totals = table.agg(F.count(F.lit(1)).alias("n_rows"), F.struct(*nulls).alias("nulls"))
    columns = F.array(*(
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("n_rows"), F.col("nulls")[f.name].alias("n_null"))
        for f in table.schema
    ))
    return totals.select(F.lit(name).alias("table_name"), F.inline(columns))


def publish_tables(spark: SparkSession, data_dir: str, page_reader: PageReader | None = None, path: str | None = None) -> DataFrame:
    """Replace the published assessment, subject and full-text tables at ``path``; describes them as read back."""
    path = path or new_output_path(spark, "published-tables")
    version = _new_version(path)
    names = list(_write_tables(spark, data_dir, version, page_reader))
    _announce(spark, path, version, names)
    first, *others = (_column_report(published_table(spark, path, name), name) for name in names)
    for report in others:
        first = first.unionByName(report)
    return first


_COMPARED = ("subject", "applicable", "relevance", "areas")


def apply_monthly_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the subject table with the monthly export (workbook B) at ``path``; reports what the export changed.

    One row per notice link that the table of workbook A alone lacks ('added') or has
    with another subject, applicability, relevance or departments ('changed').
    """
    path = path or new_output_path(spark, "published-subjects")
    a, export = (read_table(spark, data_dir, name) for name in ("review_a", "review_b"))
    version = _new_version(path)
    write_counted(subject_table(unify_assessments(a, export)), f"{version}/subjects")
    _announce(spark, path, version, ["subjects"])
    new = published_table(spark, path, "subjects").select("link", *_COMPARED)
    old = subject_table(unify_assessments(a, export.where(F.lit(False)))).select(
        F.col("link").alias("old_link"), *(F.col(c).alias(f"old_{c}") for c in _COMPARED)
    )
    both = new.join(old, F.col("link") == F.col("old_link"), "left")
    same = F.lit(True)
    for c in _COMPARED:
        same &= F.col(c).eqNullSafe(F.col(f"old_{c}"))
    change = F.when(F.col("old_link").isNull(), "added").when(~same, "changed")
    pairs = [name for c in _COMPARED for name in (f"old_{c}", c)]
    return both.withColumn("change", change).where("change is not null").select("link", "change", *pairs)
