"""Stored tables: missing columns, changed sources and folders of part files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from regtriage.plans.assessments import department_columns_job, shared_columns
from regtriage.plans.features import stored_subjects
from regtriage.sources.tables import SCHEMAS, read_table, table_path


def copied_tables(spark, source: str, parts: int = 3) -> str:
    """The workload's tables as folders of part files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in SCHEMAS:
        read_table(spark, source, name).repartition(parts).write.parquet(table_path(folder, name))
    return folder


def test_a_renamed_column_is_an_error_that_names_it(spark, odd):
    folder = tempfile.mkdtemp(prefix="renamed-")
    for name in ("review_a", "review_b"):
        table = read_table(spark, odd, name)
        table.withColumnRenamed("relevance_1", "relevance_x").write.parquet(table_path(folder, name))
    with pytest.raises(ValueError, match="review_a lacks the columns relevance_1"):
        read_table(spark, folder, "review_a")
    assert "relevance_1" in {r.column_name for r in shared_columns(spark, odd).collect()}
    assert "relevance_1" not in {r.column_name for r in shared_columns(spark, folder).collect()}


def test_new_source_rows_reach_stored_tables(spark, odd):
    folder = copied_tables(spark, odd)
    before = stored_subjects(spark, folder).count()
    assert stored_subjects(spark, folder).inputFiles() == stored_subjects(spark, folder).inputFiles()
    row = read_table(spark, odd, "review_a").limit(1).withColumns(
        {"sheet_row": F.lit(10**9), "link": F.lit("https://new.example/1"), "subject": F.lit("crédito novo")})
    row.write.mode("append").parquet(table_path(folder, "review_a"))
    assert stored_subjects(spark, folder).count() == before + 1


def test_department_columns(spark, odd):
    path = os.path.join(tempfile.mkdtemp(prefix="departments-"), "wide")
    long = department_columns_job(spark, odd, path)
    sums = {r.link: r.n for r in long.groupBy("link").agg(F.sum("flag").alias("n")).collect()}
    assert sums == {r.link: len(r.areas) for r in stored_subjects(spark, odd).collect()}
    columns = {r.area_column for r in long.select("area_column").distinct().collect()}
    # Departments that differ only in case keep their own columns.
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        assert set(spark.read.parquet(path).columns) == {"link", "subject", "applicable", "relevance", *columns}
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
