"""Assessment tables: unify the two workbooks and build the per-notice subject table.

Workbook A and workbook B carry the same assessments under different headers.
``unify_assessments`` lines them up into one table with stable row ids;
``subject_table`` keeps the best-rated assessment per notice link and attaches
the departments that assessed the same subject.  Everything here is built-in
Spark expressions, windows and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regtriage.functions import text as tx
from regtriage.operators.dedupe import keep_top_per_key, one_hot_flags, value_sets
from regtriage.operators.ranking import global_position, unique_key_bucket
from regtriage.sources.store import new_output_path, write_and_reload
from regtriage.sources.tables import read_table, stored_table

# Workbook B headers renamed onto workbook A's.
REVIEW_B_RENAMES = {
    "norm_number": "doc_number",
    "norm_origin": "origin",
    "applies_to_company": "applicable",
    "sanctioned_on": "issued_on",
}
# Workbook B columns that no later stage uses.
REVIEW_B_EXTRA = (
    "performing_area", "url", "bulletin", "area_response", "deadline", "analysis_created_at",
    "library_added_at", "analysis_tags", "action_plan_criticality", "task_status", "focal_relevance",
)
# Workbook A column that no later stage uses (the second relevance opinion).
REVIEW_A_EXTRA = ("relevance_2",)

ASSESSMENT_COLUMNS = (
    "row_id", "source", "sheet_row", "doc_type", "doc_number", "origin", "link", "subject",
    "applicable", "relevance", "area", "issued_on",
)
_BODY = ("sheet_row", "doc_type", "doc_number", "origin", "link", "subject", "applicable", "relevance",
         "area", "issued_on")


def align_review_b(b: DataFrame) -> DataFrame:
    """Project workbook B onto workbook A's headers; absent names are ignored."""
    renames = {k: v for k, v in REVIEW_B_RENAMES.items() if k in b.columns}
    out = b.drop(*[c for c in REVIEW_B_EXTRA if c in b.columns]).withColumnsRenamed(renames)
    return out.select(*[c for c in _BODY if c in out.columns])


def common_columns(a: DataFrame, b: DataFrame) -> list[tuple[int, str]]:
    """Workbook A's columns that workbook B also has once renamed, with A's positions.

    B's ``relevance`` is renamed onto A's ``relevance_1`` for this comparison.
    """
    renames = dict(REVIEW_B_RENAMES, relevance="relevance_1")
    b_names = {renames.get(c, c) for c in b.columns}
    return [(i, c) for i, c in enumerate(a.columns) if c in b_names]


# Parts into which the rows of one very frequent join key are dealt.
SALTS = 64


def unify_assessments(a: DataFrame, b: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Union the two workbooks into one assessment table.

    ``row_id`` numbers rows from 0: workbook A by sheet row, then workbook B
    by sheet row.  Relevance and department cells are normalised; every other
    value is copied verbatim.  With ``keep_raw`` the raw relevance and
    department cells are kept as ``raw_relevance`` and ``raw_area``.
    """
    a2 = a.drop(*[c for c in REVIEW_A_EXTRA if c in a.columns]).withColumnRenamed("relevance_1", "relevance")
    a2 = a2.select(F.lit("a").alias("source"), *_BODY)
    b2 = align_review_b(b).select(F.lit("b").alias("source"), *_BODY)
    u = a2.unionByName(b2)
    # sheet_row is unique within a workbook, so fixed-width ranges of it are
    # buckets of bounded size.
    u = u.withColumn("_row_bucket", unique_key_bucket("sheet_row"))
    u = global_position(u, ["source", "sheet_row"], ["source", "_row_bucket"], name="row_id", grows=True).drop("_row_bucket")
    extra = []
    if keep_raw:
        u = u.withColumns({"raw_relevance": F.col("relevance"), "raw_area": F.col("area")})
        extra = ["raw_relevance", "raw_area"]
    u = u.withColumns({"relevance": tx.normalize_relevance("relevance"), "area": tx.normalize_area("area")})
    return u.select(*ASSESSMENT_COLUMNS, *extra)


def drop_placeholders(df: DataFrame, col: str = "subject") -> DataFrame:
    """Remove rows whose raw subject is exactly the placeholder; nulls stay."""
    return df.where(~F.col(col).eqNullSafe(tx.SUBJECT_PLACEHOLDER))


def top_per_link(df: DataFrame) -> DataFrame:
    """Per non-null link, the row of highest relevance rank; lowest row_id wins ties."""
    ranked = df.withColumn("rank", tx.relevance_rank("relevance"))
    return keep_top_per_key(ranked, "link", "rank", "row_id")


def area_sets(df: DataFrame, with_counts: bool = False) -> DataFrame:
    """Sorted distinct departments per cleaned subject (null subjects form one group)."""
    return value_sets(df, "subject", "area", "areas", "n_rows" if with_counts else None)


def subject_table(assessments: DataFrame) -> DataFrame:
    """One row per notice link: its best-rated assessment, cleaned subject and department set.

    The placeholder filter runs before cleaning, departments are gathered per
    cleaned subject over all remaining rows (before the per-link choice), and
    the per-link choice ranks relevance exactly.
    """
    kept = drop_placeholders(assessments).withColumn("subject", tx.clean_subject("subject"))
    top = top_per_link(kept)
    # All notices without a subject share one key, so it is dealt over SALTS parts.
    no_subject = F.col("subject").isNull()
    salts = F.when(no_subject, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    areas = area_sets(kept).select(F.col("subject").alias("_area_subject"), "areas", F.explode(salts).alias("_area_salt"))
    top = top.withColumn("_salt", F.when(no_subject, F.pmod("row_id", F.lit(SALTS))).otherwise(0).cast("int"))
    same = top["subject"].eqNullSafe(areas["_area_subject"]) & (top["_salt"] == areas["_area_salt"])
    joined = top.join(areas, same, "left")
    return joined.select(
        "row_id", "link", "subject", "applicable", "relevance",
        F.coalesce("areas", F.array().cast("array<string>")).alias("areas"),
    )


def relevance_cohorts(subjects: DataFrame) -> DataFrame:
    """Row counts per relevance class of the three relevance training populations."""
    not_undefined = ~F.col("relevance").eqNullSafe(tx.UNDEFINED_RELEVANCE)
    applicable = F.col("applicable").eqNullSafe("Sim")
    cohorts = F.array(
        F.when(applicable & not_undefined, F.lit("applicable_rated")),
        F.when(not_undefined, F.lit("rated")),
        F.when(applicable, F.lit("applicable")),
    )
    tagged = subjects.select("relevance", F.explode(F.array_compact(cohorts)).alias("cohort"))
    return tagged.groupBy("cohort", "relevance").agg(F.count(F.lit(1)).alias("n"))


def rated_applicable(subjects: DataFrame) -> DataFrame:
    """Applicable notices (exactly ``Sim``) with a defined, non-null relevance."""
    return subjects.where((F.col("applicable") == "Sim") & (F.col("relevance") != tx.UNDEFINED_RELEVANCE))


def class_counts(subjects: DataFrame) -> DataFrame:
    """Rows per relevance class among applicable rated notices, with the largest class size."""
    counts = rated_applicable(subjects).groupBy("relevance").agg(F.count(F.lit(1)).alias("n"))
    # One row per class: a window over the whole (tiny) class table.
    return counts.withColumn("max_n", F.max("n").over(Window.partitionBy()))


def label_positions(df: DataFrame, col: str = "relevance", name: str = "position") -> DataFrame:
    """Distinct non-null values of ``col`` with their 0-based rank in code-point order, and counts."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn(name, (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))


# ---------------------------------------------------------------------------
# Jobs over the stored workbooks.  Each takes the folder holding the tables.


def _workbooks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "review_a"), read_table(spark, data_dir, "review_b")


def assessments_of(spark: SparkSession, data_dir: str, keep_raw: bool = False) -> DataFrame:
    """The unified assessment table, computed lazily from the stored workbooks."""
    return unify_assessments(*_workbooks(spark, data_dir), keep_raw=keep_raw)


def subjects_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subject table, computed lazily from the stored workbooks."""
    return subject_table(assessments_of(spark, data_dir))


def unified_assessments_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Unify the two workbooks, write the assessment table to ``path`` (by default a new folder) and return it."""
    return write_and_reload(assessments_of(spark, data_dir), "assessments", path)


def subject_table_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the subject table, write it to ``path`` (by default a new folder) and return it as stored."""
    return write_and_reload(subjects_of(spark, data_dir), "subjects", path)


def department_columns_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the subject table with one 0/1 column ``Area_<department>`` each; return it in long form.

    The departments are those of all assessments but placeholders, so one that no
    kept notice concerns has a column too.  Their number is that of the columns.
    """
    kept = drop_placeholders(assessments_of(spark, data_dir))
    areas = sorted(r.area for r in kept.select("area").where("area is not null").distinct().collect())
    subjects = write_and_reload(subjects_of(spark, data_dir), "subjects").select(
        "link", "subject", "applicable", "relevance", "areas"
    )
    # Departments may differ only in case, and so may their columns.
    sensitive = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        one_hot_flags(subjects, "areas", areas, "Area_").drop("areas").write.parquet(
            path or new_output_path(spark, "department-columns")
        )
    finally:
        spark.conf.set("spark.sql.caseSensitive", sensitive)
    flags = [F.struct(F.lit(f"Area_{a}").alias("area_column"), F.array_contains("areas", a).cast("int").alias("flag")) for a in areas]
    empty = F.array().cast("array<struct<area_column:string,flag:int>>")
    return subjects.select("link", F.inline(F.array(*flags) if flags else empty))


def aligned_review_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook B projected and renamed onto workbook A's headers."""
    return align_review_b(read_table(spark, data_dir, "review_b"))


def shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of workbook A that workbook B also has after renaming, with A's positions."""
    rows = common_columns(*(stored_table(spark, data_dir, name) for name in ("review_a", "review_b")))
    return spark.createDataFrame(rows, "position int, column_name string")


def normalized_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalised relevance per assessment row."""
    df = assessments_of(spark, data_dir, keep_raw=True)
    return df.select("row_id", F.col("raw_relevance").alias("raw"), "relevance")


def normalized_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalised department per assessment row."""
    df = assessments_of(spark, data_dir, keep_raw=True)
    return df.select("row_id", F.col("raw_area").alias("raw"), "area")


def cleaned_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned subject per assessment row."""
    return assessments_of(spark, data_dir).select("row_id", tx.clean_subject("subject").alias("subject"))


def relevance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal rank and class label of the normalised relevance per assessment row."""
    return assessments_of(spark, data_dir).select(
        "row_id", "relevance", tx.relevance_rank("relevance").alias("rank"),
        tx.relevance_rank("relevance", include_undefined=False).alias("label_rank"))


def applicable_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient applicability flag per assessment row."""
    return assessments_of(spark, data_dir).select(
        "row_id", "applicable", tx.applicable_flag("applicable").alias("flag"))


def applicable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict applicability label per assessment row."""
    return assessments_of(spark, data_dir).select(
        "row_id", "applicable", tx.applicable_label("applicable").alias("label"))


def central_bank_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each assessment's issuer is the central bank."""
    return assessments_of(spark, data_dir).select(
        "row_id", "origin", tx.is_central_bank("origin").alias("central_bank"))


def api_requests(spark: SparkSession, data_dir: str, base_url: str = tx.DEFAULT_API_BASE) -> DataFrame:
    """Notice API request URL per assessment row (null when not routed)."""
    return assessments_of(spark, data_dir).select(
        "row_id", tx.route_request("doc_type", "doc_number", "origin", base_url).alias("api_url"))


def placeholder_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments whose raw subject is not the placeholder."""
    return drop_placeholders(assessments_of(spark, data_dir)).select("row_id", "link", "subject")


def top_assessment_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-rated assessment per notice link, with the link's number of rows."""
    df = assessments_of(spark, data_dir)
    top = top_per_link(df)
    counts = df.where(F.col("link").isNotNull()).groupBy("link").agg(F.count(F.lit(1)).alias("n_rows"))
    return top.join(counts, "link").select("link", "row_id", "relevance", "rank", "applicable", "n_rows")


def subject_area_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department sets and row counts per cleaned subject, before deduplication."""
    kept = drop_placeholders(assessments_of(spark, data_dir)).withColumn("subject", tx.clean_subject("subject"))
    return area_sets(kept, with_counts=True).select("subject", "areas", "n_rows")


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the three relevance training populations per class."""
    return relevance_cohorts(subjects_of(spark, data_dir)).select("cohort", "relevance", "n")


def relevance_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes among applicable rated notices and the largest one."""
    return class_counts(subjects_of(spark, data_dir)).select("relevance", "n", "max_n")


def sorted_relevance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct relevance classes of the subject table in code-point order."""
    return label_positions(subjects_of(spark, data_dir)).select("relevance", "position")


def relevance_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the relevance classes of applicable rated notices."""
    df = rated_applicable(subjects_of(spark, data_dir))
    return label_positions(df, name="code").select("relevance", "code", "n")


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Desk-view verdict columns for each subject-table row."""
    df = subjects_of(spark, data_dir)
    return df.select("link", *tx.verdict_columns("relevance", tx.applicable_flag("applicable")))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the stored tables registered as views
# under their own names.  Tests compare the jobs above with these.

_WS = "(" + "||".join(f"chr({ord(c)})" for c in tx.PY_WHITESPACE) + ")"


def _strip_sql(expr: str) -> str:
    return f"trim({expr}, {_WS})"


UNIFIED_ASSESSMENTS_SQL = f"""
WITH u AS (
  SELECT 'a' AS source, sheet_row, doc_type, doc_number, origin, link, subject, applicable,
         relevance_1 AS raw_relevance, area AS raw_area, issued_on FROM review_a
  UNION ALL
  SELECT 'b', sheet_row, doc_type, norm_number, norm_origin, link, subject, applies_to_company,
         relevance, area, sanctioned_on FROM review_b
)
SELECT row_number() OVER (ORDER BY source, sheet_row) - 1 AS row_id, source, sheet_row, doc_type,
       doc_number, origin, link, subject, applicable,
       CASE WHEN {_strip_sql('raw_relevance')} = 'Indefinida' THEN '0' ELSE {_strip_sql('raw_relevance')} END
         AS relevance,
       CASE WHEN {_strip_sql('raw_area')} IN ('0', 'nan', '') THEN NULL ELSE {_strip_sql('raw_area')} END AS area,
       issued_on, raw_relevance, raw_area
FROM u
"""

CLEAN_SUBJECT_SQL_EXPR = _strip_sql(
    "regexp_replace(translate(replace(subject, '_x000D_', ' '), chr(13) || chr(10), '  '), ' {2,}', ' ', 'g')")

RANK_SQL_EXPR = "CASE relevance WHEN '0' THEN 0 WHEN 'Baixa' THEN 1 WHEN 'Média' THEN 2 WHEN 'Alta' THEN 3 END"

SUBJECT_TABLE_CTE = f"""
WITH ua AS ({UNIFIED_ASSESSMENTS_SQL}),
f AS (SELECT * REPLACE ({CLEAN_SUBJECT_SQL_EXPR} AS subject) FROM ua WHERE subject IS DISTINCT FROM '...'),
top AS (
  SELECT * FROM (SELECT *, {RANK_SQL_EXPR} AS rk FROM f) r
  WHERE link IS NOT NULL AND rk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY rk DESC, row_id) = 1
),
ar AS (SELECT subject, list_sort(list_distinct(list(area) FILTER (WHERE area IS NOT NULL))) AS areas
       FROM f GROUP BY subject),
subjects AS (
  SELECT top.row_id, top.link, top.subject, top.applicable, top.relevance,
         coalesce(ar.areas, []::VARCHAR[]) AS areas
  FROM top LEFT JOIN ar ON top.subject IS NOT DISTINCT FROM ar.subject
)
"""

UNIFIED_ASSESSMENTS_ORACLE = f"""
SELECT row_id, source, sheet_row, doc_type, doc_number, origin, link, subject, applicable, relevance, area,
       issued_on FROM ({UNIFIED_ASSESSMENTS_SQL})
"""

SUBJECT_TABLE_SQL = SUBJECT_TABLE_CTE + "SELECT * FROM subjects"

ALIGNED_REVIEW_B_SQL = """
SELECT sheet_row, doc_type, norm_number AS doc_number, norm_origin AS origin, link, subject,
       applies_to_company AS applicable, relevance, area, sanctioned_on AS issued_on FROM review_b
"""

NORMALIZED_RELEVANCE_SQL = f"SELECT row_id, raw_relevance AS raw, relevance FROM ({UNIFIED_ASSESSMENTS_SQL})"

NORMALIZED_AREA_SQL = f"SELECT row_id, raw_area AS raw, area FROM ({UNIFIED_ASSESSMENTS_SQL})"

CLEANED_SUBJECTS_SQL = f"SELECT row_id, {CLEAN_SUBJECT_SQL_EXPR} AS subject FROM ({UNIFIED_ASSESSMENTS_SQL})"

RELEVANCE_RANKS_SQL = f"""
SELECT row_id, relevance, {RANK_SQL_EXPR} AS rank,
       CASE relevance WHEN 'Baixa' THEN 1 WHEN 'Média' THEN 2 WHEN 'Alta' THEN 3 END AS label_rank
FROM ({UNIFIED_ASSESSMENTS_SQL})
"""

APPLICABLE_FLAGS_SQL = f"""
SELECT row_id, applicable, coalesce(lower({_strip_sql('applicable')}) = 'sim', false) AS flag
FROM ({UNIFIED_ASSESSMENTS_SQL})
"""

APPLICABLE_LABELS_SQL = f"""
SELECT row_id, applicable, CASE applicable WHEN 'Sim' THEN 1 WHEN 'Não' THEN 0 END AS label
FROM ({UNIFIED_ASSESSMENTS_SQL})
"""

CENTRAL_BANK_SQL_EXPR = ("coalesce(contains(lower(origin), 'bacen') OR contains(lower(origin), 'banco central'),"
                         " false)")

CENTRAL_BANK_FLAGS_SQL = f"""
SELECT row_id, origin, {CENTRAL_BANK_SQL_EXPR} AS central_bank FROM ({UNIFIED_ASSESSMENTS_SQL})
"""


def _form_encode_sql(expr: str) -> str:
    return f"replace(url_encode({expr}), '%20', '+')"


ROUTE_SQL_EXPR = f"""
CASE WHEN {CENTRAL_BANK_SQL_EXPR} AND doc_number IS NOT NULL THEN
  CASE WHEN contains(lower(doc_type), 'comunic')
         THEN '{tx.DEFAULT_API_BASE}/exibeoutrasnormas?p1=' || {_form_encode_sql("'COMUNICADO'")}
              || '&p2=' || {_form_encode_sql('doc_number')}
       WHEN contains(lower(doc_type), 'resolu')
         THEN '{tx.DEFAULT_API_BASE}/exibenormativo?p1=' || {_form_encode_sql("'Resolução BCB'")}
              || '&p2=' || {_form_encode_sql('doc_number')}
       WHEN contains(lower(doc_type), 'instr')
         THEN '{tx.DEFAULT_API_BASE}/exibenormativo?p1=' || {_form_encode_sql("'Instrução Normativa BCB'")}
              || '&p2=' || {_form_encode_sql('doc_number')}
  END
END
"""

API_REQUESTS_SQL = f"SELECT row_id, {ROUTE_SQL_EXPR} AS api_url FROM ({UNIFIED_ASSESSMENTS_SQL})"

PLACEHOLDER_FREE_SQL = f"""
SELECT row_id, link, subject FROM ({UNIFIED_ASSESSMENTS_SQL}) WHERE subject IS DISTINCT FROM '...'
"""

TOP_ASSESSMENT_PER_LINK_SQL = f"""
WITH ua AS ({UNIFIED_ASSESSMENTS_SQL}),
n AS (SELECT link, count(*) AS n_rows FROM ua WHERE link IS NOT NULL GROUP BY link),
top AS (
  SELECT * FROM (SELECT *, {RANK_SQL_EXPR} AS rank FROM ua) r
  WHERE link IS NOT NULL AND rank IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY rank DESC, row_id) = 1
)
SELECT top.link, row_id, relevance, rank, applicable, n_rows FROM top JOIN n USING (link)
"""

SUBJECT_AREA_SETS_SQL = f"""
WITH ua AS ({UNIFIED_ASSESSMENTS_SQL}),
f AS (SELECT * REPLACE ({CLEAN_SUBJECT_SQL_EXPR} AS subject) FROM ua WHERE subject IS DISTINCT FROM '...')
SELECT subject,
       coalesce(list_sort(list_distinct(list(area) FILTER (WHERE area IS NOT NULL))), []::VARCHAR[]) AS areas,
       count(*) AS n_rows
FROM f GROUP BY subject
"""

COHORT_SIZES_SQL = SUBJECT_TABLE_CTE + """
SELECT 'applicable_rated' AS cohort, relevance, count(*) AS n FROM subjects
  WHERE applicable IS NOT DISTINCT FROM 'Sim' AND relevance IS DISTINCT FROM '0' GROUP BY relevance
UNION ALL
SELECT 'rated', relevance, count(*) FROM subjects WHERE relevance IS DISTINCT FROM '0' GROUP BY relevance
UNION ALL
SELECT 'applicable', relevance, count(*) FROM subjects WHERE applicable IS NOT DISTINCT FROM 'Sim'
  GROUP BY relevance
"""

RELEVANCE_CLASS_COUNTS_SQL = SUBJECT_TABLE_CTE + """
SELECT relevance, n, max(n) OVER () AS max_n FROM (
  SELECT relevance, count(*) AS n FROM subjects WHERE applicable = 'Sim' AND relevance <> '0' GROUP BY relevance)
"""

SORTED_RELEVANCE_LABELS_SQL = SUBJECT_TABLE_CTE + """
SELECT relevance, CAST(row_number() OVER (ORDER BY relevance) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT relevance FROM subjects WHERE relevance IS NOT NULL)
"""

RELEVANCE_LABEL_CODES_SQL = SUBJECT_TABLE_CTE + """
SELECT relevance, CAST(row_number() OVER (ORDER BY relevance) - 1 AS INTEGER) AS code, n FROM (
  SELECT relevance, count(*) AS n FROM subjects WHERE applicable = 'Sim' AND relevance <> '0' GROUP BY relevance)
"""

VERDICTS_SQL = SUBJECT_TABLE_CTE + f"""
SELECT link,
  CASE lower(relevance) WHEN 'baixa' THEN 1 WHEN 'média' THEN 2 WHEN 'alta' THEN 3 END AS level,
  CASE lower(relevance) WHEN 'baixa' THEN 'BAIXA' WHEN 'média' THEN 'MÉDIA' WHEN 'alta' THEN 'ALTA' END
    AS relevance_upper,
  CASE WHEN coalesce(lower({_strip_sql('applicable')}) = 'sim', false) THEN '{tx.VERDICT_APPLICABLE}'
       ELSE '{tx.VERDICT_NOT_APPLICABLE}' END AS verdict
FROM subjects
"""
