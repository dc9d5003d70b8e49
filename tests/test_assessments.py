import pytest
from pyspark.sql import functions as F

from regtriage.plans import assessments as A
from tests.compare import assert_same

CASES = [
    (A.unified_assessments_job, A.UNIFIED_ASSESSMENTS_ORACLE),
    (A.subject_table_job, A.SUBJECT_TABLE_SQL),
    (A.aligned_review_b, A.ALIGNED_REVIEW_B_SQL),
    (A.normalized_relevance, A.NORMALIZED_RELEVANCE_SQL),
    (A.normalized_area, A.NORMALIZED_AREA_SQL),
    (A.cleaned_subjects, A.CLEANED_SUBJECTS_SQL),
    (A.relevance_ranks, A.RELEVANCE_RANKS_SQL),
    (A.applicable_flags, A.APPLICABLE_FLAGS_SQL),
    (A.applicable_labels, A.APPLICABLE_LABELS_SQL),
    (A.central_bank_flags, A.CENTRAL_BANK_FLAGS_SQL),
    (A.api_requests, A.API_REQUESTS_SQL),
    (A.placeholder_free, A.PLACEHOLDER_FREE_SQL),
    (A.top_assessment_per_link, A.TOP_ASSESSMENT_PER_LINK_SQL),
    (A.subject_area_sets, A.SUBJECT_AREA_SETS_SQL),
    (A.cohort_sizes, A.COHORT_SIZES_SQL),
    (A.relevance_class_counts, A.RELEVANCE_CLASS_COUNTS_SQL),
    (A.sorted_relevance_labels, A.SORTED_RELEVANCE_LABELS_SQL),
    (A.relevance_label_codes, A.RELEVANCE_LABEL_CODES_SQL),
    (A.verdicts, A.VERDICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_shared_columns(spark, sf001):
    rows = [tuple(r) for r in A.shared_columns(spark, sf001).collect()]
    assert rows == [(0, "sheet_row"), (1, "doc_type"), (2, "doc_number"), (3, "origin"), (4, "link"),
                    (5, "subject"), (6, "applicable"), (7, "relevance_1"), (9, "area"), (10, "issued_on")]


def _golden(spark):
    # Made-up assessments covering ties, nulls, placeholders and sentinels.
    rows = [
        (0, "a", "Crédito_x000D_\n rural ", "Não", "Baixa", "X"),
        (1, "a", "Crédito rural", "Sim", " Alta ", "Y"),
        (2, "a", "Crédito rural", "Não", "Alta", "Y"),
        (3, "b", "Crédito rural", "Não", "Indefinida", "0"),
        (4, "c", "...", "Sim", "Alta", "Z"),
        (5, "c", " ... ", " sim ", "Baixa", None),
        (6, "d", "Câmbio", "Sim", None, "X"),
        (7, None, "Câmbio", "Sim", "Alta", "X"),
        (8, "e", None, None, "Média", " Y "),
    ]
    df = spark.createDataFrame(rows, "row_id long, link string, subject string, applicable string, "
                                     "relevance string, area string")
    return df.withColumns({"relevance": A.tx.normalize_relevance("relevance"),
                           "area": A.tx.normalize_area("area")})


def test_subject_table_golden(spark):
    got = sorted(tuple(r) for r in A.subject_table(_golden(spark)).collect())
    assert got == [
        (1, "a", "Crédito rural", "Sim", "Alta", ["X", "Y"]),
        (3, "b", "Crédito rural", "Não", "0", ["X", "Y"]),
        (5, "c", "...", " sim ", "Baixa", []),
        (8, "e", None, None, "Média", ["Y"]),
    ]


def test_row_ids_do_not_depend_on_partitioning(spark, sf001):
    a = A.read_table(spark, sf001, "review_a")
    b = A.read_table(spark, sf001, "review_b")
    one = A.unify_assessments(a.repartition(1), b.repartition(1)).select("row_id", "source", "sheet_row")
    many = A.unify_assessments(a.repartition(13), b.repartition(5)).select("row_id", "source", "sheet_row")
    assert sorted(one.collect()) == sorted(many.collect())
    ids = [r.row_id for r in one.collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_clean_subject_laws(spark, sf001):
    df = A.cleaned_subjects(spark, sf001)
    again = df.select(A.tx.clean_subject("subject").alias("s2"), "subject")
    assert again.where(~F.col("s2").eqNullSafe(F.col("subject"))).count() == 0
    assert df.where(F.col("subject").rlike("[\r\n]|  ")).count() == 0


REPORTS = [
    ("assessment_conflicts", "ASSESSMENT_CONFLICTS_SQL"),
    ("department_workload", "DEPARTMENT_WORKLOAD_SQL"),
    ("fetch_retry_report", "FETCH_RETRY_REPORT_SQL"),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[r[0] for r in REPORTS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_expected_sql(spark, request, which, job, sql):
    from regtriage.plans import reports as R
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(R, job)(spark, data_dir), data_dir, getattr(R, sql))
