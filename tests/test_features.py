import pytest
from pyspark.sql import functions as F

from regtriage.functions.tokens import tokenize, with_bigrams
from regtriage.operators import features as fx
from regtriage.plans import features as P
from tests.compare import assert_same

CASES = [
    (P.subject_tokens, P.SUBJECT_TOKENS_SQL),
    (P.subject_terms, P.SUBJECT_TERMS_SQL),
    (P.capped_vocabulary, P.CAPPED_VOCABULARY_SQL),
    (P.subject_idf, P.SUBJECT_IDF_SQL),
    (P.subject_tfidf, P.SUBJECT_TFIDF_SQL),
    (P.subject_tfidf_sublinear, P.SUBJECT_TFIDF_SUBLINEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_tokens_and_bigrams(spark):
    df = spark.createDataFrame([("Resolução nº 12 é média_x a",), ("crédito e câmbio",), (None,)], "s string")
    got = [(r.t, r.b) for r in df.select(tokenize("s").alias("t"), with_bigrams(tokenize("s")).alias("b")).collect()]
    assert got[0][0] == ["resolução", "nº", "12", "média_x"]
    assert got[1] == (["crédito", "câmbio"], ["crédito", "câmbio", "crédito câmbio"])
    assert got[2] == ([], [])


def _docs(spark):
    # The three-document corpus of the documented TF-IDF example.
    return spark.createDataFrame([(0, "Crédito rural rural"), (1, "crédito e câmbio"), (2, "a")],
                                 "id long, s string").select("id", tokenize("s").alias("t"))


def test_tfidf_golden_long_and_vectors(spark):
    docs = _docs(spark)
    tf = fx.term_counts(docs, "id", "t")
    idf = fx.fit_idf(tf, "id", 3)
    idfs = {r.term: r.idf for r in idf.collect()}
    assert idfs["crédito"] == pytest.approx(1.287682, abs=1e-6)
    assert idfs["rural"] == pytest.approx(1.693147, abs=1e-6)
    long = {(r.id, r.term): r.weight for r in fx.tfidf_long(tf, "id", idf).collect()}
    assert long[(0, "crédito")] == pytest.approx(0.355432, abs=1e-6)
    assert long[(0, "rural")] == pytest.approx(0.934702, abs=1e-6)
    assert long[(1, "câmbio")] == pytest.approx(0.795961, abs=1e-6)
    assert not any(k[0] == 2 for k in long)
    sub = {(r.id, r.term): r.weight for r in fx.tfidf_long(tf, "id", idf, sublinear=True).collect()}
    assert sub[(0, "crédito")] == pytest.approx(0.409742, abs=1e-6)
    model = fx.fit_tfidf(docs, "id", "t")
    vec = {r.id: r.features for r in model.to_vectors(docs, "t").collect()}
    assert vec[2].numNonzeros() == 0
    as_long = {(i, model.vocabulary[j]): v for i, x in vec.items() for j, v in zip(x.indices, x.values)}
    assert as_long == pytest.approx(long)
    unseen = spark.createDataFrame([(9, "rural novo")], "id long, s string").select("id", tokenize("s").alias("t"))
    v = model.to_vectors(unseen, "t").first().features
    assert list(v.values) == pytest.approx([1.0])
    sub_model = fx.fit_tfidf(docs, "id", "t", sublinear=True)
    sv = {r.id: r.features for r in sub_model.to_vectors(docs, "t").collect()}
    as_sub = {(i, sub_model.vocabulary[j]): v for i, x in sv.items() for j, v in zip(x.indices, x.values)}
    assert as_sub == pytest.approx(sub)


def test_norms_are_one(spark, sf001):
    w = P.subject_tfidf(spark, sf001)
    bad = w.groupBy("row_id").agg(F.sum(F.col("weight") ** 2).alias("s")).where(F.abs(F.col("s") - 1) > 1e-9)
    assert bad.count() == 0


def test_rare_terms_join_apart_from_frequent_ones(spark, sf001, monkeypatch):
    monkeypatch.setattr(fx, "FREQUENT_TERMS", 7)
    assert_same(P.subject_tfidf(spark, sf001), sf001, P.SUBJECT_TFIDF_SQL)
