"""Published tables: replaced whole, described column by column, and brought up to date."""

from pyspark.sql import functions as F

from regtriage.functions.text import relevance_rank
from regtriage.plans import publish as P
from regtriage.plans.assessments import assessments_of, subject_table, subjects_of, unify_assessments
from regtriage.plans.fulltext import fulltexts_of
from regtriage.sources.tables import read_table


def test_publishing_replaces_and_describes(spark, sf001, odd, tmp_path):
    path = str(tmp_path / "published")
    P.publish_tables(spark, odd, path=path)
    report = P.publish_tables(spark, sf001, path=path).collect()
    tables = {"assessments": assessments_of(spark, sf001), "subjects": subjects_of(spark, sf001),
              "fulltexts": fulltexts_of(spark, sf001, None)}
    assert {r.table_name for r in report} == set(tables)
    for name, table in tables.items():
        rows = {r.column_name: r for r in report if r.table_name == name}
        assert [(c, rows[c].data_type) for c in table.columns] == table.dtypes and len(rows) == len(table.columns)
        assert {r.n_rows for r in rows.values()} == {table.count()}
        assert {c: r.n_null for c, r in rows.items()} == {c: table.where(F.col(c).isNull()).count() for c in table.columns}
        stored = P.published_table(spark, path, name)
        assert stored.exceptAll(table).count() == 0
    counts = {r.table_name: r.n_rows for r in P.table_row_counts(spark, sf001).collect()}
    assert counts == {name: table.count() for name, table in tables.items()}


def test_monthly_export_changes(spark, sf001, tmp_path):
    path = str(tmp_path / "subjects")
    changes = P.apply_monthly_export(spark, sf001, path).cache()
    a, b = (read_table(spark, sf001, t) for t in ("review_a", "review_b"))
    old = {r.link: r for r in subject_table(unify_assessments(a, b.limit(0))).collect()}
    new = {r.link: r for r in subjects_of(spark, sf001).collect()}
    columns = ("subject", "applicable", "relevance", "areas")

    def values(row):
        return tuple(row[c] for c in columns) if row else (None,) * 4

    want = {(k, "changed" if k in old else "added", *[tuple(v) if isinstance(v, list) else v for pair in zip(values(old.get(k)), values(r)) for v in pair])
            for k, r in new.items() if k not in old or values(old[k]) != values(r)}
    got = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in changes.collect()}
    assert got == want and {r[1] for r in got} == {"added", "changed"} and old.keys() <= new.keys()
    worse = changes.where(relevance_rank("relevance") < relevance_rank("old_relevance"))
    assert worse.count() == 0
    # Applying the same export again changes nothing.
    before = P.published_table(spark, path, "subjects").collect()
    assert P.apply_monthly_export(spark, sf001, path).exceptAll(changes).count() == 0
    assert sorted(before) == sorted(P.published_table(spark, path, "subjects").collect())
