"""Exact copies against SQL over the stored tables, and on odd rows."""

import hashlib

import pytest

from regtriage.llm import exact_copies
from regtriage.llm.exact_copies import EXACT_COPIES_SQL, mark_exact_copies
from tests.compare import assert_same


@pytest.mark.parametrize("bits", [1, 4])
def test_exact_copies_equal_sql(spark, sf001, monkeypatch, bits):
    monkeypatch.setattr(exact_copies, "ROUND_BITS", bits)
    assert_same(mark_exact_copies(spark.read.parquet(f"{sf001}/documents.parquet").repartition(13)), sf001, EXACT_COPIES_SQL)


def test_exact_copies_of_odd_rows(spark):
    rows = [(3, "a  b"), (2, "a\t\nb"), (9, "a b "), (5, None), (4, ""), (None, ""), (None, "x"), (7, "y"), (7, "y"), (8, "é " * 200_000)]
    rows += [(100 + k, "same") for k in range(500)]
    documents = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, digest string, run int").repartition(7)
    found = mark_exact_copies(documents).collect()
    assert len(found) == len(rows)
    of = {r.doc_id: r for r in found if r.doc_id is not None}
    assert (of[3].keep_id, of[2].keep_id, of[9].keep_id, of[5].keep_id, of[8].keep_id) == (2, 2, 9, 4, 8)
    assert (of[3].kept, of[2].kept, of[4].kept, of[5].kept) == (False, True, True, False)
    assert of[2].text_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found if r.doc_id is None) == [(0, 1, True), (4, 3, False)]
    assert sorted(r.kept for r in found if r.doc_id == 7) == [False, True]  # one of two rows with the same id
    assert all((r.keep_id, r.group_size) == (100, 500) for k, r in of.items() if k >= 100)
    assert mark_exact_copies(documents.limit(0)).count() == 0
