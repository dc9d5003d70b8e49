"""Spliced encodings equal those of the whole text."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from regtriage.llm.token_counts import PieceEncoder, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ENCODER = PieceEncoder(MODEL)

# Made-up fragments: words, runs of spaces, tabs, text without spaces, rare characters, marks of special tokens.
PARTS = ["the", " and", "  ", "     x", "\t", "\n\n", "é", "漢字", "ሴ", "🧿", "<s>", "</s>", "▁", "aaaaaaa", "123456", " of ", "=====", "\x00"]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(PARTS), min_size=1, max_size=120), st.integers(8, 60), st.integers(2, 12))
def test_spliced_equals_whole(parts, chunk, overlap):
    text = "".join(parts)
    assert ENCODER.encode_long(text, chunk, overlap) == ENCODER.model.encode(text)


def test_text_without_a_stable_place_is_encoded_whole():
    text = "a" * 500
    assert ENCODER.encode_long(text, 20, 4) == ENCODER.model.encode(text)


def test_counts(spark):
    long_text = "the quick brown fox " * 5000
    rows = [(1, "Hello world", "x"), (2, None, "x"), (3, "", None), (4, long_text, "x"), (4, long_text, "x")]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), MODEL).collect()
    want = [(i, len((t or "").encode()), len(ENCODER.model.encode(t or ""))) for i, t, _ in rows]
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == want
    assert [r.over_limit for r in sorted(found)] == [False, False, False, True, True]


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
