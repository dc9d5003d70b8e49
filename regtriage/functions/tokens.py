"""Tokenisation column functions for TF-IDF features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more letters, numbers or underscores (accents
# and stop words kept).  Java regexes need the explicit classes: ``\w`` there
# is ASCII-only.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(c: Column | str) -> Column:
    """Lower-cased tokens in order; a null text gives an empty array."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def with_bigrams(tokens: Column | str) -> Column:
    """Tokens followed by each pair of adjacent tokens joined by one space.

    The token array is bound once as a lambda variable: referring to the
    ``tokens`` expression inside the per-token lambda would re-run the
    tokeniser for every token.
    """
    t = F.col(tokens) if isinstance(tokens, str) else tokens

    def unigrams_and_bigrams(arr):
        pairs = F.transform(arr, lambda x, i: F.when(i > 0, F.concat_ws(" ", F.get(arr, i - 1), x)))
        return F.concat(arr, F.array_compact(pairs))

    return F.element_at(F.transform(F.array(t), unigrams_and_bigrams), 1)
