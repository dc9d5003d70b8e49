"""Text of PDF notices, read page by page with a reader that the caller supplies."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regtriage.functions.text import collapse_whitespace
from regtriage.workers import ship_package

# Turns the bytes of a PDF file into one text per page (None for a page without
# text), and raises an error for a file that it cannot read.
PageReader = Callable[[bytes], list]


def pdf_pages(body: Column | str, page_reader: PageReader) -> Column:
    """Page texts of PDF bodies (Arrow-batched); a body the reader rejects gives null."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _pages(bodies: pd.Series) -> pd.Series:
        def one(b):
            if b is None:
                return None
            try:
                return [p if p is not None else None for p in page_reader(bytes(b))]
            except Exception:
                return None
        return bodies.map(one)

    return _pages(F.col(body) if isinstance(body, str) else body)


def pdf_text(pages: Column | str) -> Column:
    """Join page texts with a space (a textless page counts as empty), collapse white space."""
    p = F.col(pages) if isinstance(pages, str) else pages
    return collapse_whitespace(F.array_join(F.transform(p, lambda x: F.coalesce(x, F.lit(""))), " "))
