"""Column functions against plain-Python definitions on random text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regtriage.functions import text as tx
from regtriage.functions.tokens import tokenize

# Random cells built from letters, accents, every white-space character and
# the spreadsheet carriage-return escape.
ALPHABET = st.sampled_from(list("aZé ç_0") + list(tx.PY_WHITESPACE) + ["_x000D_", "\r\n", "...", "Indefinida"])
CELLS = st.lists(st.one_of(st.none(), st.lists(ALPHABET, max_size=12).map("".join)), min_size=1, max_size=40)


def py_clean_subject(s):
    if s is None:
        return None
    s = s.replace("_x000D_", " ").replace("\r", " ").replace("\n", " ")
    while "  " in s:
        s = s.replace("  ", " ")
    return s.strip()


def py_relevance(s):
    if s is None:
        return None
    s = s.strip()
    return "0" if s == "Indefinida" else s


def py_area(s):
    if s is None:
        return None
    s = s.strip()
    return None if s in ("0", "nan", "") else s


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(cells=CELLS)
def test_cell_functions_match_python(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = df.select("i", tx.py_strip("c").alias("strip"), tx.clean_subject("c").alias("clean"),
                    tx.normalize_relevance("c").alias("rel"), tx.normalize_area("c").alias("area"),
                    tx.collapse_whitespace("c").alias("ws"), tx.applicable_flag("c").alias("flag")).collect()
    for r in got:
        c = cells[r.i]
        assert r.strip == (None if c is None else c.strip())
        assert r.clean == py_clean_subject(c)
        assert r.rel == py_relevance(c)
        assert r.area == py_area(c)
        assert r.ws == (None if c is None else " ".join(c.split()))
        assert r.flag == (isinstance(c, str) and c.strip().lower() == "sim")


def test_tokens_match_python_rule(spark):
    import re
    texts = ["Resolução nº 12 é média_x a", "ÁGUA e   Água", "x1 2 __ a-b", "", None, "Crédito rural"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(tokenize("t").alias("k")).collect()]
    rule = re.compile(r"[^\W]{2,}")
    assert got == [rule.findall((t or "").lower()) for t in texts]
