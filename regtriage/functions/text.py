"""Column functions for cleaning and normalising assessment cells.

Every function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so it runs inside whole-stage code generation with no Python on
the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.strip()`` / ``str.split()`` treat as white
# space (``str.isspace``).  Java's ``\s`` misses U+001C..U+001F, so the set is
# derived from the rule rather than from a regex class.
PY_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

# Relevance scale used by the assessment workbooks: the undefined value "0"
# and the three ratings, low to high.
RELEVANCE_RANKS = {"0": 0, "Baixa": 1, "Média": 2, "Alta": 3}
RATED_CLASSES = ("Alta", "Baixa", "Média")
UNDEFINED_RELEVANCE = "0"
UNDEFINED_RELEVANCE_WORD = "Indefinida"
# Department cells that mean "no department".
AREA_PLACEHOLDERS = ("0", "nan", "")
# Subject cell that stands for "no subject given".
SUBJECT_PLACEHOLDER = "..."
# Spreadsheet escape of a carriage return inside a cell.
SPREADSHEET_CR = "_x000D_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def py_strip(c: Column | str) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every run of white space into one space and strip the ends."""
    # Cheaper than one pattern that tests every character for each kind of white space.
    spaced = F.translate(_col(c), PY_WHITESPACE, " " * len(PY_WHITESPACE))
    return F.btrim(F.regexp_replace(spaced, " {2,}", " "))


def normalize_relevance(c: Column | str) -> Column:
    """Strip a relevance cell; the whole value ``Indefinida`` becomes ``"0"``."""
    s = py_strip(c)
    return F.when(s == UNDEFINED_RELEVANCE_WORD, F.lit(UNDEFINED_RELEVANCE)).otherwise(s)


def normalize_area(c: Column | str) -> Column:
    """Strip a department cell; the placeholders ``0``, ``nan`` and ``""`` become null."""
    s = py_strip(c)
    return F.when(~s.isin(*AREA_PLACEHOLDERS), s)


def clean_subject(c: Column | str) -> Column:
    """Spreadsheet CR escapes and line breaks to spaces, collapse space runs, strip.

    Tabs and no-break spaces inside the text stay: only U+0020 runs collapse.
    """
    s = F.replace(_col(c), F.lit(SPREADSHEET_CR), F.lit(" "))
    s = F.translate(s, "\r\n", "  ")
    s = F.regexp_replace(s, " {2,}", " ")
    return py_strip(s)


def relevance_rank(c: Column | str, include_undefined: bool = True) -> Column:
    """Ordinal rank of a normalised relevance: ``0`` 0, Baixa 1, Média 2, Alta 3.

    With ``include_undefined=False`` the undefined value ``"0"`` is unranked
    too, which gives the class label used for training.
    """
    c = _col(c)
    out = None
    for value, rank in RELEVANCE_RANKS.items():
        if value == UNDEFINED_RELEVANCE and not include_undefined:
            continue
        out = F.when(c == value, F.lit(rank)) if out is None else out.when(c == value, F.lit(rank))
    return out.cast("int")


def applicable_flag(c: Column | str) -> Column:
    """Lenient applicability: stripped, lower-cased cell equals ``sim``; never null."""
    return F.coalesce(F.lower(py_strip(c)) == "sim", F.lit(False))


def applicable_label(c: Column | str) -> Column:
    """Strict applicability label: ``Sim`` 1, ``Não`` 0, anything else null."""
    c = _col(c)
    return F.when(c == "Sim", F.lit(1)).when(c == "Não", F.lit(0)).cast("int")


def is_central_bank(origin: Column | str) -> Column:
    """Issuer mentions the central bank (``bacen`` or ``banco central``); never null."""
    o = F.lower(_col(origin))
    return F.coalesce(o.contains("bacen") | o.contains("banco central"), F.lit(False))


# Notice API routing rules, tried in order against the lower-cased notice
# type: (substring, endpoint, type parameter).
ROUTING_RULES = (
    ("comunic", "exibeoutrasnormas", "COMUNICADO"),
    ("resolu", "exibenormativo", "Resolução BCB"),
    ("instr", "exibenormativo", "Instrução Normativa BCB"),
)
DEFAULT_API_BASE = "https://api.bc.example/conteudo/app/normativos"


def form_encode(c: Column | str) -> Column:
    """``application/x-www-form-urlencoded`` UTF-8 encoding as Python's ``urlencode``.

    Java's encoder keeps ``*`` and escapes ``~``; Python does the opposite.
    """
    e = F.url_encode(_col(c))
    return F.replace(F.replace(e, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def _first_route(doc_type: Column | str, rules) -> tuple[Column, Column]:
    """Endpoint and type parameter of the first rule that matches the notice type, else null."""
    t = F.lower(_col(doc_type))
    matched = [F.when(t.contains(needle), F.struct(F.lit(ep).alias("endpoint"), F.lit(typ).alias("p1"))) for needle, ep, typ in rules]
    route = F.coalesce(*matched)
    return route["endpoint"], route["p1"]


def route_request(
    doc_type: Column | str,
    number: Column | str,
    origin: Column | str,
    base_url: str = DEFAULT_API_BASE,
    rules=ROUTING_RULES,
) -> Column:
    """Notice API URL for a central-bank notice, by the first matching rule, else null."""
    number = _col(number)
    endpoint, p1 = _first_route(doc_type, rules)
    url = F.concat(
        F.lit(base_url.rstrip("/") + "/"), endpoint,
        F.lit("?p1="), form_encode(p1), F.lit("&p2="), form_encode(number),
    )
    return F.when(is_central_bank(origin) & number.isNotNull(), url)


# The page that shows a notice to readers; the notice API expects it as Referer.
DEFAULT_NOTICE_PAGE = "https://www.bc.example/estabilidadefinanceira/exibenormativo"


def notice_page(doc_type: Column | str, number: Column | str, page: str = DEFAULT_NOTICE_PAGE, rules=ROUTING_RULES) -> Column:
    """The notice's own page, with type and number as they stand; null where no rule matches."""
    return F.concat(F.lit(f"{page}?tipo="), _first_route(doc_type, rules)[1], F.lit("&numero="), _col(number))


def argmax_label(scores: Column | str, labels) -> Column:
    """Class name at the first maximum of a score array (ties go to the earlier class).

    The scores are bound once as a lambda variable, so an expensive score
    expression (a model's output) is evaluated a single time.
    """
    names = F.array(*[F.lit(x) for x in labels])

    def pick(a):
        return F.element_at(names, F.array_position(a, F.array_max(a)).cast("int"))

    return F.element_at(F.transform(F.array(_col(scores)), pick), 1)


# Levels and captions shown by the triage desk view per relevance word.
VERDICT_LEVELS = (("baixa", 1, "BAIXA"), ("média", 2, "MÉDIA"), ("alta", 3, "ALTA"))
VERDICT_APPLICABLE = "✓ APLICÁVEL"
VERDICT_NOT_APPLICABLE = "✕ NÃO APLICÁVEL"


def verdict_columns(relevance: Column | str, applicable: Column | str) -> list[Column]:
    """``level``, ``relevance_upper`` and ``verdict`` columns of the triage view."""
    low = F.lower(_col(relevance))
    level = None
    upper = None
    for word, lvl, caption in VERDICT_LEVELS:
        level = F.when(low == word, F.lit(lvl)) if level is None else level.when(low == word, F.lit(lvl))
        upper = F.when(low == word, F.lit(caption)) if upper is None else upper.when(low == word, F.lit(caption))
    verdict = F.when(F.coalesce(_col(applicable), F.lit(False)), F.lit(VERDICT_APPLICABLE)).otherwise(
        F.lit(VERDICT_NOT_APPLICABLE))
    return [level.cast("int").alias("level"), upper.alias("relevance_upper"), verdict.alias("verdict")]


def code_point_length(c: Column | str) -> Column:
    """Length in code points, 0 for null."""
    return F.coalesce(F.length(_col(c)), F.lit(0))
