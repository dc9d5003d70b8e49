"""Secrets in texts: known shapes, and literals assigned to sensitive names.

Three patterns find values of known shape.  Beyond them, source code and
configuration are read as pairs of a name and a literal: assignments (with or
without a type, to a variable, a key or a subscript), arguments (``set("name",
"value")``) and markup elements.  The value may be a string of any kind, also in
brackets or among the arguments of a call (``getenv("NAME", "default")``), or a bare
word.  Names that hold a literal are followed through later assignments (``KEY =
"..."`` and then ``password = KEY``), and each literal is scored by the most sensitive
name that it reaches and by how much it looks like a real credential.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtriage.workers import ship_package

KINDS = ("assign", "access", "hex", "named")

_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

# The type in ``name: type = value`` (Python, TypeScript, Rust) and ``name type = value`` (Go).
_TYPE = r"""(?:&(?:'\w++[ \t]++)?+)?+[A-Za-z_][\w.]*+(?:\[[^\]\n]{0,80}\]++|<[^>\n]{0,80}>++)*+\??+"""
_TYPED = (
    rf"""(?:[ \t]*+:[ \t]*+{_TYPE}(?:[ \t]*+\|[ \t]*+{_TYPE})*+"""
    r"""|(?<!\bconst)(?<!\bvar)(?<!\blet)[ \t]++(?:\*|\[\d*\])*+(?:string|byte|rune)\b)[ \t]*+"""
    # Without spaces around it, the sign may be the end of a bare value in Base64.
    r"""(?:=(?=[ \t]*+["'])|(?<=[ \t])=(?=[ \t]))"""
)
# A string as source code writes it; its text is in one of five groups.
_STRING = (
    r"""(?:[bBfFrRuU]{1,2}(?=["']))?+(?:\"{3}((?:[^"\\]|\\.|"(?!""))*+)"{3}|'{3}((?:[^'\\]|\\.|'(?!''))*+)'{3}"""
    r"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`]*+)`)"""
)
# A name (perhaps a key or subscript), perhaps a type, an assignment sign, perhaps
# open brackets, and a string or a bare value.
# Possessive quantifiers keep the search linear on very long words and lines.
_PAIR = re.compile(
    rf"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?(?:[ \t]*+\])?+(?:{_TYPED}|[ \t]*+(?::=|=>|:|=(?!=)))[ \t]*+"""
    rf"""(?:(?:\(\s*+)*+{_STRING}|([^\s"'`#;,<>(){{}}\[\]]++))""", re.S
)
# The first two arguments of a call, if both are strings and the first is a name.
_ARGUMENTS = re.compile(rf"""(?<=\w)\(\s*+["']([A-Za-z_][\w.-]*+)["']\s*+,\s*+{_STRING}""", re.S)
_ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?+>\s*+([^<>\s](?:[^<>]*[^<>\s])?)\s*+</")
# Strings and brackets, to read the arguments of a call up to its end.
_IN_CALL = re.compile(rf"{_STRING}|([()])|\n\s*\n", re.S)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
# Whole values that stand for a credential: variables, format fields, names in
# brackets, runs of x or *, and addresses without a part that could be a key.
_TEMPLATE = re.compile(
    r"""\$\{[\w.:-]+\}|\$\([^()]*\)|\$(?:[A-Za-z_]+(?:\.[A-Za-z_]+|-)?|[A-Z_][A-Z0-9_]*)|%[a-z]|%\(\w+\)[a-z]|%[A-Za-z_]+%"""
    r"""|\{\{[^{}]*\}\}|\{[\w.:-]*\}|<[\w.:/-]+>|\[[\w.:-]+\]|[xX*._-]+|\*+[A-Za-z]+\*+"""
    r"""|https?://(?!\S*[A-Za-z0-9]{20})[^\s@?]+"""
)
# Words that say "put your own here", perhaps with others and a short number.
_STAND_IN = "placeholder|undefined|changeme|changeit|example|replace|change|insert|dummy|false|your|none|null|true|todo"
_PLACEHOLDER = re.compile(
    rf"(?i)(?=.*(?:{_STAND_IN}))(?:(?>{_STAND_IN}|credentials?|passphrase|password|passwd|access|client|secret|string|token"
    r"|value|admin|auth|here|pass|this|user|with|api|key|the|pwd|db|id|in|it|me|my|to)[\s._-]*+)++\d{0,3}"
)

# How surely a part of a name means a credential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "apikey": 0.9, "privatekey": 0.9, "accesskey": 0.9, "auth": 0.7, "pass": 0.7,
}
REPORTED = 0.5
_ANY_SENSITIVE = re.compile("(?i)passw|passphrase|pwd|secret|credential|token|key|auth|pass")
_CASE_CHANGE = re.compile("[a-z][A-Z]")


def name_weight(name: str) -> float:
    """The weight of the most sensitive part, or pair of parts, of a name."""
    parts = [p.lower() for p in _PARTS.findall(name)]
    pairs = [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE.get(p, 0.0) for p in parts + pairs), default=0.0)


def literal_strength(value: str) -> float:
    """0 for placeholders, short values and plain words, up to 1 for 40 bits of entropy or more."""
    # Letters alone are words or names, unless their case changes as it does by chance.
    plain = value.isalpha() and len(_CASE_CHANGE.findall(value)) < 3
    if len(value) < 8 or " " in value or plain or _TEMPLATE.fullmatch(value) or _PLACEHOLDER.fullmatch(value):
        return 0.0
    counts = Counter(value).values()
    return min(1.0, -sum(n * math.log2(n / len(value)) for n in counts) / 40)


def _arguments(text: str, start: int) -> tuple[list[tuple[int, int]], int]:
    """Spans of the strings in the call whose bracket opens at ``start``, and where the call ends."""
    found, depth, end = [], 0, len(text)
    for m in _IN_CALL.finditer(text, start):
        if m.lastindex is None:  # an empty line ends what was no call
            end = m.start()
            break
        if m[6] is None:
            found.append(m.span(m.lastindex))
        else:
            depth += 1 if m[6] == "(" else -1
            if not depth:
                end = m.end()
                break
    return found, end


def named_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name."""
    if not _ANY_SENSITIVE.search(text):
        return []
    held: dict[str, tuple[int, int]] = {}  # the literal that a name holds
    best: dict[tuple[int, int], float] = {}

    def reaches(span: tuple[int, int], name: str) -> None:
        best[span] = max(best.get(span, 0.0), name_weight(name))

    read: dict[float, int] = {}  # by weight, how far the arguments of calls have been read
    for m in _PAIR.finditer(text):
        bare = m.lastindex == 7
        if bare and text.startswith("(", m.end()):
            weight = name_weight(m[1])
            if weight and read.get(weight, 0) <= m.end():
                spans, read[weight] = _arguments(text, m.end())
                for span in spans:
                    reaches(span, m[1])
            continue
        span = held.get(m[7], m.span(7)) if bare else m.span(m.lastindex)
        held[m[1]] = span
        reaches(span, m[1])
    for pattern in (_ARGUMENTS, _ELEMENT):
        for m in pattern.finditer(text):
            reaches(m.span(m.lastindex), m[1])
    return [s for s, weight in best.items() if weight and weight * literal_strength(text[slice(*s)]) >= REPORTED]


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and then in the order of KINDS."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    shaped = list(found)
    for start, end in named_literals(text):
        if not any(a <= start and end <= b for a, b, _ in shaped):
            found.append((start, end, "named"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(5)]
        for text in batch["text"]:
            spans = find_secrets(text.as_py() or "")
            shaped = [s for s in spans if s[2] != "named"]
            for column, kind in zip(columns, KINDS[:3]):
                column.append(sum(s[2] == kind for s in shaped))
            columns[3].append(hashlib.sha256(_joined(shaped).encode()).hexdigest())
            columns[4].append(_joined(spans))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
        )


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists all findings as kind:start:end in code points, end exclusive;
    ``base_sha256`` is the digest of that list without the ``named`` ones.  Takes
    the columns doc_id and text and ignores others.  A null text counts as empty.
    """
    ship_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(
        _scanned, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def masked(text: str, mask: str = "[SECRET]") -> str:
    """The text with every secret replaced; overlapping ones together."""
    out, done = [], 0
    for start, end, _ in find_secrets(text):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _mask_column(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else masked(t))


def mask_secrets(text: Column) -> Column:
    """The text column with secrets replaced by a mark; null stays null."""
    return F.pandas_udf(_mask_column, "string")(text)
