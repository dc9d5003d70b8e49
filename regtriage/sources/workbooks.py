"""Read a folder of assessment workbooks (.xlsx) into typed rows.

Each workbook is one task: ``binaryFile`` lists and loads the files on the
executors and ``mapInPandas`` reads the first sheet's cells with the standard
library (an .xlsx file is a zip of XML parts), taking the first row as
header.  Values are typed by the caller's declared schema.  Workbooks scale by
file count only, so convert them to Parquet once and work from that.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regtriage.workers import ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day zero of spreadsheet date serial numbers.
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
# Rows that a task holds at a time, however long its sheets are.
FRAME_ROWS = 5_000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _each(part, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of an XML part, one at a time; each is emptied after use."""
    for _, node in ET.iterparse(part):
        if node.tag == f"{{{_NS['m']}}}{tag}":
            yield node
            node.clear()


def iter_first_sheet(data: bytes) -> Iterator[tuple[int, list]]:
    """(row number, cell texts) of the first sheet; shared and inline strings resolved."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _each(part, "si")]
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rid)
        with z.open("xl/" + target.lstrip("/").removeprefix("xl/")) as sheet:
            for row in _each(sheet, "row"):
                cells = {}
                for c in row.findall("m:c", _NS):
                    t = c.get("t")
                    v = c.find("m:v", _NS)
                    if t == "s":
                        val = shared[int(v.text)] if v is not None else None
                    elif t == "inlineStr":
                        is_ = c.find("m:is", _NS)
                        val = _text(is_) if is_ is not None else None
                    else:
                        val = v.text if v is not None else None
                    cells[_column_index(c.get("r"))] = val
                width = max(cells) + 1 if cells else 0
                yield int(row.get("r")), [cells.get(i) for i in range(width)]


def first_sheet_rows(data: bytes) -> list[tuple[int, list]]:
    """All rows of ``iter_first_sheet``."""
    return list(iter_first_sheet(data))


def _convert(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(float(value))
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, T.DateType):
        try:
            return (_EXCEL_EPOCH + dt.timedelta(days=float(value))).date()
        except ValueError:
            return dt.date.fromisoformat(value[:10])
    if isinstance(dtype, T.TimestampType):
        try:
            return _EXCEL_EPOCH + dt.timedelta(days=float(value))
        except ValueError:
            return dt.datetime.fromisoformat(value)
    raise TypeError(f"unsupported column type {dtype}")


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder``, typed by ``schema``.

    Output columns: ``file``, ``sheet_row`` (the spreadsheet row number), then
    the schema's fields, matched to header cells by name (absent ones null).
    """
    out_schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("sheet_row", T.LongType()),
                               *[f for f in schema.fields if f.name != "sheet_row"]])
    fields = [f for f in schema.fields if f.name != "sheet_row"]

    def records(path, content):
        sheet = iter_first_sheet(bytes(content))
        _, titles = next(sheet, (0, []))
        header = [h.strip() if isinstance(h, str) else h for h in titles]
        pos = {h: i for i, h in enumerate(header) if h is not None}
        for number, cells in sheet:
            rec = {"file": path, "sheet_row": number}
            for f in fields:
                i = pos.get(f.name)
                rec[f.name] = _convert(cells[i] if i is not None and i < len(cells) else None, f.dataType)
            yield rec

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                found = records(path, content)
                while rows := list(islice(found, FRAME_ROWS)):
                    yield pd.DataFrame(rows, columns=out_schema.fieldNames())

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    return files.mapInPandas(parse, out_schema)
