"""Distributed ingest of a folder of spreadsheet workbooks (.xlsx).

Each workbook is decoded on an executor (``binaryFile`` then
``mapInPandas``): the first sheet is read with the standard-library zip and
XML parsers, the first row gives the column names, and every cell comes out
as text -- shared and inline strings as stored (phonetic guide runs
skipped), numbers as digits without a ``.0`` when integral, date-styled
numbers as ISO dates, empty cells as null.  Columns are bound by header
name.  Parallelism is one task per workbook.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_R = "http://schemas.openxmlformats.org/package/2006/relationships"
# Built-in number formats that display a date or time.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_SPREADSHEET_EPOCH = dt.datetime(1899, 12, 30)


def _q(tag: str) -> str:
    return f"{{{_M}}}{tag}"


def _text_of(node) -> str:
    """Text of a string item: plain ``t`` or rich-text runs, phonetic runs skipped."""
    parts = []
    for child in node:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            t = child.find(_q("t"))
            parts.append(t.text or "" if t is not None else "")
    return "".join(parts)


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_q('sheets')}/{_q('sheet')}")
    rid = sheet.get(f"{{{_R}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{_PKG_R}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = st.find(_q("numFmts"))
    if fmts is not None:
        for f in fmts:
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", ""))
            custom[int(f.get("numFmtId"))] = bool(re.search(r"[ymdhs]", code, re.I))
    out = set()
    xfs = st.find(_q("cellXfs"))
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
                out.add(i)
    return out


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _number_text(v: str, is_date: bool) -> str:
    if is_date:
        x = float(v)
        d = _SPREADSHEET_EPOCH + dt.timedelta(days=x)
        return d.strftime("%Y-%m-%d") if x == int(x) else d.strftime("%Y-%m-%d %H:%M:%S")
    if re.fullmatch(r"-?[0-9]+", v):
        return v
    x = float(v)
    return str(int(x)) if x == int(x) and abs(x) < 1e15 else repr(x)


def workbook_rows(data: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and data rows of a workbook's first sheet, every cell as text or None."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(_q("si"))]
    dates = _date_styles(z)
    sheet = ET.fromstring(z.read(_first_sheet(z)))
    rows = []
    for row in sheet.iter(_q("row")):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iter(_q("c"))):
            idx = _col_index(c.get("r")) if c.get("r") else pos
            t, v = c.get("t", "n"), c.find(_q("v"))
            if t == "s":
                val = shared[int(v.text)] if v is not None else None
            elif t == "inlineStr":
                isn = c.find(_q("is"))
                val = _text_of(isn) if isn is not None else None
            elif t in ("str", "e"):
                val = v.text if v is not None else None
            elif t == "b":
                val = ("TRUE" if v.text == "1" else "FALSE") if v is not None else None
            else:
                val = _number_text(v.text, int(c.get("s", "0")) in dates) if v is not None and v.text else None
            cells[idx] = val
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    if not rows:
        return [], []
    header = [h if h is not None else "" for h in rows[0]]
    return header, rows[1:]


def _decode_batches(columns: list[str]):
    import pandas as pd

    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                header, rows = workbook_rows(bytes(content))
                missing = [c for c in columns if c not in header]
                if missing:
                    raise ValueError(f"{path}: header lacks column(s) {missing}")
                pos = [header.index(c) for c in columns]
                out = [[r[p] if p < len(r) else None for p in pos] for r in rows]
                yield pd.DataFrame(out, columns=columns, dtype=object)
    return decode


def read_workbooks(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read every ``*.xlsx`` workbook of ``folder`` into one table of text columns."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return files.select("path", "content").mapInPandas(_decode_batches(list(columns)), schema)


# Executors may not have this package on their path: ship the decoder by value.
try:
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except Exception:  # older cloudpickle without by-value registration
    pass
