"""CSV round trip, CSV shards bound by name, and workbook decoding."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from custlens.plans.cleansing import CLEAN_SALES_SCHEMA, cleanse_purchases, export_clean_purchases
from custlens.sources import csv_files
from custlens.sources.csv_files import read_csv, read_csv_shards, write_csv
from custlens.sources.tables import SCHEMAS
from custlens.sources.workbooks import read_workbooks, workbook_rows


def _schema():
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(CLEAN_SALES_SCHEMA)


def test_csv_roundtrip_keeps_every_value(spark):
    # Made-up rows with awkward text: edge spaces, U+3000, quotes, commas, line breaks, empty text.
    ts = dt.datetime(2019, 1, 2, 3, 4, 5)
    rows = [
        (ts, "201901", " 商材A ", 100, "　山田　太郎", "やまだ, たろう", 'say "hi"', "a\nb", dt.date(2017, 2, 18)),
        (ts, "012345", "", None, None, None, None, None, None),
        (None, None, "x,y", 0, "z", "", " ", "q", dt.date(2019, 7, 31)),
    ]
    df = spark.createDataFrame(rows, _schema())
    path = tempfile.mkdtemp(prefix="run-") + "/export"
    write_csv(df, path)
    write_csv(df, path)  # overwriting keeps one copy
    back = read_csv(spark, path, _schema())
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def _write_one_csv(folder, name, header, lines):
    os.makedirs(folder, exist_ok=True)
    p = os.path.join(folder, name)
    with open(p, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n" + "".join(",".join(x) + "\n" for x in lines))
    return p


def test_csv_shards_bind_by_header_name(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("price", T.LongType()),
                           T.StructField("ts", T.TimestampNTZType())])
    d = tempfile.mkdtemp(prefix="run-")
    a = _write_one_csv(d, "a.csv", ["id", "price", "ts"], [["T1", "10", "2019-02-01 00:00:01"]])
    b = _write_one_csv(d, "b.csv", ["ts", "price", "id"], [["2019-05-01 00:00:02", "20", "T2"], ["", "", "T3"]])
    got = sorted(tuple(r) for r in read_csv_shards(spark, [a, b], schema).collect())
    assert got == [("T1", 10, dt.datetime(2019, 2, 1, 0, 0, 1)), ("T2", 20, dt.datetime(2019, 5, 1, 0, 0, 2)),
                   ("T3", None, None)]
    bad = _write_one_csv(d, "c.csv", ["id", "ts"], [["T4", "2019-05-01 00:00:02"]])
    with pytest.raises(ValueError):
        read_csv_shards(spark, [a, bad], schema)


def _tiny_workbook() -> bytes:
    """A workbook built by hand: shared strings (one with a phonetic run), a gap,
    a date-styled number and a plain serial number."""
    m = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    r = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pr = "http://schemas.openxmlformats.org/package/2006/relationships"
    sheet = (f'<worksheet xmlns="{m}"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
             '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="C2"><v>42782</v></c></row>'
             '<row r="3"><c r="A3" t="inlineStr"><is><t> 佐藤　花子</t></is></c><c r="B3" t="s"><v>4</v></c>'
             '<c r="C3" s="1"><v>43466</v></c></row>'
             '</sheetData></worksheet>')
    sst = (f'<sst xmlns="{m}"><si><t>name</t></si><si><t>area</t></si><si><t>registered</t></si>'
           '<si><r><t>山田</t></r><r><t>太郎</t></r><rPh sb="0" eb="2"><t>ヤマダ</t></rPh></si>'
           '<si><t>東京</t></si></sst>')
    styles = (f'<styleSheet xmlns="{m}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
              '</styleSheet>')
    wb = f'<workbook xmlns="{m}" xmlns:r="{r}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = f'<Relationships xmlns="{pr}"><Relationship Id="rId1" Type="{r}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def test_workbook_cells_as_text(spark):
    header, rows = workbook_rows(_tiny_workbook())
    assert header == ["name", "area", "registered"]
    assert rows == [["山田太郎", None, "42782"], [" 佐藤　花子", "東京", "2019-01-01"]]
    d = tempfile.mkdtemp(prefix="run-")
    for i in range(3):
        with open(os.path.join(d, f"w{i}.xlsx"), "wb") as fh:
            fh.write(_tiny_workbook())
    df = read_workbooks(spark, d, ["registered", "name"])
    assert df.count() == 6
    assert sorted(tuple(r) for r in df.distinct().collect()) == [("2019-01-01", " 佐藤　花子"), ("42782", "山田太郎")]


def test_csv_files_stay_small_however_much_a_task_writes(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    df = spark.range(35).selectExpr("id", "concat('a\n', id) AS text").coalesce(1)
    write_csv(df, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 4
    assert sorted(read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == sorted(df.collect())


def test_clean_purchases_are_exported_in_small_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    log = spark.createDataFrame([("2019-01-02 03:04:05", "pc", i, "n") for i in range(25)], SCHEMAS["purchase_log"])
    ledger = spark.createDataFrame([("n", "k", "a", "e", "2018-01-01")], SCHEMAS["customer_ledger"])
    back = export_clean_purchases(cleanse_purchases(log.coalesce(1), ledger), str(tmp_path / "out"))
    assert sorted(r.item_price for r in back.collect()) == list(range(25))
    files = list((tmp_path / "out").glob("*.csv"))
    assert max(spark.read.option("header", True).csv(str(f)).count() for f in files) <= 10
