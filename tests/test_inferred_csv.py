"""Column types come from every value of every file, and text survives unchanged."""

from __future__ import annotations

from custlens.sources import csv_files
from custlens.sources.csv_files import write_csv
from custlens.sources.inferred_csv import load_inferred_tables


def test_types_and_values(spark, tmp_path):
    most, least = str(2**63 - 1), str(-2**63)
    columns = ["whole", "beyond", "signed", "decimal", "mixed", "none", "text", "day", "kanji digits"]
    rows = [(most, most, "+7", "1.50", "1", None, ' a "b", c \r\n d\n', "2019-03-01", "１２"),
            (least, str(2**63), "-07", "-.5", "1e5", "", "　空白　", "2019-03-02", "1"),
            (None, "0", "0", "3.", "2", None, "", None, "2")]
    schema = ", ".join(f"`{c}` string" for c in columns)
    write_csv(spark.createDataFrame(rows[:2], schema).coalesce(1), str(tmp_path / "one"))
    write_csv(spark.createDataFrame(rows[2:], schema).select(*[f"`{c}`" for c in reversed(columns)]).coalesce(1), str(tmp_path / "two"))
    report = load_inferred_tables(spark, {"t": [str(tmp_path / "one"), str(tmp_path / "two")]}, str(tmp_path / "out"))
    assert [tuple(r) for r in report.collect()] == [
        ("t", "whole", "bigint", 3, 1), ("t", "beyond", "double", 3, 0), ("t", "signed", "bigint", 3, 0),
        ("t", "decimal", "double", 3, 0), ("t", "mixed", "string", 3, 0), ("t", "none", "string", 3, 3),
        ("t", "text", "string", 3, 1), ("t", "day", "string", 3, 1), ("t", "kanji digits", "string", 3, 0)]
    loaded = sorted((tuple(r) for r in spark.read.parquet(str(tmp_path / "out/t")).collect()), key=lambda r: r[2])
    assert loaded == [(-2**63, 2.0**63, -7, -0.5, "1e5", None, "　空白　", "2019-03-02", "1"),
                      (None, 0.0, 0, 3.0, "2", None, None, None, "2"),
                      (2**63 - 1, 2.0**63, 7, 1.5, "1", None, ' a "b", c \r\n d\n', "2019-03-01", "１２")]


def test_a_table_in_many_small_files_is_typed_as_a_whole(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    rows = spark.range(35).selectExpr("CAST(id AS string) AS n", "IF(id = 34, 'x', '1') AS last").coalesce(1)
    write_csv(rows, str(tmp_path / "in"))
    assert len(list((tmp_path / "in").glob("*.csv"))) == 4
    report = load_inferred_tables(spark, {"t": [str(tmp_path / "in")]}, str(tmp_path / "out"))
    assert [tuple(r) for r in report.collect()] == [("t", "n", "bigint", 35, 0), ("t", "last", "string", 35, 0)]
