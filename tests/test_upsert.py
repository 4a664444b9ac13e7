"""Upsert tables: the latest version of each key wins, and compaction keeps the same current rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from custlens.sources import upsert as table
from custlens.sources.upsert import compact, read_latest, upsert


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_version_wins_and_compaction_preserves_it(spark):
    base = tempfile.mkdtemp(prefix="run-")
    path, target = f"{base}/table", f"{base}/compacted"
    schema = "k string, v bigint"
    upsert(spark.createDataFrame([("a", 1), ("b", 1)], schema), path, 1)
    upsert(spark.createDataFrame([("b", 2), ("c", 2)], schema), path, 2)
    upsert(spark.createDataFrame([("a", 3)], schema), path, 3)
    upsert(spark.createDataFrame([("a", 3)], schema), path, 3)  # a retried batch replaces itself
    want = [("a", 3), ("b", 2), ("c", 2)]
    assert _rows(read_latest(spark, path, ["k"], ["k", "v"])) == want
    assert compact(spark, path, ["k"], target) == 3
    assert _rows(read_latest(spark, target, ["k"], ["k", "v"])) == want
    assert spark.read.parquet(target).select("_version").distinct().count() == 1
    upsert(spark.createDataFrame([("c", 4)], schema), target, 4)
    assert _rows(read_latest(spark, target, ["k"], ["k", "v"])) == [("a", 3), ("b", 2), ("c", 4)]
    assert _rows(read_latest(spark, path, ["k"], ["k", "v"])) == want


def test_merge_sends_no_side_through_the_driver(spark, monkeypatch, capsys):
    path, schema = f"{tempfile.mkdtemp(prefix='run-')}/table", "k string, v bigint"
    table.merge(spark.createDataFrame([("a", 1), (None, 1)], schema), path, ["k"], 0, F.greatest)
    monkeypatch.setattr(table, "upsert", lambda df, path, version: df)
    merged = table.merge(spark.createDataFrame([("a", 0), (None, 3), ("b", 2)], schema), path, ["k"], 1, F.greatest)
    assert set(_rows(merged)) == {("a", 1), (None, 3), ("b", 2)}
    merged.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
