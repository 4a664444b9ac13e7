"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from corpus_pipeline import drop_near_duplicates
from custlens.llm import near_duplicates


def test_texts_seen_once_are_not_shuffled(spark, make_docs, tmp_path):
    words = [" ".join(f"w{i}x{k}" for k in range(9)) for i in range(40)]  # made up for the test
    rows = [*enumerate(words), (50, words[3]), (7, words[7]), (60, "other words"), (60, "and others"), (None, "no id"), (None, "no id")]
    path = str(tmp_path / "documents")
    make_docs(rows).coalesce(1).write.parquet(path)
    got = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, spark.read.parquet(path), "").collect()]
    once = [(i, t) for i, t in enumerate(words) if i != 7]
    assert got[:39] == once  # in the order they were read
    assert sorted(got[39:], key=str) == sorted([(7, words[7]), (60, "other words"), (60, "and others"), (None, "no id")], key=str)


def test_remembered_word_hashes_are_bounded():
    near_duplicates.shingle_set(" ".join(f"w{i}" for i in range(120_000)), 3)  # made up for the test
    assert len(near_duplicates._hashes) <= 50_000
