"""Importance resampling against plain sums over each document's n-grams."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from custlens.llm.importance import bit_planes, plane_product, resample


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(run.encode()) % 10_000 for run in runs)


def by_summing(docs, target, percent):
    found = [(i, *features(t)) for i, t in docs]
    source, wanted = sum((c for _, _, c in found), Counter()), sum((features(t)[1] for t in target), Counter())
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000)))) for b in source}
    rows = []
    for i, n, counts in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * c for b, c in counts.items())
        rows.append((i, n, sum(counts.values()), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((-r[4], r[0]) for r in rows if r[1] >= 20)
    rank = {i: k for k, (_, i) in enumerate(fit[:percent * len(fit) // 100], 1)}
    return [(*r, rank.get(r[0])) for r in rows]


def test_planes_multiply_exactly():
    rng = np.random.default_rng(3)
    for top in (1, 2, 9000):
        counts, values = rng.integers(0, top, 10_000), rng.integers(0, 12_000, 10_000)
        assert plane_product(counts, bit_planes(values)) == int(counts @ values)


def test_scores_and_ranks_equal_plain_sums(spark, make_docs, odd_texts):
    rng = random.Random(2)
    words = [*"abcdefghij", "Übung", "東京", "naïve", "x9", "don't", "😀", "E=mc2"]
    rows = [(i + 100, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)]
    rows += [row for row in odd_texts if row != (4, "one word")]
    target = [" ".join(rng.choices(words[:6], k=30)) for _ in range(20)] + [None, ""]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 100):
        got = resample(make_docs(rows).repartition(4), benchmark, percent)
        assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(by_summing(rows, target, percent), key=lambda r: r[0])


def test_repeated_missing_and_no_rows(spark, make_docs):
    benchmark = spark.createDataFrame([("a b",)], "text string")
    long = "many words " * 15
    got = resample(make_docs([(None, long), (1, long), (1, long), (2, None)]), benchmark, percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 4
    assert resample(make_docs([(1, "a")]).where(F.lit(False)), benchmark).count() == 0
