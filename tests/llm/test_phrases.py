"""Phrases against a count of every contiguous run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from custlens.llm.phrases import mine_phrases


def by_counting(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    found = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) == 1 or a < min_count:
            continue
        longer = [c for (g, p), c in counts.items() if g == lang and len(p) == 3 > len(phrase) and c >= min_count
                  and phrase in (p[:2], p[1:])]
        if any(100 * c >= 50 * a for c in longer):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((10**6 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return sorted((lang, i, p.decode(), -a, left, right, totals[lang], -s) for lang, rows in found.items()
                  for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1))


def test_phrases_equal_a_full_count(spark):
    rng = random.Random(1)
    vocabulary = ["Sea", "sea", "salt", "air", "the", "of", "naïve", "東京", "É", "x\x1cy", "a\xa0b", "😀"]
    glue = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", " ! ", "\x0b", "-"]
    rows = [("".join(rng.choice(vocabulary) + rng.choice(glue) for _ in range(rng.randrange(60))),
             rng.choice(["en", "de", None])) for _ in range(300)]
    rows += [("the sea air of the sea air", "en")] * 40 + [(None, "en"), ("", None), (" .,! ", "fr"), ("one", "es")]
    docs = spark.createDataFrame([(i, t, g, "n") for i, (t, g) in enumerate(rows)], "doc_id long, text string, lang string, n string")
    for top in (2000, 7):
        got = sorted(map(tuple, mine_phrases(docs.repartition(3), min_count=6, top=top).collect()))
        assert got == by_counting(rows, 6, top)
    assert mine_phrases(docs.where(F.lit(False))).count() == 0


def test_scores_of_frequent_phrases_stay_exact(spark):
    docs = spark.createDataFrame([("ab cd " * 60_000, "en"), ("ab ef", "en")], "text string, lang string")
    row = mine_phrases(docs).where("phrase = 'cd ab'").collect()
    assert row == []  # merged into the triple that holds it
    best = mine_phrases(docs, merge_percent=101).where("phrase = 'ab cd'").first()
    assert (best.a, best.l, best.r, best.score) == (60_000, 60_001, 60_000, 10**6 * 60_000 // 60_001)
