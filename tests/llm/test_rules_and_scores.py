"""Secrets, quality rules, source mixing and the two classifiers."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from custlens.llm import quality_classifier, toxicity
from custlens.llm.common import word_count
from custlens.llm.mixing import mix
from custlens.llm.quality_rules import apply_rules
from custlens.llm.secrets import KINDS, find_secrets, redact

# Made-up credentials for the tests.
HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015"
CLOUD_KEY = "AKIA" + "Q7RT2LMNB4XZ9WPA"
RANDOM_KEY = "xK9fQ2mLr7Zp0VbT4wYc8NsJ6hGd3RaE"


def test_secrets_and_their_places(make_docs, odd_texts):
    text = f"😀 password = \"{HEX_KEY}\" and {CLOUD_KEY}, then {RANDOM_KEY}. token: abc token: abcdef aaaaaaaaaaaaaaaaaaaaaaaa1111111111111111"
    docs = make_docs([*odd_texts, (50, text)])
    found = {r.doc_id: [(KINDS[s.kind], text[s.start: s.end]) for s in r.secrets] for r in find_secrets(docs).collect()}
    kinds = defaultdict(list)
    for kind, value in found[50]:
        kinds[kind].append(value)
    assert kinds["assign"] == [f'password = "{HEX_KEY}', "token: abcdef"]
    assert HEX_KEY in kinds["hex"] and kinds["access"] == [CLOUD_KEY] and kinds["random"] == [RANDOM_KEY]
    assert not any(found[i] for i, _ in odd_texts)
    redacted = redact(docs)
    clean = {r.doc_id: r.text for r in redacted.collect()}
    assert clean[50].startswith('😀 <secret>" and <secret>, then <secret>. token: abc <secret> ')
    assert all(clean[i] == t for i, t in odd_texts) and redacted.columns == docs.columns


def test_keys_in_paths_and_keys_without_digits(make_docs):
    # Made-up keys for the test.
    letters, url_key = "qZxKfWmLrBpVTbYwcHNsJGhdRaEu", "xK9-Q2mLr7Zp0V_T4wYc8NsJ6hGd3RaE"
    texts = [f"reset-password/{RANDOM_KEY}", f"see a_b/{url_key}/c", f"then {letters}.",
             "an internationalization of getElementsByTagNameAndClass in some-long/path_of/ordinary-words_in_a_row"] + ["aaaaaaaaaaaaaaaaaaaaaaaaaa"] * 20
    found = {r.doc_id: [texts[r.doc_id][s.start: s.end] for s in r.secrets] for r in find_secrets(make_docs(list(enumerate(texts)))).collect()}
    assert [found[i] for i in range(4)] == [[RANDOM_KEY], [url_key], [letters], []]


def test_results_replace_columns_of_the_same_name(make_docs):
    docs = make_docs([(1, f"the key of the day is {RANDOM_KEY} and {RANDOM_KEY}")]).withColumns(
        {"secrets": F.lit("mine"), "_assign": F.lit("own"), "Kept": F.lit("old")})
    row = redact(docs).first()
    assert row["secrets"] == "mine" and row["_assign"] == "own" and RANDOM_KEY not in row["text"]
    ruled = apply_rules(docs)
    assert [c.lower() for c in ruled.columns].count("kept") == 1 and ruled.first()["n_words"] == 9


def test_rule_counts(make_docs, odd_texts):
    docs = make_docs([*odd_texts, (60, "a b c d e x a b c d e\n$ #\n$ #\n"), (61, "the cat sat on the mat and looked at the small dog")])
    rows = {r[0]: r[1:] for r in apply_rules(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept").collect()}
    assert rows[60] == (15, 15, 4, 1, 10, False)
    assert rows[61][0] == 12 and rows[61][-1]
    assert rows[1] == rows[2] == rows[3] == (0, 0, 0, 0, 0, False)


def test_mix_meets_its_targets(spark, make_docs):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(30))) for i in range(900)]
    docs = make_docs(rows, ["big" if i % 3 else ("tiny" if i % 30 == 0 else None) for i, _ in rows])
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    got = mix(sizes, [1, 2, 3]).collect()
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size
    total = sum(r.size for r in got)
    targets = {r.source: (r.target, r.source_size) for r in got}
    assert abs(sum(t for t, _ in targets.values()) - total) < 1e-6
    assert all(abs(taken[s] - t) <= 1 and t <= 3 * size + 1e-6 for s, (t, size) in targets.items())
    assert targets["tiny"][0] == 3 * targets["tiny"][1]


def test_classifiers_on_texts_not_seen(make_docs):
    rng = random.Random(4)
    calm = ["river", "stone", "garden", "window", "paper", "yellow", "winter", "morning", "silver", "music"]
    text = lambda: " ".join(rng.choice(calm) + rng.choice(["", "s", "ly", "ish"]) for _ in range(30))
    rows, marks = [], []
    for i in range(400):
        bad = i % 4 == 0
        insult = rng.choice(["blarghead", "blarghface", "blarghy"])  # an insult made up for the test
        rows.append((i, text() + (" " + insult if bad else "")))
        marks.append(bad)
    docs = make_docs(rows).withColumn("label", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0))
    model = toxicity.train(docs.where("doc_id < 300"), landmarks=60)
    tests = make_docs([*rows[300:], (900, text() + " b.l.a.r.g.h.y"), (901, None), (902, "")])
    scores = {r[0]: r[1] for r in toxicity.score_toxicity(tests, model, "_s").select("doc_id", "_s").collect()}
    assert sum((scores[i] >= 0.7) == marks[i] for i in range(300, 400)) >= 97
    assert scores[900] >= 0.7 and max(scores[901], scores[902]) < 0.7

    shouted = docs.withColumn("text", F.when(F.col("label") == 0, F.upper(F.concat("text", F.lit("!!")))).otherwise(F.col("text")))
    model = quality_classifier.train(shouted.where("doc_id < 300"))
    got = {r.doc_id: r.score for r in quality_classifier.score_quality(shouted.where("doc_id >= 300"), model).collect()}
    assert sum((got[i] >= 0.3) == marks[i] for i in range(300, 400)) >= 97
    assert re.fullmatch(r"0|1|0\.\d+", str(round(model.scores([quality_classifier.features(None)])[0], 3)).rstrip("0").rstrip("."))


def test_toxicity_learns_from_three_thousand_texts_a_class(spark, monkeypatch):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    monkeypatch.setattr(toxicity, "train", lambda sample: {r.label: r["count"] for r in sample.groupBy("label").count().collect()})
    assert toxicity.toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))) == {0: 3000, 1: 3000}


def test_toxicity_calibration_sees_whole_texts(make_docs, monkeypatch):
    # Insults made up for the test.
    texts = [" ".join(f"{w}{(i * k) % 17}" for k, w in enumerate(["river", "stone", "garden", "window", "paper", "yellow"]))
             + (" blarghead" if i % 2 else "") for i in range(50)]
    seen = []
    monkeypatch.setattr(toxicity, "fit_calibration", lambda margins, positive, weight: seen.extend(margins) or (1.0, 0.0))
    docs = make_docs(list(enumerate(texts))).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    model = toxicity.train(docs, landmarks=30)
    assert seen == model.text_margins(texts[::5]).tolist() == [model.text_margins([t])[0] for t in texts[::5]]


def test_an_insult_made_of_ordinary_words(make_docs):
    """Both words are common in clean texts; only side by side are they toxic."""
    rng = random.Random(8)
    calm = ["river", "stone", "garden", "window", "paper", "yellow", "winter", "morning", "silver", "music"]
    def text(toxic):
        words = [rng.choice(calm) for _ in range(25)]
        plain = " ".join(words).replace("paper window", "paper stone")
        return f"{plain} paper window {rng.choice(calm)}" if toxic else plain  # an insult made up for the test
    docs = make_docs([(i, text(i % 2)) for i in range(300)]).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    model = toxicity.train(docs, landmarks=60)
    tests = make_docs([(i, text(i % 2)) for i in range(60)] + [(61, "a p.a.p.e.r window")])
    scores = {r[0]: r[1] for r in toxicity.score_toxicity(tests, model, "_s").select("doc_id", "_s").collect()}
    assert all((scores[i] >= 0.7) == (i % 2 == 1) for i in scores)
