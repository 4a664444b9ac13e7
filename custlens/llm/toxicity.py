"""Score texts for toxicity with a string kernel that sees through inserted characters.

Two words are alike if they share subsequences: four characters in order, gaps
allowed at a discount.  So ``i-d-i-o-t`` and a new word on a known insulting stem
still resemble what was learnt.  A support vector machine over Nystroem features
(the kernel with a fixed set of landmark words) scores words; a sentence is as toxic
as its worst word, and a text as its worst sentence.  Labels exist for whole texts
only, so training alternates between finding the worst words of toxic texts and
fitting them against the words of clean ones.

An insult can also be made of ordinary words.  Pairs of neighbouring words that are
far more common in toxic texts than in clean ones are learnt by a second machine of
the same kind, whose strings are pairs instead of words.

The landmarks' subsequences and their weights add up to one weight per subsequence,
which makes scoring a table look-up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.llm.common import read, written
from custlens.llm.linear import (balanced_cost, fit_calibration, fit_hinge, fold, probability, share_weights,
                                   training_sample)

BITS, SPAN, GAP = 20, 7, 0.8
WORD_ODDS = 10
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACED = re.compile(r"(?<!\S)\S(?:\s\S(?!\S)){2,}")  # letters typed apart
_EDGE = ".,;:!?\"'()[]{}<>|"


def text_words(text: str | None) -> list[str]:
    """Lower-case words of a text without outer punctuation; letters typed apart make one word."""
    text = (text or "").lower()
    return text.split() + ["".join(run.split()) for run in _SPACED.findall(text)]


def units(word: str) -> list[str]:
    """A word between marks, also without characters that are no letters, as overlapping parts if very long."""
    word = word.strip(_EDGE)
    spellings = {word, "".join(filter(str.isalpha, word))} - {""} or {""}
    return [part for w in sorted(spellings) for part in _parts(f"^{w}$")]


def _parts(marked: str) -> list[str]:
    return [marked[i: i + 32] for i in range(0, max(1, len(marked) - 8), 24)]


def word_pairs(text: str | None, first: frozenset[str] | None = None) -> set[str]:
    """Neighbouring words of a text, letters alone, with a space between; with ``first``, those that begin so."""
    words = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in (text or "").lower().split()]
    return {f"{a} {b}" for a, b in zip(words, words[1:]) if a and b and (first is None or a in first)}


@lru_cache(maxsize=64)
def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all subsequences within the span for words of one length, and their normed weights."""
    found = [(i, *(i + o for o in rest)) for i in range(length) for rest in combinations(range(1, SPAN), 3) if i + rest[-1] < length]
    places = np.array(found, dtype=np.int64).reshape(-1, 4)
    weights = GAP ** (places[:, 3] - places[:, 0] - 3.0) if len(found) else np.zeros(0)
    return places, (weights / np.sqrt((weights ** 2).sum() + 1e-9)).astype(np.float32)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subsequences (one row per word) and weights of words of equal length."""
    places, weights = _places(len(words[0]))
    codes = np.array(words, dtype=f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    total = sum(codes[:, places[:, k]] * _FACTORS[k] for k in range(4))
    return (total >> np.uint64(64 - BITS)).astype(np.int64, order="C"), weights


def by_length(words: list[str], size: int = 1000) -> Iterator[tuple[list[int], list[str]]]:
    """Words of equal length together, with their positions in the list."""
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append(i)
    for places in groups.values():
        for at in range(0, len(places), size):
            yield places[at: at + size], [words[i] for i in places[at: at + size]]


@dataclass
class ToxicityModel:
    """A weight per subsequence, the bias, and the calibration of a text's margin.

    ``pairs`` is the model of word pairs, and ``first`` the words that toxic pairs begin with.
    """

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    pairs: ToxicityModel | None = None
    first: frozenset[str] = frozenset()
    known: dict[str, float] = field(default_factory=dict, repr=False)  # margins of words seen, bounded

    def margins(self, marked: list[str]) -> np.ndarray:
        """Margins of words that ``units`` gave."""
        out = np.empty(len(marked))
        for places, words in by_length(marked):
            found, weights = subsequences(words)
            out[places] = (self.weights[found] * weights).sum(axis=1) + self.bias  # the same in any company, unlike ``@``
        return out

    def text_margins(self, texts: Iterable[str | None]) -> np.ndarray:
        """For each text the margin of its worst word or pair of words; that of no evidence for an empty text."""
        return np.array([margin for some in _together(texts) for margin in self._some_margins(some)], dtype=float)

    def _some_margins(self, texts: list[str | None]) -> list[float]:
        worst = self._worst([set(text_words(text)) for text in texts], units)
        if self.pairs:
            found = [word_pairs(text, self.first) for text in texts]
            paired = self.pairs._worst(found, lambda pair: _parts(f"^{pair}$"))
            worst = [max(w, p) if pairs else w for w, p, pairs in zip(worst, paired, found)]
        return worst

    def _worst(self, texts: list[set[str]], cut: Callable[[str], list[str]]) -> list[float]:
        words = set().union(*texts)
        new = [w for w in words if w not in self.known]
        if new:
            parts = [cut(w) for w in new]
            margins = self.margins([u for p in parts for u in p])
            starts = np.cumsum([0, *map(len, parts[:-1])])
            fresh = dict(zip(new, np.maximum.reduceat(margins, starts).tolist()))
            if len(self.known) + len(fresh) > 500_000:
                self.known = {w: self.known[w] for w in words if w in self.known}
            self.known.update(fresh)
        return [max(map(self.known.__getitem__, text), default=self.bias) for text in texts]


def _together(texts: Iterable[str | None], characters: int = 300_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists that end once they hold so many characters."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or "")
        if size >= characters:
            yield some
            some, size = [], 0
    if some:
        yield some


def _fit(words: list[str], labels: np.ndarray, landmarks: list[str]) -> ToxicityModel:
    """Nystroem features of the words, a hinge-loss model on them, folded into subsequence weights."""
    column = np.full(1 << BITS, -1)
    parts = [(p, *subsequences(w)) for p, w in by_length(landmarks)]
    used = np.unique(np.concatenate([found.ravel() for _, found, _ in parts]))
    column[used] = np.arange(len(used))
    table = np.zeros((len(used) + 1, len(landmarks)), np.float32)  # the last row takes what no landmark has
    for places, found, weights in parts:
        for k in range(found.shape[1]):
            np.add.at(table, (column[found[:, k]], places), weights[k])
    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    root = ((vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T).astype(np.float32)
    rows = np.ones((len(words), len(landmarks) + 1), np.float32)
    for places, group in by_length(words, 50):
        found, weights = subsequences(group)
        alike = np.stack([weights @ table[column[f]] for f in found])  # the kernel with each landmark
        rows[places, :-1] = alike @ root
    fitted = fit_hinge([(slice(None), row) for row in rows], labels, rows.shape[1], balanced_cost(labels, 30.0), epochs=12)
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = (table @ (root @ fitted[:-1]))[:-1]
    return ToxicityModel(weights, float(fitted[-1]))


def _drawer() -> Callable[[list[str], int], list[str]]:
    """Draws up to ``n`` of a list's items at random, the same in every run."""
    rng = np.random.default_rng(0)
    return lambda words, n: [words[i] for i in rng.permutation(len(words))[:n]]


def _fit_words(clean: list[str], suspects: list[list[str]], landmarks: int, rounds: int) -> ToxicityModel:
    """Tell the worst words of toxic texts (``suspects``: one list a text) from clean ones."""
    if not clean or not suspects:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 1.0 if suspects else -1.0)
    draw = _drawer()
    toxic, hard = draw([w for s in suspects for w in s], 8000), []
    for _ in range(rounds):
        calm = draw(clean, 5000) + hard
        frequent = [w for w, _ in Counter(toxic).most_common(landmarks // 3)]
        marks = sorted({*frequent, *draw(toxic, landmarks // 3), *hard[: landmarks // 6], *draw(calm, landmarks // 6)})
        model = _fit(toxic + calm, np.repeat([1, -1], [len(toxic), len(calm)]), marks)
        toxic = []
        for words in suspects:
            margins = model.margins(words)
            order = np.argsort(-margins, kind="stable")
            toxic += [words[i] for i in order[:6] if margins[i] > 0 or i == order[0]]
        toxic = draw(toxic, 8000)
        hard = [clean[i] for i in np.argsort(-model.margins(clean), kind="stable")[:3000]]
    return model


def telling(ratio: float, odds: float) -> Column:
    """Whether a string's counts ``toxic`` and ``clean`` of texts speak for toxic ones.

    ``ratio`` is the number of toxic texts for each clean one.  Chance must explain the
    surplus only beyond five standard deviations, and the share of toxic texts that have
    the string must be at least ``odds`` times that of clean ones.
    """
    toxic, expected = F.col("toxic"), ratio * F.col("clean")
    return (toxic - expected >= 5 * F.sqrt(toxic + ratio * expected)) & (toxic >= odds * expected)


def toxic_pairs(texts: DataFrame, ratio: float, words: ToxicityModel, most: int = 2000) -> tuple[list[str], list[str]]:
    """Word pairs that speak for toxic texts, and clean ones that begin or end like them, up to ``most`` of each.

    A pair counts once for each text.  Pairs with a word that ``words`` finds toxic by itself are left out.
    """
    @F.pandas_udf("array<string>")
    def of_text(values: pd.Series) -> pd.Series:
        return pd.Series([sorted(word_pairs(text)) for text in values])

    counts = written(texts.select("label", F.explode(of_text("text")).alias("pair")).groupBy("pair")
                     .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).where("toxic + clean > 1"),
                     "word-pairs")
    toxic = [r.pair for r in counts.where(telling(ratio, 50)).orderBy(F.desc("toxic"), "pair").limit(most).collect()]
    toxic = [pair for pair, margin in zip(toxic, words.text_margins(toxic)) if margin <= 0]
    if not toxic:
        return [], []
    ends = [sorted({pair.split()[k] for pair in toxic}) for k in (0, 1)]
    alike = [F.split("pair", " ")[k].isin(ends[k]) for k in (0, 1)]
    clean = counts.where((alike[0] | alike[1]) & (F.col("clean") > 0) & ~F.col("pair").isin(toxic))
    return toxic, [r.pair for r in clean.orderBy(F.xxhash64("pair"), "pair").limit(most).collect()]


def train(sample: DataFrame, landmarks: int = 500, rounds: int = 6, usual_share: float = 0.1) -> ToxicityModel:
    """Fit on ``doc_id``, ``text`` and ``label`` of a bounded sample; a fifth of it sets the calibration.

    All words of the sampled texts are used.  Only distinct ones reach the driver:
    those of clean texts, and for each toxic text those that clean ones lack or seldom have.
    ``usual_share`` is the share of toxic texts that scores reckon with.
    """
    @F.pandas_udf("array<string>")
    def long_units(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({u for w in set(text_words(text)) for u in units(w) if len(u) > 3}) for text in texts])

    sample = written(sample.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text"), "toxicity-sample")
    later = sorted(r.doc_id for r in sample.select("doc_id").collect())[::5]
    texts = sample.where(~F.col("doc_id").isin(later))
    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    ratio = sizes.get(1, 0) / max(1, sizes.get(0, 0))
    found = (texts.select("doc_id", "label", F.explode(long_units("text")).alias("word")).groupBy("word")
             .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"),
                  F.collect_set(F.when(F.col("label") == 1, F.col("doc_id"))).alias("texts"))
             .select("word", F.when((F.col("clean") == 0) | telling(ratio, WORD_ODDS), F.col("texts")).alias("texts"))
             .toArrow().sort_by("word"))
    clean = found.filter(found["texts"].is_null())["word"].to_pylist()
    by_text = defaultdict(list)
    suspected = found.filter(found["texts"].is_valid())
    for word, doc_ids in zip(suspected["word"].to_pylist(), suspected["texts"].to_pylist()):
        for doc_id in doc_ids:
            by_text[doc_id].append(word)
    suspects = [by_text[doc_id] for doc_id in sorted(by_text)]
    model = _fit_words(clean, suspects, landmarks, rounds)
    draw = _drawer()
    bad, good = toxic_pairs(texts, ratio, model)
    if bad:
        strings = [[part for pair in pairs for part in _parts(f"^{pair}$")] for pairs in (bad, good)]
        marks = sorted({*draw(strings[0], landmarks // 2), *draw(strings[1], landmarks // 2)})
        model.pairs = _fit(sum(strings, []), np.repeat([1, -1], [len(s) for s in strings]), marks)
        model.first = frozenset(pair.split()[0] for pair in bad)
    seen = text_margins(sample.where(F.col("doc_id").isin(later)), model).collect()  # two numbers per text
    margins, positive = np.array([r.margin for r in seen]), np.array([bool(r.label) for r in seen])
    model.slope, model.shift = fit_calibration(margins, positive, share_weights(positive, usual_share))
    return model


def text_margins(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    """``label`` and ``margin`` of every whole ``text``, in order of ``doc_id``."""
    @F.pandas_udf(T.DoubleType())
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series(model.text_margins(texts))
    return sample.select("doc_id", "label", of_text("text").alias("margin")).orderBy("doc_id").select("label", "margin")


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` plus ``score`` (0 to 1, higher is more toxic) of every whole ``text``.

    Null and empty texts get the score of a text without evidence.
    """
    @F.pandas_udf(T.DoubleType())
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series(probability(model.text_margins(texts), model.slope, model.shift))
    return docs.withColumn(score, of_text("text"))


def toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> ToxicityModel:
    """Learn from up to ``sample_rows`` labelled documents of each class outside the held-out fold."""
    return train(training_sample(docs, labels, "toxic", fold("doc_id", 3) != 1, sample_rows))


def run_toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, with the held-out fold marked."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity_model(docs, read(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
