"""Keep or drop texts by a table of thresholds, evaluated as one Spark projection.

A text's counts come from array expressions over its words and lines; ratios of
them are held against the limits in ``RULES``.  There are no user functions and no
shuffles, so the cost is one pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.common import read
from custlens.llm.expressions import let

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with", "as", "be", "on", "by", "this",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "ein", "eine", "im", "nicht", "des", "dem",
    "de", "la", "le", "et", "les", "un", "une", "est", "que", "dans", "pour", "du", "au", "en", "qui",
    "el", "los", "las", "del", "se", "y", "no", "su", "lo", "una",
]

#: Ratio, least and greatest value allowed (None: no limit).
RULES: list[tuple[str, float | None, float | None]] = [
    ("chars_per_word", 2.0, 14.0),
    ("symbols_per_word", None, 0.1),
    ("shouts_per_word", None, 0.1),
    ("stop_words_per_word", 0.02, None),
    ("stutters_per_word", None, 0.2),
    ("duplicate_line_share", None, 0.5),
]


def repeated_words(words: Column, width: int = 5) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (width - 1), F.lit(0)))
        return F.sort_array(F.transform(starts, lambda x, i: F.struct(
            F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]).alias("key"), i.alias("at"))))

    def repeated(s: Column) -> Column:  # equal windows are neighbours in the sorted array
        twice = F.filter(s, lambda x, i: (x["key"] == F.get(s, i - 1)["key"]) | (x["key"] == F.get(s, i + 1)["key"]))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(places: Column) -> Column:
        each = F.transform(places, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(places, i + 1) - x, F.lit(width))))
        return F.aggregate(each, F.lit(0), lambda total, n: total + n)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(let(hashes, windows), repeated), covered)


def text_counts(text: Column) -> Column:
    """A struct of counts over the whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.translate(text, SPACE, "")

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
        duplicates = let(F.transform(lines, lambda line: F.xxhash64(line)), lambda h: F.struct(
            F.size(h).alias("n"), (F.size(h) - F.size(F.array_distinct(h))).alias("again")))
        stop = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.char_length(plain).cast("long").alias("word_chars"),
            (F.char_length(plain) - F.char_length(F.translate(plain, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            duplicates.alias("lines"), repeated_words(words).cast("long").alias("n_repeat_words"),
            (F.char_length(plain) - F.char_length(F.translate(plain, "!", ""))).alias("n_shouts"),
            F.size(stop).alias("n_stop_words"),
            F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).alias("n_stutters"))

    return let(F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != ""), counts)


def apply_rules(docs: DataFrame, rules: list[tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """All rows and columns of ``docs`` plus counts, ratios and the verdict ``kept``.

    ``base_failed`` marks texts of under 10 words, or with over a fifth of the words in
    repeated passages; they are never kept.  The others are kept if every ratio in
    ``rules`` is within its limits.  Null and empty texts fail.  A column of ``docs``
    that has the name of a new one gives way to it.
    """
    c = lambda name: F.col(f"_counts.{name}")
    per_word = lambda n: n / F.greatest(c("n_words"), F.lit(1))
    ratios = {
        "chars_per_word": per_word(c("word_chars")), "symbols_per_word": per_word(c("n_symbols")),
        "shouts_per_word": per_word(c("n_shouts")), "stutters_per_word": per_word(c("n_stutters")),
        "stop_words_per_word": per_word(c("n_stop_words") + 1),  # a short text may do without
        "duplicate_line_share": c("lines.again") / F.greatest(c("lines.n"), F.lit(1)),
    }
    kept = ~F.col("base_failed")
    for name, least, most in RULES if rules is None else rules:
        kept = kept & (F.lit(True) if least is None else F.col(name) >= least)
        kept = kept & (F.lit(True) if most is None else F.col(name) <= most)
    new = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *ratios, "base_failed", "kept"}
    return (docs.withColumn("_counts", text_counts(F.col("text")))
            .select(*[name for name in docs.columns if name.lower() not in new], c("n_words"), c("word_chars"), c("n_symbols"),
                    c("lines.again").cast("long").alias("n_dup_lines"), c("n_repeat_words"),
                    *[ratio.alias(name) for name, ratio in ratios.items()])
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("kept", kept))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return apply_rules(docs).drop("text")
