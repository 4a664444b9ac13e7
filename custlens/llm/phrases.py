"""Find word pairs and triples that occur together more often than their parts suggest.

The texts form a weighted graph: a node is two words in a row, an edge leads on to
the next word, and its weight is how often those three words follow each other.
Only the edges are counted.  A pair occurs as often as edges leave its node, plus the
times it ends a piece of text; a word as often as the pairs it begins, plus the times
it ends a piece.  A node whose flow runs mostly along one edge, as on a path without
branches, says nothing that the longer phrase doesn't, and is merged into it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress
from operator import and_, gt
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from custlens.llm.common import read, written

_BREAK = b"."  # stands for every character that ends a piece
_CLEANED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\f\r\t",
                           b"abcdefghijklmnopqrstuvwxyz" + 9 * _BREAK + b" ")
_EDGES_PER_BATCH = 400_000


def word_edges(docs: DataFrame, buckets: int = 4096) -> DataFrame:
    """The weighted edges of ``text`` per ``lang``, those of one node always in the same ``bucket``.

    An edge is the run of three words that starts at a word, or a shorter one where
    the piece of text ends, so every word begins exactly one run.  A row holds many:
    ``runs``, one a line, that all occurred ``weight`` times.  Equal edges are added up
    before they leave a task, but may come from several tasks.
    """
    def batch(lang: str, edges: Counter, ends: Counter) -> pa.RecordBatch:
        rows = defaultdict(list)
        for (a, b, c), n in edges.items():
            rows[crc32(b, crc32(a)) % buckets, n].append(b"%b %b" % (a, b) if c == _BREAK else b"%b %b %b" % (a, b, c))
        for a, n in ends.items():
            rows[crc32(a) % buckets, n].append(a)
        bucket, weight = zip(*rows) if rows else ((), ())
        return pa.record_batch(
            [pa.repeat(pa.scalar(lang), len(rows)), pa.array(bucket, pa.int32()), pa.array(weight, pa.int64()),
             pa.array(map(b"\n".join, rows.values()), pa.binary()).cast(pa.string())], ["lang", "bucket", "weight", "runs"])

    def edges_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[Counter, Counter]] = {}
        for rows in batches:
            for text, lang in zip(rows.column("text").cast(pa.binary()), rows.column("lang").to_pylist()):
                edges, ends = found.setdefault(lang, (Counter(), Counter()))
                cleaned = (text.as_py() or b"").translate(_CLEANED).replace(_BREAK, b" . ")
                words = [*cleaned.split(), _BREAK, _BREAK]
                is_word = list(map(_BREAK.__ne__, words))
                edges.update(compress(zip(words, words[1:], words[2:]), map(and_, is_word, is_word[1:])))
                ends.update(compress(words, map(gt, is_word, is_word[1:])))
                if len(edges) > _EDGES_PER_BATCH:
                    yield batch(lang, edges, ends)
                    del found[lang]
        for lang, (edges, ends) in found.items():
            yield batch(lang, edges, ends)

    return (docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
            .mapInArrow(edges_of, "lang string, bucket int, weight long, runs string"))


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """How often each phrase of one to three words occurs per ``lang``, if at least ``min_count`` times.

    Columns ``lang``, ``phrase``, ``size`` (words in it) and ``n``.  The row with
    size 0 holds the number of all words of a language.  The edges are shuffled
    once, by node, and every count is read from there: a pair occurs as often as the
    runs that start with it, and so does a word.
    """
    runs = (word_edges(docs).repartition("bucket")
            .select("lang", "bucket", "weight", F.explode(F.split("runs", "\n")).alias("run"))
            .withColumn("words", F.size(F.split("run", " "))))

    def starting(size: int, *spread: str) -> DataFrame:
        return (runs.where(F.col("words") >= size).groupBy("lang", *spread, F.substring_index("run", " ", size).alias("phrase"))
                .agg(F.sum("weight").alias("n")).select("lang", "phrase", F.lit(size).alias("size"), "n"))

    words = starting(1)
    every = words.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.lit("").alias("phrase"), F.lit(0).alias("size"), "n")
    return (starting(3, "bucket").unionByName(starting(2, "bucket")).unionByName(words)
            .where(F.col("n") >= min_count).unionByName(every))


def mine_phrases(docs: DataFrame, min_count: int = 10, merge_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words per ``lang`` by how much they belong together.

    With ``a`` occurrences of a phrase, ``l`` of its first part and ``r`` of the rest,
    the score is a million times a * a / (l * r), rounded down, for the cut between the
    parts that gives the least.  Pairs inside a triple that occurs at least
    ``merge_percent`` percent as often are left out.  Returns ``lang``, ``rank`` (from 1),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    Words are runs of anything but spaces and tabs, A-Z in lower case; phrases don't
    reach over punctuation or line ends.  A null text is empty, a null language is
    ``und``, repeated rows count each, and an empty table gives no rows.
    """
    counts = written(phrase_counts(docs, min_count), "phrase-counts")
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"))
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    first_two, last_two = F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)

    longer = (phrases.where("size = 3").select("lang", "a", F.explode(F.array(first_two, last_two)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    kept = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.col("_longer").isNull() | (100 * F.col("_longer") < merge_percent * F.col("a"))))

    def cut(k: int, left, right):
        return F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))

    cuts = F.when(F.col("size") == 2, F.array(cut(1, first, last))).otherwise(
        F.array(cut(1, first, last_two), cut(2, first_two, last)))
    parts = counts.where("size in (1, 2)")
    big = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    scored = (kept.select("lang", "phrase", "a", F.inline(cuts))
              .join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumns({f"_{c}": value for c, value in big.items()})
              .withColumn("score", F.expr("(1000000BD * _a * _a) div (_l * _r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
              .select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best_of_share = F.row_number().over(W.partitionBy("lang", "_share").orderBy(*order))
    leading = scored.withColumn("_share", share).withColumn("_place", best_of_share).where(F.col("_place") <= top)
    total = counts.where("size = 0").select("lang", "n")
    return (leading.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).join(total, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return mine_phrases(read(spark, tables_dir, "documents"))
