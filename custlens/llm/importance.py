"""Draw documents that look like a target corpus, by importance resampling on hashed n-grams.

Every run of one to three words falls into one of a fixed number of buckets.  A
bucket's gain says how much more of the target's n-grams than of the corpus's it
holds, and a document's weight is the sum of its n-grams' gains.  The sum is taken
in slices of bits: plane k of a document marks the buckets whose count has bit k,
plane j of the gains those with bit j of their size, and the buckets that two planes
share count 2**(j + k) each.  All sums are exact.  Adding a random term to the weights
and keeping the highest scores draws documents without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from custlens.llm.common import read, written

_UPPER = range(65, 91)
# A-Z in lower case; all other ASCII characters but letters and digits part words.
_CLEANED = bytes(c + 32 if c in _UPPER else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def ngram_buckets(text: bytes | None, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words."""
    words = (text or b"").translate(_CLEANED).split()
    spaced = [b" " + word for word in words]
    hashes = [crc32(word) for word in words]
    pairs = list(map(crc32, spaced[1:], hashes))  # a checksum goes on from that of the words before
    hashes += pairs
    hashes += map(crc32, spaced[2:], pairs)
    return len(words), np.array(hashes, dtype=np.int64) % buckets


def bucket_totals(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; one number a bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                totals += np.bincount(ngram_buckets(text.as_py(), buckets)[1], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(buckets, dtype=np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the target's share to the corpus's, each with one more n-gram a bucket."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """One row of packed bits for each binary digit of the (non-negative) values."""
    digits = np.arange(max(1, int(values.max(initial=0)).bit_length()))
    packed = np.packbits((values >> digits[:, None]) & 1 == 1, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def plane_product(counts: np.ndarray, planes: np.ndarray) -> int:
    """The sum of count times value over all buckets; ``planes`` are those of the values."""
    own = bit_planes(counts)
    shared = np.bitwise_count(own[:, None] & planes).sum(axis=2, dtype=np.int64)
    return int((shared << np.add.outer(np.arange(len(own)), np.arange(len(planes)))).sum())


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (n-grams, repeats counted) and ``weight`` of each document."""
    gained, lost = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                n_words, found = ngram_buckets(text.as_py(), len(gains))
                counts = np.bincount(found, minlength=len(gains))
                rows.append((n_words, len(found), plane_product(counts, gained) - plane_product(counts, lost)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)],
                                  ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weights, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` percent of the documents with at least ``min_words`` words, likest to ``target`` first.

    Returns every document with ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (1 for the highest score, ties by ``doc_id``; null if not
    drawn).  The draw depends on ``seed`` and ``doc_id`` alone, so repeated rows get
    equal scores and a rank each.  A null text has no words and weight 0; a null
    ``doc_id`` draws as an empty one.  An empty table gives no rows, and an empty
    target favours what is rare in the corpus.
    """
    gains = bucket_gains(bucket_totals(docs, buckets), bucket_totals(target, buckets))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    weighed = written(weigh(docs, gains), "importance-weights")  # the sort reads its rows twice
    scored = (weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform))))
              .withColumn("_fit", F.col("n_words") >= min_words))

    # Sorted over many tasks; a row's place is its number within its task plus the rows of the tasks before.
    order = [F.desc("_fit"), F.desc("score"), F.asc("doc_id")]
    ordered = written(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("_id", F.monotonically_increasing_id()), "importance-scores")
    task = F.shiftright("_id", 33)
    sizes = ordered.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_fit").alias("_fits"))
    before = F.coalesce(F.sum("_rows").over(W.orderBy("_task").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("_fits").over(W.partitionBy(F.lit(0))) * percent / 100)
    starts = sizes.select("_task", before.alias("_before"), drawn.alias("_drawn"))  # one row a task
    rank = F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.join(starts, task == F.col("_task"))
            .select("doc_id", "n_words", "n_features", "weight", "score",
                    F.when(rank <= F.col("_drawn"), rank).alias("rank")))


def run_importance_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw 5 percent of all documents so that they look like the benchmark's texts."""
    return resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).drop("n_words")
