"""Repeatable random draws that do not depend on partitioning.

Each row gets a seeded 64-bit hash of its key.  Ordering by that hash is a
random permutation that is the same under any partitioning, unlike
``rand(seed)``.  Drawing exactly n rows needs the n smallest hashes, found
without a global sort: rows are counted per hash-prefix bucket (map-side
combined), whole buckets below the cut-off are taken, and only the single
boundary bucket -- refined until it is small -- is ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PREFIX_BITS = 16          # each refinement level splits a bucket into 65,536 ordered sub-buckets
_BOUNDARY_ROWS = 200_000   # the boundary bucket is ranked in one task only below this size


def row_hash(seed: int, keys: Sequence[str]) -> Column:
    """Seeded 64-bit hash of the key columns: the row's random draw."""
    return F.xxhash64(F.lit(f"custlens:{seed}"), *[F.col(k) for k in keys])


def _prefix(shift: int) -> Column:
    # Arithmetic shift keeps the order of the signed hash.
    return F.shiftright(F.col("_h"), shift)


def smallest_n_flag(df: DataFrame, n: int, seed: int, keys: Sequence[str],
                    flag: str = "drawn", boundary_rows: int = _BOUNDARY_ROWS) -> DataFrame:
    """Add boolean ``flag``: true on the ``n`` rows with the smallest seeded hash.

    Every subset of size n is (pseudo-)equally likely, the draw is
    repeatable for a seed, and ties are broken by the key columns.  Raises if
    ``df`` has fewer than ``n`` rows.

    Rows are counted per hash prefix (top 16 bits, map-side combined); if the
    bucket holding the n-th row is larger than ``boundary_rows``, only that
    bucket is counted again on the next 16 bits, and so on.  Rows in lower
    buckets are drawn, rows in higher ones are not, and only the final
    boundary bucket is ranked -- so no task ever sorts more than
    ``boundary_rows`` rows (unless that many rows share one 64-bit hash).
    """
    hashed = df.withColumn("_h", row_hash(seed, keys))
    total = hashed.count()
    if n > total:
        raise ValueError(f"cannot draw {n} rows from {total}")
    if n == 0:
        return hashed.drop("_h").withColumn(flag, F.lit(False))
    shift, parent, taken = 64, None, 0
    while True:
        shift -= _PREFIX_BITS
        rows = hashed if parent is None else hashed.where(_prefix(shift + _PREFIX_BITS) == F.lit(parent))
        counts = sorted((r[0], r[1]) for r in rows.groupBy(_prefix(shift).alias("_b")).count().collect())
        for b, c in counts:
            if taken + c >= n:
                boundary, size = b, c
                break
            taken += c
        if size <= boundary_rows or shift == 0:
            break
        parent = boundary
    need = n - taken
    below = hashed.where(_prefix(shift) != F.lit(boundary)).withColumn(flag, _prefix(shift) < F.lit(boundary))
    w = Window.orderBy("_h", *keys)   # one bounded bucket
    edge = (hashed.where(_prefix(shift) == F.lit(boundary))
            .withColumn(flag, F.row_number().over(w) <= F.lit(need)))
    return below.unionByName(edge).drop("_h")


def split_test_rows(df: DataFrame, seed: int, keys: Sequence[str], test_fraction: float = 0.25,
                    split_col: str = "split") -> DataFrame:
    """Label exactly ceil(test_fraction * n) rows ``test`` and the rest ``train``."""
    n = df.count()
    n_test = math.ceil(test_fraction * n)
    flagged = smallest_n_flag(df, n_test, seed, keys, "_test")
    return flagged.withColumn(split_col, F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def one_per_group(df: DataFrame, group: Sequence[str], seed: int, keys: Sequence[str]) -> DataFrame:
    """One row per group, each row of the group equally likely, repeatable for a seed.

    Rows of one group are combined pairwise by smallest hash (``min_by``),
    which is map-side combined: a hot group never lands whole in one task.
    """
    h = row_hash(seed, keys)
    cols = [c for c in df.columns if c not in group]
    packed = df.select(*group, F.struct(h.alias("_h"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).alias("_o"),
                       F.struct(*cols).alias("_row"))
    best = packed.groupBy(*group).agg(F.min_by("_row", "_o").alias("_row"))
    return best.select(*group, "_row.*")
