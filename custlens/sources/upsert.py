"""Upsert tables on plain Parquet: versioned appends, latest row per key on read.

Each write lands in its own ``_version=<n>`` folder (rewriting the same
version replaces only that folder, so a retried batch is idempotent).
Readers keep, per key, the row of the highest version -- one aggregate that
combines map-side.  This gives MERGE-by-key behaviour without a table format.
Reads grow with the number of versions; ``compact`` rewrites the current
rows into a new table as one version, and writers then continue there.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.session import path_exists


def new_version() -> int:
    """A version number for a batch write: milliseconds since the epoch."""
    return int(time.time() * 1000)


def upsert(df: DataFrame, path: str, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` of the table at ``path``; return that version's rows."""
    target = f"{path}/_version={version}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def read_latest(spark: SparkSession, path: str, key: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The current table: for every key, the row of its highest version."""
    return _latest(spark.read.parquet(path), key, columns)


def _latest(allv: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns) if columns else [c for c in allv.columns if c != "_version"]
    rest = [c for c in cols if c not in key]
    latest = (allv.groupBy(*key)
              .agg(F.max_by(F.struct(*rest), F.col("_version")).alias("_row")) if rest else
              allv.select(*key).distinct())
    return latest.select(*key, "_row.*").select(*cols) if rest else latest


def summed(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """For every key, the sum of each other column over the given versions."""
    return versions.groupBy(*key).agg(*[F.sum(c).alias(c) for c in versions.columns if c not in [*key, "_version"]])


def read_sums(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """The current table if each version holds what it adds to the earlier ones."""
    return summed(spark.read.parquet(path), key)


def merge(df: DataFrame, path: str, key: Sequence[str], version: int,
          combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Upsert ``df`` after combining each value with the one its key had before ``version``.

    The earlier value is null for a new key.  Later versions are not looked at,
    so a retried batch gives the same rows.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        schema = T.StructType([*df.schema.fields, T.StructField("_version", T.LongType())])
        before = _latest(spark.read.schema(schema).parquet(path).where(F.col("_version") < version), key, df.columns)
        before = before.toDF(*[f"_before_{c}" for c in df.columns])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_before_{k}")) for k in key])
        # Both sides grow with the number of keys: sorted and merged, neither passes through the driver.
        df = df.join(before.hint("merge"), same, "left").select(*[
            F.col(c) if c in key else combine(F.col(c), F.col(f"_before_{c}")).alias(c) for c in df.columns])
    return upsert(df, path, version)


def compact(spark: SparkSession, path: str, key: Sequence[str], target: str,
            read: Callable[[SparkSession, str, Sequence[str]], DataFrame] = read_latest) -> int:
    """Write the current rows of the upsert table at ``path`` to ``target`` as a single version.

    ``read`` finds the current rows: ``read_sums`` for a table whose versions add up.
    The version number is the highest one in ``path``, so any batch written
    to ``target`` afterwards with a higher version (a later stream batch id
    or ``new_version()``) still supersedes it.  ``path`` is left untouched.
    Returns the version written.
    """
    allv = spark.read.parquet(path)
    version = allv.agg(F.max("_version")).first()[0]
    current = read(spark, path, key)
    current.write.mode("overwrite").parquet(f"{target}/_version={version}")
    return int(version)
