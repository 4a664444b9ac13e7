"""What the text operators share: input tables, the word rule, cut lineage, global running sums."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from custlens.session import fresh_path
from custlens.sources.tables import table_path

#: A word is a longest run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once below the shared folder and return the table read back.

    Later steps start from these files, so a lost executor never repeats the
    work behind them.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def uniform(*columns: str | Column) -> Column:
    """A repeatable pseudo-random number from 0 up to 1 for the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return (F.when(F.coalesce(trimmed, F.lit("")) == "", 0)
            .otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+", -1))).cast("long"))


def running_sums(df: DataFrame, group: str, draw: str, value: str, out: str, ties: list[str],
                 rows_per_range: int = 1000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of ``group`` that come before a row.

    Rows are ordered by ``draw`` (uniform from 0 up to 1), then by ``ties``.  The
    draw is cut into ranges of about ``rows_per_range`` rows, so a group of any
    size spreads over many tasks; only one sum per range is ordered as a whole.
    A null group is a group of its own.  ``df`` is read more than once and should
    be a written table.
    """
    ranges = max(1, -(-df.count() // rows_per_range))
    cut = df.withColumns({"_group": F.xxhash64(group), "_range": F.floor(F.col(draw) * ranges)})
    before = W.partitionBy("_group").orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    starts = (cut.groupBy("_group", "_range").agg(F.sum(value).alias("_sum"))
              .select("_group", "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = (W.partitionBy("_group", "_range").orderBy(draw, *ties)
              .rowsBetween(W.unboundedPreceding, -1))
    return (cut.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, ["_group", "_range"])
            .withColumn(out, F.col("_start") + F.col("_within"))
            .drop("_group", "_range", "_start", "_within"))
