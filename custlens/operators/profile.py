"""Column profiles and summary statistics, each one aggregation pass.

Aggregates are combined map-side before the shuffle, so a profile of a
100 TB table moves one small buffer per task, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DESCRIBE_COLUMNS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def _stack(names: Sequence[str], per_name_cols: Sequence[Sequence], out_names: Sequence[str]):
    """Build a ``stack`` over a one-row aggregate: one output row per name."""
    args = []
    for name, cols in zip(names, per_name_cols):
        args.append(F.lit(name))
        args.extend(cols)
    return F.stack(F.lit(len(names)), *args).alias(*out_names)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: name, type in Spark's simple form and number of nulls."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    stacked = agg.select(_stack(
        [f.name for f in fields],
        [[F.lit(f.dataType.simpleString()), F.col(f"n{i}")] for i, f in enumerate(fields)],
        ["column_name", "data_type", "null_count"]))
    return stacked.select("column_name", "data_type", F.col("null_count").cast("bigint"))


def null_flags(df: DataFrame) -> DataFrame:
    """Per column: whether any value is null."""
    prof = null_profile(df)
    return prof.select("column_name", (F.col("null_count") > 0).alias("has_null"))


# Rank accuracy of the approximate quartiles: error at most count / 10,000.
APPROX_QUARTILE_ACCURACY = 10_000


def _describe_aggs(cols: Sequence[str], approximate: bool = False) -> list:
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        quart = (F.percentile_approx(v, [0.25, 0.5, 0.75], APPROX_QUARTILE_ACCURACY) if approximate
                 else F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))
        aggs += [
            F.count(v).alias(f"c{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), quart.alias(f"p{i}"), F.max(v).alias(f"hi{i}"),
        ]
    return aggs


def _describe_stack(cols: Sequence[str]):
    per = [[F.col(f"c{i}"), F.col(f"a{i}"), F.col(f"s{i}"), F.col(f"lo{i}"),
            F.col(f"p{i}")[0], F.col(f"p{i}")[1], F.col(f"p{i}")[2], F.col(f"hi{i}")]
           for i in range(len(cols))]
    return _stack(cols, per, ["column_name"] + DESCRIBE_COLUMNS)


def describe(df: DataFrame, cols: Sequence[str], approximate: bool = False) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    Quartiles interpolate linearly between order statistics (position
    p * (count - 1)), the convention of most data-frame libraries; Spark's
    ``summary()`` does not interpolate, ``percentile`` does.  ``percentile``
    keeps one counter per distinct value, merged map-side, so its memory
    follows the number of distinct values, not rows -- small for counts,
    tenures and flags.  For a continuous column with very many distinct
    values pass ``approximate=True``: quartiles then come from a bounded
    quantile sketch (actual values, rank error at most count / 10,000).
    """
    one = df.agg(*_describe_aggs(cols, approximate))
    out = one.select(_describe_stack(cols))
    return out.select("column_name", F.col("count").cast("bigint"),
                      *[F.col(c).cast("double") for c in DESCRIBE_COLUMNS[1:]])


def describe_by(df: DataFrame, group: str, cols: Sequence[str], approximate: bool = False) -> DataFrame:
    """``describe`` per value of ``group`` in one pass; empty groups give no rows."""
    per = df.groupBy(group).agg(*_describe_aggs(cols, approximate))
    out = per.select(group, _describe_stack(cols))
    return out.select(group, "column_name", F.col("count").cast("bigint"),
                      *[F.col(c).cast("double") for c in DESCRIBE_COLUMNS[1:]])


def equal_width_histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts of ``col`` in ``bins`` equal-width bins between its min and max.

    The last bin also holds the maximum.  A constant column is widened by 0.5
    on each side.  Empty bins are kept.  Only the two range values reach the
    driver; counting is a map-side combined aggregate.
    """
    spark = df.sparkSession
    v = F.col(col).cast("double")
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("members"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    binned = (df.select(v.alias("v")).where(F.col("v").isNotNull())
              .select(F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int"),
                              F.lit(bins - 1)).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("members")))
    edges = edges.select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                         (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"))
    return (edges.join(F.broadcast(binned), "bin", "left")  # at most ``bins`` rows
            .select("bin", "lower", "upper", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")))


def check_rows(counts: DataFrame) -> DataFrame:
    """A single row of counts turned into one row (``check_name``, ``rows``) per column."""
    pairs = [x for c in counts.columns for x in (F.lit(c), F.coalesce(F.col(c), F.lit(0)).cast("bigint"))]
    return counts.select(F.stack(F.lit(len(counts.columns)), *pairs).alias("check_name", "rows"))
