"""Lags by calendar position over a sparse monthly series.

The usage table has one row per *active* (month, customer), so a row-based
``lag`` would reach across inactive months.  Months are numbered by their
position among the months present anywhere in the table (a month nobody
visited is skipped), and lag j is the value at position - j for the same key,
null when the key had no row there.  A range frame of width zero at offset
-j on that number gives exactly this, inside one window operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_months(df: DataFrame, month_col: str = "month", idx_col: str = "month_idx") -> DataFrame:
    """Add the 0-based position of each row's month among the distinct months present (null month: null).

    The distinct months are a calendar-bounded table (a few rows per year of
    data), numbered by a window over that small table and broadcast back.
    The plan stays lazy: both branches read the same aggregate, so Spark
    computes ``df`` once and reuses its exchange for the month list.
    """
    months = df.select(month_col).where(F.col(month_col).isNotNull()).distinct()
    idx = months.select(month_col, (F.row_number().over(Window.orderBy(month_col)) - 1).cast("int").alias(idx_col))
    # A left join leaves a row without a month with a null position (dropped by
    # any later position filter) and, unlike an inner join, adds no inferred
    # filter to ``df``'s scan, so other branches over the same input can reuse
    # its exchanges.
    return df.join(F.broadcast(idx), month_col, "left")


def month_list(df: DataFrame, month_col: str = "month") -> list[str]:
    """The distinct non-null months of ``df`` in order (a calendar-bounded list)."""
    rows = df.select(month_col).where(F.col(month_col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def calendar_lags(df: DataFrame, key: str, idx_col: str, value: str, lags: Sequence[int],
                  names: Sequence[str]) -> DataFrame:
    """Add ``names[i]`` = ``value`` of the same key at month position idx - lags[i] (null if absent).

    Each key's window holds at most one row per month present, so no key can
    grow a window beyond the length of the calendar.
    """
    w = Window.partitionBy(key).orderBy(idx_col)
    out = df
    for j, name in zip(lags, names):
        out = out.withColumn(name, F.max(value).over(w.rangeBetween(-j, -j)))
    return out
