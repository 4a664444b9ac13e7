"""Cross-tabs in long form: dense month grids.

A dense grid (every month times every key, zero where empty) is built by
exploding a short, calendar-bounded list of months onto each key's cells: no
join, and the only values that reach the driver are the months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.session import fresh_path
from custlens.sources.tables import write_table


def distinct_values(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values of a column with few of them, such as months (driver-side list)."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def month_range(first: str, last: str) -> list[str]:
    """Every ``yyyyMM`` key from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[4:])
    out = []
    while f"{y:04d}{m:02d}" <= last:
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def dense_cells(rows: DataFrame, key: str, value: Column, name: str, month: str = "purchase_month") -> DataFrame:
    """``value`` aggregated per month and ``key``, as ``name``, with 0 where a month has no such row.

    Every month and every key of ``rows`` is present, also those that only occur in
    rows without the other one.  The rows are aggregated once, and months, keys and
    cells all come from that small table.
    """
    cells = write_table(rows.groupBy(month, key).agg(value.alias("_value")), fresh_path(rows.sparkSession, "month-cells"))
    months = distinct_values(cells, month)
    every = F.array(*map(F.lit, months)) if months else F.array().cast("array<string>")
    filled = F.when(F.col(month).isNotNull() & F.col("_value").isNotNull(), F.struct(month, "_value"))
    held = (cells.where(F.col(key).isNotNull()).groupBy(key)  # at most one cell a month
            .agg(F.map_from_entries(F.collect_list(filled)).alias("_cells")))
    return (held.select(key, "_cells", F.explode(every).alias(month))
            .select(month, key, F.coalesce(F.element_at("_cells", F.col(month)), F.lit(0)).cast("bigint").alias(name)))
