"""Exact order statistics of a column of any size, from counts per range of values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 4096


def nth_smallest(df: DataFrame, value: str, places: list[int]) -> list[int]:
    """The values at ``places`` (from 1, at most the number of values) of a whole-number column in order.

    Nulls are left out.  Each pass counts values in up to 4,096 ranges for each place and
    goes on within the range that holds it, so no task keeps a counter per distinct value.
    A column that spans n values takes log(n) / 12 passes.  ``df`` should be a written table.
    """
    column = F.col(value).cast("decimal(20,0)")
    least, most = df.agg(F.min(column), F.max(column)).first()
    if least is None:
        raise ValueError(f"column {value} has no values")
    spans = {place: (int(least), int(most), place) for place in places}  # lowest and highest value, place among them
    while any(low < high for low, high, _ in spans.values()):
        wide = sorted({(low, high) for low, high, _ in spans.values() if low < high})
        step = {span: (span[1] - span[0]) // RANGES + 1 for span in wide}
        at = F.coalesce(*[F.when(column.between(low, high), F.struct(
            F.lit(i).alias("span"), F.floor((column - low) / step[low, high]).cast("long").alias("range")))
            for i, (low, high) in enumerate(wide)])
        counts = sorted(tuple(row) for row in df.select(at.alias("at")).where("at is not null")
                        .groupBy("at.span", "at.range").count().collect())
        for key, (low, high, place) in spans.items():
            if low == high:
                continue
            for span, number, n in counts:
                if wide[span] != (low, high):
                    continue
                if place <= n:
                    start = low + number * step[low, high]
                    spans[key] = (start, min(high, start + step[low, high] - 1), place)
                    break
                place -= n
    return [spans[place][0] for place in places]
