"""Order statistics equal those of the sorted values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from custlens.operators.ranks import nth_smallest


def test_values_at_places_of_the_sorted_column(spark):
    rng = random.Random(3)
    values = [rng.randrange(-10 ** 15, 10 ** 15) for _ in range(900)] + [7] * 300 + [-2 ** 63, 2 ** 63 - 1]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 5, "v long")
    places = [1, 2, 240, 601, 700, 1201, 1202]
    assert nth_smallest(df, "v", places) == [sorted(values)[p - 1] for p in places]
    assert nth_smallest(df.select(F.lit(4).alias("v")), "v", [1, 3]) == [4, 4]


def test_quartiles_of_all_distinct_values(spark):
    df = spark.range(100_000).select((F.col("id") * 37 % 100_003).alias("v"))
    exact = df.selectExpr("percentile_disc(0.25) within group (order by v)", "percentile_disc(0.75) within group (order by v)").first()
    assert nth_smallest(df, "v", [25_000, 75_000]) == list(exact)
