"""Repeatable draws and calendar lags: independent of partitioning, exact in size."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from custlens.operators.lags import calendar_lags, month_list, number_months
from custlens.operators.sampling import one_per_group, row_hash, smallest_n_flag, split_test_rows
from custlens.plans.churn import balance_classes, previous_month_visits


def test_exact_draw_is_partition_independent(spark):
    df = spark.range(5000).select(F.format_string("C%05d", "id").alias("k"))
    a = {r.k for r in smallest_n_flag(df, 777, 5, ["k"]).where("drawn").collect()}
    b = {r.k for r in smallest_n_flag(df.repartition(13), 777, 5, ["k"]).where("drawn").collect()}
    c = {r.k for r in smallest_n_flag(df, 777, 6, ["k"]).where("drawn").collect()}
    assert len(a) == 777 and a == b and a != c


def test_exact_draw_equals_brute_force_at_every_refinement_depth(spark):
    # Duplicate keys give equal hashes, so the boundary can fall inside a tie.
    df = spark.range(3000).select(F.format_string("K%04d", F.col("id") % 2500).alias("k"))
    hashes = sorted((r.h, r.k) for r in df.select("k", row_hash(8, ["k"]).alias("h")).collect())
    for n in (1, 999, 1000, 2999, 3000):
        expected = sorted(k for _, k in hashes[:n])
        for bound in (200_000, 50, 1):
            got = smallest_n_flag(df.repartition(5), n, 8, ["k"], boundary_rows=bound)
            assert got.count() == 3000
            assert sorted(r.k for r in got.where("drawn").collect()) == expected


def test_split_has_ceil_quarter_test_rows(spark):
    for n in (1, 4, 10, 25, 1001):
        df = spark.range(n).select(F.col("id").cast("string").alias("k"))
        got = split_test_rows(df, 3, ["k"]).groupBy("split").count().collect()
        counts = {r["split"]: r["count"] for r in got}
        assert counts.get("test", 0) == math.ceil(0.25 * n) and sum(counts.values()) == n


def test_balance_keeps_leavers_and_as_many_stayers(spark):
    rows = [(f"L{i}", 1) for i in range(5)] + [(f"S{i}", 0) for i in range(20)]
    df = spark.createDataFrame(rows, "customer_id string, is_deleted int")
    a = balance_classes(df, 9).collect()
    b = balance_classes(df.repartition(7), 9).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sum(r.is_deleted for r in a) == 5 and len(a) == 10
    split = split_test_rows(balance_classes(df, 9), 4, ["customer_id"])
    assert split.where("split = 'test'").count() == 3


def test_one_per_group_draws_a_member_row(spark):
    rows = [("x", m, m * 10) for m in range(12)] + [("y", 3, 1)]
    df = spark.createDataFrame(rows, "g string, m int, v int")
    a = {r.g: (r.m, r.v) for r in one_per_group(df, ["g"], 1, ["g", "m"]).collect()}
    b = {r.g: (r.m, r.v) for r in one_per_group(df.repartition(5), ["g"], 1, ["g", "m"]).collect()}
    assert a == b and a["y"] == (3, 1) and a["x"][1] == a["x"][0] * 10


def test_lags_follow_calendar_positions_not_rows(spark):
    # X active in January and March, Y only in February.
    monthly = spark.createDataFrame([("201901", "X", 5), ("201903", "X", 7), ("201902", "Y", 2)],
                                    "month string, customer_id string, count bigint")
    got = {(r.month, r.customer_id): (r.count_0, r.count_1) for r in previous_month_visits(monthly).collect()}
    assert got == {("201903", "X"): (7, None), ("201902", "Y"): (2, None)}
    without_y = monthly.where("customer_id = 'X'")
    got2 = {(r.month, r.customer_id): (r.count_0, r.count_1) for r in previous_month_visits(without_y).collect()}
    assert got2 == {("201903", "X"): (7, 5)}


def test_six_lags(spark):
    rows = [(f"2019{m:02d}", "A", m) for m in range(1, 9)] + [("201905", "B", 1)]
    monthly = spark.createDataFrame(rows, "month string, customer_id string, count bigint")
    numbered = number_months(monthly)
    lagged = calendar_lags(numbered, "customer_id", "month_idx", "count", range(1, 7), [f"c{j}" for j in range(6)])
    r = lagged.where("customer_id = 'A' AND month = '201908'").first()
    assert [r[f"c{j}"] for j in range(6)] == [7, 6, 5, 4, 3, 2]
    assert sorted(r[0] for r in numbered.select("month_idx").distinct().collect()) == list(range(8))
    assert month_list(monthly) == [f"2019{m:02d}" for m in range(1, 9)]


def test_row_without_month_gets_no_position_and_no_lags(spark):
    rows = [("201901", "A", 1), ("201902", "A", 2), (None, "A", 9), ("201903", "B", 4)]
    monthly = spark.createDataFrame(rows, "month string, customer_id string, count bigint")
    numbered = {(r.month, r.customer_id): r.month_idx for r in number_months(monthly).collect()}
    assert numbered == {("201901", "A"): 0, ("201902", "A"): 1, (None, "A"): None, ("201903", "B"): 2}
    prev = {(r.month, r.customer_id): (r.count_0, r.count_1) for r in previous_month_visits(monthly).collect()}
    assert prev == {("201902", "A"): (2, 1), ("201903", "B"): (4, None)}
