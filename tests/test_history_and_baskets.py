"""Member history never looks ahead, ranking quality equals counted pairs, and baskets equal direct counts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from custlens.plans import baskets, history
from custlens.sources.tables import read_table
from tests.conftest import data_root


def pair_share(rows):
    """The share of (leaver, other) pairs in which the leaver scores higher, counted pair by pair."""
    ones, zeros = ([s for label, s in rows if label == k] for k in (1, 0))
    won = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
    return won / (len(ones) * len(zeros)) if ones and zeros else None


def test_later_visits_change_no_earlier_month(spark):
    tables = os.path.join(data_root(), "sf0.001")
    members, visits = read_table(spark, tables, "gym_members"), read_table(spark, tables, "gym_visits")
    early = visits.where(F.col("usedate") < "2018-10-01")
    columns = ["customer_id", "month", *history.HISTORY_FEATURES]
    whole, part = (history.member_month_history(members, history.usage_months(v).checkpoint())
                   .where("month < '201810'").select(columns) for v in (visits, early))
    assert part.count() > 0 and whole.exceptAll(part).isEmpty() and part.exceptAll(whole).isEmpty()


def test_ranking_quality_equals_counted_pairs(spark):
    rng = random.Random(5)
    rows = [(m, rng.random() < 0.2, rng.choice([0.1, 0.4, 0.5, 0.9])) for m in "abc" for _ in range(80)]
    rows += [("only others", False, 0.3)] * 3
    scored = spark.createDataFrame([(m, int(y), s) for m, y, s in rows], "month string, leaves int, score double")
    for r in history.ranking_quality(scored, "month", "leaves", "score").collect():
        mine = [(int(y), s) for m, y, s in rows if m == r.month]
        assert (r.members, r.leavers) == (len(mine), sum(y for y, _ in mine))
        assert r.auc == (None if r.month == "only others" else pytest.approx(pair_share(mine)))


def test_later_months_are_scored_and_ranked(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.01")
    report = history.run_churn_out_of_time_test(spark, tables, str(tmp_path / "scores")).collect()
    scores = spark.read.parquet(str(tmp_path / "scores")).toPandas()
    assert sorted(r.month for r in report) == sorted(scores.month.unique()) == ["201812", "201901", "201902"]
    for r in report:
        mine = scores[scores.month == r.month]
        assert (r.members, r.leavers) == (len(mine), mine.leaves_next.sum())
        assert r.auc == pytest.approx(pair_share(list(zip(mine.leaves_next, mine.score)))) and r.auc > 0.5


def test_scores_without_anyone_to_learn_from(spark):
    rows = [("a", m, 1, 1.0, 1, 0, 3, 0) for m in ("201801", "201802", "201803", "201804")]
    made = spark.createDataFrame(rows, "customer_id string, month string, visits long, mean double, max long, "
                                       "routine_flg int, period int, leaves_next int")
    assert [(r.month, r.score) for r in history.score_later_months(made).collect()] == [("201804", 0.5)]
    assert history.score_later_months(made.where("false")).count() == 0


def test_cohorts_keep_empty_months_and_never_grow(spark):
    day = dt.date
    members = spark.createDataFrame(
        [("a", day(2018, 12, 5), day(2019, 1, 31)), ("b", day(2018, 12, 31), None), ("c", day(2019, 2, 1), day(2019, 2, 28)),
         ("d", day(2017, 1, 1), None)], "customer_id string, start_date date, end_date date")
    monthly = spark.createDataFrame([("201812", "a", 3), ("201903", "a", 1), ("201902", "d", 1)], "month string, customer_id string, count long")
    got = sorted(tuple(r) for r in history.joining_cohort_retention(members, monthly).collect())
    assert got == [("201812", "201812", 0, 2, 2, 1, 1.0), ("201812", "201901", 1, 2, 2, 0, 1.0), ("201812", "201902", 2, 2, 1, 0, 0.5),
                   ("201812", "201903", 3, 2, 1, 1, 0.5), ("201902", "201902", 0, 1, 1, 0, 1.0), ("201902", "201903", 1, 1, 0, 0, 0.0)]


def test_a_visit_on_the_snapshot_day_ends_a_break(spark):
    day = dt.date
    members = spark.createDataFrame([("a", 0, None), ("b", 0, None), ("c", 1, None), ("once", 0, None)],
                                    "customer_id string, is_deleted int, end_date date")
    rows = [(c, d) for c in "abc" for d in (day(2019, 1, 1), day(2019, 1, 1), day(2019, 1, 5), day(2019, 1, 7))]
    rows += [("b", day(2019, 3, 31)), ("a", day(2019, 4, 2)), ("once", day(2019, 1, 1)), (None, day(2019, 1, 1))]
    got = history.overdue_members(members, spark.createDataFrame(rows, "customer_id string, usedate date")).collect()
    assert [tuple(r) for r in got] == [("a", day(2019, 1, 7), 83, 3.0, 4)]


def test_item_pairs_equal_direct_counts_with_one_very_large_order(spark):
    rng = random.Random(6)
    items = [f"I{i:03d}" for i in range(400)]
    orders = {f"T{i}": set(rng.choices(items[:12], k=rng.randrange(1, 5))) for i in range(300)} | {"all": set(items)}
    lines = spark.createDataFrame([(t, i) for t, held in orders.items() for i in [*held, *list(held)[:1], "unknown"]],
                                  "transaction_id string, item_id string")
    products = spark.createDataFrame([(i, f"name {i}") for i in items], "item_id string, item_name string")
    alone = Counter(i for held in orders.values() for i in held)
    pairs = Counter(p for held in orders.values() for p in combinations(sorted(held), 2))
    got = baskets.items_bought_together(baskets.distinct_baskets(lines, products).checkpoint(), products).collect()
    assert len(got) == len(pairs)
    for r in got:
        assert (r.orders, r.orders_a, r.orders_b) == (pairs[r.item_a, r.item_b], alone[r.item_a], alone[r.item_b])
        assert r.lift == pytest.approx(r.orders * len(orders) / (r.orders_a * r.orders_b)) and r.name_a == f"name {r.item_a}"
