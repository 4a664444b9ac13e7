"""Members over time: what was known at each month's end, who left next, and how cohorts last.

* ``member_month_history`` -- each member at the end of each month of membership,
  described by visits up to then only, so a model learns nothing from the future.
* ``churn_out_of_time_test`` -- a tree trained on earlier months ranks the members of
  later ones by their risk of leaving.
* ``joining_cohort_retention`` -- members enrolled and visiting per month since joining.
* ``overdue_members`` -- current members whose present break is longer than any before.

Scale: the visit log is read once, into one row per customer and month, so the shared
pass with a tenth of all visits becomes a few rows.  Windows hold one customer's months.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.dates import month_key, month_start, to_date_literal, whole_months_between
from custlens.operators.lags import month_list
from custlens.operators.sampling import smallest_n_flag
from custlens.plans.membership import (ACTIVE_AS_OF, MONTHLY_VISIT_COUNTS_SQL, ROUTINE_THRESHOLD, monthly_visit_counts,
                                       tenure_sql, weekday_visit_counts)
from custlens.session import fresh_path, output_path
from custlens.sources.tables import read_table, write_table

HISTORY_FEATURES = ["visits", "mean", "max", "routine_flg", "period"]
TEST_SHARE = 0.25        # of the months, the latest
BALANCE_SEED = 404
FIRST_JOINED = "2018-04-01"  # who left before this day is missing from the member table
LAST_JOINED = "2019-03-31"


# --------------------------------------------------------------------------- member months
def usage_months(visits: DataFrame) -> DataFrame:
    """Visits per (customer, month), and the most visits on one weekday of the month."""
    return (weekday_visit_counts(visits).groupBy("customer_id", "month")
            .agg(F.sum("n").alias("count"), F.max("n").alias("top_weekday")))


def member_month_history(members: DataFrame, usage: DataFrame, threshold: int = ROUTINE_THRESHOLD) -> DataFrame:
    """One row per member and month at whose end the member is enrolled.

    Months are those with any visit in ``usage`` (a written table, from ``usage_months``).
    ``mean`` and ``max`` are of the member's monthly visits up to the month, over months
    with a visit; null before the first one.  ``leaves_next`` is null in the last month.
    Leavers whose end date is missing are left out.
    """
    months = month_list(usage)
    known = members.where(F.col("end_date").isNotNull() | ~F.col("is_deleted").eqNullSafe(1))
    every = F.array(*map(F.lit, months)) if months else F.array().cast("array<string>")
    grid = known.select("customer_id", "start_date", "end_date", F.explode(every).alias("month"))

    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    first = month_start("month")
    next_month = month_key(F.add_months(first, 1))
    leaves = F.when(F.col("month") != (months[-1] if months else ""),
                    F.coalesce((month_key("end_date") == next_month).cast("int"), F.lit(0)))
    return (grid.join(usage, ["customer_id", "month"], "left")
            .withColumns({"_sum": F.sum("count").over(so_far), "_active": F.count("count").over(so_far),
                          "max": F.max("count").over(so_far), "_top": F.max("top_weekday").over(so_far)})
            .where((F.col("start_date") <= F.last_day(first))
                   & (F.col("end_date").isNull() | (F.col("end_date") > F.last_day(first))))
            .select("customer_id", "month", F.coalesce("count", F.lit(0)).alias("visits"),
                    F.when(F.col("_active") > 0, F.col("_sum") / F.col("_active")).alias("mean"), "max",
                    F.coalesce((F.col("_top") >= threshold).cast("int"), F.lit(0)).alias("routine_flg"),
                    whole_months_between("start_date", first).alias("period"), leaves.alias("leaves_next")))


# --------------------------------------------------------------------------- ranking who leaves
def ranking_quality(scored: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Per ``group``: rows as ``members``, those with ``label`` 1 as ``leavers``, and ``auc``.

    ``auc`` is the share of (1, 0) pairs in which the 1 scores higher, ties counting
    half; null without a pair.  It comes from the counts per distinct score, so no rows
    are paired; a window holds one group's distinct scores.
    """
    counts = scored.groupBy(group, score).agg(F.count_if(F.col(label) == 1).alias("_ones"),
                                              F.count_if(F.col(label) == 0).alias("_zeros"))
    below = Window.partitionBy(group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("_ones") * (F.coalesce(F.sum("_zeros").over(below), F.lit(0)) + F.col("_zeros") / 2)
    pairs = F.sum("_ones").cast("double") * F.sum("_zeros")
    return (counts.withColumn("_won", won).groupBy(group)
            .agg(F.sum(F.col("_ones") + F.col("_zeros")).alias("members"), F.sum("_ones").alias("leavers"),
                 F.when(pairs > 0, F.sum("_won") / pairs).alias("auc")))


def score_later_months(history: DataFrame, test_share: float = TEST_SHARE, seed: int = BALANCE_SEED) -> DataFrame:
    """Rows of the latest months with ``score``: the chance of leaving by a tree trained on the earlier ones.

    ``history`` should be a written table.  The tree learns from every leaver and as many
    others, drawn at random; without a leaver to learn from, every score is one half.
    """
    rows = history.where(F.col("leaves_next").isNotNull()).na.fill(0, ["mean", "max"])
    months = month_list(rows)
    later = months[len(months) - math.ceil(test_share * len(months)):]
    test, train = rows.where(F.col("month").isin(later)), rows.where(~F.col("month").isin(later))
    leavers, others = train.where("leaves_next = 1"), train.where("leaves_next = 0")
    n = min(leavers.count(), others.count())
    if not n:
        return test.withColumn("score", F.lit(0.5))
    balanced = leavers.unionByName(
        smallest_n_flag(others, n, seed, ["customer_id", "month"], "_drawn").where("_drawn").drop("_drawn"))

    assembler = VectorAssembler(inputCols=HISTORY_FEATURES, outputCol="_features")
    tree = DecisionTreeClassifier(featuresCol="_features", labelCol="leaves_next", probabilityCol="_chance",
                                  rawPredictionCol="_raw", predictionCol="_label", impurity="gini", maxDepth=5,
                                  maxBins=256, seed=0)
    scored = tree.fit(assembler.transform(balanced)).transform(assembler.transform(test))
    return scored.select(*test.columns, vector_to_array("_chance")[1].alias("score"))


# --------------------------------------------------------------------------- cohorts
def joining_cohort_retention(members: DataFrame, monthly: DataFrame, first: str = FIRST_JOINED,
                             last: str = LAST_JOINED) -> DataFrame:
    """Per joining month and month since: members still enrolled at its end, and members with a visit in it.

    Members are counted per joining month and end date before months are spread out, so
    the month grid is built from a few rows.
    """
    joined = (members.where(F.col("start_date").between(to_date_literal(first), to_date_literal(last)))
              .withColumn("start_month", month_key("start_date")))
    # The first day of each month since, up to the last month of the period.
    since = F.explode(F.sequence(month_start("start_month"), F.trunc(to_date_literal(last), "month"), F.expr("interval 1 month")))
    enrolled = F.sum(F.when(F.col("end_date").isNull() | (F.col("end_date") >= F.last_day("_first")), F.col("_n")).otherwise(0))
    grid = (joined.groupBy("start_month", "end_date").agg(F.count(F.lit(1)).alias("_n"))
            .select("*", since.alias("_first")).groupBy("start_month", "_first")
            .agg(F.sum("_n").alias("members"), enrolled.alias("enrolled"))
            .withColumn("month", month_key("_first")))
    visited = (monthly.join(joined.select("customer_id", "start_month"), "customer_id")
               .groupBy("start_month", "month").agg(F.count(F.lit(1)).alias("visited")))
    return (grid.join(visited, ["start_month", "month"], "left")
            .select("start_month", "month",
                    whole_months_between(month_start("start_month"), F.col("_first")).alias("months_since"), "members",
                    "enrolled", F.coalesce("visited", F.lit(0)).alias("visited"),
                    (F.col("enrolled") / F.col("members")).alias("retention")))


# --------------------------------------------------------------------------- breaks
def overdue_members(members: DataFrame, visits: DataFrame, snapshot: str = ACTIVE_AS_OF) -> DataFrame:
    """Current members who have stayed away longer than ever before, up to ``snapshot``.

    A break is the time between two visit days in a row.  Visits become one row per
    member and day before the window, so it holds no more rows than the log has days.
    """
    current = members.where((F.col("is_deleted") == 0) & F.col("end_date").isNull()).select("customer_id")
    day = to_date_literal(snapshot)
    days = visits.where(F.col("usedate") <= day).select("customer_id", "usedate").distinct()
    before = F.lag("usedate").over(Window.partitionBy("customer_id").orderBy("usedate"))
    breaks = days.withColumn("_break", F.datediff("usedate", before))
    return (breaks.groupBy("customer_id")
            .agg(F.max("usedate").alias("last_visit"), F.median("_break").cast("double").alias("usual_break"),
                 F.max("_break").alias("longest_break"))
            .withColumn("current_break", F.datediff(day, F.col("last_visit")))
            .where(F.col("current_break") > F.col("longest_break"))
            .join(current, "customer_id", "left_semi")
            .select("customer_id", "last_visit", "current_break", "usual_break", "longest_break"))


# --------------------------------------------------------------------------- jobs
def run_member_month_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: the member-month table, written."""
    usage = write_table(usage_months(read_table(spark, tables_dir, "gym_visits")), fresh_path(spark, "usage-months"))
    return write_table(member_month_history(read_table(spark, tables_dir, "gym_members"), usage),
                       out or output_path(spark, "member_month_history", tables_dir))


def run_churn_out_of_time_test(spark: SparkSession, tables_dir: str, scores_out: str | None = None) -> DataFrame:
    """Job: write every later member month with its score, and report how well each month is ranked."""
    history = run_member_month_history(spark, tables_dir, fresh_path(spark, "member-months"))
    scores = write_table(score_later_months(history), scores_out or output_path(spark, "leaving_scores", tables_dir))
    return ranking_quality(scores, "month", "leaves_next", "score")


def run_joining_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joining_cohort_retention(read_table(spark, tables_dir, "gym_members"),
                                    monthly_visit_counts(read_table(spark, tables_dir, "gym_visits")))


def run_overdue_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overdue_members(read_table(spark, tables_dir, "gym_members"), read_table(spark, tables_dir, "gym_visits"))


# --------------------------------------------------------------------------- SQL
MEMBER_MONTH_HISTORY_SQL = f"""
WITH c AS ({MONTHLY_VISIT_COUNTS_SQL}),
w AS (SELECT customer_id, month, MAX(n) AS top FROM (
        SELECT customer_id, strftime(usedate, '%Y%m') AS month, isodow(usedate) AS wd, COUNT(*) AS n
        FROM (SELECT DISTINCT * FROM gym_visits WHERE customer_id IS NOT NULL) GROUP BY ALL) GROUP BY ALL),
m AS (SELECT DISTINCT month, CAST(strptime(month, '%Y%m') AS DATE) AS ms, last_day(strptime(month, '%Y%m')) AS me FROM c),
g AS (SELECT * FROM gym_members, m WHERE start_date <= me AND (end_date IS NULL OR end_date > me)
      AND NOT (end_date IS NULL AND is_deleted IS NOT DISTINCT FROM 1))
SELECT g.customer_id, g.month,
       COALESCE((SELECT c.count FROM c WHERE c.customer_id = g.customer_id AND c.month = g.month), 0) AS visits,
       (SELECT AVG(c.count) FROM c WHERE c.customer_id = g.customer_id AND c.month <= g.month) AS mean,
       (SELECT MAX(c.count) FROM c WHERE c.customer_id = g.customer_id AND c.month <= g.month) AS max,
       COALESCE((SELECT CAST(MAX(w.top) >= {ROUTINE_THRESHOLD} AS INTEGER) FROM w
                 WHERE w.customer_id = g.customer_id AND w.month <= g.month), 0) AS routine_flg,
       {tenure_sql('g.start_date', 'g.ms')} AS period,
       CASE WHEN g.month < (SELECT MAX(month) FROM m) THEN
            COALESCE(CAST(date_trunc('month', g.end_date) = g.ms + INTERVAL 1 MONTH AS INTEGER), 0) END AS leaves_next
FROM g
"""

JOINING_COHORT_RETENTION_SQL = f"""
WITH c AS ({MONTHLY_VISIT_COUNTS_SQL}),
j AS (SELECT *, date_trunc('month', start_date) AS sm FROM gym_members
      WHERE start_date BETWEEN DATE '{FIRST_JOINED}' AND DATE '{LAST_JOINED}'),
m AS (SELECT CAST(d AS DATE) AS ms FROM range(DATE '{FIRST_JOINED}', DATE '{LAST_JOINED}', INTERVAL 1 MONTH) t(d))
SELECT strftime(sm, '%Y%m') AS start_month, strftime(ms, '%Y%m') AS month,
       CAST(datediff('month', sm, ms) AS INTEGER) AS months_since, COUNT(*) AS members,
       COUNT(*) FILTER (WHERE end_date IS NULL OR end_date >= last_day(ms)) AS enrolled,
       COUNT(*) FILTER (WHERE (customer_id, strftime(ms, '%Y%m')) IN (SELECT (c.customer_id, c.month) FROM c)) AS visited,
       COUNT(*) FILTER (WHERE end_date IS NULL OR end_date >= last_day(ms)) / COUNT(*) AS retention
FROM j JOIN m ON ms >= sm GROUP BY sm, ms
"""

OVERDUE_MEMBERS_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, usedate FROM gym_visits WHERE usedate <= DATE '{ACTIVE_AS_OF}'),
b AS (SELECT *, usedate - LAG(usedate) OVER (PARTITION BY customer_id ORDER BY usedate) AS gap FROM d)
SELECT customer_id, MAX(usedate) AS last_visit, CAST(DATE '{ACTIVE_AS_OF}' - MAX(usedate) AS INTEGER) AS current_break,
       CAST(MEDIAN(gap) AS DOUBLE) AS usual_break, CAST(MAX(gap) AS INTEGER) AS longest_break
FROM b WHERE customer_id IN (SELECT customer_id FROM gym_members WHERE is_deleted = 0 AND end_date IS NULL)
GROUP BY customer_id HAVING DATE '{ACTIVE_AS_OF}' - MAX(usedate) > MAX(gap)
"""
