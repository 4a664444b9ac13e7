"""Reports on months of membership: fees due, and how long members of each campaign stay.

Scale: members are first counted per month of joining and of leaving.  Only these few
rows are spread over the calendar, so the cost is one pass over the members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.operators.reshape import month_range
from custlens.plans.history import FIRST_JOINED, LAST_JOINED
from custlens.sources.tables import read_table

FIRST_MONTH, LAST_MONTH = (day[:4] + day[5:7] for day in (FIRST_JOINED, LAST_JOINED))  # leavers are complete here


def _number(day: str) -> Column:
    """Months are numbered, so that differences are whole months."""
    return F.year(day) * 12 + F.month(day) - 1


def stays(members: DataFrame, group: str) -> DataFrame:
    """``members`` counted by ``group``, month of joining (``joined``) and of leaving (``left``, null for none).

    Leavers whose end date is missing are left out.
    """
    known = members.where(F.col("end_date").isNotNull() | ~F.col("is_deleted").eqNullSafe(1))
    return (known.groupBy(group, _number("start_date").alias("joined"), _number("end_date").alias("left"))
            .agg(F.count("*").alias("members")))


def calendar(first: str, last: str) -> Column:
    """The numbers of the months from ``first`` to ``last`` (yyyyMM), one row each."""
    ends = [int(m[:4]) * 12 + int(m[4:]) - 1 for m in (first, last)]
    return F.explode(F.sequence(*map(F.lit, ends)))


def monthly_fee_revenue(members: DataFrame, classes: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Fees due per class and month, and what joiners added and leavers took away since the month before.

    A member owes the class's price for each calendar month it touches.  Every class has a
    row for every month; ``gained`` and ``lost`` are null in the first.
    """
    month = F.col("_month")
    enrolled = (F.col("joined") <= month) & (F.col("left").isNull() | (F.col("left") >= month))
    before = (F.col("joined") < month) & (F.col("left").isNull() | (F.col("left") >= month - 1))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("members"))), F.lit(0))
    grid = classes.select("class_code", "class_name", "price", calendar(first, last).alias("_month"))
    name = F.concat(F.floor(month / 12).cast("string"), F.lpad((month % 12 + 1).cast("string"), 2, "0"))
    changed = lambda count: F.when(name != first, F.col(count) * F.col("price"))
    return (grid.join(stays(members, "class_code"), "class_code", "left")
            .groupBy("class_code", "class_name", "price", "_month")
            .agg(total(enrolled).alias("payers"), total(enrolled & ~before).alias("_new"), total(before & ~enrolled).alias("_gone"))
            .select("class_code", "class_name", name.alias("month"), "payers", (F.col("payers") * F.col("price")).alias("fees"),
                    changed("_new").alias("gained"), changed("_gone").alias("lost")))


def membership_survival(members: DataFrame, campaigns: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Per joining campaign and months of membership: members at risk, leavers, and the share still enrolled.

    A member is at risk in each observed month it touches, so members who joined long ago
    count for long memberships alone.  ``survival`` multiplies the shares that stayed.
    """
    month = F.col("_month")
    at_risk = (stays(members, "campaign_id").select("*", calendar(first, last).alias("_month"))
               .where((F.col("joined") <= month) & (F.col("left").isNull() | (F.col("left") >= month)))
               .groupBy("campaign_id", (month - F.col("joined")).alias("tenure"))
               .agg(F.sum("members").alias("at_risk"),
                    F.coalesce(F.sum(F.when(F.col("left") == month, F.col("members"))), F.lit(0)).alias("leavers")))
    so_far = Window.partitionBy("campaign_id").orderBy("tenure").rowsBetween(Window.unboundedPreceding, 0)
    return (campaigns.join(at_risk, "campaign_id")
            .select("campaign_id", "campaign_name", "tenure", "at_risk", "leavers",
                    F.product(1 - F.col("leavers") / F.col("at_risk")).over(so_far).alias("survival")))


def run_monthly_fee_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report: membership fees due per month and class."""
    return monthly_fee_revenue(read_table(spark, tables_dir, "gym_members"), read_table(spark, tables_dir, "gym_classes"))


def run_membership_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report: share of members still enrolled, by joining campaign and months of membership."""
    return membership_survival(read_table(spark, tables_dir, "gym_members"), read_table(spark, tables_dir, "gym_campaigns"))


_MONTHS = f"""
SELECT CAST(d AS DATE) AS first_day, LAST_DAY(d) AS last_day
FROM generate_series(TIMESTAMP '{FIRST_JOINED}', TIMESTAMP '{LAST_JOINED}', INTERVAL 1 MONTH) s(d)"""

_KNOWN = "SELECT * FROM gym_members WHERE end_date IS NOT NULL OR is_deleted IS DISTINCT FROM 1"

MONTHLY_FEE_REVENUE_SQL = f"""
WITH months AS ({_MONTHS}), known AS ({_KNOWN}),
owed AS (SELECT c.class_code, c.class_name, c.price, m.first_day, k.customer_id,
                k.start_date <= m.last_day AND (k.end_date IS NULL OR k.end_date >= m.first_day) AS now,
                k.start_date < m.first_day AND (k.end_date IS NULL OR k.end_date >= m.first_day - INTERVAL 1 MONTH) AS earlier
         FROM gym_classes c CROSS JOIN months m LEFT JOIN known k ON k.class_code = c.class_code)
SELECT class_code, class_name, strftime(first_day, '%Y%m') AS month, COUNT(*) FILTER (now) AS payers,
       CAST(COALESCE(SUM(price) FILTER (now), 0) AS BIGINT) AS fees,
       CASE WHEN first_day > DATE '{FIRST_JOINED}' THEN CAST(COALESCE(SUM(price) FILTER (now AND NOT earlier), 0) AS BIGINT) END AS gained,
       CASE WHEN first_day > DATE '{FIRST_JOINED}' THEN CAST(COALESCE(SUM(price) FILTER (earlier AND NOT now), 0) AS BIGINT) END AS lost
FROM owed GROUP BY class_code, class_name, first_day
"""

MEMBERSHIP_SURVIVAL_SQL = f"""
WITH months AS ({_MONTHS}), known AS ({_KNOWN}),
t AS (SELECT k.campaign_id, date_diff('month', k.start_date, m.first_day) AS tenure, COUNT(*) AS at_risk,
             COUNT(*) FILTER (k.end_date BETWEEN m.first_day AND m.last_day) AS leavers
      FROM known k JOIN months m ON k.start_date <= m.last_day AND (k.end_date IS NULL OR k.end_date >= m.first_day)
      GROUP BY 1, 2)
SELECT c.campaign_id, c.campaign_name, CAST(t.tenure AS INTEGER) AS tenure, t.at_risk, t.leavers,
       PRODUCT(1 - t.leavers / t.at_risk) OVER (PARTITION BY c.campaign_id ORDER BY t.tenure) AS survival
FROM t JOIN gym_campaigns c USING (campaign_id)
"""
