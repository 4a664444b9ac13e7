"""Membership workflow: usage, habit and tenure of each gym member.

Visits come from a card-reader log with re-sent copies and unread cards.
Every job counts a repeated row once and skips visits without a customer.

* ``monthly_visit_counts`` -- visits per (month, customer), the usage table
  the later jobs read; inactive months have no row.
* ``routine_flag`` -- 1 when some (month, weekday) holds at least 4 visits.
* ``member_profile`` -- members with class and campaign names, usage
  statistics over active months, the routine flag and tenure in whole months.

Scale: all per-customer statistics are two-level aggregates that combine
map-side, so the shared corporate pass (a tenth of all visits, or more) never
lands whole in one task.  Spark broadcasts the small class and campaign
masters; the member join is a shuffle join on ``customer_id`` that
reuses the partitioning of the per-customer aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import month_key, to_date_literal, whole_months_between
from custlens.operators.profile import check_rows, describe, describe_by, equal_width_histogram, null_profile
from custlens.operators.reshape import month_range
from custlens.session import fresh_path, output_path
from custlens.sources.tables import read_table, write_table
from custlens.sources.upsert import new_version, upsert

# Dates of the membership snapshot (parameters of the jobs).
TENURE_HORIZON = "2019-04-30"      # tenure end for current members
NEW_MEMBER_CUTOFF = "2018-04-01"   # joined strictly after this day
ACTIVE_AS_OF = "2019-03-31"        # still enrolled on this day
SNAPSHOT_MONTH = "201903"          # last month of the movement report
ROUTINE_THRESHOLD = 4              # visits on one weekday within a month

PROFILE_STATS = ["mean", "median", "max", "min", "routine_flg", "membership_period"]


# --------------------------------------------------------------------------- visits
def dedup_visits(visits: DataFrame) -> DataFrame:
    """Visit rows with re-sent copies (rows repeated in full) counted once.

    The de-duplication exchange hashes the whole row, so the shared pass
    (a large share of all visits) is spread over every task.  Kept as a
    plain ``dropDuplicates``: Catalyst can then prune it in branches that
    need only some columns (the month list, customer keys) and reuse one
    exchange across branches that need all of them.
    """
    return visits.dropDuplicates()


def distinct_visits(visits: DataFrame) -> DataFrame:
    """Visit rows with re-sent copies counted once and unread cards (null customer) skipped."""
    return dedup_visits(visits.where(F.col("customer_id").isNotNull()))


def monthly_visit_counts(visits: DataFrame) -> DataFrame:
    """Visits per (month, customer): distinct log rows; months without a visit have no row."""
    return (distinct_visits(visits).groupBy(month_key("usedate").alias("month"), "customer_id")
            .agg(F.count(F.lit(1)).alias("count")))


def weekday_visit_counts(visits: DataFrame) -> DataFrame:
    """Distinct visits per (customer, month, weekday): the finest usage cell the jobs need."""
    return (distinct_visits(visits)
            .groupBy("customer_id", month_key("usedate").alias("month"), F.weekday("usedate").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n")))


def routine_from_cells(per_day: DataFrame, threshold: int = ROUTINE_THRESHOLD) -> DataFrame:
    """Routine flag from (customer, month, weekday) visit counts."""
    return (per_day.groupBy("customer_id").agg(F.max("n").alias("max_weekday_count"))
            .withColumn("routine_flg", (F.col("max_weekday_count") >= threshold).cast("int")))


def routine_flag(visits: DataFrame, threshold: int = ROUTINE_THRESHOLD) -> DataFrame:
    """Largest visit count on one weekday within one month, and the flag it implies."""
    return routine_from_cells(weekday_visit_counts(visits), threshold)


def member_usage_stats(monthly: DataFrame) -> DataFrame:
    """Mean, median, max and min of each customer's monthly counts over active months."""
    return monthly.groupBy("customer_id").agg(
        F.avg("count").alias("mean"), F.median("count").cast("double").alias("median"),
        F.max("count").alias("max"), F.min("count").alias("min"))


# --------------------------------------------------------------------------- members
def membership_tenure(members: DataFrame, horizon: str = TENURE_HORIZON) -> DataFrame:
    """calc_date (end date, or the horizon) and whole months from start to it."""
    calc = F.coalesce(F.col("end_date"), to_date_literal(horizon))
    return members.select("customer_id", calc.alias("calc_date"),
                          whole_months_between("start_date", calc).alias("membership_period"))


def with_master_names(members: DataFrame, classes: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Members with class name and fee, and campaign name; null for unknown codes."""
    cls = classes.select("class_code", "class_name", "price")
    cmp = campaigns.select("campaign_id", "campaign_name")
    return members.join(cls, "class_code", "left").join(cmp, "campaign_id", "left")


def usage_from_cells(per_day: DataFrame, threshold: int = ROUTINE_THRESHOLD) -> DataFrame:
    """Usage statistics and routine flag per customer, rolled up from (customer, month, weekday) cells."""
    monthly = per_day.groupBy("customer_id", "month").agg(F.sum("n").alias("count"), F.max("n").alias("_top"))
    return monthly.groupBy("customer_id").agg(
        F.avg("count").alias("mean"), F.median("count").cast("double").alias("median"),
        F.max("count").alias("max"), F.min("count").alias("min"),
        (F.max("_top") >= threshold).cast("int").alias("routine_flg"))


def member_profile(members, classes, campaigns, visits, horizon: str = TENURE_HORIZON,
                   threshold: int = ROUTINE_THRESHOLD) -> DataFrame:
    """One row per member: names, usage statistics, routine flag and tenure.

    The visit log is de-duplicated and counted once, per (customer, month,
    weekday); monthly counts and the routine flag are both rolled up from
    those cells, so the log is scanned and shuffled in full only once.
    """
    return member_profile_from_cells(members, classes, campaigns, weekday_visit_counts(visits), horizon, threshold)


def member_profile_from_cells(members, classes, campaigns, per_day, horizon: str = TENURE_HORIZON,
                              threshold: int = ROUTINE_THRESHOLD) -> DataFrame:
    """The member profile from precomputed (customer, month, weekday) visit cells."""
    usage = usage_from_cells(per_day, threshold)
    calc = F.coalesce(F.col("end_date"), to_date_literal(horizon))
    return (with_master_names(members, classes, campaigns).join(usage, "customer_id", "left")
            .select("customer_id", "name", "class_code", "gender", "start_date", "end_date", "campaign_id",
                    "is_deleted", "class_name", "price", "campaign_name", "mean", "median", "max", "min",
                    "routine_flg", calc.alias("calc_date"),
                    whole_months_between("start_date", calc).alias("membership_period")))


def _attribute_rows(df: DataFrame, attrs: list[str]) -> DataFrame:
    """(attribute, value) rows, one per member and attribute, values as text."""
    stacked = F.stack(F.lit(len(attrs)), *[x for a in attrs for x in (F.lit(a), F.col(a).cast("string"))])
    return df.select("*", stacked.alias("attribute", "value")).where(F.col("value").isNotNull())


def member_attribute_counts(members, classes, campaigns) -> DataFrame:
    """Members per class, campaign, gender and leaving status."""
    m = with_master_names(members, classes, campaigns)
    return (_attribute_rows(m, ["class_name", "campaign_name", "gender", "is_deleted"])
            .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("members")))


def new_member_count(members: DataFrame, cutoff: str = NEW_MEMBER_CUTOFF) -> DataFrame:
    """Members who started strictly after the cut-off day."""
    return members.agg(F.count_if(F.col("start_date") > to_date_literal(cutoff)).alias("new_members"))


def active_member_attribute_counts(members, classes, campaigns, as_of: str = ACTIVE_AS_OF) -> DataFrame:
    """Members enrolled on ``as_of`` (end date missing or not before it), in total and per attribute."""
    m = with_master_names(members, classes, campaigns).where(
        F.col("end_date").isNull() | (F.col("end_date") >= to_date_literal(as_of)))
    m = m.withColumn("total", F.lit("all"))
    return (_attribute_rows(m, ["total", "class_name", "campaign_name", "gender"])
            .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("members")))


def churn_rate_by_attribute(profile: DataFrame) -> DataFrame:
    """Members, leavers and churn rate per class, campaign, gender and routine flag."""
    rows = _attribute_rows(profile, ["class_name", "campaign_name", "gender", "routine_flg"])
    return (rows.groupBy("attribute", "value")
            .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("is_deleted") == 1).alias("leavers"))
            .withColumn("churn_rate", F.col("leavers") / F.col("members")))


def monthly_membership_movement(members: DataFrame, last_month: str = SNAPSHOT_MONTH) -> DataFrame:
    """Joiners, leavers and members enrolled at each month's end, first start month to ``last_month``.

    Enrolment at month end is a running sum of +1 (start month) and -1
    (first month whose last day is after the end date) events over a
    calendar-bounded list of months -- no member x month cross product.
    """
    spark = members.sparkSession
    first = members.agg(F.min(month_key("start_date"))).first()[0]
    months = month_range(first, last_month) if first else []
    cal = spark.createDataFrame([(m,) for m in months], "month string")
    end = F.col("end_date")
    eom_end = F.last_day(end)
    # -1 from the first month M whose last day is after the end date, never before the start month.
    leave_m = F.when(end.isNull(), F.lit(None)).otherwise(
        F.when(end < eom_end, month_key(end)).otherwise(month_key(F.add_months(end, 1))))
    events = members.select(
        month_key("start_date").alias("start_m"), month_key("end_date").alias("end_m"), leave_m.alias("leave_m"))
    deltas = (events.select(F.explode(F.array(
        F.struct(F.col("start_m").alias("month"), F.lit(1).alias("d"), F.lit(1).alias("j"), F.lit(0).alias("l")),
        F.struct(F.col("end_m").alias("month"), F.lit(0).alias("d"), F.lit(0).alias("j"), F.lit(1).alias("l")),
        F.struct(F.when(F.col("leave_m").isNotNull(), F.greatest("start_m", "leave_m")).alias("month"), F.lit(-1).alias("d"), F.lit(0).alias("j"),
                 F.lit(0).alias("l")))).alias("e"))
        .select("e.*").where(F.col("month").isNotNull())
        .groupBy("month").agg(F.sum("d").alias("d"), F.sum("j").alias("joiners"), F.sum("l").alias("leavers")))
    # Deltas before the first calendar month cannot occur; later ones fall outside the report.
    from pyspark.sql import Window
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar month
    return (cal.join(F.broadcast(deltas.where(F.col("month") <= last_month)), "month", "left")
            .select("month", F.coalesce("joiners", F.lit(0)).cast("bigint").alias("joiners"),
                    F.coalesce("leavers", F.lit(0)).cast("bigint").alias("leavers"),
                    F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint").alias("active_at_end")))


VISIT_CHECKS = ["null_customer", "unknown_member", "outside_membership"]


def flag_visits(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct visit rows with ``copies`` and ``failed_checks``: the names of the enrolment checks each row fails."""
    mem = members.select("customer_id", F.col("start_date").alias("_s"), F.col("end_date").alias("_e"),
                         F.lit(True).alias("_known"))
    j = visits.groupBy(*visits.columns).agg(F.count(F.lit(1)).alias("copies")).join(mem, "customer_id", "left")
    return j.withColumn("failed_checks", F.filter(F.array(
        F.when(F.col("customer_id").isNull(), F.lit("null_customer")),
        F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_member")),
        F.when(F.col("_known") & ((F.col("usedate") < F.col("_s")) |
                                  (F.col("_e").isNotNull() & (F.col("usedate") > F.col("_e")))),
               F.lit("outside_membership"))), lambda x: x.isNotNull()))


def visit_log_audit(visits: DataFrame, members: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the distinct visit rows that fail a check to ``quarantine_path``; return the check counts.

    The log is read and shuffled once.  Rows with anything to report -- a failed
    check, copies, or arrival two or more days after the visit -- are written, and
    every count comes from those few, so a task that runs twice never counts twice.
    """
    late = F.col("recorded_at") >= F.date_add("usedate", 2).cast("timestamp_ntz")
    failed = F.size("failed_checks") > 0
    flagged = flag_visits(visits, members).withColumn("late", F.coalesce(late, F.lit(False)))
    noted = write_table(flagged.where(failed | F.col("late") | (F.col("copies") > 1)).select(
        "log_id", "customer_id", "usedate", "recorded_at", "failed_checks", "copies", "late"),
        fresh_path(visits.sparkSession, "noted-visits"))
    write_table(noted.where(failed).drop("copies", "late"), quarantine_path)
    return check_rows(noted.agg(
        *[F.count_if(F.array_contains("failed_checks", c)).alias(c) for c in VISIT_CHECKS],
        F.count_if("late").alias("late_rows"), F.sum(F.col("copies") - 1).alias("repeated_rows")))


# --------------------------------------------------------------------------- jobs
def load_members(spark: SparkSession, tables_dir: str):
    """Members, classes, campaigns and visits, read with declared schemas."""
    return tuple(read_table(spark, tables_dir, n) for n in ("gym_members", "gym_classes", "gym_campaigns",
                                                              "gym_visits"))


def profile_for(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member profile computed from the tables in ``tables_dir``."""
    return member_profile(*load_members(spark, tables_dir))


def run_member_profile(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: the member profile, upserted by customer_id into the profile table; returns this run's rows."""
    return upsert(profile_for(spark, tables_dir), out or output_path(spark, "member_profile", tables_dir), new_version())


def run_monthly_visit_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: the monthly usage table, month key kept as text."""
    res = monthly_visit_counts(read_table(spark, tables_dir, "gym_visits"))
    return write_table(res, out or output_path(spark, "monthly_visit_counts", tables_dir))


def run_routine_flag(spark, tables_dir):
    return routine_flag(read_table(spark, tables_dir, "gym_visits"))


def run_member_usage_stats(spark, tables_dir):
    return member_usage_stats(monthly_visit_counts(read_table(spark, tables_dir, "gym_visits")))


def run_membership_tenure(spark, tables_dir):
    return membership_tenure(read_table(spark, tables_dir, "gym_members"))


def run_member_attribute_counts(spark, tables_dir):
    m, c, p, _v = load_members(spark, tables_dir)
    return member_attribute_counts(m, c, p)


def run_new_member_count(spark, tables_dir):
    return new_member_count(read_table(spark, tables_dir, "gym_members"))


def run_active_member_attribute_counts(spark, tables_dir):
    m, c, p, _v = load_members(spark, tables_dir)
    return active_member_attribute_counts(m, c, p)


def run_member_profile_null_profile(spark, tables_dir):
    return null_profile(profile_for(spark, tables_dir))


def run_member_profile_describe(spark, tables_dir):
    return describe(profile_for(spark, tables_dir), PROFILE_STATS)


def run_leaver_stayer_describe(spark, tables_dir):
    return describe_by(profile_for(spark, tables_dir), "is_deleted", PROFILE_STATS)


def run_tenure_histogram(spark, tables_dir):
    return equal_width_histogram(membership_tenure(read_table(spark, tables_dir, "gym_members")),
                                 "membership_period", 10)


def run_monthly_membership_movement(spark, tables_dir):
    return monthly_membership_movement(read_table(spark, tables_dir, "gym_members"))


def run_churn_rate_by_attribute(spark, tables_dir):
    return churn_rate_by_attribute(profile_for(spark, tables_dir))


def run_visit_log_quality_audit(spark: SparkSession, tables_dir: str, quarantine_out: str | None = None) -> DataFrame:
    """Job: visit-log check counts; unattributable rows are written once each to a quarantine table."""
    return visit_log_audit(read_table(spark, tables_dir, "gym_visits"), read_table(spark, tables_dir, "gym_members"),
                           quarantine_out or output_path(spark, "visit_log_quarantine", tables_dir))


# --------------------------------------------------------------------------- SQL
# DuckDB statements stating the same results, over the input tables as views.
def tenure_sql(s: str, e: str) -> str:
    """Whole calendar months from date ``s`` to date ``e`` in DuckDB SQL."""
    m = f"((year({e}) * 12 + month({e})) - (year({s}) * 12 + month({s})))"
    sh = f"CAST({s} + to_months(CAST({m} AS INTEGER)) AS DATE)"
    return (f"CAST(CASE WHEN {s} IS NULL OR {e} IS NULL THEN NULL WHEN {e} >= {s} THEN "
            f"(CASE WHEN {sh} > {e} THEN {m} - 1 ELSE {m} END) ELSE "
            f"(CASE WHEN {sh} < {e} THEN {m} + 1 ELSE {m} END) END AS INTEGER)")


_VISITS = "(SELECT DISTINCT * FROM gym_visits WHERE customer_id IS NOT NULL)"

MONTHLY_VISIT_COUNTS_SQL = f"""
SELECT strftime(usedate, '%Y%m') AS month, customer_id, COUNT(*) AS count FROM {_VISITS} v GROUP BY 1, 2
"""

ROUTINE_FLAG_SQL = f"""
WITH d AS (SELECT customer_id, strftime(usedate, '%Y%m') AS m, isodow(usedate) - 1 AS wd, COUNT(*) AS n
           FROM {_VISITS} v GROUP BY 1, 2, 3)
SELECT customer_id, MAX(n) AS max_weekday_count, CAST(MAX(n) >= 4 AS INTEGER) AS routine_flg FROM d GROUP BY 1
"""

MEMBER_USAGE_STATS_SQL = f"""
WITH c AS ({MONTHLY_VISIT_COUNTS_SQL})
SELECT customer_id, AVG(count) AS mean, CAST(MEDIAN(count) AS DOUBLE) AS median, MAX(count) AS max, MIN(count) AS min
FROM c GROUP BY 1
"""

MEMBERSHIP_TENURE_SQL = f"""
SELECT customer_id, COALESCE(end_date, DATE '{TENURE_HORIZON}') AS calc_date,
       {tenure_sql('start_date', f"COALESCE(end_date, DATE '{TENURE_HORIZON}')")} AS membership_period
FROM gym_members
"""

MEMBER_PROFILE_SQL = f"""
WITH s AS ({MEMBER_USAGE_STATS_SQL}), r AS ({ROUTINE_FLAG_SQL})
SELECT m.customer_id, m.name, m.class_code, m.gender, m.start_date, m.end_date, m.campaign_id, m.is_deleted,
       c.class_name, c.price, p.campaign_name, s.mean, s.median, s.max, s.min, r.routine_flg,
       COALESCE(m.end_date, DATE '{TENURE_HORIZON}') AS calc_date,
       {tenure_sql('m.start_date', f"COALESCE(m.end_date, DATE '{TENURE_HORIZON}')")} AS membership_period
FROM gym_members m LEFT JOIN gym_classes c ON m.class_code = c.class_code
LEFT JOIN gym_campaigns p ON m.campaign_id = p.campaign_id
LEFT JOIN s ON m.customer_id = s.customer_id LEFT JOIN r ON m.customer_id = r.customer_id
"""

_NAMED = """(SELECT m.*, c.class_name, p.campaign_name FROM gym_members m
  LEFT JOIN gym_classes c ON m.class_code = c.class_code LEFT JOIN gym_campaigns p ON m.campaign_id = p.campaign_id)"""

MEMBER_ATTRIBUTE_COUNTS_SQL = f"""
WITH n AS {_NAMED}
SELECT 'class_name' AS attribute, class_name AS value, COUNT(*) AS members FROM n WHERE class_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'campaign_name', campaign_name, COUNT(*) FROM n WHERE campaign_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'gender', gender, COUNT(*) FROM n WHERE gender IS NOT NULL GROUP BY 2
UNION ALL SELECT 'is_deleted', CAST(is_deleted AS VARCHAR), COUNT(*) FROM n WHERE is_deleted IS NOT NULL GROUP BY 2
"""

NEW_MEMBER_COUNT_SQL = f"""
SELECT COUNT(*) FILTER (WHERE start_date > DATE '{NEW_MEMBER_CUTOFF}') AS new_members FROM gym_members
"""

ACTIVE_MEMBER_ATTRIBUTE_COUNTS_SQL = f"""
WITH n AS (SELECT * FROM {_NAMED} WHERE end_date IS NULL OR end_date >= DATE '{ACTIVE_AS_OF}')
SELECT 'total' AS attribute, 'all' AS value, COUNT(*) AS members FROM n
UNION ALL SELECT 'class_name', class_name, COUNT(*) FROM n WHERE class_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'campaign_name', campaign_name, COUNT(*) FROM n WHERE campaign_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'gender', gender, COUNT(*) FROM n WHERE gender IS NOT NULL GROUP BY 2
"""

CHURN_RATE_BY_ATTRIBUTE_SQL = f"""
WITH p AS ({MEMBER_PROFILE_SQL}),
r AS (SELECT 'class_name' AS attribute, class_name AS value, is_deleted FROM p
      UNION ALL SELECT 'campaign_name', campaign_name, is_deleted FROM p
      UNION ALL SELECT 'gender', gender, is_deleted FROM p
      UNION ALL SELECT 'routine_flg', CAST(routine_flg AS VARCHAR), is_deleted FROM p)
SELECT attribute, value, COUNT(*) AS members, COUNT(*) FILTER (WHERE is_deleted = 1) AS leavers,
       COUNT(*) FILTER (WHERE is_deleted = 1) / COUNT(*) AS churn_rate
FROM r WHERE value IS NOT NULL GROUP BY 1, 2
"""


def _describe_sql(source: str, group: str | None = None) -> str:
    g_sel = f"{group}, " if group else ""
    g_by = f" GROUP BY {group}" if group else ""
    parts = [f"""SELECT {g_sel}'{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std,
       CAST(MIN({c}) AS DOUBLE) AS min, QUANTILE_CONT({c}, 0.25) AS q25, QUANTILE_CONT({c}, 0.5) AS q50,
       QUANTILE_CONT({c}, 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max FROM p{g_by}""" for c in PROFILE_STATS]
    return f"WITH p AS ({source})\n" + "\nUNION ALL\n".join(parts)


MEMBER_PROFILE_DESCRIBE_SQL = _describe_sql(MEMBER_PROFILE_SQL)
LEAVER_STAYER_DESCRIBE_SQL = _describe_sql(MEMBER_PROFILE_SQL, "is_deleted")

MEMBER_PROFILE_NULL_PROFILE_SQL = f"WITH p AS ({MEMBER_PROFILE_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM p"
    for c, t in [("customer_id", "string"), ("name", "string"), ("class_code", "string"), ("gender", "string"),
                 ("start_date", "date"), ("end_date", "date"), ("campaign_id", "string"), ("is_deleted", "int"),
                 ("class_name", "string"), ("price", "bigint"), ("campaign_name", "string"), ("mean", "double"),
                 ("median", "double"), ("max", "bigint"), ("min", "bigint"), ("routine_flg", "int"),
                 ("calc_date", "date"), ("membership_period", "int")])

TENURE_HISTOGRAM_SQL = f"""
WITH t AS ({MEMBERSHIP_TENURE_SQL}),
r AS (SELECT CASE WHEN MIN(membership_period) = MAX(membership_period) THEN MIN(membership_period) - 0.5
                  ELSE MIN(membership_period) END AS lo,
             CASE WHEN MIN(membership_period) = MAX(membership_period) THEN MAX(membership_period) + 0.5
                  ELSE MAX(membership_period) END AS hi FROM t),
b AS (SELECT LEAST(CAST(FLOOR((membership_period - lo) / ((hi - lo) / 10)) AS INTEGER), 9) AS bin
      FROM t, r WHERE membership_period IS NOT NULL)
SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 10 AS lower, lo + (i + 1) * (hi - lo) / 10 AS upper,
       (SELECT COUNT(*) FROM b WHERE b.bin = i) AS members
FROM range(10) g(i), r
"""

MONTHLY_MEMBERSHIP_MOVEMENT_SQL = f"""
WITH bounds AS (SELECT date_trunc('month', MIN(start_date)) AS lo FROM gym_members),
months AS (SELECT CAST(d AS DATE) AS ms, CAST(last_day(d) AS DATE) AS me
           FROM bounds, range(lo, DATE '{SNAPSHOT_MONTH[:4]}-{SNAPSHOT_MONTH[4:]}-01' + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(d))
SELECT strftime(ms, '%Y%m') AS month,
       (SELECT COUNT(*) FROM gym_members WHERE date_trunc('month', start_date) = ms) AS joiners,
       (SELECT COUNT(*) FROM gym_members WHERE date_trunc('month', end_date) = ms) AS leavers,
       (SELECT COUNT(*) FROM gym_members WHERE start_date <= me AND (end_date IS NULL OR end_date >= me)) AS active_at_end
FROM months
"""

VISIT_LOG_QUALITY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM gym_visits),
j AS (SELECT d.*, m.customer_id AS mid, m.start_date, m.end_date FROM d LEFT JOIN gym_members m ON d.customer_id = m.customer_id)
SELECT 'repeated_rows' AS check_name, (SELECT COUNT(*) FROM gym_visits) - (SELECT COUNT(*) FROM d) AS rows
UNION ALL SELECT 'null_customer', (SELECT COUNT(*) FROM j WHERE customer_id IS NULL)
UNION ALL SELECT 'unknown_member', (SELECT COUNT(*) FROM j WHERE customer_id IS NOT NULL AND mid IS NULL)
UNION ALL SELECT 'outside_membership', (SELECT COUNT(*) FROM j WHERE mid IS NOT NULL
          AND (usedate < start_date OR (end_date IS NOT NULL AND usedate > end_date)))
UNION ALL SELECT 'late_rows', (SELECT COUNT(*) FROM j WHERE recorded_at >= CAST(usedate + 2 AS TIMESTAMP))
"""
