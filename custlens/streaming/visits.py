"""Streaming jobs over the card-reader visit log.

* ``ingest_visits`` -- a clean visit table with one row per log_id.  Re-sent
  copies can arrive arbitrarily late, so de-duplication keeps every seen
  log_id in the (RocksDB) state store; the file sink records which batches
  were committed, so a restart neither loses nor repeats rows.
* ``visit_cells`` -- counts per (month, customer[, weekday]) kept current as
  rows arrive.  With ``lateness_days``, the longest time from a visit to its
  row, the watermark runs on the visit month: a month's state is dropped once
  no late row can reach it, and copies are dropped by (log_id, month) inside
  that window.  A row that comes later still fails the job.  With None, state
  keeps every cell and every seen log_id (RocksDB, on disk), which is exact for
  any arrival order.
* Monthly counts and routine flags are upsert tables built from those cells by
  ``foreachBatch``.  Member profiles keep the cells in a table of their own, to
  which each batch adds its new visits, so their state is the seen log_ids alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import month_key
from custlens.plans.membership import ROUTINE_THRESHOLD, TENURE_HORIZON, member_profile_from_cells
from custlens.sources.tables import SCHEMAS
from custlens.sources.upsert import merge, read_latest, summed, upsert
from custlens.streaming.common import batch_sink, read_parquet_stream, run_until_caught_up

# Arrival bound of the card-reader feed, in days after the visit.
LATENESS_DAYS = 45
# The watermark runs on the first day of the visit month: a visit late by L
# days can sit up to about two months behind the newest month seen.
_MONTH_SLACK_DAYS = 62


def visit_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_parquet_stream(spark, source_dir, SCHEMAS["gym_visits"], max_files_per_trigger)


def ingest_visits(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each new log_id once to the visit table; returns the table."""
    clean = visit_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["log_id"])
    run_until_caught_up(clean.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.schema(SCHEMAS["gym_visits"]).parquet(table)


def new_visits(stream: DataFrame, lateness_days: int | None = None) -> DataFrame:
    """Each visit of a known customer once, when its first row arrives; ``month_ts`` is the start of its month."""
    v = (stream.where(F.col("customer_id").isNotNull())
         .select("log_id", "customer_id", "usedate", F.to_timestamp(F.trunc("usedate", "month")).alias("month_ts")))
    if lateness_days is not None:
        v = v.withWatermark("month_ts", f"{lateness_days + _MONTH_SLACK_DAYS} days")
    return v.dropDuplicates(["log_id", "month_ts"])


def visit_cells(stream: DataFrame, by_weekday: bool, lateness_days: int | None = None) -> DataFrame:
    """Running distinct-visit counts per (month, customer[, weekday]), late rows included."""
    v = new_visits(stream, lateness_days)
    keys = [F.col("month_ts"), month_key("usedate").alias("month"), F.col("customer_id")]
    if by_weekday:
        keys.append(F.weekday("usedate").alias("weekday"))
    return v.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).drop("month_ts")


def stream_monthly_counts(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                          lateness_days: int | None = LATENESS_DAYS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monthly usage table current; returns its latest state."""
    cells = visit_cells(visit_stream(spark, source_dir, max_files_per_trigger), False, lateness_days)
    run_until_caught_up(cells.writeStream.outputMode("update").foreachBatch(batch_sink(table)), checkpoint)
    return read_latest(spark, table, ["month", "customer_id"], ["month", "customer_id", "count"])


def stream_routine_flags(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                         threshold: int = ROUTINE_THRESHOLD, lateness_days: int | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep routine flags current: each batch upserts its customers' largest weekday count and flag.

    Counts only grow, so a flag can turn from 0 to 1, never back.
    """
    cells = visit_cells(visit_stream(spark, source_dir, max_files_per_trigger), True, lateness_days)

    def sink(batch: DataFrame, batch_id: int) -> None:
        top = F.max("count")
        merge(batch.groupBy("customer_id").agg(top.alias("max_weekday_count"), (top >= threshold).cast("int").alias("routine_flg")),
              table, ["customer_id"], batch_id, F.greatest)

    run_until_caught_up(cells.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return read_latest(spark, table, ["customer_id"], ["customer_id", "max_weekday_count", "routine_flg"])


def stream_member_profile(spark: SparkSession, source_dir: str, members: DataFrame, classes: DataFrame,
                          campaigns: DataFrame, table: str, checkpoint: str, horizon: str = TENURE_HORIZON,
                          threshold: int = ROUTINE_THRESHOLD, lateness_days: int | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the member profile current as visits arrive; returns the profile.

    The table starts with every member and null statistics.  Each batch stores
    how many visits it adds per (month, customer, weekday), then recomputes and
    upserts the profile rows of just the customers it touched.  State holds the
    seen log_ids only; the counts are the sums of what the batches added.
    """
    added_path, profile_path = f"{table}/added", f"{table}/profile"
    key = ["month", "customer_id", "weekday"]
    visits = new_visits(visit_stream(spark, source_dir, max_files_per_trigger), lateness_days)

    def profile(of: DataFrame, per_day: DataFrame) -> DataFrame:
        return member_profile_from_cells(of, classes, campaigns, per_day, horizon, threshold)

    def sink(batch: DataFrame, batch_id: int) -> None:
        added = (batch.groupBy(month_key("usedate").alias("month"), "customer_id", F.weekday("usedate").alias("weekday"))
                 .agg(F.count(F.lit(1)).alias("n")))
        touched = upsert(added, added_path, batch_id).select("customer_id").distinct()
        # Joined before they are summed: one shuffle by customer then serves the sums and the statistics.
        so_far = spark.read.parquet(added_path).where(F.col("_version") <= batch_id).join(touched, "customer_id", "left_semi")
        upsert(profile(members.join(touched, "customer_id", "left_semi"), summed(so_far, key)),
               profile_path, batch_id)

    no_visits = spark.createDataFrame([], "month string, customer_id string, weekday int, n bigint")
    everyone = upsert(profile(members, no_visits), profile_path, -1)
    run_until_caught_up(visits.writeStream.outputMode("append").foreachBatch(sink), checkpoint)
    return read_latest(spark, profile_path, ["customer_id"], everyone.columns)
