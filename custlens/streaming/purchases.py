"""Streaming purchases per month and cleaned product from the hand-typed log.

Every row counts (repeats are genuine purchases).  State holds one counter
per (month, product), a table bounded by the calendar and the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import month_key, parse_datetime
from custlens.functions.text import clean_item_name
from custlens.sources.tables import SCHEMAS
from custlens.sources.upsert import read_latest
from custlens.streaming.common import batch_sink, read_parquet_stream, run_until_caught_up


def stream_clean_item_counts(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep purchases per (month, clean product) current; returns the latest counts."""
    log = read_parquet_stream(spark, source_dir, SCHEMAS["purchase_log"], max_files_per_trigger)
    counts = (log.select(month_key(parse_datetime("purchase_date")).alias("purchase_month"),
                         clean_item_name("item_name").alias("item_name"))
              .where(F.col("purchase_month").isNotNull() & F.col("item_name").isNotNull())
              .groupBy("purchase_month", "item_name").agg(F.count(F.lit(1)).alias("purchases")))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(batch_sink(table)), checkpoint)
    return read_latest(spark, table, ["purchase_month", "item_name"], ["purchase_month", "item_name", "purchases"])
