"""Streaming monthly item sales from two streams: order headers and order lines.

A line may arrive before or long after its header, and a header may never
come, so the stream-stream join keeps both sides in the state store without
a time bound (RocksDB keeps it on disk).  Each stream first drops repeated
rows.  Every (line, header) pair leaves the join exactly once, so each
micro-batch adds its month x item sums to the totals in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import month_key
from custlens.sources.tables import SCHEMAS
from custlens.sources.upsert import merge, read_latest
from custlens.streaming.common import read_parquet_stream, run_until_caught_up

KEY = ["payment_month", "item_name"]


def stream_monthly_item_sales(spark: SparkSession, orders_dir: str, lines_dir: str, products: DataFrame,
                              table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep month x item revenue and quantity current; returns the totals."""
    heads = (read_parquet_stream(spark, orders_dir, SCHEMAS["shop_orders"], max_files_per_trigger).dropDuplicates()
             .select("transaction_id", "payment_date"))
    lines = (read_parquet_stream(spark, lines_dir, SCHEMAS["shop_order_lines"], max_files_per_trigger).dropDuplicates()
             .select("transaction_id", "item_id", "quantity"))
    items = products.select("item_id", "item_name", "item_price")
    priced = (lines.join(heads, "transaction_id", "inner").join(items, "item_id", "inner")
              .select(month_key("payment_date").alias("payment_month"), "item_name", "quantity",
                      (F.col("quantity") * F.col("item_price")).alias("revenue")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("payment_month", "item_name").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("revenue", "quantity")])
        merge(sums, table, KEY, batch_id, lambda new, before: new + F.coalesce(before, F.lit(0)))

    run_until_caught_up(priced.writeStream.outputMode("append").foreachBatch(sink), checkpoint)
    return read_latest(spark, table, KEY, [*KEY, "revenue", "quantity"])
