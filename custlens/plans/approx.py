"""Approximate monthly reach and visit quartiles for dashboards.

Sketch-based aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
for quantiles) keep a bounded buffer per group whatever the data size, and
merge map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.functions.dates import month_key
from custlens.plans.membership import monthly_visit_counts
from custlens.plans.sales import distinct_headers
from custlens.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch: 1%, so the 5%
# tolerance of the reports sits at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / 10,000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_monthly_distinct_visitors(visits: DataFrame) -> DataFrame:
    """Estimated distinct visiting customers per month."""
    return (visits.where(F.col("customer_id").isNotNull())
            .groupBy(month_key("usedate").alias("month"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("visitors")))


def approx_monthly_visit_quantiles(monthly: DataFrame) -> DataFrame:
    """Per month: customers with a visit, and approximate quartiles of their visit counts."""
    q = F.percentile_approx("count", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (monthly.groupBy("month").agg(F.count(F.lit(1)).alias("customers"), q.alias("q"))
            .select("month", "customers", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def approx_monthly_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Exact distinct orders and estimated distinct buyers per payment month."""
    return (distinct_headers(orders).groupBy(month_key("payment_date").alias("payment_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("buyers")))


def run_approx_monthly_distinct_visitors(spark, tables_dir):
    return approx_monthly_distinct_visitors(read_table(spark, tables_dir, "gym_visits"))


def run_approx_monthly_visit_quantiles(spark, tables_dir):
    return approx_monthly_visit_quantiles(monthly_visit_counts(read_table(spark, tables_dir, "gym_visits")))


def run_approx_monthly_distinct_buyers(spark, tables_dir):
    return approx_monthly_distinct_buyers(read_table(spark, tables_dir, "shop_orders"))
