"""What each shop customer is worth: how recently, how often and for how much they bought.

Scale: orders and lines are summed per customer before anything is compared.  Scores
need only four exact cut-off values per measure, found by counting, so the customers
are never ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.ranks import nth_smallest
from custlens.plans.sales import ORDER_LINES_ENRICHED_SQL, distinct_headers, enrich_lines, load_sales
from custlens.session import fresh_path
from custlens.sources.tables import write_table

SCORES = 5


def shop_customer_value(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, day of the last order and revenue of every customer, each scored from 1 to 5 among buyers.

    A fifth of the buyers is strictly below each higher score, and equal values score the
    same.  Customers without orders have no scores.
    """
    bought = (distinct_headers(orders).groupBy("customer_id")
              .agg(F.countDistinct("transaction_id").alias("orders"), F.max("payment_date").cast("date").alias("last_order")))
    earned = enrich_lines(orders, lines, None, products).groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    totals = (customers.select("customer_id").join(bought, "customer_id", "left").join(earned, "customer_id", "left")
              .select("customer_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "last_order",
                      F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue")))
    totals = write_table(totals, fresh_path(customers.sparkSession, "customer-totals"))
    buyers = totals.where("orders > 0").withColumn("last_day", F.unix_date("last_order"))
    n = buyers.count()
    places = [-(-n * k // SCORES) for k in range(1, SCORES)]  # more values than this are below: the next score

    def score(measure: str, value: Column) -> Column:
        cuts = nth_smallest(buyers, measure, places) if n else []
        above = sum([(value > cut).cast("int") for cut in cuts], F.lit(1))
        return F.when(F.col("orders") > 0, above).cast("int")

    return totals.withColumns({"recency_score": score("last_day", F.unix_date("last_order")),
                               "frequency_score": score("orders", F.col("orders")),
                               "revenue_score": score("revenue", F.col("revenue"))})


def run_shop_customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: purchase totals and scores of every shop customer."""
    return shop_customer_value(*load_sales(spark, tables_dir))


SHOP_CUSTOMER_VALUE_SQL = f"""
WITH e AS ({ORDER_LINES_ENRICHED_SQL}),
b AS (SELECT customer_id, COUNT(DISTINCT transaction_id) AS orders, CAST(MAX(payment_date) AS DATE) AS last_order
      FROM shop_orders GROUP BY 1),
r AS (SELECT customer_id, SUM(revenue) AS revenue FROM e GROUP BY 1),
t AS (SELECT c.customer_id, COALESCE(b.orders, 0) AS orders, b.last_order,
             CAST(COALESCE(r.revenue, 0) AS BIGINT) AS revenue, COALESCE(b.orders, 0) > 0 AS buyer
      FROM shop_customers c LEFT JOIN b USING (customer_id) LEFT JOIN r USING (customer_id)),
s AS (SELECT *, COUNT(*) OVER (PARTITION BY buyer) AS n,
             RANK() OVER (PARTITION BY buyer ORDER BY last_order) - 1 AS days_below,
             RANK() OVER (PARTITION BY buyer ORDER BY orders) - 1 AS orders_below,
             RANK() OVER (PARTITION BY buyer ORDER BY revenue) - 1 AS revenue_below FROM t)
SELECT customer_id, orders, last_order, revenue,
       CASE WHEN buyer THEN CAST(1 + 5 * days_below // n AS INTEGER) END AS recency_score,
       CASE WHEN buyer THEN CAST(1 + 5 * orders_below // n AS INTEGER) END AS frequency_score,
       CASE WHEN buyer THEN CAST(1 + 5 * revenue_below // n AS INTEGER) END AS revenue_score
FROM s
"""
