"""Items bought together: which pairs share orders, and how much more often than chance.

Orders that hold the same items are counted as one basket first, so pairs are formed
once per distinct basket and not once per order.  The pairs of a basket come from a
join on it, which adaptive execution spreads over tasks when a basket is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.session import fresh_path
from custlens.sources.tables import read_table, write_table


def distinct_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each set of known items that some order holds: ``items``, ``orders`` holding just these, and one order's id.

    An order's set is no larger than the item master.
    """
    known = lines.join(products.select("item_id"), "item_id", "left_semi")
    sets = known.groupBy("transaction_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return sets.groupBy("items").agg(F.count(F.lit(1)).alias("orders"), F.min("transaction_id").alias("basket"))


def items_bought_together(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of items that at least one order holds, ``item_a`` the smaller id.

    ``orders`` hold both, ``orders_a`` and ``orders_b`` each of them; ``lift`` above 1 means
    together more often than chance.  ``baskets`` should be a written table.
    """
    held = baskets.select("basket", "orders", F.explode("items").alias("item"))
    alone = held.groupBy("item").agg(F.sum("orders").alias("n"))
    total = baskets.agg(F.sum("orders").cast("double").alias("_total"))  # one row
    several = baskets.where(F.size("items") > 1)
    left = several.select("basket", "orders", F.explode("items").alias("item_a"))
    right = several.select("basket", F.explode("items").alias("item_b"))
    pairs = (left.join(right, "basket").where("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.sum("orders").alias("orders")))
    for side in "ab":
        pairs = (pairs.join(alone.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"orders_{side}")), f"item_{side}")
                 .join(products.select(F.col("item_id").alias(f"item_{side}"), F.col("item_name").alias(f"name_{side}")),
                       f"item_{side}"))
    lift = F.col("orders") * F.col("_total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(F.broadcast(total)).select("item_a", "item_b", "name_a", "name_b", "orders", "orders_a", "orders_b",
                                                 lift.alias("lift"))


def run_items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = read_table(spark, tables_dir, "shop_products")
    baskets = distinct_baskets(read_table(spark, tables_dir, "shop_order_lines"), products)
    return items_bought_together(write_table(baskets, fresh_path(spark, "baskets")), products)


# --------------------------------------------------------------------------- SQL
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT transaction_id AS t, item_id AS i FROM shop_order_lines WHERE item_id IN (SELECT item_id FROM shop_products)),
s AS (SELECT i, COUNT(*) AS n FROM h GROUP BY i),
p AS (SELECT a.i AS item_a, b.i AS item_b, COUNT(*) AS orders FROM h a JOIN h b ON a.t = b.t AND a.i < b.i GROUP BY ALL)
SELECT item_a, item_b, x.item_name AS name_a, y.item_name AS name_b, orders, sa.n AS orders_a, sb.n AS orders_b,
       orders * (SELECT COUNT(DISTINCT t) FROM h) / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM p JOIN s sa ON sa.i = item_a JOIN s sb ON sb.i = item_b
JOIN shop_products x ON x.item_id = item_a JOIN shop_products y ON y.item_id = item_b
"""
