"""Sales workflow: sharded order headers and lines, enriched and summarised.

Headers and lines arrive as shards (``source_file``) that may repeat rows in
full; every job counts a repeated row once.  Lines are joined to their
header by ``transaction_id``, to the header's customer and to the item
master.  Line revenue is quantity x item price.

Plan shape: headers and lines are each shuffled once, by
``transaction_id``; de-duplication and the line-to-header join reuse that
partitioning.  Spark broadcasts the item master and, while its size in bytes
allows, the customer master; beyond that adaptive execution splits the hot
keys of the shuffle join.  Monthly totals are combined map-side before their
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import month_key
from custlens.operators.profile import check_rows, describe, null_profile
from custlens.operators.reshape import month_range
from custlens.session import fresh_path, output_path
from custlens.sources.tables import SCHEMAS, read_shards, read_table, table_path, write_table

SALES_MONTHS = ["201902", "201903", "201904", "201905", "201906", "201907"]


# --------------------------------------------------------------------------- inputs
def distinct_headers(orders: DataFrame) -> DataFrame:
    """Order headers with rows repeated in full counted once, clustered by transaction_id."""
    return orders.repartition("transaction_id").dropDuplicates()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with rows repeated in full counted once, clustered by transaction_id."""
    return lines.repartition("transaction_id").dropDuplicates()


def load_sales(spark: SparkSession, tables_dir: str):
    """Read headers, lines, customers and items with declared schemas.

    Each fact table is a list of shards appended by column name.
    """
    orders = read_shards(spark, [table_path(tables_dir, "shop_orders")], SCHEMAS["shop_orders"])
    lines = read_shards(spark, [table_path(tables_dir, "shop_order_lines")], SCHEMAS["shop_order_lines"])
    customers = read_table(spark, tables_dir, "shop_customers")
    products = read_table(spark, tables_dir, "shop_products")
    return orders, lines, customers, products


# --------------------------------------------------------------------------- core
def enrich_lines(orders: DataFrame, lines: DataFrame, customers: DataFrame | None,
                 products: DataFrame) -> DataFrame:
    """One row per distinct order line with header date and customer, area, item and revenue.

    Left joins only: a line without header, with an unknown item or an
    unknown customer keeps its row with nulls.
    """
    heads = distinct_headers(orders).select("transaction_id", "payment_date", "customer_id")
    items = products.select("item_id", "item_name", "item_price")
    out = distinct_lines(lines).join(heads, "transaction_id", "left")
    if customers is not None:
        areas = customers.select("customer_id", "area").dropDuplicates(["customer_id"])
        out = out.join(areas, "customer_id", "left")
    else:
        out = out.withColumn("area", F.lit(None).cast("string"))
    out = out.join(items, "item_id", "left")
    return out.select(
        "detail_id", "transaction_id", "payment_date",
        month_key("payment_date").alias("payment_month"), "customer_id", "area",
        "item_id", "item_name", "item_price", "quantity",
        (F.col("quantity") * F.col("item_price")).alias("revenue"))


def priced_lines(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines that have a header and a known item, with month, item and revenue."""
    heads = distinct_headers(orders).select("transaction_id", "payment_date")
    items = products.select("item_id", "item_name", "item_price")
    return (distinct_lines(lines).join(heads, "transaction_id", "inner")
            .join(items, "item_id", "inner")
            .select(month_key("payment_date").alias("payment_month"), "item_name", "quantity",
                    (F.col("quantity") * F.col("item_price")).alias("revenue")))


def monthly_item_sales(orders, lines, products) -> DataFrame:
    """Revenue and quantity per (payment_month, item_name); 0 when every value is null."""
    return (priced_lines(orders, lines, products)
            .groupBy("payment_month", "item_name")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")))


def monthly_revenue(orders, lines, products) -> DataFrame:
    """Total line revenue per payment month over lines that have a header."""
    heads = distinct_headers(orders).select("transaction_id", "payment_date")
    items = products.select("item_id", "item_price")
    rev = (distinct_lines(lines).join(heads, "transaction_id", "inner").join(items, "item_id", "left")
           .select(month_key("payment_date").alias("payment_month"),
                   (F.col("quantity") * F.col("item_price")).alias("revenue")))
    return rev.groupBy("payment_month").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"))


def item_month_sales_pivot(orders, lines, products, months: Sequence[str] = SALES_MONTHS) -> DataFrame:
    """Item x month cross-tab, revenue_<month> then quantity_<month> for each listed month.

    Conditional aggregation in a single hash aggregate: a cell with no line
    is null, a cell whose lines all lack a quantity is 0.
    """
    pl = priced_lines(orders, lines, products).where(F.col("payment_month").isin(list(months)))
    aggs = []
    for measure in ("revenue", "quantity"):
        for m in months:
            in_m = F.col("payment_month") == m
            aggs.append(F.when(F.count_if(in_m) > 0,
                               F.coalesce(F.sum(F.when(in_m, F.col(measure))), F.lit(0)))
                        .cast("bigint").alias(f"{measure}_{m}"))
    return pl.groupBy("item_name").agg(*aggs)


def item_revenue_trend(orders, lines, products, items: Sequence[str] | None = None) -> DataFrame:
    """Dense (month, item) revenue series from the first to the last payment month.

    Null where the item sold nothing; items that never sold keep all-null rows.
    """
    lo, hi = orders.agg(F.min(month_key("payment_date")), F.max(month_key("payment_date"))).first()
    months = month_range(lo, hi) if lo else []
    names = products.select("item_name") if items is None else \
        products.sparkSession.createDataFrame([(i,) for i in items], "item_name string")
    grid = (names.where(F.col("item_name").isNotNull()).distinct()
            .select(F.explode(F.array(*[F.lit(m) for m in months]) if months
                              else F.array().cast("array<string>")).alias("payment_month"), "item_name"))
    cells = (priced_lines(orders, lines, products).groupBy("payment_month", "item_name")
             .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue")))
    return grid.join(cells, ["payment_month", "item_name"], "left").select("payment_month", "item_name", "revenue")


def sales_reconciliation(orders, lines, products) -> DataFrame:
    """Total line revenue against total header price, in one pass over both tables."""
    items = products.select("item_id", "item_price")
    line_rev = (distinct_lines(lines).join(items, "item_id", "left")
                .select((F.col("quantity") * F.col("item_price")).alias("l"), F.lit(None).cast("bigint").alias("h")))
    head_rev = distinct_headers(orders).select(F.lit(None).cast("bigint").alias("l"), F.col("price").alias("h"))
    tot = line_rev.unionByName(head_rev).agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("line_revenue"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("header_revenue"))
    return tot.withColumn("equal", F.col("line_revenue") == F.col("header_revenue"))


def order_price_mismatches(orders, lines, products) -> DataFrame:
    """Orders whose header and lines disagree, or that lack a header, lines or a priced line."""
    items = products.select("item_id", "item_price")
    per_order = (distinct_lines(lines).join(items, "item_id", "left")
                 .withColumn("rev", F.col("quantity") * F.col("item_price"))
                 .groupBy("transaction_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("rev").isNull()).alias("n_unpriced"),
                      F.sum("rev").alias("rev_sum")))
    heads = distinct_headers(orders).select("transaction_id", F.col("price").alias("header_price"))
    j = heads.join(per_order, "transaction_id", "full_outer")
    line_revenue = F.when(F.col("n_unpriced") == 0, F.col("rev_sum"))
    issue = (F.when(F.col("header_price").isNull(), "no_header")
             .when(F.col("n_lines").isNull(), "no_lines")
             .when(F.col("n_unpriced") > 0, "unpriced_line")
             .when(F.col("header_price") != line_revenue, "total_differs"))
    return (j.select("transaction_id", "header_price", line_revenue.cast("bigint").alias("line_revenue"),
                     issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def shard_union_audit(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw row counts per shard file, per table and of the line-to-header left join."""
    per_file = (orders.groupBy(F.col("source_file").alias("stage")).count()
                .unionByName(lines.groupBy(F.col("source_file").alias("stage")).count()))
    totals = (orders.agg(F.count(F.lit(1)).alias("count")).select(F.lit("shop_orders").alias("stage"), "count")
              .unionByName(lines.agg(F.count(F.lit(1)).alias("count"))
                           .select(F.lit("shop_order_lines").alias("stage"), "count")))
    # A line matching h header rows yields max(h, 1) joined rows; count them
    # from per-key counts instead of materialising the join.
    h = orders.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("h"))
    lcount = lines.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
    joined = (lcount.join(h, "transaction_id", "left")
              .agg(F.coalesce(F.sum(F.col("n") * F.greatest(F.coalesce("h", F.lit(0)), F.lit(1))), F.lit(0))
                   .alias("count"))
              .select(F.lit("lines_with_headers").alias("stage"), "count"))
    return per_file.unionByName(totals).unionByName(joined).select(
        "stage", F.col("count").cast("bigint").alias("rows"))


def payment_date_range(orders: DataFrame) -> DataFrame:
    """Earliest and latest payment timestamp."""
    return orders.agg(F.min("payment_date").alias("first_payment"), F.max("payment_date").alias("last_payment"))


def monthly_area_revenue(enriched: DataFrame) -> DataFrame:
    """Line revenue and line count per (payment month, customer area); null area is its own group."""
    return (enriched.where(F.col("payment_month").isNotNull())
            .groupBy("payment_month", "area")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
                 F.count(F.lit(1)).alias("lines")))


LINE_CHECKS = ["null_quantity", "unknown_item", "orphan_line"]


def _with_copies(rows: DataFrame) -> DataFrame:
    """Distinct rows, clustered by transaction_id, with how often each occurs as ``_copies``."""
    return rows.repartition("transaction_id").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))


def order_lines_audit(orders, lines, customers, products, quarantine_path: str) -> DataFrame:
    """Write the distinct lines that cannot be priced or dated to ``quarantine_path``; return check counts.

    The lines are shuffled once.  Those with a failed check or with copies are
    written, and every line count comes from those few; header checks (missing or
    unknown customer, copies) come from one aggregate of the headers.  A task that
    runs twice never counts twice.
    """
    items = products.select("item_id").distinct().withColumn("_known", F.lit(True))
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    headers = orders.select("transaction_id").distinct().withColumn("_has_header", F.lit(True))
    flagged = (_with_copies(lines).join(headers, "transaction_id", "left").join(items, "item_id", "left")
               .withColumn("failed_checks", F.filter(F.array(
                   F.when(F.col("quantity").isNull(), F.lit("null_quantity")),
                   F.when(F.col("_known").isNull(), F.lit("unknown_item")),
                   F.when(F.col("_has_header").isNull(), F.lit("orphan_line"))), lambda x: x.isNotNull()))
               .drop("_known", "_has_header"))
    failed = F.size("failed_checks") > 0
    noted = write_table(flagged.where(failed | (F.col("_copies") > 1)), fresh_path(lines.sparkSession, "noted-lines"))
    write_table(noted.where(failed).drop("_copies"), quarantine_path)
    line_checks = noted.agg(*[F.count_if(F.array_contains("failed_checks", c)).alias(c) for c in LINE_CHECKS],
                            F.sum(F.col("_copies") - 1).alias("repeated_line_rows"))
    header_checks = _with_copies(orders).join(known, "customer_id", "left").agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("_known").isNull()).alias("unknown_customer"),
        F.sum(F.col("_copies") - 1).alias("repeated_header_rows"))
    return check_rows(line_checks).unionByName(check_rows(header_checks))


def order_preview(orders: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct headers by transaction id.

    The ids alone are made distinct (combined before their shuffle) and the
    first ``n`` picked; only their headers are then de-duplicated.
    """
    first = orders.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct().orderBy("transaction_id").limit(n)
    return (orders.join(F.broadcast(first), "transaction_id", "left_semi")  # n rows
            .dropDuplicates().orderBy("transaction_id").limit(n))


# --------------------------------------------------------------------------- jobs
def run_monthly_item_sales(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: month x item revenue and quantity, written over any earlier output."""
    orders, lines, _customers, products = load_sales(spark, tables_dir)
    res = monthly_item_sales(orders, lines, products)
    return write_table(res, out or output_path(spark, "monthly_item_sales", tables_dir))


def run_order_lines_enriched(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: the enriched order-line table, written for later reports."""
    res = enrich_lines(*load_sales(spark, tables_dir))
    return write_table(res, out or output_path(spark, "order_lines_enriched", tables_dir))


def run_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, lines, _c, products = load_sales(spark, tables_dir)
    return monthly_revenue(orders, lines, products)


def run_item_month_sales_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, lines, _c, products = load_sales(spark, tables_dir)
    return item_month_sales_pivot(orders, lines, products)


def run_item_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, lines, _c, products = load_sales(spark, tables_dir)
    return item_revenue_trend(orders, lines, products)


def run_sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, lines, _c, products = load_sales(spark, tables_dir)
    return sales_reconciliation(orders, lines, products)


def run_order_price_mismatches(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: the mismatch list, written as a validation report."""
    orders, lines, _c, products = load_sales(spark, tables_dir)
    return write_table(order_price_mismatches(orders, lines, products),
                       out or output_path(spark, "order_price_mismatches", tables_dir))


def run_shard_union_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, lines, _c, _p = load_sales(spark, tables_dir)
    return shard_union_audit(orders, lines)


def run_payment_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_date_range(read_table(spark, tables_dir, "shop_orders"))


def run_enriched_lines_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(enrich_lines(*load_sales(spark, tables_dir)))


def run_enriched_lines_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe(enrich_lines(*load_sales(spark, tables_dir)), ["item_price", "quantity", "revenue"])


def run_order_lines_quality_audit(spark: SparkSession, tables_dir: str, quarantine_out: str | None = None) -> DataFrame:
    """Job: check counts; failing lines are written once each to a quarantine table."""
    return order_lines_audit(*load_sales(spark, tables_dir),
                             quarantine_out or output_path(spark, "order_lines_quarantine", tables_dir))


def run_monthly_area_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_area_revenue(enrich_lines(*load_sales(spark, tables_dir)))


def run_order_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_preview(read_table(spark, tables_dir, "shop_orders"))


# --------------------------------------------------------------------------- SQL
# DuckDB statements stating the same results, over the input tables as views.
_DISTINCT = """WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines)
"""

MONTHLY_ITEM_SALES_SQL = _DISTINCT + """
SELECT strftime(o.payment_date, '%Y%m') AS payment_month, p.item_name,
       CAST(COALESCE(SUM(l.quantity * p.item_price), 0) AS BIGINT) AS revenue,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS quantity
FROM l JOIN o ON l.transaction_id = o.transaction_id
       JOIN shop_products p ON l.item_id = p.item_id
GROUP BY 1, 2
"""

ORDER_LINES_ENRICHED_SQL = _DISTINCT + """
SELECT l.detail_id, l.transaction_id, o.payment_date, strftime(o.payment_date, '%Y%m') AS payment_month,
       o.customer_id, c.area, l.item_id, p.item_name, p.item_price, l.quantity,
       l.quantity * p.item_price AS revenue
FROM l LEFT JOIN o ON l.transaction_id = o.transaction_id
       LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
       LEFT JOIN shop_products p ON l.item_id = p.item_id
"""

MONTHLY_REVENUE_SQL = _DISTINCT + """
SELECT strftime(o.payment_date, '%Y%m') AS payment_month,
       CAST(COALESCE(SUM(l.quantity * p.item_price), 0) AS BIGINT) AS revenue
FROM l JOIN o ON l.transaction_id = o.transaction_id
       LEFT JOIN shop_products p ON l.item_id = p.item_id
GROUP BY 1
"""

SALES_RECONCILIATION_SQL = _DISTINCT + """
SELECT a.line_revenue, b.header_revenue, a.line_revenue = b.header_revenue AS equal
FROM (SELECT CAST(COALESCE(SUM(l.quantity * p.item_price), 0) AS BIGINT) AS line_revenue
      FROM l LEFT JOIN shop_products p ON l.item_id = p.item_id) a,
     (SELECT CAST(COALESCE(SUM(price), 0) AS BIGINT) AS header_revenue FROM o) b
"""

ORDER_PRICE_MISMATCHES_SQL = _DISTINCT + """,
per AS (SELECT l.transaction_id, COUNT(*) AS n_lines,
               COUNT(*) - COUNT(l.quantity * p.item_price) AS n_unpriced,
               SUM(l.quantity * p.item_price) AS rev_sum
        FROM l LEFT JOIN shop_products p ON l.item_id = p.item_id GROUP BY 1),
j AS (SELECT COALESCE(o.transaction_id, per.transaction_id) AS transaction_id, o.price AS header_price,
             CASE WHEN per.n_unpriced = 0 THEN per.rev_sum END AS line_revenue, per.n_lines, per.n_unpriced
      FROM o FULL OUTER JOIN per ON o.transaction_id = per.transaction_id)
SELECT transaction_id, header_price, CAST(line_revenue AS BIGINT) AS line_revenue,
       CASE WHEN header_price IS NULL THEN 'no_header' WHEN n_lines IS NULL THEN 'no_lines'
            WHEN n_unpriced > 0 THEN 'unpriced_line' ELSE 'total_differs' END AS issue
FROM j
WHERE header_price IS NULL OR n_lines IS NULL OR n_unpriced > 0 OR header_price <> line_revenue
"""

PAYMENT_DATE_RANGE_SQL = """
SELECT MIN(payment_date) AS first_payment, MAX(payment_date) AS last_payment FROM shop_orders
"""

MONTHLY_AREA_REVENUE_SQL = "WITH e AS (" + ORDER_LINES_ENRICHED_SQL + """)
SELECT payment_month, area, CAST(COALESCE(SUM(revenue), 0) AS BIGINT) AS revenue, COUNT(*) AS lines
FROM e WHERE payment_month IS NOT NULL GROUP BY 1, 2
"""

ORDER_PREVIEW_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM shop_orders) ORDER BY transaction_id LIMIT 5
"""

SHARD_UNION_AUDIT_SQL = """
SELECT source_file AS stage, COUNT(*) AS rows FROM shop_orders GROUP BY 1
UNION ALL SELECT source_file, COUNT(*) FROM shop_order_lines GROUP BY 1
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'shop_order_lines', COUNT(*) FROM shop_order_lines
UNION ALL SELECT 'lines_with_headers', COUNT(*)
          FROM shop_order_lines l LEFT JOIN shop_orders o ON l.transaction_id = o.transaction_id
"""

ITEM_MONTH_SALES_PIVOT_SQL = _DISTINCT + """,
pl AS (SELECT strftime(o.payment_date, '%Y%m') AS m, p.item_name, l.quantity, l.quantity * p.item_price AS revenue
       FROM l JOIN o ON l.transaction_id = o.transaction_id JOIN shop_products p ON l.item_id = p.item_id
       WHERE strftime(o.payment_date, '%Y%m') IN ('201902','201903','201904','201905','201906','201907'))
SELECT item_name,
""" + ",\n".join(
    f"  CAST(CASE WHEN COUNT(*) FILTER (WHERE m = '{m}') > 0 THEN COALESCE(SUM({v}) FILTER (WHERE m = '{m}'), 0) END"
    f" AS BIGINT) AS {v}_{m}"
    for v in ("revenue", "quantity") for m in SALES_MONTHS) + "\nFROM pl GROUP BY item_name\n"

ITEM_REVENUE_TREND_SQL = _DISTINCT + """,
bounds AS (SELECT date_trunc('month', MIN(payment_date)) AS lo, date_trunc('month', MAX(payment_date)) AS hi
           FROM shop_orders),
months AS (SELECT strftime(d, '%Y%m') AS payment_month
           FROM bounds, range(lo, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(d)),
items AS (SELECT DISTINCT item_name FROM shop_products),
cells AS (SELECT strftime(o.payment_date, '%Y%m') AS payment_month, p.item_name,
                 CAST(COALESCE(SUM(l.quantity * p.item_price), 0) AS BIGINT) AS revenue
          FROM l JOIN o ON l.transaction_id = o.transaction_id JOIN shop_products p ON l.item_id = p.item_id
          GROUP BY 1, 2)
SELECT m.payment_month, i.item_name, c.revenue
FROM months m CROSS JOIN items i
LEFT JOIN cells c ON c.payment_month = m.payment_month AND c.item_name = i.item_name
"""

ENRICHED_LINES_DESCRIBE_SQL = "WITH e AS (" + ORDER_LINES_ENRICHED_SQL + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std,
       CAST(MIN({c}) AS DOUBLE) AS min, QUANTILE_CONT({c}, 0.25) AS q25, QUANTILE_CONT({c}, 0.5) AS q50,
       QUANTILE_CONT({c}, 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max FROM e"""
    for c in ("item_price", "quantity", "revenue"))

ORDER_LINES_QUALITY_AUDIT_SQL = _DISTINCT + """
SELECT 'repeated_header_rows' AS check_name, (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM o) AS rows
UNION ALL SELECT 'repeated_line_rows', (SELECT COUNT(*) FROM shop_order_lines) - (SELECT COUNT(*) FROM l)
UNION ALL SELECT 'null_quantity', (SELECT COUNT(*) FROM l WHERE quantity IS NULL)
UNION ALL SELECT 'unknown_item', (SELECT COUNT(*) FROM l WHERE item_id NOT IN (SELECT item_id FROM shop_products))
UNION ALL SELECT 'orphan_line', (SELECT COUNT(*) FROM l WHERE transaction_id NOT IN (SELECT transaction_id FROM o))
UNION ALL SELECT 'null_customer', (SELECT COUNT(*) FROM o WHERE customer_id IS NULL)
UNION ALL SELECT 'unknown_customer', (SELECT COUNT(*) FROM o WHERE customer_id IS NOT NULL
                                      AND customer_id NOT IN (SELECT customer_id FROM shop_customers))
"""
