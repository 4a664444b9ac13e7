"""Cleansing workflow: repair a hand-typed purchase log and a customer ledger.

* Product names are upper-cased and stripped of ASCII and ideographic spaces
  (no width folding), **then** a missing price takes the highest known price
  of the same clean product.
* Ledger names lose every space; registration dates that mix day serials
  and ``y/m/d`` / ``y-m-d`` text are repaired into one date column.
* Purchases are joined to the ledger by clean name (names shared by several
  customers multiply rows, as the ledger report expects) and exported as
  CSV; cross-tabs, non-buyers and audits are reported from there.

Scale: the per-product price table is built by one aggregate that combines
map-side, so the hot products never collect in one task, and written, so Spark
knows its size when it chooses the join.  Dense month grids explode a calendar-bounded
list of months onto the distributed set of keys; no cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import SERIAL_EPOCH, month_key, parse_datetime, repair_mixed_date
from custlens.functions.text import clean_item_name, is_ascii_digits, remove_spaces
from custlens.operators.profile import null_flags
from custlens.operators.reshape import dense_cells
from custlens.session import fresh_path, output_path, shared_dir
from custlens.sources.csv_files import read_csv, write_csv
from custlens.sources.tables import read_table, write_table

CLEAN_SALES_COLUMNS = ["purchase_date", "purchase_month", "item_name", "item_price", "customer_name",
                       "name_kana", "area", "email", "registered"]
CLEAN_SALES_SCHEMA = ("purchase_date timestamp_ntz, purchase_month string, item_name string, item_price bigint, "
                      "customer_name string, name_kana string, area string, email string, registered date")


# --------------------------------------------------------------------------- purchase log
def impute_prices(log: DataFrame) -> DataFrame:
    """Clean product names, then fill each missing price with the product's highest known price.

    Adds ``price_imputed``.  Known prices are never altered; a product with no
    known price, or a row with no name, keeps its gap.
    """
    named = log.withColumn("item_name", clean_item_name("item_name"))
    top = (named.where(F.col("item_name").isNotNull())
           .groupBy("item_name").agg(F.max("item_price").alias("_max_price")))
    out = named.join(write_table(top, fresh_path(log.sparkSession, "price-maxima")), "item_name", "left")
    return (out.withColumn("price_imputed", F.col("item_price").isNull() & F.col("_max_price").isNotNull())
            .withColumn("item_price", F.coalesce("item_price", "_max_price"))
            .select("purchase_date", "item_name", "item_price", "customer_name", "price_imputed"))


def item_name_normalization(log: DataFrame) -> DataFrame:
    """Each raw spelling, its clean name and how many rows carry it."""
    return (log.groupBy(F.col("item_name").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_name", clean_item_name("raw_name").alias("clean_name"), "rows"))


def item_name_variant_counts(log: DataFrame) -> DataFrame:
    """Distinct product names before and after cleaning; a null name counts as one value."""
    names = log.select("item_name").distinct()
    clean = clean_item_name("item_name")
    return names.agg(
        F.count(F.lit(1)).alias("raw_names"),
        (F.count_distinct(clean) + F.max(F.col("item_name").isNull().cast("int"))).cast("bigint").alias("clean_names"))


def item_price_range(imputed: DataFrame) -> DataFrame:
    """Per clean product: highest price, and lowest price unless a price is still missing."""
    return (imputed.where(F.col("item_name").isNotNull()).groupBy("item_name")
            .agg(F.max("item_price").alias("max_price"),
                 F.when(F.count("item_price") == F.count(F.lit(1)), F.min("item_price")).alias("min_price")))


def item_price_report(ranges: DataFrame) -> DataFrame:
    """One printable line per product: its highest and lowest price (``nan`` when missing)."""
    def num(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("nan"))
    # Report wording: "<item>の最大額：<max>の最小額：<min>" with full-width colons.
    return ranges.select("item_name", F.concat(F.col("item_name"), F.lit("の最大額："), num("max_price"),
                                               F.lit("の最小額："), num("min_price")).alias("report"))


def purchase_log_null_flags(log: DataFrame, imputed: DataFrame) -> DataFrame:
    """Per purchase-log column: whether it holds a null before and after repair."""
    cols = ["purchase_date", "item_name", "item_price", "customer_name"]
    before = null_flags(log.select(*cols)).withColumnRenamed("has_null", "has_null_before")
    after = null_flags(imputed.select(*cols)).withColumnRenamed("has_null", "has_null_after")
    return before.join(after, "column_name")  # two four-row tables


def purchase_month_col(c: str = "purchase_date"):
    """``yyyyMM`` of a ``yyyy-MM-dd HH:mm:ss`` text column."""
    return month_key(parse_datetime(c))


def raw_month_item_counts(log: DataFrame) -> DataFrame:
    """Purchases per month and product spelling as typed, zero cells included."""
    return dense_cells(log.withColumn("purchase_month", purchase_month_col()), "item_name", F.count(F.lit(1)), "purchases")


def raw_month_item_revenue(log: DataFrame) -> DataFrame:
    """Raw revenue per month and product spelling, zero cells included."""
    return dense_cells(log.withColumn("purchase_month", purchase_month_col()), "item_name", F.sum("item_price"), "revenue")


# --------------------------------------------------------------------------- ledger
def distinct_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with full repeats counted once."""
    return ledger.dropDuplicates()


def cleanse_ledger(ledger: DataFrame, epoch: str = SERIAL_EPOCH) -> DataFrame:
    """One row per distinct ledger entry with a space-free name and a repaired date."""
    reg = repair_mixed_date("registered", epoch)
    return (distinct_ledger(ledger)
            .select(remove_spaces("customer_name").alias("customer_name"), "name_kana", "area", "email",
                    reg.alias("registered"))
            .withColumn("registered_month", month_key("registered")))


def registration_serial_audit(ledger: DataFrame, epoch: str = SERIAL_EPOCH) -> DataFrame:
    """Day serials before and after repair, and non-null dates that could not be read."""
    d = distinct_ledger(ledger).withColumn("_rep", repair_mixed_date("registered", epoch))
    return d.agg(
        F.count_if(is_ascii_digits("registered")).alias("serial_before"),
        F.count_if(is_ascii_digits(F.date_format("_rep", "yyyy-MM-dd"))).alias("serial_after"),
        F.count_if(F.col("registered").isNotNull() & F.col("_rep").isNull()).alias("unparsed"))


def registration_month_counts(clean_ledger: DataFrame) -> DataFrame:
    """Named ledger customers per registration month."""
    return (clean_ledger.where(F.col("registered_month").isNotNull()).groupBy("registered_month")
            .agg(F.count("customer_name").alias("customers")))


def dormant_ledger_customers(log: DataFrame, clean_ledger: DataFrame) -> DataFrame:
    """Ledger customers whose clean name matches no purchase (null names never match)."""
    buyers = log.select("customer_name").where(F.col("customer_name").isNotNull()).distinct()
    return (clean_ledger.where(F.col("customer_name").isNotNull())
            .join(buyers, "customer_name", "left_anti")
            .select("customer_name", "email", "registered"))


# --------------------------------------------------------------------------- joined table
def cleanse_purchases(log: DataFrame, ledger: DataFrame, epoch: str = SERIAL_EPOCH) -> DataFrame:
    """The clean purchase table: repaired names, prices and dates joined to the clean ledger.

    Each purchase meets every ledger row with the same clean name; without a
    match (or with a null name) it is kept once with null ledger columns.
    """
    imputed = impute_prices(log)
    sales = imputed.select(parse_datetime("purchase_date").alias("purchase_date"), "item_name", "item_price",
                           F.col("customer_name").alias("_buyer"))
    led = cleanse_ledger(ledger, epoch).drop("registered_month")
    joined = sales.join(led, sales["_buyer"] == led["customer_name"], "left")
    return joined.select(
        "purchase_date", month_key("purchase_date").alias("purchase_month"), "item_name", "item_price",
        "customer_name", "name_kana", "area", "email", "registered")


def clean_month_item_counts(clean: DataFrame) -> DataFrame:
    return dense_cells(clean, "item_name", F.count(F.lit(1)), "purchases")


def clean_month_item_revenue(clean: DataFrame) -> DataFrame:
    return dense_cells(clean, "item_name", F.sum("item_price"), "revenue")


def month_area_purchase_counts(clean: DataFrame) -> DataFrame:
    return dense_cells(clean, "area", F.count(F.lit(1)), "purchases")


def month_customer_purchase_counts(clean: DataFrame) -> DataFrame:
    """Purchases per (month, ledger customer) in long form; empty pairs are not listed."""
    return (clean.where(F.col("customer_name").isNotNull()).groupBy("purchase_month", "customer_name")
            .agg(F.count(F.lit(1)).alias("purchases")))


def customer_first_purchase_month(clean: DataFrame) -> DataFrame:
    """Month of the first purchase under each ledger name."""
    return (clean.where(F.col("customer_name").isNotNull() & F.col("purchase_month").isNotNull())
            .groupBy("customer_name").agg(F.min("purchase_month").alias("first_purchase_month")))


def ledger_customer_purchases(log: DataFrame, clean_ledger: DataFrame) -> DataFrame:
    """Every ledger customer with the purchases and revenue under that name; zero for those who bought nothing.

    Purchases are summed per name before the join, so a frequent name costs one row.
    """
    bought = (impute_prices(log).where(F.col("customer_name").isNotNull()).groupBy("customer_name")
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum("item_price").alias("revenue")))
    return clean_ledger.join(bought, "customer_name", "left").select(
        "customer_name", "name_kana", "area", "email", "registered",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("purchases", "revenue")])


def purchase_name_audit(log: DataFrame, clean_ledger: DataFrame) -> DataFrame:
    """Purchases and revenue by how surely the typed name tells the ledger customer.

    ``joined_*`` count a purchase once for each ledger entry of its name, as the clean
    purchase table does.  Both sides are counted per name before they meet, so neither a
    frequent name nor the purchases without one gather in a task.
    """
    bought = (impute_prices(log).groupBy("customer_name")
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum("item_price").alias("revenue")))
    entries = (clean_ledger.where(F.col("customer_name").isNotNull()).groupBy("customer_name")
               .agg(F.count(F.lit(1)).alias("entries")))
    match = (F.when(F.col("customer_name").isNull(), "no_name").when(F.col("entries").isNull(), "unknown")
             .when(F.col("entries") == 1, "unique").otherwise("shared"))
    copies = F.coalesce("entries", F.lit(1))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    found = bought.join(entries, "customer_name", "left").select(match.alias("name_match"), copies.alias("copies"), "purchases", "revenue")
    kinds = log.sparkSession.createDataFrame([(k,) for k in ("no_name", "unknown", "unique", "shared")], "name_match string")
    return kinds.join(found, "name_match", "left").groupBy("name_match").agg(
        total("purchases").alias("purchases"), total("revenue").alias("revenue"),
        total(F.col("purchases") * F.col("copies")).alias("joined_purchases"),
        total(F.col("revenue") * F.col("copies")).alias("joined_revenue"))


def sorted_by_item(imputed: DataFrame) -> DataFrame:
    """Rows ordered by clean product name (nulls last) with a 1-based position.

    A range-partitioned sort spreads the rows over all tasks; it is
    checkpointed so that the per-partition row counts and the positions
    derive from the same partitions.  Positions are the partition's offset
    plus the row's index in it -- no single-task window.
    """
    spark = imputed.sparkSession
    shared_dir(spark)  # make sure a checkpoint folder exists
    ordered = imputed.orderBy(F.col("item_name").asc_nulls_last(), "purchase_date", "customer_name",
                              "item_price").checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_pid").count().collect())
    offsets, run = [], 0
    for pid, c in counts:
        offsets.append((pid, run))
        run += c
    off = spark.createDataFrame(offsets, "_pid int, _off long")
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(off), "_pid")  # one row per partition
            .select((F.col("_off") + local_index + 1).alias("position"), "item_name", "item_price",
                    "purchase_date", "customer_name"))


# --------------------------------------------------------------------------- jobs
def _load(spark, tables_dir):
    return read_table(spark, tables_dir, "purchase_log"), read_table(spark, tables_dir, "customer_ledger")


def export_clean_purchases(clean: DataFrame, path: str) -> DataFrame:
    """Write the clean purchase table as CSV with a header (overwriting) and read it back."""
    write_csv(clean.select(*CLEAN_SALES_COLUMNS), path)
    return read_csv(clean.sparkSession, path, _schema())


def _schema():
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(CLEAN_SALES_SCHEMA)


def run_purchase_log_cleanse(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: the clean purchase table, exported as CSV with a header and read back for the reports."""
    log, ledger = _load(spark, tables_dir)
    return export_clean_purchases(cleanse_purchases(log, ledger), out or output_path(spark, "clean_purchases", tables_dir))


def run_csv_export_roundtrip(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: the CSV export of the clean purchase table, as read back."""
    log, ledger = _load(spark, tables_dir)
    return export_clean_purchases(cleanse_purchases(log, ledger), out or output_path(spark, "clean_purchases_export", tables_dir))


def run_customer_ledger_cleanse(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: the cleaned ledger table, written."""
    return write_table(cleanse_ledger(read_table(spark, tables_dir, "customer_ledger")),
                       out or output_path(spark, "clean_ledger", tables_dir))


def run_purchase_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report: how surely typed names identify ledger customers."""
    log, ledger = _load(spark, tables_dir)
    return purchase_name_audit(log, cleanse_ledger(ledger))


def run_item_name_normalization(spark, tables_dir):
    return item_name_normalization(read_table(spark, tables_dir, "purchase_log"))


def run_item_name_variant_counts(spark, tables_dir):
    return item_name_variant_counts(read_table(spark, tables_dir, "purchase_log"))


def run_purchase_price_imputation(spark, tables_dir):
    return impute_prices(read_table(spark, tables_dir, "purchase_log"))


def run_item_price_range(spark, tables_dir):
    return item_price_range(impute_prices(read_table(spark, tables_dir, "purchase_log")))


def run_item_price_report(spark, tables_dir):
    return item_price_report(item_price_range(impute_prices(read_table(spark, tables_dir, "purchase_log"))))


def run_purchase_log_null_flags(spark, tables_dir):
    log = read_table(spark, tables_dir, "purchase_log")
    return purchase_log_null_flags(log, impute_prices(log))


def run_registration_serial_audit(spark, tables_dir):
    return registration_serial_audit(read_table(spark, tables_dir, "customer_ledger"))


def run_registration_month_counts(spark, tables_dir):
    return registration_month_counts(cleanse_ledger(read_table(spark, tables_dir, "customer_ledger")))


def run_raw_month_item_counts(spark, tables_dir):
    return raw_month_item_counts(read_table(spark, tables_dir, "purchase_log"))


def run_raw_month_item_revenue(spark, tables_dir):
    return raw_month_item_revenue(read_table(spark, tables_dir, "purchase_log"))


def run_clean_month_item_counts(spark, tables_dir):
    return clean_month_item_counts(cleanse_purchases(*_load(spark, tables_dir)))


def run_clean_month_item_revenue(spark, tables_dir):
    return clean_month_item_revenue(cleanse_purchases(*_load(spark, tables_dir)))


def run_month_customer_purchase_counts(spark, tables_dir):
    return month_customer_purchase_counts(cleanse_purchases(*_load(spark, tables_dir)))


def run_customer_first_purchase_month(spark, tables_dir):
    return customer_first_purchase_month(cleanse_purchases(*_load(spark, tables_dir)))


def run_ledger_customer_purchases(spark, tables_dir):
    log, ledger = _load(spark, tables_dir)
    return ledger_customer_purchases(log, cleanse_ledger(ledger))


def run_month_area_purchase_counts(spark, tables_dir):
    return month_area_purchase_counts(cleanse_purchases(*_load(spark, tables_dir)))


def run_dormant_ledger_customers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Job: ledger customers without a purchase, written as a list."""
    log, ledger = _load(spark, tables_dir)
    return write_table(dormant_ledger_customers(log, cleanse_ledger(ledger)),
                       out or output_path(spark, "dormant_ledger_customers", tables_dir))


def run_purchase_log_sorted_by_item(spark, tables_dir):
    return sorted_by_item(impute_prices(read_table(spark, tables_dir, "purchase_log")))


# --------------------------------------------------------------------------- SQL
# DuckDB statements stating the same results, over the input tables as views.
_CLEAN_NAME = "replace(replace(upper({c}), ' ', ''), '　', '')"
_NO_SPACE = "replace(replace({c}, ' ', ''), '　', '')"
_REPAIR_DATE = """CASE WHEN regexp_full_match(registered, '[0-9]+') THEN DATE '1900-01-01' + CAST(registered AS INTEGER)
     WHEN regexp_full_match(registered, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(registered, '%Y/%m/%d') AS DATE)
     WHEN regexp_full_match(registered, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(registered, '%Y-%m-%d') AS DATE)
END"""

PURCHASE_PRICE_IMPUTATION_SQL = f"""
WITH n AS (SELECT purchase_date, {_CLEAN_NAME.format(c='item_name')} AS item_name, item_price, customer_name
           FROM purchase_log),
m AS (SELECT item_name, MAX(item_price) AS mx FROM n WHERE item_name IS NOT NULL GROUP BY 1)
SELECT n.purchase_date, n.item_name, COALESCE(n.item_price, m.mx) AS item_price, n.customer_name,
       (n.item_price IS NULL AND m.mx IS NOT NULL) AS price_imputed
FROM n LEFT JOIN m ON n.item_name = m.item_name
"""

ITEM_NAME_NORMALIZATION_SQL = f"""
SELECT item_name AS raw_name, {_CLEAN_NAME.format(c='item_name')} AS clean_name, COUNT(*) AS rows
FROM purchase_log GROUP BY item_name
"""

ITEM_NAME_VARIANT_COUNTS_SQL = f"""
SELECT (SELECT COUNT(*) FROM (SELECT DISTINCT item_name FROM purchase_log)) AS raw_names,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {_CLEAN_NAME.format(c='item_name')} FROM purchase_log)) AS clean_names
"""

ITEM_PRICE_RANGE_SQL = f"""
WITH i AS ({PURCHASE_PRICE_IMPUTATION_SQL})
SELECT item_name, MAX(item_price) AS max_price,
       CASE WHEN COUNT(item_price) = COUNT(*) THEN MIN(item_price) END AS min_price
FROM i WHERE item_name IS NOT NULL GROUP BY 1
"""

ITEM_PRICE_REPORT_SQL = f"""
WITH r AS ({ITEM_PRICE_RANGE_SQL})
SELECT item_name, item_name || 'の最大額：' || COALESCE(CAST(max_price AS VARCHAR), 'nan')
       || 'の最小額：' || COALESCE(CAST(min_price AS VARCHAR), 'nan') AS report FROM r
"""

CUSTOMER_LEDGER_CLEANSE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM customer_ledger)
SELECT {_NO_SPACE.format(c='customer_name')} AS customer_name, name_kana, area, email,
       {_REPAIR_DATE} AS registered, strftime({_REPAIR_DATE}, '%Y%m') AS registered_month
FROM d
"""

REGISTRATION_SERIAL_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM customer_ledger), r AS (SELECT registered, {_REPAIR_DATE} AS rep FROM d)
SELECT COUNT(*) FILTER (WHERE regexp_full_match(registered, '[0-9]+')) AS serial_before,
       COUNT(*) FILTER (WHERE regexp_full_match(strftime(rep, '%Y-%m-%d'), '[0-9]+')) AS serial_after,
       COUNT(*) FILTER (WHERE registered IS NOT NULL AND rep IS NULL) AS unparsed
FROM r
"""

REGISTRATION_MONTH_COUNTS_SQL = f"""
WITH c AS ({CUSTOMER_LEDGER_CLEANSE_SQL})
SELECT registered_month, COUNT(customer_name) AS customers FROM c
WHERE registered_month IS NOT NULL GROUP BY 1
"""

_RAW = """WITH p AS (SELECT strftime(strptime(purchase_date, '%Y-%m-%d %H:%M:%S'), '%Y%m') AS purchase_month,
                  item_name, item_price FROM purchase_log),
months AS (SELECT DISTINCT purchase_month FROM p WHERE purchase_month IS NOT NULL),
names AS (SELECT DISTINCT item_name FROM p WHERE item_name IS NOT NULL),
cells AS (SELECT purchase_month, item_name, COUNT(*) AS n, SUM(item_price) AS rev FROM p
          WHERE purchase_month IS NOT NULL AND item_name IS NOT NULL GROUP BY 1, 2)
"""

RAW_MONTH_ITEM_COUNTS_SQL = _RAW + """
SELECT m.purchase_month, n.item_name, COALESCE(c.n, 0) AS purchases
FROM months m CROSS JOIN names n
LEFT JOIN cells c ON c.purchase_month = m.purchase_month AND c.item_name = n.item_name
"""

RAW_MONTH_ITEM_REVENUE_SQL = _RAW + """
SELECT m.purchase_month, n.item_name, CAST(COALESCE(c.rev, 0) AS BIGINT) AS revenue
FROM months m CROSS JOIN names n
LEFT JOIN cells c ON c.purchase_month = m.purchase_month AND c.item_name = n.item_name
"""

PURCHASE_LOG_CLEANSE_SQL = f"""
WITH i AS ({PURCHASE_PRICE_IMPUTATION_SQL}),
led AS ({CUSTOMER_LEDGER_CLEANSE_SQL})
SELECT strptime(i.purchase_date, '%Y-%m-%d %H:%M:%S') AS purchase_date,
       strftime(strptime(i.purchase_date, '%Y-%m-%d %H:%M:%S'), '%Y%m') AS purchase_month,
       i.item_name, i.item_price, led.customer_name, led.name_kana, led.area, led.email, led.registered
FROM i LEFT JOIN led ON i.customer_name = led.customer_name
"""

CSV_EXPORT_ROUNDTRIP_SQL = PURCHASE_LOG_CLEANSE_SQL


def _clean_grid(key: str, measure: str) -> str:
    value = "COALESCE(c.n, 0)" if measure == "purchases" else "CAST(COALESCE(c.rev, 0) AS BIGINT)"
    return f"""
WITH p AS ({PURCHASE_LOG_CLEANSE_SQL}),
months AS (SELECT DISTINCT purchase_month FROM p WHERE purchase_month IS NOT NULL),
keys AS (SELECT DISTINCT {key} FROM p WHERE {key} IS NOT NULL),
cells AS (SELECT purchase_month, {key}, COUNT(*) AS n, SUM(item_price) AS rev FROM p
          WHERE {key} IS NOT NULL GROUP BY 1, 2)
SELECT m.purchase_month, k.{key}, {value} AS {measure}
FROM months m CROSS JOIN keys k
LEFT JOIN cells c ON c.purchase_month = m.purchase_month AND c.{key} = k.{key}
"""


CLEAN_MONTH_ITEM_COUNTS_SQL = _clean_grid("item_name", "purchases")
CLEAN_MONTH_ITEM_REVENUE_SQL = _clean_grid("item_name", "revenue")
MONTH_AREA_PURCHASE_COUNTS_SQL = _clean_grid("area", "purchases")

MONTH_CUSTOMER_PURCHASE_COUNTS_SQL = f"""
WITH p AS ({PURCHASE_LOG_CLEANSE_SQL})
SELECT purchase_month, customer_name, COUNT(*) AS purchases FROM p
WHERE customer_name IS NOT NULL GROUP BY 1, 2
"""

DORMANT_LEDGER_CUSTOMERS_SQL = f"""
WITH led AS ({CUSTOMER_LEDGER_CLEANSE_SQL})
SELECT customer_name, email, registered FROM led
WHERE customer_name IS NOT NULL
  AND customer_name NOT IN (SELECT customer_name FROM purchase_log WHERE customer_name IS NOT NULL)
"""

CUSTOMER_FIRST_PURCHASE_MONTH_SQL = f"""
WITH p AS ({PURCHASE_LOG_CLEANSE_SQL})
SELECT customer_name, MIN(purchase_month) AS first_purchase_month FROM p
WHERE customer_name IS NOT NULL AND purchase_month IS NOT NULL GROUP BY 1
"""

LEDGER_CUSTOMER_PURCHASES_SQL = f"""
WITH led AS ({CUSTOMER_LEDGER_CLEANSE_SQL}), i AS ({PURCHASE_PRICE_IMPUTATION_SQL}),
b AS (SELECT customer_name, COUNT(*) AS n, SUM(item_price) AS rev FROM i GROUP BY 1)
SELECT led.customer_name, name_kana, area, email, registered,
       COALESCE(b.n, 0) AS purchases, CAST(COALESCE(b.rev, 0) AS BIGINT) AS revenue
FROM led LEFT JOIN b ON led.customer_name = b.customer_name
"""

PURCHASE_LOG_NULL_FLAGS_SQL = f"""
WITH i AS ({PURCHASE_PRICE_IMPUTATION_SQL})
SELECT 'purchase_date' AS column_name, (SELECT COUNT(*) FILTER (WHERE purchase_date IS NULL) > 0 FROM purchase_log) AS has_null_before,
       (SELECT COUNT(*) FILTER (WHERE purchase_date IS NULL) > 0 FROM i) AS has_null_after
UNION ALL SELECT 'item_name', (SELECT COUNT(*) FILTER (WHERE item_name IS NULL) > 0 FROM purchase_log),
       (SELECT COUNT(*) FILTER (WHERE item_name IS NULL) > 0 FROM i)
UNION ALL SELECT 'item_price', (SELECT COUNT(*) FILTER (WHERE item_price IS NULL) > 0 FROM purchase_log),
       (SELECT COUNT(*) FILTER (WHERE item_price IS NULL) > 0 FROM i)
UNION ALL SELECT 'customer_name', (SELECT COUNT(*) FILTER (WHERE customer_name IS NULL) > 0 FROM purchase_log),
       (SELECT COUNT(*) FILTER (WHERE customer_name IS NULL) > 0 FROM i)
"""

STREAMING_CLEAN_ITEM_COUNTS_SQL = f"""
SELECT strftime(strptime(purchase_date, '%Y-%m-%d %H:%M:%S'), '%Y%m') AS purchase_month,
       {_CLEAN_NAME.format(c='item_name')} AS item_name, COUNT(*) AS purchases
FROM purchase_log WHERE item_name IS NOT NULL AND purchase_date IS NOT NULL GROUP BY 1, 2
"""

PURCHASE_NAME_AUDIT_SQL = f"""
WITH i AS ({PURCHASE_PRICE_IMPUTATION_SQL}), led AS ({CUSTOMER_LEDGER_CLEANSE_SQL}),
m AS (SELECT i.*, (SELECT COUNT(*) FROM led WHERE led.customer_name = i.customer_name) AS entries FROM i),
k AS (SELECT *, CASE WHEN customer_name IS NULL THEN 'no_name' WHEN entries = 0 THEN 'unknown'
                     WHEN entries = 1 THEN 'unique' ELSE 'shared' END AS name_match FROM m)
SELECT a.name_match, COUNT(k.name_match) AS purchases, CAST(COALESCE(SUM(item_price), 0) AS BIGINT) AS revenue,
       CAST(COALESCE(SUM(GREATEST(entries, 1)), 0) AS BIGINT) AS joined_purchases,
       CAST(COALESCE(SUM(item_price * GREATEST(entries, 1)), 0) AS BIGINT) AS joined_revenue
FROM (VALUES ('no_name'), ('unknown'), ('unique'), ('shared')) a(name_match) LEFT JOIN k USING (name_match) GROUP BY 1
"""
