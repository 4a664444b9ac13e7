"""Declared schemas of the input tables and a loader that enforces them.

Every job reads its inputs with a declared schema rather than inferring one,
so that a month key never turns into a number and a shard with a drifted type
fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TS, D = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Sales: item master, customer master, order headers and order lines.
    "shop_products": _schema(("item_id", S), ("item_name", S), ("item_price", L)),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_name", S), ("name_kana", S), ("registration_date", TS),
        ("email", S), ("gender", S), ("age", I), ("area", S)),
    "shop_orders": _schema(
        ("transaction_id", S), ("price", L), ("payment_date", TS), ("customer_id", S),
        ("source_file", S)),
    "shop_order_lines": _schema(
        ("detail_id", L), ("transaction_id", S), ("item_id", S), ("quantity", L),
        ("source_file", S)),
    # Cleansing: spreadsheet ledger (all text) and hand-typed purchase log.
    "customer_ledger": _schema(
        ("customer_name", S), ("name_kana", S), ("area", S), ("email", S), ("registered", S)),
    "purchase_log": _schema(
        ("purchase_date", S), ("item_name", S), ("item_price", L), ("customer_name", S)),
    # Membership: classes, campaigns, members and the card-reader visit log.
    "gym_classes": _schema(("class_code", S), ("class_name", S), ("price", L)),
    "gym_campaigns": _schema(("campaign_id", S), ("campaign_name", S)),
    "gym_members": _schema(
        ("customer_id", S), ("name", S), ("class_code", S), ("gender", S), ("start_date", D),
        ("end_date", D), ("campaign_id", S), ("is_deleted", I)),
    "gym_visits": _schema(
        ("log_id", S), ("customer_id", S), ("usedate", D), ("recorded_at", TS)),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Only the columns a job later selects are read: Parquet column pruning and
    filter pushdown apply because the read stays lazy.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_shards(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Read Parquet shards with a declared schema and append them by column name."""
    frames = [spark.read.schema(schema).parquet(p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing earlier output by default) and return the read-back table.

    Reading back cuts the lineage: later stages start from the written files,
    so a lost executor never forces the whole job to be recomputed.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path)
