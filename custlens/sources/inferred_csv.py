"""Load CSV files without declared schemas: find each column's type from all its values.

Types are decided over all files of a table at once.  What a column needs to know of
its values (is each a whole number, is each a decimal number) adds up over tasks, so
every value counts and no sample is taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.sources.csv_files import csv_header, read_csv_shards
from custlens.sources.tables import write_table

_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def read_text_columns(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """CSV files (or folders of them) with headers as one table of text; empty fields are null.

    Columns go by name and in the order of the first file, whose columns all others must have.
    """
    names = csv_header(spark, files[0])
    text = read_csv_shards(spark, files, T.StructType([T.StructField(c, T.StringType()) for c in names]))
    return text.select(*[F.nullif(_named(c), F.lit("")).alias(c) for c in names])


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def column_report(text: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``type``, ``rows`` and ``nulls``.

    A column is ``bigint`` if every value is a whole number of 64 bits (ASCII digits, a
    sign allowed), else ``double`` if every value is a decimal number, else ``string``.
    Dates stay text, and so does a column without values.
    """
    def facts(name: str) -> Column:
        value = _named(name)
        whole = value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull()
        return F.struct(F.lit(name).alias("column_name"), F.count(value).alias("values"),
                        F.count_if(whole).alias("whole"), F.count_if(value.rlike(_DECIMAL)).alias("decimal"))

    found = text.agg(F.count(F.lit(1)).alias("rows"), F.array(*map(facts, text.columns)).alias("facts"))
    kind = (F.when(F.col("values") == 0, "string").when(F.col("whole") == F.col("values"), "bigint")
            .when(F.col("decimal") == F.col("values"), "double").otherwise("string"))
    return (found.select("rows", F.inline("facts"))
            .select("column_name", kind.alias("type"), "rows", (F.col("rows") - F.col("values")).alias("nulls")))


def load_inferred(spark: SparkSession, files: Sequence[str], out: str) -> tuple[DataFrame, list]:
    """Write the files' rows with inferred types to ``out``; the table read back and its report's rows."""
    text = read_text_columns(spark, files)
    report = column_report(text).collect()  # one row a column
    typed = text.select(*[_named(r.column_name).cast(r.type).alias(r.column_name) for r in report])
    return write_table(typed, out), report


def load_inferred_tables(spark: SparkSession, tables: dict[str, Sequence[str]], out: str) -> DataFrame:
    """Load each named table into its folder below ``out``, and report all columns with their ``table_name``."""
    rows = [(name, *report) for name, files in tables.items() for report in load_inferred(spark, files, f"{out}/{name}")[1]]
    return spark.createDataFrame(rows, "table_name string, column_name string, type string, rows bigint, nulls bigint")
