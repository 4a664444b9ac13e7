"""CSV export and ingest that round-trip exactly.

Spark's CSV writer trims edge spaces and escapes quotes with a backslash by
default, and a multi-file read binds columns by position.  These helpers fix
the options so that Japanese text, edge spaces, U+3000, quotes, commas and
line breaks survive, nulls stay null, month keys stay text, and shards whose
columns come in different orders are bound by header name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# A file with quoted line breaks is read by one task, so a task that writes more rows than this starts another file.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of UTF-8 CSV parts of at most ``ROWS_PER_FILE`` rows, each with a header row.

    Null is written as an empty field and an empty string as ``""``, so the
    two stay distinct on the way back.
    """
    df.write.mode(mode).options(**_COMMON).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


# Spark's reader compares each unquoted value with ``nullValue`` (default: the
# empty string), which also turns a quoted empty string into null.  An unquoted
# empty field is null regardless, so a NUL character as the null token keeps
# ``""`` as empty text while empty fields still read as null.
_READ_NULL_TOKEN = "\u0000"


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` (or any file whose header matches ``schema``).

    The header of every file is checked against the declared schema
    (``enforceSchema=false``), so a file with other columns fails instead
    of shifting values.  ``multiLine`` keeps quoted line breaks inside a
    value; each file is then read by one task, and parallelism comes from
    the number of files.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.options(**_COMMON).option("multiLine", "true").option("enforceSchema", "false")
            .option("nullValue", _READ_NULL_TOKEN).option("emptyValue", "")
            .option("mode", "FAILFAST").schema(schema).csv(paths))


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV file, or of the first file in a folder, from the header row (one-line read)."""
    return spark.read.options(**_COMMON).option("inferSchema", "false").csv(path).columns


def read_csv_shards(spark: SparkSession, shards: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read CSV shards whose columns may come in different orders, binding by name.

    A shard is a file, or a delivered folder of files with the same header; one
    header is read for each shard, and a file in it that differs is rejected.
    Shards are grouped by header; each group is read with the declared types in
    that group's column order, and the groups are appended by column name.  A
    shard whose header lacks a declared column is rejected.
    Extra columns are read as text and dropped.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in shards:
        header = tuple(csv_header(spark, f))
        missing = [fld.name for fld in schema.fields if fld.name not in header]
        if missing:
            raise ValueError(f"{f}: header lacks declared column(s) {missing}")
        groups.setdefault(header, []).append(f)
    types = {fld.name: fld.dataType for fld in schema.fields}
    frames = []
    for header, group in groups.items():
        file_schema = T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in header])
        frames.append(read_csv(spark, group, file_schema).select(*schema.fieldNames()))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
