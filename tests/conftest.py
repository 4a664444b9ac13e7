"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from custlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-")
    s = build_session("local[4]", shuffle_partitions=8, extra={"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def normalise(df) -> list[tuple]:
    """Rows of a pandas frame as sorted tuples of text, floats rounded, nulls unified."""
    import pandas as pd
    out = []
    for row in df.itertuples(index=False):
        vals = []
        for x in row:
            if x is None or (isinstance(x, float) and x != x) or x is pd.NaT or x is pd.NA:
                vals.append("None")
                continue
            if isinstance(x, float):
                x = round(x, 6)
                if x == int(x):
                    x = int(x)
            s = str(x)
            if s.endswith(" 00:00:00"):
                s = s[:-9]
            vals.append(s)
        out.append(tuple(vals))
    return sorted(out)
