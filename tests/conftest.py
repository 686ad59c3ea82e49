"""Shared fixtures: a local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import glob
import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
os.environ["PYTHONPATH"] = os.pathsep.join([str(ROOT), os.environ.get("PYTHONPATH", "")])


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="gridcast-tests-")
    s = (SparkSession.builder.master("local[4]").appName("gridcast-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {Path(p).stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def rows_equal(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    """Order-insensitive comparison with doubles rounded to ``digits`` decimals."""
    import math

    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, digits)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    a = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; only spark {sorted(sa - sb, key=repr)[:2]}; only sql {sorted(sb - sa, key=repr)[:2]}"
