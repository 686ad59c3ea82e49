"""Shared plumbing of the runnable jobs: inputs, the clock, the job store.

A job reads the landing tables of one folder and writes its stored tables
into a *job store*: a folder under the cluster's shared folder whose name is
derived from the inputs (paths, sizes, modification times) and from the code
version.  Re-running a job on unchanged inputs therefore finds the tables and
models that an earlier job already wrote (the idempotent stored tables make
that safe), while changed inputs or code get a new store.  A store that the
caller names is a lasting one: each run adds what is new to its tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridcast import schemas
from gridcast.session import ensure_utc, shared_dir
from gridcast.sources.readers import read_landing, read_parquet

_PKG = Path(__file__).resolve().parents[1]
_CODE_HASH: str | None = None

# Optional session setting: the folder under which job stores are kept
# (default: ``stores`` under the shared folder).
STORE_ROOT_CONF = "spark.gridcast.storeRoot"

# The landing clock: the end of the last actual (load) slot plus one hour, as
# actuals stop about an hour before the clock.
CLOCK_AFTER_LAST_ACTUAL = dt.timedelta(minutes=75)


def code_version() -> str:
    global _CODE_HASH
    if _CODE_HASH is None:
        h = hashlib.sha1()
        for p in sorted(_PKG.rglob("*.py")):
            h.update(p.read_bytes())
        _CODE_HASH = h.hexdigest()[:12]
    return _CODE_HASH


def _fingerprint(spark: SparkSession, folder: str, tables) -> str:
    """Hash of the input paths with each file's size and modification time.

    Listed through Hadoop's file system API, so it works for local folders and
    for cluster storage alike; changed inputs give a new job store.
    """
    h = hashlib.sha1(folder.encode())
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for t in tables:
            p = jvm.org.apache.hadoop.fs.Path(f"{folder}/{t}.parquet")
            fs = p.getFileSystem(conf)
            if not fs.exists(p):
                continue
            it = fs.listFiles(p, True)
            files = []
            while it.hasNext():
                st = it.next()
                files.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
            for f in sorted(files):
                h.update(f"{f[0]}:{f[1]}:{f[2]}".encode())
    except Exception:
        for t in tables:
            p = Path(folder) / f"{t}.parquet"
            if p.exists():
                for f in sorted([p] if p.is_file() else p.rglob("*")):
                    st = f.stat()
                    h.update(f"{f}:{st.st_size}:{int(st.st_mtime)}".encode())
    return h.hexdigest()[:12]


class Job:
    """Inputs and store of one job over a folder of landing tables."""

    def __init__(self, spark: SparkSession, folder: str, store: str | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.lasting = store is not None
        if store:
            self.store = store.rstrip("/")
            return
        name = Path(self.folder).name or "inputs"
        key = _fingerprint(spark, self.folder, schemas.LANDING) + "-" + code_version()
        root = spark.conf.get(STORE_ROOT_CONF, None) or f"{shared_dir(spark)}/stores"
        self.store = f"{root}/{name}-{key}"

    def read(self, table: str) -> DataFrame:
        return read_landing(self.spark, self.folder, table)

    def path(self, name: str) -> str:
        return f"{self.store}/{name}"

    def exists(self, name: str) -> bool:
        """True when ``name`` was completely written (Spark leaves a _SUCCESS marker)."""
        try:
            jvm = self.spark.sparkContext._jvm
            p = jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS")
            fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            return bool(fs.exists(p))
        except Exception:
            return os.path.exists(self.path(name).replace("file:", "") + "/_SUCCESS")

    def read_stored(self, name: str, schema) -> DataFrame:
        return read_parquet(self.spark, self.path(name), schema)

    def clock(self) -> dt.datetime:
        """Default clock of the job: the landing clock implied by the actuals."""
        row = self.read("load_readings").agg(F.max("ts").alias("m")).collect()[0]
        last = row["m"] or dt.datetime(1970, 1, 1)
        return last + CLOCK_AFTER_LAST_ACTUAL


def lit_ts(value) -> F.Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


# The same landing clock, as DuckDB SQL over the landing tables.
CLOCK_SQL = "(SELECT max(ts) + INTERVAL 75 MINUTE FROM load_readings)"
