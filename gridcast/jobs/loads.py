"""The data load in its prescribed order on one lasting store, with a ledger of what each run added."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridcast import schemas
from gridcast.jobs.common import Job
from gridcast.jobs.landing import TABLES, backfill_window, refresh_window, window_batch
from gridcast.plans.features import master_features
from gridcast.session import new_run_dir
from gridcast.sources import store, versions
from gridcast.sources.readers import read_parquet

HISTORY_DAYS = 730
DAY = dt.timedelta(days=1)
LEDGER = "load_runs"
LEDGER_SCHEMA = schemas.struct_of(
    ("load", schemas.I), ("run", schemas.I), ("stage", schemas.S), ("clock", schemas.T), ("table_name", schemas.S),
    ("rows_before", schemas.L), ("rows_added", schemas.L), ("rows_after", schemas.L),
)
VERSION_SCHEMA = "version int, clock timestamp_ntz, row_count bigint, rows_added bigint, rows_removed bigint, rows_changed bigint"


def _next_load(spark: SparkSession, root: str) -> int:
    return (read_parquet(spark, f"{root}/{LEDGER}", LEDGER_SCHEMA).agg(F.max("load")).first()[0] or 0) + 1


def load_runs(job: Job, root: str, as_of: dt.datetime, days: int, load: int) -> Iterator[tuple[str, dt.datetime]]:
    """Runs the load, and yields each run's stage and clock once its rows are stored and entered in the ledger.

    History comes first, then generation alone once more, both with the clock
    ``days`` days back, and then a refresh for each day up to the clock. Only
    keys that aren't stored yet are appended, so any run can be repeated.
    """
    spark, zones = job.spark, job.read("market_zones")
    rows = {name: store.read_stored(spark, f"{root}/{name}", schema).count() for name, schema in TABLES.items()}
    start = as_of - days * DAY
    runs = [("backfill", start), ("patch", start), *(("refresh", start + n * DAY) for n in range(1, days + 1))]
    for run, (stage, clock) in enumerate(runs, 1):
        window = refresh_window(zones, clock) if stage == "refresh" else backfill_window(zones, clock, HISTORY_DAYS)

        def append(name: str) -> int:
            batch = window_batch(job, name, window, clock)
            return store.append_new(spark, batch, f"{root}/{name}", TABLES[name]).count()

        names = ["generation_mix"] if stage == "patch" else list(TABLES)
        with ThreadPoolExecutor(len(names)) as pool:
            after = rows | dict(zip(names, pool.map(append, names), strict=True))
        entries = [(load, run, stage, clock, name, rows[name], after[name] - rows[name], after[name]) for name in TABLES]
        spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{LEDGER}")
        rows = after
        yield stage, clock


def load_store_day_by_day(spark: SparkSession, sf_dir: str, as_of=None, days: int = 7, store_dir: str | None = None) -> DataFrame:
    """Load history and then ``days`` daily refreshes into four stored tables, and tell what each run added.

    The tables and the ledger of runs lie under ``store_dir`` (default: a new
    folder); an existing store is continued. One row per run and table.
    """
    job = Job(spark, sf_dir)
    root = store_dir or new_run_dir(spark, "loads")
    load = _next_load(spark, root)
    for _ in load_runs(job, root, as_of or job.clock(), days, load):
        pass
    return read_parquet(spark, f"{root}/{LEDGER}", LEDGER_SCHEMA).where(F.col("load") == load).drop("load")


def publish_feature_versions(spark: SparkSession, sf_dir: str, as_of=None, days: int = 7, store_dir: str | None = None) -> DataFrame:
    """Publish the feature table as a whole new version after each day's load, and tell what changed since the one before.

    Versions lie under ``<store_dir>/master_versions``; see ``gridcast.sources.versions`` for reading and restoring them.
    """
    job = Job(spark, sf_dir)
    root = store_dir or new_run_dir(spark, "versions")
    path, zones, out = f"{root}/master_versions", job.read("market_zones"), []
    for stage, clock in load_runs(job, root, as_of or job.clock(), days, _next_load(spark, root)):
        if stage == "backfill":
            continue
        tables = (store.read_stored(spark, f"{root}/{name}", TABLES[name]) for name in ("day_ahead_prices", "generation_mix", "actual_load", "weather_data"))
        before = versions.read_version(spark, path, schemas.MASTER_FEATURES)
        version = versions.publish(master_features(*tables, zones), path, ["zone", "month"])
        after = versions.read_version(spark, path, schemas.MASTER_FEATURES, version)
        out.append((version, clock, *versions.changes(before, after, ["zone", "ts"]).first()))
    return spark.createDataFrame(out, VERSION_SCHEMA)
