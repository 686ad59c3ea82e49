"""Session helpers: the shared folder for job outputs and a configured session."""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import SparkSession

# Recommended settings for the jobs; a cluster deployment adds its own
# (executor sizes, spark.checkpoint.dir on shared storage, ...).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def build_session(master: str | None = None, app: str = "gridcast", **conf) -> SparkSession:
    """A session with the recommended settings (used by the command line)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Falls back to the session's warehouse folder when no checkpoint folder is
    configured; both are cluster-wide locations, never a machine-local temp dir.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            opt = spark.sparkContext._jsc.sc().getCheckpointDir()
            d = opt.get() if opt.isDefined() else None
        except Exception:
            d = None
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_gridcast"
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_utc(spark: SparkSession) -> None:
    """Session settings the jobs rely on.

    All stored times are UTC wall-clock values, so the session zone is UTC.
    Joins on (zone, ts) may reuse a partitioning by zone alone: inputs are
    repartitioned by zone once and every later join and window by zone runs
    without another exchange.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def ship_by_value(fn) -> None:
    """Pickle the module defining ``fn`` by value, so Python workers need not import it."""
    from pyspark import cloudpickle

    mod = sys.modules.get(getattr(fn, "__module__", "") or "")
    if mod is not None and mod.__name__ not in ("__main__", "builtins") and not mod.__name__.startswith("pyspark"):
        cloudpickle.register_pickle_by_value(mod)
