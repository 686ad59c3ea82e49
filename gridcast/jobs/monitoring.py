"""Grid monitoring jobs: anomaly scan, latest status and the alert outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridcast.functions import text
from gridcast.jobs.common import Job
from gridcast.jobs import landing as landing_sql
from gridcast.jobs.landing import landed
from gridcast.operators import grid
from gridcast.plans.features import with_local_time
from gridcast.sources import outbox


def scan(job: Job) -> DataFrame:
    return grid.grid_anomalies(landed(job, "generation_mix"), landed(job, "actual_load"))


def grid_anomaly_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every joined grid slot with its residual-load z-score and kind."""
    return scan(Job(spark, sf_dir))


def grid_latest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Only each zone's newest joined grid slot, judged as the live monitor does."""
    return grid.latest_status(scan(Job(spark, sf_dir)))


def grid_alerts(anomalies: DataFrame, zones: DataFrame) -> DataFrame:
    """One alert message per shock or oversupply slot, keyed by (zone, ts, kind)."""
    a = with_local_time(anomalies.where(F.col("kind") != grid.NORMAL), zones)
    return a.select("zone", "ts", "kind", F.date_format("local_ts", "yyyy-MM-dd HH:mm:ss").alias("local_time"),
                    "z_score", text.grid_alert_message().alias("message"))


def grid_alert_outbox(spark: SparkSession, sf_dir: str, outbox_dir: str | None = None) -> DataFrame:
    """Append new grid alerts to the outbox table (never a key twice) and return the outbox.

    It lies at ``outbox_dir``, by default in the job store.
    """
    job = Job(spark, sf_dir)
    path = outbox_dir or job.path("grid_outbox")
    return outbox.append_alerts(spark, grid_alerts(scan(job), job.read("market_zones")), path,
                                outbox.GRID_ALERT_SCHEMA, ["zone", "ts", "kind"])


# A fuel that the zone has not reported yet is 0; other gaps take the latest value of 32 rows.
_FILLED_FUELS_SQL = ",\n         ".join(
    f"CASE WHEN count({c}) OVER past = 0 THEN 0 ELSE last_value({c} IGNORE NULLS) OVER near END AS {c}"
    for c in grid.RENEWABLES)

GRID_ANOMALIES_SQL_TEMPLATE = """
WITH gen AS ({gen}), ld AS ({load}),
slots AS (
  SELECT g.zone, g.ts, g.wind_onshore, g.wind_offshore, g.solar, l.load_mw
  FROM gen g JOIN ld l ON g.zone = l.zone AND g.ts = l.ts
), filled AS (
  SELECT zone, ts, {fills},
         last_value(load_mw IGNORE NULLS) OVER near AS load_mw
  FROM slots
  WINDOW near AS (PARTITION BY zone ORDER BY ts ROWS BETWEEN 32 PRECEDING AND CURRENT ROW),
         past AS (PARTITION BY zone ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), j AS (
  SELECT zone, ts, wind_onshore + wind_offshore + solar AS total_renewable,
         load_mw - (wind_onshore + wind_offshore + solar) AS residual_load
  FROM filled
), w AS (
  SELECT *,
    avg(residual_load) OVER f AS m, stddev_samp(residual_load) OVER f AS sd,
    count(residual_load) OVER f AS n
  FROM j WINDOW f AS (PARTITION BY zone ORDER BY ts ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)
), z AS (
  SELECT zone, ts, total_renewable, residual_load,
         CASE WHEN n = 96 AND sd > 0 THEN (residual_load - m) / sd END AS z_score
  FROM w
)
SELECT zone, ts, total_renewable, residual_load, z_score,
       CASE WHEN z_score > 3 THEN 'supply_shock' WHEN z_score < -3 THEN 'oversupply' ELSE 'normal' END AS kind
FROM z
""".replace("{fills}", _FILLED_FUELS_SQL)

GRID_ANOMALIES_SQL = GRID_ANOMALIES_SQL_TEMPLATE.format(
    gen=landing_sql.LANDED_GENERATION_SQL, load=landing_sql.LANDED_LOAD_SQL)

LATEST_STATUS_SQL = f"""
SELECT zone, ts, total_renewable, residual_load, z_score, kind FROM (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY ts DESC) AS rn FROM ({GRID_ANOMALIES_SQL}))
WHERE rn = 1
"""

GRID_ALERTS_SQL = f"""
WITH a AS (
  SELECT s.*, strftime(timezone(z.tz, s.ts AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S') AS local_time
  FROM ({GRID_ANOMALIES_SQL}) s JOIN market_zones z USING (zone)
  WHERE s.kind <> 'normal'
)
SELECT zone, ts, kind, local_time, z_score,
  CASE WHEN kind = 'supply_shock'
       THEN 'SUPPLY SHOCK at ' || local_time || ': residual load z-score ' || printf('%.2f', z_score)
            || ', residual load ' || printf('%.0f', residual_load) || ' MW, renewables '
            || printf('%.0f', total_renewable) || ' MW'
       ELSE 'OVERSUPPLY at ' || local_time || ': residual load z-score ' || printf('%.2f', z_score)
            || ', renewables ' || printf('%.0f', total_renewable) || ' MW' END AS message
FROM a
"""
