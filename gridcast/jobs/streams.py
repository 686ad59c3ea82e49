"""Streaming jobs over a folder of landing tables.

Each job reads its payload table as a file stream (micro-batches of at most
``max_files_per_trigger`` files), applies every micro-batch to stored tables
with a checkpoint, and returns the stored result.  Tables and checkpoint lie
under ``root``: a later run with the same root goes on where the last one
stopped.  Without it the run takes a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs.common import Job
from gridcast.jobs.features import master_table
from gridcast.jobs.forecasting import model_all
from gridcast.sources.outbox import TRADE_ALERT_SCHEMA
from gridcast.streaming import jobs as streams


def _source(job: Job, table: str) -> str:
    """The landing table as a file-stream source: a file stream watches a folder, so the table's
    file (or folder) is named through a glob that matches only it."""
    return f"{job.folder}/{table}[.]parquet"


def stream_land_prices(spark: SparkSession, sf_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Land day-ahead price readings as they arrive; equals the batch landing once all are read."""
    job = Job(spark, sf_dir)
    return streams.stream_land(spark, _source(job, "price_readings"), "prices",
                               root=root, max_files_per_trigger=max_files_per_trigger)


def stream_land_actual_load(spark: SparkSession, sf_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Land actual-load readings as they arrive."""
    job = Job(spark, sf_dir)
    return streams.stream_land(spark, _source(job, "load_readings"), "load",
                               root=root, max_files_per_trigger=max_files_per_trigger)


def stream_land_generation_mix(spark: SparkSession, sf_dir: str, root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Land generation readings as they arrive into the wide generation-mix table."""
    job = Job(spark, sf_dir)
    return streams.stream_land(spark, _source(job, "generation_readings"), "generation",
                               root=root, max_files_per_trigger=max_files_per_trigger)


def stream_land_weather(spark: SparkSession, sf_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Unpack weather fetches as they arrive, keeping the first fetch per (zone, ts)."""
    job = Job(spark, sf_dir)
    return streams.stream_land_weather(spark, _source(job, "weather_packed"),
                                       root=root, max_files_per_trigger=max_files_per_trigger)


def stream_upsert_prices(spark: SparkSession, sf_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply arriving price readings to the stored prices as upserts."""
    job = Job(spark, sf_dir)
    return streams.stream_upsert_prices(spark, _source(job, "price_readings"),
                                        root=root, max_files_per_trigger=max_files_per_trigger)


def stream_hourly_snapshot(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Latest known price, renewables and load per zone and UTC hour, from the streamed feature rows."""
    job = Job(spark, sf_dir)
    master_table(job)
    return streams.stream_hourly_snapshot(spark, job.path("master_features"), root=root)


def stream_trade_alerts(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Score streamed feature rows with the saved forecaster; store a trade alert per strong buy."""
    job = Job(spark, sf_dir)
    master_table(job)
    cols = ["zone", "ts", "delivery_block", "entry_price", "predicted_exit", "spread_value"]
    if model_all(job) is None:
        return spark.createDataFrame([], TRADE_ALERT_SCHEMA).select(*cols)
    out = streams.stream_trade_alerts(spark, job.path("master_features"), job.path("models/price_forecaster"),
                                      job.read("market_zones"), root=root)
    return out.select(*cols)


def stream_grid_anomalies(spark: SparkSession, sf_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Score grid slots as generation and load readings stream in; late readings (2 hours) are dropped."""
    from gridcast.streaming.anomalies import stream_grid_anomalies as run

    job = Job(spark, sf_dir)
    return run(spark, _source(job, "generation_readings"), _source(job, "load_readings"),
               root=root, max_files_per_trigger=max_files_per_trigger)


def _on_time_sql(table: str, delay_hours: int = 2) -> str:
    return f"""
  SELECT r.* FROM {table} r JOIN (
    SELECT arrival, max(m) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw
    FROM (SELECT arrival, max(ts) AS m FROM {table} GROUP BY arrival)
  ) a USING (arrival)
  WHERE a.hw IS NULL OR r.ts >= a.hw - INTERVAL {delay_hours} HOUR"""


def _streamed_anomalies_sql() -> str:
    from gridcast.jobs import landing as landing_sql
    from gridcast.jobs.monitoring import GRID_ANOMALIES_SQL_TEMPLATE

    load = landing_sql._landed_readings_sql("load_on_time", "load_mw", None)
    gen = landing_sql._generation_sql(None, "generation_on_time")
    body = GRID_ANOMALIES_SQL_TEMPLATE.format(gen=gen, load=load)
    return (f"WITH load_on_time AS ({_on_time_sql('load_readings')}),\n"
            f"generation_on_time AS ({_on_time_sql('generation_readings')}),\n" + body.strip()[len("WITH"):])


STREAMED_ANOMALIES_SQL = _streamed_anomalies_sql()


def _hourly_snapshot_sql() -> str:
    from gridcast.jobs.features import MASTER_FEATURES_SQL

    return f"""
WITH m AS ({MASTER_FEATURES_SQL}),
p AS (
  SELECT zone, date_trunc('hour', ts) AS hour_start, ts, price_eur_mwh, total_renewable,
         total_renewable + residual_load AS load_mw,
         row_number() OVER (PARTITION BY zone, date_trunc('hour', ts) ORDER BY ts DESC) AS rn
  FROM m WHERE price_eur_mwh IS NOT NULL
)
SELECT zone, hour_start, ts, price_eur_mwh, total_renewable, load_mw FROM p WHERE rn = 1
"""


HOURLY_SNAPSHOT_SQL = _hourly_snapshot_sql()
