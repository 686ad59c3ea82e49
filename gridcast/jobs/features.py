"""Feature jobs: the master feature table, its CSV export and the serving timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast import schemas
from gridcast.jobs.common import Job
from gridcast.jobs import landing as landing_sql
from gridcast.jobs.landing import landed
from gridcast.plans.features import heal_timeline, master_features
from gridcast.session import new_run_dir
from gridcast.sources import store


def master_table(job: Job) -> DataFrame:
    """The job store's master feature table, built (and stored) first if needed.

    Stored partitioned by zone and local month, replacing any earlier build.
    """
    name = "master_features"
    if job.lasting or not job.exists(name):
        m = master_features(
            landed(job, "day_ahead_prices"), landed(job, "generation_mix"), landed(job, "actual_load"),
            landed(job, "weather_data"), job.read("market_zones"))
        store.replace_table(m, job.path(name), ["zone", "month"])
    return job.read_stored(name, schemas.MASTER_FEATURES).select(*schemas.MASTER_COLUMNS)


def build_master_features(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Flagship job: land the four sources, build and store the master feature table."""
    return master_table(Job(spark, sf_dir, store_dir))


def export_features_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the master table as CSV (header row per file) and return the files read back."""
    job = Job(spark, sf_dir)
    out = new_run_dir(spark, "features-csv")
    store.export_csv(master_table(job), out)
    return store.read_csv(spark, out, schemas.MASTER_FEATURES)


def heal_serving_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gap-free serving timeline of the master table (for serving and charts, not training)."""
    return heal_timeline(master_table(Job(spark, sf_dir)))


# ---- DuckDB statements of the same results --------------------------------------------
def _easter_sql(y: str) -> str:
    """Gregorian Easter Sunday of year expression ``y`` (anonymous Gregorian computus)."""
    a, b, c = f"({y} % 19)", f"({y} // 100)", f"({y} % 100)"
    d, e = f"({b} // 4)", f"({b} % 4)"
    f = f"(({b} + 8) // 25)"
    g = f"(({b} - {f} + 1) // 3)"
    h = f"((19 * {a} + {b} - {d} - {g} + 15) % 30)"
    i, k = f"({c} // 4)", f"({c} % 4)"
    l_ = f"((32 + 2 * {e} + 2 * {i} - {h} - {k}) % 7)"
    m = f"(({a} + 11 * {h} + 22 * {l_}) // 451)"
    mon = f"(({h} + {l_} - 7 * {m} + 114) // 31)"
    day = f"((({h} + {l_} - 7 * {m} + 114) % 31) + 1)"
    return f"make_date(CAST({y} AS BIGINT), CAST({mon} AS BIGINT), CAST({day} AS BIGINT))"


_LD = "CAST(local_ts AS DATE)"
_HOLIDAY_SQL = (
    f"CAST((month({_LD}) * 100 + day({_LD}) IN (101, 501, 1003, 1225, 1226)) OR "
    f"(date_diff('day', {_easter_sql(f'year({_LD})')}, {_LD}) IN (-2, 1, 39, 50)) AS INTEGER)")


def _ffill(cols, limit):
    return ",\n  ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts ROWS BETWEEN {limit} "
        f"PRECEDING AND CURRENT ROW) AS {c}" for c in cols)


_FILL = [c for c in schemas.FEATURES if c not in ("solar_penetration_ratio", "solar_squared",
                                                   "is_peak_solar_window")]

MASTER_FEATURES_SQL = f"""
WITH prices AS ({landing_sql.LANDED_PRICES_SQL}),
gen AS ({landing_sql.LANDED_GENERATION_SQL}),
ld AS ({landing_sql.LANDED_LOAD_SQL}),
wx AS ({landing_sql.LANDED_WEATHER_SQL}),
pl AS (
  SELECT p.zone, p.ts, p.price_eur_mwh, timezone(z.tz, p.ts AT TIME ZONE 'UTC') AS local_ts
  FROM prices p LEFT JOIN market_zones z USING (zone)
),
pf AS (
  SELECT zone, ts, local_ts, price_eur_mwh,
    CAST(hour(local_ts) AS INTEGER) AS hour, CAST(minute(local_ts) AS INTEGER) AS minute,
    CAST(isodow(local_ts) - 1 AS INTEGER) AS day_of_week, CAST(month(local_ts) AS INTEGER) AS month,
    {_HOLIDAY_SQL} AS is_holiday,
    CAST(local_ts >= TIMESTAMP '2025-10-01 00:00:00' AS INTEGER) AS is_15min_era,
    lag(price_eur_mwh, 4) OVER w AS price_lag_1h,
    lag(price_eur_mwh, 96) OVER w AS price_lag_24h,
    lag(price_eur_mwh, 672) OVER w AS price_lag_168h,
    CASE WHEN count(price_eur_mwh) OVER v = 96 THEN stddev_samp(price_eur_mwh) OVER v END AS volatility_24h
  FROM pl
  WINDOW w AS (PARTITION BY zone ORDER BY ts),
         v AS (PARTITION BY zone ORDER BY ts ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)
),
grid AS (
  SELECT g.zone, g.ts, g.wind_onshore + g.wind_offshore + g.solar AS total_renewable,
    CASE WHEN l.load_mw = 0 THEN NULL ELSE (g.wind_onshore + g.wind_offshore + g.solar) / l.load_mw END
      AS renewable_penetration,
    l.load_mw - (g.wind_onshore + g.wind_offshore + g.solar) AS residual_load
  FROM gen g JOIN ld l ON g.zone = l.zone AND g.ts = l.ts
),
joined AS (
  SELECT pf.*, grid.total_renewable, grid.renewable_penetration, grid.residual_load,
         wx.temperature_2m, wx.wind_speed_10m, wx.solar_irradiance
  FROM pf LEFT JOIN grid ON pf.zone = grid.zone AND pf.ts = grid.ts
          LEFT JOIN wx ON pf.zone = wx.zone AND pf.ts = wx.ts
  WHERE pf.price_eur_mwh IS NOT NULL
),
filled AS (
  SELECT zone, ts, local_ts,
  {_ffill(_FILL, 32)}
  FROM joined
),
feats AS (
  SELECT *,
    CASE WHEN residual_load + total_renewable + 1.0 = 0 THEN NULL
         ELSE solar_irradiance / (residual_load + total_renewable + 1.0) END AS solar_penetration_ratio,
    solar_irradiance * solar_irradiance AS solar_squared,
    CAST(hour(local_ts) BETWEEN 11 AND 15 AS INTEGER) AS is_peak_solar_window,
    lead(price_eur_mwh, 96) OVER (PARTITION BY zone ORDER BY ts) AS target_price_24h_ahead
  FROM filled
)
SELECT {", ".join(schemas.MASTER_COLUMNS)} FROM feats
WHERE price_lag_1h IS NOT NULL AND price_lag_24h IS NOT NULL AND price_lag_168h IS NOT NULL
  AND volatility_24h IS NOT NULL AND temperature_2m IS NOT NULL AND wind_speed_10m IS NOT NULL
  AND solar_irradiance IS NOT NULL
"""

_OTHER = [c for c in schemas.MASTER_COLUMNS if c not in ("zone", "ts", "price_eur_mwh")]

HEALED_TIMELINE_SQL = f"""
WITH m AS ({MASTER_FEATURES_SQL}),
nx AS (SELECT *, lead(ts) OVER (PARTITION BY zone ORDER BY ts) AS next_ts FROM m),
g AS (
  SELECT *, unnest(generate_series(0, CASE WHEN next_ts IS NULL THEN 0
                   ELSE CAST(ceil(epoch(next_ts - ts) / 900) AS BIGINT) - 1 END)) AS k
  FROM nx
),
grid AS (
  SELECT zone, ts + to_seconds(k * 900) AS ts,
  {", ".join(f"CASE WHEN k = 0 THEN {c} END AS {c}" for c in schemas.MASTER_COLUMNS[2:])}
  FROM g
),
ip AS (
  SELECT *,
    last_value(CASE WHEN price_eur_mwh IS NOT NULL THEN ts END IGNORE NULLS) OVER a AS p_t,
    last_value(price_eur_mwh IGNORE NULLS) OVER a AS p_v,
    last_value(CASE WHEN price_eur_mwh IS NOT NULL THEN ts END IGNORE NULLS) OVER d AS n_t,
    last_value(price_eur_mwh IGNORE NULLS) OVER d AS n_v
  FROM grid
  WINDOW a AS (PARTITION BY zone ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         d AS (PARTITION BY zone ORDER BY ts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
priced AS (
  SELECT zone, ts,
    CASE WHEN price_eur_mwh IS NOT NULL THEN price_eur_mwh WHEN p_t IS NULL THEN NULL
         WHEN n_t IS NULL THEN p_v
         ELSE p_v + (n_v - p_v) * (CAST(epoch(ts - p_t) AS DOUBLE) / CAST(epoch(n_t - p_t) AS DOUBLE)) END
      AS price_eur_mwh,
    {", ".join(_OTHER)}
  FROM ip
)
SELECT zone, ts, price_eur_mwh,
  {_ffill(_OTHER, 8)}
FROM priced
"""
