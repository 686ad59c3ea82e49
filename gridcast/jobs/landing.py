"""Landing jobs: raw readings -> stored 15-minute tables, upserts, catch-up and backfills.

Each ``*_SQL`` constant states, in DuckDB SQL over the landing tables, what
the job of the same purpose returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridcast import schemas
from gridcast.jobs.common import CLOCK_SQL, Job, lit_ts
from gridcast.sources import landing, store
from gridcast.sources.readers import nan_to_null

TABLES = {
    "day_ahead_prices": schemas.DAY_AHEAD_PRICES,
    "actual_load": schemas.ACTUAL_LOAD,
    "generation_mix": schemas.GENERATION_MIX,
    "weather_data": schemas.WEATHER_DATA,
}


def landed(job: Job, name: str, as_of=None) -> DataFrame:
    """The stored landing table ``name`` of the job store; a lasting store gets the new readings first."""
    path_name = name if as_of is None or job.lasting else f"{name}-asof-{str(as_of).replace(' ', 'T').replace(':', '')}"
    if job.lasting or not job.exists(path_name):
        if name == "day_ahead_prices":
            batch = landing.land_prices(job.read("price_readings"), as_of)
        elif name == "actual_load":
            batch = landing.land_load(job.read("load_readings"), as_of)
        elif name == "generation_mix":
            batch = landing.land_generation(job.read("generation_readings"), as_of)
        elif name == "weather_data":
            batch = landing.land_weather_packed(job.read("weather_packed"))
        else:
            raise ValueError(name)
        store.append_new(job.spark, batch, job.path(path_name), TABLES[name])
    return store.read_stored(job.spark, job.path(path_name), TABLES[name])


def land_day_ahead_prices(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Land all price readings into the stored day-ahead price table and return it."""
    return landed(Job(spark, sf_dir, store_dir), "day_ahead_prices")


def land_actual_load(spark: SparkSession, sf_dir: str, as_of=None, store_dir: str | None = None) -> DataFrame:
    """Land load readings before ``as_of`` (default: no cut) into the stored load table."""
    return landed(Job(spark, sf_dir, store_dir), "actual_load", as_of)


def land_generation_mix(spark: SparkSession, sf_dir: str, as_of=None,
                        store_dir: str | None = None) -> DataFrame:
    """Land long generation readings into the stored wide generation-mix table."""
    return landed(Job(spark, sf_dir, store_dir), "generation_mix", as_of)


def land_weather_packed(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Unpack valid weather fetches into the stored weather table (first fetch wins)."""
    return landed(Job(spark, sf_dir, store_dir), "weather_data")


def weather_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed weather fetches set aside because their arrays do not match their range."""
    return landing.quarantined_weather(Job(spark, sf_dir).read("weather_packed"))


def land_weather_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archived hourly weather JSON as direct radiation per zone and UTC hour."""
    return landing.land_weather_archive(Job(spark, sf_dir).read("weather_archive"))


# ---- upserts -----------------------------------------------------------------
def price_upsert_batch(readings: DataFrame) -> DataFrame:
    """Readings -> one row per (zone, ts): NULL/NaN dropped, the highest arrival wins."""
    r = nan_to_null(readings, ["value"]).where(F.col("value").isNotNull())
    return (r.groupBy("zone", "ts").agg(F.max_by("value", "arrival").alias("price_eur_mwh")))


def upsert_prices(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Insert or replace stored prices from a batch of readings; incoming values win."""
    return store.upsert(spark, price_upsert_batch(readings), path, schemas.DAY_AHEAD_PRICES)


def upsert_day_ahead_prices(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Upsert every price reading into the stored price table at ``table`` (default: a new one)."""
    from gridcast.session import new_run_dir

    job = Job(spark, sf_dir)
    return upsert_prices(spark, job.read("price_readings"), table or new_run_dir(spark, "upsert") + "/prices")


def catch_up_batch(readings: DataFrame, stored: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """Readings from each zone's high-water mark minus 15 minutes up to ``as_of``.

    The mark is the newest stored ts, or ``as_of`` minus 24 hours for a zone
    with nothing stored.  The per-zone marks are one row per zone.
    """
    marks = (zones.select("zone")
             .join(stored.groupBy("zone").agg(F.max("ts").alias("newest")), "zone", "left")
             .select("zone", F.coalesce("newest", lit_ts(as_of) - F.expr("INTERVAL 24 HOURS"))
                     .alias("mark")))
    return (readings.join(marks, "zone")
            .where((F.col("ts") >= F.col("mark") - F.expr("INTERVAL 15 MINUTES"))
                   & (F.col("ts") < lit_ts(as_of)))
            .drop("mark"))


def before_yesterday(readings: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """Readings before the local midnight that starts each zone's yesterday."""
    from gridcast.functions import timefns as tf

    yesterday = F.date_sub(F.to_date(tf.to_local(lit_ts(as_of), F.col("tz"))), 1).cast("timestamp_ntz")
    starts = zones.select("zone", tf.to_utc(yesterday, F.col("tz")).alias("_start"))
    return readings.join(starts, "zone").where(F.col("ts") < F.col("_start")).drop("_start")


def price_catch_up(spark: SparkSession, sf_dir: str, as_of=None, table: str | None = None) -> DataFrame:
    """Catch the stored price table at ``table`` up to the clock and return it.

    Without a table, a new one starts with the history before yesterday.
    """
    from gridcast.session import new_run_dir

    job = Job(spark, sf_dir)
    as_of = as_of or job.clock()
    readings, zones = job.read("price_readings"), job.read("market_zones")
    path = table
    if not path:
        path = new_run_dir(spark, "catch-up") + "/prices"
        upsert_prices(spark, before_yesterday(readings, zones, as_of), path)
    stored = store.read_stored(spark, path, schemas.DAY_AHEAD_PRICES)
    return upsert_prices(spark, catch_up_batch(readings, stored, zones, as_of), path)


# ---- backfills ----------------------------------------------------------------
def backfill_window(zones: DataFrame, as_of, days: int) -> DataFrame:
    """Per zone: [local midnight ``days`` days before the next local midnight, next local midnight) in UTC."""
    from gridcast.functions import timefns as tf

    local_now = tf.to_local(lit_ts(as_of), F.col("tz"))
    end_local = F.date_add(F.to_date(local_now), 1).cast("timestamp_ntz")
    start_local = F.date_sub(F.to_date(local_now), days - 1).cast("timestamp_ntz")
    return zones.select("zone", tf.to_utc(start_local, F.col("tz")).alias("w_start"),
                        tf.to_utc(end_local, F.col("tz")).alias("w_end"))


def _in_window(readings: DataFrame, win: DataFrame, as_of=None) -> DataFrame:
    cond = (F.col("ts") >= F.col("w_start")) & (F.col("ts") < F.col("w_end"))
    if as_of is not None:
        cond = cond & (F.col("ts") < lit_ts(as_of))
    return readings.join(win, "zone").where(cond).drop("w_start", "w_end")


def refresh_window(zones: DataFrame, as_of) -> DataFrame:
    """Per zone: from the local midnight that starts yesterday to the one that ends tomorrow, in UTC."""
    from gridcast.functions import timefns as tf

    local_day = F.to_date(tf.to_local(lit_ts(as_of), F.col("tz")))
    return zones.select(
        "zone",
        tf.to_utc(F.date_sub(local_day, 1).cast("timestamp_ntz"), F.col("tz")).alias("w_start"),
        tf.to_utc(F.date_add(local_day, 2).cast("timestamp_ntz"), F.col("tz")).alias("w_end"))


def window_batch(job: Job, name: str, win: DataFrame, as_of) -> DataFrame:
    """Rows for the stored table ``name`` from the readings in each zone's window; load and generation end at the clock."""
    if name == "day_ahead_prices":
        return landing.land_prices(_in_window(job.read("price_readings"), win))
    if name == "actual_load":
        return landing.land_load(_in_window(job.read("load_readings"), win, as_of))
    if name == "generation_mix":
        return landing.land_generation(_in_window(job.read("generation_readings"), win, as_of))
    return _in_window(landing.land_weather_packed(job.read("weather_packed")), win)


def generation_backfill(spark: SparkSession, sf_dir: str, as_of=None, days: int = 730,
                        table: str | None = None) -> DataFrame:
    """Fill the generation mix at ``table`` (default: a new one) over ``days`` days ending at the next local midnight."""
    from gridcast.session import new_run_dir

    job = Job(spark, sf_dir)
    as_of = as_of or job.clock()
    win = backfill_window(job.read("market_zones"), as_of, days)
    batch = landing.land_generation(_in_window(job.read("generation_readings"), win, as_of))
    path = table or new_run_dir(spark, "backfill") + "/generation_mix"
    return store.append_new(spark, batch, path, schemas.GENERATION_MIX)


def history_backfill(spark: SparkSession, sf_dir: str, as_of=None, days: int = 730,
                     store_dir: str | None = None) -> DataFrame:
    """Load ``days`` days of prices, load, generation and weather into four stored tables.

    The tables lie under ``store_dir`` (default: a new folder) and keep what they
    hold.  Returns the row count of each stored table after the load.
    """
    from gridcast.session import new_run_dir

    job = Job(spark, sf_dir)
    as_of = as_of or job.clock()
    win = backfill_window(job.read("market_zones"), as_of, days)
    root = store_dir or new_run_dir(spark, "history")
    out = []
    for name in TABLES:
        batch = window_batch(job, name, win, as_of)
        stored = store.append_new(spark, batch, f"{root}/{name}", TABLES[name])
        out.append(stored.groupBy().count().select(F.lit(name).alias("table_name"),
                                                    F.col("count").alias("row_count")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def daily_refresh(spark: SparkSession, sf_dir: str, as_of=None, store_dir: str | None = None) -> DataFrame:
    """Daily job: re-land yesterday to two days ahead into the stores, then rebuild features.

    The refresh appends the new keys of the three-day window to the four tables
    under ``store_dir`` (default: a new folder) and rebuilds the feature table
    from them.  A table that is not there yet first gets the history before it.
    """
    from gridcast.plans.features import master_features
    from gridcast.session import new_run_dir

    job = Job(spark, sf_dir)
    as_of = as_of or job.clock()
    zones = job.read("market_zones")
    win = refresh_window(zones, as_of)
    before = win.select("zone", F.lit("1970-01-01").cast("timestamp_ntz").alias("w_start"),
                        F.col("w_start").alias("w_end"))
    root = store_dir or new_run_dir(spark, "daily")
    stored = {}
    for name in TABLES:
        if not store.exists(spark, f"{root}/{name}"):
            store.append_new(spark, window_batch(job, name, before, as_of), f"{root}/{name}", TABLES[name])
        stored[name] = store.append_new(spark, window_batch(job, name, win, as_of), f"{root}/{name}", TABLES[name])
    master = master_features(stored["day_ahead_prices"], stored["generation_mix"], stored["actual_load"],
                             stored["weather_data"], zones)
    store.replace_table(master, f"{root}/master_features", ["zone", "month"])
    return store.read_parquet(spark, f"{root}/master_features", schemas.MASTER_FEATURES).select(
        *schemas.MASTER_COLUMNS)


# ---- DuckDB statements of the same results --------------------------------------------
def _resample_sql(kept: str, values: list[str]) -> str:
    v = ", ".join(values)
    return f"""
, nx AS (
  SELECT zone, ts, {v},
         min(ts) OVER (PARTITION BY zone) AS first_ts,
         lead(ts) OVER (PARTITION BY zone ORDER BY ts) AS next_ts
  FROM {kept}
), bounds AS (
  SELECT zone, first_ts, {v},
         CAST(ceil(epoch(ts - first_ts) / 900) AS BIGINT) AS lo,
         CAST(CASE WHEN next_ts IS NULL THEN floor(epoch(ts - first_ts) / 900)
                   ELSE ceil(epoch(next_ts - first_ts) / 900) - 1 END AS BIGINT) AS hi
  FROM nx
)
SELECT zone, first_ts + to_seconds(k * 900) AS ts, {v}
FROM (SELECT *, unnest(generate_series(lo, hi)) AS k FROM bounds WHERE lo <= hi)
"""


def _landed_readings_sql(table: str, value_col: str, cut: str | None) -> str:
    where = f"WHERE ts < {cut}" if cut else ""
    return f"""
WITH r AS (
  SELECT zone, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, arrival
  FROM {table} {where}
), kept AS (
  SELECT zone, ts, value AS {value_col} FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, ts ORDER BY arrival) AS rn FROM r) WHERE rn = 1
)""" + _resample_sql("kept", [value_col])


LANDED_PRICES_SQL = _landed_readings_sql("price_readings", "price_eur_mwh", None)
LANDED_LOAD_SQL = _landed_readings_sql("load_readings", "load_mw", None)


def _generation_sql(cut: str | None, source: str = "generation_readings") -> str:
    where = f"WHERE ts < {cut}" if cut else ""
    picks = ",\n  ".join(
        f"max(CASE WHEN fuel = '{n}' AND rn = 1 THEN mw END) AS {c}"
        for n, c in zip(schemas.FUEL_NAMES, schemas.FUEL_COLUMNS))
    return f"""
WITH r AS (
  SELECT zone, ts, fuel, CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw,
         row_number() OVER (PARTITION BY zone, ts, fuel ORDER BY arrival, ordinal) AS rn
  FROM {source} {where}
), periods AS (
  SELECT zone, ts,
  {picks}
  FROM r GROUP BY zone, ts
)""" + _resample_sql("periods", schemas.FUEL_COLUMNS)


LANDED_GENERATION_SQL = _generation_sql(None)

LANDED_WEATHER_SQL = """
WITH valid AS (
  SELECT * FROM weather_packed
  WHERE interval_s > 0 AND end_s > start_s AND (end_s - start_s) % interval_s = 0
    AND len(temperature_2m) = (end_s - start_s) // interval_s
    AND len(wind_speed_10m) = (end_s - start_s) // interval_s
    AND len(shortwave_radiation) = (end_s - start_s) // interval_s
), el AS (
  SELECT zone, fetched_at, fetch_id, start_s, interval_s,
         unnest(range(len(temperature_2m))) AS i, temperature_2m AS t, wind_speed_10m AS w,
         shortwave_radiation AS s
  FROM valid
), rows_ AS (
  SELECT zone, CAST(to_timestamp(start_s + i * interval_s) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts,
         fetched_at, fetch_id,
         CASE WHEN isnan(t[i + 1]) THEN NULL ELSE t[i + 1] END AS temperature_2m,
         CASE WHEN isnan(w[i + 1]) THEN NULL ELSE w[i + 1] END AS wind_speed_10m,
         CASE WHEN isnan(s[i + 1]) THEN NULL ELSE s[i + 1] END AS solar_irradiance
  FROM el
)
SELECT zone, ts, temperature_2m, wind_speed_10m, solar_irradiance FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, ts ORDER BY fetched_at, fetch_id) AS rn FROM rows_)
WHERE rn = 1
"""

UPSERTED_PRICES_SQL = """
SELECT zone, ts, value AS price_eur_mwh FROM (
  SELECT zone, ts, value, row_number() OVER (PARTITION BY zone, ts ORDER BY arrival DESC) AS rn
  FROM price_readings WHERE value IS NOT NULL AND NOT isnan(value))
WHERE rn = 1
"""

CAUGHT_UP_PRICES_SQL = f"""
WITH clock AS (SELECT {CLOCK_SQL} AS as_of),
valid AS (
  SELECT p.zone, p.ts, p.value, p.arrival, clock.as_of,
         CAST(timezone('UTC', timezone(z.tz, CAST(CAST(timezone(z.tz, clock.as_of AT TIME ZONE 'UTC') AS DATE)
           - INTERVAL 1 DAY AS TIMESTAMP))) AS TIMESTAMP) AS yesterday
  FROM price_readings p JOIN market_zones z USING (zone), clock
  WHERE p.value IS NOT NULL AND NOT isnan(p.value)
), marks AS (
  SELECT zone, coalesce(max(ts) FILTER (WHERE ts < yesterday), any_value(as_of) - INTERVAL 24 HOUR) AS mark
  FROM valid GROUP BY zone
), used AS (
  SELECT v.*, v.ts >= m.mark - INTERVAL 15 MINUTE AND v.ts < v.as_of AS in_batch
  FROM valid v JOIN marks m USING (zone)
)
SELECT zone, ts, value AS price_eur_mwh FROM (
  SELECT zone, ts, value, row_number() OVER (PARTITION BY zone, ts ORDER BY arrival DESC) AS rn
  FROM used WHERE in_batch OR ts < yesterday)
WHERE rn = 1
"""


def _backfill_generation_sql(days: int = 730) -> str:
    window = f"""
  SELECT r.* FROM generation_readings r JOIN (
    SELECT zone,
      CAST(timezone('UTC', timezone(tz, local_end - INTERVAL {days} DAY)) AS TIMESTAMP) AS w_start,
      CAST(timezone('UTC', timezone(tz, local_end)) AS TIMESTAMP) AS w_end
    FROM (SELECT zone, tz,
            CAST(CAST(timezone(tz, {CLOCK_SQL} AT TIME ZONE 'UTC') AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
              AS local_end
          FROM market_zones)
  ) w USING (zone)
  WHERE r.ts >= w.w_start AND r.ts < w.w_end AND r.ts < {CLOCK_SQL}"""
    return f"WITH in_window AS ({window}),\n" + _generation_sql(None, "in_window").strip()[len("WITH"):]


BACKFILLED_GENERATION_SQL = _backfill_generation_sql()

ARCHIVE_RADIATION_SQL = """
WITH ok AS (
  SELECT doc_id, zone, fetched_at, json_extract_string(body, '$.timezone') AS tz,
         CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.hourly.direct_radiation') AS DOUBLE[]) AS r
  FROM weather_archive
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.hourly.time') = 'ARRAY' AND json_type(body, '$.hourly.direct_radiation') = 'ARRAY'
    AND json_extract_string(body, '$.timezone') IS NOT NULL
), el AS (
  SELECT doc_id, zone, fetched_at, tz, t, r, unnest(range(least(len(t), len(r)))) AS pos FROM ok
), loc AS (
  SELECT *, strptime(t[pos + 1], '%Y-%m-%dT%H:%M') AS local_ts FROM el
), utc AS (
  SELECT *, CAST(timezone('UTC', timezone(tz, local_ts)) AS TIMESTAMP) AS u FROM loc
), rows_ AS (
  -- a repeated autumn time maps to its earlier instant
  SELECT doc_id, zone, fetched_at, pos,
    CASE WHEN timezone(tz, (u - INTERVAL 1 HOUR) AT TIME ZONE 'UTC') = local_ts THEN u - INTERVAL 1 HOUR
         ELSE u END AS ts,
    CASE WHEN isnan(r[pos + 1]) THEN NULL ELSE r[pos + 1] END AS solar_irradiance
  FROM utc
)
SELECT zone, ts, solar_irradiance FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, ts ORDER BY fetched_at, doc_id, pos) AS rn FROM rows_
  WHERE ts IS NOT NULL)
WHERE rn = 1
"""

QUARANTINED_WEATHER_SQL = """
SELECT * FROM weather_packed
WHERE NOT coalesce(interval_s > 0 AND end_s > start_s AND (end_s - start_s) % interval_s = 0
    AND len(temperature_2m) = (end_s - start_s) // interval_s
    AND len(wind_speed_10m) = (end_s - start_s) // interval_s
    AND len(shortwave_radiation) = (end_s - start_s) // interval_s, false)
"""
