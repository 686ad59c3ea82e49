"""The master feature table and the serving timeline derived from it.

``master_features`` is the flagship plan: one row per zone and 15-minute
price slot with calendar, price-history, grid and weather features and the
price 24 hours (96 rows) ahead as the training target.

Shuffle layout: every input is repartitioned by ``zone`` once; the joins on
(zone, ts) and every window partitioned by zone then reuse that hash
partitioning, so the whole plan runs with one exchange per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridcast import schemas
from gridcast.functions import timefns as tf
from gridcast.operators import grid as gridops
from gridcast.operators import timeseries as tsops

ERA_START = "2025-10-01 00:00:00"  # local start of 15-minute day-ahead delivery periods
PEAK_SOLAR_HOURS = (11, 15)  # local 11:00 through 15:45
FILL_LIMIT = 32
HORIZON = 96  # rows ahead of the target: 24 hours of 15-minute slots
LAGS = {"price_lag_1h": 4, "price_lag_24h": 96, "price_lag_168h": 672}
VOL_WINDOW = 96


def with_local_time(df: DataFrame, zones: DataFrame, out: str = "local_ts") -> DataFrame:
    """Attach each row's local wall-clock time from its zone's IANA time zone.

    ``zones`` has one row per zone; the planner broadcasts it when its size
    statistics are under the broadcast threshold and shuffles otherwise.
    """
    return (df.join(zones.select("zone", "tz"), "zone", "left")
            .withColumn(out, tf.to_local("ts", "tz")))


def price_features(prices: DataFrame, zones: DataFrame, era_start: str = ERA_START) -> DataFrame:
    """Calendar, regime and price-history features on the landed price table."""
    p = with_local_time(prices, zones).repartition("zone")
    loc = F.col("local_ts")
    w_cols = {k: tsops.lag_rows("price_eur_mwh", n) for k, n in LAGS.items()}
    w_cols["volatility_24h"] = tsops.rolling_full(F.stddev_samp, "price_eur_mwh", VOL_WINDOW)
    return p.select(
        "zone", "ts", "local_ts", "price_eur_mwh",
        *[c.alias(k) for k, c in tf.calendar_columns(loc).items()],
        tf.is_holiday(F.to_date(loc)).alias("is_holiday"),
        tf.regime_flags(loc, era_start, PEAK_SOLAR_HOURS)["is_15min_era"].alias("is_15min_era"),
        *[c.alias(k) for k, c in w_cols.items()],
    )


def master_features(prices: DataFrame, generation: DataFrame, load: DataFrame, weather: DataFrame,
                    zones: DataFrame, era_start: str = ERA_START,
                    peak_hours: tuple[int, int] = PEAK_SOLAR_HOURS,
                    fill_limit: int = FILL_LIMIT) -> DataFrame:
    """Build the master feature table from the landed tables.

    Per zone in ts order (offsets count rows): price features on the price
    table; generation inner-joined with load gives the grid features; both
    and the weather are left-joined onto prices; rows without a price are
    dropped; every column is forward-filled over at most ``fill_limit`` rows;
    the solar features and the 96-row-ahead target follow; rows lacking a
    lag, the volatility or any weather value are dropped.
    """
    pf = price_features(prices, zones, era_start)
    grid = gridops.renewable_features(
        generation.repartition("zone").join(load.repartition("zone"), ["zone", "ts"], "inner"))
    grid = grid.select("zone", "ts", "total_renewable", "renewable_penetration", "residual_load")
    wx = weather.repartition("zone").select("zone", "ts", "temperature_2m", "wind_speed_10m",
                                            "solar_irradiance")
    joined = (pf.join(grid, ["zone", "ts"], "left").join(wx, ["zone", "ts"], "left")
              .where(F.col("price_eur_mwh").isNotNull()))
    fill_cols = [c for c in schemas.FEATURES if c not in ("solar_penetration_ratio", "solar_squared",
                                                          "is_peak_solar_window")]
    filled = tsops.ffill_limit(joined, fill_cols, fill_limit)
    load = F.col("residual_load") + F.col("total_renewable")
    feats = filled.withColumns({
        **gridops.solar_features(F.col("solar_irradiance"), load),
        "is_peak_solar_window": tf.regime_flags(F.col("local_ts"), era_start, peak_hours)["is_peak_solar_window"],
        schemas.TARGET: tsops.lead_rows("price_eur_mwh", HORIZON),
    })
    required = [*LAGS, "volatility_24h", "temperature_2m", "wind_speed_10m", "solar_irradiance"]
    return feats.dropna(subset=required).select(*schemas.MASTER_COLUMNS)


def heal_timeline(master: DataFrame, fill_limit: int = 8) -> DataFrame:
    """Gap-free serving timeline: regular grid, time-interpolated price, short forward fills.

    It looks ahead in time (interpolation uses the next known price), so it is
    for serving and charts only, never for training.
    """
    grid = tsops.fill_gaps(master.select(*schemas.MASTER_COLUMNS))
    healed = tsops.interpolate_time(grid, "price_eur_mwh")
    others = [c for c in schemas.MASTER_COLUMNS if c not in ("zone", "ts", "price_eur_mwh")]
    return tsops.ffill_limit(healed, others, fill_limit).select(*schemas.MASTER_COLUMNS)
