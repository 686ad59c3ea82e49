"""Stress-period rebuild: features for one past month straight from raw inputs.

Unlike the master table, generation here *sums* every measure of a fuel, and
the solar features come from solar generation and the archived hourly
radiation (interpolated to 15 minutes), as the historical stress test does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from gridcast import schemas
from gridcast.functions import timefns as tf
from gridcast.operators import grid
from gridcast.operators import timeseries as tsops
from gridcast.plans.features import ERA_START, FILL_LIMIT, HORIZON, PEAK_SOLAR_HOURS, with_local_time
from gridcast.sources import landing
from gridcast.sources.readers import nan_to_null

MARGIN = dt.timedelta(days=7)
STRESS_FEATURES = ["price_eur_mwh", "load_mw", *schemas.FUEL_COLUMNS, "solar_irradiance",
                   "total_renewable", "solar_penetration_ratio", "solar_squared", "is_peak_solar_window"]


def default_month(price_readings: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """The first full calendar month (UTC) of the price history."""
    first = price_readings.agg(F.min("ts").alias("m")).collect()[0]["m"]
    start = dt.datetime(first.year, first.month, 1)
    if first > start:
        start = dt.datetime(first.year + (first.month == 12), first.month % 12 + 1, 1)
    end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, end


def summed_generation(readings: DataFrame) -> DataFrame:
    """Six fuel columns summing every measure and payload column of a fuel per (zone, ts).

    A repeated delivery of the same payload column counts once (first arrival).
    """
    one = tsops.keep_first(nan_to_null(readings, ["mw"]), keys=["zone", "ts", "fuel", "measure", "ordinal"],
                           order=["arrival"], values=["mw"])
    return landing.generation_by_fuel_sum(one.withColumn("arrival", F.lit(0)))


def stress_features(price_readings: DataFrame, load_readings: DataFrame, generation_readings: DataFrame,
                    weather_archive: DataFrame, zones: DataFrame, start, end) -> DataFrame:
    """Feature rows of [start, end): price, load, summed fuels, interpolated radiation and targets.

    Readings up to ``MARGIN`` around the period are landed with it, so that its
    first and last slots are filled from the readings beyond its ends.
    """
    def window(df: DataFrame, margin: dt.timedelta = dt.timedelta(0)) -> DataFrame:
        return df.where((F.col("ts") >= F.lit(start - margin).cast("timestamp_ntz"))
                        & (F.col("ts") < F.lit(end + margin).cast("timestamp_ntz")))

    prices = window(landing.land_prices(window(price_readings, MARGIN)))
    load = window(landing.land_load(window(load_readings, MARGIN)))
    gen = summed_generation(window(generation_readings))
    rad = window(landing.land_weather_archive(weather_archive), MARGIN)
    rad = window(tsops.interpolate_time(tsops.fill_gaps(rad), "solar_irradiance"))
    pl = prices.join(load, ["zone", "ts"], "full")
    df = pl.join(gen, ["zone", "ts"], "inner").join(rad, ["zone", "ts"], "inner").repartition("zone")
    cols = ["price_eur_mwh", "load_mw", *schemas.FUEL_COLUMNS, "solar_irradiance"]
    df = tsops.ffill_limit(df, cols, FILL_LIMIT).where(F.col("price_eur_mwh").isNotNull())
    df = with_local_time(df, zones)
    df = df.withColumns({
        "total_renewable": F.col("solar") + F.col("wind_onshore") + F.col("wind_offshore"),
        **grid.solar_features(F.col("solar"), F.col("load_mw")),
        "is_peak_solar_window": tf.regime_flags(F.col("local_ts"), ERA_START, PEAK_SOLAR_HOURS)[
            "is_peak_solar_window"],
        schemas.TARGET: tsops.lead_rows("price_eur_mwh", HORIZON),
    })
    return df.select("zone", "ts", *STRESS_FEATURES, schemas.TARGET).dropna()
