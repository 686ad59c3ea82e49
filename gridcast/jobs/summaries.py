"""Summaries for people who read the market rather than model it, and a check of the table behind them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridcast.functions import timefns as tf
from gridcast.jobs import landing
from gridcast.jobs.common import Job
from gridcast.jobs.features import master_table

READ_BY_DASHBOARDS = ("price_eur_mwh", "total_renewable", "residual_load", "target_price_24h_ahead")


def present_columns(table: DataFrame, required: Sequence[str]) -> DataFrame:
    """Whether ``table`` has a column of exactly each required name; the rows don't matter."""
    rows = [(name, name in table.columns) for name in dict.fromkeys(required)]
    return table.sparkSession.createDataFrame(rows, "column_name string, is_present boolean")


def check_feature_columns(spark: SparkSession, sf_dir: str, required: Sequence[str] = READ_BY_DASHBOARDS) -> DataFrame:
    """Names the columns that readers of the stored feature table need, and tells which it has."""
    return present_columns(master_table(Job(spark, sf_dir)), required)


def summarise_days(prices: DataFrame, load: DataFrame, generation: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per zone and local day with known prices: their level and range, energy used, and what sun and wind earned."""
    wind = F.when(F.coalesce("wind_onshore", "wind_offshore").isNotNull(),
                  F.coalesce("wind_onshore", F.lit(0.0)) + F.coalesce("wind_offshore", F.lit(0.0)))
    slots = (prices.where("price_eur_mwh IS NOT NULL").join(zones.select("zone", "tz"), "zone")
             .join(load, ["zone", "ts"], "left")
             .join(generation.select("zone", "ts", "solar", wind.alias("wind")), ["zone", "ts"], "left")
             .withColumn("local_date", tf.to_local(F.col("ts"), F.col("tz")).cast("date")))

    def earned(mw: str):
        return F.sum(F.col("price_eur_mwh") * F.col(mw)) / F.nullif(F.sum(mw), F.lit(0.0))

    price = F.col("price_eur_mwh")
    return slots.groupBy("zone", "local_date").agg(
        F.count("*").alias("slots"), F.avg(price).alias("mean_price"), F.min(price).alias("min_price"),
        F.max(price).alias("max_price"), F.count_if(price < 0).alias("negative_slots"),
        (F.sum("load_mw") / 4).alias("load_mwh"), earned("solar").alias("solar_price"), earned("wind").alias("wind_price"))


def daily_market_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily summary of all landed prices, loads and generation."""
    return summarise_days(landing.land_day_ahead_prices(spark, sf_dir), landing.land_actual_load(spark, sf_dir),
                          landing.land_generation_mix(spark, sf_dir), Job(spark, sf_dir).read("market_zones"))


DAILY_SUMMARY_SQL = f"""
WITH prices AS ({landing.LANDED_PRICES_SQL}), loads AS ({landing.LANDED_LOAD_SQL}), mix AS ({landing.LANDED_GENERATION_SQL}),
slots AS (
  SELECT p.zone, CAST(timezone(z.tz, timezone('UTC', p.ts)) AS DATE) AS local_date, price_eur_mwh AS price, load_mw, solar,
         CASE WHEN wind_onshore IS NULL AND wind_offshore IS NULL THEN NULL
              ELSE coalesce(wind_onshore, 0) + coalesce(wind_offshore, 0) END AS wind
  FROM prices p JOIN market_zones z USING (zone) LEFT JOIN loads l USING (zone, ts) LEFT JOIN mix m USING (zone, ts)
  WHERE price_eur_mwh IS NOT NULL)
SELECT zone, local_date, count(*) AS slots, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (WHERE price < 0) AS negative_slots, sum(load_mw) / 4 AS load_mwh,
       sum(price * solar) / nullif(sum(solar), 0) AS solar_price, sum(price * wind) / nullif(sum(wind), 0) AS wind_price
FROM slots GROUP BY zone, local_date
"""
