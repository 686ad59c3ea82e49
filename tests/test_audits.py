"""The audits against SQL, and weather forecast errors on a few steps made up for the test."""

import datetime as dt

import pytest
from conftest import data_dir, duck, rows_equal
from pyspark.sql import functions as F

from gridcast.jobs import audits

CASES = [
    (audits.price_event_episodes, audits.PRICE_EPISODES_SQL),
    (audits.delivery_revision_audit, audits.REVISED_DELIVERIES_SQL),
    (audits.news_impact_study, audits.NEWS_IMPACT_SQL),
    (audits.missing_delivery_windows, audits.MISSING_DELIVERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_audit_equals_sql(spark, folder, job, sql):
    d = data_dir(folder)
    same, difference = rows_equal(job(spark, d).collect(), duck(d).execute(sql).fetchall(), 6)
    assert same, difference


def test_last_forecast_meets_last_observation(spark):
    noon = dt.datetime(2025, 11, 1, 12)
    hours = [(-30, 1, 9.0), (-6, 2, 3.0), (-6, 3, 4.0), (0, 4, 8.0), (5, 5, 6.0), (5, 5, 6.0)]
    steps = [("A", noon, noon + dt.timedelta(hours=h), fetch, t, None, 1.0 if h else None) for h, fetch, t in hours]
    steps.append(("A", noon + dt.timedelta(hours=1), noon, 6, 5.0, 5.0, 5.0))
    table = spark.createDataFrame(
        steps, "zone string, ts timestamp_ntz, fetched_at timestamp_ntz, fetch_id bigint, temperature_2m double, wind_speed_10m double, solar_irradiance double")
    found = {row["variable"]: row[2:] for row in audits.forecast_errors(table).collect()}
    assert found == {"temperature_2m": (1, -2.0, 2.0, 2.0), "solar_irradiance": (1, 0.0, 0.0, 0.0)}


def test_weather_errors_keep_their_order(spark):
    rows = audits.weather_forecast_error(spark, data_dir("sf0.001")).collect()
    assert rows and all(r.pairs > 0 and abs(r.bias) <= r.mae + 1e-9 and r.mae <= r.rmse + 1e-9 for r in rows)


def test_zones_of_a_source_are_spread_over_tasks(spark):
    start = dt.datetime(2025, 11, 1)
    zones = spark.range(40).select(F.concat(F.lit("Z"), "id").alias("zone"), F.lit("Europe/Berlin").alias("tz"))
    ends = spark.createDataFrame([(start,), (start + dt.timedelta(days=1),)], "ts timestamp_ntz")
    readings = zones.crossJoin(ends).select(F.lit("load").alias("source"), "zone", "ts", F.lit(True).alias("known"))
    tasks = audits.expected_periods(readings, zones).groupBy(F.spark_partition_id()).count().collect()
    assert sum(task["count"] for task in tasks) == 40 * 97
    assert max(task["count"] for task in tasks) < 20 * 97
