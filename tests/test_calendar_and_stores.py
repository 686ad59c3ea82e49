"""Calendar expressions, daylight-saving days, store laws and the CSV round trip."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.functions import timefns as tf
from gridcast.jobs.landing import upsert_prices
from gridcast.session import new_run_dir
from gridcast.sources import landing, store


def test_holidays_and_easter(spark):
    days = ["2025-04-18", "2025-04-21", "2025-05-29", "2025-06-09", "2025-10-03", "2025-12-26",
            "2026-04-03", "2026-04-06", "2025-04-20", "2025-10-31", "2025-11-01"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(
        "d", tf.is_holiday(F.to_date("d")).alias("h"))
    got = {r.d: r.h for r in df.collect()}
    assert [got[d] for d in days] == [1, 1, 1, 1, 1, 1, 1, 1, 0, 0, 0]


def test_local_days_have_92_96_and_100_slots(spark):
    rows = [(dt.datetime(2026, 3, 28, 12) + dt.timedelta(minutes=15 * i),) for i in range(4 * 24 * 220)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz").withColumn("tz", F.lit("Europe/Berlin"))
    days = df.groupBy(F.to_date(tf.to_local("ts", "tz")).alias("d")).count()
    got = {str(r.d): r["count"] for r in days.collect()}
    assert got["2026-03-29"] == 92 and got["2026-10-25"] == 100 and got["2026-06-01"] == 96


def test_repeated_autumn_hour_keeps_first_arrival(spark):
    # On 2026-10-25 local 02:00 occurs twice; on UTC keys the two readings stay apart.
    rows = [("Z", dt.datetime(2026, 10, 25, 0, 0), 50.0, 1), ("Z", dt.datetime(2026, 10, 25, 0, 0), 60.0, 2),
            ("Z", dt.datetime(2026, 10, 25, 1, 0), 70.0, 3)]
    df = spark.createDataFrame(rows, "zone string, ts timestamp_ntz, value double, arrival long")
    got = landing.land_prices(df).orderBy("ts").collect()
    assert [r.price_eur_mwh for r in got] == [50.0] * 4 + [70.0]


def _readings(spark, rows):
    return spark.createDataFrame(rows, "zone string, ts timestamp_ntz, value double, arrival long")


def test_upsert_laws(spark):
    t = [dt.datetime(2026, 1, 1) + dt.timedelta(minutes=15 * i) for i in range(6)]
    b1 = [("Z", t[0], 1.0, 1), ("Z", t[1], 2.0, 2), ("Z", t[2], float("nan"), 3)]
    b2 = [("Z", t[1], 20.0, 4), ("Z", t[3], None, 5), ("Y", t[4], 4.0, 6)]
    once, twice, union = (new_run_dir(spark, "law") + "/p" for _ in range(3))
    upsert_prices(spark, _readings(spark, b1), once)
    a = sorted(upsert_prices(spark, _readings(spark, b2), once).collect())
    upsert_prices(spark, _readings(spark, b1), twice)
    upsert_prices(spark, _readings(spark, b2), twice)
    b = sorted(upsert_prices(spark, _readings(spark, b2), twice).collect())
    c = sorted(upsert_prices(spark, _readings(spark, b1 + b2), union).collect())
    assert a == b == c
    assert [(r.zone, r.price_eur_mwh) for r in a] == [("Y", 4.0), ("Z", 1.0), ("Z", 20.0)]


def test_upsert_of_empty_batch_changes_nothing(spark):
    path = new_run_dir(spark, "empty") + "/p"
    t0 = dt.datetime(2026, 1, 1)
    before = sorted(upsert_prices(spark, _readings(spark, [("Z", t0, 1.0, 1)]), path).collect())
    after = sorted(upsert_prices(spark, _readings(spark, []), path).collect())
    assert before == after


def test_csv_round_trip_keeps_values(spark):
    rows = [("Z", dt.datetime(2026, 1, 1, 0, 15), 0.1 + 0.2, None, 1e-17, -3.5e12)]
    df = spark.createDataFrame(rows, "zone string, ts timestamp_ntz, a double, b double, c double, d double")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "x")
    store.export_csv(df.repartition(3), out)
    back = store.read_csv(spark, out, df.schema).collect()
    assert back == df.collect()


def test_weather_rows_that_do_not_match_their_range_are_quarantined(spark):
    ok = ("Z", 0, 7200, 3600, [1.0, 2.0], [3.0, float("nan")], [0.0, None], 1, dt.datetime(2026, 1, 1))
    short = ("Z", 0, 10800, 3600, [1.0, 2.0], [3.0, 4.0], [0.0, 1.0], 2, dt.datetime(2026, 1, 2))
    df = spark.createDataFrame([ok, short], schemas.WEATHER_PACKED)
    assert landing.quarantined_weather(df).count() == 1
    got = sorted(landing.land_weather_packed(df).collect())
    assert [(r.ts, r.temperature_2m, r.wind_speed_10m, r.solar_irradiance) for r in got] == [
        (dt.datetime(1970, 1, 1, 0), 1.0, 3.0, 0.0), (dt.datetime(1970, 1, 1, 1), 2.0, None, None)]


def test_archive_json_skips_bad_bodies_and_converts_local_time(spark):
    # Archive answers made up for the test: one good, one cut off, one without the radiation array.
    good = ('{"timezone": "Europe/Berlin", "hourly": {"time": ["2026-10-25T02:00", "2026-10-25T03:00", '
            '"2026-03-29T02:00"], "direct_radiation": [1.5, null]}}')
    rows = [(1, "Z", dt.datetime(2026, 11, 1), good), (2, "Z", dt.datetime(2026, 11, 1), good[:40]),
            (3, "Z", dt.datetime(2026, 11, 1), '{"timezone": "UTC", "hourly": {"time": []}}')]
    df = spark.createDataFrame(rows, schemas.WEATHER_ARCHIVE)
    got = sorted((r.ts, r.solar_irradiance) for r in landing.land_weather_archive(df).collect())
    assert got == [(dt.datetime(2026, 10, 25, 0, 0), 1.5), (dt.datetime(2026, 10, 25, 2, 0), None)]
