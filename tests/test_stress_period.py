"""The rebuilt features of a past period without gaps."""

import datetime as dt
import json

from gridcast import schemas
from gridcast.plans.stress import stress_features

START, END = dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 4)


def test_period_without_gaps_keeps_every_slot_with_a_target(spark):
    hours = [START + dt.timedelta(hours=h) for h in range(-3, 75)]
    slots = [START + dt.timedelta(minutes=15 * i) for i in range(288)]
    readings = spark.createDataFrame([("Z", t, 50.0 + i, i) for i, t in enumerate(hours)], schemas.PRICE_READINGS)
    generation = spark.createDataFrame(
        [("Z", t, fuel, "Actual Aggregated", 0, 10.0, i) for i, t in enumerate(slots) for fuel in schemas.FUEL_NAMES],
        "zone string, ts timestamp_ntz, fuel string, measure string, ordinal int, mw double, arrival long")
    body = {"timezone": "UTC", "hourly": {"time": [f"{t:%Y-%m-%dT%H:%M}" for t in hours],
                                          "direct_radiation": [float(i) for i in range(len(hours))]}}
    archive = spark.createDataFrame([(1, "Z", END, json.dumps(body))],
                                    "doc_id long, zone string, fetched_at timestamp_ntz, body string")
    zones = spark.createDataFrame([("Z", "UTC")], "zone string, tz string")
    got = stress_features(readings, readings, generation, archive, zones, START, END).orderBy("ts").collect()
    assert [r.ts for r in got] == slots[:-96]
    assert got[0].price_eur_mwh == 53.0 and got[1].solar_irradiance == 3.25
