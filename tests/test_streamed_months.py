"""Streamed landing over month ends equals the landing of all readings at once."""

from datetime import datetime

import pytest

from gridcast.operators import timeseries as tsops
from gridcast.streaming.jobs import land_readings_batch

SCHEMA = "zone string, ts timestamp_ntz, value double, arrival long"


@pytest.mark.parametrize("later", [datetime(2025, 9, 1), datetime(2025, 10, 2)])
def test_gap_over_month_ends_is_filled(spark, tmp_path, later):
    first = [("Z", datetime(2025, 8, 31, 22), 1.0, 1), ("Z", datetime(2025, 8, 31, 23), 2.0, 2)]
    batches = [first, [("Z", later, 3.0, 3)], [("Z", later, 3.0, 3)]]
    apply = land_readings_batch(spark, str(tmp_path), "price")
    for epoch, rows in enumerate(batches):
        apply(spark.createDataFrame(rows, SCHEMA), epoch)
    everything = spark.createDataFrame(batches[0] + batches[1], SCHEMA).selectExpr("zone", "ts", "value AS price")
    want = tsops.resample_ffill(everything, ["price"]).select("zone", "ts", "price")
    got = spark.read.parquet(f"{tmp_path}/landed").select("zone", "ts", "price")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
