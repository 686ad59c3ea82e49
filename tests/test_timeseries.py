"""Time-series operators against small brute-force versions (rows built here, with odd rows)."""

import datetime as dt
import math

import pandas as pd

from gridcast.operators import timeseries as tsops

T0 = dt.datetime(2026, 3, 1)


def _ts(i, minutes=15):
    return T0 + dt.timedelta(minutes=minutes * i)


def test_resample_ffill_carries_whole_rows(spark):
    rows = [("A", _ts(0, 60), 1.0), ("A", _ts(1, 60), None), ("A", _ts(2, 60), 3.0), ("B", _ts(0), 5.0)]
    df = spark.createDataFrame(rows, "zone string, ts timestamp_ntz, v double")
    got = sorted((r.zone, r.ts, r.v) for r in tsops.resample_ffill(df, ["v"]).collect())
    want = [("A", _ts(i), 1.0 if i < 4 else (None if i < 8 else 3.0)) for i in range(9)] + [("B", _ts(0), 5.0)]
    assert got == sorted(want)


def test_ffill_limit_counts_rows_per_column(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    df = spark.createDataFrame([("A", _ts(i), v) for i, v in enumerate(vals)], "zone string, ts timestamp_ntz, v double")
    got = [r.v for r in tsops.ffill_limit(df, ["v"], 1).orderBy("ts").collect()]
    assert got == [None, 1.0, 1.0, None, 4.0, 4.0]


def test_interpolate_time_matches_pandas(spark):
    vals = [None, 1.0, None, None, 4.0, None, None, 10.0, None]
    minutes = [0, 15, 30, 60, 90, 105, 120, 180, 195]
    rows = [("A", T0 + dt.timedelta(minutes=m), v) for m, v in zip(minutes, vals)]
    df = spark.createDataFrame(rows, "zone string, ts timestamp_ntz, v double")
    got = [r.v for r in tsops.interpolate_time(df, "v").orderBy("ts").collect()]
    s = pd.Series(vals, index=pd.DatetimeIndex([r[1] for r in rows]), dtype="float64")
    want = s.interpolate(method="time", limit_direction="forward").tolist()
    for g, w in zip(got, want):
        assert (g is None and math.isnan(w)) or abs(g - w) < 1e-9


def test_fill_gaps_adds_empty_slots(spark):
    rows = [("A", _ts(0), 1.0), ("A", _ts(3), 2.0), ("A", _ts(4), None), ("B", _ts(1), 9.0)]
    df = spark.createDataFrame(rows, "zone string, ts timestamp_ntz, v double")
    got = sorted((r.zone, r.ts, r.v) for r in tsops.fill_gaps(df).collect())
    assert got == sorted([("A", _ts(0), 1.0), ("A", _ts(1), None), ("A", _ts(2), None), ("A", _ts(3), 2.0),
                          ("A", _ts(4), None), ("B", _ts(1), 9.0)])


def test_keep_first_picks_lowest_order_with_copies(spark):
    rows = [("A", _ts(0), 1.0, 5), ("A", _ts(0), 2.0, 3), ("A", _ts(0), 2.0, 3), ("A", _ts(1), None, 1)]
    df = spark.createDataFrame(rows, "zone string, ts timestamp_ntz, v double, arrival long")
    got = sorted((r.ts, r.v) for r in tsops.keep_first(df, ["zone", "ts"], ["arrival"], ["v"]).collect())
    assert got == [(_ts(0), 2.0), (_ts(1), None)]


def test_rolling_zscore_is_null_for_flat_or_short_windows(spark):
    rows = [("A", _ts(i), 7.0) for i in range(100)]
    df = spark.createDataFrame(rows, "zone string, ts timestamp_ntz, v double")
    got = df.select(tsops.rolling_zscore("v", 96).alias("z")).collect()
    assert all(r.z is None for r in got)


def test_running_mean_equals_frame_mean(spark):
    vals = [float(i % 7) for i in range(30)]
    vals[12] = None
    df = spark.createDataFrame([("A", _ts(i), v) for i, v in enumerate(vals)], "zone string, ts timestamp_ntz, v double")
    got = [r.m for r in tsops.with_running_mean(df, "v", 5, "m").orderBy("ts").collect()]
    s = pd.Series(vals, dtype="float64").rolling(5).mean().tolist()
    for g, w in zip(got, s):
        assert (g is None and math.isnan(w)) or abs(g - w) < 1e-9
