"""Small frame operators on rows built here."""

import datetime as dt

from gridcast.operators import frames
from gridcast.schemas import D, S, T, struct_of

T0 = dt.datetime(2026, 5, 1)


def test_conform_columns_renames_and_fills(spark):
    df = spark.createDataFrame([("Z", T0, 5.0, 7.0)], "zone string, ts timestamp_ntz, Solar double, extra double")
    out = frames.conform_columns(df, {"Solar": "solar"}, {"solar": None, "wind_onshore": 0})
    assert out.columns == ["zone", "ts", "solar", "wind_onshore"]
    assert out.first().asDict() == {"zone": "Z", "ts": T0, "solar": 5.0, "wind_onshore": 0.0}


def test_time_slice_and_edge_rows(spark):
    rows = [("Z", T0 + dt.timedelta(minutes=15 * i), float(i)) for i in range(10)] + [("Y", T0, 0.0)]
    df = spark.createDataFrame(rows, "zone string, ts timestamp_ntz, v double")
    assert frames.time_slice(df, T0 + dt.timedelta(minutes=30), None).count() == 8
    assert frames.time_slice(df, None, T0).count() == 2
    newest = frames.edge_rows(df, 3)
    assert sorted(r.v for r in newest.where("zone = 'Z'").collect()) == [7.0, 8.0, 9.0]
    assert frames.edge_rows(df, 2, newest=False).where("zone = 'Z'").count() == 2


def test_clean_numbers_and_contract(spark):
    df = spark.createDataFrame([("Z", T0, float("nan"), 1.234)], "zone string, ts timestamp_ntz, a double, b double")
    got = frames.clean_numbers(df, scale=1).first()
    assert got.a is None and got.b == 1.2
    report = frames.check_contract(df.drop("b"), struct_of(("zone", S), ("ts", T), ("a", D), ("b", D)))
    got = {r.column_name: (r.missing, r.absent_values) for r in report.collect()}
    assert got == {"b": (True, None)}
