"""Filled gaps and planted shocks on the grid."""

import datetime as dt

from gridcast.operators import grid

START = dt.datetime(2025, 3, 1)
SCHEMA = "zone string, ts timestamp_ntz, wind_onshore double, wind_offshore double, solar double, load_mw double"


def _slots(load):
    """Made-up slots of one zone without offshore wind; solar power is first reported in slot 40."""
    return [("Z", START + dt.timedelta(minutes=15 * i), 10.0, None, 5.0 if i == 40 else None, x) for i, x in enumerate(load)]


def test_gaps(spark):
    load = [100.0] * 50 + [None] * 40
    out = grid.fill_grid(spark.createDataFrame(_slots(load), SCHEMA)).orderBy("ts").collect()
    assert {r.wind_offshore for r in out} == {0.0}
    assert [r.solar for r in out] == [0.0] * 40 + [5.0] * 33 + [None] * 17
    assert [r.load_mw for r in out] == [100.0] * 82 + [None] * 8


def test_shock_and_oversupply_are_flagged(spark):
    load = [1000.0 + i % 4 for i in range(400)]
    load[200], load[350] = 2000.0, 100.0
    out = grid.score_slots(spark.createDataFrame([(*s[:4], 5.0, s[5]) for s in _slots(load)], SCHEMA)).orderBy("ts").collect()
    assert {i: r.kind for i, r in enumerate(out) if r.kind != grid.NORMAL} == {200: grid.SHOCK, 350: grid.OVERSUPPLY}
    assert all((r.z_score is None) == (i < 95) for i, r in enumerate(out))
