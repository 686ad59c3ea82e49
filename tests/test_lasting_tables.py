"""Stored tables that outlive a run: second runs add only what is new, and read only the months they touch."""

import datetime as dt

import pytest

from gridcast import schemas
from gridcast.jobs import landing
from gridcast.jobs.monitoring import grid_alerts
from gridcast.session import new_run_dir
from gridcast.sources import outbox, store
from gridcast.streaming.anomalies import prior_newest
from gridcast.streaming.jobs import HourlySnapshotStream

T0 = dt.datetime(2026, 1, 31, 22)
HOUR = dt.timedelta(hours=1)


def _readings(spark, folder, rows):
    spark.createDataFrame(rows, schemas.PRICE_READINGS).write.mode("append").parquet(f"{folder}/price_readings.parquet")


def test_second_landing_adds_the_new_readings(spark):
    folder, kept = new_run_dir(spark, "inputs"), new_run_dir(spark, "kept")
    _readings(spark, folder, [("Z", T0, 1.0, 1), ("Z", T0 + HOUR, 2.0, 2)])
    assert landing.land_day_ahead_prices(spark, folder, kept).count() == 5
    assert landing.land_day_ahead_prices(spark, folder, kept).count() == 5
    _readings(spark, folder, [("Z", T0 + 3 * HOUR, 3.0, 3)])
    rows = landing.land_day_ahead_prices(spark, folder, kept).orderBy("ts").collect()
    assert [r.price_eur_mwh for r in rows] == [1.0] * 4 + [2.0] * 8 + [3.0]


def test_appending_reads_only_the_months_of_the_batch(spark):
    path = new_run_dir(spark, "months")
    rows = [("Z", dt.datetime(2026, m, 1), float(m)) for m in range(1, 7)]
    store.append_new(spark, spark.createDataFrame(rows, schemas.DAY_AHEAD_PRICES), path, schemas.DAY_AHEAD_PRICES)
    batch = store._with_part(spark.createDataFrame([("Z", dt.datetime(2026, 3, 1), 9.0), ("Z", dt.datetime(2026, 3, 2), 9.0)],
                                                   schemas.DAY_AHEAD_PRICES))
    new = store.new_rows(spark, batch, path, schemas.DAY_AHEAD_PRICES, ["zone", "ts"])
    plan = new._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(ts_month" in plan and "2026-03" in plan
    assert [r.ts.day for r in new.collect()] == [2]


def test_outbox_never_repeats_a_key(spark):
    path = new_run_dir(spark, "outbox")
    zones = spark.createDataFrame([("Z", "Europe/Berlin")], "zone string, tz string")
    slots = spark.createDataFrame([("Z", T0, 10.0, 20.0, 3.5, "supply_shock"), ("Z", T0 + HOUR, 1.0, 2.0, 0.1, "normal")],
                                  "zone string, ts timestamp_ntz, total_renewable double, residual_load double, "
                                  "z_score double, kind string")
    for _ in range(2):
        out = outbox.append_alerts(spark, grid_alerts(slots, zones), path, outbox.GRID_ALERT_SCHEMA, ["zone", "ts", "kind"])
    assert [(r.ts, r.kind) for r in out.collect()] == [(T0, "supply_shock")]


@pytest.mark.parametrize("stop_at", ["emitting", "writing the open hours"])
def test_hourly_snapshot_survives_a_stop(spark, monkeypatch, stop_at):
    def batch(*hours):
        return spark.createDataFrame([("Z", T0 + h * HOUR, float(h), 1.0, 2.0) for h in hours],
                                     "zone string, ts timestamp_ntz, price_eur_mwh double, total_renewable double, "
                                     "residual_load double")

    state = HourlySnapshotStream(spark, new_run_dir(spark, "hourly"))
    state.apply(batch(0.0, 0.25), 0)
    emit = HourlySnapshotStream._emit

    def stopped(self, hours):
        if stop_at != "emitting":
            emit(self, hours)
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(HourlySnapshotStream, "_emit", stopped)
        with pytest.raises(InterruptedError):
            state.apply(batch(0.5, 1.0), 1)
    state.apply(batch(0.5, 1.0), 1)
    state.apply(batch(1.5), 2)
    assert [r.price_eur_mwh for r in state.complete_hours().collect()] == [0.5]
    assert [r.price_eur_mwh for r in state.open_hours().collect()] == [1.5]


def test_newest_of_lower_arrivals_spans_ranges(spark):
    rows = [(a, T0 + h * HOUR) for a, h in [(5, 3), (7, 1), (250_000, 2), (450_000, 9), (450_001, 4)]]
    got = prior_newest(spark.createDataFrame(rows, "arrival long, ts timestamp_ntz"), T0).orderBy("arrival").collect()
    assert [(r.hw - T0) // HOUR for r in got] == [0, 3, 3, 3, 9]
