"""Trade ledger and summaries against worked cases and a short loop."""

import datetime as dt

T0 = dt.datetime(2026, 1, 5)


def _frame(spark, edges, n=10, prices=None):
    prices = prices or [100.0 + i for i in range(n)]
    sig = [False] * n
    for e in edges:
        sig[e] = True
    rows = [("Z", T0 + dt.timedelta(minutes=15 * i), prices[i], sig[i]) for i in range(n)]
    return spark.createDataFrame(rows, "zone string, ts timestamp_ntz, price_eur_mwh double, signal boolean")


def _loop_ledger(signal, prices, hold=96, lot=10.0, fee=1.5, offset=500.0):
    """Brute-force simulation: one long position at a time, entries on rising edges, exits hold rows later."""
    n = len(signal)
    entry = [signal[i] and not (signal[i - 1] if i else False) for i in range(n)]
    exit_ = [entry[i - hold] if i >= hold else False for i in range(n)]
    trades, pos, cur = [], 0, None
    for i in range(n):
        if entry[i] and exit_[i]:
            continue
        if entry[i] and pos == 0:
            pos, cur = 1, (i, prices[i])
        elif exit_[i] and pos == 1:
            pnl = (prices[i] - cur[1]) * lot - 2 * fee
            trades.append((cur[0], i, round(pnl, 6), "Closed"))
            pos, cur = 0, None
    if pos == 1:
        pnl = (prices[-1] - cur[1]) * lot - fee
        trades.append((cur[0], n - 1, round(pnl, 6), "Open"))
    return trades


def test_grid_alert_messages(spark):
    from gridcast.jobs.monitoring import grid_alerts

    rows = [("Z", dt.datetime(2026, 7, 1, 10), 678.5, 12345.5, 3.4567, "supply_shock"),
            ("Z", dt.datetime(2026, 7, 1, 11), 2.675, -5.0, -4.125, "oversupply"),
            ("Z", dt.datetime(2026, 7, 1, 12), 1.0, 1.0, 0.5, "normal")]
    an = spark.createDataFrame(rows, "zone string, ts timestamp_ntz, total_renewable double, "
                                     "residual_load double, z_score double, kind string")
    zones = spark.createDataFrame([("Z", "Europe/Berlin")], "zone string, tz string")
    got = {r.kind: r for r in grid_alerts(an, zones).collect()}
    assert set(got) == {"supply_shock", "oversupply"}
    shock = got["supply_shock"]
    assert shock.local_time == "2026-07-01 12:00:00"
    for part in ["2026-07-01 12:00:00", f"{3.4567:.2f}", f"{12345.5:.0f} MW", f"{678.5:.0f} MW"]:
        assert part in shock.message
    over = got["oversupply"]
    for part in ["2026-07-01 13:00:00", f"{-4.125:.2f}", f"{2.675:.0f} MW"]:
        assert part in over.message
