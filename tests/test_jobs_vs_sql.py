"""Jobs with an exact SQL statement: the Spark result equals the DuckDB result.

Runs on the smallest tables and on the odd tables (nulls, repeated rows and keys).
"""

import pytest

from conftest import data_dir, duck, rows_equal
from gridcast.jobs import features, landing, monitoring, quality, streams

CASES = [
    ("land_day_ahead_prices", landing.land_day_ahead_prices, landing.LANDED_PRICES_SQL),
    ("land_actual_load", landing.land_actual_load, landing.LANDED_LOAD_SQL),
    ("land_generation_mix", landing.land_generation_mix, landing.LANDED_GENERATION_SQL),
    ("land_weather_packed", landing.land_weather_packed, landing.LANDED_WEATHER_SQL),
    ("weather_quarantine", landing.weather_quarantine, landing.QUARANTINED_WEATHER_SQL),
    ("upsert_day_ahead_prices", landing.upsert_day_ahead_prices, landing.UPSERTED_PRICES_SQL),
    ("price_catch_up", landing.price_catch_up, landing.CAUGHT_UP_PRICES_SQL),
    ("generation_backfill", landing.generation_backfill, landing.BACKFILLED_GENERATION_SQL),
    ("land_weather_archive", landing.land_weather_archive, landing.ARCHIVE_RADIATION_SQL),
    ("grid_anomaly_scan", monitoring.grid_anomaly_scan, monitoring.GRID_ANOMALIES_SQL),
    ("grid_latest_status", monitoring.grid_latest_status, monitoring.LATEST_STATUS_SQL),
    ("grid_alert_outbox", monitoring.grid_alert_outbox, monitoring.GRID_ALERTS_SQL),
    ("build_master_features", features.build_master_features, features.MASTER_FEATURES_SQL),
    ("export_features_csv", features.export_features_csv, features.MASTER_FEATURES_SQL),
    ("heal_serving_timeline", features.heal_serving_timeline, features.HEALED_TIMELINE_SQL),
    ("check_cadence", quality.check_cadence, quality.CADENCE_BREAKS_SQL),
    ("check_target_alignment", quality.check_target_alignment, quality.TARGET_MISALIGNMENT_SQL),
    ("check_freshness", quality.check_freshness, quality.FRESHNESS_SQL),
    ("landed_row_counts", quality.landed_row_counts, quality.ROW_COUNTS_SQL),
    ("latest_grid_snapshot", quality.latest_grid_snapshot, quality.LATEST_SNAPSHOT_SQL),
    ("price_ledger_today", quality.price_ledger_today, quality.PRICE_LEDGER_SQL),
    ("parse_news_labels", quality.parse_news_labels, quality.PARSED_LABELS_SQL),
    ("validate_forecast_requests", quality.validate_forecast_requests, quality.VALIDATED_REQUESTS_SQL),
    ("null_profile", quality.null_profile, quality.NULL_PROFILE_SQL),
    ("stream_land_prices", streams.stream_land_prices, landing.LANDED_PRICES_SQL),
    ("stream_land_actual_load", streams.stream_land_actual_load, landing.LANDED_LOAD_SQL),
    ("stream_land_generation_mix", streams.stream_land_generation_mix, landing.LANDED_GENERATION_SQL),
    ("stream_land_weather", streams.stream_land_weather, landing.LANDED_WEATHER_SQL),
    ("stream_upsert_prices", streams.stream_upsert_prices, landing.UPSERTED_PRICES_SQL),
    ("stream_hourly_snapshot", streams.stream_hourly_snapshot, streams.HOURLY_SNAPSHOT_SQL),
    ("stream_grid_anomalies", streams.stream_grid_anomalies, streams.STREAMED_ANOMALIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    got = job(spark, d).collect()
    want = duck(d).execute(sql).fetchall()
    ok, msg = rows_equal(got, want)
    assert ok, msg


def test_landing_twice_changes_nothing(spark):
    d = data_dir("sf0.001")
    first = sorted(landing.land_day_ahead_prices(spark, d).collect())
    again = sorted(landing.land_day_ahead_prices(spark, d).collect())
    assert first == again
