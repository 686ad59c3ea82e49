"""Reports against SQL, and news windows on labels made up for the test."""

import datetime as dt

import pytest
from conftest import data_dir, duck, rows_equal
from pyspark.sql import functions as F

from gridcast.jobs import reports

CASES = [
    (reports.monthly_generation_report, reports.MONTHLY_GENERATION_SQL),
    (reports.feature_drift_report, reports.FEATURE_DRIFT_SQL),
    (reports.build_news_features, reports.NEWS_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_equals_sql(spark, folder, job, sql):
    d = data_dir(folder)
    same, difference = rows_equal(job(spark, d).collect(), duck(d).execute(sql).fetchall(), 6)
    assert same, difference


def test_more_readings_are_grouped_by_more_tasks(spark):
    # Made up for the test: each reading came twice, the second time with another value and the fuel in capitals.
    start = dt.datetime(2026, 1, 5)
    readings = spark.createDataFrame(
        [("A", start + dt.timedelta(minutes=15 * (n % 1000)), "SOLAR" if n >= 1000 else "solar", "Actual Aggregated", float(n), n) for n in range(2000)],
        "zone string, ts timestamp_ntz, fuel string, measure string, mw double, arrival bigint")
    first = reports.first_readings(readings, per_task=100)
    sizes = [r["count"] for r in first.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 200
    assert {r.mw for r in first.collect()} == set(range(1000))


def test_news_counts_for_a_day(spark):
    noon, hour = dt.datetime(2026, 1, 5, 12), dt.timedelta(hours=1)
    rows = spark.createDataFrame([("A", noon + h * hour) for h in (-1, 0, 23, 24)] + [("B", noon)], "zone string, ts timestamp_ntz")
    labels = [("A", noon, "UP", 2), ("A", noon, "DOWN", 5), ("A", noon + hour / 2, "UP", 1), ("C", noon, "UP", 3)]
    found = reports.news_features(rows, spark.createDataFrame(labels, "zone string, requested_at timestamp_ntz, impact_direction string, severity_score int"))
    assert sorted(tuple(r)[:1] + ((r.ts - noon) // hour,) + tuple(r)[2:] for r in found.collect()) == [
        ("A", -1, 0, 0, 0, 0), ("A", 0, 2, 2, 5, 5), ("A", 23, 3, 3, 5, 5), ("A", 24, 1, 1, 0, 1), ("B", 0, 0, 0, 0, 0)]
