"""The daily summary against SQL, and the check of required columns."""

from conftest import data_dir, duck, rows_equal

from gridcast.jobs import summaries


def test_daily_summary_matches_its_sql(spark):
    folder = data_dir("sf0.001")
    got = summaries.daily_market_summary(spark, folder)
    want = duck(folder).execute(f"SELECT {', '.join(got.columns)} FROM ({summaries.DAILY_SUMMARY_SQL})").fetchall()
    same, difference = rows_equal(got.collect(), want, 4)
    assert same and want, difference


def test_missing_columns_are_named(spark):
    table = spark.createDataFrame([], "a int, `B c` int")
    assert dict(summaries.present_columns(table, ["a", "b c", "B c", "a", "A"]).collect()) == {"a": True, "b c": False, "B c": True, "A": False}
