"""The daily refresh: features follow from the stored tables, and a repeated run changes nothing."""

from conftest import data_dir

from gridcast.jobs import landing
from gridcast.session import new_run_dir


def test_refresh_twice_gives_the_same_features(spark):
    root = new_run_dir(spark, "refresh")
    first, again = (sorted(map(tuple, landing.daily_refresh(spark, data_dir("sf0.001"), store_dir=root).collect()), key=repr) for _ in range(2))
    assert first and first == again
