"""The load day by day, and tables that are published as whole versions."""

import pytest
from conftest import data_dir

from gridcast import schemas
from gridcast.jobs import landing, loads
from gridcast.session import new_run_dir
from gridcast.sources import store, versions

SCHEMA = schemas.struct_of(("k", schemas.L), ("v", schemas.D), ("name", schemas.S))


def test_versions_survive_a_stop_and_can_be_restored(spark, monkeypatch):
    path = new_run_dir(spark, "versions")
    first, second = ([(1, 1.0, "a"), (2, 2.0, None), (3, None, "c")], [(2, 2.0 + 1e-9, None), (3, 3.0, "c"), (4, 4.0, "d"), (5, 5.0, "e")])
    assert versions.read_version(spark, path, SCHEMA).count() == 0 and versions.current_version(spark, path) is None
    assert versions.publish(spark.createDataFrame(first, SCHEMA), path) == 0
    with monkeypatch.context() as m:
        m.setattr(versions, "_enter", lambda *a: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            versions.publish(spark.createDataFrame(second, SCHEMA), path)
    assert sorted(map(tuple, versions.read_version(spark, path, SCHEMA).collect())) == first
    assert versions.publish(spark.createDataFrame(second, SCHEMA), path) == 1
    old, new = (versions.read_version(spark, path, SCHEMA, n) for n in (0, 1))
    assert tuple(versions.changes(old, new, ["k"]).first()) == (4, 2, 1, 1)
    versions.make_current(spark, path, 0)
    assert versions.current_version(spark, path) == 0 and versions.read_version(spark, path, SCHEMA).count() == 3
    assert versions.publish(old, path) == 2 and versions.read_version(spark, path, SCHEMA, 1).count() == 4


def test_loads_add_only_what_is_new(spark):
    root, folder = new_run_dir(spark, "loads"), data_dir("sf0.001")
    found = loads.publish_feature_versions(spark, folder, days=2, store_dir=root).orderBy("version").collect()
    assert [r.version for r in found] == [0, 1, 2] and found[0].row_count == found[0].rows_added > 0
    assert all(b.row_count == a.row_count + b.rows_added - b.rows_removed for a, b in zip(found, found[1:]))
    runs = store.read_parquet(spark, f"{root}/{loads.LEDGER}", loads.LEDGER_SCHEMA).collect()
    assert len(runs) == 16 and all(r.rows_after == r.rows_before + r.rows_added for r in runs)
    assert all(r.rows_added == 0 for r in runs if r.stage == "patch") and any(r.rows_added for r in runs if r.stage == "refresh")
    again = loads.load_store_day_by_day(spark, folder, days=2, store_dir=root).collect()
    assert len(again) == 16 and all(r.rows_added == 0 for r in again)
    # The same days in one go: a backfill of the history up to the clock stores no key that the days lack.
    whole = landing.history_backfill(spark, folder).collect()
    kept = {r.table_name: r.rows_after for r in again if r.run == 4}
    assert {r.table_name for r in whole} == set(kept) and all(kept[r.table_name] >= 0.99 * r.row_count for r in whole)
