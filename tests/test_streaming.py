"""Streams equal their batch twins across several micro-batches and a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir, duck, rows_equal
from gridcast import schemas
from gridcast.jobs import landing as landing_jobs
from gridcast.streaming import jobs as streams


def _split_by_arrival(spark, table, parts, out):
    """Write the readings as ``parts`` files in arrival order (the stream's landing folder)."""
    df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
    edges = df.approxQuantile("arrival", [i / parts for i in range(1, parts)], 0.0)
    lo = None
    for i, hi in enumerate(edges + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("arrival") > lo)
        if hi is not None:
            cond = cond & (F.col("arrival") <= hi)
        df.where(cond).coalesce(1).write.parquet(os.path.join(out, f"part-{i:03d}"))
        lo = hi


def _stream_in_two_runs(spark, run, src, parts):
    """Land the first half of the files, stop, then restart from the checkpoint with the rest."""
    staged = tempfile.mkdtemp(prefix="stream-src-")
    names = sorted(os.listdir(src))
    root = tempfile.mkdtemp(prefix="stream-root-")
    for n in names[: parts // 2]:
        os.symlink(os.path.join(src, n, [f for f in os.listdir(os.path.join(src, n)) if f.endswith(".parquet")][0]),
                   os.path.join(staged, f"{n}.parquet"))
    run(staged, root)
    for n in names[parts // 2:]:
        os.symlink(os.path.join(src, n, [f for f in os.listdir(os.path.join(src, n)) if f.endswith(".parquet")][0]),
                   os.path.join(staged, f"{n}.parquet"))
    return run(staged, root)


def test_stream_land_prices_equals_batch(spark):
    src = tempfile.mkdtemp(prefix="prices-")
    _split_by_arrival(spark, "price_readings", 6, src)
    got = _stream_in_two_runs(
        spark, lambda s, r: streams.stream_land(spark, s, "prices", root=r, max_files_per_trigger=1), src, 6)
    want = duck(data_dir("sf0.001")).execute(landing_jobs.LANDED_PRICES_SQL).fetchall()
    ok, msg = rows_equal(got.collect(), want)
    assert ok, msg


def test_stream_upsert_equals_batch(spark):
    src = tempfile.mkdtemp(prefix="upsert-")
    _split_by_arrival(spark, "price_readings", 4, src)
    got = _stream_in_two_runs(
        spark, lambda s, r: streams.stream_upsert_prices(spark, s, root=r, max_files_per_trigger=1), src, 4)
    want = duck(data_dir("sf0.001")).execute(landing_jobs.UPSERTED_PRICES_SQL).fetchall()
    ok, msg = rows_equal(got.collect(), want)
    assert ok, msg


def test_stream_generation_equals_batch(spark):
    src = tempfile.mkdtemp(prefix="gen-")
    _split_by_arrival(spark, "generation_readings", 4, src)
    got = _stream_in_two_runs(
        spark, lambda s, r: streams.stream_land(spark, s, "generation", root=r, max_files_per_trigger=1), src, 4)
    want = duck(data_dir("sf0.001")).execute(landing_jobs.LANDED_GENERATION_SQL).fetchall()
    ok, msg = rows_equal(got.collect(), want)
    assert ok, msg


def test_stream_hourly_snapshot_equals_batch(spark):
    from gridcast.jobs.features import build_master_features

    master = build_master_features(spark, data_dir("sf0.001"))
    src = tempfile.mkdtemp(prefix="hourly-")
    days = sorted({r.d for r in master.select(F.to_date("ts").alias("d")).distinct().collect()})
    step = max(1, len(days) // 5)
    for i in range(0, len(days), step):
        part = master.where(F.to_date("ts").isin(days[i:i + step]))
        part.coalesce(1).write.parquet(os.path.join(src, f"part-{i:03d}"))
    got = _stream_in_two_runs(
        spark, lambda s, r: streams.stream_hourly_snapshot(spark, s, root=r, max_files_per_trigger=1),
        src, len(os.listdir(src)))
    want = streams.hourly_snapshot(master).collect()
    ok, msg = rows_equal(got.collect(), want)
    assert ok, msg


def test_stream_grid_anomalies_equals_batch_rule(spark):
    """Generation and load arrive in several files each, with a stop in the middle of a day; late readings are dropped."""
    from gridcast.jobs import streams as stream_jobs
    from gridcast.streaming.anomalies import GridAnomalyStream, stream_grid_anomalies

    gen_src, load_src = tempfile.mkdtemp(prefix="gen-"), tempfile.mkdtemp(prefix="load-")
    _split_by_arrival(spark, "generation_readings", 5, gen_src)
    _split_by_arrival(spark, "load_readings", 5, load_src)
    root = tempfile.mkdtemp(prefix="anom-root-")
    staged_gen, staged_load = tempfile.mkdtemp(prefix="sg-"), tempfile.mkdtemp(prefix="sl-")

    def stage(src, dst, names):
        for n in names:
            f = [x for x in os.listdir(os.path.join(src, n)) if x.endswith(".parquet")][0]
            os.symlink(os.path.join(src, n, f), os.path.join(dst, f"{n}.parquet"))

    g, ld = sorted(os.listdir(gen_src)), sorted(os.listdir(load_src))
    stage(gen_src, staged_gen, g[:3])
    stage(load_src, staged_load, ld[:3])
    stopped = stream_grid_anomalies(spark, staged_gen, staged_load, root=root, max_files_per_trigger=1).collect()
    finished = GridAnomalyStream(spark, root).finished().collect()
    assert 0 < len(finished) < len(stopped)
    stage(gen_src, staged_gen, g[3:])
    stage(load_src, staged_load, ld[3:])
    got = stream_grid_anomalies(spark, staged_gen, staged_load, root=root, max_files_per_trigger=1).collect()
    want = duck(data_dir("sf0.001")).execute(stream_jobs.STREAMED_ANOMALIES_SQL).fetchall()
    ok, msg = rows_equal(got, want)
    assert ok, msg
    assert set(finished) <= set(got)  # what was finished at the stop was never revised
    assert sum(r.z_score is not None for r in got) > len(got) / 2


def test_hour_open_at_a_stop_gets_its_last_row(spark):
    """Rows at 10:00 and 10:15, a stop, then 10:45 and 11:00."""
    columns = ["zone", "ts", "price_eur_mwh", "total_renewable", "residual_load"]

    def land(folder, name, minutes):
        values = ", ".join(f"('Z', TIMESTAMP_NTZ'2025-03-01 10:00:00' + INTERVAL {m} MINUTES, {m}D, 1D, 2D)" for m in minutes)
        rows = spark.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(columns)})")
        missing = [f for f in schemas.MASTER_FEATURES if f.name not in columns]
        rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}).coalesce(1).write.parquet(f"{folder}/{name}")

    folder, root = tempfile.mkdtemp(prefix="hours-"), tempfile.mkdtemp(prefix="hours-root-")

    def run():
        rows = streams.stream_hourly_snapshot(spark, f"{folder}/*", root=root, max_files_per_trigger=1).collect()
        return sorted((r.hour_start.hour, r.ts.minute, r.price_eur_mwh) for r in rows)

    land(folder, "a", [0, 15])
    assert run() == [(10, 15, 15.0)]
    land(folder, "b", [45])
    assert run() == [(10, 45, 45.0)]
    land(folder, "c", [60])
    assert run() == [(10, 45, 45.0), (11, 0, 60.0)]
    assert [r.ts.minute for r in streams.HourlySnapshotStream(spark, root).complete_hours().collect()] == [45]
