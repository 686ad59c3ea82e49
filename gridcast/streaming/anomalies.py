"""Streaming grid-anomaly monitor.

Generation and load readings stream in arrival order, as one stream.  A
reading is late, and dropped, when its ts is more than ``delay`` behind the
newest ts of any reading of the same table with a lower arrival.  A slot is
finished once no acceptable reading can change it any more: its ts is below
both tables' newest ts minus the delay.  Finished slots are scored and appended
to the anomaly table once, and never revised.

The state between micro-batches is keyed by zone and doesn't grow with the
history: the newest ts of each table, the readings after the zone's last
finished slot, and its last 128 finished slots, which is as far back as a
score looks (95 rows, and 32 more to fill gaps).  Each micro-batch reads the
state of the one before it and writes its own, so one that stops at any point
can be run again.  A zone that only one of the tables reports keeps its
readings waiting.

The running "newest ts over lower arrivals" is a prefix maximum over arrival
numbers.  It is computed without a global sort: per-arrival maxima are
grouped into ranges of ``ARRIVALS_PER_RANGE`` arrivals, the prefix over the
ranges is taken on their table of one row each, and the prefix inside a range
is a window partitioned by range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from gridcast import schemas
from gridcast.operators import grid
from gridcast.operators import timeseries as tsops
from gridcast.session import new_run_dir
from gridcast.sources import landing
from gridcast.sources.readers import nan_to_null, read_parquet

ARRIVALS_PER_RANGE = 100_000
GENERATION, LOAD = "generation", "load"
#: Finished slots that the next score may need; the oldest one only tells what the zone has ever reported.
LOOK_BACK = grid.WINDOW_ROWS - 1 + grid.FILL_ROWS + 1
ANOMALY_SCHEMA = schemas.struct_of(("zone", schemas.S), ("ts", schemas.T), ("total_renewable", schemas.D),
                                   ("residual_load", schemas.D), ("z_score", schemas.D), ("kind", schemas.S))
READING_SCHEMA = schemas.struct_of(("tbl", schemas.S), ("zone", schemas.S), ("ts", schemas.T), ("fuel", schemas.S),
                                   ("value", schemas.D), ("arrival", schemas.L), ("ordinal", schemas.I))
SLOT_COLUMNS = [*grid.RENEWABLES, "load_mw"]
SLOT_SCHEMA = schemas.struct_of(("zone", schemas.S), ("ts", schemas.T), *[(c, schemas.D) for c in SLOT_COLUMNS])
NEWEST_SCHEMA = schemas.struct_of(("tbl", schemas.S), ("newest", schemas.T))


def prior_newest(batch: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Per arrival of the batch: the newest ts of all readings with a lower arrival (earlier batches included)."""
    per = (batch.groupBy("arrival").agg(F.max("ts").alias("_m"))
           .withColumn("_range", F.floor(F.col("arrival") / ARRIVALS_PER_RANGE)))
    lower_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = per.groupBy("_range").agg(F.max("_m").alias("_top")).select(
        "_range", F.greatest(F.max("_top").over(lower_ranges), F.lit(mark).cast("timestamp_ntz")).alias("_before"))
    lower = Window.partitionBy("_range").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    inside = per.withColumn("_in", F.max("_m").over(lower))
    return inside.join(before, "_range").select("arrival", F.greatest("_in", "_before").alias("hw"))


def drop_late(batch: DataFrame, mark: dt.datetime | None, delay: dt.timedelta) -> DataFrame:
    hw = prior_newest(batch, mark)
    secs = int(delay.total_seconds())
    ok = F.col("hw").isNull() | (F.col("ts") >= F.col("hw") - F.expr(f"INTERVAL {secs} SECONDS"))
    return batch.join(hw, "arrival").where(ok).drop("hw")


def _last_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy("zone").agg(F.max("ts").alias("_last"))


def _after(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """The rows after their zone's last slot; all rows of a zone without one."""
    return (rows.join(_last_slots(slots), "zone", "left")
            .where(F.col("_last").isNull() | (F.col("ts") > F.col("_last"))).drop("_last"))


def next_slots(readings: DataFrame, slots: DataFrame) -> DataFrame:
    """The grid slots after the last finished ones, as far as the readings go.

    The last finished slot of a zone stands for all readings up to it: it lies
    on the zone's grid and carries the values that later slots repeat.
    """
    last = slots.join(_last_slots(slots), "zone").where(F.col("ts") == F.col("_last")).drop("_last")
    mw = readings.where(F.col("tbl") == GENERATION).withColumnRenamed("value", "mw").withColumn("measure", F.lit(""))
    periods = landing.generation_periods(mw).select("zone", "ts", *grid.RENEWABLES)
    generation = tsops.resample_ffill(last.select("zone", "ts", *grid.RENEWABLES).unionByName(periods), grid.RENEWABLES)
    loads = readings.where(F.col("tbl") == LOAD).select("zone", "ts", F.col("value").alias("load_mw"))
    load = tsops.resample_ffill(last.select("zone", "ts", "load_mw").unionByName(loads), ["load_mw"])
    return _after(grid.join_grid(generation, load), slots)


def look_back(slots: DataFrame) -> DataFrame:
    """Each zone's last ``LOOK_BACK`` slots; the oldest one carries the latest value up to it of every column."""
    w = tsops.series_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest_first = Window.partitionBy("zone").orderBy(F.desc("ts"))
    known = slots.withColumns({f"_{c}": F.last(c, ignorenulls=True).over(running) for c in SLOT_COLUMNS})
    ranked = known.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= LOOK_BACK)
    return ranked.select("zone", "ts", *[
        F.when(F.col("_rank") == LOOK_BACK, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in SLOT_COLUMNS])


class GridAnomalyStream:
    """State and micro-batch function of the streaming anomaly monitor under ``root``."""

    def __init__(self, spark: SparkSession, root: str, delay: dt.timedelta = dt.timedelta(hours=2)):
        self.spark, self.root, self.delay = spark, root, delay

    def _read(self, name: str, schema: StructType, epoch: int) -> DataFrame:
        return read_parquet(self.spark, f"{self.root}/{name}/epoch={epoch}", schema)

    def _write(self, rows: DataFrame, name: str, epoch: int) -> None:
        """Write this micro-batch's own folder; running it again replaces what a stopped run left there."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/epoch={epoch}")

    def apply(self, batch: DataFrame, epoch: int) -> None:
        before = {r.tbl: r.newest for r in self._read("newest", NEWEST_SCHEMA, epoch - 1).collect()}
        slots = self._read("slots", SLOT_SCHEMA, epoch - 1)
        batch = nan_to_null(batch, ["value"]).persist()
        try:
            newest = dict(before)
            for r in batch.groupBy("tbl").agg(F.max("ts").alias("newest")).collect():
                newest[r.tbl] = max(r.newest, before.get(r.tbl, r.newest))
            readings = self._read("waiting", READING_SCHEMA, epoch - 1)
            for tbl in (GENERATION, LOAD):
                on_time = drop_late(batch.where(F.col("tbl") == tbl), before.get(tbl), self.delay)
                readings = readings.unionByName(on_time.select(readings.columns))
            readings = tsops.keep_first(readings, ["tbl", "zone", "ts", "fuel"], ["arrival", "ordinal"],
                                        ["value", "arrival", "ordinal"])
            self._write(readings, "kept", epoch)
        finally:
            batch.unpersist()
        readings = self._read("kept", READING_SCHEMA, epoch)
        if len(newest) == 2:
            finished = F.col("ts") < F.lit(min(newest.values()) - self.delay).cast("timestamp_ntz")
            self._write(slots.unionByName(next_slots(readings, slots).where(finished)), "scored", epoch)
            both = self._read("scored", SLOT_SCHEMA, epoch)
            self._write(_after(grid.score_slots(both), slots), "anomalies", epoch)
            slots = look_back(both)
        self._write(slots, "slots", epoch)
        self._write(_after(readings, self._read("slots", SLOT_SCHEMA, epoch)), "waiting", epoch)
        self._write(self.spark.createDataFrame(list(newest.items()), NEWEST_SCHEMA), "newest", epoch)

    def finished(self) -> DataFrame:
        """The anomaly table: every finished slot, once."""
        return read_parquet(self.spark, f"{self.root}/anomalies", ANOMALY_SCHEMA).select(*ANOMALY_SCHEMA.fieldNames())

    def open_slots(self) -> DataFrame:
        """The slots that later readings may still change or follow, scored as they stand; they are not stored."""
        with_epoch = schemas.struct_of(*[(f.name, f.dataType) for f in NEWEST_SCHEMA], ("epoch", schemas.L))
        last = read_parquet(self.spark, f"{self.root}/newest", with_epoch).agg(F.max("epoch")).first()[0]
        if last is None:
            return self.spark.createDataFrame([], ANOMALY_SCHEMA)
        slots = self._read("slots", SLOT_SCHEMA, last)
        to_come = next_slots(self._read("waiting", READING_SCHEMA, last), slots)
        return _after(grid.score_slots(slots.unionByName(to_come)), slots)


def readings_stream(spark: SparkSession, generation_source: str, load_source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Both reading tables as one stream of (tbl, zone, ts, fuel, value, arrival, ordinal)."""
    def read(source: str, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source)

    generation = read(generation_source, schemas.GENERATION_READINGS).select(
        F.lit(GENERATION).alias("tbl"), "zone", "ts", "fuel", F.col("mw").alias("value"), "arrival", "ordinal")
    load = read(load_source, schemas.LOAD_READINGS).select(
        F.lit(LOAD).alias("tbl"), "zone", "ts", F.lit("").alias("fuel"), "value", "arrival", F.lit(0).alias("ordinal"))
    return generation.unionByName(load)


def stream_grid_anomalies(spark: SparkSession, generation_source: str, load_source: str,
                          root: str | None = None, delay: dt.timedelta = dt.timedelta(hours=2),
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the grid up to the end of the available input.

    Returns the anomaly table and, behind it, the open slots as they stand; a
    later run with the same ``root`` finishes those with what has arrived since.
    """
    monitor = GridAnomalyStream(spark, root or new_run_dir(spark, "stream-anomalies"), delay)
    (readings_stream(spark, generation_source, load_source, max_files_per_trigger)
     .writeStream.foreachBatch(monitor.apply).option("checkpointLocation", f"{monitor.root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return monitor.finished().unionByName(monitor.open_slots())
