"""Structured Streaming versions of the landing, upsert, monitor and alert jobs.

Each stream reads landed payload files under a declared schema and applies
every micro-batch with ``foreachBatch`` to stored tables.  The batch
functions are idempotent (append-only-new-keys, deterministic rebuilds,
upserts that equal their union), so a micro-batch replayed after a failure or
a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridcast import schemas
from gridcast.models import forecaster
from gridcast.operators import timeseries as tsops
from gridcast.session import new_run_dir
from gridcast.sources import landing, outbox, store
from gridcast.sources.readers import nan_to_null, read_parquet

KEPT_READINGS = schemas.struct_of(("zone", schemas.S), ("ts", schemas.T), ("value", schemas.D),
                                  ("arrival", schemas.L))
KEPT_GENERATION = schemas.struct_of(("zone", schemas.S), ("ts", schemas.T), ("fuel", schemas.S),
                             ("mw", schemas.D), ("arrival", schemas.L), ("ordinal", schemas.I))


def start_stream(spark: SparkSession, source: str, schema: StructType,
                 apply: Callable[[DataFrame, int], None], checkpoint: str,
                 max_files_per_trigger: int | None = None):
    """Start processing every file available under ``source`` now, micro-batch by micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_stream(spark: SparkSession, source: str, schema: StructType,
               apply: Callable[[DataFrame, int], None], checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Process every file available under ``source`` now, then stop."""
    start_stream(spark, source, schema, apply, checkpoint, max_files_per_trigger).awaitTermination()


# ---- landing streams -----------------------------------------------------------------
def _month_start(c: F.Column) -> F.Column:
    return F.date_trunc("month", c).cast("timestamp_ntz")


def rebuild_start(kept: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Per touched zone, the month (``_from``) of the last kept row before the batch's earliest key.

    Slots are filled forward from that row, so those between it and the batch
    may be new even if they lie in an earlier month than the batch.
    """
    earliest = batch_keys.groupBy("zone").agg(F.min("ts").alias("_first"))
    before = (kept.select("zone", "ts").join(earliest, "zone").where(F.col("ts") < F.col("_first"))
              .groupBy("zone").agg(F.max("ts").alias("_last")))
    return earliest.join(before, "zone", "left").select("zone", _month_start(F.coalesce("_last", "_first")).alias("_from"))


def rebuild_tail(kept: DataFrame, batch_keys: DataFrame, key_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """The kept rows needed to rebuild each touched zone from the month that ``rebuild_start`` gives.

    A slot only depends on the latest kept row at or before it, so the
    months before that month are unchanged; the rebuild needs the kept rows
    from the month's start on plus the single last kept row before it.
    Returns (rows, per-zone month start).
    """
    start = rebuild_start(kept, batch_keys)
    k = kept.join(start, "zone")
    after = k.where(F.col("ts") >= F.col("_from")).drop("_from")
    before = (k.where(F.col("ts") < F.col("_from")).groupBy("zone")
              .agg(F.max_by(F.struct("ts", *key_cols), "ts").alias("r")).select("zone", "r.*"))
    return after.unionByName(before), start


def _write_tail(rebuilt: DataFrame, start: DataFrame, out_path: str) -> None:
    """Replace the (zone, month) partitions of the landed table from each zone's rebuild month on."""
    tail = (rebuilt.join(start, "zone").where(F.col("ts") >= F.col("_from")).drop("_from")
            .withColumn(store.PART_COL, F.date_format("ts", "yyyy-MM")))
    (tail.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("zone", store.PART_COL).parquet(out_path))


def land_readings_batch(spark: SparkSession, root: str, value_col: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch function: keep first arrivals, then rebuild the touched months of the stored grid.

    Replaying a micro-batch gives the same tables: the appended keys are
    skipped and the rebuild range follows from the batch's keys, new or not.
    """
    kept_path, out_path = f"{root}/kept_readings", f"{root}/landed"

    def apply(batch: DataFrame, epoch: int) -> None:
        first = tsops.keep_first(nan_to_null(batch, ["value"]), ["zone", "ts"], ["arrival"], ["value", "arrival"])
        kept = store.append_new(spark, first, kept_path, KEPT_READINGS)
        rows, start = rebuild_tail(kept, first.select("zone", "ts"), ["value", "arrival"])
        rebuilt = tsops.resample_ffill(rows.select("zone", "ts", F.col("value").alias(value_col)), [value_col])
        _write_tail(rebuilt, start, out_path)

    return apply


def land_generation_batch(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch function of the generation stream: first arrival per (zone, ts, fuel), touched months rebuilt."""
    kept_path, out_path = f"{root}/kept_readings", f"{root}/landed"

    def apply(batch: DataFrame, epoch: int) -> None:
        first = tsops.keep_first(nan_to_null(batch, ["mw"]), ["zone", "ts", "fuel"], ["arrival", "ordinal"],
                                 ["mw", "arrival", "ordinal"])
        kept = store.append_new(spark, first, kept_path, KEPT_GENERATION, ["zone", "ts", "fuel"])
        start = rebuild_start(kept, first)
        k = kept.join(start, "zone")
        last_before = k.where(F.col("ts") < F.col("_from")).groupBy("zone").agg(F.max("ts").alias("ts"))
        rows = (k.where(F.col("ts") >= F.col("_from")).drop("_from")
                .unionByName(k.join(last_before, ["zone", "ts"], "left_semi").drop("_from")))
        periods = landing.generation_periods(rows.withColumn("measure", F.lit("")))
        _write_tail(tsops.resample_ffill(periods, schemas.FUEL_COLUMNS), start, out_path)

    return apply


def _read_landed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    full = StructType(schema.fields + [StructField(store.PART_COL, StringType(), True)])
    return read_parquet(spark, f"{root}/landed", full).select(*schema.fieldNames())


def stream_land(spark: SparkSession, source: str, kind: str, root: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Land a stream of price, load or generation readings; returns the stored landed table."""
    root = root or new_run_dir(spark, f"stream-{kind}")
    if kind == "generation":
        apply, schema, out = land_generation_batch(spark, root), schemas.GENERATION_READINGS, schemas.GENERATION_MIX
    else:
        col = "price_eur_mwh" if kind == "prices" else "load_mw"
        apply = land_readings_batch(spark, root, col)
        schema = schemas.PRICE_READINGS
        out = schemas.DAY_AHEAD_PRICES if kind == "prices" else schemas.ACTUAL_LOAD
    run_stream(spark, source, schema, apply, f"{root}/_checkpoint", max_files_per_trigger)
    return _read_landed(spark, root, out)


def stream_land_weather(spark: SparkSession, source: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Unpack weather fetches as they arrive; the first stored fetch of a (zone, ts) stays."""
    root = root or new_run_dir(spark, "stream-weather")
    path = f"{root}/weather_data"

    def apply(batch: DataFrame, epoch: int) -> None:
        store.append_new(spark, landing.land_weather_packed(batch), path, schemas.WEATHER_DATA)

    run_stream(spark, source, schemas.WEATHER_PACKED, apply, f"{root}/_checkpoint", max_files_per_trigger)
    return store.read_stored(spark, path, schemas.WEATHER_DATA)


def stream_upsert_prices(spark: SparkSession, source: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert arriving price readings into the stored prices (revisions replace earlier values)."""
    from gridcast.jobs.landing import price_upsert_batch

    root = root or new_run_dir(spark, "stream-upsert")
    path = f"{root}/prices"

    def apply(batch: DataFrame, epoch: int) -> None:
        store.upsert(spark, price_upsert_batch(batch), path, schemas.DAY_AHEAD_PRICES)

    run_stream(spark, source, schemas.PRICE_READINGS, apply, f"{root}/_checkpoint", max_files_per_trigger)
    return store.read_stored(spark, path, schemas.DAY_AHEAD_PRICES)


# ---- monitor and alert streams -----------------------------------------------------------
HOURLY_SCHEMA = schemas.struct_of(("zone", schemas.S), ("hour_start", schemas.T), ("ts", schemas.T),
                           ("price_eur_mwh", schemas.D), ("total_renewable", schemas.D), ("load_mw", schemas.D))


def hourly_snapshot(rows: DataFrame) -> DataFrame:
    """Per zone and UTC hour, the newest row with a price: its ts, price, renewables and load."""
    priced = rows.where(F.col("price_eur_mwh").isNotNull()).select(
        "zone", F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour_start"), "ts",
        "price_eur_mwh", "total_renewable",
        (F.col("total_renewable") + F.col("residual_load")).alias("load_mw"))
    return (priced.groupBy("zone", "hour_start")
            .agg(F.max_by(F.struct("ts", "price_eur_mwh", "total_renewable", "load_mw"), "ts").alias("r"))
            .select("zone", "hour_start", "r.*"))


OPEN_SCHEMA = StructType([*HOURLY_SCHEMA.fields, StructField("newest", schemas.T)])


class HourlySnapshotStream:
    """State of the hourly snapshot stream: the open hours and the emitted ones.

    Rows arrive in ts order per zone, so an hour is complete once the zone has
    a row at or after the hour's end; a complete hour is appended to the
    snapshot table once and never revised.  Until then it waits, with the
    zone's newest ts, among the open hours (one or two per zone).  Each
    micro-batch reads the open hours of the one before it and writes its own, so
    one that stops at any point can be run again.
    """

    COLS = ["ts", "price_eur_mwh", "total_renewable", "load_mw"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _p(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _emit(self, hours: DataFrame) -> None:
        store.append_new(self.spark, hours, self._p("hourly"), HOURLY_SCHEMA, ["zone", "hour_start"],
                         month_of="hour_start")

    def apply(self, batch: DataFrame, epoch: int) -> None:
        waiting = read_parquet(self.spark, self._p(f"open/epoch={epoch - 1}"), OPEN_SCHEMA)
        newest = (batch.select("zone", F.col("ts").alias("newest")).unionByName(waiting.select("zone", "newest"))
                  .groupBy("zone").agg(F.max("newest").alias("newest")))
        hours = (hourly_snapshot(batch).unionByName(waiting.drop("newest")).groupBy("zone", "hour_start")
                 .agg(F.max_by(F.struct(*self.COLS), "ts").alias("r")).select("zone", "hour_start", "r.*")
                 .join(newest, "zone"))
        done = F.col("newest") >= F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
        self._emit(hours.where(done))
        hours.where(~done).write.mode("overwrite").parquet(self._p(f"open/epoch={epoch}"))

    def open_hours(self) -> DataFrame:
        """The hours that later rows may still change, as they stand; they are not stored as complete."""
        waiting = read_parquet(self.spark, self._p("open"), StructType([*OPEN_SCHEMA.fields, StructField("epoch", schemas.L)]))
        last = waiting.agg(F.max("epoch")).first()[0]
        return waiting.where(F.col("epoch") == last).select(*HOURLY_SCHEMA.fieldNames())

    def complete_hours(self) -> DataFrame:
        return store.read_stored(self.spark, self._p("hourly"), HOURLY_SCHEMA)


def stream_hourly_snapshot(spark: SparkSession, source: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest known price, renewables and load per zone and clock hour as rows stream in.

    Each hour is stored once it is complete.  The result holds those hours and,
    behind them, the open ones as they stand; a later run with the same
    ``root`` goes on with them.
    """
    root = root or new_run_dir(spark, "stream-hourly")
    state = HourlySnapshotStream(spark, root)
    run_stream(spark, source, schemas.MASTER_FEATURES, state.apply, f"{root}/_checkpoint", max_files_per_trigger)
    return state.complete_hours().unionByName(state.open_hours())


def trade_alerts_batch(spark: SparkSession, model_path: str, zones: DataFrame,
                       path: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch function scoring feature rows with a model loaded once, appending strong buys."""
    from gridcast.functions import text
    from gridcast.functions import timefns as tf
    from gridcast.operators import signals

    model = forecaster.load(model_path)
    tz = zones.select("zone", "tz")

    def apply(batch: DataFrame, epoch: int) -> None:
        scored = forecaster.score(model, batch).where(signals.buy_signal()).join(tz, "zone", "left")
        ahead = tf.to_local(F.col("ts") + F.expr("INTERVAL 24 HOURS"), F.col("tz"))
        alerts = scored.select(
            "zone", "ts", tf.delivery_block(ahead).alias("delivery_block"),
            F.col("price_eur_mwh").alias("entry_price"), F.col("pred").alias("predicted_exit"),
            ((F.col("pred") - F.col("price_eur_mwh")) * signals.LOT_MWH).alias("spread_value"))
        alerts = alerts.withColumn("message", text.trade_alert_message())
        outbox.append_alerts(spark, alerts, path, outbox.TRADE_ALERT_SCHEMA, ["zone", "ts"])

    return apply


def stream_trade_alerts(spark: SparkSession, source: str, model_path: str, zones: DataFrame,
                        root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score arriving feature rows with a saved model and store a trade alert per strong buy signal."""
    root = root or new_run_dir(spark, "stream-alerts")
    path = f"{root}/outbox"
    apply = trade_alerts_batch(spark, model_path, zones, path)
    run_stream(spark, source, schemas.MASTER_FEATURES, apply, f"{root}/_checkpoint", max_files_per_trigger)
    return store.read_stored(spark, path, outbox.TRADE_ALERT_SCHEMA)
