"""Landing: turn raw payload tables into the stored 15-minute tables.

Each function is a pure DataFrame transformation; writing the result into a
store (append-only or upsert) is done by :mod:`gridcast.sources.store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridcast import schemas
from gridcast.functions import timefns as tf
from gridcast.functions.json_checks import whole_json
from gridcast.operators import timeseries as tsops
from gridcast.sources.readers import nan_to_null


def _before(df: DataFrame, as_of) -> DataFrame:
    return df if as_of is None else df.where(F.col("ts") < F.lit(as_of).cast("timestamp_ntz"))


def land_readings(readings: DataFrame, value_col: str, as_of=None) -> DataFrame:
    """Price or load readings -> one row per (zone, 15-minute slot).

    NaN counts as NULL; per (zone, ts) the reading with the lowest arrival is
    kept (later revisions and repeated files are ignored); then each slot from
    a zone's first to last kept ts takes the latest kept reading at or before
    it.  With ``as_of``, only readings before the clock count.
    """
    kept = tsops.keep_first(
        nan_to_null(_before(readings, as_of), ["value"]),
        keys=["zone", "ts"], order=["arrival"], values=["value"],
    )
    return tsops.resample_ffill(kept.withColumnRenamed("value", value_col), [value_col])


def land_prices(readings: DataFrame, as_of=None) -> DataFrame:
    """Stored day-ahead price table (zone, ts, price_eur_mwh); future slots are kept."""
    return land_readings(readings, "price_eur_mwh", as_of)


def land_load(readings: DataFrame, as_of=None) -> DataFrame:
    """Stored actual-load table (zone, ts, load_mw), never past the landing clock."""
    return land_readings(readings, "load_mw", as_of)


def generation_periods(readings: DataFrame, as_of=None) -> DataFrame:
    """Long generation readings -> one wide row per delivered (zone, ts) period.

    A period is any (zone, ts) with at least one reading of any fuel.  Each of
    the six stored fuels takes the reading with the lowest (arrival, ordinal)
    among that fuel's rows, whatever its measure; a fuel absent from the period
    is NULL.  One grouped aggregation with a partial (map-side) phase.
    """
    r = nan_to_null(_before(readings, as_of), ["mw"])
    order = F.struct("arrival", "ordinal")
    aggs = [F.min_by("mw", F.when(F.col("fuel") == name, order)).alias(col)
            for name, col in zip(schemas.FUEL_NAMES, schemas.FUEL_COLUMNS)]
    return r.groupBy("zone", "ts").agg(*aggs)


def land_generation(readings: DataFrame, as_of=None) -> DataFrame:
    """Stored wide generation-mix table: periods resampled forward onto the 15-minute grid."""
    return tsops.resample_ffill(generation_periods(readings, as_of), schemas.FUEL_COLUMNS)


def generation_by_fuel_sum(readings: DataFrame) -> DataFrame:
    """Wide generation table that *sums* every measure of a fuel per (zone, ts).

    A fuel whose readings are all NULL, or that is absent, gives 0.  Used by the
    stress-period rebuild, which aggregates rather than picking the first value.
    """
    r = nan_to_null(readings, ["mw"])
    aggs = [F.coalesce(F.sum(F.when(F.col("fuel") == name, F.col("mw"))), F.lit(0.0)).alias(col)
            for name, col in zip(schemas.FUEL_NAMES, schemas.FUEL_COLUMNS)]
    return r.groupBy("zone", "ts").agg(*aggs)


# ---- weather -----------------------------------------------------------------
_ARRAYS = ["temperature_2m", "wind_speed_10m", "shortwave_radiation"]


def weather_row_is_valid() -> F.Column:
    """A packed fetch is valid when its range divides into steps and every array has that many."""
    span = F.col("end_s") - F.col("start_s")
    steps = span / F.col("interval_s")
    ok = ((F.col("interval_s") > 0) & (span > 0) & (span % F.col("interval_s") == 0))
    for a in _ARRAYS:
        ok = ok & (F.size(a) == steps)
    return F.coalesce(ok, F.lit(False))


def quarantined_weather(packed: DataFrame) -> DataFrame:
    """The packed fetches that are set aside: arrays that do not match their range."""
    return packed.where(~weather_row_is_valid())


def unpack_weather(packed: DataFrame) -> DataFrame:
    """Valid packed fetches -> one row per element: (zone, ts, three variables, fetch order)."""
    valid = packed.where(weather_row_is_valid())
    z = F.arrays_zip(*[F.col(a) for a in _ARRAYS])
    rows = valid.select("zone", "start_s", "interval_s", "fetched_at", "fetch_id",
                        F.posexplode(z).alias("i", "e"))
    out = rows.select(
        "zone",
        F.timestamp_seconds(F.col("start_s") + F.col("i") * F.col("interval_s"))
        .cast("timestamp_ntz").alias("ts"),
        F.col("e.temperature_2m").alias("temperature_2m"),
        F.col("e.wind_speed_10m").alias("wind_speed_10m"),
        F.col("e.shortwave_radiation").alias("solar_irradiance"),
        "fetched_at", "fetch_id",
    )
    return nan_to_null(out, ["temperature_2m", "wind_speed_10m", "solar_irradiance"])


def land_weather_packed(packed: DataFrame) -> DataFrame:
    """Stored weather table: per (zone, ts) the element of the earliest fetch (then lowest id).

    A stored forecast is therefore never revised by a later fetch.  No resampling.
    """
    return tsops.keep_first(
        unpack_weather(packed), keys=["zone", "ts"], order=["fetched_at", "fetch_id"],
        values=["temperature_2m", "wind_speed_10m", "solar_irradiance"],
    )


_ARCHIVE_SCHEMA = ("struct<timezone: string, hourly: struct<time: array<string>, "
                   "direct_radiation: array<double>>>")


def land_weather_archive(archive: DataFrame) -> DataFrame:
    """Archived hourly weather JSON -> (zone, UTC ts, solar_irradiance).

    Bodies that do not parse, or lack either array, yield nothing.  Local times
    are converted with the body's own time zone.  A repeated (zone, ts) keeps
    the earliest fetch, then lowest doc_id, then first position.
    """
    whole = archive.where(whole_json("body").isNotNull())
    parsed = whole.select("doc_id", "zone", "fetched_at",
                            F.from_json("body", _ARCHIVE_SCHEMA).alias("j"))
    ok = parsed.where(F.col("j.timezone").isNotNull() & F.col("j.hourly.time").isNotNull()
                      & F.col("j.hourly.direct_radiation").isNotNull())
    # arrays_zip pads the shorter array with NULLs; surplus elements have no partner
    n = F.least(F.size("j.hourly.time"), F.size("j.hourly.direct_radiation"))
    pairs = ok.select(
        "doc_id", "zone", "fetched_at", F.col("j.timezone").alias("tz"),
        F.posexplode(F.slice(F.arrays_zip(F.col("j.hourly.time").alias("t"),
                                          F.col("j.hourly.direct_radiation").alias("r")),
                             1, n)).alias("pos", "e"),
    )
    local = F.try_to_timestamp(F.col("e.t"), F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz")
    rows = pairs.select("zone", "fetched_at", "doc_id", "pos",
                        tf.to_utc(local, F.col("tz")).alias("ts"),
                        F.nanvl(F.col("e.r"), F.lit(None).cast("double")).alias("solar_irradiance"))
    return tsops.keep_first(rows.where(F.col("ts").isNotNull()), keys=["zone", "ts"],
                            order=["fetched_at", "doc_id", "pos"], values=["solar_irradiance"])
