"""Declared schemas of the landing tables and of the stored tables.

Every reader applies one of these instead of inferring, so a column that
changes type upstream fails loudly rather than drifting.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def struct_of(*fields):
    """A schema of nullable fields from (name, type) pairs."""
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, I, L, T = StringType(), DoubleType(), IntegerType(), LongType(), TimestampNTZType()

# ---- landing tables (raw payloads as received) --------------------------------
MARKET_ZONES = struct_of(
    ("zone", S), ("zone_name", S), ("tz", S), ("latitude", D), ("longitude", D),
    ("fuels", ArrayType(S)),
)
PRICE_READINGS = struct_of(("zone", S), ("ts", T), ("value", D), ("arrival", L))
LOAD_READINGS = struct_of(("zone", S), ("ts", T), ("value", D), ("arrival", L))
GENERATION_READINGS = struct_of(
    ("zone", S), ("ts", T), ("fuel", S), ("measure", S), ("ordinal", I), ("mw", D), ("arrival", L),
)
WEATHER_PACKED = struct_of(
    ("zone", S), ("start_s", L), ("end_s", L), ("interval_s", I),
    ("temperature_2m", ArrayType(D)), ("wind_speed_10m", ArrayType(D)),
    ("shortwave_radiation", ArrayType(D)), ("fetch_id", L), ("fetched_at", T),
)
WEATHER_ARCHIVE = struct_of(("doc_id", L), ("zone", S), ("fetched_at", T), ("body", S))
NEWS_FEEDS = struct_of(("feed_id", L), ("zone", S), ("fetched_at", T), ("xml", S))
CLASSIFIER_RESPONSES = struct_of(
    ("response_id", L), ("feed_id", L), ("item_pos", I), ("headline", S),
    ("requested_at", T), ("body", S),
)
FORECAST_REQUESTS = struct_of(("request_id", L), ("zone", S), ("received_at", T), ("body", S))

LANDING = {
    "market_zones": MARKET_ZONES,
    "price_readings": PRICE_READINGS,
    "load_readings": LOAD_READINGS,
    "generation_readings": GENERATION_READINGS,
    "weather_packed": WEATHER_PACKED,
    "weather_archive": WEATHER_ARCHIVE,
    "news_feeds": NEWS_FEEDS,
    "classifier_responses": CLASSIFIER_RESPONSES,
    "forecast_requests": FORECAST_REQUESTS,
}

# ---- stored tables -----------------------------------------------------------
FUEL_COLUMNS = ["wind_onshore", "wind_offshore", "solar", "nuclear", "fossil_gas", "fossil_hard_coal"]
# Upstream production-type names of the six stored fuel columns, matched exactly
# (case and spaces included), in column order.
FUEL_NAMES = ["Wind Onshore", "Wind Offshore", "Solar", "Nuclear", "Fossil Gas", "Fossil Hard coal"]

DAY_AHEAD_PRICES = struct_of(("zone", S), ("ts", T), ("price_eur_mwh", D))
ACTUAL_LOAD = struct_of(("zone", S), ("ts", T), ("load_mw", D))
GENERATION_MIX = struct_of(("zone", S), ("ts", T), *[(c, D) for c in FUEL_COLUMNS])
WEATHER_DATA = struct_of(
    ("zone", S), ("ts", T), ("temperature_2m", D), ("wind_speed_10m", D), ("solar_irradiance", D),
)

# The 20 model features of the master table, in table order, and its target.
FEATURES = [
    "price_eur_mwh", "hour", "minute", "day_of_week", "month", "is_holiday", "is_15min_era",
    "price_lag_1h", "price_lag_24h", "price_lag_168h", "volatility_24h", "total_renewable",
    "renewable_penetration", "residual_load", "temperature_2m", "wind_speed_10m",
    "solar_irradiance", "solar_penetration_ratio", "solar_squared", "is_peak_solar_window",
]
TARGET = "target_price_24h_ahead"
INT_FEATURES = {"hour", "minute", "day_of_week", "month", "is_holiday", "is_15min_era",
                "is_peak_solar_window"}

MASTER_FEATURES = struct_of(
    ("zone", S), ("ts", T),
    *[(c, I if c in INT_FEATURES else D) for c in FEATURES],
    (TARGET, D),
)
MASTER_COLUMNS = [f.name for f in MASTER_FEATURES.fields]

# The 16 fields a one-row forecast request carries: six integers, then ten numbers.
REQUEST_INT_FIELDS = ["hour", "minute", "day_of_week", "month", "is_holiday", "is_15min_era"]
REQUEST_NUM_FIELDS = [
    "price_lag_1h", "price_lag_24h", "price_lag_168h", "volatility_24h", "total_renewable",
    "renewable_penetration", "residual_load", "temperature_2m", "wind_speed_10m",
    "solar_irradiance",
]
REQUEST_FIELDS = REQUEST_INT_FIELDS + REQUEST_NUM_FIELDS
