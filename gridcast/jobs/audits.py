"""Audits of what was delivered and foretold: price episodes, revised deliveries, weather forecasts and news labels.

Each ``*_SQL`` constant states, in DuckDB SQL over the landing tables, what the job of the same purpose returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridcast import schemas
from gridcast.functions import timefns as tf
from gridcast.jobs import landing, quality
from gridcast.jobs.common import Job
from gridcast.sources.landing import unpack_weather
from gridcast.sources.readers import nan_to_null

SPIKE_ABOVE = 150.0
#: Local time from which prices come every quarter of an hour; before it they are hourly.
QUARTER_HOURLY_SINCE = "2025-10-01"
WEATHER = ("temperature_2m", "wind_speed_10m", "solar_irradiance")


def _quarter_hours(n) -> F.Column:
    return F.make_dt_interval(mins=n * 15)


def _quarter_start(ts: str) -> F.Column:
    return F.date_trunc("hour", ts).cast("timestamp_ntz") + _quarter_hours(F.floor(F.minute(ts) / 15).cast("int"))


def episodes(prices: DataFrame, spike_above: float = SPIKE_ABOVE) -> DataFrame:
    """Unbroken runs of negative slots, or of slots above ``spike_above``, of a zone's 15-minute prices."""
    price = F.col("price_eur_mwh")
    extreme = prices.withColumn("kind", F.when(price < 0, "negative").when(price > spike_above, "spike")).where("kind IS NOT NULL")
    # Slots of one run lie as far from a common start as their numbers do.
    number = F.row_number().over(Window.partitionBy("zone", "kind").orderBy("ts"))
    runs = extreme.withColumn("run", F.col("ts") - _quarter_hours(number)).groupBy("zone", "kind", "run")
    found = runs.agg(
        F.min("ts").alias("start_ts"), (F.max("ts") + _quarter_hours(F.lit(1))).alias("end_ts"), F.count("*").alias("slots"),
        F.min(price).alias("lowest"), F.max(price).alias("highest"), F.avg(price).alias("mean_price"))
    peak = F.when(F.col("kind") == "negative", F.col("lowest")).otherwise(F.col("highest"))
    return found.select("zone", "start_ts", "end_ts", "kind", "slots", peak.alias("extreme_price"), "mean_price")


def price_event_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consecutive extreme prices joined into episodes, so that one crisis or crash counts once."""
    return episodes(landing.land_day_ahead_prices(spark, sf_dir))


def revisions(readings: DataFrame) -> DataFrame:
    """Where the last delivery of a value (zone, series, ts, value, arrival) differs from the first, which landing stores."""
    per_value = nan_to_null(readings, ["value"]).groupBy("zone", "series", "ts").agg(
        F.min_by("value", "arrival").alias("stored_value"), F.max_by("value", "arrival").alias("newest_value"),
        F.count_distinct("arrival").alias("deliveries"))
    return per_value.where(~F.col("stored_value").eqNullSafe(F.col("newest_value"))).select(
        "zone", "series", "ts", "stored_value", "newest_value", (F.col("newest_value") - F.col("stored_value")).alias("change"), "deliveries")


def delivery_revision_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored prices, loads and generation values that a later delivery revised."""
    job = Job(spark, sf_dir)
    column_of = F.create_map(*[F.lit(x) for pair in zip(schemas.FUEL_NAMES, schemas.FUEL_COLUMNS) for x in pair])

    def series(table: str, name: F.Column, value: str) -> DataFrame:
        return job.read(table).select("zone", name.alias("series"), "ts", F.col(value).alias("value"), "arrival")

    fuels = series("generation_readings", F.try_element_at(column_of, F.col("fuel")), "mw").where("series IS NOT NULL")
    return revisions(series("price_readings", F.lit("price_eur_mwh"), "value")
                     .unionByName(series("load_readings", F.lit("load_mw"), "value")).unionByName(fuels))


def forecast_errors(steps: DataFrame) -> DataFrame:
    """Bias and error per zone and variable of the last forecast of each time step against its last observation."""
    fetch, values = F.struct("fetched_at", "fetch_id"), F.struct(*WEATHER)
    ahead = F.col("fetched_at") < F.col("ts")
    both = steps.groupBy("zone", "ts").agg(
        F.max_by(values, F.when(ahead, fetch)).alias("forecast"), F.max_by(values, F.when(~ahead, fetch)).alias("observed"))
    errors = F.array(*[F.struct(F.lit(v).alias("variable"), (F.col(f"forecast.{v}") - F.col(f"observed.{v}")).alias("error")) for v in WEATHER])
    error = F.col("error")
    return both.select("zone", F.explode(errors).alias("e")).select("zone", "e.*").where("error IS NOT NULL").groupBy("zone", "variable").agg(
        F.count("*").alias("pairs"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))


def weather_forecast_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the weather forecasts lie from the weather observed afterwards, per zone and variable."""
    return forecast_errors(unpack_weather(Job(spark, sf_dir).read("weather_packed")))


def price_moves(labels: DataFrame, prices: DataFrame) -> DataFrame:
    """How prices moved in the 24 hours after headlines, per label; a zone's repeated headline counts when first fetched."""
    label = ["event_type", "impact_direction", "severity_score"]
    first = labels.groupBy("zone", "headline").agg(
        F.min_by(F.struct("fetched_at", *label), F.struct("fetched_at", "response_id")).alias("first")).select("zone", "first.*")
    slotted = first.withColumn("slot", _quarter_start("fetched_at"))
    before = prices.select("zone", F.col("ts").alias("slot"), F.col("price_eur_mwh").alias("before"))
    after = prices.select("zone", (F.col("ts") - _quarter_hours(F.lit(96))).alias("slot"), F.col("price_eur_mwh").alias("after"))
    moves = slotted.join(before, ["zone", "slot"]).join(after, ["zone", "slot"]).withColumn("move", F.col("after") - F.col("before"))
    move, way = F.col("move"), F.col("impact_direction")
    hit = F.when(way == "UP", move > 0).when(way == "DOWN", move < 0).cast("int")
    return moves.where("move IS NOT NULL").groupBy(*label).agg(
        F.count("*").alias("headlines"), F.avg(move).alias("mean_move"), F.avg(F.abs(move)).alias("mean_abs_move"), (100 * F.avg(hit)).alias("hit_rate"))


def news_impact_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether prices moved as the news classifier's labels said."""
    job = Job(spark, sf_dir)
    labels = (quality.parse_news_labels(spark, sf_dir).where("is_valid").drop("feed_id")
              .join(job.read("classifier_responses").select("response_id", "feed_id", "headline"), "response_id")
              .join(job.read("news_feeds").select("feed_id", "zone", "fetched_at"), "feed_id"))
    return price_moves(labels, landing.land_day_ahead_prices(spark, sf_dir))


def expected_periods(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Each zone's periods (source, zone, since, place, ts) from its first reading to the source's last."""
    known_zones = readings.join(zones.select("zone", "tz"), "zone")
    firsts = known_zones.groupBy("source", "zone", "tz").agg(F.min("ts").alias("first"), F.max("ts").alias("newest"))
    spans = firsts.withColumn("last", F.max("newest").over(Window.partitionBy("source")))
    # The window leaves all zones of a source in one task. They are few rows, but each becomes thousands of periods;
    # with their number given, adaptive execution doesn't merge these small partitions again.
    spans = spans.repartition(int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "zone")
    since = F.when(F.col("source") == "price", tf.to_utc(F.lit(QUARTER_HOURLY_SINCE).cast("timestamp_ntz"), F.col("tz")))
    slots = F.sequence(_quarter_start("first"), F.col("last"), _quarter_hours(F.lit(1)))
    expected = spans.withColumn("since", since).withColumn("slots", F.filter(slots, lambda slot: (slot >= F.col("first")) & (
        F.col("since").isNull() | (slot >= F.col("since")) | (F.minute(slot) == 0))))
    return expected.select("source", "zone", "since", F.posexplode("slots").alias("place", "ts"))


def missing_windows(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Runs of periods that no reading (source, zone, ts, known) delivered, from a zone's first reading to the source's last."""
    delivered = readings.where("known").select("source", "zone", "ts").distinct()
    number = F.row_number().over(Window.partitionBy("source", "zone").orderBy("place"))
    length = F.when(F.col("ts") < F.col("since"), _quarter_hours(F.lit(4))).otherwise(_quarter_hours(F.lit(1)))
    periods = expected_periods(readings, zones)
    missing = periods.join(delivered, ["source", "zone", "ts"], "left_anti").withColumn("run", F.col("place") - number)
    return missing.groupBy("source", "zone", "run").agg(
        F.min("ts").alias("start_ts"), F.max(F.col("ts") + length).alias("end_ts"), F.count("*").alias("periods")).drop("run")


def missing_delivery_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stretches of prices, load and generation that were never delivered, to fetch exactly these again."""
    job = Job(spark, sf_dir)

    def delivered(source: str, table: str, known: F.Column) -> DataFrame:
        return job.read(table).select(F.lit(source).alias("source"), "zone", "ts", known.alias("known"))

    has_value = F.col("value").isNotNull() & ~F.isnan("value")
    readings = (delivered("price", "price_readings", has_value).unionByName(delivered("load", "load_readings", has_value))
                .unionByName(delivered("generation", "generation_readings", F.lit(True))))
    return missing_windows(readings, job.read("market_zones"))


PRICE_EPISODES_SQL = f"""
WITH prices AS ({landing.LANDED_PRICES_SQL}),
extreme AS (SELECT zone, ts, price_eur_mwh AS price, CASE WHEN price_eur_mwh < 0 THEN 'negative' ELSE 'spike' END AS kind
            FROM prices WHERE price_eur_mwh < 0 OR price_eur_mwh > {SPIKE_ABOVE}),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY zone ORDER BY ts) <> INTERVAL 15 MINUTE
                              OR kind <> lag(kind) OVER (PARTITION BY zone ORDER BY ts), true) AS is_first FROM extreme),
numbered AS (SELECT *, sum(is_first::INT) OVER (PARTITION BY zone ORDER BY ts) AS episode FROM marked)
SELECT zone, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, kind, count(*) AS slots,
       CASE kind WHEN 'negative' THEN min(price) ELSE max(price) END AS extreme_price, avg(price) AS mean_price
FROM numbered GROUP BY zone, kind, episode
"""

REVISED_DELIVERIES_SQL = f"""
WITH readings AS (
  SELECT zone, 'price_eur_mwh' AS series, ts, value, arrival FROM price_readings
  UNION ALL SELECT zone, 'load_mw', ts, value, arrival FROM load_readings
  UNION ALL SELECT zone, CASE fuel {' '.join(f"WHEN '{name}' THEN '{column}'" for name, column in zip(schemas.FUEL_NAMES, schemas.FUEL_COLUMNS))} END,
                   ts, mw, arrival FROM generation_readings),
ends AS (
  SELECT zone, series, ts, first(CASE WHEN NOT isnan(value) THEN value END ORDER BY arrival) AS stored_value,
         first(CASE WHEN NOT isnan(value) THEN value END ORDER BY arrival DESC) AS newest_value, count(DISTINCT arrival) AS deliveries
  FROM readings WHERE series IS NOT NULL GROUP BY zone, series, ts)
SELECT zone, series, ts, stored_value, newest_value, newest_value - stored_value AS change, deliveries
FROM ends WHERE stored_value IS DISTINCT FROM newest_value
"""

NEWS_IMPACT_SQL = f"""
WITH labels AS ({quality.PARSED_LABELS_SQL}), prices AS ({landing.LANDED_PRICES_SQL}),
heard AS (
  SELECT n.zone, n.fetched_at, l.event_type, l.impact_direction AS way, l.severity_score,
         row_number() OVER (PARTITION BY n.zone, c.headline ORDER BY n.fetched_at, l.response_id) AS turn
  FROM labels l JOIN classifier_responses c USING (response_id) JOIN news_feeds n ON n.feed_id = l.feed_id WHERE l.is_valid),
moves AS (
  SELECT h.*, a.price_eur_mwh - b.price_eur_mwh AS move
  FROM heard h JOIN prices b ON b.zone = h.zone AND b.ts = time_bucket(INTERVAL 15 MINUTE, h.fetched_at)
  JOIN prices a ON a.zone = h.zone AND a.ts = b.ts + INTERVAL 24 HOUR WHERE turn = 1)
SELECT event_type, way AS impact_direction, severity_score, count(*) AS headlines, avg(move) AS mean_move, avg(abs(move)) AS mean_abs_move,
       100 * avg(CASE way WHEN 'UP' THEN (move > 0)::INT WHEN 'DOWN' THEN (move < 0)::INT END) AS hit_rate
FROM moves WHERE move IS NOT NULL GROUP BY ALL
"""

MISSING_DELIVERIES_SQL = f"""
WITH readings AS (
  SELECT 'price' AS source, zone, ts, value IS NOT NULL AND NOT isnan(value) AS known FROM price_readings
  UNION ALL SELECT 'load', zone, ts, value IS NOT NULL AND NOT isnan(value) FROM load_readings
  UNION ALL SELECT 'generation', zone, ts, true FROM generation_readings),
spans AS (SELECT source, zone, tz, min(ts) AS earliest, max(max(ts)) OVER (PARTITION BY source) AS latest
          FROM readings JOIN market_zones USING (zone) GROUP BY source, zone, tz),
slots AS (SELECT source, zone, earliest, timezone('UTC', timezone(tz, TIMESTAMP '{QUARTER_HOURLY_SINCE}')) AS since,
                 unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, earliest), latest, INTERVAL 15 MINUTE)) AS ts FROM spans),
periods AS (SELECT source, zone, ts, source = 'price' AND ts < since AS hourly FROM slots
            WHERE ts >= earliest AND (source <> 'price' OR ts >= since OR minute(ts) = 0)),
marked AS (SELECT p.*, d.ts IS NULL AS missing, count(d.ts) OVER (PARTITION BY p.source, p.zone ORDER BY p.ts) AS delivered_before
           FROM periods p LEFT JOIN (SELECT DISTINCT source, zone, ts FROM readings WHERE known) d
           ON d.source = p.source AND d.zone = p.zone AND d.ts = p.ts)
SELECT source, zone, min(ts) AS start_ts, max(ts + CASE WHEN hourly THEN INTERVAL 1 HOUR ELSE INTERVAL 15 MINUTE END) AS end_ts, count(*) AS periods
FROM marked WHERE missing GROUP BY source, zone, delivered_before
"""
