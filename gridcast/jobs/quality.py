"""Data-quality and diagnostic jobs, and the price and grid snapshots for the dashboard.

The checks scan whole tables and return reports (an empty report means the
check holds) instead of asserting on a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, FloatType

from gridcast import schemas
from gridcast.functions import json_checks
from gridcast.functions import timefns as tf
from gridcast.jobs import features as features_sql
from gridcast.jobs import landing as landing_sql
from gridcast.jobs.common import CLOCK_SQL, Job, lit_ts
from gridcast.jobs.features import master_table
from gridcast.jobs.landing import landed
from gridcast.operators import timeseries as tsops
from gridcast.plans.features import with_local_time

LANDING_TABLES = ["market_zones", "price_readings", "load_readings", "generation_readings", "weather_packed",
                  "weather_archive", "news_feeds", "classifier_responses", "forecast_requests"]


def cadence_breaks(df: DataFrame, step_minutes: int = 15) -> DataFrame:
    """Neighbouring rows of a series that are not exactly ``step_minutes`` apart."""
    prev = tsops.lag_rows("ts", 1)
    s = df.select("zone", prev.alias("prev_ts"), "ts")
    gap = F.timestamp_diff("MINUTE", F.col("prev_ts"), F.col("ts"))
    exact = F.timestamp_diff("SECOND", F.col("prev_ts"), F.col("ts")) == step_minutes * 60
    return s.where(F.col("prev_ts").isNotNull() & ~exact).select("zone", "prev_ts", "ts", gap.alias("gap_minutes"))


def check_cadence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of neighbouring feature rows of a zone that are not 15 minutes apart."""
    return cadence_breaks(master_table(Job(spark, sf_dir)))


def target_misalignment(df: DataFrame) -> DataFrame:
    """Rows whose target is not the price 96 rows later, or not the price 24 hours later."""
    rows_later = tsops.lead_rows("price_eur_mwh", 96)
    later = df.select("zone", (F.col("ts") - F.expr("INTERVAL 24 HOURS")).alias("ts"),
                      F.col("price_eur_mwh").alias("price_24h_later"))
    s = (df.select("zone", "ts", schemas.TARGET, rows_later.alias("price_96_rows_later"))
         .join(later, ["zone", "ts"], "left"))
    t = F.col(schemas.TARGET)
    s = s.withColumns({"matches_rows": t.eqNullSafe(F.col("price_96_rows_later")),
                       "matches_time": t.eqNullSafe(F.col("price_24h_later"))})
    return s.where(~F.col("matches_rows") | ~F.col("matches_time")).select(
        "zone", "ts", schemas.TARGET, "price_96_rows_later", "price_24h_later", "matches_rows", "matches_time")


def check_target_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature rows whose target is not the price 96 rows later or not the price 24 hours later."""
    return target_misalignment(master_table(Job(spark, sf_dir)))


def freshness(prices: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """Per zone of ``zones``: newest price ts, its local date, today's local date, and whether it is fresh."""
    newest = prices.groupBy("zone").agg(F.max("ts").alias("newest_ts"))
    z = zones.select("zone", "tz").join(newest, "zone", "left")
    nl = F.to_date(tf.to_local(F.col("newest_ts"), F.col("tz")))
    tl = F.to_date(tf.to_local(lit_ts(as_of), F.col("tz")))
    return z.select("zone", "newest_ts", nl.alias("newest_local_date"), tl.alias("today_local_date"),
                    F.coalesce(nl >= tl, F.lit(False)).alias("is_fresh"))


def check_freshness(spark: SparkSession, sf_dir: str, as_of=None) -> DataFrame:
    """Whether each zone's stored prices reach today's local date at the clock."""
    job = Job(spark, sf_dir)
    return freshness(landed(job, "day_ahead_prices"), job.read("market_zones"), as_of or job.clock())


def _row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of each landing table, one row per table."""
    job = Job(spark, sf_dir)
    parts = [job.read(t).groupBy().count().select(F.lit(t).alias("table_name"),
                                                   F.col("count").cast("bigint").alias("row_count"))
             for t in LANDING_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of every landing table (repeated rows counted each time; empty tables give 0)."""
    return _row_counts(spark, sf_dir)


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """NULLs per top-level column (NaN counts for DOUBLE columns; only a NULL array counts)."""
    aggs = [F.count("*").alias("_rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    cols = [f.name for f in df.schema.fields]
    long = wide.select(F.col("_rows").alias("row_count"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count")) for c in cols
    ])).alias("c"))
    return long.select(F.lit(table).alias("table_name"), "c.column_name", "c.null_count",
                       F.col("row_count").cast("bigint"))


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing values in every column of every landing table."""
    job = Job(spark, sf_dir)
    out = None
    for t in LANDING_TABLES:
        p = null_counts(job.read(t), t)
        out = p if out is None else out.unionByName(p)
    return out


def validate_forecast_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each forecast request against the 16-field request contract."""
    return json_checks.validate_requests(Job(spark, sf_dir).read("forecast_requests"))


def parse_news_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The headline classifier's raw replies parsed into a label with a validity flag."""
    return json_checks.parse_labels(Job(spark, sf_dir).read("classifier_responses"))


def latest_complete(master: DataFrame) -> DataFrame:
    """Per zone, the newest feature row with price, renewables and residual load all present."""
    cols = ["zone", "ts", "price_eur_mwh", "total_renewable", "residual_load"]
    ok = master.select(*cols).dropna(subset=cols[2:])
    newest = ok.groupBy("zone").agg(F.max_by(F.struct(*cols[1:]), "ts").alias("r"))
    return newest.select("zone", "r.*").withColumn("load_mw", F.col("total_renewable") + F.col("residual_load"))


def latest_grid_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each zone's newest feature row with price, renewables and residual load known."""
    return latest_complete(master_table(Job(spark, sf_dir)))


def price_ledger(prices: DataFrame, zones: DataFrame, as_of, keep_missing: bool = False) -> DataFrame:
    """Prices from the local midnight of the clock's local date onward, with negative and active flags."""
    p = with_local_time(prices, zones)
    midnight = tf.to_utc(F.to_date(tf.to_local(lit_ts(as_of), F.col("tz"))).cast("timestamp_ntz"), F.col("tz"))
    p = p.where(F.col("ts") >= midnight)
    if not keep_missing:
        p = p.where(F.col("price_eur_mwh").isNotNull())
    now = lit_ts(as_of)
    return p.select(
        "zone", "ts", tf.hhmm(F.col("local_ts")).alias("slot_label"), "price_eur_mwh",
        F.coalesce(F.col("price_eur_mwh") < 0, F.lit(False)).alias("is_negative"),
        ((F.col("ts") <= now) & (now < F.col("ts") + F.expr("INTERVAL 15 MINUTES"))).alias("is_active"))


def price_ledger_today(spark: SparkSession, sf_dir: str, as_of=None, keep_missing: bool = False) -> DataFrame:
    """Today's quarter-hour prices per zone from local midnight, marking negatives and the active slot."""
    job = Job(spark, sf_dir)
    return price_ledger(landed(job, "day_ahead_prices"), job.read("market_zones"), as_of or job.clock(),
                        keep_missing)


# ---- DuckDB statements of the same results --------------------------------------------
CADENCE_BREAKS_SQL = f"""
WITH m AS ({features_sql.MASTER_FEATURES_SQL}),
p AS (SELECT zone, lag(ts) OVER (PARTITION BY zone ORDER BY ts) AS prev_ts, ts FROM m)
SELECT zone, prev_ts, ts, CAST(date_diff('minute', prev_ts, ts) AS BIGINT) AS gap_minutes
FROM p WHERE prev_ts IS NOT NULL AND epoch(ts - prev_ts) <> 900
"""

TARGET_MISALIGNMENT_SQL = f"""
WITH m AS ({features_sql.MASTER_FEATURES_SQL}),
s AS (
  SELECT a.zone, a.ts, a.target_price_24h_ahead,
         lead(a.price_eur_mwh, 96) OVER (PARTITION BY a.zone ORDER BY a.ts) AS price_96_rows_later
  FROM m a
),
j AS (
  SELECT s.*, b.price_eur_mwh AS price_24h_later FROM s
  LEFT JOIN m b ON b.zone = s.zone AND b.ts = s.ts + INTERVAL 24 HOUR
)
SELECT zone, ts, target_price_24h_ahead, price_96_rows_later, price_24h_later,
       target_price_24h_ahead IS NOT DISTINCT FROM price_96_rows_later AS matches_rows,
       target_price_24h_ahead IS NOT DISTINCT FROM price_24h_later AS matches_time
FROM j
WHERE NOT (target_price_24h_ahead IS NOT DISTINCT FROM price_96_rows_later)
   OR NOT (target_price_24h_ahead IS NOT DISTINCT FROM price_24h_later)
"""

FRESHNESS_SQL = f"""
WITH prices AS ({landing_sql.LANDED_PRICES_SQL}),
n AS (SELECT zone, max(ts) AS newest_ts FROM prices GROUP BY zone),
z AS (
  SELECT z.zone, n.newest_ts,
    CAST(timezone(z.tz, n.newest_ts AT TIME ZONE 'UTC') AS DATE) AS newest_local_date,
    CAST(timezone(z.tz, {CLOCK_SQL} AT TIME ZONE 'UTC') AS DATE) AS today_local_date
  FROM market_zones z LEFT JOIN n USING (zone)
)
SELECT zone, newest_ts, newest_local_date, today_local_date,
       coalesce(newest_local_date >= today_local_date, false) AS is_fresh
FROM z
"""

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in LANDING_TABLES)

LATEST_SNAPSHOT_SQL = f"""
WITH m AS ({features_sql.MASTER_FEATURES_SQL}),
ok AS (
  SELECT zone, ts, price_eur_mwh, total_renewable, residual_load,
         row_number() OVER (PARTITION BY zone ORDER BY ts DESC) AS rn
  FROM m WHERE price_eur_mwh IS NOT NULL AND total_renewable IS NOT NULL AND residual_load IS NOT NULL
)
SELECT zone, ts, price_eur_mwh, total_renewable, residual_load, total_renewable + residual_load AS load_mw
FROM ok WHERE rn = 1
"""

PRICE_LEDGER_SQL = f"""
WITH prices AS ({landing_sql.LANDED_PRICES_SQL}),
c AS (SELECT {CLOCK_SQL} AS as_of),
p AS (
  SELECT p.*, z.tz, timezone(z.tz, p.ts AT TIME ZONE 'UTC') AS local_ts,
    CAST(CAST(timezone(z.tz, c.as_of AT TIME ZONE 'UTC') AS DATE) AS TIMESTAMP) AS local_midnight, c.as_of
  FROM prices p JOIN market_zones z USING (zone), c
)
SELECT zone, ts, strftime(local_ts, '%H:%M') AS slot_label, price_eur_mwh,
       coalesce(price_eur_mwh < 0, false) AS is_negative,
       ts <= as_of AND as_of < ts + INTERVAL 15 MINUTE AS is_active
FROM p
WHERE ts >= CAST(timezone('UTC', timezone(tz, local_midnight)) AS TIMESTAMP) AND price_eur_mwh IS NOT NULL
"""

PARSED_LABELS_SQL = """
WITH v AS (
  SELECT response_id, feed_id, item_pos, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM classifier_responses
), f AS (
  SELECT response_id, feed_id, item_pos,
    CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END
      AS event_type,
    CASE WHEN json_type(j, '$.impact_direction') = 'VARCHAR' THEN json_extract_string(j, '$.impact_direction') END
      AS impact_direction,
    CASE WHEN json_type(j, '$.severity_score') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.severity_score') AS INTEGER) END AS severity_score
  FROM v
)
SELECT *,
  coalesce(regexp_full_match(event_type, '\\S+( \\S+){0,2}'), false)
  AND coalesce(impact_direction IN ('UP', 'DOWN', 'FLAT'), false)
  AND coalesce(severity_score BETWEEN 1 AND 5, false) AS is_valid
FROM f
"""


def _request_field_sql(key: str, integer: bool) -> str:
    p = f"'$.{key}'"
    num = (f"CASE WHEN json_type(j, {p}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, {p}) AS DOUBLE) "
           f"WHEN json_type(j, {p}) = 'VARCHAR' AND regexp_full_match(json_extract_string(j, {p}), "
           f"'{json_checks.INT_TEXT if integer else json_checks.NUM_TEXT}') "
           f"THEN TRY_CAST(json_extract_string(j, {p}) AS DOUBLE) END")
    if integer:
        num = f"CASE WHEN ({num}) = floor({num}) THEN {num} END"
    return num


def _request_check_sql() -> str:
    miss, wrong = [], []
    for k in schemas.REQUEST_FIELDS:
        present = f"(j IS NOT NULL AND json_exists(j, '$.{k}'))"
        ok = f"(({_request_field_sql(k, k in schemas.REQUEST_INT_FIELDS)}) IS NOT NULL)"
        miss.append(f"CASE WHEN NOT {present} THEN '{k}' END")
        wrong.append(f"CASE WHEN {present} AND NOT {ok} THEN '{k}' END")
    m = "list_sort(list_filter([" + ", ".join(miss) + "], lambda x: x IS NOT NULL))"
    w = "list_sort(list_filter([" + ", ".join(wrong) + "], lambda x: x IS NOT NULL))"
    return f"""
WITH v AS (
  SELECT request_id, zone, received_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM forecast_requests
), c AS (
  SELECT request_id, zone, received_at, {m} AS missing_keys, {w} AS wrong_type_keys FROM v
)
SELECT *, len(missing_keys) = 0 AND len(wrong_type_keys) = 0 AS is_valid FROM c
"""


VALIDATED_REQUESTS_SQL = _request_check_sql()


def _null_profile_sql() -> str:
    parts = []
    for t in LANDING_TABLES:
        for f in schemas.LANDING[t].fields:
            miss = f"{f.name} IS NULL"
            if isinstance(f.dataType, DoubleType):
                miss = f"({f.name} IS NULL OR isnan({f.name}))"
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {miss}) AS BIGINT) AS null_count, "
                         f"CAST(count(*) AS BIGINT) AS row_count FROM {t}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()
