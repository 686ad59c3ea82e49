"""Reports and model inputs beside the feature table: monthly generation, drifting features, classified news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridcast.functions import timefns as tf
from gridcast.functions.json_checks import parse_labels
from gridcast.jobs.common import Job
from gridcast.jobs.features import MASTER_FEATURES_SQL, master_table
from gridcast.jobs.quality import PARSED_LABELS_SQL
from gridcast.schemas import FEATURES
from gridcast.sources.readers import nan_to_null

GENERATED, CONSUMED = "Actual Aggregated", "Actual Consumption"
#: Least share of a bin, so that an empty one gives a finite drift.
LEAST_SHARE = 0.0001
DAY_MICROS = 24 * 3600 * 1_000_000
#: Generation readings that one task groups: nearly each is a group of its own, which its task holds in memory.
READINGS_PER_TASK = 500_000


def first_readings(readings: DataFrame, per_task: int = READINGS_PER_TASK) -> DataFrame:
    """The known generation value that arrived first for each zone, time, fuel and measure.

    The readings are dealt out by zone and time before they are grouped, into
    more tasks the more there are, so that no task's memory grows with them.
    """
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, -(-readings.count() // per_task))
    known = nan_to_null(readings, ["mw"]).where(F.col("mw").isNotNull()).repartition(tasks, "zone", "ts")
    return known.groupBy("zone", "ts", F.lower("fuel").alias("fuel"), "measure").agg(F.min_by("mw", "arrival").alias("mw"))


def monthly_generation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Energy, share and delivered periods of every production type, per zone and local month."""
    job = Job(spark, sf_dir)
    local = first_readings(job.read("generation_readings")).join(job.read("market_zones").select("zone", "tz"), "zone")
    generated, consumed = (F.col("measure") == m for m in (GENERATED, CONSUMED))
    months = local.groupBy("zone", F.trunc(tf.to_local("ts", "tz"), "month").alias("month"), "fuel").agg(
        F.coalesce(F.sum(F.when(generated, F.col("mw") / 4)), F.lit(0.0)).alias("generated_mwh"),
        F.coalesce(F.sum(F.when(consumed, F.col("mw") / 4)), F.lit(0.0)).alias("consumed_mwh"),
        F.count_if(generated).alias("periods"),
    )
    total = F.sum("generated_mwh").over(Window.partitionBy("zone", "month"))
    share = F.try_divide(100 * F.col("generated_mwh"), total)
    return months.select("zone", "month", "fuel", "generated_mwh", "consumed_mwh", share.alias("share_pct"), "periods")


def feature_drift(master: DataFrame, days: int = 7) -> DataFrame:
    """Per zone and feature, how far its last ``days`` days are from the rows before (population stability index).

    Bins are cut at the tenths of the earlier rows' values; NULLs have their
    own. Everything follows from one histogram of distinct values per feature.
    """
    newest = F.max("ts").over(Window.partitionBy("zone"))
    marked = master.select("zone", (F.col("ts") > newest - F.expr(f"INTERVAL {days} DAYS")).alias("is_recent"), *(F.col(c).cast("double").alias(c) for c in FEATURES))
    values = marked.unpivot(["zone", "is_recent"], FEATURES, "feature", "value").groupBy("zone", "feature", "value").agg(
        F.count_if(~F.col("is_recent")).alias("base"), F.count_if("is_recent").alias("recent"))
    series = Window.partitionBy("zone", "feature")
    up_to = series.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("value").isNotNull(), F.col("base")).otherwise(0)
    binned = (
        values.withColumns({"known": F.nullif(F.sum(known).over(series), F.lit(0)), "upto": F.sum(known).over(up_to),
                            "base_rows": F.sum("base").over(series), "recent_rows": F.sum("recent").over(series)})
        # A value is a limit if the share of values up to it reaches a further tenth, the last one aside.
        .withColumn("limit", F.expr("least(9, 10 * upto div known) > least(9, 10 * (upto - base) div known) AND value IS NOT NULL"))
        .withColumn("bin", F.when(F.col("value").isNotNull(), F.count_if("limit").over(up_to) - F.coalesce(F.col("limit"), F.lit(False)).cast("int")).otherwise(-1))
    )
    shares = binned.where("base_rows > 0").groupBy("zone", "feature", "base_rows", "recent_rows", "bin").agg(
        F.greatest(F.sum("base") / F.col("base_rows"), F.lit(LEAST_SHARE)).alias("b"),
        F.greatest(F.sum("recent") / F.col("recent_rows"), F.lit(LEAST_SHARE)).alias("r"))
    return shares.groupBy("zone", "feature", "base_rows", "recent_rows").agg(
        F.sum((F.col("r") - F.col("b")) * F.log(F.col("r") / F.col("b"))).alias("drift"))


def feature_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which model inputs of the last week look unlike the history before it."""
    return feature_drift(master_table(Job(spark, sf_dir)))


def news_features(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """For each row (zone, ts), the labels (zone, requested_at, impact_direction, severity_score) of the 24 hours up to it.

    Rows and labels stand in one series per zone, over which a window of a day
    slides; labels of the same moment are added up before.
    """
    severity = F.col("severity_score")
    added = {
        "headlines": (F.count("*"), F.sum, "bigint"),
        "up_severity": (F.sum(F.when(F.col("impact_direction") == "UP", severity)), F.sum, "bigint"),
        "down_severity": (F.sum(F.when(F.col("impact_direction") == "DOWN", severity)), F.sum, "bigint"),
        "max_severity": (F.max(severity), F.max, "int"),
    }
    moments = labels.groupBy("zone", F.col("requested_at").alias("ts")).agg(*(a.cast(t).alias(c) for c, (a, _, t) in added.items()))
    series = moments.withColumn("is_row", F.lit(False)).unionByName(rows.select("zone", "ts", F.lit(True).alias("is_row")), allowMissingColumns=True)
    day = Window.partitionBy("zone").orderBy("at").rangeBetween(1 - DAY_MICROS, 0)
    counted = series.withColumn("at", F.unix_micros(F.col("ts").cast("timestamp"))).select(
        "zone", "ts", "is_row", *(F.coalesce(over(c).over(day), F.lit(0)).cast(t).alias(c) for c, (_, over, t) in added.items()))
    return counted.where("is_row").drop("is_row")


def build_news_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much price-raising and price-lowering news each feature row had in the 24 hours before it.

    A headline that a zone's feeds repeat counts once, when it was first classified.
    """
    job = Job(spark, sf_dir)
    responses = job.read("classifier_responses")
    valid = parse_labels(responses).where("is_valid").select("response_id", "impact_direction", "severity_score")
    labels = (valid.join(responses.select("response_id", "feed_id", "headline", "requested_at"), "response_id")
              .join(job.read("news_feeds").select("feed_id", "zone"), "feed_id").where(F.col("requested_at").isNotNull()))
    first = F.min_by(F.struct("requested_at", "impact_direction", "severity_score"), F.struct("requested_at", "response_id"))
    return news_features(master_table(job), labels.groupBy("zone", "headline").agg(first.alias("l")).select("zone", "l.*"))


# ---- DuckDB statements of the same results --------------------------------------------
MONTHLY_GENERATION_SQL = f"""
WITH first AS (
  SELECT zone, ts, lower(fuel) AS fuel, measure, min_by(mw, arrival) AS mw
  FROM generation_readings WHERE mw IS NOT NULL AND NOT isnan(mw) GROUP BY ALL),
months AS (
  SELECT zone, CAST(date_trunc('month', timezone(tz, ts AT TIME ZONE 'UTC')) AS DATE) AS month, fuel,
    coalesce(sum(mw / 4) FILTER (measure = '{GENERATED}'), 0) AS generated_mwh,
    coalesce(sum(mw / 4) FILTER (measure = '{CONSUMED}'), 0) AS consumed_mwh,
    count(*) FILTER (measure = '{GENERATED}') AS periods
  FROM first JOIN market_zones USING (zone) GROUP BY ALL)
SELECT zone, month, fuel, generated_mwh, consumed_mwh,
  100 * generated_mwh / nullif(sum(generated_mwh) OVER (PARTITION BY zone, month), 0) AS share_pct, periods
FROM months
"""

_VALUES_SQL = " UNION ALL ".join(f"SELECT zone, recent, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM marked" for c in FEATURES)

FEATURE_DRIFT_SQL = f"""
WITH marked AS (SELECT *, ts > max(ts) OVER (PARTITION BY zone) - INTERVAL 7 DAY AS recent FROM ({MASTER_FEATURES_SQL})),
v AS ({_VALUES_SQL}),
ranked AS (SELECT *, count(*) OVER (PARTITION BY zone, feature ORDER BY value) AS upto, count(*) OVER (PARTITION BY zone, feature) AS known
           FROM v WHERE NOT recent AND value IS NOT NULL),
limits AS (SELECT DISTINCT zone, feature, min(value) AS lim FROM ranked, range(1, 10) k(k) WHERE 10 * upto >= k * known GROUP BY zone, feature, k),
binned AS (SELECT zone, feature, recent, CASE WHEN value IS NULL THEN -1 ELSE len(list_filter(lims, lambda x: x < value)) END AS bin
           FROM v LEFT JOIN (SELECT zone, feature, list(lim) AS lims FROM limits GROUP BY ALL) USING (zone, feature)),
sizes AS (SELECT zone, count(*) FILTER (NOT recent) AS base_rows, count(*) FILTER (recent) AS recent_rows FROM marked GROUP BY zone),
shares AS (SELECT zone, feature, base_rows, recent_rows,
             greatest(count(*) FILTER (NOT recent) / base_rows, {LEAST_SHARE}) AS b, greatest(count(*) FILTER (recent) / recent_rows, {LEAST_SHARE}) AS r
           FROM binned JOIN sizes USING (zone) WHERE base_rows > 0 GROUP BY zone, feature, base_rows, recent_rows, bin)
SELECT zone, feature, base_rows, recent_rows, sum((r - b) * ln(r / b)) AS drift FROM shares GROUP BY ALL
"""

NEWS_FEATURES_SQL = f"""
WITH m AS ({MASTER_FEATURES_SQL}),
labels AS (
  SELECT f.zone, r.requested_at, p.impact_direction, p.severity_score
  FROM ({PARSED_LABELS_SQL}) p JOIN classifier_responses r USING (response_id) JOIN news_feeds f ON f.feed_id = r.feed_id
  WHERE p.is_valid AND r.requested_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.zone, r.headline ORDER BY r.requested_at, r.response_id) = 1)
SELECT m.zone, m.ts, count(l.zone) AS headlines,
  CAST(coalesce(sum(severity_score) FILTER (impact_direction = 'UP'), 0) AS BIGINT) AS up_severity,
  CAST(coalesce(sum(severity_score) FILTER (impact_direction = 'DOWN'), 0) AS BIGINT) AS down_severity,
  coalesce(max(severity_score), 0) AS max_severity
FROM m LEFT JOIN labels l ON l.zone = m.zone AND l.requested_at <= m.ts AND l.requested_at > m.ts - INTERVAL 24 HOUR
GROUP BY m.zone, m.ts
"""
