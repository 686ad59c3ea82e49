"""Grid operators: renewable share, residual load and supply anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridcast.operators import timeseries as tsops

SHOCK = "supply_shock"
OVERSUPPLY = "oversupply"
NORMAL = "normal"


def renewable_features(df: DataFrame) -> DataFrame:
    """total_renewable = wind onshore + offshore + solar; penetration = total / load; residual = load - total.

    NULLs propagate; a load of 0 gives a NULL penetration instead of an error.
    """
    total = F.col("wind_onshore") + F.col("wind_offshore") + F.col("solar")
    return df.withColumns({
        "total_renewable": total,
        "renewable_penetration": F.try_divide(total, F.col("load_mw")),
        "residual_load": F.col("load_mw") - total,
    })


def solar_features(solar: F.Column, load: F.Column) -> dict[str, F.Column]:
    """``solar / (load + 1)`` and ``solar`` squared; NULL where a part is NULL or the divisor is 0.

    The master table passes irradiance and ``residual + total`` as load; the
    stress rebuild passes solar generation and the actual load.
    """
    return {
        "solar_penetration_ratio": F.try_divide(solar, load + F.lit(1.0)),
        "solar_squared": solar * solar,
    }


def classify_anomaly(z: F.Column, threshold: float = 3.0) -> F.Column:
    """'supply_shock' above +threshold, 'oversupply' below -threshold, else 'normal' (NULL too)."""
    return (F.when(z > threshold, F.lit(SHOCK))
            .when(z < -threshold, F.lit(OVERSUPPLY))
            .otherwise(F.lit(NORMAL)))


FILL_ROWS = 32
WINDOW_ROWS = 96
RENEWABLES = ("wind_onshore", "wind_offshore", "solar")


def fill_grid(joined: DataFrame, limit: int = FILL_ROWS) -> DataFrame:
    """Fill missing renewables and load from at most ``limit`` rows above.

    Solar power is often not reported at night, and some zones have no
    offshore wind: a fuel that the zone hasn't reported up to a row counts as 0.
    """
    running = tsops.series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reported = joined.withColumns({f"_{c}": F.count(c).over(running) > 0 for c in RENEWABLES})
    filled = tsops.ffill_limit(reported, [*RENEWABLES, "load_mw"], limit)
    return filled.withColumns({c: F.when(F.col(f"_{c}"), F.col(c)).otherwise(0.0) for c in RENEWABLES}).drop(
        *[f"_{c}" for c in RENEWABLES])


def score_slots(joined: DataFrame, window: int = WINDOW_ROWS, threshold: float = 3.0) -> DataFrame:
    """The residual-load z-score of every grid slot against the trailing day, and its kind."""
    z = tsops.rolling_zscore("residual_load", window)
    return (renewable_features(fill_grid(joined))
            .select("zone", "ts", "total_renewable", "residual_load", z.alias("z_score"))
            .withColumn("kind", classify_anomaly(F.col("z_score"), threshold)))


def join_grid(generation: DataFrame, load: DataFrame) -> DataFrame:
    """Slots that both tables hold, with the renewables and the load.

    Both are repartitioned by zone once; the join and all windows by zone
    after it reuse that partitioning, so there is no further exchange.
    """
    return (generation.select("zone", "ts", *RENEWABLES).repartition("zone")
            .join(load.select("zone", "ts", "load_mw").repartition("zone"), ["zone", "ts"], "inner"))


def grid_anomalies(generation: DataFrame, load: DataFrame, window: int = WINDOW_ROWS,
                   threshold: float = 3.0) -> DataFrame:
    """Every joined (zone, ts) with its residual-load z-score against the trailing day, and its kind."""
    return score_slots(join_grid(generation, load), window, threshold)


def latest_status(anomalies: DataFrame) -> DataFrame:
    """Each zone's newest scored slot only (the live monitor's view)."""
    newest = anomalies.groupBy("zone").agg(F.max_by(F.struct(*anomalies.columns), "ts").alias("r"))
    return newest.select("r.*")
