"""Time-series regularisation operators on tables keyed by (series keys, ts).

All windows partition by the series keys (``zone`` by default), so one
series' history sits in one task while different zones spread across the
cluster; the span of a series is bounded (the market history), and the data
grows by adding zones.  Offsets and frames count rows, not time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridcast.functions.timefns import SLOT_MINUTES

KEYS = ("zone",)


def series_window(keys: Sequence[str] = KEYS, ts: str = "ts"):
    return Window.partitionBy(*keys).orderBy(ts)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the values of the row that sorts first by ``order``.

    A grouped ``min_by`` runs a partial aggregation before the shuffle, so a
    key repeated many times (re-deliveries, copied files) is collapsed on the
    map side; ``dropDuplicates`` would keep an arbitrary row instead.
    """
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*values), F.struct(*order)).alias("_first"))
            .select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values]))


def resample_ffill(df: DataFrame, values: Sequence[str], keys: Sequence[str] = KEYS, ts: str = "ts",
                   step_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Every slot from a series' first to its last row takes the latest row at or before it.

    The lattice starts at the series' first timestamp.  Each row covers the
    slots up to the next row, so an hourly reading fills its four quarter
    hours and a NULL reading stays NULL (whole rows are carried, not values).
    """
    step = step_minutes * 60
    w = series_window(keys, ts)
    first = F.min(ts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.lead(ts).over(w)
    staged = df.select(*keys, ts, *values, first.alias("_first"), nxt.alias("_next"))
    off = F.timestamp_diff("SECOND", F.col("_first"), F.col(ts))
    lo = F.ceil(off / step)
    hi = F.when(F.col("_next").isNull(), F.floor(off / step)).otherwise(
        F.ceil(F.timestamp_diff("SECOND", F.col("_first"), F.col("_next")) / step) - 1)
    ks = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    return (staged.select(*keys, "_first", *values, F.explode(ks).alias("_k"))
            .select(*keys, F.timestamp_add("SECOND", F.col("_k") * step, F.col("_first")).alias(ts),
                    *values))


def fill_gaps(df: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts",
              step_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Regular grid: add every missing slot between a series' rows, all other columns NULL.

    One pass: each row expands into itself plus the empty slots up to the
    next row, so no spine table and no join are needed.
    """
    step = step_minutes * 60
    others = [c for c in df.columns if c not in (*keys, ts)]
    nxt = F.col("_next")
    n_missing = F.when(nxt.isNull(), F.lit(0)).otherwise(
        F.ceil(F.timestamp_diff("SECOND", F.col(ts), nxt) / step) - 1)
    staged = (df.withColumn("_next", F.lead(ts).over(series_window(keys, ts)))
              .withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), n_missing.cast("bigint")))))
    return staged.select(
        *keys,
        F.timestamp_add("SECOND", F.col("_k") * step, F.col(ts)).alias(ts),
        *[F.when(F.col("_k") == 0, F.col(c)).alias(c) for c in others],
    )


def ffill_limit(df: DataFrame, cols: Sequence[str], limit: int, keys: Sequence[str] = KEYS,
                ts: str = "ts") -> DataFrame:
    """Per column, fill a NULL from the latest non-NULL value at most ``limit`` rows above.

    The latest value is carried along with its row number in a running frame,
    which takes the same work per row whatever the limit.
    """
    w = series_window(keys, ts)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = df.withColumn("_row", F.row_number().over(w))
    known = {f"_known_{c}": F.last(F.when(F.col(c).isNotNull(), F.struct("_row", c)), ignorenulls=True).over(running)
             for c in cols}
    near = {c: F.when(F.col("_row") - F.col(f"_known_{c}")["_row"] <= limit, F.col(f"_known_{c}")[c]) for c in cols}
    return numbered.withColumns(known).withColumns(near).drop("_row", *known)


def interpolate_time(df: DataFrame, col: str, keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """Fill NULLs of ``col`` linearly in time between the nearest values before and after.

    Leading NULLs stay; trailing NULLs take the last value.  The next value
    comes from a descending running frame rather than a frame that ends at
    unbounded following, which Spark would recompute for every row.
    """
    known = F.when(F.col(col).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(col).alias("v")))
    asc = Window.partitionBy(*keys).orderBy(F.col(ts).asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    prev = F.last(known, ignorenulls=True).over(asc)
    nxt = F.last(known, ignorenulls=True).over(desc)
    staged = df.withColumns({"_prev": prev, "_next": nxt})
    p_t, p_v, n_t, n_v = (F.col("_prev.t"), F.col("_prev.v"), F.col("_next.t"), F.col("_next.v"))
    frac = (F.timestamp_diff("SECOND", p_t, F.col(ts)).cast("double")
            / F.timestamp_diff("SECOND", p_t, n_t).cast("double"))
    filled = (F.when(F.col(col).isNotNull(), F.col(col))
              .when(F.col("_prev").isNull(), F.lit(None))
              .when(F.col("_next").isNull(), p_v)
              .otherwise(p_v + (n_v - p_v) * frac))
    return staged.withColumn(col, filled).drop("_prev", "_next")


def lag_rows(c: str, n: int, keys: Sequence[str] = KEYS, ts: str = "ts") -> Column:
    return F.lag(c, n).over(series_window(keys, ts))


def lead_rows(c: str, n: int, keys: Sequence[str] = KEYS, ts: str = "ts") -> Column:
    return F.lead(c, n).over(series_window(keys, ts))


def rolling_full(agg, c: str, n: int, keys: Sequence[str] = KEYS, ts: str = "ts") -> Column:
    """``agg`` over the ``n`` rows ending here; NULL unless all ``n`` values are present."""
    frame = series_window(keys, ts).rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def rolling_zscore(c: str, n: int, keys: Sequence[str] = KEYS, ts: str = "ts") -> Column:
    """``(x - mean) / sample sd`` over the ``n`` rows ending here.

    NULL unless all ``n`` values are present and the deviation is above 0.
    """
    frame = series_window(keys, ts).rowsBetween(-(n - 1), Window.currentRow)
    mean = F.avg(c).over(frame)
    sd = F.stddev_samp(c).over(frame)
    full = F.count(c).over(frame) == n
    return F.when(full & (sd > 0), (F.col(c) - mean) / sd)


def with_running_mean(df: DataFrame, c: str, n: int, out: str, keys: Sequence[str] = KEYS,
                      ts: str = "ts") -> DataFrame:
    """Trailing mean of ``c`` over ``n`` rows from running sums (O(1) per row for wide frames).

    NULL unless the ``n`` rows ending here all hold a value.
    """
    w = series_window(keys, ts)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumns({
        "_rs": F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(run),
        "_rk": F.count(c).over(run),
    })
    s_prev = F.coalesce(F.lag("_rs", n).over(w), F.lit(0.0))
    k_prev = F.coalesce(F.lag("_rk", n).over(w), F.lit(0))
    return (staged.withColumn(out, F.when(F.col("_rk") - k_prev == n, (F.col("_rs") - s_prev) / n))
            .drop("_rs", "_rk"))
