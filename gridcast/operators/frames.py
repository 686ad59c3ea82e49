"""Small frame operators: conforming columns, time slices, edge rows, cleaning and schema checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def conform_columns(df: DataFrame, mapping: Mapping[str, str], defaults: Mapping[str, object]) -> DataFrame:
    """Rename by ``mapping``, keep only the target columns, and add missing ones with their default.

    ``defaults`` lists every target column with the value it takes when absent
    (0 for a stress rebuild, None for landing).
    """
    renamed = df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
    cols = []
    for c, default in defaults.items():
        if c in renamed.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(default).cast("double").alias(c))
    keys = [k for k in ("zone", "ts") if k in renamed.columns]
    return renamed.select(*keys, *cols)


def time_slice(df: DataFrame, lo=None, hi=None, ts: str = "ts") -> DataFrame:
    """Rows with lo <= ts <= hi; either bound may be open (None)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(ts) >= F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        cond = cond & (F.col(ts) <= F.lit(hi).cast("timestamp_ntz"))
    return df.where(cond)


def edge_rows(df: DataFrame, n: int, newest: bool = True, keys: Sequence[str] = ("zone",),
              ts: str = "ts") -> DataFrame:
    """The newest (or oldest) ``n`` rows of each series (planned as a per-group window limit)."""
    order = F.col(ts).desc() if newest else F.col(ts).asc()
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def clean_numbers(df: DataFrame, cols: Sequence[str] | None = None, scale: int | None = None) -> DataFrame:
    """NaN to NULL in floating columns, optionally rounded to ``scale`` decimals (half up)."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    cols = floats if cols is None else [c for c in cols if c in floats]

    def clean(c: str) -> F.Column:
        v = F.nanvl(F.col(c), F.lit(None).cast("double"))
        return F.round(v, scale) if scale is not None else v

    return df.withColumns({c: clean(c) for c in cols})


def check_contract(df: DataFrame, schema: StructType, required: Sequence[str] | None = None) -> DataFrame:
    """Report of a table against a declared schema: one row per column with problems.

    ``missing`` when the column is absent, else the number of rows whose value
    is NULL (``absent_values``) or cannot be read as the declared type
    (``wrong_type_values``).  Required columns default to all declared ones.
    """
    required = list(required or schema.fieldNames())
    present = set(df.columns)
    aggs, rows = [], []
    for f in schema.fields:
        if f.name not in required:
            continue
        if f.name not in present:
            rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(True).alias("missing"),
                                 F.lit(None).cast("bigint").alias("absent_values"),
                                 F.lit(None).cast("bigint").alias("wrong_type_values")))
            continue
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_null_{f.name}"))
        aggs.append(F.count_if(c.isNotNull() & c.cast("string").try_cast(f.dataType).isNull())
                    .alias(f"_bad_{f.name}"))
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(False).alias("missing"),
                             F.col(f"_null_{f.name}").alias("absent_values"),
                             F.col(f"_bad_{f.name}").alias("wrong_type_values")))
    stats = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    report = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return report.where(F.col("missing") | (F.col("absent_values") > 0) | (F.col("wrong_type_values") > 0))
