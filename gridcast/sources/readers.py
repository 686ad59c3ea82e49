"""Readers of the landing tables and stored tables under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructType

from gridcast import schemas


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet under ``schema``; a folder with no data yet reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # missing path: the table has no data yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_landing(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One landing table ``<folder>/<table>.parquet`` under its declared schema."""
    return read_parquet(spark, f"{folder.rstrip('/')}/{table}.parquet", schemas.LANDING[table])


def nan_to_null(df: DataFrame, cols=None) -> DataFrame:
    """Turn NaN into NULL in the given (default: all) DOUBLE columns."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    cols = doubles if cols is None else [c for c in cols if c in doubles]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})
