"""Stored tables on Parquet: idempotent append, upsert, replace, CSV and JSON export.

Parquet has no MERGE, so an upsert stages the merged partitions in a side
folder and then overwrites exactly the partitions the batch touched (dynamic
partition overwrite).  This assumes a single writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridcast.session import new_run_dir
from gridcast.sources.readers import read_parquet

PART_COL = "ts_month"


def _with_part(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumn(PART_COL, F.date_format(F.col(ts), "yyyy-MM"))


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_parquet(spark, path, StructType(schema.fields + [StructField(PART_COL, StringType(), True)]))


def _months(batch: DataFrame) -> list[str]:
    """The months in a batch: as many as its time span has, however many rows it holds."""
    return [r[0] for r in batch.select(PART_COL).distinct().collect()]


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table under its declared schema (partition column dropped); empty if absent."""
    return _stored(spark, path, schema).select(*schema.fieldNames())


def new_rows(spark: SparkSession, batch: DataFrame, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The rows of a batch (with its month column) whose key is not stored; reads only the batch's months."""
    stored = _stored(spark, path, schema).where(F.col(PART_COL).isin(_months(batch)))
    return batch.join(stored.select(*keys, PART_COL), [*keys, PART_COL], "left_anti")


def append_new(spark: SparkSession, batch: DataFrame, path: str, schema: StructType,
               keys: Sequence[str] = ("zone", "ts"), month_of: str = "ts") -> DataFrame:
    """Append the batch rows whose key is not stored yet; stored rows win.

    Running the same batch again appends nothing.  ``month_of`` (a key column)
    names the time whose month partitions the table.  Returns the stored table.
    """
    batch = _with_part(batch.select(*schema.fieldNames()), month_of)
    if exists(spark, path):
        batch.persist()
        try:
            new_rows(spark, batch, path, schema, keys).write.mode("append").partitionBy(PART_COL).parquet(path)
        finally:
            batch.unpersist()
    else:
        batch.write.mode("append").partitionBy(PART_COL).parquet(path)
    return read_stored(spark, path, schema)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (through Hadoop's file system API)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def upsert(spark: SparkSession, batch: DataFrame, path: str, schema: StructType,
           keys: Sequence[str] = ("zone", "ts")) -> DataFrame:
    """Insert or replace rows by key: incoming rows win; untouched partitions stay as they are.

    This is the one writer that replaces files of the table at ``path`` (the
    touched month partitions); that replacement is what an upsert is for.

    ``batch`` must already hold one row per key.  The touched partitions are
    merged into a fresh staging folder under the shared folder first (a table
    cannot be overwritten while it is read), then copied over the stored
    partitions.  An empty batch writes nothing.  Returns the stored table.
    """
    batch = _with_part(batch.select(*schema.fieldNames())).persist()
    try:
        months = _months(batch)
        if not months:
            return read_stored(spark, path, schema)
        kept = (_stored(spark, path, schema).where(F.col(PART_COL).isin(months))
                .join(batch.select(*keys, PART_COL), [*keys, PART_COL], "left_anti"))
        staging = new_run_dir(spark, "upsert-staging")
        batch.unionByName(kept).write.mode("errorifexists").partitionBy(PART_COL).parquet(staging)
    finally:
        batch.unpersist()
    (_stored(spark, staging, schema).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PART_COL).parquet(path))
    return read_stored(spark, path, schema)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a derived table as a whole."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV files, each with a header row; timestamps as UTC text, NULL as an empty field."""
    (df.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("nullValue", "")
     .option("emptyValue", "").csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("nullValue", "")
            .option("mode", "FAILFAST").csv(path))
