"""Tables published as whole versions, each of which stays readable by its number.

A version is written to a folder of its own and counts only once an empty file
in the table's log names it. Creating that file is a single step, so a stop at
any moment leaves the last whole version current; what it had written is never
read. A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructType

from gridcast.sources.readers import read_parquet

LOG = "_versions"
#: Numbers less than this apart count as equal when versions are compared.
TOLERANCE = 1e-6


def _log(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{LOG}")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _entries(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Version and folder of every publication, in order."""
    files, folder = _log(spark, path)
    names = sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []
    return [(int(version), data) for _, version, data in (n.split(".") for n in names)]


def _enter(spark: SparkSession, path: str, version: int, data: str) -> None:
    """Makes a whole version current, which is the one step that readers notice."""
    files, folder = _log(spark, path)
    name = f"{len(_entries(spark, path)):08d}.{version:08d}.{data}"
    if not files.createNewFile(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name)):
        raise FileExistsError(f"{path}: another writer has published {name}")


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Writes the rows as the table's next version, makes it current and returns its number, from 0."""
    spark = rows.sparkSession
    version = max((v for v, _ in _entries(spark, path)), default=-1) + 1
    data = f"version-{version}-{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy(*partition_by).parquet(f"{path}/{data}")
    _enter(spark, path, version, data)
    return version


def current_version(spark: SparkSession, path: str) -> int | None:
    entries = _entries(spark, path)
    return entries[-1][0] if entries else None


def make_current(spark: SparkSession, path: str, version: int) -> None:
    """Makes an earlier version the one that readers get; later ones stay readable by number."""
    _enter(spark, path, version, dict(_entries(spark, path))[version])


def read_version(spark: SparkSession, path: str, schema: StructType, version: int | None = None) -> DataFrame:
    """A version of the table (default: the current one); empty if nothing has been published."""
    entries = _entries(spark, path)
    if not entries:
        return spark.createDataFrame([], schema)
    data = entries[-1][1] if version is None else dict(entries)[version]
    return read_parquet(spark, f"{path}/{data}", schema).select(*schema.fieldNames())


def changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``row_count`` of ``after``, and how many rows were added, removed and changed since ``before``, by key.

    A row has changed if any other column differs; NULL differs from every value.
    """
    others = [f for f in after.schema.fields if f.name not in keys]

    def same(field):
        old, new = F.col("old")[field.name], F.col("new")[field.name]
        near = F.abs(old - new) < TOLERANCE if isinstance(field.dataType, DoubleType) else F.lit(False)
        return F.coalesce(old.eqNullSafe(new) | near, F.lit(False))

    old, new = (rows.select(*keys, F.struct(*(f.name for f in others)).alias(name)) for rows, name in ((before, "old"), (after, "new")))
    equal = F.lit(True)
    for field in others:
        equal = equal & same(field)
    was, remains = F.col("old").isNotNull(), F.col("new").isNotNull()
    return old.join(new, list(keys), "full").agg(
        F.count_if(remains).alias("row_count"),
        F.count_if(remains & ~was).alias("rows_added"),
        F.count_if(was & ~remains).alias("rows_removed"),
        F.count_if(was & remains & ~equal).alias("rows_changed"),
    )
