"""Neighbours in the order of a key, without sorting a whole table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored


def with_previous(keys: DataFrame, key: str) -> DataFrame:
    """Each distinct key with the one before it, in ``previous``; the first key follows the last.

    Keys are dealt out by range and stored, so that each part is a run of
    neighbours; only the last key of every part is looked at across parts.
    """
    runs = stored(keys.select(key).distinct().repartitionByRange(key).withColumn("run", F.spark_partition_id()), "key-runs")
    lasts = runs.groupBy("run").agg(F.max(key).alias("last"))
    in_order = Window.orderBy("run")
    before = lasts.select(
        "run", F.coalesce(F.lag("last").over(in_order), F.last("last").over(in_order.rowsBetween(0, Window.unboundedFollowing))).alias("last_before")
    )
    within = F.lag(key).over(Window.partitionBy("run").orderBy(key))
    return runs.withColumn("within", within).join(before, "run").select(key, F.coalesce("within", "last_before").alias("previous"))
