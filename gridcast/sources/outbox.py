"""Alert outboxes: stored message tables that replace chat pushes.

A delivery process can read new rows from an outbox; the jobs only append,
and a key is never stored twice, so re-running a job adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridcast.schemas import D, S, T, struct_of
from gridcast.sources import store

GRID_ALERT_SCHEMA = struct_of(("zone", S), ("ts", T), ("kind", S), ("local_time", S), ("z_score", D),
                              ("message", S))
TRADE_ALERT_SCHEMA = struct_of(("zone", S), ("ts", T), ("delivery_block", S), ("entry_price", D),
                               ("predicted_exit", D), ("spread_value", D), ("message", S))


def append_alerts(spark: SparkSession, alerts: DataFrame, path: str, schema: StructType,
                  keys: Sequence[str]) -> DataFrame:
    """Append alerts whose key is not in the outbox yet; return the outbox."""
    return store.append_new(spark, alerts.dropDuplicates(list(keys)), path, schema, keys)
