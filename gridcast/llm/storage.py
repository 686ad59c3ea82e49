"""Intermediate tables in the cluster's shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.session import new_run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Writes the rows as Parquet to a new folder under the shared one, and reads them back."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
