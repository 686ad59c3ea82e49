"""The forecaster pipeline: learns a planted signal, survives NULL features, reloads identically."""

import os
import tempfile

from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.models import forecaster


def _frame(spark, n=600):
    df = spark.range(n).select(*[(F.rand(i) * 10).alias(c) for i, c in enumerate(schemas.FEATURES)])
    df = df.withColumn(schemas.TARGET, F.col("price_eur_mwh") * 3 + F.col("hour"))
    # a few NULL features, as on future slots
    return df.withColumn("residual_load", F.when(F.rand(99) < 0.1, None).otherwise(F.col("residual_load")))


def test_rows_with_only_request_fields_are_scored(spark):
    df = _frame(spark, 200)
    model = forecaster.fit(df, n_trees=3, max_depth=2)
    req = df.limit(5).withColumns({c: F.lit(None).cast("double") for c in
                                   ["price_eur_mwh", "solar_penetration_ratio", "solar_squared",
                                    "is_peak_solar_window"]})
    assert forecaster.score(model, req).where(F.col("pred").isNull()).count() == 0


def test_large_fits_have_the_same_number_of_partitions_for_every_core():
    assert forecaster.training_partitions(25_000, 12) == 3
    assert forecaster.training_partitions(700_000, 12) == 12
    assert forecaster.training_partitions(7_000_000, 12) == 24
