"""The day-ahead price forecaster: boosted regression trees in a Spark ML pipeline.

The pipeline casts the features to double and replaces NULLs with the
training means (a column with no value in training gets 0), so a row with
missing grid or weather values, or a request carrying only some features, is
still scored; then it assembles a vector and fits ``GBTRegressor`` with
squared error.  The means and the feature list are part of the saved pipeline
(its SQL statement and assembler), so a reloaded model scores exactly the
columns it was trained on, the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, functions as F

from gridcast import schemas

N_TREES = 100
LEARNING_RATE = 0.05
MAX_DEPTH = 5
SEED = 42
#: Trees between two checkpoints, so that a lost executor replays a few trees and not all of them.
CHECKPOINT_EVERY = 20


class EmptyTrainingSet(ValueError):
    """Raised when a fit is asked for on no labelled rows."""


def _impute_statement(features: Sequence[str], means: dict[str, float | None]) -> str:
    cols = ", ".join(
        f"coalesce(CAST(`{c}` AS DOUBLE), CAST({float(means.get(c) or 0.0)!r} AS DOUBLE)) AS `i_{c}`"
        for c in features)
    return f"SELECT *, {cols} FROM __THIS__"


def build_pipeline(features: Sequence[str], means: dict[str, float | None], label: str = schemas.TARGET,
                   n_trees: int = N_TREES, learning_rate: float = LEARNING_RATE,
                   max_depth: int = MAX_DEPTH) -> Pipeline:
    imputed = [f"i_{c}" for c in features]
    return Pipeline(stages=[
        SQLTransformer(statement=_impute_statement(features, means)),
        VectorAssembler(inputCols=imputed, outputCol="features_vec", handleInvalid="keep"),
        GBTRegressor(featuresCol="features_vec", labelCol=label, predictionCol="pred",
                     maxIter=n_trees, stepSize=learning_rate, maxDepth=max_depth,
                     lossType="squared", seed=SEED, checkpointInterval=CHECKPOINT_EVERY),
    ])


def labelled(df: DataFrame) -> DataFrame:
    """Feature rows that carry a target."""
    return df.where(F.col(schemas.TARGET).isNotNull())


#: Rows that are worth a task of their own, and the most that one task holds.
ROWS_PER_TRAINING_PARTITION = 10_000
MOST_ROWS_PER_TRAINING_PARTITION = 500_000


def training_partitions(rows: int, cores: int) -> int:
    """Partitions for a fit: up to one per core, and on large data the same number for every core."""
    small = -(-rows // ROWS_PER_TRAINING_PARTITION)
    return min(small, cores * -(-rows // (cores * MOST_ROWS_PER_TRAINING_PARTITION)))


def fit(train: DataFrame, features: Sequence[str] = schemas.FEATURES, **params) -> PipelineModel:
    """Fit the forecaster on labelled rows (NULL features allowed).

    The training means are one aggregate over the training rows.  Boosting
    runs several small jobs per tree, so starting tasks costs more than their
    work unless the rows lie in few partitions (``training_partitions``).
    """
    rows = labelled(train).select(*features, schemas.TARGET)
    stats = rows.agg(F.count("*").alias("_n"),
                     *[F.avg(F.col(c).cast("double")).alias(c) for c in features]).first()
    if not stats["_n"]:
        raise EmptyTrainingSet("no labelled rows to fit on")
    means = {c: stats[c] for c in features}
    parts = training_partitions(stats["_n"], train.sparkSession.sparkContext.defaultParallelism)
    data = rows.repartition(parts).persist()
    try:
        return build_pipeline(features, means, **params).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``pred`` to every row; the intermediate model columns are dropped.

    Without a model (nothing to train on) every ``pred`` is NULL.
    """
    if model is None:
        return df.withColumn("pred", F.lit(None).cast("double"))
    out = model.transform(df)
    keep = [c for c in df.columns] + ["pred"]
    return out.select(*keep)


def feature_list(model: PipelineModel) -> list[str]:
    va = next(s for s in model.stages if hasattr(s, "getInputCols") and s.getOutputCol() == "features_vec")
    return [c[2:] for c in va.getInputCols()]


def tree_model(model: PipelineModel) -> GBTRegressionModel:
    return model.stages[-1]


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
