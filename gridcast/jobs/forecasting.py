"""Forecasting jobs: train, save, score, validate and evaluate the price forecaster.

A fitted model is saved in the job store under a name that states its
training rows (all labelled rows, a holdout split, a fraction split, a CV
fold); jobs that need the same fit load the saved pipeline instead of
fitting again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, StringType

from gridcast import schemas
from gridcast.functions import json_checks
from gridcast.jobs.common import Job, lit_ts
from gridcast.jobs.features import master_table
from gridcast.models import forecaster
from gridcast.operators import metrics, splits
from gridcast.session import new_run_dir

HOLDOUT_DAYS = 30
SLOTS_PER_DAY = 96


def fitted(job: Job, name: str, train: DataFrame, features=schemas.FEATURES) -> PipelineModel | None:
    """The saved model ``name`` of the job store, fitted on ``train`` first if needed.

    None when there is nothing to train on (the split left no training rows);
    scoring with None gives NULL forecasts.
    """
    path = job.path(f"models/{name}")
    if job.exists(f"models/{name}/empty"):
        return None
    # The mark is written last, so a save that was cut short is done again.
    if not job.exists(f"models/{name}/complete"):
        try:
            model = forecaster.fit(train, features)
        except forecaster.EmptyTrainingSet:
            job.spark.createDataFrame([], "n long").write.mode("overwrite").parquet(job.path(f"models/{name}/empty"))
            return None
        forecaster.save(model, path)
        job.spark.createDataFrame([], "n long").write.mode("overwrite").parquet(job.path(f"models/{name}/complete"))
    return forecaster.load(path)


def labelled_master(job: Job) -> DataFrame:
    return forecaster.labelled(master_table(job))


def model_all(job: Job) -> PipelineModel | None:
    """The forecaster fitted on every labelled row of every zone."""
    return fitted(job, "price_forecaster", labelled_master(job))


def holdout(job: Job, last_days: int = HOLDOUT_DAYS) -> tuple[DataFrame, DataFrame, PipelineModel | None]:
    """Train/test split on the last ``last_days`` days of distinct labelled ts, and its model."""
    lab = labelled_master(job)
    cut = splits.holdout_cut(lab, last_days * SLOTS_PER_DAY)
    train = lab.where(F.col("ts") < lit_ts(cut))
    test = lab.where(F.col("ts") >= lit_ts(cut))
    return train, test, fitted(job, f"holdout-{last_days}d", train)


# ---- jobs ---------------------------------------------------------------------------
def train_price_forecaster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the forecaster on all labelled rows of all zones, save it, describe the fit."""
    job = Job(spark, sf_dir)
    lab = labelled_master(job)
    model = model_all(job)
    if model is None:
        feats, trees, depth, rate = list(schemas.FEATURES), 0, forecaster.MAX_DEPTH, forecaster.LEARNING_RATE
    else:
        gbt = forecaster.tree_model(model)
        feats = forecaster.feature_list(model)
        trees, depth, rate = gbt.getNumTrees, gbt.getOrDefault("maxDepth"), float(gbt.getOrDefault("stepSize"))
    desc = lab.agg(F.count("*").alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return desc.select(
        "n_rows", F.lit(len(feats)).cast("int").alias("n_features"),
        F.array(*[F.lit(f) for f in feats]).cast(ArrayType(StringType())).alias("features"),
        "first_ts", "last_ts",
        F.lit(trees).cast("int").alias("n_trees"),
        F.lit(depth).cast("int").alias("max_depth"),
        F.lit(float(rate)).alias("learning_rate"),
    )


def scored_master(job: Job) -> DataFrame:
    """Every master row with the saved forecaster's ``pred``."""
    return forecaster.score(model_all(job), master_table(job))


def score_master_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 24-hour-ahead forecast of every feature row, from the saved forecaster."""
    return scored_master(Job(spark, sf_dir)).select("zone", "ts", "pred")


def score_forecast_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each valid one-row forecast request with the saved forecaster."""
    job = Job(spark, sf_dir)
    model = model_all(job)
    req = json_checks.request_features(job.read("forecast_requests"))
    return forecaster.score(model, req).select("request_id", "zone", "pred")


def top_feature_importance(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most important features of the saved forecaster, in percent of the total."""
    job = Job(spark, sf_dir)
    model = model_all(job)
    if model is None:
        return spark.createDataFrame([], "rank int, feature string, importance_pct double")
    imp = forecaster.tree_model(model).featureImportances.toArray().tolist()
    feats = forecaster.feature_list(model)
    total = sum(imp) or 1.0
    rows = sorted(((f, 100.0 * v / total) for f, v in zip(feats, imp)), key=lambda x: (-x[1], x[0]))[:k]
    return spark.createDataFrame(
        [(i + 1, f, float(v)) for i, (f, v) in enumerate(rows)],
        "rank int, feature string, importance_pct double")


def cv_folds(job: Job, k: int = 5) -> DataFrame:
    """Per-fold metrics of expanding chronological folds.

    The fold models are fitted side by side from a thread pool (as Spark ML's
    own cross-validator does): a boosted-tree fit is a long chain of small
    jobs, so concurrent fits keep the cluster busy between each other's jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    lab = labelled_master(job)
    folds = splits.expanding_folds(lab, k)

    def fit_fold(fold_lo):
        fold, lo = fold_lo
        return fitted(job, f"cv{k}-fold{fold}", lab.where(F.col("ts") < lit_ts(lo)))

    with ThreadPoolExecutor(max_workers=max(1, len(folds))) as pool:
        models = list(pool.map(fit_fold, [(f, lo) for f, lo, _ in folds]))
    out = None
    for (fold, lo, hi), model in zip(folds, models):
        train = lab.where(F.col("ts") < lit_ts(lo))
        test = lab.where((F.col("ts") >= lit_ts(lo)) & (F.col("ts") <= lit_ts(hi)))
        m = metrics.evaluate(forecaster.score(model, test))
        row = (m.withColumn("train_rows", F.lit(train.count()).cast("bigint"))
               .select(F.lit(fold).cast("int").alias("fold"), "train_rows", "test_rows",
                       lit_ts(lo).alias("test_start"), lit_ts(hi).alias("test_end"),
                       "mae", "rmse", "directional_accuracy"))
        out = row if out is None else out.unionByName(row)
    return out


def forecaster_cv_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five expanding chronological folds: error and direction per fold."""
    return cv_folds(Job(spark, sf_dir))


def forecaster_cv_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unweighted means of the per-fold metrics (not pooled over rows)."""
    folds = cv_folds(Job(spark, sf_dir))
    return folds.agg(F.count("*").cast("int").alias("folds"), F.avg("mae").alias("mean_mae"),
                     F.avg("rmse").alias("mean_rmse"),
                     F.avg("directional_accuracy").alias("mean_directional_accuracy"))


def evaluate_forecaster_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on all but the last 30 days of labelled rows; score quality on those 30 days."""
    train, test, model = holdout(Job(spark, sf_dir))
    m = metrics.evaluate(forecaster.score(model, test))
    return (m.withColumn("train_rows", F.lit(train.count()).cast("bigint"))
            .select("train_rows", "test_rows", "mae", "rmse", "r_squared", "smape",
                    "directional_accuracy", "moved_accuracy", "signal_win_rate"))


# ---- metrics document ---------------------------------------------------------------
METRICS_DOC_SCHEMA = (
    "zone string, predictive_metrics struct<RMSE_EUR_MWh: double, MAE_EUR_MWh: double, "
    "sMAPE_Pct: double, Directional_Accuracy_Pct: double>, financial_metrics struct<"
    "Total_OOS_Profit_EUR: double, Hit_Ratio_Pct: double, Sharpe_Ratio: double>, last_updated string")


def metrics_document(spark: SparkSession, sf_dir: str, as_of=None) -> DataFrame:
    """One metrics document per zone, written as JSON and read back under its schema.

    Its three fits (the 80 % split, the position backtest, the 30-day signal
    backtest) run side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    from gridcast.jobs import trading

    job = Job(spark, sf_dir)
    as_of = as_of or job.clock()
    lab = labelled_master(job)
    cut = splits.fraction_cut(lab, 0.8)
    with ThreadPoolExecutor(max_workers=3) as pool:
        f_model = pool.submit(fitted, job, "first-80pct", lab.where(F.col("ts") < lit_ts(cut)))
        f_pos = pool.submit(trading.position_summary, job)
        f_sheet = pool.submit(trading.tear_sheet_of, job)
        model, pos, sheet = f_model.result(), f_pos.result(), f_sheet.result().select("zone", "sharpe")
    test = forecaster.score(model, lab.where(F.col("ts") >= lit_ts(cut)))
    pm = metrics.evaluate(test, ["zone"]).select(
        "zone", F.struct(
            F.round("rmse", 2).alias("RMSE_EUR_MWh"), F.round("mae", 2).alias("MAE_EUR_MWh"),
            F.round("smape", 2).alias("sMAPE_Pct"),
            F.round("directional_accuracy", 2).alias("Directional_Accuracy_Pct")).alias("predictive_metrics"))
    fin = (pm.select("zone").join(pos, "zone", "left").join(sheet, "zone", "left")
           .select("zone", F.struct(F.col("total_profit").alias("Total_OOS_Profit_EUR"),
                                    F.col("win_rate").alias("Hit_Ratio_Pct"),
                                    F.col("sharpe").alias("Sharpe_Ratio")).alias("financial_metrics")))
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S") if isinstance(as_of, dt.datetime) else str(as_of)
    doc = pm.join(fin, "zone").withColumn("last_updated", F.lit(stamp))
    out = new_run_dir(spark, "metrics-doc")
    doc.write.mode("errorifexists").json(out)
    return spark.read.schema(METRICS_DOC_SCHEMA).json(out)


# ---- stress period ---------------------------------------------------------------------
def stress_period_evaluation(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Rebuild features for one past month from raw inputs, train on its first 66%, test the rest.

    By default the month is the first full local calendar month of the price history.
    """
    from gridcast.plans.stress import stress_features, default_month

    job = Job(spark, sf_dir)
    if start is None or end is None:
        start, end = default_month(job.read("price_readings"))
    feats = stress_features(job.read("price_readings"), job.read("load_readings"), job.read("generation_readings"),
                            job.read("weather_archive"), job.read("market_zones"), start, end).persist()
    cut = splits.fraction_cut(feats, 0.66)
    train = feats.where(F.col("ts") < lit_ts(cut))
    test = feats.where(F.col("ts") >= lit_ts(cut))
    from gridcast.plans.stress import STRESS_FEATURES

    model = fitted(job, f"stress-{start:%Y%m%d}-{end:%Y%m%d}", train, STRESS_FEATURES)
    m = metrics.evaluate(forecaster.score(model, test))
    res = (m.withColumn("train_rows", F.lit(train.count()).cast("bigint"))
           .select("train_rows", "test_rows", "mae", "directional_accuracy"))
    return res
