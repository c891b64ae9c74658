"""Backtest evaluation jobs over logged member predictions and training logs.

``member_predictions`` holds one row per backtest run, week and ensemble
member; ``fit_history`` one row per run, member and epoch.  Both may contain
exact copies of rows, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teuflow.operators import metrics as M
from teuflow.operators import training_log as L
from teuflow.sources.tables import FIT_HISTORY, MEMBER_PREDICTIONS, read_table

RUN_WEEK = ("run_id", "week_start")


def member_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged member predictions, copies counted once."""
    return read_table(spark, data_dir, MEMBER_PREDICTIONS).dropDuplicates(["run_id", "model", "week_start"])


def fit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch training logs, copies counted once."""
    return read_table(spark, data_dir, FIT_HISTORY).dropDuplicates(["run_id", "model", "epoch"])


def _scored(spark, data_dir) -> DataFrame:
    return member_predictions(spark, data_dir).filter(F.col("prediction").isNotNull())


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = member_predictions(spark, data_dir)
    out = M.ensemble_mean(pred, RUN_WEEK, carry=("container_type", "direction", "split", "actual"))
    return out.select("run_id", "week_start", "container_type", "direction", "split", "actual", "members",
                      "prediction")


def ensemble_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = member_predictions(spark, data_dir)
    out = M.ensemble_weighted(pred, RUN_WEEK, carry=("split", "actual"))
    return out.select("run_id", "week_start", "split", "actual", "weight_sum", "prediction")


def member_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.loss_summary(_scored(spark, data_dir), ["run_id", "model", "split"])


def _with_blends(spark, data_dir) -> DataFrame:
    cols = ["run_id", "model", "split", "week_start", "actual", "prediction"]
    members = _scored(spark, data_dir).select(*cols)
    mean = ensemble_mean(spark, data_dir).withColumn("model", F.lit("ensemble")).select(*cols)
    weighted = ensemble_weighted(spark, data_dir).withColumn("model", F.lit("weighted")).select(*cols)
    return members.unionByName(mean).unionByName(weighted)


def member_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.error_summary(_with_blends(spark, data_dir), ["run_id", "model", "split"]) \
        .select("run_id", "model", "split", "n", "mae", "mse", "rmse")


def variance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["run_id", "split", "series", "value"]
    members = _scored(spark, data_dir).select("run_id", "split", F.col("model").alias("series"),
                                              F.col("prediction").alias("value"))
    mean = ensemble_mean(spark, data_dir)
    ens = mean.select("run_id", "split", F.lit("ensemble").alias("series"), F.col("prediction").alias("value"))
    actual = (member_predictions(spark, data_dir).select("run_id", "split", "week_start", "actual")
              .dropDuplicates(["run_id", "split", "week_start"])
              .select("run_id", "split", F.lit("actual").alias("series"), F.col("actual").alias("value")))
    allv = members.select(*cols).unionByName(ens.select(*cols)).unionByName(actual.select(*cols))
    return allv.groupBy("run_id", "split", "series").agg(F.count("value").alias("n"),
                                                        F.var_pop("value").alias("variance"))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["run_id", "model", "split", "actual", "prediction"]
    rows = _scored(spark, data_dir).select(*cols).unionByName(
        ensemble_mean(spark, data_dir).withColumn("model", F.lit("ensemble")).select(*cols))
    err = F.abs(F.col("actual") - F.col("prediction"))

    def on(split, c):
        return F.when(F.col("split") == split, c)

    return rows.groupBy("run_id", "model").agg(
        F.avg(on("train", err)).alias("train_mae"),
        F.avg(on("test", err)).alias("test_mae"),
        F.stddev_pop(on("train", F.col("prediction"))).alias("train_std"),
        F.stddev_pop(on("test", F.col("prediction"))).alias("test_std"))


def split_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    mean = ensemble_mean(spark, data_dir)
    return mean.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("actual").alias("actual_mean"), F.avg("prediction").alias("prediction_mean"),
        F.stddev_samp("actual").alias("actual_std_samp"), F.stddev_samp("prediction").alias("prediction_std_samp"),
        F.stddev_pop("actual").alias("actual_std_pop"), F.stddev_pop("prediction").alias("prediction_std_pop"))


def backtest_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows per run: actuals, train/test ensemble predictions and the forecast origin."""
    mean = ensemble_mean(spark, data_dir)
    run = Window.partitionBy("run_id")
    mean = mean.withColumn("origin", F.min(F.when(F.col("split") == "test", F.col("week_start"))).over(run))
    rows = mean.select("run_id", "week_start", "origin", F.explode(F.array(
        F.struct(F.lit("actual").alias("kind"), F.col("actual").alias("value")),
        F.struct(F.col("split").alias("kind"), F.col("prediction").alias("value")))).alias("r"))
    return (rows
            .select("run_id", "week_start", F.col("r.kind").alias("kind"), F.col("r.value").alias("value"), "origin"))


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.early_stopping(fit_history(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.best_model(fit_history(spark, data_dir))
