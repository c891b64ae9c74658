"""Reading per-epoch training logs: early stopping and best members.

Windows are partitioned by one training log (run and model), which holds at
most a few hundred epochs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def early_stopping(history: DataFrame, keys: Sequence[str] = ("run_id", "model"), patience: int = 30,
                   epoch: str = "epoch", metric: str = "val_loss") -> DataFrame:
    """Stop epoch and kept (best) epoch of patience-based early stopping.

    An epoch improves when its metric is non-null and below every earlier
    non-null value.  Training stops at the first epoch ``patience`` epochs after
    the latest improvement (counting from 0 when none); otherwise at the last
    logged epoch.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(epoch)
    before = F.min(metric).over(w.rowsBetween(Window.unboundedPreceding, -1))
    improving = F.col(metric).isNotNull() & (before.isNull() | (F.col(metric) < before))
    marked = history.withColumn("_improves", improving)
    marked = marked.withColumn(
        "_last_imp", F.coalesce(F.max(F.when(F.col("_improves"), F.col(epoch))).over(
            w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    marked = marked.withColumn("_fires", (F.col(epoch) - F.col("_last_imp")) >= patience)
    stops = marked.groupBy(*keys).agg(
        F.count_distinct(epoch).alias("logged_epochs"),
        F.min(F.when(F.col("_fires"), F.col(epoch))).alias("_fired_at"),
        F.max(epoch).alias("_last_epoch"))
    stops = stops.withColumn("patience_met", F.col("_fired_at").isNotNull()) \
        .withColumn("stop_epoch", F.coalesce("_fired_at", "_last_epoch").cast("int"))
    best = (marked.filter(F.col("_improves")).join(stops.select(*keys, "stop_epoch"), keys)
            .filter(F.col(epoch) <= F.col("stop_epoch"))
            .groupBy(*keys).agg(F.max_by(F.struct(F.col(epoch).alias("e"), F.col(metric).alias("v")),
                                         F.col(epoch)).alias("_best")))
    return (stops.join(best, keys, "left")
            .select(*keys, F.col("logged_epochs").cast("long"), "stop_epoch",
                    F.col("_best.e").cast("int").alias("best_epoch"),
                    F.col("_best.v").alias("best_val_loss"), "patience_met"))


def best_model(history: DataFrame, keys: Sequence[str] = ("run_id",), metrics: Sequence[str] = ("loss", "val_loss"),
               epoch: str = "epoch") -> DataFrame:
    """Per group and metric, the model with the lowest last-epoch value
    (ties to the smallest model_index; null values skipped)."""
    keys = list(keys)
    last = history.groupBy(*keys, "model", "model_index").agg(
        *[F.max_by(F.col(m), F.col(epoch)).alias(m) for m in metrics])
    long = last.unpivot([*keys, "model", "model_index"], list(metrics), "metric", "value")
    long = long.filter(F.col("value").isNotNull())
    return (long.groupBy(*keys, "metric").agg(
        F.min_by(F.struct("model", "model_index", "value"), F.struct("value", "model_index")).alias("_b"))
        .select(*keys, "metric", F.col("_b.model").alias("model"),
                F.col("_b.model_index").alias("model_index"), F.col("_b.value").alias("value")))
