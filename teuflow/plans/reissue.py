"""Forecasts from saved forecasters: fitted once, issued again as records arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teuflow.functions.dates import week_start
from teuflow.operators.weekly import ROLLUP_INPUT, weekly_rollups
from teuflow.plans.ensemble import EnsembleForecaster, EnsembleRun
from teuflow.plans.hybrid import HybridFit, HybridForecaster
from teuflow.session import scratch_path
from teuflow.sources import shipments as ship_src

SERIES = ("container_type", "direction")


def save_forecasters(weekly: DataFrame, path: str) -> None:
    """Fit both forecasters on ``weekly`` and save them under ``path``."""
    spark = weekly.sparkSession
    HybridFit(spark, None, weekly=weekly).forecaster.save(f"{path}/hybrid")
    EnsembleRun(spark, None, weekly=weekly).save(f"{path}/ensemble")


def issue_forecasts(weekly: DataFrame, path: str, horizon: int = 13) -> DataFrame:
    """The weeks after the last one of ``weekly``, forecast by the forecasters
    saved under ``path``, for the series that they know."""
    hybrid = HybridForecaster.load(weekly.sparkSession, f"{path}/hybrid").forecast(weekly, horizon)
    ensemble = EnsembleForecaster.load(f"{path}/ensemble", weekly).forecast(horizon)
    return reduce(DataFrame.unionByName, [
        forecast.select(F.lit(method).alias("method"), *SERIES, "step", "week_start", "forecast")
        for method, forecast in (("hybrid", hybrid), ("ensemble", ensemble))])


def saved_forecaster_reissue(spark: SparkSession, data_dir: str, horizon: int = 13, path: str | None = None) -> DataFrame:
    """Two issues of the forecast by the same saved forecasters.

    Both are fitted on what had been loaded ``horizon`` weeks before the last
    observed week.  The issue ``first`` forecasts from those records and
    ``update`` from all; ``actual`` is the week's total, where it is known.
    """
    # The last week is the same with redelivered copies, so they need not be dropped to find it.
    dated = ship_src.clean_records(ship_src.read_shipment_records(spark, data_dir).select("ship_date", "direction", "container_code"))
    last = dated.filter("ship_date is not null and direction is not null and container_code is not null").agg(
        week_start(F.max("ship_date")).alias("week")).first().week
    start = F.date_sub(F.lit(last).cast("date"), 7 * horizon)
    weekly, old = weekly_rollups(ship_src.shipments(spark, data_dir, (*ROLLUP_INPUT, "loaded_at")),
                                 F.col("loaded_at").cast("timestamp_ntz") < start.cast("timestamp_ntz"))
    path = path or scratch_path(spark, "forecasters")
    save_forecasters(old, path)
    issues = reduce(DataFrame.unionByName, [issue_forecasts(weeks, path, horizon).withColumn("issue", F.lit(name))
                                            for name, weeks in (("first", old), ("update", weekly))])
    actual = weekly.select(*SERIES, "week_start", F.col("containers").alias("actual"))
    return issues.join(actual, [*SERIES, "week_start"], "left").select(
        "issue", "method", *SERIES, "step", "week_start", "forecast", "actual")
