"""Weekly feature tables of the two forecasters, and the trend-only model.

Everything here works on the weekly table (one row per series and observed
week), so windows are partitioned by series and bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teuflow.functions.dates import cyclical
from teuflow.operators import collinear as C
from teuflow.operators import series as S
from teuflow.operators import transformers as T
from teuflow.operators import trend as TR
from teuflow.plans.demand import MEAN_FILL_COLUMNS, fill_series_mean, weekly_demand
from teuflow.sources.shipments import WEATHER_COLUMNS

SERIES = ("container_type", "direction")
ROBUST_FEATURES = ("containers", "weight_kg", "distance_km", "tmax", "tmin", "tmpc", "pcpn")
HYBRID_NUMERIC = ("log_weight", "log_distance", "log_year", "log_lag_1", "log_lag_2", "log_lag_3",
                  "log_lag_4") + WEATHER_COLUMNS


def chapter_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant chapter of each series week over the sorted chapter vocabulary, long form."""
    weekly = weekly_demand(spark, data_dir)
    vocab = T.vocabulary(weekly, "hs_chapter")
    return T.one_hot_long(weekly, "hs_chapter", vocab, keep=[*SERIES, "week_start"])


def _weekly_long(weekly: DataFrame) -> DataFrame:
    return weekly.unpivot([*SERIES, "week_start"], list(ROBUST_FEATURES), "feature", "value") \
        .withColumn("value", F.col("value").cast("double"))


def robust_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and feature: quartiles, median and robust scale of weekly values."""
    long = _weekly_long(weekly_demand(spark, data_dir))
    return T.robust_stats(long, SERIES).select(*SERIES, "feature", "q1", "median", "q3", "scale")


def robust_scaled_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly values robust-scaled per series, with the inverse transform."""
    long = _weekly_long(weekly_demand(spark, data_dir))
    stats = T.robust_stats(long, SERIES)
    return T.robust_apply(long, stats, SERIES).select(*SERIES, "week_start", "feature", "value", "scaled",
                                                      "restored")


def hybrid_features(weekly: DataFrame) -> DataFrame:
    """Design rows of the trend-plus-residual model from weekly rows.

    Means for filling and the trend origin use all of a series' weekly rows;
    the first four rows of each series (no full lag set) are then dropped.
    """
    w = S.Window.partitionBy(*SERIES)
    rows = fill_series_mean(weekly, WEATHER_COLUMNS)
    rows = rows.withColumn("log_weight", F.log1p("weight_kg"))
    rows = rows.withColumn("log_weight", F.coalesce(F.col("log_weight"), F.avg("log_weight").over(w)))
    rows = S.trend_terms(rows)
    rows = S.weekly_lags(rows, n=4)
    rows = rows.dropna(subset=[f"lag_{k}" for k in range(1, 5)])
    return rows.select(
        *SERIES, "week_start", "t", "season", F.log1p("containers").alias("y"), "log_weight",
        F.log1p("distance_km").alias("log_distance"),
        F.log1p(F.year("week_start").cast("double")).alias("log_year"),
        *[F.log1p(F.col(f"lag_{k}").cast("double")).alias(f"log_lag_{k}") for k in range(1, 5)],
        *WEATHER_COLUMNS, "hs_chapter", F.col("containers").alias("actual"))


def hybrid_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return hybrid_features(weekly_demand(spark, data_dir)).drop("actual")


def with_split(rows: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Chronological train/test label per series (first floor(0.8 n) rows train)."""
    return S.chronological_split(rows, fraction=fraction).drop("position")


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_split(hybrid_features(weekly_demand(spark, data_dir)))
    return TR.fit_trend(rows.filter(F.col("split") == "train"))


def trend_forecast(spark: SparkSession, data_dir: str, horizon: int = 13) -> DataFrame:
    """Thirteen-week forecast from the trend-and-season terms alone."""
    weekly = weekly_demand(spark, data_dir)
    coefs = TR.fit_trend(with_split(hybrid_features(weekly)).filter(F.col("split") == "train"))
    future = S.future_weeks(weekly, horizon=horizon)
    scored = TR.apply_trend(future, coefs)
    fc = F.expm1("trend")
    return scored.select(*SERIES, F.col("step").cast("int"), "week_start", "week_end", fc.alias("forecast"),
                         F.bround(fc, 0).cast("long").alias("forecast_rounded"))


def numeric_features(weekly: DataFrame) -> DataFrame:
    """Lags 1-8, rolling 3/5/8 statistics, changes, calendar and cyclical
    terms, weather, weight and distance of weekly rows.

    Infinite changes are nulled after the warm-up rows are dropped, and nulls
    in the numeric features are then filled with the series mean.
    """
    rows = S.weekly_lags(weekly, n=8)
    rows = S.rolling_stats(rows)
    rows = S.growth_features(rows)
    rows = rows.withColumns({"year": F.year("week_start"), "month": F.month("week_start"),
                             "week": F.weekofyear("week_start")})
    rows = rows.withColumns({**cyclical("month", 12, "month"), **cyclical("week", 52, "week")})
    rows = rows.dropna(subset=[f"lag_{k}" for k in range(1, 9)])
    for c in ("pct_change_1", "pct_change_4"):
        rows = rows.withColumn(c, F.when(F.col(c).isin(float("inf"), float("-inf")), F.lit(None)).otherwise(F.col(c)))
    return fill_series_mean(rows, [*ENSEMBLE_NUMERIC])


def ensemble_features(weekly: DataFrame, vocab=None) -> DataFrame:
    """The window ensemble's weekly feature rows: numeric features and a
    one-hot block of chapters, those of ``vocab`` or all that occur."""
    rows = numeric_features(weekly)
    if vocab is None:
        vocab = T.vocabulary(rows, "hs_chapter")
    return T.one_hot_wide(rows, "hs_chapter", vocab, prefix="chapter_")


ENSEMBLE_NUMERIC = (
    "weight_kg", "distance_km", "year", "month", "week",
    *[f"lag_{k}" for k in range(1, 9)],
    *[f"{s}_{w}" for w in (3, 5, 8) for s in ("mean", "std", "min", "max")],
    "pct_change_1", "pct_change_4", "momentum_3",
    "month_sin", "month_cos", "week_sin", "week_cos",
    "tmax", "tmin", "tmpc", "pcpn",
)


def ensemble_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """36 numeric weekly features plus chapter one-hot columns per series week."""
    rows = ensemble_features(weekly_demand(spark, data_dir))
    chapter_cols = [c for c in rows.columns if c.startswith("chapter_")]
    return rows.select(*SERIES, "week_start", "containers",
                       *[F.col(c).cast("double") for c in ENSEMBLE_NUMERIC], *chapter_cols)


def stage_one_design(rows: DataFrame, period: int = 52) -> tuple[DataFrame, list[str]]:
    """Constant, trend and one dummy per seasonal slot on weekly design rows."""
    cols = ["const", "trend"] + [f"slot_{s}" for s in range(period)]
    design = rows.withColumns({"const": F.lit(1.0), "trend": F.col("t").cast("double"),
                               **{f"slot_{s}": (F.col("season") == s).cast("double") for s in range(period)}})
    return design, cols


def drop_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stage-one design columns each series keeps on its training weeks:
    with a constant, one seasonal dummy is always redundant, and slots a
    series never trains on are empty."""
    rows = with_split(hybrid_features(weekly_demand(spark, data_dir))).filter(F.col("split") == "train")
    design, cols = stage_one_design(rows)
    return C.drop_collinear(design, cols, SERIES)
