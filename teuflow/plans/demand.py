"""Weekly demand jobs: each function reads a data folder and returns one table.

All jobs start from the cleaned shipment table (one dated row per record) and
the weekly roll-up built on it.  ``data_dir`` is a folder holding the input
tables as Parquet (``shipment_records.parquet``, ``hs_codes.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teuflow.functions.codes import HIGH_CUBE_DRY, container_type, even_hs_code_text, hs_chapter, hs_code_text
from teuflow.functions.dates import calendar_parts, cyclical, season_flags, week_fraction, week_start, year_fraction
from teuflow.operators import series as S
from teuflow.operators.weekly import ROLLUP_INPUT, SERIES, WEEKLY_COLUMNS, series_records, weekly_dominant_code as dominant_code_op, weekly_rollup
from teuflow.sources import hs_codes as hs_src
from teuflow.sources import shipments as ship_src
from teuflow.sources.shipments import WEATHER_COLUMNS

MEAN_FILL_COLUMNS = ("weight_kg", "distance_km") + WEATHER_COLUMNS


def ingest_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed, deduplicated shipment records that have a readable date."""
    return ship_src.ingest_shipments(spark, data_dir).clean


def shipment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records set aside because their ship date is missing or unreadable."""
    return ship_src.ingest_shipments(spark, data_dir).quarantine


def ingest_hs_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid commodity code lines in file order."""
    return hs_src.ingest_hs_codes(spark, data_dir).codes


def hs_code_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-list lines set aside because their code is not 2, 4 or 6 digits."""
    return hs_src.ingest_hs_codes(spark, data_dir).quarantine


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly container demand per container type and direction."""
    return weekly_rollup(ship_src.shipments(spark, data_dir, ROLLUP_INPUT)).select(*WEEKLY_COLUMNS)


def write_weekly_demand(weekly: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the weekly table partitioned by series, one folder per series."""
    (weekly.repartition(*SERIES).write.mode(mode)
     .partitionBy(*SERIES).parquet(path))


def weekly_demand_lagged(spark: SparkSession, data_dir: str, container: str = HIGH_CUBE_DRY,
                         direction: int = 0) -> DataFrame:
    """One series' weekly totals with the previous four totals.

    The series filter sits on the shipment rows (``direction`` reaches the
    Parquet scan as a pushed filter), so only that series is aggregated.
    """
    recs = ship_src.shipments(spark, data_dir, ROLLUP_INPUT).filter(F.col("direction") == direction)
    recs = recs.filter(container_type("container_code") == F.lit(container))
    weekly = weekly_rollup(recs)
    lagged = S.weekly_lags(weekly, n=4)
    required = ["lag_1", "lag_2", "lag_3", "lag_4", *MEAN_FILL_COLUMNS]
    return (lagged.dropna(how="any", subset=required)
            .select("week_start", "containers", "hs_code", "hs_chapter", "lag_1", "lag_2", "lag_3", "lag_4"))


def weekly_dominant_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent full commodity code per series week, with record counts."""
    return dominant_code_op(ship_src.shipments(spark, data_dir, ("ship_date", "direction", "container_code", "hs_code")))


def container_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw container code, its label, and the records and containers behind it."""
    recs = ship_src.records_once(spark, data_dir, ("container_code", "containers"))
    return (recs.groupBy("container_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("containers"), F.lit(0)).cast("long").alias("containers"))
        .withColumn("container_type", container_type("container_code"))
        .select("container_code", "container_type", "records", "containers"))


def hs_code_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric commodity code with its code text, chapter and record count."""
    recs = ship_src.records_once(spark, data_dir, ("hs_code",))
    return (recs.groupBy("hs_code").agg(F.count(F.lit(1)).alias("records"))
            .withColumn("hs_code_text", hs_code_text("hs_code"))
            .withColumn("hs_chapter", hs_chapter("hs_code_text"))
            .select("hs_code", "hs_code_text", "hs_chapter", "records"))


def series_dominant_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent weekly dominant chapter per series (the chapter of future weeks)."""
    weekly = weekly_demand(spark, data_dir)
    return S.dominant_value(weekly, "hs_chapter", SERIES, count_name="chapter_weeks", total_name="weeks")


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_extent(weekly_demand(spark, data_dir))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.describe_series(weekly_demand(spark, data_dir))


def covariate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history means of logged weekly weight and distance and of weather."""
    weekly = weekly_demand(spark, data_dir)
    return weekly.groupBy(*SERIES).agg(
        F.avg(F.log1p("weight_kg")).alias("log_weight"),
        F.avg(F.log1p("distance_km")).alias("log_distance"),
        *[F.avg(c).alias(c) for c in WEATHER_COLUMNS])


def trailing_feature_means(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Means over each series' last ``n`` weekly rows, plus the share of those
    rows carrying their most frequent chapter."""
    last = S.latest_rows(weekly_demand(spark, data_dir), n=n)
    measures = ("containers", "weight_kg", "distance_km", "tmax", "tmin", "tmpc", "pcpn")
    means = last.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("rows_used"),
                                      *[F.avg(c).alias(c) for c in measures])
    top = S.dominant_value(last, "hs_chapter", SERIES, count_name="_top", total_name="_rows")
    return (means.join(top, list(SERIES), "left")
            .withColumn("chapter_share", F.col("_top") / F.col("rows_used"))
            .select(*SERIES, "rows_used", *measures, "chapter_share"))


def log_weekly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    weekly = weekly_demand(spark, data_dir)
    return weekly.select(*SERIES, "week_start",
                         F.log1p("containers").alias("log_containers"),
                         F.log1p("weight_kg").alias("log_weight"),
                         F.log1p("distance_km").alias("log_distance")) \
        .withColumn("restored", F.expm1("log_containers"))


def fill_series_mean(df: DataFrame, cols, keys=SERIES) -> DataFrame:
    """Replace nulls by the mean of the column's non-null values in the series.

    Uses a window over the series rather than a join back, so the statistics
    ride on the same shuffle as the rows.
    """
    w = S.Window.partitionBy(*keys)
    return df.withColumns({c: F.coalesce(F.col(c), F.avg(c).over(w)) for c in cols})


def weekly_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    weekly = weekly_demand(spark, data_dir)
    return fill_series_mean(weekly, MEAN_FILL_COLUMNS).select(
        *SERIES, "week_start", "containers", *MEAN_FILL_COLUMNS, "hs_chapter")


def weekly_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    lagged = S.weekly_lags(weekly_demand(spark, data_dir), n=8)
    return lagged.select(*SERIES, "week_start", "containers", *[f"lag_{k}" for k in range(1, 9)])


def rolling_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rolled = S.rolling_stats(weekly_demand(spark, data_dir))
    cols = [f"{s}_{w}" for w in (3, 5, 8) for s in ("mean", "std", "min", "max")]
    return rolled.select(*SERIES, "week_start", *cols)


def growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    grown = S.growth_features(weekly_demand(spark, data_dir))
    return grown.select(*SERIES, "week_start", "pct_change_1", "pct_change_4", "momentum_3")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = S.chronological_split(weekly_demand(spark, data_dir))
    return split.select(*SERIES, "week_start", "position", "split")


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    win = S.sequence_windows(weekly_demand(spark, data_dir), length=10)
    return win.select(*SERIES, "week_start", "sample", "window", "target", "split")


def latest_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    last = S.latest_rows(weekly_demand(spark, data_dir), n=10)
    return last.select(*SERIES, F.col("from_end").cast("int"), "week_start", "containers", "hs_chapter")


def trend_seasonal_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = S.trend_terms(weekly_demand(spark, data_dir))
    return terms.select(*SERIES, "week_start", "t", "season")


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    fut = S.future_weeks(weekly_demand(spark, data_dir))
    return fut.select(*SERIES, F.col("step").cast("int"), "week_start", "week_end", "year", "month",
                      "quarter", "iso_week", "t", "season")


def shipment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, season and cyclical features of every dated record."""
    recs = ship_src.shipments(spark, data_dir, ("ship_date",))
    cal = calendar_parts(recs.withColumn("week_start", week_start("ship_date")), "ship_date")
    cal = cal.withColumns(season_flags("month"))
    cal = cal.withColumns({**cyclical("month", 12, "month"), **cyclical("iso_week", 52, "week")})
    return cal.select("record_id", "ship_date", "week_start", "year", "month", "quarter", "iso_week",
                      "is_winter", "is_holiday", "month_sin", "month_cos", "week_sin", "week_cos")


def fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-order Fourier terms of the week and year for each shipping day."""
    recs = ship_src.shipments(spark, data_dir, ("ship_date",))
    days = recs.groupBy("ship_date").agg(F.count(F.lit(1)).alias("records"))
    days = days.withColumns({**cyclical(week_fraction("ship_date"), 1.0, "week"),
                             **cyclical(year_fraction("ship_date"), 1.0, "year")})
    return days.select("ship_date", "week_sin", "week_cos", "year_sin", "year_cos", "records")


def commodity_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and containers per direction for every commodity chapter,
    heading and subheading, described from the code list.

    Records are summed per full code first, so the three levels are expanded
    from one row per code rather than from every record.
    """
    recs = ship_src.records_once(spark, data_dir, ("direction", "hs_code", "containers")).filter("direction is not null")
    per_code = recs.groupBy("direction", even_hs_code_text("hs_code").alias("text")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("containers").alias("containers"))
    levels = F.filter(F.array(*[F.lit(n) for n in (2, 4, 6)]), lambda n: n <= F.length("text"))
    totals = (per_code.withColumn("level", F.explode(levels)).withColumn("code", F.expr("left(text, level)"))
              .groupBy("direction", "code", "level").agg(
                  F.sum("records").alias("records"), F.coalesce(F.sum("containers"), F.lit(0)).alias("containers")))
    described = hs_src.read_hs_codes(spark, data_dir).groupBy(F.trim("hscode").alias("code")).agg(
        F.min_by("description", "line_no").alias("description"))
    return totals.join(described, "code", "left").select("direction", "code", "level", "records", "containers", "description")


def weekly_demand_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each weekly total: what was known after each week in
    which some of its records arrived, until the next such week."""
    recs = series_records(ship_src.shipments(spark, data_dir, ("ship_date", "loaded_at", "direction", "container_code",
                                                               "containers", "hs_code")))
    arrived = recs.groupBy(*SERIES, "week_start", week_start(F.to_date("loaded_at")).alias("arrival_week")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("containers").alias("containers"))
    arrivals = Window.partitionBy(*SERIES, "week_start").orderBy("arrival_week")
    so_far = arrivals.rowsBetween(Window.unboundedPreceding, 0)
    return arrived.select(
        *SERIES, "week_start", "arrival_week", F.lead("arrival_week").over(arrivals).alias("valid_until"),
        F.sum("records").over(so_far).alias("records"),
        F.coalesce(F.sum("containers").over(so_far), F.lit(0)).alias("containers"))


def navigation_risk_periods(spark: SparkSession, data_dir: str, drought: float = 2.0) -> DataFrame:
    """Periods in which barges may not run as usual, with the containers
    shipped in them: capacity that rail and trucks have to offer instead.

    A week is at risk of low or high water when the mean drought index of its
    records is at least ``drought`` below or above 0, and of freeze when it
    starts from December to February.  A period is a run of calendar weeks at
    the same risk.
    """
    recs = ship_src.shipments(spark, data_dir, ("ship_date", "direction", "containers", "pdsi"))
    weeks = recs.groupBy(week_start("ship_date").alias("week_start")).agg(
        F.avg("pdsi").alias("index"),
        *[F.coalesce(F.sum(F.when(F.col("direction") == k, F.col("containers"))), F.lit(0)).alias(name)
          for k, name in enumerate(("imports", "exports"))])
    risks = F.array(F.when(F.col("index") <= -drought, "low water"), F.when(F.col("index") >= drought, "high water"),
                    F.when(F.month("week_start").isin(12, 1, 2), "freeze"))
    at_risk = weeks.withColumn("risk", F.explode(F.array_compact(risks)))
    # Weeks in a row keep their distance from their number in the order.
    number = F.row_number().over(Window.partitionBy("risk").orderBy("week_start"))
    return (at_risk.withColumn("period", F.date_sub("week_start", number * 7)).groupBy("risk", "period")
            .agg(F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"), F.count("*").alias("weeks"),
                 F.sum("imports").alias("imports"), F.sum("exports").alias("exports")).drop("period"))
