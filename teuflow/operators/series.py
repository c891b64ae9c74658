"""Per-series window operators over weekly rows.

Every window here is partitioned by the series keys and ordered by
``week_start``.  A series holds one row per observed week, so a window
partition is bounded by the calendar (about 52 rows a year) no matter how
many shipments feed it.  Spark shares one shuffle and one sort among all
windows with the same partitioning and ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teuflow.functions.dates import calendar_parts

SERIES = ("container_type", "direction")


def series_window(keys: Sequence[str] = SERIES, order: str = "week_start"):
    return Window.partitionBy(*keys).orderBy(order)


def weekly_lags(df: DataFrame, col: str = "containers", n: int = 8, keys: Sequence[str] = SERIES,
                order: str = "week_start", prefix: str = "lag_") -> DataFrame:
    """``lag_k`` = value k rows earlier in the series (rows, not calendar weeks)."""
    w = series_window(keys, order)
    return df.withColumns({f"{prefix}{k}": F.lag(col, k).over(w) for k in range(1, n + 1)})


def rolling_stats(df: DataFrame, col: str = "containers", sizes: Sequence[int] = (3, 5, 8),
                  keys: Sequence[str] = SERIES, order: str = "week_start") -> DataFrame:
    """Trailing mean, sample deviation (0 for one row), min and max over the
    current row and up to ``size - 1`` rows before it."""
    w = series_window(keys, order)
    out = {}
    for size in sizes:
        frame = w.rowsBetween(1 - size, 0)
        out[f"mean_{size}"] = F.avg(col).over(frame)
        out[f"std_{size}"] = F.coalesce(F.stddev_samp(col).over(frame), F.lit(0.0))
        out[f"min_{size}"] = F.min(col).over(frame)
        out[f"max_{size}"] = F.max(col).over(frame)
    return df.withColumns(out)


def pct_change(x: Column, base: Column) -> Column:
    """x / base - 1, with 0 when base is null or both are 0, and +/-infinity
    for a non-zero x over a zero base."""
    xd, bd = x.cast("double"), base.cast("double")
    return (F.when(bd.isNull(), F.lit(0.0))
            .when((bd == 0) & (xd == 0), F.lit(0.0))
            .when((bd == 0) & (xd > 0), F.lit(float("inf")))
            .when((bd == 0) & (xd < 0), F.lit(float("-inf")))
            .otherwise(xd / bd - 1.0))


def growth_features(df: DataFrame, col: str = "containers", keys: Sequence[str] = SERIES,
                    order: str = "week_start") -> DataFrame:
    """pct_change_1, pct_change_4 and momentum_3 (x - lag 3, 0 at the start)."""
    w = series_window(keys, order)
    x = F.col(col)
    return df.withColumns({
        "pct_change_1": pct_change(x, F.lag(col, 1).over(w)),
        "pct_change_4": pct_change(x, F.lag(col, 4).over(w)),
        "momentum_3": F.coalesce(x - F.lag(col, 3).over(w), F.lit(0).cast(df.schema[col].dataType)),
    })


def chronological_split(df: DataFrame, keys: Sequence[str] = SERIES, order: str = "week_start",
                        fraction: float = 0.8, train: str = "train", test: str = "test",
                        position_col: str = "position") -> DataFrame:
    """Number rows 1..n per series and label the first floor(fraction*n) as train."""
    w = series_window(keys, order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return (df.withColumn(position_col, F.row_number().over(w).cast("long"))
            .withColumn("split", F.when(F.col(position_col) <= F.floor(n * F.lit(fraction)), F.lit(train))
                        .otherwise(F.lit(test))))


def sequence_windows(df: DataFrame, col: str = "containers", length: int = 10,
                     keys: Sequence[str] = SERIES, order: str = "week_start",
                     fraction: float = 0.8) -> DataFrame:
    """Samples of ``length`` consecutive values and the next row's value.

    ``window`` holds rows i-length .. i-1 in order, ``target`` is row i's value;
    ``sample`` = i - length, and the first floor(fraction * samples) are train.
    """
    w = series_window(keys, order)
    frame = w.rowsBetween(-length, -1)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    pos = F.row_number().over(w)
    return (df.withColumns({
        "_pos": pos,
        "_n": n,
        "window": F.collect_list(col).over(frame),
        "target": F.col(col),
    })
        .filter(F.col("_pos") > length)
        .withColumn("sample", (F.col("_pos") - length).cast("long"))
        .withColumn("split", F.when(F.col("sample") <= F.floor((F.col("_n") - length) * F.lit(fraction)),
                                    F.lit("train")).otherwise(F.lit("test")))
        .drop("_pos", "_n"))


def latest_rows(df: DataFrame, n: int = 10, keys: Sequence[str] = SERIES, order: str = "week_start",
                rank_col: str = "from_end") -> DataFrame:
    """The last ``n`` rows per series, numbered 1 for the most recent."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def trend_terms(df: DataFrame, keys: Sequence[str] = SERIES, order: str = "week_start",
                period: int = 52, origin_col: str | None = None) -> DataFrame:
    """Trend t = elapsed weeks since the series' first week + 1, season = (t-1) mod period.

    When ``origin_col`` is given it holds each row's series origin (for rows
    that are not themselves history, such as future weeks).
    """
    origin = F.col(origin_col) if origin_col else F.min(order).over(Window.partitionBy(*keys))
    t = (F.datediff(F.col(order), origin) / 7).cast("long") + 1
    return df.withColumn("t", t).withColumn("season", F.pmod(F.col("t") - 1, F.lit(period)).cast("int"))


def future_weeks(history: DataFrame, keys: Sequence[str] = SERIES, horizon: int = 13,
                 order: str = "week_start", period: int = 52, first_weeks: DataFrame | None = None) -> DataFrame:
    """The ``horizon`` weeks after each series' last week, with calendar parts
    and continued trend and season terms.  One small row per series feeds an
    ``explode``; the result has horizon rows per series.

    Terms count from each series' first week in ``history``, or from that in
    ``first_weeks (*keys, first_week)``, which then also chooses the series."""
    ext = history.groupBy(*keys).agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    if first_weeks is not None:
        ext = ext.drop("_first").join(first_weeks.select(*keys, F.col("first_week").alias("_first")), list(keys))
    steps = ext.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    fut = (steps.withColumn("week_start", F.date_add(F.col("_last"), F.col("step") * 7))
           .withColumn("week_end", F.date_add(F.col("week_start"), 6)))
    fut = calendar_parts(fut, "week_start")
    fut = trend_terms(fut, keys, "week_start", period, origin_col="_first")
    return fut.drop("_first", "_last")


def series_extent(weekly: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """First and last week, weekly row count, span in weeks and largest total."""
    return (weekly.groupBy(*keys).agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"),
        F.max("containers").alias("max_containers"))
        .withColumn("span_weeks", (F.datediff("last_week", "first_week") / 7).cast("long") + 1)
        .select(*keys, "first_week", "last_week", "weeks", "span_weeks", "max_containers"))


def describe_series(weekly: DataFrame, col: str = "containers", keys: Sequence[str] = SERIES) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per series.

    ``percentile`` is exact and interpolates at (n-1)p; it keeps one series'
    weekly values, which the calendar bounds.
    """
    out = weekly.groupBy(*keys).agg(
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("std"),
        F.min(col).alias("min"),
        F.percentile(col, [0.25, 0.5, 0.75]).alias("_q"),
        F.max(col).alias("max"),
    )
    return out.select(*keys, "n", "mean", "std", "min",
                      *[F.get(F.col("_q"), i).alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
                      "max")


def dominant_value(df: DataFrame, col: str, keys: Sequence[str] = SERIES,
                   count_name: str = "value_rows", total_name: str = "rows") -> DataFrame:
    """Most frequent non-null value of ``col`` per group (ties to the smallest),
    with its row count and the group's row count."""
    counts = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.groupBy(*keys).agg(
        F.min_by(F.struct(F.col(col).alias("v"), F.col("_n").alias("n")),
                 F.struct((-F.col("_n")).alias("neg"), F.col(col).alias("v"))).alias("_best"),
        F.sum("_n").alias(total_name))
        .select(*keys, F.col("_best.v").alias(col), F.col("_best.n").alias(count_name),
                F.col(total_name).cast("long")))
