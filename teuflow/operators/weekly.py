"""Weekly demand roll-up: one row per series and observed week.

The roll-up is a single grouped aggregate over shipment rows keyed by
``(container_type, direction, week_start)``.  Spark plans it as a partial
(map-side) aggregate followed by one shuffle of partial sums, so the shuffle
carries at most one row per key and mapper rather than every shipment; the
dominant-code mode travels as a small per-key count map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teuflow.functions.codes import container_type, hs_chapter, hs_code_text
from teuflow.functions.dates import week_start
from teuflow.session import cut_lineage
from teuflow.sources.shipments import WEATHER_COLUMNS

SERIES = ("container_type", "direction")
WEEK_KEY = SERIES + ("week_start",)
# Shipment columns the weekly roll-up reads.
ROLLUP_INPUT = ("ship_date", "direction", "container_code", "containers", "weight_kg", "distance_km",
                "hs_code") + WEATHER_COLUMNS
VALUES = ("containers", "weight_kg", "distance_km") + WEATHER_COLUMNS + ("hs_code",)
WEEKLY_COLUMNS = WEEK_KEY + VALUES + ("hs_chapter",)


def label_records(records: DataFrame) -> DataFrame:
    """Add container type, week start and commodity code text to cleaned records."""
    return records.withColumns({
        "container_type": container_type("container_code"),
        "week_start": week_start("ship_date"),
        "hs_code_text": hs_code_text("hs_code"),
    })


def series_records(records: DataFrame) -> DataFrame:
    """Labelled records that belong to a series (container type and direction known)."""
    return (label_records(records)
            .filter(F.col("container_type").isNotNull() & F.col("direction").isNotNull()))


def weekly_values(among: Column | None = None) -> list[Column]:
    """The aggregates of a week over its records, or over those ``among`` holds for."""
    def of(value: Column | str) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return value if among is None else F.when(among, value)

    return [F.coalesce(F.sum(of("containers")), F.lit(0)).cast("long").alias("containers"),
            F.avg(of("weight_kg")).alias("weight_kg"),
            F.avg(of(F.coalesce(F.col("distance_km"), F.lit(0.0)))).alias("distance_km"),
            *[F.avg(of(c)).alias(c) for c in WEATHER_COLUMNS],
            F.mode(of("hs_code_text"), True).alias("hs_code")]


def weekly_rollup(records: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Weekly totals and means per series.

    containers: sum (0 when all null); distance: null counts as 0, then mean;
    weight and weather: mean of non-null values; hs_code: the most frequent
    code text (null as '00'), ties to the smallest string; hs_chapter: its
    first two characters.
    """
    agg = series_records(records).groupBy(*keys, "week_start").agg(*weekly_values())
    return agg.withColumn("hs_chapter", hs_chapter("hs_code"))


def weekly_rollups(records: DataFrame, known: Column) -> tuple[DataFrame, DataFrame]:
    """The weekly tables of all ``records`` and of those that ``known`` holds
    for, from one pass over the records."""
    def names(prefix: str) -> list[Column]:
        return [value.alias(f"{prefix}{name}") for name, value in zip(VALUES, weekly_values(known if prefix else None), strict=True)]

    both = cut_lineage(series_records(records).groupBy(*WEEK_KEY).agg(
        F.count_if(known).alias("known"), *names(""), *names("known_")))
    old = both.filter("known > 0").select(*WEEK_KEY, *[F.col(f"known_{c}").alias(c) for c in VALUES])
    return tuple(table.withColumn("hs_chapter", hs_chapter("hs_code")).select(*WEEKLY_COLUMNS) for table in (both, old))


def weekly_dominant_code(records: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Most frequent code text per series week with its record count.

    Two aggregates: counts per (week, code) with map-side combining, then the
    winner per week via ``min_by`` on (-count, code).  Neither
    step holds a whole week's records in one place.
    """
    rows = series_records(records)
    keys = list(keys)
    per_code = rows.groupBy(*keys, "week_start", "hs_code_text").agg(F.count(F.lit(1)).alias("n"))
    # The winner has the largest count, then the smallest text: the minimum of
    # (-count, text).
    best = per_code.groupBy(*keys, "week_start").agg(
        F.min_by(F.struct("hs_code_text", "n"),
                 F.struct((-F.col("n")).alias("neg_n"), F.col("hs_code_text"))).alias("best"),
        F.sum("n").alias("week_records"),
    )
    return best.select(*keys, "week_start",
                       F.col("best.hs_code_text").alias("hs_code_text"),
                       F.col("best.n").cast("long").alias("mode_records"),
                       F.col("week_records").cast("long"))
