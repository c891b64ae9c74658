"""Shipment-level jobs: commodity lookups, profiles, global-order features
and the shipment training table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teuflow.functions.codes import container_type, hs_chapter, hs_code_text, nan_to_null
from teuflow.functions.dates import season_flags
from teuflow.operators import quantiles as Qn
from teuflow.operators import transformers as T
from teuflow.operators.ordering import with_global_order
from teuflow.session import cut_lineage
from teuflow.sources import hs_codes as hs_src
from teuflow.sources import shipments as ship_src
from teuflow.sources.shipments import DOUBLE_COLUMNS, SHIPMENT_SCHEMA

SHIPMENT_FEATURES = ("log_weight", "log_distance", "log_year", "lag_1", "lag_2", "lag_3", "lag_4")


def chapter_lookup(codes: DataFrame) -> DataFrame:
    """One description per two-character prefix (as stored, untrimmed) from the
    first line in file order."""
    return (codes.filter(F.length("hscode") >= 2)
            .withColumn("prefix", F.substring("hscode", 1, 2))
            .groupBy("prefix").agg(F.min_by(F.struct("line_no", "description"), F.col("line_no")).alias("_f"))
            .select("prefix", F.col("_f.line_no").alias("line_no"), F.col("_f.description").alias("description")))


def hs_chapter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return chapter_lookup(hs_src.read_hs_codes(spark, data_dir))


def top_commodities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` codes with the most containers per direction (ties by code).

    The per-code totals are a map-side-combined aggregate; only one row per
    direction and code reaches the ranking window.
    """
    recs = ship_src.records_once(spark, data_dir, ("direction", "hs_code", "containers")).filter(
        F.col("direction").isNotNull())
    totals = (recs.withColumn("hs_code_text", hs_code_text("hs_code"))
              .groupBy("direction", "hs_code_text")
              .agg(F.coalesce(F.sum("containers"), F.lit(0)).cast("long").alias("containers")))
    w = Window.partitionBy("direction").orderBy(F.col("containers").desc(), F.col("hs_code_text"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("direction", "rank", "hs_code_text", "containers"))


def top_commodity_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top codes with the description of the first code-list line equal to the
    code text, and whether such a line exists."""
    top = top_commodities(spark, data_dir)
    codes = hs_src.read_hs_codes(spark, data_dir)
    first = (codes.groupBy("hscode").agg(F.min_by("description", "line_no").alias("description"))
             .withColumn("found", F.lit(True)))
    joined = top.join(first, top.hs_code_text == first.hscode, "left")
    return joined.select("direction", "rank", "hs_code_text", "description",
                         F.coalesce(F.col("found"), F.lit(False)).alias("found"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw shipment table: type, non-null (and non-NaN) count."""
    raw = ship_src.read_shipment_records(spark, data_dir)
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for f in SHIPMENT_SCHEMA.fields:
        c = F.col(f.name)
        present = c.isNotNull() & ~F.isnan(c) if f.name in DOUBLE_COLUMNS else c.isNotNull()
        exprs.append(F.count(F.when(present, 1)).alias(f.name))
    counts = raw.agg(*exprs)
    types = F.create_map(*[x for f in SHIPMENT_SCHEMA.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    long = counts.unpivot("_rows", [f.name for f in SHIPMENT_SCHEMA.fields], "column_name", "non_null")
    return long.select("column_name", F.element_at(types, F.col("column_name")).alias("data_type"),
                       F.col("_rows").alias("rows"), F.col("non_null").cast("long"),
                       (F.col("non_null") < F.col("_rows")).alias("has_null"))


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per column, plus container type and code text.

    Each column is counted by itself, from a scan that reads only that column,
    and its values are combined before the shuffle.  Container types and code
    texts are derived from the distinct codes.
    """
    raw = ship_src.read_shipment_records(spark, data_dir)
    values = {f.name: raw.select((nan_to_null(f.name) if f.name in DOUBLE_COLUMNS else F.col(f.name)).alias("value")).distinct()
              for f in SHIPMENT_SCHEMA.fields}
    values["container_type"] = values["container_code"].select(container_type("value").alias("value")).distinct()
    values["hs_code_text"] = values["hs_code"].select(hs_code_text("value").alias("value")).distinct()
    return reduce(DataFrame.unionAll, [
        column.agg(F.count("value").alias("distinct_values")).select(F.lit(name).alias("column_name"), "distinct_values")
        for name, column in values.items()])


def _ordered(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Dated records with their place in (ship_date, record_id) order and the
    containers of the four records before them."""
    return with_global_order(ship_src.shipments(spark, data_dir, ("ship_date", "containers", *columns)), "containers")


def shipment_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers of the four preceding records in (ship_date, record_id) order."""
    return _ordered(spark, data_dir).select(
        "record_id", "ship_date", "position", "containers",
        *[F.coalesce(F.col(f"lag_{k}"), F.lit(0)).cast("long").alias(f"lag_{k}") for k in range(1, 5)])


def split_label(position: F.Column, n: F.Column, fraction: float = 0.8) -> F.Column:
    """'train' for the first floor(fraction * n) positions, else 'validation'."""
    return F.when(position <= F.floor(n * F.lit(fraction)), F.lit("train")).otherwise(F.lit("validation"))


def shipment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest 80% of records in global date order are training rows."""
    return _ordered(spark, data_dir).select(
        "record_id", "position", split_label(F.col("position"), F.col("total_rows")).alias("split"))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment-level features of every dated record, with the global split."""
    lagged = _ordered(spark, data_dir, ("direction", "container_code", "weight_kg", "distance_km", "hs_code"))
    lookup = chapter_lookup(hs_src.read_hs_codes(spark, data_dir)).select(
        F.col("prefix").alias("hs_chapter"), F.col("description").alias("hs_description"))
    rows = lagged.select(
        "record_id", "ship_date",
        F.coalesce(container_type("container_code"), F.lit("")).alias("container_type"),
        "direction", "containers",
        F.log1p("weight_kg").alias("log_weight"),
        F.log1p(F.coalesce(F.col("distance_km"), F.lit(0.0))).alias("log_distance"),
        F.log1p(F.year("ship_date").cast("double")).alias("log_year"),
        F.month("ship_date").alias("month"),
        F.weekofyear("ship_date").alias("week"),
        *[F.coalesce(F.log1p(F.col(f"lag_{k}").cast("double")), F.lit(0.0)).alias(f"lag_{k}") for k in range(1, 5)],
        hs_chapter(hs_code_text("hs_code")).alias("hs_chapter"),
        split_label(F.col("position"), F.col("total_rows")).alias("split"))
    rows = rows.withColumns(season_flags("month"))
    rows = rows.join(lookup, "hs_chapter", "left")
    return rows.select("record_id", "ship_date", "container_type", "direction", "containers", "log_weight",
                       "log_distance", "log_year", "month", "week", "is_winter", "is_holiday",
                       "lag_1", "lag_2", "lag_3", "lag_4", "hs_chapter", "hs_description", "split")


def shipment_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir)


def encode_training_table(table: DataFrame) -> DataFrame:
    """Add one-hot vectors of container type and chapter, vocabulary from training rows."""
    return T.one_hot_vector(table.filter(F.col("split") == "train"), table, ["container_type", "hs_chapter"])


def write_training_table(table: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Write encoded training and validation rows, one folder per split."""
    encode_training_table(table).write.mode(mode).partitionBy("split").parquet(out_dir)


def melt_features(table: DataFrame, features=SHIPMENT_FEATURES) -> DataFrame:
    """Wide shipment features to (record_id, feature, value, split) rows, nulls kept."""
    return table.unpivot(["record_id", "split"], list(features), "feature", "value") \
        .select("record_id", "feature", F.col("value").cast("double"), "split")


def melted_shipment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return melt_features(training_rows(spark, data_dir))


def written_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long feature rows, read from a wide table written once, for jobs that pass over them several times."""
    return melt_features(cut_lineage(training_rows(spark, data_dir).select("record_id", "split", *SHIPMENT_FEATURES)))


def box_stats(long_df: DataFrame) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per feature.

    Quartiles are exact (see :func:`teuflow.operators.quantiles.exact_quantiles`);
    whiskers and outliers are one more grouped aggregate.  ``long_df`` is read
    several times, so it should come from a written table.
    """
    vals = long_df.filter(F.col("value").isNotNull()).select("feature", "value")
    q = Qn.exact_quantiles(vals, "feature", "value", [0.25, 0.5, 0.75], materialize=False)
    wide = q.groupBy("feature").agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"))
    wide = wide.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    v = F.col("value")
    tails = (vals.join(F.broadcast(wide.select("feature", "_lo", "_hi")), "feature")
             .groupBy("feature").agg(
                 F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
                 F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
                 F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), 1)).alias("outliers")))
    return (wide.join(tails, "feature")
            .select("feature", F.col("n").cast("long"), "q1", "median", "q3", "iqr", "lower_whisker",
                    "upper_whisker", F.col("outliers").cast("long")))


def shipment_feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(written_features(spark, data_dir))


def shipment_feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles per feature (rank error about n/10000)."""
    long = melt_features(training_rows(spark, data_dir))
    return Qn.approx_quantiles(long, "feature", "value", [0.1, 0.25, 0.5, 0.75, 0.9])


def standard_scaled_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores with the training rows' mean and population deviation."""
    long = written_features(spark, data_dir)
    stats = T.standard_stats(long.filter(F.col("split") == "train").filter(F.col("value").isNotNull()))
    return (long.join(F.broadcast(stats), "feature", "left")
            .select("record_id", "feature", "split", ((F.col("value") - F.col("mean")) / F.col("std")).alias("z")))
