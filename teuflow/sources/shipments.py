"""Reading and cleaning shipment records.

Raw records arrive with text dates in several layouts, redelivered copies and
NaN in measure columns.  ``ingest_shipments`` turns them into one typed row per
record with a readable date and sets the rest aside.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teuflow.functions.dates import parse_date
from teuflow.sources.tables import SHIPMENT_RECORDS, read_table

WEATHER_COLUMNS = ("tmax", "tmin", "tmpc", "pcpn", "pdsi", "phdi", "zndx")
DOUBLE_COLUMNS = ("weight_kg", "distance_km", "hs_code") + WEATHER_COLUMNS

SHIPMENT_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("ship_date", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("direction", T.IntegerType()),
    T.StructField("container_code", T.StringType()),
    T.StructField("containers", T.LongType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("hs_code", T.DoubleType()),
] + [T.StructField(c, T.DoubleType()) for c in WEATHER_COLUMNS])

RAW_COLUMNS = tuple(f.name for f in SHIPMENT_SCHEMA.fields)

# Column headers of the customs CSV export and the names used here.
CSV_HEADERS = {
    "Date": "ship_date",
    "Import or Export": "direction",
    "containerType": "container_code",
    "noOfContainers": "containers",
    "shippingWeightKg": "weight_kg",
    "sea_distance_km": "distance_km",
    "predicted_hscode": "hs_code",
    "TMAX": "tmax", "TMIN": "tmin", "TMPC": "tmpc", "PCPN": "pcpn",
    "PDSI": "pdsi", "PHDI": "phdi", "ZNDX": "zndx",
}


class Ingested(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


def read_shipment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shipment records, columns selected by name in a fixed order."""
    raw = read_table(spark, data_dir, SHIPMENT_RECORDS)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SHIPMENT_SCHEMA.fields])


def read_shipments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the customs CSV export (header row, leading unnamed index column).

    Columns are matched by header name, never by position, and cast to the
    shipment schema.  The unnamed first column becomes ``record_id``; a
    ``loaded_at`` column is read when present and null otherwise.
    """
    text = (spark.read.option("header", True).option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    names = text.columns
    renamed = {}
    for name in names:
        if name in CSV_HEADERS:
            renamed[name] = CSV_HEADERS[name]
        elif name in RAW_COLUMNS:
            renamed[name] = name
        elif name.strip() == "" or name.startswith("_c0") or name.startswith("Unnamed"):
            renamed[name] = "record_id"
    cols = []
    for f in SHIPMENT_SCHEMA.fields:
        sources = [src for src, dst in renamed.items() if dst == f.name]
        if sources:
            cols.append(F.col(f"`{sources[0]}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return text.select(*cols)


def clean_records(raw: DataFrame) -> DataFrame:
    """NaN to null in double columns and the ship date parsed.

    Keeps ``ship_date_raw`` for quarantine; ``ship_date`` becomes a date or null.
    Works on any subset of the shipment columns.
    """
    present = set(raw.columns)
    out = {c: F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c))
           for c in DOUBLE_COLUMNS if c in present}
    if "ship_date" in present:
        out.update({"ship_date_raw": F.col("ship_date"), "ship_date": parse_date("ship_date")})
    return raw.withColumns(out)


def dedupe_records(raw: DataFrame) -> DataFrame:
    """One row per record.

    Redelivered copies are exact, so dropping duplicate rows is the same as
    keeping one row per ``record_id``.  Deduplicating on whole rows plans as a
    hash aggregate on grouping keys only, which lets filters on any column be
    pushed below it to the Parquet scan; callers project the columns they
    need first, so the shuffle carries only those.  Copies meet by
    ``record_id`` before any row is looked up: there are too few of them for a
    table of rows per scanned file, which takes as much memory as the file, to
    save anything.
    """
    return raw.repartition("record_id").dropDuplicates()


def _columns(columns) -> tuple[str, ...]:
    if columns is None:
        return RAW_COLUMNS
    return ("record_id",) + tuple(c for c in RAW_COLUMNS if c in set(columns) and c != "record_id")


def ingest_shipments(spark: SparkSession, data_dir: str, columns=None) -> Ingested:
    """Clean, typed, deduplicated records and the quarantined undated ones."""
    cols = _columns(columns)
    cleaned = clean_records(dedupe_records(read_shipment_records(spark, data_dir).select(*cols)))
    clean = cleaned.filter(F.col("ship_date").isNotNull()).select(*cols)
    quarantine = (cleaned.filter(F.col("ship_date").isNull())
                  .select(*[F.col("ship_date_raw").alias("ship_date") if c == "ship_date" else F.col(c)
                            for c in cols])
                  .withColumn("reason", F.when(F.col("ship_date").isNull(), F.lit("missing ship_date"))
                              .otherwise(F.lit("unreadable ship_date"))))
    return Ingested(clean, quarantine)


def shipments(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The cleaned shipment table (dated, deduplicated, NaN as null).

    ``columns`` limits the table to those columns (``record_id`` is always
    kept), so that deduplication shuffles only what a job reads.
    """
    return ingest_shipments(spark, data_dir, columns).clean


def records_once(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Raw records deduplicated by record_id, NaN as null, dates not required."""
    raw = dedupe_records(read_shipment_records(spark, data_dir).select(*_columns(columns)))
    return raw.withColumns({c: F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c))
                            for c in DOUBLE_COLUMNS if c in raw.columns})


def write_ingested(ingested: Ingested, out_dir: str, mode: str = "overwrite") -> None:
    """Write the clean table and the quarantine table under ``out_dir``."""
    out = out_dir.rstrip("/")
    ingested.clean.write.mode(mode).parquet(f"{out}/shipments")
    ingested.quarantine.write.mode(mode).parquet(f"{out}/shipments_quarantine")
