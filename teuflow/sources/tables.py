"""Locating the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHIPMENT_RECORDS = "shipment_records"
HS_CODES = "hs_codes"
MEMBER_PREDICTIONS = "member_predictions"
FIT_HISTORY = "fit_history"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
