"""Reading the commodity (HS) code list.

The list is small (a few thousand lines) and its file order matters: the first
line with a given prefix supplies that prefix's description.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teuflow.sources.tables import HS_CODES, read_table

HS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("hscode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("level", T.IntegerType()),
])
HS_COLUMNS = tuple(f.name for f in HS_SCHEMA.fields)
VALID_CODE = r"^([0-9]{2}|[0-9]{4}|[0-9]{6})$"


class CodeList(NamedTuple):
    codes: DataFrame
    quarantine: DataFrame


def read_hs_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code list as stored, columns selected by name."""
    raw = read_table(spark, data_dir, HS_CODES)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HS_SCHEMA.fields])


def read_hs_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a commodity CSV with ``hscode`` and ``description`` headers.

    Codes stay text so leading zeros survive.  The file is read as a single
    partition so that ``line_no`` follows file order; the list is small by
    nature (one line per commodity code).
    """
    text = (spark.read.option("header", True).option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
            .coalesce(1))
    with_order = text.withColumn("line_no", F.monotonically_increasing_id() + 1)
    cols = []
    for f in HS_SCHEMA.fields:
        if f.name in text.columns or f.name == "line_no":
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return with_order.select(*cols)


def ingest_hs_codes(spark: SparkSession, data_dir: str) -> CodeList:
    """Valid code lines (2, 4 or 6 ASCII digits after trimming) and the rest."""
    raw = read_hs_codes(spark, data_dir)
    trimmed = F.trim(F.col("hscode"))
    valid = F.coalesce(trimmed.rlike(VALID_CODE), F.lit(False))
    codes = raw.filter(valid).withColumn("hscode", trimmed).select(*HS_COLUMNS)
    quarantine = raw.filter(~valid).withColumn("reason", F.lit("not a 2, 4 or 6 digit code"))
    return CodeList(codes, quarantine)


def write_code_list(code_list: CodeList, out_dir: str, mode: str = "overwrite") -> None:
    """Write the valid code lines (ordered by line_no) and the quarantine."""
    out = out_dir.rstrip("/")
    code_list.codes.orderBy("line_no").write.mode(mode).parquet(f"{out}/hs_codes")
    code_list.quarantine.write.mode(mode).parquet(f"{out}/hs_codes_quarantine")
