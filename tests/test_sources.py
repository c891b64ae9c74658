"""CSV readers: exact round trips through the customs CSV layout."""

import os
import tempfile

from pyspark.sql import functions as F

from teuflow.sources import hs_codes as H
from teuflow.sources import shipments as S
from tests.conftest import assert_same_rows

HEADERS = {v: k for k, v in S.CSV_HEADERS.items()}


def _write_csv(df, path):
    (df.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def _blank_to_null(df, cols):
    # CSV does not tell an empty string from a missing value.
    return df.withColumns({c: F.when(F.col(c) == "", None).otherwise(F.col(c)) for c in cols})


def test_shipment_csv_round_trip_by_header_name(spark, sf0001):
    raw = S.read_shipment_records(spark, sf0001).drop("loaded_at")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "ships")
    # Columns go out in a shuffled order with the first one unnamed, so the
    # reader must match by header, not by position.
    order = ["record_id", "zndx", "containers", "ship_date", "hs_code", "direction", "container_code",
             "weight_kg", "distance_km", "tmax", "tmin", "tmpc", "pcpn", "pdsi", "phdi"]
    _write_csv(raw.select(*[F.col(c).alias("" if c == "record_id" else HEADERS.get(c, c)) for c in order]), path)
    back = S.read_shipments_csv(spark, path)
    assert back.columns == list(S.RAW_COLUMNS)
    text_cols = ["ship_date", "container_code"]
    expected = _blank_to_null(raw, text_cols).toPandas()
    assert_same_rows(_blank_to_null(back.drop("loaded_at"), text_cols), expected, rel=1e-12)


def test_hs_csv_keeps_leading_zeros_and_file_order(spark, sf0001):
    codes = H.read_hs_codes(spark, sf0001).orderBy("line_no")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "hs")
    _write_csv(codes.select("hscode", "description"), path)
    back = _blank_to_null(H.read_hs_codes_csv(spark, path), ["hscode", "description"]).toPandas()
    src = _blank_to_null(codes, ["hscode", "description"]).toPandas()
    assert list(back.line_no) == list(range(1, len(src) + 1))
    assert list(back.hscode) == list(src.hscode)
    assert list(back.description) == list(src.description)


def test_written_tables_hold_what_was_ingested(spark, sf0001, tmp_path):
    from teuflow.plans import demand

    ships, codes = S.ingest_shipments(spark, sf0001), H.ingest_hs_codes(spark, sf0001)
    S.write_ingested(ships, str(tmp_path))
    H.write_code_list(codes, str(tmp_path))
    weekly = demand.weekly_demand(spark, sf0001)
    demand.write_weekly_demand(weekly, str(tmp_path / "weekly"))
    for name, df in (("shipments", ships.clean), ("shipments_quarantine", ships.quarantine), ("hs_codes", codes.codes),
                     ("hs_codes_quarantine", codes.quarantine), ("weekly", weekly)):
        written = spark.read.parquet(str(tmp_path / name)).select(df.columns)
        assert_same_rows(written, df.toPandas(), rel=1e-12)
    series = weekly.select("container_type", "direction").distinct().count()
    assert len(list((tmp_path / "weekly").glob("container_type=*/direction=*"))) == series


def test_copies_meet_before_rows_are_looked_up(spark, sf0001):
    """A table of whole rows for each scanned file would take as much memory as the file."""
    plan = S.shipments(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    before, scan_side = plan.split("Exchange")
    assert "Aggregate" in before and "Aggregate" not in scan_side
