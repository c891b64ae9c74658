"""Quarantine outputs: every input record or code line lands in exactly one
of the clean and quarantine tables, checked against a brute-force DuckDB
reading of the raw tables."""

import os

import pytest

from teuflow.plans import demand as D
from teuflow.plans import demand_sql as Q
from teuflow.sources import hs_codes as H
from teuflow.sources import shipments as S
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shipment_quarantine_holds_the_undated_records_once(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    all_ids = {r[0] for r in con.execute("SELECT DISTINCT record_id FROM shipment_records").fetchall()}
    dated = {r[0] for r in con.execute(f"SELECT record_id FROM ({Q.INGEST_SHIPMENTS_SQL})").fetchall()}
    raw_dates = dict(con.execute("SELECT DISTINCT record_id, ship_date FROM shipment_records").fetchall())

    ing = S.ingest_shipments(spark, d)
    clean = [r.record_id for r in ing.clean.select("record_id").collect()]
    quarantine = D.shipment_quarantine(spark, d).select("record_id", "ship_date", "reason").collect()
    q_ids = [r.record_id for r in quarantine]

    assert len(q_ids) == len(set(q_ids))
    assert set(clean) == dated
    assert set(q_ids) == all_ids - dated
    for r in quarantine:
        assert r.ship_date == raw_dates[r.record_id]
        assert r.reason == ("missing ship_date" if r.ship_date is None else "unreadable ship_date")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hs_code_quarantine_holds_the_non_code_lines(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    expected = {r[0] for r in con.execute(
        "SELECT line_no FROM hs_codes "
        "WHERE NOT coalesce(regexp_full_match(trim(hscode), '[0-9]{2}|[0-9]{4}|[0-9]{6}'), false)").fetchall()}
    code_list = H.ingest_hs_codes(spark, d)
    got = [r.line_no for r in D.hs_code_quarantine(spark, d).select("line_no").collect()]
    kept = {r.line_no for r in code_list.codes.select("line_no").collect()}
    assert sorted(got) == sorted(expected)
    assert not kept & set(got)
    total = con.execute("SELECT count(*) FROM hs_codes").fetchone()[0]
    assert len(kept) + len(got) == total
