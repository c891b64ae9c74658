"""Forecasters that are saved, loaded and set on newer records."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from teuflow.operators.weekly import ROLLUP_INPUT, WEEKLY_COLUMNS, weekly_rollup, weekly_rollups
from teuflow.plans import reissue
from teuflow.plans.demand import weekly_demand
from teuflow.sources.shipments import shipments
from tests.conftest import assert_same_rows

KEY = ["method", "container_type", "direction", "step"]


@pytest.fixture(scope="module")
def issued(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("forecasters"))
    return path, reissue.saved_forecaster_reissue(spark, sf0001, horizon=3, path=path).toPandas()


def test_both_issues_cover_the_same_series(issued, spark, sf0001):
    rows = issued[1]
    first, update = (rows[rows.issue == name].set_index(KEY).sort_index() for name in ("first", "update"))
    assert len(first) and first.index.equals(update.index) and first.index.is_unique
    assert rows.forecast.map(math.isfinite).all()
    last = weekly_demand(spark, sf0001).groupBy("container_type", "direction").agg(F.max("week_start").alias("last")).collect()
    for r in last:
        part = update[(update.index.get_level_values(1) == r.container_type) & (update.index.get_level_values(2) == r.direction)]
        assert all(week == r.last + dt.timedelta(days=7 * key[3]) for key, week in part.week_start.items())
    assert update.actual.isna().all() and first.actual.notna().any()


def test_both_weekly_tables_come_from_one_pass(spark, sf0001):
    records = shipments(spark, sf0001, (*ROLLUP_INPUT, "loaded_at"))
    known = F.col("loaded_at") < "2018-03-05"
    for found, part in zip(weekly_rollups(records, known), (records, records.filter(known)), strict=True):
        assert_same_rows(found, weekly_rollup(part).select(*WEEKLY_COLUMNS).toPandas(), rel=1e-9)
