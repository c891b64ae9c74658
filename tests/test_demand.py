"""Weekly demand jobs against their reference SQL, run in DuckDB."""

import pytest

from teuflow.plans import demand as D
from teuflow.plans import demand_sql as Q
from tests.conftest import assert_matches_sql

CASES = [
    ("ingest_shipments", Q.INGEST_SHIPMENTS_SQL),
    ("ingest_hs_codes", Q.INGEST_HS_CODES_SQL),
    ("weekly_demand", Q.WEEKLY_DEMAND_SQL),
    ("commodity_level_totals", Q.COMMODITY_LEVEL_TOTALS_SQL),
    ("weekly_demand_versions", Q.WEEKLY_DEMAND_VERSIONS_SQL),
    ("navigation_risk_periods", Q.NAVIGATION_RISK_PERIODS_SQL),
    ("weekly_demand_lagged", Q.WEEKLY_DEMAND_LAGGED_SQL),
    ("weekly_dominant_code", Q.WEEKLY_DOMINANT_CODE_SQL),
    ("container_type_labels", Q.CONTAINER_TYPE_LABELS_SQL),
    ("hs_code_chapters", Q.HS_CODE_CHAPTERS_SQL),
    ("series_dominant_chapter", Q.SERIES_DOMINANT_CHAPTER_SQL),
    ("series_extent", Q.SERIES_EXTENT_SQL),
    ("series_summary", Q.SERIES_SUMMARY_SQL),
    ("covariate_means", Q.COVARIATE_MEANS_SQL),
    ("trailing_feature_means", Q.TRAILING_FEATURE_MEANS_SQL),
    ("log_weekly_measures", Q.LOG_WEEKLY_MEASURES_SQL),
    ("weekly_mean_fill", Q.WEEKLY_MEAN_FILL_SQL),
    ("weekly_lags", Q.WEEKLY_LAGS_SQL),
    ("rolling_weekly_stats", Q.ROLLING_WEEKLY_STATS_SQL),
    ("growth_features", Q.GROWTH_FEATURES_SQL),
    ("chronological_split", Q.CHRONOLOGICAL_SPLIT_SQL),
    ("latest_weeks", Q.LATEST_WEEKS_SQL),
    ("trend_seasonal_terms", Q.TREND_SEASONAL_TERMS_SQL),
    ("future_calendar", Q.FUTURE_CALENDAR_SQL),
    ("shipment_calendar", Q.SHIPMENT_CALENDAR_SQL),
    ("fourier_terms", Q.FOURIER_TERMS_SQL),
    ("sequence_windows", Q.SEQUENCE_WINDOWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_demand_job_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(D, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_demand_job_matches_sql_on_odd_rows(spark, data_root, name, sql):
    odd = data_root.rstrip("/") + "/odd"
    assert_matches_sql(getattr(D, name)(spark, odd), odd, sql)
