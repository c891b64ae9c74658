"""Backtest evaluation jobs against their reference SQL, and small known cases."""

import pytest
from pyspark.sql import functions as F

from teuflow.operators import metrics as M
from teuflow.operators import training_log as L
from teuflow.plans import evaluation as E
from teuflow.plans import evaluation_sql as Q
from tests.conftest import assert_matches_sql

CASES = [
    ("ensemble_mean", Q.ENSEMBLE_MEAN_SQL),
    ("ensemble_weighted", Q.ENSEMBLE_WEIGHTED_SQL),
    ("member_losses", Q.MEMBER_LOSSES_SQL),
    ("member_errors", Q.MEMBER_ERRORS_SQL),
    ("variance_comparison", Q.VARIANCE_COMPARISON_SQL),
    ("model_scorecard", Q.MODEL_SCORECARD_SQL),
    ("split_moments", Q.SPLIT_MOMENTS_SQL),
    ("backtest_timeline", Q.BACKTEST_TIMELINE_SQL),
    ("early_stopping", Q.EARLY_STOPPING_SQL),
    ("best_model", Q.BEST_MODEL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_evaluation_job_matches_sql(spark, data_root, folder, name, sql):
    d = f"{data_root.rstrip('/')}/{folder}"
    assert_matches_sql(getattr(E, name)(spark, d), d, sql)


def test_losses_on_known_values(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 30.0), (40.0, 34.0)], "actual double, prediction double")
    r = df.agg(M.quantile_loss(0.7).alias("q"), M.huber_loss(0.5).alias("h"), M.huber_loss(3.0).alias("h3"),
               M.asymmetric_loss(0.8, 1.5).alias("a"), M.variation_loss().alias("v"), M.mae().alias("mae"),
               M.mse().alias("mse"), F.var_pop("actual").alias("va"), F.var_pop("prediction").alias("vp")).first()
    assert r.q == pytest.approx(1.55)
    assert r.h == pytest.approx(1.15625)
    assert r.h3 == pytest.approx(4.375)
    assert r.a == pytest.approx(3.4)
    assert r.v == pytest.approx(1.762765, abs=1e-6)
    assert r.mae == pytest.approx(2.5)
    assert r.mse == pytest.approx(11.0)
    assert r.va == pytest.approx(125.0)
    assert r.vp == pytest.approx(78.75)


def test_mae_is_twice_median_pinball(spark):
    df = spark.createDataFrame([(float(i), float(i * i % 7)) for i in range(50)], "actual double, prediction double")
    r = df.agg(M.mae().alias("m"), M.quantile_loss(0.5).alias("q")).first()
    assert r.m == pytest.approx(2 * r.q)


def test_blends_on_known_values(spark):
    rows = [(1, m, float(p)) for m, p in zip(M.MEMBERS, (100, 110, 120, 130, 140))]
    df = spark.createDataFrame(rows, "g int, model string, prediction double")
    assert M.ensemble_mean(df, ["g"]).first().prediction == pytest.approx(120.0)
    assert M.ensemble_weighted(df, ["g"]).first().prediction == pytest.approx(122.166667, abs=1e-6)


def test_early_stopping_known_epochs(spark):
    # Synthetic logs: member k has val_loss |epoch - 20k| + k over 120 epochs.
    rows = [(1, f"m{k}", k, e, k / e, float(abs(e - 20 * k) + k)) for k in range(1, 6) for e in range(1, 121)]
    df = spark.createDataFrame(rows, "run_id long, model string, model_index int, epoch int, loss double, val_loss double")
    got = {r.model: (r.best_epoch, r.stop_epoch, r.patience_met) for r in L.early_stopping(df).collect()}
    assert got == {"m1": (20, 50, True), "m2": (40, 70, True), "m3": (60, 90, True), "m4": (80, 110, True),
                   "m5": (100, 120, False)}
