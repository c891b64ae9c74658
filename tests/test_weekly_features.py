"""Weekly feature and trend jobs against reference SQL and brute-force fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from teuflow.plans import weekly_features as W
from teuflow.plans import weekly_features_sql as Q
from tests.conftest import assert_matches_sql

CASES = [
    ("chapter_one_hot", Q.CHAPTER_ONE_HOT_SQL),
    ("robust_scale_stats", Q.ROBUST_SCALE_STATS_SQL),
    ("robust_scaled_weekly", Q.ROBUST_SCALED_WEEKLY_SQL),
    ("hybrid_feature_table", Q.HYBRID_FEATURE_TABLE_SQL),
    ("trend_fit", Q.TREND_FIT_SQL),
    ("trend_forecast", Q.TREND_FORECAST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_feature_job_matches_sql(spark, data_root, folder, name, sql):
    d = f"{data_root.rstrip('/')}/{folder}"
    assert_matches_sql(getattr(W, name)(spark, d), d, sql)


def test_drop_collinear_keeps_full_rank(spark):
    from teuflow.operators import collinear as C

    rng = np.random.default_rng(1)
    a, b = rng.normal(size=50), rng.normal(size=50)
    rows = [(float(x), float(y), float(2 * x - y), float(x * y), 0.0) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, z double")
    got = {r.column_name: r.kept for r in C.drop_collinear(df, ["a", "b", "c", "d", "z"]).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": True, "z": False}


def test_stage_one_design_drops_one_slot(spark, sf001):
    res = W.drop_collinear(spark, sf001).toPandas()
    rows = W.with_split(W.hybrid_features(W.weekly_demand(spark, sf001))).filter(F.col("split") == "train")
    slots = {(r.container_type, r.direction): r.n for r in
             rows.groupBy("container_type", "direction").agg(F.countDistinct("season").alias("n")).collect()}
    for key, g in res.groupby(["container_type", "direction"]):
        kept = set(g[g.kept].column_name)
        assert {"const", "trend"} <= kept
        assert len([c for c in kept if c.startswith("slot_")]) == slots[key] - 1
