"""Shipment-level jobs against reference SQL, plus global-order properties."""

import random

import pytest
from pyspark.sql import functions as F

from teuflow.operators import quantiles as Qn
from teuflow.operators.ordering import with_global_order
from teuflow.plans import shipment_features as P
from teuflow.plans import shipment_features_sql as Q
from tests.conftest import assert_matches_sql

CASES = [
    ("hs_chapter_lookup", Q.HS_CHAPTER_LOOKUP_SQL),
    ("top_commodities", Q.TOP_COMMODITIES_SQL),
    ("top_commodity_descriptions", Q.TOP_COMMODITY_DESCRIPTIONS_SQL),
    ("null_profile", Q.NULL_PROFILE_SQL),
    ("distinct_value_counts", Q.DISTINCT_VALUE_COUNTS_SQL),
    ("shipment_lags", Q.SHIPMENT_LAGS_SQL),
    ("shipment_split", Q.SHIPMENT_SPLIT_SQL),
    ("shipment_training_table", Q.SHIPMENT_TRAINING_TABLE_SQL),
    ("melted_shipment_features", Q.MELTED_SHIPMENT_FEATURES_SQL),
    ("shipment_feature_box_stats", Q.SHIPMENT_FEATURE_BOX_STATS_SQL),
    ("standard_scaled_shipments", Q.STANDARD_SCALED_SHIPMENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shipment_job_matches_sql(spark, data_root, folder, name, sql):
    d = f"{data_root.rstrip('/')}/{folder}"
    assert_matches_sql(getattr(P, name)(spark, d), d, sql)


def test_global_order_with_ids_unrelated_to_dates_matches_brute_force(spark):
    rng = random.Random(7)
    ids = rng.sample(range(1, 5000), 600)
    # Invented records: a few dates, one of them holding most rows, some null counts.
    rows = [(i, f"2020-01-0{1 + (0 if rng.random() < 0.6 else rng.randrange(1, 5))}",
             None if rng.random() < 0.1 else rng.randrange(0, 9)) for i in ids]
    df = spark.createDataFrame(rows, "record_id long, ship_date string, containers long") \
        .withColumn("ship_date", F.to_date("ship_date"))
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    # Few rows for many ranges, so that some hold fewer rows than there are lags.
    for size, coalesce in ((600, "true"), (11, "false")):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        try:
            part = ordered[:size]
            got = {r.record_id: (r.position, r.total_rows, r.lag_1, r.lag_2, r.lag_3, r.lag_4) for r in with_global_order(
                df.filter(F.col("record_id").isin([r[0] for r in part])), "containers").collect()}
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        assert got == {rid: (p, size, *[part[p - 1 - k][2] if p > k else None for k in range(1, 5)])
                       for p, (rid, _, _) in enumerate(part, start=1)}
    assert with_global_order(df.limit(0), "containers").isEmpty()


@pytest.mark.parametrize("bracket_rows", [1_000_000, 20])
def test_exact_quantiles_match_sorting(spark, bracket_rows):
    rng = random.Random(3)
    # Invented values with many ties and one heavy value.
    vals = [("a", float(rng.randrange(0, 50))) for _ in range(3000)] + [("a", 7.0)] * 2000 + \
           [("b", rng.random()) for _ in range(101)] + [("c", 4.0)]
    df = spark.createDataFrame(vals, "feature string, value double")
    got = {(r.feature, r.p): r.value for r in Qn.exact_quantiles(df, "feature", "value", [0.1, 0.25, 0.5, 0.75, 0.9],
                                                                 bracket_rows=bracket_rows, accuracy=20).collect()}
    for g in ("a", "b", "c"):
        xs = sorted(v for f, v in vals if f == g)
        for p in (0.1, 0.25, 0.5, 0.75, 0.9):
            pos = (len(xs) - 1) * p
            lo, hi = int(pos // 1), min(int(pos // 1) + 1, len(xs) - 1)
            want = xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)
            assert got[(g, p)] == pytest.approx(want), (g, p)


def test_quantiles_of_a_large_group_with_ties_take_three_passes(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up counts: most values tie, and a null group is a group like any other.
    df = spark.range(40_000).selectExpr("if(id % 4 = 0, null, 'a') feature", "if(id % 10 < 7, 1D, double(id)) value")
    found = Qn.exact_quantiles(df.mapInArrow(counted, df.schema), "feature", "value", [0.25, 0.5, 0.9], bracket_rows=2000,
                               accuracy=1000, materialize=False)
    assert read.value <= 3 * 40_000
    expected = df.groupBy("feature").agg(F.percentile("value", F.array(*map(F.lit, [0.25, 0.5, 0.9]))).alias("q")).collect()
    assert {(r.feature, r.p): r.value for r in found.collect()} == {
        (r.feature, p): pytest.approx(v) for r in expected for p, v in zip([0.25, 0.5, 0.9], r.q, strict=True)}
    assert Qn.exact_quantiles(df.where("value is null"), "feature", "value", [0.5]).isEmpty()


def test_approx_quantiles_rank_bound(spark, sf001):
    long = P.melted_shipment_features(spark, sf001).filter(F.col("value").isNotNull())
    approx = P.shipment_feature_quantiles_approx(spark, sf001).collect()
    values = {}
    for r in long.select("feature", "value").collect():
        values.setdefault(r.feature, []).append(r.value)
    for r in approx:
        xs = sorted(values[r.feature])
        n = len(xs)
        assert r.n == n
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.value]
        assert ranks, r
        assert min(abs(k - r.p * n) for k in ranks) <= 0.001 * n + 1, r


def test_written_training_table_encodes_unseen_values_as_zeros(spark, tmp_path):
    # Made-up rows: chapter 99 occurs only among validation rows.
    table = spark.createDataFrame([(1, "train", "Dry", "84"), (2, "train", "Tank", "85"), (3, "validation", "Dry", "99")],
                                  "record_id long, split string, container_type string, hs_chapter string")
    P.write_training_table(table, str(tmp_path / "table"))
    found = {r.record_id: r for r in spark.read.parquet(str(tmp_path / "table")).collect()}
    assert [found[k].hs_chapter_onehot.toArray().tolist() for k in (1, 2, 3)] == [[1, 0], [0, 1], [0, 0]]
    assert found[3].container_type_onehot.toArray().tolist() == [1, 0] and found[3].split == "validation"
