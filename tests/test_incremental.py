"""Incremental weekly demand equals the batch job, across restarts and redelivery."""

import pytest
from pyspark.sql import functions as F

from teuflow.plans.demand import weekly_demand
from teuflow.sources.shipments import read_shipment_records
from teuflow.streaming.incremental import WeeklyDemandUpdater, batch_size, weekly_demand_incremental
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def years(spark, data_root):
    """The records by year of arrival, and the weekly table over all of them."""
    folder = f"{data_root.rstrip('/')}/odd"
    records = read_shipment_records(spark, folder).withColumn("year", F.year("loaded_at")).persist()
    parts = [records.filter(F.col("year") == r[0]).drop("year") for r in records.select("year").distinct().orderBy("year").collect()]
    return parts, weekly_demand(spark, folder).toPandas()


def test_stream_takes_up_new_files_after_a_stop(spark, years, tmp_path):
    parts, expected = years
    table, state = tmp_path / "data" / "shipment_records.parquet", str(tmp_path / "state")
    for wave in (parts[:3], parts[3:]):
        for part in wave:
            part.coalesce(1).write.mode("append").parquet(str(table))
        found = weekly_demand_incremental(spark, str(tmp_path / "data"), state, files_per_batch=2)
    assert_same_rows(found, expected, rel=1e-9)


def test_batch_stopped_before_its_commit_is_applied_once(spark, years, tmp_path, monkeypatch):
    parts, expected = years
    state = str(tmp_path / "state")
    first = WeeklyDemandUpdater(spark, state)
    for k, part in enumerate(parts[:3]):
        first.apply(part, k)

    def stop(batch_id):
        raise KeyboardInterrupt

    monkeypatch.setattr(first, "_commit", stop)
    with pytest.raises(KeyboardInterrupt):
        first.apply(parts[3], 3)
    second = WeeklyDemandUpdater(spark, state)
    assert second.committed() == {0, 1, 2}
    # The stopped batch comes again, and so do records of an earlier one.
    second.apply(parts[3], 3)
    second.apply(parts[1].unionByName(parts[4]), 4)
    for k, part in enumerate(parts[5:], 5):
        second.apply(part, k)
    assert_same_rows(second.weekly(), expected, rel=1e-9)


def test_only_changed_weeks_are_written(spark, years, tmp_path):
    parts, _ = years
    updater = WeeklyDemandUpdater(spark, str(tmp_path / "state"))
    updater.apply(parts[0], 0)
    before = updater.weekly().count()
    updater.apply(parts[1].limit(1), 1)
    updater.apply(parts[0], 2)
    written = spark.read.parquet(updater.weekly_path).groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in written}.get(0) == before
    assert sum(r["count"] for r in written if r.batch_id) <= 1


def test_ids_of_a_batch_are_compared_with_the_log_once(spark, years, tmp_path):
    parts, _ = years
    updater = WeeklyDemandUpdater(spark, str(tmp_path / "state"))
    updater.apply(parts[0], 0)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ids = parts[1].unionByName(parts[0].limit(5)).select("record_id")
    updater._log_ids(ids.mapInArrow(counted, ids.schema), 1)
    assert read.value == ids.count()
    repeats = spark.read.parquet(updater.repeats).filter("batch_id = 1 and applied")
    assert repeats.count() == parts[0].limit(5).select("record_id").distinct().count()


def test_a_long_history_takes_few_batches(spark, years, tmp_path):
    assert [batch_size(n) for n in (1, 64, 1000)] == [8, 8, 125]
    table = tmp_path / "shipment_records.parquet"
    years[0][0].limit(700).repartition(70).write.parquet(str(table))
    weekly_demand_incremental(spark, str(tmp_path), str(tmp_path / "state"))
    assert len(WeeklyDemandUpdater(spark, str(tmp_path / "state/tables")).committed()) <= 8
