"""Intermediate tables: written to the checkpoint folder, deleted after use."""

import os
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import functions as F

from teuflow.session import cut_lineage, temporary_tables


def folder_of(table) -> str:
    return os.path.dirname(urlparse(table.inputFiles()[0]).path)


def test_temporary_tables_are_deleted_after_use(spark):
    before = cut_lineage(spark.range(2))
    with temporary_tables(spark) as keep:
        first = folder_of(cut_lineage(spark.range(3)))
        with temporary_tables(spark) as keep_inner:
            second = folder_of(cut_lineage(spark.range(4)))
            inner = keep_inner(spark.range(5))
        assert os.path.exists(first) and not os.path.exists(second) and inner.count() == 5
        kept = keep(inner.selectExpr("id + 1 as id"))
        gone = folder_of(inner)
    assert not os.path.exists(first) and not os.path.exists(gone)
    assert before.count() == 2 and sorted(r.id for r in kept.collect()) == [1, 2, 3, 4, 5]


def test_rows_stored_by_group_are_grouped_without_a_shuffle(spark):
    rows = spark.range(100).withColumn("part", F.concat(F.lit("p"), F.col("id") % 7))
    stored = cut_lineage(rows, group="part")
    sizes = stored.groupBy("part").applyInArrow(lambda part: pa.table({"n": [part.num_rows]}), "n bigint")
    assert "Exchange" not in sizes._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.n for r in sizes.collect()) == [14] * 5 + [15] * 2
    assert sorted(stored.collect()) == sorted(rows.collect())
